"""Language identification by held-out accuracy, with checked gradients."""

import numpy as np
import pyarrow as pa

from tests.conftest import tables
from tifo.llm.language_id import ByteTagger, document_languages, labelled_sample, train, with_language
from tifo.llm.tables import read_table


def test_held_out_accuracy(spark):
    docs = {r["doc_id"]: r for r in read_table(spark, tables("sf0.01"), "documents").select("doc_id", "lang").collect()}
    found = document_languages(spark, tables("sf0.01")).collect()
    judged = [r for r in found if r["held_out"] and r["lang_pred"] != "und" and docs[r["doc_id"]]["lang"]]
    assert len(found) == len(docs) and len(judged) > 150 and all(0 <= r["score"] <= 1 for r in found)
    assert np.mean([r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in judged]) > 0.97


def test_gradients_equal_differences():
    rng, tagger = np.random.default_rng(1), ByteTagger(["a", "b", "c"])
    tagger.weights = {name: w.astype(float) for name, w in tagger.weights.items()}
    codes, languages = rng.integers(97, 110, (6, 5)).astype(np.uint8), rng.integers(0, 3, 5)
    slopes = tagger.gradients(codes, languages)
    for name, weights in tagger.weights.items():
        at = tuple(int(rng.integers(0, n)) for n in weights.shape) if name != "embedding" else (int(codes[0, 0]), 2)
        losses = []
        for step in (1e-2, -2e-2):
            weights[at] += step
            losses.append(-np.log(tagger.label(codes)[:, np.arange(5), languages]).mean())
        weights[at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - slopes[name][at]) < 1e-4


def test_score_is_the_mean_over_all_bytes():
    texts = ["the cat sat on the mat " * 20, "le chat est sur le tapis " * 30, "", "a"]
    tagger = train(texts[:2], ["en", "fr"], steps=30)
    best, scores = tagger.judge(pa.array(texts + [None]))
    assert [tagger.languages[i] for i in best[:2]] == ["en", "fr"] and len(scores) == 5
    together = tagger.judge(pa.array([texts[0]]))[1][0]
    assert abs(together - scores[0]) < 1e-6


def test_odd_rows(spark):
    made = [(1, "the cat and the dog " * 9, "en", "x"), (2, "el gato y la casa " * 9, "es", "x"), (None, None, "en", "x"), (3, "", None, "x"),
            (4, "123 !?", "en", "x"), (4, "123 !?", "en", "x")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, score string")
    found = with_language(docs, docs).collect()
    assert [r["lang_pred"] for r in found if r["doc_id"] not in (1, 2)] == ["und"] * 4 and len(found) == 6
    assert {r["lang_pred"] for r in with_language(docs, docs.limit(0)).collect()} == {"und"}
    assert with_language(docs.limit(0), docs).count() == 0


def test_sample_counts_only_texts_with_letters(spark):
    rows = [(n, "12 34", "en") for n in range(3000)] + [(5000 + n, f"word {n}", "en") for n in range(6)] + [(9000, "mot", "fr")]
    texts, languages = labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents=10)
    assert languages.count("en") == 6 and languages.count("fr") == 1 and "12 34" not in texts
