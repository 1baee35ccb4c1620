"""Token counts against trying every segmentation."""

import random

from tests.conftest import tables
from tifo.llm.tables import read_table
from tifo.llm.token_counts import UNKNOWN_PENALTY, Vocabulary, document_tokens, piece_scores, with_token_counts

SCORES = {"▁": -3.0, "a": -2.0, "b": -2.5, "▁a": -2.2, "ab": -3.1, "ba": -3.0, "▁ab": -4.0, "aba": -4.1, "é": -5.0, "bbb": -4.0, "😀a": -1.0}


def every_segmentation(word):
    """Best (score, minus tokens) over all ways to cut a word."""
    if not word:
        return 0.0, 0
    worst = min(SCORES.values()) - UNKNOWN_PENALTY
    ways = []
    for size in range(1, len(word) + 1):
        score = SCORES.get(word[:size], worst if size == 1 else None)
        if score is not None:
            rest = every_segmentation(word[size:])
            ways.append((round(score + rest[0], 6), rest[1] - 1))
    return max(ways)


def test_counts_equal_every_segmentation():
    rng = random.Random(3)
    words = sorted({"▁" + "".join(rng.choice("aabbé😀z") for _ in range(rng.randint(0, 9))) for _ in range(400)})
    vocabulary = Vocabulary(SCORES)
    assert vocabulary.count(words).tolist() == [-every_segmentation(w)[1] for w in words]
    assert [vocabulary.count_long(w) for w in words] == vocabulary.count(words).tolist()
    assert vocabulary.count([]).tolist() == [] and vocabulary.count(["a" * 1000, "a"]).tolist() == [1000, 1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "ab  ab\nzz", 7), (2, None, 7), (None, "", 7), (1, "ab  ab\nzz", 7)], "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, with_token_counts(docs, SCORES).select("n_pretokens", "n_tokens").collect()))
    assert found == [(0, 0), (0, 0), (3, 5), (3, 5)]
    assert with_token_counts(docs.limit(0), SCORES).count() == 0


def test_every_document(spark):
    words = {r["doc_id"]: len((r["text"] or "").split()) for r in read_table(spark, tables("sf0.01"), "documents").collect()}
    found = document_tokens(spark, tables("sf0.01")).collect()
    assert {r["doc_id"]: r["n_pretokens"] for r in found} == words and all(r["n_tokens"] >= r["n_pretokens"] for r in found)


def test_pieces_are_ranked():
    import os

    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(scores) > 30_000 and "<s>" not in scores and scores["▁the"] > scores["▁there"]
