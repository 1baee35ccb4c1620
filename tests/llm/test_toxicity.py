"""Toxicity by held-out labels; the runs against all runs of short sequences."""

import random
import zlib

import numpy as np

from tests.conftest import tables
from tifo.llm.tables import read_table
from tifo.llm.toxicity import combined_chance, document_toxicity, learned, maximal_runs, posterior, with_toxicity


def test_held_out_labels(spark):
    root = tables("sf0.1")
    labels = dict(read_table(spark, root, "labels").where("toxic is not null").select("doc_id", "toxic").collect())
    found = document_toxicity(spark, root).collect()
    assert len(found) == read_table(spark, root, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and r["predicted"] == (r["score"] >= 0.3) for r in found)
    unseen = [(r["score"], r["predicted"], labels[r["doc_id"]]) for r in found if r["held_out"] and r["doc_id"] in labels]
    toxic, clean = ([(s, p) for s, p, label in unseen if label == kind] for kind in (1, 0))
    assert np.mean([p for _, p in toxic]) > 0.75 and np.mean([p for _, p in clean]) < 0.01
    assert np.mean([(a > b) + (a == b) / 2 for a, _ in toxic for b, _ in clean]) > 0.95


def all_maximal_runs(scores):
    """Runs by definition: the best one, then those to its left and right."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans:
        return []
    total, _, a, b = max((sum(scores[a:b]), a - b, a, b) for a, b in spans)
    return all_maximal_runs(scores[:a]) + [(total, a, b)] + [(s, b + c, b + d) for s, c, d in all_maximal_runs(scores[b:])] if total > 0 else []


def test_maximal_runs():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.standard_normal(rng.integers(0, 14))  # no two runs score the same
        found, expected = maximal_runs(scores), all_maximal_runs(list(scores))
        assert [r[1:] for r in found] == [r[1:] for r in expected] and np.allclose([r[0] for r in found], [r[0] for r in expected])


def test_scores_rise_with_evidence():
    assert combined_chance([]) == 1 and combined_chance([9.0]) < combined_chance([5.0]) < combined_chance([1.0]) <= 1
    assert combined_chance([5.0, 5.0]) < combined_chance([5.0])
    scores = [posterior(p, 0.1) for p in np.linspace(0, 1, 50)]
    assert scores == sorted(scores, reverse=True) and scores[0] > 0.99 and scores[-1] == 0


def test_odd_rows(spark):
    rng, calm = random.Random(2), "boat sail north calm water bake bread drink tea noon new road lead over hill by day at sea we go and see it".split()
    made = [(n, " ".join(rng.choices(calm, k=12)) + (" you vilefool" if n % 5 == 0 else ""), int(n % 5 == 0)) for n in range(300)]
    docs = spark.createDataFrame([(n, text, "x") for n, text, _ in made] + [(1, made[1][1], "x"), (None, None, None), (900, "", "y"), (901, "?", "y"), (902, "calm water " * 50_000 + "vilefools", "y")],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(n, toxic, "z") for n, _, toxic in made] + [(None, 1, "z"), (5, None, "z")], "doc_id long, toxic int, text string")
    found = with_toxicity(docs, learned(docs, labels)).collect()
    assert len(found) == docs.count() and found[0]["toxic_passages"][-1]["end"] == len(made[0][1].split())
    assert {r["doc_id"] for r in found if r["toxicity"] >= 0.3} == {n for n, _, toxic in made if toxic}
    assert all(r["toxicity"] == 0 and r["toxic_passages"] == [] for r in found if r["doc_id"] in (None, 900, 901))
    for fewer in (labels.limit(0), labels.where("toxic = 0")):
        assert learned(docs, fewer) is None
    assert {r["toxicity"] for r in with_toxicity(docs, None).collect()} == {0.0}
    assert with_toxicity(docs.limit(0), learned(docs, labels)).count() == 0
