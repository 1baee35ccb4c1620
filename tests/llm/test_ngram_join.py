"""The n-gram join against comparing every pair of documents."""

import random
import re

import pytest

from tifo.llm.components import connected_components
from tifo.llm.ngram_join import near_duplicate_sets, without_near_duplicates

SCHEMA = "doc_id long, text string, key string, member long"


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(d, len(s), find(d)) for d, s in sets.items()}


def variants(seed):
    """Made-up texts: bases of many lengths with edited copies around the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "one two"), (7, "two one")]
    for length in (4, 5, 7, 9, 12, 16, 25, 40, 70, 130, 300, 900):
        base = rng.choices(vocabulary, k=length)
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
            rows.append((len(rows) + 1, " ".join(copy)))
    return rows


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, words, percent):
    rows = variants(words)
    df = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    found = {tuple(r) for r in near_duplicate_sets(df, words, percent).collect()}
    assert found == brute_force(rows, words, percent)


def test_odd_rows(spark):
    text = " ".join(f"a{i}" for i in range(60))
    rows = [(None, text, None, 1), (3, text, None, 2), (3, text, None, 2), (9, text.upper(), None, 3), (5, None, None, 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = sorted((tuple(r) for r in near_duplicate_sets(df).collect()), key=str)
    assert found == sorted([(None, 56, None), (3, 56, 3), (3, 56, 3), (9, 56, 3), (5, 0, 5)], key=str)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "3", "5", "None"]
    assert near_duplicate_sets(df.where("doc_id = 0")).count() == 0


def test_components_of_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 199)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{n: 100 for n in range(101, 160)}, 200: 199}


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_sets_of_all_size_ratios(spark, percent):
    # Parts of a text are linked to it however much shorter they are, as long as the percentage holds.
    rng = random.Random(percent)
    rows = []
    for length in (6, 10, 17, 33, 90):
        base = [f"v{rng.randrange(10 ** 6)}" for _ in range(length)]
        rows += [(len(rows) + n, " ".join(base[:max(1, round(length * part))])) for n, part in enumerate((1, 0.9, 0.86, 0.81, 0.7, 0.6, 0.54, 0.45))]
    docs = spark.createDataFrame([(d, t, "k", 0) for d, t in rows], SCHEMA)
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicate_sets(docs, 1, percent).collect()}
    assert found == brute_force(rows, 1, percent)


def test_unrelated_short_texts_share_no_bucket():
    import numpy as np

    from tifo.llm.ngram_join import band_edges, index_rows, plan_bands

    rng, edges = np.random.default_rng(1), band_edges(20)
    bands = plan_bands(edges, {edges.index(7): 4000}, 85)
    keys = [key for _ in range(4000) for part, _ in index_rows(np.sort(rng.integers(0, 1 << 63, 7, dtype=np.uint64)), edges, bands, 85) for key in part]
    assert len(set(keys)) == len(keys) == 4000 * 8  # the set and its seven neighbours
