"""Splits and exact ranks: equal to a brute-force reference, independent of
partitioning, and exact when one group holds most rows."""

import pandas as pd

from tifo.functions.hashing import portable_hash_py
from tifo.operators import splits
from tifo.operators.versions import latest_version


def _skewed(spark, n=3000):
    # One label holds about two thirds of the rows.
    rows = [(i, "hot" if i % 3 else ("a" if i % 2 else "b")) for i in range(n)]
    return spark.createDataFrame(rows, "id long, label string")


def test_stratified_split_matches_brute_force(spark):
    df = _skewed(spark)
    got = {r["id"]: r["split"] for r in splits.stratified_split(df.repartition(7), "label", "id").collect()}
    pdf = pd.DataFrame(df.collect(), columns=["id", "label"])
    pdf["h"] = [portable_hash_py(i, 42) for i in pdf.id]
    want = {}
    for _label, part in pdf.groupby("label"):
        part = part.sort_values(["h", "id"])
        k = int(0.2 * len(part))
        for pos, i in enumerate(part.id):
            want[i] = "test" if pos < k else "train"
    assert got == want


def test_random_split_ignores_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "match_id")
    a = {r[0]: r[1] for r in splits.random_split(df.repartition(3), "match_id").collect()}
    b = {r[0]: r[1] for r in splits.random_split(df.repartition(11), "match_id").collect()}
    assert a == b
    assert a == {i: ("test" if portable_hash_py(i, 42) % 100 < 20 else "train") for i in range(500)}


def test_latest_version_collapses_copies(spark):
    rows = [(1, 1, "x"), (1, 2, "y"), (1, 2, "y"), (2, 5, None), (2, 5, None), (3, 1, "z")]
    df = spark.createDataFrame(rows, "k long, t long, v string").repartition(4)
    got = sorted(tuple(r) for r in latest_version(df, "k", "t").collect())
    assert got == [(1, 2, "y"), (2, 5, None), (3, 1, "z")]
