"""Targets against plain water filling; copies against their bounds."""

from tests.conftest import tables
from tifo.llm.mixing import document_mix, mixed, source_targets, with_copies
from tifo.llm.tables import read_table


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(most * sizes[s] for s in capped)
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return {s: target.get(s, most * sizes[s]) for s in names}
        capped |= over


def test_targets(spark):
    sizes = {None: 40, "a": 1, "B": 900, "é": 30, "z": 500, "": 7, "b": 0}
    found = {r[0]: r[2] for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    expected = plain_targets(sizes)
    assert set(found) == set(expected) and all(abs(found[s] - expected[s]) < 1e-6 * 1478 for s in expected)


def test_mix_of_documents(spark):
    rows = document_mix(spark, tables("sf0.1")).collect()
    assert len(rows) == 10000 and rows == document_mix(spark, tables("sf0.1")).collect()
    targets, taken = {r["source"]: r["target"] for r in rows}, dict.fromkeys({r["source"] for r in rows}, 0)
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1
    assert all(abs(taken[s] - targets[s]) < 0.03 * targets[s] for s in targets)


def test_odd_rows(spark):
    rows = [(1, "a b", None, 5, "x"), (1, "a b", None, 5, "x"), (None, None, "s", 6, "y"), (3, "", "t", 7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, copy string")
    assert sum(r["copies"] * r["size"] for r in with_copies(df).collect()) == 4
    assert mixed(df).columns == df.columns and mixed(df.limit(0)).count() == 0
    assert len(mixed(read_table(spark, tables("odd"), "documents")).columns) == 6
