"""Generic readers and relational operators on small rows built here."""

import os

from pyspark.sql import functions as F

from tifo.operators import relational
from tifo.sources import readers


def test_csv_scan_parses_dates(spark, scratch):
    path = os.path.join(scratch, "orders.csv")
    with open(path, "w") as fh:
        fh.write("id,placed,amount\n1,2024-01-05,10.5\n2,2024-02-01,\n")
    df = readers.csv_scan(spark, path, dates=["placed", "absent"])
    rows = df.orderBy("id").collect()
    assert str(rows[0]["placed"]) == "2024-01-05" and rows[1]["amount"] is None
    assert dict(df.dtypes)["placed"] == "date"


def test_table_scan_any_case_and_sql_extract(spark, scratch):
    spark.createDataFrame([(1, "2024-01-02 10:00:00")], "ID int, Seen string").createOrReplaceTempView("MixedCase")
    df = readers.table_scan(spark, "mixedcase", dates=["SEEN", "missing"])
    assert df.columns == ["id", "seen"] and dict(df.dtypes)["seen"] == "timestamp"
    out = readers.sql_extract(spark, "SELECT id FROM MixedCase WHERE id = :k", {"k": 1}).collect()
    assert [r["id"] for r in out] == [1]


def test_json_column_scan_reads_every_row(spark):
    df = spark.createDataFrame([(1, '{"arimax": {"MAE": 3.4, "RMSE": 4.1}, "prophet": {"MAE": 5.6}}'),
                                (2, '{"bsm": {"MAE": 5.3}}'), (3, "not json")], "run int, doc string")
    got = sorted(tuple(r) for r in readers.json_column_scan(df, "doc", ["run"]).collect())
    assert got == [(1, "arimax", "MAE", 3.4), (1, "arimax", "RMSE", 4.1), (1, "prophet", "MAE", 5.6),
                   (2, "bsm", "MAE", 5.3)]


def test_manifest_ingest_reports_missing(spark, scratch):
    with open(os.path.join(scratch, "Attendance.csv"), "w") as fh:
        fh.write("a,b\n1,2\n3,4\n")
    report = {r["table_name"]: (r["rows_loaded"], r["status"]) for r in readers.manifest_ingest(
        spark, scratch, ["Attendance.csv", "Fatigue.csv"], "test_features", os.path.join(scratch, "ns")).collect()}
    assert report == {"attendance": (2, "loaded"), "fatigue": (0, "not_found")}


def test_lookup_first_and_fallback(spark):
    facts = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string")
    dim = spark.createDataFrame([(1, 2, "second"), (1, 1, "first"), (2, 5, "only")], "k int, pos int, label string")
    got = {r["k"]: r["label"] for r in relational.lookup_first(facts, dim, "k", ["pos"]).collect()}
    assert got == {1: "first", 2: "only", 3: None}
    rows = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (2, 0)], "team int, home int")
    kept = relational.filter_with_fallback(rows, F.col("home") == 1, ["team"]).groupBy("team").count()
    assert {r["team"]: r["count"] for r in kept.collect()} == {1: 1, 2: 2}


def test_peak_row_sample_and_series_index(spark):
    df = spark.createDataFrame([(1, -30, 5.0), (1, -15, 5.0), (1, 0, 1.0), (2, 0, 2.0)], "m int, slot int, v double")
    got = {r["m"]: r["slot"] for r in relational.peak_row(df, "v", "slot", ["m"]).collect()}
    assert got == {1: -30, 2: 0}
    ids = spark.range(100).withColumn("g", F.col("id") % 3)
    sample = relational.sample_n(ids, 10, "id", 42, ["g"])
    assert {r["g"]: r["count"] for r in sample.groupBy("g").count().collect()} == {0: 10, 1: 10, 2: 10}
    again = relational.sample_n(ids.repartition(7), 10, "id", 42, ["g"])
    assert sorted(sample.collect()) == sorted(again.collect())
    steps = relational.series_index(df, ["slot"], ["m"]).where("m = 1").orderBy("slot").collect()
    assert [r["step"] for r in steps] == [0, 1, 2]
