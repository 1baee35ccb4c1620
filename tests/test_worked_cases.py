"""Worked cases for the decision and window operators, built from small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tifo.functions.bands import FATIGUE_PAGE, MOOD, band
from tifo.functions.text import keyword_classify, name_key
from tifo.functions.weather import weather_class
from tifo.operators.encoding import LabelCodes
from tifo.plans import crowd, matchstats, mood


def test_weather_class_examples(spark):
    rows = [(61, 0.0, None), (60, 0.0, None), (30, 4.0, None), (11, 5.0, None), (10, 5.0, None),
            (None, None, None), (0, 20.0, "nublado"), (0, 20.0, "Nublado")]
    df = spark.createDataFrame(rows, "rain int, temp double, cond string")
    got = [r[0] for r in df.select(weather_class(F.col("rain"), F.col("temp"), F.col("cond"))).collect()]
    assert got == ["heavy_rain", "rain", "extreme_cold", "cloudy", "clear", "cloudy", "cloudy", "clear"]


def test_band_edges_go_up(spark):
    df = spark.createDataFrame([(34.9,), (35.0,), (55.0,), (75.0,), (None,)], "x double")
    got = [r[0] for r in df.select(band(F.col("x"), *FATIGUE_PAGE)).collect()]
    assert got == ["optimal", "moderate", "high", "critical", None]


def test_mood_example(spark):
    df = spark.createDataFrame([(1, e, 0.5) for e in ["Happy", "Neutral", "Angry", "Surprise"]],
                               "match_id int, emotion string, confidence double")
    out = mood.mood_aggregates(df, ["match_id"]).first()
    assert out["mood"] == 60 and out["band"] == "high"
    assert band(F.lit(60.0), *MOOD) is not None


def test_competition_keywords_and_name_keys(spark):
    df = spark.createDataFrame([("Champions Continental",), ("Copa Regional",), ("Supercopa",),
                                ("copa regional ",), ("Liga Nacional",)], "c string")
    got = [r[0] for r in df.select(keyword_classify(F.col("c"))).collect()]
    assert got == ["Champions", "Copa", "Super", "Liga", "Liga"]
    names = spark.createDataFrame([("Real Pradal FC",), ("Club Junol Balompié",), ("Atlético Salpra",)], "n string")
    assert [r[0] for r in names.select(name_key(F.col("n"))).collect()] == ["Pradal", "Junol", "Salpra"]


def test_label_codes_unseen_minus_one(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",)], "v string")
    codes = LabelCodes.fit(train, ["v"])
    apply = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "v string")
    got = {r["v"]: r["v_code"] for r in codes.transform(apply).collect()}
    assert got == {"a": 0, "c": 2, "z": -1, None: -1}


def test_recent_form_example(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(days=i), "home", 7, r) for i, r in enumerate(["win", "draw", "win", "loss"])]
    df = spark.createDataFrame(rows, "match_id long, kickoff_at timestamp, side string, team_id int, result string")
    got = matchstats.recent_form(df).orderBy("match_id").collect()
    assert got[0]["win_share"] == 0.6 and got[0]["points"] == 0 and got[0]["n_prev"] == 0
    assert got[3]["win_share"] == 0.67 and got[3]["points"] == 7


def test_zone_staffing_example(spark):
    rows = [(1, 1, "retail", 4.0, 4.2, c) for c in (4, 5, 6)]
    df = spark.createDataFrame(rows, "match_id long, gate_id int, zone string, lambda double, staff_pred double, c int")
    got = crowd.staffing(df).orderBy("c").collect()
    assert [r["ideal"] for r in got] == [5, 5, 5]
    assert [r["wait_min"] for r in got] == [3.2, 1.0, None]
    assert [r["queue"] for r in got] == [16, 8, 8]


def test_staffing_balance_example(spark):
    rows = []
    for m, roster in enumerate((15, 16, 24, 25)):
        cs = [roster // 4 + (1 if i < roster % 4 else 0) for i in range(4)]
        rows += [(m, 4.2, c) for c in cs]
    df = spark.createDataFrame(rows, "match_id long, staff_pred double, c int")
    got = {r["match_id"]: (r["required"], r["status"]) for r in crowd.balance(df).collect()}
    assert got == {0: (16, "deficit"), 1: (16, "balanced"), 2: (16, "balanced"), 3: (16, "waste")}


def test_required_staff_is_exact_whatever_the_summation_order(spark):
    # 2,500 one-person turnstile rows: each needs 1/15 × 0.06 = 0.004 staff,
    # 10 in total; a running double sum of 0.004 gives 9.99999999999934.
    rows = (spark.range(2500).select(F.lit(1).cast("long").alias("match_id"), F.lit("turnstiles").alias("zone"),
                                     F.lit(1).cast("long").alias("people"))
            .withColumn("lambda", F.col("people") / 15))
    got = crowd.balance(crowd.with_staff(rows).repartition(7)).collect()
    assert [(r["required"], r["rostered"]) for r in got] == [(10, 2500)]
