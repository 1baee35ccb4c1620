"""Model bundles: a stored model scores the same after reloading, scoring
rejects inputs without the stored features, and the catalogue lists it.

The fits here use a handful of trees: they test storage and scoring, not
the accuracy of the full-size learners."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tifo.plans import models
from tifo.sources import bundles


def test_bundle_round_trip_and_catalog(spark):
    root = tables("sf0.1")
    scored, model = models.train_attendance(spark, root, models.Boosting(5, 3, 0.3))
    path = f"{models.models_root(spark, root)}/attendance"
    loaded, manifest = bundles.load_bundle(spark, path)
    assert manifest["features"] == models.ATTENDANCE_FEATURES
    assert manifest["encoders"]["class"] == sorted(manifest["encoders"]["class"])
    rows = models.attendance_rows(spark, root).select("match_id", "capacity", "class", *models.ATTENDANCE_TERMS)
    a = {r["match_id"]: r["prediction"] for r in models.score_with_bundle(rows, model, manifest).collect()}
    b = {r["match_id"]: r["prediction"] for r in models.score_with_bundle(rows, loaded, manifest).collect()}
    assert a == b and len(a) > 0
    with pytest.raises(ValueError):
        models.score_with_bundle(rows.drop("price"), loaded, manifest)
    cat = {r["model_name"]: r for r in bundles.catalog(spark, models.models_root(spark, root)).collect()}
    assert cat["attendance"]["n_features"] == len(models.ATTENDANCE_FEATURES)
    assert cat["attendance"]["size_bytes"] > 0


def test_batch_score_is_bounded(spark):
    root = tables("sf0.1")
    out = models.batch_score(spark, root).collect()
    assert len(out) > 0
    assert all(0 <= r["prediction"] and 0 <= r["occupancy_pct"] <= 100 for r in out)


def test_bounded_attendance_truncates(spark):
    df = spark.createDataFrame([(-5.0, 100), (50.9, 100), (150.0, 100), (None, 100)], "p double, c int")
    got = [r[0] for r in df.select(models.bounded_attendance(F.col("p"), F.col("c"))).collect()]
    assert got == [0, 50, 100, None]


def test_training_rows_follow_the_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(models, "FEW_ROWS", 100)
    for rows, before, expected in ((90, 8, 1), (5_000, 1, cores), (5_000, 40, cores), (150, 8, 2)):
        found = models.training_rows(spark.range(0, rows, 1, before))
        assert found.rdd.getNumPartitions() == expected and found.count() == rows


def test_forests_grow_in_lots(spark, monkeypatch):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    rows = spark.range(400).select("id", (F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 20 >= 10).cast("double").alias("y"))
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    fitted = []
    for kind in (RandomForestClassifier, RandomForestRegressor):
        fit = kind._fit
        monkeypatch.setattr(kind, "_fit", lambda self, df, fit=fit: fitted.append(self.getNumTrees()) or fit(self, df))
    monkeypatch.setattr(models, "ROWS_IN_TREES", 1200)
    for kind in (RandomForestClassifier, RandomForestRegressor):
        found = models.fit_and_predict(kind(labelCol="y", numTrees=8, seed=1), rows, rows)
        assert [round(r["prediction"]) == r["y"] for r in found.collect()] == [True] * 400
    assert fitted == [3, 3, 2] * 2


def test_arrival_models_keep_the_node_of_each_row(spark, monkeypatch):
    learners, whole = [], models.pipeline
    monkeypatch.setattr(models, "pipeline", lambda features, learner: learners.append(learner) or whole(features, learner))
    models.arrival_rate_model(spark, tables("sf0.001"))
    assert len(learners) == 4 and all(learner.getCacheNodeIds() for learner in learners)


def test_alike_cells_stand_for_all(spark):
    same = [F.lit(1.0).alias(c) for c in models.ARRIVAL_FEATURES[1:]]
    cells = spark.range(1000).select(F.when(F.col("id") < 800, "train").otherwise("test").alias("split"), F.col("id").alias("match_id"),
                                     (F.col("id") % 2).cast("double").alias("slot"), *same, (F.col("id") % 5).cast("double").alias("lambda"))
    cells = cells.withColumn("staff", F.col("lambda") * 2)
    found = models.alike_cells(cells).cache()
    train, test = found.where("split = 'train'"), found.where("split = 'test'")
    assert train.count() <= 2 * models.ALIKE_SHARES and test.count() == 10
    assert train.agg(F.sum("cells"), F.sum(F.col("cells") * F.col("lambda"))).first() == pytest.approx((800, 1600))
    expected = cells.where("split = 'test'").agg(*models.metric_aggs("lambda", "slot")[1:]).first()
    assert test.agg(*models.weighted_metrics("lambda", "slot", "cells")).first() == pytest.approx(expected)


def test_sync_plan_lists_missing_and_small_files(spark, scratch):
    import os

    src, dst = os.path.join(scratch, "shared"), os.path.join(scratch, "local")
    for rel, size in (("a/model/x.bin", 500), ("a/manifest/m.json", 300), ("b/model/y.bin", 50)):
        os.makedirs(os.path.dirname(os.path.join(src, rel)), exist_ok=True)
        with open(os.path.join(src, rel), "wb") as fh:
            fh.write(b"0" * size)
    for rel, size in (("a/model/x.bin", 500), ("a/manifest/m.json", 100)):
        os.makedirs(os.path.dirname(os.path.join(dst, rel)), exist_ok=True)
        with open(os.path.join(dst, rel), "wb") as fh:
            fh.write(b"0" * size)
    got = {r["relative_path"]: r["reason"] for r in bundles.sync_plan(spark, src, dst).collect()}
    assert got == {"a/manifest/m.json": "too_small", "b/model/y.bin": "missing"}
    everything = {r["relative_path"] for r in bundles.sync_plan(spark, src, os.path.join(scratch, "none")).collect()}
    assert everything == {"a/model/x.bin", "a/manifest/m.json", "b/model/y.bin"}
