"""Predictive models on MLlib: training, evaluation, stored bundles and
batch scoring.

Fits run as Spark ML pipelines (mean imputation, vector assembly, learner):
executors aggregate split statistics and the driver holds only the model.
Independent fits (folds, contenders, one model per class or category) are
submitted from parallel threads, as ``CrossValidator(parallelism=...)`` does,
so small fits share the cluster instead of queueing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import KICKOFF_SLOTS, snap_slot
from ..functions.hashing import portable_hash
from ..functions.timeparts import utc_date, utc_hour
from ..operators import splits
from ..operators.encoding import LabelCodes
from ..session import run_path, shared_dir
from ..sources import bundles
from ..sources.tables import Tables
from . import crowd, econometrics, matchstats, players as player_jobs, retail
from .matchdata import ATTENDANCE_TERMS, competition_class, current_matches, with_attendance_terms


@dataclass(frozen=True)
class Boosting:
    """Boosted-tree settings: trees, depth, learning rate, row and column
    sampling, and the minimum rows per leaf."""
    trees: int
    depth: int
    rate: float
    subsample: float = 0.8
    colsample: float = 0.8
    min_rows: int = 1
    seed: int = 42


ATTENDANCE_BOOST = Boosting(400, 6, 0.08, min_rows=3)
FATIGUE_BOOST = Boosting(500, 7, 0.05, min_rows=5)
PLAYER_VALUE_BOOST = Boosting(600, 7, 0.05, min_rows=5)
SALES_BOOST = Boosting(500, 6, 0.05, min_rows=3)
OUTCOME_BOOST = Boosting(500, 6, 0.05, min_rows=5)
DEMAND_BOOST = Boosting(300, 6, 0.08, min_rows=3)
LAG_BOOST = Boosting(100, 4, 0.1, subsample=1.0, colsample=1.0)
MAX_TREE_DEPTH = 30  # the deepest tree MLlib grows; stands in for "unlimited"
# Deep trees and forests keep the node that each row has reached. Otherwise every level
# sends the trees grown so far to all tasks and leads each row through them again.
DEEP = {"cacheNodeIds": True}


def boosted_regressor(label: str, spec: Boosting) -> GBTRegressor:
    return GBTRegressor(labelCol=label, featuresCol="features", predictionCol="prediction",
                        maxIter=spec.trees, maxDepth=spec.depth, stepSize=spec.rate,
                        subsamplingRate=spec.subsample, featureSubsetStrategy=str(spec.colsample),
                        minInstancesPerNode=spec.min_rows, seed=spec.seed, lossType="squared")


def preparation(features: list[str]) -> list:
    """Mean imputation of numeric features and their assembly."""
    filled = [f"{c}__f" for c in features]
    return [Imputer(inputCols=features, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="features", handleInvalid="keep")]


def pipeline(features: list[str], learner) -> Pipeline:
    """Preparation, then the learner."""
    return Pipeline(stages=[*preparation(features), learner])


def as_doubles(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def kickoff_slot() -> Column:
    """Hour of the kick-off slot nearest to ``kickoff_at``."""
    return F.substring(snap_slot(utc_hour("kickoff_at")), 1, 2).cast("int")


def in_parallel(tasks, workers: int | None = None):
    """Run independent fitting callables from parallel driver threads."""
    with ThreadPoolExecutor(max_workers=workers or len(tasks) or 1) as pool:
        return list(pool.map(lambda task: task(), tasks))


# Rows that are worth a task of their own, and the most that one task takes.
FEW_ROWS, MANY_ROWS = 25_000, 1_000_000


def training_rows(df: DataFrame) -> DataFrame:
    """Cache the rows models are fitted and scored on, in as many partitions as
    there are cores: fewer for small tables, more only for very large ones.

    Boosting runs several small jobs per tree, and every task of each sends its
    figures to the driver. So their number follows the cores, not the rows.
    """
    df = df.cache()
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    target = max(1, min(-(-rows // FEW_ROWS), cores), -(-rows // MANY_ROWS))
    now = df.rdd.getNumPartitions()
    return df.coalesce(target) if target < now else df.repartition(target) if target > now else df


# Trees without a depth limit have a node for nearly every row. This many rows of
# all the trees that grow together fit into the driver.
ROWS_IN_TREES = 250_000


def fit_and_predict(learner, train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of ``learner`` fitted on ``train``.

    The trees of a forest do not depend on each other. On many rows they are grown a
    few at a time, and each lot is dropped once its votes are added to the rows."""
    forest = isinstance(learner, (RandomForestClassifier, RandomForestRegressor))
    trees = learner.getNumTrees() if forest else 0
    lot = max(1, ROWS_IN_TREES // max(1, train.count())) if forest else 1
    if lot >= trees:
        return learner.fit(train).transform(rows)
    shared_dir(rows.sparkSession)
    classifier = isinstance(learner, RandomForestClassifier)
    for first in range(0, trees, lot):
        size = min(lot, trees - first)
        found = learner.copy({learner.numTrees: size, learner.seed: learner.getSeed() + first}).fit(train).transform(rows)
        votes = vector_to_array("rawPrediction") if classifier else F.array(F.col("prediction") * size)
        if first:
            votes = F.zip_with("votes", votes, lambda a, b: a + b)
        rows = found.withColumn("votes", votes).drop("prediction", "rawPrediction", "probability").checkpoint()
    called = F.array_position("votes", F.array_max("votes")) - 1.0 if classifier else F.col("votes")[0] / trees
    return rows.withColumn("prediction", called).drop("votes")


def metric_aggs(label: str, pred: str) -> list[Column]:
    res = F.col(label) - F.col(pred)
    return [F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(res)).alias("mae"),
            F.sqrt(F.avg(res * res)).alias("rmse"),
            (1 - F.try_divide(F.sum(res * res), F.var_pop(label) * F.count(F.lit(1)))).alias("r2")]


def models_root(spark: SparkSession, root: str) -> str:
    return run_path(spark, root, "models")


def stored(spark: SparkSession, root: str, names: list[str], train) -> list[tuple[PipelineModel, dict]]:
    """The stored bundles ``names``; ``train`` is called first if one is missing."""
    paths = [f"{models_root(spark, root)}/{name}" for name in names]
    if not all(bundles.bundle_exists(spark, path) for path in paths):
        train()
    return [bundles.load_bundle(spark, path) for path in paths]


def filled_features(train: DataFrame, rows: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables with features as doubles, and 0 for a feature that no training row has: it has no mean to impute."""
    train, rows = as_doubles(train, features), as_doubles(rows, features)
    counts = train.agg(*[F.count(c).alias(c) for c in features]).first()
    unknown = {c: 0.0 for c in features if not counts[c]}
    return (train.fillna(unknown), rows.fillna(unknown)) if unknown else (train, rows)


# ------------------------------------------------------------- attendance model

ATTENDANCE_FEATURES = [*ATTENDANCE_TERMS, "capacity", "class_code"]


def attendance_rows(spark: SparkSession, root: str, status: str = "FINISHED") -> DataFrame:
    t = Tables(spark, root)
    cur = current_matches(t.matches).where(F.col("status") == status)
    if status == "FINISHED":
        cur = cur.where(F.col("attendance").isNotNull())
    rows = with_attendance_terms(cur).join(F.broadcast(t.venues.select("venue_id", "capacity")), "venue_id")
    return rows.withColumn("class", competition_class()).withColumn(
        "attendance", F.col("attendance").cast("double"))


def bounded_attendance(pred: Column, capacity: Column) -> Column:
    """Clip to [0, capacity] and truncate to whole people; null stays null."""
    clipped = F.floor(F.least(F.greatest(pred, F.lit(0.0)), capacity.cast("double"))).cast("long")
    return F.when(pred.isNotNull(), clipped)


def _encode_class(train: DataFrame, rows: DataFrame) -> tuple[DataFrame, LabelCodes]:
    codes = LabelCodes.fit(train, ["class"])
    return codes.transform(rows), codes


def train_attendance(spark: SparkSession, root: str, spec: Boosting = ATTENDANCE_BOOST):
    """Fit the boosted attendance model on the random-split train rows and
    store it; returns (scored rows with split, model, manifest encoders)."""
    rows = splits.random_split(attendance_rows(spark, root), "match_id")
    rows, codes = _encode_class(rows.where(F.col("split") == "train"), rows)
    rows = training_rows(as_doubles(rows, ATTENDANCE_FEATURES))
    model = pipeline(ATTENDANCE_FEATURES, boosted_regressor("attendance", spec)).fit(
        rows.where(F.col("split") == "train"))
    classes = {r["column"]: r["classes"] for r in codes.classes().collect()}
    bundles.save_bundle(spark, f"{models_root(spark, root)}/attendance", model, "attendance",
                        "attendance", ATTENDANCE_FEATURES, classes,
                        {"learner": "gbt", "trees": spec.trees, "depth": spec.depth, "rate": spec.rate,
                         "bounds": [0, "capacity"], "rounding": "truncate"})
    scored = model.transform(rows).withColumn("prediction", bounded_attendance(
        F.col("prediction"), F.col("capacity")).cast("double"))
    return scored, model


def attendance_model(spark: SparkSession, root: str, gap_limit: float = 0.10) -> DataFrame:
    """Train the boosted attendance model on an 80/20 split, store it, and
    report n, MAE, RMSE and R² per split with an overfit flag."""
    scored, _model = train_attendance(spark, root)
    per = scored.groupBy("split").agg(*metric_aggs("attendance", "prediction"))
    r2 = per.groupBy().agg(F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("_tr"),
                           F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("_te"))
    # r2 is one row (a global aggregate), joined to the per-split rows on a constant key.
    out = per.withColumn("_one", F.lit(1)).join(F.broadcast(r2.withColumn("_one", F.lit(1))), "_one")
    return out.select("split", "n", "mae", "rmse", "r2", ((F.col("_tr") - F.col("_te")) > gap_limit).alias("overfit"))


def _attendance_bundle(spark: SparkSession, root: str):
    path = f"{models_root(spark, root)}/attendance"
    if not bundles.bundle_exists(spark, path):
        train_attendance(spark, root)
    return bundles.load_bundle(spark, path)


def encoded(rows: DataFrame, encoders: dict[str, list[str]]) -> DataFrame:
    """``rows`` with the stored codes of each encoded column; unseen values get -1."""
    for col, classes in encoders.items():
        vocab = rows.sparkSession.createDataFrame([(col, v, i) for i, v in enumerate(classes)],
                                                  "column string, value string, code int")
        rows = LabelCodes(vocab, [col]).transform(rows)
    return rows


def score_with_bundle(rows: DataFrame, model: PipelineModel, manifest: dict) -> DataFrame:
    """Check, order and encode the feature columns a bundle expects, then
    score. A missing feature column fails; extra columns are dropped; values
    unseen by an encoder get -1."""
    out = encoded(rows, manifest.get("encoders") or {})
    missing = [f for f in manifest["features"] if f not in out.columns]
    if missing:
        raise ValueError(f"input lacks feature columns: {missing}")
    keep = [c for c in rows.columns if c not in manifest["features"]]
    ordered = as_doubles(out.select(*keep, *manifest["features"]), manifest["features"])
    return model.transform(ordered)


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Score scheduled matches with the stored attendance model: prediction
    clipped to [0, capacity] and truncated, and occupancy."""
    model, manifest = _attendance_bundle(spark, root)
    rows = attendance_rows(spark, root, "SCHEDULED").select("match_id", "capacity", "class",
                                                             *ATTENDANCE_TERMS)
    scored = score_with_bundle(rows, model, manifest)
    pred = bounded_attendance(F.col("prediction"), F.col("capacity"))
    return scored.select("match_id", pred.cast("int").alias("prediction"),
                         (100.0 * pred / F.col("capacity")).alias("occupancy_pct"))


def feature_importance(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """The ``k`` most important features of the stored attendance model."""
    model, manifest = _attendance_bundle(spark, root)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    rows = [(f, w / total) for f, w in zip(manifest["features"], weights)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window
    # Ranks the model's feature list (a few dozen rows), not data.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature", "importance")


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored model bundle: target, features, encoders and size."""
    _attendance_bundle(spark, root)
    return bundles.catalog(spark, models_root(spark, root))


def _prepared_attendance(spark: SparkSession, root: str) -> DataFrame:
    rows = splits.random_split(attendance_rows(spark, root), "match_id")
    rows, _codes = _encode_class(rows.where(F.col("split") == "train"), rows)
    return training_rows(as_doubles(rows, ATTENDANCE_FEATURES))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Linear, tree, forest and boosted attendance models on one split,
    ranked by test R²."""
    rows = _prepared_attendance(spark, root)
    # Imputation and assembly are fitted once; the learners share the cached vectors.
    prepared = Pipeline(stages=preparation(ATTENDANCE_FEATURES)).fit(rows.where(F.col("split") == "train"))
    vectors = prepared.transform(rows).select("split", "attendance", "features").cache()
    train, test = vectors.where(F.col("split") == "train"), vectors.where(F.col("split") == "test")
    learners = {
        "linear": LinearRegression(labelCol="attendance"),
        "tree": DecisionTreeRegressor(labelCol="attendance", maxDepth=MAX_TREE_DEPTH, seed=42, **DEEP),
        "forest": RandomForestRegressor(labelCol="attendance", numTrees=100, maxDepth=MAX_TREE_DEPTH,
                                        featureSubsetStrategy="all", seed=42, **DEEP),
        "boosted": boosted_regressor("attendance", ATTENDANCE_BOOST),
    }

    def task(name, learner):
        return lambda: fit_and_predict(learner, train, test).select(F.lit(name).alias("model"), "attendance", "prediction")

    parts = in_parallel([task(n, lr) for n, lr in learners.items()])
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    per = scored.groupBy("model").agg(*metric_aggs("attendance", "prediction"))
    from pyspark.sql import Window
    # Ranks one row per contender.
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model"))
    return per.select("model", "r2", "mae", F.row_number().over(w).cast("int").alias("rank"))


def cross_validate_attendance(spark: SparkSession, root: str, k: int = 5, seed: int = 7,
                              stable_below: float = 0.03) -> DataFrame:
    """Five-fold cross-validation of the boosted attendance learner: per-fold
    n, R² and MAE, then means with the population deviation of R²."""
    rows = splits.hash_folds(attendance_rows(spark, root), "match_id", k, seed)
    rows, _codes = _encode_class(rows, rows)
    rows = training_rows(as_doubles(rows, ATTENDANCE_FEATURES))

    def task(fold):
        def run():
            m = pipeline(ATTENDANCE_FEATURES, boosted_regressor("attendance", ATTENDANCE_BOOST)).fit(
                rows.where(F.col("fold") != fold))
            return m.transform(rows.where(F.col("fold") == fold)).select("fold", "attendance", "prediction")
        return run

    parts = in_parallel([task(f) for f in range(k)])
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    per = scored.groupBy("fold").agg(*metric_aggs("attendance", "prediction")).select(
        F.col("fold").cast("int"), "n", "r2", "mae")
    summary = per.agg(F.lit(-1).alias("fold"), F.sum("n").cast("long").alias("n"), F.avg("r2").alias("r2"),
                      F.avg("mae").alias("mae"), F.stddev_pop("r2").alias("std_r2"))
    summary = summary.withColumn("stable", F.col("std_r2") < stable_below)
    per = per.withColumn("std_r2", F.lit(None).cast("double")).withColumn("stable", F.lit(None).cast("boolean"))
    return per.unionByName(summary)


# --------------------------------------------------------------- match outcome

OUTCOME_CLASSES = ("win", "draw", "loss")
OUTCOME_FEATURES = ["home_share", "away_share", "home_points", "away_points", "home_value", "away_value",
                    "value_diff", "home_rank", "away_rank", "rank_diff", "class_code", "importance",
                    "stars_available"]


def outcome_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = matchstats._finished_with_result(spark, root)
    form = matchstats.team_recent_form(spark, root)
    wide = form.groupBy("match_id").agg(
        F.max(F.when(F.col("side") == "home", F.col("win_share"))).alias("home_share"),
        F.max(F.when(F.col("side") == "away", F.col("win_share"))).alias("away_share"),
        F.max(F.when(F.col("side") == "home", F.col("points"))).alias("home_points"),
        F.max(F.when(F.col("side") == "away", F.col("points"))).alias("away_points"))
    teams = F.broadcast(t.teams.select("team_id", "market_value_m", "league_rank"))
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("market_value_m").alias("home_value"),
                        F.col("league_rank").alias("home_rank"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("market_value_m").alias("away_value"),
                        F.col("league_rank").alias("away_rank"))
    rows = (base.join(wide, "match_id", "left").join(home, "home_team_id", "left").join(away, "away_team_id", "left")
            .withColumn("value_diff", F.col("home_value") - F.col("away_value"))
            .withColumn("rank_diff", F.col("home_rank") - F.col("away_rank"))
            .withColumn("class", competition_class()))
    return splits.stratified_split(rows, "label", "match_id")


def fit_outcome(train: DataFrame, features: list[str], spec: Boosting = OUTCOME_BOOST) -> dict[str, PipelineModel]:
    """One binary boosted model per class (fitted in parallel) on rows with ``label`` and double features."""
    train = train.withColumns({f"is_{c}": (F.col("label") == c).cast("double") for c in OUTCOME_CLASSES})

    def task(c):
        learner = GBTClassifier(labelCol=f"is_{c}", maxIter=spec.trees, maxDepth=spec.depth,
                                stepSize=spec.rate, subsamplingRate=spec.subsample,
                                featureSubsetStrategy=str(spec.colsample), minInstancesPerNode=spec.min_rows,
                                seed=spec.seed, predictionCol=f"pred_{c}")
        learner = learner.setProbabilityCol(f"p_{c}").setRawPredictionCol(f"raw_{c}")
        return lambda: (c, pipeline(features, learner).fit(train))

    return dict(in_parallel([task(c) for c in OUTCOME_CLASSES]))


def outcome_probabilities(fitted: dict[str, PipelineModel], rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` without the features, with the class probabilities (normalised to
    sum to 1), the likeliest class ``predicted`` and its probability ``confidence``."""
    out = rows
    for c, m in fitted.items():
        out = m.transform(out).withColumn(f"p_{c}", vector_to_array(f"p_{c}")[1]).drop(
            "features", f"raw_{c}", f"pred_{c}", *[f"{f}__f" for f in features])
    total = sum((F.col(f"p_{c}") for c in OUTCOME_CLASSES[1:]), F.col(f"p_{OUTCOME_CLASSES[0]}"))
    out = out.withColumns({f"prob_{c}": F.col(f"p_{c}") / total for c in OUTCOME_CLASSES})
    # Most likely class; a tie goes to the first of loss, draw, win.
    order = {"loss": 2, "draw": 1, "win": 0}
    best = F.array_max(F.array(*[F.struct(F.col(f"prob_{c}").alias("p"), F.lit(order[c]).alias("o"),
                                          F.lit(c).alias("c")) for c in OUTCOME_CLASSES]))
    return out.withColumn("predicted", best["c"]).withColumn("confidence", best["p"]).drop(
        *features, *[f"p_{c}" for c in OUTCOME_CLASSES])


def outcome_predictions(spark: SparkSession, root: str, spec: Boosting = OUTCOME_BOOST,
                        use_stored: bool = False) -> DataFrame:
    """Test rows of the outcome classifier: one binary boosted model per class
    (fitted in parallel), probabilities normalised to sum to 1. With
    ``use_stored``, models stored earlier in this run are not fitted again."""
    rows = outcome_rows(spark, root)
    rows, codes = _encode_class(rows.where(F.col("split") == "train"), rows)
    rows = training_rows(as_doubles(rows, OUTCOME_FEATURES))
    train = rows.where(F.col("split") == "train")

    base = f"{models_root(spark, root)}/match_outcome"
    if use_stored and all(bundles.bundle_exists(spark, f"{base}_{c}") for c in OUTCOME_CLASSES):
        fitted = {c: bundles.load_bundle(spark, f"{base}_{c}")[0] for c in OUTCOME_CLASSES}
    else:
        fitted = fit_outcome(train, OUTCOME_FEATURES, spec)
        classes = {r["column"]: r["classes"] for r in codes.classes().collect()}
        for c, m in fitted.items():
            bundles.save_bundle(spark, f"{base}_{c}", m, f"match_outcome_{c}", f"label={c}", OUTCOME_FEATURES,
                                {**classes, "label": sorted(OUTCOME_CLASSES)},
                                {"learner": "gbt_one_vs_rest", "trees": spec.trees})
    test = rows.where(F.col("split") == "test").select("match_id", "label", *OUTCOME_FEATURES)
    return outcome_probabilities(fitted, test, OUTCOME_FEATURES)


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted win / draw / loss classifier of the home side: per test match
    the label, predicted class, class probabilities and confidence."""
    out = outcome_predictions(spark, root)
    return out.select("match_id", "label", "predicted",
                      *[F.round(f"prob_{c}", 4).alias(f"prob_{c}") for c in OUTCOME_CLASSES],
                      F.round("confidence", 4).alias("confidence"))


def calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per class: mean predicted probability against observed frequency on
    the outcome classifier's test split."""
    out = outcome_predictions(spark, root, use_stored=True)
    parts = [out.agg(F.lit(c).alias("class"), F.count(F.lit(1)).cast("long").alias("n"),
                     F.avg(f"prob_{c}").alias("mean_prob"),
                     F.avg((F.col("label") == c).cast("double")).alias("observed")) for c in OUTCOME_CLASSES]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


# --------------------------------------------------------------------- fatigue

TRACKING = ["distance_km", "hi_distance_km", "red_zone_pct", "sprints", "accelerations", "decelerations",
            "avg_hr_bpm"]
WORKLOAD = ["last_minutes", "sum3", "sum10", "apps3", "apps5", "starter"]
FATIGUE_FEATURES = [*TRACKING, "rpe", "sleep_hours", *WORKLOAD, "age", "weight_kg", "injuries_season",
                    "position_code"]
FATIGUE_RANGES = (5, 25, 45, 65, 85, 96)


def fatigue_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sessions = t.player_sessions.where(F.col("fatigue_score").isNotNull())
    load = player_jobs.recent_workload(spark, root).drop("player_id")
    prof = t.players.select("player_id", "birth_date", "weight_kg", "injuries_season", "position")
    rows = sessions.join(load, "session_id", "left").fillna(0, subset=WORKLOAD).join(prof, "player_id", "left")
    age = F.floor(F.months_between("session_date", "birth_date") / 12)
    rows = rows.withColumn("age", age)
    test = portable_hash("session_id", 42) % 100 < 20
    return rows.withColumn("split", F.when(test, "test").otherwise("train"))


def bounded_fatigue() -> Column:
    return F.round(F.least(F.greatest("prediction", F.lit(0.0)), F.lit(100.0)), 1)


def train_fatigue(spark: SparkSession, root: str, spec: Boosting = FATIGUE_BOOST) -> tuple[DataFrame, PipelineModel]:
    """Fit and store the boosted fatigue model; returns its encoded rows and the model."""
    rows = fatigue_rows(spark, root)
    codes = LabelCodes.fit(rows.where(F.col("split") == "train"), ["position"])
    rows = training_rows(as_doubles(codes.transform(rows), FATIGUE_FEATURES))
    model = pipeline(FATIGUE_FEATURES, boosted_regressor("fatigue_score", spec)).fit(
        rows.where(F.col("split") == "train"))
    classes = {r["column"]: r["classes"] for r in codes.classes().collect()}
    bundles.save_bundle(spark, f"{models_root(spark, root)}/fatigue", model, "fatigue", "fatigue_score",
                        FATIGUE_FEATURES, classes, {"learner": "gbt", "trees": spec.trees, "bounds": [0, 100]})
    return rows, model


def fatigue_model(spark: SparkSession, root: str, spec: Boosting = FATIGUE_BOOST,
                  edges=FATIGUE_RANGES) -> DataFrame:
    """Boosted fatigue regression; test MAE and count per range of the actual score."""
    rows, model = train_fatigue(spark, root, spec)
    scored = model.transform(rows.where(F.col("split") == "test")).withColumn("pred", bounded_fatigue())
    lo = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (F.col("fatigue_score") >= a) & (F.col("fatigue_score") < b)
        lo = F.when(cond, F.lit(float(a))) if lo is None else lo.when(cond, F.lit(float(a)))
    hi = F.element_at(F.create_map(*[F.lit(float(v)) for p in zip(edges[:-1], edges[1:]) for v in p]),
                      F.col("range_low"))
    banded = scored.withColumn("range_low", lo).where(F.col("range_low").isNotNull())
    out = banded.groupBy("range_low").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                          F.avg(F.abs(F.col("fatigue_score") - F.col("pred"))).alias("mae"))
    return out.select("range_low", hi.alias("range_high"), "n", "mae")


LAG_FEATURES = ["mean2", "mean5", "distance_km", "sum3"]


def lag_fatigue_forecast(spark: SparkSession, root: str, spec: Boosting = LAG_BOOST) -> DataFrame:
    """One-step-ahead fatigue from lagged means, the session's distance and
    recent match load, on a chronological per-player 80/20 split."""
    t = Tables(spark, root)
    lagged = player_jobs.lagged_fatigue_means(spark, root)
    sess = t.player_sessions.select("session_id", "distance_km")
    load = player_jobs.recent_workload(spark, root).select("session_id", "sum3")
    split = player_jobs.temporal_split(spark, root).select("session_id", "split")
    rows = (lagged.join(sess, "session_id", "left").join(load, "session_id", "left")
            .fillna(0, subset=["sum3"]).join(split, "session_id"))
    rows = training_rows(as_doubles(rows, LAG_FEATURES))
    model = pipeline(LAG_FEATURES, boosted_regressor("fatigue_score", spec)).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    aggs = metric_aggs("fatigue_score", "prediction")
    return scored.groupBy("split").agg(*aggs[:3])


# ---------------------------------------------------------------- player value

PLAYER_FEATURES = ["age", "height_cm", "weight_kg", "position_code", "dominant_foot_code", "nationality_code",
                   "injuries_season", "contract_years", "international_caps", "season_minutes", "season_goals",
                   "team_value"]
VALUE_AS_OF = "2024-06-30"
MIN_VALUE_M = 0.3


def player_rows(spark: SparkSession, root: str) -> DataFrame:
    """Players with their age and their team's market value."""
    t = Tables(spark, root)
    teams = F.broadcast(t.teams.select("team_id", F.col("market_value_m").alias("team_value")))
    return t.players.join(teams, "team_id", "left").withColumn(
        "age", F.floor(F.months_between(F.lit(VALUE_AS_OF).cast("date"), "birth_date") / 12))


def player_value_model(spark: SparkSession, root: str, spec: Boosting = PLAYER_VALUE_BOOST) -> DataFrame:
    """Boosted market-value regression on valued players, scoring every
    unvalued player (at least 0.3 M€, 2 decimals)."""
    rows = player_rows(spark, root)
    train = rows.where(F.col("market_value_m").isNotNull())
    codes = LabelCodes.fit(train, ["position", "dominant_foot", "nationality"])
    rows = training_rows(as_doubles(codes.transform(rows), PLAYER_FEATURES))
    model = pipeline(PLAYER_FEATURES, boosted_regressor("market_value_m", spec)).fit(
        rows.where(F.col("market_value_m").isNotNull()))
    classes = {r["column"]: r["classes"] for r in codes.classes().collect()}
    bundles.save_bundle(spark, f"{models_root(spark, root)}/player_value", model, "player_value",
                        "market_value_m", PLAYER_FEATURES, classes, {"learner": "gbt", "trees": spec.trees})
    scored = model.transform(rows.where(F.col("market_value_m").isNull()))
    return scored.select("player_id", F.round(F.greatest("prediction", F.lit(MIN_VALUE_M)), 2).alias(
        "predicted_value_m"))


# ------------------------------------------------------------- matchday sales

SALES_FEATURES = ["attendance", "kickoff_slot", "importance", "rain", "temperature_c", "capacity", "class_code"]


def match_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per match over clean till lines with an amount."""
    return retail._clean_lines(spark, root).where(F.col("amount").isNotNull()).groupBy("match_id").agg(F.sum("amount").alias("sales"))


def with_sales_terms(matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Add capacity, kick-off slot, rain flag and competition class."""
    return matches.join(F.broadcast(venues.select("venue_id", "capacity")), "venue_id").withColumns({
        "kickoff_slot": kickoff_slot(), "rain": F.coalesce((F.col("rain_mm") > 0).cast("int"), F.lit(0)), "class": competition_class()})


def matchday_sales_model(spark: SparkSession, root: str, spec: Boosting = SALES_BOOST) -> DataFrame:
    """Boosted regression of total matchday sales; predicted sales and spend
    per head (over the regression's predicted attendance) for scheduled matches."""
    t = Tables(spark, root)
    cur = with_sales_terms(current_matches(t.matches), t.venues)
    # Sales per match (one row per match), read by the encoder and the
    # training rows: checkpointed so the sales lines are aggregated once.
    shared_dir(spark)
    lines = match_sales(spark, root).checkpoint()
    train = cur.where(F.col("status") == "FINISHED").join(lines, "match_id")
    codes = LabelCodes.fit(train, ["class"])
    train = training_rows(as_doubles(codes.transform(train), SALES_FEATURES))
    model = pipeline(SALES_FEATURES, boosted_regressor("sales", spec)).fit(train)
    classes = {r["column"]: r["classes"] for r in codes.classes().collect()}
    bundles.save_bundle(spark, f"{models_root(spark, root)}/matchday_sales", model, "matchday_sales", "sales",
                        SALES_FEATURES, classes, {"learner": "gbt", "trees": spec.trees})
    pred_att = econometrics.predict(current_matches(t.matches),
                                    econometrics.attendance_fit(current_matches(t.matches))).select(
        "match_id", F.col("predicted").alias("_pa"))
    venues_trained = train.select("venue_id").distinct()
    sched = (cur.where(F.col("status") == "SCHEDULED").join(venues_trained, "venue_id", "left_semi")
             .join(pred_att, "match_id", "left").withColumn("attendance", F.col("_pa")))
    scored = model.transform(as_doubles(codes.transform(sched), SALES_FEATURES))
    sales = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select("match_id", sales.alias("predicted_sales"),
                         F.when(F.col("_pa").isNotNull() & (F.col("_pa") != 0), sales / F.col("_pa")).alias("per_head"))


# -------------------------------------------------------------- product demand

DEMAND_FEATURES = ["class_code", "month", "kickoff_slot", "importance", "rain", "temperature_c", "attendance"]


def with_demand_terms(matches: DataFrame) -> DataFrame:
    """Add kick-off slot, month, rain flag and competition class."""
    return matches.withColumns({
        "kickoff_slot": kickoff_slot(), "month": F.month(utc_date("kickoff_at")),
        "rain": F.coalesce((F.col("rain_mm") > 0).cast("int"), F.lit(0)), "class": competition_class()})


def demand_rows(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches with their terms and d_<category>, the demand index of each category."""
    t = Tables(spark, root)
    # One row per finished match, read by the maxima, the encoder and the
    # training rows: checkpointed so the sales lines are aggregated once.
    shared_dir(spark)
    units = retail.category_units(spark, root).checkpoint()
    cur = current_matches(t.matches).where(F.col("status") == "FINISHED")
    rows = with_demand_terms(units.drop("venue_id").join(cur, "match_id"))
    # The highest count per category is one aggregate row, broadcast back.
    tops = rows.agg(*[F.max(c).alias(f"_top_{c}") for c in retail.CATEGORIES]).withColumn("_one", F.lit(1))
    rows = rows.withColumn("_one", F.lit(1)).join(F.broadcast(tops), "_one")
    for c in retail.CATEGORIES:
        rows = rows.withColumn(f"d_{c}", F.when(F.col(f"_top_{c}") > 0, 100.0 * F.col(c) / F.col(f"_top_{c}")).otherwise(0.0))
    return rows


def product_demand_models(spark: SparkSession, root: str, spec: Boosting = DEMAND_BOOST) -> DataFrame:
    """One boosted model per category predicting its 0-100 demand index;
    test R² and MAE per category and their unweighted means."""
    rows = demand_rows(spark, root)
    rows = splits.random_split(rows, "match_id")
    codes = LabelCodes.fit(rows.where(F.col("split") == "train"), ["class"])
    rows = training_rows(as_doubles(codes.transform(rows), DEMAND_FEATURES))
    # Imputation and assembly are fitted once. The learners share checkpointed vectors, so
    # that none of their many small jobs carries the plan of the sales lines along.
    prepared = Pipeline(stages=preparation(DEMAND_FEATURES)).fit(rows.where(F.col("split") == "train"))
    vectors = prepared.transform(rows).select("features", "split", *[f"d_{c}" for c in retail.CATEGORIES]).checkpoint()
    train, test = vectors.where(F.col("split") == "train"), vectors.where(F.col("split") == "test")

    def task(c):
        return lambda: (c, boosted_regressor(f"d_{c}", spec).fit(train))

    fitted = in_parallel([task(c) for c in retail.CATEGORIES])
    classes = {r["column"]: r["classes"] for r in codes.classes().collect()}
    for c, m in fitted:
        bundles.save_bundle(spark, f"{models_root(spark, root)}/demand_{c}", PipelineModel([*prepared.stages, m]), f"demand_{c}",
                            f"d_{c}", DEMAND_FEATURES, classes, {"learner": "gbt", "trees": spec.trees})
    parts = [m.transform(test).select(F.lit(c).alias("category"), F.col(f"d_{c}").alias("y"), "prediction")
             for c, m in fitted]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    aggs = metric_aggs("y", "prediction")
    per = scored.groupBy("category").agg(aggs[3], aggs[1]).select("category", "r2", "mae")
    mean = per.agg(F.lit("mean").alias("category"), F.avg("r2").alias("r2"), F.avg("mae").alias("mae"))
    return per.unionByName(mean)


# ----------------------------------------------------------------- arrival rate

ARRIVAL_FEATURES = ["slot", "capacity", "rain_flag", "rivalry_level", "star_factor", "gate_id",
                    *[f"zone_{z}" for z in crowd.ZONES]]


# Cells of a venue's matches that no feature tells apart are joined into so many rows.
ALIKE_SHARES = 4
# Panels of up to so many cells are fitted cell by cell.
FEW_CELLS = 1_000_000


def alike_cells(rows: DataFrame) -> DataFrame:
    """Panel cells with equal features as few rows: their number ``cells`` and mean lambda and staff.

    A tree cannot part such cells, so their mean and number grow the same tree as
    each of them would. They are dealt by match into a few rows, which forests draw
    apart. Test cells are joined only if their rates are equal, since their errors count one by one.
    """
    test = F.col("split") == "test"
    own = F.when(test, F.col("lambda")).otherwise(F.pmod(F.xxhash64("match_id"), F.lit(ALIKE_SHARES)).cast("double"))
    mean = lambda c: F.when(F.min(c) == F.max(c), F.max(c)).otherwise(F.avg(c)).alias(c)
    return rows.withColumn("_own", own).groupBy("split", *ARRIVAL_FEATURES, "_own").agg(
        F.count("*").cast("double").alias("cells"), mean("lambda"), mean("staff")).drop("_own")


def weighted_metrics(label: str, pred: str, weight: str) -> list[Column]:
    """MAE, RMSE and R² of rows that each stand for ``weight`` equal ones."""
    w, y, res = F.col(weight), F.col(label), F.col(label) - F.col(pred)
    spread = F.when(F.min(y) < F.max(y), F.sum(w * y * y) - F.sum(w * y) * F.sum(w * y) / F.sum(w))
    return [(F.sum(w * F.abs(res)) / F.sum(w)).alias("mae"), F.sqrt(F.sum(w * res * res) / F.sum(w)).alias("rmse"),
            (1 - F.sum(w * res * res) / spread).alias("r2")]


def arrival_rate_model(spark: SparkSession, root: str) -> DataFrame:
    """Depth-12 tree and 50-tree forest (depth 10) per target (arrival rate
    and ideal staff) on gate flow panel cells; test error per model and target."""
    t = Tables(spark, root)
    panel = crowd.flow_panel(crowd.clean_readings(spark, root, by=crowd.GATE), t.venues, crowd.REGRESSORS)
    rows = (panel.join(F.broadcast(t.venues.select("venue_id", "capacity")), "venue_id")
            .withColumn("staff", F.col("lambda") * crowd.service_minutes(F.col("zone")))
            .withColumns({f"zone_{z}": (F.col("zone") == z).cast("int") for z in crowd.ZONES}))
    rows = as_doubles(splits.random_split(rows, "match_id"), ARRIVAL_FEATURES)
    rows = training_rows(alike_cells(rows) if rows.count() > FEW_CELLS else rows.withColumn("cells", F.lit(1.0)))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    specs = []
    for target in ("lambda", "staff"):
        specs.append(("tree", target, DecisionTreeRegressor(labelCol=target, weightCol="cells", maxDepth=12, seed=42, **DEEP)))
        specs.append(("forest", target, RandomForestRegressor(labelCol=target, weightCol="cells", numTrees=50, maxDepth=10,
                                                              featureSubsetStrategy="all", seed=42, **DEEP)))

    def task(name, target, learner):
        return lambda: (name, target, pipeline(ARRIVAL_FEATURES, learner).fit(train))

    fitted = in_parallel([task(*s) for s in specs])
    for name, target, m in fitted:
        if name == "tree":
            bundles.save_bundle(spark, f"{models_root(spark, root)}/arrival_{target}", m, f"arrival_{target}", target,
                                ARRIVAL_FEATURES, {}, {"learner": "tree", "depth": 12})
    n_train = int(train.agg(F.sum("cells")).first()[0] or 0)
    parts = [m.transform(test).select(F.lit(name).alias("model"), F.lit(target).alias("target"),
                                      F.col(target).alias("y"), "prediction", "cells") for name, target, m in fitted]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    per = scored.groupBy("model", "target").agg(*weighted_metrics("y", "prediction", "cells"))
    return per.select("model", "target", "mae", "rmse", "r2", F.lit(n_train).cast("long").alias("n_train"))
