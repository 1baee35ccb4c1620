"""Match-level profiles, classifications, encodings, splits and form.

All jobs start from the current match table (latest delivered version per
match, one partial + final aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_name, snap_slot, weekday_name
from ..functions.timeparts import utc_date, utc_hour
from ..operators import splits
from ..operators.encoding import LabelCodes
from ..session import shared_dir
from ..sources.tables import Tables
from .matchdata import competition_class, current_matches, home_result

RESULT_CLASSES = ("win", "draw", "loss")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_matches(Tables(spark, root).matches)


def _finished(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root).where(F.col("status") == "FINISHED")


def _finished_with_result(spark: SparkSession, root: str) -> DataFrame:
    return (_finished(spark, root)
            .where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
            .withColumn("label", home_result(F.col("home_goals"), F.col("away_goals"))))


def target_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per venue over finished matches: count, attendance range and mean, and
    the number of distinct home results."""
    rows = _finished(spark, root).withColumn(
        "result", home_result(F.col("home_goals"), F.col("away_goals")))
    out = rows.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("attendance").alias("n_attendance"),
        F.min("attendance").alias("min_attendance"), F.max("attendance").alias("max_attendance"),
        F.avg("attendance").alias("mean_attendance"),
        F.count_distinct("result").alias("results"))
    return out.select(F.col("venue_id").cast("int"), F.col("n").cast("long"),
                      F.col("n_attendance").cast("long"), F.col("min_attendance").cast("int"),
                      F.col("max_attendance").cast("int"), "mean_attendance",
                      F.col("results").cast("int"))


def group_contrast(spark: SparkSession, root: str, flag: str = "stars_available") -> DataFrame:
    """Per venue: mean attendance with and without the flag, and the difference."""
    rows = _finished(spark, root).where(F.col("attendance").isNotNull())
    on, off = F.col(flag) == 1, F.col(flag) == 0
    out = rows.groupBy("venue_id").agg(
        F.avg(F.when(on, F.col("attendance"))).alias("mean_with"),
        F.avg(F.when(off, F.col("attendance"))).alias("mean_without"),
        F.count_if(on).alias("n_with"), F.count_if(off).alias("n_without"))
    return out.select(F.col("venue_id").cast("int"), "mean_with", "mean_without",
                      (F.col("mean_with") - F.col("mean_without")).alias("diff"),
                      F.col("n_with").cast("long"), F.col("n_without").cast("long"))


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and competition class: quartiles (linear interpolation),
    range, mean and population deviation of attendance.

    ``percentile`` keeps a value -> count map per group and merges it
    map-side, so memory follows the number of distinct attendances, not rows.
    """
    rows = (_finished(spark, root).where(F.col("attendance").isNotNull())
            .withColumn("class", competition_class()))
    out = rows.groupBy("venue_id", "class").agg(
        F.count(F.lit(1)).alias("n"), F.min("attendance").alias("min"),
        F.percentile("attendance", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("attendance").alias("max"), F.avg("attendance").alias("mean"),
        F.stddev_pop("attendance").alias("std_pop"))
    return out.select(F.col("venue_id").cast("int"), "class", F.col("n").cast("long"),
                      F.col("min").cast("int"), F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                      F.col("max").cast("int"), "mean", "std_pop")


def competition_classify(spark: SparkSession, root: str) -> DataFrame:
    """Per current match: the competition text as stored and its class by the
    first matching keyword (Champions, Copa, Super, else Liga)."""
    return _current(spark, root).select("match_id", "competition",
                                        competition_class().alias("class"))


def calendar_slot_features(spark: SparkSession, root: str) -> DataFrame:
    """Per current match: month and weekday names and the kick-off slot
    nearest by hour (UTC)."""
    cur = _current(spark, root)
    day = utc_date("kickoff_at")
    return cur.select("match_id", month_name(day).alias("month_name"),
                      weekday_name(day).alias("weekday_name"),
                      snap_slot(utc_hour("kickoff_at")).alias("slot"))


def label_encode(spark: SparkSession, root: str, columns=("competition", "stage")) -> DataFrame:
    """Alphabetical codes fitted on finished matches, applied to all current
    matches; unseen or null values get -1."""
    cur = _current(spark, root)
    codes = LabelCodes.fit(cur.where(F.col("status") == "FINISHED"), columns)
    out = codes.transform(cur.select("match_id", *columns))
    return out.select("match_id", *[F.col(f"{c}_code").cast("int") for c in columns])


def random_split(spark: SparkSession, root: str, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Seeded 80/20 train-test assignment of finished matches."""
    return splits.random_split(_finished(spark, root).select("match_id"), "match_id",
                               seed, test_percent)


def stratified_split(spark: SparkSession, root: str, seed: int = 42,
                     test_fraction: float = 0.2) -> DataFrame:
    """80/20 split of finished matches keeping the home result proportions."""
    rows = _finished_with_result(spark, root).select("match_id", "label")
    return splits.stratified_split(rows, "label", "match_id", seed, test_fraction).select(
        "match_id", "label", "split")


def side_results(finished: DataFrame) -> DataFrame:
    """Two rows per match: the result from the home and the away side."""
    res = home_result(F.col("home_goals"), F.col("away_goals"))
    flip = F.when(res == "win", "loss").when(res == "loss", "win").otherwise(res)
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"), res.alias("result")),
        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"), flip.alias("result")))
    return (finished.select("match_id", "kickoff_at", F.inline(sides)))


def recent_form(side_rows: DataFrame, n: int = 5, default_share: float = 0.6) -> DataFrame:
    """Per match and side: win share (2 decimals) and points over the team's
    previous ``n`` matches, strictly before; ``default_share`` without history."""
    w = (Window.partitionBy("team_id").orderBy("kickoff_at", "match_id").rowsBetween(-n, -1))
    win, draw = (F.col("result") == "win").cast("int"), (F.col("result") == "draw").cast("int")
    out = side_rows.withColumns({
        "_w": F.sum(win).over(w), "_d": F.sum(draw).over(w), "_n": F.count(F.lit(1)).over(w)})
    share = F.when(F.col("_n") > 0, F.round(F.col("_w") / F.col("_n"), 2)).otherwise(default_share)
    points = F.when(F.col("_n") > 0, 3 * F.col("_w") + F.col("_d")).otherwise(0)
    return out.select("match_id", "side", F.col("team_id").cast("int"), share.alias("win_share"),
                      points.cast("int").alias("points"), F.col("_n").cast("int").alias("n_prev"))


def team_recent_form(spark: SparkSession, root: str) -> DataFrame:
    """For each finished match and side: win share and points over the
    team's previous five finished matches."""
    return recent_form(side_results(_finished_with_result(spark, root)))


def form_call(spark: SparkSession, root: str) -> DataFrame:
    """Actual home result against the form-based call: win when the home
    side's win share is higher, loss when lower, draw when equal."""
    rows = _finished_with_result(spark, root).select("match_id", "label")
    form = team_recent_form(spark, root)
    wide = form.groupBy("match_id").agg(
        F.max(F.when(F.col("side") == "home", F.col("win_share"))).alias("home_share"),
        F.max(F.when(F.col("side") == "away", F.col("win_share"))).alias("away_share"))
    pred = (F.when(F.col("home_share") > F.col("away_share"), "win")
            .when(F.col("home_share") < F.col("away_share"), "loss").otherwise("draw"))
    return rows.join(wide, "match_id").select("match_id", F.col("label").alias("actual"),
                                              pred.alias("predicted"))


def _class_grid(spark: SparkSession, classes=RESULT_CLASSES) -> DataFrame:
    return spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")


def confusion_counts(calls: DataFrame, classes=RESULT_CLASSES) -> DataFrame:
    counts = calls.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    grid = F.broadcast(_class_grid(calls.sparkSession, classes))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of actual against predicted home result, all nine cells."""
    return confusion_counts(form_call(spark, root))


def report_from_confusion(conf: DataFrame, classes=RESULT_CLASSES) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro, weighted and
    accuracy rows, from a confusion table (actual, predicted, count)."""
    tp = conf.groupBy("actual").agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("tp"),
        F.sum("count").alias("support"))
    pred = conf.groupBy("predicted").agg(F.sum("count").alias("n_pred"))
    per = tp.join(pred, tp["actual"] == pred["predicted"], "full").select(
        F.coalesce("actual", "predicted").alias("class"), F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("n_pred", F.lit(0)).alias("n_pred"))
    per = per.where(F.col("class").isin(*classes))
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred"))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    per = per.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None)).when(
        F.col("precision") + F.col("recall") == 0, F.lit(None)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per = per.withColumn("f1", f1)
    total = F.sum("support")

    def weighted(m):
        return F.try_divide(F.sum(F.col(m) * F.col("support")),
                            F.sum(F.when(F.col(m).isNotNull(), F.col("support"))))

    macro = per.agg(F.lit("macro").alias("class"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    wtd = per.agg(F.lit("weighted").alias("class"), weighted("precision").alias("precision"),
                  weighted("recall").alias("recall"), weighted("f1").alias("f1"), total.alias("support"))
    acc = F.try_divide(F.sum("tp"), total)
    accuracy = per.agg(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                       acc.alias("f1"), total.alias("support"))
    cols = ["class", "precision", "recall", "f1", "support"]
    out = per.select(*cols).unionByName(macro).unionByName(wtd).unionByName(accuracy)
    return out.select("class", F.col("precision").cast("double"), F.col("recall").cast("double"),
                      F.col("f1").cast("double"), F.col("support").cast("long"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support of the
    form-based home result call, with macro and weighted means.

    The confusion table (at most nine rows) feeds every row of the report,
    so it is checkpointed: the matches are read and called once."""
    shared_dir(spark)
    return report_from_confusion(confusion_counts(form_call(spark, root)).checkpoint())
