"""Forecast errors of the revenue models on months they have not seen.

Every model is fitted anew at the end of each of the last twelve months of a
venue's series and forecasts all later months. The regression's moments are running
sums, so its twelve fits come from one pass over the months; the other two models
take each venue and origin as a series of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ols import fit_moments, ols_moments, predict_expr
from ..session import run_path, shared_dir
from ..sources import published
from . import revenue

FIRST_ORIGIN = 24
#: Series are numbered venue * SERIES_STEP + origin for the models that take one series per venue.
SERIES_STEP = 100


def additive_backtest(rows: DataFrame) -> DataFrame:
    """Trend and yearly season by least squares: forecasts of each month from every origin before it."""
    xs = ["t", *revenue.fourier_terms()]
    rows = rows.withColumns(revenue.fourier_terms())
    moments = ols_moments(rows.withColumn("origin", F.col("t") + 1), "y", xs, ["venue_id"], running="origin")
    fits = fit_moments(moments.where(F.col("origin") >= FIRST_ORIGIN), xs, ["venue_id", "origin"]).where("status = 'ok'")
    later = rows.join(fits.select("venue_id", "origin", "estimate"), "venue_id").where(F.col("t") >= F.col("origin"))
    return later.select("venue_id", F.lit("additive").alias("model"), F.col("origin").cast("int").alias("origin"), "month", predict_expr(F.col("estimate"), xs).alias("forecast"))


def series_backtest(rows: DataFrame, months: int) -> DataFrame:
    """The structural model and the regression on continental income, base path."""
    origins = F.explode(F.sequence(F.lit(FIRST_ORIGIN), F.lit(months - 1)))
    series = rows.withColumn("origin", origins).where(F.col("t") < F.col("origin")).withColumn(
        "venue_id", (F.col("venue_id") * SERIES_STEP + F.col("origin")).cast("int"))
    horizon = months - FIRST_ORIGIN
    structural = revenue.structural_fits(series, horizon).where("kind = 'forecast'").select("venue_id", F.lit("structural").alias("model"), "month", "forecast")
    arimax = revenue.arimax_paths(series, horizon).where("scenario = 'base'").select("venue_id", F.lit("arimax").alias("model"), "month", "forecast")
    return structural.union(arimax).select(F.expr(f"venue_id div {SERIES_STEP}").cast("int").alias("venue_id"), "model",
                                           (F.col("venue_id") % SERIES_STEP).alias("origin"), "month", "forecast")


def backtest(series: DataFrame, months: int = revenue.SPAN_MONTHS) -> DataFrame:
    """(venue_id, model, origin, month, forecast, y) of every forecast made from monthly
    totals; ``origin`` is the number of months that the model has seen."""
    shared_dir(series.sparkSession)
    rows = series.withColumn("t", F.months_between("month", F.lit(revenue.SPAN_START)).cast("double")).checkpoint()
    made = additive_backtest(rows).unionByName(series_backtest(rows, months))
    return made.join(rows.select("venue_id", "month", "y"), ["venue_id", "month"]).select("venue_id", "model", "origin", "month", "forecast", "y")


def errors(made: DataFrame) -> DataFrame:
    """Error and weight of each model: a venue's weights are inverse to the errors and sum to 1."""
    miss = F.col("forecast") - F.col("y")
    found = made.groupBy("venue_id", "model").agg(F.count("*").alias("n"), F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"))
    inverse = F.when(F.col("mae") > 0, 1 / F.col("mae"))
    total = found.groupBy("venue_id").agg(F.sum(inverse).alias("_total"))
    return found.join(total, "venue_id").select(F.col("venue_id").cast("int"), "model", "n", "mae", "rmse", (inverse / F.col("_total")).alias("weight"))


def revenue_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin forecast error per venue of the three revenue models, and the
    ensemble weights that follow; stored for the ensemble forecasts of this run."""
    store = run_path(spark, root, revenue.ERRORS_FOLDER)
    folder = f"{store}/data/{uuid.uuid4().hex}"
    errors(backtest(revenue.totals(spark, root))).write.parquet(folder)
    published.publish(spark, store, {"errors": folder})
    return spark.read.parquet(folder)
