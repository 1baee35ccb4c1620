"""The training tables of the predictive models, published together.

All six tables are written to new folders and become current in one step, so a
reader never mixes tables of two builds, and a build that stops changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_path
from ..sources import published
from ..sources.tables import Tables
from . import forecasts, models
from .matchdata import current_matches, with_holiday_flag
from .retail import CATEGORIES

STORE = "feature_store"


def feature_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, Column]]:
    """Per model its training table (id, label, features) and the mean of its label."""
    t = Tables(spark, root)
    finished = current_matches(t.matches).where("status = 'FINISHED'")
    attendance = with_holiday_flag(models.attendance_rows(spark, root), t.venues, t.holidays)
    outcome = forecasts.forecast_rows(spark, root).where("status = 'FINISHED'")
    players = models.player_rows(spark, root).where("market_value_m is not null")
    sales = models.with_sales_terms(finished, t.venues).join(models.match_sales(spark, root), "match_id")
    demand = models.demand_rows(spark, root)
    labels = [f"d_{c}" for c in CATEGORIES]

    def table(rows, key, label, features):
        return rows.select(key, *label, *[c.removesuffix("_code") if c.endswith("_code") else c for c in features])

    return {
        "attendance": (table(attendance, "match_id", ["attendance"], [*models.ATTENDANCE_FEATURES, "is_holiday"]), F.avg("attendance")),
        "outcome": (table(outcome, "match_id", ["label"], forecasts.FORECAST_FEATURES), F.avg((F.col("label") == "win").cast("double"))),
        "fatigue": (table(models.fatigue_rows(spark, root), "session_id", ["fatigue_score"], models.FATIGUE_FEATURES), F.avg("fatigue_score")),
        "player_value": (table(players, "player_id", ["market_value_m"], models.PLAYER_FEATURES), F.avg("market_value_m")),
        "sales": (table(sales, "match_id", ["sales"], models.SALES_FEATURES), F.avg("sales")),
        "merchandise": (table(demand, "match_id", labels, models.DEMAND_FEATURES), F.avg(sum((F.col(c) for c in labels[1:]), F.col(labels[0])) / len(labels))),
    }


def read_features(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the last complete build."""
    return spark.read.parquet(published.current(spark, run_path(spark, root, STORE))[name])


def feature_store_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the six training tables, and report the rows and mean label of each."""
    store = run_path(spark, root, STORE)
    folder, reports = f"{store}/data/{uuid.uuid4().hex}", []
    tables = feature_tables(spark, root)
    for name, (rows, mean) in tables.items():
        rows.write.parquet(f"{folder}/{name}")
        written = spark.read.parquet(f"{folder}/{name}")
        reports.append(written.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), mean.alias("label_mean")))
    reduce(DataFrame.unionByName, reports).write.parquet(f"{folder}/report")
    published.publish(spark, store, {name: f"{folder}/{name}" for name in (*tables, "report")})
    return read_features(spark, root, "report")
