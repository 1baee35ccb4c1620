"""Shared steps of the corpus operators: reading, checkpoints, id filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tifo.session import shared_dir, ship_package

#: Id lists up to this many rows are broadcast; longer ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def with_package(df: DataFrame) -> DataFrame:
    """Make this package importable on the executors before Python runs there."""
    ship_package(df.sparkSession)
    return df


def small_side(ids: DataFrame, limit: int = BROADCAST_ROWS, entries: str | None = None) -> DataFrame:
    """``ids`` with a broadcast hint if it has at most ``limit`` rows, or entries in its array column ``entries``."""
    if entries is None:
        return F.broadcast(ids) if ids.limit(limit + 1).count() <= limit else ids
    return F.broadcast(ids) if (ids.agg(F.sum(F.size(entries))).first()[0] or 0) <= limit else ids


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose key is not in the one-column table ``ids``."""
    drop = small_side(ids.select(F.col(key).alias("_dropped_id")))
    return docs.join(drop, docs[key] == drop["_dropped_id"], "left_anti")
