"""Small relational operators that several jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import portable_hash


def lookup_first(df: DataFrame, dim: DataFrame, on: str, order: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-lookup keeping the first dimension row per key by ``order``
    (an aggregate with a map-side partial, then a join)."""
    rest = [c for c in dim.columns if c != on]
    first = dim.groupBy(on).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_d"))
    return df.join(first.select(on, "_d.*"), on, how)


def filter_with_fallback(df: DataFrame, predicate: Column, by: Sequence[str]) -> DataFrame:
    """Rows meeting the predicate, or every row of a group with none meeting it."""
    flagged = df.withColumn("_hit", F.coalesce(predicate, F.lit(False)))
    any_hit = flagged.groupBy(*by).agg(F.bool_or("_hit").alias("_any"))
    out = flagged.join(any_hit, list(by))
    return out.where(F.col("_hit") | ~F.col("_any")).drop("_hit", "_any")


def peak_row(df: DataFrame, value: str, order: str, by: Sequence[str]) -> DataFrame:
    """Per group the row with the largest value; the smallest ``order`` wins a tie."""
    rest = [c for c in df.columns if c not in by]
    best = df.groupBy(*by).agg(F.max_by(F.struct(*rest), F.struct(F.col(value), -F.col(order))).alias("_b"))
    return best.select(*by, "_b.*")


def sample_n(df: DataFrame, n: int, id_col: str, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """``min(n, count)`` rows per group with the smallest portable hash of
    the id (ties by id): reproducible on any partitioning. ``row_number() <=
    n`` lets Spark cut each group to n rows before the shuffle."""
    key = portable_hash(id_col, seed)
    if not by:
        return df.orderBy(key, F.col(id_col)).limit(n)
    w = Window.partitionBy(*by).orderBy(key, F.col(id_col))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def series_index(df: DataFrame, order: Sequence[str], by: Sequence[str], out: str = "step") -> DataFrame:
    """Number each series' rows 0, 1, ... in ``order`` without gaps."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w) - 1)
