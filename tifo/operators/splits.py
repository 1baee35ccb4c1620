"""Train / test splits that do not depend on partitioning.

Every split is a function of a portable hash of the row's id, so it is the
same on any cluster layout and in any engine that has MD5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import portable_hash
from ..functions.timeparts import utc_date
from .ranking import bucketed_rank, hash_bucket


def random_split(df: DataFrame, id_col: str, seed: int = 42, test_percent: int = 20,
                 out: str = "split") -> DataFrame:
    """'test' when ``h(id, seed) mod 100 < test_percent``, else 'train'."""
    test = portable_hash(id_col, seed) % 100 < test_percent
    return df.withColumn(out, F.when(test, "test").otherwise("train"))


def hash_folds(df: DataFrame, id_col: str, k: int = 5, seed: int = 7, out: str = "fold") -> DataFrame:
    return df.withColumn(out, (portable_hash(id_col, seed) % k).cast("int"))


def stratified_split(df: DataFrame, label: str, id_col: str, seed: int = 42,
                     test_fraction: float = 0.2, out: str = "split") -> DataFrame:
    """Within each label, rows ordered by (h(id, seed), id); the first
    ``floor(test_fraction · count)`` are 'test'. Exact, and balanced even
    when one label holds most rows (see ``bucketed_rank``)."""
    h = portable_hash(id_col, seed)
    ranked = bucketed_rank(df.withColumn("_h", h), [label], hash_bucket(F.col("_h")),
                           [F.col("_h"), F.col(id_col)], rank_col="_rank", size_col="_size")
    test = F.col("_rank") <= F.floor(F.col("_size") * test_fraction)
    return ranked.withColumn(out, F.when(test, "test").otherwise("train")).drop("_h", "_rank", "_size")


def temporal_split(df: DataFrame, by: Sequence[str], time_col: str, id_col: str,
                   train_fraction: float = 0.8, number_col: str = "row_number",
                   out: str = "split") -> DataFrame:
    """Per group, rows numbered 1..n by (time, id); the first
    ``floor(train_fraction · n)`` train, the rest test."""
    ranked = bucketed_rank(df, list(by), utc_date(time_col),
                           [F.col(time_col), F.col(id_col)], rank_col=number_col, size_col="_n")
    train = F.col(number_col) <= F.floor(F.col("_n") * train_fraction)
    return ranked.withColumn(out, F.when(train, "train").otherwise("test")).drop("_n")


def split_expr(hash_col: Column, test_percent: int) -> Column:
    return F.when(hash_col % 100 < test_percent, "test").otherwise("train")
