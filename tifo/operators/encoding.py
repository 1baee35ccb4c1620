"""Category encoders: alphabetical label codes and one-hot columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class LabelCodes:
    """Alphabetical codes 0..k-1 per column, fitted on training rows.

    The vocabulary is a small table (column, value, code): distinct non-null
    values sorted by binary (code point) order. ``transform`` joins it back
    and codes unseen or null values as -1.
    """

    def __init__(self, vocabulary: DataFrame, columns: Sequence[str]):
        self.vocabulary = vocabulary
        self.columns = list(columns)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "LabelCodes":
        parts = [df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                 .where(F.col("value").isNotNull()) for c in columns]
        values = parts[0]
        for p in parts[1:]:
            values = values.unionByName(p)
        values = values.distinct()
        # The window runs over the distinct vocabulary, not over the data.
        w = Window.partitionBy("column").orderBy("value")
        vocab = values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
        return cls(vocab, columns)

    def transform(self, df: DataFrame, suffix: str = "_code") -> DataFrame:
        out = df
        for c in self.columns:
            v = (self.vocabulary.where(F.col("column") == c)
                 .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}")))
            out = (out.join(v, F.col(c).cast("string") == F.col(f"_v_{c}"), "left")
                   .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)))
                   .drop(f"_v_{c}"))
        return out

    def classes(self) -> DataFrame:
        """(column, sorted array of classes) for storing with a model."""
        return (self.vocabulary.groupBy("column")
                .agg(F.sort_array(F.collect_list(F.struct("code", "value"))).alias("_s"))
                .select("column", F.transform("_s", lambda s: s["value"]).alias("classes")))


def one_hot(df: DataFrame, col: str, levels: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 column per level, none dropped, named ``<prefix>_<level>``."""
    prefix = prefix or col
    return df.withColumns({f"{prefix}_{lv}": (F.col(col) == lv).cast("int") for lv in levels}).fillna(
        0, subset=[f"{prefix}_{lv}" for lv in levels])
