"""Latest version per key for feeds that deliver a record several times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` values.

    Written as ``max(struct(order..., rest...))`` per key: a hash aggregate that
    Spark splits into a map-side partial and a final step, so repeated
    deliveries collapse before the shuffle and no key's rows are sorted in one
    task. Rows equal in key and order must be copies, as in the match feed;
    the remaining columns then only break exact ties deterministically.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in orders]
    packed = F.struct(*[F.col(c) for c in orders + rest]).alias("_v")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in orders + rest]).select(*df.columns)
