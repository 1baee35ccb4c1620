"""Threshold bands, bounded predictions and lookups with defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preset bands: edges (lower-inclusive: an edge belongs to the band above it)
# and labels from low to high.
FATIGUE_PAGE = ((35, 55, 75), ("optimal", "moderate", "high", "critical"))
FATIGUE_SCRIPT = ((30, 60, 85), ("fresh", "light", "high", "critical"))
OCCUPANCY = ((60, 80, 95), ("low", "moderate", "high", "sold_out"))
MOOD = ((30, 50, 70), ("low", "moderate", "high", "euphoric"))
SLEEP_QUALITY = ((5, 6, 7, 8), (1, 2, 3, 4, 5))
OPPONENT_VALUE = ((200, 600), ("low", "mid", "high"))
FACE_SCORE = ((40, 70), ("low", "mid", "high"))


def band(col: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """Lower-inclusive bands: ``x < edges[0]`` -> labels[0], ... ; null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    out = F.when(col.isNull(), F.lit(None))
    for edge, label in zip(edges, labels):
        out = out.when(col < edge, F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def clip(col: Column, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike least/greatest alone)."""
    out = col
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else F.lit(hi))
    return F.when(col.isNull(), F.lit(None)).otherwise(out)


def bound_prediction(col: Column, lo=None, hi=None, rounding: str | int | None = None) -> Column:
    """Clamp, then ``'truncate'`` to whole units or round to n decimals."""
    out = clip(col, lo, hi)
    if rounding == "truncate":
        return F.when(out.isNull(), F.lit(None)).otherwise(
            F.when(out >= 0, F.floor(out)).otherwise(F.ceil(out))).cast("long")
    if isinstance(rounding, int):
        return F.round(out, rounding)
    return out


def map_values(col: Column, mapping: Mapping, default=None) -> Column:
    """Dictionary lookup with a default for unknown or null keys."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.try_element_at(F.create_map(*pairs), col)
    return found if default is None else F.coalesce(found, F.lit(default))
