"""Time-zone independent parts of UTC timestamps.

These read the epoch seconds directly, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _secs(ts: Column | str) -> Column:
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(_secs(ts) / _DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.floor(F.pmod(_secs(ts), F.lit(_DAY)) / 3600).cast("int")


def utc_minute(ts: Column | str) -> Column:
    return F.floor(F.pmod(_secs(ts), F.lit(3600)) / 60).cast("int")


def utc_hhmm(ts: Column | str) -> Column:
    return F.format_string("%02d:%02d", utc_hour(ts), utc_minute(ts))


def utc_text(ts: Column | str) -> Column:
    """Such as 2024-05-01T18:30:00Z; null for null."""
    seconds = F.pmod(_secs(ts), F.lit(60)).cast("int")
    return F.when(_secs(ts).isNotNull(), F.format_string("%sT%s:%02dZ", utc_date(ts).cast("string"), utc_hhmm(ts), seconds))
