"""A portable, partition-independent hash for splits, folds and samples.

``h(k, s)`` is the first 8 hex digits of the MD5 of the text ``"k:s"`` read
as an unsigned 32-bit integer. The same value comes out of any engine that has
MD5, so assignments are reproducible and do not depend on how rows are
partitioned. ``h(0, 1) = 2177472128`` and ``h(1, 1) = 3502069533``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(key: Column | str, seed: int) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(key_col.cast("string"), F.lit(f":{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def portable_hash_py(key, seed: int) -> int:
    """The same hash in plain Python, for tests and small parameter tables."""
    return int(hashlib.md5(f"{key}:{seed}".encode("utf-8")).hexdigest()[:8], 16)
