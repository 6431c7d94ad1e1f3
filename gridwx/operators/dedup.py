"""Latest-wins deduplication (one row per business key)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the whole row whose ``order`` columns are largest, compared in turn.

    The newest extraction wins even when its measures are NULL; the later ``order``
    columns break ties (for instance a reading or document id). ``order`` must identify
    a row within its key up to exact copies (equal reading ids are equal rows), so
    repeated deliveries collapse to one row.

    This is a grouped ``max_by``, not a window: Spark computes a partial maximum per key
    on the map side before the shuffle, so a key re-extracted thousands of times ships
    one row per input partition instead of every version.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    version = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(packed, version).alias("_latest"))
    return picked.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in df.columns])
