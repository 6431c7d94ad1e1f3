"""Join helpers: salted products and null-safe key conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fan_out_join(left: DataFrame, right: DataFrame, key: str, salts: int = 32) -> DataFrame:
    """Join on a low-cardinality ``key`` where every left row meets every right row of
    its key (the result is that product, as the caller needs).

    Each right row gets a salt and each left row is repeated once per salt, so one key's
    product is spread over ``salts`` tasks when Spark joins by shuffle. A side that Spark
    knows to be small is broadcast as usual.
    """
    salted_right = right.withColumn("_salt", F.pmod(F.xxhash64(*right.columns), F.lit(salts)))
    salted_left = left.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_left.join(salted_right, [key, "_salt"], "inner").drop("_salt")


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality on every key column where NULL matches NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
