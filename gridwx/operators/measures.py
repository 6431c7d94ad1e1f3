"""Rollups and shares over daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rounded_mean(col: str, digits: int = 2) -> F.Column:
    """Mean rounded to ``digits`` decimals, half away from zero.

    Rounding to nine decimals first clears the noise of summation, so half-way means do not
    depend on the order of the rows.
    """
    return F.round(F.round(F.avg(col), 9), digits)


def weather_rollup(df: DataFrame, by: Sequence[str], count: str | None = "site_count") -> DataFrame:
    """Across sites per group: unweighted mean temperature and precipitation (2 decimals,
    half away from zero, from the exact mean), highest maximum, lowest minimum; NULLs
    skipped.
    """
    aggs = [
        rounded_mean("temp_mean_c").alias("temp_mean_c"),
        F.max("temp_max_c").alias("temp_max_c"),
        F.min("temp_min_c").alias("temp_min_c"),
        rounded_mean("precipitation_mm").alias("precipitation_mean_mm"),
    ]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*by).agg(*aggs)


def generation_rollup(df: DataFrame, by: Sequence[str], renewable: str = "Renovable") -> DataFrame:
    """Renewable and total generation per group.

    Renewable sums rows typed exactly ``renewable``; it is NULL when no row matches, not
    0. Other types (lower case, 'Otro', NULL) count in the total only.
    """
    gen = F.col("generation_mwh")
    return df.groupBy(*by).agg(
        F.sum(F.when(F.col("renewable_type") == F.lit(renewable), gen)).alias("renewable_mwh"),
        F.sum(gen).alias("total_mwh"),
    )


def share_of_sums(num: str, den: str, null_num_as_zero: bool) -> F.Column:
    """100 * sum(num) / sum(den) as a ratio of sums, unrounded; NULL for a NULL or 0 denominator.

    With ``null_num_as_zero`` an all-NULL numerator counts as 0 (the headline share);
    otherwise it gives NULL (the monthly share).
    """
    n = F.sum(F.coalesce(F.col(num), F.lit(0.0))) if null_num_as_zero else F.sum(num)
    d = F.sum(den)
    return F.when(d != F.lit(0.0), F.lit(100.0) * n / d)


def weekly_totals(df: DataFrame, by: Sequence[str], date: str, cat: str, value: str, out: str = "gwh") -> DataFrame:
    """GWh per group, Monday-based week and category; NULL when all values are NULL."""
    return (
        df.withColumn("week", F.trunc(F.col(date), "week"))
        .groupBy(*by, "week", cat)
        .agg((F.sum(value) / F.lit(1000.0)).alias(out))
    )
