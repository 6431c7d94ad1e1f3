"""Date spines and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, date: str, by: Sequence[str] = (), first: str = "first_day", last: str = "last_day") -> DataFrame:
    """First and last date per group (and the count of rows as ``day_count``)."""
    return df.groupBy(*by).agg(F.min(date).alias(first), F.max(date).alias(last), F.count(F.lit(1)).alias("day_count"))


def date_spine(df: DataFrame, date: str, by: Sequence[str] = (), out: str = "day") -> DataFrame:
    """Every calendar day from the smallest to the largest date per group, gaps included.

    The spine is generated per group from two bounds, so its size is the span of days,
    not the number of input rows.
    """
    bounds = df.where(F.col(date).isNotNull()).groupBy(*by).agg(F.min(date).alias("_d0"), F.max(date).alias("_d1"))
    return bounds.select(*by, F.explode(F.sequence("_d0", "_d1", F.expr("INTERVAL 1 DAY"))).alias(out))


def missing_days(df: DataFrame, date: str, by: Sequence[str]) -> DataFrame:
    """Days between each group's first and last date that have no row."""
    spine = date_spine(df, date, by, "_day")
    present = df.select(*by, F.col(date).alias("_day")).where(F.col("_day").isNotNull())
    return spine.join(present, [*by, "_day"], "left_anti").withColumnRenamed("_day", date)
