"""Dashboard results over the gold tables, for one area and period or for every area.

Each single-area result is the per-area result restricted to one area and period; the
per-area forms partition every window by area, so they scale with the number of areas.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.functions.dates import calendar_columns, day_type
from gridwx.operators.loess import loess
from gridwx.operators.measures import share_of_sums
from gridwx.operators.ranking import top_n_with_other
from gridwx.operators.windows import rolling_mean, stack_offsets

NATIONAL_AREA = "GA-NAT-0000"
DETAIL_COLUMNS = ["day", "demand_gwh", "temp_mean_c", "renewable_mwh", "total_mwh", "day_name", "season",
                  "day_type", "mean_7d"]


def filter_period(df: DataFrame, date: str, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Rows with ``date`` between start and end, both inclusive; an open end keeps all.

    On a month-partitioned table (a ``month`` column ``yyyy-MM``) the same bounds are also
    put on the month, so whole partitions outside the period are never listed or read.
    """
    months = "month" in df.columns
    if start is not None:
        df = df.where(F.col(date) >= F.lit(start).cast("date"))
        if months:
            df = df.where(F.col("month") >= F.lit(str(start)[:7]))
    if end is not None:
        df = df.where(F.col(date) <= F.lit(end).cast("date"))
        if months:
            df = df.where(F.col("month") <= F.lit(str(end)[:7]))
    return df


def readings_in_period(readings: DataFrame, text: str, start: dt.date | str | None,
                       end: dt.date | str | None) -> DataFrame:
    """Readings whose ISO ``text`` begins with a day from start to end, both inclusive.

    Such texts sort like their days, so the bounds are plain comparisons that Parquet
    uses to skip row groups.
    """
    if start is not None:
        readings = readings.where(F.col(text) >= F.lit(str(start)[:10]))
    if end is not None:
        after = dt.date.fromisoformat(str(end)[:10]) + dt.timedelta(days=1)
        readings = readings.where(F.col(text) < F.lit(after.isoformat()))
    return readings


def detail_rows(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fact days in GWh with their calendar labels, the day type and a trailing seven-row
    mean computed within each series of ``by``. The labels follow from the day, so no
    calendar table is read."""
    labelled = fact.where(F.col("day").isNotNull()).withColumn("_calendar", F.struct(*calendar_columns("day")))
    rows = labelled.select(
        *by, "day", (F.col("demand_mwh") / F.lit(1000.0)).alias("demand_gwh"), "temp_mean_c",
        "renewable_mwh", "total_mwh", "_calendar.day_name", "_calendar.season", day_type("_calendar.is_weekend").alias("day_type"))
    return rolling_mean(rows, "day", "demand_gwh", 7, by, "mean_7d")


def daily_detail(fact: DataFrame, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Daily rows of one area and period; the trailing mean starts inside the period."""
    f = filter_period(fact.where(F.col("area_code") == F.lit(area)), "day", start, end)
    return detail_rows(f.drop("area_code"), ()).select(*DETAIL_COLUMNS)


def area_daily_detail(fact: DataFrame) -> DataFrame:
    """Daily rows of every area over its whole history, trailing mean per area."""
    return detail_rows(fact, ("area_code",)).select("area_code", *DETAIL_COLUMNS)


def kpis(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean demand, renewable share (ratio of sums), peak day and mean temperature.

    One aggregate pass: the peak is a max over (demand, -day) among non-NULL demands, so
    the earliest day wins ties. One row per group having rows; without groups, one row,
    or none for an empty period.
    """
    peak = F.max(F.when(F.col("demand_gwh").isNotNull(), F.struct(
        F.col("demand_gwh").alias("v"), (-F.unix_date("day")).alias("o"), F.col("day").alias("d"),
        F.col("day_name").alias("n"))))
    stats = detail.groupBy(*by).agg(
        F.avg("demand_gwh").alias("mean_demand_gwh"),
        share_of_sums("renewable_mwh", "total_mwh", null_num_as_zero=True).alias("renewable_share_pct"),
        peak.alias("_peak"),
        F.avg("temp_mean_c").alias("mean_temp_c"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return stats.where(F.col("_rows") > 0).select(
        *by, "mean_demand_gwh", "renewable_share_pct", F.col("_peak.v").alias("peak_demand_gwh"),
        F.col("_peak.d").alias("peak_day"), F.col("_peak.n").alias("peak_day_name"), "mean_temp_c")


def monthly_share(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Renewable percentage per calendar month (first day), unrounded; NULL when the
    renewable sum is NULL or the total sum is NULL or 0."""
    return (
        fact.groupBy(*by, F.trunc("day", "month").alias("month"))
        .agg(share_of_sums("renewable_mwh", "total_mwh", null_num_as_zero=False).alias("pct_renewable"))
    )


def weekly_mix(generation: DataFrame, by: Sequence[str] = (), n: int = 7, other: str = "Resto") -> DataFrame:
    """Weekly GWh per label: the ``n`` largest technologies of each group's period keep
    their title, the rest become ``other``; 0-based rank and stack bounds per week."""
    g = generation.select(*by, F.trunc("day", "week").alias("week"), "technology", "generation_mwh")
    mixed = top_n_with_other(g, by, "week", "technology", "generation_mwh", n, other, "label", "rank")
    mixed = mixed.withColumn("gwh", F.col("generation_mwh") / F.lit(1000.0)).drop("generation_mwh")
    stacked = stack_offsets(mixed, [*by, "week"], "rank", "gwh")
    return stacked.select(*by, "week", "label", "gwh", "rank", "stack_lower", "stack_upper")


def temperature_response(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Robust LOESS of demand_gwh on temp_mean_c per (group, day type), one fitted value
    per distinct temperature."""
    pts = detail.where(F.col("temp_mean_c").isNotNull() & F.col("demand_gwh").isNotNull()).select(
        *by, "day_type", "temp_mean_c", "demand_gwh")
    return loess(pts, [*by, "day_type"], "temp_mean_c", "demand_gwh", span=0.3, robust_iters=2)
