"""Dashboard queries over the gold tables that the daily job keeps in its state folder.

They give what the queries of the same name over landed readings give, without rebuilding
silver and gold. Both facts are partitioned by month, so a period reads its months alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.plans import dashboard
from gridwx.plans.dashboard import NATIONAL_AREA
from gridwx.plans.refresh import read_gold


def gold_table(spark: SparkSession, state: str, name: str) -> DataFrame:
    """One gold table; facts also have their partition column ``month``."""
    return read_gold(spark, os.path.join(state, "gold"), name)


def _of(facts: DataFrame, area: str, start, end) -> DataFrame:
    return dashboard.filter_period(facts.where(F.col("area_code") == F.lit(area)), "day", start, end).drop("month")


def daily_detail(spark: SparkSession, state: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Daily dashboard rows of one area and period."""
    return dashboard.daily_detail(_of(gold_table(spark, state, "fact_demand_weather"), area, start, end), area)


def period_kpis(spark: SparkSession, state: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Headline figures of one area and period."""
    return dashboard.kpis(daily_detail(spark, state, area, start, end))


def temperature_response_curve(spark: SparkSession, state: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Robust LOESS of demand on temperature per day type."""
    return dashboard.temperature_response(daily_detail(spark, state, area, start, end))


def monthly_renewable_share(spark: SparkSession, state: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Renewable percentage per month."""
    rows = _of(gold_table(spark, state, "fact_demand_weather"), area, start, end)
    return dashboard.monthly_share(rows.where(F.col("day").isNotNull())).orderBy("month")


def weekly_generation_mix(spark: SparkSession, state: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Weekly generation by technology: the generation fact with the titles of the dimension.

    A title listed under two types has two dimension rows with one id; it joins once.
    """
    titles = gold_table(spark, state, "dim_technology").select("technology_id", "technology").distinct()
    rows = _of(gold_table(spark, state, "fact_generation"), area, start, end).join(titles, "technology_id")
    return dashboard.weekly_mix(rows.drop("area_code"))


QUERIES = {f.__name__: f for f in (daily_detail, period_kpis, temperature_response_curve,
                                   monthly_renewable_share, weekly_generation_mix)}
