"""Gold star schema: calendar and technology dimensions, generation and daily facts.

Gold is rebuilt from silver on every run. Dimensions are small by construction (one row
per calendar day, one per technology spelling and type), so Spark broadcasts them from
their file sizes; facts are keyed by (area_code, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.functions.dates import calendar_columns
from gridwx.functions.numeric import cooling_degree_days, rounded_percent, heating_degree_days
from gridwx.functions.text import md5_id
from gridwx.operators.measures import generation_rollup, weather_rollup
from gridwx.operators.spine import date_spine

FACT_COLUMNS = [
    "area_code", "day", "demand_mwh", "temp_mean_c", "temp_max_c", "temp_min_c", "precipitation_mean_mm",
    "heating_degree_days", "cooling_degree_days", "renewable_mwh", "total_mwh", "pct_renewable",
]


def dim_date(silver_demand: DataFrame) -> DataFrame:
    """One row per day from the first to the last silver demand day over all areas,
    days without demand included, with Spanish month, day and season names."""
    spine = date_spine(silver_demand, "day", (), "day")
    return spine.select("day", *calendar_columns("day"))


def dim_technology(silver_generation: DataFrame) -> DataFrame:
    """Distinct (technology, renewable_type) pairs with the MD5 id of the title.

    A title seen under two types yields two rows sharing one id; the quality gate
    reports it instead of hiding it.
    """
    pairs = silver_generation.select("technology", "renewable_type").distinct()
    return pairs.select(md5_id("technology").alias("technology_id"), "technology", "renewable_type")


def fact_generation(silver_generation: DataFrame) -> DataFrame:
    """One row per silver generation row, the technology replaced by its hashed id.

    The id is computed, not looked up, so no join with the dimension is needed.
    """
    return silver_generation.select(
        "area_code", "day", md5_id("technology").alias("technology_id"), "generation_mwh", "mix_share")


def with_area(rows: DataFrame, sites: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``area_code`` of each row's ``site_code``; sites without an area drop out.

    Sites and areas join one after the other, so Spark knows each one's size from its files.
    """
    located = rows.join(sites.select("site_code", "area_id"), "site_code", "inner")
    return located.join(areas.select("area_id", "area_code"), "area_id", "inner").drop("area_id")


def of_area(weather_readings: DataFrame, sites: DataFrame, areas: DataFrame, area: str) -> DataFrame:
    """Only the readings of one area's sites."""
    chosen = sites.join(areas.where(F.col("area_code") == F.lit(area)), "area_id", "left_semi")
    return weather_readings.join(chosen, "site_code", "left_semi")


def area_daily_weather(silver_weather: DataFrame, sites: DataFrame, areas: DataFrame,
                       count: str | None = "site_count") -> DataFrame:
    """Weather per (area_code, day) rolled up from the area's sites."""
    return weather_rollup(with_area(silver_weather, sites, areas), ["area_code", "day"], count)


def area_daily_generation(silver_generation: DataFrame) -> DataFrame:
    """Renewable and total generation per (area_code, day)."""
    return generation_rollup(silver_generation, ["area_code", "day"])


def fact_demand_weather(silver_demand: DataFrame, silver_weather: DataFrame, silver_generation: DataFrame,
                        sites: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per silver demand (area_code, day) with the area's weather rollup, degree
    days on the rounded mean temperature, and the renewable share of generation.

    Both right sides are reduced to one row per (area_code, day) before the two left
    joins, so the joins reuse the aggregates' hash partitioning on the same key.
    Degree days are 0, not NULL, on a day without weather.
    """
    weather = area_daily_weather(silver_weather, sites, areas, count=None)
    generation = generation_rollup(silver_generation, ["area_code", "day"])
    demand = silver_demand.select("area_code", "day", "demand_mwh")
    joined = demand.join(weather, ["area_code", "day"], "left").join(generation, ["area_code", "day"], "left")
    return joined.select(
        "area_code", "day", "demand_mwh", "temp_mean_c", "temp_max_c", "temp_min_c", "precipitation_mean_mm",
        heating_degree_days("temp_mean_c").alias("heating_degree_days"),
        cooling_degree_days("temp_mean_c").alias("cooling_degree_days"),
        F.col("renewable_mwh").cast("double").alias("renewable_mwh"),
        F.col("total_mwh").cast("double").alias("total_mwh"),
        rounded_percent("renewable_mwh", "total_mwh", 2).alias("pct_renewable"),
    )
