"""Per-area analytics and data checks over silver and gold.

Every function takes DataFrames and returns a lazy DataFrame; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwx.functions.dates import calendar_columns, local_day
from gridwx.functions.numeric import cooling_degree_days, heating_degree_days
from gridwx.operators.measures import share_of_sums, weekly_totals
from gridwx.operators.quality import check_accepted_values, check_range
from gridwx.operators.ranking import category_totals, peak_row, top_n
from gridwx.operators.spine import date_bounds, missing_days
from gridwx.operators.windows import rolling_mean
from gridwx.plans.dashboard import filter_period

ACCEPTED_TYPES = ("Renovable", "No-Renovable")


def site_degree_days(silver_weather: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per site and day (0 when the mean is NULL)."""
    return silver_weather.select(
        "site_code", "day", "temp_mean_c",
        heating_degree_days("temp_mean_c", base).alias("heating_degree_days"),
        cooling_degree_days("temp_mean_c", base).alias("cooling_degree_days"))


def area_date_bounds(silver_demand: DataFrame) -> DataFrame:
    """First and last demand day and the number of days per area."""
    return date_bounds(silver_demand, "day", ["area_code"])


def area_period_means(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Mean daily demand and mean temperature per area over a period."""
    return filter_period(fact, "day", start, end).groupBy("area_code").agg(
        F.avg("demand_mwh").alias("mean_demand_mwh"), F.avg("temp_mean_c").alias("mean_temp_c"),
        F.count(F.lit(1)).alias("days"))


def area_renewable_share(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Renewable share per area over a period as a ratio of sums (NULL renewable as 0)."""
    return filter_period(fact, "day", start, end).groupBy("area_code").agg(
        share_of_sums("renewable_mwh", "total_mwh", null_num_as_zero=True).alias("renewable_share_pct"))


def weekly_technology_totals(silver_generation: DataFrame, start=None, end=None) -> DataFrame:
    """GWh per area, Monday-based week and technology; filter first, so edge weeks are partial."""
    g = filter_period(silver_generation, "day", start, end)
    return weekly_totals(g, ["area_code"], "day", "technology", "generation_mwh", "gwh").select(
        "area_code", "week", "technology", "gwh")


def area_rolling_demand(silver_demand: DataFrame) -> DataFrame:
    """Trailing seven-row mean of daily demand per area."""
    return rolling_mean(silver_demand.select("area_code", "day", "demand_mwh"), "day", "demand_mwh", 7,
                        ["area_code"], "mean_7d")


def area_peak_demand_day(silver_demand: DataFrame) -> DataFrame:
    """Day of the highest non-NULL demand per area; the earliest day wins ties."""
    return peak_row(silver_demand, ["area_code"], "demand_mwh", "day").select(
        "area_code", "day", "demand_mwh").withColumnRenamed("day", "peak_day").withColumnRenamed(
        "demand_mwh", "peak_demand_mwh")


def missing_days_by_area(silver_demand: DataFrame) -> DataFrame:
    """Calendar days with no silver row between each area's first and last day."""
    return missing_days(silver_demand.select("area_code", "day"), "day", ["area_code"]).select("area_code", "day")


def top_technologies(silver_generation: DataFrame, n: int = 7) -> DataFrame:
    """Up to ``n`` largest technologies per area by total generation (NULL as 0)."""
    totals = category_totals(silver_generation, ["area_code"], "technology", "generation_mwh", "total_mwh")
    return top_n(totals, ["area_code"], "technology", "total_mwh", n, "rank").select(
        "area_code", F.col("rank").cast("int").alias("rank"), "technology", "total_mwh")


def technology_type_conflicts(silver_generation: DataFrame) -> DataFrame:
    """Technologies listed under two or more renewable types (NULL counts as a type)."""
    pairs = silver_generation.select("technology", "renewable_type").distinct()
    return (
        pairs.groupBy("technology")
        .agg(F.array_sort(F.collect_list("renewable_type")).alias("types"),
             F.count(F.lit(1)).alias("type_count"))
        .where(F.col("type_count") >= 2)
    )


def composite_key_violations(generation_readings: DataFrame) -> DataFrame:
    """(area_code, day, technology, extracted_at) groups of distinct deliveries with more
    than one row; NULLs group together."""
    distinct = generation_readings.select(
        "reading_id", "area_code", local_day("reading_time").alias("day"), "technology", "extracted_at"
    ).dropDuplicates(["reading_id"])
    return (
        distinct.groupBy("area_code", "day", "technology", "extracted_at")
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )


def range_violations(silver_demand: DataFrame, silver_weather: DataFrame) -> DataFrame:
    """Demand not above zero and daily mean temperatures outside [-20, 50]."""
    demand = check_range(silver_demand, "demand_mwh", lo=0.0, lo_inclusive=False).select(
        F.lit("demand_positive").alias("check_name"), F.col("area_code").alias("series_code"), "day",
        F.col("demand_mwh").alias("value"))
    temp = check_range(silver_weather, "temp_mean_c", lo=-20.0, hi=50.0).select(
        F.lit("temp_mean_range").alias("check_name"), F.col("site_code").alias("series_code"), "day",
        F.col("temp_mean_c").alias("value"))
    return demand.unionByName(temp)


def unaccepted_type_values(silver_generation: DataFrame) -> DataFrame:
    """Renewable types other than the two accepted ones, with their row counts."""
    return check_accepted_values(silver_generation, "renewable_type", ACCEPTED_TYPES)


def orphan_keys(areas: DataFrame, sites: DataFrame, demand_readings: DataFrame,
                generation_readings: DataFrame) -> DataFrame:
    """Distinct non-NULL child values with no parent area, with the rows carrying them."""
    area_ids = areas.select(F.col("area_id").alias("_parent")).distinct()
    area_codes = areas.select(F.col("area_code").alias("_parent")).distinct()

    def orphans(child: DataFrame, col: str, name: str, parents: DataFrame) -> DataFrame:
        counted = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        missing = counted.join(parents, counted[col] == parents["_parent"], "left_anti")
        return missing.select(F.lit(name).alias("child"), F.col(col).cast("string").alias("child_value"), "rows")

    parts = [
        orphans(sites, "area_id", "weather_sites.area_id", area_ids),
        orphans(areas, "parent_area_id", "grid_areas.parent_area_id", area_ids),
        orphans(demand_readings, "area_code", "demand_readings.area_code", area_codes),
        orphans(generation_readings, "area_code", "generation_readings.area_code", area_codes),
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_deliveries(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Reading ids delivered more than once, per landed table."""
    parts = [
        df.groupBy("reading_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(F.lit(name).alias("table_name"), "reading_id", "copies")
        for name, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def area_monthly_degree_days(fact: DataFrame) -> DataFrame:
    """Heating and cooling degree-day totals per area and calendar month, with the number
    of fact days and the mean of the daily mean temperature."""
    return fact.groupBy("area_code", F.trunc("day", "month").alias("month")).agg(
        F.sum("heating_degree_days").alias("heating_degree_days"),
        F.sum("cooling_degree_days").alias("cooling_degree_days"),
        F.avg("temp_mean_c").alias("mean_temp_c"),
        F.count(F.lit(1)).alias("days"))


def weekday_demand_profile(fact: DataFrame) -> DataFrame:
    """Mean daily demand per area and ISO weekday, with the weekday's name and the number
    of days with a demand value: the working-calendar effect on demand."""
    days = fact.where(F.col("day").isNotNull()).withColumn("_calendar", F.struct(*calendar_columns("day")))
    return days.groupBy("area_code", "_calendar.iso_weekday", "_calendar.day_name").agg(
        F.avg("demand_mwh").alias("mean_demand_mwh"), F.count("demand_mwh").alias("days"))


def demand_revisions(demand_readings: DataFrame) -> DataFrame:
    """Per (area, day) delivered in more than one extraction: how many distinct
    extractions, the first and the last value (earliest and latest stamp, ties to the
    smaller and the larger reading id), the change between them, and how many days after
    the business day the last extraction came."""
    rows = demand_readings.where(F.col("area_code").isNotNull()).select(
        "area_code", local_day("reading_time").alias("day"), "demand_mwh", "extracted_at", "reading_id")
    version = F.struct("extracted_at", "reading_id")
    per_key = rows.groupBy("area_code", "day").agg(
        F.count_distinct("reading_id").alias("versions"),
        F.min_by("demand_mwh", version).alias("first_value"),
        F.max_by("demand_mwh", version).alias("last_value"),
        F.max("extracted_at").alias("last_extracted_at"))
    return per_key.where(F.col("versions") > 1).select(
        "area_code", "day", "versions", "first_value", "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"), "last_extracted_at",
        F.datediff(F.to_date("last_extracted_at"), F.col("day")).cast("bigint").alias("days_late"))


def degree_day_sensitivity(fact: DataFrame) -> DataFrame:
    """How demand responds to heating and cooling degree days, per area: least-squares
    slope (MWh per degree day), intercept, R^2 and day count of demand on heating degree
    days over days with heating, and likewise for cooling. Built-in regression
    aggregates, so each area is one partial-aggregate group."""
    heat = F.col("heating_degree_days") > 0
    cool = F.col("cooling_degree_days") > 0
    y = F.col("demand_mwh")

    def on(cond, x):
        return F.when(cond, y), F.when(cond, F.col(x))

    hy, hx = on(heat, "heating_degree_days")
    cy, cx = on(cool, "cooling_degree_days")
    return fact.groupBy("area_code").agg(
        F.regr_slope(hy, hx).alias("heating_slope"), F.regr_intercept(hy, hx).alias("heating_intercept"),
        F.regr_r2(hy, hx).alias("heating_r2"), F.regr_count(hy, hx).alias("heating_days"),
        F.regr_slope(cy, cx).alias("cooling_slope"), F.regr_intercept(cy, cx).alias("cooling_intercept"),
        F.regr_r2(cy, cx).alias("cooling_r2"), F.regr_count(cy, cx).alias("cooling_days"))


def technology_share_by_year(silver_generation: DataFrame) -> DataFrame:
    """Each technology's share of an area's generation per calendar year (NULL as 0), and
    the change in percentage points from the area's previous year with that technology.

    Rows are reduced to (area, year, technology) sums first; the year totals and the
    previous-year lookup are windows over those sums, partitioned by area."""
    sums = silver_generation.groupBy("area_code", F.year("day").cast("bigint").alias("year"), "technology").agg(
        F.sum(F.coalesce(F.col("generation_mwh"), F.lit(0.0))).alias("mwh"))
    year_total = F.sum("mwh").over(Window.partitionBy("area_code", "year"))
    shared = sums.withColumn("share_pct", F.when(year_total != 0, F.lit(100.0) * F.col("mwh") / year_total))
    prev = F.lag("share_pct").over(Window.partitionBy("area_code", "technology").orderBy("year"))
    return shared.select("area_code", "year", "technology", (F.col("mwh") / F.lit(1000.0)).alias("gwh"), "share_pct",
                         (F.col("share_pct") - prev).alias("share_change_pts"))
