"""What demand depends on: forecasts from temperature and calendar, and changes since the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwx.functions.dates import iso_weekday
from gridwx.functions.numeric import cooling_degree_days, heating_degree_days
from gridwx.operators.regression import least_squares
from gridwx.plans.monitoring import HOLIDAY, WEEKEND, with_day_type

# Demand beyond so many times an area's median is a unit error.
UNIT_ERROR = 10
# Mean temperatures in degrees that a forecast believes.
PLAUSIBLE_TEMP = (-20, 50)
FORECAST_FROM = ["heating_degree_days", "cooling_degree_days", "saturday", "sunday"]
# Keeps forecasts sensible where an area has only a few days to learn from.
RIDGE = 0.01


def forecast_backtest(days: DataFrame, start: dt.date) -> DataFrame:
    """Demand forecasts for the days from ``start`` on, beside the demand that was measured.

    ``days`` has area_code, day, demand_mwh and temp_mean_c. Each area's forecast is a regression on degree days and
    weekend days, learned only from demand before ``start``. A missing or implausible temperature counts as the
    area's mean before ``start``. Without a usable value above 0 before ``start`` the forecast is the median
    of what there is, and NULL without any.
    """
    before = F.col("day") < F.lit(start)
    area = Window.partitionBy("area_code")
    temp = F.when(F.col("temp_mean_c").between(*PLAUSIBLE_TEMP), F.col("temp_mean_c"))
    known = days.where(F.col("day").isNotNull()).select(
        "area_code", "day", "demand_mwh", before.alias("_before"),
        F.coalesce(temp, F.avg(F.when(before, temp)).over(area), F.lit(18.0)).alias("_temp"),
        F.median(F.when(before, F.col("demand_mwh"))).over(area).alias("_median"))
    known = known.select(
        "*", heating_degree_days("_temp").alias("heating_degree_days"), cooling_degree_days("_temp").alias("cooling_degree_days"),
        (iso_weekday("day") == 6).cast("double").alias("saturday"), (iso_weekday("day") == 7).cast("double").alias("sunday"))
    usable = F.col("_before") & (F.col("demand_mwh") > F.col("_median") / UNIT_ERROR) & (F.col("demand_mwh") < F.col("_median") * UNIT_ERROR)
    model = least_squares(known.where(usable), ["area_code"], "demand_mwh", FORECAST_FROM, RIDGE)
    forecast = F.col("mean_demand_mwh")
    for i, x in enumerate(FORECAST_FROM):
        forecast = forecast + F.col("slopes")[i] * (F.col(x) - F.col(f"mean_{x}"))
    return known.where(~F.col("_before")).join(model, "area_code", "left").select(
        "area_code", "day", "demand_mwh", F.coalesce(forecast, F.col("_median")).alias("forecast_mwh"))


def change_explained(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each month's change in mean demand since the year before: temperature, working calendar and the rest.

    Per area, demand is regressed on degree days, weekends and holidays over all its days; a part is the slope times
    the change in the variable's monthly mean. Parts are NULL where the slopes are not unique. Days without temperature,
    without demand above 0 or with a unit error don't count.
    """
    typical = F.median(F.when(F.col("demand_mwh") > 0, F.col("demand_mwh"))).over(Window.partitionBy("area_code"))
    days = fact.select("area_code", "day", "demand_mwh", "temp_mean_c", "heating_degree_days", "cooling_degree_days", typical.alias("_typical"))
    days = days.where(F.col("temp_mean_c").isNotNull() & (F.col("demand_mwh") > 0) & (F.col("demand_mwh") <= UNIT_ERROR * F.col("_typical")))
    days = with_day_type(days, holidays).withColumns({
        "weekend": (F.col("day_type") == WEEKEND).cast("double"), "holiday": (F.col("day_type") == HOLIDAY).cast("double")})
    xs = ["heating_degree_days", "cooling_degree_days", "weekend", "holiday"]
    model = least_squares(days, ["area_code"], "demand_mwh", xs).select("area_code", "slopes")
    months = days.groupBy("area_code", F.trunc("day", "month").alias("month")).agg(*[F.avg(c).alias(c) for c in ("demand_mwh", *xs)])
    year_ago = months.select("area_code", F.add_months("month", 12).alias("month"), F.struct("demand_mwh", *xs).alias("ago"))
    heating, cooling, weekend, holiday = (F.col("slopes")[i] * (F.col(x) - F.col(f"ago.{x}")) for i, x in enumerate(xs))
    return months.join(year_ago, ["area_code", "month"]).join(model, "area_code").select(
        "area_code", "month", "demand_mwh", (F.col("demand_mwh") - F.col("ago.demand_mwh")).alias("change_mwh"),
        (heating + cooling).alias("temperature_mwh"), (weekend + holiday).alias("calendar_mwh"),
    ).withColumn("other_mwh", F.col("change_mwh") - F.col("temperature_mwh") - F.col("calendar_mwh"))
