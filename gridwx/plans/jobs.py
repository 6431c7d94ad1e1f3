"""Runnable jobs: each takes a session and the folder holding the landed tables.

Jobs that must write (tables, exports, streams) write below a fresh run folder under the
session's checkpoint root and return what they wrote, read back from storage.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.functions.dates import local_day
from gridwx.operators.loess import binned_loess
from gridwx.operators.upsert import MonthTable, after_watermark, instant
from gridwx.plans import analytics, conformed, dashboard, demand_models, gold, monitoring, quality, silver, stored
from gridwx.plans.incremental import DEMAND, GENERATION, WEATHER, full_build, midpoint_stamp, two_loads, upsert_readings
from gridwx.plans.refresh import changed_facts, daily_refresh, gold_tables, load_documents, publish_if_clean, write_gold
from gridwx.session import apply_settings, checkpoint_root, run_folder
from gridwx.sources import extract, landing, versions
from gridwx.sources import raw_documents as raw
from gridwx.sources.export import export_csv, export_tables, read_csv, register_views, view_row_counts
from gridwx.sources.tables import Landed, stream_place
from gridwx.sources.writes import run_concurrently
from gridwx.streaming.upserts import demand_table, stream_documents_to_demand, stream_readings_to_demand

NATIONAL_AREA = dashboard.NATIONAL_AREA


def job(fn):
    """Pin the session settings the results depend on (UTC time zone, ANSI) before a job."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs):
        apply_settings(spark)
        return fn(spark, root, *args, **kwargs)

    return run


# ---- shared inputs ---------------------------------------------------------------------

@job
def silver_demand(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Silver demand from the landed readings of a period."""
    readings = dashboard.readings_in_period(Landed(spark, root).demand_readings, "reading_time", start, end)
    return silver.demand_from_readings(readings)


@job
def silver_generation(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Silver generation from the landed readings of a period."""
    readings = dashboard.readings_in_period(Landed(spark, root).generation_readings, "reading_time", start, end)
    return silver.generation_from_readings(readings)


@job
def silver_weather(spark: SparkSession, root: str) -> DataFrame:
    """Silver weather from the landed readings."""
    return silver.weather_from_readings(Landed(spark, root).weather_readings)


@job
def fact(spark: SparkSession, root: str, area: str | None = None, start=None, end=None) -> DataFrame:
    """The daily demand, weather, degree-day and renewable-share fact per area.

    With an area or a period, only its readings are deduplicated and joined.
    """
    t = Landed(spark, root)
    weather = t.weather_readings
    if area is not None:
        weather = gold.of_area(weather, t.weather_sites, t.grid_areas, area)
    rows = gold.fact_demand_weather(silver_demand(spark, root, start, end), silver.weather_from_readings(weather),
                                    silver_generation(spark, root, start, end), t.weather_sites, t.grid_areas)
    rows = dashboard.filter_period(rows, "day", start, end)
    return rows if area is None else rows.where(F.col("area_code") == F.lit(area))


@job
def valid_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw documents that pass envelope validation."""
    return raw.valid_documents(Landed(spark, root).raw_feed_documents)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- silver from readings ----------------------------------------------------------------

@job
def latest_demand_readings(spark: SparkSession, root: str) -> DataFrame:
    """Silver daily demand: newest extraction per (area, local day)."""
    return silver_demand(spark, root)


@job
def latest_generation_readings(spark: SparkSession, root: str) -> DataFrame:
    """Silver daily generation per technology, total series removed."""
    return silver_generation(spark, root)


@job
def latest_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Silver daily weather per site."""
    return silver_weather(spark, root)


# ---- gold --------------------------------------------------------------------------------

def _gold_folder(spark: SparkSession) -> str:
    """Where gold tables are kept unless a job is told otherwise."""
    return os.path.join(checkpoint_root(spark), "gold")


@job
def build_dim_date(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replace the calendar dimension below ``folder`` and return it."""
    return write_gold({"dim_date": gold.dim_date(silver_demand(spark, root))}, folder or _gold_folder(spark))["dim_date"]


@job
def build_dim_technology(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replace the technology dimension below ``folder`` and return it."""
    return write_gold({"dim_technology": gold.dim_technology(silver_generation(spark, root))}, folder or _gold_folder(spark))["dim_technology"]


@job
def build_fact_generation(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replace the daily generation fact below ``folder`` and return it."""
    return write_gold({"fact_generation": gold.fact_generation(silver_generation(spark, root))}, folder or _gold_folder(spark))["fact_generation"]


@job
def build_fact_demand_weather(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replace the flagship daily fact below ``folder`` and return it."""
    return write_gold({"fact_demand_weather": fact(spark, root)}, folder or _gold_folder(spark))["fact_demand_weather"]


@job
def materialized_silver(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """Write the three silver tables (month-partitioned) below ``folder`` and return them
    read back, so several gold tables and rules scan them instead of recomputing them."""
    built = {
        "silver_demand": (silver_demand(spark, root), silver.DEMAND_KEYS),
        "silver_generation": (silver_generation(spark, root), silver.GENERATION_KEYS),
        "silver_weather": (silver_weather(spark, root), silver.WEATHER_KEYS),
    }
    return run_concurrently({
        name: (lambda name=name, df=df, keys=keys: MonthTable(spark, os.path.join(folder, name), keys).write_full(df))
        for name, (df, keys) in built.items()})


def _gold_inputs(spark: SparkSession, root: str, s: dict[str, DataFrame]) -> tuple[DataFrame, ...]:
    t = Landed(spark, root)
    return s["silver_demand"], s["silver_generation"], s["silver_weather"], t.weather_sites, t.grid_areas


def _export_gold(spark: SparkSession, root: str, out: str | None) -> tuple[str, DataFrame]:
    """Write gold straight to its export; returns the folder and the rows written."""
    s = materialized_silver(spark, root, os.path.join(run_folder(spark, "export"), "silver"))
    out = out or os.path.join(checkpoint_root(spark), "export")
    return out, export_tables(spark, gold_tables(*_gold_inputs(spark, root, s)), out)


@job
def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen rules over silver and gold; the report is written, and gold is
    published only if no error rule fails."""
    folder = run_folder(spark, "quality")
    s = materialized_silver(spark, root, os.path.join(folder, "silver"))
    tables = write_gold(gold_tables(*_gold_inputs(spark, root, s)), os.path.join(folder, "gold"))
    report = quality.report(
        spark, silver_demand=s["silver_demand"], silver_generation=s["silver_generation"],
        silver_weather=s["silver_weather"], dim_date=tables["dim_date"],
        dim_technology=tables["dim_technology"], fact_demand_weather=tables["fact_demand_weather"],
        fact_generation=tables["fact_generation"])
    report = _written(report, os.path.join(folder, "report"))
    publish_if_clean(spark, report, tables, os.path.join(folder, "export"))
    return report


@job
def export_gold_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export every gold table to its own Parquet folder below ``out``, replacing an earlier
    export there, and report the rows written."""
    return _export_gold(spark, root, out)[1]


@job
def register_gold_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export gold, expose each folder as a view, and list the views with their row
    counts through parameterised SQL over the views."""
    folder, _ = _export_gold(spark, root, out)
    return view_row_counts(spark, register_views(spark, folder))


@job
def daily_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily job from an empty state; returns the gold daily fact."""
    t = Landed(spark, root)
    result, _, _ = daily_refresh(spark, t.raw_feed_documents, t.weather_sites, t.grid_areas,
                                 run_folder(spark, "refresh"))
    return result


@job
def refresh_changed_gold(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Load the documents stamped before ``cutoff`` (default: the midpoint), then all others, and list the
    daily facts that the second load added or changed."""
    t, folder = Landed(spark, root), run_folder(spark, "changes")
    landing.land(t.raw_feed_documents, folder)
    valid = landing.read_landed(spark, folder)
    if cutoff is None:
        cutoff = midpoint_stamp(valid)
    before, after = (load_documents(spark, docs, t.weather_sites, t.grid_areas, folder)["fact_demand_weather"]
                     for docs in (valid.where(F.col("extracted_at") < instant(cutoff)), valid))
    return changed_facts(before, after)


@job
def dashboard_from_stored_gold(spark: SparkSession, root: str, area: str = NATIONAL_AREA, start=None, end=None,
                               state: str | None = None) -> DataFrame:
    """Daily dashboard rows of one area and period from the gold tables that the daily job keeps below ``state``.

    The daily job runs first only where it never ran; later documents show after its next run. The
    other dashboard results come from the same tables (:mod:`gridwx.plans.stored`).
    """
    state = state or os.path.join(checkpoint_root(spark), "daily", hashlib.md5(root.encode()).hexdigest()[:12])
    if versions.current(spark, os.path.join(state, "gold")) is None:
        t = Landed(spark, root)
        daily_refresh(spark, t.raw_feed_documents, t.weather_sites, t.grid_areas, state)
    return stored.daily_detail(spark, state, area, start, end)


# ---- dashboard ---------------------------------------------------------------------------

@job
def daily_detail(spark: SparkSession, root: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Daily dashboard rows of one area and period (default: its whole history)."""
    return dashboard.daily_detail(fact(spark, root, area, start, end), area)


@job
def period_kpis(spark: SparkSession, root: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Headline figures of one area and period."""
    return dashboard.kpis(daily_detail(spark, root, area, start, end))


@job
def temperature_response_curve(spark: SparkSession, root: str, area: str = NATIONAL_AREA,
                               start=None, end=None) -> DataFrame:
    """Robust LOESS of demand on temperature per day type for one area and period."""
    return dashboard.temperature_response(daily_detail(spark, root, area, start, end))


@job
def weekly_generation_mix(spark: SparkSession, root: str, area: str = NATIONAL_AREA,
                          start=None, end=None) -> DataFrame:
    """Weekly generation of one area: top seven technologies plus 'Resto', ranked and stacked."""
    g = silver_generation(spark, root, start, end).where(F.col("area_code") == F.lit(area))
    return dashboard.weekly_mix(dashboard.filter_period(g, "day", start, end).drop("area_code"))


@job
def monthly_renewable_share(spark: SparkSession, root: str, area: str = NATIONAL_AREA,
                            start=None, end=None) -> DataFrame:
    """Renewable percentage per month of one area and period."""
    f = fact(spark, root, area, start, end)
    return dashboard.monthly_share(f.where(F.col("day").isNotNull())).orderBy("month")


@job
def export_daily_csv(spark: SparkSession, root: str, area: str = NATIONAL_AREA, start=None, end=None) -> DataFrame:
    """Write the daily rows of one area and period as one UTF-8 CSV with a header; return
    the rows read back from the file."""
    rows = daily_detail(spark, root, area, start, end).orderBy("day")
    path = export_csv(rows, os.path.join(run_folder(spark, "csv"), "daily"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return read_csv(spark, path, schema)


@job
def area_daily_detail(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard rows of every area, trailing mean per area."""
    return dashboard.area_daily_detail(fact(spark, root))


@job
def area_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of every area over its whole history."""
    return dashboard.kpis(area_daily_detail(spark, root), ["area_code"])


@job
def area_weekly_mix(spark: SparkSession, root: str) -> DataFrame:
    """Weekly generation mix of every area, top seven per area plus 'Resto'."""
    return dashboard.weekly_mix(silver_generation(spark, root), ["area_code"])


@job
def area_temperature_response(spark: SparkSession, root: str) -> DataFrame:
    """Robust LOESS per area and day type over each area's whole history."""
    return dashboard.temperature_response(area_daily_detail(spark, root), ["area_code"])


@job
def binned_temperature_response(spark: SparkSession, root: str, width: float = 0.5) -> DataFrame:
    """Approximate demand-temperature curve per area and day type for unrounded
    temperatures: site means are left unrounded, binned to ``width`` degrees, and the
    curve is fitted on the bins weighted by their counts."""
    t = Landed(spark, root)
    temps = gold.with_area(silver_weather(spark, root), t.weather_sites, t.grid_areas).groupBy("area_code", "day").agg(
        F.avg("temp_mean_c").alias("temp_mean_c"))
    detail = area_daily_detail(spark, root).drop("temp_mean_c").join(temps, ["area_code", "day"], "inner")
    pts = detail.where(F.col("temp_mean_c").isNotNull() & F.col("demand_gwh").isNotNull())
    return binned_loess(pts, ["area_code", "day_type"], "temp_mean_c", "demand_gwh", width)


# ---- raw documents -------------------------------------------------------------------------

@job
def land_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed envelopes, quarantine bad files, publish the raw layer by source
    and month, and describe each published document."""
    folder = run_folder(spark, "landing")
    landing.land(Landed(spark, root).raw_feed_documents, folder)
    published = landing.read_landed(spark, folder)
    return published.select("doc_id", "source", "area_code", "month", "extracted_at",
                            raw.values_count(published).alias("values_count"))


def _ingest(spark: SparkSession, root: str, spec) -> DataFrame:
    folder = run_folder(spark, "ingest")
    landing.land(Landed(spark, root).raw_feed_documents, folder)
    valid = landing.read_landed(spark, folder)
    return full_build(spark, valid, spec, os.path.join(folder, "silver"))


@job
def ingest_demand_documents(spark: SparkSession, root: str) -> DataFrame:
    """Full build of silver demand from raw grid_demand documents."""
    return _ingest(spark, root, DEMAND)


@job
def ingest_generation_documents(spark: SparkSession, root: str) -> DataFrame:
    """Full build of silver generation from raw grid_generation documents."""
    return _ingest(spark, root, GENERATION)


@job
def ingest_weather_documents(spark: SparkSession, root: str) -> DataFrame:
    """Full build of silver weather from raw weather_daily documents."""
    return _ingest(spark, root, WEATHER)


def _two_loads(spark: SparkSession, root: str, spec, cutoff=None) -> DataFrame:
    folder = run_folder(spark, "incremental")
    landing.land(Landed(spark, root).raw_feed_documents, folder)
    valid = landing.read_landed(spark, folder)
    if cutoff is None:
        cutoff = midpoint_stamp(valid)
    return two_loads(spark, valid, spec, os.path.join(folder, "silver"), cutoff)


@job
def incremental_demand_refresh(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Two incremental loads of silver demand split at ``cutoff`` (default: the midpoint
    of the documents' stamps)."""
    return _two_loads(spark, root, DEMAND, cutoff)


@job
def incremental_generation_refresh(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Two incremental loads of silver generation split at ``cutoff``."""
    return _two_loads(spark, root, GENERATION, cutoff)


@job
def incremental_weather_refresh(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Two incremental loads of silver weather split at ``cutoff``."""
    return _two_loads(spark, root, WEATHER, cutoff)


@job
def documents_after_watermark(spark: SparkSession, root: str, watermark=None) -> DataFrame:
    """Valid documents strictly newer than ``watermark`` (all of them when it is NULL)."""
    return after_watermark(valid_documents(spark, root), "extracted_at", watermark).select(
        "doc_id", "source", "extracted_at")


@job
def stream_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed raw documents into silver demand; return the final table."""
    state = run_folder(spark, "stream-docs")
    folder, names = stream_place(spark, root, "raw_feed_documents")
    stream_documents_to_demand(spark, folder, state, file_glob=names)
    return demand_table(MonthTable(spark, os.path.join(state, "silver_demand"), silver.DEMAND_KEYS),
                        silver.DEMAND_COLUMNS)


@job
def stream_reading_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed demand readings into silver demand; return the final table."""
    state = run_folder(spark, "stream-readings")
    folder, names = stream_place(spark, root, "demand_readings")
    stream_readings_to_demand(spark, folder, state, file_glob=names)
    return demand_table(MonthTable(spark, os.path.join(state, "silver_demand"), silver.DEMAND_KEYS),
                        silver.DEMAND_COLUMNS + ["reading_id"])


# ---- upserts of readings --------------------------------------------------------------------

def _upsert(spark: SparkSession, root: str, readings: DataFrame, build, keys, cutoff) -> DataFrame:
    if cutoff is None:
        cutoff = midpoint_stamp(readings)
    return upsert_readings(spark, readings, build, keys, os.path.join(run_folder(spark, "upsert"), "silver"), cutoff)


@job
def upsert_demand_batch(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Merge newer demand readings (after ``cutoff``) into silver demand built before it."""
    return _upsert(spark, root, Landed(spark, root).demand_readings, silver.demand_from_readings,
                   silver.DEMAND_KEYS, cutoff)


@job
def upsert_generation_batch(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Merge newer generation readings into silver generation."""
    return _upsert(spark, root, Landed(spark, root).generation_readings, silver.generation_from_readings,
                   silver.GENERATION_KEYS, cutoff)


@job
def upsert_weather_batch(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Merge newer weather readings into silver weather."""
    return _upsert(spark, root, Landed(spark, root).weather_readings, silver.weather_from_readings,
                   silver.WEATHER_KEYS, cutoff)


# ---- analytics and checks -------------------------------------------------------------------

@job
def site_degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Heating and cooling degree days per weather site and day, base 18 degrees."""
    return analytics.site_degree_days(silver_weather(spark, root))


@job
def area_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather per area and day, rolled up from the area's sites."""
    t = Landed(spark, root)
    return gold.area_daily_weather(silver_weather(spark, root), t.weather_sites, t.grid_areas).select(
        "area_code", "day", "temp_mean_c", "temp_max_c", "temp_min_c", "precipitation_mean_mm", "site_count")


@job
def area_daily_generation(spark: SparkSession, root: str) -> DataFrame:
    """Renewable and total generation per area and day."""
    return gold.area_daily_generation(silver_generation(spark, root))


@job
def area_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last demand day, and the number of days, per area."""
    return analytics.area_date_bounds(silver_demand(spark, root))


@job
def area_period_means(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Mean daily demand and mean temperature per area over a period."""
    return analytics.area_period_means(fact(spark, root, None, start, end), start, end)


@job
def area_renewable_share(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Renewable share per area over a period, as a ratio of sums."""
    return analytics.area_renewable_share(fact(spark, root, None, start, end), start, end)


@job
def weekly_technology_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """GWh per area, Monday-based week and technology."""
    return analytics.weekly_technology_totals(silver_generation(spark, root, start, end), start, end)


@job
def area_monthly_renewables(spark: SparkSession, root: str) -> DataFrame:
    """Renewable percentage per area and calendar month."""
    return dashboard.monthly_share(fact(spark, root), ["area_code"])


@job
def area_rolling_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-row mean of daily demand per area."""
    return analytics.area_rolling_demand(silver_demand(spark, root))


@job
def area_peak_demand_day(spark: SparkSession, root: str) -> DataFrame:
    """Day of the highest demand per area, earliest on ties."""
    return analytics.area_peak_demand_day(silver_demand(spark, root))


@job
def missing_days_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Days without a demand value between each area's first and last day."""
    return analytics.missing_days_by_area(silver_demand(spark, root))


@job
def top_technologies(spark: SparkSession, root: str) -> DataFrame:
    """The seven largest technologies per area by total generation."""
    return analytics.top_technologies(silver_generation(spark, root))


@job
def technology_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Technologies listed under more than one renewable type."""
    return analytics.technology_type_conflicts(silver_generation(spark, root))


@job
def composite_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Generation keys delivered more than once under one extraction stamp."""
    return analytics.composite_key_violations(Landed(spark, root).generation_readings)


@job
def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Demand not above zero and daily mean temperatures outside -20 to 50."""
    return analytics.range_violations(silver_demand(spark, root), silver_weather(spark, root))


@job
def unaccepted_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Renewable types other than the two accepted ones, with row counts."""
    return analytics.unaccepted_type_values(silver_generation(spark, root))


@job
def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Site areas, parent areas and reading area codes with no matching area."""
    t = Landed(spark, root)
    return analytics.orphan_keys(t.grid_areas, t.weather_sites, t.demand_readings, t.generation_readings)


@job
def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Reading ids delivered more than once, per landed table."""
    t = Landed(spark, root)
    return analytics.repeated_deliveries([
        ("demand_readings", t.demand_readings), ("generation_readings", t.generation_readings),
        ("weather_readings", t.weather_readings)])


# ---- extraction planning ----------------------------------------------------------------------

@job
def refresh_windows(spark: SparkSession, root: str) -> DataFrame:
    """Target day and refresh window of every scheduled run."""
    return extract.refresh_windows(Landed(spark, root).refresh_runs)


@job
def month_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Each run's requested range split into calendar-month pieces."""
    return extract.month_chunks(extract.run_ranges(Landed(spark, root).refresh_runs))


@job
def request_plan(spark: SparkSession, root: str) -> DataFrame:
    """One extraction request per run, month chunk, selected source and target."""
    t = Landed(spark, root)
    return extract.request_plan(t.refresh_runs, t.grid_areas, t.weather_sites)


@job
def bundle_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    """Re-publish silver weather as raw weather documents: per area and month, the
    area's per-site responses bundled into one envelope."""
    t = Landed(spark, root)
    responses = extract.site_month_responses(silver_weather(spark, root), t.weather_sites, t.grid_areas)
    bundles = extract.bundle_weather_responses(responses)
    stamp = silver_weather(spark, root).agg(F.max("extracted_at")).first()[0]
    path = F.concat(F.lit("raw/weather_daily/"), F.col("area_code"), F.lit("/"), F.col("month"), F.lit(".json"))
    return extract.envelope(bundles.withColumn("source_file", path), "weather_daily", stamp).select(
        "area_code", "month", "source_file", "body")


# ---- further analytics ------------------------------------------------------------------------

@job
def area_monthly_degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Heating and cooling degree-day totals per area and month."""
    return analytics.area_monthly_degree_days(fact(spark, root))


@job
def weekday_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily demand per area and ISO weekday."""
    return analytics.weekday_demand_profile(fact(spark, root))


@job
def demand_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Area days whose demand was delivered in several extractions, with first and last value."""
    return analytics.demand_revisions(Landed(spark, root).demand_readings)


@job
def degree_day_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Demand's least-squares response to heating and cooling degree days per area."""
    return analytics.degree_day_sensitivity(fact(spark, root))


@job
def technology_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly share of each technology in an area's generation and its change."""
    return analytics.technology_share_by_year(silver_generation(spark, root))


# ---- monitoring ---------------------------------------------------------------------------------

@job
def unusual_demand_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an area's demand breaks away from what temperature and day type explain."""
    return monitoring.unusual_demand_days(area_daily_detail(spark, root))


@job
def holiday_adjusted_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily demand per area on working days, weekends and public holidays."""
    return monitoring.holiday_adjusted_profile(silver_demand(spark, root), Landed(spark, root).holidays)


@job
def generation_total_check(spark: SparkSession, root: str) -> DataFrame:
    """The source's total generation series against the sum of the technologies."""
    return monitoring.generation_total_check(Landed(spark, root).generation_readings)


@job
def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Months to extract again per source and area, because days have no value."""
    t = Landed(spark, root)
    weather = gold.with_area(silver_weather(spark, root), t.weather_sites, t.grid_areas)
    served = t.grid_areas.join(t.weather_sites, "area_id", "left_semi").select("area_code")
    return monitoring.backfill_plan(silver_demand(spark, root), silver_generation(spark, root), weather, served)


@job
def refresh_lookback_needs(spark: SparkSession, root: str) -> DataFrame:
    """How many days back the daily refresh must reach per source to catch late values."""
    return monitoring.refresh_lookback_needs({
        "grid_demand": silver_demand(spark, root), "grid_generation": silver_generation(spark, root),
        "weather_daily": silver_weather(spark, root)})


@job
def full_refresh_losses(spark: SparkSession, root: str) -> DataFrame:
    """What silver would lose or change if it were rebuilt from the current month files alone."""
    folder = run_folder(spark, "losses")
    landing.land(Landed(spark, root).raw_feed_documents, folder)
    return monitoring.full_refresh_losses(landing.read_landed(spark, folder))


@job
def feed_value_losses(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that become NULL in silver, per source, field and extraction month."""
    return monitoring.feed_value_losses(valid_documents(spark, root))


# ---- models of demand -----------------------------------------------------------------------------

@job
def demand_forecast_backtest(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Demand forecasts from ``start`` on beside measured demand; by default the latest demand month."""
    t = Landed(spark, root)
    demand = silver_demand(spark, root)
    if start is None:
        readings = t.demand_readings.where(F.col("area_code").isNotNull())
        start = readings.agg(F.trunc(F.max(local_day("reading_time")), "month")).first()[0]
    weather = gold.area_daily_weather(silver_weather(spark, root), t.weather_sites, t.grid_areas, count=None)
    days = demand.join(weather, ["area_code", "day"], "left")
    return demand_models.forecast_backtest(days, start)


@job
def demand_change_explained(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in demand since the year before, split into temperature, calendar and the rest."""
    return demand_models.change_explained(fact(spark, root), Landed(spark, root).holidays)


@job
def conform_technologies(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store generation below ``folder`` with one name, id and type per technology; returns the names by title.

    The folder is the tables' own: the daily job publishes only its own tables to its gold folder.
    """
    generation = silver_generation(spark, root)
    names = _written(conformed.conformed_names(generation), run_folder(spark, "names"))
    write_gold(conformed.conformed_tables(generation, names), folder or os.path.join(checkpoint_root(spark), "conformed"))
    return names
