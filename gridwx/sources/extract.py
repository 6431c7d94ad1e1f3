"""Extraction planning and landing: refresh windows, month chunks, requests, fetch, land.

A run's window is computed in Spark from a table of runs; each window is split into
calendar-month chunks, and each chunk becomes one request per source and target. The
fetch runs on executors (``mapInPandas``) through an injected transport, so a network
client, a replay of recorded responses, or a test double all plug in the same way.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.operators.dedup import latest_by_key
from gridwx.operators.joins import fan_out_join

LOOKBACK_DAYS = 7
GRID_SOURCES = ("grid_demand", "grid_generation")
WEATHER_SOURCES = ("weather_daily",)
ALL_SOURCES = GRID_SOURCES + WEATHER_SOURCES
# Which landed sources each requested source value selects.
SOURCE_GROUPS = {
    "all": list(ALL_SOURCES),
    "grid": list(GRID_SOURCES),
    "weather": list(WEATHER_SOURCES),
    "grid_demand": ["grid_demand"],
    "grid_generation": ["grid_generation"],
    "weather_daily": ["weather_daily"],
}
# Fetch policy: attempts per request, timeout in seconds, and waits between attempts.
ATTEMPTS, TIMEOUT_S, BACKOFF_S = 3, 30, (1, 2, 4)


def distinct_runs(runs: DataFrame) -> DataFrame:
    """A run listed twice repeats the identical row; keep one."""
    return runs.dropDuplicates(["run_id"])


def refresh_windows(runs: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """run_id, target_day (UTC date of the run minus one day), window_start (first of the
    month containing target_day minus ``lookback`` days) and window_end (target_day)."""
    target = F.date_sub(F.to_date(F.col("run_ts")), 1)
    return distinct_runs(runs).select(
        "run_id", target.alias("target_day"),
        F.trunc(F.date_sub(target, lookback), "month").alias("window_start"),
        target.alias("window_end"))


def run_ranges(runs: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """run_id, source, range_start, range_end: the explicit range when both ends are set,
    the refresh window when both are NULL; runs with one end set are left out."""
    target = F.date_sub(F.to_date(F.col("run_ts")), 1)
    r = distinct_runs(runs)
    both = F.col("range_start").isNotNull() & F.col("range_end").isNotNull()
    neither = F.col("range_start").isNull() & F.col("range_end").isNull()
    return r.where(both | neither).select(
        "run_id", "source",
        F.when(both, F.col("range_start")).otherwise(F.trunc(F.date_sub(target, lookback), "month")).alias("range_start"),
        F.when(both, F.col("range_end")).otherwise(target).alias("range_end"))


def month_chunks(ranges: DataFrame, start: str = "range_start", end: str = "range_end",
                 keep: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """One row per calendar month a range touches, clipped to the range; a reversed
    range gives nothing (filtered before the sequence is generated)."""
    ok = ranges.where(F.col(start) <= F.col(end))
    months = F.sequence(F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"), F.expr("INTERVAL 1 MONTH"))
    exploded = ok.select(*keep, start, end, F.explode(months).alias("_m"))
    return exploded.select(
        *keep,
        F.greatest(F.col("_m"), F.col(start)).alias("chunk_start"),
        F.least(F.last_day(F.col("_m")), F.col(end)).alias("chunk_end"))


def run_chunks(runs: DataFrame) -> DataFrame:
    """run_id, source, chunk_start, chunk_end for every run."""
    return month_chunks(run_ranges(runs), keep=("run_id", "source"))


def request_plan(runs: DataFrame, areas: DataFrame, sites: DataFrame, newest_only: bool = False) -> DataFrame:
    """One request per (run, chunk, selected source, target area or site).

    Grid sources target every area; the weather source targets every site, tagged with
    its area. The output is by definition every chunk times every target of its kind;
    the product is salted, so no single task holds all requests of one kind.

    With ``newest_only`` the plan has only the requests that :func:`newest_per_file` keeps.
    As a run targets every area, the newest run of a source and month is the newest for
    each of its files; it is chosen before the product, which then no longer grows with the runs.
    """
    spark = runs.sparkSession
    selection = spark.createDataFrame(
        [(k, s) for k, v in SOURCE_GROUPS.items() for s in v], "requested string, source string")
    chunks = run_chunks(runs).withColumnRenamed("source", "requested")
    chosen = chunks.join(F.broadcast(selection), "requested", "inner").drop("requested")
    if newest_only:
        chosen = newest_per_file(chosen, runs, by=("source",))
    grid_targets = areas.select("area_code", F.lit(None).cast("string").alias("site_code"),
                                F.lit("grid").alias("_kind")).distinct()
    site_area = sites.join(
        areas.select(F.col("area_id").alias("_aid"), F.col("area_code")),
        F.col("area_id") == F.col("_aid"), "left")
    weather_targets = site_area.select("area_code", "site_code", F.lit("weather").alias("_kind"))
    targets = grid_targets.unionByName(weather_targets)
    kind = F.when(F.col("source").isin(*WEATHER_SOURCES), F.lit("weather")).otherwise(F.lit("grid"))
    plan = fan_out_join(chosen.withColumn("_kind", kind), targets, "_kind")
    return plan.select("run_id", "chunk_start", "chunk_end", "source", "area_code", "site_code")


def request_spec(plan: DataFrame) -> DataFrame:
    """Add a request address and its parameters to each planned request.

    Addresses are relative (``<source>/<area or site>``); the transport decides the
    service base, so the same plan can target a live service or a recorded replay.
    """
    return plan.withColumn(
        "address", F.concat_ws("/", F.col("source"), F.coalesce(F.col("site_code"), F.col("area_code")))
    ).withColumn(
        "params", F.create_map(
            F.lit("start_date"), F.date_format("chunk_start", "yyyy-MM-dd"),
            F.lit("end_date"), F.date_format("chunk_end", "yyyy-MM-dd"),
            F.lit("time_trunc"), F.lit("day")))


Transport = Callable[[str, dict], tuple[int, str | None]]


def fetch_with_retries(transport: Transport, address: str, params: dict,
                       attempts: int = ATTEMPTS, waits=BACKOFF_S, sleep=time.sleep) -> str:
    """Call ``transport`` until it returns status 200; a non-200 reply or an exception
    is retried after the next wait; after the last attempt the error is raised."""
    last: Exception | None = None
    for i in range(attempts):
        try:
            status, body = transport(address, params)
            if status == 200:
                return body
            last = RuntimeError(f"status {status} for {address}")
        except Exception as exc:
            last = exc
        if i + 1 < attempts:
            sleep(waits[min(i, len(waits) - 1)])
    raise RuntimeError(f"request failed after {attempts} attempts: {address}") from last


def fetch(spec: DataFrame, transport: Transport, partitions: int = 8) -> DataFrame:
    """Fetch every planned request on executors; adds a ``response`` column (JSON text).

    ``partitions`` caps how many requests run at once. Task retries repeat requests, so
    land the responses (with one stamp fixed per run) before using them.
    """
    out_schema = spec.schema.add("response", "string")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.copy()
            pdf["response"] = [
                fetch_with_retries(transport, a, dict(p) if p is not None else {})
                for a, p in zip(pdf["address"], pdf["params"])
            ]
            yield pdf

    return spec.repartition(partitions).mapInPandas(run, out_schema)


def site_month_responses(silver_weather: DataFrame, sites: DataFrame, areas: DataFrame) -> DataFrame:
    """Per (area_code, site_code, month), the site's daily weather as a service response:
    ``{"latitude", "longitude", "daily": {"time": [...], "temperature_2m_max": [...], ...}}``.

    A month holds at most 31 days per site, so each list is small.
    """
    located = silver_weather.join(sites.select("site_code", "area_id", "latitude", "longitude"), "site_code", "inner")
    days = (located.join(areas.select("area_id", "area_code"), "area_id", "inner").drop("area_id")
            .withColumn("month", F.date_format("day", "yyyy-MM")))
    per_month = days.groupBy("area_code", "site_code", "month", "latitude", "longitude").agg(
        F.array_sort(F.collect_list(F.struct(
            "day", "temp_max_c", "temp_min_c", "temp_mean_c", "precipitation_mm"))).alias("_d"))
    daily = F.struct(
        F.transform("_d", lambda r: F.date_format(r["day"], "yyyy-MM-dd")).alias("time"),
        F.transform("_d", lambda r: r["temp_max_c"]).alias("temperature_2m_max"),
        F.transform("_d", lambda r: r["temp_min_c"]).alias("temperature_2m_min"),
        F.transform("_d", lambda r: r["temp_mean_c"]).alias("temperature_2m_mean"),
        F.transform("_d", lambda r: r["precipitation_mm"]).alias("precipitation_sum"),
    )
    return per_month.select(
        "area_code", "site_code", "month",
        F.to_json(F.struct("latitude", "longitude", daily.alias("daily"))).alias("response"))


def bundle_weather_responses(responses: DataFrame, by=("area_code", "month")) -> DataFrame:
    """One document per (area_code, month): the area's per-site responses of that month in
    one JSON array, each tagged with its site as ``ciudad``, in site order.

    Each bundle holds one element per site of the area, so its size is bounded by the
    area's site count, not by the data volume.
    """
    grouped = responses.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("site_code", "response"))).alias("_els"))

    def element(s):
        r = F.parse_json(s["response"])
        return F.struct(
            s["site_code"].alias("ciudad"),
            F.try_variant_get(r, "$.latitude", "double").alias("latitude"),
            F.try_variant_get(r, "$.longitude", "double").alias("longitude"),
            F.try_variant_get(r, "$.daily", "variant").alias("daily"))

    elements = F.transform("_els", element)
    return grouped.select(*by, F.to_json(elements).alias("payload"))


def envelope(df: DataFrame, source: str | F.Column, extracted_at, payload: str = "payload") -> DataFrame:
    """Add ``body``: the payload (JSON text) wrapped with its source and UTC extraction stamp,
    as one single-line JSON envelope."""
    ts = extracted_at if isinstance(extracted_at, F.Column) else F.lit(extracted_at).cast("timestamp")
    stamp = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    src = F.lit(source) if isinstance(source, str) else source
    body = F.to_json(F.struct(stamp.alias("extracted_at"), src.alias("source"),
                              F.parse_json(F.col(payload)).alias("payload")))
    return df.withColumn("body", body)


REQUEST_KEYS = ("source", "area_code", "site_code", "chunk_start", "chunk_end")


def newest_per_file(spec: DataFrame, runs: DataFrame, by: Sequence[str] = ("source", "area_code")) -> DataFrame:
    """Only the requests of the newest run for each landed file: ``by`` and the month.

    A re-extraction replaces the month's file, so when a batch of runs is replayed at
    once the older runs' requests for the same file would be overwritten; they are not
    fetched. The choice is made on (file, run) pairs, a short list per file.
    """
    stamps = distinct_runs(runs).select("run_id", "run_ts")
    files = spec.select("run_id", *by, F.date_format("chunk_start", "yyyy-MM").alias("_month")).distinct()
    newest = latest_by_key(files.join(stamps, "run_id", "inner"), [*by, "_month"], ["run_ts", "run_id"])
    keep = newest.select("run_id", *by, "_month")
    tagged = spec.withColumn("_month", F.date_format("chunk_start", "yyyy-MM"))
    cond = [tagged[k].eqNullSafe(keep[k]) for k in ("run_id", *by, "_month")]
    return tagged.join(keep, cond, "left_semi").drop("_month")


def land_responses(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed documents for fetched responses: one envelope per (run, source, area, month),
    stamped with the run's instant; weather responses of an area's sites are bundled.

    Returns doc_id, source_file, run_id, extracted_at and body for every envelope. Only the
    newest run of a file counts (a re-extraction replaces the month's file); it is chosen
    on the keys, before any body is built.
    """
    stamps = distinct_runs(runs).select("run_id", F.col("run_ts").alias("extracted_at"))
    r = newest_per_file(responses.where(F.col("response").isNotNull()), runs)
    r = r.withColumn("month", F.date_format("chunk_start", "yyyy-MM"))
    grid = r.where(F.col("source").isin(*GRID_SOURCES)).select(
        "run_id", "source", "area_code", "month", F.col("response").alias("payload"))
    weather = bundle_weather_responses(
        r.where(F.col("source").isin(*WEATHER_SOURCES)).where(F.col("area_code").isNotNull()),
        by=("run_id", "area_code", "month"),
    ).withColumn("source", F.lit("weather_daily"))
    docs = grid.unionByName(weather).join(stamps, "run_id", "inner")
    path = F.concat_ws("/", F.lit("raw"), F.col("source"), F.col("area_code"), F.concat(F.col("month"), F.lit(".json")))
    docs = envelope(docs.withColumn("source_file", path), F.col("source"), F.col("extracted_at"))
    return docs.select(F.xxhash64("source_file", "run_id").alias("doc_id"), "source_file", "run_id",
                         "extracted_at", "body")


def fetch_and_land(spec: DataFrame, transport: Transport, runs: DataFrame, folder: str,
                   partitions: int = 8) -> DataFrame:
    """Fetch every planned request once, write the responses below ``folder``, and land
    envelopes from that written copy.

    Writing first means each request is sent once per successful task: the landing step
    reads the stored responses in several branches, and a lost executor recomputes from
    storage instead of calling the services again.
    """
    path = f"{folder}/responses"
    # Landing needs neither addresses nor parameters.
    fetch(spec, transport, partitions).drop("address", "params").write.mode("overwrite").parquet(path)
    stored = spec.sparkSession.read.parquet(path)
    return land_responses(stored, runs)
