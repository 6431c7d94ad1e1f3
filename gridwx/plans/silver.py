"""Silver tables: one typed row per business key, the newest extraction winning.

Two inputs are supported: landed readings (one row per value per extraction) and raw
feed documents (one JSON file per source, area and month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.functions.dates import local_day
from gridwx.functions.text import is_total_series
from gridwx.operators.dedup import latest_by_key
from gridwx.sources import raw_documents as raw

DEMAND_KEYS = ("area_code", "day")
GENERATION_KEYS = ("area_code", "day", "technology")
WEATHER_KEYS = ("site_code", "day")

DEMAND_COLUMNS = ["area_code", "day", "demand_mwh", "extracted_at"]
GENERATION_COLUMNS = ["area_code", "day", "technology", "renewable_type", "generation_mwh", "mix_share", "extracted_at"]
WEATHER_COLUMNS = ["site_code", "day", "temp_max_c", "temp_min_c", "temp_mean_c", "precipitation_mm", "extracted_at"]


# ---- from landed readings -------------------------------------------------------------

def demand_from_readings(readings: DataFrame) -> DataFrame:
    """area_code, day, demand_mwh, extracted_at, reading_id: latest per (area_code, day).

    The day is the local business day written in ``reading_time``; ties on the stamp go
    to the larger reading id; repeated deliveries collapse.
    """
    rows = readings.where(F.col("area_code").isNotNull()).select(
        "area_code", local_day("reading_time").alias("day"), "demand_mwh", "extracted_at", "reading_id")
    return latest_by_key(rows, DEMAND_KEYS, ["extracted_at", "reading_id"])


def generation_from_readings(readings: DataFrame) -> DataFrame:
    """Latest generation per (area_code, day, technology), total series removed.

    Titles compare exactly: case, blanks and Unicode normal form make different series.
    """
    rows = readings.where(
        F.col("area_code").isNotNull() & F.col("technology").isNotNull() & ~is_total_series("technology")
    ).select(
        "area_code", local_day("reading_time").alias("day"), "technology", "renewable_type",
        "generation_mwh", "mix_share", "extracted_at", "reading_id")
    return latest_by_key(rows, GENERATION_KEYS, ["extracted_at", "reading_id"])


def weather_from_readings(readings: DataFrame) -> DataFrame:
    """Latest weather per (site_code, day); implausible values are kept."""
    rows = readings.select(
        "site_code", F.col("obs_date").try_cast("date").alias("day"), "temp_max_c", "temp_min_c",
        "temp_mean_c", "precipitation_mm", "extracted_at", "reading_id")
    return latest_by_key(rows, WEATHER_KEYS, ["extracted_at", "reading_id"])


# ---- from raw feed documents ----------------------------------------------------------

def latest_with_document(rows: DataFrame, keys, columns) -> DataFrame:
    """Latest per key by (extracted_at, doc_id), with the ``doc_id`` it comes from; the position in the document
    breaks the remaining tie, so a value listed twice in one document resolves to its last copy."""
    picked = latest_by_key(rows.select(*columns, "doc_id", "pos"), keys, ["extracted_at", "doc_id", "pos"])
    return picked.select(*columns, "doc_id")


def _latest_rows(rows: DataFrame, keys, columns) -> DataFrame:
    return latest_with_document(rows, keys, columns).select(*columns)


def demand_from_documents(valid_docs: DataFrame) -> DataFrame:
    """Typed daily demand from valid grid_demand documents (first series only)."""
    return _latest_rows(raw.demand_rows(valid_docs), DEMAND_KEYS, DEMAND_COLUMNS)


def generation_from_documents(valid_docs: DataFrame) -> DataFrame:
    """Typed daily generation per technology from valid grid_generation documents."""
    return _latest_rows(raw.generation_rows(valid_docs), GENERATION_KEYS, GENERATION_COLUMNS)


def weather_from_documents(valid_docs: DataFrame) -> DataFrame:
    """Typed daily weather per site from valid weather_daily documents."""
    return _latest_rows(raw.weather_rows(valid_docs), WEATHER_KEYS, WEATHER_COLUMNS)
