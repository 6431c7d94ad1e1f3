"""Landed tables, read with explicit schemas (never inferred)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridwx.sources import fs

SCHEMAS = {
    "grid_areas": "area_id bigint, area_code string, area_name string, parent_area_id bigint, "
                  "area_kind string, timezone string, active_from date",
    "weather_sites": "site_id bigint, site_code string, area_id bigint, site_name string, "
                     "latitude double, longitude double, elevation_m double",
    "demand_readings": "reading_id bigint, area_code string, reading_time string, demand_mwh double, "
                       "extracted_at timestamp",
    "generation_readings": "reading_id bigint, area_code string, technology string, renewable_type string, "
                           "reading_time string, generation_mwh double, mix_share double, extracted_at timestamp",
    "weather_readings": "reading_id bigint, site_code string, obs_date string, temp_max_c double, "
                        "temp_min_c double, temp_mean_c double, precipitation_mm double, extracted_at timestamp",
    "raw_feed_documents": "doc_id bigint, source_file string, body string",
    "refresh_runs": "run_id bigint, run_ts timestamp, source string, range_start date, range_end date",
    "holidays": "holiday_id bigint, area_code string, holiday_date date, holiday_name string",
}


def table_path(root: str, name: str) -> str:
    """Where a landed table lives below ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_place(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder in which a stream finds a landed table's files, and the pattern of their names.

    A table may be one file or a folder of files. Streams read folders only, so a single
    file is picked by its name from the folder above.
    """
    path = table_path(root, name)
    return (path, None) if fs.is_dir(spark, path) else (root, os.path.basename(path))


class Landed:
    """The landed tables below one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
