"""Incremental silver loads from raw documents and batch upserts of readings.

A load reads the target's newest extraction stamp (the watermark), keeps only valid
documents strictly newer than it (before parsing their payloads), builds the typed rows,
keeps the latest per key, checks the schema, and upserts into the month-partitioned
table with delete-then-insert semantics. With no target the load is a full build.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.operators.upsert import MonthTable, after_watermark, instant
from gridwx.plans import silver


@dataclass(frozen=True)
class SilverSpec:
    """How one silver table is built from valid documents and keyed."""

    name: str
    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


DEMAND = SilverSpec("silver_demand", silver.DEMAND_KEYS, silver.demand_from_documents)
GENERATION = SilverSpec("silver_generation", silver.GENERATION_KEYS, silver.generation_from_documents)
WEATHER = SilverSpec("silver_weather", silver.WEATHER_KEYS, silver.weather_from_documents)
SPECS = (DEMAND, GENERATION, WEATHER)


def table_for(spark: SparkSession, spec: SilverSpec, folder: str) -> MonthTable:
    return MonthTable(spark, f"{folder}/{spec.name}", spec.keys)


def incremental_load(spark: SparkSession, valid_docs: DataFrame, spec: SilverSpec, folder: str,
                     run_id: str | None = None) -> DataFrame:
    """One load of ``spec``'s table below ``folder``; returns the table after the load.

    The watermark is strict and table-wide: a document stamped at or before the newest
    stored stamp is skipped. A missing or empty table loads everything.
    """
    table = table_for(spark, spec, folder)
    table.resume()
    batch = spec.build(after_watermark(valid_docs, "extracted_at", table.watermark()))
    if not table.exists():
        return table.write_full(batch)
    return table.upsert(batch, how="replace", run_id=run_id)


def full_build(spark: SparkSession, valid_docs: DataFrame, spec: SilverSpec, folder: str) -> DataFrame:
    """Rebuild ``spec``'s table from every valid document."""
    return table_for(spark, spec, folder).write_full(spec.build(valid_docs))


def two_loads(spark: SparkSession, valid_docs: DataFrame, spec: SilverSpec, folder: str, cutoff) -> DataFrame:
    """Load 1 from documents stamped before ``cutoff``, then load 2 from everything newer
    than the table's watermark."""
    first = valid_docs.where(F.col("extracted_at") < instant(cutoff))
    incremental_load(spark, first, spec, folder)
    return incremental_load(spark, valid_docs, spec, folder)


def midpoint_stamp(df: DataFrame, col: str = "extracted_at"):
    """The instant halfway between the smallest and largest stamp (a default cutoff)."""
    row = df.agg(F.unix_micros(F.min(col)).alias("lo"), F.unix_micros(F.max(col)).alias("hi")).first()
    if row["lo"] is None:
        return None
    return row["lo"] + (row["hi"] - row["lo"]) // 2


def upsert_readings(spark: SparkSession, readings: DataFrame, build: Callable[[DataFrame], DataFrame],
                    keys, folder: str, cutoff) -> DataFrame:
    """Target: silver from readings stamped at or before ``cutoff``; batch: silver from the
    later readings; the batch replaces target rows with the same key, rewriting only the
    months it touches."""
    c = instant(cutoff)
    table = MonthTable(spark, folder, keys)
    table.write_full(build(readings.where(F.col("extracted_at") <= c)))
    return table.upsert(build(readings.where(F.col("extracted_at") > c)), how="replace")
