"""Streaming upserts into silver demand.

Both jobs read a folder of landed Parquet files as a stream and merge each micro-batch
into a month-partitioned silver table with ``foreachBatch``. The merge is "newer wins"
on the version columns, so late or out-of-order rows never replace newer ones and a
replayed micro-batch changes nothing. Progress is kept in the stream's checkpoint alone;
the table skips no batch, so a stream with a new checkpoint can go on with an existing table.

There is deliberately no event-time watermark with ``dropDuplicates``: that keeps the
first row per key and would discard late corrections.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.operators.dedup import latest_by_key
from gridwx.operators.upsert import MonthTable
from gridwx.plans import silver
from gridwx.sources import raw_documents as raw
from gridwx.sources.tables import SCHEMAS


def _run(spark: SparkSession, stream: DataFrame, handle, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stream_documents_to_demand(spark: SparkSession, source: str, state: str, max_files: int | None = None,
                               once: bool = True, file_glob: str | None = None):
    """Stream landed raw documents (``doc_id, source_file, body`` Parquet files in the
    folder ``source``, optionally only names matching ``file_glob``) into silver demand
    below ``state``; invalid documents go to the quarantine, partitioned by epoch."""
    table = MonthTable(spark, os.path.join(state, "silver_demand"), silver.DEMAND_KEYS,
                       order=("extracted_at", "doc_id", "pos"))
    reader = spark.readStream.schema(SCHEMAS["raw_feed_documents"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    quarantine = os.path.join(state, "quarantine")

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = raw.parse_envelopes(batch).persist()
        (parsed.where(F.col("reason").isNotNull()).select("doc_id", "source_file", "reason")
         .write.mode("overwrite").parquet(os.path.join(quarantine, f"epoch={epoch}")))
        rows = raw.demand_rows(parsed.where(F.col("reason").isNull()).drop("reason"))
        latest = latest_by_key(rows, silver.DEMAND_KEYS, ["extracted_at", "doc_id", "pos"])
        table.upsert(latest, how="newer")
        parsed.unpersist()

    table.resume()
    return _run(spark, stream, handle, os.path.join(state, "checkpoint"), once), table


def stream_readings_to_demand(spark: SparkSession, source: str, state: str, max_files: int | None = None,
                              once: bool = True, file_glob: str | None = None):
    """Stream landed demand readings (Parquet files under ``source``) into silver demand
    below ``state``: NULL areas dropped, the latest stamp per (area_code, day) winning,
    ties to the larger reading id."""
    table = MonthTable(spark, os.path.join(state, "silver_demand"), silver.DEMAND_KEYS,
                       order=("extracted_at", "reading_id"))
    reader = spark.readStream.schema(SCHEMAS["demand_readings"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.upsert(silver.demand_from_readings(batch), how="newer")

    table.resume()
    return _run(spark, stream, handle, os.path.join(state, "checkpoint"), once), table


def demand_table(table: MonthTable, columns) -> DataFrame:
    """The streamed table in its published columns."""
    return table.read().select(*columns)
