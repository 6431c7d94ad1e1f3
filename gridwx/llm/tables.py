"""Corpus tables, and tables written between the steps of one job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.session import run_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table below ``root``, with the columns the operators use."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back.

    Later steps start from the written files: they can be read again after executors are
    lost, and their size is known to the planner. Nothing needs the shuffle files of the write any
    more, so Spark removes them when it ends; the disk then holds one step's at a time.
    """
    spark = df.sparkSession
    path = os.path.join(run_folder(spark, name), "data")
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def staged_rows(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``staged`` with a unique number per row; returns the table and that column's name.

    The numbers are stored, so rows with equal or missing keys stay apart in later joins.
    """
    row = unused_name(df, "row_number")
    return staged(df.withColumn(row, F.monotonically_increasing_id()), name), row


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
