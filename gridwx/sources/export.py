"""Sinks: gold export to Parquet, views over exported folders, and CSV export."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridwx.sources import fs
from gridwx.sources.writes import run_concurrently


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write each table in full to ``<out>/<name>`` (replacing an earlier export) and
    return table_name, row_count, counted on the written files."""
    def writer(name: str, df: DataFrame):
        def write() -> int:
            path = os.path.join(out, name)
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path).count()
        return write

    counts = run_concurrently({name: writer(name, df) for name, df in tables.items()})
    return spark.createDataFrame([(name, counts[name]) for name in tables], "table_name string, row_count bigint")


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Expose every exported Parquet folder below ``folder`` as a temporary view named
    after it; returns the view names. Analysts then query them with
    ``spark.sql(text, args={...})`` parameters."""
    names = []
    for name in fs.list_dirs(spark, folder):
        if name.startswith(("_", ".")):
            continue
        spark.read.parquet(os.path.join(folder, name)).createOrReplaceTempView(name)
        names.append(name)
    return names


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run analyst SQL over the registered views with named parameters (``:name``);
    values are bound, never pasted into the text."""
    return spark.sql(text, args=params)


def view_row_counts(spark: SparkSession, names) -> DataFrame:
    """view_name, row_count for each registered view, through parameterised SQL."""
    parts = [run_sql(spark, "SELECT :name AS view_name, count(*) AS row_count FROM IDENTIFIER(:name)", name=n)
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one UTF-8 CSV file with a header line below ``path``; returns the
    file's path. Rows keep their order (sorted by the caller); a daily result is small
    (one row per day), so one file is written."""
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("dateFormat", "yyyy-MM-dd").csv(path))
    spark = df.sparkSession
    parts = [n for n in fs.list_files(spark, path) if n.startswith("part-") and n.endswith(".csv")]
    return os.path.join(path, parts[0]) if parts else path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV written by :func:`export_csv` with its declared schema."""
    return spark.read.option("header", True).option("encoding", "UTF-8").schema(schema).csv(path)
