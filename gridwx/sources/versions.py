"""Tables with a lasting place: new files are written beside the old, then readers are switched to them.

What a table consists of is told by an entry: its schema, and either the folder of its current
version or, for tables partitioned by month, the version of every month. Entries become visible when they are
published in a folder's ``_CURRENT`` file, all at once. Readers that started before go on with
the files they know; old files stay until the owner of the folder removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridwx.sources import fs

CURRENT = "_CURRENT"
MONTH, VERSION = "month", "version"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder name of a NULL partition value


def publish(spark: SparkSession, folder: str, state: dict) -> None:
    """Make ``state`` the current one of ``folder``, in one step."""
    fs.replace_marker(spark, f"{folder}/{CURRENT}", json.dumps(state))


def current(spark: SparkSession, folder: str) -> dict | None:
    """The current state of ``folder``; None before anything was published."""
    mark = fs.read_marker(spark, f"{folder}/{CURRENT}")
    return None if mark is None else json.loads(mark)


def write_version(df: DataFrame, path: str) -> dict:
    """Write ``df`` as a new version of the table at ``path``; returns its entry, unpublished."""
    version = f"{VERSION}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{version}")
    return {"schema": df.schema.jsonValue(), "folder": version}


def write_months(df: DataFrame, path: str, entry: dict | None = None, touched: Iterable[str | None] | None = None) -> dict:
    """Write rows with a ``month`` column as new versions of their months; returns the table's new entry, unpublished.

    Only months in ``touched`` are replaced, or removed if ``df`` has no rows of them; the others stay as ``entry``
    has them, with their files. Without ``touched`` the whole table is replaced.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex[:12]
    # Each month is gathered for few files; Spark still splits large ones.
    (df.hint("rebalance", F.col(MONTH)).withColumn(VERSION, F.lit(version))
     .write.mode("append").partitionBy(MONTH, VERSION).parquet(path))
    replaced = None if touched is None else {folder_of(m) for m in touched}
    stay = {} if entry is None or replaced is None else {m: v for m, v in entry["months"].items() if m not in replaced}
    written = {p.split("/")[-2].removeprefix(f"{MONTH}="): version for p in fs.glob(spark, f"{path}/{MONTH}=*/{VERSION}={version}")}
    return {"schema": df.schema.jsonValue(), "months": stay | written}


def folder_of(month: str | None) -> str:
    return NO_MONTH if month is None else month


def read_entry(spark: SparkSession, path: str, entry: dict) -> DataFrame:
    """The table at ``path`` as its entry describes it; tables by month have their ``month`` column."""
    schema = StructType.fromJson(entry["schema"])
    if "folder" in entry:
        return spark.read.schema(schema).parquet(f"{path}/{entry['folder']}")
    if not entry["months"]:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{MONTH}={m}/{VERSION}={v}" for m, v in sorted(entry["months"].items())]
    rows = spark.read.schema(schema.add(VERSION, StringType())).option("basePath", path).parquet(*folders)
    return rows.drop(VERSION)
