"""The raw layer: validate landed envelopes and publish them by verdict, source and month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.operators.joins import null_safe_on
from gridwx.session import run_folder
from gridwx.sources import fs
from gridwx.sources import raw_documents as raw

SCHEMA = ("doc_id bigint, source_file string, area_code string, extracted_at timestamp, payload string, "
          "reason string, valid boolean, source string, month string")


def land(docs: DataFrame, folder: str, append_new: bool = False) -> None:
    """Parse every document once and write it below ``folder``, partitioned by verdict, source and month.

    Rejected documents keep their id, file and the reason. By default earlier documents are
    replaced. With ``append_new`` only documents whose id is not yet landed (valid or
    rejected) are parsed and appended, so a rerun over the same documents lands nothing.
    """
    spark, path, mode = docs.sparkSession, _documents(folder), "overwrite"
    if append_new and fs.exists(spark, os.path.join(path, "_SUCCESS")):
        docs, mode = _unseen(docs, spark.read.schema(SCHEMA).parquet(path)), "append"
    parsed = raw.parse_envelopes(docs).withColumn("valid", F.col("reason").isNull())
    kept = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("payload", "source", "month")]
    (parsed.select("doc_id", "source_file", "area_code", "extracted_at", "reason", "valid", *kept)
     .write.mode(mode).partitionBy("valid", "source", "month").parquet(path))


def _unseen(docs: DataFrame, landed: DataFrame) -> DataFrame:
    """Documents whose id is not landed. The new ids are found and written first, so
    Spark knows how few they are and does not move the bodies to compare ids."""
    path = run_folder(docs.sparkSession, "new-documents")
    docs.select("doc_id").join(landed.select("doc_id"), "doc_id", "left_anti").distinct().write.parquet(path)
    new = docs.sparkSession.read.schema("doc_id bigint").parquet(path)
    return docs.join(new, null_safe_on(docs, new, ["doc_id"]), "left_semi")


def _documents(folder: str) -> str:
    return os.path.join(folder, "documents")


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The valid documents below ``folder``."""
    return spark.read.schema(SCHEMA).parquet(_documents(folder)).where("valid").drop("valid", "reason")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, source_file and reason of the rejected documents below ``folder``."""
    return spark.read.schema(SCHEMA).parquet(_documents(folder)).where("not valid").select("doc_id", "source_file", "reason")
