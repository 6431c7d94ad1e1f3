"""From raw documents to a sharded training mix, in five stages.

Each stage takes (spark, documents, folder of landed tables) and returns documents again;
the last adds the shard and slot of every row. ``run`` writes each result and starts the
next stage from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.llm.decontaminate import find_items
from gridwx.llm.mixing import mix_sources
from gridwx.llm.quality import score_quality
from gridwx.llm.sharding import assign_shards
from gridwx.llm.simhash import near_duplicates
from gridwx.llm.tables import read, staged


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return score_quality(docs).where("kept").select(docs.columns)


def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return near_duplicates(docs).where("first_of_component").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return find_items(docs, read(spark, sf_dir, "benchmark")).where(F.size("found") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that sources have their target shares of words."""
    copies = mix_sources(docs).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards of equal length."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_first_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
