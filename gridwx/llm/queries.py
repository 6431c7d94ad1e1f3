"""Each operator over its whole landed table, as a function of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.llm.decontaminate import find_items
from gridwx.llm.filter_audit import audit_filters, count_failures
from gridwx.llm.language_id import identify_languages
from gridwx.llm.line_dedup import remove_repeated_lines
from gridwx.llm.mixing import mix_sources
from gridwx.llm.quality import score_quality
from gridwx.llm.quality_stats import STATS
from gridwx.llm.repeated_windows import remove_repeats
from gridwx.llm.sharding import assign_shards
from gridwx.llm.simhash import near_duplicates
from gridwx.llm.tables import read
from gridwx.llm.text import utf8_bytes
from gridwx.llm.warc import read_archives, write_archives
from gridwx.session import run_folder


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    scored = score_quality(read(spark, sf_dir, "documents").drop("n_chars"), keep_text=False)
    return scored.select("doc_id", *STATS, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at target weights takes."""
    mixed = mix_sources(read(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "mix_shard")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of equally many rows."""
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", (utf8_bytes(F.col("text")) + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, text="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    groups = near_duplicates(read(spark, sf_dir, "documents").select("doc_id", "text"), keep_text=False)
    return groups.select("doc_id", "fingerprint", "component_id")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    kept = remove_repeats(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn=remainder != 1)
    return found.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score, overlaps and position."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds, and where they were."""
    kept = remove_repeated_lines(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "text", F.size("removed").alias("n_removed"), "removed")


def warc_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    path = run_folder(spark, "warc")
    write_archives(read(spark, sf_dir, "pages"), path)
    back = read_archives(spark, path)
    return back.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order of the filters."""
    return audit_filters(count_failures(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")))
