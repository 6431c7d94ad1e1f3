"""Incremental maintenance of month-partitioned Parquet tables.

A silver table is a Parquet folder partitioned by ``month`` (``yyyy-MM`` of ``day``);
every business key contains the day, so a key never changes month. An upsert

1. stages the batch as Parquet beside the table,
2. reads only the months the batch touches (partition pruning),
3. merges them with the batch into new files beside the old ones, and
4. switches the table to them in one step.

A reader sees the table before or after a load, never a mixture, and a load that stops
changes nothing. Its staged batch has no commit mark, so :meth:`MonthTable.resume` replays it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.operators.dedup import latest_by_key
from gridwx.operators.joins import null_safe_on
from gridwx.sources import fs, versions

PARTITION = "month"
STAGING = "_staging"
COMMITTED = "_COMMITTED"
STAMP, NEWEST = "extracted_at", "newest"


class SchemaDriftError(ValueError):
    """A batch's output columns or types differ from the existing table."""


def schema_signature(df: DataFrame, ignore: Sequence[str] = (PARTITION,)) -> list[tuple[str, str]]:
    """Column names and types in order, ignoring nullability and the partition column."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name not in ignore]


def require_same_schema(target: DataFrame, batch: DataFrame) -> None:
    """Fail when names, order or types differ; nullability does not matter."""
    t, b = schema_signature(target), schema_signature(batch)
    if t != b:
        raise SchemaDriftError(f"batch columns {b} differ from table columns {t}")


def after_watermark(docs: DataFrame, col: str, watermark) -> DataFrame:
    """Rows strictly newer than ``watermark``; every row when the watermark is NULL.

    Applied before any parsing, so the filter reaches the scan.
    """
    if watermark is None:
        return docs
    return docs.where(F.col(col) > instant(watermark))


def instant(value) -> Column:
    """A stamp as a column; an int counts microseconds since 1970 in UTC, which no local clock shifts."""
    return F.timestamp_micros(F.lit(value)) if isinstance(value, int) else F.lit(value).cast("timestamp")


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete-then-insert: batch rows replace target rows with the same key (NULL-safe);
    other target rows stay, also when their key is absent from the batch."""
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, null_safe_on(target, batch_keys, keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def newer_wins(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge where a batch row replaces a stored row only if its ``order`` is larger."""
    return latest_by_key(target.unionByName(batch.select(*target.columns)), keys, order)


def with_month(df: DataFrame, day: str = "day") -> DataFrame:
    return df.withColumn(PARTITION, F.date_format(F.col(day), "yyyy-MM"))


@dataclass
class MonthTable:
    """A Parquet table partitioned by month, whose loads become visible in one step.

    Its state is one small file: the version of every month, the schema and the newest extraction stamp.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str] = ("extracted_at",)

    def entry(self) -> dict | None:
        """The published state; None while the table does not exist."""
        return versions.current(self.spark, self.path)

    def exists(self) -> bool:
        return self.entry() is not None

    def rows(self) -> DataFrame:
        """The table with its partition column ``month``."""
        entry = self.entry()
        if entry is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return versions.read_entry(self.spark, self.path, entry)

    def read(self) -> DataFrame:
        """The table without its partition column."""
        return self.rows().drop(PARTITION)

    def watermark(self) -> int | None:
        """The newest extraction stamp, in microseconds; None when absent or empty.

        Loads keep it in the table's state. After a full build the first call looks it up and keeps it.
        """
        entry = self.entry()
        if entry is None:
            return None
        if NEWEST not in entry:
            entry[NEWEST] = self.rows().agg(F.unix_micros(F.max(STAMP))).first()[0]
            versions.publish(self.spark, self.path, entry)
        return entry[NEWEST]

    def write_full(self, df: DataFrame) -> DataFrame:
        """Replace the whole table."""
        versions.publish(self.spark, self.path, versions.write_months(with_month(df), self.path))
        return self.read()

    def upsert(self, batch: DataFrame, how: str = "replace", run_id: str | None = None) -> DataFrame:
        """Merge ``batch`` into the table; ``how`` is 'replace' (delete-then-insert by key)
        or 'newer' (a row only replaces an older one). Creates the table when absent.

        A run with a given ``run_id`` is applied once and keeps its staged files as the
        record of that; without one they are removed after the merge."""
        own = run_id is None
        run_id = run_id or uuid.uuid4().hex
        stage = f"{self.path}/{STAGING}/{run_id}"
        if fs.exists(self.spark, f"{stage}/{COMMITTED}"):
            return self.read()
        if self.exists():
            require_same_schema(self.rows(), batch)
        if not fs.exists(self.spark, f"{stage}/batch/_SUCCESS"):
            self.stage_only(batch, how, run_id)
        self._merge_staged(stage, how)
        if own:
            fs.remove_own(self.spark, stage)
        return self.read()

    def stage_only(self, batch: DataFrame, how: str = "replace", run_id: str | None = None) -> str:
        """Stage a batch without merging it (a later :meth:`resume` applies it)."""
        run_id = run_id or uuid.uuid4().hex
        stage = f"{self.path}/{STAGING}/{run_id}"
        with_month(batch).write.mode("overwrite").parquet(f"{stage}/batch")
        fs.write_marker(self.spark, f"{stage}/_HOW", how)
        return stage

    def pending(self) -> list[str]:
        """Staged runs that have not been committed, oldest name first."""
        root = f"{self.path}/{STAGING}"
        return [f"{root}/{d}" for d in fs.list_dirs(self.spark, root)
                if not fs.exists(self.spark, f"{root}/{d}/{COMMITTED}")]

    def resume(self) -> int:
        """Replay every staged, uncommitted run; returns how many were replayed."""
        runs = self.pending()
        for stage in runs:
            if not fs.exists(self.spark, f"{stage}/batch/_SUCCESS"):
                continue
            how = fs.read_marker(self.spark, f"{stage}/_HOW") or "replace"
            self._merge_staged(stage, how)
        return len(runs)

    def merged(self, batch: DataFrame, touched: Sequence[str | None], how: str = "replace") -> DataFrame:
        """The rows of the touched months after ``batch`` (with its months) is merged into them."""
        if not self.exists():
            return batch
        now = self.rows()
        # Rows without a day have no month; isin would lose theirs.
        now = now.where(F.coalesce(F.col(PARTITION), F.lit("")).isin([m or "" for m in touched]))
        batch = batch.select(*now.columns)
        return replace_by_key(now, batch, self.keys) if how == "replace" else newer_wins(now, batch, self.keys, self.order)

    def _merge_staged(self, stage: str, how: str) -> None:
        spark, entry = self.spark, self.entry()
        batch = spark.read.parquet(f"{stage}/batch")
        # The touched months are a short list (one per calendar month in the batch).
        stamp = F.unix_micros(F.max(STAMP)) if STAMP in batch.columns else F.lit(None).cast("bigint")
        found = batch.groupBy(PARTITION).agg(stamp.alias("newest")).collect()
        if found or entry is None:
            touched = [r[PARTITION] for r in found]
            now = versions.write_months(self.merged(batch, touched, how), self.path, entry, touched)
            if entry is None or NEWEST in entry:
                stamps = [r["newest"] for r in found] + [(entry or {}).get(NEWEST)]
                now[NEWEST] = max((s for s in stamps if s is not None), default=None)
            versions.publish(spark, self.path, now)
        fs.write_marker(spark, f"{stage}/{COMMITTED}", "ok")
