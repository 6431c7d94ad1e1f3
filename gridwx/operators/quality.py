"""Data-quality checks. Each returns its violations; a check passes when there are none.

``quality_report`` runs a list of rules and returns one row per rule with its failure
count, severity and status, computed in one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def check_unique(df: DataFrame, cols: Sequence[str], skip_nulls: bool = True) -> DataFrame:
    """Key values occurring more than once. A single column ignores NULL; a composite key
    groups NULLs together, as a combination check does.
    """
    base = df.where(F.col(cols[0]).isNotNull()) if skip_nulls and len(cols) == 1 else df
    return base.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_range(df: DataFrame, col: str, lo: float | None = None, hi: float | None = None,
                lo_inclusive: bool = True, hi_inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside the range; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < F.lit(lo)) if lo_inclusive else (c <= F.lit(lo)))
    if hi is not None:
        bad = bad | ((c > F.lit(hi)) if hi_inclusive else (c >= F.lit(hi)))
    return df.where(c.isNotNull() & bad)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts; NULL passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent ``field``; NULL passes."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


@dataclass(frozen=True)
class Rule:
    """One named check over one table; ``failures`` is a DataFrame of violations."""

    table_name: str
    check_name: str
    failures: DataFrame
    severity: str = "error"


@dataclass(frozen=True)
class RowRule:
    """A row-level check: rows of ``table`` where ``violates`` is true fail. Row rules of
    the same table are counted together in one scan."""

    table_name: str
    check_name: str
    table: DataFrame
    violates: object
    severity: str = "error"


def not_null_rule(table_name: str, check_name: str, df: DataFrame, col: str) -> RowRule:
    return RowRule(table_name, check_name, df, F.col(col).isNull())


def range_rule(table_name: str, check_name: str, df: DataFrame, col: str, lo: float | None = None,
               hi: float | None = None, lo_inclusive: bool = True, hi_inclusive: bool = True) -> RowRule:
    """Non-NULL values outside the range fail; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < F.lit(lo)) if lo_inclusive else (c <= F.lit(lo)))
    if hi is not None:
        bad = bad | ((c > F.lit(hi)) if hi_inclusive else (c >= F.lit(hi)))
    return RowRule(table_name, check_name, df, c.isNotNull() & bad)


REPORT_SCHEMA = "table_name string, check_name string, failures bigint, severity string, status string"


def quality_report(spark: SparkSession, rules: Sequence[Rule | RowRule]) -> DataFrame:
    """One row per rule, in the given order: failure count, severity, and status pass,
    warn or fail. Row rules over the same table share one aggregate (``count_if``)."""
    order = {(r.table_name, r.check_name): i for i, r in enumerate(rules)}
    parts = []
    by_table: dict[int, list[RowRule]] = {}
    for r in rules:
        if isinstance(r, RowRule):
            by_table.setdefault(id(r.table), []).append(r)
        else:
            parts.append(r.failures.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(r.table_name).alias("table_name"), F.lit(r.check_name).alias("check_name"),
                F.col("failures").cast("bigint").alias("failures"), F.lit(r.severity).alias("severity")))
    for group in by_table.values():
        counts = group[0].table.agg(*[F.count_if(r.violates).alias(f"_r{i}") for i, r in enumerate(group)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(r.table_name).alias("table_name"), F.lit(r.check_name).alias("check_name"),
                     F.col(f"_r{i}").cast("bigint").alias("failures"), F.lit(r.severity).alias("severity"))
            for i, r in enumerate(group)]))
        parts.append(counts.select(stacked.alias("_s")).select("_s.*"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = reduce(DataFrame.unionByName, parts)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    position = F.element_at(F.create_map(*[x for (t, c), i in order.items() for x in (F.lit(f"{t}.{c}"), F.lit(i))]),
                            F.concat_ws(".", "table_name", "check_name"))
    return report.withColumn("status", status).withColumn("_pos", position).orderBy("_pos").drop("_pos")


class QualityGateError(RuntimeError):
    """Raised when an error-severity rule fails, to stop downstream writes."""


def enforce(report_rows: Sequence) -> None:
    """Raise when any collected report row has status 'fail'."""
    failed = [f"{r['table_name']}.{r['check_name']}={r['failures']}" for r in report_rows if r["status"] == "fail"]
    if failed:
        raise QualityGateError("quality rules failed: " + ", ".join(failed))
