"""Top-k, top-k with an 'other' bucket, and the peak row per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOISE = 6  # decimals of a total that count; sums in another order differ beyond them


def category_totals(df: DataFrame, by: Sequence[str], cat: str, value: str, out: str = "total") -> DataFrame:
    """Sum of ``value`` per group and category, NULL counted as 0."""
    return df.groupBy(*by, cat).agg(F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias(out))


def top_n(totals: DataFrame, by: Sequence[str], cat: str, total: str, n: int, rank: str = "rank") -> DataFrame:
    """The ``n`` largest categories per group, ties to the category first in code-point order.

    ``rank`` is 1 for the largest. Per group this is a window with a rank limit, which
    Spark evaluates with a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.round(total, NOISE).desc(), F.col(cat).asc())
    return totals.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n_with_other(
    df: DataFrame, by: Sequence[str], period: str, cat: str, value: str,
    n: int = 7, other: str = "Resto", label: str = "label", rank: str = "rank",
) -> DataFrame:
    """Keep the ``n`` largest categories per group by their total over all periods (NULL
    as 0, ties to the category first in code-point order); the rest become ``other``.
    Returns one row per (group, period, label) with the summed ``value`` and a 0-based
    ``rank`` (``other`` takes ``n``). A category that is itself named ``other`` joins the rest.

    Rows are first reduced to one per (group, period, category) by an aggregate with a
    map-side combine, so a hot group ships sums, not rows. Those sums (bounded by periods
    x categories per group) are hash-partitioned once by group; the category totals, the
    ranking, the relabelling and the final sums then run inside each partition, and the
    output stays partitioned by group for windows that follow.
    """
    per_period = df.groupBy(*by, period, cat).agg(F.sum(value).alias("_v"))
    per_period = per_period.repartition(*by) if by else per_period.coalesce(1)
    totals = Window.partitionBy(*by, cat)
    order = Window.partitionBy(*by).orderBy(F.round("_total", NOISE).desc(), F.col(cat).asc())
    ranked = (per_period
              .withColumn("_total", F.sum(F.coalesce(F.col("_v"), F.lit(0.0))).over(totals))
              .withColumn("_pos", F.dense_rank().over(order) - 1))
    named = (F.col("_pos") < n) & ~F.col(cat).eqNullSafe(F.lit(other))
    labelled = ranked.select(
        *by, period, "_v",
        F.when(named, F.col(cat)).otherwise(F.lit(other)).alias(label),
        F.when(named, F.col("_pos")).otherwise(F.lit(n)).cast("int").alias(rank),
    )
    return labelled.groupBy(*by, period, label, rank).agg(F.sum("_v").alias(value))


def peak_row(df: DataFrame, by: Sequence[str], value: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """Per group, the row with the largest non-NULL ``value``; the earliest ``order`` day wins ties.

    A grouped max over (value, -day), computed partially before the shuffle.
    """
    packed = F.struct(F.col(value).alias("v"), (-F.unix_date(F.col(order))).alias("o"),
                      F.col(order).alias("d"), *[F.col(c) for c in keep])
    picked = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.max(packed).alias("_p"))
    return picked.select(*by, F.col("_p.d").alias(order), F.col("_p.v").alias(value), *[F.col("_p")[c].alias(c) for c in keep])
