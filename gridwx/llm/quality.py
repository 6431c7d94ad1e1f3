"""Quality rules: reject texts whose statistics are outliers for their language and source.

A text is described by a vector of transformed statistics. For each language and source a
minimum-covariance-determinant estimate gives the centre and scatter of the three quarters
of its texts that lie closest together, so junk does not widen what counts as usual.
Texts far from the centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwx.llm.quality_stats import STATS, with_text_stats
from gridwx.llm.tables import staged

# Per feature, the spread that is harmless in any source; it is added to the measured one,
# so a statistic that is constant in a source does not make its first exception an outlier.
FEATURES = {
    "length": (lambda: F.log1p("n_words"), 1.5),
    "word_length": (lambda: F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))), 0.08),
    "symbols": (lambda: F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), 0.35),
    "repeated_lines": (lambda: F.log1p("n_dup_lines"), 1.0),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), 0.08),
}
X = tuple(f"_x{i}" for i in range(len(FEATURES)))
PAIRS = tuple((i, j) for i in range(len(X)) for j in range(i + 1))
CORE = 0.75          # share of each group's texts that the estimate rests on
CONSISTENCY = 1.41   # scatter of a 5-variate normal over that of its inner 75 %
PRIOR = 20           # weight, in texts, of the whole language in a source's estimate
BINS = 8             # distance classes per doubling of the squared distance


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def score_quality(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  keep_text: bool = True, cutoff: float = 38.0, steps: int = 3) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``distance`` (squared Mahalanobis) and ``kept``.

    ``cutoff`` is the largest squared distance kept; 38 passes all but 4 in 10 million draws
    of a 5-variate normal. Texts that fail the base rules take no part in the estimates.
    NULL languages and sources form groups of their own; NULL and empty texts fail the
    base rules; an empty table gives an empty result. Columns of ``df`` named like an
    added one are replaced. ``keep_text=False`` drops the text once it is measured.
    """
    added = (*STATS, "base_failed", "distance", "kept")
    rows = with_text_stats(df, text)
    out = [c for c in df.columns if c not in added and (keep_text or c != text)]
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    rows = staged(rows.select(
        *out, *STATS, base_failed().alias("base_failed"), key(lang).alias("_lang"), key(source).alias("_source"),
        *[make().cast("double").alias(x) for x, (make, _) in zip(X, FEATURES.values())]), "quality")
    good = rows.where(~F.col("base_failed")).select("_lang", "_source", *X)
    estimate = staged(_start(good), "quality-start")
    for step in range(steps):
        estimate = staged(_concentrate(good, estimate), f"quality-step{step}")
    scored = _with_distance(rows, estimate)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return scored.select(*out, *STATS, "base_failed", "distance", kept.alias("kept"))


def _start(good: DataFrame) -> DataFrame:
    """Medians and quartile spreads per language, as the first estimate of all its sources."""
    quartiles = good.groupBy("_lang").agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in X])
    out = [F.get(x, 1).alias(f"m{i}") for i, x in enumerate(X)]
    for i, j in PAIRS:
        spread = (F.get(X[i], 2) - F.get(X[i], 0)) / 1.35
        out.append((1 / F.sqrt(spread * spread + _floor(i)) if i == j else F.lit(0.0)).alias(f"r{i}{j}"))
    by_lang = quartiles.select("_lang", *out)
    return good.select("_lang", "_source").distinct().join(by_lang, "_lang")


def _floor(i: int) -> float:
    return list(FEATURES.values())[i][1] ** 2


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Squared length of R (x - m), where R is the inverse Cholesky factor of the scatter."""
    z = [sum(F.col(f"r{i}{j}") * (F.col(X[j]) - F.col(f"m{j}")) for j in range(i + 1)) for i in range(len(X))]
    return rows.join(estimate, ["_lang", "_source"], "left").withColumn("distance", sum(v * v for v in z))


def _concentrate(good: DataFrame, estimate: DataFrame) -> DataFrame:
    """One concentration step: a new estimate from the texts closest to the present one.

    Texts are summed per group and distance class, combined before the shuffle; the
    closest classes that hold ``CORE`` of the group's texts make the new estimate.
    """
    moments = [F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(f"s{i}") for i, x in enumerate(X)],
               *[F.sum(F.col(X[i]) * F.col(X[j])).alias(f"s{i}{j}") for i, j in PAIRS]]
    sums = ["n", *[f"s{i}" for i in range(len(X))], *[f"s{i}{j}" for i, j in PAIRS]]
    cls = F.floor(BINS * F.log2(F.col("distance") + 1e-3))
    classes = _with_distance(good, estimate).groupBy("_lang", "_source", cls.alias("cls")).agg(*moments)
    group = Window.partitionBy("_lang", "_source")
    before = F.sum("n").over(group.orderBy("cls").rowsBetween(Window.unboundedPreceding, -1))
    core = (classes.withColumn("before", F.coalesce(before, F.lit(0))).withColumn("all", F.sum("n").over(group))
            .where(F.col("before") < CORE * F.col("all"))
            .groupBy("_lang", "_source").agg(*[F.sum(s).alias(s) for s in sums]))
    lang = Window.partitionBy("_lang")
    weight = F.lit(float(PRIOR)) / F.sum("n").over(lang)
    step = core.select("_lang", "_source", *[(F.col(s) + weight * F.sum(s).over(lang)).alias(s) for s in sums])
    step = step.select("*", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(len(X))])
    return _inverse_factor(step.select(
        "_lang", "_source", *[f"m{i}" for i in range(len(X))],
        *[(CONSISTENCY * (F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}"))
           + (_floor(i) if i == j else 0.0)).alias(f"c{i}{j}") for i, j in PAIRS]))


def _inverse_factor(df: DataFrame) -> DataFrame:
    """Columns ``r``: the inverse of the Cholesky factor of the scatter in columns ``c``."""
    c = lambda name, i, j: F.col(f"{name}{i}{j}")
    for i, j in PAIRS:
        rest = c("c", i, j) - sum((c("l", i, k) * c("l", j, k) for k in range(j)), F.lit(0.0))
        df = df.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / c("l", j, j))
    for i, j in sorted(PAIRS, key=lambda p: p[0] - p[1]):
        rest = -sum((c("l", i, k) * c("r", k, j) for k in range(j, i)), F.lit(0.0))
        df = df.withColumn(f"r{i}{j}", (F.lit(1.0) if i == j else rest) / c("l", i, i))
    return df.select("_lang", "_source", *[f"m{i}" for i in range(len(X))], *[f"r{i}{j}" for i, j in PAIRS])
