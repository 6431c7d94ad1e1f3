"""Least squares per group, solved from grouped sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this eigenvalue of their correlations, variables count as dependent.
DEPENDENT = 1e-10


def solve(covariances: Sequence[float], with_target: Sequence[float], ridge: float = 0.0) -> list[float] | None:
    """Slopes from the variables' covariances (row by row) and their covariances with the target.

    A variable that never varies gets 0. Without ``ridge``, dependent variables have no unique slopes: None.
    """
    p = len(with_target)
    cov, target = np.array(covariances, float).reshape(p, p), np.array(with_target, float)
    varies = np.diag(cov) > 0
    slopes = np.zeros(p)
    if varies.any():
        scale = np.sqrt(np.diag(cov)[varies])
        correlations = cov[np.ix_(varies, varies)] / np.outer(scale, scale) + ridge * np.eye(varies.sum())
        if np.linalg.eigvalsh(correlations)[0] < DEPENDENT:
            return None
        slopes[varies] = np.linalg.solve(correlations, target[varies] / scale) / scale
    return slopes.tolist()


def least_squares(rows: DataFrame, by: Sequence[str], y: str, xs: Sequence[str], ridge: float = 0.0) -> DataFrame:
    """One row per group: ``slopes`` of ``y`` on ``xs`` with a constant, in their order, and the means ``mean_<column>``.

    Spark sums each group's covariances before the shuffle; only those few numbers reach Python. ``slopes`` is
    NULL where it is not unique. ``ridge`` shrinks slopes, in units of the variables' correlations. Columns
    must not hold NULLs.
    """
    sums = rows.groupBy(*by).agg(
        F.array(*[F.covar_pop(a, b) for a in xs for b in xs]).alias("_cov"),
        F.array(*[F.covar_pop(a, y) for a in xs]).alias("_with_y"),
        *[F.avg(c).alias(f"mean_{c}") for c in (*xs, y)])

    @F.pandas_udf("array<double>")
    def slopes(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for cov, with_y in parts:
            yield pd.Series([solve(a, b, ridge) for a, b in zip(cov, with_y)], dtype=object)

    return sums.withColumn("slopes", slopes("_cov", "_with_y")).drop("_cov", "_with_y")
