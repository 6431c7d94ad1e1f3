"""What each filter of a chain removes, in every order of the filters.

Documents are counted by part and by which filters they fail, which is all that the audit
needs. A part's counts form a tensor with one axis of two per filter. For each order and
step, every axis is read at pass, at fail or at both; one contraction gives the answers
for all orders and steps.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
REPORT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
          "good_lost bigint, toxic_lost bigint, shapley bigint")
UPPER = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"


def text_failures(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, shouts, and holds symbols.

    In turn: fewer than 100 words; under 80 % of the words distinct; over 10 % of the characters in
    A-Z; any of ``SYMBOLS``. Words are runs of characters other than ASCII white space.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, UPPER))
    return (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
            len(data) > len(data.translate(None, SYMBOLS)))


def failures(text: Column) -> Column:
    """``text_failures`` as a struct of A, B, C and D; NULL counts as empty."""

    @F.pandas_udf("A boolean, B boolean, C boolean, D boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_failures(t or "") for t in texts], columns=list("ABCD"))

    return of(text)


def count_failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents by part and by failed filters (A to D of ``text_failures``, and E): ``n``, ``good`` and ``toxic``.

    E fails for all rows with a text but the one with the smallest key; NULL keys come last, and NULL texts
    count as empty. Documents without a label are neither good nor toxic. Rows that share a text are
    counted before they are sent, so thousands of copies arrive as a few counts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.sha2(body.cast("binary"), 256).alias("digest"), failures(body).alias("fails"))
    known = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(known, "key", "left")
    yes = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    alike = rows.groupBy("digest", "part", yes("good"), yes("toxic")).agg(
        F.first("fails").alias("fails"), F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("key").isNull().alias("last"), "key")).alias("first"))
    texts = alike.groupBy("digest").agg(
        F.min(F.struct("first", "part", "good", "toxic")).alias("original"), F.first("fails").alias("fails"),
        F.collect_list(F.struct("part", "good", "toxic", "n")).alias("all"))
    # The first of a text passes E. It is counted on its own and taken off the copies of its kind.
    first = F.struct(F.col("original.part").alias("part"), F.col("original.good").alias("good"), F.col("original.toxic").alias("toxic"))
    one = F.lit(1).cast("long")
    kinds = F.concat(
        F.transform("all", lambda k: F.struct(F.lit(True).alias("E"), k.part.alias("part"), k.good.alias("good"), k.toxic.alias("toxic"), k.n.alias("n"))),
        F.array(F.struct(F.lit(True).alias("E"), first.part.alias("part"), first.good.alias("good"), first.toxic.alias("toxic"), (-one).alias("n")),
                F.struct(F.lit(False).alias("E"), first.part.alias("part"), first.good.alias("good"), first.toxic.alias("toxic"), one.alias("n"))))
    counted = texts.select("fails.*", F.explode(kinds).alias("k")).select(*"ABCD", "k.*")
    return counted.groupBy("part", *"ABCDE").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def selectors(orders: list[tuple[int, ...]], state) -> list[np.ndarray]:
    """One array per filter with its selector for every order and step.

    ``state`` gives the selector of a filter from its place in the order and the step.
    """
    n = len(orders[0])
    return [np.array([state(order.index(f), step) for order in orders for step in range(n)]) for f in range(n)]


def contract(tensor: np.ndarray, chosen: list[np.ndarray]) -> np.ndarray:
    """The sum of the tensor's selected cells, for every row of the selectors."""
    axes = range(1, tensor.ndim + 1)
    return np.einsum(tensor, list(axes), *[x for axis, c in zip(axes, chosen) for x in (c, [0, axis])], [0], optimize="greedy")


def audit_filters(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """For every part, order of the filters and step: what the step's filter removes and leaves.

    ``counts`` has ``part``, a boolean column per filter (true: fails), and the counts ``n``, ``good`` and ``toxic``.
    Returns ``kept`` after the step, ``removed`` by it, ``redundant`` (fails, but removed before), ``unique_fails`` (fails
    nothing else), good and toxic documents lost, and ``shapley``: the filter's removed, summed over all orders. Without rows
    there are no parts, and the report is empty.
    """
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[f] for f in order) for order in orders]
    kept = selectors(orders, lambda place, step: PASS if place <= step else ALL)
    removed = selectors(orders, lambda place, step: PASS if place < step else FAIL if place == step else ALL)
    failed = selectors(orders, lambda place, step: FAIL if place == step else ALL)
    alone = selectors(orders, lambda place, step: FAIL if place == step else PASS)
    acting = np.array(orders).ravel()

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        cells = tuple(rows[f].to_numpy(int) for f in filters)
        tensors = np.zeros((3, *[2] * len(filters)), np.int64)
        for tensor, column in zip(tensors, ("n", "good", "toxic")):
            np.add.at(tensor, cells, rows[column].to_numpy(np.int64))
        n, good, toxic = tensors
        out = contract(n, removed)
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": np.repeat(names, len(filters)), "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
            "kept": contract(n, kept), "removed": out, "redundant": contract(n, failed) - out, "unique_fails": contract(n, alone),
            "good_lost": contract(good, removed), "toxic_lost": contract(toxic, removed),
            "shapley": np.array([out[acting == f].sum() for f in range(len(filters))])[acting]})

    return counts.groupBy("part").applyInPandas(report, REPORT)
