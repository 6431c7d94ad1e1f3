"""Document sketches against exact shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridwx.llm.sketches import PIECE, containment, containment_of, likeness, likeness_of, merged, merged_of, sketch, sketch_of


def shingles(text: str) -> set[str]:
    words = text.lower().split()
    return {" ".join(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))


def test_short_texts_are_compared_exactly():
    a, b = text(1, 40), text(1, 30) + " other words at the end"
    x, y = shingles(a), shingles(b)
    assert likeness(sketch(a), sketch(b)) == len(x & y) / len(x | y)
    assert containment(sketch(a), sketch(b)) == len(x & y) / len(x)
    assert sketch("One\ttwo") == sketch("one two") != sketch("two one")
    assert sketch(None) == sketch(" \n") == b"" and likeness(b"", b"") == 1 and likeness(b"", sketch("a")) == 0
    assert containment(b"", sketch("a")) == 1 and containment(sketch("a"), b"") == 0


def test_part_of_a_long_text_is_found_in_it():
    whole = text(2, PIECE + 3000)
    part = " ".join(whole.split()[PIECE - 1500:PIECE + 1500])  # across two pieces
    assert containment(sketch(part), sketch(whole)) == 1
    assert likeness(sketch(part), sketch(whole)) == pytest.approx(3000 / (PIECE + 3000), abs=0.02)
    assert containment(sketch(text(3, 3000)), sketch(whole)) == 0


@pytest.mark.parametrize("sizes", [(10, 20), (50, 4000), (3000, 5000)])
def test_merged_sketches_equal_that_of_both_texts(sizes):
    a, b = (text(n, n) for n in sizes)
    # Without shingles across the border, both texts together have the shingles of each.
    both = merged(sketch(a), sketch(b))
    assert both == merged(sketch(b), sketch(a)) == merged(both, sketch(a))
    assert containment(sketch(a), both) == containment(sketch(b), both) == 1


def test_columns(spark):
    df = spark.createDataFrame([(text(5, 200), text(5, 100)), (None, "a"), ("", None)], "a string, b string")
    s = df.select(sketch_of(F.col("a")).alias("a"), F.when(F.col("b").isNotNull(), sketch_of(F.col("b"))).alias("b"))
    got = s.select(likeness_of(F.col("a"), F.col("b")), containment_of(F.col("b"), F.col("a")), merged_of(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [pytest.approx(0.49, abs=0.1), 0, 1] and [r[1] for r in got] == [1, 0, 1]
    assert [bytes(r[2]) for r in got[1:]] == [sketch("a"), b""]
