"""Find training texts that contain test items.

An inverted index of the test items is searched with passages of every text. Scores are
BM25, scaled so that an item scores 1 on itself. As in block-max WAND, the highest weights
of a block of postings bound what its items can score, and blocks below the threshold are
skipped. An item that reaches it is confirmed if the passage holds the five-word runs of both
its question and its answer; a shorter question or answer is one run of its own length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.tables import staged, staged_rows

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
FOLD = bytes.maketrans(bytes(range(65, 91)) + PUNCTUATION, bytes(range(97, 123)) + b" " * len(PUNCTUATION))
RUN = 5
K1, B = 1.2, 0.75
BLOCK = 4
FOUND = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double,first_word:int>>"


def fold(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z) without ASCII punctuation."""
    return (text or "").encode().translate(FOLD).split()


def runs(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    """All runs of ``length`` words."""
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def question_and_answer(words: list[bytes]) -> list[tuple[int, set[tuple[bytes, ...]]]]:
    """The runs of an item's question and of its answer, each with the length of its runs.

    Without a marked answer, the second half of an item counts as its answer. An item of fewer than five
    words is both at once: halves of one or two words occur apart in many texts.
    """
    half = (len(words) + 1) // 2
    parts = [words[:half], words[half:]] if len(words) >= RUN else [words, words]
    return [(n, runs(part, n)) for part in parts for n in [min(RUN, len(part))]]


class ItemIndex:
    """BM25 postings of test items in blocks, with each term's highest weight per block."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold - 1e-6
        words = [fold(t) for _, t in items]
        self.items = [i for i, _ in items]
        self.parts = [question_and_answer(w) for w in words]
        self.passage = 2 * max(map(len, words), default=1)
        seen = Counter(t for w in words for t in set(w))
        mean = sum(map(len, words)) / max(1, len(words))
        self.terms = {t: n for n, t in enumerate(seen)}
        self.weights: list[dict[int, float]] = []
        self.highest = np.zeros((len(seen), -(-len(words) // BLOCK)), np.float32)
        for i, w in enumerate(words):
            scores = {self.terms[t]: math.log(1 + (len(words) - seen[t] + 0.5) / (seen[t] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(w) / mean)) for t, n in Counter(w).items()}
            total = sum(scores.values())
            self.weights.append({t: score / total for t, score in scores.items()})
            for t, weight in self.weights[-1].items():
                self.highest[t, i // BLOCK] = max(self.highest[t, i // BLOCK], weight)

    def search(self, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        """All items that score the threshold or more on a passage's distinct terms.

        The highest weights of a block bound all its items; blocks whose bound stays below the threshold
        are skipped whole, and the items of the others are scored.
        """
        blocks = np.flatnonzero(self.highest[terms].sum(axis=0) >= self.threshold)
        if len(blocks):
            present = set(terms.tolist())
            for i in (i for b in blocks.tolist() for i in range(b * BLOCK, min(len(self.items), (b + 1) * BLOCK))):
                score = sum(w for t, w in self.weights[i].items() if t in present)
                if score >= self.threshold:
                    yield i, score

    def matches(self, text: str | None, overlap: float) -> list[tuple]:
        """The best passage for every item found in ``text``, from half-overlapping passages."""
        words, best = fold(text), {}
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int32, len(words))
        half = self.passage // 2
        for start in range(0, max(1, len(words) - half), half):
            held: dict[int, set] = {}
            distinct = np.unique(terms[start:start + self.passage])
            for item, score in self.search(distinct[distinct >= 0]):
                for n, _ in self.parts[item]:
                    if n not in held:
                        held[n] = runs(words[start:start + self.passage], n)
                question, answer = (len(part & held[n]) / len(part) for n, part in self.parts[item])
                if min(question, answer) >= overlap:
                    best[item] = max(best.get(item, ()), (score, question, answer, -start))
        return [(self.items[i], s, q, a, -start) for i, (s, q, a, start) in best.items()]


def item_blocks(items: DataFrame, key: str, text: str, size: int) -> Iterator[list[tuple[int, str]]]:
    """Test items with words, a bounded number at a time."""
    block: list[tuple[int, str]] = []
    for r in items.select(key, text).where(F.col(text).isNotNull()).toLocalIterator():
        if fold(r[1]):
            block.append((r[0], r[1]))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def find_items(df: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
               threshold: float = 0.6, overlap: float = 0.8, block_size: int = 1000) -> DataFrame:
    """Add ``found``: the test items that each text contains, with score, overlaps and position.

    Items are indexed ``block_size`` at a time. With more items than that, texts are written once and searched for
    each block in a job of its own, so workers hold one bounded index however many items there are. NULL and
    empty texts contain nothing, and items without words are not found. A column named ``found`` is replaced.
    """
    out = df.select(*[c for c in df.columns if c != "found"])
    nothing = F.expr(f"cast(array() as {FOUND})")
    blocks = item_blocks(items, item_key, item_text, block_size)
    first, second = next(blocks, None), next(blocks, None)
    context = df.sparkSession.sparkContext
    if first is None:
        return out.withColumn("found", nothing)
    if second is None:
        return out.withColumn("found", _searcher(context.broadcast(ItemIndex(first, threshold)), overlap)(F.col(text)))
    rows, row = staged_rows(out, "texts")
    hits = []
    for block in chain((first, second), blocks):
        index = context.broadcast(ItemIndex(block, threshold))
        hits.append(staged(rows.select(row, F.explode(_searcher(index, overlap)(F.col(text))).alias("found")), "items"))
        index.destroy()
    found = reduce(DataFrame.unionByName, hits).groupBy(row).agg(F.array_sort(F.collect_list("found")).alias("found"))
    return rows.join(found, row, "left").withColumn("found", F.coalesce("found", nothing)).drop(row)


def _searcher(index: Broadcast, overlap: float):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.matches(t, overlap) for t in texts], dtype=object)

    return search
