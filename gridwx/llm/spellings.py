"""Group spelling variants: rare words that are one letter away from a much more frequent one.

Near words are found with a bit-sliced index: for every position and letter, the set of
vocabulary words that have the letter there, as the bits of one integer. Reading a word
letter by letter, a few operations on whole sets keep track of all vocabulary words that
agree so far without an error, and of those with one letter replaced, added or left out, for
which the index is read at the same position, one later or one earlier.

One error leaves the first or the last half of a word whole, so words are compared only
with those that share a half, and only by the rest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwx.llm.tables import staged

BLOCK = 16384  # words of one index
TASK = 25_000  # words compared by one task
LETTERS = rb"[a-z\xc0-\xff]"  # in Latin-1, after lower-casing


def count_words(df: DataFrame, text: str = "text", least_length: int = 7) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters (A-Z and U+00C0 to U+00FF) in all texts, A-Z lower-cased."""
    word = re.compile(LETTERS + rb"{%d,}" % least_length)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for t in batch["text"].dropna():
                # In Latin-1 each of these letters is one byte, and anything else a question mark.
                found.update(word.findall(t.encode("latin-1", "replace").lower()))
            yield pd.DataFrame({"word": [w.decode("latin-1") for w in found], "n": list(found.values())})

    parts = df.select(F.col(text).alias("text")).mapInPandas(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Index:
    """Texts of ``size`` letters or one more, as bit sets by position and letter."""

    def __init__(self, texts: list[str], size: int):
        self.size = size
        self.all = (1 << len(texts)) - 1
        self.short = 0
        self.at: defaultdict[tuple[int, str], int] = defaultdict(int)
        for k, text in enumerate(texts):
            bit = 1 << k
            if len(text) == size:
                self.short |= bit
            for place in enumerate(text):
                self.at[place] |= bit

    def near(self, text: str, unless_start: bool = False) -> int:
        """The texts one letter away from ``text``, but for pairs of ``size`` + 1 letters each.

        With ``unless_start``, pairs in which one text is the start of the other are left out.
        """
        exact = start = self.all
        replaced = added = left_out = 0
        at = self.at.get
        for i, letter in enumerate(text):
            here, after = at((i, letter), 0), at((i + 1, letter), 0)
            replaced = replaced & here | exact
            added = (added | exact) & after
            left_out = left_out & at((i - 1, letter), 0) | exact
            start, exact = exact, exact & here
        if len(text) > self.size:
            found = left_out & self.short
        else:
            found, start = replaced & ~exact & self.short | (added | exact) & ~self.short, exact
        return found & ~start if unless_start else found


def members(bits: int) -> Iterator[int]:
    """The positions of the set bits."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def halves(word: Column, least_length: int) -> Column:
    """The groups in which a word meets all words near it.

    Words of ``size`` letters meet each other and those with one letter more: once by their first half and once by
    the rest. Each word is of ``size`` letters in two groups and has one more in two.
    """
    def of(size: Column) -> Column:
        first = F.floor(size / 2).cast("int")
        return F.array(F.struct(size.alias("size"), F.lit(True).alias("first"), F.substring(word, F.lit(1), first).alias("half")),
                       F.struct(size.alias("size"), F.lit(False).alias("first"), F.right(word, size - first).alias("half")))

    length = F.char_length(word)
    return F.concat(of(length), F.when(length > least_length, of(length - 1)).otherwise(F.array().cast(
        "array<struct<size:int,first:boolean,half:string>>")))


def near_words(words: DataFrame, least_length: int, block: int = BLOCK) -> DataFrame:
    """``word``, its number of near words ``n_near``, and ``best``: the most frequent of them with its count.

    Groups of more than ``block`` words are cut into blocks, and each block's index answers for the words of every
    block, so one task never holds more than two blocks.
    """
    groups = ["size", "first", "half"]
    placed = words.select("word", "n", F.explode(halves(F.col("word"), least_length)).alias("g")).select("word", "n", "g.*")
    crowded = staged(placed.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
                     .where("blocks > 1"), "crowded-groups")
    placed = placed.join(crowded, groups, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = F.array_union(F.transform(every, lambda j: F.struct(F.col("own").alias("i"), j.alias("j"))),
                          F.transform(every, lambda i: F.struct(i.alias("i"), F.col("own").alias("j"))))
    cell = [*groups, "i", "j"]
    dealt = placed.withColumn("cell", F.explode(cells)).select(*groups, "cell.*", "own", "word", "n")
    # Comparing takes far longer than reading, so tasks are sized by words and not by bytes.
    tasks = words.count() // TASK + 1
    found = dealt.repartition(tasks, *cell).sortWithinPartitions(*cell).mapInPandas(
        _search, "word string, n_near bigint, n bigint, near string")
    # The largest count first, then the smallest word by code points.
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch)))
    out: list[tuple[str, int, int, str]] = []
    for (size, first, half, i, j), cell in groupby(rows, key=lambda r: r[:5]):
        cell = [(own, word, word[len(half):] if first else word[:-len(half)], n) for *_, own, word, n in cell]
        held = [x for x in cell if x[0] == i]
        if len(cell) == 1 or not held:
            continue
        index = Index([rest for _, _, rest, _ in held], size - len(half))
        for own, word, rest, _ in cell:
            near = [held[k] for k in members(index.near(rest, not first))] if own == j else []
            if near:
                _, best, _, n = min(near, key=lambda x: (-x[3], x[1]))
                out.append((word, len(near), n, best))
        if len(out) >= BLOCK:
            yield pd.DataFrame(out, columns=["word", "n_near", "n", "near"])
            out = []
    yield pd.DataFrame(out, columns=["word", "n_near", "n", "near"])


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms that starts at each word.

    Counts grow along a chain, so it ends. Each round doubles the steps taken.
    """
    links = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while links.where("moved").limit(1).count():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return links.select("word", "root")


def spelling_variants(df: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all texts with the frequent word that each is a variant of.

    Words are runs of Latin letters with A-Z lower-cased, of ``least_length`` letters or more, found ``least_count`` times or more.
    Returns ``word``, ``form`` (its most frequent near word, if that is ``ratio`` times as frequent; else NULL),
    ``root`` (where following the forms ends; the word itself without one), ``n``, ``n_near`` (words one letter away) and
    ``form_n``. NULL and empty texts have no words; a table without words gives no rows.
    """
    words = staged(count_words(df, text, least_length).where(F.col("n") >= least_count), "words")
    near = near_words(words, least_length)
    frequent = -F.col("best.n") >= ratio * F.col("n")
    found = staged(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")), "near-words")
    ends = roots(found.where(F.col("form").isNotNull()))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
