"""Keep the first of equal passages across all documents and cut the others out.

Passages are lines; lines of many words are cut at sentence ends, so that a changed word
spoils one sentence and not the paragraph.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.tables import staged, staged_rows, unused_name

SPANS = "array<struct<start:int,end:int,digest:binary>>"
SENTENCE_END = re.compile(r"[.!?\u2026][\"'\u00BB\u201D)\]]*\s+")
LONG_LINE = 20  # words
LEAST_SENTENCE = 5  # words
HOT = 1000


def passages(line: str) -> list[tuple[int, int]]:
    """Start and end of the passages of a line, which together cover it.

    A sentence of few words belongs to the one before it, and a line of few words is one passage.
    """
    if len(line.split()) <= LONG_LINE:
        return [(0, len(line))]
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    starts = [0] + [a for a, b in zip(ends, [*ends[1:], len(line)]) if len(line[a:b].split()) >= LEAST_SENTENCE]
    return list(zip(starts, [*starts[1:], len(line)]))


def passage_digests(text: str | None, min_words: int) -> list[tuple[int, int, bytes]]:
    """Start, end and digest of every passage with ``min_words`` words or more.

    Passages are compared in lower case with single blanks between words.
    """
    out, at = [], 0
    for line in (text or "").split("\n"):
        for start, end in passages(line):
            words = line[start:end].lower().split()
            if len(words) >= min_words:
                out.append((at + start, at + end, xxhash.xxh3_128_digest(" ".join(words).encode())))
        at += len(line) + 1
    return out


def cut(text: str | None, starts: list[int], ends: list[int]) -> str | None:
    """The text without the given passages, and without the line breaks of lines that they fill."""
    if text is None or not len(starts):
        return text
    spans: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if spans and spans[-1][1] == start:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        whole = (start == 0 or text[start - 1] == "\n") and text[end:end + 1] == "\n"
        at = end + whole
    return "".join(kept) + text[at:]


def remove_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 1) -> DataFrame:
    """Cut passages that occur earlier, and add ``removed``: their start and end in the original
    text and the key of the row that keeps the passage.

    The earliest occurrence has the smallest key, then the smallest position; NULL keys
    come last, and rows that share a key are ranked arbitrarily. Lines without words always stay, and so do
    passages of fewer than ``min_words`` words. NULL texts stay NULL, and an empty table stays empty. A column named
    ``removed`` is replaced.
    """
    keep = [c for c in df.columns if c != "removed"]
    found = unused_name(df, "passages")

    @F.pandas_udf(SPANS)
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([passage_digests(t, min_words) for t in texts], dtype=object)

    rows, row = staged_rows(df.select(*keep, digests(F.col(text)).alias(found)), "passages")
    units = rows.select(F.col(key).alias("key"), F.col(row).alias("row"), F.explode(found).alias("unit")).select("key", "row", "unit.*")
    place = F.struct(F.col("key").isNull().alias("last"), "key", "row", "start")
    first = staged(units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-passages")
    # Fewer than HOT passages can make up a HOT-th of all repeats each. Those are looked up where they are, not gathered.
    often = (first.agg(F.sum("n")).first()[0] or 0) // HOT + 1
    hot, others = F.broadcast(first.where(F.col("n") > often)), first.where(F.col("n") <= often)
    again = units.join(hot, "digest").unionByName(units.join(hot, "digest", "left_anti").join(others, "digest"))
    again = again.where((F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start")))
    removed = again.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_list(
        F.struct("start", "end", F.col("first.key").alias("kept_in")))).alias("removed"))
    kind = removed.schema["removed"].dataType.simpleString()
    out = rows.join(removed, row, "left").withColumn("removed", F.coalesce("removed", F.array().cast(kind)))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([cut(*x) for x in zip(texts, starts, ends)], dtype=object)

    left = kept(F.col(text), F.col("removed.start"), F.col("removed.end"))
    return out.select(*[left.alias(c) if c == text else c for c in keep], "removed")
