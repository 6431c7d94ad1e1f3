"""Per-text statistics for quality rules, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.text import words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_stats(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``STATS`` as bigint columns, replacing columns of those names.

    n_words, word_chars: words and their code points. n_symbols: characters of
    ``SYMBOLS``. n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words covered by 5-word windows that the text holds twice or more.
    NULL and empty texts have 0 everywhere. Windows are compared by 64-bit hashes within
    one text; only texts where two hashes agree sort them.
    """
    keep = [df[c] for c in df.columns if c not in STATS]
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = df.select(*keep, words(t).alias("_words"), lines.alias("_lines"))
    w = F.col("_words")
    names = [c for c in df.columns if c not in STATS]
    step = step.select(
        *names,
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(w, lambda x: F.xxhash64(x)).alias("_word_hashes"))
    wh = F.col("_word_hashes")
    windows = F.transform(wh, lambda x, i: F.xxhash64(x, *[F.get(wh, i + k) for k in range(1, WINDOW)]))
    hashes = F.when(F.size(wh) >= WINDOW, F.slice(windows, 1, F.greatest(F.size(wh) - WINDOW + 1, F.lit(0))))
    step = step.select(*names, *STATS[:4], hashes.alias("_hashes"))
    h = F.col("_hashes")
    pairs = F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(
        F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    first = [*names, *STATS[:4]]
    step = step.select(*first, pairs.alias("_pairs"))
    p = F.col("_pairs")
    again = F.filter(p, lambda x, i: (x.h == F.get(p, i - 1).h) | (x.h == F.get(p, i + 1).h))
    step = step.select(*first, F.sort_array(F.transform(again, lambda x: x.i)).alias("_starts"))
    s = F.col("_starts")
    covered = F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return step.select(*first, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))
