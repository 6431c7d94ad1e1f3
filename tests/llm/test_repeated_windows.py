"""Repeated windows against a brute-force search over all strings of the threshold length."""

from __future__ import annotations

import random

from gridwx.llm.repeated_windows import remove_repeats


def brute_force(rows, window):
    out = []
    texts = [(k, (t or "").encode()) for k, t in rows]
    starts: dict[bytes, int] = {}
    for key, t in texts:
        for p in range(len(t) - window + 1 if key is not None else 0):
            w = t[p:p + window]
            starts[w] = min(key, starts.get(w, key))
    for key, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - window + 1 if key is not None else 0):
            if starts[t[p:p + window]] < key:
                gone[p:p + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(t), bytes(b for b, g in zip(t, gone) if not g), spans))
    return sorted(out, key=repr)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    words = ["ab", "über", "ca", "dada", "e", "", "\n"]
    phrase = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [phrase(n) for n in (8, 12, 20, 40, 90)]
    rows = [(i, phrase(rng.randrange(30)) + rng.choice(shared) + rng.choice(shared)[rng.randrange(9):] + phrase(9)) for i in range(120)]
    rows += [(5, rows[9][1]), (7, rows[7][1]), (200, "a" * 300), (201, "a" * 170), (202, "ab" * 90), (203, "ab" * 40),
             (None, rows[3][1]), (None, None), (300, None), (301, ""), (-4, rows[50][1])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    for chunk_bytes in (200, 3000, 1 << 20):
        got = remove_repeats(df, window=30, chunk_bytes=chunk_bytes).collect()
        got = sorted([(r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in got], key=repr)
        assert got == brute_force(rows, 30)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
