"""SimHash fingerprints, thresholds and components against plain re-computations."""

from __future__ import annotations

import itertools
import random

import xxhash

from gridwx.llm.simhash import allocate_thresholds, close_pairs, near_duplicates, simhash
from gridwx.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", words) if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits, distance):
    root = {b: b for b in bits}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(bits, 2):
        if (a ^ b).bit_count() <= distance:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {b: find(b) for b in bits}


def test_fingerprint():
    for text in (None, "", " \n", "One", "one TWO", "Äpfel über ALLES", "a b c d", "a\x0bb  c\td " * 50, "x y z w"):
        assert simhash(text) == plain_fingerprint(text)


def test_thresholds_follow_the_pigeonhole():
    total, chosen = allocate_thresholds([[0, 5, 9, 99], [0, 1, 2, 3], [0, 50, 60, 70]], 2)
    assert (total, chosen) == (3, [-1, 2, -1])
    assert allocate_thresholds([[0, 1, 9, 99]] * 3, 2) == (3, [0, 0, 0])


def test_components_match_all_pairs(spark):
    rng = random.Random(1)
    bits = {rng.getrandbits(63) for _ in range(300)}
    for centre in list(bits)[:20]:
        bits |= {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(4)}
    crowd = rng.getrandbits(63)
    bits |= {crowd ^ (1 << a) ^ (1 << b) for a in range(16) for b in range(a)}
    expected = components(sorted(bits), 2)
    roots = connected_components(close_pairs(spark.createDataFrame([(b,) for b in bits], "bits bigint"), 2))
    got = dict.fromkeys(bits) | {r.node: r.root for r in roots.collect()}
    assert {b: b if r is None else r for b, r in got.items()} == expected


def test_rows_keep_their_columns_and_ties(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (0, "A b c d e f", "y"), (5, None, "z"), (4, " ", None),
            (None, "a b c d e f", "n"), (None, "alone in this table", "n")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, row_number string")
    got = near_duplicates(df).collect()
    assert sorted([(r.component_id, r.row_number, r.first_of_component) for r in got], key=repr) == sorted(
        [(0, "x", False), (0, "x", False), (0, "y", True), (4, "z", False), (4, None, True), (0, "n", False), (None, "n", True)], key=repr)
    assert near_duplicates(df.limit(0)).count() == 0
