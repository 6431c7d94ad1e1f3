"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridwx.llm.spellings import near_words, spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_pairs(texts: list[str | None], least_length: int, ratio: int) -> dict:
    count = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in count.items() if len(w) >= least_length and n >= 2}
    near = {w: [x for x in words if one_letter_apart(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), words[w], len(near[w]), words.get(form.get(w))) for w in words}


def some_texts() -> list[str | None]:
    rng = random.Random(3)
    letters = "abÀÿ"
    near = ["".join(rng.choices(letters, k=rng.randrange(6, 10))) for _ in range(120)]
    chain = ["grandes " * 900, "grandez " * 80, "grandez, gran grandezz " * 7, "Übergang ÜBERGANG Übergangs " * 3]
    return [None, "", "1234567 €€€€€€€", *chain, *(" ".join(rng.choices(near, k=40)) for _ in range(30))]


def test_same_as_all_pairs(spark):
    texts = some_texts()
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: tuple(r[1:]) for r in spelling_variants(df, ratio=10).collect()}
    assert got == by_pairs(texts, 7, 10)
    assert got["grandezz"][:2] == ("grandez", "grandes")


@pytest.mark.parametrize("block", [5, 10_000])
def test_short_words_and_crowded_groups(spark, block):
    rng = random.Random(4)
    words = {"".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(150)}
    got = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint"), 1, block)
    expected = {w: sum(one_letter_apart(w, x) for x in words) for w in words}
    assert {r.word: r.n_near for r in got.collect()} == {w: n for w, n in expected.items() if n}


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
