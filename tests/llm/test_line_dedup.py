"""Repeated passages against a loop over all texts in order."""

from __future__ import annotations

import random

import pytest

from gridwx.llm.line_dedup import cut, passage_digests, passages, remove_repeated_lines

LONG = ("The first sentence of this line has nine words. Short one. Then comes another with some more words in it! "
        "And the last one ends without a mark")


def by_loop(rows: list[tuple]) -> list[tuple]:
    seen, out = {}, []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        removed = []
        for start, end, digest in passage_digests(text, 1):
            if digest in seen:
                removed.append((start, end, seen[digest]))
            else:
                seen[digest] = key
        out.append((key, cut(text, [r[0] for r in removed], [r[1] for r in removed]), removed))
    return out


def test_long_lines_are_cut_at_sentence_ends():
    parts = [LONG[a:b] for a, b in passages(LONG)]
    assert "".join(parts) == LONG and len(parts) == 3 and parts[0].endswith("Short one. ")
    assert passages("Few words. They stay together.") == [(0, 30)] and passages("") == [(0, 0)]
    assert len(passages("word " * 500)) == 1


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_same_as_a_loop(spark, kind):
    rng = random.Random(1)
    sentences = [" ".join(rng.choices("abcdefghij", k=rng.randrange(3, 12))).capitalize() + ". " for _ in range(60)]
    texts = ["\n".join("".join(rng.choices(sentences, k=rng.randrange(1, 5))) for _ in range(4)) for _ in range(60)]
    rows = [(i if kind == "bigint" else f"k{i:03}", t) for i, t in enumerate([None, "", "\n\n", LONG, LONG.replace("nine", "9"), *texts, *texts[:5]])]
    rows.append((None, LONG + "\nown"))
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], f"doc_id {kind}, text string, digest int, removed string")
    got = [(r.doc_id, r.text, [tuple(x) for x in r.removed]) for r in remove_repeated_lines(df).drop("digest").collect()]
    assert sorted(got, key=repr) == sorted(by_loop(rows), key=repr)


def test_changed_word_spoils_one_sentence(spark):
    rows = [(1, LONG), (2, "Before.\n" + LONG.replace("another", "an other") + "\nAfter.")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: LONG, 2: "Before.\nThen comes an other with some more words in it! \nAfter."}


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
