"""The filter audit against a plain loop over documents, orders and steps."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from gridwx.llm.filter_audit import audit_filters, count_failures, text_failures

DOCS = "doc_id bigint, text string, lang string, quality string"
LABELS = "doc_id bigint, quality bigint, toxic bigint"


def by_loop(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    rows, seen = [], set()
    for i, text, lang, _ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        text = text or ""
        rows.append((lang or "", dict(zip("ABCDE", (*text_failures(text), text in seen))), *marks.get(i, (False, False))))
        seen.add(text)
    out, shares = {}, Counter()
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                lost = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                failed = [r for r in mine if r[1][f]]
                out[part, order, step] = (len(left), len(lost), len(failed) - len(lost), sum(sum(r[1].values()) == 1 for r in failed),
                                          sum(r[2] for r in lost), sum(r[3] for r in lost))
                shares[part, f] += len(lost)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_text_failures():
    words = [f"w{i}" for i in range(100)]
    assert text_failures("") == (True, False, False, False)
    assert text_failures(" ".join(words)) == (False, False, False, False)
    assert text_failures(" ".join(words[:79] + ["w1"] * 21)) == (False, True, False, False)
    assert text_failures("AAb 5 %\x1c") == (True, False, True, True)


def test_same_as_a_loop(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", long, long, "A B C", long + " #", "x " * 200, "SHOUT " * 150 + "|", long.upper()]
    docs = [(i, texts[i * 5 % 9], ("en", "de", None, "")[i % 4 if i % 7 else 0], "own") for i in range(60)]
    docs += [(None, long, "en", None), (None, "only here", "fr", None)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 60, 3)] + [(1, None, 1)]
    got = audit_filters(count_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == by_loop(docs, labels)
    assert len(got) == 4 * 600


def test_no_documents(spark):
    assert audit_filters(count_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))).count() == 0
