"""Every stage of the corpus pipeline on made-up documents with NULLs, repeated rows and none at all."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from gridwx.session import run_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "which river crosses the old town before it meets the northern lake answer the silver brook"


def documents():
    rng = random.Random(8)
    words = [f"w{i:x}" for i in range(900)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(30, 90))), "en", f"s{i % 3}", 1) for i in range(120)]
    copies = [(200 + i, rows[5][1], "en", "s1", 1) for i in range(8)]
    odd = [(300, None, "en", "s1", None), (301, "", None, None, 0), (302, f"{rows[7][1]} {ITEM} {rows[8][1]}", "en", "s2", 1), (None, rows[9][1] + " end", None, None, None)]
    return rows + copies + odd + [rows[3]]


@pytest.fixture(scope="module")
def folder(spark):
    path = run_folder(spark, "corpus")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(documents(), DOCS).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_decide_on_all_documents(spark, folder):
    docs = spark.createDataFrame(documents(), DOCS)
    kept = {name: stage(spark, docs, folder).collect() for name, stage in corpus_pipeline.STAGES}
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    everything = {r[0] for r in documents()}
    assert {300, 301} & ids["quality rules"] == set() and len(ids["quality rules"]) > 100
    assert everything - ids["near duplicates"] >= set(range(200, 208)) and len(kept["near duplicates"]) == len(ids["near duplicates"])
    assert everything - ids["benchmark leaks"] == {302}
    assert {r.source for r in kept["source mix"]} == {"s0", "s1", "s2", None}
    assert len(kept["shards"]) == len(documents()) and {r.shard for r in kept["shards"]} == set(range(40))
    assert all(list(rows[0].asDict()) == [f.split()[0] for f in DOCS.split(", ")] for name, rows in kept.items() if name != "shards")


def test_stages_of_no_documents(spark, folder):
    none = spark.createDataFrame([], DOCS)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_whole_run(spark, folder):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(ids) > 100 and not ids & {300, 301, 302, *range(200, 208)}
