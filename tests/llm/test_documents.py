"""Each document operator on small made-up rows, with NULLs, ties, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridwx.llm.decontaminate import find_items
from gridwx.llm.language_id import identify_languages
from gridwx.llm.line_dedup import remove_repeated_lines
from gridwx.llm.mixing import mix_sources
from gridwx.llm.quality import score_quality
from gridwx.llm.quality_stats import STATS, with_text_stats
from gridwx.llm.sharding import assign_shards
from gridwx.llm.warc import members, parse_record, read_archives, record, write_archives
from gridwx.session import run_folder

SCHEMA = "doc_id bigint, text string, lang string, source string"


def some_rows(n=400):
    rng = random.Random(5)
    vocabulary = [f"w{i:x}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(12, 90))), "en", f"s{i % 5 * (i % 3 > 0)}") for i in range(n)]
    return rows + [rows[3], (None, "no key " * 4, None, None), (n, None, "en", "s1"), (n + 1, "", None, "s2")]


def test_text_statistics(spark):
    texts = [None, "", "a b c d e a b c d e", "x\nx\n \nx y\t#1|", "é " * 7]
    got = with_text_stats(spark.createDataFrame([(t, 9) for t in texts], "text string, n_words int")).collect()
    assert [tuple(r[s] for s in STATS) for r in got] == [
        (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (10, 10, 0, 0, 10), (5, 7, 2, 1, 0), (7, 7, 0, 0, 7)]


def test_quality_rejects_outliers_only(spark):
    rows = some_rows() + [(900, "#|# %%% " * 3 + " ".join(f"$$x{i}$$###" for i in range(60)), "en", "s1")]
    got = score_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept and not r.base_failed} == {900}
    assert score_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_meets_targets_and_ceilings(spark):
    rows = some_rows()
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for r in got:
        assert r.target <= 3 * r.source_size and abs(taken[r.source] - r.target) <= 0.01 * r.target + 2
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_takes_small_sources_beside_large_and_many(spark):
    large = [(i, "a " * 20_000, "en", f"large{i:02}") for i in range(20)]
    small = [(100, "b c d e", "en", "small"), (101, "b " * 30, "en", "small2")]
    many = [(i, "a b c d e f g h", "en", f"s{i:04}") for i in range(1500)]
    for rows, blocks in ((large + small, 8192), (many, 512)):
        got = mix_sources(spark.createDataFrame(rows, SCHEMA), blocks=blocks).collect()
        assert len(got) == len(rows)
        assert all(abs(r.taken - r.target) <= 0.01 * r.target + 1 for r in got)
        assert abs(sum(r.taken - r.size for r in got)) <= sum(r.size for r in got) / blocks
        assert all(r.copies == 3 for r in got if r.source.startswith("small"))


def test_shards_are_even_and_most_rows_stay(spark):
    df = spark.createDataFrame(some_rows(3000), SCHEMA)
    before, after = ({r.doc_id: r.shard for r in assign_shards(df, shards=n).collect()} for n in (10, 11))
    got = assign_shards(df, shards=10).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 10 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)
    assert assign_shards(df.limit(0)).count() == 0


def test_first_line_stays(spark):
    line, other = "one two three four five", "Six seven  eight nine ten"
    rows = [(2, f"{line}\nown\n{other.upper()}"), (1, f"start\n{line}\n{line}"), (3, None), (None, other), (4, f"{other}\nend")]
    got = {r.doc_id: (r.text, len(r.removed)) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"start\n{line}\n", 1), 2: (f"own\n{other.upper()}", 1), 3: (None, 0), None: ("", 1), 4: ("end", 1)}


def test_short_repeated_lines_go_and_blank_lines_stay(spark):
    rows = [(1, "a b\n\nAll rights reserved.\n"), (2, "c\n\nall  rights reserved.\n\nd"), (3, "C")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "c\n\n\nd", 3: ""}


def test_items_are_found_whole(spark):
    rows = some_rows(60)
    items = [(i, " ".join(f"q{i}x{k % 17}" for k in range(14 + i)) + " w1 w2") for i in range(12)] + [(50, None), (51, "")]
    leaks = [(100 + i, f"{rows[i][1]} {t.upper()}! {rows[i + 1][1]}", "en", None) for i, t in items[:12]]
    half = [(200, rows[0][1] + items[3][1][:40], "en", None)]
    df = spark.createDataFrame(rows + leaks + half, SCHEMA)
    for size in (5, 1000):
        found = find_items(df, spark.createDataFrame(items, "item_id bigint, text string"), block_size=size)
        got = found.select("doc_id", F.explode("found.item_id").alias("item")).collect()
        assert sorted((r.doc_id, r.item) for r in got) == [(100 + i, i) for i in range(12)]
        assert found.count() == df.count() and found.columns == [*df.columns, "found"]


def test_many_blocks_of_items_keep_repeated_rows_and_missing_texts(spark):
    items = [(i, " ".join(f"q{i}x{k}" for k in range(12))) for i in range(5)]
    both = f"{items[4][1]} w1 w2 {items[0][1]}"
    df = spark.createDataFrame([(1, both, "en", None), (1, both, "en", None), (None, None, None, None), (2, "", "en", "s")], SCHEMA)
    got = find_items(df, spark.createDataFrame(items, "item_id bigint, text string"), block_size=2).collect()
    assert sorted([f.item_id for f in r.found] for r in got) == [[], [], [0, 4], [0, 4]]
    assert find_items(df, spark.createDataFrame([], "item_id bigint, text string")).where("size(found) = 0").count() == 4


def test_short_items_are_found_whole(spark):
    rows = some_rows(40)
    items = [(n, " ".join(f"q{n}x{k}" for k in range(n))) for n in range(1, 10)]
    leaks = [(100 + n, f"{rows[n][1]} {t.upper()}! {rows[n + 1][1]}", "en", None) for n, t in items]
    exact = [(200 + n, t, "en", None) for n, t in items]
    apart = [(300 + n, " w1 ".join(t.split()), "en", None) for n, t in items[1:]]
    found = find_items(spark.createDataFrame(rows + leaks + exact + apart, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string"))
    got = found.select("doc_id", F.explode("found.item_id").alias("item")).collect()
    assert sorted((r.doc_id, r.item) for r in got) == [(at + n, n) for at in (100, 200) for n in range(1, 10)]


def test_languages_on_held_out_rows(spark):
    rng = random.Random(2)
    parts = {"en": ["the", "ing", "sh", "wh"], "de": ["sch", "ung", "ei", "tz"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=2)) for _ in range(20)), x, "s") for i in range(300) for x in [("en", "de")[i % 2]]]
    rows += [(900, None, "en", "s"), (901, "123 !", "de", "s")]
    got = identify_languages(spark.createDataFrame(rows, SCHEMA), learn=F.col("doc_id") % 3 != 1).collect()
    held = [r for r in got if r.doc_id % 3 == 1 and r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(rows, SCHEMA), learn=F.lit(False)).collect()} == {"und"}


def test_archives_round_trip(spark):
    big = "<p>é</p>\r\n\r\n" * 40
    rows = [(5, "http://a", big), (3, None, big), (3, None, big), (9, "http://b", "x"), (10, "u", "x"), (11, "u", None), (None, "u", big)]
    path = run_folder(spark, "archives")
    files = write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path, shard_bytes=600, roll_bytes=200)
    assert files.agg(F.sum("records")).first()[0] == len(rows)
    got = sorted([(r.key, r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(spark, path).collect()], key=repr)
    n = len(big.encode())
    assert got == sorted([(5, "revisit", 3, n), (3, "response", None, n), (3, "revisit", 3, n), (9, "response", None, 1),
                          (10, "response", None, 1), (11, "response", None, 0), (None, "revisit", 3, n)], key=repr)


def test_archives_are_even_for_sparse_keys_and_equal_in_reruns(spark):
    rng = random.Random(7)
    rows = [(k ** 3 * 10 ** 9, f"http://{k}", rng.randbytes(500).hex()) for k in range(300)]
    folders = [run_folder(spark, "archives") for _ in range(2)]
    for path, parts in zip(folders, (2, 7)):
        df = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(parts)
        sizes = [r.records for r in write_archives(df, path, shard_bytes=30_000).collect()]
        assert len(sizes) == 10 and min(sizes) == max(sizes) == 30
        rng.shuffle(rows)
    one, two = ({f.name: f.read_bytes() for f in Path(p.removeprefix("file:")).glob("*.warc.gz")} for p in folders)
    assert len(one) == 10 and one == two


def test_no_pages_give_no_archives(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert write_archives(none, run_folder(spark, "archives")).count() == 0


def test_damaged_payloads_are_refused():
    page = b"<p>one</p>"
    [data] = members(record(1, "http://a", page, hashlib.sha256(page).hexdigest(), None, "1970-01-01T00:00:00Z"))
    assert parse_record(data)["payload"] == page
    # Both kinds of damage are made up for this test: a changed letter and a lost one.
    for damaged in (b"<p>onE</p>", b"<p>on</p>"):
        with pytest.raises(ValueError, match="payload of"):
            parse_record(data.replace(page, damaged))
