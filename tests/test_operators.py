"""Small cases for the generic operators, on rows built here (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridwx.functions.numeric import lenient_double, round_half_away
from gridwx.functions.text import is_total_series
from gridwx.operators.dedup import latest_by_key
from gridwx.operators.quality import (
    QualityGateError,
    check_accepted_values,
    check_range,
    check_relationship,
    check_unique,
    enforce,
)
from gridwx.operators.ranking import top_n_with_other
from gridwx.operators.upsert import MonthTable, SchemaDriftError, after_watermark
from gridwx.session import run_folder
from gridwx.sources import extract


def d(s):
    return dt.date.fromisoformat(s)


def test_refresh_window(spark):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 8, 6), "all", None, None), (2, dt.datetime(2025, 3, 9, 6), "all", None, None),
         (2, dt.datetime(2025, 3, 9, 6), "all", None, None)],
        "run_id bigint, run_ts timestamp, source string, range_start date, range_end date")
    got = {r.run_id: (r.window_start, r.window_end) for r in extract.refresh_windows(runs).collect()}
    assert got == {1: (d("2025-02-01"), d("2025-03-07")), 2: (d("2025-03-01"), d("2025-03-08"))}


def test_month_chunks_tile_the_range(spark):
    ranges = spark.createDataFrame([(1, d("2024-01-31"), d("2024-03-02")), (2, d("2024-05-02"), d("2024-05-01"))],
                                   "run_id bigint, range_start date, range_end date")
    got = sorted((r.run_id, r.chunk_start, r.chunk_end) for r in extract.month_chunks(ranges).collect())
    assert got == [(1, d("2024-01-31"), d("2024-01-31")), (1, d("2024-02-01"), d("2024-02-29")),
                   (1, d("2024-03-01"), d("2024-03-02"))]


def test_one_sided_range_gives_nothing(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2025, 3, 8, 6), "all", d("2025-01-01"), None)],
                                 "run_id bigint, run_ts timestamp, source string, range_start date, range_end date")
    assert extract.month_chunks(extract.run_ranges(runs)).count() == 0


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("1.5",), ("x",), ("2",), (None,), ("n/d",)], "v string")
    assert [r[0] for r in df.select(lenient_double("v")).collect()] == [1.5, None, 2.0, None, None]


def test_total_series_filter(spark):
    df = spark.createDataFrame([("TOTAL",), ("Subtotal",), (None,), ("Solar",)], "t string")
    assert [r[0] for r in df.where(~is_total_series("t")).collect()] == ["Solar"]


def test_round_half_away_on_the_stored_value(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.0, 2.5, -2.5, 0.13]


def test_latest_by_key_keeps_null_measures_and_breaks_ties(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame(
        [("a", 1, 10.0, t0, 1), ("a", 1, None, t1, 2), ("a", 1, 7.0, t1, 3), ("a", 1, 7.0, t1, 3), ("b", 1, 5.0, t0, 9)],
        "k string, day int, v double, ts timestamp, id bigint")
    got = {r.k: (r.v, r.id) for r in latest_by_key(df, ["k", "day"], ["ts", "id"]).collect()}
    assert got == {"a": (7.0, 3), "b": (5.0, 9)}
    null_wins = spark.createDataFrame([("a", 10.0, t0, 1), ("a", None, t1, 2)], "k string, v double, ts timestamp, id bigint")
    assert latest_by_key(null_wins, ["k"], ["ts", "id"]).collect()[0].v is None


def test_watermark_is_strict(spark):
    t = dt.datetime(2025, 1, 1)
    docs = spark.createDataFrame([(1, t), (2, t + dt.timedelta(seconds=1))], "doc_id bigint, extracted_at timestamp")
    assert [r.doc_id for r in after_watermark(docs, "extracted_at", t).collect()] == [2]
    assert after_watermark(docs, "extracted_at", None).count() == 2


def test_top_n_with_other_ties_and_totals(spark):
    rows = [(f"T{i}", float(100 - i * 10)) for i in range(6)] + [("H", 20.0), ("G", 20.0), ("Z", 5.0)]
    df = spark.createDataFrame([(d("2025-01-06"), t, v) for t, v in rows], "week date, tech string, v double")
    out = {r.label: (r.rank, r.v) for r in top_n_with_other(df, [], "week", "tech", "v", 7).collect()}
    assert out["G"] == (6, 20.0) and "H" not in out
    assert out["Resto"] == (7, 25.0)
    assert sum(v for _, v in out.values()) == sum(v for _, v in rows)


def test_category_named_like_the_rest_joins_it(spark):
    rows = [("Resto", 50.0), ("A", 0.1), ("A", 0.2), ("B", 0.3), ("C", 0.1), ("D", 9.0)]
    df = spark.createDataFrame([(d("2025-01-06"), t, v) for t, v in rows], "week date, tech string, v double")
    out = {r.label: (r.rank, round(r.v, 9)) for r in top_n_with_other(df, [], "week", "tech", "v", 3).collect()}
    # A and B tie at 0.3, although the sum for A is larger in its last bit.
    assert out == {"D": (1, 9.0), "A": (2, 0.3), "Resto": (3, 50.4)}


def test_range_check(spark):
    df = spark.createDataFrame([(0.0,), (-20.0,), (50.0,), (50.1,), (None,), (1.0,)], "x double")
    assert sorted(r.x for r in check_range(df, "x", lo=-20.0, hi=50.0).collect()) == [50.1]
    assert [r.x for r in check_range(df, "x", lo=0.0, lo_inclusive=False).collect()] == [0.0, -20.0]


def test_accepted_values_and_relationship(spark):
    df = spark.createDataFrame([("Renovable",), ("Otro",), ("Otro",), (None,)], "t string")
    assert [(r.t, r.rows) for r in check_accepted_values(df, "t", ["Renovable", "No-Renovable"]).collect()] == [("Otro", 2)]
    child = spark.createDataFrame([("a",), ("zz",), (None,)], "id string")
    parent = spark.createDataFrame([("a",)], "id string")
    assert [r.id for r in check_relationship(child, "id", parent, "id").collect()] == ["zz"]


def test_unique_and_gate(spark):
    df = spark.createDataFrame([("x", "A"), ("x", "B"), ("y", "A")], "id string, t string")
    assert [r.id for r in check_unique(df, ["id"]).collect()] == ["x"]
    with pytest.raises(QualityGateError):
        enforce([{"table_name": "dim_technology", "check_name": "id_unique", "failures": 1, "status": "fail"}])
    enforce([{"table_name": "silver_generation", "check_name": "type_accepted", "failures": 1, "status": "warn"}])


def test_schema_drift_leaves_table_unchanged(spark):
    table = MonthTable(spark, run_folder(spark, "drift-unit") + "/t", ["k", "day"])
    base = spark.createDataFrame([("a", d("2025-01-01"), 1.0)], "k string, day date, v double")
    table.write_full(base)
    with pytest.raises(SchemaDriftError):
        table.upsert(base.withColumn("extra", F.lit(1)))
    assert [tuple(r) for r in table.read().select("k", "day", "v").collect()] == [("a", d("2025-01-01"), 1.0)]


def test_upsert_rewrites_only_touched_months(spark):
    from gridwx.sources import fs

    table = MonthTable(spark, run_folder(spark, "upsert-unit") + "/t", ["k", "day"])
    table.write_full(spark.createDataFrame(
        [("a", d("2025-01-01"), 1.0), ("a", d("2025-02-01"), 2.0), ("b", d("2025-02-02"), 3.0)],
        "k string, day date, v double"))
    before = fs.modification_times(spark, table.path)
    out = table.upsert(spark.createDataFrame([("a", d("2025-02-01"), 20.0), ("c", d("2025-02-03"), 4.0)],
                                             "k string, day date, v double"))
    got = sorted((r.k, r.day, r.v) for r in out.collect())
    assert got == [("a", d("2025-01-01"), 1.0), ("a", d("2025-02-01"), 20.0), ("b", d("2025-02-02"), 3.0),
                   ("c", d("2025-02-03"), 4.0)]
    after = fs.modification_times(spark, table.path)
    january = [k for k in before if k.startswith("month=2025-01/")]
    assert january and all(after.get(k) == before[k] for k in january)


def test_fan_out_join_pairs_every_row_of_a_key_once(spark):
    from gridwx.operators.joins import fan_out_join

    left = spark.createDataFrame([(i, "g" if i % 3 else "w") for i in range(40)], "chunk int, _kind string")
    right = spark.createDataFrame([(f"t{j}", "g" if j % 2 else "w") for j in range(30)], "target string, _kind string")
    got = sorted((r.chunk, r.target) for r in fan_out_join(left, right, "_kind", salts=7).collect())
    assert got == sorted((i, f"t{j}") for i in range(40) for j in range(30) if (i % 3 != 0) == (j % 2 == 1))


def test_hot_key_collapses_before_the_shuffle(spark):
    # Made-up readings: one key carries a third of all rows (many re-extractions).
    base = dt.datetime(2025, 1, 1)
    hot = [("HOT", 1, float(i), base + dt.timedelta(minutes=i), i) for i in range(3000)]
    cold = [(f"K{i}", 1, float(i), base, 10_000 + i) for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "k string, day int, v double, ts timestamp, id bigint").repartition(16)
    out = latest_by_key(df, ["k", "day"], ["ts", "id"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    got = {r.k: (r.v, r.id) for r in out.collect()}
    assert len(got) == 6001 and got["HOT"] == (2999.0, 2999)
