"""Loads by change: one switch per load, a stored watermark, and gold rebuilt by month."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from gridwx.operators.upsert import NEWEST, MonthTable
from gridwx.plans import jobs
from gridwx.plans.incremental import SPECS, table_for
from gridwx.plans.refresh import changed_facts, gold_tables, load_documents, read_gold
from gridwx.session import run_folder
from gridwx.sources import fs, landing, versions
from gridwx.sources.tables import SCHEMAS, Landed
from tests.compare import assert_same_rows

ROWS = "k string, day date, v double, extracted_at timestamp"


def row(k: str, day: str, v: float, stamp: int):
    return k, dt.date.fromisoformat(day), float(v), dt.datetime(2025, 5, stamp)


def document(doc_id: int, month: str, values: dict[int, float], stamp: str, area: str = "GA-1"):
    """One made-up demand file with values by day of the month."""
    body = {"extracted_at": stamp, "source": "grid_demand", "payload": {"included": [{"attributes": {"values": [
        {"value": v, "datetime": f"{month}-{d:02}T00:00:00+01:00"} for d, v in values.items()]}}]}}
    return doc_id, f"raw/grid_demand/{area}/{month}.json", json.dumps(body)


def test_readers_see_the_table_before_or_after_a_load(spark, monkeypatch):
    table = MonthTable(spark, run_folder(spark, "switch") + "/t", ["k", "day"])
    before = table.write_full(spark.createDataFrame([row("a", "2025-01-01", 1, 1), row("a", "2025-02-01", 2, 1)], ROWS))
    batch = spark.createDataFrame([row("a", "2025-01-01", 10, 2), row("a", "2025-02-01", 20, 2)], ROWS)

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(versions, "publish", stop)
        with pytest.raises(RuntimeError):
            table.upsert(batch, run_id="load")
    assert sorted(r.v for r in table.read().collect()) == [1, 2]
    assert table.resume() == 1 and table.pending() == []
    assert sorted(r.v for r in table.read().collect()) == [10, 20]
    assert sorted(r.v for r in before.collect()) == [1, 2]


def test_watermark_is_kept_with_the_table(spark, monkeypatch):
    table = MonthTable(spark, run_folder(spark, "mark") + "/t", ["k", "day"])
    assert table.watermark() is None
    table.upsert(spark.createDataFrame([row("a", "2025-01-01", 1, 3)], ROWS))
    table.upsert(spark.createDataFrame([row("b", "2025-02-01", 1, 7)], ROWS))
    scanned = table.rows().agg(F.unix_micros(F.max("extracted_at"))).first()[0]
    monkeypatch.setattr(MonthTable, "rows", lambda self: pytest.fail("the table was read"))
    assert table.watermark() == table.entry()[NEWEST] == scanned


def test_gold_by_change_equals_a_full_build(spark, small_dir):
    t, state = Landed(spark, small_dir), run_folder(spark, "by-change")
    rows = [document(1, "2025-01", {1: 10.0, 2: 20.0}, "2025-02-01T00:00:00Z"), document(2, "2025-02", {1: 5.0}, "2025-03-01T00:00:00Z"),
            document(3, "2025-01", {1: 11.0}, "2025-04-01T00:00:00Z")]  # a late correction, and a day that vanished

    def load(n: int):
        docs = spark.createDataFrame(rows[:n], SCHEMAS["raw_feed_documents"])
        landing.land(docs, state, append_new=True)
        return load_documents(spark, landing.read_landed(spark, state), t.weather_sites, t.grid_areas, state)

    before = load(2)["fact_demand_weather"]
    path = os.path.join(state, "gold", "fact_demand_weather")
    files = fs.modification_times(spark, path)
    after = load(3)
    new = fs.modification_times(spark, path).keys() - files.keys()
    assert new and all(f.startswith("month=2025-01/") for f in new if f.endswith(".parquet"))
    assert [tuple(r)[:4] for r in changed_facts(before, after["fact_demand_weather"]).collect()] == [("GA-1", dt.date(2025, 1, 1), False, 11.0)]
    silver = {s.name: table_for(spark, s, os.path.join(state, "silver")).read() for s in SPECS}
    full = gold_tables(silver["silver_demand"], silver["silver_generation"], silver["silver_weather"], t.weather_sites, t.grid_areas)
    for name, df in full.items():
        assert_same_rows(after[name].toPandas(), df.toPandas())
    assert {r.day.day for r in after["fact_demand_weather"].where("day < '2025-02-01'").collect()} == {1, 2}
    published = versions.current(spark, os.path.join(state, "gold"))
    load(3)
    assert versions.current(spark, os.path.join(state, "gold")) == published


def test_changed_rows_over_the_first_load_give_the_full_build(spark, small_dir):
    keys = ["area_code", "day"]
    changed = jobs.refresh_changed_gold(spark, small_dir)
    full = jobs.daily_refresh_run(spark, small_dir)
    got = changed.join(full.select(*keys), keys, "left_semi").drop("is_new")
    assert changed.count() == got.count() > 0
    assert_same_rows(got.toPandas(), full.join(changed.select(*keys), keys, "left_semi").select(*got.columns).toPandas())


def test_sites_that_change_rebuild_all_months(spark, small_dir):
    t, state = Landed(spark, small_dir), run_folder(spark, "sites")
    docs = spark.createDataFrame([document(1, "2025-01", {1: 10.0}, "2025-02-01T00:00:00Z")], SCHEMAS["raw_feed_documents"])
    landing.land(docs, state)
    valid = landing.read_landed(spark, state)
    load_documents(spark, valid, t.weather_sites, t.grid_areas, state)
    first = versions.current(spark, os.path.join(state, "gold"))
    load_documents(spark, valid, t.weather_sites.limit(1), t.grid_areas, state)
    assert first["tables"] != versions.current(spark, os.path.join(state, "gold"))["tables"]
    assert read_gold(spark, os.path.join(state, "gold"), "fact_demand_weather").count() == 1


def test_envelopes_in_single_quotes_are_rejected(spark):
    body = "{'extracted_at': '2025-02-01T00:00:00Z', 'source': 'grid_demand', 'payload': {}}"
    docs = spark.createDataFrame([(1, "raw/grid_demand/A/2025-01.json", body), (2, "raw/grid_demand/A/2025-01.json", body.replace("'", '"'))],
                                 SCHEMAS["raw_feed_documents"])
    folder = run_folder(spark, "quotes")
    landing.land(docs, folder)
    assert [r.doc_id for r in landing.read_landed(spark, folder).collect()] == [2]


def test_exports_replace_earlier_ones(spark, small_dir):
    first = {r.table_name: r.row_count for r in jobs.export_gold_tables(spark, small_dir).collect()}
    folder = os.path.join(jobs.checkpoint_root(spark), "export")
    jobs.export_gold_tables(spark, small_dir)
    assert {name: spark.read.parquet(os.path.join(folder, name)).count() for name in fs.list_dirs(spark, folder)} == first
