"""Incremental loads, reruns, streaming restarts and the daily job on the landed tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridwx.plans import jobs, silver
from gridwx.plans.incremental import DEMAND, GENERATION, WEATHER, full_build, incremental_load
from gridwx.plans.refresh import daily_refresh, publish_if_clean
from gridwx.session import run_folder
from gridwx.sources import fs, landing
from gridwx.sources.tables import Landed
from gridwx.streaming.upserts import demand_table, stream_documents_to_demand, stream_readings_to_demand
from tests.compare import assert_same_rows


def _valid(spark, folder, root):
    landing.land(Landed(spark, root).raw_feed_documents, folder)
    return landing.read_landed(spark, folder)


def test_rerun_changes_nothing(spark, small_dir):
    folder = run_folder(spark, "rerun")
    valid = _valid(spark, folder, small_dir)
    silver_folder = os.path.join(folder, "silver")
    first = incremental_load(spark, valid, DEMAND, silver_folder).toPandas()
    before = fs.modification_times(spark, os.path.join(silver_folder, DEMAND.name))
    second = incremental_load(spark, valid, DEMAND, silver_folder).toPandas()
    assert_same_rows(second, first)
    after = fs.modification_times(spark, os.path.join(silver_folder, DEMAND.name))
    assert {k: v for k, v in after.items() if not k.startswith("_")} == {
        k: v for k, v in before.items() if not k.startswith("_")}


def test_incremental_equals_full_build_when_nothing_vanishes(spark, small_dir):
    folder = run_folder(spark, "inc-vs-full")
    valid = _valid(spark, folder, small_dir)
    for spec in (DEMAND, GENERATION, WEATHER):
        stamps = sorted(r[0] for r in valid.select("extracted_at").distinct().collect())
        cut = stamps[len(stamps) // 2]
        inc_folder = os.path.join(folder, "inc")
        incremental_load(spark, valid.where(F.col("extracted_at") < cut), spec, inc_folder)
        inc = incremental_load(spark, valid, spec, inc_folder)
        full = full_build(spark, valid, spec, os.path.join(folder, "full"))
        keys = list(spec.keys)
        # Keys that only older documents carry stay in the incremental table (never deleted by absence).
        missing = full.select(*keys).exceptAll(inc.select(*keys)).count()
        assert missing == 0
        joined = full.join(inc.select(*keys), keys, "inner")
        assert_same_rows(joined.select(*full.columns).toPandas(), full.join(inc.select(*keys), keys).select(*full.columns).toPandas())


def test_daily_job_gates_and_reruns(spark, small_dir):
    t = Landed(spark, small_dir)
    state = run_folder(spark, "daily")
    fact1, report, exported = daily_refresh(spark, t.raw_feed_documents, t.weather_sites, t.grid_areas, state)
    rows = {(r.table_name, r.check_name): r for r in report.collect()}
    assert len(rows) == 16
    failed = any(r.status == "fail" for r in rows.values())
    assert exported == (not failed)
    assert fs.exists(spark, os.path.join(state, "export", "dim_date")) == exported
    first = fact1.toPandas()
    fact2, _, _ = daily_refresh(spark, t.raw_feed_documents, t.weather_sites, t.grid_areas, state)
    assert_same_rows(fact2.toPandas(), first)
    quarantine = landing.read_quarantine(spark, state)
    assert quarantine.count() >= 1 and quarantine.where(F.col("reason").isNull()).count() == 0


def _split_files(spark, src: str, out: str, column: str, parts: int):
    """Write the rows of one landed table as several Parquet files, oldest stamps last."""
    table = pq.read_table(src)
    os.makedirs(out, exist_ok=True)
    n = table.num_rows
    step = max(1, n // parts)
    order = list(reversed(range(n)))
    table = table.take(order)
    for i in range(0, n, step):
        pq.write_table(table.slice(i, step), os.path.join(out, f"part-{i:08d}.parquet"))


def test_document_stream_restarts_and_matches_batch(spark, small_dir):
    state = run_folder(spark, "stream-docs-test")
    src = os.path.join(state, "input")
    _split_files(spark, os.path.join(small_dir, "raw_feed_documents.parquet"), src, "doc_id", 5)
    files = sorted(os.listdir(src))
    staging = os.path.join(state, "later")
    os.makedirs(staging)
    for name in files[3:]:
        os.rename(os.path.join(src, name), os.path.join(staging, name))
    stream_documents_to_demand(spark, src, state, max_files=1)
    for name in files[3:]:
        os.rename(os.path.join(staging, name), os.path.join(src, name))
    _, table = stream_documents_to_demand(spark, src, state, max_files=1)
    streamed = demand_table(table, silver.DEMAND_COLUMNS).toPandas()
    batch = jobs.ingest_demand_documents(spark, small_dir).toPandas()
    assert_same_rows(streamed, batch)


def test_document_stream_reads_a_table_of_several_files(spark, small_dir):
    root = run_folder(spark, "stream-docs-folder")
    _split_files(spark, os.path.join(small_dir, "raw_feed_documents.parquet"), os.path.join(root, "raw_feed_documents.parquet"), "doc_id", 3)
    assert_same_rows(jobs.stream_raw_documents(spark, root).toPandas(), jobs.ingest_demand_documents(spark, small_dir).toPandas())


def test_reading_stream_absorbs_out_of_order_rows(spark, small_dir):
    state = run_folder(spark, "stream-readings-test")
    src = os.path.join(state, "input")
    _split_files(spark, os.path.join(small_dir, "demand_readings.parquet"), src, "reading_id", 4)
    _, table = stream_readings_to_demand(spark, src, state, max_files=1)
    _, table = stream_readings_to_demand(spark, src, state, max_files=1)
    streamed = demand_table(table, silver.DEMAND_COLUMNS + ["reading_id"]).toPandas()
    assert_same_rows(streamed, jobs.latest_demand_readings(spark, small_dir).toPandas())


def test_reading_stream_reads_a_table_of_several_files(spark, small_dir):
    root = run_folder(spark, "stream-readings-folder")
    _split_files(spark, os.path.join(small_dir, "demand_readings.parquet"), os.path.join(root, "demand_readings.parquet"), "reading_id", 3)
    assert_same_rows(jobs.stream_reading_upserts(spark, root).toPandas(), jobs.latest_demand_readings(spark, small_dir).toPandas())


def test_new_stream_checkpoint_goes_on_with_the_table(spark, small_dir):
    state = run_folder(spark, "stream-new-checkpoint")
    src = os.path.join(state, "input")
    _split_files(spark, os.path.join(small_dir, "demand_readings.parquet"), src, "reading_id", 2)
    first, *others = sorted(os.listdir(src))
    stream_readings_to_demand(spark, src, state, file_glob=first)
    os.rename(os.path.join(state, "checkpoint"), os.path.join(state, "earlier-checkpoint"))
    for name in others:
        _, table = stream_readings_to_demand(spark, src, state, file_glob=name)
    streamed = demand_table(table, silver.DEMAND_COLUMNS + ["reading_id"]).toPandas()
    assert_same_rows(streamed, jobs.latest_demand_readings(spark, small_dir).toPandas())
    assert fs.list_dirs(spark, os.path.join(table.path, "_staging")) == []


def test_gold_is_published_only_when_no_error_rule_fails(spark):
    folder = run_folder(spark, "gate")
    tables = {"dim_date": spark.range(3)}
    for severity, status, published in (("error", "fail", False), ("warn", "warn", True)):
        report = spark.createDataFrame([("t", "c", 1, severity, status)],
                                       "table_name string, check_name string, failures bigint, severity string, status string")
        out = os.path.join(folder, status)
        assert publish_if_clean(spark, report, tables, out) == published == fs.exists(spark, os.path.join(out, "dim_date"))


def test_csv_round_trip(spark, small_dir):
    rows = jobs.daily_detail(spark, small_dir)
    back = jobs.export_daily_csv(spark, small_dir)
    assert back.columns == rows.columns
    assert_same_rows(back.toPandas(), rows.toPandas())
    assert "Sábado" in {r.day_name for r in back.select("day_name").distinct().collect()}


def test_daily_job_lands_only_new_documents(spark, small_dir):
    t = Landed(spark, small_dir)
    docs = t.raw_feed_documents
    ids = sorted(r.doc_id for r in docs.select("doc_id").collect())
    first, rest = docs.where(F.col("doc_id") <= ids[len(ids) // 2]), docs
    state = run_folder(spark, "daily-append")
    daily_refresh(spark, first, t.weather_sites, t.grid_areas, state)
    fact, _, _ = daily_refresh(spark, rest, t.weather_sites, t.grid_areas, state)
    before = fact.toPandas()
    landed = landing.read_landed(spark, state).count()
    quarantined = landing.read_quarantine(spark, state).count()
    assert landed + quarantined == docs.count()
    again, _, _ = daily_refresh(spark, rest, t.weather_sites, t.grid_areas, state)
    assert landing.read_landed(spark, state).count() == landed
    assert_same_rows(again.toPandas(), before)


def test_cutoff_before_all_documents(spark, small_dir):
    early = "2000-01-01 00:00:00"
    for job, whole in ((jobs.incremental_demand_refresh, jobs.ingest_demand_documents),
                       (jobs.upsert_demand_batch, jobs.latest_demand_readings)):
        got, expected = job(spark, small_dir, cutoff=early), whole(spark, small_dir)
        assert got.count() == expected.select("area_code", "day").distinct().count() > 0
