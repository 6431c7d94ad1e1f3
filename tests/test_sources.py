"""Raw files round trip, executor-side fetch with retries, and the raw layer."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from gridwx.plans import jobs, silver
from gridwx.session import run_folder
from gridwx.sources import extract, fs, landing
from gridwx.sources import raw_documents as raw
from gridwx.sources.tables import Landed


def test_newest_requests_are_chosen_before_the_plan_is_spread(spark):
    stamp = lambda day: dt.datetime(2025, 3, day, 6)
    march = (dt.date(2025, 2, 20), dt.date(2025, 3, 5))
    runs = spark.createDataFrame(
        [(1, stamp(9), "all", None, None), (2, stamp(12), "grid", *march), (3, stamp(12), "grid_demand", None, None), (4, stamp(2), "weather", *march)],
        "run_id bigint, run_ts timestamp, source string, range_start date, range_end date")
    areas = spark.createDataFrame([(1, "A"), (2, "B")], "area_id bigint, area_code string")
    sites = spark.createDataFrame([("S", 1), ("T", 2), ("U", 9)], "site_code string, area_id bigint")
    whole = extract.newest_per_file(extract.request_plan(runs, areas, sites), runs)
    newest = extract.request_plan(runs, areas, sites, newest_only=True)
    text = lambda df: sorted(map(str, df.collect()))
    assert text(newest) == text(whole.select(*newest.columns)) and newest.count() == 14


def test_fetch_retries_then_lands(spark):
    # Made-up service replies for the test: each address fails once, then answers.
    runs = spark.createDataFrame([(1, dt.datetime(2025, 3, 9, 6), "grid_demand", None, None)],
                                 "run_id bigint, run_ts timestamp, source string, range_start date, range_end date")
    areas = spark.createDataFrame([(1, "GA-NAT-0000")], "area_id bigint, area_code string")
    sites = spark.createDataFrame([], "site_code string, area_id bigint")
    spec = extract.request_spec(extract.request_plan(runs, areas, sites))
    seen: dict = {}

    def transport(address, params):
        seen[address] = seen.get(address, 0) + 1
        if seen[address] == 1:
            return 503, None
        values = [{"value": 1.5, "datetime": f"{params['start_date']}T00:00:00+01:00"}]
        return 200, json.dumps({"included": [{"attributes": {"values": values}}]})

    docs = extract.fetch_and_land(spec, transport, runs, run_folder(spark, "fetch"), partitions=2)
    rows = silver.demand_from_documents(raw.valid_documents(docs.select("doc_id", "source_file", "body"))).collect()
    assert [(r.area_code, r.day, r.demand_mwh) for r in rows] == [("GA-NAT-0000", dt.date(2025, 3, 1), 1.5)]


def test_retries_give_up_and_raise():
    calls = []

    def broken(address, params):
        calls.append(address)
        raise ConnectionError("no route")

    with pytest.raises(RuntimeError):
        extract.fetch_with_retries(broken, "grid_demand/X", {}, sleep=lambda s: None)
    assert len(calls) == 3


def test_quarantine_names_the_reason(spark, odd_dir):
    folder = run_folder(spark, "quarantine")
    landing.land(Landed(spark, odd_dir).raw_feed_documents, folder)
    reasons = {r.reason for r in landing.read_quarantine(spark, folder).collect()}
    assert reasons and None not in reasons
    valid = jobs.land_raw_documents(spark, odd_dir)
    total = Landed(spark, odd_dir).raw_feed_documents.count()
    assert valid.count() + landing.read_quarantine(spark, folder).count() == total


def test_documents_and_dates_are_read_strictly(spark):
    stamp = "2025-03-01T05:00:00+00:00"
    values = [{"value": 1, "datetime": "2025-03-01T00:00:00+01:00"}, {"value": 2, "datetime": "2025-03"}]
    body = lambda at: json.dumps({"extracted_at": at, "source": "grid_demand",
                                  "payload": {"included": [{"attributes": {"values": values}}]}})
    bodies = [body(stamp), body(stamp) + " garbage", body(stamp) + "," + body(stamp), body("12:30"), body("2025"), f"[{body(stamp)}]", "", None]
    docs = spark.createDataFrame([(i, "raw/grid_demand/A/2025-03.json", b) for i, b in enumerate(bodies)],
                                 "doc_id bigint, source_file string, body string")
    valid = raw.valid_documents(docs)
    assert [r.doc_id for r in valid.collect()] == [0]
    assert [(str(r.day), r.demand_mwh) for r in raw.demand_rows(valid).collect()] == [("2025-03-01", 1.0)]


def test_views_answer_parameterised_sql(spark, small_dir):
    from gridwx.sources.export import run_sql

    listing = {r.view_name: r.row_count for r in jobs.register_gold_views(spark, small_dir).collect()}
    assert set(listing) == {"dim_date", "dim_technology", "fact_generation", "fact_demand_weather"}
    n = run_sql(spark, "SELECT count(*) AS n FROM fact_demand_weather WHERE area_code = :area",
                area="GA-NAT-0000").first().n
    assert 0 < n <= listing["fact_demand_weather"]
