"""Two loads of small hand-written feed documents, checked against hand-computed results.

All values are made up for the test. The documents span a weekend, a summer-time change,
a month end and a missing day; Madrid's weather arrays are short and Sevilla lacks one.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridwx.plans import dashboard, gold
from gridwx.plans.incremental import DEMAND, GENERATION, WEATHER, full_build, incremental_load
from gridwx.session import run_folder
from gridwx.sources import raw_documents as raw

NAT = "GA-NAT-0000"


def env(stamp, source, payload):
    return json.dumps({"extracted_at": stamp, "source": source, "payload": payload}, ensure_ascii=False)


def vals(*pairs, offset="+01:00"):
    return [{"value": v, "datetime": f"{d}T00:00:00{offset}"} for d, v in pairs]


LOAD1 = [
    (1, f"raw/grid_demand/{NAT}/2025-03.json", env("2025-03-31T06:00:00+00:00", "grid_demand", {"included": [
        {"attributes": {"values": vals(("2025-03-28", 700000), ("2025-03-29", 600000), ("2025-03-30", 550000))}},
        {"attributes": {"values": vals(("2025-03-27", 1))}}]})),
    (2, f"raw/grid_generation/{NAT}/2025-03.json", env("2025-03-31T06:00:01+00:00", "grid_generation", {"included": [
        {"attributes": {"title": "Eólica", "type": "Renovable", "values": [
            {"value": 300000, "percentage": 0.75, "datetime": "2025-03-28T00:00:00+01:00"},
            {"value": 0, "percentage": 0, "datetime": "2025-03-30T00:00:00+01:00"}]}},
        {"attributes": {"title": "Nuclear", "type": "No-Renovable", "values": [
            {"value": 100000, "percentage": 0.25, "datetime": "2025-03-28T00:00:00+01:00"},
            {"value": 400000, "percentage": 1, "datetime": "2025-03-29T00:00:00+01:00"}]}},
        {"attributes": {"title": "Generación total", "type": "Total", "values": [
            {"value": 400000, "percentage": 1, "datetime": "2025-03-28T00:00:00+01:00"}]}}]})),
    (3, f"raw/weather_daily/{NAT}/2025-03.json", env("2025-03-31T06:00:02+00:00", "weather_daily", [
        {"ciudad": "WS-NAT-01", "daily": {"time": ["2025-03-28", "2025-03-29", "2025-03-30"],
                                          "temperature_2m_max": [15, 26, None], "temperature_2m_min": [5, 14, None],
                                          "temperature_2m_mean": [10, 20, None], "precipitation_sum": [1.0, 0.0]}},
        {"ciudad": "WS-NAT-04", "daily": {"time": ["2025-03-28", "2025-03-29"], "temperature_2m_max": [21, 29],
                                          "temperature_2m_min": [9, 17], "temperature_2m_mean": [15, 23]}}])),
]
LOAD2 = [
    (4, f"raw/grid_demand/{NAT}/2025-03.json", env("2025-04-02T06:00:00+00:00", "grid_demand", {"included": [
        {"attributes": {"values": vals(("2025-03-29", 600000), ("2025-03-30", 560000))}}]})),
    (5, f"raw/grid_demand/{NAT}/2025-04.json", env("2025-04-02T06:00:01+00:00", "grid_demand", {"included": [
        {"attributes": {"values": vals(("2025-04-01", 700000), offset="+02:00")}}]})),
]


@pytest.fixture(scope="module")
def state(spark):
    schema = "doc_id bigint, source_file string, body string"
    d1 = raw.valid_documents(spark.createDataFrame(LOAD1, schema))
    d12 = raw.valid_documents(spark.createDataFrame(LOAD1 + LOAD2, schema))
    folder = run_folder(spark, "worked")
    for spec in (DEMAND, GENERATION, WEATHER):
        incremental_load(spark, d1, spec, folder)
    tables = {spec.name: incremental_load(spark, d12, spec, folder) for spec in (DEMAND, GENERATION, WEATHER)}
    sites = spark.createDataFrame([("WS-NAT-01", 1), ("WS-NAT-04", 1)], "site_code string, area_id bigint")
    areas = spark.createDataFrame([(1, NAT)], "area_id bigint, area_code string")
    fact = gold.fact_demand_weather(tables["silver_demand"], tables["silver_weather"], tables["silver_generation"],
                                    sites, areas)
    return {"tables": tables, "fact": fact, "calendar": gold.dim_date(tables["silver_demand"]),
            "docs": d12, "folder": folder}


def d(s):
    return dt.date.fromisoformat(s)


def test_silver_counts(state):
    t = state["tables"]
    assert t["silver_demand"].count() == 4
    assert t["silver_generation"].count() == 4
    assert t["silver_weather"].count() == 5


def test_fact_after_two_loads(state):
    got = {r["day"]: r for r in state["fact"].collect()}
    assert sorted(got) == [d("2025-03-28"), d("2025-03-29"), d("2025-03-30"), d("2025-04-01")]
    r = got[d("2025-03-28")]
    assert (r.demand_mwh, r.temp_mean_c, r.temp_max_c, r.temp_min_c, r.precipitation_mean_mm) == (700000, 12.5, 21, 5, 1.0)
    assert (r.heating_degree_days, r.cooling_degree_days, r.renewable_mwh, r.total_mwh, r.pct_renewable) == (
        5.5, 0, 300000, 400000, 75.0)
    r = got[d("2025-03-29")]
    assert (r.temp_mean_c, r.temp_max_c, r.temp_min_c, r.precipitation_mean_mm) == (21.5, 29, 14, 0.0)
    assert (r.heating_degree_days, r.cooling_degree_days, r.renewable_mwh, r.total_mwh, r.pct_renewable) == (
        0, 3.5, None, 400000, None)
    r = got[d("2025-03-30")]
    assert r.demand_mwh == 560000 and r.temp_mean_c is None and r.precipitation_mean_mm is None
    assert (r.heating_degree_days, r.cooling_degree_days, r.renewable_mwh, r.total_mwh, r.pct_renewable) == (0, 0, 0, 0, None)
    r = got[d("2025-04-01")]
    assert r.demand_mwh == 700000 and r.renewable_mwh is None and r.total_mwh is None


def test_full_rebuild_lacks_the_vanished_day(spark, state):
    latest = state["docs"].where(F.col("doc_id") != 1)
    rebuilt = full_build(spark, latest, DEMAND, run_folder(spark, "rebuild"))
    assert d("2025-03-28") not in {r["day"] for r in rebuilt.collect()}


def test_calendar(state):
    cal = state["calendar"].orderBy("day").collect()
    assert [r.day for r in cal] == [d("2025-03-28") + dt.timedelta(days=i) for i in range(5)]
    assert [r.day_name for r in cal] == ["Viernes", "Sábado", "Domingo", "Lunes", "Martes"]
    assert {r.season for r in cal} == {"Primavera"}
    assert [r.is_weekend for r in cal] == [False, True, True, False, False]


def test_technology_ids(state):
    dim = gold.dim_technology(state["tables"]["silver_generation"]).collect()
    assert len(dim) == 2
    assert {r.technology: r.technology_id for r in dim}["Eólica"] == "cf968698672dd08fbdd96dee26f6128a"


def test_daily_detail_and_kpis(state):
    detail = dashboard.daily_detail(state["fact"], NAT).orderBy("day")
    assert [r.mean_7d for r in detail.collect()] == [700, 650, 620, 640]
    k = dashboard.kpis(detail).collect()
    assert len(k) == 1
    k = k[0]
    assert k.mean_demand_gwh == 640
    assert k.renewable_share_pct == pytest.approx(37.5)
    assert (k.peak_demand_gwh, k.peak_day, k.peak_day_name) == (700, d("2025-03-28"), "Viernes")
    assert k.mean_temp_c == pytest.approx(17.0)


def test_empty_period_has_no_kpi_row(state):
    detail = dashboard.daily_detail(state["fact"], NAT, "2030-01-01", "2030-01-31")
    assert dashboard.kpis(detail).count() == 0


def test_weekly_mix(state):
    mix = {(r.week, r.label): r for r in dashboard.weekly_mix(
        state["tables"]["silver_generation"].where(F.col("area_code") == NAT).drop("area_code")).collect()}
    assert set(mix) == {(d("2025-03-24"), "Nuclear"), (d("2025-03-24"), "Eólica")}
    nuc, eol = mix[(d("2025-03-24"), "Nuclear")], mix[(d("2025-03-24"), "Eólica")]
    assert (nuc.gwh, nuc.rank, nuc.stack_lower, nuc.stack_upper) == (500, 0, 0, 500)
    assert (eol.gwh, eol.rank, eol.stack_lower, eol.stack_upper) == (300, 1, 500, 800)


def test_monthly_share(state):
    got = {r.month: r.pct_renewable for r in dashboard.monthly_share(state["fact"]).collect()}
    assert got == {d("2025-03-01"): pytest.approx(37.5), d("2025-04-01"): None}


def test_one_huge_meter_value_leaves_the_day_right(spark):
    from gridwx.functions.numeric import rounded_percent
    from gridwx.operators.measures import generation_rollup

    rows = [(k, v, t) for k, v in enumerate((2e11, 1e20, 1e300)) for t in ("Renovable", "Otro")]
    df = spark.createDataFrame(rows, "day int, generation_mwh double, renewable_type string")
    got = generation_rollup(df, ["day"]).withColumn("share", rounded_percent("renewable_mwh", "total_mwh"))
    assert sorted((r.total_mwh, r.share) for r in got.collect()) == [(4e11, 50.0), (2e20, 50.0), (2e300, 50.0)]
