"""Gold tables with a lasting place, and the dashboard queries that read them."""

from __future__ import annotations

import os

import pytest

from gridwx.plans import dashboard, jobs, stored
from gridwx.plans.refresh import read_gold, write_gold
from gridwx.session import run_folder
from gridwx.sources import fs
from tests.compare import assert_same_rows
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def state(spark, small_dir):
    folder = run_folder(spark, "state")
    jobs.build_fact_demand_weather(spark, small_dir, os.path.join(folder, "gold"))
    jobs.build_fact_generation(spark, small_dir, os.path.join(folder, "gold"))
    jobs.build_dim_technology(spark, small_dir, os.path.join(folder, "gold"))
    return folder


@pytest.mark.parametrize("name", sorted(stored.QUERIES))
def test_stored_queries_equal_those_over_readings(spark, small_dir, state, name):
    period = {"start": "2025-01-20", "end": "2025-03-05"}
    got = stored.QUERIES[name](spark, state, **period).toPandas()
    assert len(got)
    assert_same_rows(got, getattr(jobs, name)(spark, small_dir, **period).toPandas())


def test_stored_query_reads_only_its_months(spark, state):
    text = plan_text(stored.daily_detail(spark, state, start="2025-02-10", end="2025-03-05"))
    assert "PartitionFilters: [isnotnull(month" in text and "demand_readings" not in text


def test_a_second_build_switches_the_table_and_leaves_readers_alone(spark):
    folder = run_folder(spark, "versions")
    before = write_gold({"numbers": spark.range(3), "others": spark.range(1)}, folder)["numbers"]
    write_gold({"numbers": spark.range(5)}, folder)
    assert before.count() == 3 and read_gold(spark, folder, "numbers").count() == 5
    assert read_gold(spark, folder, "others").count() == 1
    assert write_gold({"numbers": spark.range(0)}, folder)["numbers"].count() == 0


def test_dashboard_builds_stored_gold_once(spark, small_dir):
    state = run_folder(spark, "dashboard")
    first = jobs.dashboard_from_stored_gold(spark, small_dir, state=state)
    files = fs.modification_times(spark, state)
    again = jobs.dashboard_from_stored_gold(spark, small_dir, state=state)
    assert fs.modification_times(spark, state) == files
    assert_same_rows(again.toPandas(), first.toPandas())
    fact = jobs.daily_refresh_run(spark, small_dir)
    assert_same_rows(first.toPandas(), dashboard.daily_detail(fact).toPandas())
