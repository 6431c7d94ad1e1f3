"""Plan shape: filters and column pruning reach the scans; dimensions broadcast."""

from __future__ import annotations

import re

from gridwx.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_area_filter_reaches_the_readings_scan(spark, small_dir):
    text = plan_text(jobs.daily_detail(spark, small_dir))
    assert "PushedFilters: [IsNotNull(area_code), EqualTo(area_code,GA-NAT-0000)]" in text


def test_daily_detail_reads_demand_once(spark, small_dir):
    assert plan_text(jobs.area_daily_detail(spark, small_dir)).count("demand_mwh:double") == 1


def test_latest_readings_prune_columns_and_combine_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.latest_demand_readings(spark, small_dir).select("area_code", "day", "demand_mwh"))
    assert "partial_max" in text
    assert "ReadSchema: struct<reading_id:bigint,area_code:string,reading_time:string,demand_mwh:double" in text
    keys_only = plan_text(jobs.latest_demand_readings(spark, small_dir).select("area_code", "day"))
    assert "ReadSchema: struct<area_code:string,reading_time:string>" in keys_only


def test_site_lookup_is_broadcast(spark, small_dir):
    text = plan_text(jobs.area_daily_weather(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_fact_joins_reuse_the_key_partitioning(spark, small_dir):
    df = jobs.fact(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*), 8\)", text)
    keys = sorted(re.sub(r"#\d+L?", "", e) for e in exchanges)
    # One shuffle per silver input (demand, weather, generation), one per rollup to
    # (area_code, day) for weather and generation; the two joins on that key add none.
    # With broadcasts off, the lookup of a site's area shuffles by its own keys.
    assert keys.count("area_code, day") == 3, text
    assert keys.count("area_code, day, technology") == 1 and keys.count("site_code, day") == 1, text
    assert not [k for k in keys if k.split(", ")[0] not in ("area_code", "site_code", "area_id")], text


def test_weekly_mix_scans_once_and_shuffles_three_times(spark, small_dir):
    df = jobs.area_weekly_mix(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan parquet") == 1, text
    # Dedup by key, weekly sums by (area, week, technology), one repartition by area.
    assert text.count("Exchange hashpartitioning") == 3, text


def test_period_filter_prunes_month_partitions(spark, small_dir):
    import os

    from gridwx.operators.upsert import MonthTable
    from gridwx.plans.dashboard import filter_period
    from gridwx.session import run_folder

    table = MonthTable(spark, os.path.join(run_folder(spark, "prune"), "silver_demand"), ["area_code", "day"])
    table.write_full(jobs.latest_demand_readings(spark, small_dir))
    stored = table.rows()
    picked = filter_period(stored, "day", "2025-02-10", "2025-03-05")
    text = plan_text(picked)
    assert "PartitionFilters: [isnotnull(month" in text and "2025-02" in text and "2025-03" in text
    days = {r.day.isoformat()[:7] for r in picked.select("day").distinct().collect()}
    assert days <= {"2025-02", "2025-03"}


def test_one_area_and_period_limit_what_is_deduplicated(spark, small_dir):
    df = jobs.daily_detail(spark, small_dir, start="2025-02-10", end="2025-03-05")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(reading_time,2025-02-10)" in text and "LessThan(reading_time,2025-03-06)" in text
    optimized = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # The plan is printed from the result down: the site filter lies below its deduplication.
    semi = [i for i, line in enumerate(optimized) if "Join LeftSemi" in line]
    latest = [i for i, line in enumerate(optimized) if "Aggregate [site_code" in line]
    assert semi and latest and latest[0] < semi[0]
