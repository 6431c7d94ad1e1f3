"""The command line lists queries and writes a query's result."""

from __future__ import annotations

import os

from gridwx.__main__ import main
from gridwx.plans import jobs
from gridwx.session import run_folder
from tests.compare import assert_same_rows


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "area_kpis: " in out and "materialized_silver" not in out


def test_query_writes_its_result(spark, small_dir):
    out = os.path.join(run_folder(spark, "cli"), "bounds")
    assert main(["query", "area_date_bounds", "--landed", small_dir, "--out", out]) == 0
    assert_same_rows(spark.read.parquet(out).toPandas(), jobs.area_date_bounds(spark, small_dir).toPandas())
