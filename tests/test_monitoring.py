"""Unusual demand days against a plain loop, with ties in temperature and groups of one day."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from gridwx.plans import jobs

DETAIL = "area_code string, day date, day_type string, temp_mean_c double, demand_gwh double"


def test_expected_demand_is_that_of_the_curve(spark, small_dir):
    curve = {(r.area_code, r.day_type, r.temp_mean_c): r.demand_gwh for r in jobs.area_temperature_response(spark, small_dir).collect()}
    found = jobs.unusual_demand_days(spark, small_dir).collect()
    assert found
    for r in found:
        assert r.expected_gwh == pytest.approx(curve[r.area_code, r.day_type, r.temp_mean_c])
