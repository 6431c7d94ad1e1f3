"""Forecasts and year-on-year changes against numpy's own least squares, and one name per technology."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean, median

import numpy as np
import pytest

from gridwx.operators.regression import solve
from gridwx.plans import jobs
from gridwx.plans.conformed import conformed_names, conformed_tables
from gridwx.plans.demand_models import change_explained, forecast_backtest
from gridwx.plans.refresh import read_gold
from gridwx.session import run_folder
from tests.conftest import scale_dir

FACT = "area_code string, day date, demand_mwh double, temp_mean_c double, heating_degree_days double, cooling_degree_days double"


def test_constant_variables_get_zero_and_dependent_ones_no_slopes():
    assert solve([4.0, 0.0, 0.0, 0.0], [8.0, 0.0]) == [2.0, 0.0]
    assert solve([1.0, 2.0, 2.0, 4.0], [1.0, 2.0]) is None
    assert solve([0.0], [0.0]) == [0.0]


def fact_rows():
    rng = random.Random(5)
    rows = []
    for area, days, level in (("A", 800, 500.0), ("B", 420, 90.0)):
        for k in range(days):
            temp = round(16 + 12 * math.sin(k / 58) + rng.gauss(0, 3), 2)
            heat, cool = max(18 - temp, 0.0), max(temp - 18, 0.0)
            demand = level + 3 * heat + 5 * cool - 40 * (k % 7 > 4) + rng.gauss(0, 4)
            rows.append((area, dt.date(2023, 1, 2) + dt.timedelta(k), demand, temp, heat, cool))
    rows[10] = (*rows[10][:2], 1e6, *rows[10][3:])  # a unit error
    rows[11] = (*rows[11][:2], -5.0, *rows[11][3:])
    rows[12] = (*rows[12][:3], None, 0.0, 0.0)
    rows[13] = (*rows[13][:2], None, *rows[13][3:])
    # Two days a year apart: their slopes are not unique.
    rows += [("C", dt.date(2023, 3, 1), 7.0, 10.0, 8.0, 0.0), ("C", dt.date(2024, 3, 2), 9.0, 12.0, 6.0, 0.0)]
    return rows


def by_lstsq(rows, holidays) -> dict:
    out = {}
    for area in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == area]
        typical = median(r[2] for r in mine if r[2] is not None and r[2] > 0)
        mine = [r for r in mine if r[3] is not None and r[2] is not None and 0 < r[2] <= 10 * typical]
        x = np.array([[r[4], r[5], r[1].weekday() > 4, r[1].weekday() < 5 and (area, r[1]) in holidays] for r in mine], float)
        y = np.array([r[2] for r in mine])
        varies = x.std(axis=0) > 0
        full = np.column_stack([np.ones(len(x)), x[:, varies]])
        slopes = np.zeros(4)
        unique = np.linalg.matrix_rank(full) == full.shape[1]
        slopes[varies] = np.linalg.lstsq(full, y, rcond=None)[0][1:]
        months = {m: [i for i, r in enumerate(mine) if r[1].replace(day=1) == m] for m in {r[1].replace(day=1) for r in mine}}
        for m, now in months.items():
            if ago := months.get(m.replace(year=m.year - 1)):
                parts = slopes * (x[now].mean(axis=0) - x[ago].mean(axis=0))
                change, temp, calendar = mean(y[now]) - mean(y[ago]), parts[:2].sum(), parts[2:].sum()
                out[area, m] = (mean(y[now]), change, *((temp, calendar, change - temp - calendar) if unique else (math.nan,) * 3))
    return out


def test_change_explained_same_as_plain_least_squares(spark):
    rows = fact_rows()
    holidays = [("A", dt.date(2023, 5, 1)), ("A", dt.date(2023, 5, 1)), ("A", dt.date(2024, 5, 1)), ("A", dt.date(2024, 6, 1)), ("X", dt.date(2024, 5, 2))]
    got = change_explained(spark.createDataFrame(rows, FACT), spark.createDataFrame(holidays, "area_code string, holiday_date date")).collect()
    want = by_lstsq(rows, set(holidays))
    assert {(r.area_code, r.month) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        values = [math.nan if v is None else v for v in tuple(r)[2:]]
        assert values == pytest.approx(want[r.area_code, r.month], rel=1e-6, abs=1e-6, nan_ok=True)
    assert math.isnan(want["C", dt.date(2024, 3, 1)][2])


def forecasts(spark, rows, start):
    days = spark.createDataFrame([r[:4] for r in rows], ", ".join(FACT.split(", ")[:4]))
    return {(r.area_code, r.day): r.forecast_mwh for r in forecast_backtest(days, start).collect()}


def test_later_demand_never_changes_a_forecast(spark):
    start = dt.date(2024, 2, 1)
    rows = fact_rows() + [("NEW", start, 5.0, 1.0, 0.0, 0.0), ("NIL", dt.date(2024, 1, 1), 0.0, None, 0.0, 0.0), ("NIL", start, 3.0, None, 0.0, 0.0),
                          ("A", None, 5.0, 1.0, 0.0, 0.0)]
    rows += [("B", start + dt.timedelta(90), None, None, 0.0, 0.0), ("B", start + dt.timedelta(91), 80.0, 900.0, 0.0, 0.0)]
    got = forecasts(spark, rows, start)
    assert set(got) == {r[:2] for r in rows if r[1] and r[1] >= start}
    assert [k for k, v in got.items() if v is None] == [("NEW", start)]
    assert got["NIL", start] == 0.0 and 50 < got["B", start + dt.timedelta(91)] < 150
    changed = [(*r[:2], 1e9, *r[3:]) if r[1] and r[1] >= start else r for r in rows]
    assert forecasts(spark, changed, start) == pytest.approx(got)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_median_of_the_past(spark, scale):
    folder = scale_dir(scale)
    got = jobs.demand_forecast_backtest(spark, folder).collect()
    start = min(r.day for r in got).replace(day=1)
    past = {}
    for r in jobs.latest_demand_readings(spark, folder).collect():
        if r.day and r.day < start and r.demand_mwh is not None:
            past.setdefault(r.area_code, []).append(r.demand_mwh)
    rated = [r for r in got if r.forecast_mwh is not None and r.demand_mwh and r.demand_mwh > 0]
    assert rated and {r.area_code for r in got if r.forecast_mwh is not None} == {r.area_code for r in got} & set(past)
    errors = [median(abs(guess(r) - r.demand_mwh) / r.demand_mwh for r in rated)
              for guess in (lambda r: r.forecast_mwh, lambda r: median(past[r.area_code]))]
    assert errors[0] <= errors[1]


def test_spellings_share_name_id_and_type_and_totals_stay(spark):
    day = dt.date(2025, 1, 1)
    rows = [("A", day, "Eólica", "Renovable", 1.0), ("A", day, "Eólica ", " renovable", 2.0), ("B", day, "Eólica", "No-Renovable", 4.0),
            ("A", day, "Eolica", None, 8.0), ("B", day, "Coal", "Renovable", 16.0), ("B", day, "coal", "No-Renovable", 32.0), ("C", day, "Coal", None, None)]
    silver = spark.createDataFrame([(*r, 10.0) for r in rows],
                                   "area_code string, day date, technology string, renewable_type string, generation_mwh double, mix_share double")
    names = {r.technology: r for r in conformed_names(silver).collect()}
    assert {t: (r.common_name, r.renewable_type) for t, r in names.items()} == {
        "Eólica": ("Eólica", "Renovable"), "Eólica ": ("Eólica", "Renovable"), "Eolica": ("Eolica", None),
        "Coal": ("Coal", "No-Renovable"), "coal": ("Coal", "No-Renovable")}
    tables = conformed_tables(silver, conformed_names(silver))
    assert tables["dim_conformed_technology"].count() == 3
    fact = {(r.area_code, r.technology_id): r.generation_mwh for r in tables["fact_conformed_generation"].collect()}
    assert fact == {("A", names["Eólica"].technology_id): 3.0, ("B", names["Eólica"].technology_id): 4.0,
                    ("A", names["Eolica"].technology_id): 8.0, ("B", names["Coal"].technology_id): 48.0, ("C", names["Coal"].technology_id): None}


def test_conformed_generation_keeps_daily_totals(spark, odd_dir):
    folder = run_folder(spark, "conformed")
    jobs.conform_technologies(spark, odd_dir, folder)
    stored = read_gold(spark, folder, "fact_conformed_generation")
    ids = read_gold(spark, folder, "dim_conformed_technology").select("technology_id")
    assert ids.count() == ids.distinct().count() > 0
    totals = [{(r[0], r[1]): r[2] for r in rows.groupBy("area_code", "day").sum("generation_mwh").collect()}
              for rows in (stored, jobs.latest_generation_readings(spark, odd_dir))]
    assert totals[0] == pytest.approx(totals[1])
