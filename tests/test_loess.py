"""LOESS against a plain per-point loop written from the paper, and on a straight line."""

from __future__ import annotations

import numpy as np
import pytest


def brute_force(x, y, span=0.3, iters=2):
    """One point at a time, following Cleveland (1979) literally."""
    n = len(x)
    q = max(2, int(np.floor(span * n)))
    xs = sorted(set(x))
    robust = [1.0] * n

    def fit_at(x0):
        dist = sorted(abs(xi - x0) for xi in x)
        h = dist[q - 1]
        w = []
        for xi, r in zip(x, robust):
            di = abs(xi - x0)
            if h == 0:
                t = 1.0 if di == 0 else 0.0
            else:
                u = di / h
                t = (1 - u**3) ** 3 if u < 1 else 0.0
            w.append(t * r)
        sw = sum(w)
        mx = sum(wi * xi for wi, xi in zip(w, x)) / sw
        my = sum(wi * yi for wi, yi in zip(w, y)) / sw
        active = [xi for wi, xi in zip(w, x) if wi > 0]
        sxx = sum(wi * (xi - mx) ** 2 for wi, xi in zip(w, x))
        if h == 0 or max(active) == min(active) or sxx <= 0:
            return my
        sxy = sum(wi * (xi - mx) * (yi - my) for wi, xi, yi in zip(w, x, y))
        return my + sxy / sxx * (x0 - mx)

    fits = {}
    for it in range(iters + 1):
        fits = {x0: fit_at(x0) for x0 in xs}
        if it == iters:
            break
        e = [yi - fits[xi] for xi, yi in zip(x, y)]
        m = float(np.median(np.abs(e)))
        if m == 0:
            break
        robust = [(1 - (ei / (6 * m)) ** 2) ** 2 if abs(ei) < 6 * m else 0.0 for ei in e]
    return fits


def test_area_curves_match_the_loop_on_landed_rows(spark, small_dir):
    from gridwx.plans import jobs

    detail = jobs.area_daily_detail(spark, small_dir).where("temp_mean_c IS NOT NULL AND demand_gwh IS NOT NULL")
    points: dict = {}
    for r in detail.select("area_code", "day_type", "temp_mean_c", "demand_gwh").collect():
        points.setdefault((r.area_code, r.day_type), []).append((r.temp_mean_c, r.demand_gwh))
    got = jobs.area_temperature_response(spark, small_dir).collect()
    assert {(r.area_code, r.day_type) for r in got} == set(points)
    for (area, kind), pts in points.items():
        expected = brute_force([p[0] for p in pts], [p[1] for p in pts])
        fitted = {r.temp_mean_c: r.demand_gwh for r in got if (r.area_code, r.day_type) == (area, kind)}
        assert set(fitted) == set(expected)
        assert all(fitted[x] == pytest.approx(expected[x], rel=1e-9, abs=1e-9) for x in expected)
