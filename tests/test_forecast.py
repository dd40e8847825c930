"""Holt-Winters: the vectorised kernel against a plain loop, fitted parameters
against the grid, and the series preparation rules."""

from __future__ import annotations

import math
from datetime import date

import numpy as np

from tidewater.operators import forecast, holt_winters


def loop_forecast(y, a, b, g, steps, m=12):
    level = sum(y[:m]) / m
    trend = (sum(y[m:2 * m]) / m - level) / m
    season = [v - level for v in y[:m]]
    sse = 0.0
    for t, yt in enumerate(y, start=1):
        s_back = season[t - 1]
        if t > m:
            sse += (yt - (level + trend + s_back)) ** 2
        new_level = a * (yt - s_back) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        season.append(g * (yt - level - trend) + (1 - g) * s_back)
        level, trend = new_level, new_trend
    n = len(y)
    return [level + h * trend + season[n + (h - 1) % m] for h in range(1, steps + 1)], sse


def series(n, seed=3):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return list(100 + 0.8 * t + 15 * np.sin(2 * math.pi * t / 12) + rng.normal(0, 3, n))


def test_kernel_matches_loop():
    y = series(40)
    expected, sse = loop_forecast(y, 0.3, 0.05, 0.2, 24)
    assert np.allclose(holt_winters.forecast(np.array(y), 0.3, 0.05, 0.2, 24), expected)
    assert math.isclose(holt_winters.run(np.array(y), 0.3, 0.05, 0.2)[3][0], sse)


def test_fit_is_no_worse_than_the_grid():
    y = np.array(series(36, seed=7))
    (a, b, g), sse = holt_winters.fit(y)
    grid = np.round(np.arange(0.05, 0.951, 0.05), 10)
    best = min(loop_forecast(list(y), ga, gb, gg, 1)[1] for ga in grid for gb in grid for gg in grid)
    assert sse <= best * (1 + 1e-9)
    assert math.isclose(loop_forecast(list(y), a, b, g, 1)[1], sse, rel_tol=1e-9)


def test_series_grid_status_and_split(spark):
    rows = [("r1", date(2020, 1, 1) if i < 3 else date(2020, 3, 1)) for i in range(5)] + \
           [("r2", date(2020, 1, 1)), (None, date(2020, 1, 1)), ("r3", None)]
    logs = spark.createDataFrame(rows, "region string, ts date").selectExpr(
        "region", "cast(ts as timestamp_ntz) as listen_time")
    s = forecast.monthly_series(logs, "region", "listen_time")
    got = sorted(tuple(r) for r in s.collect())
    assert got == [("r1", date(2020, 1, 1), 3), ("r1", date(2020, 2, 1), None), ("r1", date(2020, 3, 1), 2),
                   ("r2", date(2020, 1, 1), 1)]
    status = {r.region: (r.months, r.gaps, r.status) for r in forecast.forecast_status(s, "region").collect()}
    assert status == {"r1": (3, 1, "gap"), "r2": (1, 0, "short")}
    split = {(r.region, r.month_start): r.split for r in forecast.holdout_split(s, "region").collect()}
    assert set(split.values()) == {"test"}


def test_spark_forecasts_match_loop(spark):
    y = [int(round(v)) for v in series(60)]
    rows = [("r", date(2019 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(y)]
    s = spark.createDataFrame(rows, "region string, month_start date, target bigint")
    got = [r.forecast for r in forecast.holt_winters_test(s, "region").orderBy("month_start").collect()]
    expected, _ = loop_forecast([float(v) for v in y[:36]], 0.3, 0.05, 0.2, 24)
    assert np.allclose(got, expected)
    future = forecast.forecast_future(s, "region").orderBy("date").collect()
    fc, _ = loop_forecast([float(v) for v in y], 0.3, 0.05, 0.2, 12)
    assert [r.target for r in future] == [float(np.round(v)) for v in fc]
    assert future[0].date == date(2024, 1, 1) and len(future) == 12
