"""Additive Holt-Winters kernel, vectorised over parameter sets with NumPy.

This module runs inside Spark's Python workers (one call per series), so it
imports nothing but NumPy.

Model (Winters 1960, in the form of Hyndman and Athanasopoulos), period m:

    L[t] = a (y[t] - S[t-m]) + (1-a) (L[t-1] + B[t-1])
    B[t] = b (L[t] - L[t-1]) + (1-b) B[t-1]
    S[t] = g (y[t] - L[t-1] - B[t-1]) + (1-g) S[t-m]
    forecast(T+h) = L[T] + h B[T] + S[T - m + 1 + (h-1) mod m]

Start values come from the first two seasons: L[0] is the mean of season one,
B[0] the difference of the two season means divided by m, and S[j-m] = y[j] - L[0]
for j = 1..m.
"""

from __future__ import annotations

import numpy as np


def run(y: np.ndarray, a, b, g, m: int = 12):
    """Filter ``y`` with parameter arrays of equal shape (K,).

    Returns (level, trend, season, sse): the final level and trend (K,), the
    season history (K, T + m) where column t + m - 1 holds S[t], and the sum of
    squared one-step errors over t = m+1..T.
    """
    y = np.asarray(y, dtype=float)
    a, b, g = (np.atleast_1d(np.asarray(v, dtype=float)) for v in (a, b, g))
    t_len = y.shape[0]
    k = a.shape[0]
    level0 = y[:m].mean()
    trend0 = (y[m:2 * m].mean() - level0) / m
    season = np.empty((k, t_len + m))
    season[:, :m] = y[:m] - level0
    level = np.full(k, level0)
    trend = np.full(k, trend0)
    sse = np.zeros(k)
    for t in range(1, t_len + 1):
        yt = y[t - 1]
        s_back = season[:, t - 1]
        pred = level + trend + s_back
        if t > m:
            sse += (yt - pred) ** 2
        new_level = a * (yt - s_back) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        season[:, t + m - 1] = g * (yt - level - trend) + (1 - g) * s_back
        level, trend = new_level, new_trend
    return level, trend, season, sse


def forecast(y: np.ndarray, a: float, b: float, g: float, steps: int, m: int = 12) -> np.ndarray:
    """Forecasts for h = 1..steps after the last point of ``y``."""
    level, trend, season, _ = run(y, a, b, g, m)
    t_len = len(y)
    h = np.arange(1, steps + 1)
    idx = t_len + ((h - 1) % m)
    return level[0] + h * trend[0] + season[0, idx]


def fit(y: np.ndarray, m: int = 12, grid_step: float = 0.05, refine_rounds: int = 3):
    """Smoothing parameters in [0, 1] with the least one-step squared error.

    A full grid (0.05 ... 0.95 per parameter) is searched first, then finer
    grids around the best point; the best point found is kept throughout, so
    the result is never worse than the best full-grid point.  Ties keep the
    first point in grid order, which makes the fit deterministic.
    """
    axis = np.round(np.arange(grid_step, 1.0 - 1e-9, grid_step), 10)
    best, best_sse = _search(y, axis, axis, axis, m)
    width = grid_step
    for _ in range(refine_rounds):
        width /= 4
        axes = [np.clip(np.round(v + width * np.arange(-4, 5), 12), 0.0, 1.0) for v in best]
        cand, cand_sse = _search(y, *axes, m)
        if cand_sse < best_sse:
            best, best_sse = cand, cand_sse
    return best, best_sse


def _search(y, a_axis, b_axis, g_axis, m):
    a, b, g = (v.ravel() for v in np.meshgrid(a_axis, b_axis, g_axis, indexing="ij"))
    _, _, _, sse = run(y, a, b, g, m)
    i = int(np.argmin(sse))
    return (float(a[i]), float(b[i]), float(g[i])), float(sse[i])
