"""Seasonal decomposition against a NumPy version, on built series.

The series are made up for the test: one with a planted monthly season,
and three that must be skipped (a gap, too short, a non-positive value).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from regiolab.operators.timeseries import seasonal_decompose


def _month(i):
    return dt.date(2015 + i // 12, 1 + i % 12, 1)


def _series(spark):
    rng = np.random.RandomState(4)
    season = 1 + 0.3 * np.sin(2 * np.pi * np.arange(12) / 12)
    good = [(1, _month(i), float((100 + i) * season[i % 12] * (1 + 0.01 * rng.normal()))) for i in range(40)]
    gap = [(2, _month(i), 10.0 + i) for i in range(30) if i != 7]
    short = [(3, _month(i), 5.0 + i) for i in range(20)]
    nonpos = [(4, _month(i), 0.0 if i == 3 else 4.0 + i) for i in range(30)]
    rows = good + gap + short + nonpos
    return spark.createDataFrame(rows, "region INT, date_reg DATE, sworkers DOUBLE"), good, season


def test_decomposition_matches_numpy_and_recovers_season(spark):
    df, good, season = _series(spark)
    comp, checks = seasonal_decompose(df)
    reasons = {r.region: r.skip_reason for r in checks.collect()}
    assert reasons == {1: None, 2: "gap", 3: "short", 4: "nonpositive"}
    got = sorted(comp.collect(), key=lambda r: (r.region, r.date_reg))
    assert {r.region for r in got} == {1}
    x = np.array([v for _, _, v in good])
    n = len(x)
    trend = np.full(n, np.nan)
    for t in range(6, n - 6):
        trend[t] = (x[t - 6] / 2 + x[t - 5:t + 6].sum() + x[t + 6] / 2) / 12
    ratio = x / trend
    s = np.array([np.nanmean(ratio[m::12]) for m in range(12)])
    seasonal = (s / s.mean())[np.arange(n) % 12]
    for i, r in enumerate(got):
        if np.isnan(trend[i]):
            assert r.trend is None
        else:
            assert r.trend == pytest.approx(trend[i])
        assert r.seasonal == pytest.approx(seasonal[i])
        assert r.adjusted == pytest.approx(x[i] / seasonal[i])
    planted = season / season.mean()
    assert np.max(np.abs(seasonal[:12] - planted)) < 0.02
