"""Seasonal decomposition and the augmented Dickey-Fuller test, per series.

Decomposition is multiplicative with a centred 2 x 12 moving-average trend,
all in window functions partitioned by series.  A series is skipped, with a
reason, when its months are not consecutive (``gap``), it has fewer than
two full years (``short``) or a value is 0 or less (``nonpositive``).

The ADF regression needs a least-squares fit per candidate lag, which the
built-in aggregates cannot express, so each series (a few hundred points at
most: one per month) is tested in ``applyInPandas`` with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolab.functions.pvalues import adf_p_value

PERIOD = 12
MIN_POINTS = 24


def series_checks(df: DataFrame, key: str, date: str, value: str, min_points: int = MIN_POINTS) -> DataFrame:
    """Per series: ``n_points`` and ``skip_reason`` (``NULL`` when usable)."""
    months = F.months_between(F.max(date), F.min(date)).cast("int") + 1
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"),
        months.alias("_span"),
        F.count_distinct(date).alias("_distinct"),
        F.min(value).alias("_min"),
    )
    reason = (
        F.when((F.col("_span") != F.col("n_points")) | (F.col("_distinct") != F.col("n_points")), F.lit("gap"))
        .when(F.col("n_points") < min_points, F.lit("short"))
        .when(F.col("_min") <= 0, F.lit("nonpositive"))
    )
    return agg.select(key, F.col("n_points").cast("int"), reason.alias("skip_reason"))


def seasonal_decompose(df: DataFrame, key: str = "region", date: str = "date_reg", value: str = "sworkers",
                       period: int = PERIOD) -> tuple[DataFrame, DataFrame]:
    """Decompose each usable series; return ``(components, checks)``.

    ``components`` has ``key, date, value, trend, seasonal, residual,
    removed, adjusted``; ``checks`` has one row per series with its skip
    reason.  ``removed`` subtracts the multiplicative components from the
    value (missing components count as 0); ``adjusted`` divides out the
    seasonal factor.
    """
    checks = series_checks(df, key, date, value)
    usable = df.join(checks.filter(F.col("skip_reason").isNull()).select(key), key, "left_semi")
    x = F.col(value).cast("double")
    half = period // 2
    w = Window.partitionBy(key).orderBy(date)
    window_sum = F.sum(x).over(w.rowsBetween(-half, half))
    first, last = F.lag(x, half).over(w), F.lead(x, half).over(w)
    trend = F.when(first.isNotNull() & last.isNotNull(), (window_sum - 0.5 * (first + last)) / period)
    step1 = usable.select(key, date, x.alias(value), trend.alias("trend"), F.month(date).alias("_month"))
    by_month = Window.partitionBy(key, "_month")
    s = F.avg(F.try_divide(F.col(value), F.col("trend"))).over(by_month)
    step2 = step1.withColumn("_s", s)
    month_means = step2.select(key, "_month", "_s").distinct().groupBy(key).agg(F.avg("_s").alias("_norm"))
    step3 = step2.join(month_means, key).withColumn("seasonal", F.col("_s") / F.col("_norm"))
    residual = F.col(value) / (F.col("trend") * F.col("seasonal"))
    out = step3.withColumn("residual", residual).withColumns({
        "removed": F.col(value) - F.coalesce(F.col("trend"), F.lit(0.0))
        - F.coalesce(F.col("residual"), F.lit(0.0)) - F.coalesce(F.col("seasonal"), F.lit(0.0)),
        "adjusted": F.col(value) / F.col("seasonal"),
    })
    return out.select(key, date, value, "trend", "seasonal", "residual", "removed", "adjusted"), checks


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def _aic(ssr: float, nobs: int, k: int) -> float:
    llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0)
    return -2.0 * llf + 2.0 * k


def _design(x: np.ndarray, lag: int, nobs: int) -> tuple[np.ndarray, np.ndarray]:
    dx = np.diff(x)
    y = dx[-nobs:]
    cols = [np.ones(nobs), x[-nobs - 1:-1]]
    for j in range(1, lag + 1):
        cols.append(dx[-nobs - j:len(dx) - j])
    return y, np.column_stack(cols)


def adf_test(x: np.ndarray) -> tuple[float, int, float]:
    """ADF statistic, chosen lag and p-value for one series (constant term).

    The lag is chosen in ``0..min(ceil(12 (n/100)^0.25), n div 2 - 2)`` by
    the lowest AIC on the rows every lag can use, then refitted on all
    rows usable at that lag.
    """
    n = len(x)
    max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    max_lag = max(max_lag, 0)
    common = n - 1 - max_lag
    best_lag, best_aic = 0, math.inf
    for lag in range(max_lag + 1):
        y, xm = _design(x, lag, common)
        _, ssr = _ols(y, xm)
        aic = _aic(max(ssr, 1e-300), common, xm.shape[1])
        if aic < best_aic - 1e-12:
            best_lag, best_aic = lag, aic
    nobs = n - 1 - best_lag
    y, xm = _design(x, best_lag, nobs)
    beta, ssr = _ols(y, xm)
    dof = nobs - xm.shape[1]
    sigma2 = ssr / dof if dof > 0 else float("nan")
    try:
        cov = sigma2 * np.linalg.inv(xm.T @ xm)
        tau = float(beta[1] / math.sqrt(cov[1, 1]))
    except (np.linalg.LinAlgError, ValueError):
        tau = float("nan")
    return tau, best_lag, adf_p_value(tau)


ADF_SCHEMA = "region INT, adf_stat DOUBLE, used_lag INT, p_value DOUBLE"


def _finite(v: float):
    return None if v is None or not math.isfinite(v) else v


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date_reg")
    tau, lag, p = adf_test(pdf["adjusted"].to_numpy(dtype=float))
    return pd.DataFrame([{
        "region": int(pdf["region"].iloc[0]), "adf_stat": _finite(tau), "used_lag": int(lag), "p_value": _finite(p),
    }])


def stationarity_report(components: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per series: checks, and the ADF test of the adjusted values."""
    tests = components.select("region", "date_reg", "adjusted").groupBy("region").applyInPandas(_adf_group, ADF_SCHEMA)
    return checks.join(tests, "region", "left").select(
        F.col("region").cast("int"), "n_points", "skip_reason", "adf_stat", "used_lag", "p_value"
    )
