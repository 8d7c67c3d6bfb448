"""Statistics jobs over the region panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.operators import correlation as corr
from regiolab.operators import timeseries as ts
from regiolab.plans import inputs
from regiolab.sources.store import TableStore


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.panel(spark, data_dir).cache()


def region_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, type and factor: Pearson and Spearman correlation with headcount."""
    return corr.region_factor_correlation(_panel(spark, data_dir))


def lag_profile(spark: SparkSession, data_dir: str, max_lag: int = 12) -> DataFrame:
    """Correlation of lending and debt with headcount at each lag."""
    return corr.lag_profile(_panel(spark, data_dir), max_lag)


def factor_screen(spark: SparkSession, data_dir: str, max_lag: int = 0) -> DataFrame:
    """First significant lag per factor; training proceeds if any factor passes."""
    return corr.factor_screen(_panel(spark, data_dir), max_lag)


def factor_gate(spark: SparkSession, data_dir: str, max_lag: int = 0) -> bool:
    """True when any factor correlates significantly with headcount."""
    return bool(factor_screen(spark, data_dir, max_lag).filter(F.col("significant")).limit(1).count())


def region_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of regions' headcount over shared months."""
    return corr.region_pair_correlation(_panel(spark, data_dir))


def _legal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).filter(F.col("typeface") == 1).select("region", "date_reg", "sworkers")


def seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative decomposition of each region's legal-entity headcount.

    Series that cannot be decomposed are stored with their reason as the
    ``seasonal_skips`` table.
    """
    components, checks = ts.seasonal_decompose(_legal_series(spark, data_dir))
    TableStore(spark).write(checks.filter(F.col("skip_reason").isNotNull()), "seasonal_skips")
    return components


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF unit-root test of each region's seasonally adjusted series."""
    components, checks = ts.seasonal_decompose(_legal_series(spark, data_dir))
    return ts.stationarity_report(components, checks)
