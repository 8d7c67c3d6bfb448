"""Jobs on the store as a whole: refresh every table, and read the register in order."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage
from regiolab.plans import inputs
from regiolab.sources.catalog import TABLES, VIEWS, Catalog
from regiolab.sources.key_rate import daily_rates
from regiolab.sources.ordered import read_span, write_ordered

ORDERED_REGISTER = "register_by_month"
FIRST_RATE = "2010-01-01"


def store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all five declared tables, define the views over them and report what each holds."""
    catalog = Catalog(spark, TABLES, VIEWS)
    catalog.load(inputs.register_rows(spark, data_dir), "app_row")
    regions = catalog.load(inputs.classifier(spark, data_dir), "okato")
    lending = cut_lineage(inputs.lending_rows(spark, data_dir, regions).drop("is_archive"))
    for topic in ("sors", "debt"):
        catalog.load(lending.where(F.col("topic") == topic), topic)
    catalog.load(daily_rates(inputs.read_input(spark, data_dir, "rate_replies"), FIRST_RATE, None), "app_cbr")
    catalog.attach()
    return catalog.report()


def ordered_scan(
    spark: SparkSession, data_dir: str, first_month: datetime.date | None = None, last_month: datetime.date | None = None
) -> DataFrame:
    """Store the register by month and region, and read the given months back in that order."""
    write_ordered(inputs.register_rows(spark, data_dir), ORDERED_REGISTER, "date_reg", ["region", "doc_id"])
    return register_span(spark, first_month, last_month)


def register_span(spark: SparkSession, first_month: datetime.date | None = None, last_month: datetime.date | None = None) -> DataFrame:
    """The stored register from ``first_month`` to ``last_month``, in order; other months stay unread."""
    span = read_span(spark, ORDERED_REGISTER, "date_reg", first_month, last_month)
    return span.select("pos", "doc_id", "date_reg", "region", "typeface", "workers").orderBy("pos")
