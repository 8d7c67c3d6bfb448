"""Reports that trace headcount: by activity, by release, lost before the panel, and against the key rate."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolab.operators.correlation import correlation_table
from regiolab.operators.panel import ENTITY_TYPES, PANEL_KEYS, monthly_headcount, positive_measure
from regiolab.plans import inputs, loads
from regiolab.sources import register as register_src
from regiolab.sources.key_rate import daily_rates
from regiolab.sources.store import TableStore


#: How long the newest known key rate is taken to hold.
LAST_RATE_MONTHS = 600


def activity_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount per region, entity type and top-level activity, with its share of all headcount.

    A record counts in full under each of its activities, so shares need not
    add up to 1.  Every record also yields one row for the total, so the
    register is parsed once for both sums.
    """
    activities = F.transform(
        register_src.top_level_codes(F.col("activity_codes")), lambda c: F.struct(F.lit(False).alias("total"), c.alias("okved"))
    )
    total = F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("okved")))
    counted = loads.records_with_codes(spark, data_dir).select(*PANEL_KEYS, "workers", F.inline(F.concat(total, activities)))
    sums = counted.groupBy(*PANEL_KEYS, "total", "okved").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(F.col("workers").cast("bigint")).alias("sworkers")
    )
    everyone = F.max(F.when(F.col("total"), F.col("sworkers"))).over(Window.partitionBy(*PANEL_KEYS))
    shares = sums.withColumn("share", F.try_divide(F.col("sworkers").cast("double"), everyone))
    return shares.filter(~F.col("total")).select(*PANEL_KEYS, "okved", "n_records", "sworkers", "share")


def release_headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per register release, region and entity type; new releases are appended to a stored history.

    Each data folder has its own history.  Releases already stored are
    neither parsed nor appended again.
    """
    store = TableStore(spark)
    name = f"release_headcount_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    docs = register_src.with_release_date(inputs.read_input(spark, data_dir, "register_docs"))
    docs = docs.filter(F.col("release_date").isNotNull()).select("release_date", "doc_id", "xml")
    history = store.read(name)
    if history is not None:
        docs = docs.join(F.broadcast(history.select("release_date").distinct()), "release_date", "left_anti")
    parsed = register_src.parse_records(docs).filter(F.col("reason").isNull()).dropDuplicates(["release_date", "doc_id"])
    levels = parsed.groupBy("release_date", "region", "typeface").agg(
        F.sum(F.col("workers").cast("bigint")).alias("sworkers"), F.count(F.lit(1)).alias("n_records")
    )
    return store.append(levels, name)


def panel_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's headcount per region and type, and why it is missing from the region panel, if it is."""
    headcount = monthly_headcount(inputs.register_rows(spark, data_dir), ENTITY_TYPES).drop("n_records")
    lending = inputs.lending_rows(spark, data_dir)
    regions = lending.filter(F.col("topic") == "sors").select(F.col("okato").alias("region"), F.lit(True).alias("_known")).distinct()
    measures = positive_measure(lending).groupBy(
        F.col("date_rep").alias("date_reg"), F.col("okato").alias("region"), "typeface"
    ).agg(F.bool_or(F.col("topic") == "sors").alias("_sors"), F.bool_or(F.col("topic") == "debt").alias("_debt"))
    status = (
        F.when(F.col("_known").isNull(), "unknown_region")
        .when(~F.coalesce("_sors", F.lit(False)), "no_lending")
        .when(~F.coalesce("_debt", F.lit(False)), "no_debt")
        .otherwise("kept")
    )
    joined = headcount.join(regions, "region", "left").join(measures, PANEL_KEYS, "left")
    return joined.select(*PANEL_KEYS, "sworkers", status.alias("status"))


def month_rates(rates: DataFrame) -> DataFrame:
    """``month, rate``: the rate of the latest day on or before each month's first day.

    A day's rate holds until the next day with one, the last for LAST_RATE_MONTHS
    more.  The window sorts one row per month with rates.
    """
    # The first month whose opening day the rate can serve.
    serves = F.when(F.dayofmonth("date_") == 1, F.col("date_")).otherwise(F.add_months(F.trunc("date_", "month"), 1))
    latest = rates.groupBy(serves.alias("month")).agg(F.max_by("keyrate", "date_").alias("rate"))
    following = F.lead("month").over(Window.orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.add_months("month", LAST_RATE_MONTHS))
    return latest.withColumn("until", until).select(F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"), "rate")


def key_rate_effect(spark: SparkSession, data_dir: str, max_lag: int = 12) -> DataFrame:
    """Correlation of national lending, debt and headcount with the key rate up to ``max_lag`` months earlier."""
    amount = F.col("msp_total") + F.col("il_total")
    lending = inputs.lending_rows(spark, data_dir).withColumn("amount", amount).filter(F.col("amount").isNotNull())
    per_region = lending.groupBy("topic", "date_rep", "okato").agg(
        F.max_by("amount", F.struct(F.col("is_archive").cast("int"), F.col("amount"))).alias("amount")
    )
    measure = F.when(F.col("topic") == "sors", "lending").otherwise("debt").alias("measure")
    money = per_region.groupBy(measure, F.col("date_rep").alias("month")).agg(F.sum("amount").alias("value"))
    people = inputs.register_rows(spark, data_dir).groupBy(F.lit("headcount").alias("measure"), F.col("date_reg").alias("month")).agg(
        F.sum("workers").cast("double").alias("value")
    )
    totals = money.unionByName(people).withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    rates = month_rates(daily_rates(inputs.read_input(spark, data_dir, "rate_replies"), "2010-01-01", None))
    earlier = F.expr("add_months(trunc(month, 'month'), -lag)")
    pairs = totals.select("measure", "lag", "value", earlier.alias("month")).join(rates, "month")
    found = correlation_table(pairs, ["measure", "lag"], "rate", "value")
    every = spark.range(max_lag + 1).select(
        F.explode(F.array(*map(F.lit, ("lending", "debt", "headcount")))).alias("measure"), F.col("id").cast("int").alias("lag")
    )
    return every.join(found, ["measure", "lag"], "left").select(
        "measure", "lag", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_months"), "pearson_r", "pearson_p",
        "spearman_rho", "spearman_p", F.coalesce("significant", F.lit(False)).alias("passes"),
    )
