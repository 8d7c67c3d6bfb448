"""Ingestion jobs: register, classifier, lending and their stored tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.operators.panel import inner_limits as inner_limits_op
from regiolab.operators.panel import monthly_headcount as monthly_headcount_op
from regiolab.operators.panel import positive_measure
from regiolab.operators.resolve import unresolved_report
from regiolab.plans import inputs
from regiolab.sources import register as register_src
from regiolab.sources.key_rate import daily_rates
from regiolab.sources.links import download_links as download_links_op
from regiolab.sources.links import newest_release_link
from regiolab.sources.store import TableStore


def register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the newest register release and reload ``app_row``.

    Records are parsed once; accepted rows become the new ``app_row``
    version and rejected ones the new ``app_row_rejects`` version, so a bad
    record never costs the other records of its file.
    """
    store = TableStore(spark)
    parsed = inputs.register_parsed(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(register_src.rejected_rows(parsed), "app_row_rejects")
        return store.write(register_src.accepted_rows(parsed), "app_row")
    finally:
        parsed.unpersist()


def register_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-release records that cannot be parsed, with the first failing rule."""
    return register_src.rejected_rows(inputs.register_parsed(spark, data_dir))


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register headcount summed by entry month, region and entity type."""
    return monthly_headcount_op(inputs.register_rows(spark, data_dir))


def distinct_month_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(date_reg, typeface)`` pairs of the register."""
    return inputs.register_rows(spark, data_dir).select("date_reg", "typeface").distinct()


def register_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct region codes of the accepted register rows, with their row counts."""
    return inputs.register_rows(spark, data_dir).groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))


def inner_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner headcount limits per entity type (fixed 0 and 1 for type 0)."""
    return inner_limits_op(monthly_headcount(spark, data_dir))


def records_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of the newest release, one per ``doc_id``, with their ``activity_codes``."""
    docs = register_src.newest_release(inputs.read_input(spark, data_dir, "register_docs"))
    parsed = register_src.parse_records(register_src.spread_over_cores(docs.select("doc_id", "xml")), keep_codes=True)
    return parsed.filter(F.col("reason").isNull()).dropDuplicates(["doc_id"])


def activity_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted record and distinct top-level activity code."""
    return records_with_codes(spark, data_dir).select(
        "doc_id",
        F.explode(register_src.top_level_codes(F.col("activity_codes"))).alias("okved"),
        "date_reg", "workers", "region", "typeface",
    )


def classifier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the region classifier and store it as ``okato`` when that is empty."""
    return TableStore(spark).write_if_empty(inputs.classifier(spark, data_dir), "okato")


def lending_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, net, filter and resolve lending and debt rows; reload ``sors`` and ``debt``.

    The classifier is loaded first and the stored ``okato`` table is what
    names resolve against.  Names left unresolved are written to
    ``lending_unresolved`` and their rows are dropped.
    """
    store = TableStore(spark)
    regions = classifier_load(spark, data_dir)
    report = inputs.lending_report_rows(spark, data_dir)
    store.write(unresolved_report(report, regions, ["topic"]), "lending_unresolved")
    rows = inputs.lending_rows(spark, data_dir, regions).drop("is_archive")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sors = store.write(rows.filter(F.col("topic") == "sors"), "sors")
        debt = store.write(rows.filter(F.col("topic") == "debt"), "debt")
    finally:
        rows.unpersist()
    return sors.unionByName(debt)


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lending names without an exact classifier match and their token fallback."""
    return unresolved_report(
        inputs.lending_report_rows(spark, data_dir), inputs.classifier(spark, data_dir), ["topic"]
    )


def distinct_lending_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved lending region codes with their number of report months."""
    sors = inputs.lending_rows(spark, data_dir).filter(F.col("topic") == "sors")
    return sors.groupBy("okato").agg(F.count_distinct("date_rep").alias("n_months"))


def key_rate_load(spark: SparkSession, data_dir: str, mindate: str = "2010-01-01", maxdate: str | None = None) -> DataFrame:
    """Daily key rates from saved service replies; reloads ``app_cbr``."""
    rates = daily_rates(inputs.read_input(spark, data_dir, "rate_replies"), mindate, maxdate)
    return TableStore(spark).write(rates, "app_cbr")


def release_link_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest release archive link in the first table of each stored page."""
    return newest_release_link(inputs.read_input(spark, data_dir, "site_pages"))


LENDER_HOST = "https://lender.example.test"


def download_links(spark: SparkSession, data_dir: str, host: str = LENDER_HOST) -> DataFrame:
    """Classifier, lending and debt workbook links of the stored pages."""
    return download_links_op(inputs.read_input(spark, data_dir, "site_pages"), host)


def _release_rows(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    docs = register_src.with_release_date(inputs.read_input(spark, data_dir, "register_docs"))
    releases = sorted(
        {r.release_date for r in docs.select("release_date").distinct().collect() if r.release_date is not None}
    )
    if which == "newest":
        wanted = releases[-1:]
    else:
        wanted = releases[-2:-1]
    chosen = docs.filter(F.col("release_date").isin(wanted))
    parsed = register_src.parse_records(register_src.spread_over_cores(
        chosen.select("release_date", "doc_id", "member_name", "rec_no", "xml")))
    return parsed.filter(F.col("reason").isNull()).dropDuplicates(["doc_id"]).select(
        "release_date", *register_src.PARSED_COLUMNS
    )


def register_type_replace(spark: SparkSession, data_dir: str, typeface: int = 1) -> DataFrame:
    """Replace one entity type's register rows with the previous release's rows.

    The current table is the newest release; the replacement is the
    release before it, restricted to ``typeface``.  An empty replacement
    deletes nothing.  The result is written as a new ``app_row`` snapshot.
    """
    current = _release_rows(spark, data_dir, "newest")
    replacement = _release_rows(spark, data_dir, "previous").filter(F.col("typeface") == typeface)
    if replacement.isEmpty():
        result = current
    else:
        result = current.filter(F.col("typeface") != typeface).unionByName(replacement)
    return TableStore(spark).write(result, "app_row")


def register_credit_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set register ``credits_mass`` from matching lending values; new snapshot.

    Updates are the positive lending measure per (month, region, type),
    archive rows over monthly rows, then the largest value; rows without a
    matching key keep 0.0.
    """
    register = inputs.register_rows(spark, data_dir)
    sors = inputs.lending_rows(spark, data_dir).filter(F.col("topic") == "sors")
    updates = positive_measure(sors).select(
        F.col("date_rep").alias("date_reg"), F.col("okato").alias("region"), "typeface", F.col("value").alias("_new")
    )
    updated = register.join(updates, ["date_reg", "region", "typeface"], "left").withColumn(
        "credits_mass", F.coalesce(F.col("_new"), F.col("credits_mass"))
    ).select(*register_src.PARSED_COLUMNS)
    return TableStore(spark).write(updated, "app_row")
