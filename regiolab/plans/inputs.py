"""Shared building blocks of the jobs: parsed inputs and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import read_input
from regiolab.operators.panel import build_panel
from regiolab.operators.resolve import resolve_names
from regiolab.sources import classifier as classifier_src
from regiolab.sources import lending as lending_src
from regiolab.sources import register as register_src

LENDING_COLUMNS = [
    "topic", "file_name", "sheet_no", "row_no", "region", "total",
    "msp_total", "il_total", "date_rep", "okato", "match_kind",
]


def register_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-release records, one per ``doc_id``, with a reject ``reason``."""
    return register_src.register_rows(read_input(spark, data_dir, "register_docs"))


def register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted register rows (the ``app_row`` columns plus ``doc_id``)."""
    return register_src.accepted_rows(register_parsed(spark, data_dir))


def classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level classifier regions ``line_no, okato_code, regname``."""
    return classifier_src.top_level_regions(read_input(spark, data_dir, "okato_lines"))


def lending_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows after netting and subtotal filters, before resolution."""
    return lending_src.report_rows(read_input(spark, data_dir, "lending_cells"))


def lending_rows(spark: SparkSession, data_dir: str, regions: DataFrame | None = None) -> DataFrame:
    """Resolved lending and debt rows (unresolved names dropped).

    Keeps ``is_archive`` next to ``LENDING_COLUMNS`` for the panel's
    archive-over-monthly rule.
    """
    regions = classifier(spark, data_dir) if regions is None else regions
    resolved = resolve_names(lending_report_rows(spark, data_dir), regions)
    return resolved.filter(F.col("okato").isNotNull()).select(*LENDING_COLUMNS, "is_archive")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly region-by-entity-type panel."""
    return build_panel(register_rows(spark, data_dir), lending_rows(spark, data_dir))
