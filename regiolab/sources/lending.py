"""Lending and debt workbooks: extracted cell rows to typed report rows.

Input rows are ``(file_name, sheet_no, sheet_name, row_no, cells)``, one per
spreadsheet row.  Two layouts exist per topic:

* monthly files ``<stem>_yyyyMMdd.xlsx``: first sheet, data from row 7,
  report date from the file name;
* archive files: every sheet, data from row 9, report date from the last
  word of the sheet name (``dd.MM.yyyy``).

Columns A-D are region name, total, small-business total and
sole-proprietor total.  The small-business figure includes sole
proprietors, so it is netted: ``msp_total -= il_total``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolab.functions.dates import date_from_file_name, date_from_sheet_name
from regiolab.functions.text import decimal_number


@dataclass(frozen=True)
class WorkbookKind:
    """How one family of workbook files is laid out."""

    topic: str
    monthly_prefix: str
    archive_name: str


# The two workbook families: lending ("sors") and outstanding debt ("debt").
LENDING = WorkbookKind("sors", "loans_sme_branches_", "sors_arc.xlsx")
DEBT = WorkbookKind("debt", "Debt_sme_divisions_", "debt_arc.xlsx")
KINDS = (LENDING, DEBT)

MONTHLY_FIRST_ROW = 7
ARCHIVE_FIRST_ROW = 9

# Subtotal markers (case-sensitive).  Both layouts drop district rows in
# capitals; monthly files also drop the national total, archives also drop
# district rows written in lower case.
COMMON_SUBTOTAL_MARKERS = ("ОКРУГ",)
MONTHLY_SUBTOTAL_MARKERS = ("ФЕДЕРАЦИЯ",)
ARCHIVE_SUBTOTAL_MARKERS = ("округ",)

ROW_COLUMNS = [
    "topic", "file_name", "sheet_no", "row_no", "region",
    "total", "msp_total", "il_total", "date_rep", "is_archive",
]


def _topic_and_layout(file_name: Column) -> tuple[Column, Column]:
    topic = F.lit(None).cast("string")
    is_archive = F.lit(None).cast("boolean")
    for kind in KINDS:
        topic = (
            F.when(file_name == kind.archive_name, F.lit(kind.topic))
            .when(file_name.startswith(kind.monthly_prefix), F.lit(kind.topic))
            .otherwise(topic)
        )
        is_archive = (
            F.when(file_name == kind.archive_name, F.lit(True))
            .when(file_name.startswith(kind.monthly_prefix), F.lit(False))
            .otherwise(is_archive)
        )
    return topic, is_archive


def _keeps_region(region: Column, is_archive: Column) -> Column:
    def contains_any(markers):
        cond = F.lit(False)
        for m in markers:
            cond = cond | region.contains(m)
        return cond

    common = contains_any(COMMON_SUBTOTAL_MARKERS)
    monthly = contains_any(MONTHLY_SUBTOTAL_MARKERS)
    archive = contains_any(ARCHIVE_SUBTOTAL_MARKERS)
    dropped = (
        region.isNull()
        | region.startswith(" ")
        | common
        | (~is_archive & monthly)
        | (is_archive & archive)
    )
    return ~dropped


def _cell(i: int) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(i))


def report_rows(cells: DataFrame) -> DataFrame:
    """Typed, netted report rows of both topics with subtotals removed.

    Rows repeated with the same ``(file_name, sheet_no, row_no)`` are copies
    and are kept once.  Returns ``ROW_COLUMNS``; ``is_archive`` says which
    layout a row came from.
    """
    topic, is_archive = _topic_and_layout(F.col("file_name"))
    typed = (
        cells.dropDuplicates(["file_name", "sheet_no", "row_no"])
        .withColumns({"topic": topic, "is_archive": is_archive})
        .filter(F.col("topic").isNotNull())
        .filter(
            F.when(
                F.col("is_archive"), F.col("row_no") >= ARCHIVE_FIRST_ROW
            ).otherwise((F.col("sheet_no") == 1) & (F.col("row_no") >= MONTHLY_FIRST_ROW))
        )
    )
    rows = typed.select(
        "topic", "file_name", "sheet_no", "row_no", "is_archive",
        _cell(1).alias("region"),
        decimal_number(_cell(2)).alias("total"),
        decimal_number(_cell(3)).alias("msp_total"),
        decimal_number(_cell(4)).alias("il_total"),
        F.when(F.col("is_archive"), date_from_sheet_name(F.col("sheet_name")))
        .otherwise(date_from_file_name(F.col("file_name"))).alias("date_rep"),
    ).withColumn("msp_total", F.col("msp_total") - F.col("il_total"))
    return rows.filter(_keeps_region(F.col("region"), F.col("is_archive"))).select(*ROW_COLUMNS)
