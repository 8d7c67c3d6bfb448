"""Date parsing for the formats found in register, workbook and page data.

All functions return ``Column`` expressions that stay inside Spark's code
generation; invalid text gives ``NULL`` rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_month_year(text: Column) -> Column:
    """``d.M.yyyy`` text (day and month may lack a leading zero) as a date.

    Impossible dates such as ``31.02.2020`` and other layouts such as
    ``2019-05-10`` give ``NULL``.
    """
    return F.try_to_date(text, "d.M.yyyy")


def compact_date(text: Column, pattern: str) -> Column:
    """Fixed-width digit dates such as ``yyyyMMdd`` or ``ddMMyyyy``."""
    return F.when(
        text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, pattern)
    )


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def iso_date_part(text: Column) -> Column:
    """Date part of an ISO timestamp such as ``2024-01-09T00:00:00+03:00``.

    The offset is ignored: the reply states the calendar day it means.
    """
    return F.try_to_date(F.substring_index(text, "T", 1), "yyyy-MM-dd")


def date_from_file_name(name: Column) -> Column:
    """Report date of ``<stem>_yyyyMMdd.<ext>`` file names."""
    stem = F.substring_index(F.substring_index(name, "_", -1), ".", 1)
    return compact_date(stem, "yyyyMMdd")


def date_from_sheet_name(name: Column) -> Column:
    """Report date written as the last word (``dd.MM.yyyy``) of a sheet name."""
    return day_month_year(F.regexp_extract(name, r"(\S+)\s*$", 1))


def release_date(archive_name: Column) -> Column:
    """Release date of a register archive: the third ``-`` field, ``ddMMyyyy``."""
    parts = F.split(archive_name, "-")
    return F.when(
        F.size(parts) >= 3, compact_date(F.get(parts, 2), "ddMMyyyy")
    )
