"""Region classifier: cp1251 ``;``-separated lines to ``(code, name)`` rows.

The file is small and fixed in size, but it is still read as a DataFrame:
bytes are decoded per line and split by Spark's CSV parser, which handles
quoted fields and doubled quotes.  Lines with a field count other than 12
are flagged by the parser's corrupt-record column and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolab.functions.text import decode_cp1251, strict_bigint, strict_integer

N_FIELDS = 12
CODE_FIELD, SUBCODE_FIELD, LEVEL_FIELD, NAME_FIELD = 0, 1, 4, 5

_SCHEMA = ", ".join(f"f{i} STRING" for i in range(N_FIELDS)) + ", _bad STRING"
_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "columnNameOfCorruptRecord": "_bad",
    "mode": "PERMISSIVE",
}


def split_lines(lines: DataFrame) -> DataFrame:
    """Decode ``(line_no, line)`` byte lines into 12 text fields ``f0``..``f11``.

    The header (line 1), empty lines and lines without exactly 12 fields
    are dropped.
    """
    text = lines.select(
        "line_no", decode_cp1251(F.col("line")).alias("text")
    ).filter((F.col("line_no") > 1) & (F.length("text") > 0))
    parsed = text.select(
        "line_no", F.from_csv("text", _SCHEMA, _CSV_OPTIONS).alias("c")
    )
    return parsed.filter(F.col("c._bad").isNull()).select("line_no", "c.*").drop("_bad")


def _field(i: int):
    return F.col(f"f{i}")


def top_level_regions(lines: DataFrame) -> DataFrame:
    """Top-level regions: sub-code 0 and section level 1.

    Returns ``line_no INT, okato_code BIGINT, regname STRING``.  The name is
    kept exactly as written apart from its enclosing quotes.
    """
    fields = split_lines(lines)
    return fields.filter(
        (strict_integer(_field(SUBCODE_FIELD)) == 0) & (strict_integer(_field(LEVEL_FIELD)) == 1)
    ).select(
        F.col("line_no").cast("int").alias("line_no"),
        strict_bigint(_field(CODE_FIELD)).alias("okato_code"),
        F.coalesce(_field(NAME_FIELD), F.lit("")).alias("regname"),
    ).filter(F.col("okato_code").isNotNull())
