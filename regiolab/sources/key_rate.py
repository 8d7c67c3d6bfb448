"""Key-rate service replies to daily ``(date_, keyrate)`` rows.

Each reply body is one XML document with many ``<KR>`` elements.  Records
are split out with ``regexp_extract_all`` and each is parsed with
``from_xml``, so a damaged element costs only itself and a body never has
to be parsed as a whole DOM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolab.functions.dates import iso_date_part

_KR_PATTERN = r"(?s)<KR\b[^>]*>(.*?)</KR>"
_KR_SCHEMA = "DT STRING, Rate STRING"


def rate_records(replies: DataFrame) -> DataFrame:
    """One row per ``<KR>`` element: ``reply_id, received_at, date_, keyrate``."""
    inner = F.explode(F.regexp_extract_all(F.col("body"), F.lit(_KR_PATTERN), 1)).alias("kr")
    records = replies.select("reply_id", "received_at", inner)
    parsed = records.withColumn(
        "p", F.from_xml(F.concat(F.lit("<KR>"), F.col("kr"), F.lit("</KR>")), _KR_SCHEMA, {"mode": "PERMISSIVE"})
    )
    return parsed.select(
        "reply_id", "received_at",
        iso_date_part(F.trim(F.col("p.DT"))).alias("date_"),
        F.trim(F.col("p.Rate")).try_cast("double").alias("keyrate"),
    ).filter(F.col("date_").isNotNull())


def daily_rates(replies: DataFrame, mindate: Column | str | None = "2010-01-01", maxdate: Column | str | None = None) -> DataFrame:
    """Distinct dates in ``[mindate, maxdate]`` with the latest reply's rate.

    ``maxdate`` defaults to the latest date present.  ``usd`` and ``eur``
    are kept as empty columns of the stored table.
    """
    rec = rate_records(replies)
    if mindate is not None:
        rec = rec.filter(F.col("date_") >= F.lit(mindate).cast("date"))
    if maxdate is not None:
        rec = rec.filter(F.col("date_") <= F.lit(maxdate).cast("date"))
    return rec.groupBy("date_").agg(
        F.max_by("keyrate", F.struct("received_at", "reply_id")).alias("keyrate")
    ).select(
        "date_", "keyrate",
        F.lit(None).cast("double").alias("usd"),
        F.lit(None).cast("double").alias("eur"),
    )
