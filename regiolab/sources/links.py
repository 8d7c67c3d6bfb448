"""Download links in stored web pages.

Anchors are taken with regular expressions over the stored HTML: the pages
are machine-generated listings, and only start tags, their ``class`` and
``href`` attributes and the anchor text are needed.  Work is per page row,
so pages spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolab.functions.dates import compact_date
from regiolab.functions.text import last_url_segment, unicode_trim

_FIRST_TABLE = r"(?is)<table\b.*?</table>"
_ANCHOR_TEXT = r"(?is)<a\b[^>]*>(.*?)</a>"
_ANCHOR_TAG = r"(?is)<a\b[^>]*>"


def _attribute(tag, name: str):
    pattern = rf"(?is)\s{name}\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
    return F.coalesce(
        F.nullif(F.regexp_extract(tag, pattern, 1), F.lit("")),
        F.regexp_extract(tag, pattern, 2),
    )


def release_links(pages: DataFrame) -> DataFrame:
    """Release archive links of each page's first table.

    Anchor texts containing ``zip`` are trimmed and split on ``-``; those
    with five parts whose third is a ``ddMMyyyy`` date are kept with their
    document position.
    """
    table = F.regexp_extract(F.col("html"), _FIRST_TABLE, 0)
    anchors = pages.select(
        "page_id", "fetched_at",
        F.posexplode(F.regexp_extract_all(table, F.lit(_ANCHOR_TEXT), 1)).alias("pos", "text"),
    ).filter(F.col("text").contains("zip"))
    text = unicode_trim(F.col("text"))
    parts = F.split(text, "-")
    return anchors.select(
        "page_id", "fetched_at", "pos",
        text.alias("link_text"),
        F.when(F.size(parts) == 5, compact_date(F.get(parts, 2), "ddMMyyyy")).alias("release_date"),
    ).filter(F.col("release_date").isNotNull())


def newest_release_link(pages: DataFrame) -> DataFrame:
    """Per page: the link with the newest release date (ties: first in the page)."""
    links = release_links(pages)
    return links.groupBy("page_id").agg(
        F.first("fetched_at").alias("fetched_at"),
        F.max_by(F.struct("link_text", "release_date"), F.struct("release_date", -F.col("pos"))).alias("best"),
    ).select(
        "page_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        "best.link_text", "best.release_date",
    )


def download_links(pages: DataFrame, host: str) -> DataFrame:
    """Classifier, lending and debt workbook links with their file names.

    ``pos`` is the anchor's 1-based position among all anchors of the page.
    Lending and debt links are relative and get ``host`` prefixed.
    """
    tags = pages.select(
        "page_id", F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(_ANCHOR_TAG), 0)).alias("pos", "tag")
    )
    classes = F.split(F.trim(_attribute(F.col("tag"), "class")), r"\s+")
    href = _attribute(F.col("tag"), "href")
    kind = (
        F.when(F.array_contains(classes, "btn-sm") & href.contains("data-"), F.lit("classifier"))
        .when(F.array_contains(classes, "versions_item") & href.contains("loans_sme_branches"), F.lit("loans"))
        .when(F.array_contains(classes, "versions_item") & href.contains("Debt_sme_divisions"), F.lit("debt"))
    )
    url = F.when(kind == "classifier", href).otherwise(F.concat(F.lit(host.rstrip("/")), href))
    out = tags.select("page_id", (F.col("pos") + 1).cast("int").alias("pos"), kind.alias("kind"), url.alias("url"))
    return out.filter(F.col("kind").isNotNull()).withColumn("file_name", last_url_segment(F.col("url")))
