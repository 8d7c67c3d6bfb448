"""Business-register records: release selection, parsing and quarantine.

Each input row holds one ``<Документ>`` element as XML text.  Parsing stays
in the JVM.  The default reader is one ``from_xml`` call per record with an
all-string schema built from the register layout (entity child, place child,
activity child), so a record is parsed once with a streaming parser and a
malformed one lands in the corrupt-record column instead of failing its
file.  The layout's element names are parameters (``RegisterLayout``).  For
feeds whose child names vary, ``positional=True`` reads the children by
position with XPath instead, at about five times the cost per record.

A bad record is rejected with a reason instead of failing its file:

* ``malformed``      the text is not well-formed XML;
* ``bad_date``       ``ДатаВклМСП`` missing or not a ``d.M.yyyy`` date;
* ``bad_headcount``  ``ССЧР`` present but not an integer after trimming;
* ``bad_region``     ``КодРегион`` of the place child missing or not an integer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolab.functions.dates import day_month_year, month_start, release_date
from regiolab.functions.text import strict_integer, unicode_trim

ROW_TAG = "Документ"

# Attribute names of the register layout, in the record's positional order:
# entry date and headcount on the record, the legal-entity tax number on the
# first child, the region code on the second child, and activity codes on the
# children of the third child.
ENTRY_DATE_ATTR = "ДатаВклМСП"
HEADCOUNT_ATTR = "ССЧР"
LEGAL_ENTITY_ATTR = "ИННЮЛ"
REGION_ATTR = "КодРегион"
ACTIVITY_ATTR = "КодОКВЭД"


@dataclass(frozen=True)
class RegisterLayout:
    """Element names of a register record, in positional order.

    The defaults are the register's own names: the entity child is either a
    legal entity or a sole proprietor, then the place child, then the
    activity child whose children carry the activity codes.
    """

    legal_entity: str = "СвЮЛ"
    sole_proprietor: str = "СвИП"
    place: str = "СвМН"
    activities: str = "СвДеят"
    activity: str = "СвОКВЭД"

    def schema(self) -> str:
        """All-string ``from_xml`` schema; no attribute can fail a cast."""
        def q(name: str) -> str:
            return f"`{name}`"
        return ", ".join([
            f"{q('_' + ENTRY_DATE_ATTR)} STRING",
            f"{q('_' + HEADCOUNT_ATTR)} STRING",
            f"{q(self.legal_entity)} STRUCT<{q('_' + LEGAL_ENTITY_ATTR)}: STRING>",
            f"{q(self.sole_proprietor)} STRUCT<`_ИННФЛ`: STRING>",
            f"{q(self.place)} STRUCT<{q('_' + REGION_ATTR)}: STRING>",
            f"{q(self.activities)} STRUCT<{q(self.activity)}: ARRAY<STRUCT<{q('_' + ACTIVITY_ATTR)}: STRING>>>",
            "_corrupt STRING",
        ])


DEFAULT_LAYOUT = RegisterLayout()
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
}

_SEP = "\x1f"
_FIELDS_XPATH = (
    "concat("
    f"/*/@{ENTRY_DATE_ATTR}, '{_SEP}', "
    f"count(/*/@{HEADCOUNT_ATTR}), '{_SEP}', "
    f"/*/@{HEADCOUNT_ATTR}, '{_SEP}', "
    f"count(/*/*[1]/@{LEGAL_ENTITY_ATTR}), '{_SEP}', "
    f"count(/*/*[2]/@{REGION_ATTR}), '{_SEP}', "
    f"/*/*[2]/@{REGION_ATTR})"
)
_ACTIVITY_XPATH = f"/*/*[3]/*/@{ACTIVITY_ATTR}"

REJECT_REASONS = ("malformed", "bad_date", "bad_headcount", "bad_region")

PARSED_COLUMNS = [
    "doc_id", "date_reg", "workers", "region", "typeface", "credits_mass",
]


def with_release_date(docs: DataFrame) -> DataFrame:
    """Add ``release_date`` read from ``archive_name``."""
    return docs.withColumn("release_date", release_date(F.col("archive_name")))


def newest_release_names(docs: DataFrame) -> list[str]:
    """Archive names that carry the newest release date.

    Only the distinct archive names (one per release file) reach the
    driver; the filter built from them is pushed into the Parquet scan.
    """
    names = (
        docs.select("archive_name").distinct()
        .withColumn("release_date", release_date(F.col("archive_name")))
        .filter(F.col("release_date").isNotNull())
    )
    rows = names.collect()
    if not rows:
        return []
    newest = max(r.release_date for r in rows)
    return sorted(r.archive_name for r in rows if r.release_date == newest)


def newest_release(docs: DataFrame) -> DataFrame:
    """Rows of the newest register release only."""
    return docs.filter(F.col("archive_name").isin(newest_release_names(docs)))


def _well_formed(xml: Column) -> Column:
    probe = F.from_xml(
        xml,
        "_probe STRING, _corrupt STRING",
        {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"},
    )
    return probe.getField("_corrupt").isNull()


def _typed_columns(ok: Column, date_text: Column, has_headcount: Column, headcount_text: Column,
                   is_legal: Column, region_text: Column) -> dict[str, Column]:
    headcount = strict_integer(unicode_trim(headcount_text))
    region = strict_integer(region_text)
    entry = day_month_year(date_text)
    reason = (
        F.when(~ok, F.lit("malformed"))
        .when(entry.isNull(), F.lit("bad_date"))
        .when(has_headcount & headcount.isNull(), F.lit("bad_headcount"))
        .when(region.isNull(), F.lit("bad_region"))
    )
    accepted = reason.isNull()
    return {
        "reason": reason,
        "date_reg": F.when(accepted, month_start(entry)),
        "workers": F.when(accepted, F.when(has_headcount, headcount).otherwise(F.lit(1))),
        "region": F.when(accepted, region),
        "typeface": F.when(accepted, F.when(is_legal, F.lit(1)).otherwise(F.lit(0))),
        "credits_mass": F.when(accepted, F.lit(0.0)),
    }


def _once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Evaluate ``columns`` exactly once per row.

    A generator is an optimisation barrier: later filters on its output are
    not inlined back into the (expensive) parsing expressions.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def parse_records(docs: DataFrame, xml_col: str = "xml", layout: RegisterLayout = DEFAULT_LAYOUT,
                  positional: bool = False, keep_codes: bool = False) -> DataFrame:
    """Parse register XML into typed columns plus a ``reason`` column.

    ``reason`` is ``NULL`` for accepted records and one of
    ``REJECT_REASONS`` (the first failing rule) otherwise; the typed
    columns of a rejected record are ``NULL``.  With ``keep_codes`` an
    ``activity_codes`` array (document order) is added.  The XML column is
    dropped.
    """
    xml = F.col(xml_col)
    if positional:
        ok = _well_formed(xml)
        parsed = _once(docs, {
            "_ok": ok,
            "_f": F.split(F.when(ok, F.xpath_string(xml, F.lit(_FIELDS_XPATH))), _SEP),
            "_codes": F.when(ok, F.xpath(xml, F.lit(_ACTIVITY_XPATH))) if keep_codes else F.lit(None),
        })
        f = F.col("_f")
        typed = _typed_columns(
            F.col("_ok"), F.get(f, 0), F.get(f, 1) != F.lit("0"), F.get(f, 2),
            F.get(f, 3) != F.lit("0"),
            F.when(F.get(f, 4) != F.lit("0"), F.get(f, 5)),
        )
        codes = F.col("_codes")
    else:
        parsed = _once(docs, {"_p": F.from_xml(xml, layout.schema(), _XML_OPTIONS)})
        p = F.col("_p")
        legal = p.getField(layout.legal_entity)
        typed = _typed_columns(
            p.getField("_corrupt").isNull(),
            p.getField("_" + ENTRY_DATE_ATTR),
            p.getField("_" + HEADCOUNT_ATTR).isNotNull(),
            p.getField("_" + HEADCOUNT_ATTR),
            legal.isNotNull() & legal.getField("_" + LEGAL_ENTITY_ATTR).isNotNull(),
            p.getField(layout.place).getField("_" + REGION_ATTR),
        )
        codes = F.transform(
            F.coalesce(p.getField(layout.activities).getField(layout.activity),
                       F.array().cast(f"array<struct<`_{ACTIVITY_ATTR}`: string>>")),
            lambda c: c.getField("_" + ACTIVITY_ATTR),
        )
    out = parsed.withColumns(typed)
    if keep_codes:
        out = out.withColumn("activity_codes", F.when(F.col("reason").isNull(), codes))
    return out.drop("_ok", "_f", "_codes", "_p", xml_col)


def top_level_codes(codes: Column) -> Column:
    """Distinct top-level sections: the text before the first ``.``."""
    return F.array_distinct(
        F.transform(codes, lambda c: F.substring_index(c, ".", 1))
    )


def register_rows(docs: DataFrame) -> DataFrame:
    """Parsed rows of the newest release, one per ``doc_id``, with reasons.

    The newest release is chosen first so the rest of the table is never
    parsed.  Copies share their ``doc_id`` and are identical, so duplicates
    are removed after parsing, when the rows are narrow.
    """
    newest = newest_release(docs).select("doc_id", "member_name", "rec_no", "xml")
    return parse_records(spread_over_cores(newest)).dropDuplicates(["doc_id"])


def spread_over_cores(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` round-robin over the cluster's cores when its scan has fewer splits.

    Parsing XML is CPU-bound, and a release stored in a few large row groups
    would otherwise be parsed by as many tasks.  A scan with at least one
    split per core is returned as it is, so no shuffle is added there.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        return docs.repartition(cores)
    return docs


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The ``app_row`` columns of accepted records."""
    return parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``doc_id``, ``member_name``, ``rec_no``, ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "doc_id", "member_name", "rec_no", "reason"
    )
