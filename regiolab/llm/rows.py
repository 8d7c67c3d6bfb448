"""Carry decisions made on slim rows back to whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """A hash of doc_id and text, by which a document's whole row is found again."""
    return F.xxhash64("doc_id", "text")


#: Rows up to which a table of short rows is sent to every task.
SMALL_TABLE = 100_000


def if_small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast where it has at most SMALL_TABLE rows; else joined by shuffle.

    Spares a join on few, uneven keys the shuffle of its large side.  ``table``
    should be stored, as it is counted.
    """
    return F.broadcast(table) if table.limit(SMALL_TABLE + 1).count() <= SMALL_TABLE else table


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row_key is in ``kept``, once each where both id and text repeat.

    The duplicates are dropped within the partitions that the join has made,
    so the texts are shuffled once.
    """
    key, taken = "row_key", {c.lower() for c in docs.columns}
    while key in taken:
        key += "_"
    found = docs.withColumn(key, row_key()).join(kept.select(F.col("row_key").alias(key)), key, "left_semi")
    return found.dropDuplicates([key, "doc_id"]).select(*(F.col(f"`{c}`") for c in docs.columns))
