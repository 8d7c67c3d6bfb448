"""A stored table that keeps its rows in order of month and further keys.

Rows are dealt to files by ranges of the keys and sorted within them, with one
folder per month.  Each row stores its place in that order, and a small table
counts the rows of every month and range.  Any span of months is read from its
own folders, and the position of each row within the span follows from the
counts, without ranking the rows again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolab.sources.store import TableStore


def write_ordered(df: DataFrame, name: str, month: str, keys: list[str]) -> DataFrame:
    """Store ``df`` in order of ``month``, then ``keys``; returns the stored table.

    ``keys`` must tell all rows of a month apart.  A month with many rows
    spreads over several ranges.
    """
    store = TableStore(df.sparkSession)
    ordered = df.repartitionByRange(month, *keys).sortWithinPartitions(month, *keys)
    # Ids grow with the partition, then with the row, so they follow the order.
    placed = ordered.withColumn("_place", F.monotonically_increasing_id())
    stored = store.write(placed, name, [month])
    spans = stored.groupBy(month, F.shiftright("_place", 33).alias("_range")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    store.write(spans, f"{name}_ranges")
    return stored


def read_span(spark: SparkSession, name: str, month: str, first: datetime.date | None = None, last: datetime.date | None = None) -> DataFrame:
    """Rows from month ``first`` to ``last``, both included, with their position ``pos`` in the span, from 1."""
    store = TableStore(spark)
    rows, spans = store.read(name), store.read(f"{name}_ranges")
    if rows is None or spans is None:
        raise ValueError(f"{name} was never stored in order")
    if first is not None:
        rows, spans = rows.where(F.col(month) >= F.lit(first)), spans.where(F.col(month) >= F.lit(first))
    if last is not None:
        rows, spans = rows.where(F.col(month) <= F.lit(last)), spans.where(F.col(month) <= F.lit(last))
    before = Window.orderBy(month, "_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1)
    found = rows.withColumn("_range", F.shiftright("_place", 33)).join(offsets.select(month, "_range", "_offset"), [month, "_range"])
    return found.withColumn("pos", F.col("_place") + F.col("_offset")).drop("_place", "_range", "_offset")
