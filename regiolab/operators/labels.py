"""Equal-frequency class labels over a pooled numeric column.

Edges are the j/k quantiles of the column, linearly interpolated between
order statistics (position ``j (n - 1) / k``).  A value's class is the
number of inner edges strictly below it, so bins are right-closed and the
minimum falls in class 0.  The k + 1 edges are the only values that reach
the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


logger = logging.getLogger(__name__)


class DuplicateEdgeError(ValueError):
    """Two quantile edges coincide, so a class would be empty."""


@dataclass(frozen=True)
class Binning:
    """Fitted quantile classes: the distinct edges, the class labels and how many repeated edges were merged."""

    edges: list[float]
    labels: list[int]
    merged: int = 0

    def classify(self, value: Column) -> Column:
        """Class of ``value``: the number of inner edges strictly below it."""
        inner = self.edges[1:-1]
        expr = F.lit(0)
        for e in inner:
            expr = expr + F.when(value > F.lit(float(e)), 1).otherwise(0)
        return expr.cast("int")


def exact_edges(df: DataFrame, column: str, classes: int) -> list[float]:
    """Exact interpolated quantile edges ``e0..ek``."""
    levels = [j / classes for j in range(classes + 1)]
    row = df.agg(F.percentile(F.col(column).cast("double"), F.array(*[F.lit(p) for p in levels])).alias("e")).first()
    return [float(v) for v in (row.e or [])]


def approx_edges(df: DataFrame, column: str, classes: int, accuracy: int = 10_000) -> list[float]:
    """Approximate edges: values whose rank is within ``n / accuracy`` of exact."""
    levels = [j / classes for j in range(classes + 1)]
    row = df.agg(
        F.percentile_approx(F.col(column).cast("double"), F.array(*[F.lit(p) for p in levels]), accuracy).alias("e")
    ).first()
    return [float(v) for v in (row.e or [])]


def fit_binning(df: DataFrame, column: str = "sworkers", classes: int = 8, exact: bool = True,
                merge_duplicates: bool = True) -> Binning:
    """Fit ``classes`` equal-frequency classes of ``column``.

    Edges that repeat are merged, giving fewer classes, and the merge is
    logged.  Without ``merge_duplicates`` a repeated exact edge raises
    ``DuplicateEdgeError`` naming the edge.
    """
    edges = exact_edges(df, column, classes) if exact else approx_edges(df, column, classes)
    if not edges:
        return Binning(edges=[], labels=[])
    if exact and not merge_duplicates:
        for a, b in zip(edges, edges[1:]):
            if a == b:
                raise DuplicateEdgeError(f"quantile edge {a!r} repeats; classes would be empty")
    distinct = sorted(set(edges))
    repeated, remaining = len(edges) - len(distinct), max(len(distinct) - 1, 1)
    if repeated:
        logger.warning("%d repeated quantile edges of %s merged; %d of %d classes remain", repeated, column, remaining, classes)
    return Binning(edges=distinct, labels=list(range(remaining)), merged=repeated)


def quantile_label(df: DataFrame, column: str = "sworkers", classes: int = 8, label: str = "estimated",
                   exact: bool = True, merge_duplicates: bool = True) -> tuple[DataFrame, Binning]:
    """Add ``label`` with the class of ``column``; return the data and binning."""
    binning = fit_binning(df, column, classes, exact, merge_duplicates)
    return df.withColumn(label, binning.classify(F.col(column))), binning
