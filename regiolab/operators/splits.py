"""Seeded, engine-independent row splits.

Every row gets a hash ``h``: the first 15 hex digits of
``md5(<seed>:<key text>)`` read as an integer, where the key text is
``yyyy-MM-dd:region:typeface``.  Rows are ordered by ``(h, key text)``, so
the split depends on neither partitioning nor row order and can be
recomputed in any SQL engine that has ``md5``.

Ranking is exact but never sorts a whole group in one task: rows fall into
range buckets of ``h`` (uniform, since ``h`` is a hash), bucket counts give
each bucket's rank offset, and only rows inside a bucket are sorted.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_HEX_DIGITS = 15
BUCKET_BITS = 16


def key_text(date_col: str = "date_reg", keys: tuple[str, ...] = ("region", "typeface")) -> Column:
    """``yyyy-MM-dd:region:typeface`` text of a panel row."""
    parts = [F.date_format(F.col(date_col), "yyyy-MM-dd")]
    for k in keys:
        parts += [F.lit(":"), F.col(k).cast("string")]
    return F.concat(*parts)


def seeded_hash(seed: int, key: Column) -> Column:
    """First 15 hex digits of ``md5(seed:key)`` as a ``BIGINT``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, HASH_HEX_DIGITS), 16, 10).cast("bigint")


def global_rank(df: DataFrame, group_cols: list[str], h: str = "_h", tie: str = "_key") -> DataFrame:
    """Add ``_rank`` (1-based) of ``(h, tie)`` within ``group_cols``, and ``_n``.

    Bucket offsets come from an aggregate of per-bucket counts (at most
    2^16 rows per group); rows are then sorted only within their bucket.
    """
    shift = HASH_HEX_DIGITS * 4 - BUCKET_BITS
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(h), shift))
    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w_prior = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols, "_bucket",
        F.coalesce(F.sum("_c").over(w_prior), F.lit(0)).alias("_offset"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(h, tie)
    ranked = bucketed.join(offsets, [*group_cols, "_bucket"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    return ranked.drop("_bucket", "_offset")


def _exact_product(count: Column, fraction: float) -> Column:
    """``count * fraction`` in decimal arithmetic, so 0.3 * 100 is exactly 30."""
    return count.cast("decimal(20,0)") * F.lit(Decimal(repr(fraction)))


def stratified_split(df: DataFrame, label: str = "estimated", test_fraction: float = 0.3, seed: int = 42, part: str = "part") -> DataFrame:
    """Per label value with m rows, the ceil(f m) smallest hashes are ``test``."""
    keyed = df.withColumns({"_key": key_text()}).withColumn("_h", seeded_hash(seed, F.col("_key")))
    ranked = global_rank(keyed, [label])
    cut = F.ceil(_exact_product(F.col("_n"), test_fraction))
    return ranked.withColumn(
        part, F.when(F.col("_rank") <= cut, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_key", "_h", "_rank", "_n")


def train_val_test_split(df: DataFrame, test_fraction: float = 0.15, val_fraction: float = 0.20, seed: int = 42, part: str = "part") -> DataFrame:
    """Order all rows by hash: first ``round(t n)`` test, next ``round(v n)`` val.

    ``round`` is half to even.  Sizes depend on ``n`` alone.
    """
    keyed = df.withColumns({"_key": key_text(), "_g": F.lit(0)}).withColumn("_h", seeded_hash(seed, F.col("_key")))
    ranked = global_rank(keyed, ["_g"])
    n = F.col("_n")
    n_test = F.bround(_exact_product(n, test_fraction), 0)
    n_val = F.bround(_exact_product(n, val_fraction), 0)
    return ranked.withColumn(
        part,
        F.when(F.col("_rank") <= n_test, F.lit("test"))
        .when(F.col("_rank") <= n_test + n_val, F.lit("val"))
        .otherwise(F.lit("train")),
    ).drop("_key", "_h", "_rank", "_n", "_g")


def test_size(m: int, fraction: float) -> int:
    """Number of test rows of a label with ``m`` rows."""
    return math.ceil(Decimal(m) * Decimal(repr(fraction)))
