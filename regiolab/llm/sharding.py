"""Shuffle rows uniformly into shards of exact size.

A random permutation of all rows is split as a parallel shuffle would do it: a
matrix says how many rows each block sends to each shard.  It is drawn from
the distribution that such counts have under a uniform permutation
(multivariate hypergeometric, one block after the other from what the shards
still lack), so shard sizes are exact, not just expected.  Each block permutes its
rows and deals them out by its row of the matrix, and each shard permutes what
it receives.

Blocks are hash ranges of the rows, so a lost task is repeated with the same
outcome.  The driver sees one count per block.  Within a shard, positions come
from counts per key range and an order within each range, so a shard of any
size is sorted in parts.

A null text has no bytes and checksum 0.  Rows that repeat in full get places
of their own.
"""

from __future__ import annotations

from math import lgamma, log, pi

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input

SHARDS = 24
#: Blocks of the communication matrix, and key ranges within a shard.
BLOCKS = 512
KEY_RANGES = 512
#: NumPy draws from populations below this size.
NUMPY_BELOW = 10**9


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn from good + bad rows are good."""
    if good == 0 or sample == 0:
        return 0
    if good + bad < NUMPY_BELOW:
        return int(rng.hypergeometric(good, bad, sample))
    return draw_by_rejection(rng, good, bad, sample)


def draw_by_rejection(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """The same for populations of any size, exact up to the precision of doubles.

    Were every row drawn by itself with the same chance, the good ones among
    them would be binomial, and hypergeometric given that ``sample`` rows were
    drawn in all.  So a binomial number is kept as often as the bad rows are
    likely to make up the rest.
    """
    if good > bad:
        return sample - draw_by_rejection(rng, bad, good, sample)
    if sample in (0, good + bad):
        return good if sample else 0
    chance = sample / (good + bad)
    highest = log_binomial(min(bad, int((bad + 1) * chance)), bad, chance)
    while True:
        found = int(rng.binomial(good, chance))
        if 0 <= sample - found <= bad and np.log1p(-rng.random()) <= log_binomial(sample - found, bad, chance) - highest:
            return found


def log_binomial(k: int, n: int, chance: float) -> float:
    """Log of the binomial probability of ``k`` out of ``n``, precise for large numbers (Loader 2000)."""
    if k in (0, n):
        return n * (np.log1p(-chance) if k == 0 else np.log(chance))

    def stirling_error(m: int) -> float:
        if m < 16:
            return lgamma(m + 1) - (m + 0.5) * log(m) + m - 0.5 * log(2 * pi)
        return 1 / (12 * m) - 1 / (360 * m**3) + 1 / (1260 * m**5)

    def deviance(m: int, mean: float) -> float:
        off = (m - mean) / mean
        return mean * ((1 + off) * np.log1p(off) - off)

    errors = stirling_error(n) - stirling_error(k) - stirling_error(n - k)
    return errors - deviance(k, n * chance) - deviance(n - k, n * (1 - chance)) + 0.5 * log(n / (2 * pi * k * (n - k)))


def communication_matrix(block_rows: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """Rows that each block sends to each shard; the shards' totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(block_rows.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = {}
    for block in sorted(block_rows):
        left, free, sent = block_rows[block], sum(room), []
        for s in range(shards):
            free -= room[s]
            sent.append(draw_hypergeometric(rng, room[s], free, left))
            left -= sent[-1]
        room = [r - x for r, x in zip(room, sent, strict=True)]
        matrix[block] = sent
    return matrix


def _chance(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _within(chance: Column, ranges: int) -> Column:
    """The range of a 64-bit hash among ``ranges`` equal ones, in the order of the hash."""
    return F.floor((F.shiftright(chance, 11) + F.lit(1 << 52)) / F.lit(float((1 << 53) / ranges))).cast("int")


def assign_shards(rows: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = 23) -> DataFrame:
    """``rows`` with shard and slot; ``keys`` are the columns that tell rows apart."""
    rows = rows.withColumn("__first", _chance(seed, *keys)).withColumn("__second", _chance(seed + 1, *keys))
    rows = rows.withColumn("__block", _within(F.col("__first"), BLOCKS))
    counts = {r["__block"]: r["count"] for r in rows.groupBy("__block").count().collect()}
    # At most BLOCKS rows of ``shards`` numbers: where each shard's rows end in the block's own order.
    ends = [(b, np.cumsum(sent).tolist()) for b, sent in communication_matrix(counts, shards, seed).items()]
    matrix = rows.sparkSession.createDataFrame(ends, "__block int, __ends array<long>")
    own_order = Window.partitionBy("__block").orderBy("__first", *keys)
    dealt = (
        rows.withColumn("__place", F.row_number().over(own_order))
        .join(F.broadcast(matrix), "__block")
        .withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__place"))))
        .withColumn("__range", _within(F.col("__second"), KEY_RANGES))
    )
    dealt = cut_lineage(dealt.drop("__first", "__block", "__ends", "__place"))
    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "__range").count().select(
        "shard", "__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")
    )
    order = Window.partitionBy("shard", "__range").orderBy("__second", *keys)
    return (
        dealt.withColumn("__place", F.row_number().over(order))
        .join(starts, ["shard", "__range"])
        .withColumn("slot", F.col("__start") + F.col("__place") - 1)
        .drop("__second", "__range", "__start", "__place")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    shards = assign_shards(cut_lineage(docs), ["doc_id", "text_crc32", "size"])
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
