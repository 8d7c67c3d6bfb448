"""Mix document sources to target weights.

Every source gets a budget of words from its weight, at most a stated multiple
of what it holds.  A source is read in complete epochs first.  What is left of
the budget is a weighted sample without replacement: each document draws an
exponential key scaled by its quality (Efraimidis and Spirakis), documents are
taken in key order for as long as the running sum of their sizes is within the
budget.  Where a document is too long for what is left, the sample goes on, again
in key order, among the documents that fit.  One last document, the one whose
size is nearest to what is still missing, closes the gap.

The running sum is taken in two steps, so that a source with a third of all
documents is not sorted in one task: sums per key range find the range in
which the budget ends, and only that range is ordered document by document.
The outcome is a few cuts per source, so documents themselves are never shuffled.

Rows with a null or empty text have size 0.  Rows that repeat both doc_id and
text share one key, so they are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input
from regiolab.llm.rows import if_small

WORD = r"[^\x20\x09-\x0D]+"
#: Relative weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: A source is read at most this many times.
MOST_EPOCHS = 3
#: Ranges into which the keys of each source fall for the first running sum.
KEY_RANGES = 1024
#: Share of its target that a source may lack before more of its documents are sought.
NEAR = 0.002


def text_quality() -> Column:
    """Share of characters that are letters, digits, spaces or plain punctuation, at least 0.05."""
    odd = F.regexp_count("text", F.lit(r"[#*$%&|<>{}\[\]\\^~=_@+]"))
    return F.greatest(F.lit(0.05), 1 - odd / F.greatest(F.length("text"), F.lit(1)))


def weighed(docs: DataFrame, quality: Column | None = None, seed: int = 11) -> DataFrame:
    """``docs`` with mix_size, mix_key and mix_range; a small key is taken early."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = F.coalesce(text_quality() if quality is None else quality, F.lit(0.05))
    return (
        docs.withColumn("mix_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("mix_key", -F.log(chance) / quality)
        .withColumn("mix_range", F.floor((1 - F.exp(-F.col("mix_key"))) * KEY_RANGES).cast("int"))
    )


def source_targets(sums: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Each source's budget, from one row (source, source_size) per source.

    The budgets add up to the size of all sources.  Where a weight asks for
    more than ``most`` times a source, the source gets that limit and the rest
    is shared again by weight.  Ordered by the share at which a source meets
    its limit, the limited sources come first, so one running sum settles all.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    named = sums.withColumn(
        "weight",
        F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")),
    ).withColumn("limit", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        named.withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("rate", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("free", F.col("rate") * F.col("weight") < F.col("limit"))
        .withColumn("rate", F.max(F.when(F.col("free"), F.col("rate"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def source_cuts(rows: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: its size, target, complete epochs and the ``cuts`` that its last, partial epoch makes.

    ``rows`` come from ``weighed``.  The partial epoch takes the rows that lie within
    one of the cuts by both size and key, and last the row of key ``last_key``.
    """
    sums = cut_lineage(rows.groupBy("source").agg(F.sum("mix_size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    state = source_targets(sums, weights, most).withColumn("epochs", epochs).select(
        F.col("source").alias("cut_source"),
        "source_size",
        "target",
        "epochs",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("gap"),
        F.array().cast("array<struct<size: double, key: double>>").alias("cuts"),
        F.lit(True).alias("open"),
    )
    state = cut_lineage(state)
    while state.where("open").limit(1).count():
        state = cut_lineage(_next_cut(rows, state))
    miss = F.abs(F.col("mix_size") - F.col("gap"))
    last = (
        rows.join(if_small(state), _same_source())
        .where(~in_sample() & (miss < F.col("gap")))
        .groupBy(F.col("source").alias("named"))
        .agg(F.min(F.struct(miss.alias("miss"), "mix_key")).alias("last"))
    )
    ends = state.join(last, F.col("cut_source").eqNullSafe(F.col("named")), "left").select(
        "cut_source", "source_size", "target", "epochs", "cuts", F.col("last.mix_key").alias("last_key")
    )
    return if_small(cut_lineage(ends))


def _same_source() -> Column:
    return F.col("source").eqNullSafe(F.col("cut_source"))


def _next_cut(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` after each open source has taken, in key order, what fits of its remaining rows.

    A source closes when it is near its target or nothing that is left fits.
    The gap falls with every cut, so all sources close.
    """
    fitting = rows.join(if_small(state.where("open")), _same_source()).where(~in_sample() & (F.col("mix_size") <= F.col("gap")))
    ranges = cut_lineage(
        fitting.groupBy("source", "mix_range").agg(
            F.sum("mix_size").alias("size"), F.max("mix_key").alias("key"), F.first("gap").alias("gap")
        )
    )
    running = Window.partitionBy("source").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn("sum", F.sum("size").over(running))
    whole = summed.where("sum <= gap").groupBy("source").agg(F.max("sum").alias("sum"), F.max("key").alias("key"))
    ending = summed.where("sum > gap").groupBy(F.col("source").alias("named")).agg(
        F.min(F.struct("mix_range", (F.col("gap") - F.col("sum") + F.col("size")).alias("room"))).alias("end")
    )
    in_order = Window.partitionBy("source").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, 0)
    parted = (
        fitting.select("source", "mix_range", "mix_key", "mix_size")
        .join(if_small(cut_lineage(ending)), F.col("source").eqNullSafe(F.col("named")) & (F.col("mix_range") == F.col("end.mix_range")))
        .groupBy("source", "mix_key")
        .agg(F.sum("mix_size").alias("size"), F.first("end.room").alias("room"))
        .withColumn("sum", F.sum("size").over(in_order))
        .where("sum <= room")
        .groupBy("source")
        .agg(F.max("sum").alias("sum"), F.max("mix_key").alias("key"))
    )
    taken = whole.unionByName(parted).groupBy("source").agg(F.sum("sum").alias("sum"), F.max("key").alias("key"))
    gap = F.col("gap") - F.coalesce("sum", F.lit(0))
    cut = F.struct(F.col("gap").alias("size"), "key")
    return state.join(taken, _same_source(), "left").select(
        "cut_source",
        "source_size",
        "target",
        "epochs",
        gap.alias("gap"),
        F.when(F.col("key").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(cut))).alias("cuts"),
        (F.col("open") & (F.coalesce("sum", F.lit(0)) > 0) & (gap > NEAR * F.col("target"))).alias("open"),
    )


def in_sample() -> Column:
    """Whether the partial epoch takes a row by its size and its place in the key order."""
    return F.exists("cuts", lambda cut: (F.col("mix_size") <= cut["size"]) & (F.col("mix_key") <= cut["key"]))


def copies_taken(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` of ``weighed`` with how many times the mix takes each, as mix_copies."""
    partial = in_sample() | F.coalesce(F.col("mix_key") == F.col("last_key"), F.lit(False))
    return rows.join(cuts, _same_source(), "left").withColumn("mix_copies", F.col("epochs") + partial.cast("int"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_EPOCHS, seed: int = 11
) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it."""
    whole = docs.select("doc_id", "text", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("mix_row"))
    rows = cut_lineage(weighed(whole, seed=seed).select("source", "mix_size", "mix_key", "mix_range"))
    taken = copies_taken(weighed(whole, seed=seed), source_cuts(rows, weights, most)).where("mix_copies > 0")
    return taken.select("mix_row", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("mix_row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that a mix of all sources to their target weights takes from it."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "source")
    rows = cut_lineage(weighed(docs).drop("text"))
    return copies_taken(rows, source_cuts(rows)).select(
        "doc_id",
        "source",
        F.col("mix_size").alias("size"),
        "source_size",
        "target",
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )
