"""Exact deduplication by content-defined chunk recipes.

Each text, its letters A-Z lower-cased, is cut where its own bytes say so: at
eight-byte windows whose hash ends in zeros.  Equal passages are therefore cut
alike wherever they stand.  A text becomes a recipe, the ordered list of its
chunks' identifiers, and equal recipes mean equal texts.  Only recipes are
shuffled, so a long document leaves its task as a few dozen bytes per chunk.

An identifier is a 64-bit hash, verified over the whole corpus: the chunks
are deduplicated by identifier, and where chunks of different SHA-256 digests
share one, their digests stand in for it.

A null text counts as empty, and all empty texts are equal.  Of equal texts the
row with the largest doc_id stays (a null doc_id is smallest); of rows that
repeat a doc_id as well, one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input
from regiolab.llm.rows import keep_rows, row_key
from regiolab.llm.words import lower, mix, text_pieces

#: Mean distance of cuts, a power of two, and the shortest and longest chunk in bytes.
MEAN_CHUNK = 4096
SHORTEST_CHUNK = 1024
LONGEST_CHUNK = 65536

_RECIPE = "doc_id long, row_key long, text_sha256 string, chunks array<struct<id: long, digest: binary>>"


def window_cuts(data: np.ndarray) -> np.ndarray:
    """Positions after every eight-byte window whose hash says to cut, in order."""
    raw, found = data.tobytes(), []
    for shift in range(min(8, max(0, len(raw) - 7))):
        windows = np.frombuffer(raw, dtype="<u8", count=(len(raw) - shift) // 8, offset=shift)
        hits = np.flatnonzero((mix(windows) & np.uint64(MEAN_CHUNK - 1)) == 0)
        found.append(hits * 8 + shift + 8)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def chunk_ends(cuts: np.ndarray, size: int) -> list[int]:
    """Ends of one text's chunks, given the cuts inside it (from its own start)."""
    ends, start = [], 0
    while size - start > SHORTEST_CHUNK:
        at = int(np.searchsorted(cuts, start + SHORTEST_CHUNK))
        end = min(int(cuts[at]) if at < len(cuts) else size, start + LONGEST_CHUNK, size)
        ends.append(end)
        start = end
    return ends + [size] * (start < size)


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.struct([("id", pa.int64()), ("digest", pa.binary())])
    for batch in batches:
        whole, counts, ids, digests = [], [0], [], []
        for _, texts in text_pieces(batch["text"]):
            data = lower(texts.data)
            raw = data.tobytes()
            for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
                start = a
                for end in chunk_ends(window_cuts(data[a:b]), b - a) if b - a > SHORTEST_CHUNK else [b - a] * (b > a):
                    digest = hashlib.sha256(raw[start : a + end]).digest()
                    digests.append(digest)
                    ids.append(int.from_bytes(digest[:8], "little", signed=True))
                    start = a + end
                whole.append(hashlib.sha256(raw[a:b]).hexdigest())
                counts.append(len(ids))
        chunks = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], fields=list(fields))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], pa.array(whole, pa.string()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), chunks)],
            names=["doc_id", "row_key", "text_sha256", "chunks"],
        )


def verified_recipes(recipes: DataFrame) -> DataFrame:
    """``recipes`` with ``recipe``: the ordered list of verified chunk identifiers."""
    chunks = recipes.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    known = chunks.groupBy("id").agg(F.min("digest").alias("lowest"), F.max("digest").alias("highest"))
    named = chunks.join(known, "id").withColumn(
        "name", F.when(F.col("lowest") == F.col("highest"), F.hex("id")).otherwise(F.hex("digest"))
    )
    lists = named.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "name"))).alias("list"))
    return (
        recipes.drop("chunks")
        .join(lists, "row", "left")
        .withColumn("recipe", F.coalesce(F.col("list.name"), F.array().cast("array<string>")))
        .drop("list")
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 and row_key."""
    slim = docs.select("doc_id", "text", row_key().alias("row_key"))
    recipes = cut_lineage(slim.mapInArrow(_recipes, _RECIPE).withColumn("row", F.monotonically_increasing_id()))
    listed = cut_lineage(verified_recipes(recipes))
    groups = listed.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")
    )
    return listed.join(groups, "recipe").select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return keep_rows(docs, exact_copies(docs).where("kept"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact_copies(read_input(spark, data_dir, "documents")).drop("row_key")
