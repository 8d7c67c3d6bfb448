"""Near duplicates: every pair of documents whose shingle sets reach a Jaccard similarity.

**Candidates.**  Two sets that link differ in few elements, a number that
follows from their sizes.  Sizes fall into bands, and a linked pair lies in one
band or in two adjacent ones.  For each band the space of shingle hashes is cut
into parts, so many that the two sets are equal in some of them.  Equal parts
give equal keys, and documents that share a key are candidates.  Where a linked
pair has equal parts to spare, small parts give no keys: documents that only
share a passage differ elsewhere in every larger part and rarely meet.

**Tiles.**  Candidates that hang together are sorted by set size and cut into
tiles of bounded total size, so a group of any number of near copies spreads
over many tasks.  Only pairs of tiles whose sizes can link are compared.

**Comparison.**  Each set has a 1,024-bit signature: the parity of how many of
its elements hash to each bit.  Differing signature bits cannot outnumber
differing elements, so a bit count bounds the overlap from above.  Pairs that
pass are decided by intersecting their sorted arrays.  A tile returns links
that connect its documents; pairs already connected are not compared again.

Null and empty texts have no shingles and no links.  Rows that repeat a doc_id
count as one document for links; rows without doc_id have none, and a null
component.

A linked pair goes unseen only where chance leaves it no equal part that holds
elements: less than one pair in a million at the very threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input
from regiolab.llm.components import components
from regiolab.llm.rows import if_small, keep_rows, row_key
from regiolab.llm.words import mix, shingle_sets, text_pieces

#: Keys held per task before they are handed on.
BUFFERED_KEYS = 2_000_000
#: A tile's total of set elements, each document counting as this many more.
TILE_ELEMENTS = 4_000_000
DOCUMENT_ELEMENTS = 2_000
SIGNATURE_BITS = 1024
#: Equal parts that a linked pair is expected to have; e to the minus this bounds the chance of none.
EXPECTED_PARTS = 20


def size_bands(percent: int, up_to: int) -> list[int]:
    """First sizes of the bands: a set links at most into the next band."""
    firsts = [1]
    while firsts[-1] <= up_to:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return firsts


def equal_parts(parts: int, same: float, differing: float, least: int) -> float:
    """Expected number of parts without a differing element that hold ``least`` shared ones or more."""
    mean = same / parts
    fewer = sum(math.exp(-mean) * mean**k / math.factorial(k) for k in range(least))
    return parts * math.exp(-differing / parts) * (1 - fewer)


@cache
def part_plan(first: int, last: int, percent: int) -> tuple[int, int]:
    """How many parts to cut the hash space into for sets of ``first`` to ``last`` elements, and a part's least size.

    One choice is always safe: more parts than a linked pair can have differing
    elements, of any size, and many more for a handful of elements, which may
    all fall into one part.  Others are safe where EXPECTED_PARTS equal parts
    remain.  Of these the one that sets sharing a quarter of their elements
    meet in least often is taken.
    """
    differing = last * (100 - percent) // percent
    same = 2 * first * percent / (100 + percent)
    plans = [(max(64 if last < 10 else 16, differing + 1 + differing // 16), 1)]
    for parts in {int(plans[0][0] * 1.1**k) for k in range(-20, 5)} - {0}:
        plans += [(parts, n) for n in range(1, 12) if equal_parts(parts, same, differing, n) >= EXPECTED_PARTS]
    return min(plans, key=lambda plan: (equal_parts(plan[0], last / 4, last * 1.5, plan[1]), plan))


def part_keys(elements: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """The keys of a sorted set, for pairs with a larger partner and with a smaller one."""
    own = int(np.searchsorted(bands, len(elements), side="right")) - 1
    found = []
    for band in (own, own - 1):
        if band < 0:
            continue
        parts, least = part_plan(bands[band], bands[band + 1] - 1, percent)
        part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(elements), starts)
        full = np.diff(starts, append=len(part)) >= least
        found.append(mix(sums + part[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))[full])
    return np.concatenate(found)


def star_links(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which (key, doc) rows are a key's smallest document, and links from the others to it."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    least = docs[first][np.cumsum(first) - 1] if len(keys) else docs
    links = np.unique(np.stack([docs[~first], least[~first]]), axis=1)
    return order[first], links[0], links[1]


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest one that the given links reach, one per node."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if np.array_equal(least, before):
            break
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def _keys(width: int, percent: int, ranges: int):
    """Map texts to their keys in packed arrays, one row per key range."""

    def packed(keys: list[np.ndarray], docs: list[int], counts: list[int]) -> pa.RecordBatch:
        keys = np.concatenate(keys)
        docs = np.repeat(np.array(docs, np.int64), counts)
        mine, left, right = star_links(keys, docs)
        left, right = spanning_links(left, right)
        keys, docs = keys[mine], docs[mine]
        where = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        at = np.searchsorted(where, np.arange(ranges + 1, dtype=np.uint64)).astype(np.int32)
        spread = (np.arange(ranges + 1) * len(left) // ranges).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(ranges, dtype=np.int32)),
                pa.ListArray.from_arrays(at, pa.array(keys.view(np.int64))),
                pa.ListArray.from_arrays(at, pa.array(docs)),
                pa.ListArray.from_arrays(spread, pa.array(left)),
                pa.ListArray.from_arrays(spread, pa.array(right)),
            ],
            names=["range", "keys", "docs", "left", "right"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, keys, docs, counts, held = size_bands(percent, 1 << 10), [], [], [], 0
        for batch in batches:
            ids = batch["doc_id"]
            for first, texts in text_pieces(batch["text"]):
                for k, elements in enumerate(shingle_sets(texts, width)):
                    if len(elements) == 0 or not ids[first + k].is_valid:
                        continue
                    if len(elements) >= bands[-2]:
                        bands = size_bands(percent, 2 * len(elements))
                    keys.append(part_keys(elements, percent, bands))
                    docs.append(ids[first + k].as_py())
                    counts.append(len(keys[-1]))
                    held += counts[-1]
                    if held >= BUFFERED_KEYS:
                        yield packed(keys, docs, counts)
                        keys, docs, counts, held = [], [], [], 0
        if keys:
            yield packed(keys, docs, counts)

    return run


def _candidates(table: pa.Table) -> pa.Table:
    """Links that connect the documents sharing a key of one range, with those found on the way."""
    flat = {c: table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("keys", "docs", "left", "right")}
    _, left, right = star_links(flat["keys"], flat["docs"])
    a, b = spanning_links(np.concatenate([left, flat["left"]]), np.concatenate([right, flat["right"]]))
    return pa.table({"a": a, "b": b})


def candidate_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all documents sharing a key.

    Keys are spread over half as many ranges as the session has shuffle
    partitions: near copies share many keys, and a range reports each pair once.
    """
    ranges = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2)
    packed = "range int, keys array<long>, docs array<long>, left array<long>, right array<long>"
    keys = docs.select("doc_id", "text").mapInArrow(_keys(width, percent, ranges), packed)
    return keys.groupBy("range").applyInArrow(_candidates, "a long, b long")


def _sets(width: int):
    """Map texts to the size, digest and sorted elements of their shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for first, texts in text_pieces(batch["text"]):
                sets = list(shingle_sets(texts, width))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = np.concatenate(sets).view(np.int64)
                part = rest.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(ends, pa.array(flat))],
                    names=[*part.schema.names, "n_shingles", "elements"],
                )

    return run


def _sizes(width: int):
    """Map texts to the sizes of their shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(s) for _, texts in text_pieces(batch["text"]) for s in shingle_sets(texts, width)]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sizes, pa.int64())], names=[*rest.schema.names, "n_shingles"])

    return run


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set: the parity of its elements at each bit."""
    bits = np.zeros((len(sets), SIGNATURE_BITS), dtype=np.uint8)
    for row, elements in enumerate(sets):
        bits[row] = np.bincount((elements & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def tile_links(docs: np.ndarray, tiles: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents of one or two tiles as all their linking pairs would.

    With two tiles only pairs across them count, as each tile is also compared
    with itself elsewhere.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    docs, tiles, sets = docs[order], tiles[order], [sets[k] for k in order]
    sizes, marks = np.array([len(s) for s in sets]), signatures(sets)
    across, group, found = len(np.unique(tiles)) > 1, np.arange(len(docs)), []
    for k in range(len(docs)):
        last = int(np.searchsorted(sizes, sizes[k] * 100 // percent, side="right"))
        others = np.arange(k + 1, last)
        others = others[(group[others] != group[k]) & ((tiles[others] != tiles[k]) | (not across))]
        differing = np.bitwise_count(marks[others] ^ marks[k]).sum(axis=1, dtype=np.int64)
        both = sizes[others] + sizes[k]
        most = (both - differing) // 2
        for other in others[100 * most >= percent * (both - most)].tolist():
            if group[other] == group[k]:
                continue
            shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if 100 * shared >= percent * (sizes[k] + sizes[other] - shared):
                group[group == group[other]] = group[k]
                found.append((int(docs[k]), int(docs[other])))
    return found


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        lists = table["elements"].combine_chunks()
        flat, ends = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy()
        ends = ends - ends[0]
        sets = [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        links = tile_links(table["doc_id"].to_numpy(), table["tile"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def verified_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) with the same components as all linking pairs; ``groups`` is (node, component) of candidates."""
    found = docs.select("doc_id", "text").join(if_small(groups.withColumnRenamed("node", "doc_id")), "doc_id")
    sets = found.select("doc_id", "component", "text").mapInArrow(
        _sets(width), "doc_id long, component long, n_shingles long, elements array<long>"
    )
    sets = cut_lineage(sets.withColumn("digest", F.xxhash64("elements")))
    # Equal sets link; the smallest document stands for them.
    alike = sets.groupBy("component", "digest").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"))
    same = sets.join(alike, ["component", "digest"]).select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    # Tiles in order of size: where a size begins in the running sum, and a random place among equal sizes.
    weight = F.col("n_shingles") + DOCUMENT_ELEMENTS
    sizes = alike.groupBy("component", "n_shingles").agg(F.sum(weight).alias("weight"))
    lines = sizes.withColumn(
        "before",
        F.expr("sum(weight) over (partition by component order by n_shingles rows between unbounded preceding and 1 preceding)"),
    )
    place = F.coalesce("before", F.lit(0)) + F.col("weight") * F.pmod(F.xxhash64("least"), F.lit(4096)) / 4096
    tiled = cut_lineage(
        alike.join(lines, ["component", "n_shingles"]).select(
            "component", "digest", "least", "n_shingles", F.floor(place / TILE_ELEMENTS).alias("tile")
        )
    )
    tiles = tiled.groupBy("component", "tile").agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"), F.count(F.lit(1)).alias("documents")
    )
    other = tiles.select(*(F.col(c).alias(c if c == "component" else f"other_{c}") for c in tiles.columns))
    pairs = (
        tiles.join(other, "component")
        .where((F.col("tile") <= F.col("other_tile")) & (F.col("largest") * 100 >= F.col("other_smallest") * percent))
        .where((F.col("tile") < F.col("other_tile")) | (F.col("documents") > 1))
    )
    work = pairs.select("component", F.array_distinct(F.array("tile", "other_tile")).alias("both"))
    work = work.select("component", F.explode("both").alias("tile"), F.array_min("both").alias("low"), F.array_max("both").alias("high"))
    chosen = tiled.join(work, ["component", "tile"]).select(
        F.col("least").alias("doc_id"), "digest", "component", "tile", "low", "high"
    )
    compared = (
        sets.select("doc_id", "digest", "elements")
        .dropDuplicates(["doc_id", "digest"])
        .join(chosen, ["doc_id", "digest"])
        .select("doc_id", "tile", "component", "low", "high", "elements")
        .groupBy("component", "low", "high")
        .applyInArrow(_compare(percent), "a long, b long")
    )
    return same.unionByName(compared)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, row_key, n_shingles, component_id.

    Documents link when their sets of ``width``-word shingles share at least
    ``percent`` per cent of their union; component_id is the smallest doc_id
    that links reach.
    """
    candidates = cut_lineage(components(candidate_links(docs, width, percent)))
    groups = components(verified_links(docs, candidates, width, percent))
    sizes = docs.select("doc_id", row_key().alias("row_key"), "text").mapInArrow(
        _sizes(width), "doc_id long, row_key long, n_shingles long"
    )
    return sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of the smallest doc_id.

    Rows without doc_id all stay.
    """
    found = near_copies(docs, width, percent)
    return keep_rows(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % of their four-word shingles."""
    docs = read_input(spark, data_dir, "documents")
    return near_copies(docs, width=4, percent=85).drop("row_key")
