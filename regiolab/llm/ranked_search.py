"""Ranked lexical search: the best documents for every text of a query set.

The index holds blocks of documents of similar length.  Every distinct term of
a document sets a few bits of its Bloom signature, and further bits for each
frequency step that it reaches.  A block stores its signatures bit by bit, each
slice being one bit position over all documents of the block.  A term's slices
joined by AND name every document that has the term, and a few that do not.
Adding up the term weights over these bitmaps, each step with the score that its
highest frequency can give in a document of that length, bounds a document's
score from above.

A search reads the index twice.  First, each query's documents with the highest
bounds are scored exactly; the last score that would still be ranked is a
threshold that the final ranking can only raise.  Then every document whose
bound reaches the threshold is scored exactly.  No document is left out that
could be ranked, however loose the bounds.

A document's score for a query sums over the query's terms, repeats included:
a weight that falls with the number of documents that have the term, times the
term's frequency in the document, damped and set against the document's length.
Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased.

Null and empty texts have no terms: such documents are never found and such
queries find nothing.  Long texts are read whole.  Equal scores rank by
ascending doc_id; repeated rows are ranked one by one.  Empty tables give no
rows.  Columns other than doc_id and text are ignored.  The query set is held
by every task, so it must fit there; documents are not limited.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiolab.config import checkpoint_dir, cut_lineage, read_input, run_id
from regiolab.llm.rows import if_small
from regiolab.llm.words import PUNCTUATION, Texts, lower, mix, span_hasher, spans, text_pieces

#: Documents ranked for each query.
BEST = 20
#: Frequencies from which a term has further bits, and the highest below the next step.
STEPS = np.array([1, 2, 3, 5, 9, 17])
STEP_ENDS = np.array([1, 2, 4, 8, 16, 1_000_000_000])
#: Signature bits for each key of the fullest document in a block, and slices per key.
BITS_PER_KEY, SLICES = 12, 3
#: Documents in a block, and signature bits of one block, at most.
BLOCK_DOCUMENTS, BLOCK_BITS = 2048, 1 << 26

#: Bytes of text that are indexed at once.
INDEX_BYTES = 8_000_000

_INDEX = "doc_ids array<long>, lengths array<long>, slices binary, terms array<long>, documents array<long>"


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and frequency of every distinct term of every text, in order of text, then hash."""
    starts, ends, first = spans(texts, PUNCTUATION)
    hashes = span_hasher(lower(texts.data))(starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes) + 1, dtype=bool)
    new[1:-1] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at[:-1]], hashes[at[:-1]], np.diff(at)


def slots(terms: np.ndarray, step: int, bits: int) -> np.ndarray:
    """The signature bits of ``terms`` at a frequency step, one row for each slice; ``bits`` is a power of two."""
    keys = mix(terms + np.uint64(step))
    shifts = np.array([0, 21, 42], dtype=np.uint64)[:SLICES, None]
    return ((keys >> shifts) & np.uint64(bits - 1)).astype(np.int64)


def signature_blocks(terms: tuple[np.ndarray, np.ndarray, np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut ``size`` texts into blocks of similar length; yields their places and the slices as packed rows of bits."""
    text, hashes, uses = terms
    steps = np.searchsorted(STEPS, uses, side="right")
    keys = np.bincount(text, weights=steps, minlength=size)
    bits = 1 << np.ceil(np.log2(np.maximum(keys * BITS_PER_KEY, 64))).astype(np.int64)
    first = np.searchsorted(text, np.arange(size + 1))
    for width in np.unique(bits).tolist():
        places = np.flatnonzero(bits == width)
        most = max(8, min(BLOCK_DOCUMENTS, BLOCK_BITS // width))
        for k in range(0, len(places), most):
            chosen = places[k : k + most]
            own = np.concatenate([np.arange(first[p], first[p + 1]) for p in chosen.tolist()])
            column = np.repeat(np.arange(len(chosen)), np.diff(first)[chosen])
            matrix = np.zeros((width, -(-len(chosen) // 8) * 8), dtype=bool)
            for step in range(len(STEPS)):
                has = steps[own] > step
                matrix[slots(hashes[own[has]], step, width), column[has]] = True
            yield chosen, np.packbits(matrix, axis=1, bitorder="little")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_pieces(batch["text"], INDEX_BYTES):
            terms = text_terms(texts)
            lengths = np.bincount(terms[0], weights=terms[2], minlength=len(texts)).astype(np.int64)
            known, documents = np.unique(terms[1], return_counts=True)
            ids = batch["doc_id"].slice(row, len(texts))
            for chosen, slices in signature_blocks(terms, len(texts)):
                columns = [ids.take(pa.array(chosen)).to_pylist(), lengths[chosen], slices.tobytes(), known.view(np.int64), documents]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], t) for c, t in zip(columns, (*[pa.list_(pa.int64())] * 2, pa.binary(), *[pa.list_(pa.int64())] * 2))],
                    names=["doc_ids", "lengths", "slices", "terms", "documents"],
                )
                known, documents = known[:0], documents[:0]


def signature_index(docs: DataFrame) -> DataFrame:
    """Blocks of signatures of ``docs`` (doc_id, text), to be stored and searched.

    One row per block: its documents' ids and lengths, the packed slices, and on
    some rows the documents of every term.
    """
    return docs.select("doc_id", "text").mapInArrow(_index, _INDEX)


@dataclass
class Queries:
    """A query set: every distinct term's hash in order, and each query's terms with their repeats."""

    ids: list
    terms: np.ndarray
    members: list[np.ndarray]
    repeats: list[np.ndarray]
    #: Known once the index is read: each term's weight, and the documents and terms of the collection.
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0
    #: Each query's lowest score that may still be ranked.
    least: np.ndarray | None = None

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        parts = [(row, text_terms(piece)) for row, piece in text_pieces(pa.array(texts, pa.string()))]
        text = np.concatenate([np.zeros(0, np.int64), *(row + t[0] for row, t in parts)])
        hashes = np.concatenate([np.zeros(0, np.uint64), *(t[1] for _, t in parts)])
        repeats = np.concatenate([np.zeros(0, np.int64), *(t[2] for _, t in parts)])
        terms, at = np.unique(hashes, return_inverse=True)
        own = [np.flatnonzero(text == k) for k in range(len(ids))]
        return cls(ids, terms, [at[o] for o in own], [repeats[o] for o in own])

    def gain(self, uses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of weight 1 used so often adds to the score of documents of these lengths."""
        damping = 75 + 25 * lengths * self.documents // self.length
        return 1_000_000_000 * uses // (1000 * uses + 12 * damping)

    def bounds(self, lengths: np.ndarray, slices: np.ndarray) -> np.ndarray:
        """The highest score that each document of a block can have for each query."""
        total = np.zeros((len(self.ids), len(lengths)))
        below = np.zeros(len(lengths), dtype=np.int64)
        for step, end in enumerate(STEP_ENDS):
            gain = self.gain(end, lengths)
            rows = slots(self.terms, step, len(slices))
            has = np.unpackbits(np.bitwise_and.reduce(slices[rows], axis=0), axis=1, count=len(lengths), bitorder="little")
            for k, (own, repeats) in enumerate(zip(self.members, self.repeats, strict=True)):
                total[k] += ((repeats * self.weights[own]).astype(np.float64) @ has[own]) * (gain - below)
            below = gain
        return total

    def score(self, query: int, terms: np.ndarray, uses: np.ndarray, length: int) -> int:
        """The exact score of a document with these terms (hashes in order)."""
        own = self.terms[self.members[query]]
        at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
        gains = self.gain(np.where(terms[at] == own, uses[at], 0), length)
        return int((self.repeats[query] * self.weights[self.members[query]] * gains).sum())


def _documents_of_terms(queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = queries.value.terms
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
            same = wanted[at] == terms
            documents = np.bincount(at[same], weights=batch["documents"].flatten().to_numpy()[same], minlength=len(wanted))
            found = np.flatnonzero(documents)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(documents[found].astype(np.int64))], names=["term", "documents"])

    return count


def _bounded(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document ids and the bounds of their scores for every query, block by block."""
    for batch in batches:
        for k in range(len(batch)):
            lengths = batch["lengths"][k].values.to_numpy()
            slices = np.frombuffer(batch["slices"][k].as_buffer(), dtype=np.uint8).reshape(-1, -(-len(lengths) // 8))
            yield batch["doc_ids"][k].values.to_numpy(), queries.bounds(lengths, slices)


def _pairs(query: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(bounds)], names=["query", "doc_id", "bound"])


def _highest_bounds(queries, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query's ``best`` documents by bound among all blocks of a task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.value.ids)
        ids, bounds = np.zeros((size, 0), np.int64), np.zeros((size, 0))
        for own, found in _bounded(batches, queries.value):
            ids = np.concatenate([ids, np.broadcast_to(own, found.shape)], axis=1)
            bounds = np.concatenate([bounds, found], axis=1)
            if bounds.shape[1] > best:
                at = np.argpartition(-bounds, best - 1, axis=1)[:, :best]
                ids, bounds = np.take_along_axis(ids, at, axis=1), np.take_along_axis(bounds, at, axis=1)
        query, at = np.nonzero(bounds)
        yield _pairs(query, ids[query, at], bounds[query, at])

    return find


def _not_excluded(queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every document whose bound reaches the least score that may be ranked."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, bounds in _bounded(batches, queries.value):
            query, at = np.nonzero((bounds >= queries.value.least[:, None]) & (bounds > 0))
            yield _pairs(query, own[at], bounds[query, at])

    return find


def _exact(queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_pieces(batch["text"]):
                text, terms, uses = text_terms(texts)
                first = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
                found = []
                for k, (a, b) in enumerate(zip(first, first[1:])):
                    if a < b:
                        doc_id, length = batch["doc_id"][row + k].as_py(), int(uses[a:b].sum())
                        for query in batch["queries"][row + k].as_py():
                            found.append((query, doc_id, queries.value.score(query, terms[a:b], uses[a:b], length)))
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return score


def exact_scores(docs: DataFrame, pairs: DataFrame, queries) -> DataFrame:
    """Rows (query, doc_id, score) of the ``pairs`` whose documents score above 0."""
    wanted = cut_lineage(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")))
    found = docs.select("doc_id", "text").join(if_small(wanted), "doc_id")
    scores = found.mapInArrow(_exact(queries), "query long, doc_id long, score long")
    return scores.where("score > 0")


def best_documents(docs: DataFrame, index: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every row of ``items`` (item_id, text): item_id, rank, doc_id and score.

    ``index`` is the stored signature_index of ``docs``.
    """
    spark, sc = docs.sparkSession, docs.sparkSession.sparkContext
    rows = items.select("item_id", "text").collect()
    queries = Queries.of([r.item_id for r in rows], [r.text for r in rows])
    names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")

    totals = index.select(F.explode("lengths").alias("length")).agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    queries = replace(queries, documents=totals[0], length=totals[1] or 1, weights=np.zeros(len(queries.terms), np.int64))
    if len(queries.terms):
        counted = index.select("terms", "documents").mapInArrow(_documents_of_terms(sc.broadcast(queries)), "term long, documents long")
        for term, documents in counted.groupBy("term").agg(F.sum("documents")).collect():
            queries.weights[term] = math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * documents + 1)))

    order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    blocks, pairs = index.select("doc_ids", "lengths", "slices"), "query long, doc_id long, bound double"
    shared = sc.broadcast(queries)
    first = blocks.mapInArrow(_highest_bounds(shared, best), pairs).withColumn("rank", F.row_number().over(order))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    sure = exact_scores(docs, first.where(F.col("rank") <= best), shared).withColumn("rank", F.row_number().over(ranked))
    queries.least = np.zeros(len(rows), np.int64)
    for row in sure.where(F.col("rank") == best).collect():
        queries.least[row["query"]] = row["score"]

    shared = sc.broadcast(replace(queries))
    scores = exact_scores(docs, blocks.mapInArrow(_not_excluded(shared), pairs), shared)
    return (
        scores.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= best)
        .join(F.broadcast(names), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    docs, folder = read_input(spark, data_dir, "documents"), f"{checkpoint_dir(spark)}/signatures-{run_id()}"
    signature_index(docs).write.parquet(folder)
    return best_documents(docs, spark.read.parquet(folder), read_input(spark, data_dir, "benchmark"))
