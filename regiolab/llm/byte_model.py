"""Score texts with a byte-level language model by context-tree weighting.

A next byte is eight binary decisions, each made in the context of the bytes
before it.  For every context of 0 to DEPTH bytes the corpus gives counts of
zeros and ones, and the Krichevsky-Trofimov rule turns them into a probability.
Context-tree weighting mixes the depths: a node's weight against its
longer contexts is the posterior probability that its own counts alone explain
what followed it.  The code length of a text is minus the sum of
the base-2 logarithms.

Training counts byte strings of DEPTH + 1 in every task and adds them up by key.
The tree below each two most recent bytes is weighted in a group of its own.  A
summary of each goes to a small group per most recent byte, and the root joins
those from at most 256 x 255 numbers.  Strings that only occur in
texts held out of training take part with count 0, so every string has a value.

Scoring needs a value for every byte string and for every word.  The most
frequent ones go to the tasks as tables of fixed size, and the rest is joined by
key, so the model may grow with the corpus.

A text is scored with its end, which counts as one more symbol; letters A-Z
count as a-z.  Null and empty texts consist of their end alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import checkpoint_dir, read_input, run_id
from regiolab.llm.lookup import FrequentKeys, by_frequency
from regiolab.llm.words import Texts, lower, text_pieces, word_hashes

#: Bytes of context, from 2 to 6.
DEPTH = 6
#: Slots of the tables sent to tasks (powers of two), each given half as many keys at most.
STRING_SLOTS = 22
WORD_SLOTS = 20
#: Distinct keys counted in a task before they are handed on.
BUFFERED_KEYS = 2_500_000

STRING, WORD = 0, 1
#: A byte that UTF-8 never uses marks the end of a text; the start is preceded by zeros.
END = 255
#: Logarithms of the gamma function of 0 (unused), 0.5, 1, 1.5 and so on.
_LOG_GAMMAS = np.array([0.0, *(math.lgamma(k / 2) for k in range(1, 8192))])


def byte_strings(texts: Texts, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte and each end with the bytes before it, and each text's first key.

    The key holds the context from the most recent byte on, then the byte, so
    keys in order are grouped by context at every depth.
    """
    count = len(texts)
    lengths = np.diff(texts.bounds)
    starts = texts.bounds[:-1] + np.arange(count) * (depth + 1)
    padded = np.zeros(len(texts.data) + count * (depth + 1), dtype=np.uint8)
    real = np.ones(len(padded), dtype=bool)
    for k in range(depth):
        real[starts + k] = False
    ends = starts + depth + lengths
    real[ends] = False
    padded[real] = lower(texts.data)
    padded[ends] = real[ends] = END
    at = np.flatnonzero(real)
    keys = np.zeros(len(at), dtype=np.uint64)
    for back in (*range(1, depth + 1), 0):
        keys = (keys << np.uint64(8)) | padded[at - back]
    return keys, texts.bounds + np.arange(count + 1)


def _count(depth: int):
    """Map texts to rows (kind, key, count), summed within the task; held-out strings count 0."""

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(where, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)

    def out(kind: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, counts = summed(parts)
        for k in range(0, len(keys), 100_000):
            piece = slice(k, k + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys[piece]), kind, np.int32)), pa.array(keys[piece].view(np.int64)), pa.array(counts[piece])],
                names=["kind", "key", "count"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {STRING: [], WORD: []}
        for batch in batches:
            trained = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for first, texts in text_pieces(batch["text"]):
                use = trained[first : first + len(texts)]
                for kind, (keys, at) in ((STRING, byte_strings(texts, depth)), (WORD, word_hashes(texts))):
                    counted = np.repeat(use, np.diff(at))
                    known, count = np.unique(keys[counted], return_counts=True)
                    held[kind].append((known, count))
                    if kind == STRING and not use.all():
                        other = np.unique(keys[~counted])
                        held[kind].append((other, np.zeros(len(other), np.int64)))
                    if sum(len(k) for k, _ in held[kind]) > BUFFERED_KEYS:
                        held[kind] = [summed(held[kind])]
                        if len(held[kind][0][0]) > BUFFERED_KEYS // 2:
                            yield from out(kind, held[kind])
                            held[kind] = []
        for kind, parts in held.items():
            if parts:
                yield from out(kind, parts)

    return run


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive multiples of a half, by Stirling's series beyond the table."""
    place = (2 * x).astype(np.int64)
    found = _LOG_GAMMAS[np.minimum(place, len(_LOG_GAMMAS) - 1)]
    large = np.flatnonzero(place >= len(_LOG_GAMMAS))
    if len(large):
        x = x[large]
        found[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + (1 - 1 / (30 * x**2)) / (12 * x)
    return found


def block_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def weigh_tree(keys: np.ndarray, counts: np.ndarray, depth: int, shortest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight the contexts of ``shortest`` to ``depth`` bytes that share their ``shortest`` most recent bytes.

    Returns, for each key and each of the eight decisions of its byte, the
    mixed probability; for each decision of the byte (1 to 255, a leading 1 and the
    bits decided) the logarithm of the weighted probability of all that
    followed the shared bytes; and how often each byte followed them.
    """
    byte = (keys & np.uint64(255)).astype(np.int64)
    mixed = np.empty((len(keys), 8))
    total = np.zeros(256)
    below: list[tuple[np.ndarray, np.ndarray]] = []
    for length in range(depth, shortest - 1, -1):
        context = keys >> np.uint64(8 * (depth - length) + 8)
        rows, where = np.unique(context << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
        rows, amounts = rows.astype(np.int64), np.bincount(where, counts, len(rows))
        here = []
        for level in range(8):
            # A context and the bits decided so far; rows in order keep equal ones together.
            place = rows >> (8 - level)
            new = np.concatenate([[True], place[1:] != place[:-1]])
            places, number = place[new], np.cumsum(new) - 1
            bit = (rows >> (7 - level)) & 1
            ones = np.bincount(number, amounts * bit, len(places))
            zeros = np.bincount(number, amounts * (1 - bit), len(places))
            own = block_log(zeros, ones)
            chance = (np.where(bit == 1, ones[number], zeros[number]) + 0.5) / (zeros[number] + ones[number] + 1)
            if not below:
                weighted, mixed[:, level] = own, chance[where]
            else:
                child_places, child_logs = below[level]
                parent = (child_places >> (8 + level) << level) | (child_places & ((1 << level) - 1))
                children = np.bincount(np.searchsorted(places, parent), child_logs, len(places))
                weighted = np.logaddexp(own, children) - math.log(2)
                share = np.exp(own - math.log(2) - weighted)[number]
                mixed[:, level] = (share * chance)[where] + (1 - share)[where] * mixed[:, level]
            here.append((places, weighted))
        below = here
    for level, (places, weighted) in enumerate(below):
        total[(1 << level) | (places & ((1 << level) - 1))] += weighted
    return mixed, total, np.bincount(byte, counts, 256)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as its bytes, which Spark stores in less space than an array."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The matrix that ``packed`` was given."""
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty((0, width), kind)
    first = int(np.frombuffer(offsets, np.int32)[column.offset])
    return np.frombuffer(data, kind, len(column) * width, first).reshape(-1, width)


def _summary(depth: int):
    """Map the keys of two most recent bytes to one row of sums for the most recent byte."""

    def run(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        _, total, following = weigh_tree(keys, table["count"].to_numpy(), depth, 2)
        sums = packed(np.concatenate([total, following])[None, :])
        return pa.table({"recent": pa.array([int(keys[0] >> np.uint64(8 * depth))]), "numbers": sums})

    return run


def join_trees(summaries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weight a context against its longer ones, given a row of sums (see ``weigh_tree``) for each of these.

    Returns the context's own share and its probability of a one, for each
    decision 1 to 255 of a byte, and its own two halves of a row of sums.
    """
    sums = np.reshape(summaries, (-1, 512))
    children, counts = sums[:, :256].sum(axis=0), sums[:, 256:].sum(axis=0)
    zeros, ones = np.zeros(256), np.zeros(256)
    for byte in range(256):
        for level in range(8):
            (ones if byte >> (7 - level) & 1 else zeros)[(256 | byte) >> (8 - level)] += counts[byte]
    own = block_log(zeros, ones)
    both = np.logaddexp(own, children)
    return np.exp(own - both), (ones + 0.5) / (zeros + ones + 1), both - math.log(2), counts


def root_mixture(summaries: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    """The root's share and its probability of a one, for each decision 1 to 255 of a byte."""
    return join_trees(np.array(summaries))[:2]


def _join(table: pa.Table) -> pa.Table:
    """Join the summaries of one most recent byte."""
    joined = join_trees(np.concatenate([unpacked(c, np.float64, 512) for c in table["numbers"].chunks]))
    return pa.table({"recent": table["recent"][:1], "numbers": pa.array([np.concatenate(joined)], pa.list_(pa.float64()))})


def string_values(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, count, value): the base-10 logarithm of the probability of each string's last byte.

    The trees are weighted twice, first for their sums and then for the values.
    Their eight numbers for each string would take several times the space of the counts.
    """
    trees = counts.groupBy(F.shiftrightunsigned("key", 8 * (depth - 1)).alias("recent"))
    summaries = trees.applyInArrow(_summary(depth), "recent long, numbers binary")
    joined = summaries.groupBy("recent").applyInArrow(_join, "recent long, numbers array<double>").collect()
    recent_share, recent_one = np.zeros((256, 256)), np.zeros((256, 256))
    for r in joined:
        recent_share[r["recent"]], recent_one[r["recent"]] = np.reshape(r["numbers"], (4, 256))[:2]
    share, one = root_mixture([r["numbers"][512:] for r in joined])

    def finish(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        mixed = weigh_tree(keys.view(np.uint64), table["count"].to_numpy(), depth, 2)[0]
        byte, recent = keys & 255, int(keys[0] >> (8 * depth))
        value = np.zeros(len(byte))
        for level in range(8):
            node, bit = (256 | byte) >> (8 - level), byte >> (7 - level) & 1
            chance = mixed[:, level]
            for own, ones in ((recent_share[recent][node], recent_one[recent][node]), (share[node], one[node])):
                chance = own * np.where(bit == 1, ones, 1 - ones) + (1 - own) * chance
            value += np.log10(chance)
        return pa.table({"key": table["key"], "count": table["count"], "value": pa.array(value.astype(np.float32))})

    return trees.applyInArrow(finish, "key long, count long, value float")


def _score(tables, depth: int):
    """Map texts to the sums over their frequent keys, and the lists of the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = tables.value
        for batch in batches:
            columns: dict[str, list] = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
            rest: dict[int, list[np.ndarray]] = {STRING: [], WORD: []}
            sizes: dict[int, list[np.ndarray]] = {STRING: [], WORD: []}
            for _, texts in text_pieces(batch["text"]):
                for kind, name, (keys, at) in (
                    (STRING, "score", byte_strings(texts, depth)),
                    (WORD, "base_score", word_hashes(texts)),
                ):
                    values, missing = found[kind].find(keys)
                    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
                    gone = np.concatenate([[0], np.cumsum(missing)])
                    columns[name].append(sums[at[1:]] - sums[at[:-1]])
                    rest[kind].append(keys[missing])
                    sizes[kind].append(gone[at[1:]] - gone[at[:-1]])
                columns["n_tokens"].append(np.diff(at) + 1)
                columns["n_known"].append(np.diff(at) - sizes[WORD][-1])
            lists = [
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(np.concatenate(sizes[k]))]).astype(np.int32), pa.array(np.concatenate(rest[k]).view(np.int64))
                )
                for k in (STRING, WORD)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *(pa.array(np.concatenate(c)) for c in columns.values()), *lists],
                names=["doc_id", "held_out", *columns, "strings", "words"],
            )

    return run


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, computed once and kept in compressed columns beside the session's checkpoints."""
    spark = table.sparkSession
    folder = f"{checkpoint_dir(spark)}/{name}-{run_id()}"
    table.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def score_texts(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held_out), learning from rows where held_out is false.

    ``score`` is the base-10 logarithm of the probability that the byte model
    gives the text and its end.  ``base_score`` is the same by single words with one
    added to every count, for comparison.
    """
    spark = docs.sparkSession
    counts = _stored(
        docs.select("text", "held_out")
        .mapInArrow(_count(depth), "kind int, key long, count long")
        .groupBy("kind", "key")
        .agg(F.sum("count").alias("count")),
        "string-counts",
    )
    trained = docs.where(~F.col("held_out")).count()
    words = counts.where(F.col("kind") == WORD).where("count > 0").select("key", "count")
    in_words, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, kinds = in_words + trained, distinct + (trained > 0)
    share = F.log10((F.col("count") + 1) / F.lit(float(tokens + kinds + 1)))
    words = words.withColumn("value", share)
    strings = _stored(string_values(counts.where(F.col("kind") == STRING).select("key", "count"), depth), "string-values")

    def lookup(rows: DataFrame, slots: int) -> FrequentKeys:
        found = rows.select("key", "value").toArrow()
        return FrequentKeys(found["key"].to_numpy().view(np.uint64), found["value"].to_numpy(), slots)

    frequent_strings, rare_strings = by_frequency(strings, 1 << (STRING_SLOTS - 1))
    frequent_words, rare_words = by_frequency(words, 1 << (WORD_SLOTS - 1))
    tables = spark.sparkContext.broadcast({STRING: lookup(frequent_strings, STRING_SLOTS), WORD: lookup(frequent_words, WORD_SLOTS)})
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "strings array<long>, words array<long>"
    )
    sums = _stored(
        docs.select("doc_id", "held_out", "text").mapInArrow(_score(tables, depth), schema).withColumn("row", F.monotonically_increasing_id()),
        "text-sums",
    )
    rest = sums.select("row", F.lit(STRING).alias("kind"), F.explode("strings").alias("key")).unionByName(
        sums.select("row", F.lit(WORD).alias("kind"), F.explode("words").alias("key"))
    )
    values = rare_strings.select(F.lit(STRING).alias("kind"), "key", "value").unionByName(
        rare_words.select(F.lit(WORD).alias("kind"), "key", "value")
    )
    word, known = F.col("kind") == WORD, F.col("value").isNotNull()
    never = -math.log10(tokens + kinds + 1)
    added = (
        rest.join(values, ["kind", "key"], "left")
        .groupBy("row")
        .agg(
            F.sum((word & known).cast("long")).alias("more_known"),
            F.sum(F.when(word, F.coalesce("value", F.lit(never)))).alias("more_base"),
            F.sum(F.when(~word, F.col("value"))).alias("more_score"),
        )
    )
    end = math.log10((trained + 1) / (tokens + kinds + 1))
    return sums.join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(trained > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0)) + end).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The byte model's score of every document; a seventh of them is held out of training."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(docs.withColumn("held_out", fold == 2))
