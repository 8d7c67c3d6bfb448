"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Labels say whether a document is toxic, not which of its words are.  Words and
word beginnings that are far more frequent in toxic documents than in others
become features.  In a toxic document the words with its strongest features
count as toxic tokens, all others as clean ones.  A two-state
conditional random field learns from windows around such tokens how much each
feature and each neighbouring state says.

A text is tagged by the forward-backward algorithm.  Words without any feature
all act alike, so a run of them is one power of the same two-by-two matrix, and
the time goes to the few words that matter.  The marginal probabilities of the toxic
state give the offending spans; their maximum and sum, calibrated on the
training documents, give the document's score.

Training uses at most MOST_DOCUMENTS labelled documents; scoring reads whole
texts.  Null and empty texts get the score of a text without toxic words.  Without
toxic training documents every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, read_input
from regiolab.llm.lookup import FewKeys
from regiolab.llm.words import PUNCTUATION, Texts, lower, mix, span_hasher, spans, text_pieces

#: Labelled documents to learn from, features to keep and windows to fit, at most.
MOST_DOCUMENTS = 12_000
MOST_FEATURES = 4_096
MOST_WINDOWS = 40_000
#: Word beginnings used as features, in bytes, beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
#: Words before and after a featured one in a training window.
REACH = 2


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature keys (one row per kind, 0 for none), word starts, ends, and each text's first word."""
    starts, ends, first = spans(texts, PUNCTUATION)
    hashed = span_hasher(lower(texts.data))
    rows = [hashed(starts, ends)]
    for length in BEGINNINGS:
        part = mix(hashed(starts, np.minimum(starts + length, ends)) + np.uint64(length))
        rows.append(np.where(ends - starts > length, part, np.uint64(0)))
    return np.stack(rows), starts, ends, first


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of the task each feature occurs."""
    seen: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for batch in batches:
        toxic = batch["toxic"].to_pylist()
        for at, texts in text_pieces(batch["text"]):
            keys, _, _, first = word_features(texts)
            for k in range(len(texts)):
                seen[toxic[at + k] == 1].append(np.unique(keys[:, first[k] : first[k + 1]]))
    for label, parts in seen.items():
        if parts:
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            keys, counts = keys[keys > 0], counts[keys > 0]
            none = np.zeros(len(keys), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(counts if label else none), pa.array(none if label else counts)],
                names=["key", "toxic", "other"],
            )


def choose_features(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and strengths of the features most typical of toxic documents.

    A feature must be so much more frequent there that chance would not make
    even one of all features look like it (a likelihood-ratio test).
    """
    totals = labelled.agg(F.sum((F.col("toxic") == 1).cast("long")), F.count(F.lit(1))).first()
    toxic, other = totals[0] or 0, totals[1] - (totals[0] or 0)
    if toxic == 0 or other == 0:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = labelled.select("toxic", "text").mapInArrow(_count_features, "key long, toxic long, other long")
    counts = cut_lineage(counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic > 1"))
    share = toxic / (toxic + other)
    both = F.col("toxic") + F.col("other")

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    strength = part(F.col("toxic"), both * share) + part(F.col("other"), both * (1 - share))
    chosen = (
        counts.where(F.col("toxic") > both * min(0.5, 2 * share))
        .withColumn("strength", strength)
        .where(F.col("strength") > F.lit(float(np.log(max(2, counts.count())))))
        .orderBy(F.desc("strength"), "key")
        .limit(MOST_FEATURES)
        .collect()
    )
    return np.array([r["key"] for r in chosen], np.int64).view(np.uint64), np.array([r["strength"] for r in chosen])


def _featured(table: FewKeys, texts: Texts):
    """Words with a feature: their numbers, feature numbers (-1 for none), and all words' starts, ends, firsts."""
    keys, starts, ends, first = word_features(texts)
    values, missing = table.find(keys)
    hits = np.flatnonzero(~missing.all(axis=0))
    return hits, np.where(missing[:, hits], -1, values[:, hits]).astype(np.int64).T, starts, ends, first


def _windows(table: FewKeys, strengths: np.ndarray):
    """Map labelled texts to windows of features and token labels around their featured words."""
    size, kinds = 2 * REACH + 1, len(BEGINNINGS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(strengths, 0.0)
        for batch in batches:
            toxic, windows = batch["toxic"].to_pylist(), []
            for at, texts in text_pieces(batch["text"]):
                hits, features, _, _, first = _featured(table, texts)
                for k in range(len(texts)):
                    a, b = np.searchsorted(hits, first[k : k + 2])
                    own = padded[features[a:b]].max(axis=1)
                    marked = (own >= own.max() / 2) if toxic[at + k] == 1 and b > a else np.zeros(b - a, bool)
                    for n in range(a, b):
                        window, labels = np.full((size, kinds), -1), np.zeros(size, np.int64)
                        for m in range(max(a, n - REACH), min(b, n + REACH + 1)):
                            place = hits[m] - hits[n] + REACH
                            if 0 <= place < size:
                                window[place], labels[place] = features[m], marked[m - a]
                        windows.append([*window.ravel().tolist(), *labels.tolist()])
                    windows.append([-1] * (size * kinds) + [0] * size)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.list_(pa.int64()))], names=["window"])

    return run


@dataclass
class Chain:
    """Weights of the field: each feature's, the toxic state's, and of entering, leaving and staying in it."""

    features: np.ndarray
    toxic: float = 0.0
    enter: float = 0.0
    leave: float = 0.0
    stay: float = 0.0

    def step(self, unary: float) -> np.ndarray:
        """Factors from each state to each state at a word of this unary score."""
        return np.exp(np.array([[0.0, self.enter + unary], [self.leave, self.stay + unary]]))

    def marginals(self, places: list[int], unary: list[float], length: int) -> np.ndarray:
        """Probability of the toxic state at the featured words of a text of ``length`` words."""
        plain = self.step(self.toxic)
        half, turn = np.trace(plain) / 2, np.sqrt((np.trace(plain) / 2) ** 2 - np.linalg.det(plain))
        large, small = half + turn, half - turn
        limit, rest = (plain - small * np.eye(2)) / (large - small), (plain - large * np.eye(2)) / (small - large)

        def run_of(count: int) -> np.ndarray:
            return limit + (small / large) ** count * rest

        gaps = np.diff([-1, *places, length]) - 1
        steps = [self.step(u) for u in unary]
        forward, state = [], np.array([1.0, 0.0])
        for gap, step in zip(gaps, steps):
            state = state @ run_of(gap) @ step
            state = state / state.sum()
            forward.append(state)
        out, state = np.zeros(len(places)), run_of(gaps[-1]) @ np.ones(2)
        for k in range(len(places) - 1, -1, -1):
            joint = forward[k] * state
            out[k] = joint[1] / joint.sum()
            state = run_of(gaps[k]) @ steps[k] @ state
            state = state / state.sum()
        return out


def fit_chain(features: np.ndarray, labels: np.ndarray, count: int, passes: int = 200, rate: float = 0.1) -> Chain:
    """Maximise the penalised likelihood of labelled windows (window, word, feature) by adaptive steps."""
    weights = np.zeros(count + 5)  # last: none, toxic, enter, leave, stay
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    rows, length = labels.shape
    before = np.concatenate([np.zeros((rows, 1), np.int64), labels[:, :-1]], axis=1)
    pairs = [np.mean((before == a) & (labels == b)) * length for a, b in ((0, 1), (1, 0), (1, 1))]
    features = np.where(features < 0, count, features)
    for turn in range(1, passes + 1):
        weights[count] = 0
        unary = weights[features].sum(axis=2) + weights[count + 1]
        jump = np.array([[0.0, weights[count + 2]], [weights[count + 3], weights[count + 4]]])
        steps = np.exp(jump[None, None] + unary[:, :, None, None] * np.array([0.0, 1.0]))
        forward, state = [], np.tile([1.0, 0.0], (rows, 1))
        for k in range(length):
            forward.append(state)
            state = np.einsum("ni,nij->nj", state, steps[:, k])
            state /= state.sum(axis=1, keepdims=True)
        expected, back = np.empty((rows, length, 2, 2)), np.ones((rows, 2))
        for k in range(length - 1, -1, -1):
            joint = forward[k][:, :, None] * steps[:, k] * back[:, None]
            expected[:, k] = joint / joint.sum(axis=(1, 2), keepdims=True)
            back = np.einsum("nij,nj->ni", steps[:, k], back)
            back /= back.sum(axis=1, keepdims=True)
        miss = (labels - expected[..., 1].sum(axis=2)) / rows
        gradient = np.zeros_like(weights)
        gradient[: count + 1] = np.bincount(features.ravel(), np.repeat(miss.ravel(), features.shape[2]), count + 1)
        gradient[count + 1] = miss.sum()
        sums = expected.sum(axis=(0, 1)) / rows
        gradient[count + 2 :] = np.array(pairs) - [sums[0, 1], sums[1, 0], sums[1, 1]]
        gradient -= 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Chain(weights[:count], *map(float, weights[count + 1 :]))


def _tag(table: FewKeys, chain: Chain):
    """Map texts to the largest and summed toxic probability, and the spans where it is at least one half."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(chain.features, 0.0)
        for batch in batches:
            most, total, found = [], [], []
            for _, texts in text_pieces(batch["text"]):
                hits, features, starts, ends, first = _featured(table, texts)
                unary = padded[features].sum(axis=1) + chain.toxic
                bounds = np.searchsorted(hits, first)
                for k in range(len(texts)):
                    a, b = bounds[k], bounds[k + 1]
                    if a == b:
                        most.append(0.0)
                        total.append(0.0)
                        found.append([])
                        continue
                    chances = chain.marginals((hits[a:b] - first[k]).tolist(), unary[a:b].tolist(), int(first[k + 1] - first[k]))
                    most.append(float(chances.max()))
                    total.append(float(chances.sum()))
                    text = texts.data[texts.bounds[k] : texts.bounds[k + 1]]
                    letters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
                    found.append([
                        {"start": letters[starts[w] - texts.bounds[k]], "end": letters[ends[w] - texts.bounds[k]], "probability": p}
                        for w, p in zip(hits[a:b], chances) if p >= 0.5
                    ])
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(most, pa.float64()), pa.array(total, pa.float64()), pa.array(found, kind)],
                names=[*rest.schema.names, "most", "total", "spans"],
            )

    return run


def calibrate(most: np.ndarray, total: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression of the label on 1, the largest and the log of the summed probability."""
    inputs = np.stack([np.ones(len(most)), most, np.log1p(total)], axis=1)
    weights, penalty = np.zeros(3), np.diag([1e-6, 0.1, 0.1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - penalty @ weights
        weights = weights + np.linalg.solve((inputs.T * (chance * (1 - chance) + 1e-9)) @ inputs + penalty, slope)
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, score from 0 to 1 and toxic ``spans`` (start, end, probability).

    ``labelled`` holds text and toxic (0 or 1).  Positions count code points, the end exclusive.
    """
    labelled = cut_lineage(labelled.where("toxic is not null").select("toxic", "text"))
    keys, strengths = choose_features(labelled)
    if len(keys) == 0:
        spans_ = F.array().cast("array<struct<start: long, end: long, probability: double>>")
        return docs.select("doc_id", F.lit(0.0).alias("score"), spans_.alias("spans"))
    table = FewKeys(keys, np.arange(len(keys)))
    windows = labelled.mapInArrow(_windows(table, strengths), "window array<long>")
    rows = np.array([r["window"] for r in windows.orderBy(F.xxhash64("window")).limit(MOST_WINDOWS).collect()])
    size = 2 * REACH + 1
    chain = fit_chain(rows[:, :-size].reshape(len(rows), size, -1), rows[:, -size:], len(keys))
    schema = "most double, total double, spans array<struct<start: long, end: long, probability: double>>"
    known = labelled.mapInArrow(_tag(table, chain), f"toxic int, {schema}").select("toxic", "most", "total").toPandas()
    level, highest, summed = calibrate(known["most"].to_numpy(), known["total"].to_numpy(), known["toxic"].to_numpy()).tolist()
    tagged = docs.select("doc_id", "text").mapInArrow(_tag(table, chain), f"doc_id long, {schema}")
    return tagged.select(
        "doc_id", (1 / (1 + F.exp(-(level + highest * F.col("most") + summed * F.log1p("total"))))).alias("score"), "spans"
    )


def fifth(doc_id: str = "doc_id") -> Column:
    """One of five folds of the documents, by a checksum of their id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; labels of a fifth of the documents are held out of training."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_input(spark, data_dir, "labels").where((fifth() != 0) & F.col("toxic").isNotNull())
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(MOST_DOCUMENTS)
    labelled = docs.join(F.broadcast(known), "doc_id").dropDuplicates(["text"])
    return score_toxicity(docs, labelled).select(
        "doc_id", (fifth() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
