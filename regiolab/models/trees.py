"""Decision trees, forests and boosted trees, grown for many settings at once.

Features are put into bins, and a tree grows level by level from one histogram
of counts and target sums per node, feature and bin.  A search needs hundreds of
ensembles on the same rows.  How they share Spark jobs follows from the rows:

* Up to ROWS_IN_TASK rows are sent to every task, and each task grows whole
  ensembles on them, so a search of any size is one job.
* More rows stay where they are.  One pass adds up the histograms that all
  ensembles of a wave ask for next, and the driver, which sees only these sums,
  splits the nodes.

Both ways run the same ``growth``.  Bootstrap and subsampling draw from a hash of
the row, so neither order nor partitioning of rows changes a tree; rows that
agree in all features and the label are drawn together.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolab.config import cut_lineage
from regiolab.models.batch import ROWS_IN_TASK, matrix, row_sums, score_from_sums, slim

BINS = 32
#: Ensembles that share the passes over a larger training set; bounds the histograms on the driver.
WAVE = 16
#: Chance that a row is drawn at most 0, 1, ... times into a bootstrap sample.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class TreeFit:
    """One ensemble; ``classes`` is 0 for regression.

    A ``rate`` above 0 boosts by gradients (two classes or regression).
    ``reweigh`` boosts by weights: SAMME for classes (Zhu et al. 2009), else
    AdaBoost.R2 (Drucker 1997) with a linear, square or exponential loss.
    Rows of ``fold`` are left out of training.
    """

    classes: int = 0
    trees: int = 1
    depth: int = 5
    min_split: int = 2
    min_leaf: int = 1
    min_gain: float = 0.0
    features: str = "all"
    criterion: str = "gini"
    bootstrap: bool = False
    rate: float = 0.0
    subsample: float = 1.0
    reweigh: str = ""
    seed: int = 42
    fold: int = -1

    def tried(self, width: int) -> int:
        """Features among which each node chooses."""
        some = {"all": width, "sqrt": math.sqrt(width), "log2": math.log2(width), "onethird": width / 3}[self.features]
        return min(width, max(1, math.ceil(some)))


@dataclass
class Tree:
    """Nodes in level order: the feature that splits (-1: leaf), the highest value that goes left, left child, value.

    ``vote`` and ``scale`` serve boosting by weights: the tree's say, and the largest error it makes.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    levels: int = 0
    vote: float = 1.0
    scale: float = 1.0

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The node that each row ends in."""
        node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(self.levels):
            feature = self.feature[node]
            right = ~(x[rows, feature] <= self.cut[node])
            node = np.where(feature >= 0, self.left[node] + right, node)
        return node

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.value[self.leaves(x)]


def shortfall(fit: TreeFit, tree: Tree, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How wrong a tree is on each row, from 0 to 1."""
    if fit.classes:
        return (tree.predict(x).argmax(axis=1) != y).astype(float)
    share = np.abs(tree.predict(x)[:, 0] - y) / tree.scale
    return {"linear": share, "square": share**2, "exponential": 1 - np.exp(-share)}[fit.reweigh]


class Rows:
    """Binned rows with what the trees that they have already met add up to: a margin, or the log of a weight."""

    def __init__(self, x: np.ndarray, y: np.ndarray, draw: np.ndarray):
        self.x, self.y, self.draw = x, y, draw
        self.met, self.margin = 0, np.zeros(len(y))

    def chance(self, seed: int) -> np.ndarray:
        """A number from 0 to 1 for each row, by hash."""
        z = self.draw.view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % (1 << 64))
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (z ^ (z >> np.uint64(31))) / 2.0**64

    def inputs(self, fit: TreeFit, earlier: list[Tree]) -> np.ndarray:
        """For the next tree, each row's count, weight and weighted targets."""
        seed, n = fit.seed * 1000 + len(earlier), len(self.y)
        count = np.ones(n)
        if fit.reweigh:
            for tree in earlier[self.met :]:
                wrong = shortfall(fit, tree, self.x, self.y)
                self.margin += tree.vote * (wrong if fit.classes else wrong - 1)
            self.met = len(earlier)
            weight = np.exp(self.margin)
            targets = np.eye(fit.classes)[self.y.astype(np.int64)] if fit.classes else self.y[:, None]
            return np.column_stack([count, weight, targets * weight[:, None]])
        if fit.bootstrap:
            count = np.searchsorted(DRAWN_AT_MOST, self.chance(seed)).astype(float)
        elif fit.subsample < 1:
            count = (self.chance(seed) < fit.subsample).astype(float)
        if not fit.rate:
            targets = np.eye(fit.classes)[self.y.astype(np.int64)] if fit.classes else self.y[:, None]
            return np.column_stack([count, count, targets * count[:, None]])
        for k in range(self.met, len(earlier)):
            self.margin += (fit.rate if k else 1.0) * earlier[k].predict(self.x)[:, 0]
        self.met = len(earlier)
        if not fit.classes:
            return np.column_stack([count, count, (self.y - self.margin) * count])
        chance = 1 / (1 + np.exp(-np.clip(self.margin, -30, 30)))
        return np.column_stack([count, np.maximum(chance * (1 - chance), 1e-6) * count, (self.y - chance) * count])


#: What a growing ensemble asks for: its finished trees, the present one and the first node of its last level.
#: In place of that node, LARGEST asks for the largest error of the present tree, WRONG for the weight it gets wrong.
Question = tuple[list[Tree], Tree, int]
LARGEST, WRONG = -1, -2


def answer(rows: Rows, fit: TreeFit, question: Question) -> np.ndarray:
    """Sums of ``Rows.inputs`` by node of the last level, feature and bin, or the error that is asked for."""
    earlier, tree, first = question
    if first == LARGEST:
        return np.abs(tree.predict(rows.x)[:, 0] - rows.y).max(initial=0.0, keepdims=True)
    if first == WRONG:
        weight = rows.inputs(fit, earlier)[:, 1]
        return np.array([weight.sum(), (weight * shortfall(fit, tree, rows.x, rows.y)).sum()])
    inputs, node = rows.inputs(fit, earlier), tree.leaves(rows.x) - first
    own = (node >= 0) & (inputs[:, 0] > 0)
    inputs, start, x = inputs[own], node[own] * BINS, rows.x[own]
    nodes = len(tree.feature) - first
    sums = np.empty((nodes, x.shape[1], BINS, inputs.shape[1]))
    for f in range(x.shape[1]):
        for k in range(inputs.shape[1]):
            sums[:, f, :, k] = np.bincount(start + x[:, f], inputs[:, k], nodes * BINS).reshape(nodes, BINS)
    return sums


def purity(sums: np.ndarray, criterion: str) -> np.ndarray:
    """What a split should increase: the weight times how much the targets in a node agree."""
    weight, targets = np.maximum(sums[..., 1], 1e-12), sums[..., 2:]
    if criterion == "entropy":
        return (targets * np.log2(np.maximum(targets, 1e-12) / weight[..., None])).sum(axis=-1)
    return (targets**2).sum(axis=-1) / weight


def best_splits(sums: np.ndarray, fit: TreeFit, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node whether it splits, by which feature, after which bin, and the sums that go left."""
    nodes, width = sums.shape[:2]
    total = sums[:, 0].sum(axis=1)
    left = sums.cumsum(axis=2)[:, :, :-1]
    right = total[:, None, None] - left
    open_ = (left[..., 0] >= max(fit.min_leaf, 1)) & (right[..., 0] >= max(fit.min_leaf, 1))
    tried = fit.tried(width)
    if tried < width:
        open_ &= (rng.random((nodes, width)).argsort(axis=1).argsort(axis=1) < tried)[:, :, None]
    gain = purity(left, fit.criterion) + purity(right, fit.criterion) - purity(total, fit.criterion)[:, None, None]
    gain = np.where(open_, gain, -np.inf).reshape(nodes, -1)
    best, every = gain.argmax(axis=1), np.arange(nodes)
    enough = gain[every, best] > np.maximum(fit.min_gain, 1e-9) * total[:, 1]
    feature, after = np.divmod(best, BINS - 1)
    return enough & (total[:, 0] >= fit.min_split), feature, after, left[every, feature, after]


def growth(fit: TreeFit) -> Generator[Question, np.ndarray, list[Tree]]:
    """Grow the trees of ``fit``: yields what to add up over the rows, is sent the histogram, returns the trees."""
    trees: list[Tree] = []
    for number in range(fit.trees):
        tree = Tree(np.array([-1]), np.zeros(1), np.zeros(1, np.int64), np.zeros((1, 1)))
        first = 0
        for level in range(fit.depth):
            sums = yield trees, tree, first
            total = sums[:, 0].sum(axis=1)
            if level == 0:
                tree.value = _value(total)
            splits, feature, after, left = best_splits(sums, fit, np.random.default_rng([fit.seed, number, level]))
            if not splits.any():
                break
            parents, end = first + np.flatnonzero(splits), len(tree.feature)
            tree.feature[parents], tree.cut[parents] = feature[splits], after[splits]
            tree.left[parents] = end + 2 * np.arange(len(parents))
            children = np.stack([left[splits], total[splits] - left[splits]], axis=1).reshape(2 * len(parents), -1)
            tree = Tree(
                np.append(tree.feature, np.full(len(children), -1)),
                np.append(tree.cut, np.zeros(len(children))),
                np.append(tree.left, np.zeros(len(children), np.int64)),
                np.concatenate([tree.value, _value(children)]),
                level + 1,
            )
            first = end
        if not fit.reweigh:
            trees.append(tree)
            continue
        useful, last = yield from weigh(fit, trees, tree)
        if useful or not trees:
            trees.append(tree)
        if last:
            break
    return trees


def weigh(fit: TreeFit, earlier: list[Tree], tree: Tree) -> Generator[Question, np.ndarray, tuple[bool, bool]]:
    """Give a tree its vote; returns whether it beats chance, and whether boosting ends with it."""
    if not fit.classes:
        tree.scale = float((yield earlier, tree, LARGEST)[0]) or 1.0
    total, wrong = yield earlier, tree, WRONG
    error, chance = wrong / max(total, 1e-300), 1 - 1 / fit.classes if fit.classes else 0.5
    if error >= chance:
        return False, True
    odds = max(error, 1e-10) / (1 - error)
    tree.vote = math.log(1 / odds) + (math.log(fit.classes - 1) if fit.classes else 0.0)
    return True, error <= 1e-10


def _value(sums: np.ndarray) -> np.ndarray:
    return sums[:, 2:] / np.maximum(sums[:, 1:2], 1e-12)


def margins(fit: TreeFit, trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """What the first 1, 2, ... trees of a boosted ensemble add up to on each row."""
    steps = np.where(np.arange(len(trees)) > 0, fit.rate, 1.0)
    return np.cumsum(np.column_stack([tree.predict(x)[:, 0] for tree in trees]) * steps, axis=1)


def predict(fit: TreeFit, trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """The class or number that the ensemble gives each row."""
    if fit.rate:
        margin = margins(fit, trees, x)[:, -1]
        return (margin > 0).astype(float) if fit.classes else margin
    if fit.reweigh:
        votes = np.array([tree.vote for tree in trees])
        if fit.classes:
            return sum(v * np.eye(fit.classes)[t.predict(x).argmax(axis=1)] for v, t in zip(votes, trees)).argmax(axis=1).astype(float)
        found = np.column_stack([tree.predict(x)[:, 0] for tree in trees])
        order = found.argsort(axis=1, kind="stable")
        middle = (votes[order].cumsum(axis=1) >= votes.sum() / 2).argmax(axis=1)
        return found[np.arange(len(x)), order[np.arange(len(x)), middle]]
    mean = sum(tree.predict(x) for tree in trees) / len(trees)
    return mean.argmax(axis=1).astype(float) if fit.classes else mean[:, 0]


def outcome(fit: TreeFit, trees: list[Tree], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The sums from which ``score_from_sums`` takes accuracy or R2."""
    found = predict(fit, trees, x)
    return np.array([len(y), (found == y).sum(), ((y - found) ** 2).sum(), y.sum(), (y**2).sum()], dtype=float)


def bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """Up to BINS - 1 values of each feature that lie at equal shares of the rows."""
    first = rows.select(F.size("x")).first()
    if first is None:
        raise ValueError("cannot grow trees on no rows")
    columns = rows.select(*(F.col("x")[k].alias(f"x{k}") for k in range(first[0])))
    shares = [k / BINS for k in range(1, BINS)]
    return [np.unique(e) for e in columns.approxQuantile(columns.columns, shares, 0.1 / BINS)]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)])


def _unpack(batch: pa.RecordBatch | pa.Table, edges: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    x = batch["x"].combine_chunks() if isinstance(batch, pa.Table) else batch["x"]
    return binned(matrix(x), edges), *(batch[c].to_numpy() for c in ("y", "fold", "draw"))


def _grow_in_tasks(rows: DataFrame, edges: list[np.ndarray], fits: list[TreeFit], use: Callable) -> Iterator:
    """Send all rows to every task; each grows whole ensembles and returns JSON of what ``use`` makes of them."""
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast(_unpack(rows.toArrow(), edges))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y, fold, draw = sent.value
        for batch in batches:
            found = []
            for k in batch["id"].to_pylist():
                own = fold != fits[k].fold
                part, steps = Rows(x[own], y[own], draw[own]), growth(fits[k])
                question = next(steps)
                while True:
                    try:
                        question = steps.send(answer(part, fits[k], question))
                    except StopIteration as done:
                        found.append(json.dumps(use(fits[k], done.value, x[~own], y[~own])))
                        break
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.string())], names=["id", "found"])

    tasks = spark.range(0, len(fits), 1, len(fits)).mapInArrow(run, "id long, found string")
    found = {r["id"]: json.loads(r["found"]) for r in tasks.collect()}
    return iter([found[k] for k in range(len(fits))])


def _grow_in_passes(rows: DataFrame, edges: list[np.ndarray], fits: list[TreeFit]) -> list[list[Tree]]:
    """Grow all ensembles from sums over rows that stay in their partitions."""
    width = len(edges)
    steps = {k: growth(fit) for k, fit in enumerate(fits)}
    questions = {k: next(s) for k, s in steps.items()}
    grown: dict[int, list[Tree]] = {}
    while questions:

        def answers(asked: dict[int, Question]):
            def run(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
                x, y, fold, draw = _unpack(batch, edges)
                for k, question in asked.items():
                    own = fold != fits[k].fold
                    yield k, answer(Rows(x[own], y[own], draw[own]), fits[k], question).ravel()

            return run

        highest = {k: q for k, q in questions.items() if q[2] == LARGEST}
        summed = {k: q for k, q in questions.items() if k not in highest}
        found = row_sums(rows, answers(summed)) if summed else {}
        if highest:
            found |= row_sums(rows, answers(highest), largest=True)
        following = {}
        for k, (_, tree, first) in questions.items():
            try:
                shape = (len(tree.feature) - first, width, BINS, -1) if first >= 0 else -1
                following[k] = steps[k].send(found[k].reshape(shape))
            except StopIteration as done:
                grown[k] = done.value
        questions = following
    return [grown[k] for k in range(len(fits))]


def prepared(rows: DataFrame, features: str, label: str) -> DataFrame:
    """The stored columns that growing reads: x, y, fold and draw, a hash of x and y."""
    return cut_lineage(slim(rows, features, label).withColumn("draw", F.xxhash64("x", "y")))


def held_out(rows: DataFrame, fits: list[TreeFit], in_task: int = ROWS_IN_TASK) -> list[float]:
    """Accuracy or R2 of each ensemble on the fold it leaves out; nan where that is empty."""
    edges = bin_edges(rows)
    if rows.count() <= in_task:
        sums = list(_grow_in_tasks(rows, edges, fits, lambda fit, trees, x, y: outcome(fit, trees, x, y).tolist()))
    else:
        sums = []
        for k in range(0, len(fits), WAVE):
            wave = fits[k : k + WAVE]
            grown = _grow_in_passes(rows, edges, wave)

            def outcomes(batch: pa.RecordBatch, wave=wave, grown=grown) -> Iterator[tuple[int, np.ndarray]]:
                x, y, fold, _ = _unpack(batch, edges)
                for j, fit in enumerate(wave):
                    yield j, outcome(fit, grown[j], x[fold == fit.fold], y[fold == fit.fold])

            found = row_sums(rows, outcomes)
            sums += [found[j] for j in range(len(wave))]
    return [score_from_sums(*s, fit.classes > 0) if s[0] else float("nan") for s, fit in zip(sums, fits, strict=True)]


def grow(rows: DataFrame, fit: TreeFit, in_task: int = ROWS_IN_TASK) -> list[Tree]:
    """The trees of one ensemble, with cuts in the features' own units."""
    edges = bin_edges(rows)
    if rows.count() <= in_task:
        trees = from_lists(next(_grow_in_tasks(rows, edges, [fit], lambda fit, trees, x, y: as_lists(trees))))
    else:
        trees = _grow_in_passes(rows, edges, [fit])[0]
    for tree in trees:
        inner = np.flatnonzero(tree.feature >= 0)
        tree.cut[inner] = [edges[f][int(c)] for f, c in zip(tree.feature[inner], tree.cut[inner], strict=True)]
    return trees


def as_lists(trees: list[Tree]) -> list[dict]:
    """Trees as plain lists, to be stored as JSON."""
    return [{k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in vars(tree).items()} for tree in trees]


def from_lists(stated: list[dict]) -> list[Tree]:
    return [Tree(**{k: np.array(v) if isinstance(v, list) else v for k, v in tree.items()}) for tree in stated]


class TreeEnsemble(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """A tree, forest or boosted ensemble; ``config`` is JSON of the fields of ``TreeFit``.

    Classes are numbered from 0.
    """

    config = Param(Params._dummy(), "config", "JSON of the ensemble's settings", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", config="{}")
        self._set(**self._input_kwargs)

    def settings(self) -> TreeFit:
        return TreeFit(**json.loads(self.getOrDefault(self.config)))

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel:
        trees = grow(prepared(dataset, self.getFeaturesCol(), self.getLabelCol()), self.settings())
        return TreeEnsembleModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
            config=self.getOrDefault(self.config), trees=json.dumps(as_lists(trees)),
        )

    @staticmethod
    def scores_together(ensembles: list[TreeEnsemble], sample: DataFrame, folds: int) -> list[list[float]]:
        """Each ensemble's score on every fold of ``sample`` after growing without it."""
        one = ensembles[0]
        fits = [replace(e.settings(), fold=k) for e in ensembles for k in range(folds)]
        scores = held_out(prepared(sample, one.getFeaturesCol(), one.getLabelCol()), fits)
        return [scores[k : k + folds] for k in range(0, len(scores), folds)]


class TreeEnsembleModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts one Arrow batch at a time."""

    config = Param(Params._dummy(), "config", "JSON of the ensemble's settings", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "JSON of the trees", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", config="{}", trees="[]"):
        super().__init__()
        self._set(**self._input_kwargs)

    def learned(self) -> tuple[TreeFit, list[Tree]]:
        return TreeFit(**json.loads(self.getOrDefault(self.config))), from_lists(json.loads(self.getOrDefault(self.trees)))

    def margins(self) -> Column:
        """For a boosted ensemble, the array of what its first 1, 2, ... trees add up to."""
        fit, trees = self.learned()

        @F.arrow_udf("array<double>")
        def summed(x: pa.Array) -> pa.Array:
            found = margins(fit, trees, matrix(x)) if len(x) else np.zeros((0, len(trees)))
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(trees), pa.array(found.ravel()))

        return summed(vector_to_array(F.col(self.getFeaturesCol())))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fit, trees = self.learned()

        @F.arrow_udf("double")
        def predicted(x: pa.Array) -> pa.Array:
            return pa.array(predict(fit, trees, matrix(x)) if len(x) else [], pa.float64())

        return dataset.withColumn(self.getPredictionCol(), predicted(vector_to_array(F.col(self.getFeaturesCol()))))
