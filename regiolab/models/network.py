"""Dense softmax networks.

``train`` fits one network and keeps the state of its optimiser between epochs.
Each epoch is one pass over the training rows: every partition goes through its
rows in small batches from the shared weights, and the resulting weights and
Adam moments (Kingma and Ba 2015) are averaged by rows.  The same pass measures
the loss of the weights it started from.

``DenseNetwork`` fits by full passes, all networks of a search together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolab.config import cut_lineage
from regiolab.models.batch import Steps, finish_all, matrix, row_sums, slim

BATCH_ROWS = 32
RATE, MEAN_DECAY, SQUARE_DECAY = 0.01, 0.9, 0.999
#: Earlier steps from which L-BFGS knows the curvature, and the share of the loss that counts as no improvement.
REMEMBERED, TOLERANCE = 10, 1e-6


def shapes(layers: list[int]) -> list[tuple[int, int]]:
    """Rows and columns of each layer's weights; the last row is the bias."""
    return [(a + 1, b) for a, b in zip(layers, layers[1:])]


def unpacked(weights: np.ndarray, layers: list[int]) -> list[np.ndarray]:
    """The weight matrices behind one flat array."""
    ends = np.cumsum([a * b for a, b in shapes(layers)])[:-1]
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends), shapes(layers))]


def initial_weights(layers: list[int], seed: int) -> np.ndarray:
    """Small random weights, biases 0."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(size=(a, b)) * np.sqrt(2 / (a + b)) for a, b in shapes(layers)]
    for part in parts:
        part[-1] = 0
    return np.concatenate([part.ravel() for part in parts])


def forward(weights: np.ndarray, layers: list[int], x: np.ndarray) -> list[np.ndarray]:
    """The output of every layer, sigmoid in between and softmax at the end."""
    outputs = [x]
    matrices = unpacked(weights, layers)
    for k, w in enumerate(matrices, 1):
        z = outputs[-1] @ w[:-1] + w[-1]
        if k < len(matrices):
            outputs.append(1 / (1 + np.exp(-np.clip(z, -500, 500))))
        else:
            z = np.exp(z - z.max(axis=1, keepdims=True))
            outputs.append(z / z.sum(axis=1, keepdims=True))
    return outputs


def loss_and_slope(weights: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean log loss and its slope; ``y`` numbers the classes from 0."""
    outputs = forward(weights, layers, x)
    back = outputs[-1].copy()
    loss = -np.log(np.maximum(back[np.arange(len(y)), y], 1e-300)).mean()
    back[np.arange(len(y)), y] -= 1
    back /= len(y)
    slopes = []
    for k, w in reversed(list(enumerate(unpacked(weights, layers)))):
        slopes.append(np.concatenate([outputs[k].T @ back, back.sum(axis=0, keepdims=True)]).ravel())
        back = (back @ w[:-1].T) * outputs[k] * (1 - outputs[k])
    return float(loss), np.concatenate(slopes[::-1])


def gradient(weights: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The slope of the mean log loss; ``y`` numbers the classes from 0."""
    return loss_and_slope(weights, layers, x, y)[1]


def one_epoch(state: np.ndarray, steps: int, layers: list[int], x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Weights, means and squares after all rows in batches of random order."""
    weights, mean, square = state
    order = rng.permutation(len(x))
    for first in range(0, len(x), BATCH_ROWS):
        own, steps = order[first : first + BATCH_ROWS], steps + 1
        slope = gradient(weights, layers, x[own], y[own])
        mean = MEAN_DECAY * mean + (1 - MEAN_DECAY) * slope
        square = SQUARE_DECAY * square + (1 - SQUARE_DECAY) * slope**2
        step = (mean / (1 - MEAN_DECAY**steps)) / (np.sqrt(square / (1 - SQUARE_DECAY**steps)) + 1e-8)
        weights = weights - RATE * step
    return np.stack([weights, mean, square])


def train(rows: DataFrame, layers: list[int], epochs: int, seed: int) -> tuple[np.ndarray, list[tuple[float | None, float | None]]]:
    """Final weights, and the mean log loss on training and validation rows after every epoch.

    ``rows`` (x, y, part) in a fixed order and partitioning; only the part
    ``train`` is learned from, ``val`` is measured.
    """
    start = initial_weights(layers, seed)
    state, curve, steps = np.stack([start, start * 0, start * 0]), [], 0
    for epoch in range(epochs + 1):

        def sums(batch: pa.RecordBatch, state=state, steps=steps, epoch=epoch) -> Iterator[tuple[int, np.ndarray]]:
            x, y, part = matrix(batch["x"]), batch["y"].to_numpy(), np.array(batch["part"].to_pylist())
            loss = -np.log(np.maximum(forward(state[0], layers, x)[-1][np.arange(len(y)), y], 1e-12))
            for key, name in enumerate(("train", "val")):
                yield key, np.array([(part == name).sum(), loss[part == name].sum()])
            own = part == "train"
            if epoch < epochs and own.any():
                moved = one_epoch(state, steps, layers, x[own], y[own], np.random.default_rng([seed, epoch]))
                yield 2, np.append(own.sum() * moved.ravel(), [own.sum(), 1])

        found = row_sums(rows, sums)
        if epoch:
            curve.append(tuple(float(found[k][1] / found[k][0]) if k in found and found[k][0] else None for k in (0, 1)))
        if 2 in found:
            total, parts = found[2][-2:]
            state = (found[2][:-2] / total).reshape(3, -1)
            steps += int(np.ceil(total / parts / BATCH_ROWS))
    return state[0], curve


class DenseNetworkModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probabilities``, in class order, and ``prediction``, the likeliest class."""

    network = Param(Params._dummy(), "network", "JSON of layers, weights and classes", TypeConverters.toString)

    def __init__(self, network: str = "{}"):
        super().__init__()
        self._set(network=network, featuresCol="features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stored = json.loads(self.getOrDefault(self.network))
        layers, weights = stored["layers"], np.array(stored["weights"])

        @F.arrow_udf("array<double>")
        def chances(x: pa.Array) -> pa.Array:
            found = forward(weights, layers, matrix(x))[-1]
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))

        scored = dataset.withColumn("probabilities", chances(vector_to_array(F.col(self.getFeaturesCol()))))
        classes = F.array(*[F.lit(c) for c in stored["classes"]])
        likeliest = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
        return scored.withColumn("prediction", F.element_at(classes, likeliest))


@dataclass(frozen=True)
class NetworkFit:
    """One network: its layers, features and classes included, how it is fitted, and the fold that it leaves out."""

    layers: list[int]
    solver: str = "l-bfgs"
    max_iter: int = 100
    step: float = 0.03
    seed: int = 42
    fold: int = -1

    def sums(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, fold: np.ndarray, part: np.ndarray) -> np.ndarray | None:
        """Number of rows, log loss and its slope."""
        own = fold != self.fold
        if not own.any():
            return None
        loss, slope = loss_and_slope(weights, self.layers, x[own], y[own].astype(np.int64))
        return np.concatenate([[1.0, loss], slope]) * own.sum()

    def steps(self) -> Steps:
        start = initial_weights(self.layers, self.seed)
        return self._straight_down(start) if self.solver == "gd" else self._quasi_newton(start)

    def _straight_down(self, weights: np.ndarray) -> Steps:
        for _ in range(self.max_iter):
            found = yield weights
            if found is None:
                break
            move = self.step * found[2:] / found[0]
            weights = weights - move
            if np.linalg.norm(move) < TOLERANCE * max(np.linalg.norm(weights), 1):
                break
        return weights

    def _quasi_newton(self, weights: np.ndarray) -> Steps:
        """L-BFGS (Liu and Nocedal 1989); a step is halved until the loss falls enough."""
        found = yield weights
        if found is None:
            return weights
        loss, slope, known = found[1] / found[0], found[2:] / found[0], []
        for _ in range(self.max_iter):
            direction, shares = -slope, []
            for moved, bent in reversed(known):
                shares.append(moved @ direction / (moved @ bent))
                direction = direction - shares[-1] * bent
            if known:
                moved, bent = known[-1]
                direction = direction * (moved @ bent) / (bent @ bent)
            for (moved, bent), share in zip(known, reversed(shares)):
                direction = direction + (share - bent @ direction / (moved @ bent)) * moved
            size = 1.0 if known else 1 / max(np.linalg.norm(slope), 1.0)
            while True:
                found = yield weights + size * direction
                lower = found[1] / found[0]
                if lower <= loss + 1e-4 * size * (slope @ direction):
                    break
                size /= 2
                if size < 1e-9:
                    return weights
            moved, bent = size * direction, found[2:] / found[0] - slope
            if moved @ bent > 1e-12:
                known = [*known, (moved, bent)][-REMEMBERED:]
            done = loss - lower <= TOLERANCE * max(abs(loss), 1e-9)
            weights, loss, slope = weights + moved, lower, slope + bent
            if done:
                break
        return weights


class DenseNetwork(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """A network with sigmoid hidden layers; ``config`` is JSON of the fields of ``NetworkFit``.

    Classes are numbered from 0.
    """

    config = Param(Params._dummy(), "config", "JSON of the network's settings", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", config="{}")
        self._set(**self._input_kwargs)

    def settings(self) -> NetworkFit:
        return NetworkFit(**json.loads(self.getOrDefault(self.config)))

    @staticmethod
    def learned(rows: DataFrame, fits: list[NetworkFit]) -> list[np.ndarray]:
        """The final weights of every network, which may differ in size."""
        return finish_all(rows, len(fits), lambda k: fits[k].steps(), lambda k, *data: fits[k].sums(*data))

    def _fit(self, dataset: DataFrame) -> DenseNetworkModel:
        fit = self.settings()
        weights = self.learned(cut_lineage(slim(dataset, self.getFeaturesCol(), self.getLabelCol())), [fit])[0]
        classes = [float(k) for k in range(fit.layers[-1])]
        return DenseNetworkModel(json.dumps({"layers": fit.layers, "weights": weights.tolist(), "classes": classes}))

    @staticmethod
    def scores_together(networks: list[DenseNetwork], sample: DataFrame, folds: int) -> list[list[float]]:
        """Each network's accuracy on every fold of ``sample`` after a fit without it."""
        one = networks[0]
        rows = cut_lineage(slim(sample, one.getFeaturesCol(), one.getLabelCol()))
        fits = [replace(n.settings(), fold=k) for n in networks for k in range(folds)]
        weights = DenseNetwork.learned(rows, fits)

        def hits(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            x, y, fold = matrix(batch["x"]), batch["y"].to_numpy(), batch["fold"].to_numpy()
            for k, fit in enumerate(fits):
                own = fold == fit.fold
                if own.any():
                    yield k, np.array([own.sum(), (forward(weights[k], fit.layers, x[own])[-1].argmax(axis=1) == y[own]).sum()], dtype=float)

        found = row_sums(rows, hits)
        scores = [found[k][1] / found[k][0] if k in found else float("nan") for k in range(len(fits))]
        return [scores[k : k + folds] for k in range(0, len(scores), folds)]
