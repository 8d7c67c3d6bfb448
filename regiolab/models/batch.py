"""Many fits in the same Spark jobs.

A search fits hundreds of small models on overlapping rows: every candidate
setting without each fold.  A fit asks for sums over the rows (for a linear
model the loss, its slope and its curvature at the current weights), moves its
weights accordingly (to the lowest point of the parabola that these describe),
and asks again.  How the fits share Spark jobs follows from the rows:

* Up to ROWS_IN_TASK rows are sent to every task, and each task makes whole
  fits on them, so a search of any size is one job.
* More rows stay where they are.  One pass adds up what all fits ask for.
  What it returns depends on the numbers of fits and features, not on the
  number of rows, and a search needs a few dozen passes in all.

Squared losses need only one pass: the sums of each fold's products are kept
apart, and every training set is a sum of folds.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows up to which a training set is sent to every task.
ROWS_IN_TASK = 100_000
#: The same share while settings are only compared.
ROUGHLY = 2e-4
#: Passes after which a fit ends even if it still improves, and the share of the objective that counts as none.
PASSES, TOLERANCE = 60, 1e-6
#: How far a step goes towards the lowest point of a parabola that lies above the loss; below 2 it still goes down.
STRETCH = 1.9
#: Half the width of the rounded corner of the hinge.
CORNER = 0.05


@dataclass(frozen=True)
class LinearFit:
    """One fit: its loss, penalties on the sum of losses, and the fold and the part of the rest it leaves out (-1: none)."""

    loss: str
    l1: float = 0.0
    l2: float = 0.0
    intercept: bool = True
    epsilon: float = 0.1
    fold: int = -1
    part: int = -1

    def trains_on(self, fold: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (fold != self.fold) & (part != self.part)

    def held_out(self, fold: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (fold != self.fold) & (part == self.part) if self.part >= 0 else fold == self.fold


def _hinge(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """max(z, 0) with a rounded corner; the curvature is that of a parabola above it that touches it at ``z``."""
    size = np.maximum(np.abs(z), CORNER)
    value = (np.where(np.abs(z) < CORNER, z * z / (2 * CORNER) + CORNER / 2, size) + z) / 2
    return value, (z / size + 1) / 2, 1 / (2 * size)


def losses(fit: LinearFit, margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, slope and curvature of the loss of every row; labels above 0 are the positive class."""
    if fit.loss == "logistic":
        chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        return np.logaddexp(0, margin) - (y > 0) * margin, chance - (y > 0), chance * (1 - chance)
    if fit.loss == "epsilon_insensitive":
        above, below = _hinge(margin - y - fit.epsilon), _hinge(y - margin - fit.epsilon)
        return above[0] + below[0], above[1] - below[1], above[2] + below[2]
    if fit.loss == "huber":
        size = np.abs(margin - y)
        value = np.where(size <= fit.epsilon, size**2 / 2, fit.epsilon * (size - fit.epsilon / 2))
        return value, np.clip(margin - y, -fit.epsilon, fit.epsilon), fit.epsilon / np.maximum(size, fit.epsilon)
    sign = np.where(y > 0, 1.0, -1.0)
    if fit.loss == "hinge":
        value, slope, curvature = _hinge(1 - sign * margin)
        return value, -sign * slope, curvature
    if fit.loss == "squared_hinge":
        short = np.maximum(1 - sign * margin, 0.0)
        return short**2, -2 * sign * short, 2.0 * (short > 0)
    raise ValueError(f"unknown loss {fit.loss}")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def row_sums(
    rows: DataFrame, sums: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]], largest: bool = False
) -> dict[int, np.ndarray]:
    """Add up the arrays that ``sums`` returns for each key over all batches of ``rows``, or take the largest values."""
    combine = np.maximum if largest else np.add

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if len(batch):
                for key, values in sums(batch):
                    total[key] = combine(total[key], values) if key in total else values
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))],
            names=["key", "sums"],
        )

    parts = rows.mapInArrow(run, "key long, sums array<double>").withColumn("sums", array_to_vector("sums"))
    whole = (Summarizer.max if largest else Summarizer.sum)(F.col("sums"))
    return {r["key"]: r["sums"].toArray() for r in parts.groupBy("key").agg(whole.alias("sums")).collect()}


def slim(rows: DataFrame, features: str, label: str | Column, parts: int = 1) -> DataFrame:
    """The columns that the passes read: x, y, fold (-2 where there is none) and part, a hash of x."""
    x, y = vector_to_array(F.col(features)), F.col(label) if isinstance(label, str) else label
    fold = F.col("fold") if "fold" in rows.columns else F.lit(-2)
    slimmed = rows.select(x.alias("x"), y.cast("double").alias("y"), fold.cast("long").alias("fold"))
    return slimmed.withColumn("part", F.pmod(F.xxhash64("x"), F.lit(parts)).cast("long"))


def quadratic_minimum(curve: np.ndarray, slope: np.ndarray, l1: float, l2: float, start: np.ndarray, free: int = 1, positive: bool = False) -> np.ndarray:
    """The w with the least w'Cw/2 - s'w + l1 |w| + l2 |w|^2 / 2; the last ``free`` weights bear no penalty.

    Solved by coordinate descent from ``start`` where a corner or a bound needs it.
    """
    size = len(slope)
    penalised = np.arange(size) < size - free
    curve = curve + np.diag(np.where(penalised, l2, 0.0))
    if l1 == 0 and not positive:
        return np.linalg.lstsq(curve, slope, rcond=1e-12)[0]
    w, diagonal = start.copy(), np.diag(curve)
    rest = slope - curve @ w
    for _ in range(5000):
        largest = 0.0
        for j in np.flatnonzero(diagonal > 1e-12):
            pull = rest[j] + diagonal[j] * w[j]
            new = pull / diagonal[j]
            if penalised[j]:
                new = np.sign(pull) * max(abs(pull) - l1, 0.0) / diagonal[j]
                new = max(new, 0.0) if positive else new
            change = new - w[j]
            if change:
                rest -= curve[j] * change
                w[j] = new
                largest = max(largest, abs(change) * np.sqrt(diagonal[j]))
        if largest < 1e-9 * (1 + np.abs(slope).max()):
            break
    return w


#: A fit in progress: yields the weights at which it wants to know the sums, is sent these, and returns its final weights.
Steps = Generator[np.ndarray, np.ndarray | None, np.ndarray]


def in_tasks(rows: DataFrame, columns: list[str], jobs: int, work: Callable[..., list]) -> list[list]:
    """``work(k, x, *columns)`` for every k below ``jobs``, each in one task that is sent all rows."""
    spark, table = rows.sparkSession, rows.select("x", *columns).toArrow()
    sent = spark.sparkContext.broadcast((matrix(table["x"].combine_chunks()), *(table[c].to_numpy() for c in columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(work(k, *sent.value)) for k in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.string())], names=["id", "found"])

    tasks = spark.range(0, jobs, 1, jobs).mapInArrow(run, "id long, found string")
    found = {r["id"]: json.loads(r["found"]) for r in tasks.collect()}
    return [found[k] for k in range(jobs)]


def finish_all(
    rows: DataFrame,
    jobs: int,
    start: Callable[[int], Steps],
    sums: Callable[..., np.ndarray | None],
    in_task: int = ROWS_IN_TASK,
) -> list[np.ndarray]:
    """Final weights of the fits that ``start`` begins; ``rows`` as ``slim`` makes them, stored.

    ``sums(k, weights, x, y, fold, part)`` are what fit k asks for, added up over rows; None where it trains on none of them.
    """
    columns = ["y", "fold", "part"]
    if rows.count() <= in_task:

        def whole_fit(k: int, *data: np.ndarray) -> list[float]:
            steps = start(k)
            weights = next(steps)
            while True:
                try:
                    weights = steps.send(sums(k, weights, *data))
                except StopIteration as done:
                    return done.value.tolist()

        return [np.array(found) for found in in_tasks(rows, columns, jobs, whole_fit)]
    steps = {k: start(k) for k in range(jobs)}
    asked, final = {k: next(s) for k, s in steps.items()}, {}
    while asked:

        def answers(batch: pa.RecordBatch, asked=asked) -> Iterator[tuple[int, np.ndarray]]:
            data = matrix(batch["x"]), *(batch[c].to_numpy() for c in columns)
            for k, weights in asked.items():
                found = sums(k, weights, *data)
                if found is not None:
                    yield k, found

        found, following = row_sums(rows, answers), {}
        for k in asked:
            try:
                following[k] = steps[k].send(found.get(k))
            except StopIteration as done:
                final[k] = done.value
        asked = following
    return [final[k] for k in range(jobs)]


def derivatives(fit: LinearFit, weights: np.ndarray, x: np.ndarray, y: np.ndarray, fold: np.ndarray, part: np.ndarray) -> np.ndarray | None:
    """The loss of a linear fit, its slope and its curvature at ``weights``, the intercept last."""
    own = fit.trains_on(fold, part)
    if not own.any():
        return None
    x = np.column_stack([x[own], np.ones(own.sum())])
    value, slope, curvature = losses(fit, x @ weights, y[own])
    return np.concatenate([[value.sum()], slope @ x, ((x * curvature[:, None]).T @ x).ravel()])


def descent(fit: LinearFit, size: int, tolerance: float) -> Steps:
    """Weights that minimise the losses and penalties of ``fit``, from parabola to parabola."""
    tried, best, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(PASSES):
        found = yield tried
        if found is None:  # all rows are in the fold that is left out
            break
        w = tried
        value = found[0] + fit.l1 * np.abs(w[:-1]).sum() + fit.l2 / 2 * (w[:-1] ** 2).sum()
        if value > least:  # too far: go half the way
            tried = (best + w) / 2
            if np.abs(tried - best).max() < 1e-9:
                break
            continue
        done = least - value <= tolerance * (abs(value) + 1e-9)
        least, best = value, w
        if done:
            break
        slope, curve = found[1 : size + 1], found[size + 1 :].reshape(size, size)
        curve = curve + np.eye(size) * 1e-6 * (1 + np.trace(curve) / size)
        if not fit.intercept:
            slope = slope.copy()
            curve[-1], curve[:, -1], slope[-1] = 0, 0, 0
        tried = quadratic_minimum(curve, curve @ w - slope, fit.l1, fit.l2, w)
        if fit.loss in ("hinge", "epsilon_insensitive") and fit.l1 == 0:
            tried = w + STRETCH * (tried - w)
        if not fit.intercept:
            tried[-1] = 0
    return best


def fit_all(rows: DataFrame, fits: list[LinearFit], tolerance: float = TOLERANCE, in_task: int = ROWS_IN_TASK) -> np.ndarray:
    """Weights of every fit, the intercept last; ``rows`` as ``slim`` makes them, stored."""
    first = rows.select(F.size("x")).first()
    if first is None:
        raise ValueError("cannot fit a linear model on no rows")
    size = first[0] + 1
    steps, sums = lambda k: descent(fits[k], size, tolerance), lambda k, *data: derivatives(fits[k], *data)
    return np.array(finish_all(rows, len(fits), steps, sums, in_task))


def held_out_scores(rows: DataFrame, fits: list[LinearFit], weights: np.ndarray, classify: bool) -> list[float]:
    """Accuracy or R2 of each fit on the rows it has left out; nan where there are none."""

    def sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = matrix(batch["x"])
        y, fold, part = (batch[c].to_numpy() for c in ("y", "fold", "part"))
        for k, (fit, w) in enumerate(zip(fits, weights, strict=True)):
            own = fit.held_out(fold, part)
            target, score = y[own], x[own] @ w[:-1] + w[-1]
            if len(target):
                yield k, np.array([len(target), ((score > 0) == (target > 0)).sum(), ((target - score) ** 2).sum(), target.sum(), (target**2).sum()], dtype=float)

    found = row_sums(rows, sums)
    return [score_from_sums(*found[k], classify) if k in found else float("nan") for k in range(len(fits))]


def score_from_sums(n: float, hits: float, squares: float, total: float, total_squares: float, classify: bool) -> float:
    if classify:
        return hits / n
    spread = total_squares - total**2 / n
    if spread <= 1e-12 * max(total_squares, 1.0):
        return 0.0 if squares == 0 else float("-inf")
    return 1 - squares / spread


def products(rows: DataFrame, parts: int = 1) -> dict[tuple[int, int], np.ndarray]:
    """X'X of every (fold, part), with a column of ones and the label as last columns of X."""

    def sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = np.column_stack([matrix(batch["x"]), np.ones(len(batch)), batch["y"].to_numpy()])
        keys = batch["fold"].to_numpy() * parts + batch["part"].to_numpy()
        for key in np.unique(keys):
            own = x[keys == key]
            yield int(key), (own.T @ own).ravel()

    return {divmod(k, parts): v.reshape(round(len(v) ** 0.5), -1) for k, v in row_sums(rows, sums).items()}
