"""Linear fits made together against separate solutions in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from regiolab.models import batch, custom, linear, machines, network, search


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3))
    y = (x @ [1.5, -2.0, 0.0] + 0.5 + rng.normal(size=300) > 0).astype(float)
    return x, y, np.arange(300) % 5


@pytest.fixture(scope="module")
def rows(spark, made):
    data = [(a.tolist(), float(b), int(c)) for a, b, c in zip(*made)]
    frame = spark.createDataFrame(data, "x array<double>, label double, fold int").repartition(3)
    return frame.select(array_to_vector("x").alias("features"), "label", "fold")


def objective(fit, w, x, y):
    return batch.losses(fit, x @ w[:-1] + w[-1], y)[0].sum() + fit.l1 * abs(w[:-1]).sum() + fit.l2 / 2 * (w[:-1] ** 2).sum()


def test_every_fit_is_a_minimum(rows, made):
    x, y, fold = made
    fits = [
        batch.LinearFit(loss, l1=l1, l2=l2, fold=k)
        for loss in ("logistic", "hinge", "squared_hinge", "epsilon_insensitive", "huber")
        for l1, l2 in ((0.0, 1.0), (3.0, 0.1))
        for k in (-1, 2)
    ]
    weights = batch.fit_all(batch.slim(rows, "features", "label"), fits)
    rng = np.random.default_rng(1)
    for fit, w in zip(fits, weights):
        own = fold != fit.fold
        least = objective(fit, w, x[own], y[own])
        for size in (0.3, 0.03, 0.003):
            for _ in range(40):
                assert objective(fit, w + rng.normal(size=4) * size, x[own], y[own]) > least - 1e-4 * least
    scores = batch.held_out_scores(batch.slim(rows, "features", "label"), fits, weights, True)
    held = fold == 2
    assert scores[1] == np.mean((x[held] @ weights[1][:-1] + weights[1][-1] > 0) == (y[held] > 0))


def test_penalty_and_loss_change_the_fit(rows):
    settings = [{"loss": loss, "penalty": p, "C": 0.05} for loss in ("hinge", "squared_hinge") for p in ("l1", "l2")]
    found = [machines.LinearMachine(config=machines.json.dumps(s)).fit(rows) for s in settings]
    weights = {m.getOrDefault(m.coefficients) for m in found}
    assert len(weights) == 4


def test_fits_do_not_depend_on_partitions(rows):
    machine = machines.LinearMachine(config='{"loss": "logistic", "Cs": [0.01, 1.0, 100.0]}')
    one, many = (np.array(machines.json.loads(m.getOrDefault(m.coefficients))) for m in (machine.fit(rows.coalesce(1)), machine.fit(rows.repartition(7))))
    assert np.allclose(one, many, atol=1e-5)


def test_elastic_net_path(rows, made):
    x, y, fold = made
    parts = [np.column_stack([x, np.ones(len(x)), y])[fold == k] for k in range(5)]
    alphas = linear.penalty_path(linear.as_gram(sum(p.T @ p for p in parts)), 0.5, True)
    errors = np.zeros(len(alphas))
    for part in parts:
        train = np.concatenate([p for p in parts if p is not part])
        centred, mean = train - train.mean(axis=0), train.mean(axis=0)
        for step, alpha in enumerate(alphas):
            w = np.zeros(3)
            for _ in range(200):  # proximal steps, a method apart from the library's
                step_size = 1 / (np.linalg.norm(centred[:, :3], 2) ** 2 / len(train))
                moved = w - step_size * (centred[:, :3].T @ (centred[:, :3] @ w - centred[:, -1]) / len(train) + alpha / 2 * w)
                w = np.sign(moved) * np.maximum(abs(moved) - step_size * alpha / 2, 0)
            errors[step] += ((part[:, -1] - mean[-1] - (part[:, :3] - mean[:3]) @ w) ** 2).sum()
    assert linear.best_on_path([p.T @ p for p in parts], 0.5, True, False) == pytest.approx(alphas[np.argmin(errors)], rel=0.08)
    assert linear.GramLinearRegression(objective="enet", l1Ratio=0.5, path=True).fit(rows) is not None


def test_landmarks_reproduce_the_kernel(rows, made):
    x = made[0]
    for config, kernel in (('{"kernel": "poly", "degree": 2}', (x @ x.T + 1) ** 2), ('{"kernel": "rbf", "gamma": 0.1, "landmarks": 200}', None)):
        mapped = machines.LandmarkKernel(config=config).fit(rows).transform(rows)
        found = np.array([r.kernel_features.toArray() for r in mapped.orderBy(F.col("features").cast("string")).collect()])
        own = np.array([r.features.toArray() for r in rows.orderBy(F.col("features").cast("string")).collect()])
        exact = (own @ own.T + 1) ** 2 if kernel is not None else np.exp(-0.1 * ((own[:, None] - own[None]) ** 2).sum(axis=2))
        assert np.abs(found @ found.T - exact).max() < 1e-2 * exact.max()


LEARNERS = [
    custom.MixedOnlineLinear(config='{"kind": "perceptron", "class_weight": "balanced", "epochs": 4}'),
    network.DenseNetwork(config='{"layers": [3, 4, 2], "max_iter": 60}'),
    machines.LinearMachine(config='{"loss": "logistic"}'),
]


@pytest.mark.parametrize("learner", LEARNERS, ids=lambda e: type(e).__name__)
def test_a_search_takes_few_jobs(spark, rows, learner):
    stored = rows.coalesce(1).localCheckpoint()
    before = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    scores = search._scores_together([learner] * 4, stored, 5)
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before < 20
    assert np.min(scores) > 0.75


def test_network_fits_do_not_depend_on_how_rows_are_read(rows):
    stored = batch.slim(rows, "features", "label").localCheckpoint()
    fits = [network.NetworkFit([3, 4, 2], solver, 20, 0.5, fold=k) for solver in ("l-bfgs", "gd") for k in (-1, 1)]
    ways = [batch.finish_all(stored, 4, lambda k: fits[k].steps(), lambda k, *d: fits[k].sums(*d), n) for n in (0, 1000)]
    for by_passes, in_task in zip(*ways):
        assert np.allclose(by_passes, in_task, atol=1e-4)
