"""The dense network against finite differences, and what a run of it reports."""

from __future__ import annotations

import numpy as np
import pytest

from regiolab.models import network
from regiolab.plans.network import multiclass_network_run
from regiolab.sources.store import TableStore


def test_gradient_matches_finite_differences():
    rng, layers = np.random.default_rng(3), [3, 4, 2, 5]
    x, y, weights = rng.normal(size=(20, 3)), rng.integers(0, 5, 20), network.initial_weights(layers, 1)

    def loss(w):
        return -np.log(network.forward(w, layers, x)[-1][np.arange(20), y]).mean()

    steps = np.eye(len(weights)) * 1e-5
    assert network.gradient(weights, layers, x, y) == pytest.approx([(loss(weights + s) - loss(weights - s)) / 2e-5 for s in steps], abs=1e-7)


def test_learns_classes_and_keeps_its_state(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, size=(600, 2))
    rows = [(a.tolist(), int((a[0] > 0) + (a[1] > 0)), "val" if k % 5 == 0 else "train") for k, a in enumerate(x)]
    frame = spark.createDataFrame(rows, "x array<double>, y long, part string").coalesce(1)
    weights, curve = network.train(frame, [2, 8, 3], 25, 1)
    assert len(curve) == 25 and curve[-1][0] < 0.25 and curve[-1][1] < 0.3 and curve[0][0] > 2 * curve[-1][0]
    # Ten epochs are the first ten of twenty-five.
    assert network.train(frame, [2, 8, 3], 10, 1)[1] == curve[:10]


def test_run_reports_probabilities_and_losses(spark, small):
    rows = multiclass_network_run(spark, small, epochs=3).collect()
    for r in rows:
        assert sum(r.probabilities) == pytest.approx(1, abs=1e-6) and min(r.probabilities) >= 0
    assert rows and {r.prediction for r in rows} <= set(range(8))
    store = TableStore(spark)
    assert [r.epoch for r in store.read("class_network_curve").orderBy("epoch").collect()] == [1, 2, 3]
    error = [r.prediction - r.estimated for r in rows]
    assert store.read("class_network_errors").first().mse == pytest.approx(np.mean(np.square(error)))
