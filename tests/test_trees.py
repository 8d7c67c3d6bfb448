"""Trees grown together, in tasks and in passes, against plain searches in NumPy."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from regiolab.models import trees
from regiolab.models.trees import TreeEnsemble, TreeEnsembleModel, TreeFit


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.integers(0, 12, 400), rng.integers(0, 2, 400), rng.integers(0, 20, 400)]).astype(float)
    y = ((x[:, 0] > 5) ^ (x[:, 1] > 0)).astype(float)
    return x, np.where(rng.random(400) < 0.05, 1 - y, y), np.arange(400) % 4


@pytest.fixture(scope="module")
def rows(spark, made):
    data = [(a.tolist(), float(b), int(c)) for a, b, c in zip(*made)]
    frame = spark.createDataFrame(data, "x array<double>, label double, fold int").repartition(3)
    return frame.select(array_to_vector("x").alias("features"), "label", "fold")


FITS = [
    TreeFit(classes=2, depth=4, criterion="entropy", fold=0),
    TreeFit(classes=2, trees=5, depth=4, bootstrap=True, features="sqrt", min_leaf=3, fold=1),
    TreeFit(classes=2, trees=6, depth=3, rate=0.5, subsample=0.8, fold=2),
    TreeFit(classes=2, trees=4, depth=2, reweigh="samme", fold=3),
    TreeFit(trees=4, depth=3, min_split=20, fold=0),
    TreeFit(trees=4, depth=2, rate=0.3, fold=1),
    TreeFit(trees=4, depth=2, reweigh="square", fold=2),
]


def test_tasks_and_passes_grow_the_same_trees(rows):
    stored = trees.prepared(rows, "features", "label")
    assert trees.held_out(stored, FITS) == pytest.approx(trees.held_out(stored, FITS, in_task=0))


def test_classifiers_learn_an_interaction(rows):
    assert min(trees.held_out(trees.prepared(rows, "features", "label"), FITS[:3])) > 0.85


def test_regressors_learn_steps_and_slopes(rows):
    x = F.col("x")
    stored = trees.prepared(rows, "features", "label").withColumn("y", x[2] * 0.3 + F.when(x[0] > 7, 4.0).otherwise(0.0))
    kinds = [{"bootstrap": True}, {"rate": 0.3}, {"reweigh": "linear"}, {"reweigh": "square"}, {"reweigh": "exponential"}]
    assert min(trees.held_out(stored, [TreeFit(trees=15, depth=4, fold=1, **kind) for kind in kinds])) > 0.9


def test_first_split_is_the_best_of_all(rows, made):
    x, _, _ = made
    y = x[:, 2] * 0.3 + (x[:, 0] > 7) * 4
    frame = rows.sparkSession.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, label double")
    tree = trees.grow(trees.prepared(frame.select(array_to_vector("x").alias("features"), "label"), "features", "label"), TreeFit(depth=1))[0]

    def squares(f, c):
        left = x[:, f] <= c
        return sum(((y[own] - y[own].mean()) ** 2).sum() for own in (left, ~left) if own.any())

    best = min((squares(f, c), f, c) for f in range(3) for c in np.unique(x[:, f])[:-1])
    assert (tree.feature[0], tree.cut[0]) == best[1:]
    left = x[:, best[1]] <= best[2]
    assert tree.value[1:, 0] == pytest.approx([y[left].mean(), y[~left].mean()])


def test_saved_model_predicts_the_same(rows, tmp_path):
    model = TreeEnsemble(config=json.dumps({"classes": 2, "trees": 5, "depth": 3, "rate": 0.5})).fit(rows)
    model.save(str(tmp_path / "model"))
    again = TreeEnsembleModel.load(str(tmp_path / "model"))
    found = [m.transform(rows).select("features", "prediction").collect() for m in (model, again)]
    assert found[0] == found[1]


def test_refitting_does_not_depend_on_partitions(rows):
    config = json.dumps({"trees": 4, "depth": 4, "bootstrap": True, "features": "sqrt"})
    one, other = (TreeEnsemble(config=config).fit(rows.repartition(k)) for k in (1, 5))
    a, b = (m.transform(rows).select("prediction").toPandas().prediction for m in (one, other))
    assert a.to_numpy() == pytest.approx(b.to_numpy())


def test_one_row_and_no_rows(rows):
    model = TreeEnsemble(config="{}").fit(rows.limit(1))
    assert model.transform(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no rows"):
        TreeEnsemble(config="{}").fit(rows.limit(0))
