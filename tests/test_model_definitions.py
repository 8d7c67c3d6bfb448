"""Models against what their definitions imply on small cases."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler

from regiolab.models import custom, trees
from regiolab.plans import modelling


def test_discrete_bayes_sees_only_signs(spark, small):
    # Region, lending and debt are all positive, so the entity type alone decides.
    rows = modelling.discrete_nb(spark, small).select("typeface", "prediction").distinct().collect()
    assert len(rows) == len({r.typeface for r in rows}) > 0


def test_boosting_without_a_useful_tree_still_predicts(spark):
    rows = spark.createDataFrame([(1.0, float(k % 2)) for k in range(8)], "x double, label double")
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    model = trees.TreeEnsemble(config='{"trees": 3, "classes": 2, "depth": 1, "reweigh": "samme"}').fit(rows)
    assert {r.prediction for r in model.transform(rows).collect()} <= {0.0, 1.0}


def test_path_lengths_follow_the_tree():
    # feature, threshold, left, right, rows below: one split at 0.5, then one at 2 on its right.
    nodes = [(0, 0.5, 1, 2, 5), (-1, 0.0, -1, -1, 1), (0, 2.0, 3, 4, 4), (-1, 0.0, -1, -1, 2), (-1, 0.0, -1, -1, 2)]
    found = custom._path_lengths(np.array([[0.0], [1.0], [3.0]]), nodes)
    assert found.tolist() == [1.0, 3.0, 3.0]
