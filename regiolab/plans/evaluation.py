"""Evaluation jobs: held-out scores, search trials and anomaly scores.

The training set is the monthly panel (one row per month, region and
type), whose size does not grow with the register.  Scoring jobs therefore
build the training frame once, checkpointed, and run the per-model searches
concurrently from a thread pool so that small fits share the cluster.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.models import evaluation as metrics
from regiolab.models.custom import IsolationForest
from regiolab.models.data import ROW_KEYS, training_frame
from regiolab.models.registry import CLASSIFICATION, REGRESSION, SPECS
from regiolab.models.search import trials_frame
from regiolab.plans.modelling import search_model

REGRESSORS = [
    "ols", "ridge", "lasso", "elastic_net", "huber", "sgd_regressor", "svr", "tree_regressor",
    "forest_regressor", "extra_trees", "adaboost_regressor", "gbt_regressor", "glm_poisson_tweedie",
    "bagging_regressor", "ransac_regressor",
]
MODEL_PARALLELISM = 4

# Settings of the isolation forest: the number of trees and bootstrap
# sampling of each tree's rows.
ISOLATION_SETTING = {"n_estimators": 95, "bootstrap": False, "max_samples": 256, "seed": 42}


def classification_report(spark: SparkSession, data_dir: str, model: str = "tree_classifier") -> DataFrame:
    """Per-class precision, recall, F1 and support of ``model``'s test rows."""
    if SPECS[model].task != CLASSIFICATION:
        raise ValueError(f"{model} is not a classifier")
    return metrics.classification_report(search_model(spark, data_dir, model).predictions())


def regression_metrics(spark: SparkSession, data_dir: str, models: list[str] | None = None,
                       parallelism: int = MODEL_PARALLELISM) -> DataFrame:
    """R2, MAE and MSE of every regressor's test-row predictions, one row per model."""
    models = models or REGRESSORS
    frame = training_frame(spark, data_dir, REGRESSION)

    def scored(name: str) -> DataFrame:
        pred = search_model(spark, data_dir, name, frame=frame).predictions()
        return metrics.regression_metrics(pred.withColumn("model", F.lit(name)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(scored, models))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def halving_search(spark: SparkSession, data_dir: str, model: str = "forest_regressor",
                   scaler: str = "standard") -> DataFrame:
    """Every trial of the successive-halving search of ``model`` with ``scaler``."""
    fitted = search_model(spark, data_dir, model, scaler=scaler)
    return trials_frame(spark, fitted.result)


def isolation_forest(spark: SparkSession, data_dir: str, setting: dict | None = None) -> DataFrame:
    """Anomaly score of every binary-dataset row, from a forest grown on train rows.

    Features are used unscaled: isolation splits are uniform within each
    feature's range, so a monotone rescaling does not change the scores.
    """
    frame = training_frame(spark, data_dir, CLASSIFICATION, scaler=None)
    forest = IsolationForest(config=json.dumps(setting or ISOLATION_SETTING)).fit(frame.train())
    return forest.transform(frame.data).select(*ROW_KEYS, "part", "score")
