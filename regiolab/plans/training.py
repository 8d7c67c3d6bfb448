"""Training runs: search every model with every scaler, save the winner.

A run is gated on the factor screen: when neither lending nor debt
correlates significantly with headcount, nothing is trained or saved.  For
each scaler one training frame is built (scaler fitted on training rows,
checkpointed); every (model, scaler) pair is then a successive-halving
search on that frame, and pairs are searched concurrently.  The winner is
the highest mean CV score, ties to the earlier model and then the earlier
scaler; its whole pipeline (scaler, assembler, model) is saved with a
manifest, and the table of all pairs is kept in the store.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, run_id, store_dir
from regiolab.models import evaluation as metrics
from regiolab.models.data import ROW_KEYS, TrainingFrame, assembler, training_frame
from regiolab.models.registry import CLASSIFICATION, REGRESSION, SPECS
from regiolab.models.search import candidate_text
from regiolab.models.trees import TreeEnsemble, TreeFit, held_out, prepared
from regiolab.operators.scalers import METHODS
from regiolab.plans import inputs, panels
from regiolab.plans.modelling import Fitted, search_model
from regiolab.plans.network import NETWORK_FEATURES
from regiolab.operators.correlation import factor_screen
from regiolab.sources.store import TableStore

REGRESSION_MODELS = ["huber", "forest_regressor", "tree_regressor", "extra_trees", "svr", "ols",
                     "adaboost_regressor", "sgd_regressor", "lasso", "ridge"]
CLASSIFIER_MODELS = ["perceptron", "forest_classifier", "tree_classifier", "extra_trees_classifier", "logistic",
                     "logistic_cv", "kernel_svc", "linear_svc", "ridge_classifier", "mlp_classifier",
                     "adaboost_classifier", "passive_aggressive"]
SCALERS = list(METHODS)
PAIR_PARALLELISM = 6
RUN_SCHEMA = "model STRING, scaler STRING, params STRING, cv_score DOUBLE, test_score DOUBLE, winner BOOLEAN"


@dataclass
class TrainingRun:
    """All pairs, the winner and where its pipeline and manifest were saved."""

    results: DataFrame
    pipeline_path: str | None
    manifest_path: str | None


def gate(panel: DataFrame) -> bool:
    """True when some factor correlates significantly with headcount."""
    screen = factor_screen(panel)
    return bool(screen.agg(F.max(F.col("significant").cast("int"))).first()[0] or 0)


def _test_score(fitted: Fitted) -> float:
    pred = fitted.result.model.transform(fitted.frame.test())
    value = metrics.score(pred, fitted.frame.task)
    return round(value, 4) if value == value else None


def _pipeline(frame: TrainingFrame, model) -> PipelineModel:
    stages = ([frame.scaler] if frame.scaler is not None else []) + [assembler(frame.feature_cols), model]
    return PipelineModel(stages=stages)


def _run(spark: SparkSession, data_dir: str, task: str, models: list[str], scalers: list[str], kind: str,
         parallelism: int = PAIR_PARALLELISM, panel: DataFrame | None = None) -> TrainingRun:
    # Parsing the register grows with it, the panel does not, so the panel is built once and stored.
    panel = cut_lineage(inputs.panel(spark, data_dir)) if panel is None else panel
    if not gate(panel):
        return TrainingRun(spark.createDataFrame([], RUN_SCHEMA), None, None)
    if task == CLASSIFICATION:
        base, binning = panels.split_binary(spark, data_dir, panel), None
    else:
        base, binning = panels.split_multiclass(spark, data_dir, panel)
    base = cut_lineage(base)
    pairs = [(m, s) for m in models for s in scalers]

    def fit(pair):
        m, s = pair
        found = search_model(spark, data_dir, m, scaler=s, frame=frames[s])
        return found, _test_score(found)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        frames = dict(zip(scalers, pool.map(lambda s: training_frame(spark, data_dir, task, s, base, binning), scalers)))
        fitted, tested = zip(*pool.map(fit, pairs))
    rows = []
    for (m, s), f, test in zip(pairs, fitted, tested):
        cv = f.result.cv_score
        rows.append([m, s, candidate_text(f.result.best_params), cv if cv == cv else None, test, False])
    order = sorted(range(len(rows)), key=lambda i: (-(rows[i][3] if rows[i][3] is not None else -np.inf), i))
    best = order[0]
    rows[best][5] = True
    results = spark.createDataFrame([tuple(r) for r in rows], RUN_SCHEMA)
    base = f"{store_dir(spark)}/models/{kind}/{int(time.time() * 1000):015d}-{run_id()}"
    win = fitted[best]
    _pipeline(win.frame, win.result.model).write().save(f"{base}/pipeline")
    manifest = {
        "score": rows[best][3], "params": win.result.best_params, "model": rows[best][0], "scaler": rows[best][1],
        "labels": win.frame.labels, "multiclass": task == REGRESSION,
        "edges": win.frame.binning.edges if win.frame.binning is not None else None,
    }
    spark.createDataFrame([(json.dumps(manifest, default=str),)], "value STRING").coalesce(1).write.text(f"{base}/manifest")
    TableStore(spark).write(results, f"{kind}_training_trials")
    return TrainingRun(results, f"{base}/pipeline", f"{base}/manifest")


def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regressor with every scaler on the 8-class set; the winner saved."""
    return _run(spark, data_dir, REGRESSION, REGRESSION_MODELS, SCALERS, "regression").results


def classifier_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classifier with every scaler on the binary set; the winner saved."""
    return _run(spark, data_dir, CLASSIFICATION, CLASSIFIER_MODELS, SCALERS, "classification").results


def latest_pipeline(spark: SparkSession, kind: str = "regression") -> str | None:
    """Folder of the newest saved winning pipeline of ``kind``, if any."""
    store = TableStore(spark)
    fs, base = store._fs(f"{store.root}/models/{kind}")
    if not fs.exists(base):
        return None
    runs = sorted(s.getPath().toString() for s in fs.listStatus(base) if s.isDirectory())
    done = [r for r in runs if fs.exists(store.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{r}/manifest/_SUCCESS"))]
    return f"{done[-1]}/pipeline" if done else None


def batch_predict(spark: SparkSession, data_dir: str, pipeline_path: str | None = None) -> DataFrame:
    """Score the 8-class set's test rows with the saved winning pipeline.

    Uses ``pipeline_path``, else the newest saved regression pipeline, else
    runs ``model_training_run`` first.
    """
    path = pipeline_path or latest_pipeline(spark, "regression")
    panel = cut_lineage(inputs.panel(spark, data_dir))
    if path is None:
        path = _run(spark, data_dir, REGRESSION, REGRESSION_MODELS, SCALERS, "regression", panel=panel).pipeline_path
    if path is None:
        raise RuntimeError("no pipeline: the factor screen found no significant factor")
    data, _ = panels.split_multiclass(spark, data_dir, panel)
    test = data.filter(F.col("part") == "test")
    scored = PipelineModel.load(path).transform(test)
    return scored.select(*ROW_KEYS, F.col("estimated").cast("int"), F.col("prediction").cast("double"))


# --- random search --------------------------------------------------------

RANDOM_TRIALS = 200


def _draw(model: str, rng: np.random.RandomState) -> dict:
    common = {
        "depth": int(rng.choice([2, 3, 4, 5, 6, 8, 10, 12])),
        "min_split": int(rng.choice([2, 5, 10, 20, 40])),
        "min_leaf": int(rng.choice([1, 2, 5, 10, 20])),
        "min_gain": float(rng.choice([0.0, 0.001, 0.01])),
        "trees": int(rng.choice([10, 20, 50, 100])),
    }
    if model == "forest_classifier":
        return {**common, "criterion": str(rng.choice(["gini", "entropy"])), "bootstrap": True,
                "features": str(rng.choice(["sqrt", "log2", "all"]))}
    return {**common, "rate": float(rng.choice([0.01, 0.05, 0.1, 0.2, 0.3])),
            "subsample": float(rng.choice([0.5, 0.8, 1.0]))}


def random_search(spark: SparkSession, data_dir: str, trials: int = RANDOM_TRIALS, seed: int = 42) -> DataFrame:
    """Seeded random settings for forest and boosted-tree classifiers, scored on val rows.

    Settings are drawn on the driver (a few numbers each).  All trials grow on
    the train rows of the debt-ratio split together; the best of each kind is
    fitted once more and saved.
    """
    split = panels.train_val_test_split_frame(spark, data_dir).where("part <> 'test'")
    split = split.withColumn("label", F.col("estimated").cast("double")).withColumn("fold", (F.col("part") == "val").cast("int"))
    data = cut_lineage(assembler(NETWORK_FEATURES).transform(split))
    kinds = ("forest_classifier", "gbt_classifier")
    drawn = []
    for model in kinds:
        rng = np.random.RandomState(seed)
        drawn += [(model, k + 1, _draw(model, rng)) for k in range(trials)]
    fits = [TreeFit(classes=2, fold=1, **settings) for _, _, settings in drawn]
    scores = [None if s != s else s for s in held_out(prepared(data, "features", "label"), fits)]
    base, best = f"{store_dir(spark)}/models/random_search/{run_id()}", set()
    for model in kinds:
        own = [k for k, (name, _, _) in enumerate(drawn) if name == model]
        first = min(own, key=lambda k: (-(-np.inf if scores[k] is None else scores[k]), k))
        winner = TreeEnsemble(config=json.dumps({"classes": 2, **drawn[first][2]}))
        winner.fit(data.where("part = 'train'")).save(f"{base}/{model}")
        best.add(first)
    rows = [(m, t, json.dumps(p, sort_keys=True), scores[k], k in best) for k, (m, t, p) in enumerate(drawn)]
    return spark.createDataFrame(rows, "model STRING, trial INT, params STRING, val_accuracy DOUBLE, best BOOLEAN")
