"""The dense network path and training curves.

The network is Spark's multilayer perceptron: sigmoid hidden layers and a
softmax output over the two classes.  It is trained one full pass at a time
(one optimiser iteration from the previous weights), so the training and
validation loss after every epoch are known; the epochs' fits read a
checkpointed, scaled frame, so each is a short plan.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage, run_id, store_dir
from regiolab.models import evaluation as metrics
from regiolab.models.data import ROW_KEYS, assembler, in_fixed_order
from regiolab.models.network import DenseNetworkModel, train
from regiolab.operators import scalers
from regiolab.operators.splits import train_val_test_split
from regiolab.plans import panels
from regiolab.plans.modelling import search_model
from regiolab.sources.store import TableStore

NETWORK_FEATURES = ["region", "dead_credits", "typeface"]
HIDDEN = [16, 8]
EPOCHS = 30
SEED = 42
CLIP = 1e-7
CURVE_SCHEMA = "model STRING, step INT, train_loss DOUBLE, val_loss DOUBLE, val_accuracy DOUBLE"


@dataclass
class NetworkRun:
    """Test-row predictions, the per-epoch curve and where the model was saved."""

    predictions: DataFrame
    curve: list[tuple]
    model_path: str


def _log_loss(y, q):
    q = F.least(F.greatest(q, F.lit(CLIP)), F.lit(1 - CLIP))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def network_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt-ratio rows with their split, min-max scaled on training rows, assembled."""
    split = panels.train_val_test_split_frame(spark, data_dir)
    scaler = scalers.FeatureScaler(inputCols=NETWORK_FEATURES, method="minmax").fit(split.filter(F.col("part") == "train"))
    scaled = scaler.transform(split).withColumn("label", F.col("estimated").cast("double"))
    return cut_lineage(assembler(scaler.outputCols()).transform(scaled)).cache()


def _epoch_scores(model, data: DataFrame) -> dict:
    q = vector_to_array(F.col("probability")).getItem(1)
    y = F.col("label")
    out = model.transform(data).groupBy("part").agg(
        F.avg(_log_loss(y, q)).alias("loss"),
        F.avg(((q >= 0.5).cast("double") == y).cast("double")).alias("acc"),
    ).collect()
    return {r.part: (r.loss, r.acc) for r in out}


def train_network(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, hidden: list[int] | None = None) -> NetworkRun:
    """Train for ``epochs`` passes; save the network; return test predictions and the curve."""
    data = network_frame(spark, data_dir)
    train = data.filter(F.col("part") == "train")
    layers = [len(NETWORK_FEATURES), *(hidden or HIDDEN), 2]
    model, curve = None, []
    for epoch in range(1, epochs + 1):
        mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=1, solver="l-bfgs", seed=SEED, blockSize=128)
        if model is not None:
            mlp.setInitialWeights(model.weights)
        model = mlp.fit(train)
        s = _epoch_scores(model, data)
        curve.append(("network", epoch, s.get("train", (None, None))[0], s.get("val", (None, None))[0],
                      s.get("val", (None, None))[1]))
    path = f"{store_dir(spark)}/models/network/{run_id()}"
    model.write().save(path)
    q = vector_to_array(F.col("probability")).getItem(1)
    test = model.transform(data.filter(F.col("part") == "test")).select(
        *ROW_KEYS, F.col("estimated").cast("int").alias("estimated"), q.alias("probability"),
        (q >= 0.5).cast("int").alias("prediction"))
    return NetworkRun(predictions=test, curve=curve, model_path=path)


def network_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the dense network trained for 30 epochs."""
    return train_network(spark, data_dir).predictions


def class_network_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headcount classes with the debt ratio, split and scaled on training rows, in a fixed order."""
    classes = panels.multiclass_with_binning(spark, data_dir)[0]
    ratio = classes.withColumn("dead_credits", F.try_divide("debt_mass", "credits_mass")).where("dead_credits IS NOT NULL")
    split = train_val_test_split(cut_lineage(ratio), test_fraction=0.2, val_fraction=0.2)
    scaler = scalers.FeatureScaler(inputCols=NETWORK_FEATURES, method="minmax").fit(split.where("part = 'train'"))
    return cut_lineage(in_fixed_order(assembler(scaler.outputCols()).transform(scaler.transform(split))))


def multiclass_network_run(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, hidden: list[int] | None = None) -> DataFrame:
    """Held-out class probabilities of a dense network on the headcount classes.

    Saves the network, its loss after every epoch (table ``class_network_curve``)
    and the errors of the predicted class (``class_network_errors``).
    """
    data, store = class_network_frame(spark, data_dir), TableStore(spark)
    classes = sorted(r[0] for r in data.select("estimated").distinct().collect())
    number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("estimated")) - 1
    rows = data.select(vector_to_array("features").alias("x"), number.alias("y"), "part")
    layers = [len(NETWORK_FEATURES), *(hidden or HIDDEN), len(classes)]
    weights, curve = train(rows, layers, epochs, SEED)
    model = DenseNetworkModel(json.dumps({"layers": layers, "weights": weights.tolist(), "classes": classes}))
    model.write().save(f"{store_dir(spark)}/models/class_network/{run_id()}")
    curve_rows = [(k, *losses) for k, losses in enumerate(curve, 1)]
    store.write(spark.createDataFrame(curve_rows, "epoch INT, train_loss DOUBLE, val_loss DOUBLE"), "class_network_curve")
    test = model.transform(data.where("part = 'test'"))
    test = test.select(*ROW_KEYS, F.col("estimated").cast("int"), "probabilities", F.col("prediction").cast("int"))
    error = F.col("prediction") - F.col("estimated")
    store.write(test.agg(F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse")), "class_network_errors")
    return test


def confusion_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, ROC AUC, log-loss and accuracy of the network's test rows."""
    return metrics.confusion_auc(network_training_run(spark, data_dir))


def boosting_curve(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Per round k: log-loss on train rows, log-loss and accuracy on test rows of the first k trees.

    One pass gives each row its margin after every round.
    """
    fitted = search_model(spark, data_dir, "gbt_classifier")
    rounds = fitted.frame.data.select("part", "label", F.posexplode(fitted.result.model.margins()).alias("k", "margin"))
    y, q = F.col("label"), 1 / (1 + F.exp(-F.col("margin")))
    found = rounds.groupBy("k", "part").agg(
        F.avg(_log_loss(y, q)).alias("loss"), F.avg(((F.col("margin") > 0).cast("double") == y).cast("double")).alias("hits")
    )
    scores = {(r.k, r.part): (r.loss, r.hits) for r in found.collect()}
    none = (None, None)
    return [
        ("gbt_classifier", k + 1, scores.get((k, "train"), none)[0], *scores.get((k, "test"), none))
        for k in sorted({k for k, _ in scores})
    ]


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss by boosting round (gbt_classifier) and by epoch (network)."""
    rows = boosting_curve(spark, data_dir) + train_network(spark, data_dir).curve
    clean = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]
    return spark.createDataFrame(clean, CURVE_SCHEMA)
