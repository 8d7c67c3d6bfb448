"""Model jobs: search one model on the training rows, predict the test rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.models.data import ROW_KEYS, TrainingFrame, training_frame
from regiolab.models.registry import CLASSIFICATION, SPECS, Context, builder
from regiolab.models.search import SearchResult, halving_search

DEFAULT_SCALER = "standard"


@dataclass
class Fitted:
    """A searched and refitted model with its training frame."""

    name: str
    frame: TrainingFrame
    result: SearchResult

    def predictions(self, part: str = "test") -> DataFrame:
        rows = self.frame.data.filter(F.col("part") == part)
        out = self.result.model.transform(rows)
        pred = F.col("prediction").cast("int" if self.frame.task == CLASSIFICATION else "double")
        return out.select(*ROW_KEYS, F.col("estimated").cast("int").alias("estimated"), pred.alias("prediction"))


def context(frame: TrainingFrame) -> Context:
    train = frame.train()
    row = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("s")).first()
    return Context(n=int(row.n), sigma=float(row.s or 1.0), n_features=len(frame.feature_cols),
                   n_classes=max(2, len(frame.labels)))


def search_model(spark: SparkSession, data_dir: str, name: str, scaler: str | None = DEFAULT_SCALER,
                 frame: TrainingFrame | None = None, grid: list[dict] | None = None) -> Fitted:
    """Halving search of ``name`` on its training set; refit on all train rows."""
    spec = SPECS[name]
    frame = frame or training_frame(spark, data_dir, spec.task, scaler)
    result = halving_search(frame, builder(name, context(frame)), grid or spec.grid)
    return Fitted(name, frame, result)


def model_predictions(spark: SparkSession, data_dir: str, name: str, scaler: str | None = DEFAULT_SCALER) -> DataFrame:
    """Test-row predictions of model ``name`` after its search."""
    return search_model(spark, data_dir, name, scaler).predictions()


def _job(name: str, scaler: str | None = DEFAULT_SCALER):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return model_predictions(spark, data_dir, name, scaler)

    run.__name__ = name
    run.__doc__ = f"Test-row predictions of the searched ``{name}`` model."
    return run


logistic = _job("logistic")
logistic_cv = _job("logistic_cv")
ridge_classifier = _job("ridge_classifier")
linear_svc = _job("linear_svc")
tree_classifier = _job("tree_classifier")
forest_classifier = _job("forest_classifier")
gbt_classifier = _job("gbt_classifier")
mlp_classifier = _job("mlp_classifier")
ols = _job("ols")
ridge = _job("ridge")
lasso = _job("lasso")
elastic_net = _job("elastic_net")
huber = _job("huber")
tree_regressor = _job("tree_regressor")
forest_regressor = _job("forest_regressor")
extra_trees = _job("extra_trees")
gbt_regressor = _job("gbt_regressor")
glm_poisson_tweedie = _job("glm_poisson_tweedie")
bagging_regressor = _job("bagging_regressor")
gaussian_nb = _job("gaussian_nb")
discrete_nb = _job("discrete_nb", scaler=None)  # its features count as present above 0, before any scaling
perceptron_pa = _job("perceptron_pa")
kernel_svc = _job("kernel_svc")
adaboost_classifier = _job("adaboost_classifier")
sgd_regressor = _job("sgd_regressor")
svr = _job("svr")
adaboost_regressor = _job("adaboost_regressor")
ransac_regressor = _job("ransac_regressor")
