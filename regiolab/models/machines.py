"""Linear machines with any of several losses, and kernels for them.

``LinearMachine``    logistic regression, support-vector classification and
                     regression: a penalised linear fit, made together with
                     all others of a search.
``LandmarkKernel``   the Nystroem map: inner products of mapped rows
                     approximate a kernel, so a linear machine on them is a
                     kernel machine (Williams and Seeger 2001).
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolab.config import cut_lineage
from regiolab.models.batch import ROUGHLY, LinearFit, fit_all, held_out_scores, matrix, slim
from regiolab.models.linear import GramLinearModel

#: Parts of the training rows that choose between several values of C.
INNER_FOLDS = 3


def _fits(config: dict, fold: int = -1, part: int = -1) -> list[LinearFit]:
    """One fit for each value of C that the setting allows."""
    penalty, ratio = config.get("penalty", "l2"), config.get("l1_ratio", 0.5)
    ratio = {"l1": 1.0, "l2": 0.0}.get(penalty, ratio)
    fixed = {"intercept": config.get("fit_intercept", True), "epsilon": config.get("epsilon", 0.1), "fold": fold, "part": part}
    return [LinearFit(config["loss"], l1=ratio / c, l2=(1 - ratio) / c, **fixed) for c in config.get("Cs") or [config.get("C", 1.0)]]


def _chosen(configs: list[dict], rows: DataFrame, folds: list[int], classify: bool) -> list[LinearFit]:
    """For every setting and fold left out, the fit with the C that does best on inner parts of the other rows."""
    open_fits = [(_fits(c, k), [_fits(c, k, part) for part in range(INNER_FOLDS)]) for c in configs for k in folds]
    inner = [fit for fits, parts in open_fits if len(fits) > 1 for part in parts for fit in part]
    scores = iter(held_out_scores(rows, inner, fit_all(rows, inner, ROUGHLY), classify) if inner else [])
    chosen = []
    for fits, _ in open_fits:
        if len(fits) > 1:
            table = np.array([[next(scores) for _ in fits] for _ in range(INNER_FOLDS)])
            chosen.append(fits[int(np.argmax(np.nan_to_num(table, nan=0.0).mean(axis=0)))])
        else:
            chosen += fits
    return chosen


class LinearMachine(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """A linear model that minimises the sum of losses plus a penalty divided by C.

    ``config`` JSON: loss (logistic, hinge, squared_hinge, epsilon_insensitive, huber),
    penalty (l1, l2, elasticnet with l1_ratio), C, fit_intercept, epsilon.
    ``Cs`` lists values from which inner folds choose.
    """

    config = Param(Params._dummy(), "config", "JSON of loss, penalty and C", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", config="{}")
        self._set(**self._input_kwargs)

    def settings(self) -> dict:
        return json.loads(self.getOrDefault(self.config))

    def classifies(self) -> bool:
        return self.settings()["loss"] not in ("epsilon_insensitive", "huber")

    def _fit(self, dataset: DataFrame) -> GramLinearModel:
        rows = cut_lineage(slim(dataset, self.getFeaturesCol(), self.getLabelCol(), INNER_FOLDS))
        weights = fit_all(rows, _chosen([self.settings()], rows, [-1], self.classifies()))[0]
        return GramLinearModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), signTargets=self.classifies(),
            coefficients=json.dumps(weights[:-1].tolist()), intercept=float(weights[-1]),
        )

    @staticmethod
    def scores_together(machines: list[LinearMachine], sample: DataFrame, folds: int) -> list[list[float]]:
        """Each machine's score on every fold of ``sample`` after a fit without it."""
        one = machines[0]
        rows = cut_lineage(slim(sample, one.getFeaturesCol(), one.getLabelCol(), INNER_FOLDS))
        fits = _chosen([m.settings() for m in machines], rows, list(range(folds)), one.classifies())
        scores = held_out_scores(rows, fits, fit_all(rows, fits, ROUGHLY), one.classifies())
        return [scores[k : k + folds] for k in range(0, len(scores), folds)]


def kernel_values(kernel: dict, x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The kernel between all rows of ``x`` and all landmarks."""
    products = x @ landmarks.T
    if kernel["kernel"] == "poly":
        return (kernel.get("gamma", 1.0) * products + 1.0) ** kernel.get("degree", 3)
    squares = (x**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1)[None, :] - 2 * products
    return np.exp(-kernel.get("gamma", 1.0) * np.maximum(squares, 0.0))


class LandmarkKernel(Estimator, HasFeaturesCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the map from landmarks: rows with the lowest hash of their features.

    ``config`` JSON: kernel (rbf or poly), gamma, degree, landmarks.
    """

    config = Param(Params._dummy(), "config", "JSON of the kernel", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", outputCol="kernel_features", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", outputCol="kernel_features", config="{}")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LandmarkKernelModel:
        kernel = json.loads(self.getOrDefault(self.config))
        x = dataset.select(vector_to_array(F.col(self.getFeaturesCol())).alias("x")).distinct()
        chosen = x.orderBy(F.xxhash64("x"), "x").limit(kernel.get("landmarks", 64)).collect()
        landmarks = np.array([r.x for r in chosen])
        values, vectors = np.linalg.eigh(kernel_values(kernel, landmarks, landmarks))
        kept = values > 1e-8 * values.max()
        return LandmarkKernelModel(
            featuresCol=self.getFeaturesCol(), outputCol=self.getOutputCol(), config=self.getOrDefault(self.config),
            learned=json.dumps({"landmarks": landmarks.tolist(), "map": (vectors[:, kept] / np.sqrt(values[kept])).tolist()}),
        )


class LandmarkKernelModel(Model, HasFeaturesCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Maps rows by one matrix product per Arrow batch."""

    config = Param(Params._dummy(), "config", "JSON of the kernel", TypeConverters.toString)
    learned = Param(Params._dummy(), "learned", "JSON of the landmarks and of the map", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", outputCol="kernel_features", config="{}", learned="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kernel, learned = json.loads(self.getOrDefault(self.config)), json.loads(self.getOrDefault(self.learned))
        landmarks, projection = np.array(learned["landmarks"]), np.array(learned["map"])

        @F.arrow_udf("array<double>")
        def mapped(x: pa.Array) -> pa.Array:
            values = kernel_values(kernel, matrix(x), landmarks) @ projection
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(ends, pa.array(values.ravel()))

        return dataset.withColumn(self.getOutputCol(), array_to_vector(mapped(vector_to_array(F.col(self.getFeaturesCol())))))
