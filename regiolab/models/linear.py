"""Least-squares models fitted from one aggregated Gram matrix.

``X'X``, ``X'y``, column means and ``n`` are summed in one Spark job (a
small result whatever the number of rows); the penalised
problem is then solved on the driver.  This gives the exact ordinary, ridge,
lasso and elastic-net solutions (with optional non-negative coefficients)
without an iterative job per step.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolab.models.batch import LinearFit, held_out_scores, products, slim

#: Steps of the path of penalty strengths, and parts of the training rows that choose between them.
PATH_STEPS, PATH_FOLDS = 100, 5


def gram(df: DataFrame, features: str, label: str, weight: str | None = None) -> dict:
    """Sufficient statistics of a linear fit: n, sums, X'X and X'y."""
    arr = vector_to_array(F.col(features))
    probe = df.select(F.size(arr).alias("p")).first()
    if probe is None:
        raise ValueError("cannot fit a linear model on no rows")
    p = probe.p
    x = [F.element_at(arr, i + 1) for i in range(p)]
    y = F.col(label).cast("double")
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    aggs = [F.sum(w).alias("n"), F.sum(w * y).alias("sy"), F.sum(w * y * y).alias("syy")]
    aggs += [F.sum(w * x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(w * x[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(w * x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    r = df.agg(*aggs).first().asDict()
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = r[f"sxx{i}_{j}"] or 0.0
    return {
        "n": r["n"] or 0.0, "sy": r["sy"] or 0.0, "syy": r["syy"] or 0.0,
        "sx": np.array([r[f"sx{i}"] or 0.0 for i in range(p)]),
        "sxy": np.array([r[f"sxy{i}"] or 0.0 for i in range(p)]),
        "xx": xx,
    }


def as_gram(products: np.ndarray) -> dict:
    """The statistics of ``gram`` from products of features, a column of ones and the label."""
    p = len(products) - 2
    return {"n": products[p, p], "sy": products[p, -1], "syy": products[-1, -1], "sx": products[:p, p], "sxy": products[:p, -1], "xx": products[:p, :p]}


def squared_error(g: dict, w: np.ndarray, b: float) -> float:
    """The sum of squared errors of a linear model on the rows behind ``g``."""
    fitted = w @ g["xx"] @ w + 2 * b * (w @ g["sx"]) + b * b * g["n"]
    return max(float(g["syy"] - 2 * (w @ g["sxy"] + b * g["sy"]) + fitted), 0.0)


def _centred(g: dict, intercept: bool):
    n = g["n"]
    if intercept and n > 0:
        mx, my = g["sx"] / n, g["sy"] / n
        cxx = g["xx"] - n * np.outer(mx, mx)
        cxy = g["sxy"] - n * mx * my
        return cxx, cxy, mx, my
    p = len(g["sx"])
    return g["xx"], g["sxy"], np.zeros(p), 0.0


def solve(g: dict, alpha: float = 0.0, l1_ratio: float = 0.0, intercept: bool = True,
          positive: bool = False, objective: str = "ridge", iterations: int = 5000, tol: float = 1e-10,
          start: np.ndarray | None = None):
    """Coefficients and intercept of a penalised least-squares fit.

    ``objective="ridge"``: SSE + alpha ||w||^2 (alpha 0 is ordinary least
    squares).  ``objective="enet"``: (1/2n) SSE + alpha r ||w||_1 +
    alpha (1 - r)/2 ||w||^2, solved by coordinate descent on the Gram
    matrix from ``start``; ``positive`` keeps coefficients non-negative.
    """
    cxx, cxy, mx, my = _centred(g, intercept)
    p = len(cxy)
    n = max(g["n"], 1.0)
    if objective == "ridge" and not positive:
        a = cxx + alpha * np.eye(p)
        w = np.linalg.lstsq(a, cxy, rcond=None)[0]
    else:
        if objective == "ridge":
            l1, l2 = 0.0, alpha
        else:
            l1, l2 = alpha * l1_ratio * n, alpha * (1.0 - l1_ratio) * n
        w = np.zeros(p) if start is None else start.copy()
        diag = np.diag(cxx)
        for _ in range(iterations):
            delta = 0.0
            for j in range(p):
                if diag[j] <= 0:
                    continue
                rho = cxy[j] - cxx[j] @ w + cxx[j, j] * w[j]
                if positive and rho < 0:
                    new = 0.0
                else:
                    new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (diag[j] + l2)
                delta = max(delta, abs(new - w[j]))
                w[j] = new
            if delta < tol:
                break
    b = float(my - mx @ w) if intercept else 0.0
    return w, b


def penalty_path(g: dict, l1_ratio: float, intercept: bool) -> np.ndarray:
    """Strengths from the one that leaves no coefficient down to a thousandth of it."""
    _, cxy, _, _ = _centred(g, intercept)
    return np.abs(cxy).max() / (max(g["n"], 1.0) * l1_ratio) * np.logspace(0, -3, PATH_STEPS)


def along_path(g: dict, alphas: np.ndarray, l1_ratio: float, intercept: bool, positive: bool) -> list[tuple[np.ndarray, float]]:
    """Elastic-net fits for falling ``alphas``, each starting from the one before."""
    fits, w = [], None
    for alpha in alphas:
        w, b = solve(g, alpha, l1_ratio, intercept, positive, "enet", start=w, tol=1e-7)
        fits.append((w, b))
    return fits


def best_on_path(parts: list[np.ndarray], l1_ratio: float, intercept: bool, positive: bool) -> float:
    """The strength with the least error over all parts, each predicted from the products of the others."""
    whole = sum(parts)
    alphas = penalty_path(as_gram(whole), l1_ratio, intercept)
    errors = np.zeros(len(alphas))
    for part in parts:
        fits = along_path(as_gram(whole - part), alphas, l1_ratio, intercept, positive)
        errors += [squared_error(as_gram(part), w, b) for w, b in fits]
    return float(alphas[np.argmin(errors)])


class _LinearParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    alpha = Param(Params._dummy(), "alpha", "penalty strength", TypeConverters.toFloat)
    l1Ratio = Param(Params._dummy(), "l1Ratio", "share of the L1 penalty (elastic net)", TypeConverters.toFloat)
    fitIntercept = Param(Params._dummy(), "fitIntercept", "fit an intercept", TypeConverters.toBoolean)
    positive = Param(Params._dummy(), "positive", "non-negative coefficients", TypeConverters.toBoolean)
    objective = Param(Params._dummy(), "objective", "ridge or enet", TypeConverters.toString)
    signTargets = Param(Params._dummy(), "signTargets", "classify by regressing on +1/-1 targets", TypeConverters.toBoolean)
    path = Param(Params._dummy(), "path", "choose alpha along a path by inner cross-validation", TypeConverters.toBoolean)


class GramLinearRegression(Estimator, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Exact penalised least squares from an aggregated Gram matrix.

    With ``signTargets`` the binary label is mapped to -1/+1 and the model
    predicts class 1 when the score is positive (a ridge classifier).
    """

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 alpha=0.0, l1Ratio=0.0, fitIntercept=True, positive=False, objective="ridge", signTargets=False,
                 path=False):
        super().__init__()
        self._setDefault(path=False, alpha=0.0, l1Ratio=0.0, fitIntercept=True, positive=False, objective="ridge",
                         signTargets=False, featuresCol="features", labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _rows(self, dataset: DataFrame) -> DataFrame:
        label = F.col(self.getLabelCol())
        if self.getOrDefault(self.signTargets):
            label = F.when(label > 0, 1.0).otherwise(-1.0)
        return slim(dataset, self.getFeaturesCol(), label, PATH_FOLDS)

    def solved(self, parts: list[np.ndarray]) -> tuple[np.ndarray, float]:
        """Coefficients and intercept from the products of all parts of the training rows."""
        ratio, intercept, positive = (self.getOrDefault(p) for p in (self.l1Ratio, self.fitIntercept, self.positive))
        alpha = best_on_path(parts, ratio, intercept, positive) if self.getOrDefault(self.path) else self.getOrDefault(self.alpha)
        return solve(as_gram(sum(parts)), alpha, ratio, intercept, positive, self.getOrDefault(self.objective))

    def _fit(self, dataset: DataFrame) -> "GramLinearModel":
        found = products(self._rows(dataset), PATH_FOLDS)
        if not found:
            raise ValueError("cannot fit a linear model on no rows")
        w, b = self.solved([found[k] for k in sorted(found)])
        return GramLinearModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
            coefficients=json.dumps([float(v) for v in w]), intercept=float(b),
            signTargets=self.getOrDefault(self.signTargets),
        )

    @staticmethod
    def scores_together(estimators: list[GramLinearRegression], sample: DataFrame, folds: int) -> list[list[float]]:
        """Each estimator's score on every fold of ``sample`` after a fit without it, from one pass over the rows."""
        rows = estimators[0]._rows(sample)
        found = products(rows, PATH_FOLDS)
        fits, weights = [], []
        for estimator in estimators:
            for k in range(folds):
                rest = [found[key] for key in sorted(found) if key[0] != k]
                w, b = estimator.solved(rest) if rest else (np.zeros(len(next(iter(found.values()))) - 2), 0.0)
                fits.append(LinearFit("squared", fold=k))
                weights.append(np.append(w, b))
        scores = held_out_scores(rows, fits, np.array(weights), estimators[0].getOrDefault(estimators[0].signTargets))
        return [scores[k : k + folds] for k in range(0, len(scores), folds)]


class GramLinearModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted linear model; scoring is a column expression."""

    coefficients = Param(Params._dummy(), "coefficients", "JSON list of coefficients", TypeConverters.toString)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)
    signTargets = Param(Params._dummy(), "signTargets", "predict the sign as class 0/1", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", coefficients="[]", intercept=0.0,
                 signTargets=False):
        super().__init__()
        self._setDefault(signTargets=False)
        self._set(**self._input_kwargs)

    def score(self, features) -> F.Column:
        arr = vector_to_array(features)
        w = json.loads(self.getOrDefault(self.coefficients))
        s = F.lit(float(self.getOrDefault(self.intercept)))
        for i, c in enumerate(w):
            s = s + F.lit(c) * F.element_at(arr, i + 1)
        return s

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.score(F.col(self.getFeaturesCol()))
        if self.getOrDefault(self.signTargets):
            s = F.when(s > 0, 1.0).otherwise(0.0)
        return dataset.withColumn(self.getPredictionCol(), s)
