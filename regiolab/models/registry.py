"""Model names -> estimator builders, grids and tasks.

Grids are small and valid versions of the searched axes (a trial budget
keeps a search to a few dozen fits).  Penalty strengths are converted from
the per-sum conventions of the model definitions to MLlib's per-mean ones
using the number of training rows ``n`` (and the label's standard
deviation ``sigma`` where MLlib standardises the label).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Callable

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml import Pipeline

from regiolab.models.custom import ClosedFormNaiveBayes, MixedOnlineLinear, Ransac
from regiolab.models.linear import GramLinearRegression
from regiolab.models.machines import LandmarkKernel, LinearMachine
from regiolab.models.network import DenseNetwork
from regiolab.models.trees import TreeEnsemble

CLASSIFICATION = "classification"
REGRESSION = "regression"
SEED = 42


@dataclass(frozen=True)
class Context:
    """Facts about the training rows that penalty conversions need."""

    n: int
    sigma: float
    n_features: int
    n_classes: int = 2


@dataclass(frozen=True)
class ModelSpec:
    name: str
    task: str
    grid: list[dict]
    make: Callable[[dict, Context], object]


def _machine(loss: str | None = None):
    """A linear machine behind the kernel map that the setting names, if any."""

    def make(p: dict, ctx: Context):
        kernel = {k: p[k] for k in ("kernel", "gamma", "degree") if k in p}
        config = {k: v for k, v in p.items() if k not in kernel} | ({"loss": loss} if loss else {})
        if kernel.get("kernel", "linear") == "linear":
            return LinearMachine(config=_cfg(**config))
        machine = LinearMachine(featuresCol="kernel_features", config=_cfg(**config))
        return Pipeline(stages=[LandmarkKernel(config=_cfg(**kernel)), machine])

    return make


def _trees(**fixed):
    """An ensemble whose fixed traits are completed by the searched ones."""

    def make(p: dict, ctx: Context):
        return TreeEnsemble(config=_cfg(seed=SEED, **fixed, **p))

    return make


def _mlp(p: dict, ctx: Context):
    fitted = {k: v for k, v in p.items() if k != "hidden"}
    return DenseNetwork(config=_cfg(layers=[ctx.n_features, *p["hidden"], ctx.n_classes], seed=SEED, **fitted))


def _gram(p: dict, ctx: Context, **fixed):
    kw = {"alpha": float(p.get("alpha", 0.0)), "fitIntercept": p.get("fit_intercept", True),
          "positive": p.get("positive", False), "path": p.get("path", False)}
    kw.update(fixed)
    if "l1_ratio" in p:
        kw["l1Ratio"] = float(p["l1_ratio"])
    return GramLinearRegression(**kw)


def _huber(p: dict, ctx: Context):
    """``alpha`` times the squared norm, as a penalty divided by C."""
    return LinearMachine(config=_cfg(loss="huber", C=0.5 / p["alpha"], epsilon=p["epsilon"], fit_intercept=p["fit_intercept"]))


def _glm(p: dict, ctx: Context):
    if p.get("family", "poisson") == "poisson":
        return GeneralizedLinearRegression(family="poisson", link="log", regParam=float(p.get("alpha", 0.0)), maxIter=50)
    return GeneralizedLinearRegression(family="tweedie", variancePower=float(p.get("power", 1.5)), linkPower=0.0,
                                       regParam=float(p.get("alpha", 0.0)), maxIter=50)


SPECS: dict[str, ModelSpec] = {}


def register(spec: ModelSpec) -> ModelSpec:
    SPECS[spec.name] = spec
    return spec


for _spec in [
    ModelSpec("logistic", CLASSIFICATION, [
        {"penalty": "l2", "C": 1.0, "fit_intercept": True, "tol": 1e-6},
        {"penalty": "l2", "C": 0.1, "fit_intercept": True, "tol": 1e-4},
        {"penalty": "l1", "C": 1.0, "fit_intercept": True, "tol": 1e-6},
        {"penalty": "elasticnet", "l1_ratio": 0.5, "C": 10.0, "fit_intercept": False, "tol": 1e-6},
    ], _machine("logistic")),
    ModelSpec("logistic_cv", CLASSIFICATION, [
        {"Cs": [0.01, 0.22, 4.6, 100.0], "penalty": "l2", "fit_intercept": True},
        {"Cs": [0.01, 1.0, 100.0], "penalty": "l1", "fit_intercept": False},
    ], _machine("logistic")),
    ModelSpec("ridge_classifier", CLASSIFICATION, [
        {"alpha": 1.0, "fit_intercept": True}, {"alpha": 5.0, "fit_intercept": True},
        {"alpha": 10.0, "fit_intercept": True}, {"alpha": 1.0, "fit_intercept": False},
    ], lambda p, ctx: _gram(p, ctx, signTargets=True)),
    ModelSpec("linear_svc", CLASSIFICATION, [
        {"penalty": penalty, "loss": loss, "C": c}
        for penalty, loss in (("l2", "hinge"), ("l2", "squared_hinge"), ("l1", "squared_hinge")) for c in (0.1, 1.0, 10.0)
    ], _machine()),
    ModelSpec("tree_classifier", CLASSIFICATION, [
        {"criterion": "gini", "depth": 4}, {"criterion": "entropy", "depth": 8, "min_leaf": 5},
        {"criterion": "gini", "depth": 12, "min_split": 40}, {"criterion": "entropy", "depth": 2},
    ], _trees(classes=2)),
    ModelSpec("forest_classifier", CLASSIFICATION, [
        {"trees": 20, "depth": 5}, {"trees": 40, "depth": 8, "min_split": 10},
        {"trees": 10, "depth": 12, "criterion": "entropy"}, {"trees": 30, "depth": 3, "min_leaf": 5},
    ], _trees(classes=2, bootstrap=True, features="sqrt")),
    ModelSpec("extra_trees_classifier", CLASSIFICATION, [{"trees": 20, "depth": 6}, {"trees": 40, "depth": 10}], _trees(classes=2, features="sqrt")),
    ModelSpec("gbt_classifier", CLASSIFICATION, [
        {"trees": 20, "depth": 3, "rate": 0.1}, {"trees": 40, "depth": 3, "rate": 0.1},
        {"trees": 20, "depth": 5, "rate": 0.2}, {"trees": 10, "depth": 2, "rate": 0.3},
    ], _trees(classes=2)),
    ModelSpec("mlp_classifier", CLASSIFICATION, [
        {"hidden": [8], "solver": "l-bfgs", "max_iter": 100},
        {"hidden": [16, 8], "solver": "l-bfgs", "max_iter": 200},
        {"hidden": [8], "solver": "gd", "max_iter": 200, "step": 0.1},
        {"hidden": [4], "solver": "l-bfgs", "max_iter": 50},
    ], _mlp),
    ModelSpec("ols", REGRESSION, [{"fit_intercept": True}, {"fit_intercept": False}],
              lambda p, ctx: _gram(p, ctx)),
    ModelSpec("ridge", REGRESSION, [{"alpha": a} for a in (0.001, 0.1, 1.0, 5.0)], lambda p, ctx: _gram(p, ctx)),
    ModelSpec("lasso", REGRESSION, [{"alpha": a, "l1_ratio": 1.0} for a in (0.001, 0.01, 0.1, 1.0)],
              lambda p, ctx: _gram(p, ctx, objective="enet")),
    ModelSpec("elastic_net", REGRESSION, [
        {"alpha": 0.01, "l1_ratio": 0.5, "fit_intercept": True, "positive": False},
        {"alpha": 0.1, "l1_ratio": 0.9, "fit_intercept": True, "positive": True},
        {"alpha": 0.001, "l1_ratio": 0.1, "fit_intercept": False, "positive": False},
        {"alpha": 1.0, "l1_ratio": 0.5, "fit_intercept": True, "positive": True},
        {"path": True, "l1_ratio": 0.5, "fit_intercept": True, "positive": False},
        {"path": True, "l1_ratio": 0.9, "fit_intercept": True, "positive": True},
    ], lambda p, ctx: _gram(p, ctx, objective="enet")),
    ModelSpec("huber", REGRESSION, [
        {"epsilon": 1.35, "alpha": 1e-4, "fit_intercept": True}, {"epsilon": 2.0, "alpha": 1e-2, "fit_intercept": True},
        {"epsilon": 3.0, "alpha": 1e-4, "fit_intercept": False}, {"epsilon": 1.1, "alpha": 1.0, "fit_intercept": True},
    ], _huber),
    ModelSpec("tree_regressor", REGRESSION, [
        {"depth": 3}, {"depth": 6, "min_leaf": 5}, {"depth": 10, "min_split": 20, "features": "sqrt"}, {"depth": 19},
    ], _trees()),
    ModelSpec("forest_regressor", REGRESSION, [
        {"trees": 9, "depth": 6, "features": "onethird"}, {"trees": 5, "depth": 10, "min_split": 10, "features": "onethird"},
        {"trees": 3, "depth": 3, "features": "onethird"}, {"trees": 9, "depth": 12, "features": "all"},
    ], _trees(bootstrap=True)),
    ModelSpec("extra_trees", REGRESSION, [
        {"trees": 9, "depth": 6, "features": "sqrt"}, {"trees": 5, "depth": 12, "features": "onethird"},
        {"trees": 3, "depth": 4, "features": "sqrt"}, {"trees": 9, "depth": 8, "features": "onethird", "min_split": 10},
    ], _trees()),
    ModelSpec("gbt_regressor", REGRESSION, [
        {"trees": 20, "depth": 3, "rate": 0.1}, {"trees": 40, "depth": 4, "rate": 0.1, "min_gain": 0.01},
        {"trees": 10, "depth": 5, "rate": 0.3}, {"trees": 30, "depth": 2, "rate": 0.2},
    ], _trees()),
    ModelSpec("glm_poisson_tweedie", REGRESSION, [
        {"family": "poisson", "alpha": 0.0}, {"family": "poisson", "alpha": 0.1},
        {"family": "tweedie", "power": 1.5, "alpha": 0.0}, {"family": "tweedie", "power": 1.2, "alpha": 0.1},
    ], _glm),
    ModelSpec("bagging_regressor", REGRESSION, [{"trees": k, "depth": 10} for k in (1, 5, 10, 19)], _trees(bootstrap=True)),
]:
    register(_spec)


def builder(name: str, ctx: Context):
    """``params -> Estimator`` for model ``name`` with the given context."""
    spec = SPECS[name]
    return lambda params: spec.make(params, ctx)


# --- models built from custom estimators ---------------------------------

def _cfg(**kw) -> str:
    return json.dumps(kw, sort_keys=True)


def _perceptron_pa(p: dict, ctx: Context):
    return MixedOnlineLinear(config=_cfg(seed=SEED, epochs=8, **p))


for _spec in [
    ModelSpec("gaussian_nb", CLASSIFICATION, [{"var_smoothing": v} for v in (1e-9, 1e-6, 1e-3, 1e-1)],
              lambda p, ctx: ClosedFormNaiveBayes(config=_cfg(kind="gaussian", **p))),
    ModelSpec("discrete_nb", CLASSIFICATION, [
        {"alpha": 1.0, "fit_prior": True}, {"alpha": 0.1, "fit_prior": True},
        {"alpha": 1.0, "fit_prior": False}, {"alpha": 10.0, "fit_prior": False},
    ], lambda p, ctx: ClosedFormNaiveBayes(config=_cfg(kind="bernoulli", **p))),
    ModelSpec("perceptron_pa", CLASSIFICATION, [
        {"kind": "perceptron", "penalty": None, "alpha": 1e-4, "fit_intercept": True},
        {"kind": "perceptron", "penalty": "l2", "alpha": 1e-3, "class_weight": "balanced", "fit_intercept": True},
        {"kind": "pa", "C": 1.0, "fit_intercept": True},
        {"kind": "pa", "C": 0.1, "class_weight": "balanced", "fit_intercept": False},
    ], _perceptron_pa),
    ModelSpec("perceptron", CLASSIFICATION, [
        {"kind": "perceptron", "penalty": None, "alpha": 1e-4, "fit_intercept": True},
        {"kind": "perceptron", "penalty": "elasticnet", "alpha": 1e-4, "class_weight": "balanced", "fit_intercept": True},
    ], _perceptron_pa),
    ModelSpec("passive_aggressive", CLASSIFICATION, [
        {"kind": "pa", "C": 1.0, "fit_intercept": True}, {"kind": "pa", "C": 0.1, "fit_intercept": True},
    ], _perceptron_pa),
    ModelSpec("kernel_svc", CLASSIFICATION, [
        {"kernel": "rbf", "C": 1.0, "gamma": 0.5}, {"kernel": "rbf", "C": 10.0, "gamma": 0.5},
        {"kernel": "rbf", "C": 100.0, "gamma": 0.5}, {"kernel": "poly", "C": 1.0, "degree": 3},
        {"kernel": "poly", "C": 10.0, "degree": 3}, {"kernel": "linear", "C": 1.0}, {"kernel": "linear", "C": 100.0},
    ], _machine("hinge")),
    ModelSpec("adaboost_classifier", CLASSIFICATION, [
        {"trees": 5}, {"trees": 15}, {"trees": 30}, {"trees": 49},
    ], _trees(classes=2, depth=1, reweigh="samme")),
    ModelSpec("sgd_regressor", REGRESSION, [
        {"loss": "squared_error", "penalty": "l2", "alpha": 1e-4, "learning_rate": "invscaling", "eta0": 0.01},
        {"loss": "huber", "penalty": "l1", "alpha": 1e-3, "learning_rate": "invscaling", "eta0": 0.01},
        {"loss": "epsilon_insensitive", "penalty": "elasticnet", "alpha": 1e-4, "learning_rate": "constant", "eta0": 0.001},
        {"loss": "squared_epsilon_insensitive", "penalty": "l2", "alpha": 1e-3, "learning_rate": "constant", "eta0": 0.001},
    ], lambda p, ctx: MixedOnlineLinear(config=_cfg(kind="sgd", seed=SEED, epochs=8, **p))),
    ModelSpec("svr", REGRESSION, [
        {"kernel": "rbf", "C": 1.0, "gamma": 0.5, "epsilon": 0.1},
        {"kernel": "rbf", "C": 10.0, "gamma": 0.1, "epsilon": 0.2},
        {"kernel": "poly", "C": 1.0, "degree": 2, "epsilon": 0.1},
        {"kernel": "linear", "C": 1.0, "epsilon": 0.1},
    ], _machine("epsilon_insensitive")),
    ModelSpec("adaboost_regressor", REGRESSION, [
        {"trees": 5, "reweigh": "linear"}, {"trees": 10, "reweigh": "square"},
        {"trees": 5, "reweigh": "exponential"}, {"trees": 15, "reweigh": "linear"}, {"trees": 49, "reweigh": "square"},
    ], _trees(depth=3)),
    ModelSpec("ransac_regressor", REGRESSION, [
        {"min_samples": 10, "trials": 30, "loss": "absolute_error"},
        {"min_samples": 50, "trials": 20, "loss": "squared_error"},
    ], lambda p, ctx: Ransac(config=_cfg(seed=SEED, **p))),
]:
    register(_spec)

ISOLATION_GRID = [
    {"n_estimators": 10, "bootstrap": False}, {"n_estimators": 50, "bootstrap": True},
    {"n_estimators": 95, "bootstrap": False},
]
