"""Estimators that MLlib lacks, built from Spark passes.

* ``ClosedFormNaiveBayes``  Gaussian or Bernoulli naive Bayes from one
  per-class aggregate (MLlib's Gaussian model cannot tune the variance
  smoothing, and its Bernoulli model cannot use a uniform prior).
* ``MixedOnlineLinear``     perceptron, passive-aggressive and SGD
  regression: every epoch each part of the rows runs the online updates from
  the current weights and the weights are averaged (iterative parameter mixing,
  McDonald et al. 2010).  A small training set is one part.
* ``IsolationForest``       isolation trees (Liu et al. 2008) grown per tree
  on a row sample in ``applyInPandas``; scoring is a pandas UDF.
* ``Ransac``                random small subsets fitted from per-trial Gram
  matrices in one aggregate, inliers counted for all trials in one pass, and
  the best consensus set refitted.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from regiolab.config import cut_lineage
from regiolab.models.batch import LinearFit, Steps, finish_all, held_out_scores, slim
from regiolab.models.linear import GramLinearModel, gram, solve


def _config_param(doc: str) -> Param:
    return Param(Params._dummy(), "config", doc, TypeConverters.toString)


def _features(col: str) -> Column:
    return vector_to_array(F.col(col))


# --- naive Bayes --------------------------------------------------------

class ClosedFormNaiveBayes(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Naive Bayes fitted from per-class moments (``kind`` gaussian or bernoulli)."""

    config = _config_param("JSON: kind, var_smoothing, alpha, fit_prior")

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", config="{}")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "NaiveBayesModel":
        cfg = json.loads(self.getOrDefault(self.config))
        kind = cfg.get("kind", "gaussian")
        arr = _features(self.getFeaturesCol())
        p = dataset.select(F.size(arr)).first()[0]
        xs = [F.element_at(arr, i + 1) for i in range(p)]
        y = F.col(self.getLabelCol())
        if kind == "gaussian":
            aggs = [F.count(F.lit(1)).alias("n")]
            aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
            aggs += [F.var_pop(x).alias(f"v{i}") for i, x in enumerate(xs)]
        else:
            aggs = [F.count(F.lit(1)).alias("n")] + [F.sum((x > 0).cast("double")).alias(f"k{i}") for i, x in enumerate(xs)]
        rows = dataset.groupBy(y.alias("c")).agg(*aggs).orderBy("c").collect()
        total = sum(r.n for r in rows)
        classes = [float(r.c) for r in rows]
        if cfg.get("fit_prior", True):
            log_prior = [math.log(r.n / total) for r in rows]
        else:
            log_prior = [-math.log(len(rows))] * len(rows)
        model = {"kind": kind, "classes": classes, "log_prior": log_prior}
        if kind == "gaussian":
            overall = dataset.agg(*[F.var_pop(x).alias(f"v{i}") for i, x in enumerate(xs)]).first()
            eps = float(cfg.get("var_smoothing", 1e-9)) * max((overall[f"v{i}"] or 0.0) for i in range(p))
            model["mean"] = [[r[f"m{i}"] for i in range(p)] for r in rows]
            model["var"] = [[(r[f"v{i}"] or 0.0) + eps for i in range(p)] for r in rows]
        else:
            a = float(cfg.get("alpha", 1.0))
            model["prob"] = [[(r[f"k{i}"] + a) / (r.n + 2 * a) for i in range(p)] for r in rows]
        return NaiveBayesModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                               fitted=json.dumps(model))


class NaiveBayesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    fitted = Param(Params._dummy(), "fitted", "JSON of the fitted model", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", fitted="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = json.loads(self.getOrDefault(self.fitted))
        arr = _features(self.getFeaturesCol())
        scores = []
        for ci, _ in enumerate(m["classes"]):
            s = F.lit(m["log_prior"][ci])
            if m["kind"] == "gaussian":
                for i, (mu, var) in enumerate(zip(m["mean"][ci], m["var"][ci])):
                    var = var if var > 0 else 1e-300
                    x = F.element_at(arr, i + 1)
                    s = s - F.lit(0.5 * math.log(2 * math.pi * var)) - (x - F.lit(mu)) * (x - F.lit(mu)) / F.lit(2 * var)
            else:
                for i, pr in enumerate(m["prob"][ci]):
                    x = (F.element_at(arr, i + 1) > 0).cast("double")
                    s = s + x * F.lit(math.log(pr)) + (1 - x) * F.lit(math.log(1 - pr))
            scores.append(s)
        best = F.lit(m["classes"][0])
        best_score = scores[0]
        for ci in range(1, len(scores)):
            better = scores[ci] > best_score
            best = F.when(better, F.lit(m["classes"][ci])).otherwise(best)
            best_score = F.greatest(best_score, scores[ci])
        return dataset.withColumn(self.getPredictionCol(), best)


# --- online linear models with parameter mixing -------------------------

def _online_epoch(x_all: np.ndarray, y_all: np.ndarray, w: np.ndarray, b: float, cfg: dict, step0: int, rng) -> tuple[np.ndarray, float]:
    kind = cfg["kind"]
    alpha = float(cfg.get("alpha", 1e-4))
    penalty = cfg.get("penalty")
    fit_b = cfg.get("fit_intercept", True)
    eta0 = float(cfg.get("eta0", 1.0 if kind in ("perceptron", "pa") else 0.01))
    eps = float(cfg.get("epsilon", 0.1))
    weights = cfg.get("class_weight") or {}
    t = step0
    for i in rng.permutation(len(y_all)):
        x, y = x_all[i], y_all[i]
        t += 1
        if kind == "sgd":
            eta = eta0 / (t ** 0.25) if cfg.get("learning_rate", "invscaling") == "invscaling" else eta0
        else:
            eta = eta0
        p = float(w @ x + b)
        if kind in ("perceptron", "pa"):
            ys = 1.0 if y > 0 else -1.0
            cw = float(weights.get(str(int(y > 0)), 1.0))
            if kind == "perceptron":
                g = -ys * cw if ys * p <= 0 else 0.0
                step = eta
            else:
                loss = max(0.0, 1.0 - ys * p)
                norm = float(x @ x) + (1.0 if fit_b else 0.0)
                step = min(float(cfg.get("C", 1.0)), loss / norm) if norm > 0 else 0.0
                g = -ys * cw if loss > 0 else 0.0
        else:
            r = p - y
            loss = cfg.get("loss", "squared_error")
            if loss == "squared_error":
                g = r
            elif loss == "huber":
                g = r if abs(r) <= eps else eps * math.copysign(1.0, r)
            elif loss == "epsilon_insensitive":
                g = math.copysign(1.0, r) if abs(r) > eps else 0.0
            else:
                g = 2.0 * (abs(r) - eps) * math.copysign(1.0, r) if abs(r) > eps else 0.0
            step = eta
        if penalty in ("l2", "elasticnet"):
            share = 1.0 if penalty == "l2" else 1.0 - float(cfg.get("l1_ratio", 0.15))
            w = w * (1.0 - step * alpha * share)
        if g != 0.0:
            w = w - step * g * x
            if fit_b:
                b = b - step * g
        if penalty in ("l1", "elasticnet"):
            share = 1.0 if penalty == "l1" else float(cfg.get("l1_ratio", 0.15))
            w = np.sign(w) * np.maximum(np.abs(w) - step * alpha * share, 0.0)
    return w, b


#: What an online learner asks for first when its classes are to weigh the same: how many rows each class has.
CLASS_SIZES = np.array([-1.0])


def _epochs(cfg: dict, size: int) -> Steps:
    """Weights and intercept after all epochs; each asks for them as moved by every part of the rows."""
    state, step, weights = np.zeros(size + 1), 0, np.ones(2)
    if cfg.get("class_weight") == "balanced":
        counts = yield CLASS_SIZES
        if counts is None:
            return state
        weights = counts.sum() / (2.0 * np.maximum(counts, 1))
    for epoch in range(int(cfg.get("epochs", 8))):
        found = yield np.concatenate([state, weights, [step, epoch]])
        if found is None:
            break
        total, parts = found[-2:]
        state = found[:-2] / total
        step += int(total / parts)
    return state


def _moved(cfg: dict, left_out: int, asked: np.ndarray, x: np.ndarray, y: np.ndarray, fold: np.ndarray, part: np.ndarray) -> np.ndarray | None:
    """The weights after one epoch on these rows times their number, that number, and 1 for the part itself."""
    own = fold != left_out
    if not own.any():
        return None
    x, y = x[own], y[own]
    if len(asked) == len(CLASS_SIZES):
        return np.array([(y <= 0).sum(), (y > 0).sum()], dtype=float)
    (*w, b), weights, (step, epoch) = asked[:-4], asked[-4:-2], asked[-2:].astype(int)
    cfg = cfg | {"class_weight": {"0": weights[0], "1": weights[1]}}
    rng = np.random.RandomState((int(cfg.get("seed", 42)) * 1000003 + int(epoch) * 7919 + len(y)) % (2**31))
    moved, b = _online_epoch(x, y, np.array(w), float(b), cfg, int(step), rng)
    return np.concatenate([np.append(moved, b) * len(y), [len(y), 1]])


class MixedOnlineLinear(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Perceptron, passive-aggressive or SGD regression by parameter mixing.

    ``config`` JSON: ``kind`` (perceptron, pa, sgd), ``epochs``, ``seed`` and
    the update rule's settings.  Classifiers predict class 1 when the score
    is positive.  All learners of a search go through the rows together.
    """

    config = _config_param("JSON settings of the online learner")

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", config="{}")
        self._set(**self._input_kwargs)

    def settings(self) -> dict:
        return json.loads(self.getOrDefault(self.config))

    def classifies(self) -> bool:
        return self.settings()["kind"] in ("perceptron", "pa")

    @staticmethod
    def learned(rows: DataFrame, configs: list[dict], left_out: list[int]) -> np.ndarray:
        """Weights of every learner without the fold that it leaves out, the intercept last."""
        first = rows.select(F.size("x")).first()
        if first is None:
            raise ValueError("cannot fit a linear model on no rows")
        steps, sums = lambda k: _epochs(configs[k], first[0]), lambda k, *data: _moved(configs[k], left_out[k], *data)
        return np.array(finish_all(rows, len(configs), steps, sums))

    def _fit(self, dataset: DataFrame) -> GramLinearModel:
        rows = cut_lineage(slim(dataset, self.getFeaturesCol(), self.getLabelCol()))
        weights = self.learned(rows, [self.settings()], [-1])[0]
        return GramLinearModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                               coefficients=json.dumps(weights[:-1].tolist()), intercept=float(weights[-1]),
                               signTargets=self.classifies())

    @staticmethod
    def scores_together(learners: list[MixedOnlineLinear], sample: DataFrame, folds: int) -> list[list[float]]:
        """Each learner's score on every fold of ``sample`` after learning without it."""
        one = learners[0]
        rows = cut_lineage(slim(sample, one.getFeaturesCol(), one.getLabelCol()))
        left_out = [k for _ in learners for k in range(folds)]
        weights = one.learned(rows, [e.settings() for e in learners for _ in range(folds)], left_out)
        scores = held_out_scores(rows, [LinearFit("squared", fold=k) for k in left_out], weights, one.classifies())
        return [scores[k : k + folds] for k in range(0, len(scores), folds)]


# --- isolation forest --------------------------------------------------------

def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a BST of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng, limit: int):
    nodes = []

    def build(idx, depth):
        node_id = len(nodes)
        nodes.append(None)
        sub = x[idx]
        if depth >= limit or len(idx) <= 1 or np.all(sub.max(axis=0) == sub.min(axis=0)):
            nodes[node_id] = (-1, 0.0, -1, -1, len(idx))
            return node_id
        usable = np.where(sub.max(axis=0) > sub.min(axis=0))[0]
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        thr = float(rng.uniform(lo, hi))
        left = build(idx[sub[:, f] < thr], depth + 1)
        right = build(idx[sub[:, f] >= thr], depth + 1)
        nodes[node_id] = (f, thr, left, right, len(idx))
        return node_id

    build(np.arange(len(x)), 0)
    return nodes


def _path_lengths(x: np.ndarray, nodes) -> np.ndarray:
    feature, threshold, left, right, size = (np.array(c) for c in zip(*nodes))
    node, depth = np.zeros(len(x), int), np.zeros(len(x))
    inner = np.flatnonzero(feature[node] >= 0)
    while len(inner):
        at = node[inner]
        node[inner] = np.where(x[inner, feature[at]] < threshold[at], left[at], right[at])
        depth[inner] += 1
        inner = inner[feature[node[inner]] >= 0]
    return depth + np.array([_c(n) for n in size])[node]


class IsolationForest(Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Isolation forest; the model adds an anomaly ``score`` in (0, 1]."""

    config = _config_param("JSON: n_estimators, max_samples, bootstrap, seed")

    @keyword_only
    def __init__(self, *, featuresCol="features", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", config="{}")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IsolationForestModel":
        cfg = json.loads(self.getOrDefault(self.config))
        trees = int(cfg.get("n_estimators", 100))
        seed = int(cfg.get("seed", 42))
        rows = dataset.select(_features(self.getFeaturesCol()).alias("_x")).withColumn("_id", F.monotonically_increasing_id())
        n = rows.count()
        psi = int(min(int(cfg.get("max_samples", 256)), n))
        fraction = min(1.0, 2.0 * psi / max(n, 1))
        tree_ids = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
        key = F.xxhash64(F.lit(seed), F.col("tree"), F.col("_x").cast("string"), F.col("_id"))
        sampled = rows.select("_x", "_id", tree_ids).withColumn("_u", (F.abs(key) % 1_000_000) / 1e6).filter(F.col("_u") < fraction)
        bootstrap = bool(cfg.get("bootstrap", False))
        limit = int(math.ceil(math.log2(max(psi, 2))))

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            t = int(pdf["tree"].iloc[0])
            rng = np.random.RandomState(seed * 9973 + t)
            pdf = pdf.sort_values("_u")
            x = np.stack(pdf["_x"].to_numpy())
            if bootstrap:
                x = x[rng.randint(0, len(x), size=min(psi, len(x)))]
            else:
                x = x[:psi]
            nodes = _grow(x, rng, limit)
            return pd.DataFrame({"tree": [t], "nodes": [json.dumps(nodes)], "size": [len(x)]})

        built = sampled.groupBy("tree").applyInPandas(grow, "tree int, nodes string, size int").collect()
        forest = [json.loads(r.nodes) for r in sorted(built, key=lambda r: r.tree)]
        return IsolationForestModel(featuresCol=self.getFeaturesCol(),
                                    forest=json.dumps({"trees": forest, "psi": psi}))


class IsolationForestModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    forest = Param(Params._dummy(), "forest", "JSON of the grown trees", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", forest="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = self.getOrDefault(self.forest)

        @pandas_udf(DoubleType())
        def score(xs: pd.Series) -> pd.Series:
            m = json.loads(spec)
            x = np.stack(xs.to_numpy()) if len(xs) else np.zeros((0, 1))
            depth = np.mean([_path_lengths(x, t) for t in m["trees"]], axis=0) if len(xs) else np.zeros(0)
            return pd.Series(np.power(2.0, -depth / max(_c(m["psi"]), 1e-12)))

        return dataset.withColumn("score", score(_features(self.getFeaturesCol())))


# --- RANSAC --------------------------------------------------------------------

class Ransac(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """RANSAC linear regression: consensus of random small-subset fits."""

    config = _config_param("JSON: min_samples, trials, loss, seed")

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", config="{}"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", config="{}")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GramLinearModel:
        cfg = json.loads(self.getOrDefault(self.config))
        trials = int(cfg.get("trials", 30))
        seed = int(cfg.get("seed", 42))
        arr = _features(self.getFeaturesCol())
        data = dataset.select(arr.alias("_x"), F.col(self.getLabelCol()).cast("double").alias("_y"),
                              F.col(self.getFeaturesCol()).alias("features")).withColumn("_id", F.monotonically_increasing_id())
        data = cut_lineage(data)
        n = data.count()
        p = data.select(F.size("_x")).first()[0]
        m = int(cfg.get("min_samples", p + 1))
        median = data.select(F.percentile("_y", 0.5)).first()[0]
        thr = data.select(F.percentile(F.abs(F.col("_y") - F.lit(median)), 0.5)).first()[0] or 1e-9
        fraction = min(1.0, 4.0 * m / max(n, 1))
        key = F.xxhash64(F.lit(seed), F.col("t"), F.col("_id"))
        cand = data.select("_x", "_y", "_id", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))).alias("t")) \
            .withColumn("_u", (F.abs(key) % 1_000_000) / 1e6).filter(F.col("_u") < fraction)
        pick = cand.withColumn("_r", F.row_number().over(Window.partitionBy("t").orderBy("_u", "_id"))).filter(F.col("_r") <= m)
        xs = [F.element_at("_x", i + 1) for i in range(p)]
        aggs = [F.count(F.lit(1)).alias("n"), F.sum("_y").alias("sy")]
        aggs += [F.sum(x).alias(f"sx{i}") for i, x in enumerate(xs)]
        aggs += [F.sum(x * F.col("_y")).alias(f"sxy{i}") for i, x in enumerate(xs)]
        aggs += [F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
        fits = []
        for r in pick.groupBy("t").agg(*aggs).orderBy("t").collect():
            xx = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"]
            g = {"n": r.n, "sy": r.sy, "sx": np.array([r[f"sx{i}"] for i in range(p)]),
                 "sxy": np.array([r[f"sxy{i}"] for i in range(p)]), "xx": xx}
            w, b = solve(g, 0.0, intercept=True)
            fits.append((w, b))
        if not fits:
            w, b = solve(gram(dataset, self.getFeaturesCol(), self.getLabelCol()), 0.0)
            return GramLinearModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                                   coefficients=json.dumps(w.tolist()), intercept=float(b))
        squared = cfg.get("loss", "absolute_error") == "squared_error"
        counts = []
        for k, (w, b) in enumerate(fits):
            res = F.col("_y") - F.lit(float(b))
            for i, c in enumerate(w):
                res = res - F.lit(float(c)) * xs[i]
            bad = (res * res) if squared else F.abs(res)
            counts.append(F.sum((bad < F.lit(thr)).cast("long")).alias(f"c{k}"))
        row = data.agg(*counts).first()
        best = max(range(len(fits)), key=lambda k: (row[f"c{k}"], -k))
        w, b = fits[best]
        res = F.col("_y") - F.lit(float(b))
        for i, c in enumerate(w):
            res = res - F.lit(float(c)) * xs[i]
        inliers = data.filter(((res * res) if squared else F.abs(res)) < F.lit(thr))
        if inliers.limit(p + 1).count() > p:
            w, b = solve(gram(inliers, "features", "_y"), 0.0)
        return GramLinearModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                               coefficients=json.dumps([float(v) for v in w]), intercept=float(b))
