"""Held-out metrics, splits, scalers and estimators on small built rows.

Every row below is made up for the test; each result is checked against a
brute-force computation in NumPy or plain Python.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from regiolab.models import evaluation as metrics
from regiolab.models.custom import ClosedFormNaiveBayes, IsolationForest
from regiolab.models.linear import GramLinearRegression
from regiolab.operators import scalers
from regiolab.operators.splits import stratified_split, train_val_test_split
from regiolab.plans import inputs, training


def _pred(spark, pairs, extra=None):
    rows = [(i, int(y), float(p)) + ((float(extra[i]),) if extra is not None else ()) for i, (y, p) in enumerate(pairs)]
    schema = "id INT, estimated INT, prediction DOUBLE" + (", probability DOUBLE" if extra is not None else "")
    return spark.createDataFrame(rows, schema)


def test_classification_report_matches_counts(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (2, 2), (2, 2), (1, 0), (3, 3)]
    got = {r.label: r for r in metrics.classification_report(_pred(spark, pairs).withColumn(
        "prediction", F.col("prediction").cast("int"))).collect()}
    labels = sorted({str(v) for pair in pairs for v in pair})
    n = len(pairs)
    for c in labels:
        tp = sum(1 for y, p in pairs if str(y) == c and str(p) == c)
        npred = sum(1 for _, p in pairs if str(p) == c)
        sup = sum(1 for y, _ in pairs if str(y) == c)
        prec = tp / npred if npred else 0.0
        rec = tp / sup if sup else 0.0
        assert got[c].precision == pytest.approx(prec)
        assert got[c].recall == pytest.approx(rec)
        assert got[c].support == sup
    assert got["accuracy"].precision == pytest.approx(sum(y == p for y, p in pairs) / n)
    assert got["macro avg"].support == n


def test_regression_metrics_match_numpy(spark):
    y = np.array([0, 1, 2, 3, 4, 5, 6, 7.0])
    p = np.array([0.5, 1, 1.5, 3.5, 4, 4, 7, 6.0])
    df = _pred(spark, list(zip(y, p))).withColumn("model", F.lit("m"))
    r = metrics.regression_metrics(df).first()
    assert r.n == 8
    assert r.r2 == pytest.approx(round(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), 4))
    assert r.mae == pytest.approx(np.abs(y - p).mean())
    assert r.mse == pytest.approx(((y - p) ** 2).mean())
    const = _pred(spark, [(3, 3.0), (3, 2.0)]).withColumn("model", F.lit("c"))
    assert metrics.regression_metrics(const).first().r2 is None


def test_confusion_auc_against_all_pairs(spark):
    y = [1, 0, 1, 1, 0, 0, 1, 0, 1, 0]
    q = [0.9, 0.1, 0.4, 0.4, 0.4, 0.7, 0.8, 0.2, 0.35, 0.5]
    pairs = [(yy, 1 if qq >= 0.5 else 0) for yy, qq in zip(y, q)]
    r = metrics.confusion_auc(_pred(spark, pairs, q)).first()
    pos = [qq for yy, qq in zip(y, q) if yy == 1]
    neg = [qq for yy, qq in zip(y, q) if yy == 0]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert r.auc == pytest.approx(auc)
    assert (r.tp, r.fp, r.tn, r.fn) == (
        sum(1 for yy, pp in pairs if (pp, yy) == (1, 1)), sum(1 for yy, pp in pairs if (pp, yy) == (1, 0)),
        sum(1 for yy, pp in pairs if (pp, yy) == (0, 0)), sum(1 for yy, pp in pairs if (pp, yy) == (0, 1)))
    ll = -np.mean([yy * math.log(qq) + (1 - yy) * math.log(1 - qq) for yy, qq in zip(y, q)])
    assert r.log_loss == pytest.approx(ll)


def _keyed(spark, n, labels=3):
    rows = [(f"2020-{1 + i % 12:02d}-01", i // 12, i % 2, i % labels) for i in range(n)]
    return spark.createDataFrame(rows, "d STRING, region INT, typeface INT, estimated INT").select(
        F.to_date("d").alias("date_reg"), "region", "typeface", "estimated")


def test_stratified_split_sizes_and_partitioning(spark):
    df = _keyed(spark, 250)
    a = {(r.date_reg, r.region, r.typeface): r.part for r in stratified_split(df.repartition(3)).collect()}
    b = {(r.date_reg, r.region, r.typeface): r.part for r in stratified_split(df.repartition(7)).collect()}
    assert a == b
    counts = stratified_split(df).groupBy("estimated").agg(
        F.count(F.lit(1)).alias("m"), F.sum((F.col("part") == "test").cast("int")).alias("t")).collect()
    for r in counts:
        assert r.t == math.ceil(0.3 * r.m - 1e-12)


def test_train_val_test_sizes(spark):
    df = _keyed(spark, 101)
    parts = {r.part: r["count"] for r in train_val_test_split(df).groupBy("part").count().collect()}
    assert parts["test"] == round(0.15 * 101)
    assert parts["val"] == round(0.20 * 101)
    assert sum(parts.values()) == 101


def test_scalers_use_training_rows_only(spark):
    rows = [(float(x), "train" if i < 6 else "test") for i, x in enumerate([1, 2, 2, 4, 8, 10, 100, -5])]
    df = spark.createDataFrame(rows, "x DOUBLE, part STRING")
    train = np.array([1, 2, 2, 4, 8, 10.0])
    for method, expect in [
        ("standard", lambda v: (v - train.mean()) / train.std()),
        ("minmax", lambda v: (v - train.min()) / (train.max() - train.min())),
        ("robust", lambda v: (v - np.median(train)) / (np.percentile(train, 75) - np.percentile(train, 25))),
    ]:
        model = scalers.FeatureScaler(inputCols=["x"], method=method).fit(df.filter(F.col("part") == "train"))
        out_col = model.outputCols()[0]
        got = [(r.x, r[out_col]) for r in model.transform(df).collect()]
        for x, v in got:
            assert v == pytest.approx(expect(x)), (method, x)


def _yj(x, lam):
    x = np.asarray(x, dtype=float)
    out = np.empty_like(x)
    pos, neg = x >= 0, x < 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1.0) ** lam - 1.0) / lam
    out[neg] = -np.log1p(-x[neg]) if abs(lam - 2.0) < 1e-12 else -((1.0 - x[neg]) ** (2.0 - lam) - 1.0) / (2.0 - lam)
    return out


def _yj_log_likelihood(x, lam):
    return -(len(x) / 2.0) * math.log(np.var(_yj(x, lam))) + (lam - 1.0) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def _features(spark, x, y):
    df = spark.createDataFrame([tuple(map(float, row)) + (float(t),) for row, t in zip(x, y)],
                               ", ".join(f"f{i} DOUBLE" for i in range(x.shape[1])) + ", label DOUBLE")
    return VectorAssembler(inputCols=[f"f{i}" for i in range(x.shape[1])], outputCol="features").transform(df)


def test_gram_least_squares_matches_numpy(spark):
    rng = np.random.RandomState(0)
    x = rng.normal(size=(60, 3))
    y = x @ np.array([1.5, -2.0, 0.5]) + 3.0 + rng.normal(scale=0.1, size=60)
    model = GramLinearRegression().fit(_features(spark, x, y))
    design = np.hstack([x, np.ones((60, 1))])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    pred = np.array([r.prediction for r in model.transform(_features(spark, x, y)).collect()])
    assert np.allclose(pred, design @ coef, atol=1e-6)


def test_gaussian_naive_bayes_matches_closed_form(spark):
    rng = np.random.RandomState(1)
    x = np.vstack([rng.normal(0, 1, size=(30, 2)), rng.normal(2, 0.5, size=(30, 2))])
    y = np.array([0] * 30 + [1] * 30)
    df = _features(spark, x, y)
    model = ClosedFormNaiveBayes(config='{"kind": "gaussian", "var_smoothing": 1e-9}').fit(df)
    got = np.array([r.prediction for r in model.transform(df).collect()])
    eps = 1e-9 * x.var(axis=0).max()
    scores = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        scores.append(np.log(0.5) - 0.5 * np.log(2 * np.pi * var).sum() - ((x - mu) ** 2 / (2 * var)).sum(axis=1))
    assert np.array_equal(got, np.argmax(np.vstack(scores), axis=0).astype(float))


def test_isolation_forest_scores_outlier_highest(spark):
    rng = np.random.RandomState(2)
    x = np.vstack([rng.normal(size=(200, 2)), [[12.0, 12.0]]])
    df = _features(spark, x, np.zeros(len(x)))
    forest = IsolationForest(config='{"n_estimators": 30, "max_samples": 64, "seed": 7}').fit(df)
    scores = np.array([r.score for r in forest.transform(df).orderBy("f0", "f1").collect()])
    again = np.array([r.score for r in IsolationForest(
        config='{"n_estimators": 30, "max_samples": 64, "seed": 7}').fit(df).transform(df).orderBy("f0", "f1").collect()])
    assert np.all((scores > 0) & (scores <= 1))
    assert np.allclose(scores, again)
    assert scores[-1] == scores.max()


def _quantile_level_brute(v, qs):
    """Mean of the interpolated level read upward and read downward (ties: middle)."""
    qs = np.asarray(qs, dtype=float)
    refs = np.linspace(0.0, 1.0, len(qs))
    up = np.interp(v, qs, refs)
    down = -np.interp(-v, -qs[::-1], -refs[::-1])
    return 0.5 * (up + down)


def test_quantile_levels_match_brute_force(spark):
    qs = [-2.0, 0.0, 0.0, 0.0, 1.5, 3.0, 3.0, 7.0, 11.0]
    xs = [-5.0, -2.0, -1.0, 0.0, 0.5, 1.5, 2.0, 3.0, 5.0, 7.0, 11.0, 12.0, None]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    out = scalers.apply(df, "quantile", {"x": {"quantiles": qs}})
    got = {r.x: r["x__scaled"] for r in out.collect()}
    assert set(out.columns) == {"x", "x__scaled"}
    assert got[None] is None
    for x in xs[:-1]:
        assert got[x] == pytest.approx(_quantile_level_brute(x, qs), abs=1e-12), x


def test_training_run_builds_the_panel_once(spark, small, monkeypatch):
    built, build, gate = [], inputs.panel, training.gate
    monkeypatch.setattr(inputs, "panel", lambda *a: built.append(a) or build(*a))
    monkeypatch.setattr(training, "gate", lambda *a: gate(*a) or True)
    run = training._run(spark, small, "regression", ["ols"], ["standard"], "regression")
    assert [r.winner for r in run.results.collect()] == [True]
    assert len(built) == 1
