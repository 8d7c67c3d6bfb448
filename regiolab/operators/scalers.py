"""Feature scalers fitted on training rows and applied to every row.

Six methods, each fitted per feature with aggregates over the training rows
only, then applied as plain column expressions (so scoring stays inside
whole-stage code generation):

* ``standard``   (x - mean) / population sd (sd 0 -> 1);
* ``minmax``     (x - min) / (max - min) (range 0 -> 1);
* ``robust``     (x - median) / IQR with interpolated quantiles (IQR 0 -> 1);
* ``spline``     11 degree-4 B-spline basis values on 8 uniform knots;
* ``yeo_johnson``  power transform with a maximum-likelihood lambda, then
                 standardised;
* ``quantile``   the interpolated level of x among up to 1,000 quantiles.

Fitted parameters are a few numbers per feature (at most 1,000 for the
quantile method), collected to the driver and embedded in expressions; the
``FeatureScaler`` stage stores them as params, so pipelines holding it can
be saved and loaded.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METHODS = ("standard", "minmax", "robust", "spline", "yeo_johnson", "quantile")
SPLINE_DEGREE = 4
SPLINE_KNOTS = 8
SPLINE_COLUMNS = SPLINE_KNOTS + SPLINE_DEGREE - 1
MAX_QUANTILES = 1000


def _x(name: str) -> Column:
    return F.col(name).cast("double")


# --- fitting ------------------------------------------------------------

def _fit_moments(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for c in cols:
        aggs += [F.avg(_x(c)).alias(f"{c}__mean"), F.stddev_pop(_x(c)).alias(f"{c}__sd"),
                 F.min(_x(c)).alias(f"{c}__min"), F.max(_x(c)).alias(f"{c}__max")]
    row = df.agg(*aggs).first().asDict()
    return {c: {k: row[f"{c}__{k}"] for k in ("mean", "sd", "min", "max")} for c in cols}


def _fit_percentiles(df: DataFrame, cols: list[str], levels: list[float]) -> dict:
    arr = F.array(*[F.lit(float(p)) for p in levels])
    row = df.agg(*[F.percentile(_x(c), arr).alias(c) for c in cols]).first().asDict()
    return {c: [float(v) for v in (row[c] or [])] for c in cols}


def yeo_johnson_expr(x: Column, lam: float) -> Column:
    """The Yeo-Johnson transform of ``x`` for a fixed lambda."""
    pos = (F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1.0, lam) - 1.0) / lam)
    neg = (-F.log1p(-x) if abs(lam - 2.0) < 1e-12 else -(F.pow(1.0 - x, 2.0 - lam) - 1.0) / (2.0 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def yeo_johnson_col(x: Column, lam: Column) -> Column:
    """The Yeo-Johnson transform of ``x`` for a lambda held in a column."""
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1.0, lam) - 1.0) / lam)
    neg = (F.when(F.abs(lam - 2.0) < 1e-12, -F.log1p(-x))
           .otherwise(-(F.pow(1.0 - x, 2.0 - lam) - 1.0) / (2.0 - lam)))
    return F.when(x >= 0, pos).otherwise(neg)


def _grid_pairs(c: str, grid: list[float]) -> Column:
    """``(f, i, lam, x)`` structs: feature ``c`` paired with each grid lambda."""
    return F.transform(
        F.array(*[F.lit(float(v)) for v in grid]),
        lambda lam, i: F.struct(F.lit(c).alias("f"), i.alias("i"), lam.alias("lam"), _x(c).alias("x")),
    )


def _yj_log_likelihood(df: DataFrame, grids: dict[str, list[float]]) -> dict:
    """Log-likelihood of every (feature, lambda) pair.

    Each row is expanded into one row per pair and reduced by one
    ``groupBy``; partial aggregation leaves one row per pair and partition
    to shuffle, and only the per-pair sums reach the driver.
    """
    pairs = df.select(F.inline(F.concat(*[_grid_pairs(c, g) for c, g in grids.items()])))
    x = F.col("x")
    sums = pairs.groupBy("f", "i").agg(
        F.count(x).alias("n"),
        F.sum(F.signum(x) * F.log1p(F.abs(x))).alias("s"),
        F.var_pop(yeo_johnson_col(x, F.col("lam"))).alias("v"),
    ).collect()
    found = {(r.f, r.i): r for r in sums}
    out = {}
    for c, grid in grids.items():
        scores = []
        for i, lam in enumerate(grid):
            r = found.get((c, i))
            v = r.v if r is not None else None
            ok = v is not None and v > 0 and math.isfinite(v)
            scores.append(-(r.n / 2.0) * math.log(v) + (lam - 1.0) * (r.s or 0.0) if ok else -math.inf)
        out[c] = scores
    return out


def _fit_yeo_johnson(df: DataFrame, cols: list[str], lo: float = -6.0, hi: float = 6.0, points: int = 25, passes: int = 5) -> dict:
    """Maximum-likelihood lambda per feature by successive grid refinement.

    Each pass is one Spark job that scores a grid of lambdas for every
    feature; the next pass zooms in around the best one.
    """
    bounds = {c: (lo, hi) for c in cols}
    best = {c: 1.0 for c in cols}
    for _ in range(passes):
        grids = {c: [a + (b - a) * i / (points - 1) for i in range(points)] for c, (a, b) in bounds.items()}
        scores = _yj_log_likelihood(df, grids)
        for c in cols:
            g, sc = grids[c], scores[c]
            i = max(range(len(g)), key=lambda k: (sc[k], -abs(g[k] - 1.0)))
            best[c] = g[i]
            step = (g[-1] - g[0]) / (points - 1)
            bounds[c] = (g[i] - step, g[i] + step)
    aggs = []
    for c in cols:
        psi = yeo_johnson_expr(_x(c), best[c])
        aggs += [F.avg(psi).alias(f"{c}__m"), F.stddev_pop(psi).alias(f"{c}__s")]
    row = df.agg(*aggs).first().asDict()
    return {c: {"lambda": best[c], "mean": row[f"{c}__m"], "sd": row[f"{c}__s"]} for c in cols}


def fit(df: DataFrame, method: str, cols: list[str]) -> dict:
    """Fit ``method`` on the rows of ``df`` (the training rows) per column."""
    if method in ("standard", "minmax", "spline"):
        return _fit_moments(df, cols)
    if method == "robust":
        q = _fit_percentiles(df, cols, [0.25, 0.5, 0.75])
        return {c: {"q25": v[0], "median": v[1], "q75": v[2]} if v else {} for c, v in q.items()}
    if method == "yeo_johnson":
        return _fit_yeo_johnson(df, cols)
    if method == "quantile":
        n = df.select(F.count(F.lit(1))).first()[0]
        q = max(1, min(MAX_QUANTILES, n))
        levels = [i / (q - 1) for i in range(q)] if q > 1 else [0.5]
        return {c: {"quantiles": v} for c, v in _fit_percentiles(df, cols, levels).items()}
    raise ValueError(f"unknown scaling method {method!r}; expected one of {METHODS}")


# --- applying -----------------------------------------------------------

def _nz(v, default: float = 1.0) -> float:
    return default if v is None or v == 0 or not math.isfinite(v) else float(v)


def spline_b(z: Column) -> Column:
    """Cardinal B-spline of degree 4 on integer knots 0..5."""
    terms = None
    for i in range(SPLINE_DEGREE + 2):
        t = F.lit(float((-1) ** i * math.comb(SPLINE_DEGREE + 1, i))) * F.pow(F.greatest(z - F.lit(float(i)), F.lit(0.0)), SPLINE_DEGREE)
        terms = t if terms is None else terms + t
    return F.when((z >= 0) & (z < SPLINE_DEGREE + 1), terms / math.factorial(SPLINE_DEGREE)).otherwise(F.lit(0.0))


def spline_position(x: Column, lo: float, hi: float) -> Column:
    """Position of ``x`` on the knot grid, clipped to ``[0, knots - 1]``."""
    span = SPLINE_KNOTS - 1
    if hi is None or lo is None or hi == lo:
        return F.lit(0.0)
    u = F.lit(float(span)) * (x - F.lit(lo)) / F.lit(hi - lo)
    return F.least(F.greatest(u, F.lit(0.0)), F.lit(float(span)))


def spline_basis(x: Column, p: dict) -> list[Column]:
    """The ``SPLINE_COLUMNS`` basis values of ``x``."""
    u = spline_position(x, p["min"], p["max"])
    return [spline_b(u - F.lit(float(j)) + F.lit(float(SPLINE_DEGREE))) for j in range(SPLINE_COLUMNS)]


def quantile_ranks(x: Column, quantiles: list[float]) -> tuple[Column, Column]:
    """How many ``quantiles`` are ``<= x`` and how many are ``< x``."""
    qs = F.array(*[F.lit(float(v)) for v in quantiles])
    return F.size(F.filter(qs, lambda v: v <= x)), F.size(F.filter(qs, lambda v: v < x))


def quantile_level(x: Column, quantiles: list[float], ranks: tuple[Column, Column] | None = None) -> Column:
    """Interpolated level of ``x`` among sorted ``quantiles`` (ties: middle).

    ``ranks`` are the two counts of :func:`quantile_ranks`, passed in as
    already projected columns so that each array scan runs once per row
    rather than once per place the level formula uses it.
    """
    q = len(quantiles)
    if q == 0:
        return F.lit(None).cast("double")
    if q == 1:
        return F.when(x < quantiles[0], 0.0).when(x > quantiles[0], 1.0).otherwise(0.5)
    qs = F.array(*[F.lit(float(v)) for v in quantiles])
    le, lt = ranks if ranks is not None else quantile_ranks(x, quantiles)
    last = q - 1

    def level(i):
        return i.cast("double") / F.lit(float(last))

    def at(i):
        return F.element_at(qs, i + 1)

    def interp(j):
        lo, hi = at(j), at(j + 1)
        frac = F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))
        return level(j) + (level(j + 1) - level(j)) * frac

    right = F.when(le - 1 >= last, F.lit(1.0)).otherwise(interp(le - 1))
    left = F.when(lt <= 0, F.lit(0.0)).otherwise(interp(lt - 1))
    mid = (right + left) / 2.0
    return F.when(x.isNull(), F.lit(None).cast("double")).when(le == 0, F.lit(0.0)) \
        .when(lt >= q, F.lit(1.0)).otherwise(mid)


def scaled(x: Column, method: str, p: dict) -> Column | list[Column]:
    """The scaled value of ``x`` (a list of columns for ``spline``)."""
    if method == "standard":
        return (x - F.lit(p["mean"])) / F.lit(_nz(p["sd"]))
    if method == "minmax":
        lo, hi = p["min"], p["max"]
        return (x - F.lit(lo)) / F.lit(_nz(None if lo is None else hi - lo))
    if method == "robust":
        return (x - F.lit(p["median"])) / F.lit(_nz(p["q75"] - p["q25"]))
    if method == "spline":
        return spline_basis(x, p)
    if method == "yeo_johnson":
        return (yeo_johnson_expr(x, p["lambda"]) - F.lit(p["mean"])) / F.lit(_nz(p["sd"]))
    if method == "quantile":
        return quantile_level(x, p["quantiles"])
    raise ValueError(f"unknown scaling method {method!r}")


def output_names(method: str, col: str) -> list[str]:
    """Names of the columns a method writes for ``col``."""
    if method == "spline":
        return [f"{col}__b{j}" for j in range(SPLINE_COLUMNS)]
    return [f"{col}__scaled"]


def apply(df: DataFrame, method: str, params: dict) -> DataFrame:
    """Add the scaled columns of every fitted column."""
    if method == "quantile":
        return _apply_quantile(df, params)
    new = {}
    for c, p in params.items():
        out = scaled(_x(c), method, p)
        outs = out if isinstance(out, list) else [out]
        new.update(dict(zip(output_names(method, c), outs)))
    return df.withColumns(new)


def _apply_quantile(df: DataFrame, params: dict) -> DataFrame:
    """Quantile levels in two projections: the rank counts, then the levels."""
    ranks, levels = {}, {}
    for i, (c, p) in enumerate(params.items()):
        qs = p["quantiles"]
        if len(qs) > 1:
            le_name, lt_name = f"__rank_le_{i}", f"__rank_lt_{i}"
            ranks.update(zip((le_name, lt_name), quantile_ranks(_x(c), qs)))
            levels[output_names("quantile", c)[0]] = quantile_level(_x(c), qs, (F.col(le_name), F.col(lt_name)))
        else:
            levels[output_names("quantile", c)[0]] = quantile_level(_x(c), qs)
    return df.withColumns(ranks).withColumns(levels).drop(*ranks)


# --- pipeline stage -----------------------------------------------------

class _ScalerParams(HasInputCols):
    method = Param(Params._dummy(), "method", "scaling method: " + ", ".join(METHODS), TypeConverters.toString)


class FeatureScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator fitting one scaling method on the rows it is given."""

    @keyword_only
    def __init__(self, *, inputCols=None, method="standard"):
        super().__init__()
        self._setDefault(method="standard")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FeatureScalerModel":
        method = self.getOrDefault(self.method)
        cols = self.getInputCols()
        fitted = fit(dataset, method, cols)
        return FeatureScalerModel(inputCols=cols, method=method, fitted=json.dumps(fitted))


class FeatureScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted scaler: adds ``<col>__scaled`` (or spline basis) columns."""

    fitted = Param(Params._dummy(), "fitted", "fitted parameters per column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, method="standard", fitted="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def parameters(self) -> dict:
        """Fitted parameters per input column."""
        return json.loads(self.getOrDefault(self.fitted))

    def outputCols(self) -> list[str]:
        """Names of all added columns, in input-column order."""
        method = self.getOrDefault(self.method)
        return [n for c in self.getInputCols() for n in output_names(method, c)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply(dataset, self.getOrDefault(self.method), self.parameters())
