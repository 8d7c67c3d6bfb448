"""Successive-halving grid search with k-fold cross-validation.

Round 0 scores every candidate on a small nested sample of the training
rows; each round keeps the better half and doubles the sample, until one
candidate is left, the rounds run out or the sample is the whole training
set.  The winner is refitted on all training rows.

Estimators that can be fitted together (they have ``scores_together``) take a
few jobs for all candidates and folds of a round.  Of the others, every
(candidate, fold) fit is a Spark job of its own over the checkpointed training
frame, submitted concurrently from a thread pool.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage
from regiolab.models.data import FOLDS, TrainingFrame
from regiolab.models.evaluation import score

FACTOR = 2
MIN_ROWS = 10
DEFAULT_PARALLELISM = 8


@dataclass
class SearchResult:
    """Every trial, the winning candidate, its CV score and refitted model."""

    trials: list[tuple[int, str, int, float, bool]]
    best_params: dict
    cv_score: float
    model: object


def candidate_text(params: dict) -> str:
    """Stable JSON text of a candidate setting."""
    return json.dumps(params, sort_keys=True, default=str)


def _fold_score(build, params: dict, sample: DataFrame, task: str, k: int) -> float:
    model = build(params).fit(sample.filter(F.col("fold") != k))
    return score(model.transform(sample.filter(F.col("fold") == k)), task)


def _stages(estimator) -> list:
    return estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]


def _scores_together(estimators: list, sample: DataFrame, folds: int) -> list[list[float]] | None:
    """Fold scores of all estimators from shared passes, or None where they cannot share any.

    Estimators behind the same kernel map share its output.
    """
    stages = [_stages(e) for e in estimators]
    if len({type(s[-1]) for s in stages}) != 1 or not hasattr(stages[0][-1], "scores_together"):
        return None
    groups: dict[tuple, list[int]] = {}
    for k, own in enumerate(stages):
        groups.setdefault(tuple(s.getOrDefault("config") for s in own[:-1]), []).append(k)
    scores: list[list[float]] = [[] for _ in estimators]

    def score_group(members: list[int]) -> None:
        rows = sample
        for stage in stages[members[0]][:-1]:
            rows = cut_lineage(stage.fit(rows).transform(rows))
        together = stages[0][-1].scores_together([stages[k][-1] for k in members], rows, folds)
        for k, own in zip(members, together, strict=True):
            scores[k] = own

    with ThreadPoolExecutor(max_workers=len(groups)) as pool:
        list(pool.map(score_group, groups.values()))
    return scores


def _mean_finite(scores: list[float]) -> float:
    finite = [s for s in scores if s == s]
    return sum(finite) / len(finite) if finite else float("nan")


def halving_search(frame: TrainingFrame, build, grid: list[dict], folds: int = FOLDS, factor: int = FACTOR,
                   parallelism: int = DEFAULT_PARALLELISM) -> SearchResult:
    """Search ``grid`` with ``build(params) -> Estimator`` on the train rows."""
    train = frame.train()
    n = train.count()
    c = len(grid)
    steps = int(math.floor(math.log2(c))) if c > 1 else 0
    min_rows = MIN_ROWS * (max(len(frame.labels), 1) if frame.task == "classification" else 1)
    rows = max(min_rows, n // (2 ** steps))
    alive = list(range(c))
    trials = []
    best_score = float("nan")
    for rnd in range(steps + 1):
        r = min(rows * (factor ** rnd), n)
        sample = train.filter(F.col("_order") <= r)
        by_fold = _scores_together([build(grid[i]) for i in alive], sample, folds)
        if by_fold is None:
            jobs = [(i, k) for i in alive for k in range(folds)]
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                flat = list(pool.map(lambda job: _fold_score(build, grid[job[0]], sample, frame.task, job[1]), jobs))
            by_fold = [flat[j * folds:(j + 1) * folds] for j in range(len(alive))]
        scored = [_mean_finite(scores) for scores in by_fold]
        order = sorted(range(len(alive)), key=lambda j: (-(scored[j] if scored[j] == scored[j] else -math.inf), alive[j]))
        last = len(alive) == 1 or rnd == steps or r >= n
        keep = 1 if last else max(1, math.ceil(len(alive) / factor))
        kept_idx = {alive[j] for j in order[:keep]}
        for j, i in enumerate(alive):
            trials.append((rnd, candidate_text(grid[i]), int(r), float(scored[j]), i in kept_idx))
        best_score = scored[order[0]]
        alive = [alive[j] for j in order[:keep]]
        if last:
            break
    winner = grid[alive[0]]
    model = build(winner).fit(train)
    return SearchResult(trials=trials, best_params=winner, cv_score=float(best_score), model=model)


TRIAL_SCHEMA = "round INT, candidate STRING, n_rows BIGINT, mean_cv_score DOUBLE, kept BOOLEAN"


def trials_frame(spark: SparkSession, result: SearchResult) -> DataFrame:
    """The search's trials as a DataFrame."""
    return spark.createDataFrame(result.trials, TRIAL_SCHEMA)
