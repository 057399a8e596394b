"""Hyperparameter search for gradient boosting, scored by cross-validated F1 on the failure class."""

import itertools
import math
from collections.abc import Sequence
from statistics import NormalDist, fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.operators.boosting import PARAMS_SCHEMA, TreeParams
from volute.operators.lookups import create_local_df
from volute.operators.sampling import N_FOLDS
from volute.operators.scaling import MAIN_FIT
from volute.operators.training import Fits
from volute.schema import SEED
from volute.sources.store import Table

# Candidate hyperparameter values.
DEPTHS = range(2, 11)
TREE_COUNTS = (40, 50, 60)
LEARNING_RATES = (0.01, 0.05, 0.1)
FAILURE_WEIGHTS = (100, 1000, 10000)

SEARCH_SPACE = tuple(
    map(
        TreeParams._make,
        itertools.product(DEPTHS, TREE_COUNTS, LEARNING_RATES, FAILURE_WEIGHTS),
    )
)
GRID = tuple(
    params for params in SEARCH_SPACE if params.max_depth in (DEPTHS[0], DEPTHS[-1])
)

N_TRIALS = 50
TRIALS_AT_ONCE = 10

_FOLDS = range(1, N_FOLDS + 1)
_LENGTH_SCALE = 0.5
_SCORE_NOISE = 0.01


class Trial(NamedTuple):
    """A candidate's per-fold F1 scores and its mean ROC AUC over the folds where AUC is defined."""

    params: TreeParams
    fold_f1: tuple[float, ...]
    mean_auc: float | None

    @property
    def mean_f1(self) -> float:
        """Mean F1 across folds, the objective that tuning maximises."""
        return fmean(self.fold_f1)


def run_trials(fits: Fits, candidates: Sequence[TreeParams]) -> list[Trial]:
    """Evaluate all candidates on all folds in one Spark job."""
    folds = fits.filter(F.col("fit_id") != MAIN_FIT)
    results = (
        folds.evaluate(candidates)
        .select("candidate_no", "fit_id", "f1", "roc_auc")
        .collect()
    )
    trials = []
    for candidate_no, params in enumerate(candidates):
        fold_results = {
            row.fit_id: row for row in results if row.candidate_no == candidate_no
        }
        auc_scores = [
            row.roc_auc for row in fold_results.values() if row.roc_auc is not None
        ]
        fold_f1 = tuple(
            fold_results[fold].f1 if fold in fold_results else 0.0 for fold in _FOLDS
        )
        trials.append(Trial(params, fold_f1, fmean(auc_scores) if auc_scores else None))
    return trials


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1, taking the first in case of a tie."""
    return max(trials, key=lambda trial: trial.mean_f1)


def trials_to_df(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, numbered from 1, with its parameters, scores and an ``is_best`` flag."""
    best = select_best_trial(trials)
    fold_schema = ", ".join(f"f1_{fold} double" for fold in _FOLDS)
    return create_local_df(
        spark,
        (
            (trial_no, *t.params, *t.fold_f1, t.mean_f1, t.mean_auc, t is best)
            for trial_no, t in enumerate(trials, start=1)
        ),
        f"trial_no int, {PARAMS_SCHEMA}, {fold_schema}, mean_f1 double, mean_auc double, is_best boolean",
    )


def run_bayesian_search(
    fits: Fits,
    trial_log: Table,
    n_trials: int = N_TRIALS,
    search_space: Sequence[TreeParams] = SEARCH_SPACE,
    seed: int = SEED,
) -> list[Trial]:
    """Evaluate ``n_trials`` distinct candidates: a random batch first, then batches chosen by expected improvement.

    Trials run in batches of up to ten, each appended to ``trial_log`` on completion. An interrupted search resumes
    from the logged trials and gives the same result as an uninterrupted one.
    """
    if not 1 <= n_trials <= len(search_space):
        raise ValueError(
            f"The number of trials must lie from 1 to {len(search_space)}, not {n_trials}"
        )
    trials = _load_logged_trials(trial_log)
    batch_size = min(TRIALS_AT_ONCE, math.ceil(n_trials / 2))
    while len(trials) < n_trials:
        n_done, n_next = len(trials), min(batch_size, n_trials - len(trials))
        if trials:
            candidates = select_by_expected_improvement(search_space, trials, n_next)
        else:
            candidates = [
                search_space[i]
                for i in np.random.default_rng(seed).permutation(len(search_space))[
                    :n_next
                ]
            ]
        trials += run_trials(fits, candidates)
        trial_log.write(
            trials_to_df(trial_log.spark, trials)
            .filter(f"trial_no > {n_done}")
            .drop("is_best")
            .coalesce(1)
        )
    return trials[:n_trials]


def _load_logged_trials(trial_log: Table) -> list[Trial]:
    logged_df = trial_log.appended()
    return [
        Trial(
            TreeParams(*(row[name] for name in TreeParams._fields)),
            tuple(row[f"f1_{fold}"] for fold in _FOLDS),
            row.mean_auc,
        )
        for row in (
            []
            if logged_df is None
            else sorted(logged_df.collect(), key=lambda row: row.trial_no)
        )
    ]


def select_by_expected_improvement(
    search_space: Sequence[TreeParams], trials: Sequence[Trial], n_candidates: int
) -> list[TreeParams]:
    """Return the unevaluated candidates with the highest expected improvement (Snoek et al., NeurIPS 2012).

    Fits a Gaussian process to the scores. Each selected candidate's predicted score is treated as observed before
    the next is selected (the kriging believer heuristic), which keeps the batch diverse.
    """
    points = np.log(np.array(search_space, float))
    points = (points - points.min(axis=0)) / np.maximum(np.ptp(points, axis=0), 1e-12)
    kernel = np.exp(
        -((points[:, None] - points) ** 2).sum(axis=2) / (2 * _LENGTH_SCALE**2)
    )
    observed = [search_space.index(trial.params) for trial in trials]
    scores = np.array([trial.mean_f1 for trial in trials])
    scores = (scores - scores.mean()) / (scores.std() or 1.0)
    normal = NormalDist()
    for _ in range(n_candidates):
        weights = np.linalg.solve(
            kernel[np.ix_(observed, observed)] + _SCORE_NOISE * np.eye(len(observed)),
            kernel[observed],
        )
        mean = scores @ weights
        std = np.sqrt(np.maximum(1 - (weights * kernel[observed]).sum(axis=0), 1e-12))
        improvement = std * [
            z * normal.cdf(z) + normal.pdf(z) for z in (mean - scores.max()) / std
        ]
        improvement[observed] = -np.inf
        observed.append(int(improvement.argmax()))
        scores = np.append(scores, mean[observed[-1]])
    return [search_space[i] for i in observed[-n_candidates:]]
