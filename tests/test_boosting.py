"""Tests for histogram-based gradient boosting, model scoring and hyperparameter search."""

import math
from datetime import datetime

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_indexed_pandas
from volute.operators import model as model_module
from volute.operators import search
from volute.operators.boosting import (
    BINS,
    CORE_WIDTH,
    TreeParams,
    count_cells,
    fit_trees,
)
from volute.operators.lookups import create_local_df
from volute.operators.model import FailureModel, Node
from volute.operators.search import (
    SEARCH_SPACE,
    Trial,
    select_best_trial,
    run_bayesian_search,
)
from volute.plans import scoring
from volute.sources.folders import materialize
from volute.sources.models import load_models, load_latest_model, save_model
from volute.sources.store import Table

PARAMS = TreeParams(max_depth=3, n_estimators=6, learning_rate=0.3, scale_pos_weight=3)
BIN_EDGES = CORE_WIDTH * np.tan(np.pi * (np.arange(1, BINS) / BINS - 0.5))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3_000, 3))
    labels = (
        points[:, 0] + points[:, 1] ** 2 + rng.normal(0, 0.5, len(points)) > 2
    ).astype(int)
    records = (
        (0, *point, label, n % 3 == 0)
        for n, (point, label) in enumerate(zip(points, labels))
    )
    return create_local_df(
        spark,
        records,
        "fit_id long, pc1 double, pc2 double, pc3 double, label int, held_out boolean",
    )


@pytest.fixture(scope="module")
def cells(spark, rows):
    return materialize(
        count_cells(
            rows,
            create_local_df(
                spark, [(0, [1.0] * 3)], "fit_id long, spreads array<double>"
            ),
        )
    )


def fit_boosted_model(cells, params: TreeParams) -> FailureModel:
    nodes = [Node(*row) for row in fit_trees(cells, params).drop("fit_id").collect()]
    return FailureModel(1, datetime(2025, 1, 1), params, [], nodes)


def brute_force_leaf_values(points, gradient, hessian, depth):
    def node_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    splits = (
        [points[:, axis] < edge for axis in range(3) for edge in BIN_EDGES]
        if depth
        else []
    )
    splits = [
        left for left in splits if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    left = max(
        splits, key=lambda mask: node_score(mask) + node_score(~mask), default=None
    )
    values = np.full(len(points), -gradient.sum() / (hessian.sum() + 1))
    if (
        left is not None
        and node_score(left) + node_score(~left) - node_score(slice(None)) > 1e-6
    ):
        for mask in (left, ~left):
            values[mask] = brute_force_leaf_values(
                points[mask], gradient[mask], hessian[mask], depth - 1
            )
    return values


def test_histogram_trees_match_row_level_trees(rows, cells):
    scored = to_indexed_pandas(
        fit_boosted_model(cells, PARAMS).with_probability(rows.where("NOT held_out"))
    )
    points = scored[["pc1", "pc2", "pc3"]].to_numpy()
    labels = scored.label.to_numpy()
    weights = np.where(labels, PARAMS.scale_pos_weight, 1)
    log_odds = np.zeros(len(scored))
    for _ in range(PARAMS.n_estimators):
        p = 1 / (1 + np.exp(-log_odds))
        leaf_values = brute_force_leaf_values(
            points, weights * (p - labels), weights * p * (1 - p), PARAMS.max_depth
        )
        log_odds += PARAMS.learning_rate * leaf_values
    np.testing.assert_allclose(scored.probability, 1 / (1 + np.exp(-log_odds)))


def test_large_model_scoring_matches_compiled_scoring(
    spark, rows, awkward_fleet, monkeypatch
):
    model = load_latest_model(spark, awkward_fleet)
    compiled_df = model.with_probability(rows)
    compiled_leaves = rows.select(model.leaves()).collect()
    monkeypatch.setattr(model_module, "MAX_COMPILED_NODES", 0)
    assert_same_rows(model.with_probability(rows), compiled_df, tolerance=1e-12)
    assert rows.select(model.leaves()).collect() == compiled_leaves


def test_registry_loads_all_model_versions(spark, awkward_fleet, tmp_path, monkeypatch):
    models = list(load_models(spark, awkward_fleet))
    registry = Table(spark, str(tmp_path))
    for model in [*models, models[-1]]:
        save_model(model, registry)
    assert load_latest_model(spark, registry.path) == models[0]
    expected = scoring.compare_saved_models(spark, awkward_fleet)
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", 2)
    assert_same_rows(
        scoring.compare_saved_models(spark, awkward_fleet, registry.path), expected
    )


def test_failed_save_raises_and_preserves_previous_model(spark, small_fleet, tmp_path):
    model = load_latest_model(spark, small_fleet)
    registry = Table(spark, str(tmp_path))
    save_model(model, registry)
    with pytest.raises(ValueError):
        save_model(
            FailureModel(
                2,
                model.saved_at,
                model.params,
                model.features,
                [Node("x", 1, 1, 0.0, 0.0)],
            ),
            registry,
        )
    assert load_latest_model(spark, str(tmp_path)) == model


def made_up_score(params: TreeParams) -> float:
    return (
        -((params.max_depth - 7) ** 2) / 20
        + 3 * params.learning_rate
        - abs(math.log10(params.scale_pos_weight) - 3)
    )


@pytest.fixture
def tried(monkeypatch) -> list[TreeParams]:
    """Stub cross-validation with a deterministic score and record the evaluated candidates."""
    evaluated_candidates = []

    def fake_run_trials(fits, candidates):
        evaluated_candidates.extend(candidates)
        return [
            Trial(params, (made_up_score(params),) * 3, None) for params in candidates
        ]

    monkeypatch.setattr(search, "run_trials", fake_run_trials)
    return evaluated_candidates


def test_search_converges_to_best_candidate(spark, tmp_path, tried):
    trials = run_bayesian_search(None, Table(spark, str(tmp_path)), 40)
    assert len(set(tried)) == len(tried) == 40
    assert select_best_trial(trials).mean_f1 == pytest.approx(
        max(map(made_up_score, SEARCH_SPACE))
    )


def test_stopped_search_resumes_without_repeating_trials(spark, tmp_path, tried):
    trial_log = Table(spark, str(tmp_path / "stopped"))
    run_bayesian_search(None, trial_log, 20)
    resumed = run_bayesian_search(None, trial_log, 30)
    assert len(tried) == 30
    assert resumed == run_bayesian_search(
        None, Table(spark, str(tmp_path / "unbroken")), 30
    )


def test_search_failing_mid_batch_reruns_only_that_batch(
    spark, tmp_path, tried, monkeypatch
):
    trial_log = Table(spark, str(tmp_path / "stopped"))
    original_run_trials = search.run_trials

    def fail_on_fourteenth_trial(fits, candidates):
        trials = original_run_trials(fits, candidates[: 14 - len(tried)])
        if len(tried) == 14:
            raise OSError("The power is off")
        return trials

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(search, "run_trials", fail_on_fourteenth_trial)
        run_bayesian_search(None, trial_log, 30)
    resumed = run_bayesian_search(None, trial_log, 30)
    assert (len(tried), trial_log.appended().count()) == (34, 30)
    assert resumed == run_bayesian_search(
        None, Table(spark, str(tmp_path / "unbroken")), 30
    )
