"""Tests for the training and tuning jobs: exact counts, no data leakage, and holdout accuracy."""

import math

import numpy as np
import pytest

from tests.comparing import (
    assert_same_rows,
    to_indexed_pandas,
    brute_force_roc_auc,
    run_sql,
)
from tests.odd_fleet import make_reading, write_tables
from volute.operators.rebalancing import TooFewFailuresError
from volute.operators.search import GRID, SEARCH_SPACE
from volute.plans import end_to_end, scoring, training, tuning
from volute.plans.exports_sql import INGEST_CSV_EXPORTS
from volute.plans.resampling_sql import STAGE_ROW_COUNTS, STRATIFIED_FOLDS
from volute.plans.shared_sql import READINGS_CTES
from volute.sources.models import load_latest_model
from volute.sources.store import Output

COUNT_COLUMNS = ["tn", "fp", "fn", "tp"]
PARAM_COLUMNS = ["max_depth", "n_estimators", "learning_rate", "scale_pos_weight"]


def load_labels(data_dir: str):
    return to_indexed_pandas(
        run_sql(
            f"WITH {READINGS_CTES} SELECT reading_id, pump_id, ts, label FROM timed",
            data_dir,
        ),
        "reading_id",
    )


def expected_holdout_sizes(labels) -> list[int]:
    return [math.ceil(3 * (labels == label).sum() / 10) for label in (0, 1)]


def test_train_classifier(spark, medium_fleet, tmp_path):
    scored = to_indexed_pandas(
        training.train_classifier(spark, medium_fleet, str(tmp_path)), "reading_id"
    )
    assert scored.label.equals(load_labels(medium_fleet).label)
    assert (scored.broken_pred == (scored.probability > 0.5)).all()
    test = scored[scored.split == "test"]
    assert test.groupby("label").size().tolist() == expected_holdout_sizes(scored.label)
    assert brute_force_roc_auc(test.label, test.probability) >= 0.95
    matrix = to_indexed_pandas(
        Output(spark, str(tmp_path)).table("confusion_matrix").latest(),
        "actual",
        "predicted",
    )
    assert (
        matrix.n.tolist()
        == np.bincount(2 * test.label + test.broken_pred, minlength=4).tolist()
    )


def test_training_requires_at_least_four_failures(spark, tmp_path):
    rows = [
        make_reading(n, n, "BROKEN" if n < 5 else "NORMAL", sensor_00=float(n))
        for n in range(60)
    ]
    data_dir = write_tables(tmp_path, sensor_readings=rows)
    with pytest.raises(TooFewFailuresError):
        training.train_classifier(spark, data_dir)
    assert list(map(tuple, training.per_pump_models(spark, data_dir).collect())) == [
        (1, 60, 5, False, *[None] * 6)
    ]
    assert training.monthly_backtest(spark, data_dir).isEmpty()


def test_constant_features_give_chance_level_auc(spark, tmp_path):
    rows = [
        make_reading(n, 0, "BROKEN" if n % 12 == 0 else "NORMAL", sensor_00=1.0)
        for n in range(150)
    ]
    folds = to_indexed_pandas(
        training.cross_validate(spark, write_tables(tmp_path, sensor_readings=rows))
    )
    assert folds.roc_auc.tolist() == [0.5] * 3


def test_cross_validate(spark, medium_fleet):
    folds = to_indexed_pandas(training.cross_validate(spark, medium_fleet), "fold")
    expected = (
        to_indexed_pandas(run_sql(STRATIFIED_FOLDS, medium_fleet)).groupby("fold").label
    )
    assert (
        folds.n_rows.tolist()
        == expected.size().tolist()
        == folds[COUNT_COLUMNS].sum(axis=1).tolist()
    )
    assert (
        folds.n_failures.tolist()
        == expected.sum().tolist()
        == (folds.tp + folds.fn).tolist()
    )
    np.testing.assert_allclose(
        folds.mean_f1, (2 * folds.tp / (2 * folds.tp + folds.fp + folds.fn)).mean()
    )
    assert folds.roc_auc.mean() >= 0.95


def test_reloaded_model_reproduces_scores_and_can_be_served(
    spark, awkward_fleet, tmp_path
):
    scored = to_indexed_pandas(
        training.model_save_reload(spark, awkward_fleet, str(tmp_path)), "reading_id"
    )
    assert scored.probability.equals(scored.trained_probability)
    assert brute_force_roc_auc(scored.label, scored.probability) >= 0.95
    served = to_indexed_pandas(
        scoring.score_history(spark, awkward_fleet, model_dir=str(tmp_path / "model")),
        "reading_id",
    )
    assert served.probability.equals(scored.probability)


def test_per_pump_models_match_across_batch_sizes(spark, awkward_fleet, monkeypatch):
    single_batch_result = training.per_pump_models(spark, awkward_fleet).toArrow()
    pumps = to_indexed_pandas(single_batch_result, "pump_id")
    for pump_id, labels in load_labels(awkward_fleet).groupby("pump_id").label:
        pump = pumps.loc[pump_id]
        assert (pump.n_rows, pump.n_failures) == (len(labels), labels.sum())
        assert pump.trained == (min(labels.sum(), len(labels) - labels.sum()) >= 6)
        if pump.trained:
            assert [pump.tn + pump.fp, pump.fn + pump.tp] == expected_holdout_sizes(
                labels
            )
    pooled = pumps[COUNT_COLUMNS].sum()
    assert (
        pooled.tp / (pooled.tp + pooled.fn) - pooled.fp / (pooled.fp + pooled.tn) >= 0.5
    )
    monkeypatch.setattr(training, "PUMPS_PER_TURN", 1)
    assert_same_rows(
        training.per_pump_models(spark, awkward_fleet), single_batch_result
    )


def test_rebalancing_comparison(spark, medium_fleet):
    results = to_indexed_pandas(
        training.rebalancing_comparison(spark, medium_fleet), "strategy"
    )
    labels = load_labels(medium_fleet).label
    test_negatives, test_positives = expected_holdout_sizes(labels)
    n_train = len(labels) - test_negatives - test_positives
    n_balanced = ((labels == 0).sum() - test_negatives) // 10 * 3
    assert results.n_fit.to_dict() == {
        "none": n_train,
        "weight": n_train,
        "resample": n_balanced,
        "both": n_balanced,
    }
    assert set(zip(results.tn + results.fp, results.n_test_failures)) == {
        (test_negatives, test_positives)
    }
    assert results.roc_auc.min() >= 0.95
    assert results.fp["both"] > results.fp["none"]


def test_component_count_comparison(spark, small_fleet):
    params = SEARCH_SPACE[0]._replace(n_estimators=5)
    results = to_indexed_pandas(
        training.component_count_comparison(spark, small_fleet, params), "n_components"
    )
    assert results.index[:2].tolist() == [3, 6] and len(results) == 3
    assert set(results[COUNT_COLUMNS].sum(axis=1)) == {
        sum(expected_holdout_sizes(load_labels(small_fleet).label))
    }
    assert results.roc_auc.min() >= 0.8


def test_monthly_backtest(spark, medium_fleet):
    results = to_indexed_pandas(
        training.monthly_backtest(spark, medium_fleet), "month_start"
    )
    labels = load_labels(medium_fleet)
    expected = {}
    for month, test_labels in labels.groupby(labels.ts.dt.to_period("M")).label:
        train_labels = labels.label[labels.ts < month.start_time]
        if min(train_labels.sum(), len(train_labels) - train_labels.sum()) >= 4:
            expected[month.start_time.date()] = [
                len(train_labels),
                len(test_labels),
                test_labels.sum(),
            ]
    assert (
        dict(
            zip(
                results.index,
                results[["n_train", "n_test", "n_failures"]].values.tolist(),
            )
        )
        == expected
    )
    assert results.roc_auc.isna().equals(results.n_failures == 0)
    assert results.roc_auc.min() >= 0.85


@pytest.mark.parametrize(
    ("job", "options", "space"),
    [
        (tuning.grid_search, {}, GRID),
        (tuning.bayes_search, {"n_trials": 6}, SEARCH_SPACE),
    ],
)
def test_hyperparameter_search_saves_best_model(
    spark, small_fleet, tmp_path, job, options, space
):
    trials = to_indexed_pandas(job(spark, small_fleet, str(tmp_path), **options))
    trial_params = list(trials[PARAM_COLUMNS].itertuples(index=False, name=None))
    assert len(set(trial_params)) == options.get("n_trials", 54) and set(
        trial_params
    ) <= set(space)
    np.testing.assert_allclose(
        trials.mean_f1, trials[["f1_1", "f1_2", "f1_3"]].mean(axis=1)
    )
    assert trials.index[trials.is_best].tolist() == [trials.mean_f1.idxmax()]
    assert trials.mean_auc[trials.is_best].item() >= 0.75
    assert (
        load_latest_model(spark, str(tmp_path / "model")).params
        == trial_params[trials.mean_f1.idxmax()]
    )


def test_train_and_evaluate(spark, small_fleet, tmp_path):
    (summary,) = tuning.train_and_evaluate(
        spark, small_fleet, str(tmp_path), n_trials=4
    ).collect()
    stage_counts = to_indexed_pandas(run_sql(STAGE_ROW_COUNTS, small_fleet), "stage").n
    assert (summary.n_rows, summary.n_test) == (
        stage_counts["undersampled"],
        stage_counts["test"],
    )
    assert summary.n_test == sum(summary[name] for name in COUNT_COLUMNS)
    assert summary.roc_auc >= 0.95
    output = Output(spark, str(tmp_path))
    trials = to_indexed_pandas(output.table("trials").appended())
    assert (len(trials), trials.mean_f1.max()) == (4, summary.cv_f1)
    sizes = {
        name: output.table(name).latest().count()
        for name in ("row_counts", "component_variances", "metrics")
    }
    assert sizes == {"row_counts": 3, "component_variances": 3, "metrics": 1}


def test_end_to_end_job_resumes_after_interruption(
    spark, small_fleet, tmp_path, monkeypatch
):
    def raise_disk_full(*args, **kwargs):
        raise OSError("The disk is full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tuning, "save_model", raise_disk_full)
        end_to_end.detect_failures_end_to_end(
            spark, small_fleet, str(tmp_path), n_trials=2
        )
    result = end_to_end.detect_failures_end_to_end(
        spark, small_fleet, str(tmp_path), n_trials=2
    )

    n_writes = {table.name: len(list(table.iterdir())) for table in tmp_path.iterdir()}
    assert n_writes.pop("trials") == 2 and set(n_writes.values()) == {1}
    assert {
        "quarantine",
        "cleaned",
        "features",
        "histograms",
        "failure_overlay",
        "model",
        "flagged",
    } <= set(n_writes)
    scored = to_indexed_pandas(result, "file_id", "line_no")
    accepted = to_indexed_pandas(
        run_sql(INGEST_CSV_EXPORTS, small_fleet), "file_id", "line_no"
    )
    assert scored.ts.equals(accepted.ts)
    assert (scored.label == (accepted.machine_status == "BROKEN")).all()
    minutes = (
        accepted.ts - accepted.groupby("pump_id").ts.transform("min")
    ).dt.total_seconds() // 60
    np.testing.assert_allclose(scored.operational_hr, minutes / 60)
    assert brute_force_roc_auc(scored.label, scored.probability) >= 0.9
