"""Tests for metric edge cases and the accuracy of approximations against exact values."""

import numpy as np
import pytest

from tests.comparing import (
    assert_same_rows,
    to_indexed_pandas,
    brute_force_roc_auc,
    run_sql,
)
from volute.functions.metrics import metrics
from volute.operators.correlations import compute_correlations
from volute.operators.evaluation import approx_roc_auc
from volute.operators.lookups import create_local_df
from volute.operators.profiles import QUANTILES
from volute.plans.field_detectors import approx_monthly_auc
from volute.plans.field_detectors_sql import EXACT_MONTHLY_AUC
from volute.plans.quality import approx_sensor_profile
from volute.plans.shared_sql import ALL_SENSORS, READINGS_CTES


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((5, 2, 1, 2), (0.7, 0.5, 2 / 3, 4 / 7, 0.356348, 2 / 7, 0.5)),
        (
            (5 * 10**12, 2 * 10**12, 10**12, 2 * 10**12),
            (0.7, 0.5, 2 / 3, 4 / 7, 0.356348, 2 / 7, 0.5),
        ),
        ((4, 0, 0, 0), (1, 1, 0, 0, 0, 0, None)),
        ((0, 0, 0, 4), (1, 1, 1, 1, 0, None, 0)),
    ],
)
def test_metrics_from_confusion_matrix(spark, counts, expected):
    row = (
        create_local_df(spark, [counts], "tn long, fp long, fn long, tp long")
        .selectExpr(*metrics())
        .first()
    )
    assert tuple(row) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("fleet", ["medium_fleet", "awkward_fleet"])
def test_approx_monthly_auc_is_within_tolerance(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    assert_same_rows(
        approx_monthly_auc(spark, data_dir),
        run_sql(EXACT_MONTHLY_AUC, data_dir),
        tolerance=0.0025,
    )


def test_scores_in_single_bin_are_ranked_exactly(spark):
    predictions_df = spark.range(400).selectExpr(
        "id % 2 AS bunched",
        "int(id % 7 = 0 OR id > 350) AS label",
        "if(id % 2 = 1, 0.3D + id * 1e-12, id / 400) AS score",
    )
    expected = [
        brute_force_roc_auc(group.label, group.score)
        for _, group in to_indexed_pandas(predictions_df).groupby("bunched")
    ]
    np.testing.assert_allclose(
        to_indexed_pandas(
            approx_roc_auc(predictions_df, ["bunched"]), "bunched"
        ).roc_auc,
        expected,
    )


@pytest.mark.parametrize("fleet", ["medium_fleet", "awkward_fleet"])
def test_approx_sensor_profile_is_within_tolerance(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    raw = to_indexed_pandas(
        run_sql(f"WITH {READINGS_CTES} SELECT {ALL_SENSORS} FROM readings", data_dir)
    )
    profiles = to_indexed_pandas(approx_sensor_profile(spark, data_dir), "sensor")
    assert profiles.index.tolist() == raw.columns.tolist()
    for sensor, profile in profiles.iterrows():
        values = raw[sensor].dropna()
        assert profile.n == len(values)
        assert abs(profile.n_distinct - values.nunique()) <= 0.05 * values.nunique() + 1
        for name, quantile in QUANTILES.items():
            if values.empty:
                assert np.isnan(profile[name])
                continue
            ranks = np.flatnonzero(np.sort(values) == profile[name]) + 1
            assert abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def test_correlations_handle_nulls_and_large_offset(spark):
    df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "1e9 + sin(id) AS offset",
        "if(id < 31000, NULL, sin(id) + cos(3 * id)) AS late",
        "if(id < 31000, id, 0.1D) AS stuck_late",
        "if(id < 9000, id % 7, NULL) AS early",
    )
    actual = to_indexed_pandas(
        compute_correlations(df, df.columns), "column_a", "column_b"
    )
    raw = to_indexed_pandas(df)
    assert len(actual) == 6
    for (a, b), (n, correlation) in actual.iterrows():
        complete_pairs = raw[[a, b]].dropna()
        assert n == len(complete_pairs)
        expected = (
            complete_pairs[a].corr(complete_pairs[b])
            if complete_pairs.nunique().min() > 1
            else np.nan
        )
        assert correlation == pytest.approx(expected, abs=1e-6, nan_ok=True)
