"""Tests for data splits, sampling, nearest neighbour search and SMOTE oversampling."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, to_indexed_pandas, run_sql
from volute.functions.draws import seeded_hash
from volute.operators import lookups, neighbours, rebalancing
from volute.operators.lookups import create_local_df
from volute.operators.neighbours import (
    cells_to_search,
    nearest_neighbours,
    compute_pivots,
)
from volute.operators.rebalancing import Rebalancer, TooFewFailuresError
from volute.operators.sampling import assign_folds, assign_random_folds, mark_holdout
from volute.plans import resampling
from volute.plans.features_sql import STANDARD_SCALE
from volute.plans.resampling_sql import FAILURE_NEIGHBOURS
from volute.schema import SENSORS
from volute.sources.store import Output


def create_points_df(spark, vectors_by_fit: dict[int, np.ndarray]):
    records = [
        (fit_id, n, vector)
        for fit_id, vectors in vectors_by_fit.items()
        for n, vector in enumerate(vectors)
    ]
    return create_local_df(
        spark, records, "fit_id long, reading_id long, vector array<double>"
    )


def find_three_nearest_neighbours(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    nearest_indices = distances.argsort(axis=1, kind="stable")[
        :, : min(3, len(vectors) - 1)
    ]
    return nearest_indices, np.take_along_axis(distances, nearest_indices, axis=1)


def create_labelled_fits_df(spark, *class_counts: tuple[int, int]):
    rng = np.random.default_rng(0)
    records = [
        (fit_id, n, int(n < n_failures), rng.normal(size=2))
        for fit_id, (n_failures, n_negatives) in enumerate(class_counts)
        for n in range(n_failures + n_negatives)
    ]
    return create_local_df(
        spark, records, "fit_id long, reading_id long, label int, vector array<double>"
    )


@pytest.mark.parametrize("n_probes", [1, 24])
def test_neighbours_match_brute_force_with_duplicates_ties_and_outliers(
    spark, tiny_limits, monkeypatch, n_probes
):
    monkeypatch.setattr(neighbours, "N_PROBES", n_probes)
    rng = np.random.default_rng(1)
    vectors_by_fit = {
        1: np.vstack(
            [
                rng.normal(size=(150, 4)),
                np.ones((100, 4)),
                rng.normal(500, 100, size=(3, 4)),
            ]
        ),
        2: rng.integers(0, 3, size=(120, 4)).astype(float),
        3: rng.normal(size=(3, 4)),
        4: rng.normal(5, 1e-9, size=(40, 4)),
        5: rng.normal(size=(1, 4)),
    }
    actual = to_indexed_pandas(
        nearest_neighbours(create_points_df(spark, vectors_by_fit), 3),
        "fit_id",
        "reading_id",
        "neighbour_no",
    )
    assert set(actual.index.get_level_values("fit_id")) == {1, 2, 3, 4}
    for fit_id in (1, 2, 3, 4):
        expected_ids, expected_distances = find_three_nearest_neighbours(
            vectors_by_fit[fit_id]
        )
        assert actual.loc[fit_id].neighbour_id.tolist() == expected_ids.ravel().tolist()
        np.testing.assert_allclose(
            actual.loc[fit_id].distance, expected_distances.ravel()
        )


@pytest.mark.parametrize("dimensions", [3, 18])
def test_approximate_neighbours_have_high_recall_on_large_input(
    spark, tmp_path, dimensions
):
    values = pd.DataFrame(
        np.random.default_rng(2).normal(size=(50_000, dimensions)),
        columns=SENSORS[:dimensions],
    )
    readings = values.assign(
        reading_id=values.index, pump_id=values.index, machine_status="BROKEN"
    )
    readings.assign(ts=np.datetime64("2025-01-01", "us")).to_parquet(
        tmp_path / "sensor_readings.parquet"
    )
    actual = to_indexed_pandas(
        resampling.approx_failure_neighbours(spark, str(tmp_path)),
        "reading_id",
        "neighbour_no",
    )
    vectors = ((values - values.mean()) / values.std(ddof=0)).to_numpy()
    distances = np.linalg.norm(
        vectors.repeat(3, axis=0) - vectors[actual.neighbour_id], axis=1
    )
    np.testing.assert_allclose(actual.distance, distances)
    third_nearest_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 3)[3:4]
        for vector in vectors[::100]
    ]
    assert (
        distances.reshape(-1, 3)[::100] <= np.array(third_nearest_distances) + 1e-12
    ).mean() >= 0.95


def test_distance_computations_scale_roughly_linearly():
    def estimate_comparisons_per_point(n_points: int) -> float:
        rng = np.random.default_rng(3)
        n_cells = n_points // neighbours.CELL_POINTS
        pivots = np.array(
            compute_pivots(
                rng.normal(size=(n_cells * neighbours.SAMPLES_PER_CELL, 18)), n_cells
            )
        )
        _, assigned_cells, probes = zip(
            *cells_to_search(rng.normal(size=(20_000, 18)), pivots, None)
        )
        cell_sizes = (
            np.bincount(np.concatenate(assigned_cells), minlength=n_cells)
            * n_points
            / 20_000
        )
        return n_cells + np.vstack(probes).mean(axis=0) @ cell_sizes

    assert estimate_comparisons_per_point(
        1_000_000
    ) < 1.5 * estimate_comparisons_per_point(100_000)


def test_approximate_neighbours_are_exact_on_small_input(spark, small_fleet):
    assert_same_rows(
        resampling.approx_failure_neighbours(spark, small_fleet),
        run_sql(FAILURE_NEIGHBOURS, small_fleet),
    )


@pytest.mark.parametrize(("share", "tenths"), [(0.0, 0), (0.3, 3), (1.0, 10)])
def test_holdout_sizes_are_exact_in_every_stratum(spark, share, tenths):
    df = spark.range(1, 60_000).selectExpr(
        "id AS reading_id", "int(log2(id)) AS stratum"
    )
    holdout_by_stratum = (
        to_indexed_pandas(mark_holdout(df, share, ["stratum"]))
        .groupby("stratum")
        .held_out
    )
    assert holdout_by_stratum.sum().tolist() == [
        math.ceil(tenths * n / 10) for n in holdout_by_stratum.size()
    ]


def test_holdout_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(500).toDF("reading_id")
    assert_same_rows(mark_holdout(df), mark_holdout(df.repartition(7)))
    assert set(mark_holdout(df).collect()) != set(mark_holdout(df, seed=1).collect())


def test_assign_folds_handles_classes_with_fewer_rows_than_folds(spark):
    df = spark.range(9).selectExpr("id", "int(id < 1) + int(id < 3) AS label")
    assert to_indexed_pandas(assign_folds(df, ["id"], 4), "id").fold.tolist() == [
        1,
        1,
        2,
        1,
        1,
        2,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(("n_folds", "local_bytes"), [(2, lookups.LOCAL_BYTES), (5, 0)])
def test_random_folds_match_folds_ordered_by_hash(
    spark, monkeypatch, n_folds, local_bytes
):
    monkeypatch.setattr(lookups, "LOCAL_BYTES", local_bytes)
    df = spark.range(1, 30_000).selectExpr(
        "id", "int(log2(id)) AS label", f"{seeded_hash('order', 1, 'id')} AS drawn"
    )
    assert_same_rows(
        assign_random_folds(df, "drawn", n_folds), assign_folds(df, ["drawn"], n_folds)
    )
    assert assign_random_folds(df.limit(0), "drawn", n_folds).isEmpty()


def test_train_test_split_is_exact_and_balanced_across_pumps(spark, medium_fleet):
    split = to_indexed_pandas(
        resampling.train_test_split(spark, medium_fleet), "reading_id"
    ).eval("is_test = split == 'test'")
    assert split.index.is_unique
    assert split.is_test.sum() == math.ceil(3 * len(split) / 10)
    per_pump = split.groupby("pump_id").is_test
    assert (abs(per_pump.mean() - 0.3) <= 3 / np.sqrt(per_pump.size())).all()


def test_undersampling_keeps_all_failures_and_twice_as_many_negatives(
    spark, awkward_fleet
):
    actual = to_indexed_pandas(
        resampling.undersample_majority(spark, awkward_fleet), "reading_id"
    )
    assert len(actual) == 412
    assert actual.groupby("label").kept.sum().tolist() == [
        2 * actual.label.sum(),
        actual.label.sum(),
    ]


def test_each_fit_is_rebalanced_independently(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(rebalancing, "SYNTHETIC_ROWS_PER_BLOCK", 7)
    df = create_labelled_fits_df(spark, (4, 100), (10, 509), (6, 9), (5, 0))
    balanced = to_indexed_pandas(Rebalancer().rebalance(df))
    counts = balanced.groupby("fit_id").agg(
        n=("label", "size"), failures=("label", "sum"), new=("is_synthetic", "sum")
    )
    assert counts.values.tolist() == [[30, 10, 6], [150, 50, 40], [15, 6, 0], [5, 5, 0]]
    assert sorted(balanced.query("fit_id == 1 and is_synthetic").synthetic_no) == list(
        range(1, 41)
    )


def test_rebalancing_does_not_depend_on_partitioning(spark):
    df = create_labelled_fits_df(spark, (6, 300))
    assert_same_rows(
        *(
            Rebalancer().rebalance(input_df).drop("vector")
            for input_df in (df, df.repartition(5))
        )
    )


def test_rebalancing_requires_at_least_four_failures(spark):
    with pytest.raises(TooFewFailuresError, match="at least 4 failures, but found 3"):
        Rebalancer().rebalance(create_labelled_fits_df(spark, (9, 100), (3, 100)))


def assert_between_neighbours(synthetic, scaled, data_dir):
    neighbour_pairs = set(
        to_indexed_pandas(
            run_sql(FAILURE_NEIGHBOURS, data_dir), "reading_id", "neighbour_id"
        ).index
    )
    assert set(zip(synthetic.base_id, synthetic.neighbour_id)) <= neighbour_pairs
    assert synthetic.fraction.between(0, 1, inclusive="left").all()
    assert abs(synthetic.fraction.mean() - 0.5) <= 2 / math.sqrt(len(synthetic))
    features = scaled.drop(columns="label")
    base = features.loc[synthetic.base_id].to_numpy()
    neighbour = features.loc[synthetic.neighbour_id].to_numpy()
    expected = base + synthetic.fraction.to_numpy()[:, None] * (neighbour - base)
    np.testing.assert_allclose(synthetic[features.columns], expected, atol=1e-9)


def test_smote_interpolates_between_real_neighbours(spark, small_fleet):
    scaled = to_indexed_pandas(run_sql(STANDARD_SCALE, small_fleet), "reading_id")
    n_negatives, n_failures = scaled.label.value_counts()
    synthetic = to_indexed_pandas(
        resampling.smote_oversample(spark, small_fleet), "synthetic_no"
    )
    assert synthetic.index.tolist() == list(
        range(1, n_negatives // 10 - n_failures + 1)
    )
    assert synthetic.base_id.nunique() == n_failures
    assert_between_neighbours(synthetic, scaled, small_fleet)


def test_smote_does_not_depend_on_row_order_or_duplicates(spark, small_fleet, tmp_path):
    readings_df = spark.read.parquet(f"{small_fleet}/sensor_readings.parquet")
    readings_df.union(readings_df.limit(300)).repartition(5).write.parquet(
        str(tmp_path / "sensor_readings.parquet")
    )
    assert_same_rows(
        *(
            resampling.smote_oversample(spark, data_dir)
            for data_dir in (small_fleet, str(tmp_path))
        )
    )


def test_rebalance_classes_returns_balanced_rows_and_writes_row_counts(
    spark, small_fleet, tmp_path
):
    scaled = to_indexed_pandas(run_sql(STANDARD_SCALE, small_fleet), "reading_id")
    n_negatives, n_failures = scaled.label.value_counts()
    balanced = to_indexed_pandas(
        resampling.rebalance_classes(spark, small_fleet, str(tmp_path))
    )
    real = balanced[~balanced.is_synthetic].set_index("reading_id")
    assert (
        real.index.is_unique
        and real.label.sum() == n_failures
        and real.base_id.isna().all()
    )
    np.testing.assert_allclose(real[scaled.columns], scaled.loc[real.index], atol=1e-9)
    assert_between_neighbours(balanced[balanced.is_synthetic], scaled, small_fleet)
    n_target_failures = n_negatives // 10
    assert sorted(
        map(tuple, Output(spark, str(tmp_path)).table("row_counts").latest().collect())
    ) == [
        ("original", len(scaled), n_failures),
        ("oversampled", n_negatives + n_target_failures, n_target_failures),
        ("undersampled", 3 * n_target_failures, n_target_failures),
    ]
