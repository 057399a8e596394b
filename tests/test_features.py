"""Tests for scaling, PCA and clustering against NumPy reference results."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_indexed_pandas, run_sql
from tests.odd_fleet import make_reading, write_tables
from volute.operators.cleaner import Cleaner, CleaningConfig
from volute.operators.clustering import assign_clusters
from volute.operators.components import Components
from volute.operators.lookups import create_local_df
from volute.operators.scaling import Scaler, assign_main_fit, assemble_features
from volute.plans import features
from volute.plans.features_sql import STANDARD_SCALE
from volute.plans.shared_sql import ALL_SENSORS, READINGS_CTES
from volute.sources.store import Output
from volute.sources.tables import load_table


@pytest.fixture(scope="module")
def scaled(small_fleet):
    return (
        to_indexed_pandas(run_sql(STANDARD_SCALE, small_fleet), "reading_id")
        .drop(columns="label")
        .dropna(axis="columns")
    )


@pytest.fixture(scope="module")
def axes(scaled):
    principal_axes = np.linalg.svd(scaled - scaled.mean(), full_matrices=False).Vh[:3]
    return np.array(
        [axis * np.sign(axis[abs(axis).argmax()]) for axis in principal_axes]
    )


def assert_k_means(points, cluster_ids):
    centroids = points.groupby(cluster_ids).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), cluster_ids - 1]
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.75 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()
    return assigned_distances


def test_pooled_scaler_matches_statistics_of_combined_rows(spark):
    records = [
        (1, 1e9 + 1, 0.1, None),
        (1, 1e9 + 4, 0.1, None),
        (2, None, 0.1, None),
        (3, 1e9 + 10, 0.1, 5.0),
    ]
    df = create_local_df(
        spark, records, "month int, far double, constant double, rare double"
    )
    scaler = Scaler.pooled(
        df,
        ["far", "constant", "rare"],
        "month",
        {month: range(month) for month in (1, 3, 4)},
    )
    assert scaler.statistics.keys() == {3, 4}
    np.testing.assert_allclose(
        scaler.statistics[3], [[1e9 + 2.5, 0.1, 0], [1.5, 0, 0]], rtol=1e-12
    )
    np.testing.assert_allclose(
        scaler.statistics[4], [[1e9 + 5, 0.1, 5], [14**0.5, 0, 0]], rtol=1e-12
    )


@pytest.mark.parametrize(
    "cleaning",
    [CleaningConfig(), CleaningConfig("backward", 10)],
    ids=["default", "strict"],
)
def test_fit_and_store_drops_same_sparse_sensors_as_fit(spark, awkward_fleet, cleaning):
    readings_df = load_table(spark, awkward_fleet, "sensor_readings")
    cleaner, dense_df = Cleaner.fit(readings_df, cleaning)
    assert len(dense_df.columns) < len(readings_df.columns)
    assert_same_rows(
        Cleaner.fit_and_store(readings_df, cleaning)[1],
        cleaner.features(dense_df),
        tolerance=0,
    )


def test_scaler_uses_population_stddev_per_fit(spark):
    records = [
        (0, 1, 0.1),
        (0, 2, 0.1),
        (0, 3, 0.1),
        (0, None, None),
        (1, 10, None),
        (1, 30, None),
    ]
    df = create_local_df(spark, records, "fit_id long, x int, constant double")
    vectors = [
        row.vector for row in Scaler.fit(df, ["x", "constant"]).transform(df).collect()
    ]
    np.testing.assert_allclose(
        vectors, [[-(1.5**0.5), 0], [0, 0], [1.5**0.5, 0], [0, 0], [-1, 0], [1, 0]]
    )


def test_components_are_centred_and_ordered_by_variance(spark):
    records = [
        (13, 20, 30),
        (7, 20, 30),
        (10, 22, 30),
        (10, 18, 30),
        (10, 20, 31),
        (10, 20, 29),
    ]
    df = assign_main_fit(
        assemble_features(create_local_df(spark, records, "x int, y int, z int"), "xyz")
    )
    components = Components.fit(df, "xyz", n_axes=4)
    np.testing.assert_allclose(
        to_indexed_pandas(components.variances(spark)).variance, [3.6, 1.6, 0.4]
    )
    np.testing.assert_allclose(
        components.project(df).drop("fit_id").first(), [3, 0, 0, 0], atol=1e-12
    )


def test_loading_sign_tie_is_broken_by_feature_name(spark):
    df = assign_main_fit(
        spark.range(5).selectExpr("array(double(id), double(-id)) AS vector")
    )
    loadings = to_indexed_pandas(
        Components.fit(df, ["b", "a"]).loadings(spark), "component", "feature"
    ).loading
    assert loadings[1, "a"] > 0 > loadings[1, "b"]


def test_pca_variance_matches_numpy(spark, small_fleet, scaled):
    expected = np.linalg.svd(scaled - scaled.mean(), compute_uv=False) ** 2 / (
        len(scaled) - 1
    )
    actual = to_indexed_pandas(features.pca_variance(spark, small_fleet), "component")
    variance_ratios = expected / expected.sum()
    np.testing.assert_allclose(
        actual,
        np.column_stack([expected, variance_ratios, variance_ratios.cumsum()]),
        atol=1e-9,
    )


def test_pca_variance_is_empty_for_single_reading(spark, tmp_path):
    assert features.pca_variance(
        spark, write_tables(tmp_path, sensor_readings=[make_reading(1, 0)])
    ).isEmpty()


def test_pca_loadings_match_numpy(spark, small_fleet, scaled, axes):
    loadings = to_indexed_pandas(
        features.pca_loadings(spark, small_fleet), "component", "feature"
    ).loading.unstack()
    np.testing.assert_allclose(loadings[scaled.columns], axes, atol=1e-9)


def test_pca_projection_and_saved_axes_match_numpy(
    spark, small_fleet, scaled, axes, tmp_path
):
    projected = to_indexed_pandas(
        features.pca_project(spark, small_fleet, str(tmp_path)), "reading_id"
    )
    np.testing.assert_allclose(
        projected.drop(columns="label"), (scaled - scaled.mean()) @ axes.T, atol=1e-9
    )
    saved_axes = to_indexed_pandas(
        Output(spark, str(tmp_path)).table("axes").latest(), "feature"
    ).loc[scaled.columns]
    np.testing.assert_allclose(saved_axes.filter(like="loading").T, axes, atol=1e-9)


def test_operating_modes(spark, small_fleet, scaled):
    modes = to_indexed_pandas(
        features.operating_mode_clusters(spark, small_fleet), "reading_id"
    )
    np.testing.assert_allclose(
        modes.distance, assert_k_means(scaled, modes.cluster_no), atol=1e-9
    )
    assert modes.groupby("cluster_no").size().is_monotonic_decreasing


def test_cluster_impute(spark, small_fleet):
    raw = to_indexed_pandas(
        run_sql(
            f"WITH {READINGS_CTES} SELECT reading_id, {ALL_SENSORS} FROM timed",
            small_fleet,
        ),
        "reading_id",
    )
    dense = raw.loc[:, raw.isna().mean() <= 0.5]
    imputed = to_indexed_pandas(
        features.cluster_impute(spark, small_fleet), "reading_id"
    )
    assert_k_means(
        ((dense - dense.mean()) / dense.std(ddof=0)).fillna(0), imputed.cluster_no
    )
    expected = dense.fillna(dense.groupby(imputed.cluster_no).transform("mean")).fillna(
        dense.mean()
    )
    np.testing.assert_allclose(
        imputed[raw.columns], expected.reindex(columns=raw.columns)
    )


@pytest.mark.parametrize(
    ("values", "n_clusters"),
    [([1.0, 1.0, 5.0, 5.0, 5.0, 5.0], 2), ([None, None], 1), ([], 0)],
)
def test_cluster_count_does_not_exceed_distinct_points(
    spark, tmp_path, values, n_clusters
):
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[make_reading(n, 0, sensor_00=v) for n, v in enumerate(values)],
    )
    for job in (features.cluster_impute, features.operating_mode_clusters):
        cluster_ids = to_indexed_pandas(job(spark, data_dir)).cluster_no
        assert (len(cluster_ids), set(cluster_ids)) == (
            len(values),
            set(range(1, n_clusters + 1)),
        )


def test_extreme_outliers_do_not_reduce_cluster_count(spark):
    df = spark.range(600).selectExpr("array(if(id < 5, pow(1000, id), 0)) AS vector")
    assert to_indexed_pandas(assign_clusters(df)).cluster.nunique() == 5
