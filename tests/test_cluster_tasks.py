"""Tests that k-means trains on every point and no partition greatly exceeds the per-task limit."""

from collections import Counter

import pytest
from pyspark.ml.clustering import KMeans

from tests.odd_fleet import make_reading, write_tables
from volute.operators import clustering
from volute.operators.cleaner import Cleaner, CleaningConfig
from volute.plans import features
from volute.sources.tables import load_table

N_READINGS = 1_200
TASK_POINTS = 100


@pytest.fixture
def fleet(tmp_path) -> str:
    readings = [
        make_reading(n, 60 * n, sensor_00=100.0 * (n % 5) + n % 3)
        for n in range(N_READINGS)
    ]
    return write_tables(tmp_path, sensor_readings=readings)


@pytest.fixture
def points_per_task(monkeypatch) -> list[int]:
    """Record the input partition sizes of the latest k-means fit."""
    partition_sizes, original_fit = [], KMeans.fit

    def spy_fit(k_means, points_df):
        partition_sizes[:] = Counter(
            points_df.selectExpr("spark_partition_id()").collect()
        ).values()
        return original_fit(k_means, points_df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(clustering, "TASK_POINTS", TASK_POINTS, raising=False)
    return partition_sizes


def assert_partitions_complete_and_bounded(partition_sizes: list[int]) -> None:
    assert sum(partition_sizes) == N_READINGS
    assert max(partition_sizes) < 1.5 * TASK_POINTS


def test_operating_mode_clustering_uses_bounded_partitions(
    spark, fleet, points_per_task
):
    assert features.operating_mode_clusters(spark, fleet).count() == N_READINGS
    assert_partitions_complete_and_bounded(points_per_task)


def test_cleaner_clustering_uses_bounded_partitions(spark, fleet, points_per_task):
    Cleaner.fit(
        load_table(spark, fleet, "sensor_readings"), CleaningConfig("cluster", 90)
    )
    assert_partitions_complete_and_bounded(points_per_task)


def test_cluster_impute_uses_bounded_partitions(spark, fleet, points_per_task):
    cluster_sizes_df = (
        features.cluster_impute(spark, fleet).groupBy("cluster_no").count()
    )
    assert dict(cluster_sizes_df.collect()) == dict.fromkeys(
        range(1, 6), N_READINGS // 5
    )
    assert_partitions_complete_and_bounded(points_per_task)
