"""Check that deduplication keeps partition sizes bounded, even when the session has few shuffle partitions."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tests.odd_fleet import make_reading, write_tables
from volute.operators import cleaner, history
from volute.operators.cleaner import Cleaner, CleaningConfig
from volute.plans import features
from volute.sources.tables import load_table

N_READINGS = 1_200
TASK_READINGS = 200
READINGS = [
    make_reading(n, 60 * n, sensor_00=100.0 * (n % 5) + n % 3)
    for n in range(N_READINGS)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(history, "TASK_READINGS", TASK_READINGS, raising=False)


@pytest.fixture
def fleet(tmp_path) -> str:
    return write_tables(tmp_path, sensor_readings=READINGS * 2)


def capture_input_dataframes(monkeypatch, target, name: str) -> list[DataFrame]:
    """Spy on a function and return a list that records the first argument of each call."""
    captured_dfs, original = [], getattr(target, name)

    def spy(df: DataFrame, *args):
        captured_dfs.append(df)
        return original(df, *args)

    monkeypatch.setattr(target, name, spy)
    return captured_dfs


def assert_partitions_complete_and_bounded(df: DataFrame) -> None:
    partition_sizes = Counter(
        row.task for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert partition_sizes.total() == N_READINGS
    assert max(partition_sizes.values()) <= TASK_READINGS


def test_cluster_cleaner_deduplicates_in_bounded_partitions(spark, fleet, monkeypatch):
    materialized_dfs = capture_input_dataframes(monkeypatch, cleaner, "materialize")
    fitted_cleaner, dense_df = Cleaner.fit(
        load_table(spark, fleet, "sensor_readings"), CleaningConfig("cluster", 90)
    )
    assert_partitions_complete_and_bounded(*materialized_dfs)
    assert_partitions_complete_and_bounded(fitted_cleaner.features(dense_df))


def test_removes_only_exact_duplicates(spark):
    records = [(n // 3, n % 2 or None) for n in range(900)] + [
        (7, 5),
        (7, None),
        (None, 1),
        (None, 2),
    ] * 300
    df = spark.createDataFrame(records, "reading_id long, value long")
    assert Counter(map(tuple, history.deduplicate_readings(df).collect())) == Counter(
        set(records)
    )


def test_heavily_duplicated_reading_does_not_skew_partitions(
    spark, tmp_path, monkeypatch
):
    readings_df = load_table(
        spark,
        write_tables(tmp_path, sensor_readings=READINGS + READINGS[:1] * 2_000),
        "sensor_readings",
    )
    repartition_inputs = capture_input_dataframes(
        monkeypatch, type(readings_df), "repartition"
    )
    assert_partitions_complete_and_bounded(history.deduplicate_readings(readings_df))
    assert [df.count() for df in repartition_inputs] == [N_READINGS - 1]


def test_cluster_impute_deduplicates_in_bounded_partitions(spark, fleet, monkeypatch):
    materialized_dfs = capture_input_dataframes(monkeypatch, features, "materialize")
    cluster_sizes_df = (
        features.cluster_impute(spark, fleet).groupBy("cluster_no").count()
    )
    assert dict(cluster_sizes_df.collect()) == dict.fromkeys(
        range(1, 6), N_READINGS // 5
    )
    assert_partitions_complete_and_bounded(*materialized_dfs)
