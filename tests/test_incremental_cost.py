"""Tests that the per-batch cost of incremental jobs does not grow with the size of the history."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from tests.odd_fleet import make_reading, write_tables
from volute.sources.store import Output
from volute.sources.tables import load_table
from volute.streaming import batches
from volute.streaming.merges import FailureAlerts, FeatureHistory

WEEK = 7 * 86_400
N_BATCHES = 21


def make_weekly_readings(week: int) -> list[dict]:
    """Build three days of failures for two pumps. The third and last weeks add a reading that is two weeks late."""
    rows = [
        make_reading(
            100 * week + 10 * pump + day,
            week * WEEK + day * 86_400,
            "BROKEN",
            pump,
            sensor_00=float(day),
        )
        for pump in (1, 2)
        for day in range(3)
    ]
    late_reading = make_reading(
        100 * week + 99, (week - 2) * WEEK + 60, "BROKEN", 1, sensor_00=9.0
    )
    late_reading["received_at"] += timedelta(weeks=2)
    return [*rows, late_reading] if week in (2, N_BATCHES - 1) else rows


def rows_scanned(rows: DataFrame) -> int:
    """Execute the query and return the number of rows its Parquet scans output before filtering."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@pytest.mark.parametrize("merged_table", [FeatureHistory, FailureAlerts])
def test_batch_reads_and_writes_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, merged_table
):
    merge_target = merged_table(Output(spark))
    scanned_dfs = []
    costs = {}
    original_attach = batches.attach
    original_within_range_of = batches.within_range_of

    def spy_attach(df: DataFrame, lookup_df: DataFrame, *args) -> DataFrame:
        if "since" in lookup_df.columns:
            scanned_dfs.append(df)
        return original_attach(df, lookup_df, *args)

    def spy_within_range_of(*args) -> DataFrame:
        scanned_dfs.append(original_within_range_of(*args))
        return scanned_dfs[-1]

    monkeypatch.setattr(batches, "attach", spy_attach)
    monkeypatch.setattr(batches, "within_range_of", spy_within_range_of)
    for week in range(N_BATCHES):
        data_dir = write_tables(
            tmp_path / str(week), sensor_readings=make_weekly_readings(week)
        )
        scanned_dfs.clear()
        merge_target.apply(load_table(spark, data_dir, "sensor_readings"), week)
        if week in (2, N_BATCHES - 1):
            costs[week] = (
                sum(map(rows_scanned, scanned_dfs)),
                merge_target.rows.table.latest().count(),
            )
    (early_reads, early_writes), (late_reads, late_writes) = costs.values()
    assert 0 < late_reads <= early_reads + 2
    assert late_writes == early_writes
