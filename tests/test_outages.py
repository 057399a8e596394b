"""Tests that outage detection filters out short gaps early without truncating long ones."""

from itertools import groupby

import pytest
from pyspark.sql import DataFrame

from tests.odd_fleet import make_reading, write_tables
from volute.operators.gaps import find_outages
from volute.operators.series import Series
from volute.sources.tables import load_table

ORDER = ["ts", "reading_id"]


def make_readings_with_gaps(gap_lengths: list[int]) -> list[dict]:
    """Build one pump's readings with null gaps of the given lengths, starting and ending with a gap."""
    is_present = [n == length for length in gap_lengths for n in range(length + 1)][:-1]
    return [
        make_reading(n, n, sensor_00=float(n) if present else None)
        for n, present in enumerate(is_present)
    ]


def create_single_sensor_df(spark, data_dir, readings: list[dict]) -> DataFrame:
    df = load_table(
        spark, write_tables(data_dir, sensor_readings=readings), "sensor_readings"
    )
    return df.select("pump_id", *ORDER, "sensor_00")


@pytest.mark.parametrize("min_readings", [1, 3, 10, 21])
def test_outages_are_not_split_at_slice_boundaries(spark, tmp_path, min_readings):
    readings = make_readings_with_gaps([10, *range(1, 24), *range(23, 0, -1), 21])
    series = Series(
        ["pump_id"],
        ORDER,
        [(1, row["ts"], row["reading_id"]) for row in readings[4:300:7]],
    )
    outages_df = find_outages(
        create_single_sensor_df(spark, tmp_path, readings + readings[::3]),
        series,
        min_readings,
    )
    gaps = [
        list(run)
        for is_gap, run in groupby(readings, lambda row: row["sensor_00"] is None)
        if is_gap
    ]
    expected = [
        (gap[0]["reading_id"], gap[-1]["ts"], len(gap))
        for gap in gaps
        if len(gap) >= min_readings
    ]
    assert (
        sorted(
            map(
                tuple,
                outages_df.select("first_reading_id", "end_ts", "n_readings").collect(),
            )
        )
        == expected
    )


def test_short_gaps_are_filtered_before_grouping(spark, tmp_path, monkeypatch):
    readings_df = create_single_sensor_df(
        spark, tmp_path, make_readings_with_gaps([12, *[1, 2, 3, 4] * 50, 10])
    )
    group_by_inputs = []
    original_group_by = type(readings_df).groupBy

    def spy_group_by(df: DataFrame, *keys):
        group_by_inputs.append(df)
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(readings_df), "groupBy", spy_group_by)
    assert sorted(
        row.n_readings
        for row in find_outages(readings_df, Series(["pump_id"], ORDER)).collect()
    ) == [10, 12]
    assert [df.count() for df in group_by_inputs] == [22]
