"""Tests for dropping, encoding and profiling columns, and for the underlying SQL expression helpers."""

import math
from datetime import datetime

import pytest

from tests.odd_fleet import make_reading, write_tables
from volute.functions.clock import elapsed_hours, hour_start
from volute.functions.sql import number, text
from volute.operators import columns, lookups
from volute.operators.lookups import attach, create_local_df
from volute.operators.profiles import histograms
from volute.plans.cleaning import drop_sparse_sensors
from volute.plans.features import status_indicator_columns
from volute.schema import sensor_columns


def test_index_columns_are_dropped_case_insensitively(spark):
    df = spark.range(1).selectExpr(
        "1 AS `Unnamed: 0.1`", "1 AS UNNAMED", "1 AS _c0", "1 AS named", "1 AS my_c0"
    )
    assert columns.drop_columns_matching(df).columns == ["named", "my_c0"]


def test_dropping_missing_column_raises(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS b")
    assert columns.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(df, ["typo"])


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({}, ["a"]),
        ({"max_null_pct": 75}, ["a", "b"]),
        ({"max_null_pct": 100, "min_non_null": 2}, ["a"]),
    ],
)
def test_column_exactly_at_null_threshold_is_retained(spark, options, kept):
    records = [
        (1.0, 1.0, None),
        (2.0, math.nan, None),
        (None, math.inf, None),
        (None, None, None),
    ]
    df = create_local_df(spark, records, "a double, b double, c double")
    assert columns.drop_sparse_columns(df, df.columns, **options).columns == kept


def test_null_profile_handles_more_than_64_columns(spark):
    df = spark.range(140).selectExpr(
        "id % 70 AS key", *(f"if(id % 70 < {n}, NULL, 1) AS c{n}" for n in range(70))
    )
    profile = columns.null_profile(df, df.columns[1:], ["key"]).collect()
    assert [(row.n_rows, row.n_null) for row in profile] == [(70, n) for n in range(70)]


def test_sensor_sparsity_ignores_duplicate_readings(spark, tmp_path):
    rows = [make_reading(1, 0, sensor_00=1.0, sensor_01=1.0)] * 9 + [
        make_reading(2, 1, sensor_00=2.0),
        make_reading(3, None),
    ]
    dense_df = drop_sparse_sensors(spark, write_tables(tmp_path, sensor_readings=rows))
    assert sensor_columns(dense_df) == ["sensor_00"]
    assert sorted(map(tuple, dense_df.select("reading_id", "sensor_00").collect())) == [
        (1, 1.0),
        (2, 2.0),
        (3, None),
    ]


def test_indicator_columns_are_sorted_and_exclude_null(spark, tmp_path):
    rows = [
        make_reading(n, n, status)
        for n, status in enumerate(["NORMAL", "BROKEN", "it's `odd`.", None, "normal"])
    ]
    encoded_df = status_indicator_columns(
        spark, write_tables(tmp_path, sensor_readings=rows + rows)
    )
    assert encoded_df.columns[1:] == [
        f"machine_status_{s}" for s in ("BROKEN", "NORMAL", "it's `odd`.", "normal_2")
    ]
    assert sorted(map(tuple, encoded_df.collect())) == [
        (0, 0, 1, 0, 0),
        (1, 1, 0, 0, 0),
        (2, 0, 0, 1, 0),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 1),
    ]


def test_histogram_handles_bin_edges_and_constant_column(spark):
    df = create_local_df(
        spark,
        zip([0, 1, 2, 50, 99, 100], [1.0, 1.0, None, math.nan, None, None]),
        "x int, c double",
    )
    bins = histograms(df, ["x", "c"]).collect()
    assert len(bins) == 51
    non_empty_bins = {(b.sensor, b.bin): b.n for b in bins if b.n}
    assert non_empty_bins == {
        ("x", 0): 2,
        ("x", 1): 1,
        ("x", 25): 1,
        ("x", 49): 2,
        ("c", 0): 2,
    }


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    end_times = [
        datetime(2025, 3, 9, *time) for time in ((1, 2, 10), (2, 30, 50), (3, 0, 50))
    ]
    intervals_df = create_local_df(
        spark,
        ((datetime(2025, 3, 9, 1, 0, 50), b) for b in end_times),
        "a timestamp_ntz, b timestamp_ntz",
    )
    result_df = intervals_df.selectExpr(elapsed_hours("a", "b"), hour_start("b"))
    assert [(hours, start.hour) for hours, start in result_df.collect()] == [
        (1 / 60, 1),
        (1.5, 2),
        (2.0, 3),
    ]


def test_sql_literals_round_trip(spark):
    values = ["a\\b'c\n", -1e-320, 0.1 + 0.2, -math.inf]
    literals = (
        text(value) if isinstance(value, str) else number(value) for value in values
    )
    assert list(spark.range(1).selectExpr(*literals).first()) == values


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id % 17) AS key", "id")
    lookup_df = spark.range(15).selectExpr("id AS key", "id * 10 AS fact")
    joined_df = attach(df, lookup_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().analyzed().toString()
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark, tiny_limits):
    df = spark.range(0, 400, numPartitions=8).selectExpr("int(id < 0) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_ids = (
            attach(df, spark.range(5).toDF("key"), ["key"])
            .selectExpr("spark_partition_id()")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_ids) == 400 and len(set(partition_ids)) > 1


def test_collect_as_arrow_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="over 3 rows"):
        lookups.collect_as_arrow(spark.range(4), 3, "The numbers")
