"""Boundary-case tests with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from tests.odd_fleet import START, make_reading, write_tables
from volute.plans import breakdowns, features, field_detectors, quality, scoring


def at(seconds: float):
    return START + timedelta(seconds=seconds)


def make_prediction_log(*pairs: tuple) -> list[tuple]:
    """Build log entries for the main detector from (reading_id, score) pairs, oldest first."""
    return [
        (n, reading_id, "field_a", score, START)
        for n, (reading_id, score) in enumerate(pairs)
    ]


@pytest.fixture
def result_of(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its rows as sorted tuples."""
    return lambda job, **tables: sorted(
        map(tuple, job(spark, write_tables(tmp_path, **tables)).collect())
    )


def test_alarm_episode_spans_unscored_readings_and_ends_at_threshold(result_of):
    readings = [
        make_reading(n, 86_400 * n, "BROKEN" if n in (2, 6) else "NORMAL")
        for n in range(1, 7)
    ]
    log = make_prediction_log(
        (1, 0.6), (2, 0.9), (2, -1.0), (3, 0.8), (4, 0.5), (5, 0.1), (5, 0.7), (6, 1.0)
    )
    assert result_of(
        breakdowns.alarm_episodes, sensor_readings=readings, prediction_log=log
    ) == [
        ("field_a", 1, 1, at(86_400), at(3 * 86_400), 2, 0.8, 0, True),
        ("field_a", 1, 5, at(5 * 86_400), at(6 * 86_400), 2, 1.0, 1, False),
    ]


def test_warning_window_starts_exactly_one_hour_before_onset_and_excludes_onset(
    result_of,
):
    times = {1: -0.000001, 2: 0, 3: 0.5, 4: 3_600}
    readings = [
        *(make_reading(*item) for item in times.items()),
        make_reading(5, 3_600, "BROKEN"),
        make_reading(6, 3_601, "BROKEN"),
    ]
    readings.append(make_reading(7, 3_600, "BROKEN", pump_id=2))
    log = make_prediction_log((1, 0.9), (2, 0.5), (3, 0.9), (4, 0.9))
    assert result_of(
        breakdowns.failure_lead_time, sensor_readings=readings, prediction_log=log
    ) == [
        (5, 1, at(3_600), 2, 1, 3_599),
        (7, 2, at(3_600), 0, 0, None),
    ]


def test_sensor_profile_counts_reading_once_per_nearby_onset(result_of):
    readings = [
        make_reading(1, 0, sensor_00=1.0),
        make_reading(2, 3_600, "BROKEN", sensor_00=2.0),
        make_reading(3, 3_601),
        make_reading(4, 3_602, "BROKEN", sensor_00=8.0),
        make_reading(5, 7_200, sensor_00=16.0),
    ]
    assert result_of(
        breakdowns.sensor_profile_around_failures, sensor_readings=readings
    ) == [
        ("sensor_00", -60, 1, 1, pytest.approx(1)),
        ("sensor_00", -5, 2, 1, pytest.approx(2)),
        ("sensor_00", 0, 4, 2, pytest.approx(5)),
        ("sensor_00", 55, 1, 1, pytest.approx(16)),
    ]


def test_pump_reliability_handles_shared_and_missing_recoveries(result_of):
    statuses = {
        0: "BROKEN",
        60: "RECOVERING",
        3_659: "BROKEN",
        7_200: "NORMAL",
        10_800: "BROKEN",
        10_859: "BROKEN",
    }
    readings = [
        make_reading(seconds, seconds, status) for seconds, status in statuses.items()
    ] + [make_reading(1, 0, pump_id=2)]
    assert result_of(
        breakdowns.pump_reliability,
        sensor_readings=readings,
        pumps=[(1, "North", "axial")],
    ) == [
        (
            1,
            "axial",
            3.0,
            3,
            pytest.approx((60 + 119) / 120),
            2,
            pytest.approx((120 + 59) / 120),
        ),
        (2, None, 0.0, 0, None, 0, None),
    ]


def test_outage_requires_ten_consecutive_missing_values(result_of):
    values = [None] * 10 + [1.0] + [math.nan] * 9 + [2.0] + [math.inf] * 10
    readings = [make_reading(n, n, sensor_00=value) for n, value in enumerate(values)]
    outages = result_of(
        quality.sensor_outages, sensor_readings=[*readings, readings[12]]
    )
    assert [row[2:] for row in outages if row[1] == "sensor_00"] == [
        (0, at(0), at(9), 10, None, False),
        (21, at(21), at(30), 10, 2.0, True),
    ]


def test_threshold_curve_breaks_ties_by_higher_threshold(result_of):
    readings = [
        make_reading(1, None, "BROKEN"),
        make_reading(2, 0),
        make_reading(3, 0),
        make_reading(4, 0, "BROKEN"),
    ]
    log = make_prediction_log((1, 0.9), (2, 0.7), (3, 0.2), (4, 0.2), (5, 0.1))
    assert result_of(
        field_detectors.threshold_curve, sensor_readings=readings, prediction_log=log
    ) == [
        ("field_a", 0.2, 2, 2, 0.5, 1.0, 1.0, 2 / 3, False),
        ("field_a", 0.7, 1, 1, 0.5, 0.5, 0.5, 0.5, False),
        ("field_a", 0.9, 1, 0, 1.0, 0.5, 0.0, 2 / 3, True),
    ]


def test_ablating_the_only_influential_sensor_clears_the_flag(result_of):
    weights = [
        (1, "sensor_00", 10.0, 2.0, 0.0, 1.0, 0.0, 0.0),
        (1, "sensor_01", 5.0, 0.0, 0.0, 1.0, 0.0, 0.0),
    ]
    nodes = [
        (1, 1, 1, 1, 1.0, None),
        (1, 1, 2, None, None, -math.log(3)),
        (1, 1, 3, None, None, math.log(3)),
    ]
    readings = [
        make_reading(1, 0, sensor_00=12.0, sensor_01=99.0),
        make_reading(2, 1, sensor_00=11.9),
    ]
    model_tables = {
        "saved_models": [(1, START, 1, 1, 0.1, 100)],
        "model_features": weights,
        "model_nodes": nodes,
    }
    assert result_of(
        scoring.feature_influence, sensor_readings=readings, **model_tables
    ) == [
        ("sensor_00", pytest.approx(0.25), 1, 0),
        ("sensor_01", 0.0, 0, 0),
    ]


def test_explicit_categories_support_high_cardinality_statuses(result_of):
    readings = [make_reading(n, n, f"code {n}") for n in range(1_500)]
    rows = result_of(
        lambda *args: features.status_indicator_columns(*args, "code 1,code 0"),
        sensor_readings=readings,
    )
    assert (len(rows), rows[:3]) == (1_500, [(0, 0, 1), (1, 1, 0), (2, 0, 0)])
