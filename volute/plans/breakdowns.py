"""Jobs that analyse breakdown events: their duration, frequency and leading indicators."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import around_onsets, episodes
from volute.operators.history import pump_series, timed, drop_sparse_sensor_columns
from volute.operators.predictions import get_labelled_predictions, filter_by_model
from volute.plans.field_detectors import MAIN_DETECTOR
from volute.session import run_concurrently
from volute.sources.folders import materialize
from volute.sources.tables import load_table


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each pump's consecutive readings with the same status into episodes.

    Returns one row per episode. Gaps in reporting do not end an episode. ``duration_minutes`` is measured to the start
    of the next episode and is null for a pump's last one.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    return episodes.build_status_episodes(readings, pump_series(readings))


def pump_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pump's breakdown frequency and mean time to recovery for maintenance planning.

    Returns one row per pump with timestamped readings. Consecutive failures count as one breakdown. ``n_recovered``
    counts the breakdowns followed by a normal reading, and ``mean_hours_to_normal`` averages over those.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    pump_types = load_table(spark, data_dir, "pumps").select("pump_id", "pump_type")
    reliability = episodes.compute_reliability(readings, pump_series(readings)).join(
        pump_types, "pump_id", "left"
    )
    return reliability.selectExpr(
        "pump_id", "pump_type", "* EXCEPT (pump_id, pump_type)"
    )


def sensor_profile_around_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's average profile around breakdown onsets, to show which sensors change first.

    Returns one row per retained sensor and five-minute bucket, from an hour before a breakdown's first reading to an
    hour after. A reading near several breakdowns counts towards each; ``n_onsets`` counts the contributing breakdowns.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    dense_readings, onsets = run_concurrently(
        spark,
        lambda: drop_sparse_sensor_columns(readings),
        lambda: materialize(episodes.onsets(readings, pump_series(readings))),
    )
    return around_onsets.compute_sensor_profile(dense_readings, onsets)


def failure_lead_time(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_DETECTOR
) -> DataFrame:
    """Compute a field detector's lead time before each breakdown.

    Returns one row per breakdown, with counts of the pump's scored and flagged readings in the hour before onset.
    ``lead_seconds`` is measured from the first of those flagged readings and is null if there were none.
    """
    readings = timed(load_table(spark, data_dir, "sensor_readings"))
    predictions = get_labelled_predictions(
        filter_by_model(load_table(spark, data_dir, "prediction_log"), model_name),
        readings,
    )
    return around_onsets.compute_lead_times(
        episodes.onsets(readings, pump_series(readings)), predictions
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged readings into alarms, per detector and pump.

    Returns one row per alarm, with its time range, reading count and peak score. Unscored readings do not interrupt
    an alarm. An alarm containing no failures is a false alarm.
    """
    readings = timed(load_table(spark, data_dir, "sensor_readings"))
    return episodes.alarms(
        materialize(
            get_labelled_predictions(
                load_table(spark, data_dir, "prediction_log"), readings
            )
        )
    )
