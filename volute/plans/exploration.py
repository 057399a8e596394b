"""Exploratory jobs that profile the sensors and prepare data for plots."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import profiles
from volute.operators.correlations import compute_correlations
from volute.operators.history import clean_history, timed
from volute.operators.series import position
from volute.schema import feature_columns, sensor_columns
from volute.sources.tables import load_table


def sensor_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each retained sensor's filled values, between its global min and max.

    Returns one row per sensor and bin, including empty bins, with bin edges ``lo`` and ``hi``. A constant sensor has
    a single bin.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    cleaned = clean_history(readings)
    return profiles.histograms(
        cleaned, sensor_columns(cleaned), bins, ranges=timed(readings)
    )


def failure_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cleaned history to long format, for charts with one line per sensor and a marker per failure.

    Returns one row per timestamped reading and retained sensor. ``value`` is null until the sensor's first value on
    that pump.
    """
    cleaned = clean_history(load_table(spark, data_dir, "sensor_readings"))
    unpivoted = profiles.unpivot_sensors(
        cleaned, "reading_id", "pump_id", "ts", "label = 1 AS is_failure"
    )
    return unpivoted.select(
        "sensor", "reading_id", "pump_id", "ts", "value", "is_failure"
    )


def hourly_plot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ``failure_overlay`` to hourly buckets, for histories too long to plot point by point.

    Returns one row per pump, retained sensor and hour with data. Each row has the first, last, min and max values, so
    spikes stay visible, plus the failure count and the value at the first failure.
    """
    return profiles.compute_hourly_envelopes(
        clean_history(load_table(spark, data_dir, "sensor_readings"), seq_no=position())
    )


def sensor_summary_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sensor values by status, to show which sensors differ when a pump is broken or recovering.

    Returns one row per status and sensor, with the count, mean, population standard deviation, min and max of the
    unfilled values. Unknown statuses are grouped under ``OTHER``.
    """
    return profiles.summarise_by_status(load_table(spark, data_dir, "sensor_readings"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label, to find redundant and predictive features.

    Returns one row per column pair, computed over the ``n`` readings where both are non-null. The coefficient is null
    if either column is constant over those readings.
    """
    cleaned = clean_history(load_table(spark, data_dir, "sensor_readings"))
    return compute_correlations(cleaned, [*feature_columns(cleaned), "label"])
