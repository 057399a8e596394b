"""Data quality jobs for the raw sensor feed."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import columns, gaps, profiles
from volute.operators.history import pump_series
from volute.schema import sensor_columns
from volute.sources.tables import load_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the timestamp, sensor and status columns to show which sensors cleaning is likely to drop.

    Returns one row per column, computed over all readings. ``is_sparse`` is true if more than half of the column's
    values are missing.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    return columns.null_profile(
        readings, ["ts", *sensor_columns(readings), "machine_status"], ["reading_id"]
    )


def reading_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pump's feed quality and flag pumps that are missing from the ``pumps`` table.

    Returns one row per pump, with its raw row count (``n_rows``), its deduplicated reading count, and the number of
    readings that have a null timestamp, a duplicate timestamp, an unknown status or no sensor values, or that arrived
    more than an hour late.
    """
    registered_pumps = load_table(spark, data_dir, "pumps").selectExpr(
        "pump_id", "true AS registered"
    )
    quality = profiles.compute_feed_quality(
        load_table(spark, data_dir, "sensor_readings")
    )
    return quality.join(registered_pumps, "pump_id", "left").fillna(
        False, ["registered"]
    )


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and staleness of forward-filled values.

    Returns one row per pump and sensor, with counts of present, filled and unfilled values. Unfilled values precede
    the sensor's first non-null value. ``max_age_seconds`` is the longest time that a value is carried forward.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    return gaps.fill_audit(readings, pump_series(readings))


def sensor_outages(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Find sensor outages, which look like constant values after forward-filling.

    Returns one row per run of at least ``min_readings`` consecutive readings from a pump in which the sensor is
    missing. ``carried_value`` is the forward-fill value, and ``is_open`` is true if the sensor has not recovered.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    return gaps.find_outages(readings, pump_series(readings), min_readings)


def approx_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution and cardinality of each raw sensor.

    Returns one row per sensor, with an exact count, five quantiles and an approximate distinct count. Heavy tails
    suggest spikes, and low cardinality suggests a stuck sensor.
    """
    return profiles.compute_approx_profile(
        load_table(spark, data_dir, "sensor_readings")
    )
