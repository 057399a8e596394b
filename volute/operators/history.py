"""Build each pump's cleaned history from raw readings: deduplicate, order by time and fill missing values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import elapsed_hours
from volute.functions.sql import quoted
from volute.functions.values import failure_label, has_status
from volute.operators.columns import MAX_NULL_PCT, drop_sparse_columns, missing_as_null
from volute.operators.lookups import attach, materialize_for_reuse
from volute.operators.series import (
    Measure,
    Series,
    last_present,
    next_present,
    position,
    running_min,
    running_sum,
)
from volute.schema import BROKEN, SEED, sensor_columns
from volute.session import run_concurrently

READING_ID = ("reading_id",)
# Target rows per deduplication task, even if the session is configured with too few shuffle partitions.
TASK_READINGS = 250_000
# An id counts as a hot key once its duplicates make up a quarter of one task's samples.
SAMPLES_PER_TASK = 32


def timed(readings: DataFrame) -> DataFrame:
    """Return the readings that have a timestamp and can therefore be ordered in a series."""
    return readings.filter("ts IS NOT NULL")


def untimed(readings: DataFrame) -> DataFrame:
    """Return the distinct readings with a null timestamp, which jobs quarantine."""
    return readings.filter("ts IS NULL").distinct()


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Apply ``DataFrame.distinct``, scaling the partition count to the number of readings.

    Heavily duplicated ids (hot keys) are detected by sampling and deduplicated map-side, before the shuffle sends
    them to a single task. Sampling affects only partition balance, never the result.
    """
    n_tasks = math.ceil(readings.count() / TASK_READINGS)
    if n_tasks <= int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return readings.distinct()
    key = F.xxhash64(*READING_ID)
    sample = readings.select(key.alias("key")).sample(
        SAMPLES_PER_TASK / TASK_READINGS, SEED
    )
    hot_keys = [
        row.key
        for row in sample.groupBy("key")
        .count()
        .filter(f"4 * count >= {SAMPLES_PER_TASK}")
        .collect()
    ]
    non_skewed = (
        readings.filter(~key.isin(hot_keys))
        .repartition(n_tasks, *READING_ID)
        .distinct()
    )
    return (
        non_skewed.union(readings.filter(key.isin(hot_keys)).distinct())
        if hot_keys
        else non_skewed
    )


def add_label(readings: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a failure, else 0."""
    return readings.withColumn("label", F.expr(failure_label()))


def filter_failures(
    readings: DataFrame, column: str = "machine_status", status: str = BROKEN
) -> DataFrame:
    """Return the readings taken while the pump was broken. Fill gaps first, as fill values come from other readings."""
    return readings.filter(has_status(status, column))


def pump_series(readings: DataFrame) -> Series:
    """Plan one series per pump, ordered by timestamp with the reading id as a tiebreaker."""
    return Series.plan(timed(readings), ["pump_id"], ["ts", "reading_id"])


def forward_fill(readings: DataFrame, series: Series, **measures: Measure) -> DataFrame:
    """Forward-fill missing sensor values within each series, with no age limit, and add ``operational_hr``.

    Operating hours run from the series' first reading; they include downtime and never reset. Duplicates and readings
    without a timestamp are dropped. Additional ``measures`` are computed in the same pass.
    """
    sensors = sensor_columns(readings)
    fill_measures = {sensor: last_present(quoted(sensor)) for sensor in sensors}
    filled = series.scan(
        missing_as_null(timed(readings), sensors),
        {**fill_measures, "_origin": running_min("ts"), **measures},
        distinct=True,
    )
    return filled.withColumn(
        "operational_hr", F.expr(elapsed_hours("_origin", "ts"))
    ).drop("_origin")


def backward_fill(readings: DataFrame, series: Series) -> DataFrame:
    """Backward-fill missing sensor values within each series, dropping duplicates and readings without a timestamp."""
    sensors = sensor_columns(readings)
    fill_measures = {sensor: next_present(quoted(sensor)) for sensor in sensors}
    return series.scan(
        missing_as_null(timed(readings), sensors), fill_measures, distinct=True
    )


def add_operating_hours(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``operational_hr`` to ``df``, from each pump's earliest timestamp in ``readings``, without sorting either."""
    start_times = materialize_for_reuse(
        timed(readings).groupBy("pump_id").agg(F.expr("min(ts) AS _origin"))
    )
    hours = F.expr(elapsed_hours("_origin", "ts"))
    return (
        attach(df, start_times, ["pump_id"])
        .withColumn("operational_hr", hours)
        .drop("_origin")
    )


def drop_sparse_sensor_columns(
    readings: DataFrame, max_null_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Return the timestamped readings, dropping sensors missing from more than ``max_null_pct`` percent of them."""
    return drop_sparse_columns(
        timed(readings), sensor_columns(readings), READING_ID, max_null_pct
    )


def clean_history(readings: DataFrame, **measures: Measure) -> DataFrame:
    """Drop sparse sensor columns, forward-fill the rest per pump, and add operating hours and the label."""
    dense_readings, series = run_concurrently(
        readings.sparkSession,
        lambda: drop_sparse_sensor_columns(readings),
        lambda: pump_series(readings),
    )
    return forward_fill(add_label(dense_readings), series, **measures)


def add_time_order_numbers(readings: DataFrame) -> DataFrame:
    """Number the distinct readings across all pumps by timestamp, nulls last, and number the failures separately."""
    labelled = add_label(readings).withColumn("_untimed", F.expr("ts IS NULL"))
    series = Series.plan(labelled, [], ["_untimed", "ts", "reading_id"])
    numbered = series.scan(
        labelled,
        {"row_no": position(), "failure_no": running_sum("label")},
        distinct=True,
    )
    return numbered.withColumn(
        "failure_no", F.expr("if(label = 1, failure_no, NULL)")
    ).drop("_untimed", "label")
