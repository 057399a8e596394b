"""Jobs that turn raw readings into ordered, gap-filled time series."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import history
from volute.operators.columns import MAX_NULL_PCT, drop_sparse_columns, missing_as_null
from volute.operators.series import Series, position, running_sum
from volute.schema import all_sensor_exprs, sensor_columns
from volute.sources.store import Output
from volute.sources.tables import load_table


def clean_sensor_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned history used by all downstream analysis: drop sparse sensors and forward-fill the rest.

    Returns one row per timestamped reading; ``seq_no`` is its row number within the pump. Sensors missing in over half
    of the readings are null in the result and omitted from the ``cleaned`` output table. Also writes that table's
    failures to ``failures`` and readings without a timestamp to ``untimed``. A rerun overwrites these tables.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    output = Output(spark, output_dir)
    keys = ("reading_id", "pump_id", "ts", "seq_no")
    filled = history.clean_history(readings, seq_no=position())
    cleaned = output.table("cleaned").write(
        filled.select(*keys, *sensor_columns(filled), "machine_status")
    )
    output.write(
        failures=history.filter_failures(cleaned), untimed=history.untimed(readings)
    )
    return cleaned.selectExpr(*keys, *all_sensor_exprs(cleaned), "machine_status")


def drop_sparse_sensors(
    spark: SparkSession, data_dir: str, max_null_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Return the unfilled readings, dropping sensor columns with more than ``max_null_pct`` percent missing values."""
    readings = load_table(spark, data_dir, "sensor_readings")
    dense_readings = drop_sparse_columns(
        readings, sensor_columns(readings), history.READING_ID, max_null_pct
    )
    return missing_as_null(dense_readings, sensor_columns(dense_readings)).distinct()


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensor values and the pump's operating hours at each failure.

    Returns one row per timestamped failure, numbered within its pump. Missing values are forward-filled from readings
    of any status, and dropped sensors are null.
    """
    cleaned = history.clean_history(
        load_table(spark, data_dir, "sensor_readings"), failure_no=running_sum("label")
    )
    return history.filter_failures(cleaned).selectExpr(
        "reading_id",
        "pump_id",
        "ts",
        "failure_no",
        "operational_hr",
        *all_sensor_exprs(cleaned)
    )


def forward_fill_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill all pumps' readings as a single series, measuring operating hours from the earliest reading.

    Returns one row per timestamped reading. No sensors are dropped.
    """
    readings = history.timed(load_table(spark, data_dir, "sensor_readings"))
    filled = history.forward_fill(
        readings, Series.plan(readings, [], ["ts", "reading_id"])
    )
    return filled.selectExpr(
        "reading_id", "ts", *all_sensor_exprs(filled), "operational_hr"
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing values per pump, including those at the start of its series.

    Returns one row per timestamped reading. No sensors are dropped, and trailing missing values stay null.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    filled = history.backward_fill(readings, history.pump_series(readings))
    return filled.selectExpr("reading_id", "pump_id", "ts", *all_sensor_exprs(filled))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the readings of all pumps in global timestamp order, with null timestamps last.

    ``row_no`` numbers readings and ``failure_no`` numbers failures, both starting at 1. The ordering is stored in
    these columns, so it survives downstream shuffles.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    return history.add_time_order_numbers(
        readings.select("reading_id", "pump_id", "ts", "machine_status")
    )
