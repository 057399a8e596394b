"""Jobs that process CSV files exported by offline loggers."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators.exports import ParsedExports, clean_each_file, infer_column_types
from volute.operators.history import filter_failures
from volute.schema import N_SENSORS, sensor_names
from volute.sources.csv_files import load_export_lines
from volute.sources.store import Output


def ingest_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_sensors: int = N_SENSORS,
) -> DataFrame:
    """Parse offline logger CSV exports into typed readings that can be used like the live feed.

    Returns one row per accepted line. Columns are resolved by name from each file's header, and sensor values that
    are not finite numbers become null. A line is rejected if its file has no header, or if it has an unclosed quote,
    the wrong field count or a timestamp that is not a valid ``yyyy-MM-dd HH:mm:ss``.

    Writes ``readings`` and ``quarantine`` (rejected lines with their reasons). A rerun overwrites both.
    """
    output = Output(spark, output_dir)
    exports = ParsedExports(load_export_lines(spark, data_dir), sensor_names(n_sensors))
    return output.write(readings=exports.readings(), quarantine=exports.rejects())[
        "readings"
    ]


def csv_failure_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_sensors: int = N_SENSORS,
) -> DataFrame:
    """Report the sensor values at each pump failure, using only the CSV exports.

    Each file is cleaned independently: its sparse sensors are dropped (the ``n_sensors`` column counts those that
    remain) and missing values are forward-filled in timestamp order. Returns one row per failure, numbered within
    its file. Writes ``readings``, ``quarantine``, ``cleaned`` and ``failures``.
    """
    output = Output(spark, output_dir)
    readings = ingest_csv_exports(spark, data_dir, output.path, n_sensors)
    cleaned = output.table("cleaned").write(clean_each_file(readings))
    failures = filter_failures(cleaned).select(
        "file_id",
        "line_no",
        "pump_id",
        "ts",
        "failure_no",
        "operational_hr",
        "n_sensors",
        *sensor_names(n_sensors)
    )
    return output.table("failures").write(failures)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema drift in a logger's output.

    Returns one row per file and header field, with the non-null count and the narrowest type that fits all values:
    ``empty``, ``integer``, ``double``, ``timestamp`` or ``string``. ``dropped`` marks an exported row index.
    """
    return infer_column_types(load_export_lines(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingestion of each export without writing any output.

    Returns one row per file, with counts of its data lines by outcome: empty, missing header, malformed, invalid
    timestamp or accepted. ``n_backward`` counts accepted lines with an earlier timestamp than the previous one.
    """
    return ParsedExports(load_export_lines(spark, data_dir)).audit()
