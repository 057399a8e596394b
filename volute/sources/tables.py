"""Load input tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from volute.schema import require_columns

REQUIRED_COLUMNS = {
    "sensor_readings": ("reading_id", "pump_id", "ts", "machine_status"),
    "export_lines": ("file_id", "line_no", "pump_id", "raw_line"),
    "prediction_log": (
        "prediction_id",
        "reading_id",
        "model_name",
        "score",
        "scored_at",
    ),
    "pumps": ("pump_id", "site", "pump_type"),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, raising if any required column is missing."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), REQUIRED_COLUMNS.get(name, ())
    )
