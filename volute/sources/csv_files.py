"""Batch and streaming readers for the raw lines of logger CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.sql import text
from volute.operators.series import Series, position
from volute.sources.folders import exists, materialize
from volute.sources.tables import load_table

# Extracts the pump ID from paths such as ``pump_id=17/march.csv`` and ``pump-17.csv``.
PUMP_PATH_PATTERN = r".*pump(?:_id=|[_-])([0-9]+)"


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``export_lines`` table, falling back to the CSV files in ``<data_dir>/exports`` if it is missing."""
    if exists(spark, f"{data_dir}/export_lines.parquet"):
        return load_table(spark, data_dir, "export_lines")
    return read_export_lines(spark, f"{data_dir}/exports")


def read_export_lines(
    spark: SparkSession, path: str, pump_pattern: str = PUMP_PATH_PATTERN
) -> DataFrame:
    """Read a directory of logger exports as an ``export_lines`` table. Headers may differ between files."""
    return add_line_numbers(
        _add_file_metadata(
            spark.read.text(path, recursiveFileLookup=True), pump_pattern
        )
    )


def stream_export_lines(
    spark: SparkSession, path: str, pump_pattern: str = PUMP_PATH_PATTERN
) -> DataFrame:
    """Stream lines from exports as they arrive in a directory. Pass each micro-batch through ``add_line_numbers``."""
    return _add_file_metadata(
        spark.readStream.text(path, recursiveFileLookup=True), pump_pattern
    )


def _add_file_metadata(lines_df: DataFrame, pump_pattern: str) -> DataFrame:
    pump_id_expr = (
        f"try_cast(regexp_extract(_metadata.file_path, {text(pump_pattern)}) AS bigint)"
    )
    return lines_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        f"coalesce({pump_id_expr}, raise_error('No pump is named in ' || _metadata.file_path)) AS pump_id",
        "_metadata.file_block_start AS block_start",
        "value AS raw_line",
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` to freshly read lines. Large files are read in blocks, each preserving line order."""
    indexed_df = materialize(
        lines_df.withColumn("place", F.monotonically_increasing_id())
    )
    numbered_df = Series.plan(indexed_df, ["file_id"], ["block_start", "place"]).scan(
        indexed_df, {"line_no": position()}
    )
    return materialize(numbered_df.select("file_id", "line_no", "pump_id", "raw_line"))
