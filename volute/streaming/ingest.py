"""Streaming ingestion of logger exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from volute.functions.sql import exprs
from volute.functions.values import failure_label
from volute.operators.exports import ParsedExports
from volute.schema import SENSORS, sensor_columns
from volute.sources.csv_files import add_line_numbers
from volute.sources.store import Output
from volute.streaming.batches import for_each_batch, filter_new_rows


def export_writer(
    lines: DataFrame, output: Output, sensors: Sequence[str] = SENSORS
) -> DataStreamWriter:
    """Append accepted lines to ``readings`` and rejected lines to ``quarantine``, and record each file in ``files``.

    ``lines`` is a stream of ``export_lines`` rows or the result of ``stream_export_lines``. Each file must arrive in a
    single batch; files that were already ingested are skipped.
    """

    def ingest_batch(batch: DataFrame, batch_no: int) -> None:
        if "line_no" not in batch.columns:
            batch = add_line_numbers(batch)
        new_lines = filter_new_rows(
            batch,
            output.table("files").appended(before=batch_no),
            ["file_id"],
            "file_id",
        )
        exports = ParsedExports(new_lines, sensors)
        output.write(
            batch_no, readings=exports.readings(), quarantine=exports.rejects()
        )
        # Mark files as ingested only after their lines are committed.
        output.table("files").write(new_lines.select("file_id").distinct(), batch_no)

    return for_each_batch(lines, output, "exports", ingest_batch)


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate parsed readings into counts and first and last timestamps per pump and day."""
    return readings.groupBy("pump_id", F.expr("date(ts) AS reading_date")).agg(
        *exprs(
            "count(*) AS n_rows",
            "count(DISTINCT file_id) AS n_files",
            f"{' + '.join(f'count({sensor})' for sensor in sensor_columns(readings))} AS n_values",
            f"sum({failure_label()}) AS n_failures",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
        )
    )
