"""Forward-fill streaming readings without updating previously emitted rows.

Each pump's state is stored as a table row and prepended to its next batch. Spark's keyed state would send all of a
pump's rows in a batch to one task; a state table lets a high-volume pump be partitioned like any other long series.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from volute.functions.clock import elapsed_hours
from volute.functions.sql import exprs, format_column_list
from volute.operators.columns import missing_as_null
from volute.operators.history import timed
from volute.operators.series import Series, last_present, running_max, running_min
from volute.schema import sensor_columns
from volute.sources.store import Output
from volute.streaming.batches import for_each_batch, filter_new_rows, add_epoch_hours

_ARRIVAL_ORDER = ("received_at", "reading_id")


class StreamingForwardFill:
    """Appends forward-filled batches to the table ``name``, keeping each pump's last known values in ``<name>_state``.

    A reading is late if a newer one from the same pump has already arrived. Late readings are emitted unfilled and are
    never used to fill other readings.
    """

    def __init__(self, output: Output, name: str) -> None:
        self.table = output.table(name)
        self._state = output.table(f"{name}_state")

    def fill(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Forward-fill the batch's new timestamped readings.

        Adds ``is_late`` and ``operational_hr`` based on the readings seen so far.
        """
        sensors = sensor_columns(batch)
        new_readings = filter_new_rows(
            timed(batch),
            self.table.appended(before=batch_no),
            ["reading_id"],
            "received_at",
        )
        filled_df = Series.plan(batch, ["pump_id"], _ARRIVAL_ORDER).scan(
            self._after_state(missing_as_null(new_readings, sensors), batch_no),
            {"newest_ts": running_max("ts"), "first_ts": running_min("first_ts")},
            {
                f"{sensor}_known": last_present(f"if(ts < newest_ts, NULL, {sensor})")
                for sensor in sensors
            },
            distinct=True,
        )
        return filled_df.filter("reading_id IS NOT NULL").selectExpr(
            *(name for name in batch.columns if name not in sensors),
            "ts < newest_ts AS is_late",
            *(
                f"if(ts < newest_ts, {sensor}, {sensor}_known) AS {sensor}"
                for sensor in sensors
            ),
            f"{elapsed_hours('first_ts', 'ts')} AS operational_hr",
        )

    def commit(self, filled_df: DataFrame, batch_no: int) -> DataFrame:
        """Append the result of ``fill`` with any added columns, save the new state and return the committed rows."""
        committed_df = self.table.write(add_epoch_hours(filled_df), batch_no)
        values_sql = f"struct(ts, {format_column_list(sensor_columns(committed_df))})"
        # The state row's null arrival columns sort first, so it is kept only if the pump has no on-time readings.
        sort_key_sql = (
            f"if(is_late, NULL, struct({format_column_list(_ARRIVAL_ORDER)}))"
        )
        state_df = (
            self._after_state(committed_df, batch_no)
            .groupBy("pump_id")
            .agg(
                *exprs(
                    "min(first_ts) AS first_ts",
                    f"max_by({values_sql}, {sort_key_sql}) AS newest",
                )
            )
        )
        self._state.write(state_df.select("pump_id", "first_ts", "newest.*"), batch_no)
        return committed_df

    def _after_state(self, readings: DataFrame, batch_no: int) -> DataFrame:
        state_df = self._state.latest(before=batch_no)
        readings = readings.selectExpr("*", "ts AS first_ts")
        return (
            readings
            if state_df is None
            else readings.unionByName(state_df, allowMissingColumns=True)
        )


def fill_writer(readings: DataFrame, output: Output) -> DataStreamWriter:
    """Append each reading to ``filled`` exactly once, forward-filled from its pump's last known values."""
    filler = StreamingForwardFill(output, "filled")
    return for_each_batch(
        readings,
        output,
        "fill",
        lambda batch, batch_no: filler.commit(filler.fill(batch, batch_no), batch_no),
    )
