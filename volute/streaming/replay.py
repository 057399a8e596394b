"""Replay historical data through the incremental jobs in arrival order."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from volute.operators.lookups import attach, materialize_for_reuse
from volute.sources.folders import write_at_once
from volute.sources.store import Output
from volute.sources.tables import load_table

N_BATCHES = 3
# The column that defines each table's arrival order. Rows with the same value go into the same batch.
ARRIVAL_ORDER = {
    "sensor_readings": "received_at",
    "prediction_log": "scored_at",
    "export_lines": "file_id",
}


class Replay:
    """An input table split into batches of roughly equal size. Boundaries are persisted so a resumed run reuses them."""

    def __init__(
        self, output: Output, data_dir: str, name: str, n_batches: int = N_BATCHES
    ) -> None:
        if n_batches < 2:
            raise ValueError(f"A replay needs at least two batches, not {n_batches}")
        output.reserved_for("replay", data_dir)
        df = load_table(output.spark, data_dir, name)
        arrival_col = ARRIVAL_ORDER[name]
        probabilities = ", ".join(f"{n / n_batches}D" for n in range(1, n_batches))
        quantiles = df.selectExpr(
            f"percentile_approx({arrival_col}, array({probabilities})) AS _cuts",
            f"{n_batches} AS n",
        )
        boundaries = materialize_for_reuse(
            output.table(f"replay/{name}_cuts").resume(lambda: quantiles)
        )
        with_boundaries = attach(df, boundaries.select("_cuts"), [])
        self.batches = [
            with_boundaries.filter(
                f"get(_cuts, {n - 1}) IS NULL OR {arrival_col} > get(_cuts, {n - 1})"
            )
            .filter(f"get(_cuts, {n}) IS NULL OR {arrival_col} <= get(_cuts, {n})")
            .drop("_cuts")
            for n in range(boundaries.first().n)
        ]
        self._inbox = output.table(f"replay/{name}")
        self._schema = df.schema

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the batches delivered by ``run``."""
        self.deliver(0)
        return self._inbox.spark.readStream.schema(self._schema).parquet(
            f"{self._inbox.path}/[0-9]*"
        )

    def deliver(self, batch_no: int) -> None:
        """Write a batch to the stream's source directory, skipping it if already committed."""
        self._inbox.commit(partial(write_at_once, self.batches[batch_no]), batch_no)


def run(writers: Sequence[DataStreamWriter], *replays: Replay) -> None:
    """Deliver batches in order. After each, resume every writer from its checkpoint and process all available data."""
    for batch_no in range(len(replays[0].batches)):
        for replay in replays:
            replay.deliver(batch_no)
        for writer in writers:
            writer.trigger(availableNow=True).start().awaitTermination()


def run_continuously(writers: Sequence[DataStreamWriter], replay: Replay) -> None:
    """Replay batches like ``run``, but keep all queries active between batches."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(processingTime="200 milliseconds").start())
            stack.callback(queries[-1].stop)
        for batch_no in range(len(replay.batches)):
            replay.deliver(batch_no)
            for query in queries:
                # Wait twice: the first call can return based on a file listing that began before the batch was written.
                query.processAllAvailable()
                query.processAllAvailable()
