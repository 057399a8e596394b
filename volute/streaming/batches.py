"""Shared helpers for incremental jobs: idempotent batch processing, deduplication and upserts."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from volute.functions.clock import epoch_hour
from volute.functions.sql import exprs
from volute.operators.lookups import attach, materialize_for_reuse
from volute.sources.folders import materialize, scratch_scope
from volute.sources.store import Output, Table, writing_for_stream

DELIVERY = ("reading_id", "pump_id", "ts", "received_at")
PUMP_BUCKETS = 1_024
PUMP_BUCKET = f"pmod(hash(pump_id), {PUMP_BUCKETS}) AS pump_bucket"

_HOUR_MARK = "hour_of_"


def for_each_batch(
    stream: DataFrame,
    output: Output,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each batch and its number, checkpointing under ``output``."""

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        # The query ID is stored in the checkpoint, so it survives restarts and changes when batch numbers reset.
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(), writing_for_stream(stream_id):
            batch_fn(batch, batch_no)

    writer = stream.writeStream.option(
        "checkpointLocation", f"{output.path}/progress/{name}"
    )
    return writer.foreachBatch(process_batch)


def add_epoch_hours(df: DataFrame) -> DataFrame:
    """Add an epoch-hour column for each ``timestamp_ntz`` column, so that later batches can skip files by time.

    Spark uses Parquet statistics for data skipping on numeric columns, but not on ``timestamp_ntz`` columns.
    """
    timestamp_columns = (name for name, dtype in df.dtypes if dtype == "timestamp_ntz")
    return df.selectExpr(
        "*",
        *(f"{epoch_hour(name)} AS {_HOUR_MARK}{name}" for name in timestamp_columns),
    )


def within_range_of(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter stored rows to the batch's min/max range of ``column``, letting Spark skip files outside it.

    ``column`` must be numeric, or a timestamp with an epoch-hour column from ``add_epoch_hours``.
    """
    is_timestamp = dict(batch.dtypes)[column] == "timestamp_ntz"
    value_sql, filter_column = (
        (epoch_hour(column), _HOUR_MARK + column) if is_timestamp else (column, column)
    )
    bounds = batch.agg(
        *exprs(f"min({value_sql}) AS _low", f"max({value_sql}) AS _high")
    )
    return (
        attach(stored, bounds, [])
        .filter(f"{filter_column} >= _low AND {filter_column} <= _high")
        .drop("_low", "_high")
    )


def bucket_by_pump(df: DataFrame) -> DataFrame:
    """Add ``pump_bucket`` and sort each partition by it, so that ``filter_since_pump_start`` can skip Parquet pages."""
    return df.selectExpr("*", PUMP_BUCKET).sortWithinPartitions("pump_bucket")


def filter_since_pump_start(
    stored: DataFrame, pump_starts: DataFrame, column: str
) -> DataFrame:
    """Join stored rows to ``pump_starts`` and keep those whose ``column`` is at or after their pump's ``since``.

    ``column`` must have an epoch-hour column from ``add_epoch_hours``. Pump buckets are grouped into power-of-two
    lateness tiers, each with its own scan predicate, so one very late pump widens the scan only for its own bucket.
    """
    bucket_starts = (
        pump_starts.groupBy(F.expr(PUMP_BUCKET))
        .agg(F.expr(f"min({epoch_hour('since')})"))
        .collect()
    )
    latest_hour = max((hour for _, hour in bucket_starts), default=None)
    tiers = defaultdict(dict)
    for bucket, hour in bucket_starts:
        tiers[(latest_hour - hour).bit_length()][bucket] = hour
    predicates = [
        f"({_HOUR_MARK}{column} >= {min(tier.values())} AND pump_bucket IN ({', '.join(map(str, tier))}))"
        for tier in tiers.values()
    ]
    pruned_df = stored.filter(" OR ".join(predicates) or "false")
    return materialize(
        attach(pruned_df, pump_starts, ["pump_id"])
        .filter(f"{column} >= since")
        .drop("since")
    )


def filter_new_rows(
    batch: DataFrame, stored: DataFrame | None, key: Sequence[str], range_column: str
) -> DataFrame:
    """Return the batch rows whose key is not already in ``stored``.

    ``range_column`` is used for data skipping. It must be equal across duplicates and should mostly increase over time.
    """
    if stored is None:
        return batch
    existing_keys = (
        within_range_of(stored, batch, range_column)
        .select(*key)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    return (
        attach(batch, materialize_for_reuse(existing_keys), key, "left")
        .filter("_known IS NULL")
        .select(*batch.columns)
    )


def deduplicate_across_batches(
    readings: DataFrame, seen_table: Table, batch_no: int
) -> DataFrame:
    """Return the distinct readings not seen in earlier batches, and append them to ``seen_table``.

    A streaming ``dropDuplicates`` would keep every ID in state indefinitely and shuffle all duplicates of a reading to
    a single task.
    """
    seen_df = seen_table.appended(before=batch_no)
    return seen_table.write(
        add_epoch_hours(
            filter_new_rows(readings.distinct(), seen_df, ["reading_id"], "received_at")
        ),
        batch_no,
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Each batch appends only new and changed rows, and the latest row per key is current."""

    table: Table
    key: Sequence[str]

    def apply(self, df: DataFrame, batch_no: int) -> None:
        """Upsert a batch with one row per key. ``is_update`` must be true for every row whose key may already exist."""
        self.table.write(
            add_epoch_hours(df).withColumn("batch_no", F.lit(batch_no)), batch_no
        )

    def resolve(self, stored: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``stored``.

        ``stored`` may be prefiltered by any predicate that an update cannot change from true to false.
        """
        last_updates = (
            stored.filter("is_update")
            .groupBy(*self.key)
            .agg(F.expr("max(batch_no) AS _last_update"))
        )
        current_df = attach(
            stored, materialize_for_reuse(last_updates), self.key, "left"
        ).filter("batch_no = coalesce(_last_update, batch_no)")
        hour_columns = (name for name in stored.columns if name.startswith(_HOUR_MARK))
        return current_df.select(*stored.columns).drop(
            "is_update", "batch_no", "pump_bucket", *hour_columns
        )

    def current(self) -> DataFrame | None:
        """Return the current snapshot of the table, or None if no batch has been committed."""
        stored = self.table.appended()
        return None if stored is None else self.resolve(stored)
