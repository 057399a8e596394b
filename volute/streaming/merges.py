"""Tables maintained by incremental upserts. Each ``apply`` method can be used as a ``foreachBatch`` callback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import elapsed_hours
from volute.functions.sql import exprs
from volute.functions.values import failure_label, predicted_label
from volute.operators.columns import missing_as_null
from volute.operators.history import (
    READING_ID,
    filter_failures,
    pump_series,
    timed,
    untimed,
)
from volute.operators.lookups import materialize_for_reuse
from volute.operators.predictions import PREDICTION_KEY, get_latest_entries
from volute.operators.series import (
    Series,
    earlier_max,
    following,
    last_present,
    running_min,
    running_sum,
)
from volute.schema import sensor_columns
from volute.sources.folders import scratch_scope
from volute.sources.store import Output
from volute.streaming.batches import (
    DELIVERY,
    UpsertTable,
    bucket_by_pump,
    deduplicate_across_batches,
    filter_since_pump_start,
    filter_new_rows,
    add_epoch_hours,
    within_range_of,
)

ALERT_GAP_MINUTES = 10


class FeatureHistory:
    """Maintain forward-filled features in ``history``. Readings without a timestamp are written to ``untimed``.

    Each row flags which values were ``measured``, so its fills can be recomputed when an earlier reading arrives
    late. Its ``until_ts`` marks the end of its validity interval, and ``pump_ends`` tracks each pump's latest
    timestamp, so the row preceding a new reading can be found without scanning older history. For each pump, only
    rows from that point on are read and refilled, and only new or changed rows are written.
    """

    def __init__(self, output: Output) -> None:
        self.rows = UpsertTable(output.table("history"), READING_ID)
        self._untimed = output.table("untimed")
        self._ends = output.table("pump_ends")

    @scratch_scope()
    def apply(self, batch: DataFrame, batch_no: int) -> None:
        """Merge a batch of raw readings, skipping it if ``batch_no`` is already committed."""
        if self.rows.table.holds(batch_no):
            return
        untimed_rows = filter_new_rows(
            untimed(batch),
            self._untimed.appended(before=batch_no),
            READING_ID,
            "received_at",
        )
        self._untimed.write(add_epoch_hours(untimed_rows), batch_no)
        pump_ends = self._ends.latest(before=batch_no)
        timestamps = timed(batch).selectExpr("pump_id", "ts AS last_ts")
        timestamps = timestamps if pump_ends is None else timestamps.union(pump_ends)
        self._ends.write(
            timestamps.groupBy("pump_id").agg(F.expr("max(last_ts) AS last_ts")),
            batch_no,
        )

        sensors = sensor_columns(batch)
        stored = self.rows.table.appended()
        rows = missing_as_null(
            filter_new_rows(timed(batch), stored, READING_ID, "received_at"), sensors
        ).selectExpr(
            "* EXCEPT (machine_status)",
            f"{failure_label()} AS label",
            f"array({', '.join(f'{sensor} IS NOT NULL' for sensor in sensors)}) AS measured",
            "ts AS first_ts",
            "ts AS until_ts",
            "false AS is_update",
            "false AS is_anchor",
        )
        if stored is not None:
            rows = rows.unionByName(self._affected(stored, pump_ends, rows))
        self.rows.apply(
            bucket_by_pump(_recompute_fills(rows, pump_series(rows))), batch_no
        )

    def _affected(
        self, stored: DataFrame, pump_ends: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        """Return stored rows that ``new_rows`` may change, plus the preceding *anchor* rows that seed the forward fill."""
        starts = (
            new_rows.groupBy("pump_id")
            .agg(F.expr("min(ts) AS start_ts"))
            .join(pump_ends, "pump_id")
        )
        starts = materialize_for_reuse(
            starts.selectExpr(
                "pump_id", "start_ts", "least(start_ts, last_ts) AS since"
            )
        )
        return self.rows.resolve(
            filter_since_pump_start(stored, starts, "until_ts")
        ).selectExpr(
            "* EXCEPT (operational_hr, start_ts)",
            "true AS is_update",
            "ts < start_ts AS is_anchor",
        )


def _recompute_fills(df: DataFrame, series: Series) -> DataFrame:
    """Recompute forward fills from measured values and return only new or changed rows."""
    sensors = sensor_columns(df)
    measures = {
        sensor: last_present(f"if(is_anchor OR get(measured, {index}), {sensor}, NULL)")
        for index, sensor in enumerate(sensors)
    } | {"first_ts": running_min("first_ts"), "until_ts": following("ts")}
    refilled = series.scan(
        df,
        {f"new_{name}": measure for name, measure in measures.items()},
        distinct=True,
    )
    # until_ts never decreases, so a range scan that matches an old version of a row also matches the current one.
    refilled = refilled.withColumn(
        "new_until_ts", F.expr("greatest(until_ts, new_until_ts)")
    )
    unchanged = " AND ".join(f"{name} <=> new_{name}" for name in measures)
    return refilled.filter(f"NOT (is_update AND {unchanged})").selectExpr(
        *(
            f"new_{name} AS {name}" if name in measures else name
            for name in df.columns
            if name != "is_anchor"
        ),
        f"{elapsed_hours('new_first_ts', 'ts')} AS operational_hr",
    )


class FailureAlerts:
    """Sessionize each pump's failures into ``alerts``. A gap longer than ``gap_minutes`` starts a new alert.

    New failures are treated as intervals and merged with alerts that end near or after them, so a late failure can
    extend or combine alerts. Only changes are written: an alert merged into another gets a tombstone row with
    ``n_readings = 0``.
    """

    def __init__(self, output: Output, gap_minutes: int = ALERT_GAP_MINUTES) -> None:
        self.rows = UpsertTable(output.table("alerts"), ("pump_id", "start_ts"))
        self._ledger = output.table("alerted_readings")
        self._gap = gap_minutes

    @scratch_scope()
    def apply(self, batch: DataFrame, batch_no: int) -> None:
        """Merge a batch of raw readings, skipping it if ``batch_no`` is already committed."""
        if self.rows.table.holds(batch_no):
            return
        intervals = deduplicate_across_batches(
            filter_failures(timed(batch)).select(*DELIVERY), self._ledger, batch_no
        ).selectExpr(
            "pump_id",
            "ts AS start_ts",
            "ts AS end_ts",
            "1L AS n_readings",
            "received_at AS first_received_at",
        )
        stored = self.rows.table.appended()
        affected = intervals.limit(0)
        if stored is not None:
            starts = intervals.groupBy("pump_id").agg(
                F.expr(f"min(start_ts) - INTERVAL {self._gap} MINUTE AS since")
            )
            affected = self.rows.resolve(
                filter_since_pump_start(stored, materialize_for_reuse(starts), "end_ts")
            ).filter("n_readings > 0")
        self.rows.apply(
            bucket_by_pump(
                _diff_alerts(
                    affected,
                    _merge_intervals(affected.unionByName(intervals), self._gap),
                )
            ),
            batch_no,
        )

    def standing(self) -> DataFrame:
        """Return the current alerts, excluding those merged into other alerts."""
        return self.rows.current().filter("n_readings > 0")


def _diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = ["pump_id", "start_ts"]
    values = F.struct("end_ts", "n_readings", "first_received_at")
    joined = before.select(*join_keys, values.alias("old")).join(
        after.select(*join_keys, values.alias("new")), join_keys, "full"
    )
    return joined.filter("NOT new <=> old").selectExpr(
        *join_keys,
        "coalesce(new.end_ts, old.end_ts) AS end_ts",
        "coalesce(new.n_readings, 0L) AS n_readings",
        "new.first_received_at",
        "old IS NOT NULL AS is_update",
    )


def _merge_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    agg_exprs = (
        "max(end_ts) AS end_ts",
        "sum(n_readings) AS n_readings",
        "min(first_received_at) AS first_received_at",
    )
    sessionized = Series.plan(intervals, ["pump_id"], ["start_ts"]).scan(
        intervals.groupBy("pump_id", "start_ts").agg(*exprs(*agg_exprs)),
        {"last_end": earlier_max("end_ts")},
        {
            "alert_no": running_sum(
                f"if(start_ts - last_end <= INTERVAL {gap_minutes} MINUTE, 0, 1)"
            )
        },
    )
    return (
        sessionized.groupBy("pump_id", "alert_no")
        .agg(*exprs("min(start_ts) AS start_ts", *agg_exprs))
        .drop("alert_no")
    )


class CurrentPredictions:
    """Maintain the latest prediction per detector and reading in ``predictions``."""

    def __init__(self, output: Output) -> None:
        self.rows = UpsertTable(output.table("predictions"), PREDICTION_KEY)

    @scratch_scope()
    def apply(self, batch: DataFrame, batch_no: int) -> None:
        """Upsert a batch of prediction log entries, keeping only those newer than the stored prediction."""
        if self.rows.table.holds(batch_no):
            return
        entries = get_latest_entries(batch).withColumn(
            "broken_pred", F.expr(predicted_label("score"))
        )
        stored = self.rows.table.appended()
        existing = (
            batch.limit(0)
            if stored is None
            else within_range_of(stored, batch, "reading_id")
        )
        current_ids = existing.groupBy(*PREDICTION_KEY).agg(
            *exprs("max(prediction_id) AS standing_id")
        )
        joined = entries.join(current_ids, list(PREDICTION_KEY), "left")
        upserts = joined.filter("standing_id IS NULL OR prediction_id > standing_id")
        self.rows.apply(
            upserts.selectExpr(
                "* EXCEPT (standing_id)", "standing_id IS NOT NULL AS is_update"
            ),
            batch_no,
        )
