"""Streaming monitors for latest sensor values, hourly health metrics, alerts and detector confusion counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from volute.functions.clock import is_late_arrival, elapsed_seconds, hour_start
from volute.functions.metrics import CONFUSION_COUNTS, confusion_counts
from volute.functions.sql import exprs, unpivot_columns
from volute.functions.values import (
    count_missing,
    finite_or_null,
    has_status,
    is_flagged,
)
from volute.operators.history import filter_failures, timed
from volute.operators.predictions import get_latest_entries, get_reading_labels
from volute.schema import BROKEN, RECOVERING, sensor_columns
from volute.sources.folders import materialize
from volute.sources.store import Output
from volute.streaming.batches import (
    DELIVERY,
    UpsertTable,
    deduplicate_across_batches,
    for_each_batch,
    within_range_of,
)
from volute.streaming.merges import ALERT_GAP_MINUTES, FailureAlerts


def latest_values_writer(readings: DataFrame, output: Output) -> DataStreamWriter:
    """Replace ``latest_values`` after each batch with the latest value and its staleness per pump and sensor.

    The streaming state holds one row per pump.
    """
    table = output.table("latest_values")
    sensors = sensor_columns(readings)
    latest_exprs = (
        f"max(if({finite_or_null(s)} IS NULL, NULL, struct(ts, reading_id, {s} AS value))) AS {s}"
        for s in sensors
    )
    latest_values = (
        timed(readings)
        .groupBy("pump_id")
        .agg(*exprs("max(ts) AS pump_ts", *latest_exprs))
        .selectExpr(
            "pump_id",
            "pump_ts",
            unpivot_columns("sensor", sensors, lambda sensor: {"newest": sensor}),
        )
        .filter("newest IS NOT NULL")
        .selectExpr(
            "pump_id",
            "sensor",
            "newest.value",
            "newest.reading_id",
            "newest.ts",
            f"{elapsed_seconds('newest.ts', 'pump_ts')} AS stale_seconds",
        )
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        if table.holds(batch_no):
            # Spark only checkpoints state when a batch is evaluated, so run a no-op write for an already committed batch.
            batch.write.format("noop").mode("append").save()
        else:
            table.write(batch, batch_no)

    return for_each_batch(
        latest_values, output, "latest_values", write_batch
    ).outputMode("complete")


def hourly_health_table(output: Output) -> UpsertTable:
    """Return the table maintained by ``hourly_health_writer``."""
    return UpsertTable(output.table("hourly_health"), ("pump_id", "hour_start"))


def hourly_health_writer(readings: DataFrame, output: Output) -> DataStreamWriter:
    """Count readings, failures and missing values per pump and hour, upserting each hour that receives new readings."""
    health_table = hourly_health_table(output)
    metric_exprs = {
        "n_readings": "1",
        "n_broken": f"int({has_status(BROKEN)})",
        "n_recovering": f"int({has_status(RECOVERING)})",
        "n_missing": count_missing(sensor_columns(readings)),
        "n_late": f"int({is_late_arrival()})",
    }
    reading_metrics = timed(readings).selectExpr(
        *DELIVERY, *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )

    def upsert_hourly_counts(batch: DataFrame, batch_no: int) -> None:
        partial_counts = deduplicate_across_batches(
            batch, output.table("counted_readings"), batch_no
        ).selectExpr(
            "pump_id",
            f"{hour_start('ts')} AS hour_start",
            *metric_exprs,
            "false AS is_stored",
        )
        stored = health_table.table.appended(before=batch_no)
        if stored is not None:
            current_counts = health_table.resolve(
                within_range_of(stored, partial_counts, "hour_start")
            )
            partial_counts = partial_counts.unionByName(
                current_counts.selectExpr("*", "true AS is_stored")
            )
        totals = partial_counts.groupBy(*health_table.key).agg(
            *exprs(*(f"sum({name}) AS {name}" for name in metric_exprs)),
            *exprs("any(is_stored) AS is_update", "every(is_stored) AS is_unchanged"),
        )
        health_table.apply(
            totals.filter("NOT is_unchanged").drop("is_unchanged"), batch_no
        )

    return for_each_batch(
        reading_metrics, output, "hourly_health", upsert_hourly_counts
    )


def alerts_writer(
    readings: DataFrame, output: Output, gap_minutes: int = ALERT_GAP_MINUTES
) -> DataStreamWriter:
    """Merge each batch's failures into ``FailureAlerts``."""
    failures = filter_failures(readings).select(*DELIVERY, "machine_status")
    return for_each_batch(
        failures, output, "alerts", FailureAlerts(output, gap_minutes).apply
    )


def confusion_writer(
    readings: DataFrame, prediction_log: DataFrame, output: Output
) -> DataStreamWriter:
    """Replace ``confusion_counts`` with daily counts per detector after each batch from either stream.

    Labels and scores can arrive in either order with unbounded delay, so both are persisted in ``evidence``. Each
    batch retracts the previous counts for the affected readings and recomputes them.
    """
    evidence_table = output.table("evidence")
    counts_table = output.table("confusion_counts")
    statuses = timed(readings).select("reading_id", "pump_id", "ts", "machine_status")
    combined_stream = statuses.unionByName(prediction_log, allowMissingColumns=True)

    def update_confusion_counts(batch: DataFrame, batch_no: int) -> None:
        labels = get_reading_labels(timed(batch))
        scores = get_latest_entries(batch.filter("model_name IS NOT NULL"))
        new_rows = evidence_table.write(
            labels.unionByName(scores, allowMissingColumns=True), batch_no
        )
        stored = evidence_table.appended(before=batch_no)
        if stored is None:
            counts_table.write(_daily_confusion_counts(new_rows), batch_no)
            return
        affected = materialize(
            within_range_of(stored, new_rows, "reading_id").join(
                new_rows, "reading_id", "left_semi"
            )
        )
        retractions = _daily_confusion_counts(affected).withColumns(
            {name: F.expr(f"-{name}") for name in CONFUSION_COUNTS}
        )
        deltas = retractions.unionByName(
            _daily_confusion_counts(affected.unionByName(new_rows))
        )
        totals = (
            deltas.unionByName(counts_table.latest(before=batch_no))
            .groupBy("model_name", "reading_date")
            .agg(*exprs(*(f"sum({name}) AS {name}" for name in CONFUSION_COUNTS)))
        )
        counts_table.write(
            totals.filter(f"{' + '.join(CONFUSION_COUNTS)} > 0"), batch_no
        )

    return for_each_batch(
        combined_stream, output, "confusion_counts", update_confusion_counts
    )


def _daily_confusion_counts(labels_and_scores: DataFrame) -> DataFrame:
    labels = (
        timed(labels_and_scores)
        .selectExpr("reading_id", "date(ts) AS reading_date", "label")
        .distinct()
    )
    scores = get_latest_entries(
        labels_and_scores.filter("model_name IS NOT NULL")
    ).filter("score IS NOT NULL")
    matched = scores.join(labels, "reading_id")
    return matched.groupBy("model_name", "reading_date").agg(
        *exprs(*confusion_counts(is_flagged("score")))
    )
