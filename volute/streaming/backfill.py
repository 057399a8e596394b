"""Backfill jobs that replay historical data through an incremental job in batches and return the final table.

Rerunning a job with the same ``output_dir`` resumes from its first uncommitted batch.
"""

from pyspark.sql import DataFrame, SparkSession

from volute.operators.history import add_label
from volute.schema import all_sensor_exprs
from volute.sources.models import load_latest_model
from volute.sources.store import Output
from volute.streaming import ingest, live_fill, live_scoring, monitors
from volute.streaming.merges import CurrentPredictions, FailureAlerts, FeatureHistory
from volute.streaming.replay import N_BATCHES, Replay, run, run_continuously

_READING = ("reading_id", "pump_id", "ts")


def merge_late_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Build the filled history incrementally, producing the same result as a full recompute.

    Returns one row per timestamped reading, with all sensors retained. A late reading corrects the filled values and
    operational hours of the stored rows that follow it. Writes ``history`` and ``untimed``.
    """
    output = Output(spark, output_dir)
    history = FeatureHistory(output)
    for batch_no, batch in enumerate(
        Replay(output, data_dir, "sensor_readings", n_batches).batches
    ):
        history.apply(batch, batch_no)
    history_df = history.rows.current()
    return history_df.selectExpr(
        *_READING, *all_sensor_exprs(history_df), "operational_hr", "label"
    )


def upsert_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert the prediction log in batches, keeping the current prediction for each detector and reading.

    The entry with the highest ID is kept regardless of arrival order; its score is null if scoring failed. Writes
    ``predictions``.
    """
    output = Output(spark, output_dir)
    predictions = CurrentPredictions(output)
    for batch_no, batch in enumerate(
        Replay(output, data_dir, "prediction_log", n_batches).batches
    ):
        predictions.apply(batch, batch_no)
    return predictions.rows.current()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Run ``ingest_csv_exports`` as a stream that ingests each file exactly once, and compute daily totals.

    Returns one row per pump and day. Appends to ``readings``, ``quarantine`` and ``files``.
    """
    output = Output(spark, output_dir)
    lines = Replay(output, data_dir, "export_lines", n_batches)
    run([ingest.export_writer(lines.stream(), output)], lines)
    return ingest.compute_daily_totals(output.table("readings").appended())


def stream_forward_fill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Forward-fill streaming readings for consumers that cannot handle updates.

    Returns one row per timestamped reading. A reading that arrives after a newer one from the same pump is flagged
    ``is_late`` and left unfilled. Appends to ``filled``.
    """
    output = Output(spark, output_dir)
    readings = Replay(output, data_dir, "sensor_readings", n_batches)
    run([live_fill.fill_writer(readings.stream(), output)], readings)
    filled_df = output.table("filled").appended()
    return filled_df.selectExpr(*_READING, "is_late", *all_sensor_exprs(filled_df))


def stream_score_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Predict the failure probability of each incoming reading with the latest saved model.

    Uses the same features as ``stream_forward_fill``, with operational hours measured from the earliest timestamp
    seen so far for the pump. Appends to ``scored``.
    """
    model = load_latest_model(spark, model_dir or data_dir)
    output = Output(spark, output_dir)
    readings = Replay(output, data_dir, "sensor_readings", n_batches)
    run(
        [live_scoring.scoring_writer(readings.stream(), output, lambda: model)],
        readings,
    )
    return (
        output.table("scored")
        .appended()
        .select(*_READING, "operational_hr", "probability", "broken_pred")
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_batches: int = N_BATCHES,
    retrain_after: int = live_scoring.RETRAIN_AFTER_FAILURES,
) -> DataFrame:
    """Score streaming readings, retrain as labelled data accumulates, and use each new model from the next batch on.

    Returns each reading's score and the ``model_id`` that produced it. No model scores its own training data. A single
    scoring query runs throughout, while a concurrent query retrains after every ``retrain_after`` new failures.
    """
    initial_model = load_latest_model(spark, model_dir or data_dir)
    output = Output(spark, output_dir)
    readings = Replay(output, data_dir, "sensor_readings", n_batches)
    scoring_writer = live_scoring.scoring_writer(
        readings.stream(),
        output,
        live_scoring.make_latest_model_provider(output, initial_model),
    )
    run_continuously(
        [
            scoring_writer,
            live_scoring.retraining_writer(output, initial_model.params, retrain_after),
        ],
        readings,
    )
    scored_df = add_label(output.table("scored").appended())
    return scored_df.select(
        *_READING, "batch_no", "model_id", "probability", "broken_pred", "label"
    )


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain the latest value of each sensor for a status dashboard.

    Returns one row per pump and sensor that has ever reported a value. ``stale_seconds`` is how far that value lags
    behind the pump's latest reading. Writes ``latest_values``.
    """
    output = Output(spark, output_dir)
    readings = Replay(output, data_dir, "sensor_readings", n_batches)
    run([monitors.latest_values_writer(readings.stream(), output)], readings)
    return output.table("latest_values").latest().drop("batch_no")


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Sessionize failures so that each burst raises a single alert.

    Returns one row per alert. A gap of more than ten minutes between a pump's failures starts a new alert. Writes
    ``alerts``.
    """
    output = Output(spark, output_dir)
    readings = Replay(output, data_dir, "sensor_readings", n_batches)
    run([monitors.alerts_writer(readings.stream(), output)], readings)
    return FailureAlerts(output).standing()


def stream_hourly_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Track hourly volume and data quality metrics for each pump.

    Returns one row per pump and clock hour, with counts of total, broken, recovering and late readings, and of missing
    values. Late readings are bucketed by event time. Writes ``hourly_health``.
    """
    output = Output(spark, output_dir)
    readings = Replay(output, data_dir, "sensor_readings", n_batches)
    run([monitors.hourly_health_writer(readings.stream(), output)], readings)
    return monitors.hourly_health_table(output).current()


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain daily confusion matrix counts for the deployed detectors as scores and ground-truth labels arrive.

    Returns one row per detector and reading date. A new score for a reading replaces its previous score in the counts.
    Writes ``confusion_counts``.
    """
    output = Output(spark, output_dir)
    readings = Replay(output, data_dir, "sensor_readings", n_batches)
    prediction_log = Replay(output, data_dir, "prediction_log", n_batches)
    run(
        [monitors.confusion_writer(readings.stream(), prediction_log.stream(), output)],
        readings,
        prediction_log,
    )
    return output.table("confusion_counts").latest()
