"""Tests for incremental jobs under crashes, retries, duplicate deliveries and varying batch sizes."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_same_rows,
    to_indexed_pandas,
    brute_force_roc_auc,
    run_sql,
    load_reference_sql,
)
from tests.odd_fleet import START, make_reading, write_tables
from volute.plans.exports import ingest_csv_exports
from volute.sources.csv_files import stream_export_lines
from volute.sources.models import load_models, load_latest_model, save_model
from volute.sources.store import Output, Table
from volute.sources.tables import load_table
from volute.streaming import backfill, ingest, live_fill, live_scoring, monitors
from volute.streaming.backfill_sql import STREAM_SCORE_READINGS
from volute.streaming.merges import FailureAlerts, FeatureHistory


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (backfill.merge_late_readings, "history"),
        (backfill.upsert_predictions, "predictions"),
        (backfill.stream_csv_ingest, "quarantine"),
        (backfill.stream_forward_fill, "filled_state"),
        (backfill.stream_latest_values, "latest_values"),
        (backfill.stream_failure_alerts, "alerts"),
        (backfill.stream_hourly_health, "hourly_health"),
        (backfill.stream_confusion_counts, "confusion_counts"),
    ],
)
def test_job_recovers_from_crashes_before_and_after_final_write(
    spark, awkward_fleet, tmp_path, monkeypatch, job, last_table
):
    original_write = Table.write
    crash_points = {1: "before", 2: "after"}

    def write_with_injected_crash(table, df, number=None):
        crash_point = (
            crash_points.pop(number, None)
            if table.path.endswith(f"/{last_table}")
            else None
        )
        written_df = (
            None if crash_point == "before" else original_write(table, df, number)
        )
        if crash_point:
            raise OSError("The power is off")
        return written_df

    monkeypatch.setattr(Table, "write", write_with_injected_crash)
    for _ in range(2):
        with pytest.raises(
            (OSError, StreamingQueryException), match="The power is off"
        ):
            job(spark, awkward_fleet, str(tmp_path), n_batches=4)
    assert_same_rows(
        job(spark, awkward_fleet, str(tmp_path)),
        run_sql(load_reference_sql(job), awkward_fleet),
    )


@pytest.fixture
def batch_of(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from readings."""

    def build(*rows: dict):
        return load_table(
            spark,
            write_tables(tmp_path_factory.mktemp("batch"), sensor_readings=rows),
            "sensor_readings",
        )

    return build


def stream_batches(output: Output, writer_factory, *batches) -> None:
    input_dir = f"{output.path}/inbox"
    for batch in batches:
        batch.write.mode("append").parquet(input_dir)
        stream = output.spark.readStream.schema(batch.schema).parquet(input_dir)
        writer_factory(stream, output).trigger(
            availableNow=True
        ).start().awaitTermination()


def test_late_reading_rewrites_only_affected_rows(spark, batch_of):
    history = FeatureHistory(Output(spark))
    first_batch = batch_of(
        make_reading(1, 0, sensor_00=1.0),
        make_reading(3, 120),
        make_reading(4, 180, sensor_00=4.0),
        make_reading(5, 240),
    )
    late_batch = batch_of(make_reading(2, 60, sensor_00=2.0))
    for batch_no, batch in enumerate(
        [first_batch, late_batch, late_batch, first_batch]
    ):
        history.apply(batch, batch_no)
    assert to_indexed_pandas(
        history.rows.current(), "reading_id"
    ).sensor_00.tolist() == [1, 2, 2, 4, 4]
    assert to_indexed_pandas(
        history.rows.table.appended().where("batch_no > 0"), "reading_id"
    ).index.tolist() == [2, 3]


def test_late_failure_merges_two_alerts_and_duplicate_counts_once(spark, batch_of):
    output = Output(spark)
    first, middle, last = (make_reading(n, 600 * n, "BROKEN") for n in range(3))
    stream_batches(
        output, monitors.alerts_writer, batch_of(first, last), batch_of(middle, first)
    )
    assert output.table("alerts").appended(before=1).count() == 2
    (alert,) = FailureAlerts(output).standing().collect()
    assert tuple(alert) == (1, START, START + timedelta(minutes=20), 3, START)


def test_redelivered_reading_is_filled_and_counted_once(spark, batch_of):
    first = make_reading(1, 0, sensor_00=1.0)
    second = make_reading(2, 60)
    fill_output = Output(spark)
    health_output = Output(spark)
    stream_batches(
        fill_output, live_fill.fill_writer, batch_of(first), batch_of(first, second)
    )
    assert to_indexed_pandas(
        fill_output.table("filled").appended(), "reading_id"
    ).sensor_00.tolist() == [1, 1]
    stream_batches(
        health_output,
        monitors.hourly_health_writer,
        batch_of(first),
        batch_of(first, second),
    )
    assert to_indexed_pandas(
        monitors.hourly_health_table(health_output).current()
    ).n_readings.tolist() == [2]


def test_stream_ingests_new_csv_files_from_directory(spark, tmp_path):
    output = Output(spark)
    # Synthetic exports; the second contains a truncated line.
    exports = {
        "pump-1.csv": ",timestamp,sensor_00\n0,2025-01-01 00:00:00,1.5\n",
        "pump-2.csv": "sensor_00,timestamp\n2.5,2025-01-02 00:00:00\n3.\n",
    }
    for name, content in exports.items():
        (tmp_path / name).write_text(content)
        writer = ingest.export_writer(stream_export_lines(spark, str(tmp_path)), output)
        writer.trigger(availableNow=True).start().awaitTermination()
    assert to_indexed_pandas(
        output.table("readings").appended(), "pump_id"
    ).sensor_00.to_dict() == {1: 1.5, 2: 2.5}
    assert to_indexed_pandas(
        output.table("quarantine").appended(), "line_no"
    ).reason.to_dict() == {3: "wrong_field_count"}


@pytest.mark.parametrize("first_loader", ["batch job", "stream"])
def test_stream_rejects_tables_owned_by_another_job_or_checkpoint(
    spark, awkward_fleet, tmp_path, first_loader
):
    output = Output(spark)

    def stream_new_export(name: str, checkpoint: str) -> None:
        (tmp_path / name).write_text("timestamp,sensor_00\n2025-01-01 00:00:00,1.5\n")
        writer = ingest.export_writer(
            stream_export_lines(spark, str(tmp_path)), output
        ).trigger(availableNow=True)
        writer.option(
            "checkpointLocation", f"{output.path}/{checkpoint}"
        ).start().awaitTermination()

    if first_loader == "stream":
        stream_new_export("pump-1.csv", "old")
    else:
        ingest_csv_exports(spark, awkward_fleet, output.path)
    commits_before = {
        name: output.table(name).commits()
        for name in ("readings", "quarantine", "files")
    }
    with pytest.raises(
        StreamingQueryException, match="another job or from another checkpoint"
    ):
        stream_new_export("pump-2.csv", "fresh")
    assert commits_before == {
        name: output.table(name).commits() for name in commits_before
    }


def test_single_scoring_query_switches_to_each_retrained_model(
    spark, medium_fleet, tmp_path, monkeypatch
):
    original_commit = live_fill.StreamingForwardFill.commit
    active_run_ids = []

    def commit_spy(*args):
        result = original_commit(*args)
        active_run_ids.append({query.runId for query in spark.streams.active})
        return result

    monkeypatch.setattr(live_fill.StreamingForwardFill, "commit", commit_spy)
    scored = to_indexed_pandas(
        backfill.stream_model_refresh(spark, medium_fleet, str(tmp_path), n_batches=2),
        "reading_id",
    )
    assert len(active_run_ids[0]) == 2 and active_run_ids == [active_run_ids[0]] * 2
    baseline = to_indexed_pandas(
        run_sql(STREAM_SCORE_READINGS, medium_fleet), "reading_id"
    )
    assert scored.index.equals(baseline.index)
    first_batch, second_batch = (batch for _, batch in scored.groupby("batch_no"))
    assert set(first_batch.model_id) == {
        load_latest_model(spark, medium_fleet).model_id
    }
    assert first_batch.probability.tolist() == pytest.approx(
        baseline.probability[first_batch.index].tolist()
    )
    retrained_model = load_latest_model(
        spark, Output(spark, str(tmp_path)).table("model").commits()[0]
    )
    assert set(second_batch.model_id) == {retrained_model.model_id}
    assert brute_force_roc_auc(second_batch.label, second_batch.probability) >= 0.9


def test_running_stream_loads_new_model_without_restart(
    spark, awkward_fleet, batch_of, tmp_path
):
    output, input_dir = Output(spark), str(tmp_path)
    first_model, second_model, _ = load_models(spark, awkward_fleet)
    first_batch = batch_of(make_reading(1, 0, sensor_00=1.0))
    second_batch = batch_of(make_reading(2, 60))
    stream = spark.readStream.schema(first_batch.schema).parquet(input_dir)
    query = live_scoring.scoring_writer(
        stream, output, live_scoring.make_latest_model_provider(output, first_model)
    ).start()

    def write_and_process_batch(batch, batch_no: int) -> None:
        batch.write.mode("append").parquet(input_dir)
        # Call twice: the first call can return after a directory listing that started before the file was written.
        for _ in range(2):
            query.processAllAvailable()
        assert batch_no in output.table("scored").commits()

    try:
        write_and_process_batch(first_batch, 0)
        save_model(second_model, output.table("model"))
        write_and_process_batch(second_batch, 1)
    finally:
        query.stop()
    scored = to_indexed_pandas(output.table("scored").appended(), "reading_id")
    assert scored.model_id.tolist() == [first_model.model_id, second_model.model_id]
    assert scored.sensor_00.tolist() == [1, 1]
