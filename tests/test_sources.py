"""Tests for CSV parsing, table storage and job outputs."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from volute.operators.columns import drop_columns_matching
from volute.operators.lookups import materialize_for_reuse
from volute.plans import cleaning, exports, features, scoring
from volute.schema import sensor_columns
from volute.session import run_concurrently
from volute.sources.csv_files import read_export_lines
from volute.sources.csv_scan import scan_csv
from volute.sources.folders import exists, materialize, scratch_scope
from volute.sources.store import TableOwnershipError, Output, Table


def test_scan_csv_infers_types_with_missing_values(spark, tmp_path):
    (tmp_path / "pump.csv").write_text(
        ",timestamp,flow,dead,count,machine_status\n"
        "0,2025-03-09 02:30:00,1.5,,3,NORMAL\n"
        '1,2025-03-09 02:31:00,NA,,NaN,"STOPPED, ""VALVE"""\n'
    )
    df = drop_columns_matching(scan_csv(spark, str(tmp_path)).rows)
    assert [dtype for _, dtype in df.dtypes] == [
        "timestamp_ntz",
        "double",
        "double",
        "bigint",
        "string",
    ]
    assert list(map(tuple, df.collect())) == [
        (datetime(2025, 3, 9, 2, 30), 1.5, None, 3, "NORMAL"),
        (datetime(2025, 3, 9, 2, 31), None, None, None, 'STOPPED, "VALVE"'),
    ]


def test_scan_csv_matches_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("flow,heat\n3,300\n")
    (tmp_path / "b.csv").write_text("heat,flow,flow\n400,4,x\n")
    df = scan_csv(spark, str(tmp_path), order_as="row_no").rows
    assert df.columns == ["flow", "heat", "flow.1", "row_no"]
    assert sorted(map(tuple, df.collect())) == [(3, 300, None, 1), (4, 400, "x", 2)]


def test_scan_csv_parses_large_integers_fractional_seconds_and_padded_numbers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "n,at,flow\n99999999999999999999,2025-01-01 00:00:00.5, 2.5\n-1,NA,-Infinity\n"
    )
    assert list(map(tuple, scan_csv(spark, str(tmp_path)).rows.collect())) == [
        (Decimal("99999999999999999999"), datetime(2025, 1, 1, 0, 0, 0, 500_000), 2.5),
        (-1, None, None),
    ]


def test_scan_csv_rejects_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "a.csv").write_text('flow,heat\n1,2\n\n1,2,3\n1\n"x,2\n')
    valid_df, rejected_df = scan_csv(spark, str(tmp_path))
    assert list(map(tuple, valid_df.collect())) == [(1, 2)]
    reasons = dict(rejected_df.select("raw_line", "reason").collect())
    assert reasons == {
        "1,2,3": "wrong_field_count",
        "1": "wrong_field_count",
        '"x,2': "open_quote",
    }


@pytest.mark.parametrize("n_rows", [10, 100_000])
def test_materialize_for_reuse_executes_plan_once(spark, n_rows):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    materialized_df = materialize_for_reuse(
        spark.range(n_rows).mapInArrow(count_rows, "id long").groupBy("id").count()
    )
    assert (materialized_df.count(), n_read.value, materialized_df.isLocal()) == (
        n_rows,
        n_rows,
        n_rows == 10,
    )


def test_table_rejects_append_after_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for _ in range(3):
        table.write(spark.range(2))
    assert table.superseded() == list(table.commits(before=2).values())
    with pytest.raises(TableOwnershipError):
        table.write(spark.range(2), number=0)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, tiny_limits):
    lines_by_pump = {
        7: [f"line {n}" if n % 9 else "" for n in range(1, 400)],
        8: ["only"],
    }
    (tmp_path / "pump_id=7").mkdir()
    (tmp_path / "pump_id=7" / "march.csv").write_text("\r\n".join(lines_by_pump[7]))
    (tmp_path / "pump-8.csv").write_text("only\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = (
            read_export_lines(spark, str(tmp_path))
            .select("pump_id", "line_no", "raw_line")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, lines)) == [
        (pump, n, line)
        for pump in lines_by_pump
        for n, line in enumerate(lines_by_pump[pump], 1)
    ]


def test_failed_write_preserves_previous_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    assert table.latest() is None
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert table.latest().count() == 3
    table.write(spark.range(5))
    assert (table.latest().count(), table.appended().count()) == (5, 8)


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_no in (0, 1, 1, 0):
        table.write(spark.range(2), batch_no)
    assert (table.appended().count(), table.appended(before=1).count()) == (4, 2)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cleaning_writes_tables_and_overwrites_them_on_rerun(
    spark, awkward_fleet, small_fleet, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the job's")
    cleaning.clean_sensor_history(spark, small_fleet, str(tmp_path))
    result_df = cleaning.clean_sensor_history(spark, awkward_fleet, str(tmp_path))
    output = Output(spark, str(tmp_path))
    cleaned_df, failures_df, missing_ts_df = (
        output.table(name).latest() for name in ("cleaned", "failures", "untimed")
    )
    assert set(sensor_columns(result_df)) - set(cleaned_df.columns) == {
        "sensor_02",
        "sensor_13",
        "sensor_17",
    }
    assert (cleaned_df.count(), missing_ts_df.count()) == (412, 3)
    assert_same_rows(failures_df, cleaned_df.filter("machine_status = 'BROKEN'"))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("column", ["ts", "machine_status"])
def test_cleaning_requires_timestamp_and_status_columns(
    spark, small_fleet, tmp_path, column
):
    readings_df = spark.read.parquet(f"{small_fleet}/sensor_readings.parquet")
    readings_df.drop(column).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    with pytest.raises(ValueError, match=column):
        cleaning.clean_sensor_history(spark, str(tmp_path))


def test_rejected_lines_are_quarantined_with_a_reason(spark, awkward_fleet, tmp_path):
    exports.csv_failure_report(spark, awkward_fleet, str(tmp_path))
    assert {path.name for path in Path(tmp_path).iterdir()} == {
        "readings",
        "quarantine",
        "cleaned",
        "failures",
    }
    reason_counts_df = (
        Output(spark, str(tmp_path))
        .table("quarantine")
        .latest()
        .groupBy("reason")
        .count()
    )
    assert dict(reason_counts_df.collect()) == {
        "bad_time": 8,
        "wrong_field_count": 4,
        "open_quote": 1,
        "no_header": 1,
    }


def test_feature_table_contains_only_ids_features_and_label(
    spark, awkward_fleet, tmp_path
):
    features.build_feature_table(spark, awkward_fleet, str(tmp_path))
    features_df = Output(spark, str(tmp_path)).table("features").latest()
    assert features_df.columns == [
        "reading_id",
        "pump_id",
        *sensor_columns(features_df),
        "operational_hr",
        "label",
    ]
    assert len(sensor_columns(features_df)) == 17


def test_scoring_writes_flagged_readings_and_logs_count(
    spark, small_fleet, tmp_path, caplog
):
    with caplog.at_level("INFO", "volute"):
        n_flagged = (
            scoring.score_history(spark, small_fleet, str(tmp_path))
            .filter("broken_pred = 1")
            .count()
        )
    flagged_df = Output(spark, str(tmp_path)).table("flagged").latest()
    assert flagged_df.count() == n_flagged > 0
    assert "sensor_00" in flagged_df.columns
    assert f"flags {n_flagged} readings" in caplog.text


def test_scratch_scope_removes_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        written_df = Output(spark).table("numbers").write(scoped_df)
    assert not any(exists(spark, file) for file in scoped_df.inputFiles())
    assert outer_df.count() == written_df.count() == 3


def test_output_rejects_resume_with_different_arguments(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.reserved_for("search", "january").reserved_for("search", "january")
    with pytest.raises(ValueError, match="choose a new folder"):
        output.reserved_for("search", "february")


def test_csv_failure_report_supports_custom_sensor_count(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "pump-3.csv").write_text(
        ",timestamp,sensor_51,machine_status\n0,2025-01-01 01:30:00,,BROKEN\n1,2025-01-01 00:00:00,2.5,NORMAL\n"
    )
    (failure,) = exports.csv_failure_report(
        spark, str(tmp_path), n_sensors=52
    ).collect()
    assert (
        failure.pump_id,
        failure.line_no,
        failure.operational_hr,
        failure.sensor_51,
    ) == (3, 2, 1.5, 2.5)
