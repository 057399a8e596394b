"""Parse logger CSV exports from a table of raw lines (``file_id``, ``line_no``, ``pump_id``, ``raw_line``).

Every file has its own header. Each header is reduced to a field count and column indexes and joined to the lines, so
even a single large file is parsed in parallel.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.csv_text import (
    as_number,
    as_text,
    parse_timestamp,
    common_type,
    is_missing,
    infer_field_type,
    split_fields,
)
from volute.functions.sql import pushdown_barrier, exprs, text
from volute.functions.values import failure_label
from volute.operators.columns import MAX_NULL_PCT
from volute.operators.history import forward_fill
from volute.operators.lookups import attach, materialize_for_reuse
from volute.operators.series import Series, previous, running_sum
from volute.schema import SENSORS, sensor_columns
from volute.sources.folders import materialize

ACCEPTED = "accepted"
REJECTION_REASONS = ("no_header", "open_quote", "wrong_field_count", "bad_time")


def _repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition if there are fewer input files than cores; highly compressed text would otherwise leave cores idle."""
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(n_cores, "file_id", "line_no")
        if 0 < len(lines.inputFiles()) < n_cores
        else lines
    )


def _with_split_fields(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", pushdown_barrier({"fields": split_fields("raw_line")}))


def _extract_headers(lines: DataFrame) -> DataFrame:
    return _with_split_fields(
        lines.filter("line_no = 1").select("file_id", "raw_line").distinct()
    )


class ParsedExports:
    """CSV export lines, each parsed and validated against its file's header."""

    def __init__(self, lines: DataFrame, sensors: Sequence[str] = SENSORS) -> None:
        self._lines = lines.select("file_id", "line_no", "pump_id", "raw_line")
        self._sensors = sensors

    @cached_property
    def _layouts(self) -> DataFrame:
        def field_index_sql(name: str) -> str:
            return f"int(array_position(fields, {text(name)})) - 1"

        layouts = _extract_headers(self._lines).selectExpr(
            "file_id",
            "array_size(fields) AS n_fields",
            f"{field_index_sql('timestamp')} AS time_place",
            f"{field_index_sql('machine_status')} AS status_place",
            f"array({', '.join(map(field_index_sql, self._sensors))}) AS sensor_places",
        )
        return materialize_for_reuse(layouts)

    def _judged(self, lines: DataFrame) -> DataFrame:
        validation_sql = f"""CASE
            WHEN line_no = 1 THEN 'header'
            WHEN raw_line = '' THEN 'empty'
            WHEN sensor_places IS NULL THEN 'no_header'
            WHEN fields IS NULL THEN 'open_quote'
            WHEN NOT array_size(fields) <=> n_fields THEN 'wrong_field_count'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE '{ACCEPTED}'
        END AS verdict"""
        with_layout = attach(
            _with_split_fields(lines), self._layouts, ["file_id"], "left"
        )
        with_timestamp = with_layout.selectExpr(
            "*", pushdown_barrier({"ts": parse_timestamp("get(fields, time_place)")})
        )
        return with_timestamp.selectExpr("*", validation_sql)

    @cached_property
    def _parsed(self) -> DataFrame:
        """All data lines, parsed once: typed values for accepted lines and raw text for rejected ones."""
        data_lines = self._judged(_repartition_lines(self._lines)).filter(
            F.col("verdict").isin(ACCEPTED, *REJECTION_REASONS)
        )
        values_sql = (
            f"transform(sensor_places, place -> {as_number('get(fields, place)')})"
        )
        return materialize(
            data_lines.selectExpr(
                "*",
                pushdown_barrier(
                    {"numbers": f"if(verdict = '{ACCEPTED}', {values_sql}, NULL)"}
                ),
            ).selectExpr(
                "file_id",
                "line_no",
                "pump_id",
                "ts",
                *(
                    f"get(numbers, {i}) AS {sensor}"
                    for i, sensor in enumerate(self._sensors)
                ),
                f"{as_text('get(fields, status_place)')} AS machine_status",
                "verdict",
                f"if(verdict = '{ACCEPTED}', NULL, raw_line) AS raw_line",
            )
        )

    def readings(self) -> DataFrame:
        """Return one typed reading per accepted line. Index columns and other unknown columns are dropped."""
        return (
            self._parsed.filter(f"verdict = '{ACCEPTED}'")
            .drop("verdict", "raw_line")
            .distinct()
        )

    def rejects(self) -> DataFrame:
        """Return the lines to quarantine, each with its rejection ``reason``."""
        rejected = self._parsed.filter(f"verdict != '{ACCEPTED}'")
        return rejected.selectExpr(
            "file_id", "line_no", "pump_id", "verdict AS reason", "raw_line"
        ).distinct()

    def audit(self) -> DataFrame:
        """Report each file's non-header line counts by validation result, time range and out-of-order timestamp count."""
        validated = self._judged(_repartition_lines(self._lines)).selectExpr(
            "file_id",
            "line_no",
            "verdict",
            f"if(verdict = '{ACCEPTED}', ts, NULL) AS ts",
        )
        series = Series.plan(self._lines, ["file_id"], ["line_no"])
        return (
            series.scan(validated, {"previous_ts": previous("ts")}, distinct=True)
            .groupBy("file_id")
            .agg(
                *exprs(
                    "count_if(verdict <> 'header') AS n_lines",
                    "count_if(verdict = 'empty') AS n_empty",
                    "count_if(verdict = 'no_header') AS n_no_header",
                    "count_if(verdict IN ('open_quote', 'wrong_field_count')) AS n_malformed",
                    "count_if(verdict = 'bad_time') AS n_bad_time",
                    "count(ts) AS n_accepted",
                    "min(ts) AS first_ts",
                    "max(ts) AS last_ts",
                    "count_if(ts < previous_ts) AS n_backward",
                )
            )
        )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: column names, index columns to drop, and the common type of each column's values."""
    headers = _extract_headers(lines)
    layouts = headers.selectExpr(
        "file_id",
        "array_size(fields) AS n_fields",
        "octet_length(raw_line) AS header_bytes",
        "sha2(raw_line, 256) AS header_digest",
    )
    data_lines = _with_split_fields(
        lines.filter("line_no <> 1 AND raw_line <> ''")
        .select("file_id", "line_no", "raw_line")
        .distinct()
    )
    field_types = (
        attach(data_lines, materialize_for_reuse(layouts), ["file_id"])
        .filter("array_size(fields) = n_fields")
        .filter(
            "octet_length(raw_line) <> header_bytes OR sha2(raw_line, 256) <> header_digest"
        )
        .selectExpr("file_id", "posexplode(fields) AS (column_no, field)")
        .filter(f"NOT {is_missing('field')}")
        .selectExpr("file_id", "column_no", f"{infer_field_type('field')} AS kind")
    )
    column_types = field_types.groupBy("file_id", "column_no").agg(
        *exprs("count(*) AS n_present", f"{common_type('kind')} AS inferred_type")
    )
    column_names = headers.selectExpr(
        "file_id", "posexplode(fields) AS (column_no, field)"
    ).withColumn(
        "column_name", F.expr("if(field = '', 'Unnamed: ' || column_no, field)")
    )
    return column_names.join(
        column_types.hint("merge"), ["file_id", "column_no"], "left"
    ).selectExpr(
        "file_id",
        "column_no",
        "column_name",
        "column_name RLIKE '(?i)unnamed' AS dropped",
        "coalesce(n_present, 0) AS n_present",
        "coalesce(inferred_type, 'empty') AS inferred_type",
    )


def clean_each_file(readings: DataFrame) -> DataFrame:
    """Clean each file as a separate series: set its sparse sensors to null and forward-fill the rest.

    Adds ``n_sensors`` (sensors retained for the file), ``operational_hr`` and ``failure_no`` (running failure count).
    """
    sensors = sensor_columns(readings)
    null_rate_checks = ", ".join(
        f"100 * (count(*) - count({sensor})) <= {MAX_NULL_PCT} * count(*)"
        for sensor in sensors
    )
    sensor_masks = readings.groupBy("file_id").agg(
        F.expr(f"array({null_rate_checks}) AS kept")
    )
    sensor_masks = materialize_for_reuse(
        sensor_masks.withColumn("n_sensors", F.expr("size(array_remove(kept, false))"))
    )
    series = Series.plan(readings, ["file_id"], ["ts", "line_no"])
    filled = attach(
        forward_fill(readings, series, failure_no=running_sum(failure_label())),
        sensor_masks,
        ["file_id"],
    )
    masked_cols = {
        sensor: F.expr(f"if(get(kept, {i}), {sensor}, NULL)")
        for i, sensor in enumerate(sensors)
    }
    return filled.withColumns(masked_cols).drop("kept")
