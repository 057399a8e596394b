"""Read CSV files with schema inference."""

from collections.abc import Iterator, Mapping
from itertools import chain, count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.csv_text import (
    as_exact_time,
    as_number,
    as_text,
    is_missing,
    infer_sql_type,
    split_fields,
)
from volute.functions.sql import pushdown_barrier, exprs, quoted
from volute.operators.lookups import (
    attach,
    collect_as_arrow,
    create_local_df,
    materialize_for_reuse,
    materialize_and_join,
)
from volute.operators.series import Series, running_sum
from volute.sources.folders import materialize

# Limits distinct headers only; any number of files may share a header.
MAX_DIFFERENT_HEADERS = 1_000
# Chunk size for row numbering. Bounds the number of rejected line IDs that each row is compared against.
STRETCH_LINES = 4_096

# Numeric types in widening order.
_NUMERIC = ("bigint", "decimal(38,0)", "double")
_READERS = {"double": as_number, "timestamp_ntz": as_exact_time, "string": as_text}


class CsvScan(NamedTuple):
    """Result of a CSV scan: typed ``rows``, and malformed lines in ``rejects`` with their ``file`` and ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    order_as: str | None = None,
) -> CsvScan:
    """Read a CSV file or directory, inferring the narrowest type that fits all values in each column.

    Every file must have a header. Columns are matched by name and are null for files that lack them. Blank names
    become ``Unnamed: <position>`` and duplicates get the suffixes ``.1``, ``.2``, ... All missing-value markers and
    infinities are read as null. Empty columns default to double, and timestamps have no time zone. Multiline records
    are not supported: a line with an unclosed quote, or whose field count differs from its header's, is rejected.

    ``types`` overrides the inferred types of the given columns; values that cannot be cast become null. ``order_as``
    names an extra column of 1-based row numbers, ordered by file name and line.
    """
    lines = (
        spark.read.text(path)
        .filter("value != ''")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS line_id",
            "value AS raw_line",
        )
    )
    headers = materialize_for_reuse(_get_first_lines(lines))
    names, layouts = _layouts(headers)
    file_layouts = attach(headers, layouts, ["raw_line"]).selectExpr(
        "file", "xxhash64(raw_line) AS header_hash", "n_fields", "places"
    )
    reason_sql = "CASE WHEN fields IS NULL THEN 'open_quote' WHEN size(fields) != n_fields THEN 'wrong_field_count' END"
    parsed_df = (
        attach(lines, materialize_for_reuse(file_layouts), ["file"])
        .selectExpr("*", pushdown_barrier({"fields": split_fields("raw_line")}))
        .selectExpr("*", f"{reason_sql} AS reason")
    )
    staged_df = materialize(
        parsed_df.selectExpr(
            "file",
            "block_start",
            "line_id",
            "xxhash64(raw_line) = header_hash AS may_be_header",
            "reason",
            "if(reason IS NULL, NULL, raw_line) AS raw_line",
            *(f"get(fields, get(places, {i})) AS field{i}" for i in range(len(names))),
        )
    )
    # Line IDs are not deterministic across reads, so take the header IDs from the materialized lines.
    first_line_id = F.expr("min(struct(block_start, line_id)).line_id AS header_id")
    header_ids = materialize_for_reuse(
        staged_df.filter("may_be_header").groupBy("file").agg(first_line_id)
    )
    data_lines = attach(staged_df, header_ids, ["file"]).filter("line_id != header_id")
    accepted_df = data_lines.filter("reason IS NULL")
    column_types = dict(
        zip(names, _infer_column_types(accepted_df, len(names)))
    ) | dict(types or {})
    columns = [
        f"{_cast_field_sql(column_types[name], f'field{i}')} AS {quoted(name)}"
        for i, name in enumerate(names)
    ]
    if order_as:
        accepted_df = _number_accepted_lines(data_lines)
        columns.append(f"row_no AS {quoted(order_as)}")
    rejected_df = data_lines.filter("reason IS NOT NULL").select(
        "file", "reason", "raw_line"
    )
    return CsvScan(accepted_df.selectExpr(*columns), rejected_df)


def _get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first ``raw_line`` per ``file``. Aggregating strings requires a sort, so lines are prefiltered."""

    def filter_header_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = pa.table(batch).group_by(
                ["file", "block_start"], use_threads=False
            )
            yield batch.filter(
                pc.is_in(
                    batch["line_id"],
                    blocks.aggregate([("line_id", "min")])["line_id_min"],
                )
            )

    first_line = F.expr("min_by(raw_line, struct(block_start, line_id)) AS raw_line")
    return (
        lines.mapInArrow(filter_header_candidates, lines.schema)
        .groupBy("file")
        .agg(first_line)
    )


def _number_accepted_lines(data_lines: DataFrame) -> DataFrame:
    """Return the accepted lines with a ``row_no`` column, sorting only per-chunk summaries.

    Line IDs are consecutive within a block, so a row's number is its line ID plus its chunk's offset, minus the
    number of rejected lines before it in that chunk.
    """
    chunk_keys = ["file", "block_start", "stretch_no"]
    lines = data_lines.selectExpr("*", f"line_id div {STRETCH_LINES} AS stretch_no")
    agg_exprs = exprs(
        "min(line_id) AS first_id",
        "count_if(reason IS NULL) AS n_accepted",
        "collect_list(if(reason IS NULL, NULL, line_id)) AS rejected_ids",
    )
    chunk_stats = materialize(lines.groupBy(*chunk_keys).agg(*agg_exprs))
    running_totals = Series.plan(chunk_stats, [], chunk_keys).scan(
        chunk_stats, {"n_so_far": running_sum("n_accepted")}
    )
    offsets = running_totals.selectExpr(
        *chunk_keys, "n_so_far - n_accepted + 1 - first_id AS shift", "rejected_ids"
    )
    row_no = F.expr("line_id + shift - size(filter(rejected_ids, id -> id < line_id))")
    return materialize_and_join(
        lines.filter("reason IS NULL"), offsets, chunk_keys
    ).withColumn("row_no", row_no)


def _layouts(headers: DataFrame) -> tuple[list[str], DataFrame]:
    """Return all column names and a DataFrame with the field count and column positions of each distinct header."""
    distinct_headers = headers.groupBy("raw_line").agg(F.min("file").alias("file"))
    parsed_headers = distinct_headers.selectExpr(
        "*", f"{split_fields('raw_line')} AS fields"
    )
    header_table = collect_as_arrow(
        parsed_headers, MAX_DIFFERENT_HEADERS, "The different headers"
    )
    names: dict[str, str] = {}
    header_positions: dict[str, dict[str, int]] = {}
    for header in header_table.sort_by("file").to_pylist():
        layout = header_positions[header["raw_line"]] = {}
        for position, field in enumerate(header["fields"] or ()):
            candidate_names = chain(
                [field or f"Unnamed: {position}"], (f"{field}.{n}" for n in count(1))
            )
            name = next(name for name in candidate_names if name.lower() not in layout)
            layout[name.lower()] = position
            names.setdefault(name.lower(), name)
    records = (
        (line, len(layout), [layout.get(key, -1) for key in names])
        for line, layout in header_positions.items()
    )
    layouts = create_local_df(
        headers.sparkSession,
        records,
        "raw_line string, n_fields int, places array<int>",
    )
    return list(names.values()), layouts


def _infer_column_types(accepted_df: DataFrame, n_columns: int) -> list[str]:
    fields = ", ".join(f"field{i}" for i in range(n_columns))
    types_by_position = dict(
        accepted_df.selectExpr(
            f"posexplode(cast(array({fields}) AS array<string>)) AS (place, field)"
        )
        .filter(f"NOT {is_missing('trim(field)')}")
        .selectExpr("place", f"{infer_sql_type('field')} AS kind")
        .distinct()
        .groupBy("place")
        .agg(F.collect_set("kind"))
        .collect()
    )

    def find_common_type(sql_types: list[str]) -> str:
        if set(sql_types) <= set(_NUMERIC):
            return max(sql_types, key=_NUMERIC.index)
        return sql_types[0] if len(sql_types) == 1 else "string"

    return [
        find_common_type(types_by_position.get(position, ["double"]))
        for position in range(n_columns)
    ]


def _cast_field_sql(kind: str, field: str) -> str:
    return _READERS[kind](field) if kind in _READERS else f"try_cast({field} AS {kind})"
