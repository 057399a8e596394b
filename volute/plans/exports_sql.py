"""DuckDB SQL equivalents of the jobs in ``exports``."""

from volute.plans.shared_sql import ALL_SENSORS, per_sensor_sql, hours_between_sql

_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null')"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_timestamp_sql(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND {field} >= '0001' THEN try_cast({field} AS TIMESTAMP) END"""


def _parse_number_sql(field: str) -> str:
    cast_expr = f"try_cast({field} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, ' *{_DECIMAL_PATTERN} *') AND isfinite({cast_expr}) THEN {cast_expr} END"


# `body` holds the data lines with their validation results. `accepted` holds the typed readings.
EXPORTS_CTES = f"""
split AS (
    SELECT *, CASE WHEN len(regexp_extract_all(raw_line, '"')) % 2 = 0 THEN [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(raw_line || ',', '((?:[^,"]|"[^"]*")*),', 1)] END AS fields
    FROM (SELECT DISTINCT * FROM export_lines)),
headers AS (SELECT file_id, raw_line AS header_line, fields AS names FROM split WHERE line_no = 1),
body AS (
    SELECT *, {_parse_timestamp_sql("fields[list_position(names, 'timestamp')]")} AS ts,
        fields[list_position(names, 'machine_status')] AS status,
        CASE WHEN raw_line = '' THEN 'empty' WHEN header_line IS NULL THEN 'no_header'
             WHEN coalesce(len(fields) <> len(names), true) THEN 'malformed'
             WHEN ts IS NULL THEN 'bad_time' ELSE 'accepted' END AS verdict
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1),
accepted AS (
    SELECT file_id, line_no, pump_id, ts, {per_sensor_sql(_parse_number_sql("fields[list_position(names, '{s}')]") + " AS {s}")},
        CASE WHEN status NOT IN {_NULL_TOKENS} THEN status END AS machine_status
    FROM body WHERE verdict = 'accepted')"""

INGEST_CSV_EXPORTS = f"WITH {EXPORTS_CTES} SELECT * FROM accepted"

_IS_KEPT = "2 * count({s}) OVER file >= count(*) OVER file"

CSV_FAILURE_REPORT = f"""
WITH {EXPORTS_CTES},
cleaned AS (
    SELECT file_id, line_no, pump_id, ts, machine_status, {hours_between_sql("min(ts) OVER file", "ts")} AS operational_hr,
        {per_sensor_sql(f"({_IS_KEPT})::INT", " + ")} AS n_sensors,
        {per_sensor_sql("CASE WHEN " + _IS_KEPT + " THEN last_value({s} IGNORE NULLS) OVER so_far END AS {s}")}
    FROM accepted WINDOW file AS (PARTITION BY file_id), so_far AS (PARTITION BY file_id ORDER BY ts, line_no))
SELECT file_id, line_no, pump_id, ts, row_number() OVER (PARTITION BY file_id ORDER BY ts, line_no) AS failure_no,
    operational_hr, n_sensors, {ALL_SENSORS}
FROM cleaned WHERE machine_status = 'BROKEN'"""

CSV_COLUMN_TYPES = f"""
WITH {EXPORTS_CTES},
named AS (SELECT file_id, unnest(range(len(names))) AS column_no, unnest(names) AS name FROM headers),
present AS (
    SELECT * FROM (
        SELECT file_id, unnest(range(len(fields))) AS column_no, unnest(fields) AS field
        FROM body WHERE verdict IN ('bad_time', 'accepted') AND raw_line <> header_line)
    WHERE field NOT IN {_NULL_TOKENS})
SELECT file_id, column_no::INT AS column_no,
    CASE WHEN name = '' THEN 'Unnamed: ' || column_no ELSE name END AS column_name,
    column_name ILIKE '%unnamed%' AS dropped, count(field) AS n_present,
    CASE WHEN count(field) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
         WHEN bool_and(regexp_full_match(field, '{_DECIMAL_PATTERN}') OR field IN ('inf', '-inf')) THEN 'double'
         WHEN bool_and({_parse_timestamp_sql("field")} IS NOT NULL) THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM named LEFT JOIN present USING (file_id, column_no) GROUP BY file_id, column_no, name"""

CSV_FILE_AUDIT = f"""
WITH {EXPORTS_CTES},
stepped AS (SELECT *, lag(ts) OVER (PARTITION BY file_id, verdict ORDER BY line_no) AS previous_ts FROM body)
SELECT file_id, count(line_no) AS n_lines, count(*) FILTER (verdict = 'empty') AS n_empty,
    count(*) FILTER (verdict = 'no_header') AS n_no_header, count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict = 'bad_time') AS n_bad_time, count(*) FILTER (verdict = 'accepted') AS n_accepted,
    min(ts) FILTER (verdict = 'accepted') AS first_ts, max(ts) FILTER (verdict = 'accepted') AS last_ts,
    count(*) FILTER (verdict = 'accepted' AND ts < previous_ts) AS n_backward
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN stepped USING (file_id) GROUP BY file_id"""
