"""DuckDB SQL equivalents of the jobs in ``quality``."""

from volute.plans.shared_sql import ALL_SENSORS, READINGS_CTES, unpivot_sql, whole

NULL_PROFILE = f"""
WITH {READINGS_CTES},
counts AS (SELECT count(*) AS n_rows, count(COLUMNS('^(ts|sensor_.*|machine_status)$')) FROM readings)
SELECT column_name, n_rows, n_rows - n_present AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct,
    2 * n_null > n_rows AS is_sparse
FROM counts UNPIVOT (n_present FOR column_name IN (ts, {ALL_SENSORS}, machine_status))"""

READING_QUALITY_AUDIT = f"""
WITH {READINGS_CTES},
deliveries AS (SELECT pump_id, count(*) AS n_rows FROM sensor_readings GROUP BY pump_id)
SELECT pump_id, n_rows, count(*) AS n_readings, count(*) - count(ts) AS n_no_ts,
    count(ts) - count(DISTINCT ts) AS n_same_time,
    count(*) - count(*) FILTER (machine_status IN ('NORMAL', 'RECOVERING', 'BROKEN')) AS n_unknown_status,
    count(*) FILTER (coalesce({ALL_SENSORS}) IS NULL) AS n_blank,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late,
    pump_id IN (SELECT pump_id FROM pumps) AS registered
FROM readings JOIN deliveries USING (pump_id) GROUP BY pump_id, n_rows"""

_CELLS_CTE = f"""
cells AS (
    SELECT *, row_number() OVER so_far AS seq_no, count(*) OVER (PARTITION BY pump_id, sensor) AS n,
        max(ts) FILTER (value IS NOT NULL) OVER so_far AS seen_at,
        last_value(value IGNORE NULLS) OVER so_far AS carried
    FROM {unpivot_sql("timed", "pump_id, ts, reading_id")}
    WINDOW so_far AS (PARTITION BY pump_id, sensor ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING))"""

FILL_AUDIT = f"""
WITH {READINGS_CTES}, {_CELLS_CTE}
SELECT pump_id, sensor, count(value) AS n_present, count(carried) - count(value) AS n_filled,
    count(*) - count(carried) AS n_unfilled, max({whole(1, "seen_at", "ts")}) FILTER (value IS NULL) AS max_age_seconds,
    2 * count(value) < count(*) AS is_sparse
FROM cells GROUP BY pump_id, sensor"""

SENSOR_OUTAGES = f"""
WITH {READINGS_CTES}, {_CELLS_CTE},
gaps AS (
    SELECT *, seq_no - row_number() OVER (PARTITION BY pump_id, sensor ORDER BY seq_no) AS outage
    FROM cells WHERE value IS NULL)
SELECT pump_id, sensor, arg_min(reading_id, seq_no) AS first_reading_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_readings, any_value(carried) AS carried_value, max(seq_no) = max(n) AS is_open
FROM gaps GROUP BY pump_id, sensor, outage HAVING count(*) >= 10"""
