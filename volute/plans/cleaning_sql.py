"""DuckDB reference queries for the jobs in ``cleaning``."""

from volute.plans.shared_sql import (
    ALL_SENSORS,
    FORWARD_FILLS,
    READINGS_CTES,
    per_sensor_sql,
    hours_between_sql,
)

CLEAN_SENSOR_HISTORY = f"""
WITH {READINGS_CTES} SELECT reading_id, pump_id, ts, seq_no, {ALL_SENSORS}, machine_status FROM cleaned"""

FAILURE_REPORT = f"""
WITH {READINGS_CTES}
SELECT reading_id, pump_id, ts, row_number() OVER (PARTITION BY pump_id ORDER BY seq_no) AS failure_no,
    operational_hr, {ALL_SENSORS}
FROM cleaned WHERE label = 1"""

FORWARD_FILL_SINGLE_SERIES = f"""
WITH {READINGS_CTES}
SELECT reading_id, ts, {FORWARD_FILLS}, {hours_between_sql("min(ts) OVER so_far", "ts")} AS operational_hr
FROM timed WINDOW so_far AS (ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING)"""

BACKWARD_FILL = f"""
WITH {READINGS_CTES}
SELECT reading_id, pump_id, ts, {per_sensor_sql("first_value({s} IGNORE NULLS) OVER from_here AS {s}")}
FROM timed
WINDOW from_here AS (PARTITION BY pump_id ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

SORT_BY_TIME = f"""
WITH {READINGS_CTES}
SELECT reading_id, pump_id, ts, machine_status, row_number() OVER (ORDER BY ts NULLS LAST, reading_id) AS row_no,
    CASE WHEN label = 1 THEN row_number() OVER (PARTITION BY label ORDER BY ts NULLS LAST, reading_id) END AS failure_no
FROM readings"""
