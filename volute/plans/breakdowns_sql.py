"""DuckDB reference queries for the jobs in ``breakdowns``."""

from volute.plans.exploration_sql import POINTS_CTES
from volute.plans.shared_sql import (
    PREDICTIONS_CTES,
    READINGS_CTES,
    hours_between_sql,
    whole,
)

STATUS_EPISODES = f"""
WITH {READINGS_CTES},
marked AS (
    SELECT *, seq_no - row_number() OVER (PARTITION BY pump_id, machine_status ORDER BY seq_no) AS run FROM filled),
runs AS (
    SELECT pump_id, machine_status, min(seq_no) AS first_no, min(ts) AS start_ts, max(ts) AS end_ts,
        count(*) AS n_readings
    FROM marked GROUP BY pump_id, machine_status, run)
SELECT pump_id, row_number() OVER in_order AS episode_no, machine_status, start_ts, end_ts, n_readings,
    {whole(60, "start_ts", "lead(start_ts) OVER in_order")} AS duration_minutes
FROM runs WINDOW in_order AS (PARTITION BY pump_id ORDER BY first_no)"""

PUMP_RELIABILITY = f"""
WITH {READINGS_CTES},
breakdowns AS (
    SELECT pump_id, ts, lag(ts) OVER (PARTITION BY pump_id ORDER BY ts, reading_id) AS previous_ts,
        (SELECT min(later.ts) FROM timed later
         WHERE later.pump_id = onsets.pump_id AND later.machine_status = 'NORMAL' AND later.ts >= onsets.ts
            AND (later.ts > onsets.ts OR later.reading_id > onsets.reading_id)) AS normal_ts
    FROM onsets),
spans AS (SELECT pump_id, {hours_between_sql("min(ts)", "max(ts)")} AS operational_hr FROM timed GROUP BY pump_id)
SELECT pump_id, pump_type, operational_hr, count(ts) AS n_breakdowns,
    avg({hours_between_sql("previous_ts", "ts")}) AS mean_hours_between, count(normal_ts) AS n_recovered,
    avg({hours_between_sql("ts", "normal_ts")}) AS mean_hours_to_normal
FROM spans LEFT JOIN breakdowns USING (pump_id) LEFT JOIN pumps USING (pump_id) GROUP BY ALL"""

SENSOR_PROFILE_AROUND_FAILURES = f"""
WITH {POINTS_CTES}
SELECT sensor, (5 * floor((epoch_us(points.ts) - epoch_us(onsets.ts)) / 300e6))::INT AS offset_minutes,
    count(*) AS n, count(DISTINCT onsets.reading_id) AS n_onsets, avg(value) AS mean_value
FROM onsets JOIN points ON points.pump_id = onsets.pump_id
    AND points.ts >= onsets.ts - INTERVAL 1 HOUR AND points.ts < onsets.ts + INTERVAL 1 HOUR
WHERE value IS NOT NULL GROUP BY ALL"""

FAILURE_LEAD_TIME = f"""
WITH {PREDICTIONS_CTES}
SELECT onsets.reading_id, onsets.pump_id, onsets.ts, count(score) AS n_scored,
    count(*) FILTER (broken_pred = 1) AS n_flagged,
    {whole(1, "min(judged.ts) FILTER (broken_pred = 1)", "onsets.ts")} AS lead_seconds
FROM onsets LEFT JOIN judged ON model_name = 'field_a' AND judged.pump_id = onsets.pump_id
    AND judged.ts >= onsets.ts - INTERVAL 1 HOUR AND judged.ts < onsets.ts
GROUP BY onsets.reading_id, onsets.pump_id, onsets.ts"""

ALARM_EPISODES = f"""
WITH {PREDICTIONS_CTES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, pump_id ORDER BY ts, reading_id)
        - row_number() OVER (PARTITION BY model_name, pump_id, broken_pred ORDER BY ts, reading_id) AS run
    FROM judged WHERE ts IS NOT NULL)
SELECT model_name, pump_id, first(reading_id ORDER BY ts, reading_id) AS first_reading_id, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS n_readings, max(score) AS peak_score, count(*) FILTER (label = 1) AS n_failures,
    n_failures = 0 AS is_false_alarm
FROM marked WHERE broken_pred = 1 GROUP BY model_name, pump_id, run"""
