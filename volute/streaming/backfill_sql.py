"""DuckDB SQL equivalents of the ``backfill`` jobs, computing their final tables from the full dataset."""

from volute.plans.exports_sql import EXPORTS_CTES
from volute.plans.scoring_sql import scoring_ctes
from volute.plans.shared_sql import (
    ALL_SENSORS,
    CONFUSION_COUNTS,
    PREDICTIONS_CTES,
    READINGS_CTES,
    per_sensor_sql,
    hours_between_sql,
    unpivot_sql,
    whole,
)

MERGE_LATE_READINGS = f"""
WITH {READINGS_CTES} SELECT reading_id, pump_id, ts, {ALL_SENSORS}, operational_hr, label FROM filled"""

UPSERT_PREDICTIONS = (
    f"WITH {PREDICTIONS_CTES} SELECT *, (score > 0.5)::INT AS broken_pred FROM entries"
)

STREAM_CSV_INGEST = f"""
WITH {EXPORTS_CTES}
SELECT pump_id, ts::DATE AS reading_date, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
    {per_sensor_sql("count({s})", " + ")} AS n_values, count(*) FILTER (machine_status = 'BROKEN') AS n_failures,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM accepted GROUP BY ALL"""

_LIVE_FILL = """CASE WHEN is_late THEN {s}
    ELSE last_value({s} IGNORE NULLS) OVER (PARTITION BY pump_id, is_late ORDER BY received_at, reading_id)
    END AS {s}"""

_LIVE = f"""{READINGS_CTES},
arrivals AS (
    SELECT *, ts < max(ts) OVER so_far AS is_late, {hours_between_sql("min(ts) OVER so_far", "ts")} AS operational_hr
    FROM timed WINDOW so_far AS (PARTITION BY pump_id ORDER BY received_at, reading_id)),
live AS (SELECT reading_id, pump_id, ts, is_late, {per_sensor_sql(_LIVE_FILL)}, operational_hr FROM arrivals)"""

STREAM_FORWARD_FILL = f"WITH {_LIVE} SELECT * EXCLUDE (operational_hr) FROM live"

STREAM_SCORE_READINGS = f"""
WITH RECURSIVE {_LIVE}, {scoring_ctes("live")}
SELECT reading_id, pump_id, ts, operational_hr, probability, broken_pred FROM scored"""

STREAM_LATEST_VALUES = f"""
WITH {READINGS_CTES}
SELECT pump_id, sensor, value, reading_id, ts, {whole(1, "ts", "pump_ts")} AS stale_seconds
FROM {unpivot_sql("timed", "pump_id, reading_id, ts, max(ts) OVER (PARTITION BY pump_id) AS pump_ts")}
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pump_id, sensor ORDER BY ts DESC, reading_id DESC) = 1"""

STREAM_FAILURE_ALERTS = f"""
WITH {READINGS_CTES},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY pump_id ORDER BY ts) + INTERVAL 10 MINUTE AS after_pause
    FROM timed WHERE label = 1),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pump_id ORDER BY ts) AS alert_no FROM marked)
SELECT pump_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, min(received_at) AS first_received_at
FROM numbered GROUP BY pump_id, alert_no"""

STREAM_HOURLY_HEALTH = f"""
WITH {READINGS_CTES}
SELECT pump_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings, count(*) FILTER (label = 1) AS n_broken,
    count(*) FILTER (machine_status = 'RECOVERING') AS n_recovering,
    {per_sensor_sql("count(*) - count({s})", " + ")} AS n_missing,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late
FROM timed GROUP BY ALL"""

STREAM_CONFUSION_COUNTS = f"""
WITH {PREDICTIONS_CTES}
SELECT model_name, ts::DATE AS reading_date, {CONFUSION_COUNTS} FROM judged WHERE ts IS NOT NULL GROUP BY ALL"""
