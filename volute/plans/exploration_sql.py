"""DuckDB reference queries for the jobs in ``exploration``."""

from volute.plans.shared_sql import READINGS_CTES, unpivot_sql

# points: one row per cleaned reading and retained sensor.
POINTS_CTES = f"""{READINGS_CTES},
points AS (SELECT * FROM {unpivot_sql("filled", "reading_id, pump_id, ts, seq_no, label")} JOIN kept USING (sensor))"""

SENSOR_HISTOGRAMS = f"""
WITH {POINTS_CTES},
ranges AS (SELECT sensor, min(value) AS low, max(value) AS high FROM points GROUP BY sensor),
binned AS (
    SELECT sensor, value,
        CASE WHEN low = high THEN 0 ELSE least(floor(50 * (value - low) / (high - low)), 49) END::INT AS bin
    FROM points JOIN ranges USING (sensor) WHERE value IS NOT NULL),
bins AS (SELECT *, unnest(range(CASE WHEN low = high THEN 1 ELSE 50 END))::INT AS bin FROM ranges)
SELECT sensor, bin, low + bin * (high - low) / 50 AS lo, low + (bin + 1) * (high - low) / 50 AS hi, count(value) AS n
FROM bins LEFT JOIN binned USING (sensor, bin) GROUP BY sensor, bin, low, high"""

FAILURE_OVERLAY = f"""
WITH {POINTS_CTES} SELECT sensor, reading_id, pump_id, ts, value, label = 1 AS is_failure FROM points"""

HOURLY_PLOT_SERIES = f"""
WITH {POINTS_CTES}
SELECT pump_id, sensor, date_trunc('hour', ts) AS hour_start, count(*) AS n,
    first(value ORDER BY seq_no) AS start_value, last(value ORDER BY seq_no) AS end_value,
    min(value) AS min_value, max(value) AS max_value, count(*) FILTER (label = 1) AS n_failures,
    first(value ORDER BY seq_no) FILTER (label = 1) AS failure_value
FROM points WHERE value IS NOT NULL GROUP BY ALL"""

SENSOR_SUMMARY_BY_STATUS = f"""
WITH {READINGS_CTES}
SELECT CASE WHEN machine_status IN ('NORMAL', 'RECOVERING', 'BROKEN') THEN machine_status ELSE 'OTHER' END
        AS status_group,
    sensor, count(value) AS n_present, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("readings", "machine_status")} GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH {POINTS_CTES},
cells AS (
    SELECT reading_id, sensor AS name, value FROM points
    UNION ALL SELECT reading_id, 'operational_hr', operational_hr FROM filled
    UNION ALL SELECT reading_id, 'label', label FROM filled),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b ON a.reading_id = b.reading_id AND a.name < b.name)
SELECT column_a, column_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""
