"""DuckDB SQL equivalents of the jobs in ``resampling`` that do not use random sampling."""

from volute.plans.features_sql import STANDARD_SCALE
from volute.plans.shared_sql import READINGS_CTES, per_sensor_sql

FAILURE_NEIGHBOURS = f"""
WITH failures AS MATERIALIZED (
    SELECT reading_id, [{per_sensor_sql("coalesce({s}, 0)")}, operational_hr] AS point
    FROM ({STANDARD_SCALE}) WHERE label = 1),
pairs AS (
    SELECT a.reading_id, b.reading_id AS neighbour_id, list_distance(a.point, b.point) AS distance
    FROM failures a JOIN failures b ON a.reading_id <> b.reading_id)
SELECT reading_id, (row_number() OVER (PARTITION BY reading_id ORDER BY distance, neighbour_id))::INT AS neighbour_no,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_no <= 3"""

STRATIFIED_FOLDS = f"""
WITH {READINGS_CTES}
SELECT reading_id, label, (ntile(3) OVER (PARTITION BY label ORDER BY ts, reading_id))::INT AS fold FROM timed"""

STAGE_ROW_COUNTS = f"""
WITH {READINGS_CTES},
sizes AS (
    SELECT count(*) FILTER (label = 1) AS real_failures, count(*) FILTER (label = 0) AS others,
        CASE WHEN real_failures < 4 THEN real_failures ELSE greatest(real_failures, others // 10) END AS failures,
        failures + least(others, 2 * failures) AS balanced, (3 * balanced + 9) // 10 AS tested
    FROM timed)
SELECT 'raw' AS stage, count(*) AS n, count(*) FILTER (machine_status = 'BROKEN') AS n_failures FROM sensor_readings
UNION ALL SELECT 'distinct', count(*), count(*) FILTER (label = 1) FROM readings
UNION ALL SELECT 'cleaned', real_failures + others, real_failures FROM sizes
UNION ALL SELECT 'oversampled', failures + others, failures FROM sizes
UNION ALL SELECT 'undersampled', balanced, failures FROM sizes
UNION ALL SELECT 'train', balanced - tested, NULL FROM sizes
UNION ALL SELECT 'test', tested, NULL FROM sizes"""
