"""DuckDB SQL equivalents of the jobs in ``features``."""

from volute.plans.shared_sql import ALL_SENSORS, READINGS_CTES, per_sensor_sql

_STANDARDISED = """CASE WHEN count({s}) OVER () = 0 THEN NULL WHEN min({s}) OVER () = max({s}) OVER () THEN 0
    ELSE coalesce(({s} - avg({s}) OVER ()) / stddev_pop({s}) OVER (), 0) END AS {s}"""

BUILD_FEATURE_TABLE = f"WITH {READINGS_CTES} SELECT reading_id, pump_id, {ALL_SENSORS}, operational_hr, label FROM cleaned"

STATUS_ONE_HOT = f"""
WITH {READINGS_CTES},
categories AS (
    SELECT machine_status AS category, (row_number() OVER (ORDER BY machine_status) - 1)::INT AS column_no
    FROM readings WHERE machine_status IS NOT NULL GROUP BY machine_status)
SELECT reading_id, column_no, 'machine_status_' || category AS column_name,
    coalesce(machine_status = category, false)::INT AS indicator
FROM readings, categories"""

STANDARD_SCALE = f"""
WITH {READINGS_CTES}
SELECT reading_id, {per_sensor_sql(_STANDARDISED)}, {_STANDARDISED.format(s="operational_hr")}, label FROM cleaned"""
