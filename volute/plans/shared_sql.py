"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define a simple reference query for each job, over views named after the input tables. The queries use
full-partition windows and pairwise joins, so they are an independent check on the sliced, incremental Spark jobs.
"""

from volute.schema import SENSORS


def per_sensor_sql(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each sensor, replacing ``{s}`` with the sensor name, and join the results."""
    return separator.join(template.format(s=sensor) for sensor in SENSORS)


def unpivot_sql(table: str, id_cols: str) -> str:
    """Build a subquery that unpivots the sensor columns into ``sensor`` and ``value``, keeping ``id_cols``."""
    names = per_sensor_sql("'{s}'")
    values = per_sensor_sql("{s}")
    return f"(SELECT {id_cols}, unnest([{names}]) AS sensor, unnest([{values}]) AS value FROM {table})"


def whole(unit_seconds: int, start: str, end: str) -> str:
    """Return SQL for the number of complete ``unit_seconds`` intervals from ``start`` to a later ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) // {unit_seconds * 1_000_000})"


def hours_between_sql(start: str, end: str) -> str:
    """Return SQL for the hours from ``start`` to a later ``end``, truncated to whole minutes."""
    return f"({whole(60, start, end)} / 60)"


ALL_SENSORS = per_sensor_sql("{s}")
FORWARD_FILLS = per_sensor_sql("last_value({s} IGNORE NULLS) OVER so_far AS {s}")
RUNNING_WINDOW = (
    "so_far AS (PARTITION BY pump_id ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING)"
)
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND broken_pred = 0) AS tn, count(*) FILTER (label = 0 AND broken_pred = 1) AS fp,
    count(*) FILTER (label = 1 AND broken_pred = 0) AS fn, count(*) FILTER (label = 1 AND broken_pred = 1) AS tp"""

# readings: deduplicated, with non-finite values set to null. timed: readings with a timestamp.
# filled: forward-filled per pump. cleaned: filled, with sparse sensors set to null.
# onsets: the first reading of each breakdown.
READINGS_CTES = f"""
readings AS (
    SELECT DISTINCT reading_id, pump_id, ts, received_at, machine_status,
        {per_sensor_sql("CASE WHEN isfinite({s}) THEN {s} END AS {s}")},
        coalesce(machine_status = 'BROKEN', false)::INT AS label
    FROM sensor_readings),
timed AS (SELECT * FROM readings WHERE ts IS NOT NULL),
kept AS (SELECT sensor FROM {unpivot_sql("timed", "ts")} GROUP BY sensor HAVING 2 * count(value) >= count(*)),
filled AS (
    SELECT reading_id, pump_id, ts, machine_status, label, row_number() OVER so_far AS seq_no,
        {FORWARD_FILLS}, {hours_between_sql("min(ts) OVER so_far", "ts")} AS operational_hr
    FROM timed WINDOW {RUNNING_WINDOW}),
cleaned AS (
    SELECT * REPLACE ({per_sensor_sql("CASE WHEN list_contains(names, '{s}') THEN {s} END AS {s}")})
    FROM filled, (SELECT list(sensor) AS names FROM kept)),
onsets AS (
    SELECT reading_id, pump_id, ts FROM timed
    QUALIFY label = 1 AND lag(label, 1, 0) OVER (PARTITION BY pump_id ORDER BY ts, reading_id) = 0)"""

# entries: the latest log entry per model and reading. predictions: entries with a valid score.
# judged: predictions joined to their readings.
PREDICTIONS_CTES = f"""{READINGS_CTES},
entries AS (
    SELECT model_name, reading_id, prediction_id, scored_at,
        CASE WHEN isfinite(score) AND score BETWEEN 0 AND 1 THEN score END AS score
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY model_name, reading_id ORDER BY prediction_id DESC) = 1),
predictions AS (
    SELECT model_name, reading_id, score, (score > 0.5)::INT AS broken_pred FROM entries WHERE score IS NOT NULL),
judged AS (SELECT predictions.*, pump_id, ts, label FROM predictions JOIN readings USING (reading_id))"""
