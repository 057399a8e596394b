"""Time-window aggregations around each failure onset.

A range join between onsets and nearby readings costs O(readings * onsets) on a busy pump. These operators instead
insert markers into the pump's timeline at each onset's window boundaries and read running totals at the markers,
which costs O(readings + onsets).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import elapsed_seconds
from volute.functions.sql import exprs, unpivot_columns
from volute.functions.values import predicted_label
from volute.operators.history import forward_fill, pump_series
from volute.operators.series import (
    Series,
    next_present,
    previous,
    running_max,
    running_sum,
)
from volute.schema import sensor_columns
from volute.sources.folders import materialize


def compute_lead_times(
    onsets: DataFrame, predictions: DataFrame, lookback_minutes: int = 60
) -> DataFrame:
    """Count the pump's scored and flagged readings before each onset, and compute the lead time of the first flag.

    The lookback window includes its start and excludes the onset timestamp. ``predictions`` must have ``pump_id``,
    ``ts`` and ``score``.
    """
    counts_by_ts = predictions.groupBy("pump_id", "ts").agg(
        *exprs("count(*) AS scored", f"sum({predicted_label('score')}) AS flagged")
    )
    markers = onsets.selectExpr(
        "reading_id", "pump_id", "ts", "explode(array(-1, 1)) AS side"
    ).selectExpr(
        "reading_id",
        "pump_id",
        "side",
        f"if(side < 0, ts - INTERVAL {lookback_minutes} MINUTE, ts) AS ts",
    )
    timeline = materialize(
        markers.unionByName(counts_by_ts, allowMissingColumns=True).withColumn(
            "is_reading", F.expr("side IS NULL")
        )
    )
    measures = {
        "scored": running_sum("coalesce(scored, 0)"),
        "flagged": running_sum("coalesce(flagged, 0)"),
        "next_flag_ts": next_present("if(flagged > 0, ts, NULL)"),
    }
    series = Series.plan(
        timeline, ["pump_id"], ["ts", "is_reading", "reading_id", "side"]
    )
    return (
        series.scan(timeline, measures)
        .filter("NOT is_reading")
        .groupBy("reading_id", "pump_id")
        .agg(
            *exprs(
                "max(ts) AS ts",
                "sum(side * scored) AS n_scored",
                "sum(side * flagged) AS n_flagged",
                f"if(sum(side * flagged) > 0, {elapsed_seconds('min(next_flag_ts)', 'max(ts)')}, NULL) AS lead_seconds",
            )
        )
    )


def compute_sensor_profile(
    readings: DataFrame, onsets: DataFrame, minutes: int = 60, step: int = 5
) -> DataFrame:
    """Average each forward-filled sensor per ``step``-minute window, from ``minutes`` before to after the onsets.

    The window boundaries split a pump's timeline into segments. All readings in a segment fall in the same windows,
    so each segment is aggregated once and weighted by the number of onsets whose window covers it at each offset.
    """
    sensors = sensor_columns(readings)
    n_windows = 2 * minutes // step
    boundaries = (
        onsets.selectExpr("pump_id", "ts", f"explode(sequence(0, {n_windows})) AS edge")
        .groupBy(
            "pump_id",
            F.expr(f"ts + make_dt_interval(0, 0, edge * {step} - {minutes}) AS ts"),
            "edge",
        )
        .agg(F.expr("count(*) AS n_onsets"))
    )
    # Sort a segment after the boundaries at its start: it belongs to the windows they open, not to those they close.
    segments = _aggregate_segments(readings, boundaries, step).withColumn(
        "edge", F.lit(n_windows + 1)
    )
    timeline = materialize(boundaries.unionByName(segments, allowMissingColumns=True))
    open_counts = {
        f"open_{i}": running_sum(
            f"CASE edge WHEN {i} THEN n_onsets WHEN {i + 1} THEN -n_onsets ELSE 0 END"
        )
        for i in range(n_windows)
    }
    last_seen_ts = {
        f"{sensor}_at": previous(f"if({sensor}_n > 0, ts, NULL)") for sensor in sensors
    }
    scanned_df = Series.plan(timeline, ["pump_id"], ["ts", "edge"]).scan(
        timeline, {**open_counts, **last_seen_ts}
    )

    def get_sensor_fields(sensor: str) -> dict[str, str]:
        return {
            "n": f"{sensor}_n",
            "total": f"{sensor}_total",
            "seen_at": f"{sensor}_at",
        }

    # Segment rows contribute their values to the open windows. Boundary rows contribute their onset count to the window
    # they close, provided the sensor had a value in that window.
    return (
        scanned_df.withColumn("window_start", F.expr(f"ts - INTERVAL {step} MINUTE"))
        .selectExpr(
            "*", f"posexplode(array({', '.join(open_counts)})) AS (window_no, weight)"
        )
        .filter("if(n_onsets IS NULL, weight > 0, edge = window_no + 1)")
        .selectExpr(
            "window_no",
            "weight",
            "n_onsets",
            "window_start",
            unpivot_columns("sensor", sensors, get_sensor_fields),
        )
        .groupBy("sensor", F.expr(f"window_no * {step} - {minutes} AS offset_minutes"))
        .agg(
            *exprs(
                "sum(weight * n) AS n",
                "sum(if(seen_at >= window_start, n_onsets, 0)) AS n_onsets",
                "try_divide(sum(weight * total), sum(weight * n)) AS mean_value",
            )
        )
        .filter("n > 0")
    )


def _aggregate_segments(
    readings: DataFrame, boundaries: DataFrame, step: int
) -> DataFrame:
    """Count and sum each forward-filled sensor per segment, using only the segment's first ``step`` minutes."""
    sensors = sensor_columns(readings)
    markers = boundaries.selectExpr("pump_id", "ts", "ts AS edge_ts").distinct()
    # Markers have a null reading_id, so they sort before readings with the same timestamp.
    timeline = readings.select("pump_id", "ts", "reading_id", *sensors).unionByName(
        markers, allowMissingColumns=True
    )
    return (
        forward_fill(timeline, pump_series(timeline), edge_ts=running_max("edge_ts"))
        .filter(f"reading_id IS NOT NULL AND ts - edge_ts < INTERVAL {step} MINUTE")
        .groupBy("pump_id", F.col("edge_ts").alias("ts"))
        .agg(
            *exprs(*(f"count({sensor}) AS {sensor}_n" for sensor in sensors)),
            *exprs(*(f"sum({sensor}) AS {sensor}_total" for sensor in sensors)),
        )
    )
