"""Audit the gaps in sensor data that forward filling hides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import elapsed_seconds
from volute.functions.sql import exprs, unpivot_columns
from volute.operators.columns import MAX_NULL_PCT, missing_as_null, with_missing_bits
from volute.operators.history import timed
from volute.operators.series import (
    Measure,
    Series,
    following,
    last_present,
    position,
    running_max,
    running_sum,
)
from volute.schema import sensor_columns

# Maximum number of readings checked on each side to filter out short gaps. Longer gaps are still counted in full.
MAX_WINDOW_RADIUS = 8


def fill_audit(readings: DataFrame, series: Series) -> DataFrame:
    """Count present, filled and unfilled values per pump and sensor, and report the maximum age of a filled value."""
    sensors = sensor_columns(readings)
    last_seen_measures = {
        f"{sensor}_at": running_max(f"if({sensor} IS NULL, NULL, ts)")
        for sensor in sensors
    }
    scanned = series.scan(
        missing_as_null(timed(readings), sensors), last_seen_measures, distinct=True
    )
    unpivoted = scanned.selectExpr(
        "pump_id",
        "ts",
        unpivot_columns(
            "sensor",
            sensors,
            lambda name: {"present": f"{name} IS NOT NULL", "seen_at": f"{name}_at"},
        ),
    )
    return unpivoted.groupBy("pump_id", "sensor").agg(
        *exprs(
            "count_if(present) AS n_present",
            "count(seen_at) - count_if(present) AS n_filled",
            "count(*) - count(seen_at) AS n_unfilled",
            f"max(if(present, NULL, {elapsed_seconds('seen_at', 'ts')})) AS max_age_seconds",
            f"100 * (count(*) - count_if(present)) > {MAX_NULL_PCT} * count(*) AS is_sparse",
        )
    )


def _rolling_bitwise_and(mask: str, radius: int) -> Measure:
    """Keep the mask bits that stay set for ``radius`` rows on at least one side, or up to the slice boundary."""
    lag_sql, lead_sql = (
        " & ".join(
            [
                "{value}",
                *(
                    f"{window_fn}({{value}}, {i + 1}, -1L) OVER {{ordered}}"
                    for i in range(radius)
                ),
            ]
        )
        for window_fn in ("lag", "lead")
    )
    return Measure(
        mask,
        f"({lag_sql}) | ({lead_sql})",
        "count(*)",
        "{value}",
        merge="{own}",
        window_counts_rows=True,
    )


def find_outages(
    readings: DataFrame, series: Series, min_readings: int = 10
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive missing values per pump and sensor.

    A sensor's running non-null count is constant within an outage, so it is used as the grouping key. Each reading in
    an outage has at least half of the others on one side, so the many short gaps can be filtered out before grouping.
    """
    sensors = sensor_columns(readings)
    df, sensor_bits = with_missing_bits(
        missing_as_null(timed(readings), sensors), sensors
    )
    measures = {
        **{
            mask: _rolling_bitwise_and(mask, min(min_readings // 2, MAX_WINDOW_RADIUS))
            for mask, _ in sensor_bits.values()
        },
        **{
            f"{sensor}_seen": running_sum(f"int({sensor} IS NOT NULL)")
            for sensor in sensors
        },
        **{f"{sensor}_last": last_present(sensor) for sensor in sensors},
        "seq_no": position(),
        "next_id": following("reading_id"),
    }

    def build_outage_fields(sensor: str) -> dict[str, str]:
        is_outage_candidate = "getbit({}, {}) = 1".format(*sensor_bits[sensor])
        return {
            "lasting": is_outage_candidate,
            "outage_no": f"{sensor}_seen",
            "carried_value": f"{sensor}_last",
        }

    return (
        series.scan(df, measures, distinct=True)
        .selectExpr(
            "pump_id",
            "ts",
            "reading_id",
            "seq_no",
            "next_id",
            unpivot_columns("sensor", sensors, build_outage_fields),
        )
        .filter("lasting")
        .groupBy("pump_id", "sensor", "outage_no")
        .agg(
            *exprs(
                "min_by(reading_id, seq_no) AS first_reading_id",
                "min(ts) AS start_ts",
                "max(ts) AS end_ts",
                "count(*) AS n_readings",
                "max(carried_value) AS carried_value",
                "any(next_id IS NULL) AS is_open",
            )
        )
        .filter(F.col("n_readings") >= min_readings)
        .drop("outage_no")
    )
