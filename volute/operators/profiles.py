"""Descriptive statistics and plot data for sensor tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import is_late_arrival, hour_start, month_start
from volute.functions.sql import exprs, format_column_list, quoted, text
from volute.functions.values import count_missing, finite_or_null, is_known_status
from volute.operators.lookups import attach, create_local_df, materialize_for_reuse
from volute.schema import sensor_columns

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The quantile sketch has a relative rank error of at most 1/5000; the HyperLogLog sketch has a standard error of 0.6%.
QUANTILE_ACCURACY = 5_000
DISTINCT_SKETCH_BITS = 15


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to long format, with the column's index as ``place``. Grouping by index is faster than by name."""
    return df.selectExpr(
        *id_exprs,
        f"posexplode(cast(array({format_column_list(columns)}) AS array<double>)) AS (place, value)",
    )


def _column_name_sql(index_expr: str, columns: Sequence[str]) -> str:
    return f"get(cast(array({', '.join(map(text, columns))}) AS array<string>), {index_expr})"


def unpivot_sensors(readings: DataFrame, *id_exprs: str) -> DataFrame:
    """Unpivot to one row per reading and sensor, with ``sensor``, ``value`` and ``id_exprs``. Nulls are preserved."""
    sensors = sensor_columns(readings)
    return _unpivot_columns(readings, sensors, *id_exprs).selectExpr(
        f"{_column_name_sql('place', sensors)} AS sensor", "* EXCEPT (place)"
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 50,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Count each column's values in equal-width bins between its min and max; a constant column has one bin.

    ``ranges`` is an optional cheaper DataFrame with the same min and max, such as the readings before gap filling.
    """
    bounds = materialize_for_reuse(
        _unpivot_columns(df if ranges is None else ranges, columns)
        .filter(f"{finite_or_null('value')} IS NOT NULL")
        .groupBy("place")
        .agg(*exprs("min(value) AS least", "max(value) - min(value) AS span"))
    )
    bin_expr = f"if(span = 0, 0, int(least(floor({bins} * (value - least) / span), {bins - 1}))) AS bin"
    counts = (
        attach(
            _unpivot_columns(df, columns).filter(
                f"{finite_or_null('value')} IS NOT NULL"
            ),
            bounds,
            ["place"],
        )
        .groupBy("place", F.expr(bin_expr))
        .agg(F.expr("count(*) AS n"))
    )
    all_bins = bounds.withColumn(
        "bin", F.expr(f"explode(sequence(0, if(span = 0, 0, {bins - 1})))")
    )
    return all_bins.join(counts, ["place", "bin"], "left").selectExpr(
        f"{_column_name_sql('place', columns)} AS sensor",
        "bin",
        f"least + bin * span / {bins} AS lo",
        f"least + (bin + 1) * span / {bins} AS hi",
        "coalesce(n, 0) AS n",
    )


def summarise_by_status(readings: DataFrame) -> DataFrame:
    """Compute summary statistics per sensor and status, grouping all unknown statuses as ``OTHER``."""
    sensors = sensor_columns(readings)
    status_group_expr = (
        f"if({is_known_status()}, machine_status, 'OTHER') AS status_group"
    )
    deduplicated = readings.selectExpr(
        "reading_id", status_group_expr, *map(quoted, sensors)
    ).distinct()
    return (
        _unpivot_columns(deduplicated, sensors, "status_group")
        .withColumn("value", F.expr(finite_or_null("value")))
        .groupBy("status_group", "place")
        .agg(
            *exprs(
                "count(value) AS n_present",
                "count(*) - count(value) AS n_missing",
                "avg(value) AS mean_value",
                "if(min(value) = max(value), 0D, stddev_pop(value)) AS std_value",
                "min(value) AS min_value",
                "max(value) AS max_value",
            )
        )
        .selectExpr(
            "status_group",
            f"{_column_name_sql('place', sensors)} AS sensor",
            "* EXCEPT (status_group, place)",
        )
    )


def compute_monthly_moments(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute the count, mean and population standard deviation of each sensor's finite values per calendar month."""
    month_expr = f"{month_start('ts')} AS month_start"
    deduplicated = readings.selectExpr(
        "reading_id", month_expr, *map(quoted, sensors)
    ).distinct()
    return (
        _unpivot_columns(deduplicated, sensors, "month_start")
        .filter(f"{finite_or_null('value')} IS NOT NULL")
        .groupBy("month_start", "place")
        .agg(
            *exprs(
                "count(*) AS n",
                "avg(value) AS mean",
                "if(min(value) = max(value), 0D, stddev_pop(value)) AS std",
            )
        )
        .selectExpr(
            "month_start",
            f"{_column_name_sql('place', sensors)} AS sensor",
            "n",
            "mean",
            "std",
        )
    )


def compute_approx_profile(readings: DataFrame) -> DataFrame:
    """Compute each sensor's exact value count, approximate quantiles and approximate distinct count."""
    sensors = sensor_columns(readings)
    probabilities = ", ".join(map(str, QUANTILES.values()))
    sketches = (
        _unpivot_columns(
            readings.select("reading_id", *map(quoted, sensors)).distinct(), sensors
        )
        .filter(f"{finite_or_null('value')} IS NOT NULL")
        .groupBy("place")
        .agg(
            *exprs(
                "count(*) AS n",
                f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles",
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS})) AS n_distinct",
            )
        )
    )
    sensor_lookup = create_local_df(
        readings.sparkSession, enumerate(sensors), "place int, sensor string"
    )
    return sensor_lookup.join(sketches, "place", "left").selectExpr(
        "sensor",
        "coalesce(n, 0) AS n",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        "coalesce(n_distinct, 0) AS n_distinct",
    )


def compute_hourly_envelopes(history: DataFrame) -> DataFrame:
    """Compute the first, last, min and max values and the value at the first failure, per pump, sensor and hour.

    ``history`` must have ``label`` and ``seq_no``, each reading's position in its pump's series.
    """
    sensors = sensor_columns(history)
    hourly = history.withColumn("hour_start", F.expr(hour_start("ts")))
    return (
        _unpivot_columns(hourly, sensors, "pump_id", "hour_start", "seq_no", "label")
        .filter("value IS NOT NULL")
        .groupBy("pump_id", "place", "hour_start")
        .agg(
            *exprs(
                "count(*) AS n",
                "min_by(value, seq_no) AS start_value",
                "max_by(value, seq_no) AS end_value",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "sum(label) AS n_failures",
                "min_by(value, if(label = 1, seq_no, NULL)) AS failure_value",
            )
        )
        .selectExpr(
            "pump_id",
            f"{_column_name_sql('place', sensors)} AS sensor",
            "* EXCEPT (pump_id, place)",
        )
    )


def compute_feed_quality(readings: DataFrame) -> DataFrame:
    """Compute data quality metrics per pump.

    These cover duplicate rows, missing and duplicate timestamps, unknown statuses, and blank and late readings.
    """
    sensors = sensor_columns(readings)
    checks = {
        "n_unknown_status": f"NOT {is_known_status()}",
        "n_blank": f"{count_missing(sensors)} = {len(sensors)}",
        "n_late": is_late_arrival(),
    }
    per_reading = readings.groupBy(
        "pump_id",
        "ts",
        "reading_id",
        *exprs(*(f"{condition} AS {name}" for name, condition in checks.items())),
    ).agg(F.expr("count(*) AS n_rows"))
    per_timestamp = per_reading.groupBy("pump_id", "ts").agg(
        *exprs(
            "sum(n_rows) AS n_rows",
            "count(*) AS n_readings",
            *(f"count_if({name}) AS {name}" for name in checks),
        )
    )
    return per_timestamp.groupBy("pump_id").agg(
        *exprs(
            "sum(n_rows) AS n_rows",
            "sum(n_readings) AS n_readings",
            "sum(if(ts IS NULL, n_readings, 0)) AS n_no_ts",
            "sum(if(ts IS NULL, 0, n_readings - 1)) AS n_same_time",
            *(f"sum({name}) AS {name}" for name in checks),
        )
    )
