"""Runs of consecutive readings: status episodes, alarms and breakdowns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import elapsed_hours, elapsed_minutes
from volute.functions.sql import exprs
from volute.functions.values import failure_label, has_status, is_flagged
from volute.operators.history import timed
from volute.operators.series import (
    Series,
    following,
    next_present,
    previous,
    running_sum,
)
from volute.schema import NORMAL

# A breakdown begins at a failure that does not follow another. Scan with ONSET_LAG_MEASURES, then evaluate IS_ONSET.
ONSET_LAG_MEASURES = {"previous_label": previous("label")}
IS_ONSET = "(label = 1 AND NOT previous_label <=> 1)"


def build_status_episodes(readings: DataFrame, series: Series) -> DataFrame:
    """Group each pump's consecutive same-status readings into numbered episodes, each lasting until the next starts."""
    is_episode_start = "before IS NULL OR NOT before.machine_status <=> machine_status"
    numbered = series.scan(
        timed(readings).select("pump_id", "ts", "reading_id", "machine_status"),
        {"before": previous("struct(machine_status)"), "next_ts": following("ts")},
        {"episode_no": running_sum(f"int({is_episode_start})")},
        distinct=True,
    )
    return numbered.groupBy("pump_id", "episode_no", "machine_status").agg(
        *exprs(
            "min(ts) AS start_ts",
            "max(ts) AS end_ts",
            "count(*) AS n_readings",
            f"if(count(next_ts) = count(*), {elapsed_minutes('min(ts)', 'max(next_ts)')}, NULL) AS duration_minutes",
        )
    )


def alarms(predictions: DataFrame) -> DataFrame:
    """Merge the consecutive flagged predictions of each model and pump into alarms, and count the failures in each.

    The running count of unflagged predictions is constant within an alarm, so it is used as the grouping key.
    """
    series = Series.plan(predictions, ["model_name", "pump_id"], ["ts", "reading_id"])
    flagged = is_flagged("score")
    measures = {
        "n_quiet": running_sum(f"int(NOT {flagged})"),
        "flagged_before": previous(flagged),
    }
    return (
        series.scan(predictions, measures)
        .filter(flagged)
        .groupBy(*series.keys, "n_quiet")
        .agg(
            *exprs(
                "max(if(flagged_before, NULL, reading_id)) AS first_reading_id",
                "min(ts) AS start_ts",
                "max(ts) AS end_ts",
                "count(*) AS n_readings",
                "max(score) AS peak_score",
                "sum(label) AS n_failures",
                "sum(label) = 0 AS is_false_alarm",
            )
        )
        .drop("n_quiet")
    )


def onsets(readings: DataFrame, series: Series) -> DataFrame:
    """Return the first reading of each breakdown."""
    labels = timed(readings).selectExpr(
        "reading_id", "pump_id", "ts", f"{failure_label()} AS label"
    )
    return (
        series.scan(labels, ONSET_LAG_MEASURES, distinct=True)
        .filter(IS_ONSET)
        .select("reading_id", "pump_id", "ts")
    )


def compute_reliability(readings: DataFrame, series: Series) -> DataFrame:
    """Compute each pump's operating hours, breakdown count, mean time between breakdowns and mean time to recovery."""
    statuses = timed(readings).selectExpr(
        "reading_id",
        "pump_id",
        "ts",
        f"{failure_label()} AS label",
        f"if({has_status(NORMAL)}, ts, NULL) AS normal_ts",
    )
    onset_ts = f"if({IS_ONSET}, ts, NULL)"
    scanned = series.scan(
        statuses,
        {**ONSET_LAG_MEASURES, "normal_ts": next_present("normal_ts")},
        {"previous_onset_ts": previous(onset_ts)},
        distinct=True,
    )
    recovery_hours = elapsed_hours("onset_ts", "normal_ts")
    return (
        scanned.withColumn("onset_ts", F.expr(onset_ts))
        .groupBy("pump_id")
        .agg(
            *exprs(
                f"{elapsed_hours('min(ts)', 'max(ts)')} AS operational_hr",
                "count(onset_ts) AS n_breakdowns",
                f"avg({elapsed_hours('previous_onset_ts', 'onset_ts')}) AS mean_hours_between",
                f"count({recovery_hours}) AS n_recovered",
                f"avg({recovery_hours}) AS mean_hours_to_normal",
            )
        )
    )
