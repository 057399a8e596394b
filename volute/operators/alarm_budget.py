"""Compute a model's alarm counts at every possible threshold in one pass, and select a threshold from them.

An alarm is a run of consecutive flagged readings, so the alarm count is the number of flagged readings minus the
number of adjacent flagged pairs. Likewise, the count of alarms containing a failure is the number of flagged failures
minus the pairs of consecutive failures with only flagged readings between them. Each term applies once the threshold
drops below a given probability, its *level*. A cumulative sum by descending level therefore gives the exact counts
at every threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.metrics import metrics
from volute.functions.sql import exprs
from volute.functions.values import is_flagged
from volute.operators.lookups import attach, create_local_df, materialize_for_reuse
from volute.operators.series import Series, previous, running_sum
from volute.sources.folders import materialize

THRESHOLD_SCHEMA = """model_id long, threshold double, n_alarms long, n_false_alarms long, tp long, fp long, fn long,
    recall double, n_false_at_half long"""

_DELTA_COLUMNS = ("alarms", "false_alarms", "failures", "others")


def compute_alarm_deltas(scored_df: DataFrame, model_ids: Sequence[int]) -> DataFrame:
    """Return the change in each count as the threshold drops below each ``level``, per ``model_id``.

    Level 0 is always included. ``scored_df`` must be a materialized table of deduplicated readings with ``label`` and
    the models' ``probabilities``.
    """
    measures = {
        "earlier": previous("probabilities"),
        "failure_no": running_sum("label"),
    }
    ordered_df = materialize(
        Series.plan(scored_df, ["pump_id"], ["ts", "reading_id"]).scan(
            scored_df, measures
        )
    )
    exploded_df = ordered_df.selectExpr(
        "*", "posexplode(probabilities) AS (place, probability)"
    )
    reading_deltas = exploded_df.selectExpr(
        "place",
        f"""stack(2, probability, 1, 1 - label, label, 1 - label,
                     if(earlier IS NULL, NULL, least(probability, get(earlier, place))), -1, -1, 0, 0)
            AS (level, {", ".join(_DELTA_COLUMNS)})""",
    )
    failure_pair_deltas = (
        exploded_df.selectExpr(
            "*", "explode(sequence(failure_no - label, failure_no)) AS stretch_no"
        )
        .groupBy("place", "pump_id", "stretch_no")
        .agg(*exprs("min(probability) AS level", "sum(label) AS n_ends"))
        .filter("n_ends = 2")
        .selectExpr("place", "level", "1 AS false_alarms")
    )
    model_lookup = create_local_df(
        scored_df.sparkSession, enumerate(model_ids), "place int, model_id long"
    )
    deltas = reading_deltas.filter("level IS NOT NULL")
    for extra_deltas in (
        failure_pair_deltas,
        model_lookup.selectExpr("place", "0D AS level"),
    ):
        deltas = deltas.unionByName(extra_deltas, allowMissingColumns=True)
    sums = deltas.groupBy("place", "level").agg(
        *exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in _DELTA_COLUMNS))
    )
    return materialize(attach(sums, model_lookup, ["place"]).drop("place"))


def find_thresholds_within_budget(
    deltas: DataFrame, max_false_alarms: int
) -> DataFrame:
    """Return each model's lowest ``threshold`` within the false alarm budget, with the counts at that threshold.

    Every higher threshold must also be within the budget.
    """
    keyed_df = deltas.withColumn("falling_level", F.expr("-level"))
    series = Series.plan(keyed_df, ["model_id"], ["falling_level"])
    # The running sum at a level is the count at the next lower threshold, so the level itself is still within budget.
    thresholds = (
        series.scan(keyed_df, {"n_below": running_sum("false_alarms")})
        .groupBy("model_id")
        .agg(F.expr(f"max(if(n_below > {max_false_alarms}, level, 0D)) AS threshold"))
    )
    return (
        attach(deltas, materialize_for_reuse(thresholds), ["model_id"])
        .groupBy("model_id", "threshold")
        .agg(
            *exprs(
                "sum(if(level > threshold, alarms, 0)) AS n_alarms",
                "sum(if(level > threshold, false_alarms, 0)) AS n_false_alarms",
                "sum(if(level > threshold, failures, 0)) AS tp",
                "sum(if(level > threshold, others, 0)) AS fp",
                "sum(if(level > threshold, 0, failures)) AS fn",
                f"sum(if({is_flagged('level')}, false_alarms, 0)) AS n_false_at_half",
            )
        )
        .selectExpr("* EXCEPT (n_false_at_half)", *metrics("recall"), "n_false_at_half")
    )
