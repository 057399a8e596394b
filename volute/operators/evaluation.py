"""Model evaluation metrics, computed per group.

Most operators take *predictions*, with a ``score`` and a ``label`` per row. The ranking metrics take *score counts*,
with ``n_failures`` and ``n_others`` per group and distinct score, so that tied scores share one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.metrics import CONFUSION_COUNTS, confusion_counts, metrics
from volute.functions.sql import exprs
from volute.functions.values import is_flagged
from volute.operators.lookups import attach, materialize_for_reuse
from volute.operators.series import Series, running_sum, total
from volute.sources.folders import materialize

_CLASS_COUNTS = ("sum(label) AS n_failures", "sum(1 - label) AS n_others")
_N_PAIRS = "(double(sum(n_failures)) * sum(n_others))"
_ROC_AUC = f"try_divide(sum(n_others * (failures_so_far - n_failures / 2)), {_N_PAIRS}) AS roc_auc"
_CUMULATIVE_COUNTS = {
    "failures_so_far": running_sum("n_failures"),
    "others_so_far": running_sum("n_others"),
}


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four confusion counts and all metrics derived from them in one pass."""
    counts = predictions.groupBy(*by).agg(
        *exprs(*confusion_counts(is_flagged("score")))
    )
    return counts.selectExpr("*", *metrics())


def to_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, keyed by ``actual`` and ``predicted`` class."""
    cells = ", ".join(
        f"{i // 2}, {i % 2}, {name}" for i, name in enumerate(CONFUSION_COUNTS)
    )
    return counts.selectExpr(*by, f"stack(4, {cells}) AS (actual, predicted, n)")


def count_labels_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count failures and non-failures per distinct score, materialized because ranking needs multiple passes."""
    return materialize(predictions.groupBy(*by, "score").agg(*exprs(*_CLASS_COUNTS)))


def _scan_by_descending_score(
    score_counts: DataFrame, by: Sequence[str], measures: dict, bounded: bool = False
) -> DataFrame:
    score_counts = score_counts.withColumn("falling_score", F.expr("-score"))
    series = (
        Series(by, ["falling_score"])
        if bounded
        else Series.plan(score_counts, by, ["falling_score"])
    )
    return series.scan(score_counts, measures)


def ranking_metrics(
    score_counts: DataFrame, by: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Compute row counts, confusion counts and the exact ROC AUC and average precision.

    Pass ``bounded`` if each group has few distinct scores by construction, to skip the check for oversized groups.
    """
    precision = "failures_so_far / (failures_so_far + others_so_far)"
    return (
        _scan_by_descending_score(score_counts, by, _CUMULATIVE_COUNTS, bounded)
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(n_failures + n_others) AS n",
                "sum(n_failures) AS n_failures",
                *confusion_counts(is_flagged("score"), "n_failures", "n_others"),
                _ROC_AUC,
                f"try_divide(sum(n_failures * ({precision})), sum(n_failures)) AS average_precision",
            )
        )
    )


def threshold_curve(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate each score as an inclusive threshold. ``is_best`` marks the highest threshold with the best F1."""
    measures = {
        **_CUMULATIVE_COUNTS,
        "all_failures": total("n_failures"),
        "all_others": total("n_others"),
    }
    counts = _scan_by_descending_score(score_counts, by, measures).selectExpr(
        *by,
        "score AS threshold",
        "failures_so_far AS tp",
        "others_so_far AS fp",
        "all_failures - failures_so_far AS fn",
        "all_others - others_so_far AS tn",
    )
    curve = materialize(
        counts.selectExpr(
            *by,
            "threshold",
            "tp",
            "fp",
            *metrics("precision", "recall", "false_positive_rate", "f1"),
        )
    )
    best_thresholds = materialize_for_reuse(
        curve.groupBy(*by).agg(F.expr("max(struct(f1, threshold)).threshold AS best"))
    )
    return (
        attach(curve, best_thresholds, by)
        .withColumn("is_best", F.expr("threshold = best"))
        .drop("best")
    )


def approx_roc_auc(
    predictions: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Compute exact counts and approximate the ROC AUC to within ``tolerance`` from a score histogram.

    Only failure/non-failure pairs in the same bin can be misranked, so the histogram also gives an error bound.
    Groups whose bound exceeds the tolerance fall back to the exact computation.
    """
    histogram = predictions.groupBy(*by, F.expr(f"floor(score * {bins}) AS bin")).agg(
        *exprs(*_CLASS_COUNTS, "min(score) < max(score) AS is_mixed")
    )
    exceeds_tolerance = f"sum(if(is_mixed, double(n_failures) * n_others, 0)) / 2 > {tolerance} * {_N_PAIRS} AS in_doubt"
    estimates = materialize_for_reuse(
        _scan_by_descending_score(
            histogram.withColumnRenamed("bin", "score"),
            by,
            _CUMULATIVE_COUNTS,
            bounded=True,
        )
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(n_failures + n_others) AS n",
                "sum(n_failures) AS n_failures",
                _ROC_AUC,
                exceeds_tolerance,
            )
        )
    )
    within_tolerance = estimates.filter("NOT in_doubt").drop("in_doubt")
    fallback_groups = estimates.filter("in_doubt")
    if fallback_groups.isEmpty():
        return within_tolerance
    exact = ranking_metrics(
        count_labels_by_score(
            attach(predictions, fallback_groups.select(*by, "in_doubt"), by), by
        ),
        by,
    )
    return within_tolerance.unionByName(exact.select(*within_tolerance.columns))


def calibration_curve(
    predictions: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed failure rate per equal-width score bin, including empty bins."""
    bin_stats = predictions.groupBy(
        *by, F.expr(f"int(least(floor({bins} * score), {bins - 1})) AS bin")
    ).agg(
        F.expr(
            "struct(count(*) AS n, sum(label) AS n_failures, avg(score) AS mean_score) AS cell"
        )
    )
    return (
        bin_stats.groupBy(*by)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, cell))) AS cells"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *by,
            "bin",
            "coalesce(cells[bin].n, 0) AS n",
            "coalesce(cells[bin].n_failures, 0) AS n_failures",
            "cells[bin].mean_score AS mean_score",
            "cells[bin].n_failures / cells[bin].n AS failure_rate",
        )
    )


def by_site_and_type(predictions: DataFrame, pumps: DataFrame) -> DataFrame:
    """Compute each model's counts and F1 by site and pump type, with subtotals for each and a grand total."""
    pump_counts = predictions.groupBy("model_name", "pump_id").agg(
        *exprs(*confusion_counts(is_flagged("score")))
    )
    grain = "CASE grouping_id() WHEN 0 THEN 'site_type' WHEN 1 THEN 'site' WHEN 2 THEN 'type' ELSE 'total' END"
    grouping_sets = [
        ["model_name", *columns]
        for columns in (["site", "pump_type"], ["site"], ["pump_type"], [])
    ]
    return (
        pump_counts.join(
            pumps.select("pump_id", "site", "pump_type"), "pump_id", "left"
        )
        .fillna("unknown", ["site", "pump_type"])
        .groupingSets(grouping_sets, "model_name", "site", "pump_type")
        .agg(
            *exprs(
                f"{grain} AS grain",
                *(f"sum({name}) AS {name}" for name in CONFUSION_COUNTS),
            )
        )
        .fillna("ALL", ["site", "pump_type"])
        .selectExpr(
            "model_name",
            "grain",
            "site",
            "pump_type",
            "tn + fp + fn + tp AS n",
            "tp",
            "fp",
            "fn",
            *metrics("f1"),
        )
    )


def model_agreement(predictions: DataFrame) -> DataFrame:
    """For each model pair, count agreements on readings both scored, and how often each is correct when they differ.

    Readings are pre-aggregated by prediction pattern, so models are paired per pattern rather than per reading.
    """
    pattern_counts = (
        predictions.groupBy("reading_id", "label")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(model_name, broken_pred))) AS verdicts"
            )
        )
        .filter("size(verdicts) > 1")
        .groupBy("label", "verdicts")
        .agg(F.expr("count(*) AS n"))
    )
    conditions = {
        "n_shared": "true",
        "n_both": "a.broken_pred = 1 AND b.broken_pred = 1",
        "n_only_a": "a.broken_pred = 1 AND b.broken_pred = 0",
        "n_only_b": "a.broken_pred = 0 AND b.broken_pred = 1",
        "n_neither": "a.broken_pred = 0 AND b.broken_pred = 0",
        "n_a_better": "a.broken_pred = label AND b.broken_pred <> label",
        "n_b_better": "a.broken_pred <> label AND b.broken_pred = label",
    }
    return (
        pattern_counts.selectExpr("*", "posexplode(verdicts) AS (place, a)")
        .selectExpr(
            "label",
            "n",
            "a",
            "explode(slice(verdicts, place + 2, size(verdicts))) AS b",
        )
        .groupBy(*exprs("a.model_name AS model_a", "b.model_name AS model_b"))
        .agg(
            *exprs(
                *(
                    f"sum(if({condition}, n, 0)) AS {name}"
                    for name, condition in conditions.items()
                )
            )
        )
    )
