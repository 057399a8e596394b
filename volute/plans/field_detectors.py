"""Jobs that evaluate deployed detectors using their logged scores.

A detector's prediction for a reading is its latest log entry. If scoring failed for that entry, there is no prediction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.clock import month_start
from volute.operators import evaluation, predictions
from volute.operators.history import timed, drop_sparse_sensor_columns
from volute.operators.lookups import attach, materialize_for_reuse
from volute.schema import all_sensor_exprs
from volute.session import run_concurrently
from volute.sources.folders import materialize
from volute.sources.tables import load_table

MAIN_DETECTOR = "field_a"

_PER_MODEL = ("model_name",)


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_log = load_table(spark, data_dir, "prediction_log")
    readings = load_table(spark, data_dir, "sensor_readings")
    return predictions.get_labelled_predictions(prediction_log, readings)


def join_predictions(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_DETECTOR
) -> DataFrame:
    """Left-join one detector's predictions onto each timestamped reading's label and operating hours.

    ``score`` and ``broken_pred`` are null for readings without a prediction.
    """
    labels = predictions.get_labels_with_hours(
        load_table(spark, data_dir, "sensor_readings")
    )
    scored = predictions.join_predictions(
        labels, load_table(spark, data_dir, "prediction_log"), model_name
    )
    return scored.select(
        "reading_id", "pump_id", "ts", "operational_hr", "label", "score", "broken_pred"
    )


def actual_or_predicted(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_DETECTOR
) -> DataFrame:
    """Return the readings that are actual failures or that the given detector predicts as failures.

    ``outcome`` is ``TP`` (true positive), ``FP`` (false positive), ``FN`` (false negative) or ``UNSCORED`` (a failure
    without a prediction).
    """
    labels = predictions.get_reading_labels(
        load_table(spark, data_dir, "sensor_readings")
    )
    scored = predictions.join_predictions(
        labels, load_table(spark, data_dir, "prediction_log"), model_name
    )
    return predictions.filter_actual_or_predicted_failures(scored).drop("score")


def predicted_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each predicted failure with its forward-filled sensor values and operating hours.

    Returns one row per detector and timestamped reading that it flags. ``n_flagged`` is the row count per detector.
    """
    readings = timed(load_table(spark, data_dir, "sensor_readings"))
    labelled_predictions = predictions.get_labelled_predictions(
        load_table(spark, data_dir, "prediction_log"), readings
    )
    dense_readings, flagged = run_concurrently(
        spark,
        lambda: drop_sparse_sensor_columns(readings),
        lambda: materialize(
            predictions.filter_predicted_failures(labelled_predictions)
        ),
    )
    report = predictions.add_filled_sensors(flagged, dense_readings).selectExpr(
        "model_name",
        "reading_id",
        "pump_id",
        "ts",
        *all_sensor_exprs(dense_readings),
        "operational_hr",
        "label",
        "score"
    )
    return attach(
        report,
        materialize_for_reuse(
            flagged.groupBy(*_PER_MODEL).agg(F.expr("count(*) AS n_flagged"))
        ),
        _PER_MODEL,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each detector over the readings it scored.

    Returns one row per detector, with its confusion counts, accuracy, precision, recall, F1, Matthews correlation,
    false positive rate and false discovery rate. Precision is 1 for a detector with no positive predictions.
    """
    return evaluation.classification_metrics(_judged(spark, data_dir), _PER_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each detector.

    Returns four rows per detector, including cells with a zero count.
    """
    return evaluation.to_confusion_matrix(
        classification_metrics(spark, data_dir), _PER_MODEL
    )


def area_under_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking metrics for each detector.

    Returns one row per detector, with the exact ROC AUC (tied scores get half credit) and the average precision.
    """
    metrics = evaluation.ranking_metrics(
        evaluation.count_labels_by_score(_judged(spark, data_dir), _PER_MODEL),
        _PER_MODEL,
    )
    return metrics.select(
        *_PER_MODEL, "n", "n_failures", "roc_auc", "average_precision"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's metrics at every candidate decision threshold.

    Returns one row per detector and distinct score, treating scores at or above it as positive. ``is_best`` marks the
    threshold with the best F1, with ties broken by the highest threshold.
    """
    return evaluation.threshold_curve(
        evaluation.count_labels_by_score(_judged(spark, data_dir), _PER_MODEL),
        _PER_MODEL,
    )


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly ROC AUC to monitor detectors for degradation.

    Returns one row per detector and reading month. Counts are exact, and the AUC is within 0.005 of the exact value.
    """
    monthly = timed(_judged(spark, data_dir)).withColumn(
        "month_start", F.expr(month_start("ts"))
    )
    return evaluation.approx_roc_auc(monthly, [*_PER_MODEL, "month_start"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's calibration curve to check whether its scores can be treated as probabilities.

    Returns ten rows per detector, one per equal-width score bin, with the mean score and observed failure rate.
    """
    return evaluation.calibration_curve(_judged(spark, data_dir), _PER_MODEL)


def metrics_by_site_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each detector's metrics by site and pump type to show where it underperforms.

    Returns one row per detector and group at each ``grain``: ``site_type``, ``site``, ``type`` and ``total``. ``ALL``
    marks a rolled-up dimension, and ``unknown`` marks a value missing from the ``pumps`` table.
    """
    return evaluation.by_site_and_type(
        _judged(spark, data_dir), load_table(spark, data_dir, "pumps")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of detectors agrees, and which one is correct when they disagree.

    Returns one row per detector pair, computed over the readings that both scored.
    """
    return evaluation.model_agreement(_judged(spark, data_dir))
