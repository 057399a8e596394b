"""Join the field detectors' prediction log to the readings they scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.sql import exprs
from volute.functions.values import failure_label, predicted_label, valid_score
from volute.operators.history import forward_fill, timed, add_operating_hours
from volute.operators.series import Series

PREDICTION_KEY = ("model_name", "reading_id")


def filter_by_model(prediction_log: DataFrame, model_name: str) -> DataFrame:
    """Return the log entries for one model."""
    return prediction_log.filter(F.col("model_name") == model_name)


def get_latest_entries(prediction_log: DataFrame) -> DataFrame:
    """Return the latest log entry per model and reading.

    An invalid score becomes null rather than falling back to an earlier score.
    """
    return prediction_log.groupBy(*PREDICTION_KEY).agg(
        *exprs(
            "max(prediction_id) AS prediction_id",
            "max_by(scored_at, prediction_id) AS scored_at",
            f"max_by({valid_score('score')}, prediction_id) AS score",
        )
    )


def get_current_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest ``score`` and ``broken_pred`` per model and reading, where that score is valid."""
    scored = get_latest_entries(prediction_log).filter("score IS NOT NULL")
    return scored.selectExpr(
        *PREDICTION_KEY, "score", f"{predicted_label('score')} AS broken_pred"
    )


def get_reading_labels(readings: DataFrame) -> DataFrame:
    """Return one row per reading with ``pump_id``, ``ts`` and ``label``, partitioned for a join on ``reading_id``."""
    return readings.groupBy("reading_id").agg(
        *exprs(
            "max(pump_id) AS pump_id",
            "max(ts) AS ts",
            f"max({failure_label()}) AS label",
        )
    )


def get_labels_with_hours(readings: DataFrame) -> DataFrame:
    """Return ``get_reading_labels`` for timestamped readings, adding ``operational_hr`` without sorting any series."""
    return add_operating_hours(get_reading_labels(timed(readings)), readings)


def get_labelled_predictions(
    prediction_log: DataFrame, readings: DataFrame
) -> DataFrame:
    """Inner-join the current predictions to their readings' pump, timestamp and label."""
    return get_current_predictions(prediction_log).join(
        get_reading_labels(readings), "reading_id"
    )


def join_predictions(
    df: DataFrame, prediction_log: DataFrame, model_name: str
) -> DataFrame:
    """Left-join one model's ``score`` and ``broken_pred`` on ``reading_id``; both are null for unscored rows."""
    predictions = get_current_predictions(filter_by_model(prediction_log, model_name))
    return df.join(predictions.drop("model_name"), "reading_id", "left")


def filter_predicted_failures(scored: DataFrame) -> DataFrame:
    """Return the rows predicted to be failures."""
    return scored.filter("broken_pred = 1")


def add_filled_sensors(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each reading's forward-filled sensor values and operating hours to labelled predictions.

    Each prediction is unioned into the pump's series as a row with null sensors, ordered right after its reading. The
    forward fill then populates it, which avoids shuffling the filled history a second time for a join.
    """
    timed_readings = timed(readings).selectExpr("*", "string(NULL) AS model_name")
    series = Series.plan(
        timed_readings, ["pump_id"], ["ts", "reading_id", "model_name"]
    )
    filled = forward_fill(
        timed_readings.unionByName(predictions, allowMissingColumns=True), series
    )
    return filled.filter("model_name IS NOT NULL")


def filter_actual_or_predicted_failures(scored: DataFrame) -> DataFrame:
    """Return the actual or predicted failures, with an ``outcome`` of TP, FP, FN or UNSCORED."""
    outcome_expr = """CASE WHEN broken_pred IS NULL THEN 'UNSCORED' WHEN broken_pred = 0 THEN 'FN'
                      WHEN label = 0 THEN 'FP' ELSE 'TP' END"""
    return scored.filter("label = 1 OR broken_pred = 1").withColumn(
        "outcome", F.expr(outcome_expr)
    )
