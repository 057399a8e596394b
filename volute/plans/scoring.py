"""Jobs that score historical readings with saved models.

``model_dir`` is a directory of model tables or the ``model`` table of a training job. It defaults to ``data_dir``.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.operators import diagnostics
from volute.operators.alarm_budget import (
    THRESHOLD_SCHEMA,
    compute_alarm_deltas,
    find_thresholds_within_budget,
)
from volute.operators.history import timed
from volute.operators.lookups import attach, create_local_df, materialize_for_reuse
from volute.operators.model import FailureModel
from volute.operators.predictions import (
    filter_actual_or_predicted_failures,
    filter_predicted_failures,
)
from volute.operators.profiles import compute_monthly_moments
from volute.operators.sampling import as_fraction
from volute.schema import all_sensor_exprs, sensor_columns
from volute.sources.folders import materialize, scratch_scope
from volute.sources.models import load_models, load_latest_model
from volute.sources.store import Output
from volute.sources.tables import load_table

logger = logging.getLogger(__name__)

MODELS_PER_PASS = 8
FALSE_ALARMS_PER_PUMP_WEEK = 0.25


def _load_feature_rows(
    spark: SparkSession, data_dir: str, model: FailureModel
) -> DataFrame:
    """Build feature rows with the model's cleaner. Sparse sensors are kept, since the model may depend on them."""
    return model.cleaner.features(load_table(spark, data_dir, "sensor_readings"))


def _iter_model_batches(spark: SparkSession, path: str) -> Iterator[list[FailureModel]]:
    """Yield the models under ``path`` in batches grouped by cleaner, so each batch can be scored in one pass."""
    pending_by_cleaner = defaultdict(list)
    for model in load_models(spark, path):
        pending_by_cleaner[model.cleaner].append(model)
        if len(pending_by_cleaner[model.cleaner]) == MODELS_PER_PASS:
            yield pending_by_cleaner.pop(model.cleaner)
    yield from pending_by_cleaner.values()


def score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score historical readings with the latest saved model.

    Returns one row per timestamped reading, with its principal components, probability, prediction and true label.
    Writes ``scored``, which also includes the features, and ``flagged``, which holds the predicted failures, and logs
    the flagged row count. A rerun overwrites both tables.
    """
    model = load_latest_model(spark, model_dir or data_dir)
    output = Output(spark, output_dir)
    scored_df = output.table("scored").write(
        model.score(_load_feature_rows(spark, data_dir, model))
    )
    flagged_df = output.table("flagged").write(filter_predicted_failures(scored_df))
    logger.info("Model %d flags %d readings", model.model_id, flagged_df.count())
    result_cols = ("probability", "broken_pred", "label")
    return scored_df.select(
        "reading_id", "pump_id", "operational_hr", *model.components, *result_cols
    )


def saved_model_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the latest saved model's true positives, false positives and false negatives, with their features.

    Returns one row per actual or predicted failure. ``outcome`` is ``TP``, ``FP`` or ``FN``, and ``n_outcome`` is the
    number of rows with that outcome.
    """
    model = load_latest_model(spark, model_dir or data_dir)
    outcomes_df = materialize(
        filter_actual_or_predicted_failures(
            model.score(_load_feature_rows(spark, data_dir, model))
        )
    )
    outcome_counts_df = materialize_for_reuse(
        outcomes_df.groupBy("outcome").agg(F.expr("count(*) AS n_outcome"))
    )
    result_cols = ("label", "probability", "broken_pred", "outcome", "n_outcome")
    return attach(outcomes_df, outcome_counts_df, ["outcome"]).selectExpr(
        "reading_id",
        "pump_id",
        "ts",
        *all_sensor_exprs(outcomes_df),
        "operational_hr",
        *result_cols,
    )


def compare_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate all saved models on the same historical readings to choose one for deployment.

    Returns one row per model, with its confusion counts and F1. Ties for ``is_best`` go to the newest model.
    """
    confusion_counts = []
    for models in _iter_model_batches(spark, model_dir or data_dir):
        confusion_counts += diagnostics.compute_confusion_counts(
            _load_feature_rows(spark, data_dir, models[0]), models
        )
    return diagnostics.rank_models(spark, confusion_counts)


@scratch_scope()
def threshold_for_alarm_budget(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: float = FALSE_ALARMS_PER_PUMP_WEEK,
) -> DataFrame:
    """Find each saved model's lowest decision threshold that stays within the false alarm budget.

    ``budget`` is the number of false alarms allowed per pump per calendar week with readings. An alarm is a run of
    consecutive flagged readings for one pump, and is false if it contains no failure. Returns one row per model, with
    the lowest threshold at and above which the budget is met, the alarms, counts and recall at that threshold, and
    the false alarms at the default threshold of 0.5.
    """
    pump_weeks_df = timed(load_table(spark, data_dir, "sensor_readings")).selectExpr(
        "pump_id", "trunc(date(ts), 'week')"
    )
    n_pump_weeks = pump_weeks_df.distinct().count()
    thresholds = []
    for models in _iter_model_batches(spark, model_dir or data_dir):
        scored_df = diagnostics.with_probabilities(
            _load_feature_rows(spark, data_dir, models[0]), models
        )
        materialized_df = materialize(
            scored_df.select("reading_id", "pump_id", "ts", "label", "probabilities")
        )
        deltas_df = compute_alarm_deltas(
            materialized_df, [model.model_id for model in models]
        )
        thresholds += find_thresholds_within_budget(
            deltas_df, math.floor(as_fraction(budget) * n_pump_weeks)
        ).collect()
    return create_local_df(spark, thresholds, THRESHOLD_SCHEMA).selectExpr(
        "model_id",
        "threshold",
        f"{n_pump_weeks}L AS n_pump_weeks",
        "* EXCEPT (model_id, threshold)",
    )


def loss_by_tree_count(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute staged metrics for the latest saved model, to show when adding trees stops helping.

    Returns one row per tree, with the log loss, confusion counts and F1 on the historical readings when the ensemble
    is truncated after that tree.
    """
    model = load_latest_model(spark, model_dir or data_dir)
    return diagnostics.compute_staged_metrics(
        _load_feature_rows(spark, data_dir, model), model
    )


def feature_influence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure each feature's influence on the latest saved model by ablation.

    Rescores the historical readings with one feature at a time treated as missing. Returns one row per feature, with
    the mean absolute change in probability and the number of flags lost and gained.
    """
    model = load_latest_model(spark, model_dir or data_dir)
    return diagnostics.compute_feature_influence(
        _load_feature_rows(spark, data_dir, model), model
    )


def sensor_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure monthly sensor drift relative to the latest saved model's training data.

    Returns one row per month and model sensor, computed without forward filling. ``mean_shift`` and ``std_ratio`` are
    in units of the training standard deviation. Both are null for a sensor that was constant in training.
    """
    weights = load_latest_model(spark, model_dir or data_dir).features
    train_stats_df = create_local_df(
        spark,
        (feature[:3] for feature in weights),
        "sensor string, train_mean double, train_std double",
    )
    readings_df = timed(load_table(spark, data_dir, "sensor_readings"))
    return attach(
        compute_monthly_moments(readings_df, sensor_columns(readings_df)),
        train_stats_df,
        ["sensor"],
    ).selectExpr(
        "month_start",
        "sensor",
        "n",
        "try_divide(mean - train_mean, train_std) AS mean_shift",
        "try_divide(std, train_std) AS std_ratio",
    )
