"""Jobs that train the classifier with fixed hyperparameters and evaluate it on real, held-out readings."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.metrics import CONFUSION_COUNTS, metrics
from volute.functions.sql import exprs, text
from volute.operators.boosting import TreeParams
from volute.operators.cleaner import CleaningConfig
from volute.operators.evaluation import (
    to_confusion_matrix,
    ranking_metrics,
    count_labels_by_score,
)
from volute.operators.lookups import (
    attach,
    count_rows,
    collect_to_local_df,
    create_local_df,
    materialize_for_reuse,
)
from volute.operators.rebalancing import Rebalancer, count_classes
from volute.operators.sampling import N_FOLDS, SPLIT_EXPR, assign_folds, mark_holdout
from volute.operators.scaling import FIT_KEY, MAIN_FIT, MAX_FITS, Scaler
from volute.operators.training import BalancedRows, Fits, fit_per_fold, prepare_fits
from volute.plans.inputs import TrainingData, load_training_rows
from volute.schema import COMPONENTS, feature_columns
from volute.session import run_concurrently
from volute.sources.folders import scratch_scope
from volute.sources.models import load_latest_model, save_model
from volute.sources.store import Output

# Below this many rows per label, too few remain for oversampling after the train/test split.
MIN_ROWS_PER_LABEL = 6
# Pumps are hashed into batches of uneven size, so leave headroom below MAX_FITS.
PUMPS_PER_TURN = MAX_FITS // 2

_RESULT_SCHEMA = "tn long, fp long, fn long, tp long, f1 double"


def report_holdout(
    fits: Fits, params: TreeParams, output: Output, number: int | None = None
) -> DataFrame:
    """Write the holdout ``metrics`` and ``confusion_matrix`` for a single fit, and return the metrics."""
    metrics_df = collect_to_local_df(
        fits.evaluate([params]).drop(*FIT_KEY, "candidate_no")
    )
    output.write(
        number, metrics=metrics_df, confusion_matrix=to_confusion_matrix(metrics_df)
    )
    return metrics_df


def prepare_fold_fits(
    df: DataFrame, rebalancer: Rebalancer, with_main_fit: bool = False
) -> Fits:
    """Prepare one fit per validation fold. Folds are stratified by label and assigned in time order."""
    folds_df = assign_folds(df, ["ts", "reading_id"])
    fold_ids = set(range(1, N_FOLDS + 1))
    fit_ids = fold_ids | {MAIN_FIT} if with_main_fit else fold_ids
    scaler = Scaler.pooled(
        folds_df,
        feature_columns(df),
        "fold",
        {fit_id: fold_ids - {fit_id} for fit_id in fit_ids},
    )
    return prepare_fits(
        fit_per_fold(folds_df, with_main_fit=with_main_fit), rebalancer, scaler
    )


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: TreeParams = TreeParams(),
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Train the classifier with a stratified 70/30 train/test split and score every timestamped reading.

    Test rows are excluded from every fitting step to prevent leakage. Writes the test set's ``metrics`` and
    ``confusion_matrix``.
    """
    features_df = mark_holdout(
        load_training_rows(spark, data_dir, cleaning), strata=["label"]
    )
    fits = prepare_fits(features_df, rebalancer)
    output = Output(spark, output_dir)
    model, _ = run_concurrently(
        spark,
        partial(fits.model, params),
        partial(report_holdout, fits, params, output),
    )
    return model.score(features_df).selectExpr(
        "reading_id", SPLIT_EXPR, "label", "probability", "broken_pred"
    )


@scratch_scope()
def cross_validate(
    spark: SparkSession,
    data_dir: str,
    params: TreeParams = TreeParams(),
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Run three-fold cross-validation on the full training pipeline.

    Returns one row per fold, with its confusion counts, F1 and ROC AUC, and the mean F1 across folds.
    """
    fold_metrics_df = collect_to_local_df(
        prepare_fold_fits(
            load_training_rows(spark, data_dir, cleaning), rebalancer
        ).evaluate([params])
    )
    return attach(
        fold_metrics_df, fold_metrics_df.agg(F.expr("avg(f1) AS mean_f1")), []
    ).selectExpr(
        "int(fit_id) AS fold",
        "n AS n_rows",
        "n_failures",
        *CONFUSION_COUNTS,
        "f1",
        "mean_f1",
        "roc_auc",
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: TreeParams = TreeParams(),
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Train on the full history, save the result as ``model``, reload it and score every reading with both copies."""
    data = TrainingData(spark, data_dir, cleaning)
    features_df = data.rows().withColumn("held_out", F.lit(False))
    trained_model = data.with_cleaner(
        prepare_fits(features_df, rebalancer).model(params)
    )
    reloaded_model = load_latest_model(
        spark, save_model(trained_model, Output(spark, output_dir).table("model"))
    )
    scored_df = (
        trained_model.score(features_df)
        .withColumnRenamed("probability", "trained_probability")
        .drop(*COMPONENTS)
    )
    return reloaded_model.score(scored_df).select(
        "reading_id", "label", "trained_probability", "probability", "broken_pred"
    )


def per_pump_models(
    spark: SparkSession,
    data_dir: str,
    params: TreeParams = TreeParams(),
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Train and evaluate a separate model per pump, for comparison with a fleet-wide model.

    Returns one row per pump. A pump with at least six readings per label is ``trained`` on its own rows as in
    ``train_classifier``, and gets test confusion counts and F1. Other pumps get nulls.
    """
    features_df = load_training_rows(spark, data_dir, cleaning).withColumn(
        "fit_id", F.col("pump_id")
    )
    trainable_expr = (
        f"least(sum(label), sum(1 - label)) >= {MIN_ROWS_PER_LABEL} AS trained"
    )
    pumps_df = materialize_for_reuse(
        features_df.groupBy(*FIT_KEY).agg(
            *exprs("count(*) AS n_rows", "sum(label) AS n_failures", trainable_expr)
        )
    )
    n_batches = math.ceil(pumps_df.filter("trained").count() / PUMPS_PER_TURN)
    results_df = create_local_df(
        spark, [], f"fit_id long, n_test long, {_RESULT_SCHEMA}"
    )
    for batch_no in range(n_batches):
        batch_pumps_df = materialize_for_reuse(
            pumps_df.filter(
                f"trained AND pmod(xxhash64(fit_id), {n_batches}) = {batch_no}"
            ).select(*FIT_KEY)
        )
        if count_rows(batch_pumps_df):
            fits = prepare_fits(
                mark_holdout(
                    attach(features_df, batch_pumps_df, FIT_KEY),
                    strata=[*FIT_KEY, "label"],
                ),
                rebalancer,
            )
            results_df = results_df.unionByName(
                fits.evaluate([params]).selectExpr(
                    *FIT_KEY, "n AS n_test", *CONFUSION_COUNTS, "f1"
                )
            )
    return pumps_df.join(results_df, list(FIT_KEY), "left").withColumnRenamed(
        "fit_id", "pump_id"
    )


@scratch_scope()
def monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    params: TreeParams = TreeParams(),
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Run an expanding-window backtest: for each month, train on all earlier readings and test on that month.

    Returns one row per month with enough prior readings of both labels, with its confusion counts, F1 and ROC AUC.
    """
    features_df = load_training_rows(spark, data_dir, cleaning).withColumn(
        "month_no", F.expr("12L * year(ts) + month(ts) - 1")
    )
    n_train_by_month = _months_with_enough_history(
        features_df, rebalancer.n_neighbours + 1
    )
    if n_train_by_month:
        fit_rows_df = (
            features_df.withColumn(
                "fit_id",
                F.expr(
                    f"explode(array({', '.join(f'{month_no}L' for month_no in n_train_by_month)}))"
                ),
            )
            .filter("month_no <= fit_id")
            .withColumn("held_out", F.expr("month_no = fit_id"))
        )
        scaler = Scaler.pooled(
            features_df,
            feature_columns(features_df),
            "month_no",
            {month: range(month) for month in n_train_by_month},
        )
        results_df = collect_to_local_df(
            prepare_fits(fit_rows_df, rebalancer, scaler).evaluate([params])
        )
    else:
        results_df = create_local_df(
            spark,
            [],
            f"fit_id long, n long, n_failures long, {_RESULT_SCHEMA}, roc_auc double",
        )
    return attach(
        results_df,
        create_local_df(spark, n_train_by_month.items(), "fit_id long, n_train long"),
        FIT_KEY,
    ).selectExpr(
        "make_date(fit_id div 12, fit_id % 12 + 1, 1) AS month_start",
        "n_train",
        "n AS n_test",
        "n_failures",
        *CONFUSION_COUNTS,
        "f1",
        "roc_auc",
    )


def _months_with_enough_history(df: DataFrame, min_per_label: int) -> dict[int, int]:
    """Map each month with at least ``min_per_label`` prior rows of each label to its total prior row count."""
    n_train_by_month = {}
    n_prior_failures = 0
    n_prior_non_failures = 0
    for month_no, counts in sorted(
        count_classes(df.withColumn("fit_id", F.col("month_no"))).items()
    ):
        if min(n_prior_failures, n_prior_non_failures) >= min_per_label:
            n_train_by_month[month_no] = n_prior_failures + n_prior_non_failures
        n_prior_failures += counts.n_failures
        n_prior_non_failures += counts.n_others
    return n_train_by_month


@scratch_scope()
def rebalancing_comparison(
    spark: SparkSession,
    data_dir: str,
    params: TreeParams = TreeParams(),
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compare strategies for handling class imbalance: ``none``, ``weight``, ``resample`` and ``both``.

    Returns one row per strategy, with its training row count and its metrics on a shared test set of real readings.
    """
    features_df = mark_holdout(
        load_training_rows(spark, data_dir, cleaning), strata=["label"]
    )

    def evaluate_strategies(
        resampler: Rebalancer | None, unweighted_name: str, weighted_name: str
    ) -> DataFrame:
        fits = prepare_fits(features_df, resampler)
        return fits.evaluate([params._replace(scale_pos_weight=1), params]).selectExpr(
            f"if(candidate_no = 0, {text(unweighted_name)}, {text(weighted_name)}) AS strategy",
            f"{fits.n_fitted()}L AS n_fit",
            "n AS n_test",
            "n_failures AS n_test_failures",
            *CONFUSION_COUNTS,
            "f1",
            "roc_auc",
        )

    baseline_metrics_df, resampled_metrics_df = run_concurrently(
        spark,
        partial(evaluate_strategies, None, "none", "weight"),
        partial(evaluate_strategies, rebalancer, "resample", "both"),
    )
    return collect_to_local_df(baseline_metrics_df.unionByName(resampled_metrics_df))


@scratch_scope()
def component_count_comparison(
    spark: SparkSession,
    data_dir: str,
    params: TreeParams = TreeParams(),
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Compare Spark ML trees fitted on three, six and all principal components to measure the cost of keeping three.

    Use ``train_with_settings`` to save a model with the best-performing component count.
    """
    features_df = mark_holdout(
        load_training_rows(spark, data_dir, cleaning), strata=["label"]
    )
    feature_cols = feature_columns(features_df)
    balanced_rows = BalancedRows.of(features_df, rebalancer)

    def fit_and_score(n_components: int) -> DataFrame:
        model, _ = balanced_rows.wide_model(n_components, params)
        scored_df = model.score(features_df.filter("held_out"))
        return scored_df.selectExpr(
            f"{n_components} AS n_components", "label", "probability AS score"
        )

    component_counts = sorted(
        {
            min(count, len(feature_cols))
            for count in (len(COMPONENTS), 2 * len(COMPONENTS), len(feature_cols))
        }
    )
    predictions_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(fit_and_score, count) for count in component_counts)
        ),
    )
    metrics_df = collect_to_local_df(
        ranking_metrics(
            count_labels_by_score(predictions_df, ["n_components"]), ["n_components"]
        )
    )
    return metrics_df.selectExpr(
        "n_components",
        "n AS n_test",
        *CONFUSION_COUNTS,
        *metrics("f1"),
        "roc_auc",
        "average_precision",
    )
