"""Jobs that tune the boosting hyperparameters and save the best model as ``model``.

Each job checkpoints completed stages and trials in ``output_dir``. A rerun with the same directory resumes from those
checkpoints, so use a new directory to tune on new data.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.draws import seeded_hash
from volute.functions.metrics import CONFUSION_COUNTS
from volute.operators.boosting import PARAMS_SCHEMA, TreeParams, count_cells
from volute.operators.cleaner import CleaningConfig
from volute.operators.components import Components
from volute.operators.lookups import attach, collect_to_local_df, create_local_df
from volute.operators.model import FailureModel
from volute.operators.rebalancing import Rebalancer, build_resampling_report
from volute.operators.sampling import N_FOLDS, assign_random_folds, mark_holdout
from volute.operators.scaling import MAIN_FIT, Scaler
from volute.operators.search import (
    GRID,
    N_TRIALS,
    select_best_trial,
    run_bayesian_search,
    run_trials,
    trials_to_df,
)
from volute.operators.training import Fits, fit_per_fold
from volute.plans.inputs import TrainingData
from volute.plans.training import prepare_fold_fits, report_holdout
from volute.schema import SEED, feature_columns
from volute.session import run_concurrently
from volute.sources.folders import materialize, scratch_scope
from volute.sources.models import save_model
from volute.sources.store import Output

_HOLDOUT_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "mcc",
    "false_positive_rate",
    "roc_auc",
)


@scratch_scope()
def _resume_fits(output: Output, prepare: Callable[[], Fits]) -> Fits:
    prepare = cache(prepare)
    return Fits(
        output.table("fit_weights").resume(lambda: prepare().weights),
        output.table("fit_cells").resume(lambda: prepare().cells),
    )


def _prepare_search_fits(
    output: Output, data: TrainingData, rebalancer: Rebalancer
) -> Fits:
    """Prepare one fit per fold for the search, plus the main fit on all readings for refitting the best trial."""
    return _resume_fits(
        output.reserved_for("search", data.data_dir, data.cleaning, rebalancer),
        lambda: prepare_fold_fits(data.rows(), rebalancer, with_main_fit=True),
    )


def bayes_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Tune the tree hyperparameters with Bayesian optimization, using earlier scores to choose each next trial.

    Returns one row per trial, scored as in ``cross_validate``. Writes ``trials`` as they finish, then refits the best
    trial on all readings and saves it as ``model``.
    """
    output = Output(spark, output_dir)
    data = TrainingData(spark, data_dir, cleaning)
    fits = _prepare_search_fits(output, data, rebalancer)
    trials = run_bayesian_search(fits, output.table("trials"), n_trials)
    save_model(
        data.with_cleaner(fits.model(select_best_trial(trials).params)),
        output.table("model"),
    )
    return trials_to_df(spark, trials)


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Run a grid search over tree count, learning rate and positive class weight at the minimum and maximum depth.

    Returns one row for each of the 54 combinations, scored as in ``cross_validate``. Ties go to the smallest
    parameters. Refits the best trial on all readings and saves it as ``model``.
    """
    output = Output(spark, output_dir)
    data = TrainingData(spark, data_dir, cleaning)
    fits = _prepare_search_fits(output, data, rebalancer)
    trials = run_trials(fits, GRID)
    save_model(
        data.with_cleaner(fits.model(select_best_trial(trials).params)),
        output.table("model"),
    )
    return trials_to_df(spark, trials).drop("trial_no")


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
    rebalancer: Rebalancer = Rebalancer(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Scale, rebalance and apply PCA to all readings, then split, tune, save the best model and report holdout metrics.

    The split follows preprocessing, so the holdout is balanced and contains synthetic rows derived from training rows.
    This leakage inflates its metrics; use ``train_classifier`` or ``cross_validate`` to evaluate on real, unseen
    readings. Writes ``row_counts``, ``component_variances``, ``trials``, ``model``, ``metrics``, ``confusion_matrix``
    and the returned ``summary``.
    """
    output = Output(spark, output_dir).reserved_for(
        "train and evaluate", data_dir, n_trials, rebalancer, cleaning
    )
    data = TrainingData(spark, data_dir, cleaning)
    return tune_on_balanced_rows(
        data.rows, output, n_trials, rebalancer, data.with_cleaner
    )


def tune_on_balanced_rows(
    build_features: Callable[[], DataFrame],
    output: Output,
    n_trials: int,
    rebalancer: Rebalancer,
    pre_save_hook: Callable[[FailureModel], FailureModel] = lambda model: model,
) -> DataFrame:
    """Run the ``train_and_evaluate`` pipeline on the feature rows of one fit, built only if a stage needs them."""

    def build_summary() -> DataFrame:
        fits = _resume_fits(
            output, lambda: _balance_then_split(build_features(), rebalancer, output)
        )
        best_trial = select_best_trial(
            run_bayesian_search(fits, output.table("trials"), n_trials)
        )
        main_fit = fits.filter(F.col("fit_id") == MAIN_FIT)
        _, metrics_df, n_fitted = run_concurrently(
            output.spark,
            lambda: save_model(
                pre_save_hook(main_fit.model(best_trial.params)),
                output.table("model"),
                number=0,
            ),
            lambda: report_holdout(main_fit, best_trial.params, output, number=0),
            main_fit.n_fitted,
        )
        best_trial_df = create_local_df(
            output.spark,
            [(*best_trial.params, best_trial.mean_f1)],
            f"{PARAMS_SCHEMA}, cv_f1 double",
        )
        count_exprs = (
            f"n + {n_fitted} AS n_rows",
            "n AS n_test",
            f"{n_trials} AS n_trials",
        )
        return attach(metrics_df, best_trial_df, []).selectExpr(
            *count_exprs,
            *TreeParams._fields,
            "cv_f1",
            *CONFUSION_COUNTS,
            *_HOLDOUT_METRICS,
        )

    return output.table("summary").resume(build_summary)


def _balance_then_split(df: DataFrame, rebalancer: Rebalancer, output: Output) -> Fits:
    """Rebalance the rows and hold out 30% for the main fit. Fits 1 to 3 cross-validate on random folds of the rest."""
    spark = output.spark
    id_cols = ("is_synthetic", "row_no")
    scaler = Scaler.fit(df, feature_columns(df))
    select_exprs = (
        "fit_id",
        "label",
        "vector",
        "is_synthetic",
        "coalesce(reading_id, synthetic_no) AS row_no",
    )
    balanced_df = materialize(
        rebalancer.rebalance(scaler.transform(df)).selectExpr(*select_exprs)
    )
    components = Components.fit(balanced_df, scaler.features)
    projected_df = materialize(components.project(balanced_df))
    exploded_fit_ids = F.expr(f"explode(sequence({MAIN_FIT}L, {N_FOLDS}L))")

    def write_reports() -> None:
        variances_df = (
            components.variances(spark)
            .filter(f"component <= {components.n_axes}")
            .drop("fit_id")
        )
        output.write(
            row_counts=build_resampling_report(df, projected_df).drop("fit_id"),
            component_variances=variances_df,
        )

    def assign_rows_to_fits() -> DataFrame:
        split_df = mark_holdout(projected_df, identity=id_cols)
        folds_df = assign_random_folds(
            split_df.filter("NOT held_out"), seeded_hash("shuffle", SEED, *id_cols)
        )
        return fit_per_fold(folds_df, with_main_fit=True).unionByName(
            split_df.filter("held_out")
        )

    fit_rows_df, spreads_df, _ = run_concurrently(
        spark,
        assign_rows_to_fits,
        lambda: collect_to_local_df(
            components.spreads(spark).withColumn("fit_id", exploded_fit_ids)
        ),
        write_reports,
    )
    return Fits(
        components.with_scaling(spark, scaler), count_cells(fit_rows_df, spreads_df)
    )
