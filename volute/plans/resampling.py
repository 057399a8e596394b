"""Jobs that resample and split data for model training and testing."""

import math

from pyspark.sql import DataFrame, SparkSession

from volute.functions.sql import exprs
from volute.functions.values import failure_label
from volute.operators.history import timed
from volute.operators.lookups import create_local_df
from volute.operators.neighbours import nearest_neighbours
from volute.operators.predictions import get_reading_labels
from volute.operators.rebalancing import (
    ClassCounts,
    Rebalancer,
    build_resampling_report,
)
from volute.operators.sampling import (
    N_FOLDS,
    SPLIT_EXPR,
    TEST_SHARE,
    as_fraction,
    assign_folds,
    mark_holdout,
)
from volute.operators.scaling import assign_main_fit
from volute.plans.inputs import load_scaled_rows
from volute.schema import SEED, all_sensor_exprs
from volute.sources.folders import materialize, scratch_scope
from volute.sources.store import Output
from volute.sources.tables import load_table


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        assign_main_fit(
            get_reading_labels(timed(load_table(spark, data_dir, "sensor_readings")))
        )
    )


def _find_failure_neighbours(
    spark: SparkSession, data_dir: str, exact: bool
) -> DataFrame:
    _, scaled = load_scaled_rows(spark, data_dir)
    neighbours = nearest_neighbours(
        materialize(scaled.filter("label = 1")), Rebalancer().n_neighbours, exact
    )
    return neighbours.select("reading_id", "neighbour_no", "neighbour_id", "distance")


def failure_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each failure's three nearest neighbours among the failures of all pumps, using standardised features.

    Returns one row per failure and neighbour, ranked by distance with ties broken by the lower ID.
    """
    return _find_failure_neighbours(spark, data_dir, exact=True)


def approx_failure_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``failure_neighbours`` at a fixed cost per failure.

    A few percent of the true neighbours are missed, but the reported distances are exact.
    """
    return _find_failure_neighbours(spark, data_dir, exact=False)


def smote_oversample(
    spark: SparkSession, data_dir: str, rebalancer: Rebalancer = Rebalancer()
) -> DataFrame:
    """Generate synthetic failures with SMOTE to reach a 1:10 ratio of failures to non-failures.

    Returns one row per synthetic failure, with standardised features interpolated ``fraction`` of the way from the
    real failure ``base_id`` to its neighbour ``neighbour_id``. Raises ``TooFewFailuresError`` if there are fewer than
    four failures.
    """
    scaler, scaled = load_scaled_rows(spark, data_dir)
    synthetic = scaler.unpack(rebalancer.synthesize(scaled))
    return synthetic.selectExpr(
        "synthetic_no",
        "base_id",
        "neighbour_id",
        "fraction",
        *all_sensor_exprs(synthetic),
        "operational_hr",
    )


def undersample_majority(
    spark: SparkSession, data_dir: str, rebalancer: Rebalancer = Rebalancer()
) -> DataFrame:
    """Undersample the majority class to two non-failures per failure.

    Returns one row per timestamped reading. ``kept`` is true for all failures and for the sampled non-failures.
    """
    return rebalancer.mark_kept(_load_labels(spark, data_dir)).select(
        "reading_id", "pump_id", "label", "kept"
    )


@scratch_scope()
def rebalance_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebalancer: Rebalancer = Rebalancer(),
) -> DataFrame:
    """Build the training set for tree models: real and synthetic failures, plus twice as many non-failures.

    Features are standardised. Synthetic rows have ``base_id`` and ``neighbour_id`` instead of a ``reading_id``. Writes
    ``balanced`` (the training set) and ``row_counts`` (the row count after each step).
    """
    output = Output(spark, output_dir)
    scaler, scaled = load_scaled_rows(spark, data_dir)
    balanced = output.table("balanced").write(
        scaler.unpack(rebalancer.rebalance(scaled))
    )
    output.table("row_counts").write(
        build_resampling_report(scaled, balanced).drop("fit_id")
    )
    lineage_columns = (
        "reading_id",
        "is_synthetic",
        "base_id",
        "neighbour_id",
        "fraction",
    )
    return balanced.selectExpr(
        *lineage_columns, *all_sensor_exprs(balanced), "operational_hr", "label"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly split the timestamped readings into train and test sets, without stratification.

    Returns one row per reading, with ``split`` set to ``train`` or ``test``. The test set size is exactly
    ``test_share`` of the row count, rounded up.
    """
    split = mark_holdout(_load_labels(spark, data_dir), test_share, seed=seed)
    return split.selectExpr("reading_id", "pump_id", "label", SPLIT_EXPR)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign the timestamped readings to cross-validation folds, stratified by label.

    Each class is split into contiguous blocks in timestamp order, so readings from the same breakdown mostly stay in
    one fold. Folds are numbered from 1.
    """
    return assign_folds(
        _load_labels(spark, data_dir), ["ts", "reading_id"], n_folds
    ).select("reading_id", "label", "fold")


def stage_row_counts(
    spark: SparkSession, data_dir: str, rebalancer: Rebalancer = Rebalancer()
) -> DataFrame:
    """Compute the expected row count at each stage of a training run from a single pass over the readings.

    Returns one row per stage: ``raw``, ``distinct``, ``cleaned``, ``oversampled``, ``undersampled``, ``train`` and
    ``test``. ``n_failures`` is null for the last two because the split is random.
    """
    readings = load_table(spark, data_dir, "sensor_readings")
    counts_per_reading = readings.groupBy(
        *exprs(
            "reading_id", "ts IS NOT NULL AS is_timed", f"{failure_label()} AS label"
        )
    ).count()
    stage_weights = {"raw": "count", "distinct": "1", "cleaned": "int(is_timed)"}
    class_counts_template = (
        "array(coalesce(sum({0} * label), 0), coalesce(sum({0} * (1 - label)), 0))"
    )
    totals = counts_per_reading.agg(
        *exprs(*map(class_counts_template.format, stage_weights.values()))
    ).first()
    stage_counts = {
        stage: ClassCounts(*counts) for stage, counts in zip(stage_weights, totals)
    }
    stage_counts["oversampled"] = rebalancer.oversampled(stage_counts["cleaned"])
    stage_counts["undersampled"] = rebalancer.undersampled(stage_counts["oversampled"])
    n_balanced = sum(stage_counts["undersampled"])
    n_test = math.ceil(n_balanced * as_fraction(TEST_SHARE))
    records = [
        (stage, sum(counts), counts.n_failures)
        for stage, counts in stage_counts.items()
    ]
    records += [("train", n_balanced - n_test, None), ("test", n_test, None)]
    return create_local_df(spark, records, "stage string, n long, n_failures long")
