"""Diagnostics for fitted models: model comparison, staged metrics per tree and feature influence."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.metrics import (
    CONFUSION_COUNTS,
    confusion_counts,
    log_loss,
    metrics,
)
from volute.functions.sql import pushdown_barrier, exprs, number
from volute.functions.values import is_flagged
from volute.operators.lookups import attach, create_local_df
from volute.operators.model import FailureModel

# A mean change in probability below this is floating-point noise.
CHANGE_TOLERANCE = 1e-12


def with_probabilities(df: DataFrame, models: Sequence[FailureModel]) -> DataFrame:
    """Add a ``probabilities`` array column to the feature rows, with one element per model."""
    probability_cols = [f"_probability{i}" for i in range(len(models))]
    for model, col_name in zip(models, probability_cols):
        df = model.with_probability(model.with_components(df), col_name).drop(
            *model.components
        )
    return df.withColumn("probabilities", F.array(*probability_cols)).drop(
        *probability_cols
    )


def compute_confusion_counts(
    df: DataFrame, models: Sequence[FailureModel]
) -> list[tuple]:
    """Score labelled feature rows in one pass and return each model's id, save time and confusion counts."""
    counts_df = (
        with_probabilities(df, models)
        .selectExpr("label", "posexplode(probabilities) AS (place, probability)")
        .groupBy("place")
        .agg(*exprs(*confusion_counts(is_flagged("probability"))))
    )
    counts = {i: model_counts for i, *model_counts in counts_df.collect()}
    return [
        (model.model_id, model.saved_at, *counts.get(i, [0] * len(CONFUSION_COUNTS)))
        for i, model in enumerate(models)
    ]


def rank_models(spark: SparkSession, model_counts: Iterable[tuple]) -> DataFrame:
    """Add F1 to the ``compute_confusion_counts`` results and mark the best model: highest F1, then most recent."""
    schema = "model_id long, saved_at timestamp_ntz, " + ", ".join(
        f"{name} long" for name in CONFUSION_COUNTS
    )
    results = create_local_df(spark, model_counts, schema).selectExpr(
        "*", *metrics("f1")
    )
    best_model = results.selectExpr(
        "max(struct(f1, saved_at, model_id)).model_id AS best_id"
    )
    return attach(results, best_model, []).selectExpr(
        "model_id", *CONFUSION_COUNTS, "f1", "model_id = best_id AS is_best"
    )


def compute_staged_metrics(df: DataFrame, model: FailureModel) -> DataFrame:
    """Compute the log loss, confusion counts and F1 of the model truncated after each tree."""
    # Pre-aggregate readings that reach the same leaves, so cumulative sums run per path rather than per reading.
    path_counts = (
        model.with_components(df)
        .select("label", model.leaves().alias("leaves"))
        .groupBy("label", "leaves")
        .agg(F.expr("count(*) AS n"))
    )
    tree_numbers = ", ".join(map(str, model.trees))
    return (
        path_counts.selectExpr(
            "*",
            f"posexplode(cast(array({tree_numbers}) AS array<bigint>)) AS (place, tree_no)",
        )
        .withColumn(
            "log_odds",
            F.expr(
                "aggregate(slice(leaves, 1, place + 1), 0D, (sum, leaf) -> sum + leaf)"
            ),
        )
        .groupBy("tree_no")
        .agg(
            *exprs(
                f"sum(n * {log_loss('log_odds')}) / sum(n) AS log_loss",
                *confusion_counts("log_odds > 0", "n * label", "n * (1 - label)"),
            )
        )
        .selectExpr("tree_no", "log_loss", "tp", "fp", "fn", *metrics("f1"))
    )


def compute_feature_influence(df: DataFrame, model: FailureModel) -> DataFrame:
    """Replace each feature with its training mean and report the probability change and flipped predictions."""

    def ablated_component_sql(component: str) -> str:
        loadings = ", ".join(
            number(weights.loadings[components.index(component)])
            for weights in model.features
        )
        return f"{component} - z * coalesce(get(array({loadings}), place), 0D)"

    components = model.components
    z_scores = ", ".join(model.standardised(df).values())
    flagged_before = is_flagged("probability")
    flagged_after = is_flagged("changed")
    effects = (
        model.score(df)
        .selectExpr(
            *components,
            "probability",
            f"posexplode(cast(array({z_scores}) AS array<double>)) AS (place, z)",
        )
        .selectExpr(
            "place",
            "probability",
            pushdown_barrier(
                {name: ablated_component_sql(name) for name in components}
            ),
        )
        .transform(model.with_probability, "changed")
        .groupBy("place")
        .agg(
            *exprs(
                "avg(abs(changed - probability)) AS change",
                f"count_if({flagged_before} AND NOT {flagged_after}) AS n_flags_lost",
                f"count_if({flagged_after} AND NOT {flagged_before}) AS n_flags_gained",
            )
        )
    )
    feature_names = create_local_df(
        df.sparkSession,
        enumerate(w.feature for w in model.features),
        "place int, feature string",
    )
    return attach(effects, feature_names, ["place"]).selectExpr(
        "feature",
        f"if(change < {CHANGE_TOLERANCE}, 0D, change) AS mean_abs_change",
        "n_flags_lost",
        "n_flags_gained",
    )
