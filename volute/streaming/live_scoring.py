"""Streaming inference on sensor readings and automatic model retraining."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from volute.operators.boosting import TreeParams
from volute.operators.history import add_label
from volute.operators.model import FailureModel
from volute.operators.rebalancing import Rebalancer
from volute.operators.scaling import assign_main_fit
from volute.operators.training import prepare_fits
from volute.sources.models import load_latest_model, save_model
from volute.sources.store import Output
from volute.streaming.batches import for_each_batch
from volute.streaming.live_fill import StreamingForwardFill

MIN_ROWS_PER_LABEL = 10
RETRAIN_AFTER_FAILURES = 20

_BATCH_COUNTS_SCHEMA = "n_failures long, n_others long, batch_no int"


def scoring_writer(
    readings: DataFrame, output: Output, model_provider: Callable[[], FailureModel]
) -> DataStreamWriter:
    """Append each reading to ``scored`` exactly once, with its forward-filled features, score and ``model_id``.

    After a batch is committed, its class counts are appended to ``scored_batches``.
    """
    forward_fill = StreamingForwardFill(output, "scored")

    def score_batch(batch: DataFrame, batch_no: int) -> None:
        model = model_provider()
        if model.cleaner.settings.fill_method != "forward":
            raise ValueError(
                f"Live readings are filled forward, which model {model.model_id} was not trained for"
            )
        scored = model.score(forward_fill.fill(batch, batch_no))
        metadata_exprs = f"{model.model_id}L AS model_id", f"{batch_no} AS batch_no"
        committed = add_label(
            forward_fill.commit(scored.selectExpr("*", *metadata_exprs), batch_no)
        )
        counts = committed.selectExpr(
            "count_if(label = 1) AS n_failures",
            "count_if(label = 0) AS n_others",
            metadata_exprs[1],
        )
        output.table("scored_batches").write(counts, batch_no)

    return for_each_batch(readings, output, "scoring", score_batch)


def make_latest_model_provider(
    output: Output, initial_model: FailureModel
) -> Callable[[], FailureModel]:
    """Return a callable that provides the latest saved model, or ``initial_model`` if none has been saved."""
    load_cached = lru_cache(maxsize=1)(
        lambda path: load_latest_model(output.spark, path)
    )

    def get_latest_model() -> FailureModel:
        versions = output.table("model").commits()
        return load_cached(versions[max(versions)]) if versions else initial_model

    return get_latest_model


def retraining_writer(
    output: Output,
    params: TreeParams,
    min_new_failures: int = RETRAIN_AFTER_FAILURES,
    rebalancer: Rebalancer = Rebalancer(),
) -> DataStreamWriter:
    """Retrain and save ``model`` once ``min_new_failures`` failures have been scored since the last training cutoff.

    This runs as a separate query over ``scored_batches``, so training does not block scoring, and batches completed
    during training trigger at most one retraining. Training uses the features as they were served. Each model is
    versioned by the last batch number in its training data.
    """
    scored_table, counts_table, registry = map(
        output.table, ("scored", "scored_batches", "model")
    )

    def retrain_if_due(new_counts: DataFrame, _: int) -> None:
        last_scored = new_counts.agg(F.max("batch_no")).first()[0]
        last_trained = max(registry.commits(), default=-1)
        if last_scored is None:
            return
        previous_counts = counts_table.appended(before=last_scored)
        counts = (
            new_counts if previous_counts is None else new_counts.union(previous_counts)
        )
        n_failures, n_others, n_new_failures = (
            counts.distinct()
            .selectExpr(
                "sum(n_failures)",
                "sum(n_others)",
                f"sum(if(batch_no > {last_trained}, n_failures, 0))",
            )
            .first()
        )
        if (
            min(n_failures, n_others) >= MIN_ROWS_PER_LABEL
            and n_new_failures >= min_new_failures
        ):
            history = assign_main_fit(
                add_label(scored_table.appended(before=last_scored + 1))
            ).withColumn("held_out", F.lit(False))
            save_model(
                prepare_fits(history, rebalancer).model(params), registry, last_scored
            )

    counts_stream = output.spark.readStream.schema(_BATCH_COUNTS_SCHEMA).parquet(
        f"{counts_table.path}/*"
    )
    return for_each_batch(counts_stream, output, "retraining", retrain_if_due)
