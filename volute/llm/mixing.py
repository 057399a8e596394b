"""Mix data sources to target weights using only DataFrame functions.

Each source gets a word budget, filled with as many full epochs as fit. The remainder comes from weighted sampling
without replacement: each document gets an exponentially distributed key divided by its quality, and documents are
selected in key order until the budget is reached (Efraimidis and Spirakis, IPL 2006). This yields one cutoff key per
source, so only keys and sizes are sorted, without shuffling the texts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.draws import seeded_hash, to_unit_interval
from volute.llm.tables import unique_column_name
from volute.llm.words import SYMBOLS, WORD_PATTERN
from volute.operators.lookups import prepare_join_side
from volute.schema import SEED
from volute.sources.folders import materialize

BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0
MIN_QUALITY = 1e-6


def with_exclusive_prefix_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before``, the sum of each value column over the preceding rows with the same key.

    To handle skewed keys, rows are range-partitioned into even slices. Each slice is summed independently and then
    offset by the total of the preceding slices.
    """
    partitioned = materialize(
        df.repartitionByRange(*key_cols, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("piece", F.struct(*key_cols, "slice"))
    # With no key columns this window runs in a single task, but it only receives one row per slice.
    slice_window = Window.partitionBy(*key_cols, F.col("slice") >= 0).orderBy("slice")
    row_window = Window.partitionBy("piece").orderBy(*order_cols)

    def sum_preceding(name: str, window: Window) -> Column:
        return F.coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    # Only a slice's first key can continue from the previous slice, so there is at most one row per slice.
    offsets = (
        partitioned.groupBy("piece", *key_cols, "slice")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "piece",
            F.row_number().over(slice_window).alias("slice_no"),
            F.struct(
                *(sum_preceding(name, slice_window).alias(name) for name in value_cols)
            ).alias("carried"),
        )
        .filter("slice_no > 1")
    )
    sums = {
        f"{name}_before": sum_preceding(name, row_window)
        + F.coalesce(f"carried.{name}", F.lit(0))
        for name in value_cols
    }
    return (
        partitioned.join(F.broadcast(offsets), "piece", "left")
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def make_cyclic_weighting(*weights: float) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns ``weights`` round-robin to sources in code-point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.selectExpr("*", "source IS NULL AS is_unnamed", "1 AS n")
        ranked = with_exclusive_prefix_sums(
            rank_input, [], ["is_unnamed", "source"], ["n"]
        )
        weight = F.lit([float(value) for value in weights])[
            (F.col("n_before") % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def prose_quality() -> Column:
    """Score ``text`` by markup symbol density: 1 with no symbols, and 0.5 with one symbol per 20 bytes."""
    n_symbols = F.regexp_count("text", F.lit(f"[{SYMBOLS}]"))
    return 1 / (1 + 20.0 * n_symbols / F.greatest(F.octet_length("text"), F.lit(1)))


def with_sampling_keys(
    docs: DataFrame, quality: Column | None = None, seed: int = SEED
) -> DataFrame:
    """Add ``size`` (the word count of ``text``) and ``sampling_key``, replacing existing columns with the same names.

    A null text has size 0. A null, NaN or non-positive quality is treated as ``MIN_QUALITY``. The random draw is a hash
    of ``doc_id``, or of the text if the ID is null, so reruns are deterministic and duplicate rows share a key.
    """
    weight = (prose_quality() if quality is None else quality).cast("double")
    uniform = F.expr(
        to_unit_interval(seeded_hash("mix", seed, "coalesce(doc_id, xxhash64(text))"))
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    sampling_key = -F.log1p(-uniform) / F.greatest(
        F.nanvl(weight, F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    return docs.withColumns({"size": n_words, "sampling_key": sampling_key})


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by allocating the budget by ``weight`` and redistributing any excess over its cap.

    Uses water-filling: all uncapped sources get the same allocation per unit of weight. Sources reach their caps in
    order of size / weight. Capping too few or too many gives a lower fill level, so the correct level is the maximum.
    """
    weighted = sources.filter("weight > 0").withColumn(
        "size_per_weight", F.expr("source_size / weight")
    )
    total_words, total_weight = sources.selectExpr(
        "sum(source_size)", "sum(if(weight > 0, weight, 0))"
    ).first()
    prefix_sums = with_exclusive_prefix_sums(
        weighted, [], ["size_per_weight", "source"], ["source_size", "weight"]
    )
    remaining_budget = (
        budget_share * (total_words or 0) - max_epochs * prefix_sums.source_size_before
    )
    remaining_weight = F.greatest(
        (total_weight or 0.0) - prefix_sums.weight_before, prefix_sums.weight
    )
    fill_level = (
        prefix_sums.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    allocation = fill_level * F.greatest("weight", F.lit(0.0))
    return sources.withColumn(
        "target", F.least(allocation, float(max_epochs) * F.col("source_size"))
    )


def compute_sampling_cutoffs(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the cutoff ``last_key`` per ``source_group`` for the part of ``target`` left after its full ``epochs``."""
    return (
        with_exclusive_prefix_sums(
            key_sizes, ["source_group"], ["sampling_key"], ["size"]
        )
        .join(targets, "source_group")
        .filter("size_before + size / 2 < target - epochs * source_size")
        # Group by the nested field: Spark won't split a skewed join key if the next aggregate reuses its partitioning.
        .groupBy("source_group.source")
        .agg(F.max("sampling_key").alias("last_key"))
        .selectExpr("struct(source) AS source_group", "last_key")
    )


def mix_sources(
    docs: DataFrame,
    assign_weights: Callable[[DataFrame], DataFrame],
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    ``docs`` must come from ``with_sampling_keys`` and have a ``source`` column; existing output columns are replaced.
    ``assign_weights`` adds a ``weight`` column to a DataFrame of sources. The total budget is ``budget_share`` times
    the corpus word count, and each source is capped at ``max_epochs`` times its own word count. The sampled word count
    differs from the target by at most half the size of the document at the cutoff.

    A null source is treated like any other. Sources with no words or no positive weight contribute nothing. Rows with
    the same sampling key, such as duplicates, are included or excluded together.
    """
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source")
    join_col = unique_column_name(docs, "source_group")
    key_sizes = materialize(
        docs.groupBy(join_key.alias("source_group"), "sampling_key").agg(
            F.sum("size").alias("size")
        )
    )
    source_sizes = (
        key_sizes.groupBy("source_group")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "source_group.source")
    )
    targets = prepare_join_side(
        compute_source_targets(
            materialize(assign_weights(materialize(source_sizes))),
            budget_share,
            max_epochs,
        )
        .select("source_group", "source_size", "target")
        .withColumn(
            "epochs", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
    )
    cutoffs = compute_sampling_cutoffs(key_sizes, targets)
    plan_col = unique_column_name(docs, "plan")
    plans = cutoffs.unionByName(targets, allowMissingColumns=True).groupBy(
        F.col("source_group").alias(join_col)
    )
    fields = (
        F.max(name).alias(name)
        for name in ("source_size", "target", "epochs", "last_key")
    )
    plan = F.col(plan_col)
    copies = plan["epochs"] + F.when(
        F.col("sampling_key") <= plan["last_key"], 1
    ).otherwise(0)
    return (
        docs.withColumn(join_col, join_key)
        .join(prepare_join_side(plans.agg(F.struct(*fields).alias(plan_col))), join_col)
        .withColumns(
            {
                "source_size": plan["source_size"],
                "target": plan["target"],
                "copies": copies,
            }
        )
        .drop(join_col, plan_col)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``epoch`` column."""
    return mixed_docs.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )
