"""Exact-size samples, splits and folds that are independent of partitioning and physical row order."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.draws import seeded_hash, to_unit_interval
from volute.functions.sql import exprs, format_column_list
from volute.operators.history import READING_ID
from volute.operators.lookups import (
    attach,
    count_rows,
    collect_to_local_df,
    materialize_for_reuse,
)
from volute.operators.series import Series, position, total
from volute.schema import SEED

TEST_SHARE = 0.3
N_FOLDS = 3
DRAWS_PER_BAND = 1_000
SPLIT_EXPR = "if(held_out, 'test', 'train') AS split"


def as_fraction(ratio: float) -> Fraction:
    """Convert a ratio to a fraction to avoid floating-point error, so that 0.3 of ten rows is exactly three."""
    return Fraction(ratio).limit_denominator(100_000)


def mark_sample(
    df: DataFrame,
    quotas: DataFrame,
    group_cols: Sequence[str],
    hash_expr: str,
    output_col: str,
) -> DataFrame:
    """Add a boolean column that flags exactly ``quota`` of each group's ``n`` rows: those with the lowest hashes.

    ``quotas`` has ``n`` and ``quota`` per group. Rows with a null hash are excluded from ``n`` and never flagged.
    """
    with_cutoffs = attach(
        df,
        _materialize_cutoffs(quotas, _cutoffs(df, quotas, group_cols, hash_expr)),
        group_cols,
        "left",
    )
    return with_cutoffs.withColumn(
        output_col, F.expr(f"coalesce({hash_expr} <= _cutoff, false)")
    ).drop("_cutoff")


def _materialize_cutoffs(quotas: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Collect the cutoffs to the driver if the quotas are local, since they are no larger; else materialize them."""
    return (
        collect_to_local_df(cutoffs, count_rows(quotas))
        if quotas.isLocal()
        else materialize_for_reuse(cutoffs)
    )


def _cutoffs(
    df: DataFrame, quotas: DataFrame, group_cols: Sequence[str], hash_expr: str
) -> DataFrame:
    """Compute ``_cutoff``, the hash at rank ``quota``, for each group with a positive quota.

    Hashes are uniform, so a row's rank can be estimated to within a few times ``sqrt(quota)``. Only hashes that close
    to the cutoff are collected (Meng, "Scalable Simple Random Sampling", ICML 2013), and the input rows are not
    shuffled. The hashes are grouped into bands of bounded size, whose cumulative counts locate the cutoff's band.
    """
    expected_rank = f"{to_unit_interval('_draw')} * n"
    margin = "(8 * sqrt(quota) + 40)"
    band_expr = f"if({expected_rank} < quota - {margin}, -1, floor({expected_rank} / {DRAWS_PER_BAND})) AS band"
    preceding_window = f"PARTITION BY {format_column_list([*group_cols, 'quota'])} ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        attach(df.selectExpr(*group_cols, f"{hash_expr} AS _draw"), quotas, group_cols)
        .filter(f"quota > 0 AND {expected_rank} < quota + {margin}")
        .groupBy(*group_cols, "quota", F.expr(band_expr))
        .agg(
            *exprs(
                "count(*) AS n",
                f"collect_list(if({expected_rank} < quota - {margin}, NULL, _draw)) AS draws",
            )
        )
        .selectExpr(
            *group_cols,
            "quota",
            "draws",
            f"quota - coalesce(sum(n) OVER ({preceding_window}), 0) AS place",
        )
        .groupBy(*group_cols, "quota")
        .agg(F.expr("max(get(sort_array(draws), try_cast(place - 1 AS int))) AS found"))
        .selectExpr(
            *group_cols,
            "coalesce(found, raise_error('Draws are not uniform')) AS _cutoff",
        )
    )


def mark_holdout(
    df: DataFrame,
    fraction: float = TEST_SHARE,
    strata: Sequence[str] = (),
    identity: Sequence[str] = READING_ID,
    seed: int = SEED,
) -> DataFrame:
    """Add ``held_out``, true for exactly ``ceil(fraction * n)`` random rows of each stratum's ``n`` distinct rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to hold out must lie from 0 to 1, not {fraction}")
    numerator, denominator = as_fraction(fraction).as_integer_ratio()
    quota_expr = (
        f"(count(*) * {numerator} + {denominator - 1}) div {denominator} AS quota"
    )
    quotas = df.groupBy(*strata).agg(*exprs("count(*) AS n", quota_expr))
    quotas = materialize_for_reuse(quotas) if strata else collect_to_local_df(quotas)
    return mark_sample(
        df, quotas, strata, seeded_hash("holdout", seed, *identity), "held_out"
    )


def _fold_boundaries_sql(count_expr: str, n_folds: int) -> list[str]:
    """Return SQL for the end position of each fold but the last, given the row count. Larger folds come first."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    return [
        f"{k} * ({count_expr} div {n_folds}) + least({k}, {count_expr} % {n_folds})"
        for k in range(1, n_folds)
    ]


def assign_folds(
    df: DataFrame, order_cols: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a stratified ``fold``: split each label's ordered rows into contiguous, near-equal folds, larger first.

    ``order_cols`` must uniquely identify each row. Only those columns are ranked; the full rows are not shuffled.
    """
    keys_df = df.select("label", *order_cols)
    boundaries = _fold_boundaries_sql("_n", n_folds)
    ranked = Series.plan(keys_df, ["label"], order_cols).scan(
        keys_df, {"_place": position(), "_n": total("1")}
    )
    sort_key = f"struct({format_column_list(order_cols)})"
    fold_starts = (
        ranked.filter(f"_place - 1 IN ({', '.join(boundaries)})")
        .groupBy("label")
        .agg(F.expr(f"collect_list({sort_key}) AS _starts"))
    )
    fold_expr = " + ".join(
        [
            "1",
            *(f"if({sort_key} >= get(_starts, {i}), 1, 0)" for i in range(n_folds - 1)),
        ]
    )
    return (
        attach(df, materialize_for_reuse(fold_starts), ["label"], "left")
        .withColumn("fold", F.expr(fold_expr))
        .drop("_starts")
    )


def assign_random_folds(
    df: DataFrame, hash_expr: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Like ``assign_folds``, but ordered by a random hash. Only hashes near fold boundaries are shuffled and sorted."""
    boundaries_expr = f"posexplode(array({', '.join(_fold_boundaries_sql('n', n_folds))})) AS (_end_no, quota)"
    quotas = materialize_for_reuse(
        df.groupBy("label")
        .agg(F.expr("count(*) AS n"))
        .selectExpr("*", boundaries_expr)
    )
    per_boundary = df.withColumn(
        "_end_no", F.expr(f"explode(sequence(0, {n_folds - 2}))")
    )
    cutoffs = _cutoffs(per_boundary, quotas, ["label", "_end_no"], hash_expr)
    label_cutoffs = _materialize_cutoffs(
        quotas,
        cutoffs.groupBy("label").agg(F.expr("collect_list(_cutoff) AS _cutoffs")),
    )
    fold_expr = " + ".join(
        [
            "1",
            *(
                f"if({hash_expr} > get(_cutoffs, {i}), 1, 0)"
                for i in range(n_folds - 1)
            ),
        ]
    )
    return (
        attach(df, label_cutoffs, ["label"], "left")
        .withColumn("fold", F.expr(fold_expr))
        .drop("_cutoffs")
    )
