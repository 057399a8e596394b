"""Column selection and encoding: null profiling, dropping sparse and unnamed columns, and one-hot encoding."""

import re
from collections.abc import Callable, Sequence
from itertools import batched, chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.sql import exprs, quoted, unpivot_columns
from volute.functions.values import finite_or_null, has_status
from volute.operators.lookups import (
    attach,
    count_rows,
    collect_as_arrow,
    materialize_for_reuse,
)
from volute.operators.series import Series, position
from volute.schema import require_columns
from volute.sources.folders import materialize

MAX_NULL_PCT = 50.0
MAX_INDICATOR_COLUMNS = 1_000
# An exported row index has "unnamed" in its header, or a blank header, which Spark's CSV reader calls _c0.
INDEX_COLUMN_PATTERN = r"unnamed|^_c[0-9]+$"

_BITS_PER_MASK = 63


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    return require_columns(df, names).drop(*names)


def drop_columns_matching(
    df: DataFrame, pattern: str = INDEX_COLUMN_PATTERN
) -> DataFrame:
    """Drop columns whose name contains a case-insensitive match for the regular expression."""
    return df.drop(
        *(name for name in df.columns if re.search(pattern, name, re.IGNORECASE))
    )


def _get_float_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    return {
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("double", "float")
    }


def missing_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the floating-point columns among ``columns``."""
    float_cols = _get_float_columns(df, columns)
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(quoted(name))} AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def _mask_names(columns: Sequence[str]) -> list[str]:
    return [f"_mask{i}" for i, _ in enumerate(batched(columns, _BITS_PER_MASK))]


def _with_missing_masks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the bitmask columns named by ``_mask_names``, with a bit set for each missing value."""
    float_cols = _get_float_columns(df, columns)
    value_exprs = (
        finite_or_null(quoted(name)) if name in float_cols else quoted(name)
        for name in columns
    )
    mask_exprs = (
        " | ".join(
            f"if({value} IS NULL, {1 << bit}L, 0L)" for bit, value in enumerate(batch)
        )
        + f" AS {mask}"
        for mask, batch in zip(
            _mask_names(columns), batched(value_exprs, _BITS_PER_MASK)
        )
    )
    return df.selectExpr("*", *mask_exprs)


def with_missing_bits(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, tuple[str, int]]]:
    """Return ``df`` with missing-value bitmasks added, and a mapping from each column to its (mask, bit)."""
    mask_groups = zip(_mask_names(columns), batched(columns, _BITS_PER_MASK))
    return _with_missing_masks(df, columns), {
        name: (mask, bit)
        for mask, names in mask_groups
        for bit, name in enumerate(names)
    }


def null_profile(
    df: DataFrame,
    columns: Sequence[str],
    identity: Sequence[str] = (),
    max_null_pct: float = MAX_NULL_PCT,
) -> DataFrame:
    """Count each column's missing values and flag columns above ``max_null_pct`` as sparse.

    If ``identity`` is given, rows with the same key and null pattern count once. Deduplication shuffles only one bit
    per profiled column.
    """
    masks_df = _with_missing_masks(df, columns).selectExpr(
        *map(quoted, identity), *_mask_names(columns)
    )
    return _profile_missing_masks(
        masks_df.distinct() if identity else masks_df, columns, max_null_pct
    )


def _profile_missing_masks(
    df: DataFrame, columns: Sequence[str], max_null_pct: float
) -> DataFrame:
    mask_groups = zip(_mask_names(columns), batched(columns, _BITS_PER_MASK))
    is_null = {
        name: f"getbit({mask}, {bit})"
        for mask, names in mask_groups
        for bit, name in enumerate(names)
    }
    counts = df.agg(
        *exprs(
            "count(*) AS n_rows",
            *(
                f"coalesce(sum({bit}), 0) AS {quoted(name)}"
                for name, bit in is_null.items()
            ),
        )
    )
    return counts.selectExpr(
        "n_rows",
        unpivot_columns("column_name", columns, lambda name: {"n_null": quoted(name)}),
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_null",
        "try_divide(100 * n_null, n_rows) AS null_pct",
        f"100 * n_null > {max_null_pct} * n_rows AS is_sparse",
    )


def drop_sparse_columns(
    df: DataFrame,
    columns: Sequence[str],
    identity: Sequence[str] = (),
    max_null_pct: float = MAX_NULL_PCT,
    min_non_null: int = 0,
) -> DataFrame:
    """Drop columns with more than ``max_null_pct`` percent missing or fewer than ``min_non_null`` non-null values."""
    profile = (
        null_profile(df, columns, identity, max_null_pct).collect() if columns else []
    )
    return df.drop(
        *(
            row.column_name
            for row in profile
            if row.is_sparse or row.n_rows - row.n_null < min_non_null
        )
    )


def materialize_without_sparse_columns(
    df: DataFrame,
    columns: Sequence[str],
    fill_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    max_null_pct: float = MAX_NULL_PCT,
) -> DataFrame:
    """Materialize the imputed rows and drop columns that were over ``max_null_pct`` percent missing before imputation.

    ``fill_fn`` deduplicates the rows and must preserve the bitmask columns whose names it receives. These record which
    values were missing, so the data is read only once and counting nulls needs no separate shuffle.
    """
    mask_cols = _mask_names(columns)
    filled_df = materialize(fill_fn(_with_missing_masks(df, columns), mask_cols))
    profile = (
        _profile_missing_masks(filled_df, columns, max_null_pct).collect()
        if columns
        else []
    )
    return filled_df.drop(
        *mask_cols, *(row.column_name for row in profile if row.is_sparse)
    )


def _get_distinct_categories(df: DataFrame, column: str) -> DataFrame:
    return (
        df.selectExpr(f"{quoted(column)} AS category")
        .filter("category IS NOT NULL")
        .distinct()
    )


def one_hot_encode(
    df: DataFrame, column: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Replace a string column with a 0/1 column ``<column>_<value>`` per category. Null is encoded as all zeros.

    Inferred categories are sorted. Spark column names are case-insensitive, so colliding names get a suffix: ``_2``,
    ``_3``, ...
    """
    if categories is None:
        category_table = collect_as_arrow(
            _get_distinct_categories(df, column),
            MAX_INDICATOR_COLUMNS,
            f"The values of {column}",
        )
        categories = sorted(category_table["category"].to_pylist())
    select_exprs = {name.lower(): quoted(name) for name in df.columns if name != column}
    for value in categories:
        candidate_names = chain(
            [f"{column}_{value}"], (f"{column}_{value}_{suffix}" for suffix in count(2))
        )
        name = next(
            name for name in candidate_names if name.lower() not in select_exprs
        )
        select_exprs[name.lower()] = (
            f"int({has_status(value, column)}) AS {quoted(name)}"
        )
    return df.selectExpr(*select_exprs.values())


def one_hot_encode_long(
    df: DataFrame, column: str, identity: Sequence[str]
) -> DataFrame:
    """Long-format ``one_hot_encode`` for any cardinality: return one row per ``identity`` key and category."""
    distinct_df = materialize_for_reuse(_get_distinct_categories(df, column))
    n_categories = count_rows(distinct_df)
    indexed_df = Series.plan(distinct_df, [], ["category"], n_categories).scan(
        distinct_df, {"place": position()}
    )
    category_lookup = materialize_for_reuse(
        indexed_df.selectExpr("category", "int(place - 1) AS column_no")
    )
    exploded_df = (
        df.select(*map(quoted, [*identity, column]))
        .distinct()
        .withColumn("column_no", F.expr(f"explode(sequence(0, {n_categories - 1}))"))
    )
    return attach(exploded_df, category_lookup, ["column_no"]).select(
        *map(quoted, identity),
        "column_no",
        F.concat(F.lit(f"{column}_"), "category").alias("column_name"),
        F.expr(f"int({quoted(column)} <=> category) AS indicator"),
    )
