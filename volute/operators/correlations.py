"""Pairwise Pearson correlations between columns with missing values.

Spark's correlation matrix requires complete rows, and one aggregate per pair is slow. Instead, each partition computes
the central moments of every column pair with a few matrix products, and Spark merges the partial results.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volute.functions.sql import exprs, format_column_list
from volute.functions.vectors import to_matrix


class _Moments(NamedTuple):
    """Pairwise statistics. Entry [a, b] describes column a over the rows where both a and b are non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _compute_moments(values: np.ndarray) -> _Moments:
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    shift = np.nansum(values, axis=0) / np.maximum(not_null.sum(axis=0), 1)
    shifted = np.where(not_null, values - shift, 0)
    n, sums = weights.T @ weights, shifted.T @ weights
    mean = sums / np.maximum(n, 1)
    min_values, max_values = (
        np.column_stack(
            [
                ufunc.reduce(values[row_mask], axis=0, initial=np.nan)
                for row_mask in not_null.T
            ]
        )
        for ufunc in (np.fmin, np.fmax)
    )
    squares = (shifted**2).T @ weights - sums * mean
    products = shifted.T @ shifted - sums * mean.T
    return _Moments(n, mean + shift[:, None], squares, products, min_values, max_values)


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    n = first.n + second.n
    delta = second.mean - first.mean
    second_weight = second.n / np.maximum(n, 1)
    return _Moments(
        n,
        first.mean + delta * second_weight,
        first.squares + second.squares + delta * delta * first.n * second_weight,
        first.products + second.products + delta * delta.T * first.n * second_weight,
        np.fmin(first.low, second.low),
        np.fmax(first.high, second.high),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair over the ``n`` rows where both are non-null.

    The correlation is null if either column is constant over those rows.
    """
    columns = sorted(columns)
    a, b = np.triu_indices(len(columns), 1)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_moments = _compute_moments(np.empty((0, len(columns))))
        moments = reduce(
            _merge_moments,
            (_compute_moments(to_matrix(batch["vector"])) for batch in batches),
            empty_moments,
        )
        moment_arrays = {
            f"{name}_{side}": pa.array(matrix[indices], from_pandas=True)
            for side, indices in (("a", (a, b)), ("b", (b, a)))
            for name, matrix in moments._asdict().items()
        }
        yield pa.record_batch(
            {
                "column_a": np.take(columns, a),
                "column_b": np.take(columns, b),
                **moment_arrays,
            }
        )

    def build_comoment_expr(partial_col: str, x: str, y: str) -> str:
        return f"sum({partial_col} + n_a * (mean_{x} - overall_{x}) * (mean_{y} - overall_{y}))"

    schema = ", ".join(
        f"{name}_{side} double" for side in "ab" for name in _Moments._fields
    )
    window = "OVER (PARTITION BY column_a, column_b)"
    denominator = " * ".join(
        f"sqrt({build_comoment_expr(f'squares_{side}', side, side)})" for side in "ab"
    )
    coefficient = (
        f"try_divide({build_comoment_expr('products_a', 'a', 'b')}, {denominator})"
    )
    return (
        df.selectExpr(
            f"cast(array({format_column_list(columns)}) AS array<double>) AS vector"
        )
        .mapInArrow(
            compute_partition_moments, f"column_a string, column_b string, {schema}"
        )
        .selectExpr(
            "*",
            *(
                f"try_divide(sum(n_a * mean_{s}) {window}, sum(n_a) {window}) AS overall_{s}"
                for s in "ab"
            ),
        )
        .groupBy("column_a", "column_b")
        .agg(
            *exprs(
                "bigint(sum(n_a)) AS n",
                f"if(min(low_a) < max(high_a) AND min(low_b) < max(high_b), {coefficient}, NULL) AS correlation",
            )
        )
    )
