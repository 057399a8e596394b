"""Helpers for converting ``array<double>`` columns between Arrow and NumPy on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector. Nulls become NaN."""
    vectors = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def group_indices_by_key(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (key, row indices) pair for each distinct value of an integer column."""
    keys = column.to_numpy()
    order = keys.argsort(kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def make_squared_distance_fn(targets: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes squared distances from vectors to all targets in one matrix multiplication.

    The results are accurate to about 1e-15 relative to the vectors' squared norms.
    """
    augmented_targets = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), (targets**2).sum(axis=1)]
    )
    return (
        lambda vectors: np.column_stack(
            [vectors, (vectors**2).sum(axis=1), np.ones(len(vectors))]
        )
        @ augmented_targets
    )
