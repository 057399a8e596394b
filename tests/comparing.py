"""Helpers for running a job's reference SQL in DuckDB and comparing tables."""

from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use ``tolerance``; NaN and null are distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_cols:
        assert pc.is_null(actual[name]).equals(
            pc.is_null(expected[name])
        ), f"{name} is null in other rows"
    left, right = (
        table.to_pandas(integer_object_nulls=True) for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left.drop(columns=float_cols), right.drop(columns=float_cols), check_exact=True
    )
    pd.testing.assert_frame_equal(
        left[float_cols], right[float_cols], rtol=tolerance, atol=tolerance
    )


def load_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def to_indexed_pandas(data: DataFrame | pa.Table, *index_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by ``index_cols`` if given."""
    pdf = (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def brute_force_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2
