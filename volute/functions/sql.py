"""Helpers for building SQL strings safely."""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``."""
    return [F.expr(expression) for expression in expressions]


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def pushdown_barrier(fields: Mapping[str, str]) -> str:
    """Project expensive expressions as columns so that downstream filters do not re-evaluate them.

    Spark pushes a filter below a plain projection by inlining the projected expressions into it. It does not
    push one below a generator.
    """
    return f"inline(array({named_struct(fields)}))"


def unpivot_columns(
    name_column: str,
    columns: Iterable[str],
    get_fields: Callable[[str], Mapping[str, str]],
) -> str:
    """Build a generator that unpivots multiple measures: one row per column, with its name and ``get_fields(column)``."""
    structs = (
        named_struct({name_column: text(column), **get_fields(column)})
        for column in columns
    )
    return f"inline(array({', '.join(structs)}))"
