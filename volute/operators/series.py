"""Window functions over ordered series that may be too large for a single task.

A plain window sends an entire series to one task. This module range-partitions long series into slices at boundaries
(``cuts``) sampled from the sort key, so slices stay balanced even when the data is skewed in time. Each measure is
computed with an ordinary window within each slice, then propagated across slices using one summary row per slice.
The boundaries affect only load balancing, never results.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.sql import pushdown_barrier, exprs, format_column_list, quoted
from volute.operators.lookups import attach, collect_as_arrow, create_local_df
from volute.schema import SEED
from volute.sources.folders import materialize

MIN_SLICE_ROWS = 4_000
# Also applies to an unsplit series, which is a single slice.
MAX_SLICE_ROWS = 500_000
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 32
SAMPLES_PER_TASK = 100_000
# A series is split only if it would fill more than this many slices.
UNCUT_SLICES = 4
# At or above this row count, windows use one partition per slice's worth of rows instead of the session default.
MANY_ROWS = 1_000_000
# The search tree over the slice boundaries has a fan-out of 2**BITS_PER_NODE.
BITS_PER_NODE = 6


@dataclass(frozen=True)
class Measure:
    """A window calculation defined by SQL templates.

    ``within`` is the window expression over a slice's rows, and ``summary`` is the per-slice aggregate. ``across`` is
    the window expression over a series' summaries, and ``merge`` combines a row's slice-local result with the value
    carried in from other slices. The two flags indicate whether the summary and the window are sensitive to duplicates.
    """

    value: str
    within: str
    summary: str
    across: str
    merge: str = "coalesce({own}, {carried})"
    summary_counts_rows: bool = False
    window_counts_rows: bool = False


_LAST_IN_SLICE = "max_by({value}, if({value} IS NULL, NULL, {order}))"
_FIRST_IN_SLICE = "min_by({value}, if({value} IS NULL, NULL, {order}))"


def last_present(value: str) -> Measure:
    """Forward fill: the last non-null value at or before the current row."""
    return Measure(
        value,
        "last({value}, true) OVER {up_to}",
        _LAST_IN_SLICE,
        "last({value}, true) OVER {before}",
    )


def next_present(value: str) -> Measure:
    """Backward fill: the first non-null value at or after the current row."""
    return Measure(
        value,
        "last({value}, true) OVER {down_to}",
        _FIRST_IN_SLICE,
        "last({value}, true) OVER {after}",
    )


def previous(value: str) -> Measure:
    """Lag ignoring nulls: the last non-null value before the current row. For a struct, this is the previous row's."""
    return Measure(
        value,
        "last({value}, true) OVER {before}",
        _LAST_IN_SLICE,
        "last({value}, true) OVER {before}",
    )


def following(value: str) -> Measure:
    """Lead: the next row's value, or null on the last row of a series. ``value`` must never be null."""
    lead = "lead({value}) OVER {ordered}"
    return Measure(value, lead, _FIRST_IN_SLICE, lead, window_counts_rows=True)


def running_min(value: str) -> Measure:
    """Cumulative minimum, including the current row."""
    merge = "least({own}, {carried})"
    return Measure(
        value,
        "min({value}) OVER {up_to}",
        "min({value})",
        "min({value}) OVER {before}",
        merge,
    )


def running_max(value: str) -> Measure:
    """Cumulative maximum, including the current row."""
    merge = "greatest({own}, {carried})"
    return Measure(
        value,
        "max({value}) OVER {up_to}",
        "max({value})",
        "max({value}) OVER {before}",
        merge,
    )


def earlier_max(value: str) -> Measure:
    """Cumulative maximum, excluding the current row."""
    return replace(running_max(value), within="max({value}) OVER {before}")


def running_sum(value: str) -> Measure:
    """Cumulative sum, including the current row. ``value`` must never be null."""
    merge = "{own} + coalesce({carried}, 0)"
    return Measure(
        value,
        "sum({value}) OVER {up_to}",
        "sum({value})",
        "sum({value}) OVER {before}",
        merge,
        True,
        True,
    )


def total(value: str) -> Measure:
    """Sum over the entire series."""
    merge = "coalesce({carried}, {own})"
    return Measure(
        value,
        "sum({value}) OVER {whole}",
        "sum({value})",
        "sum({value}) OVER {whole}",
        merge,
        True,
        True,
    )


def position() -> Measure:
    """Row number within the series, starting at 1."""
    return replace(
        running_sum("1"),
        within="bigint(dense_rank() OVER {ordered})",
        window_counts_rows=False,
    )


def _build_window_specs(
    partition_cols: Sequence[str], order: Sequence[str]
) -> dict[str, str]:
    partition_by = (
        f"PARTITION BY {format_column_list(partition_cols)}" if partition_cols else ""
    )
    ascending = f"{partition_by} ORDER BY {format_column_list(order)}"
    descending = (
        f"{partition_by} ORDER BY {', '.join(f'{quoted(name)} DESC' for name in order)}"
    )
    return {
        "ordered": f"({ascending})",
        "up_to": f"({ascending} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
        "before": f"({ascending} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "down_to": f"({descending} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
        "after": f"({descending} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "whole": f"({ascending} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    }


def _rows_per_slice(n_rows: int, parallelism: int) -> int:
    max_unsplit_rows = min(n_rows // max(parallelism, 8), MAX_SLICE_ROWS)
    return max(
        MIN_SLICE_ROWS, max_unsplit_rows // UNCUT_SLICES, math.ceil(n_rows / MAX_SLICES)
    )


def _select_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], step: int, n_partitions: int
) -> DataFrame:
    """Return every ``step``-th sampled point of each long series, in order. Range partitions are sorted separately."""
    sort_cols = [quoted(name) for name in sample.columns]
    return (
        sample.withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(n_partitions, *sort_cols, "_copy")
        .withColumn("_range", F.spark_partition_id())
        .groupBy("_range", *map(quoted, keys))
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({format_column_list(sample.columns)}))) AS _sample"
            )
        )
        .filter(f"size(_sample) > {UNCUT_SLICES * step}")
        .selectExpr(
            f"inline(filter(_sample, (point, place) -> place % {step} = {step - 1}))"
        )
        .orderBy(*sort_cols)
    )


def _rank_by_boundaries(df: DataFrame, cuts: Sequence[tuple]) -> DataFrame:
    """Add ``_rank``, the number of boundaries at or below ``_point``, and the adjacent ones, ``_below`` and ``_above``.

    ``cuts`` must be sorted. Each level of the search tree is attached as a small lookup table and binary-searched,
    entirely in generated code.
    """
    fanout = 2**BITS_PER_NODE
    boundaries = [None, *cuts]
    schema = f"_rank int, _fences array<struct<{df.schema['_point'].dataType.toNullable().toDDL()}>>"
    df = df.selectExpr("*", "0 AS _rank")
    for level in reversed(range(math.ceil(len(cuts).bit_length() / BITS_PER_NODE))):
        level_bounds = boundaries[:: fanout**level]
        records = [
            (start // fanout, level_bounds[start : start + fanout + 1])
            for start in range(0, len(level_bounds), fanout)
        ]
        nodes = create_local_df(df.sparkSession, records, schema)
        df = attach(
            df.drop("_fences", "_at"),
            nodes if len(records) == 1 else materialize(nodes),
            ["_rank"],
        )
        df = df.selectExpr("*", "0 AS _at")
        for stride in (2**bit for bit in reversed(range(BITS_PER_NODE))):
            df = df.withColumn(
                "_at",
                F.expr(
                    f"if(get(_fences, _at + {stride}) <= _point, _at + {stride}, _at)"
                ),
            )
        df = df.selectExpr(
            "* EXCEPT (_rank)", pushdown_barrier({"_rank": f"{fanout} * _rank + _at"})
        )
    return df.selectExpr(
        "* EXCEPT (_fences, _at)",
        "get(_fences, _at) AS _below",
        "get(_fences, _at + 1) AS _above",
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must uniquely identify distinct rows in a series.

    Create one with ``plan``. Constructing it directly leaves every series unsplit, which suits series of bounded length.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = field(default=(), repr=False)
    n_tasks: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> "Series":
        """Choose slice boundaries for long series from the row count and a sample of the key and order columns.

        Once there are ``MAX_SLICES`` slices, slice size grows with the input, which caps the sample size and the
        number of boundaries. ``df`` only needs the same distribution as the data to be scanned, so pass the cheapest
        such DataFrame.
        """
        n_rows = df.count() if n_rows is None else n_rows
        slice_rows = _rows_per_slice(
            n_rows, df.sparkSession.sparkContext.defaultParallelism
        )
        if n_rows <= UNCUT_SLICES * slice_rows:
            return cls(keys, order)
        step = min(SAMPLES_PER_SLICE, slice_rows)
        sample = df.selectExpr(*map(quoted, [*keys, *order])).sample(
            step / slice_rows, SEED
        )
        boundaries = _select_slice_boundaries(
            sample, keys, step, math.ceil(n_rows * step / slice_rows / SAMPLES_PER_TASK)
        )
        n_tasks = math.ceil(n_rows / slice_rows) if n_rows >= MANY_ROWS else None
        return cls(
            keys,
            order,
            tuple(
                zip(
                    *collect_as_arrow(boundaries, 2 * MAX_SLICES, "The cuts")
                    .to_pydict()
                    .values()
                )
            ),
            n_tasks,
        )

    def scan(
        self, df: DataFrame, *steps: Mapping[str, Measure], distinct: bool = False
    ) -> DataFrame:
        """Add or replace one column per measure. A step's measures may reference columns from earlier steps.

        With ``distinct``, rows are deduplicated on the key and order columns. This reuses the window's shuffle,
        so no extra shuffle is needed.
        """
        unshuffled = self._sliced(df) if self.cuts else df
        df = self._dealt(self._without_floods(unshuffled) if distinct else unshuffled)
        for measures in steps:
            df = unshuffled = self._measure(df, unshuffled, measures, distinct)
            distinct = False
        return df.drop("_slice", "_on_cut")

    @property
    def _piece(self) -> list[str]:
        return [*self.keys, "_slice"] if self.cuts else [*self.keys]

    def _dealt(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.n_tasks, *map(quoted, self._piece))
            if self.n_tasks
            else df
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID: the number of boundaries at or below it, or -1 if its series is unsplit."""
        points = df.selectExpr(
            "*", f"struct({format_column_list([*self.keys, *self.order])}) AS _point"
        )
        is_split = " OR ".join(
            " AND ".join(
                [
                    f"{boundary} IS NOT NULL",
                    *(
                        f"{boundary}.{quoted(key)} <=> {quoted(key)}"
                        for key in self.keys
                    ),
                ]
            )
            for boundary in ("_below", "_above")
        )
        slice_exprs = {
            "_slice": f"if({is_split}, _rank, -1)",
            "_on_cut": "_below <=> _point" if self._has_floods else "false",
        }
        ranked = _rank_by_boundaries(points, self.cuts)
        return ranked.selectExpr(
            *map(quoted, df.columns), pushdown_barrier(slice_exprs)
        )

    @property
    def _has_floods(self) -> bool:
        """Whether any boundary repeats, indicating a hot key: a row with enough duplicates to fill a slice."""
        return len(set(self.cuts)) < len(self.cuts)

    def _without_floods(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot keys map-side, before a shuffle sends all their duplicates to one task."""
        if not self._has_floods:
            return df
        return df.filter("NOT _on_cut").union(
            df.filter("_on_cut").dropDuplicates([*self.keys, *self.order])
        )

    def _windowed(
        self, df: DataFrame, measures: Sequence[Measure], distinct: bool
    ) -> DataFrame:
        """Add each measure's slice-local result. Deduplication reuses the same window where possible."""
        if distinct and any(measure.window_counts_rows for measure in measures):
            df = self._windowed(df, [], distinct)
            distinct = False
        windows = _build_window_specs(self._piece, self.order)
        local_exprs = [
            f"{m.within.format(value=f'({m.value})', **windows)} AS _own{i}"
            for i, m in enumerate(measures)
        ]
        if not distinct:
            return df.selectExpr("*", *local_exprs)
        is_first = f"rank() OVER {windows['ordered']} = row_number() OVER {windows['ordered']} AS _first_copy"
        return (
            df.selectExpr("*", *local_exprs, is_first)
            .filter("_first_copy")
            .drop("_first_copy")
        )

    def _measure(
        self,
        df: DataFrame,
        unshuffled: DataFrame,
        measures_by_name: Mapping[str, Measure],
        distinct: bool,
    ) -> DataFrame:
        measures = list(measures_by_name.values())
        windowed = self._windowed(df, measures, distinct)
        if self.cuts and measures:
            # There are at most two carry rows per boundary, so MAX_SLICES bounds the broadcast size.
            carry_df = F.broadcast(
                self._carry(unshuffled.filter("_slice >= 0"), measures, distinct)
            )
            join_condition = " AND ".join(
                f"{quoted(name)} <=> _piece{i}" for i, name in enumerate(self._piece)
            )
            windowed = windowed.join(carry_df, F.expr(join_condition), "left")
        columns = {name: quoted(name) for name in df.columns}
        for i, (name, measure) in enumerate(measures_by_name.items()):
            merged = (
                measure.merge.format(own=f"_own{i}", carried=f"_carried{i}")
                if self.cuts
                else f"_own{i}"
            )
            columns[name] = f"{merged} AS {quoted(name)}"
        return windowed.selectExpr(*columns.values())

    def _carry(
        self, df: DataFrame, measures: Sequence[Measure], distinct: bool
    ) -> DataFrame:
        """Compute the values carried into each slice from the other slices of its series.

        Duplicate-insensitive summaries skip deduplication, which avoids shuffling the input rows.
        """
        partition_cols = [quoted(name) for name in self._piece]
        order = f"struct({format_column_list(self.order)})"
        distinct_aggs, regular_aggs = [], []
        for i, measure in enumerate(measures):
            summary = f"{measure.summary.format(value=f'({measure.value})', order=order)} AS _summary{i}"
            (
                distinct_aggs
                if distinct and measure.summary_counts_rows
                else regular_aggs
            ).append(summary)
        summary_dfs = (
            [df.groupBy(*partition_cols).agg(*exprs(*regular_aggs))]
            if regular_aggs
            else []
        )
        if distinct_aggs:
            deduplicated = self._windowed(
                self._dealt(self._without_floods(df)), [], distinct
            )
            summary_dfs.append(
                deduplicated.groupBy(*partition_cols).agg(*exprs(*distinct_aggs))
            )
        summaries = summary_dfs[0]
        if len(summary_dfs) > 1:
            merge_aggs = (
                f"any_value(_summary{i}, true) AS _summary{i}"
                for i in range(len(measures))
            )
            summaries = (
                summaries.unionByName(summary_dfs[1], allowMissingColumns=True)
                .groupBy(*partition_cols)
                .agg(*exprs(*merge_aggs))
            )
        # The summaries are small, but without _is_cut Spark would warn of an unpartitioned window when keys is empty.
        windows = _build_window_specs([*self.keys, "_is_cut"], ["_slice"])
        return summaries.selectExpr("*", "_slice >= 0 AS _is_cut").selectExpr(
            *(f"{name} AS _piece{i}" for i, name in enumerate(partition_cols)),
            *(
                f"{m.across.format(value=f'_summary{i}', **windows)} AS _carried{i}"
                for i, m in enumerate(measures)
            ),
        )
