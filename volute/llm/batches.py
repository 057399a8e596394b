"""Helpers for running NumPy and Arrow code on executors with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from volute.llm.tables import unique_column_name

BATCH_BYTES = 1 << 20
COMBINE_BYTES = 24 << 20
MEMO_BYTES = 40 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size. Intermediate arrays use many times the memory of the batch itself."""
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def _to_arrow_arrays(columns: Sequence, fields: pa.Schema) -> list[pa.Array]:
    arrays = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    )
    return [
        (
            array.cast(field.type)
            if isinstance(array, pa.Array)
            else pa.array(array, field.type)
        )
        for array, field in zip(arrays, fields, strict=True)
    ]


def make_batch_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    read_ahead: int = 1,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``compute`` to each batch of a column and returns a struct of ``schema``.

    Spark runs directly chained UDFs in the same worker. A UDF whose output is larger than its input should prefetch
    several batches with ``read_ahead``: the worker's socket can stall when the buffers in both directions fill up.
    """
    _set_arrow_batch_size(spark)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in chain.from_iterable(batched(batches, read_ahead)):
            yield pa.StructArray.from_arrays(
                _to_arrow_arrays(compute(values), fields), fields=list(fields)
            )

    # Spark would inline and re-evaluate a deterministic UDF in every filter on its results.
    return F.arrow_udf(compute_structs, StructType.fromDDL(schema)).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_batch_columns(
    df: DataFrame, column: str, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to each batch of ``column``."""
    return with_struct_fields(
        df, make_batch_udf(df.sparkSession, compute, schema)(column)
    )


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields the columns of ``schema`` as NumPy or Arrow arrays."""
    _set_arrow_batch_size(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batch for batch in batches if len(batch)):
            yield pa.record_batch(_to_arrow_arrays(columns, fields), schema=fields)

    return df.mapInArrow(process_partition, schema)


def cache_per_worker(
    spark: SparkSession, build: Callable, *arguments: object
) -> Callable:
    """Broadcast the arguments and return a getter that lazily runs ``build(*arguments)`` once per worker process."""
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(build, *arguments))}
    )

    def get_or_build():
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["built"]

    return get_or_build


class BatchCache:
    """Memoizes a function over batches of distinct strings. The cache is cleared once it exceeds ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[list[str]], Iterable]) -> None:
        self._compute = compute
        self._known = {}
        self._n_bytes = 0

    def __call__(self, strings: pa.Array) -> list:
        if self._n_bytes > MEMO_BYTES:
            self._known, self._n_bytes = {}, 0
        cache = self._known
        keys = strings.to_numpy(zero_copy_only=False).tolist()
        if misses := [key for key in keys if key not in cache]:
            cache.update(zip(misses, self._compute(misses), strict=True))
            self._n_bytes += 140 * len(misses) + 3 * sum(map(len, misses))
        return [cache[key] for key in keys]


def sum_by_key(tables: Sequence[pa.Table]) -> pa.Table:
    """Concatenate the tables, group by the first column and sum the remaining columns."""
    key, *count_cols = tables[0].column_names
    totals = (
        pa.concat_tables(tables)
        .group_by(key, use_threads=False)
        .aggregate([(name, "sum") for name in count_cols])
    )
    return totals.select([key, *(f"{name}_sum" for name in count_cols)]).rename_columns(
        [key, *count_cols]
    )


def combine_partial_sums(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Pre-aggregate a task's count tables, flushing partial sums whenever the buffer exceeds ``COMBINE_BYTES``."""
    buffer, n_bytes = [], 0
    for table in tables:
        buffer.append(table)
        n_bytes += table.nbytes
        if n_bytes > COMBINE_BYTES:
            yield sum_by_key(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield sum_by_key(buffer)


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``count_fn`` to each partition and sum the resulting counts, grouped by the first column."""
    partial_sums = map_partitions(
        df,
        lambda batches: (
            table.columns for table in combine_partial_sums(count_fn(batches))
        ),
        schema,
    )
    key, *count_cols = partial_sums.columns
    return partial_sums.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each group of a partition sorted by integer keys, avoiding the overhead of a Spark call per tiny group."""
    buffer, current_key = [], None
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
