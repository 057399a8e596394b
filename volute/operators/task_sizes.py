"""Partition sizing for Spark ML estimators, which cache each partition as one block and read it on every pass."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@contextmanager
def in_bounded_tasks(rows: DataFrame, task_rows: int) -> Iterator[DataFrame]:
    """Yield ``rows``, repartitioned and persisted within the context if any partition exceeds ``task_rows`` rows."""
    partition_sizes = rows.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = partition_sizes.selectExpr(
        "sum(count)", "coalesce(max(count), 0)"
    ).first()
    if max_partition_rows <= task_rows:
        yield rows
        return
    n_partitions = max(
        math.ceil(n_rows / task_rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    indexed = rows.withColumn("_place", F.monotonically_increasing_id())
    # Estimators sample by row position, so row order must not depend on the order in which shuffle blocks arrive.
    repartitioned = (
        indexed.repartition(n_partitions, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
    try:
        # Fitting runs several queries on its input, so persist it to avoid repeating the shuffle.
        yield repartitioned.persist(StorageLevel.DISK_ONLY)
    finally:
        repartitioned.unpersist()
