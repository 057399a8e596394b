"""DataFrame helpers for column naming, filtering and joins."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.sql import quoted
from volute.operators import lookups
from volute.sources.folders import materialize

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 20% at ten million keys.
FILTER_WORDS = 1 << 19

_BANDS_PER_DOUBLING = 16
_BITS_PER_KEY = 3


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_most_frequent(df: DataFrame, count: Column, size: int) -> DataFrame:
    """Keep the rows above the lowest positive ``count`` threshold that leaves at most ``size`` rows.

    The threshold comes from a histogram of at most a thousand buckets. A sort with a limit would instead collect
    ``size`` rows from every task into a single task.
    """
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2(count))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    n_top_buckets = bisect_right(
        list(accumulate(n_rows for _, n_rows in histogram)), size
    )
    return (
        df.filter(bucket > histogram[n_top_buckets][0])
        if n_top_buckets < len(histogram)
        else df
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Each key sets a few bits in one word of a broadcast blocked Bloom filter (Putze et al., WEA 2007). The join key
    ``on`` must have the same type in both DataFrames.
    """
    key_hash = f"xxhash64({quoted(on)})"
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index = f"pmod({key_hash} >> {6 * _BITS_PER_KEY}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_df = materialize(
        keys_df.groupBy(F.expr(word_index).alias(word_col)).agg(
            F.expr(f"bit_or({bitmask})").alias(bits_col)
        )
    )
    might_contain = F.expr(
        f"{word_index} = {word_col} AND (({bitmask}) & ~{bits_col}) = 0"
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi"), df.join(
        F.broadcast(bloom_df), might_contain, "left_anti"
    )


def join_with_minimal_shuffle(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left_semi`` or ``left_anti`` join optimized for wide, mostly unmatched rows such as texts.

    ``lookup_df`` is broadcast if it is small enough. Otherwise only the rows that may have a match are shuffled.
    """
    materialized_df, n_bytes = lookups.materialize_with_size(lookup_df)
    if n_bytes <= lookups.BROADCAST_BYTES:
        return df.join(F.broadcast(materialized_df), on, how)
    candidate_df, unmatched_df = split_by_bloom_filter(df, materialized_df, on)
    joined_df = candidate_df.join(materialized_df.hint("merge"), on, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df
