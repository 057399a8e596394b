"""Link matching members of merged posting lists without materializing all candidate pairs.

Each member is first compared with its list's ``leader``. Members that match are marked ``settled`` and are not compared
with each other, so a group of near-duplicates costs one comparison per member. The remaining members are then compared
with each other and with the settled ones, so no match is missed. Long lists are hash-partitioned into blocks of bounded
size. Each task processes one pair of blocks (a tile) at a time and emits only a spanning forest of its matches.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import iter_sorted_groups, map_partitions
from volute.operators.lookups import prepare_join_side
from volute.sources.folders import materialize

BLOCK_MEMBERS = 2_048
BLOCK_BYTES = 4 << 20

_TILE = ("leader", "low_block", "high_block")
_TILES_PER_BATCH = 256

# Takes the members of a tile and returns a function that finds which candidate rows match a given row.
Comparison = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def _find_spanning_edges(tile: pa.RecordBatch, make_matcher: Comparison) -> np.ndarray:
    """Return spanning edges within one block or between two, skipping pairs that are already connected."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    leader, low_block, high_block = (tile[name][0].as_py() for name in _TILE)
    rows = np.arange(len(nodes))
    n_low_rows = np.count_nonzero(blocks == low_block)
    labels, find_matches = rows.copy(), None
    for row in range(n_low_rows):
        start = row + 1 if low_block == high_block else n_low_rows
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates):
            find_matches = find_matches or make_matcher(tile)
            is_matched_label = np.zeros(len(nodes), bool)
            is_matched_label[labels[find_matches(row, candidates)]] = True
            labels[is_matched_label[labels]] = labels[row]
    non_root_rows = np.flatnonzero(labels != rows)
    return np.array(
        [
            np.full(len(non_root_rows), leader),
            nodes[non_root_rows],
            nodes[labels[non_root_rows]],
        ]
    )


def _compare_unsettled_members(
    members: DataFrame, make_matcher: Comparison, load_expr: str
) -> DataFrame:
    """Compare each member that is not ``settled`` with all other members of its list."""
    block_counts = prepare_join_side(
        members.groupBy("leader")
        .agg(
            F.expr(f"ceil(sum(if(settled, 0, {load_expr}))) AS n_open_blocks"),
            F.expr(f"ceil(sum(if(settled, {load_expr}, 0))) AS n_settled_blocks"),
            F.count("*").alias("n_members"),
        )
        .filter("n_open_blocks > 0 AND n_members > 1")
    )
    block_expr = "if(settled, n_open_blocks + pmod(xxhash64(node), n_settled_blocks), pmod(xxhash64(node), n_open_blocks))"
    paired_block_expr = (
        "explode(sequence(0, n_open_blocks - 1 + if(settled, 0, n_settled_blocks)))"
    )
    tiles = (
        members.join(block_counts, "leader")
        .selectExpr(
            *members.columns, f"{block_expr} AS block", f"{paired_block_expr} AS facing"
        )
        .selectExpr(
            "* EXCEPT (facing)",
            "least(block, facing) AS low_block",
            "greatest(block, facing) AS high_block",
        )
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "block", "node")
    )

    def find_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        edges = (
            _find_spanning_edges(tile, make_matcher)
            for tile in iter_sorted_groups(batches, _TILE)
            if len(tile) > 1
        )
        return map(np.hstack, batched(edges, _TILES_PER_BATCH))

    return map_partitions(tiles, find_partition_edges, "leader long, a long, b long")


def link_members(
    members: DataFrame, make_matcher: Comparison, size_expr: str = "0"
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components per ``leader`` as all matching pairs would.

    ``members`` must be materialized and contain ``leader``, ``node`` and the columns the matcher reads. ``size_expr``
    is a SQL expression for the size of the matcher's columns in bytes. Each leader must be a member of its own list.
    """
    load_expr = (
        f"least(1D, greatest({size_expr} / {BLOCK_BYTES}D, 1 / {BLOCK_MEMBERS}D))"
    )
    is_non_leader = F.col("node") != F.col("leader")
    leader_edges = materialize(
        _compare_unsettled_members(
            members.withColumn("settled", is_non_leader), make_matcher, load_expr
        )
    )
    settled = prepare_join_side(
        leader_edges.selectExpr("leader", "a AS node", "true AS settled")
    )
    non_leaders = (
        members.filter(is_non_leader)
        .join(settled, ["leader", "node"], "left")
        .fillna(False, ["settled"])
    )
    return leader_edges.union(
        _compare_unsettled_members(non_leaders, make_matcher, load_expr)
    )
