"""Approximate nearest-neighbour search by inner product, using a forest of random-projection trees.

The trees are built on a bounded sample, and every vector is then assigned to one leaf per tree. A query traverses all
trees best-first through a single priority queue, and the vectors in the probed leaves are ranked exactly. The number of
leaves to probe is calibrated by measuring recall against brute force, so clustered data is cheap to search while
unstructured data gets as many probes as it needs.

Leaves are laid out contiguously and partitioned into equal-sized shards, which packs small leaves together and splits
large ones. Each task ranks one shard against one bounded block of the queries routed to it.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.draws import seeded_hash, to_unit_interval
from volute.functions.vectors import group_indices_by_key
from volute.llm.batches import (
    to_list_array,
    map_partitions,
    cache_per_worker,
    concat_ranges,
)
from volute.llm.words import splitmix64_mix
from volute.operators.lookups import prepare_join_side
from volute.schema import SEED
from volute.sources.folders import materialize

# Size limits for the sample and for a shard or query block, in vector components so that they hold for any dimension.
SAMPLE_VALUES = 1 << 21
SHARD_VALUES = 1 << 21
SAMPLES_PER_LEAF = 8

_SCORES_AT_ONCE = 1 << 21
# Rounding in matrix products is not consistent, so candidates within this tolerance of the top k are rescored.
_FLOAT_SLACK = 1e-12
_FOUND = "query_id long, vec_id long, score double"

_log = logging.getLogger(__name__)


class SearchConfig(NamedTuple):
    """Neighbour count, forest parameters and target recall, measured on a sample of ``n_trial_queries`` queries."""

    k: int = 20
    n_trees: int = 4
    leaf_rows: int = 128
    recall: float = 0.97
    n_trial_queries: int = 256
    seed: int = SEED


def _to_matrix(column: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    sizes = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(column), n_dims))
    matrix[np.arange(n_dims) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return matrix


def _augment_to_unit_norm(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Scale and append a component to reach unit norm, so that the nearest vector has the largest inner product."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of hyperplanes, indexed by tree and node. The root is 1; n has children 2n and 2n + 1."""

    normals: np.ndarray
    offsets: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, n_trees: int, depth: int, seed: int
    ) -> "Forest":
        """Build the trees by median splits along random directions drawn from the covariance of each node's points."""
        points = _augment_to_unit_norm(sample, radius)
        rng = np.random.default_rng(seed)
        normals = np.zeros((n_trees, 1 << depth, points.shape[1]))
        offsets = np.zeros((n_trees, 1 << depth))
        stack = [(tree, 1, points) for tree in range(n_trees)]
        while stack:
            tree, node, node_points = stack.pop()
            if node < 1 << depth and len(node_points) > 1:
                direction = rng.standard_normal(len(node_points)) @ (
                    node_points - node_points.mean(axis=0)
                )
                normals[tree, node] = direction / (np.linalg.norm(direction) or 1)
                projections = node_points @ normals[tree, node]
                offsets[tree, node] = np.median(projections)
                is_above = projections > offsets[tree, node]
                stack += [
                    (tree, 2 * node, node_points[~is_above]),
                    (tree, 2 * node + 1, node_points[is_above]),
                ]
        return cls(normals, offsets, radius)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree. Leaf ids are unique across the forest."""
        points, (n_trees, leaves_per_tree) = (
            _augment_to_unit_norm(vectors, self.radius),
            self.offsets.shape,
        )
        trees = np.arange(n_trees)
        nodes = np.ones((len(points), n_trees), np.int64)
        for _ in range(leaves_per_tree.bit_length() - 1):
            projections = np.einsum("ptd,pd->pt", self.normals[trees, nodes], points)
            nodes = 2 * nodes + (projections > self.offsets[trees, nodes])
        return nodes + (trees - 1) * leaves_per_tree

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by total squared distance to the hyperplanes separating them from the query."""
        n_trees, leaves_per_tree = self.offsets.shape
        margins = (
            self.normals[..., :-1] @ (query / np.linalg.norm(query)) - self.offsets
        )
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree


@dataclass(frozen=True)
class _Shards:
    """Contiguous layout of leaves across shards. Each tree starts on a shard boundary."""

    forest: Forest
    starts: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @classmethod
    def lay_out(
        cls, forest: Forest, leaf_sizes: np.ndarray, max_rows: int
    ) -> "_Shards":
        sizes_by_tree = leaf_sizes.reshape(forest.offsets.shape)
        n_shards = math.ceil(sizes_by_tree[0].sum() / max_rows)
        shard_rows = math.ceil(sizes_by_tree[0].sum() / n_shards)
        starts = (
            sizes_by_tree.cumsum(axis=1)
            - sizes_by_tree
            + np.arange(len(sizes_by_tree))[:, None] * n_shards * shard_rows
        )
        return cls(forest, starts.ravel(), leaf_sizes, shard_rows)

    def holding(self, ids: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return each vector's shard id for each of its leaves."""
        offset_in_leaf = (splitmix64_mix(ids) >> np.uint64(1)).astype(np.int64)[
            :, None
        ] % self.sizes[leaves]
        return (self.starts[leaves] + offset_in_leaf) // self.shard_rows

    def to_visit(
        self, query: np.ndarray, n_leaves: int, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return the leaves to probe for a query, grouped by shard.

        Traversal continues past ``n_leaves`` until at least one tree has contributed more than ``k`` candidates.
        """
        n_trees, leaves_per_tree = self.forest.offsets.shape
        probe_leaves, n_candidates = [], [0] * n_trees
        for n_visited, leaf in enumerate(self.forest.walk(query), 1):
            if size := self.sizes.item(leaf):
                probe_leaves.append(leaf)
                n_candidates[leaf // leaves_per_tree] += size
            if n_visited >= n_leaves and max(n_candidates) > k:
                break
        first_shards = self.starts[probe_leaves] // self.shard_rows
        shard_counts = (
            (self.starts[probe_leaves] + self.sizes[probe_leaves] - 1)
            // self.shard_rows
            - first_shards
            + 1
        )
        leaves = np.repeat(probe_leaves, shard_counts)
        return (
            (shard, leaves[rows])
            for shard, rows in group_indices_by_key(
                pa.array(concat_ranges(first_shards, shard_counts))
            )
        )


class _Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, n_dims: int) -> "_Points":
        return cls(rows["id"].to_numpy(), _to_matrix(rows["vector"], n_dims))


def _rerank_top_k(
    queries: _Points,
    candidates: _Points,
    approx_scores: np.ndarray,
    k: int,
    radius: float,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and exact scores of each query's top ``k``.

    Only candidates with a finite approximate score are considered.
    """
    approx_scores[queries.ids[:, None] == candidates.ids] = -np.inf
    kth = max(len(candidates.ids) - k, 0)
    tolerance = _FLOAT_SLACK * radius * np.linalg.norm(queries.vectors, axis=1)
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(approx_scores >= np.nan_to_num(cutoff)[:, None]),
        len(candidates.ids),
    )
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(queries.vectors.T, candidates.vectors.T):
        scores += query_values[query_idx] * candidate_values[candidate_idx]
    order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], candidate_idx[top_k], scores[top_k]


def _drop_excess_duplicates(shard_points: pa.Table, n_dims: int, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest ids among identical vectors. Ties go to smaller ids, so the rest can never rank."""
    points = _Points.of(shard_points, n_dims)
    group_ids = np.unique(
        points.vectors.view(f"V{8 * n_dims}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((points.ids, group_ids))
    return shard_points.take(
        order[
            np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
            <= k
        ]
    )


def _rank_shard(
    probes: pa.Table, shard_points: pa.Table, n_dims: int, k: int, radius: float
) -> pa.Table:
    """Return each query's top ``k`` among this shard's vectors in the leaves it probes."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard_points):
        shard_points = _drop_excess_duplicates(shard_points, n_dims, k).sort_by("leaf")
        candidates = _Points.of(shard_points, n_dims)
        leaves = shard_points["leaf"].to_numpy()
        for batch in probes.combine_chunks().to_batches(
            max(1, _SCORES_AT_ONCE // len(shard_points))
        ):
            queries = _Points.of(batch, n_dims)
            query_rows = np.repeat(
                np.arange(len(batch)), batch["leaves"].value_lengths()
            )
            approx_scores = np.full((len(batch), len(shard_points)), -np.inf)
            for leaf, probe_idx in group_indices_by_key(batch["leaves"].flatten()):
                rows = query_rows[probe_idx]
                columns = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
                approx_scores[rows, columns] = (
                    queries.vectors[rows] @ candidates.vectors[columns].T
                )
            query_idx, candidate_idx, scores = _rerank_top_k(
                queries, candidates, approx_scores, k, radius
            )
            results.append(
                (queries.ids[query_idx], candidates.ids[candidate_idx], scores)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one ``id`` and ``vector`` row for each non-null id that has a finite, non-zero embedding."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = embeddings.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _sample(
    points: DataFrame, n_points: int, size: int, n_dims: int, seed: int
) -> _Points:
    """Sample up to ``size`` points by lowest seeded hash. The pre-filter leaves only slightly more rows to sort."""
    sampling_key = F.expr(to_unit_interval(seeded_hash("forest sample", seed, "id")))
    return _Points.of(
        points.filter(sampling_key < (1.2 * size + 20) / n_points)
        .orderBy(sampling_key)
        .limit(size)
        .toArrow(),
        n_dims,
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates for each query.

    Spark applies the limit within each task before the shuffle. A candidate returned by several trees gets one rank.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _estimate_leaves_for_recall(
    indexed_points: DataFrame,
    forest: Forest,
    trial_queries: _Points,
    config: SearchConfig,
) -> int:
    """Estimate how many leaves the trial queries must probe to reach the target recall against brute force."""
    n_dims = trial_queries.vectors.shape[1]
    radius = forest.radius

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            candidates = _Points.of(batch, n_dims)
            query_idx, candidate_idx, scores = _rerank_top_k(
                trial_queries,
                candidates,
                trial_queries.vectors @ candidates.vectors.T,
                config.k,
                radius,
            )
            yield query_idx, candidates.ids[candidate_idx], scores, batch[
                "leaves"
            ].take(candidate_idx)

    ground_truth = _top_k_per_query(
        map_partitions(
            indexed_points, search_brute_force, f"{_FOUND}, leaves array<long>"
        ),
        config.k,
    ).toArrow()
    if not len(ground_truth):
        return 1
    neighbour_leaves = (
        pc.list_flatten(ground_truth["leaves"])
        .to_numpy()
        .reshape(len(ground_truth), -1)
    )
    probes_needed = np.concatenate(
        [
            np.argsort(list(forest.walk(trial_queries.vectors[query_idx])))[
                neighbour_leaves[rows]
            ].min(axis=1)
            + 1
            for query_idx, rows in group_indices_by_key(ground_truth["query_id"])
        ]
    )
    n_leaves = int(np.quantile(probes_needed, config.recall, method="higher"))
    _log.info(
        "Walking %d of %d leaves gives recall %.3f",
        n_leaves,
        forest.offsets.size,
        np.mean(probes_needed <= n_leaves),
    )
    return n_leaves


def _assign_to_leaves(
    points: DataFrame, forest: Forest, n_dims: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized points with a ``leaves`` column, and the size of each leaf."""
    get_forest = cache_per_worker(points.sparkSession, lambda: forest)

    def add_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            leaves = get_forest().leaves_of(_to_matrix(batch["vector"], n_dims))
            yield *batch.columns, to_list_array(
                leaves.ravel(), np.arange(0, leaves.size + 1, leaves.shape[1])
            )

    indexed_points = materialize(
        map_partitions(
            points, add_leaves, f"{points.schema.toDDL()}, leaves array<long>"
        )
    )
    counts = (
        indexed_points.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes = np.zeros(forest.offsets.size, np.int64)
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return indexed_points, leaf_sizes


def _search_shards(
    indexed_points: DataFrame,
    queries: DataFrame,
    layout: _Shards,
    n_leaves: int,
    k: int,
) -> DataFrame:
    n_dims = layout.forest.normals.shape[2] - 1
    radius = layout.forest.radius
    get_layout = cache_per_worker(indexed_points.sparkSession, lambda: layout)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start, end in pairwise([*range(0, len(batch), 64), len(batch)]):
                vectors = enumerate(
                    _to_matrix(batch["vector"][start:end], n_dims), start
                )
                routes = [
                    (row, *probe)
                    for row, query in vectors
                    for probe in get_layout().to_visit(query, n_leaves, k)
                ]
                rows, *probe_columns = map(list, zip(*routes))
                yield *batch.take(rows).columns, *probe_columns

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            leaves = batch["leaves"].flatten().to_numpy().reshape(len(batch), -1)
            for shard_ids, leaf_ids in zip(
                get_layout().holding(batch["id"].to_numpy(), leaves).T, leaves.T
            ):
                yield batch["id"], batch["vector"], shard_ids, leaf_ids

    probes = materialize(
        map_partitions(
            queries,
            route_queries,
            f"{queries.schema.toDDL()}, shard long, leaves array<long>",
        )
    )
    n_blocks = F.ceil(F.count("*") * n_dims / SHARD_VALUES).alias("n_blocks")
    block_counts = probes.groupBy("shard").agg(n_blocks)
    salted_probes = probes.join(prepare_join_side(block_counts), "shard").withColumn(
        "block", F.expr("pmod(xxhash64(id), n_blocks)")
    )
    replicated_points = (
        map_partitions(
            indexed_points,
            assign_shards,
            f"{indexed_points.drop('leaves').schema.toDDL()}, shard long, leaf long",
        )
        .join(prepare_join_side(block_counts), "shard")
        .withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
    )
    cogrouped = salted_probes.groupBy("shard", "block").cogroup(
        replicated_points.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        lambda block_probes, shard_points: _rank_shard(
            block_probes, shard_points, n_dims, k, radius
        ),
        _FOUND,
    )


def search_neighbours(
    embeddings: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``. Both inputs need ``vec_id`` and
    ``embedding``; other columns are ignored. A query never matches its own id, ties go to the smaller id, and if there
    are fewer than ``k`` other vectors, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or contain a null or non-finite
    component. Duplicate ids keep only their lexicographically smallest vector. Shorter vectors are zero-padded. The
    result is empty if either input has no valid rows.
    """
    points = materialize(_filter_valid_embeddings(embeddings))
    valid_queries = materialize(_filter_valid_embeddings(queries))
    norm_sql = (
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"
    )
    n_points, n_dims, radius = points.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_sql})"
    ).first()
    n_queries, n_query_dims = valid_queries.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    candidates = points.selectExpr(
        "id AS query_id", "id AS vec_id", "0D AS score"
    ).limit(0)
    if n_points and n_queries:
        n_dims = max(n_dims, n_query_dims)
        sample = _sample(
            points, n_points, max(1, SAMPLE_VALUES // n_dims), n_dims, config.seed
        ).vectors
        depth = int(
            math.log2(
                max(
                    1,
                    min(
                        2 * n_points / config.leaf_rows, len(sample) / SAMPLES_PER_LEAF
                    ),
                )
            )
        )
        forest = Forest.grow(sample, radius, config.n_trees, depth, config.seed)
        indexed_points, leaf_sizes = _assign_to_leaves(points, forest, n_dims)
        trial_queries = _sample(
            valid_queries, n_queries, config.n_trial_queries, n_dims, config.seed + 1
        )
        layout = _Shards.lay_out(forest, leaf_sizes, max(1, SHARD_VALUES // n_dims))
        candidates = _search_shards(
            indexed_points,
            valid_queries,
            layout,
            _estimate_leaves_for_recall(indexed_points, forest, trial_queries, config),
            config.k,
        )
    return _top_k_per_query(candidates, config.k).select(
        "query_id", "rank", "vec_id", "score"
    )
