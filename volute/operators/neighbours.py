"""k-nearest-neighbour search within each fit, without an all-pairs comparison.

Pivots partition a fit of any size into small Voronoi cells. Each point first probes a fixed number of its nearest
cells, which finds nearly all its neighbours at a cost linear in the number of points. For an exact result, the k-th
distance found becomes the point's search radius, and a second pass visits the remaining cells whose boundary is within
that radius (Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce", VLDB 2012).

Adjacent cells are searched together in blocks of bounded size. A query point is shuffled once to each block it needs,
and only ids and distances are returned.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.draws import seeded_hash, to_unit_interval
from volute.functions.sql import exprs
from volute.functions.vectors import (
    group_indices_by_key,
    make_squared_distance_fn,
    to_matrix,
)
from volute.operators.lookups import (
    attach,
    collect_as_arrow,
    collect_to_local_df,
    create_local_df,
)
from volute.operators.scaling import FIT_KEY, MAX_FITS
from volute.schema import SEED
from volute.sources.folders import materialize

N_PROBES = 24
# Target cell size. Cells shrink to give each fit MIN_CELLS, and grow once the total across fits reaches MAX_CELLS.
CELL_POINTS = 512
MIN_CELLS, MAX_CELLS = 32, 16_384
SAMPLES_PER_CELL = 16
# Probes hit scattered cells, while the second pass visits many, so it uses wider blocks.
CELLS_PER_PROBED_BLOCK = 4
CELLS_PER_VISITED_BLOCK = 48
# Maximum number of block members per task. The same limit applies to query points.
TASK_POINTS = 32_768

_DISTANCES_AT_ONCE = 1 << 18
# Distances from matrix products have rounding error, so every pruning bound is relaxed by this relative tolerance.
_FLOAT_SLACK = 1e-11
_POINT = (*FIT_KEY, "reading_id", "vector")
_FOUND = "fit_id long, reading_id long, neighbour_id long, distance double"


def nearest_neighbours(
    points: DataFrame,
    k: int,
    exact: bool = True,
    fit_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in its fit by Euclidean distance, breaking ties by lowest id.

    ``points`` is a materialized table of ``fit_id``, ``reading_id`` and ``vector``; ``fit_sizes`` optionally gives its
    row count per fit. The result has both ids, ``neighbour_no``, ``neighbour_id`` and the true ``distance``. If
    ``exact`` is false, the search stops after probing, so a few neighbours may be farther than the true nearest ones.
    """
    points = points.select(*_POINT)
    if fit_sizes is None:
        fit_sizes = dict(
            zip(
                *collect_as_arrow(
                    points.groupBy(*FIT_KEY).count(), MAX_FITS, "The fits' sizes"
                )
                .to_pydict()
                .values()
            )
        )
    pivots = _choose_pivots(points, fit_sizes)
    probe_queries = _route_points(
        points.withColumn("radius", F.lit(math.inf)), pivots, probing=True
    )
    # Among duplicate vectors, only the k + 1 lowest ids can be selected as neighbours.
    duplicate_rank = F.expr(
        "row_number() OVER (PARTITION BY fit_id, vector ORDER BY reading_id)"
    )
    members = materialize(
        probe_queries.withColumn("twin_no", duplicate_rank)
        .filter(f"twin_no <= {k + 1}")
        .select(*_POINT, "cell")
    )
    n_cells = sum(map(len, pivots.value.values()))
    probe_candidates, _ = _search_blocks(
        probe_queries, members, n_cells, CELLS_PER_PROBED_BLOCK, k
    )
    top_k = materialize(_top_k_candidates(probe_candidates, k))

    # An approximate search runs the second pass only for points whose probes found fewer than k neighbours.
    radii = top_k.filter(f"neighbour_no = {k}").selectExpr(
        *FIT_KEY, "reading_id", "distance AS radius"
    )
    unresolved = points.join(radii, [*FIT_KEY, "reading_id"], "left").filter(
        f"{exact} OR radius IS NULL"
    )
    second_pass_queries = _route_points(
        unresolved.fillna(math.inf, ["radius"]), pivots, probing=False
    )
    extra_candidates, n_searches = _search_blocks(
        second_pass_queries, members, n_cells, CELLS_PER_VISITED_BLOCK, k
    )
    return (
        materialize(
            _top_k_candidates(
                top_k.drop("neighbour_no").unionByName(extra_candidates), k
            )
        )
        if n_searches
        else top_k
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each point's ``k`` nearest candidates, deduplicating those found in both passes."""
    rank = F.expr(
        "dense_rank() OVER (PARTITION BY fit_id, reading_id ORDER BY distance, neighbour_id)"
    )
    return (
        candidates.withColumn("neighbour_no", rank)
        .filter(f"neighbour_no <= {k}")
        .distinct()
    )


def _chunk_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    chunk_size = max(1, _DISTANCES_AT_ONCE // n_columns)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def compute_pivots(sample: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Recursively bisect a sample along its principal axis into equal-sized cells and return their centroids."""
    centroid = sample.mean(axis=0)
    if n_cells < 2 or (sample == sample[0]).all():
        return [centroid]
    axis = np.linalg.eigh((sample - centroid).T @ (sample - centroid))[1][:, -1]
    low, high = np.split(
        sample[np.argsort(sample @ axis, kind="stable")],
        [len(sample) * (n_cells // 2) // n_cells],
    )
    return compute_pivots(low, n_cells // 2) + compute_pivots(
        high, n_cells - n_cells // 2
    )


def _choose_pivots(points: DataFrame, fit_sizes: Mapping[int, int]) -> Broadcast:
    """Broadcast a pivot matrix per fit, with nearby pivots in adjacent rows.

    The total number of pivots is roughly bounded by ``MIN_CELLS`` per fit plus ``MAX_CELLS``.
    """
    cell_size = max(CELL_POINTS, sum(fit_sizes.values()) / MAX_CELLS)
    sample_rates = (
        (fit_id, SAMPLES_PER_CELL * max(MIN_CELLS / size, 1 / cell_size))
        for fit_id, size in fit_sizes.items()
    )

    def compute_fit_pivots(sample: pa.Table) -> pa.Table:
        pivots = compute_pivots(
            to_matrix(sample.sort_by("reading_id")["vector"]),
            len(sample) // SAMPLES_PER_CELL,
        )
        return pa.table({"fit_id": sample["fit_id"][:1], "pivots": [pivots]})

    pivots_df = (
        attach(
            points,
            create_local_df(
                points.sparkSession, sample_rates, "fit_id long, share double"
            ),
            FIT_KEY,
        )
        .filter(f"{to_unit_interval(seeded_hash('pivot', SEED, 'reading_id'))} < share")
        .groupBy(*FIT_KEY)
        .applyInArrow(compute_fit_pivots, "fit_id long, pivots array<array<double>>")
    )
    return points.sparkSession.sparkContext.broadcast(
        {fit_id: np.array(pivots) for fit_id, pivots in pivots_df.collect()}
    )


def cells_to_search(
    vectors: np.ndarray, pivots: np.ndarray, radii: np.ndarray | None
) -> Iterator[tuple]:
    """Yield the slice, the assigned cells and a vector-by-cell search mask for each chunk of vectors.

    The mask selects the cells to probe or, given ``radii``, the remaining cells whose boundary with the vector's
    assigned cell is within its radius.
    """
    sq_dist_fn = make_squared_distance_fn(pivots)
    n_probes = min(N_PROBES, len(pivots))
    tolerances = _FLOAT_SLACK * (
        1 + (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1).max()
    )
    for chunk in _chunk_slices(len(vectors), len(pivots)):
        sq_dists = sq_dist_fn(vectors[chunk])
        tolerance = tolerances[chunk]
        cell_ids = sq_dists.argmin(axis=1)
        probe_cutoff = np.partition(sq_dists, n_probes - 1, axis=1)[
            :, n_probes - 1, None
        ]
        if radii is None:
            yield chunk, cell_ids, sq_dists <= probe_cutoff
        else:
            excess_sq_dists = sq_dists - sq_dists.min(axis=1, keepdims=True) - tolerance
            within_radius = excess_sq_dists <= 2 * radii[chunk, None] * np.sqrt(
                sq_dist_fn(pivots[cell_ids]) + tolerance
            )
            yield chunk, cell_ids, within_radius & (
                sq_dists >= probe_cutoff - tolerance
            )


def _route_points(points: DataFrame, pivots: Broadcast, probing: bool) -> DataFrame:
    """Add each point's ``cell`` and ``visits`` (blocks to search, with cell bitmasks). Drop points with no visits."""
    width = CELLS_PER_PROBED_BLOCK if probing else CELLS_PER_VISITED_BLOCK

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit_id, row_idx in group_indices_by_key(batch["fit_id"]):
                fit_batch = batch.take(row_idx)
                radii = None if probing else fit_batch["radius"].to_numpy()
                for chunk, cell_ids, search_mask in cells_to_search(
                    to_matrix(fit_batch["vector"]), pivots.value[fit_id], radii
                ):
                    assigned_batch = fit_batch[chunk].append_column(
                        "cell", pa.array(cell_ids)
                    )
                    yield assigned_batch.append_column(
                        "visits", _encode_visits(search_mask, width)
                    )

    schema = f"{points.schema.toNullable().toDDL()}, cell long, visits array<struct<block long, cells long>>"
    return materialize(
        points.mapInArrow(route_batches, schema).filter("size(visits) > 0")
    )


def _encode_visits(search_mask: np.ndarray, width: int) -> pa.Array:
    point_idx, cell_idx = np.nonzero(search_mask)
    visit_starts = np.flatnonzero(
        np.diff(point_idx * search_mask.shape[1] + cell_idx // width, prepend=-1)
    )
    visits = [
        cell_idx[visit_starts] // width,
        np.add.reduceat(1 << cell_idx % width, visit_starts),
    ]
    offsets = np.searchsorted(
        point_idx[visit_starts], np.arange(len(search_mask) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(visits, ["block", "cells"])
    )


def _search_blocks(
    queries: DataFrame, members: DataFrame, n_cells: int, width: int, k: int
) -> tuple[DataFrame, int]:
    """Return each query point's ``k`` nearest neighbours per block, and the number of searches.

    Skewed blocks are salted to split them into several searches.
    """
    block_key = [*FIT_KEY, "block"]
    combined = queries.selectExpr(
        *_POINT, "radius", "inline(visits)", "false AS is_member"
    ).unionByName(
        members.selectExpr(
            *_POINT,
            f"cell div {width} AS block",
            f"shiftleft(1L, int(cell % {width})) AS cells",
            "true AS is_member",
        ),
        allowMissingColumns=True,
    )
    salt_counts = collect_to_local_df(
        combined.groupBy(*block_key)
        .agg(
            *exprs(
                f"ceil(count_if(is_member) / {TASK_POINTS}) AS member_shares",
                f"ceil(count_if(NOT is_member) / {TASK_POINTS}) AS visitor_shares",
            )
        )
        .filter("member_shares > 0 AND visitor_shares > 0"),
        n_cells,
    )
    salt_expr = (
        "pmod(xxhash64(reading_id), if(is_member, member_shares, visitor_shares))"
    )
    salted = (
        attach(combined, salt_counts, block_key)
        .selectExpr(
            "*",
            "explode(sequence(0, if(is_member, visitor_shares, member_shares) - 1)) AS other_share",
        )
        .selectExpr(
            *combined.columns,
            f"if(is_member, {salt_expr}, other_share) AS member_share",
            f"if(is_member, other_share, {salt_expr}) AS visitor_share",
        )
    )
    n_searches = sum(
        n for n, in salt_counts.selectExpr("member_shares * visitor_shares").collect()
    )
    task_key = [*block_key, "member_share", "visitor_share"]
    # Blocks are small but CPU-intensive, so set the partition count rather than let Spark size tasks by bytes.
    searches = salted.repartition(
        min(n_searches or 1, 2 * MAX_CELLS), *task_key
    ).groupBy(*task_key)
    return (
        searches.applyInArrow(lambda table: _search_block(table, k), _FOUND),
        n_searches,
    )


def _search_block(block: pa.Table, k: int) -> pa.Table:
    """Find each query point's ``k`` nearest members within its ``radius``, searching only the cells in its bitmask."""
    is_member = block["is_member"].to_numpy()
    vectors = to_matrix(block["vector"])
    queries = block.filter(~is_member)
    members = block.filter(is_member)
    query_vectors = vectors[~is_member]
    member_vectors = vectors[is_member]
    cell_masks = queries["cells"].to_numpy()
    sq_radii = queries["radius"].to_numpy() ** 2
    pairs = [np.empty((2, 0), int)]
    for cell_bit, cell_members in group_indices_by_key(members["cells"]):
        cell_queries = np.flatnonzero(cell_masks & cell_bit)
        cell_pairs = _find_candidate_pairs(
            query_vectors[cell_queries],
            member_vectors[cell_members],
            sq_radii[cell_queries],
            k,
        )
        pairs += ((cell_queries[i], cell_members[j]) for i, j in cell_pairs)
    query_idx, member_idx = np.hstack(pairs)
    query_ids = queries["reading_id"].to_numpy()[query_idx]
    neighbour_ids = members["reading_id"].to_numpy()[member_idx]
    distances = np.linalg.norm(
        query_vectors[query_idx] - member_vectors[member_idx], axis=1
    )
    order = np.lexsort((neighbour_ids, distances, query_idx))
    order = order[query_ids[order] != neighbour_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    result_cols = {
        "reading_id": query_ids[top_k],
        "neighbour_id": neighbour_ids[top_k],
        "distance": distances[top_k],
    }
    return pa.table({"fit_id": queries["fit_id"].take(query_idx[top_k]), **result_cols})


def _find_candidate_pairs(
    queries: np.ndarray, members: np.ndarray, sq_radii: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query, member) index pairs that include each query's ``k + 1`` nearest members within its radius."""
    centroid = members.mean(axis=0)
    sq_dist_fn = make_squared_distance_fn(members - centroid)
    kth = min(k, len(members) - 1)
    for chunk in _chunk_slices(len(queries), len(members)):
        centred = queries[chunk] - centroid
        sq_dists = sq_dist_fn(centred)
        tolerance = _FLOAT_SLACK * (centred**2).sum(axis=1)
        in_range = np.flatnonzero(
            sq_dists.min(axis=1) <= sq_radii[chunk] * (1 + _FLOAT_SLACK) + tolerance
        )
        cutoffs = np.minimum(
            sq_radii[chunk][in_range],
            np.partition(sq_dists[in_range], kth, axis=1)[:, kth],
        )
        row_idx, member_idx = np.nonzero(
            sq_dists[in_range]
            <= (cutoffs * (1 + _FLOAT_SLACK) + tolerance[in_range])[:, None]
        )
        yield chunk.start + in_range[row_idx], member_idx
