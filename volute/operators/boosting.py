"""Histogram-based gradient-boosted trees over three principal components.

Trees that split on binned features cannot distinguish rows that share every bin. With only three features, Spark can
aggregate each fit's rows into a fixed grid of counts, which yields exactly the same trees as the individual rows. The
data is read once regardless of the number of trees, folds and candidates, and each training task processes at most
``BINS ** 3`` cells. Holdout rows are aggregated into the same grid, so scoring them needs no extra pass.

Uses the regularised second-order objective of Chen and Guestrin, KDD 2016.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.sql import exprs
from volute.functions.values import logistic
from volute.operators.lookups import attach
from volute.operators.scaling import FIT_KEY
from volute.schema import COMPONENTS

BINS = 48
# Half of the bins lie within this many standard deviations of the centre; the others widen towards the tails.
CORE_WIDTH = 1.5
L2_PENALTY = 1.0
MIN_CHILD_WEIGHT = 1.0
MIN_GAIN = 1e-6

PARAMS_SCHEMA = (
    "max_depth int, n_estimators int, learning_rate double, scale_pos_weight int"
)
NODE_SCHEMA = (
    "tree_no long, node_no long, split_pc int, threshold double, leaf_value double"
)


class TreeParams(NamedTuple):
    """Boosting hyperparameters. ``scale_pos_weight`` is the weight of a failure relative to any other reading."""

    max_depth: int = 2
    n_estimators: int = 40
    learning_rate: float = 0.1
    scale_pos_weight: int = 100


def count_cells(projected_df: DataFrame, stddevs_df: DataFrame) -> DataFrame:
    """Count rows per fit and grid cell. The input must have ``fit_id``, the components, ``label`` and ``held_out``.

    The grid is scaled by the fit's component standard deviations (``spreads``), which avoids a pass to find bin edges.
    """
    unit_exprs = {
        f"{name}_unit": f"{CORE_WIDTH} * get(spreads, {i})"
        for i, name in enumerate(COMPONENTS)
    }
    bin_exprs = (
        f"least(coalesce(int({BINS} * (atan(try_divide({name}, {unit})) / pi() + 0.5D)), 0), {BINS - 1}) AS {name}_bin"
        for name, unit in zip(COMPONENTS, unit_exprs.values())
    )
    return (
        attach(projected_df, stddevs_df, FIT_KEY)
        .groupBy(*FIT_KEY, *exprs(*bin_exprs))
        .agg(
            *exprs(
                *(f"max({unit}) AS {name}" for name, unit in unit_exprs.items()),
                "count_if(NOT held_out AND label = 1) AS n_failures",
                "count_if(NOT held_out AND label = 0) AS n_others",
                "count_if(held_out AND label = 1) AS held_failures",
                "count_if(held_out AND label = 0) AS held_others",
            )
        )
    )


def fit_trees(cells: DataFrame, params: TreeParams) -> DataFrame:
    """Train each fit's trees and return one row per node.

    Node ``n`` routes values below its threshold to child ``2n`` and all others to ``2n + 1``.
    """

    def build_node_table(grid: pa.Table) -> pa.Table:
        first_row = grid.slice(0, 1).to_pylist()[0]
        rows = []
        for tree_no, (splits, leaves, _) in enumerate(
            _boost(_sort_grid(grid), params), start=1
        ):
            rows += [(tree_no, node_no, None, None, value) for node_no, value in leaves]
            for node_no, axis, split_bin in splits:
                threshold = first_row[f"{COMPONENTS[axis]}_unit"] * math.tan(
                    math.pi * ((split_bin + 1) / BINS - 0.5)
                )
                rows.append((tree_no, node_no, axis + 1, threshold, None))
        tree_nos, node_nos, axes, thresholds, leaf_values = zip(*rows)
        return pa.table(
            {
                "fit_id": [first_row["fit_id"]] * len(rows),
                "tree_no": tree_nos,
                "node_no": node_nos,
                "split_pc": pa.array(axes, pa.int32()),
                "threshold": pa.array(thresholds, pa.float64()),
                "leaf_value": pa.array(leaf_values, pa.float64()),
            }
        )

    return cells.groupBy(*FIT_KEY).applyInArrow(
        build_node_table, f"fit_id long, {NODE_SCHEMA}"
    )


def count_holdout_scores(
    cells: DataFrame, candidates: Sequence[TreeParams]
) -> DataFrame:
    """Train every candidate on every fit, and count the holdout rows per fit, ``candidate_no`` and ``score``.

    Candidates that differ only in ``n_estimators`` share a training run. The output is partitioned by fit and
    candidate, so ranking the scores needs no further shuffle.
    """
    runs: dict[TreeParams, dict[int, int]] = {}
    for candidate_no, candidate in enumerate(candidates):
        runs.setdefault(candidate._replace(n_estimators=0), {})[
            candidate.n_estimators
        ] = candidate_no
    run_list = [
        (params._replace(n_estimators=max(eval_rounds)), eval_rounds)
        for params, eval_rounds in runs.items()
    ]
    run_list.sort(key=lambda run: run[0].max_depth * run[0].n_estimators, reverse=True)

    def score_holdout_cells(grid: pa.Table) -> pa.Table:
        params, eval_rounds = run_list[grid["run_no"][0].as_py()]
        grid = _sort_grid(grid)
        holdout = grid.select(["fit_id", "held_failures", "held_others"])
        has_holdout_rows = (
            holdout["held_failures"].to_numpy() + holdout["held_others"].to_numpy() > 0
        )
        return pa.concat_tables(
            holdout.append_column("log_odds", pa.array(log_odds))
            .append_column(
                "candidate_no",
                pa.array(np.full(len(grid), eval_rounds[n_trees], np.int32)),
            )
            .filter(has_holdout_rows)
            for n_trees, (_, _, log_odds) in enumerate(_boost(grid, params), start=1)
            if n_trees in eval_rounds
        )

    # Grids are small but expensive to train on, so Spark must not derive the partition count from the data size.
    n_tasks = cells.sparkSession.sparkContext.defaultParallelism * min(len(run_list), 4)
    # Assign a search's folds and runs round-robin, longest first. Hash partitioning so few keys would cause skew.
    round_robin_expr = (
        f"run_no * {max(n_tasks // len(run_list), 1)} + int(fit_id % {n_tasks})"
    )
    partition_expr = round_robin_expr if len(run_list) > 1 else "hash(fit_id)"
    return (
        cells.withColumn("run_no", F.expr(f"explode(sequence(0, {len(run_list) - 1}))"))
        .withColumn("task_no", F.expr(partition_expr))
        .repartitionById(n_tasks, "task_no")
        .groupBy("task_no", *FIT_KEY, "run_no")
        .applyInArrow(
            score_holdout_cells,
            "fit_id long, held_failures long, held_others long, log_odds double, candidate_no int",
        )
        .repartition(*FIT_KEY, "candidate_no")
        .groupBy(*FIT_KEY, "candidate_no", F.expr(f"{logistic('log_odds')} AS score"))
        .agg(*exprs("sum(held_failures) AS n_failures", "sum(held_others) AS n_others"))
    )


def _sort_grid(grid: pa.Table) -> pa.Table:
    """Sort cells by bin so that floating-point sums, and therefore the trees, are deterministic."""
    return grid.sort_by([(f"{name}_bin", "ascending") for name in COMPONENTS])


def _boost(
    grid: pa.Table, params: TreeParams
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Yield the new tree's splits and leaves, and the updated log-odds per cell, after each boosting round."""
    bins = np.stack([grid[f"{name}_bin"].to_numpy() for name in COMPONENTS]).astype(
        np.intp
    )
    failure_weight = grid["n_failures"].to_numpy() * float(params.scale_pos_weight)
    weight = failure_weight + grid["n_others"].to_numpy()
    log_odds = np.zeros(len(grid))
    for _ in range(params.n_estimators):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient = weight * probability - failure_weight
        hessian = weight * probability * (1 - probability)
        splits, leaves, tree_output = _grow_tree(bins, gradient, hessian, params)
        log_odds = log_odds + tree_output
        yield splits, leaves, log_odds


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, params: TreeParams
) -> tuple[list, list, np.ndarray]:
    """Grow a tree level-wise. Return (node, axis, last left bin) splits, (node, value) leaves and output per cell."""
    splits = []
    leaves = []
    tree_output = np.zeros(len(gradient))
    cell_idx, node_idx, node_nos = (
        np.arange(len(gradient)),
        np.zeros(len(gradient), np.intp),
        np.array([1]),
    )
    for depth in range(params.max_depth + 1):
        total_g, total_h = (
            np.bincount(node_idx, values, len(node_nos))
            for values in (gradient, hessian)
        )
        values = -params.learning_rate * total_g / (total_h + L2_PENALTY)
        tree_output[cell_idx] = values.take(node_idx)
        if depth == params.max_depth:
            leaves += zip(node_nos.tolist(), values.tolist())
            break
        axes, split_bins, should_split = _find_best_splits(
            node_idx * BINS + bins, gradient, hessian, len(node_nos)
        )
        splits += zip(
            node_nos[should_split].tolist(),
            axes[should_split].tolist(),
            split_bins[should_split].tolist(),
        )
        leaves += zip(node_nos[~should_split].tolist(), values[~should_split].tolist())
        if not should_split.any():
            break
        if not should_split.all():
            active_idx = np.flatnonzero(should_split.take(node_idx))
            cell_idx, node_idx, gradient, hessian = (
                arr.take(active_idx) for arr in (cell_idx, node_idx, gradient, hessian)
            )
            bins = bins.take(active_idx, axis=1)
        goes_right = bins.take(
            (axes * len(node_idx)).take(node_idx) + np.arange(len(node_idx))
        ) > split_bins.take(node_idx)
        node_idx = (2 * should_split.cumsum() - 2).take(node_idx) + goes_right
        node_nos = (2 * node_nos[should_split, None] + [0, 1]).ravel()
    return splits, leaves, tree_output


def _find_best_splits(
    hist_idx: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best split axis and last left bin, and whether the gain exceeds ``MIN_GAIN``."""
    left_g, left_h = (
        _cumulative_bin_sums(hist_idx, values, n_nodes)
        for values in (gradient, hessian)
    )
    total_g, total_h = left_g[:, -1:], left_h[:, -1:]
    right_h = total_h - left_h
    gain = (
        _structure_score(left_g, left_h)
        + _structure_score(total_g - left_g, right_h)
        - _structure_score(total_g, total_h)
    )
    gain *= (left_h >= MIN_CHILD_WEIGHT) & (right_h >= MIN_CHILD_WEIGHT)
    best_idx = gain.argmax(axis=1)
    return *np.divmod(best_idx, BINS), gain[np.arange(n_nodes), best_idx] > MIN_GAIN


def _cumulative_bin_sums(
    hist_idx: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return cumulative sums over the bins, one row per node with the three axes concatenated."""
    sums = np.empty((n_nodes, len(hist_idx), BINS))
    for axis, indices in enumerate(hist_idx):
        np.bincount(indices, values, n_nodes * BINS).reshape(-1, BINS).cumsum(
            axis=1, out=sums[:, axis]
        )
    return sums.reshape(n_nodes, -1)


def _structure_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + L2_PENALTY)
