"""A fitted failure classifier: cleaning, scaling, principal components and boosted trees."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from itertools import count, cycle, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.sql import pushdown_barrier, number, quoted
from volute.functions.values import predicted_label, logistic
from volute.functions.vectors import to_matrix
from volute.operators.boosting import TreeParams
from volute.operators.cleaner import Cleaner
from volute.schema import COMPONENTS, component_names

# Models with up to this many nodes in total are compiled to SQL. Larger models are evaluated in NumPy.
MAX_COMPILED_NODES = 1_000
# Sum the tree expressions in steps of about this many nodes, because the JVM does not JIT-compile longer methods.
NODES_PER_STEP = 120


class FeatureWeights(NamedTuple):
    """Standardisation parameters and PCA loadings for one feature."""

    feature: str
    train_mean: float
    train_std: float
    center: float
    loadings: tuple[float, ...]

    @staticmethod
    def schema(n_components: int) -> str:
        """Return the DDL schema of a stored record, with one column per loading."""
        numeric_cols = [
            "train_mean",
            "train_std",
            "center",
            *(f"loading_{i + 1}" for i in range(n_components)),
        ]
        return "feature string, " + ", ".join(f"{name} double" for name in numeric_cols)

    @classmethod
    def from_record(cls, record: Mapping) -> "FeatureWeights":
        """Create an instance from a stored record."""
        loadings = takewhile(
            lambda value: value is not None,
            (record.get(f"loading_{i}") for i in count(1)),
        )
        return cls(*(record[name] for name in cls._fields[:-1]), tuple(loadings))

    def as_record(self) -> tuple:
        """Return the values as a flat tuple in ``schema`` order."""
        return *self[:-1], *self.loadings


class Node(NamedTuple):
    """A tree node: a leaf if ``leaf_value`` is set, else a split. An incomplete split routes every row right."""

    tree_no: int
    node_no: int
    split_pc: int | None
    threshold: float | None
    leaf_value: float | None

    def can_split(self, n_components: int) -> bool:
        """Return whether the node has both a valid split component and a threshold."""
        return self.threshold is not None and self.split_pc in range(
            1, n_components + 1
        )


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class FailureModel:
    """The fitted parameters needed to score a reading. Scoring is a projection, with no shuffle or refitting.

    A model with a nonzero ``horizon`` predicts a failure within that many readings; otherwise it detects current ones.
    """

    model_id: int
    saved_at: datetime
    params: TreeParams
    features: Sequence[FeatureWeights]
    nodes: Sequence[Node]
    cleaner: Cleaner = Cleaner()
    horizon: int = 0

    @property
    def components(self) -> tuple[str, ...]:
        """Column names of the principal components that the trees split on."""
        return (
            component_names(len(self.features[0].loadings))
            if self.features
            else COMPONENTS
        )

    def renamed(self, names: Mapping[str, str]) -> "FailureModel":
        """Return a copy of the model with its features renamed according to ``names``."""
        return replace(
            self,
            features=[
                w._replace(feature=names.get(w.feature, w.feature))
                for w in self.features
            ],
        )

    @cached_property
    def trees(self) -> dict[int, Tree]:
        """Each tree's nodes keyed by ``node_no``, in ``tree_no`` order."""
        trees: dict[int, dict[int, Node]] = {}
        for node in sorted(self.nodes, key=lambda node: node.tree_no):
            trees.setdefault(node.tree_no, {})[node.node_no] = node
        return trees

    def standardised(self, df: DataFrame) -> dict[str, str]:
        """Return SQL for each feature's z-score, which is 0 if the value is missing or was constant in training."""
        columns = set(df.columns)
        return {
            w.feature: (
                f"coalesce(try_divide({quoted(w.feature)} - {number(w.train_mean)}, {number(w.train_std)}), 0D)"
                if w.feature in columns
                else "0D"
            )
            for w in self.features
        }

    def with_components(self, df: DataFrame) -> DataFrame:
        """Add the principal component columns ``pc1``, ``pc2``, ..."""
        z_scores = self.standardised(df)
        centred = {
            f"_centred{i}": f"{z_scores[w.feature]} - {number(w.center)}"
            for i, w in enumerate(self.features)
        }

        def build_component_sql(index: int) -> str:
            terms = (
                f"{column} * {number(w.loadings[index])}"
                for column, w in zip(centred, self.features)
            )
            return " + ".join(terms) or "0D"

        return (
            df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in centred.items()))
            .selectExpr(
                "*",
                pushdown_barrier(
                    {
                        name: build_component_sql(i)
                        for i, name in enumerate(self.components)
                    }
                ),
            )
            .drop(*centred)
        )

    def _walk(self, trees: Sequence[Tree], summed: bool) -> Column:
        """Evaluate the trees on the component columns and return their leaf values, summed or as an array."""
        if len(self.nodes) <= MAX_COMPILED_NODES:
            tree_exprs = [_tree_to_sql(tree, self.components) for tree in trees]
            return F.expr(
                " + ".join(tree_exprs)
                if summed
                else f"cast(array({', '.join(tree_exprs)}) AS array<double>)"
            )

        @F.arrow_udf("double" if summed else "array<double>")
        def evaluate_trees(points: pa.Array) -> pa.Array:
            components = to_matrix(points).T.copy()
            leaf_values = np.zeros((1 if summed else len(trees), len(points)))
            for tree, sums in zip(trees, cycle(leaf_values)):
                _accumulate_leaf_values(tree, components, np.arange(len(points)), sums)
            if summed:
                return pa.array(leaf_values[0])
            return pa.FixedSizeListArray.from_arrays(
                leaf_values.T.ravel(), len(trees)
            ).cast(pa.list_(pa.float64()))

        return evaluate_trees(F.array(*self.components))

    def leaves(self) -> Column:
        """Return an array column with each tree's predicted leaf value."""
        return self._walk(list(self.trees.values()), summed=False)

    def with_probability(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the failure probability to a DataFrame that already has the component columns."""
        n_steps = (
            math.ceil(len(self.nodes) / NODES_PER_STEP)
            if len(self.nodes) <= MAX_COMPILED_NODES
            else 1
        )
        df = df.withColumn("_log_odds", F.lit(0.0))
        for step in range(min(n_steps, len(self.trees))):
            step_df = df.withColumn(
                "_leaves",
                self._walk(list(self.trees.values())[step::n_steps], summed=True),
            )
            running_total = pushdown_barrier({"_log_odds": "_log_odds + _leaves"})
            df = step_df.selectExpr("* EXCEPT (_log_odds, _leaves)", running_total)
        return df.withColumn(name, F.expr(logistic("_log_odds"))).drop("_log_odds")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the components, the failure ``probability`` and the predicted label ``broken_pred`` to feature rows."""
        return self.with_probability(self.with_components(df)).withColumn(
            "broken_pred", F.expr(predicted_label("probability"))
        )


def _tree_to_sql(tree: Tree, components: Sequence[str], node_no: int = 1) -> str:
    node = tree.get(node_no)
    if node is None:
        return "0D"
    if node.leaf_value is not None:
        return number(node.leaf_value)
    right_sql = _tree_to_sql(tree, components, 2 * node_no + 1)
    if not node.can_split(len(components)):
        return right_sql
    left_sql = _tree_to_sql(tree, components, 2 * node_no)
    return f"if({components[node.split_pc - 1]} < {number(node.threshold)}, {left_sql}, {right_sql})"


def _accumulate_leaf_values(
    tree: Tree,
    components: np.ndarray,
    row_idx: np.ndarray,
    sums: np.ndarray,
    node_no: int = 1,
) -> None:
    node = tree.get(node_no)
    if node is None or not len(row_idx):
        return
    if node.leaf_value is not None:
        sums[row_idx] += node.leaf_value
        return
    can_split = node.can_split(len(components))
    left_mask = (
        components[node.split_pc - 1][row_idx] < node.threshold
        if can_split
        else np.zeros(len(row_idx), bool)
    )
    _accumulate_leaf_values(tree, components, row_idx[left_mask], sums, 2 * node_no)
    _accumulate_leaf_values(
        tree, components, row_idx[~left_mask], sums, 2 * node_no + 1
    )
