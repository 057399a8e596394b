"""Principal component analysis (PCA) of standardised vectors, per ``fit_id``."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from volute.functions.sql import pushdown_barrier
from volute.functions.vectors import group_indices_by_key, to_matrix
from volute.operators.lookups import attach, create_local_df
from volute.operators.model import FeatureWeights
from volute.operators.scaling import FIT_KEY, Scaler, aggregate_vectors
from volute.schema import COMPONENTS, component_names

# Variances and loadings smaller than this are floating-point noise.
VARIANCE_TOLERANCE = 1e-9


class PrincipalAxes(NamedTuple):
    """PCA result for one fit: mean vector, sample variances along all axes, and a loadings column per retained axis."""

    n_rows: int
    center: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray


def _compute_moment_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix per fit. Prepending 1 to each vector also captures the row count and sums."""
    gram_matrices: dict[int, np.ndarray] = defaultdict(float)
    for batch in batches:
        vectors = np.insert(to_matrix(batch["vector"]), 0, 1.0, axis=1)
        for fit_id, row_indices in group_indices_by_key(batch["fit_id"]):
            fit_vectors = vectors[row_indices]
            gram_matrices[fit_id] += fit_vectors.T @ fit_vectors
    if gram_matrices:
        yield pa.record_batch(
            {
                "fit_id": list(gram_matrices),
                "vector": [matrix.ravel() for matrix in gram_matrices.values()],
            }
        )


def _compute_principal_axes(
    gram: np.ndarray, features: Sequence[str], n_axes: int
) -> PrincipalAxes:
    n = gram[0, 0]
    center = gram[0, 1:] / n
    variances, eigenvectors = np.linalg.eigh(
        (gram[1:, 1:] - n * np.outer(center, center)) / max(n - 1, 1)
    )
    loadings = np.zeros((len(features), n_axes))
    for rank, axis in enumerate(eigenvectors.T[::-1][:n_axes]):
        max_abs_idx = min(
            np.flatnonzero(abs(axis) >= abs(axis).max() - VARIANCE_TOLERANCE),
            key=features.__getitem__,
        )
        loadings[:, rank] = axis * np.sign(axis[max_abs_idx])
    return PrincipalAxes(
        int(n),
        center,
        np.where(variances < VARIANCE_TOLERANCE, 0.0, variances)[::-1],
        loadings,
    )


@dataclass(frozen=True)
class Components:
    """A fitted PCA model holding the top ``n_axes`` principal axes of each fit.

    Each axis's sign is chosen so that its largest-magnitude loading is positive, with ties broken by feature name. Axes
    beyond the number of features are all zeros.
    """

    features: Sequence[str]
    n_axes: int
    fits: Mapping[int, PrincipalAxes]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], n_axes: int = len(COMPONENTS)
    ) -> "Components":
        """Fit the principal axes in one pass, shuffling one small matrix per partition and fit."""
        dim = len(features) + 1
        partial_sums = df.select(*FIT_KEY, "vector").mapInArrow(
            _compute_moment_sums, "fit_id long, vector array<double>"
        )
        sums = aggregate_vectors(partial_sums, dim * dim, "sum(value)")
        axes = {
            fit_id: _compute_principal_axes(gram.reshape(dim, dim), features, n_axes)
            for fit_id, gram in sums.items()
        }
        return cls(tuple(features), n_axes, axes)

    def project(self, df: DataFrame) -> DataFrame:
        """Replace ``vector`` with its centred projection onto the principal axes: ``pc1``, ``pc2``, ..."""
        n_features = len(self.features)
        records = (
            (fit_id, pca.loadings.T.ravel(), pca.center @ pca.loadings)
            for fit_id, pca in self.fits.items()
        )
        axes_df = create_local_df(
            df.sparkSession,
            records,
            "fit_id long, _loadings array<double>, _offsets array<double>",
        )
        # One select per axis keeps each generated method small enough for the JVM to compile.
        df = attach(
            df.selectExpr("* EXCEPT (vector)", pushdown_barrier({"vector": "vector"})),
            axes_df,
            FIT_KEY,
        )
        for axis, name in enumerate(component_names(self.n_axes)):
            terms = (
                f"get(vector, {i}) * get(_loadings, {axis * n_features + i})"
                for i in range(n_features)
            )
            df = df.selectExpr(
                "*",
                pushdown_barrier(
                    {name: f"{' + '.join(terms)} - get(_offsets, {axis})"}
                ),
            )
        return df.drop("vector", "_loadings", "_offsets")

    def spreads(self, spark: SparkSession) -> DataFrame:
        """Return one row per fit with its component standard deviations in the ``spreads`` array."""
        padded_variances = (
            (fit_id, np.pad(pca.variances, (0, self.n_axes)))
            for fit_id, pca in self.fits.items()
        )
        records = (
            (fit_id, np.sqrt(variances[: self.n_axes]))
            for fit_id, variances in padded_variances
        )
        return create_local_df(spark, records, "fit_id long, spreads array<double>")

    def variances(self, spark: SparkSession) -> DataFrame:
        """Return the sample ``variance``, explained variance ratio and cumulative ratio per fit and component."""
        records = []
        for fit_id, pca in self.fits.items():
            cum_variance = pca.variances.cumsum()
            for i, variance in enumerate(pca.variances if pca.n_rows > 1 else ()):
                ratios = (
                    (variance / cum_variance[-1], cum_variance[i] / cum_variance[-1])
                    if cum_variance[-1]
                    else (None, None)
                )
                records.append((fit_id, i + 1, variance, *ratios))
        schema = "fit_id long, component int, variance double, ratio double, cumulative_ratio double"
        return create_local_df(spark, records, schema)

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the ``loading`` for each fit, component and feature."""
        records = (
            (
                fit_id,
                rank,
                feature,
                0.0 if abs(loading) < VARIANCE_TOLERANCE else loading,
            )
            for fit_id, pca in self.fits.items()
            for rank, axis in enumerate(pca.loadings.T[: len(self.features)], start=1)
            for feature, loading in zip(self.features, axis)
        )
        return create_local_df(
            spark, records, "fit_id long, component int, feature string, loading double"
        )

    def with_scaling(self, spark: SparkSession, scaler: Scaler) -> DataFrame:
        """Return the scaling statistics, centre and loadings needed to project new data, per fit and feature."""
        records = (
            (
                fit_id,
                feature,
                *scaler.statistics[fit_id][:, i],
                pca.center[i],
                *pca.loadings[i],
            )
            for fit_id, pca in self.fits.items()
            for i, feature in enumerate(self.features)
        )
        return create_local_df(
            spark, records, f"fit_id long, {FeatureWeights.schema(self.n_axes)}"
        )
