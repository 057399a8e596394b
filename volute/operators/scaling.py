"""Feature standardisation.

Like every training step, scaling is grouped by ``fit_id``, so folds, months or pumps that each need their own model
are fitted together in the same passes over the data.
"""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.sql import exprs, format_column_list, quoted
from volute.operators.lookups import attach, collect_as_arrow, create_local_df

FIT_KEY = ("fit_id",)
MAIN_FIT = 0
# Per-fit state is held in memory and broadcast, so more fits than this must be trained in batches.
MAX_FITS = 10_000

_MOMENTS = (
    "count(value)",
    "coalesce(avg(value), 0D)",
    "coalesce(var_pop(value), 0D)",
    "min(value)",
    "max(value)",
)


def assign_main_fit(df: DataFrame) -> DataFrame:
    """Set ``fit_id`` to ``MAIN_FIT`` for all rows."""
    return df.withColumn("fit_id", F.expr(f"{MAIN_FIT}L"))


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single ordered ``vector`` column, keeping all other columns."""
    return df.withColumn(
        "vector",
        F.expr(f"cast(array({format_column_list(features)}) AS array<double>)"),
    ).drop(*features)


def aggregate_vectors(
    df: DataFrame, length: int, *aggregates: str
) -> dict[int, np.ndarray]:
    """Aggregate ``vector`` element-wise, returning a matrix per fit with one row per aggregate.

    The aggregate expressions refer to each element as ``value``. Exploding the vector keeps the generated code small,
    which is much faster than one aggregate per element.
    """
    exploded = df.selectExpr(*FIT_KEY, "posexplode(vector) AS (place, value)")
    results = collect_as_arrow(
        exploded.groupBy(*FIT_KEY, "place").agg(*exprs(*aggregates)),
        MAX_FITS * length,
        "The fits' statistics",
    )
    if not results.num_rows:
        return {}
    fit_ids, _, *columns = results.sort_by(
        [("fit_id", "ascending"), ("place", "ascending")]
    ).columns
    matrices = np.stack(
        [column.to_numpy().reshape(-1, length) for column in columns], axis=1
    )
    return dict(zip(fit_ids.to_pylist()[::length], matrices))


def _pool_moments(moments: Sequence[np.ndarray]) -> np.ndarray:
    """Combine per-group ``_MOMENTS`` into overall means and standard deviations."""
    counts, means, variances, minima, maxima = np.stack(moments, axis=1)
    weights = counts / np.maximum(counts.sum(axis=0), 1)
    mean = (weights * means).sum(axis=0)
    std = np.sqrt((weights * (variances + (means - mean) ** 2)).sum(axis=0))
    return np.array(
        [mean, np.where(np.fmin.reduce(minima) < np.fmax.reduce(maxima), std, 0.0)]
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler storing each fit's means and population standard deviations as two rows in ``features`` order."""

    features: Sequence[str]
    statistics: Mapping[int, np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit on the non-null values. A constant or all-null feature gets a standard deviation of exactly 0."""
        mean_expr = "coalesce(avg(value), 0D)"
        std_expr = "if(min(value) < max(value), stddev_pop(value), 0D)"
        return cls(
            tuple(features),
            aggregate_vectors(
                assemble_features(df, features), len(features), mean_expr, std_expr
            ),
        )

    @classmethod
    def pooled(
        cls,
        df: DataFrame,
        features: Sequence[str],
        group_col: str,
        groups_by_fit: Mapping[int, Container[int]],
    ) -> "Scaler":
        """Like ``fit``, for overlapping fits that each cover a set of ``group_col`` values, such as folds or months.

        Each row is aggregated once, regardless of how many fits include it. Fits with no rows are omitted.
        """
        assembled = assemble_features(
            df.withColumn("fit_id", F.col(group_col).cast("long")), features
        )
        moments = aggregate_vectors(assembled, len(features), *_MOMENTS)
        moments_by_fit = {
            fit_id: [moments[group] for group in moments if group in groups]
            for fit_id, groups in groups_by_fit.items()
        }
        return cls(
            tuple(features),
            {
                fit_id: _pool_moments(fit_moments)
                for fit_id, fit_moments in moments_by_fit.items()
                if fit_moments
            },
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with a standardised ``vector``. Nulls and constant features become 0."""
        if not self.features:
            return assemble_features(df, [])
        indices = range(len(self.features))
        stat_cols = [*(f"_mean{i}" for i in indices), *(f"_factor{i}" for i in indices)]
        records = (
            (fit_id, *means, *(1 / std if std else 0.0 for std in stds))
            for fit_id, (means, stds) in self.statistics.items()
        )
        schema = "fit_id long, " + ", ".join(
            f"{name} double NOT NULL" for name in stat_cols
        )
        stats_df = create_local_df(df.sparkSession, records, schema)
        # Adding zero normalises the -0.0 that a constant feature can produce to 0.0.
        scaled = ", ".join(
            f"coalesce(({quoted(self.features[i])} - _mean{i}) * _factor{i}, 0D) + 0D"
            for i in indices
        )
        return attach(df, stats_df, FIT_KEY).selectExpr(
            f"* EXCEPT ({format_column_list([*stat_cols, *self.features])})",
            f"array({scaled}) AS vector",
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace ``vector`` with one column per feature."""
        return df.selectExpr(
            "* EXCEPT (vector)",
            *(
                f"get(vector, {i}) AS {quoted(feature)}"
                for i, feature in enumerate(self.features)
            ),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per fit and feature with its vector index (``place``), ``train_mean`` and ``train_std``."""
        records = (
            (fit_id, feature, i, *matrix[:, i])
            for fit_id, matrix in self.statistics.items()
            for i, feature in enumerate(self.features)
        )
        schema = "fit_id long, feature string, place int, train_mean double, train_std double"
        return create_local_df(spark, records, schema)
