"""Class rebalancing per fit: oversample failures with SMOTE, then undersample non-failures.

Input rows have ``fit_id``, a ``reading_id`` that is unique within a fit, ``label`` and, for oversampling, ``vector``.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.draws import seeded_hash, to_unit_interval
from volute.functions.sql import exprs
from volute.operators.lookups import (
    collect_as_arrow,
    create_local_df,
    materialize_and_join,
)
from volute.operators.neighbours import nearest_neighbours
from volute.operators.sampling import as_fraction, mark_sample
from volute.operators.scaling import FIT_KEY, MAX_FITS
from volute.operators.series import Series, position
from volute.schema import SEED
from volute.session import run_concurrently
from volute.sources.folders import materialize

SYNTHETIC_ROWS_PER_BLOCK = 50_000
MAX_GENERATING_TASKS = 20_000


class TooFewFailuresError(ValueError):
    """Raised when a fit has too few failures to interpolate synthetic samples."""


class ClassCounts(NamedTuple):
    """The number of failure and non-failure readings in a fit."""

    n_failures: int
    n_others: int


def count_classes(df: DataFrame) -> dict[int, ClassCounts]:
    """Return the class counts keyed by ``fit_id``."""
    counts = df.groupBy(*FIT_KEY).agg(
        *exprs("sum(label) AS n_failures", "sum(1 - label) AS n_others")
    )
    return {
        row.pop("fit_id"): ClassCounts(**row)
        for row in collect_as_arrow(counts, MAX_FITS, "The fits' counts").to_pylist()
    }


class Rebalancer(NamedTuple):
    """Resamples classes to target ratios. Each ratio is failures to non-failures after the corresponding step.

    ``neighbour_search`` is ``exact`` or, for fits with many millions of failures, ``approximate``.
    """

    oversampled_ratio: float = 0.1
    undersampled_ratio: float = 0.5
    n_neighbours: int = 3
    neighbour_search: str = "exact"
    seed: int = SEED

    def oversampled(self, counts: ClassCounts) -> ClassCounts:
        """Return the class counts after oversampling, unchanged unless failures outnumber ``n_neighbours``."""
        if counts.n_failures <= self.n_neighbours:
            return counts
        target = math.floor(counts.n_others * as_fraction(self.oversampled_ratio))
        return ClassCounts(max(counts.n_failures, target), counts.n_others)

    def undersampled(self, counts: ClassCounts) -> ClassCounts:
        """Return the class counts after undersampling."""
        target = math.floor(counts.n_failures / as_fraction(self.undersampled_ratio))
        return ClassCounts(counts.n_failures, min(counts.n_others, target))

    def mark_kept(self, df: DataFrame) -> DataFrame:
        """Undersample only: add ``kept``, true for all failures and an exact-size random sample of non-failures."""
        return self._mark_kept(df, count_classes(df))

    def synthesize(self, df: DataFrame) -> DataFrame:
        """Oversample only: return synthetic failures from SMOTE (Chawla et al., JAIR 2002), numbered from 1 per fit.

        Each is interpolated between a random failure and one of its neighbours, at a uniformly random ``fraction``.
        """
        return self._synthesize(df, count_classes(df))

    def rebalance(self, df: DataFrame) -> DataFrame:
        """Return the real failures, the synthetic failures (``is_synthetic``) and the sampled non-failures."""
        counts = count_classes(df)
        synthetic, marked = run_concurrently(
            df.sparkSession,
            lambda: self._synthesize(df, counts),
            lambda: self._mark_kept(
                df,
                {
                    fit_id: self.oversampled(fit_counts)
                    for fit_id, fit_counts in counts.items()
                },
            ),
        )
        real = marked.filter("kept").selectExpr(
            "* EXCEPT (kept)", "false AS is_synthetic"
        )
        synthetic = synthetic.selectExpr("*", "1 AS label", "true AS is_synthetic")
        return real.unionByName(synthetic, allowMissingColumns=True)

    def _mark_kept(self, df: DataFrame, counts: Mapping[int, ClassCounts]) -> DataFrame:
        quotas = create_local_df(
            df.sparkSession,
            (
                (fit_id, fit_counts.n_others, self.undersampled(fit_counts).n_others)
                for fit_id, fit_counts in counts.items()
            ),
            "fit_id long, n long, quota long",
        )
        hash_expr = f"if(label = 0, {seeded_hash('undersample', self.seed, 'reading_id')}, NULL)"
        return mark_sample(df, quotas, FIT_KEY, hash_expr, "kept").withColumn(
            "kept", F.expr("kept OR label = 1")
        )

    def _synthesize(
        self, df: DataFrame, counts: Mapping[int, ClassCounts]
    ) -> DataFrame:
        if self.neighbour_search not in ("exact", "approximate"):
            raise ValueError(
                f"The neighbour search must be exact or approximate, not {self.neighbour_search!r}"
            )
        k = self.n_neighbours
        failure_counts = {
            fit_id: fit_counts.n_failures for fit_id, fit_counts in counts.items()
        }
        min_failures = min(failure_counts.values(), default=0)
        if min_failures <= k:
            raise TooFewFailuresError(
                f"Oversampling needs at least {k + 1} failures, but found {min_failures}"
            )

        failures = materialize(
            df.filter("label = 1").select(*FIT_KEY, "reading_id", "vector")
        )
        segments = nearest_neighbours(
            failures, k, self.neighbour_search == "exact", failure_counts
        )
        series = Series.plan(
            segments,
            FIT_KEY,
            ["reading_id", "neighbour_no"],
            k * sum(failure_counts.values()),
        )
        numbered_segments = (
            series.scan(segments, {"segment_no": position()})
            .join(failures, [*FIT_KEY, "reading_id"])
            .join(
                failures.toDF(*FIT_KEY, "neighbour_id", "neighbour_vector"),
                [*FIT_KEY, "neighbour_id"],
            )
        )
        specs = [
            (fit_id, k * n, self.oversampled(counts[fit_id]).n_failures - n)
            for fit_id, n in failure_counts.items()
        ]
        samples = _explode_synthetic_rows(df.sparkSession, specs).selectExpr(
            *FIT_KEY,
            "synthetic_no",
            f"pmod({seeded_hash('segment', self.seed, 'synthetic_no')}, n_segments) + 1 AS segment_no",
            f"{to_unit_interval(seeded_hash('fraction', self.seed, 'synthetic_no'))} AS fraction",
        )
        return materialize_and_join(
            samples, numbered_segments, [*FIT_KEY, "segment_no"]
        ).selectExpr(
            *FIT_KEY,
            "synthetic_no",
            "reading_id AS base_id",
            "neighbour_id",
            "fraction",
            "zip_with(vector, neighbour_vector, (base, neighbour) -> base + fraction * (neighbour - base)) AS vector",
        )


def _explode_synthetic_rows(
    spark: SparkSession, orders: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode each ``(fit_id, n_segments, n_new)`` tuple into ``n_new`` rows, with ``synthetic_no`` starting at 1.

    Rows are generated in blocks distributed across tasks.
    """
    block_size = SYNTHETIC_ROWS_PER_BLOCK
    n_tasks = math.ceil(sum(n_new for _, _, n_new in orders) / block_size)
    return (
        create_local_df(spark, orders, "fit_id long, n_segments long, n_new long")
        .filter("n_new > 0")
        .selectExpr("*", f"explode(sequence(1L, n_new, {block_size}L)) AS first_no")
        .repartition(min(max(n_tasks, 1), MAX_GENERATING_TASKS))
        .selectExpr(
            "*",
            f"explode(sequence(first_no, least(first_no + {block_size - 1}, n_new))) AS synthetic_no",
        )
    )


def build_resampling_report(original: DataFrame, balanced: DataFrame) -> DataFrame:
    """Count each fit's actual rows and failures before resampling, after oversampling and after undersampling."""
    stages = original.selectExpr(
        *FIT_KEY, "label", "array('original', 'oversampled') AS stages"
    ).unionByName(
        balanced.selectExpr(
            *FIT_KEY,
            "label",
            "if(is_synthetic, array('oversampled', 'undersampled'), array('undersampled')) AS stages",
        )
    )
    return (
        stages.selectExpr(*FIT_KEY, "label", "explode(stages) AS stage")
        .groupBy(*FIT_KEY, "stage")
        .agg(*exprs("count(*) AS n", "sum(label) AS n_failures"))
    )
