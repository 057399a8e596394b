"""Cleaning configuration, and the fitted state a model needs to apply the same cleaning to new readings."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from volute.operators import history
from volute.operators.clustering import (
    ClusterFill,
    fill_from_clusters,
    fit_cluster_fills,
)
from volute.operators.columns import (
    MAX_NULL_PCT,
    missing_as_null,
    materialize_without_sparse_columns,
)
from volute.operators.scaling import assign_main_fit
from volute.schema import feature_columns, sensor_columns
from volute.sources.folders import materialize

FILL_METHODS = ("forward", "backward", "cluster")


class CleaningConfig(NamedTuple):
    """The imputation method, and the percentage of missing values above which a sensor is dropped."""

    fill_method: str = "forward"
    max_null_pct: float = MAX_NULL_PCT


@dataclass(frozen=True)
class Cleaner:
    """A fitted cleaning step: its settings and, for cluster-based imputation, the fitted clusters."""

    settings: CleaningConfig = CleaningConfig()
    clusters: tuple[ClusterFill, ...] = ()

    @classmethod
    def fit(
        cls, readings: DataFrame, settings: CleaningConfig
    ) -> tuple["Cleaner", DataFrame]:
        """Return a fitted cleaner and the timestamped readings without sparse sensors, ready for ``features``."""
        if settings.fill_method not in FILL_METHODS:
            raise ValueError(
                f"The fill method must be one of {', '.join(FILL_METHODS)}, not {settings.fill_method!r}"
            )
        dense_df = history.drop_sparse_sensor_columns(readings, settings.max_null_pct)
        if settings.fill_method != "cluster":
            return cls(settings), dense_df
        sensors = sensor_columns(dense_df)
        deduped_df = history.deduplicate_readings(
            missing_as_null(dense_df.select(*history.READING_ID, *sensors), sensors)
        )
        return (
            cls(settings, fit_cluster_fills(materialize(assign_main_fit(deduped_df)))),
            dense_df,
        )

    @classmethod
    def fit_and_store(
        cls, readings: DataFrame, settings: CleaningConfig
    ) -> tuple["Cleaner", DataFrame]:
        """Return a fitted cleaner and the materialized ``features`` without sparse sensors.

        Forward and backward fill treat each sensor independently, so sparse sensors can be detected in the same pass.
        """
        if settings.fill_method in ("forward", "backward"):
            cleaner = cls(settings)
            sensors = sensor_columns(readings)
            return cleaner, materialize_without_sparse_columns(
                readings, sensors, cleaner.features, settings.max_null_pct
            )
        cleaner, dense_df = cls.fit(readings, settings)
        return cleaner, materialize(cleaner.features(dense_df))

    def features(self, readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return deduplicated, timestamped readings with imputed sensors, operating hours, label and ``keep`` columns."""
        labeled_df = history.add_label(readings)
        if self.settings.fill_method == "forward":
            filled_df = history.forward_fill(labeled_df, history.pump_series(readings))
        elif self.settings.fill_method == "backward":
            backward_filled_df = history.backward_fill(
                labeled_df, history.pump_series(readings)
            )
            filled_df = history.add_operating_hours(backward_filled_df, readings)
        else:
            deduped_df = history.deduplicate_readings(
                missing_as_null(history.timed(labeled_df), sensor_columns(labeled_df))
            )
            filled_df = history.add_operating_hours(
                fill_from_clusters(deduped_df, self.clusters), readings
            )
        return filled_df.select(
            "reading_id", "pump_id", "ts", *feature_columns(filled_df), "label", *keep
        )
