"""Feature loaders for the modelling jobs."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from volute.operators.cleaner import Cleaner, CleaningConfig
from volute.operators.model import FailureModel
from volute.operators.scaling import Scaler, assign_main_fit
from volute.schema import feature_columns
from volute.sources.tables import load_table


@dataclass
class TrainingData:
    """Lazily loads the readings in ``data_dir`` and cleans them using the given config."""

    spark: SparkSession
    data_dir: str
    cleaning: CleaningConfig = CleaningConfig()
    _cleaner: Cleaner | None = field(default=None, init=False, repr=False)

    def _readings(self) -> DataFrame:
        return load_table(self.spark, self.data_dir, "sensor_readings")

    def rows(self) -> DataFrame:
        """Return the feature table with timestamps and a single ``fit_id``, materialized for multi-pass fitting."""
        self._cleaner, features = Cleaner.fit_and_store(self._readings(), self.cleaning)
        return assign_main_fit(features)

    def with_cleaner(self, model: FailureModel) -> FailureModel:
        """Return a copy of ``model`` that applies the same cleaning at scoring time as in training.

        The model must have been trained on ``rows``, in this run or an earlier one.
        """
        return replace(
            model,
            cleaner=self._cleaner or Cleaner.fit(self._readings(), self.cleaning)[0],
        )


def load_training_rows(
    spark: SparkSession, data_dir: str, cleaning: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return ``TrainingData.rows`` directly, for jobs that do not save a model."""
    return TrainingData(spark, data_dir, cleaning).rows()


def load_scaled_rows(spark: SparkSession, data_dir: str) -> tuple[Scaler, DataFrame]:
    """Fit a scaler on all training rows, and return it and the rows with a standardised ``vector`` column."""
    training_rows = load_training_rows(spark, data_dir)
    scaler = Scaler.fit(training_rows, feature_columns(training_rows))
    return scaler, scaler.transform(training_rows)
