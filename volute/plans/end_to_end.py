"""End-to-end pipeline from raw CSV exports to a tuned model and scored readings."""

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from volute.operators import profiles
from volute.operators.exports import ParsedExports
from volute.operators.history import clean_history
from volute.operators.predictions import filter_predicted_failures
from volute.operators.rebalancing import Rebalancer
from volute.operators.scaling import assign_main_fit
from volute.operators.search import N_TRIALS
from volute.operators.series import Series, position
from volute.plans.tuning import tune_on_balanced_rows
from volute.schema import N_SENSORS, feature_columns, sensor_columns, sensor_names
from volute.sources.csv_files import load_export_lines
from volute.sources.folders import materialize, scratch_scope
from volute.sources.models import load_latest_model
from volute.sources.store import Output

logger = logging.getLogger(__name__)

_LINE = ("file_id", "line_no", "pump_id", "ts")


@scratch_scope()
def detect_failures_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
    n_sensors: int = N_SENSORS,
    rebalancer: Rebalancer = Rebalancer(),
) -> DataFrame:
    """Load and clean the exports, tune a model on them and score every accepted line, in one restartable job.

    Writes ``quarantine``, ``readings``, ``cleaned``, ``histograms``, ``failure_overlay``, ``features``, all outputs of
    ``train_and_evaluate``, ``scored`` and ``flagged``. A rerun with the same ``output_dir`` skips completed stages.
    """
    output = Output(spark, output_dir).reserved_for(
        "end to end", data_dir, n_trials, n_sensors, rebalancer
    )
    get_exports = cache(
        lambda: ParsedExports(
            load_export_lines(spark, data_dir), sensor_names(n_sensors)
        )
    )
    readings = output.table("readings").resume(lambda: get_exports().readings())
    cleaned = output.resume(
        cleaned=lambda: _clean_with_reading_ids(readings),
        quarantine=lambda: get_exports().rejects(),
    )["cleaned"]
    features = output.resume(
        features=lambda: cleaned.select(
            "reading_id", "pump_id", *feature_columns(cleaned), "label"
        ),
        histograms=lambda: profiles.histograms(cleaned, sensor_columns(cleaned)),
        failure_overlay=lambda: profiles.unpivot_sensors(
            cleaned, *_LINE, "label = 1 AS is_failure"
        ),
    )["features"]
    tune_on_balanced_rows(
        lambda: assign_main_fit(features), output, n_trials, rebalancer
    )

    scored = output.table("scored").resume(
        lambda: load_latest_model(spark, output.table("model").path).score(cleaned)
    )
    flagged = output.table("flagged").resume(lambda: filter_predicted_failures(scored))
    logger.info("The tuned model flags %d readings", flagged.count())
    return scored.select(
        *_LINE, "operational_hr", "label", "probability", "broken_pred"
    )


def _clean_with_reading_ids(readings: DataFrame) -> DataFrame:
    """Assign ``reading_id`` in file and line order for downstream sorting and sampling, then clean the readings."""
    numbered = Series.plan(readings, [], ["file_id", "line_no"]).scan(
        readings, {"reading_id": position()}
    )
    return clean_history(materialize(numbered))
