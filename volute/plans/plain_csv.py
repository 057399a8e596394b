"""End-to-end pipeline that cleans a single machine's CSV data, tunes a model and scores the history."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructField

from volute.functions.sql import quoted
from volute.operators import history
from volute.operators.columns import INDEX_COLUMN_PATTERN, MAX_NULL_PCT, drop_columns
from volute.operators.lookups import create_local_df
from volute.operators.predictions import filter_predicted_failures
from volute.operators.rebalancing import Rebalancer
from volute.operators.scaling import assign_main_fit
from volute.operators.search import N_TRIALS
from volute.operators.series import Series
from volute.plans.tuning import tune_on_balanced_rows
from volute.schema import require_columns, sensor_names
from volute.sources.csv_scan import scan_csv
from volute.sources.folders import materialize, scratch_scope
from volute.sources.models import load_latest_model
from volute.sources.store import Output

logger = logging.getLogger(__name__)

_REQUIRED = ("timestamp", "machine_status")
_ROW_NO = "Unnamed: row"


@scratch_scope()
def detect_failures_in_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
    max_null_pct: float = MAX_NULL_PCT,
    rebalancer: Rebalancer = Rebalancer(),
) -> DataFrame:
    """Clean a single machine's CSV data, tune a model on all its numeric columns and score every row.

    The input is a CSV file or a directory of part files. It must have ``timestamp`` and ``machine_status`` columns;
    other columns may have any name.

    Returns one row per timestamped input row. ``reading_id`` is the exported row index if there is a unique one, and
    the row number otherwise. Numeric columns are renamed to ``sensor_00``, ``sensor_01``, ... in source order, and
    dropped sensors are null.

    Writes ``columns`` (each column's new name and drop reason, if any), ``quarantine``, ``untimed``, ``cleaned``,
    ``scored``, ``flagged`` and all outputs of ``train_and_evaluate``. The saved model's features use the source
    column names.
    """
    output = Output(spark, output_dir).reserved_for(
        "plain CSV", data_dir, n_trials, max_null_pct, rebalancer
    )
    scan = scan_csv(
        spark, data_dir, dict(zip(_REQUIRED, ("timestamp_ntz", "string"))), _ROW_NO
    )
    fields = drop_columns(
        require_columns(scan.rows, _REQUIRED), [*_REQUIRED, _ROW_NO]
    ).schema.fields
    usable_columns = [field.name for field in fields if not _get_drop_reason(field)]
    column_to_sensor = dict(zip(usable_columns, sensor_names(len(usable_columns))))
    index_columns = [
        field.name
        for field in fields
        if _is_index_column(field) and field.dataType.simpleString() == "bigint"
    ]
    readings = _add_reading_id(
        scan.rows.selectExpr(
            f"{quoted([*index_columns, _ROW_NO][0])} AS exported_no",
            f"{quoted(_ROW_NO)} AS row_no",
            "timestamp AS ts",
            *(
                f"double({quoted(name)}) AS {sensor}"
                for name, sensor in column_to_sensor.items()
            ),
            "machine_status",
        )
    )
    dense_readings = history.add_label(
        history.drop_sparse_sensor_columns(readings, max_null_pct)
    )
    cleaned = output.resume(
        cleaned=lambda: history.forward_fill(
            dense_readings, Series.plan(dense_readings, [], ["ts", "reading_id"])
        ),
        columns=lambda: _build_column_report(fields, column_to_sensor, dense_readings),
        quarantine=lambda: scan.rejects,
        untimed=lambda: history.untimed(readings),
    )["cleaned"]

    sensor_to_column = {sensor: name for name, sensor in column_to_sensor.items()}
    tune_on_balanced_rows(
        lambda: assign_main_fit(cleaned),
        output,
        n_trials,
        rebalancer,
        lambda tuned_model: tuned_model.renamed(sensor_to_column),
    )
    model = load_latest_model(spark, output.table("model").path).renamed(
        column_to_sensor
    )
    scored = output.table("scored").resume(lambda: model.score(cleaned))
    flagged = output.table("flagged").resume(lambda: filter_predicted_failures(scored))
    logger.info("The tuned model flags %d readings", flagged.count())
    sensor_exprs = (
        sensor if sensor in scored.columns else f"double(NULL) AS {sensor}"
        for sensor in sensor_to_column
    )
    return scored.selectExpr(
        "reading_id",
        "ts",
        *sensor_exprs,
        "operational_hr",
        "label",
        "probability",
        "broken_pred",
    )


def _is_index_column(field: StructField) -> bool:
    return bool(re.search(INDEX_COLUMN_PATTERN, field.name, re.IGNORECASE))


def _get_drop_reason(field: StructField) -> str | None:
    if _is_index_column(field):
        return "unnamed"
    if field.name == "operational_hr":
        return "recomputed"
    return None if isinstance(field.dataType, NumericType) else "not numeric"


def _add_reading_id(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    (is_unique,) = materialized.selectExpr(
        "count(DISTINCT exported_no) = count(*)"
    ).first()
    return materialized.selectExpr(
        f"if({is_unique}, exported_no, row_no) AS reading_id",
        "* EXCEPT (exported_no, row_no)",
    )


def _build_column_report(
    fields: list[StructField],
    column_to_sensor: dict[str, str],
    dense_readings: DataFrame,
) -> DataFrame:
    records = []
    for field in fields:
        sensor = column_to_sensor.get(field.name)
        if reason := _get_drop_reason(field) or (
            None if sensor in dense_readings.columns else "mostly missing"
        ):
            logger.info("Dropping the column %r: %s", field.name, reason)
        records.append((field.name, sensor, reason))
    return create_local_df(
        dense_readings.sparkSession,
        records,
        "column_name string, sensor string, drop_reason string",
    )
