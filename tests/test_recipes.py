"""Tests for training with alternative settings, targets and inputs, and for tuning a saved model's threshold."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.comparing import to_indexed_pandas, brute_force_roc_auc, run_sql
from volute.operators.horizon import label_by_horizon
from volute.plans import scoring
from volute.plans.inputs import load_training_rows
from volute.plans.plain_csv import detect_failures_in_csv
from volute.plans.shared_sql import READINGS_CTES
from volute.sources.models import load_models, load_latest_model
from volute.sources.store import Output
from volute.sources.tables import load_table


def load_sorted_readings(data_dir: str) -> pd.DataFrame:
    readings = to_indexed_pandas(
        run_sql(f"WITH {READINGS_CTES} SELECT * FROM timed", data_dir)
    )
    return readings.sort_values(["pump_id", "ts", "reading_id"]).set_index("reading_id")


def test_horizon_labels_and_splits_look_ahead_across_slices(
    spark, awkward_fleet, tiny_limits
):
    readings = load_sorted_readings(awkward_fleet)
    by_pump = readings.groupby("pump_id")
    lookahead = readings.assign(
        end=by_pump.ts.shift(-3),
        soon=sum(by_pump.label.shift(-step) for step in (1, 2, 3)) > 0,
    )
    eligible = lookahead[(lookahead.label == 0) & lookahead.end.notna()].sort_index()
    cutoff = sorted(eligible.ts)[math.ceil(7 * len(eligible) / 10) - 1]
    actual = to_indexed_pandas(
        label_by_horizon(load_training_rows(spark, awkward_fleet), 3), "reading_id"
    )
    assert actual.fails_soon.to_dict() == eligible.soon.to_dict()
    assert (
        actual.split.tolist()
        == np.select(
            [eligible.ts > cutoff, eligible.end > cutoff], ["test", "gap"], "train"
        ).tolist()
    )


def test_plain_csv_pipeline_handles_arbitrary_column_names(spark, tmp_path):
    rng = np.random.default_rng(0)
    sensor_names = ["label", "flow (m³/h)", "a.b`c", *(f"gauge {n}" for n in range(22))]
    is_broken = np.arange(400) % 25 == 7
    input_pdf = pd.DataFrame(
        rng.normal(size=(400, len(sensor_names))) + 4 * is_broken[:, None],
        columns=sensor_names,
    ).assign(
        timestamp=pd.date_range("2025-01-01", periods=400, freq="90500ms"),
        machine_status=np.where(is_broken, "BROKEN", "NORMAL"),
        remark="fine",
        spare=np.nan,
    )
    input_pdf.loc[5, "label"], input_pdf.loc[9, "timestamp"] = np.nan, None
    # The last line is deliberately truncated.
    (tmp_path / "plant.csv").write_text(
        input_pdf.to_csv() + "400,1.5\n", encoding="utf-8"
    )
    output = Output(spark)
    scored = to_indexed_pandas(
        detect_failures_in_csv(
            spark, str(tmp_path / "plant.csv"), output.path, n_trials=2
        ),
        "reading_id",
    )
    np.testing.assert_array_equal(
        scored.filter(like="sensor_"),
        input_pdf[[*sensor_names, "spare"]].drop(index=9).ffill(),
    )
    assert brute_force_roc_auc(scored.label, scored.probability) >= 0.95
    drop_reasons = (
        to_indexed_pandas(output.table("columns").latest(), "column_name")
        .drop_reason.dropna()
        .to_dict()
    )
    assert drop_reasons == {
        "Unnamed: 0": "unnamed",
        "remark": "not numeric",
        "spare": "mostly missing",
    }
    assert [
        output.table(name).latest().count() for name in ("quarantine", "untimed")
    ] == [1, 1]
    model = load_latest_model(spark, output.table("model").path)
    assert {weights.feature for weights in model.features} == {
        *sensor_names,
        "operational_hr",
    }


def test_plain_csv_requires_status_column(spark, tmp_path):
    (tmp_path / "plant.csv").write_text("timestamp,flow\n2025-01-01 00:00:00,1\n")
    with pytest.raises(ValueError, match="machine_status"):
        detect_failures_in_csv(spark, str(tmp_path))


@pytest.mark.parametrize("budget", [0.25, 2.0])
def test_alarm_budget_threshold_matches_exhaustive_search(
    spark, awkward_fleet, tiny_limits, budget
):
    actual = to_indexed_pandas(
        scoring.threshold_for_alarm_budget(spark, awkward_fleet, budget=budget),
        "model_id",
    )
    for model in load_models(spark, awkward_fleet):
        scored = to_indexed_pandas(
            model.score(
                model.cleaner.features(
                    load_table(spark, awkward_fleet, "sensor_readings")
                )
            )
        )
        scored = scored.sort_values(["pump_id", "ts", "reading_id"])
        n_pump_weeks = len(set(zip(scored.pump_id, scored.ts.dt.to_period("W"))))
        counts_by_cutoff = {
            cutoff: compute_counts_at_threshold(scored, cutoff)
            for cutoff in sorted({0.0, *scored.probability})
        }
        max_over_budget_cutoff = max(
            (
                cutoff
                for cutoff, counts in counts_by_cutoff.items()
                if counts["n_false_alarms"] > budget * n_pump_weeks
            ),
            default=-1,
        )
        threshold = min(
            cutoff for cutoff in counts_by_cutoff if cutoff > max_over_budget_cutoff
        )
        expected = counts_by_cutoff[threshold] | {
            "threshold": threshold,
            "n_pump_weeks": n_pump_weeks,
        }
        assert actual.loc[model.model_id, list(expected)].to_dict() == expected
        assert (
            actual.n_false_at_half[model.model_id]
            == compute_counts_at_threshold(scored, 0.5)["n_false_alarms"]
        )


def compute_counts_at_threshold(
    scored: pd.DataFrame, threshold: float
) -> dict[str, int]:
    flagged = scored.probability > threshold
    failures_per_alarm = (
        scored.assign(run=(~flagged).cumsum())[flagged]
        .groupby(["pump_id", "run"])
        .label.sum()
    )
    tp = failures_per_alarm.sum()
    alarm_counts = {
        "n_alarms": len(failures_per_alarm),
        "n_false_alarms": (failures_per_alarm == 0).sum(),
    }
    return alarm_counts | {
        "tp": tp,
        "fp": flagged.sum() - tp,
        "fn": scored.label.sum() - tp,
    }
