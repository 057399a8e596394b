"""Data skew tests: jobs must sort a high-volume pump's readings in slices of bounded size."""

import pytest

from tests.odd_fleet import build_all_tables, make_reading, write_tables
from volute.jobs import discover_jobs
from volute.operators import series
from volute.operators.series import Measure, Series

MAX_SLICE_ROWS = 60
JOBS = [
    "sensor_outages",
    "approx_failure_neighbours",
    "failure_neighbours",
    "smote_oversample",
    "train_and_evaluate",
    "train_classifier",
    "model_save_reload",
    "pca_loadings",
    "pca_project",
    "pca_variance",
    "per_pump_models",
    "rebalance_classes",
    "rebalancing_comparison",
    "backward_fill",
    "fill_audit",
    "saved_model_outcomes",
]


class ScanReached(Exception):
    """Raised to abort a job at its first scan and capture the series and input DataFrame."""


@pytest.fixture(scope="module")
def busy_fleet(tmp_path_factory) -> str:
    """Write a skewed dataset where one pump has 10% of the readings, more than fit in three slices."""
    readings = [
        make_reading(n, n, pump_id=n % 100 if n % 10 else 0, sensor_00=float(n))
        for n in range(2_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        **build_all_tables() | {"sensor_readings": readings},
    )


@pytest.mark.parametrize("name", JOBS)
def test_pump_exceeding_slice_limit_is_split(spark, busy_fleet, monkeypatch, name):
    def intercept_scan(planned_series, df, *steps, **options):
        raise ScanReached(planned_series, df)

    monkeypatch.setattr(series, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(series, "MAX_SLICE_ROWS", MAX_SLICE_ROWS)
    with monkeypatch.context() as patch, pytest.raises(ScanReached) as exc_info:
        patch.setattr(Series, "scan", intercept_scan)
        discover_jobs()[name](spark, busy_fleet)
    planned_series, df = exc_info.value.args
    slice_size = Measure(
        "1", "count(*) OVER {whole}", "count(*)", "{value}", merge="{own}"
    )
    n_rows, max_slice_size = (
        planned_series.scan(df, {"size": slice_size})
        .selectExpr("count(*)", "max(size)")
        .first()
    )
    assert n_rows == 2_000
    assert max_slice_size <= MAX_SLICE_ROWS
