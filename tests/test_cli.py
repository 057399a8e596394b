"""Tests for the command-line interface."""

import pytest

from volute.cli import build_parser, build_job_kwargs, main
from volute.jobs import discover_jobs
from volute.operators.boosting import TreeParams
from volute.operators.cleaner import CleaningConfig
from volute.operators.rebalancing import Rebalancer


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(build_parser().format_help().split())


def test_options_map_to_job_parameters():
    flags = [
        "--max-depth",
        "3",
        "--neighbour-search",
        "approximate",
        "--fill-method",
        "cluster",
    ]
    options = build_parser().parse_args(["train_classifier", "data", *flags])
    assert build_job_kwargs(discover_jobs()[options.job], options) == {
        "output_dir": None,
        "params": TreeParams(max_depth=3),
        "rebalancer": Rebalancer(neighbour_search="approximate"),
        "cleaning": CleaningConfig(fill_method="cluster"),
    }
    with pytest.raises(SystemExit):
        build_parser().parse_args(["null_profile", "data", "--bins", "3"])


def test_job_writes_or_prints_result(spark, small_fleet, tmp_path, capsys):
    main(
        [
            "sensor_histograms",
            small_fleet,
            "--bins",
            "4",
            "--result",
            str(tmp_path / "bins"),
        ],
        spark,
    )
    assert {
        row.bin for row in spark.read.parquet(str(tmp_path / "bins")).collect()
    } == {0, 1, 2, 3}
    main(["stage_row_counts", small_fleet], spark)
    assert "undersampled" in capsys.readouterr().out
