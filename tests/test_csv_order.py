"""Tests that a CSV scan materializes its data once and assigns row numbers without a shuffle."""

import gzip
import re

import pytest

from volute.sources import csv_scan


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("shuffled_joins", [False, True])
def test_row_numbers_are_contiguous_across_files_blocks_and_rejects(
    spark, tmp_path, monkeypatch, request, small_blocks, shuffled_joins
):
    if shuffled_joins:
        request.getfixturevalue("tiny_limits")
    monkeypatch.setattr(csv_scan, "STRETCH_LINES", 8, raising=False)
    # The malformed lines and header are synthetic test data.
    lines = [
        "short" if n % 7 < 2 else "" if n % 11 == 0 else f"a{n},x" for n in range(150)
    ] + ["name,note"]
    (tmp_path / "a.csv").write_text("\n".join(["", "name,note", *lines]))
    (tmp_path / "b.csv").write_text("name,note\n")
    (tmp_path / "c.csv").write_text('"name\n"name\n')
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"note,name\nx,d1\nx,d2\n"))
    valid_df, rejected_df = csv_scan.scan_csv(spark, str(tmp_path), order_as="row_no")
    names = [line.split(",")[0] for line in lines if "," in line] + ["d1", "d2"]
    assert sorted(map(tuple, valid_df.select("row_no", "name").collect())) == list(
        enumerate(names, start=1)
    )
    assert sorted(row.raw_line for row in rejected_df.collect()) == [
        '"name',
        *["short"] * lines.count("short"),
    ]


def test_fields_are_materialized_once_and_never_shuffled(
    spark, tmp_path, monkeypatch, capsys
):
    materialized_dfs = []
    original_materialize = csv_scan.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_scan, "materialize", spy_materialize)
    (tmp_path / "a.csv").write_text("flow,heat\n" + "1,2\n" * 100)
    csv_scan.scan_csv(spark, str(tmp_path), order_as="row_no").rows.explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)
    assert sum(df.count() >= 100 for df in materialized_dfs) == 1
