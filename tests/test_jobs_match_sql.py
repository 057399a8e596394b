"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from tests.comparing import assert_same_rows, run_sql, load_reference_sql
from tests.odd_fleet import write_tables
from volute.jobs import discover_jobs

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_data(spark, small_fleet, name):
    job = JOBS_WITH_SQL[name]
    assert_same_rows(
        job(spark, small_fleet), run_sql(load_reference_sql(job), small_fleet)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_fleet, tiny_limits, name
):
    job = JOBS_WITH_SQL[name]
    expected = run_sql(load_reference_sql(job), awkward_fleet)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, awkward_fleet), expected)


@pytest.mark.parametrize(
    "name",
    [
        "null_profile",
        "stage_row_counts",
        "failure_report",
        "status_one_hot",
        "standard_scale",
        "stream_forward_fill",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    assert_same_rows(
        JOBS_WITH_SQL[name](spark, data_dir),
        run_sql(load_reference_sql(JOBS_WITH_SQL[name]), data_dir),
    )
