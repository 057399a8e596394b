"""Check that query plans scale: few shuffles, pruned scans, no row-wise Python UDFs and no nested loop joins."""

import re

import pytest
from pyspark.sql import DataFrame

from volute.jobs import discover_jobs
from volute.operators.lookups import attach, prepare_join_side, materialize_for_reuse
from volute.plans import breakdowns, cleaning, features, field_detectors
from volute.sources.models import load_latest_model
from volute.sources.tables import load_table


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


def test_deduplication_forward_fill_and_row_numbering_share_one_shuffle_and_sort(
    spark, small_fleet, capsys
):
    plan = get_query_plan(cleaning.failure_report(spark, small_fleet), capsys)
    assert (count_operators("Exchange", plan), count_operators("Sort", plan)) == (1, 1)
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    assert "sensor_13" not in re.search("ReadSchema: .*", plan).group()


def test_scoring_runs_in_jvm_without_shuffle(spark, small_fleet, capsys):
    scored_df = load_latest_model(spark, small_fleet).score(
        load_table(spark, small_fleet, "sensor_readings")
    )
    assert not re.search(
        "Exchange|Python|Arrow",
        get_query_plan(scored_df.filter("broken_pred = 1"), capsys),
    )


def test_pca_projection_runs_in_jvm_without_shuffle(spark, small_fleet, capsys):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_query_plan(features.pca_project(spark, small_fleet), capsys),
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_small_lookup_is_broadcast_only_if_rows_are_narrow(
    spark, capsys, length, is_broadcast
):
    df = spark.range(10)
    lookup_df = spark.range(500).selectExpr(
        "id", f"array_repeat(0D, {length}) AS vector"
    )
    for joined_df in (
        attach(df, materialize_for_reuse(lookup_df), ["id"]),
        df.join(prepare_join_side(lookup_df), "id"),
    ):
        assert (
            "SortMergeJoin" not in get_query_plan(joined_df, capsys)
        ) == is_broadcast


@pytest.mark.parametrize(
    "job", [breakdowns.status_episodes, field_detectors.classification_metrics]
)
def test_unused_sensor_columns_are_pruned(spark, small_fleet, capsys, job):
    assert not re.search(
        "ReadSchema: .*sensor_", get_query_plan(job(spark, small_fleet), capsys)
    )


def test_detector_filter_is_pushed_down_to_scan(spark, small_fleet, capsys):
    assert "EqualTo(model_name,field_a)" in get_query_plan(
        field_detectors.join_predictions(spark, small_fleet), capsys
    )


@pytest.mark.parametrize(
    "name",
    ["forward_fill_single_series", "sort_by_time", "status_one_hot", "model_agreement"],
)
def test_fleet_wide_jobs_avoid_single_partitions_and_cross_joins(
    spark, medium_fleet, capsys, name
):
    plan = get_query_plan(discover_jobs()[name](spark, medium_fleet), capsys)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)
