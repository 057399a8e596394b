import pytest

from tests.llm.samples import get_executed_plan
from volute.llm import tables
from volute.operators import lookups


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "FILTER_WORDS", 1_000)
    candidates_df, unmatched_df = tables.split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 50), "id"
    )
    assert candidates_df.filter("id % 50 = 0").count() == 2_000
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 2_500


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("n_words", [1, 16], ids=["saturated", "roomy"])
def test_minimal_shuffle_join_matches_regular_join(spark, monkeypatch, how, n_words):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "FILTER_WORDS", n_words)
    left_df = spark.range(2_000).selectExpr(
        "nullif(id div 2, 0) AS key", "string(id) AS word", "id AS bits"
    )
    right_df = spark.range(0, 1_200, 7).selectExpr(
        "nullif(id, 0) AS key", "-id AS fact"
    )
    joined_df = tables.join_with_minimal_shuffle(left_df, right_df, "key", how)
    assert get_executed_plan(joined_df).index("SortMergeJoin") < get_executed_plan(
        joined_df
    ).index("BroadcastHashJoin")
    assert sorted(joined_df.collect(), key=str) == sorted(
        left_df.join(right_df, "key", how).collect(), key=str
    )
