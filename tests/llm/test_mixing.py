import math
from itertools import cycle

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_indexed_pandas
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    table,
    words_of,
)
from volute.llm.mixing import (
    compute_sampling_cutoffs,
    mix_sources,
    explode_copies,
    make_cyclic_weighting,
    with_sampling_keys,
    with_exclusive_prefix_sums,
)
from volute.llm.queries import source_mix
from volute.operators import lookups


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mix(actual: pd.DataFrame) -> None:
    groups = {
        source: actual[[row_source == source for row_source in actual.source]]
        for source in set(actual.source)
    }
    targets = compute_expected_targets(
        {source: group["size"].sum() for source, group in groups.items()}
    )
    for source, group in groups.items():
        assert set(group.source_size) == {group["size"].sum()}
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert (
            abs((group.copies * group["size"]).sum() - targets[source])
            <= group["size"].max() / 2
        )
        assert 0 <= group.copies.min() >= group.copies.max() - 1 <= 1


def test_corpus_mix_is_within_tolerance_of_targets(spark, corpus_dir, corpus):
    actual = to_indexed_pandas(source_mix(spark, corpus_dir), "doc_id")
    assert actual["size"].tolist() == [len(words_of(text)) for text in corpus.text]
    assert (actual.taken == actual.copies * actual["size"]).all()
    assert_mix(actual)


def test_edge_case_mix_is_independent_of_partitioning(spark):
    sources = ["hot"] * 6 + [None, None, "", "Z", "é", "\uffee", "😀"]
    rows = [
        (n, "word " * (1 + n % 9), None, sources[n % len(sources)])
        for n in range(1_000)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS[:-1]] + [
        (-1, None, None, "empty"),
        rows[0],
    ]
    docs = table(
        spark, rows, ["size", "target", "plan", "source_group", "slice", "weight"]
    )
    mixed_df, repartitioned_mix_df = (
        mix_sources(with_sampling_keys(df), make_cyclic_weighting(3, 1, 2))
        for df in (docs, docs.repartition(7))
    )
    assert_mix(to_indexed_pandas(mixed_df))
    assert mixed_df.exceptAll(repartitioned_mix_df).isEmpty()
    assert explode_copies(mixed_df).count() == mixed_df.agg(F.sum("copies")).first()[0]
    assert "Python" not in get_executed_plan(mixed_df)


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    quality = F.expr("element_at(array(4D, 1D, double('nan')), int(doc_id % 3) + 1)")
    mixed_df = mix_sources(
        with_sampling_keys(docs, quality), make_cyclic_weighting(1), budget_share=1.2
    )
    extra_copies = dict(
        mixed_df.groupBy(F.col("doc_id") % 3).agg(F.avg("copies") - 1).collect()
    )
    assert sum(extra_copies.values()) == pytest.approx(0.6)
    assert (
        math.log1p(-extra_copies[0]) / math.log1p(-extra_copies[1]),
        extra_copies[2],
    ) == (pytest.approx(4, rel=0.2), 0)


def test_prefix_sums_carry_across_hot_key_slices(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 4 = 0, id % 7, NULL) AS key", "id", "id % 10 AS n"
    )
    actual = to_indexed_pandas(
        with_exclusive_prefix_sums(df, ["key"], ["id"], ["n"]), "id"
    )
    assert (
        actual.n_before + actual.n == actual.groupby("key", dropna=False).n.cumsum()
    ).all()


def test_uses_skew_join_when_targets_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    source_expr = (
        "named_struct('source', if(id < 100, string(id), NULL)) AS source_group"
    )
    sampling_keys_df = session.range(50_000).selectExpr(
        source_expr, "double(id) AS sampling_key", "1L AS size"
    )
    targets_df = session.range(101).selectExpr(
        source_expr, "1L AS source_size", "30000D AS target", "0 AS epochs"
    )
    cutoffs_df = compute_sampling_cutoffs(
        sampling_keys_df, lookups.prepare_join_side(targets_df)
    )
    assert {group.source: key for group, key in cutoffs_df.collect()} == {
        None: 30_099
    } | {str(n): n for n in range(100)}
    assert "skew=true" in get_executed_plan(cutoffs_df)


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            with_sampling_keys(documents(spark, [])), make_cyclic_weighting(1)
        ).count()
        == 0
    )
