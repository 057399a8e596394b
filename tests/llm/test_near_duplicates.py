import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    table,
    words_of,
)
from volute.llm import list_merging
from volute.llm.components import connected_components
from volute.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from volute.llm.queries import near_duplicate_groups
from volute.operators import lookups
from volute.operators.lookups import create_local_df


def compute_component_labels(n_nodes: int, edges) -> list[int]:
    labels = np.arange(n_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def brute_force_near_duplicates(texts, width: int) -> list[dict]:
    shingle_sets = [
        {
            " ".join(words[start : start + width])
            for start in range(max(bool(words), len(words) - width + 1))
        }
        for words in (words_of(text, lower=True) for text in texts)
    ]
    similar_pairs = (
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 4 * len(left) <= 5 * len(right)
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in enumerate(
            compute_component_labels(len(shingle_sets), similar_pairs)
        )
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_corpus_duplicate_groups_match_brute_force(spark, corpus_dir, corpus):
    assert collect_sorted_by_id(
        near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_near_duplicates(corpus.text, 2)


def test_handles_large_groups_chains_and_shared_passages_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(list_merging, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    chain = [generate_random_text(150, seed=2)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, step))
    near_duplicates = [
        apply_random_edits(generate_random_text(150, seed=1), seed % 7, seed)
        for seed in range(150)
    ]
    overlapping_texts = [
        f"{generate_random_text(60, seed=3)} {generate_random_text(2 + seed % 20, 100 + seed)}"
        for seed in range(80)
    ]
    texts = [*chain, *near_duplicates, *overlapping_texts]
    random.Random(0).shuffle(texts)
    assert collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5)


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    boundary_texts = [
        " ".join(generate_random_text(n_words, seed).split())
        for seed in range(1, 60)
        for n_words in (101, 81 - seed % 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "A",
        "twice\tthe\nSAME",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 500, 0),
        *boundary_texts,
    ]
    docs = documents(spark, texts, ["identity", "kept", "n_shingles", "node"])
    assert collect_sorted_by_id(
        find_near_duplicates(docs, SimilarityConfig(shingle_words=2))
    ) == brute_force_near_duplicates(texts, 2)


@pytest.mark.parametrize(
    "broadcast_bytes", [lookups.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    text_a, text_b, text_c = (generate_random_text(200, seed) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (None, apply_random_edits(text_a, 1, 0)),
        (9, text_a),
        (7, text_b),
        (None, text_c),
        (1, None),
    ]
    docs = table(spark, [(*row, "en", None) for row in rows], ["identity", "kept"])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert sorted(actual, key=str) == sorted(
        [(7, text_a), (7, text_b), (None, text_c), (1, None)], key=str
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_clique_is_reduced_to_spanning_tree(spark, monkeypatch):
    monkeypatch.setattr(list_merging, "BLOCK_MEMBERS", 100)
    members_df = spark.range(5_000).selectExpr("17L AS leader", "id AS node")
    assert (
        list_merging.link_members(
            members_df, lambda tile: lambda row, candidates: candidates
        ).count()
        == 4_999
    )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(1).sample(range(60, 120), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((300, leaf) for leaf in range(200, 400)),
        (1, 0),
        (150, 150),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(compute_component_labels(400, edges))
        if node != root
    ]
