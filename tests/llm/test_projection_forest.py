import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_indexed_pandas
from volute.llm import projection_forest
from volute.llm.projection_forest import Forest, SearchConfig, search_neighbours
from volute.llm.queries import embedding_neighbours
from volute.operators.lookups import create_local_df


def embeddings(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def check_and_compute_recall(actual: pd.DataFrame, vectors: np.ndarray) -> float:
    """Check the ranking and scores for query IDs 0, 20, 40, ... and return mean recall@20."""
    vectors, hits = vectors.astype(np.float64), []
    for query_id in range(0, len(vectors), 20):
        scores, neighbours = (
            np.cumsum(vectors * vectors[query_id], axis=1)[:, -1],
            actual.loc[query_id],
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert neighbours.index.tolist() == list(range(1, 21))
        assert neighbours.vec_id.tolist() == [
            vec_id for vec_id in ranked_ids if vec_id in neighbours.vec_id.values
        ]
        assert neighbours.score.tolist() == scores[neighbours.vec_id].tolist()
        hits.append(np.isin(ranked_ids[:20], neighbours.vec_id))
    return np.mean(hits)


def test_recall_on_embeddings_table(spark, corpus_dir):
    vectors = np.stack(
        pd.read_parquet(f"{corpus_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    assert (
        check_and_compute_recall(
            to_indexed_pandas(
                embedding_neighbours(spark, corpus_dir), "query_id", "rank"
            ),
            vectors,
        )
        >= 0.9
    )


def test_recall_with_varying_norms_duplicate_vectors_and_many_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(projection_forest, "SHARD_VALUES", 16 * 40)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3_000, 16)) * rng.uniform(0.2, 3, (3_000, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = search_neighbours(
        df, df.where("vec_id % 20 = 0"), SearchConfig(leaf_rows=32, n_trial_queries=60)
    )
    assert (
        check_and_compute_recall(
            to_indexed_pandas(neighbours_df, "query_id", "rank"), vectors
        )
        >= 0.9
    )


def test_traversal_starts_at_query_leaves_and_visits_every_leaf():
    vectors = np.random.default_rng(2).normal(size=(512, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.grow(vectors, radius=1, n_trees=3, depth=4, seed=0)
    visited_leaves = list(forest.walk(vectors[0]))
    assert visited_leaves[:3] == forest.leaves_of(vectors[:1])[0].tolist()
    assert sorted(visited_leaves) == list(range(48))


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 1.0, 7.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    df = df.withColumns(dict.fromkeys(["id", "score", "rank", "vector"], F.lit("junk")))
    neighbours_df = search_neighbours(df, df.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_neighbours_returns_empty_result_with_expected_schema(spark, rows):
    neighbours_df = search_neighbours(embeddings(spark, rows), embeddings(spark, rows))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours_df.count() == 0
