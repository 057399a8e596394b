import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_indexed_pandas
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_fold,
    table,
    words_of,
)
from volute.llm.lattice_scoring import PieceModel, score_texts
from volute.llm.queries import (
    SUBWORD_PIECES,
    document_likelihoods,
    resolve_tokenizer_path,
)

SMALL_MODEL = PieceModel.from_weights(
    {
        b"": 5,
        b" a": 9,
        b"ab": 7,
        b" ab": 4,
        b"ba": 3,
        b"abab": 2,
        "é".encode(): 2,
        b"b ": 1,
    }
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_sentencepiece(resolve_tokenizer_path(SUBWORD_PIECES))


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    matches = (
        (idx, piece)
        for idx, piece in enumerate(SMALL_MODEL.pieces)
        if piece and data.startswith(piece)
    )
    return [
        [idx, *rest]
        for idx, piece in matches
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def assert_scores(actual: list[dict], texts: list, train_mask: list[bool]) -> None:
    token_lists = [[*words_of(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(token_lists, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert {row["train_tokens"] for row in actual} == {counts.total()}
    for row, tokens in zip(actual, token_lists, strict=True):
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
            1e-10,
        )
        assert -math.inf < row["score"] < 0


def test_forward_backward_matches_sum_over_all_segmentations():
    words = ["ababab", "b", "éba", "xyz"]
    counts = np.array([3, 1, 2, 5])
    expected_counts = np.zeros(len(SMALL_MODEL.pieces))
    marginals = []
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f" {word}".encode())
        probabilities = np.exp(
            [SMALL_MODEL.log_probabilities[path].sum() for path in paths]
        )
        marginals.append(math.log10(probabilities.sum()))
        for path, probability in zip(paths, probabilities):
            np.add.at(expected_counts, path, count * probability / probabilities.sum())
    assert SMALL_MODEL.log10_marginals(pa.array(words)) == pytest.approx(marginals)
    assert SMALL_MODEL.expected_uses(pa.array(words), counts) == pytest.approx(
        expected_counts
    )


def test_scores_corpus_and_adaptation_improves_held_out_likelihood(
    spark, corpus_dir, corpus, model
):
    actual = collect_sorted_by_id(document_likelihoods(spark, corpus_dir))
    train_mask = [get_fold(n, 10) != 0 for n in corpus.index]
    assert [not row["held_out"] for row in actual] == train_mask
    assert_scores(actual, corpus.text, train_mask)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    unadapted_scores = to_indexed_pandas(
        score_texts(docs, model, F.lit(True), n_adaptations=0), "doc_id"
    ).score[~np.array(train_mask)]
    assert (
        sum(row["score"] for row in actual if row["held_out"])
        > 0.8 * unadapted_scores.sum()
    )


@pytest.mark.parametrize("n_broadcast", [0, 300])
def test_edge_case_scores_match_for_broadcast_and_join(spark, model, n_broadcast):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "the same", None, None)] * 2
    docs = table(spark, rows, ["learn", "score", "word", "row_no"])
    texts = [row[1] for row in rows]
    actual = collect_sorted_by_id(
        score_texts(
            docs,
            model,
            F.col("doc_id") % 2 == 1,
            n_adaptations=0,
            n_broadcast=n_broadcast,
        )
    )
    assert_scores(actual, texts, [bool(row[0] and row[0] % 2) for row in rows])
    expected = [
        model.log10_marginals(pa.array([*words_of(text, lower=True), ""])).sum()
        for text in texts
    ]
    assert [row["score"] for row in actual] == pytest.approx(expected)


def test_handles_empty_training_set_and_empty_input(spark, model):
    assert_scores(
        collect_sorted_by_id(
            score_texts(documents(spark, ["a b"]), model, F.lit(False))
        ),
        ["a b"],
        [False],
    )
    assert score_texts(documents(spark, []), model, F.lit(True)).count() == 0
