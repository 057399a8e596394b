import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import to_indexed_pandas, brute_force_roc_auc
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_fold,
    generate_random_text,
)
from volute.llm.queries import document_toxicity
from volute.llm.toxicity import ORDER, KneserNey, fit_toxicity, score_toxicity
from volute.llm.words import pack_byte_ngrams
from volute.operators.lookups import create_local_df

VOCABULARY = generate_random_text(300, seed=1).split()


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def remark(seed: int, insult: str = "") -> str:
    """Generate text from neutral words, with an optional synthetic insult at the start and end."""
    return " ".join([insult, *random.Random(seed).choices(VOCABULARY, k=60), insult])


def test_held_out_predictions_meet_auc_and_f1_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    actual = to_indexed_pandas(document_toxicity(spark, data_dir))
    assert actual.held_out.tolist() == [
        get_fold(doc_id, 5) == 0 for doc_id in actual.doc_id
    ]
    assert (actual.predicted == (actual.score >= 0.5)).all()
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert brute_force_roc_auc(held_out.toxic, held_out.score) > 0.97
    assert (
        2
        * (held_out.predicted & held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.85
    )


def test_per_class_distributions_are_valid_for_seen_and_unseen_contexts():
    ngrams = np.unique(pack_byte_ngrams(pa.array(VOCABULARY), ORDER)[0])
    models = KneserNey(
        ngrams, np.random.default_rng(0).integers(0, 4, (len(ngrams), 2))
    )
    for context in (b"", VOCABULARY[0][:2].encode(), b"0123"):
        probabilities = models.probabilities(
            int.from_bytes(context) << 8 | np.arange(256)
        )
        assert probabilities.min() > 0
        assert probabilities.sum(axis=0) == pytest.approx([1, 1], abs=1e-5)


def test_detects_unseen_insult_variants_and_handles_edge_cases(spark):
    texts = [
        remark(n, "" if n % 4 else f"grobnak{VOCABULARY[n][:2]}") for n in range(300)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (300, 0),
        (999, 1),
    ]
    train_df = documents(spark, [*texts, None], ["toxic", "fold"])
    model = fit_toxicity(train_df, labels(spark, label_rows), max_training_docs=250)
    docs = documents(
        spark,
        [remark(1_000, "GROBNAKish!"), remark(1_000), *EDGE_CASE_TEXTS],
        ["score", "log_ratio"],
    )
    toxic_row, neutral_row, null_row, empty_row, *other_rows = collect_sorted_by_id(
        score_toxicity(docs, model)
    )
    assert [
        row["predicted"] for row in (toxic_row, neutral_row, null_row, empty_row)
    ] == [1, 0, 0, 0]
    assert null_row["log_ratio"] == empty_row["log_ratio"] == 0
    assert all(0 <= row["score"] <= 1 for row in other_rows)


def test_join_fallback_matches_broadcast_scores(spark, tiny_limits):
    train_df = documents(
        spark, [remark(n, "" if n % 15 else "grobnak дурнак") for n in range(150)]
    )
    labels_df = labels(spark, [(n, int(n % 15 == 0)) for n in range(150)])
    texts = [
        remark(1_000, "GROBNAKish ДУРНАК"),
        remark(1_000),
        *EDGE_CASE_TEXTS[:-1],
        generate_random_text(500, seed=2),
    ]
    docs = documents(spark, texts, ["log_ratio", "digest", "evidence", "word"])
    docs = docs.union(docs)
    broadcast_scores, join_scores = (
        pd.DataFrame(
            collect_sorted_by_id(
                score_toxicity(docs, fit_toxicity(train_df, labels_df, **fit_kwargs))
            )
        )
        for fit_kwargs in ({}, {"max_ngrams": 50})
    )
    assert join_scores.predicted[:4].tolist() == [1, 1, 0, 0]
    pd.testing.assert_frame_equal(join_scores, broadcast_scores, rtol=0, atol=1e-7)


@pytest.mark.parametrize("marks", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, marks):
    docs = documents(spark, ["some words", None])
    model = fit_toxicity(docs, labels(spark, marks))
    assert [row.predicted for row in score_toxicity(docs, model).collect()] == [0, 0]
    assert score_toxicity(documents(spark, []), model).count() == 0
