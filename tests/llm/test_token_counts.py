import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
)
from volute.llm import token_counts
from volute.llm.queries import WORD_BPE, document_token_counts, resolve_tokenizer_path
from volute.llm.token_counts import count_tokens, frequent_pre_tokens


def assert_counts(actual: list[dict], texts) -> None:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row["n_tokens"] for row in actual] == list(map(len, encodings))
    assert [row["n_bytes"] for row in actual] == [len(text.encode()) for text in texts]


def test_corpus_counts_match_reference_tokenizer_without_shuffle(
    spark, corpus_dir, corpus
):
    counts_df = document_token_counts(spark, corpus_dir)
    actual = collect_sorted_by_id(counts_df)
    assert_counts(actual, corpus.text)
    assert all(row["over_limit"] == (row["n_tokens"] > 2_048) for row in actual)
    assert "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("table_size", [0, 5, 100_000])
def test_edge_case_counts_are_independent_of_lookup_table_size(spark, table_size):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>"]
    docs = documents(spark, texts, ["n_tokens", "result"])
    assert_counts(
        collect_sorted_by_id(
            count_tokens(docs, resolve_tokenizer_path(WORD_BPE), table_size)
        ),
        texts,
    )


def test_frequency_summaries_merge_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_MERGE", 2)
    docs = documents(
        spark, [f"the the of rare{doc_id} {'long' * 20}" for doc_id in range(60)]
    ).repartition(5)
    assert sorted(frequent_pre_tokens(docs, 2).to_pylist()) == ["of", "the"]


def test_handles_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(WORD_BPE)).count()
        == 0
    )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"))
