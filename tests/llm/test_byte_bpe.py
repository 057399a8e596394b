import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
)
from volute.llm.byte_bpe import Vocabulary, decode, encode
from volute.llm.queries import (
    BYTE_BPE_RANKS,
    byte_bpe_round_trip,
    resolve_tokenizer_path,
)
from volute.operators.lookups import create_local_df

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_BPE_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_corpus_digests_match_tiktoken_without_shuffle(
    spark, corpus_dir, corpus, expected_ids
):
    digests_df = byte_bpe_round_trip(spark, corpus_dir)
    for row, text in zip(collect_sorted_by_id(digests_df), corpus.text, strict=True):
        ids = np.array(expected_ids(text), "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (
        "Exchange" not in get_executed_plan(digests_df)
        and get_executed_plan(digests_df).count("ArrowEvalPython") == 1
    )


def test_edge_case_texts_round_trip_with_correct_ids_and_offsets(
    spark, vocabulary, expected_ids
):
    rng = random.Random(0)
    tokenizer = vocabulary.tokenizer()
    fragments = [
        *" \n\t\r\v\f\x1c\x85\xa0\u1680\u2003\u3000as'1.é€あ😀",
        "  ",
        "'ll",
        " the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(3_000)),
    ]
    docs = documents(spark, texts, ["token_ids", "decoded_text", "result"])
    actual = collect_sorted_by_id(decode(encode(docs, vocabulary), vocabulary))
    for row, text in zip(actual, (text or "" for text in texts), strict=True):
        assert row["token_ids"] == expected_ids(text)
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(text).offsets
        )
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary, expected_ids
):
    truncated_ids = expected_ids("a😀")[:-1]
    rows = enumerate([truncated_ids, None, [], [truncated_ids[0], None, -5, 10**6]])
    actual = collect_sorted_by_id(
        decode(
            create_local_df(spark, rows, "doc_id long, token_ids array<int>"),
            vocabulary,
        )
    )
    assert [row["decoded_text"] for row in actual] == [
        "a\ufffd",
        "",
        "",
        "a\ufffd\ufffd\ufffd",
    ]
    assert "a😀".encode().startswith(actual[0]["decoded_bytes"])


def test_handles_empty_input_and_all_null_batches(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).count() == 0
    assert (
        decode(encode(documents(spark, [None]), vocabulary), vocabulary)
        .first()
        .decoded_text
        == ""
    )
