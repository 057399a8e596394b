import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import documents, generate_random_text, words_of
from volute.llm import batches
from volute.llm.tables import filter_most_frequent
from volute.llm.words import Words, WordTable, pack_byte_ngrams

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x85", max_size=30), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.distinct.take(words.codes).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert words.per_text.tolist() == [len(words_of(text)) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    _, hashes = Words.of(pa.array(texts, pa.string())).windows(width, pad_short=True)
    ngrams = [
        tuple(tokens[start : start + width])
        for tokens in filter(None, map(words_of, texts))
        for start in range(max(1, len(tokens) - width + 1))
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_byte_ngrams_do_not_cross_word_boundaries():
    ngrams, offsets = pack_byte_ngrams(pa.array(["abcd", "x"]), 3)
    assert [int(ngram).to_bytes(3).lstrip(b"\0") for ngram in ngrams] == [
        b"a",
        b"ab",
        b"abc",
        b"bcd",
        b"cd ",
        b"x",
        b"x ",
    ]
    assert offsets.tolist() == [0, 5, 7]


def test_word_table_finds_only_exact_matches():
    found, indices = WordTable(pa.array(["ab", "ba", "é"])).find(
        pa.array(["é", "a", "ab", "abb"])
    )
    assert (found.tolist(), indices.tolist()) == ([True, False, True, False], [2, 0])


def test_batch_cache_computes_each_string_once_until_full(monkeypatch):
    cache_misses = []
    cache = batches.BatchCache(
        lambda strings: cache_misses.extend(strings) or map(len, strings)
    )
    assert cache(pa.array(["a", "bb"])) + cache(pa.array(["bb", "ccc"])) == [1, 2, 2, 3]
    monkeypatch.setattr(batches, "MEMO_BYTES", 1)
    assert cache(pa.array(["a"])) == [1]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_groups_are_merged_across_batch_boundaries():
    record_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist()
        for group in batches.iter_sorted_groups(record_batches, ["key"])
    ] == [[1, 1], [2, 2, 2], [3]]


def test_batches_are_bounded_in_bytes(spark):
    docs_df = documents(spark, [generate_random_text(15_000, seed=1)] * 100).coalesce(1)
    sizes_df = batches.with_batch_columns(
        docs_df, "text", lambda texts: [np.full(len(texts), texts.nbytes)], "n long"
    )
    assert sizes_df.agg(F.max("n")).first()[0] < 1.2 * batches.BATCH_BYTES


def test_filter_most_frequent_never_exceeds_row_limit(spark):
    df = spark.range(100).selectExpr("if(id < 3, 1000, if(id < 10, 50, 1)) AS n")
    assert [
        filter_most_frequent(df, F.col("n"), limit).count() for limit in (2, 9, 10, 100)
    ] == [0, 3, 10, 100]
