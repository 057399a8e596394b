"""Exact token counts without tokenizing most of the text, and without a shuffle.

A tokenizer that drops whitespace encodes each whitespace-separated pre-token independently, so a text's token count is
the sum over its pre-tokens. Frequent pre-tokens are encoded once and broadcast as a hash table of lengths. The rest are
encoded on demand through a per-worker cache. The table's contents affect only performance, never the counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from volute.llm.batches import (
    BatchCache,
    with_batch_columns,
    combine_partial_sums,
    map_partitions,
    cache_per_worker,
    sum_by_key,
)
from volute.llm.words import MAX_TABLE_WORD_BYTES, Words, WordTable, get_string_buffers
from volute.sources.folders import materialize, scratch_scope

TABLE_SIZE = 1 << 18
SUMMARIES_PER_MERGE = 16

_PRE_TOKENS_PER_CALL = 1_024
_SUMMARY = "pre_token string, n long"


def _load_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer: Tokenizer, pre_tokens: list[str]) -> Iterator[int]:
    for batch in batched(pre_tokens, _PRE_TOKENS_PER_CALL):
        word_ids = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        ).word_ids
        yield from np.bincount(np.array(word_ids, int), minlength=len(batch)).tolist()


def _validate_white_space_handling(tokenizer: Tokenizer) -> None:
    text = " It's  two\twords,\n\nor 42 \r\n"
    encode = partial(tokenizer.encode, add_special_tokens=False)
    if encode(text).ids != encode(text.split(), is_pretokenized=True).ids:
        raise ValueError(
            "Counting by pre-token needs a tokenizer that splits at white space and drops it"
        )


def _summarise_top_counts(
    partial_counts: Iterable[pa.Table], size: int
) -> Iterator[list]:
    """Merge a stream of partial counts into one summary, pruning to the ``size`` largest totals after each merge."""
    top_counts: list[pa.Table] = []
    for chunk in combine_partial_sums(partial_counts):
        totals = sum_by_key([*top_counts, chunk]) if top_counts else chunk
        top_counts = [
            (
                totals.take(np.argpartition(-totals["n"].to_numpy(), size)[:size])
                if len(totals) > size
                else totals
            )
        ]
    return (summary.columns for summary in top_counts)


@scratch_scope()
def frequent_pre_tokens(docs: DataFrame, size: int = TABLE_SIZE) -> pa.Array:
    """Return up to ``size`` short pre-tokens that are frequent across ``text``, by tree-reducing per-task summaries."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            words = Words.of(batch["text"])
            is_short = (
                np.diff(get_string_buffers(words.distinct)[1]) <= MAX_TABLE_WORD_BYTES
            )
            yield pa.table({"pre_token": words.distinct, "n": words.counts()}).filter(
                is_short
            )

    def summarise(df: DataFrame, count_fn: Callable) -> DataFrame:
        return materialize(
            map_partitions(
                df,
                lambda batches: _summarise_top_counts(count_fn(batches), size),
                _SUMMARY,
            )
        )

    summaries = summarise(docs.select("text"), count_pre_tokens)
    n_summaries = len(summaries.inputFiles())
    while n_summaries > 1:
        n_summaries = math.ceil(n_summaries / SUMMARIES_PER_MERGE)
        summaries = summarise(summaries.coalesce(n_summaries), partial(map, pa.table))
    return summaries.select("pre_token").toArrow()["pre_token"].combine_chunks()


class _TokenCounter:
    def __init__(
        self, tokenizer_json: str, pre_tokens: pa.Array, lengths: np.ndarray
    ) -> None:
        self._table = WordTable(pre_tokens)
        self._lengths = lengths
        self._encoded_lengths = BatchCache(
            partial(_lengths, _load_plain_tokenizer(tokenizer_json))
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        found, indices = self._table.find(words.distinct)
        lengths = np.zeros(len(found), np.int64)
        lengths[found] = self._lengths[indices]
        lengths[~found] = self._encoded_lengths(words.distinct.filter(~found))
        return np.diff(get_string_buffers(texts)[1]), words.total(lengths)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``n_bytes`` and ``n_tokens`` columns, computed over the full ``text``.

    ``tokenizer_path`` is a JSON file from the tokenizers library. A tokenizer that keeps whitespace raises
    ``ValueError``. No special tokens are added, but one that appears literally in a text counts as a token. Null and
    empty texts count 0. Rows are counted independently, so duplicate rows get identical counts.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load_plain_tokenizer(tokenizer_json)
    _validate_white_space_handling(tokenizer)
    pre_tokens = frequent_pre_tokens(docs, table_size)
    lengths = np.fromiter(_lengths(tokenizer, pre_tokens.to_pylist()), np.uint16)
    get_counter = cache_per_worker(
        docs.sparkSession, _TokenCounter, tokenizer_json, pre_tokens, lengths
    )
    return with_batch_columns(
        docs,
        "text",
        lambda texts: get_counter().count(texts),
        "n_bytes long, n_tokens long",
    )
