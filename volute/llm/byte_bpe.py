"""Byte-level BPE encoding and decoding over Arrow batches, without a shuffle.

The tokenizers library applies the merges. It operates on characters, so each byte is mapped to one character of a
fixed alphabet, and decoding inverts that mapping. Each batch is first split at guaranteed pre-tokenizer boundaries,
so that the library encodes each distinct segment only once.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from volute.llm.batches import (
    BatchCache,
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    cache_per_worker,
    with_struct_fields,
)
from volute.llm.words import WHITE_SPACE, make_byte_mask, from_bytes, get_string_buffers

_SEGMENTS_PER_CALL = 1_024
_READ_AHEAD = 32
_IDS_SCHEMA = "token_ids array<int>"
_IDS_AND_OFFSETS_SCHEMA = (
    f"{_IDS_SCHEMA}, token_starts array<int>, token_ends array<int>"
)
_DECODED_SCHEMA = "decoded_bytes binary"
_IS_WHITE_SPACE = make_byte_mask(WHITE_SPACE)
# Possible leading bytes of a Unicode whitespace character in UTF-8.
_MAY_START_WHITE_SPACE = make_byte_mask(WHITE_SPACE + b"\xc2\xe1\xe2\xe3")
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def _build_byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    code_points = count(256)
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping, with tokens written in the byte alphabet. Lower ids are merged first."""

    ids: dict[str, int]

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        alphabet = _build_byte_alphabet()
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ids = {
            base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
            for token, rank in lines
        }
        if not ids.keys() >= set(alphabet):
            raise ValueError(
                f"{path} lacks a token for some single bytes, so it cannot encode every text"
            )
        return cls(ids)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that merges any pair whose concatenation is a token, ordered by that token's rank."""
        ids = self.ids
        splits = (
            (token[:i], token[i:])
            for token in sorted(ids, key=ids.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        tokenizer = Tokenizer(
            models.BPE(ids, merges, cache_capacity=0, ignore_merges=True)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Return token bytes indexed by id, with U+FFFD for unused ids and in a final slot for unknown ids."""
        char_to_byte = {
            ord(character): byte
            for byte, character in enumerate(_build_byte_alphabet())
        }
        bytes_by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in self.ids.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, _REPLACEMENT)
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = vocabulary.tokenizer()
        self._token_bytes = vocabulary.token_bytes()
        self._token_sizes = pc.binary_length(self._token_bytes).to_numpy()
        self._packed_ids = BatchCache(self._encode_segments)

    def _encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        for batch in batched(segments, _SEGMENTS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed, offsets = np.array(
                encoding.ids, np.int32
            ).tobytes(), 4 * sizes_to_offsets(np.bincount(encoding.word_ids))
            yield from (packed[start:end] for start, end in pairwise(offsets.tolist()))

    def encode(self, texts: pa.Array, with_offsets: bool) -> list[pa.Array]:
        data, text_offsets = get_string_buffers(texts)
        # The last whitespace character before a non-whitespace one always starts a match of the pre-tokenizer regex.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            _IS_WHITE_SPACE[data[:-1]] & ~_MAY_START_WHITE_SPACE[data[1:]]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_bytes(data, boundaries).dictionary_encode()
        encoded = pa.array(self._packed_ids(segments.dictionary), pa.large_binary())
        packed, packed_offsets = get_string_buffers(encoded.take(segments.indices))
        columns, offsets = [packed.view(np.int32)], packed_offsets[
            np.searchsorted(boundaries, text_offsets)
        ] // 4
        if with_offsets:
            char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
            text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
            byte_offsets = sizes_to_offsets(self._token_sizes[columns[0]])
            columns += [
                char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
                char_offsets[byte_offsets[1:]] - text_starts,
            ]
        return [to_list_array(values, offsets) for values in columns]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        encoded = self.encode(texts, with_offsets=True)
        return [*encoded, _decode_tokens(encoded[0], self._token_bytes)]


def _decode_tokens(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    data, byte_offsets = get_string_buffers(
        token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    n_tokens = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return from_bytes(data, byte_offsets[sizes_to_offsets(n_tokens)], pa.large_binary())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_offsets: bool = True
) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids``, replacing existing columns with the same names.

    ``token_starts`` and ``token_ends`` are code point offsets, end exclusive; tokens that share a character each span
    all of it. No special tokens are added. Null and empty texts give empty lists, and duplicate rows encode identically.
    """
    spark = docs.sparkSession
    schema = _IDS_AND_OFFSETS_SCHEMA if with_offsets else _IDS_SCHEMA
    get_encoder = cache_per_worker(spark, _Encoder, vocabulary)
    encode_udf = make_batch_udf(
        spark,
        lambda texts: get_encoder().encode(texts, with_offsets),
        schema,
        _READ_AHEAD,
    )
    return with_struct_fields(docs, encode_udf("text"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_bytes`` and ``decoded_text``, replacing existing columns with the same names.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored. A character
    truncated at either end of a list keeps its bytes and decodes to U+FFFD. Null and unknown ids also decode to U+FFFD.
    A null list is treated as empty.
    """
    spark = encoded_df.sparkSession
    get_token_bytes = cache_per_worker(spark, vocabulary.token_bytes)
    decode_udf = make_batch_udf(
        spark,
        lambda id_lists: [_decode_tokens(id_lists, get_token_bytes())],
        _DECODED_SCHEMA,
        _READ_AHEAD,
    )
    decoded_df = with_struct_fields(encoded_df, decode_udf("token_ids"))
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def round_trip(
    spark: SparkSession, vocabulary: Vocabulary, text: Column | str = "text"
) -> Column:
    """Encode and decode a text column, returning a struct of all the ``encode`` outputs plus ``decoded_bytes``.

    Both steps run in one worker. Chain a ``make_batch_udf`` UDF onto the struct to keep unneeded fields out of the JVM.
    """
    get_encoder = cache_per_worker(spark, _Encoder, vocabulary)
    schema = f"{_IDS_AND_OFFSETS_SCHEMA}, {_DECODED_SCHEMA}"
    return make_batch_udf(
        spark, lambda texts: get_encoder().round_trip(texts), schema, _READ_AHEAD
    )(text)
