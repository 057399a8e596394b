"""Vectorized word splitting, byte n-grams and hashing for batches of texts, using flat arrays."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from volute.llm.batches import sizes_to_offsets, concat_ranges

# Words are delimited by these ASCII whitespace characters.
WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters that are common in markup, menus and spam and rare in prose.
SYMBOLS = "#*$%&|<>"
# Longer words are excluded from broadcast tables, so that limiting the entry count also limits the size in bytes.
MAX_TABLE_WORD_BYTES = 32

_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a large string or large binary array from bytes and offsets. Inverse of ``get_string_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _positions_within_segments(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit tabulation hash of each string, deterministic across processes."""
    data, offsets = get_string_buffers(strings)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        splitmix64_mix(_positions_within_segments(offsets) << 8 | data),
        out=prefix_sums[1:],
    )
    return splitmix64_mix(np.diff(prefix_sums[offsets]))


def sha256_segments(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Return the SHA-256 hex digest of the bytes of each segment of ``values``."""
    return [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(offsets)
    ]


def pack_byte_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of each word and at an appended space, along with the word offsets.

    Each n-gram of up to seven bytes is packed big-endian into an integer, zero-padded before the start of the word.
    """
    data, offsets = get_string_buffers(words)
    padded = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, offsets[1:], ord(" "))]
    )
    offsets = offsets + np.arange(len(offsets))
    byte_windows = np.ndarray(offsets[-1], ">i8", padded, strides=(1,)).astype(np.int64)
    return (
        ngram_suffixes(
            byte_windows, np.minimum(_positions_within_segments(offsets) + 1, order)
        ),
        offsets,
    )


def ngram_suffixes(ngrams: np.ndarray, n_bytes: int | np.ndarray) -> np.ndarray:
    """Return the last ``n_bytes`` bytes of each packed n-gram."""
    return ngrams & ((1 << 8 * n_bytes) - 1)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch, in order: word ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = (
            tokens.values if is_word.all() else tokens.values.filter(is_word)
        ).dictionary_encode()
        text_ids = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def counts(self, text_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each distinct word, optionally only in the texts selected by ``text_mask``."""
        codes = self.codes if text_mask is None else self.codes[text_mask[self.owners]]
        return np.bincount(codes, minlength=len(self.distinct))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        sums = np.bincount(self.owners, values[self.codes], len(self.per_text))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def bags(
        self, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted bag-of-words arrays of text index, word code and count. ``word_mask`` filters distinct words."""
        pairs = self.owners << 32 | self.codes
        pairs, counts = np.unique(
            pairs if word_mask is None else pairs[word_mask[self.codes]],
            return_counts=True,
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def windows(
        self, width: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of every sliding window of ``width`` words within a text.

        With ``pad_short``, a text with at least one word but fewer than ``width`` yields a single padded window.
        """
        n_windows = np.maximum(
            self.per_text - width + 1, pad_short & (self.per_text > 0)
        )
        starts = concat_ranges(sizes_to_offsets(self.per_text)[:-1], n_windows)
        padded_hashes = np.zeros(
            len(self.codes) + width * len(self.per_text), np.uint64
        )
        padded_hashes[np.arange(len(self.codes)) + width * self.owners] = hash_strings(
            self.distinct
        )[self.codes]
        padded_starts = starts + width * self.owners[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = splitmix64_mix(hashes + padded_hashes[padded_starts + offset])
        return starts, hashes


def extract_letter_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters and treating all other ASCII characters as delimiters."""
    data, offsets = get_string_buffers(pc.ascii_lower(texts))
    return Words.of(from_bytes(_LETTERS_ONLY[data], offsets))


class WordTable:
    """A compact hash table over a fixed word list. Hash matches are compared in full, so there are no false positives."""

    def __init__(self, words: pa.Array) -> None:
        self._words = words
        hashes, self._places = np.unique(hash_strings(words), return_index=True)
        self._slots = pd.Index(hashes)

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the words found, and their indices in the word list."""
        slots = self._slots.get_indexer(hash_strings(words))
        found = slots >= 0
        indices = self._places[slots[found]]
        is_match = pc.equal(self._words.take(indices), words.filter(found)).to_numpy(
            zero_copy_only=False
        )
        found[np.flatnonzero(found)[~is_match]] = False
        return found, indices[is_match]
