"""Language identification with support for multilingual documents.

Each word is modelled as coming from one language, with a likelihood computed from its byte n-grams.
Expectation-maximisation (EM) estimates the language proportions, and a language is added to a document's set only if
its log-likelihood gain exceeds a penalty (based on Lui, Lau and Baldwin, TACL 2014). Training shuffles only n-gram
counts, and prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import (
    with_batch_columns,
    to_list_array,
    sizes_to_offsets,
    cache_per_worker,
    aggregate_counts,
)
from volute.llm.words import (
    pack_byte_ngrams,
    ngram_suffixes,
    extract_letter_words,
    splitmix64_mix,
    get_string_buffers,
)
from volute.operators.lookups import collect_as_arrow

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
# The number of n-gram hash buckets is chosen so that the language-by-bucket matrix fits in MODEL_CELLS.
MODEL_CELLS = 1 << 22
MIN_BUCKETS, MAX_BUCKETS = 1 << 8, 1 << 18
EM_STEPS = 15
# Log-likelihood gain required of each additional language, scaled by the log of the word count.
PENALTY = 2.0

_POOLED_SHARE = 0.01
# Likelihood floor, so that a single word, such as a name, cannot rule out a language.
_MIN_LIKELIHOOD = 1e-4
_CELLS_PER_CHUNK = 1 << 21


def _hash_ngrams_to_buckets(
    words: pa.Array, n_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram bucket indices for each n-gram order, and the word offsets."""
    ngrams, offsets = pack_byte_ngrams(pc.utf8_lower(words), max(NGRAM_ORDERS))
    hashes = (
        splitmix64_mix(ngram_suffixes(ngrams, order) << 3 | order) >> np.uint64(32)
        for order in NGRAM_ORDERS
    )
    return [
        high_bits.astype(np.int64) * n_buckets >> 32 for high_bits in hashes
    ], offsets


@dataclass(frozen=True)
class _Bags:
    """Bag-of-words documents stored contiguously, with language-by-word ``likelihoods`` and per-word ``counts``."""

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def only(self, doc_mask: np.ndarray) -> "_Bags":
        word_mask = np.repeat(doc_mask, self.sizes)
        return _Bags(
            self.likelihoods.compress(word_mask, axis=1),
            self.counts[word_mask],
            self.sizes[doc_mask],
        )

    def total(self, values: np.ndarray | float) -> np.ndarray:
        return np.add.reduceat(
            values * self.counts, sizes_to_offsets(self.sizes)[:-1], axis=-1
        )

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w", np.repeat(weights, self.sizes, axis=1), self.likelihoods
        )

    def fit(
        self, language_mask: np.ndarray, n_steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each document's allowed languages and return its mixture weights and log-likelihood."""
        weights = language_mask / language_mask.sum(axis=0)
        for _ in range(n_steps):
            weights = weights * self.total(self.likelihoods / self.mixed(weights))
            weights /= weights.sum(axis=0)
        return weights, self.total(np.log(self.mixed(weights)))

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's mixture weights for its best language set and for the full set of languages.

        Languages are added in descending order of their full-mixture weight, stopping once even the full mixture's
        log-likelihood could not offset the penalty for another.
        """
        n_languages = len(self.likelihoods)
        n_documents = len(self.sizes)
        full_weights, upper_bound = self.fit(
            np.ones((n_languages, n_documents)), EM_STEPS
        )
        ranks = (-full_weights).argsort(axis=0, kind="stable").argsort(axis=0)
        language_penalty = penalty * np.log1p(self.total(1.0)) + np.log(n_languages)
        best_weights, best_scores = self.fit(ranks == 0, 0)
        for n_extra in range(1, n_languages):
            can_improve = upper_bound - n_extra * language_penalty > best_scores
            if not can_improve.any():
                break
            weights, log_likelihood = self.only(can_improve).fit(
                ranks[:, can_improve] <= n_extra, EM_STEPS
            )
            scores = log_likelihood - n_extra * language_penalty[can_improve]
            is_better = scores > best_scores[can_improve]
            improved_docs = np.flatnonzero(can_improve)[is_better]
            best_weights[:, improved_docs], best_scores[improved_docs] = (
                weights[:, is_better],
                scores[is_better],
            )
        return best_weights, full_weights


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-gram buckets."""

    languages: list[str]
    log_probabilities: np.ndarray

    def _likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return language-by-word likelihoods, relative to each word's most likely language.

        Each byte appears in ``order`` n-grams, so log-probabilities are scaled to count it once.
        """
        buckets, offsets = _hash_ngrams_to_buckets(
            words, self.log_probabilities.shape[1]
        )
        log_likelihoods = np.array(
            [
                np.add.reduceat(
                    sum(
                        log_probs[ids] / order
                        for order, ids in zip(NGRAM_ORDERS, buckets)
                    ),
                    offsets[:-1],
                    dtype=float,
                )
                for log_probs in self.log_probabilities
            ]
        )
        return np.maximum(
            np.exp((log_likelihoods - log_likelihoods.max(axis=0)) / len(NGRAM_ORDERS)),
            _MIN_LIKELIHOOD,
        )

    def _mixtures(
        self, texts: pa.Array, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        words = extract_letter_words(texts)
        doc_indices, word_ids, counts = words.bags()
        likelihoods = self._likelihoods(words.distinct).take(word_ids, axis=1)
        return _Bags(
            likelihoods, counts.astype(float), np.bincount(doc_indices)
        ).select(penalty)

    def identify(self, texts: pa.Array, penalty: float) -> tuple:
        """Compute the columns that ``identify_languages`` adds for one batch of texts."""
        labels = pa.array([UNDETERMINED, *self.languages])
        weights, full_weights = np.zeros((2, len(labels), len(texts)))
        if self.languages:
            rows = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), r"\pL"))
            cumulative_cells = np.cumsum(
                np.diff(get_string_buffers(texts)[1])[rows]
            ) * len(self.languages)
            for chunk in filter(
                len,
                np.split(
                    rows,
                    np.flatnonzero(np.diff(cumulative_cells // _CELLS_PER_CHUNK)) + 1,
                ),
            ):
                weights[1:, chunk], full_weights[1:, chunk] = self._mixtures(
                    texts.take(chunk), penalty
                )
        ranked_ids = (-weights.T).argsort(axis=1, kind="stable")
        sorted_weights = np.take_along_axis(weights.T, ranked_ids, axis=1)
        is_selected = sorted_weights > 0
        top_ids = ranked_ids[:, 0]
        offsets = sizes_to_offsets(is_selected.sum(axis=1))
        return (
            labels.take(top_ids),
            full_weights[top_ids, np.arange(len(texts))],
            to_list_array(labels.take(ranked_ids[is_selected]), offsets),
            to_list_array(sorted_weights[is_selected], offsets),
        )


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram counts of ``text`` per ``lang``, ignoring rows with a null language or no letters."""
    labelled_docs = labelled_docs.filter("lang IS NOT NULL").select("lang", "text")
    lang_table = collect_as_arrow(
        labelled_docs.select("lang").distinct(),
        MODEL_CELLS // MIN_BUCKETS,
        "The languages",
    )
    languages = sorted(lang_table["lang"].to_pylist())
    n_buckets = min(MAX_BUCKETS, MODEL_CELLS // max(len(languages), 1))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for lang_id in np.unique(lang_ids).tolist():
                words = extract_letter_words(batch["text"].filter(lang_ids == lang_id))
                buckets, offsets = _hash_ngrams_to_buckets(words.distinct, n_buckets)
                weights = np.repeat(words.counts(), np.diff(offsets))
                counts = sum(np.bincount(ids, weights, n_buckets) for ids in buckets)
                seen_buckets = np.flatnonzero(counts)
                yield pa.table(
                    {
                        "cell": lang_id * n_buckets + seen_buckets,
                        "n": counts[seen_buckets].astype(np.int64),
                    }
                )

    counts_df = aggregate_counts(
        labelled_docs.filter(F.col("text").rlike(r"\p{L}")),
        count_ngrams,
        "cell long, n long",
    )
    cells = collect_as_arrow(counts_df, MODEL_CELLS, "The n-gram counts")
    counts = np.zeros((len(languages), n_buckets))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    observed_lang_ids = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed_lang_ids] / counts[observed_lang_ids].sum(
        axis=1, keepdims=True
    )
    pooled = (frequencies.sum(axis=0) + 1 / n_buckets) / (len(observed_lang_ids) + 1)
    smoothed = (1 - _POOLED_SHARE) * frequencies + _POOLED_SHARE * pooled
    return LanguageModel(
        [languages[lang_id] for lang_id in observed_lang_ids],
        np.log(smoothed).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add language predictions for each full ``text``, replacing existing columns with the same names.

    ``languages`` lists the detected languages and ``proportions`` their fractions of the words, in descending order
    with ties broken by name. ``lang_pred`` is the top language, and ``score`` is its weight in the mixture of all
    languages. Texts that are null or have no letters get ``und``, 0 and empty lists, as do all texts if the model has
    no languages. Rows are classified independently, so duplicates get the same result.
    """
    get_model = cache_per_worker(
        docs.sparkSession, LanguageModel, model.languages, model.log_probabilities
    )
    schema = "lang_pred string, score double, languages array<string>, proportions array<double>"
    return with_batch_columns(
        docs, "text", lambda texts: get_model().identify(texts, penalty), schema
    )
