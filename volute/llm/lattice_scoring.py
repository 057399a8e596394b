"""Document scoring with a unigram model over an existing subword vocabulary.

A text's probability is the product of its piece probabilities, summed over all segmentations (Kudo, ACL 2018). The
forward algorithm computes this sum in log space. Pieces never cross word boundaries, so the sum factorises by word and
each distinct word in the corpus needs only one lattice.

The full corpus vocabulary is never collected to the driver. The most frequent words are broadcast, which removes the
hot keys from the join between the remaining words and their documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from volute.llm.batches import (
    with_batch_columns,
    to_list_array,
    map_partitions,
    cache_per_worker,
    aggregate_counts,
)
from volute.llm.tables import filter_most_frequent
from volute.llm.words import MAX_TABLE_WORD_BYTES, Words, WordTable, get_string_buffers
from volute.operators.lookups import collect_as_arrow, prepare_join_side
from volute.sources.folders import materialize

BROADCAST_WORDS = 1 << 19
# Total pseudo-count given to a model's original probabilities when adapting it to a corpus.
PRIOR_PIECES = 10_000

# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice with pieces as edges between byte positions. ``steps`` groups edges by in-word offset."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: list[slice]
    firsts: np.ndarray
    lasts: np.ndarray

    def sweep(
        self, log_probabilities: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Return the forward (from word start) or backward (to word end) log-probability at each position."""
        from_pos, to_pos = (
            (self.targets, self.sources) if backward else (self.sources, self.targets)
        )
        log_sums = np.full(self.lasts[-1] + 1, -np.inf)
        weights = log_probabilities[self.pieces]
        log_sums[self.lasts if backward else self.firsts] = 0
        for step in reversed(self.steps) if backward else self.steps:
            np.logaddexp.at(
                log_sums, to_pos[step], log_sums[from_pos[step]] + weights[step]
            )
        return log_sums


@dataclass(frozen=True)
class PieceModel:
    """Unigram model of byte pieces and their natural log-probabilities. The first piece is the empty end token."""

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "PieceModel":
        """Build a model by normalising piece weights.

        The end token and single bytes default to the minimum weight, so every text can be segmented.
        """
        min_weight = min(weights.values())
        all_weights = (
            {b"": min_weight}
            | {bytes([byte]): min_weight for byte in range(256)}
            | weights
        )
        values = np.array(list(all_weights.values()))
        return cls(list(all_weights), np.log(values / values.sum()))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces, so the ranks are
        converted to weights using Zipf's law.
        """
        tokenizer = SentencePieceProcessor(model_file=path)
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
            tokenizer.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(tokenizer))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([tokenizer.get_score(piece_id) for piece_id in ids])
        ranks = np.searchsorted(np.sort(-scores), -scores, side="right")
        weights = (
            1 / (ranks + 1) if (scores == scores.round()).all() else np.exp(scores)
        )
        pieces = (
            tokenizer.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
            for piece_id in ids
        )
        return cls.from_weights(dict(zip(pieces, weights)))

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie transitions keyed by ``256 * node + byte`` (the root is -1), and each node's piece ID (-1 if none)."""
        prefixes = dict.fromkeys(
            piece[: end + 1] for piece in self.pieces for end in range(len(piece))
        )
        node_ids, piece_ids = (
            {key: index for index, key in enumerate(keys)}
            for keys in (prefixes, self.pieces)
        )
        transitions = pd.Index(
            [256 * node_ids.get(prefix[:-1], -1) + prefix[-1] for prefix in prefixes]
        )
        return transitions, np.array([piece_ids.get(prefix, -1) for prefix in prefixes])

    def _lattice(self, words: pa.Array) -> _Lattice:
        """Build a lattice by traversing the trie from all positions at once.

        Each word is padded with a leading space and a trailing sentinel position.
        """
        (transitions, node_to_piece), (data, offsets) = self._trie, get_string_buffers(
            words
        )
        data = np.insert(data, np.concatenate([offsets[:-1], offsets[1:]]), ord(" "))
        offsets = offsets + 2 * np.arange(len(offsets))
        starts = offsets[:-1]
        ends = offsets[1:] - 1
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        sources = np.delete(np.arange(len(data)), ends)
        targets = sources
        nodes = np.full(len(sources), -1)
        edges = []
        while len(sources):
            nodes = transitions.get_indexer(256 * nodes + data[targets])
            targets = targets + 1
            is_piece = (nodes >= 0) & (node_to_piece[nodes] >= 0)
            edges.append(
                [sources[is_piece], targets[is_piece], node_to_piece[nodes[is_piece]]]
            )
            can_extend = (nodes >= 0) & (targets < ends[word_indices[sources]])
            sources = sources[can_extend]
            targets = targets[can_extend]
            nodes = nodes[can_extend]
        edges = np.hstack(edges)
        offsets_in_word = edges[0] - starts[word_indices[edges[0]]]
        order = offsets_in_word.astype(
            np.min_scalar_type(offsets_in_word.max())
        ).argsort(kind="stable")
        steps = [
            slice(*bounds)
            for bounds in pairwise([0, *np.bincount(offsets_in_word).cumsum().tolist()])
        ]
        return _Lattice(*edges.take(order, axis=1), steps, starts, ends)

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, _Lattice]]:
        """Yield row indices and lattices for the non-empty words, in chunks of bounded size."""
        sizes = np.diff(get_string_buffers(words)[1])
        rows = np.flatnonzero(sizes)
        chunks = np.split(
            rows, np.flatnonzero(np.diff(sizes[rows].cumsum() // _LATTICE_BYTES)) + 1
        )
        return (
            (chunk, self._lattice(words.take(chunk))) for chunk in chunks if len(chunk)
        )

    def log10_marginals(self, words: pa.Array) -> np.ndarray:
        """Return each word's log10 marginal, including its leading space. Empty words score as the end token."""
        marginals = np.full(len(words), self.log_probabilities[0])
        for rows, lattice in self._lattices(words):
            marginals[rows] = lattice.sweep(self.log_probabilities)[lattice.lasts]
        return marginals / math.log(10)

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting each word by its count."""
        log_probs = self.log_probabilities
        piece_counts = np.zeros(len(self.pieces))
        piece_counts[0] = counts[np.flatnonzero(pc.equal(words, _END_TOKEN))].sum()
        for rows, lattice in self._lattices(words):
            log_alpha = lattice.sweep(log_probs)
            log_beta = lattice.sweep(log_probs, backward=True)
            log_alpha += np.repeat(
                np.log(counts[rows]) - log_beta[lattice.firsts],
                lattice.lasts - lattice.firsts + 1,
            )
            weights = np.exp(
                log_alpha[lattice.sources]
                + log_probs[lattice.pieces]
                + log_beta[lattice.targets]
            )
            piece_counts += np.bincount(lattice.pieces, weights, len(piece_counts))
        return piece_counts


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word``, including the end token, in all texts and in the training subset."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            words = Words.of(pc.ascii_lower(batch["text"]))
            train_mask = batch["learn"].to_numpy(zero_copy_only=False)
            tokens = pa.concat_arrays(
                [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
            )
            counts = np.append(words.counts(), len(batch)), np.append(
                words.counts(train_mask), train_mask.sum()
            )
            yield pa.table([tokens, *counts], names=["word", "n_all", "n_learned"])

    return aggregate_counts(
        texts, count_per_batch, "word string, n_all long, n_learned long"
    )


def _adapt_model(model: PieceModel, vocabulary: DataFrame, n_steps: int) -> PieceModel:
    """Adapt the piece probabilities to the corpus with expectation-maximisation, keeping the set of pieces fixed."""
    prior = PRIOR_PIECES * np.exp(model.log_probabilities)
    for _ in range(n_steps):
        get_model = cache_per_worker(
            vocabulary.sparkSession, PieceModel, model.pieces, model.log_probabilities
        )

        def run_e_step(
            batches: Iterator[pa.RecordBatch], get_model=get_model
        ) -> Iterator[tuple]:
            batch_counts = (
                get_model().expected_uses(batch["word"], batch["n_learned"].to_numpy())
                for batch in batches
            )
            piece_counts = sum(batch_counts, np.zeros(len(get_model().pieces)))
            yield np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]

        partial_sums = map_partitions(
            vocabulary.where("n_learned > 0"), run_e_step, "piece long, uses double"
        )
        totals = collect_as_arrow(
            partial_sums.groupBy("piece").agg(F.sum("uses").alias("uses")),
            len(prior),
            "The pieces' uses",
        )
        piece_counts = prior + np.bincount(
            totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(prior)
        )
        model = replace(
            model, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return model


def _sum_over_words(
    texts: DataFrame, vocabulary: DataFrame, value_cols: list[str], n_broadcast: int
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and the sum of each vocabulary value column over the row's words."""
    short_words = vocabulary.where(F.octet_length("word") <= MAX_TABLE_WORD_BYTES)
    top_words = (
        filter_most_frequent(short_words, F.col("n_all"), n_broadcast)
        .select("word", *value_cols)
        .toArrow()
    )
    get_lookup = cache_per_worker(
        texts.sparkSession,
        lambda: (
            WordTable(top_words["word"].combine_chunks()),
            np.array([top_words[name].to_numpy() for name in value_cols], float),
        ),
    )

    def look_up_words(batch: pa.Array) -> tuple:
        (table, table_values), words = get_lookup(), Words.of(pc.ascii_lower(batch))
        is_found, table_indices = table.find(words.distinct)
        word_values = np.zeros((len(value_cols), len(is_found)))
        word_values[:, is_found] = table_values[:, table_indices]
        doc_indices, word_ids, counts = words.bags(~is_found)
        rare_words = pa.StructArray.from_arrays(
            [words.distinct.take(word_ids), pa.array(counts)], ["word", "n"]
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        return (
            words.per_text,
            *map(words.total, word_values),
            to_list_array(rare_words, offsets),
        )

    schema = f"n_words long, {', '.join(f'{name} double' for name in value_cols)}, rare array<struct<word string, n long>>"
    partial_sums = with_batch_columns(texts, "text", look_up_words, schema).drop("text")
    partial_sums = materialize(
        partial_sums.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row_no", F.inline("rare"))
        .join(vocabulary.select("word", *value_cols), "word")
        .groupBy("row_no")
        .agg(
            *(
                F.sum(F.col(name) * F.col("n")).alias(f"rare_{name}")
                for name in value_cols
            )
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in value_cols
    }
    return (
        partial_sums.drop("rare")
        .join(prepare_join_side(rare_sums), "row_no", "left")
        .withColumns(totals)
    )


def score_texts(
    docs: DataFrame,
    model: PieceModel,
    learn_from: Column,
    n_adaptations: int = 1,
    n_broadcast: int = BROADCAST_WORDS,
) -> DataFrame:
    """Score each full ``text``, tokenised as ASCII-lowercased words followed by an end token.

    ``score`` is the log10 marginal probability under the model after ``n_adaptations`` EM passes over the training
    rows, selected by ``learn_from``; with 0 passes the model is used unchanged. ``base_score`` is a baseline using the
    training rows' word frequencies with add-0.1 smoothing. The other columns are ``doc_id``, ``learned_from``,
    ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens).

    A null text is treated as empty, so only its end token is scored. A null condition is treated as false. Duplicate
    rows each count in training and get the same scores. With no training rows, the model is unchanged and
    ``base_score`` is 0.
    """
    texts = docs.select(
        "doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learn")
    )
    word_counts = materialize(_count_words(texts.drop("doc_id")))
    n_tokens, n_types, n_end_tokens = word_counts.selectExpr(
        "coalesce(sum(n_learned), 0)",
        "count_if(n_learned > 0)",
        f"coalesce(sum(if(word = '{_END_TOKEN}', n_learned, 0)), 0)",
    ).first()
    normaliser = n_tokens + 0.1 * (n_types + 1)
    model = _adapt_model(model, word_counts, n_adaptations)
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, model.pieces, model.log_probabilities
    )
    scored = materialize(
        with_batch_columns(
            word_counts,
            "word",
            lambda words: [get_model().log10_marginals(words)],
            "score double",
        )
    )
    vocabulary = scored.withColumns(
        {
            "known": F.sign("n_learned"),
            "base": F.log10((scored.n_learned + 0.1) / normaliser),
        }
    )
    return _sum_over_words(
        texts, vocabulary, ["known", "base", "score"], n_broadcast
    ).select(
        "doc_id",
        F.col("learn").alias("learned_from"),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + min(n_end_tokens, 1)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10((n_end_tokens + 0.1) / normaliser)).alias(
            "base_score"
        ),
        (F.col("score") + model.log10_marginals(pa.array([_END_TOKEN])).item()).alias(
            "score"
        ),
    )
