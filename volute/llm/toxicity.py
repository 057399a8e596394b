"""Toxicity scores from class-conditional Kneser-Ney language models.

Toxic and ordinary documents each train an interpolated byte-level Kneser-Ney model of words, which generalizes to
unseen variants of a term. The classes have separate counts at the highest order and share their backoff distributions:
the smaller toxic model backs off to the ordinary one first, and both back off to continuation counts over the two
classes. A rare term is therefore not evidence for either class. Most words in a toxic document are ordinary, so it is
treated as a mixture with a small weight on the toxic model, which is trained on the counts that ordinary words do not
explain. A document's evidence is its per-word log-likelihood ratio, which Platt scaling converts to a probability.

Repeats of a word within a document add little information, so term frequency is binary in training and log-scaled in
scoring.

No n-grams are pruned. A small model is broadcast in full, while a larger one stays in tables and is applied with
joins. Both produce the same scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.draws import seeded_hash, to_unit_interval
from volute.llm.batches import (
    BatchCache,
    with_batch_columns,
    to_list_array,
    cache_per_worker,
    aggregate_counts,
)
from volute.llm.tables import filter_most_frequent, unique_column_name
from volute.llm.words import (
    MAX_TABLE_WORD_BYTES,
    Words,
    WordTable,
    pack_byte_ngrams,
    ngram_suffixes,
    extract_letter_words,
)
from volute.operators.lookups import prepare_join_side
from volute.schema import SEED
from volute.sources.folders import materialize, scratch_scope

ORDER = 7
# Greater than 1, so that an n-gram seen only once in a class backs off entirely to the shared counts.
DISCOUNT = 1.4
TOXIC_WORD_SHARE = 0.02
# An n-gram's count in toxic documents is attributed to ordinary words up to this multiple of its ordinary rate.
ORDINARY_ALLOWANCE = 2
MAX_TRAINING_DOCS = 200_000
# A model with more n-grams than this is joined instead of broadcast.
MAX_NGRAMS = 1 << 20
# Platt scaling is fitted on out-of-fold log ratios, so no document is scored by a model trained on it.
N_FOLDS = 3

_CLASSES = ("ordinary", "toxic")
_COUNT_COLUMNS = [f"{label}_{fold}" for fold in range(N_FOLDS) for label in _CLASSES]


class KneserNey:
    """One order of an interpolated Kneser-Ney model over sorted, packed n-grams, with one count column per class.

    Each class backs off to the previous class, and the first to the next lower order. The lower order has a single
    column of continuation counts shared by all classes: the number of n-grams that have each shorter one as a suffix.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int = ORDER
    ) -> None:
        self._order, self._grams = order, ngrams
        self._contexts, starts, context_ids = np.unique(
            ngrams >> 8, return_index=True, return_inverse=True
        )
        totals = np.maximum(np.add.reduceat(counts, starts), 1)
        discounted = np.maximum(counts - DISCOUNT, 0) / totals[context_ids]
        # The last row of each array is a sentinel for unseen n-grams or contexts.
        self._kept = np.vstack(
            [discounted, np.zeros(counts.shape[1])], dtype=np.float32
        )
        self._left = np.vstack(
            [1 - np.add.reduceat(discounted, starts), np.ones(counts.shape[1])],
            dtype=np.float32,
        )
        if order > 1:
            suffixes, continuations = np.unique(
                ngram_suffixes(ngrams, order - 1), return_counts=True
            )
            self._lower = KneserNey(suffixes, continuations[:, None], order - 1)

    @staticmethod
    def _rows(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(keys, queries)
        return (
            np.where(keys.take(indices, mode="clip") == queries, indices, -1)
            if len(keys)
            else indices
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context, with one column per class."""
        ngrams, inverse = np.unique(
            ngram_suffixes(ngrams, self._order), return_inverse=True
        )
        lower_probs = (
            self._lower.probabilities(ngrams)
            if self._order > 1
            else np.full((len(ngrams), 1), 1 / 256)
        )
        discounted = self._kept[self._rows(self._grams, ngrams)]
        backoff = self._left[self._rows(self._contexts, ngrams >> 8)]
        columns = [lower_probs[:, 0]]
        for class_discounted, class_backoff in zip(discounted.T, backoff.T):
            columns.append(class_discounted + class_backoff * columns[-1])
        return np.column_stack(columns[1:]).take(inverse, axis=0)


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return pack_byte_ngrams(pc.utf8_lower(words), ORDER)


class _ToxicityScorer:
    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._models, self._log_ratios = KneserNey(ngrams, counts), BatchCache(
            self._weigh_words
        )

    def _weigh_words(self, words: list[str]) -> list[float]:
        ngrams, offsets = _grams(pa.array(words, pa.large_string()))
        ordinary, toxic = np.add.reduceat(
            np.log(self._models.probabilities(ngrams)), offsets[:-1]
        ).T
        mixture = np.logaddexp(
            math.log(TOXIC_WORD_SHARE) + toxic, math.log1p(-TOXIC_WORD_SHARE) + ordinary
        )
        return (mixture - ordinary).tolist()

    def evidence(self, words: Words) -> np.ndarray:
        (text_ids, codes, counts), n_texts = words.bags(), len(words.per_text)
        weights = 1 + np.log(counts)
        ratios = np.array(self._log_ratios(words.distinct), float)[codes]
        return np.bincount(text_ids, weights * ratios, n_texts) / np.maximum(
            np.bincount(text_ids, weights, n_texts), 1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """In-memory model: sorted n-grams, their ordinary and toxic counts, and the Platt scaling parameters."""

    grams: np.ndarray
    counts: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ToxicityModel":
        """Build an uncalibrated model from n-gram counts in ordinary and toxic documents."""
        seen = counts.any(axis=1)
        ordinary, toxic = counts[seen].T
        baseline = (
            ORDINARY_ALLOWANCE * ordinary * (toxic.sum() / max(ordinary.sum(), 1))
        )
        return cls(
            ngrams[seen], np.column_stack([ordinary, np.maximum(toxic - baseline, 0)])
        )

    def with_evidence(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio``: the toxic minus the ordinary log-likelihood of ``text``, per word."""
        get_scorer = cache_per_worker(
            docs.sparkSession, _ToxicityScorer, self.grams, self.counts
        )
        return with_batch_columns(
            docs,
            "text",
            lambda texts: [get_scorer().evidence(extract_letter_words(texts))],
            "log_ratio double",
        )


def _apply_kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Apply ``KneserNey`` smoothing to a materialized table, replacing each ``gram``'s class counts with probabilities.

    An n-gram whose counts are all zero is unseen and does not affect other probabilities. At most 256 n-grams share a
    context or a suffix, so there is no key skew.
    """
    classes = counts.columns[1:]
    context_window = Window.partitionBy(F.shiftright("gram", 8))
    prob, columns = F.lit(1 / 256), []
    if order > 1:
        suffix = F.col("gram") % (1 << 8 * (order - 1))
        seen = F.expr(" + ".join(classes)) > 0
        continuations = materialize(
            counts.groupBy(suffix.alias("gram")).agg(F.count_if(seen).alias("shared"))
        )
        lower_probs = _apply_kneser_ney(continuations, order - 1).toDF(
            "ending", "lower"
        )
        counts = counts.withColumn("ending", suffix).join(
            lower_probs.hint("merge"), "ending"
        )
        prob = F.col("lower")
    for name in classes:
        discounted = F.greatest(F.col(name) - DISCOUNT, F.lit(0))
        total = F.greatest(F.sum(name).over(context_window), F.lit(1))
        # Round to single precision to match ``KneserNey``.
        prob = (discounted / total).cast("float") + (
            1 - F.sum(discounted).over(context_window) / total
        ).cast("float") * prob
        columns.append(prob.alias(name))
    return counts.select("gram", *columns)


def _build_weighted_vocabulary(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the texts with its frequency ``n`` and its log ``ratio`` under ``counts``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            words = extract_letter_words(batch["text"])
            yield pa.table([words.distinct, words.counts()], ["word", "n"])

    word_counts = aggregate_counts(
        texts.select("text"), count_words, "word string, n long"
    )
    vocabulary = materialize(
        word_counts.withColumn("word_no", F.monotonically_increasing_id())
    )
    with_ngrams = with_batch_columns(
        vocabulary,
        "word",
        lambda words: [to_list_array(*_grams(words))],
        "grams array<long>",
    )
    ngrams = with_ngrams.select("word_no", F.explode("grams").alias("gram"))
    all_counts = counts.join(ngrams.select("gram").distinct(), "gram", "full").fillna(0)
    ratios = _apply_kneser_ney(materialize(all_counts)).selectExpr(
        "gram", "ln(toxic / ordinary) AS ratio"
    )
    # An n-gram with equal probability in both classes contributes nothing to its word's sum.
    sums = (
        ngrams.join(prepare_join_side(ratios.filter("ratio != 0")), "gram")
        .groupBy("word_no")
        .agg(F.sum("ratio").alias("own"))
    )
    toxic_term = math.log(TOXIC_WORD_SHARE) + F.col("own")
    ordinary_term = F.lit(math.log1p(-TOXIC_WORD_SHARE))
    mixture = F.greatest(toxic_term, ordinary_term) + F.log1p(
        F.exp(-F.abs(toxic_term - ordinary_term))
    )
    return materialize(
        vocabulary.join(sums, "word_no", "left")
        .select("word", "n", mixture.alias("ratio"))
        .fillna(0)
    )


def _compute_mean_log_ratios(
    texts: DataFrame, vocabulary: DataFrame, n_broadcast: int
) -> DataFrame:
    """Return the weighted mean log ratio per text ``digest``. Frequent words are broadcast and the rest are joined."""
    short_words = vocabulary.filter(F.octet_length("word") <= MAX_TABLE_WORD_BYTES)
    top = (
        filter_most_frequent(short_words, F.col("n"), n_broadcast)
        .select("word", "ratio")
        .toArrow()
    )
    get_lookup = cache_per_worker(
        texts.sparkSession,
        lambda: (WordTable(top["word"].combine_chunks()), np.array(top["ratio"])),
    )

    def score_frequent_words(batch: pa.Array) -> tuple:
        (table, top_ratios), words = get_lookup(), extract_letter_words(batch)
        (found, indices), (text_ids, codes, counts) = (
            table.find(words.distinct),
            words.bags(),
        )
        ratios = np.zeros(len(found))
        weights = 1 + np.log(counts)
        is_rare = ~found[codes]
        ratios[found] = top_ratios[indices]
        norm_weights = weights / np.bincount(text_ids, weights)[text_ids]
        rare_words = pa.StructArray.from_arrays(
            [words.distinct.take(codes[is_rare]), norm_weights[is_rare]],
            ["word", "share"],
        )
        offsets = np.searchsorted(text_ids[is_rare], np.arange(len(batch) + 1))
        return np.bincount(
            text_ids, norm_weights * ratios[codes], len(batch)
        ), to_list_array(rare_words, offsets)

    partial_df = with_batch_columns(
        texts,
        "text",
        score_frequent_words,
        "part double, rare array<struct<word string, share double>>",
    )
    partial_df = materialize(partial_df.drop("text").dropDuplicates(["digest"]))
    rare_df = partial_df.select("digest", F.inline("rare")).join(
        vocabulary.select("word", "ratio").hint("merge"), "word"
    )
    contributions = partial_df.select("digest", "part").union(
        rare_df.selectExpr("digest", "share * ratio")
    )
    return contributions.groupBy("digest").agg(F.sum("part"))


@dataclass(frozen=True)
class StoredToxicityModel:
    """A ``ToxicityModel`` of any size, backed by a scratch table of counts that lasts until the application ends."""

    counts: DataFrame
    n_broadcast: int
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def from_counts(cls, counts: DataFrame, n_broadcast: int) -> "StoredToxicityModel":
        """Build an uncalibrated model from the ``ordinary`` and ``toxic`` counts of each ``gram``."""
        n_ordinary, n_toxic = counts.agg(
            *(F.coalesce(F.sum(label), F.lit(0)) for label in _CLASSES)
        ).first()
        baseline = (
            ORDINARY_ALLOWANCE * F.col("ordinary") * (n_toxic / max(n_ordinary, 1))
        )
        return cls(
            counts.withColumn("toxic", F.greatest(F.col("toxic") - baseline, F.lit(0))),
            n_broadcast,
        )

    def with_evidence(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio`` as ``ToxicityModel`` does, with two extra passes over the texts, never materializing them."""
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        texts = docs.select("text", digest.alias("digest"))
        key = unique_column_name(docs, "digest")
        value = unique_column_name(docs, "evidence")
        ratios = _compute_mean_log_ratios(
            texts, _build_weighted_vocabulary(texts, self.counts), self.n_broadcast
        ).toDF(key, value)
        scored_df = docs.join(prepare_join_side(ratios), digest == F.col(key), "left")
        return scored_df.withColumn("log_ratio", F.col(value)).drop(key, value)


Model = ToxicityModel | StoredToxicityModel


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents with ``text``, ``toxic`` and ``fold``. Duplicate texts share a fold."""
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample_key = F.expr(
        to_unit_interval(seeded_hash("toxicity sample", SEED, "doc_id"))
    )
    sample = (
        doc_labels.filter(sample_key * doc_labels.count() < 1.2 * max_docs + 20)
        .orderBy(sample_key)
        .limit(max_docs)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return materialize(
        texts.selectExpr("*", f"pmod(xxhash64(text), {N_FOLDS}) AS fold")
    )


def _count_ngrams(train_df: DataFrame) -> DataFrame:
    """Count each ``gram`` by fold and class."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            words = extract_letter_words(batch["text"])
            col_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            ngrams, offsets = _grams(words.distinct)
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            text_ids, codes, _ = words.bags()
            n_docs = np.bincount(
                codes * len(_COUNT_COLUMNS) + col_ids[text_ids],
                minlength=len(words.distinct) * len(_COUNT_COLUMNS),
            )
            weights = (
                np.repeat(doc_freqs, np.diff(offsets))
                for doc_freqs in n_docs.reshape(-1, len(_COUNT_COLUMNS)).T
            )
            yield pa.table(
                [ngrams, *(np.bincount(inverse, w).astype(np.int64) for w in weights)],
                ["gram", *_COUNT_COLUMNS],
            )

    return materialize(
        aggregate_counts(
            train_df,
            count_batches,
            ", ".join(f"{name} long" for name in ["gram", *_COUNT_COLUMNS]),
        )
    )


def _make_model_factory(
    counts_df: DataFrame, max_ngrams: int
) -> Callable[[list[int]], Model]:
    """Return a function that builds a model from the given folds, in memory if there are at most ``max_ngrams`` n-grams."""

    def build_stored_model(folds: list[int]) -> StoredToxicityModel:
        sums = (
            sum(F.col(f"{label}_{fold}") for fold in folds).alias(label)
            for label in _CLASSES
        )
        return StoredToxicityModel.from_counts(
            counts_df.select("gram", *sums), max_ngrams
        )

    if counts_df.count() > max_ngrams:
        return build_stored_model
    table = counts_df.toArrow().sort_by("gram")
    ngrams = table["gram"].to_numpy()
    counts = np.column_stack(
        [table[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(len(table), N_FOLDS, 2)
    return lambda folds: ToxicityModel.from_counts(
        ngrams, sum(counts[:, fold] for fold in folds)
    )


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, with label smoothing (Platt, 1999) to keep both finite."""
    n_toxic = int(labels.sum())
    n_ordinary = int((1 - labels).sum())
    if not n_toxic or not n_ordinary or not np.ptp(log_ratios):
        return 0.0, math.log((n_toxic + 0.5) / (n_ordinary + 1))
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features, weights = np.column_stack(
        [log_ratios / log_ratios.std(), np.ones(len(log_ratios))]
    ), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        ).sum()

    for _ in range(30):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        weights = min(
            (weights + step_size * step for step_size in (1, 0.25, 0.05, 0)), key=loss
        )
    return float(weights[0] / log_ratios.std()), float(weights[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_ngrams: int = MAX_NGRAMS,
) -> Model:
    """Train on the full ``text`` of up to ``max_training_docs`` documents whose ``doc_id`` has a ``toxic`` label.

    The model keeps every n-gram: ``max_ngrams`` limits how many n-grams or words are broadcast and does not affect
    scores. Labels other than 0 and 1 are ignored, and a document with both labels is toxic. Duplicate documents each
    add to the counts. If either class is missing, every text gets the same score, which is below 0.5 unless all labels
    are toxic.
    """
    train_df = _sample_training_texts(docs, labels, max_training_docs)
    build_model = _make_model_factory(_count_ngrams(train_df), max_ngrams)
    folds = list(range(N_FOLDS))
    oof_scores = []
    for fold in folds:
        fold_model = build_model([other for other in folds if other != fold])
        with scratch_scope():
            holdout_df = fold_model.with_evidence(train_df.filter(f"fold = {fold}"))
            oof_scores.append(
                holdout_df.groupBy("doc_id", "toxic")
                .agg(F.max("log_ratio").alias("log_ratio"))
                .toArrow()
            )
    oof_scores = pa.concat_tables(oof_scores).sort_by("doc_id")
    slope, intercept = _fit_platt_scaling(
        oof_scores["log_ratio"].to_numpy(), oof_scores["toxic"].to_numpy()
    )
    return replace(build_model(folds), slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add or replace the ``log_ratio``, ``score`` (0 to 1) and ``predicted`` columns.

    Scores depend only on the full ``text``, so duplicate rows get identical results. A text that is null or has no
    words gets a neutral log ratio of 0. ``predicted`` is 1 when the score is at least 0.5.
    """
    score = 1 / (1 + F.exp(-(model.slope * F.col("log_ratio") + model.intercept)))
    return model.with_evidence(docs).withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )
