"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, the entire host is rejected, since its remaining documents are rarely
better. Each failure rate is first shrunk towards a beta prior fitted to all hosts, so that a small host is not rejected
over a few bad documents. Evaluating hosts shuffles only per-host counts.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import with_batch_columns
from volute.llm.words import (
    SYMBOLS,
    WORD_PATTERN,
    Words,
    make_byte_mask,
    splitmix64_mix,
    get_string_buffers,
)
from volute.operators.lookups import prepare_join_side
from volute.sources.folders import materialize

REPEAT_WINDOW = 5
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1_000.0

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
_IS_SYMBOL = make_byte_mask(SYMBOLS.encode())


class QualityThresholds(NamedTuple):
    """Thresholds for the quality rules. The ``*_pct`` fields are percentages of a document's words or lines."""

    min_words: int = 10
    max_repeat_pct: int = 20
    max_symbol_pct: int = 30
    max_dup_line_pct: int = 50
    max_host_failure_rate: float = 0.5


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the lines in each text that contain a word, and how many of those duplicate an earlier line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(lines.values, WORD_PATTERN)
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(text_idx << 32 | line_codes).duplicated()
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[is_duplicate], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    repeat_starts = window_starts[
        pd.Index(hashes + splitmix64_mix(words.owners[window_starts])).duplicated(
            keep=False
        )
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.per_text))


def _compute_metrics(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words, (data, offsets) = Words.of(texts), get_string_buffers(texts)
    word_chars = words.total(pc.utf8_length(words.distinct).to_numpy())
    n_symbols = np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets))
    return (
        words.per_text,
        word_chars,
        n_symbols,
        *_count_lines(texts),
        _count_repeated_words(words),
    )


def extract_host(source: Column) -> Column:
    """Return the URL's host, or else the value itself, lowercased and without ``www.``. Blank values become null."""
    host = F.coalesce(F.try_parse_url(F.trim(source), F.lit("HOST")), F.trim(source))
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and strength.

    Uses the method of moments (Kleinman, JASA 1973). Hosts are weighted equally, so a very large one cannot dominate
    the prior. The sampling variance expected for hosts of these sizes is subtracted first.
    """
    rate_sql = "n_failed / n_docs"
    mean, variance, mean_inv_size = hosts.selectExpr(
        f"avg({rate_sql})", f"var_samp({rate_sql})", "avg(1 / n_docs)"
    ).first()
    overdispersion = (
        variance / (mean * (1 - mean)) - mean_inv_size
        if variance and mean_inv_size < 1
        else 0.0
    )
    strength = (
        (1 - mean_inv_size) / overdispersion - 1
        if overdispersion > 0
        else MAX_PRIOR_STRENGTH
    )
    return mean or 0.0, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def evaluate_hosts(checked_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's smoothed ``rule_failed`` rate, rejecting it if both that and its raw rate exceed the limit."""
    counts = F.count("*").alias("n_docs"), F.count_if("rule_failed").alias("n_failed")
    hosts = materialize(
        checked_docs.where("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    mean, strength = fit_beta_prior(hosts)
    smoothed_rate = (hosts.n_failed + mean * strength) / (hosts.n_docs + strength)
    is_rejected = (
        F.least(smoothed_rate, hosts.n_failed / hosts.n_docs) > max_failure_rate
    )
    return hosts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def check_documents(
    docs: DataFrame,
    source_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for the full ``text``, failure flags and ``host``, overwriting columns of the same names.

    ``base_failed`` flags texts that are too short or repetitive, and ``rule_failed`` also flags those with too many
    symbols or duplicate lines. A null text has no words and therefore fails. ``source_col`` holds URLs or hostnames.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_pct * n_words
    )
    rule_failed = (
        base_failed
        | (100 * F.col("n_symbols") > thresholds.max_symbol_pct * n_words)
        | (100 * F.col("n_dup_lines") > thresholds.max_dup_line_pct * F.col("n_lines"))
    )
    docs_with_metrics = with_batch_columns(
        docs.withColumn("host", extract_host(F.col(source_col))),
        "text",
        _compute_metrics,
        _METRICS_SCHEMA,
    )
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )


def with_host_verdicts(
    checked_docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add or overwrite ``host_failure_rate``, ``host_rejected`` and ``kept`` on the output of ``check_documents``.

    A document is kept if it passes every rule and its host is not rejected. If the host is null, only the document
    rules apply. Duplicate rows each count towards their host and get the same result. The input is scanned twice, which
    is cheaper than materializing the text; if the text is not needed, drop it and materialize the input first.
    """
    checked_docs = checked_docs.drop("host_failure_rate", "host_rejected")
    return (
        checked_docs.join(
            prepare_join_side(
                evaluate_hosts(checked_docs, thresholds.max_host_failure_rate)
            ),
            "host",
            "left",
        )
        .withColumn("host_rejected", F.expr("coalesce(host_rejected, false)"))
        .withColumn("kept", F.expr("NOT (rule_failed OR host_rejected)"))
    )
