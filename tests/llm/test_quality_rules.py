import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    table,
    words_of,
)
from volute.llm.quality_rules import fit_beta_prior, check_documents, with_host_verdicts
from volute.llm.queries import document_quality
from volute.operators.lookups import create_local_df


def apply_quality_rules(docs):
    return with_host_verdicts(check_documents(docs))


def assert_measures(actual: list[dict], texts) -> None:
    for row, text in zip(actual, (text or "" for text in texts), strict=True):
        words, lines = words_of(text), [
            line for line in text.split("\n") if words_of(line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": len(words) < 10 or 5 * len(repeated_positions) > len(words),
        }
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_corpus_metrics_match_reference_and_clean_documents_are_kept(
    spark, corpus_dir, corpus
):
    actual = collect_sorted_by_id(document_quality(spark, corpus_dir))
    assert_measures(actual, corpus.text)
    assert all(
        row["kept"]
        for row in actual
        if not (row["base_failed"] or row["n_symbols"] or row["n_dup_lines"])
    )


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(0)
    boundary_texts = [
        f"a b c d e {generate_random_text(n_words, seed=1)} a b c d e"
        for n_words in (39, 40)
    ]
    repetitive_texts = [
        "".join(rng.choices(["a ", "A ", "\n", "#\r\n"], k=40)) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, *repetitive_texts]
    docs = documents(
        spark, texts, ["host", "kept", "n_words", "host_rejected", "n_docs"]
    )
    assert_measures(collect_sorted_by_id(apply_quality_rules(docs)), texts)


def test_rejects_host_only_with_sufficient_evidence(spark):
    host_counts = {f"https://site{n}.example.org/": (n % 4, 20) for n in range(30)}
    host_counts |= {
        "http://WWW.Spam.example.com/a?b=1": (80, 100),
        "small.example.net": (2, 3),
        None: (50, 51),
    }
    valid_text = generate_random_text(30, seed=1)
    rows = [
        (None, "bad" if n < n_failed else valid_text, None, host)
        for host, (n_failed, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    verdicts_df = apply_quality_rules(table(spark, rows)).filter("NOT rule_failed")
    actual = {
        row.host: row
        for row in verdicts_df.select("host", "host_failure_rate", "kept")
        .distinct()
        .collect()
    }
    assert [host for host, row in actual.items() if not row.kept] == [
        "spam.example.com"
    ]
    assert (
        actual["small.example.net"].host_failure_rate
        < 0.5
        < actual["spam.example.com"].host_failure_rate
        < 0.8
    )


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 17, len(doc_counts)))
    hosts_df = create_local_df(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_docs long, n_failed long",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.15, 20), rel=0.15)


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
