"""Queries that run the corpus operators on a data directory's ``documents``, ``labels`` and ``embeddings`` tables."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.llm import byte_bpe
from volute.llm.batches import make_batch_udf, sizes_to_offsets, with_struct_fields
from volute.llm.language_id import fit_language_model, identify_languages
from volute.llm.lattice_scoring import PieceModel, score_texts
from volute.llm.mixing import mix_sources, make_cyclic_weighting, with_sampling_keys
from volute.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from volute.llm.projection_forest import search_neighbours
from volute.llm.quality_rules import check_documents, with_host_verdicts
from volute.llm.secret_scan import scan_secrets
from volute.llm.token_counts import count_tokens
from volute.llm.toxicity import fit_toxicity, score_toxicity
from volute.llm.words import sha256_segments, get_string_buffers
from volute.sources.folders import materialize
from volute.sources.tables import load_table

# Vocabulary files in the tokenizer directory.
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
SUBWORD_PIECES = "piece_bpe_32k.model"

CONTEXT_TOKENS = 2_048
SOURCE_WEIGHTS = (3, 1, 2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a third of the documents from training."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "array_join(languages, ',') AS languages",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return search_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under subword and word models, with 10% held out from both."""
    model = PieceModel.from_sentencepiece(
        resolve_tokenizer_path(SUBWORD_PIECES, tokenizer_dir)
    )
    scored = score_texts(
        load_table(spark, data_dir, "documents"), model, learn_from=~_in_fold(0, 10)
    )
    return scored.selectExpr(
        "doc_id", "NOT learned_from AS held_out", "* EXCEPT (doc_id, learned_from)"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.8 on word bigrams."""
    return find_near_duplicates(
        load_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        load_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_BPE, tokenizer_dir),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix of 1.5 times the corpus size, capped at two epochs."""
    keyed_docs = with_sampling_keys(load_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "sampling_key"
    )
    mixed = mix_sources(materialize(keyed_docs), make_cyclic_weighting(*SOURCE_WEIGHTS))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def _compute_digests(trips: pa.StructArray) -> tuple:
    """Return the token counts and SHA-256 digests of the token ids (as little-endian uint32) and decoded bytes."""
    token_ids = trips.field("token_ids")
    n_tokens = token_ids.value_lengths().to_numpy()
    ids_sha256 = sha256_segments(
        token_ids.flatten().to_numpy().astype("<u4"), sizes_to_offsets(n_tokens)
    )
    return (
        n_tokens,
        ids_sha256,
        sha256_segments(*get_string_buffers(trips.field("decoded_bytes"))),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_ranks(
        resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir)
    )
    digest_udf = make_batch_udf(
        spark,
        _compute_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(
        docs, digest_udf(byte_bpe.round_trip(spark, vocabulary))
    ).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter results, using its source as the host."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdict_cols = (
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
    checked_docs = check_documents(
        load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return with_host_verdicts(materialize(checked_docs.drop("text"))).select(
        "doc_id", *metric_cols, *verdict_cols
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those matching known patterns."""

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    known_spans_sql = "filter(secrets, span -> span.kind != 'random')"
    count_template = "bigint(size(filter(secrets, span -> span.kind = '{0}'))) AS n_{0}"
    return scan_secrets(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_template.format, ("assign", "access", "hex")),
        f"sha2({format_spans(known_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(docs, load_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )
