"""Turn raw documents into training tokens: filter, deduplicate, mask secrets, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
returns only ``DOCUMENT_COLUMNS``. Empty input produces empty output.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.llm import byte_bpe
from volute.llm.batches import make_batch_udf, with_struct_fields
from volute.llm.mixing import (
    mix_sources,
    explode_copies,
    make_cyclic_weighting,
    with_sampling_keys,
)
from volute.llm.near_duplicates import drop_near_duplicates
from volute.llm.quality_rules import check_documents, with_host_verdicts
from volute.llm.queries import BYTE_BPE_RANKS, SOURCE_WEIGHTS, resolve_tokenizer_path
from volute.llm.secret_scan import mask_secrets, scan_secrets
from volute.llm.words import sha256_segments, get_string_buffers
from volute.sources.folders import materialize
from volute.sources.tables import load_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected host."""
    return (
        with_host_verdicts(check_documents(docs.select(*DOCUMENT_COLUMNS)))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID per group of exact or near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected documents. Other documents are unchanged."""
    masked_df = mask_secrets(scan_secrets(docs.select(*DOCUMENT_COLUMNS)))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting 0 to 2 copies of each document. Null is treated as a separate source."""
    mixed_df = mix_sources(
        with_sampling_keys(docs.select(*DOCUMENT_COLUMNS)),
        make_cyclic_weighting(*SOURCE_WEIGHTS),
    )
    return explode_copies(mixed_df).select(*DOCUMENT_COLUMNS)


def _get_ids_and_digest(trips: pa.StructArray) -> tuple:
    return trips.field("token_ids"), sha256_segments(
        *get_string_buffers(trips.field("decoded_bytes"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and token count, and flag whether the IDs decode to the original text."""
    round_trip_col = byte_bpe.round_trip(
        spark, byte_bpe.Vocabulary.from_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS))
    )
    ids_and_digest_udf = make_batch_udf(
        spark, _get_ids_and_digest, "token_ids array<int>, decoded_sha256 string"
    )
    return with_struct_fields(
        docs.select(*DOCUMENT_COLUMNS), ids_and_digest_udf(round_trip_col)
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded_sha256 = sha2(coalesce(text, ''), 256) AS round_trips",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_copy),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results as Parquet in shared scratch space."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
