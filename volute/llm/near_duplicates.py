"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node, and each node is indexed under every
   (coordinate, value) pair of its signature.
2. Two nodes are a candidate pair if they collide in at least ``min_matches`` posting lists. Prefix filtering skips a
   node's ``min_matches - 1`` longest lists, since a candidate must also collide in one of the rest, the node's prefix
   (Sarawagi and Kirpal, SIGMOD 2004). This excludes the posting lists of common phrases and boilerplate.
3. Prefix lists with the same leader are merged, and collisions are counted between their members. Collisions in the
   skipped lists are recovered from the signatures.
4. Text is joined only to candidate nodes. Their edges are verified on the full shingle sets and grouped into connected
   components.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from volute.llm.batches import with_batch_columns, sizes_to_offsets, concat_ranges
from volute.llm.components import connected_components
from volute.llm.list_merging import link_members
from volute.llm.tables import join_with_minimal_shuffle, unique_column_name
from volute.llm.words import Words, splitmix64_mix, get_string_buffers
from volute.operators.lookups import prepare_join_side
from volute.sources.folders import materialize, scratch_scope
from volute.sources.store import Output

_SHINGLES_PER_CHUNK = 1_024
_SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, signature array<int>, sketch binary"
)


class SimilarityConfig(NamedTuple):
    """Similarity criteria and accuracy settings for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few collisions to become a
    candidate. That probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_coordinates: int = 96
    miss_rate: float = 1e-6

    def min_matches(self) -> int:
        """Return the highest collision cutoff that satisfies ``miss_rate``, using the binomial CDF."""
        n, p = self.n_coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    window_starts, hashes = words.windows(width, pad_short=True)
    bounds = np.searchsorted(window_starts, sizes_to_offsets(words.per_text)).tolist()
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(bounds))
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def _compute_signatures(texts: pa.Array, likeness: SimilarityConfig) -> tuple:
    """Return each shingle set's size, 128-bit fingerprint, MinHash signature and sketch (one byte per coordinate)."""
    multipliers = (
        splitmix64_mix(np.arange(likeness.n_coordinates)).astype(np.uint32)[:, None] | 1
    )
    shingle_sets = _build_shingle_sets(texts, likeness.shingle_words)
    signatures = np.full(
        (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_CHUNK
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return (
        [len(shingles) for shingles in shingle_sets],
        [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        list(signatures.view(np.int32)),
        [sketch.tobytes() for sketch in splitmix64_mix(signatures).astype(np.uint8)],
    )


def _merge_prefix_lists(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every posting list its prefix shares with another node's prefix.

    The leader is the member with the most total collisions, which in a duplicate cluster is the most central one.
    """
    postings = nodes.selectExpr(
        "node", "posexplode(signature) AS (coordinate, value)"
    ).selectExpr("node", "shiftleft(bigint(coordinate), 32) + value AS list")
    list_lengths = prepare_join_side(
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )
    # Singleton lists sort first and yield no candidates, so dropping them only shortens the prefix.
    prefixes = materialize(
        postings.join(list_lengths, "list")
        .repartition("node")
        .groupBy("node")
        .agg(
            F.expr("collect_list(struct(length, list)) AS lists"),
            F.sum("length").alias("n_collisions"),
        )
        .filter(F.size("lists") >= min_matches)
        .selectExpr(
            "* EXCEPT (lists)",
            f"slice(sort_array(lists).list, 1, size(lists) - {min_matches - 1}) AS prefix",
        )
    ).selectExpr("node", "n_collisions", "explode(prefix) AS list")
    leaders = (
        prefixes.groupBy("list")
        .agg(
            F.expr("max(struct(n_collisions, node)).node AS leader"),
            F.count("*").alias("n_members"),
        )
        .filter("n_members > 1")
    )
    return (
        prefixes.join(prepare_join_side(leaders.drop("n_members")), "list")
        .select("leader", "node")
        .distinct()
    )


def _make_collision_filter(tile: pa.RecordBatch, min_matches: int) -> Callable:
    """Build a filter that keeps candidates with at least ``min_matches`` sketch collisions.

    Accidental byte matches can only increase the count, so they cause no false negatives.
    """
    sketches = get_string_buffers(tile["sketch"])[0].reshape(len(tile), -1)
    return lambda row, candidates: candidates[
        (sketches[candidates] == sketches[row]).sum(axis=1, dtype=np.int32)
        >= min_matches
    ]


def _make_jaccard_filter(
    tile: pa.RecordBatch, min_matches: int, width: int, threshold: Fraction
) -> Callable:
    """Build a filter that keeps candidates meeting both ``min_matches`` and the Jaccard similarity threshold."""
    collision_filter = _make_collision_filter(tile, min_matches)
    shingle_sets = _build_shingle_sets(tile["text"], width)
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    in_row = np.zeros(len(encoded.dictionary), bool)
    # A shingle that occurs in only one text of the tile cannot be part of an intersection.
    max_overlap = np.add.reduceat(
        (np.bincount(shingles) > 1)[shingles], offsets[:-1], dtype=np.int64
    )

    def filter_by_overlap(
        row: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            threshold.denominator * overlap
            >= threshold.numerator * (sizes[row] + sizes[candidates] - overlap)
        ]

    def filter_by_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = collision_filter(
            row,
            filter_by_overlap(
                row, candidates, np.minimum(max_overlap[row], max_overlap[candidates])
            ),
        )
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        is_shared = in_row[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row[row_shingles] = False
        return filter_by_overlap(
            row,
            candidates,
            np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            ),
        )

    return filter_by_jaccard


def _row_key() -> Column:
    """Build a row key that sorts by id, nulls last, and uses a text hash to disambiguate null or duplicate ids."""
    return F.expr(
        "struct(doc_id IS NULL AS is_unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    min_matches = likeness.min_matches()
    threshold = Fraction(likeness.threshold).limit_denominator(10_000)
    members = materialize(
        _merge_prefix_lists(nodes, min_matches).join(
            nodes.select("node", "sketch"), "node"
        )
    )
    candidate_edges = link_members(
        members, partial(_make_collision_filter, min_matches=min_matches)
    )
    candidate_nodes = (
        candidate_edges.selectExpr("leader", "explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(F.collect_set("leader").alias("leaders"))
        .join(nodes.select("node", "identity", "sketch"), "node")
    )
    candidates_with_text = materialize(
        join_with_minimal_shuffle(
            docs.select(_row_key().alias("identity"), "text"),
            candidate_nodes,
            "identity",
        )
        .dropDuplicates(["node"])
        .selectExpr(
            "leaders", "node", "sketch", "text", "octet_length(text) AS n_bytes"
        )
    ).selectExpr("explode(leaders) AS leader", "* EXCEPT (leaders)")
    make_filter = partial(
        _make_jaccard_filter,
        min_matches=min_matches,
        width=likeness.shingle_words,
        threshold=threshold,
    )
    return link_members(candidates_with_text, make_filter, "n_bytes")


@scratch_scope()
def _assign_representatives(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key (``identity``), ``n_shingles`` and the smallest key in its component (``keeper``)."""
    if not 0 < likeness.threshold <= 1 or likeness.shingle_words < 1:
        raise ValueError(
            f"The threshold must lie above 0 and up to 1, and a shingle needs a word: {likeness}"
        )
    texts = docs.select(_row_key().alias("identity"), "text")
    signatures = materialize(
        with_batch_columns(
            texts,
            "text",
            partial(_compute_signatures, likeness=likeness),
            _SIGNATURE_SCHEMA,
        ).drop("text")
    )
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("identity").alias("identity"),
            F.count("*").alias("n_rows"),
            *(F.first(name).alias(name) for name in ("signature", "sketch")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots = prepare_join_side(
        connected_components(_find_verified_edges(docs, nodes, likeness))
    )
    labeled_nodes = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = labeled_nodes.groupBy("root").agg(
        F.min("identity").alias("keeper"), F.sum("n_rows").alias("n_group_rows")
    )
    representative_lookup = labeled_nodes.join(
        prepare_join_side(components.filter("n_group_rows > 1")), "root"
    ).select("fingerprint", "keeper")
    assignments = signatures.join(
        prepare_join_side(representative_lookup), "fingerprint", "left"
    ).select("identity", "n_shingles", F.coalesce("keeper", "identity").alias("keeper"))
    # Only this table outlives the scratch scope; signatures, postings and candidate texts are cleaned up.
    return Output(docs.sparkSession).table("keepers").write(assignments)


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Shingles are word n-grams of the full, ASCII-lowercased ``text``. A text shorter than the shingle width yields one
    shingle of all its words. A text that is null or has no words yields none and never matches. Other columns are
    ignored.

    ``component_id`` is the smallest id in the row's connected component, and that document is kept. Null ids sort last,
    and different texts with the same id are ordered by ascending text hash. Duplicate rows get the same result.
    """
    return _assign_representatives(docs, likeness).selectExpr(
        "identity.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "identity = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns, deduplicated by id and text."""
    key_col = unique_column_name(docs, "identity")
    duplicates = materialize(
        _assign_representatives(docs, likeness)
        .groupBy("identity", "keeper")
        .count()
        .filter("identity != keeper OR count > 1")
        .select(F.col("identity").alias(key_col), F.expr("identity = keeper AS kept"))
    )
    keyed_docs = docs.withColumn(key_col, _row_key())
    kept_duplicate_keys = duplicates.filter("kept").select(key_col)
    deduplicated = join_with_minimal_shuffle(
        keyed_docs, duplicates.select(key_col), key_col, "left_anti"
    )
    if not kept_duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_with_minimal_shuffle(
                keyed_docs, kept_duplicate_keys, key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
