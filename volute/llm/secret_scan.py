"""Secret detection and masking using only built-in DataFrame functions.

Known secret formats are matched by regex. Every other candidate token goes through a set of randomness tests in the
narrowest encoding that contains its characters: chi-squared uniformity over the alphabet, runs of character classes,
and serial correlation. The null hypothesis is that the token is random, so rejecting it rules the token out as a
secret. Test power grows with length, so the Benjamini-Hochberg procedure sets a threshold per encoding and length
bucket over the whole corpus, which bounds the expected fraction of real keys among the tokens ruled out. All remaining
tokens are reported.

A candidate token is a run of 16 or more base-64 characters that is not a plain word or number. If a run mixes the two
base-64 alphabets, as a path with hyphens does, its maximal substrings in each alphabet are the candidates.
"""

import codecs
import math
import re
import sys
from collections.abc import Callable
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Known secret formats: a value assigned to a sensitive name, a cloud access key ID, and a long hexadecimal number.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

# Key encodings, narrowest first. Each lists its character classes in order of symbol value.
ENCODINGS = {
    "lower hexadecimal": (digits, "abcdef"),
    "upper hexadecimal": (digits, "ABCDEF"),
    "base 32": (ascii_uppercase, "234567"),
    "lower base 36": (digits, ascii_lowercase),
    "upper base 36": (digits, ascii_uppercase),
    "base 62": (digits, ascii_uppercase, ascii_lowercase),
    "base 64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base 64 for URLs": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}
# The tests have too little statistical power on shorter tokens.
MIN_TOKEN_LENGTH = 16
TOKEN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
ONE_ALPHABET_TOKENS = [
    rf"[A-Za-z0-9{symbols}]{{{MIN_TOKEN_LENGTH},}}" for symbols in ("+/", "_-")
]
PLAIN_WORD_OR_NUMBER = r"^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"
FALSE_DISCOVERY_RATE = 0.05
MASK = "[REDACTED]"

# P-values are rounded up to discrete levels so that a bounded-size histogram can represent them all.
_LEVELS_PER_HALVING, _TOP_LEVEL = 8, 512
_BANDS_PER_DOUBLING, _N_BANDS = 2, 64


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling the stride, since appending to an array would take quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(exponents, values.cast("array<long>"), scan_step)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value`` and code point ``start`` and ``end``."""

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        ends = _prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return _bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _to_spans(matches: Column, kind: str) -> Column:
    """Convert matches to span structs that sort by start and then by kind."""
    kind_index = F.lit(KINDS.index(kind)).alias("kind_no")
    return F.transform(
        matches,
        lambda match: F.struct(
            match.start.alias("start"), kind_index, match.end.alias("end")
        ),
    )


def _find_known_patterns(text: Column) -> Column:
    assignments = F.filter(
        _find_matches(text, ASSIGNMENT),
        lambda match: F.length(F.regexp_extract(match.value, ASSIGNMENT, 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    return F.concat(
        _to_spans(assignments, "assign"),
        _to_spans(_find_matches(text, ACCESS_KEY), "access"),
        _to_spans(_find_matches(text, HEXADECIMAL), "hex"),
    )


def _detect_encoding(token: Column) -> Column:
    """Return the narrowest matching encoding, with the probabilities that two and three symbols share a class."""
    candidates = []
    for index, classes in enumerate(ENCODINGS.values()):
        alphabet = "".join(classes)
        class_probs = [len(chars) / len(alphabet) for chars in classes]
        fields = {
            "number": index,
            "alphabet": alphabet,
            "class_marks": "".join(
                str(class_id) * len(chars) for class_id, chars in enumerate(classes)
            ),
            "class_shares": class_probs,
            "two_alike": sum(prob**2 for prob in class_probs),
            "three_alike": sum(prob**3 for prob in class_probs),
        }
        encoding = F.struct(
            *(F.lit(value).alias(name) for name, value in fields.items())
        )
        candidates.append(F.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), encoding))
    return F.coalesce(*candidates)


def _chi_squared_z(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)


def _count_occurrences(text: Column, symbol: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, symbol))


def _symbol_uniformity_z(token: Column, encoding: Column) -> Column:
    """Return the z-score of Pearson's chi-squared test that all symbols of the alphabet are equally likely."""
    n = F.length(token)
    k = F.length(encoding.alphabet)
    squares = F.transform(
        F.split(encoding.alphabet, ""),
        lambda symbol: _count_occurrences(token, symbol) ** 2,
    )
    return _chi_squared_z(k * _sum(squares) / n - n, k - 1)


def _class_uniformity_z(class_ids: Column, encoding: Column) -> Column:
    """Return the chi-squared z-score over character classes, which has power even on tokens shorter than the alphabet."""
    n = F.length(class_ids)
    class_probs = encoding.class_shares
    squares = F.transform(
        class_probs,
        lambda prob, i: _count_occurrences(class_ids, i.cast("string")) ** 2 / prob,
    )
    return _chi_squared_z(_sum(squares) / n - n, F.size(class_probs) - 1)


def _runs_z(class_ids: Column, encoding: Column) -> Column:
    """Return the z-score of a runs test on character classes. Words have far fewer runs than random text."""
    n = F.length(class_ids)
    p2 = encoding.two_alike
    p3 = encoding.three_alike
    n_runs = F.regexp_count(class_ids, F.lit("0+|1+|2+|3+"))
    return (n_runs - 1 - (n - 1) * (1 - p2)) / F.sqrt(
        (n - 1) * p2 * (1 - p2) + 2.0 * (n - 2) * (p3 - p2**2)
    )


def _serial_correlation_z(token: Column, encoding: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbol values."""
    n = F.length(token)
    k = F.length(encoding.alphabet)
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, encoding.alphabet) - (k + 1) / 2,
    )
    products = _bind_once(
        centred,
        lambda arr: F.zip_with(
            F.slice(arr, 1, n - 1), F.slice(arr, 2, n - 1), lambda a, b: a * b
        ),
    )
    return _sum(products) / ((k**2 - 1) / 12 * F.sqrt(n - 1))


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail probability to within 0.3% (Borjesson and Sundberg, 1979)."""
    tail_prob = (
        F.exp(-z * z / 2)
        / math.sqrt(math.tau)
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )
    return F.when(z > 0, tail_prob).otherwise(1 - tail_prob)


def _combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values of the four randomness tests with Fisher's method.

    The tests are correlated, so the statistic is scaled to three independent tests, following Brown (1975).
    """

    def compute_p_values(class_ids: Column) -> Column:
        one_sided_z = F.array(
            _symbol_uniformity_z(token, encoding),
            _class_uniformity_z(class_ids, encoding),
        )
        two_sided_z = F.array(
            _runs_z(class_ids, encoding), _serial_correlation_z(token, encoding)
        )
        two_sided_p = F.transform(
            two_sided_z, lambda z: 2 * _normal_upper_tail(F.abs(z))
        )
        return F.concat(F.transform(one_sided_z, _normal_upper_tail), two_sided_p)

    p_values = _bind_once(
        F.call_function("translate", token, encoding.alphabet, encoding.class_marks),
        compute_p_values,
    )
    neg_log_sum = _sum(
        F.transform(
            p_values, lambda p: -F.log(F.greatest(p, F.lit(sys.float_info.min)))
        )
    )
    return _bind_once(neg_log_sum * 3 / 4, lambda s: F.exp(-s) * (1 + s + s**2 / 2))


def randomness_p_value(token: Column) -> Column:
    """Return the randomness p-value of a token of two or more characters, or null if no encoding matches it."""
    return _bind_once(
        _detect_encoding(token),
        lambda encoding: F.when(
            encoding.isNotNull(), _combined_p_value(token, encoding)
        ),
    )


def _split_by_alphabet(run: Column) -> Column:
    """Split a ``TOKEN`` match into maximal runs per alphabet, which may overlap, unless one encoding covers it all."""

    def to_absolute_offsets(part: Column) -> Column:
        start = run.start + part.start
        end = run.start + part.end
        return F.struct(
            part.value.alias("value"), start.alias("start"), end.alias("end")
        )

    parts = F.concat(
        *(_find_matches(run.value, pattern) for pattern in ONE_ALPHABET_TOKENS)
    )
    return F.when(_detect_encoding(run.value).isNotNull(), F.array(run)).otherwise(
        F.transform(parts, to_absolute_offsets)
    )


def _score_candidate_tokens(text: Column) -> Column:
    """Return the candidate tokens, each with its ``stratum`` and a ``level`` that rises as its p-value falls."""

    def score_token(match: Column) -> Column:
        length_bucket = F.floor(_BANDS_PER_DOUBLING * F.log2(F.length(match.value)))
        # If the p-value underflows, its logarithm is null, which ``least`` ignores.
        level = F.least(
            F.floor(-_LEVELS_PER_HALVING * F.log2(randomness_p_value(match.value))),
            F.lit(_TOP_LEVEL),
        )
        return F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.xxhash64(match.value).alias("token_hash"),
            (_detect_encoding(match.value).number * _N_BANDS + length_bucket)
            .cast("int")
            .alias("stratum"),
            level.alias("level"),
        )

    tokens = F.flatten(F.transform(_find_matches(text, TOKEN), _split_by_alphabet))
    return F.transform(
        F.filter(tokens, lambda match: ~match.value.rlike(PLAIN_WORD_OR_NUMBER)),
        score_token,
    )


def _compute_fdr_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> list[int]:
    """Return each stratum's minimum level at which Benjamini-Hochberg rejects randomness. Duplicate tokens count once."""
    stratum_window = Window.partitionBy("stratum")
    rank_fraction = F.sum("n").over(stratum_window.orderBy(F.desc("level"))) / F.sum(
        "n"
    ).over(stratum_window)
    cutoffs = dict(
        tokens.groupBy("stratum", "level")
        .agg(F.count_distinct("token_hash").alias("n"))
        .withColumn("allowed", false_discovery_rate * rank_fraction)
        .filter(F.pow(2, -F.col("level") / _LEVELS_PER_HALVING) <= F.col("allowed"))
        .groupBy("stratum")
        .agg(F.min("level"))
        .collect()
    )
    return [
        cutoffs.get(stratum, _TOP_LEVEL + 1)
        for stratum in range(len(ENCODINGS) * _N_BANDS)
    ]


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add or replace the ``secrets`` column with the spans detected in the full ``text``.

    A span has a ``kind`` from ``KINDS``, and a ``start`` and exclusive ``end`` in code points that cover the whole
    match. Spans are ordered by start and then by kind, and may overlap. Null and empty texts have no spans, and
    duplicate rows get identical spans. Computing the thresholds takes one extra pass over the texts, which are never
    materialized.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = _score_candidate_tokens(text)
    cutoffs = _compute_fdr_cutoffs(docs.select(F.inline(tokens)), false_discovery_rate)
    cutoff_by_stratum = F.expr(f"array({', '.join(map(str, cutoffs))})")
    random_tokens = F.filter(
        tokens, lambda token: token.level < cutoff_by_stratum[token.stratum]
    )

    def resolve_kind(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span.kind_no]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = F.sort_array(
        F.concat(_find_known_patterns(text), _to_spans(random_tokens, "random"))
    )
    return docs.withColumn("secrets", F.transform(spans, resolve_kind))


def mask_secrets(scanned_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each contiguous range of ``text`` in ``secrets`` with one mask. Other texts and nulls are unchanged."""
    spans = F.col("secrets")

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def emit_gap_and_mask(span: Column, i: Column) -> Column:
            starts_new_range = (i == 0) | (span.start > max_ends[i])
            return F.when(
                starts_new_range,
                F.concat(slice_text(max_ends[i], span.start), F.lit(mask)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, emit_gap_and_mask), ""), suffix)

    # Indexing by code point is O(n) in UTF-8 but O(1) in UTF-32, which matters for texts with many spans.
    prior_max_ends = _prefix_scan(F.array_prepend(spans.end, 0), F.greatest)
    masked = _bind_once(
        F.encode("text", "UTF-32"),
        lambda utf32: _bind_once(prior_max_ends, lambda e: apply_masks(utf32, e)),
    )
    return scanned_df.withColumn(
        "text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    )
