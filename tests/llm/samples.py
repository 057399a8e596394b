"""Sample documents and DataFrame helpers for tests. All texts are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.operators.lookups import create_local_df


def generate_random_text(
    n_words: int, seed: int, alphabet: str = ascii_lowercase
) -> str:
    """Generate space-separated random words with very few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "a",
    "Twice THE same",
    "Twice THE same",
    "12 345 !!! <|endoftext|> it's they'LL",
    "  two  spaces\n\n\nand a tail \n",
    "no\u00a0break \u00a0 em\u2003space\u3000 \u3000wide\x85next \x1c\x1f \u2028line",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301alone",
    "日本語のテキスト 😀👩\u200d👩\u200d👧 Привет мир \ufeffmark ▁block",
    "nul\x00inside \x00",
    "z" * 20_000,
    generate_random_text(60_000, seed=0),
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    case_map = str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def get_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def table(
    spark: SparkSession, rows: Iterable[Sequence], colliding_cols: Iterable[str] = ()
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, lang, source) rows, plus dummy ``colliding_cols``."""
    docs = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    ).repartition(3)
    return docs.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            **dict.fromkeys(colliding_cols, F.lit("junk")),
        }
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], colliding_cols: Iterable[str] = ()
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and null language and source."""
    return table(
        spark,
        ((doc_id, text, None, None) for doc_id, text in enumerate(texts)),
        colliding_cols,
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by ``doc_id``, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
