"""Lookup tables with one row per key, such as file headers or fitted statistics, and skew-aware joins against them.

Lookup tables are usually small, but this is never assumed: each is measured in bytes before it is collected to the
driver or broadcast.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from volute.functions.sql import quoted
from volute.sources.folders import materialize

LOCAL_BYTES = 1 << 20
BROADCAST_BYTES = 16 << 20
MAX_REPORT_ROWS = 100_000
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 20_000

# The default JSON timestamp format loses microsecond precision.
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples that Spark can read without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    columns = list(zip(*records)) or [()] * len(spark_schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema)), spark_schema
    )


def collect_as_arrow(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect rows to the driver as an Arrow table, or raise ``ValueError`` if there are more than ``limit``."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"{description} take over {limit} rows, too many to hold in memory"
        )
    return table


def collect_to_local_df(report: DataFrame, limit: int = MAX_REPORT_ROWS) -> DataFrame:
    """Eagerly collect a small report into a local DataFrame, so that it no longer depends on its source tables."""
    return report.sparkSession.createDataFrame(
        collect_as_arrow(report, limit, "The results"), report.schema
    )


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build SQL for a value's in-memory size in bytes, which its compressed size on disk would understate."""
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (_sum, _item) -> _sum + {_value_size_sql('_item', kind.elementType)}), 8L)"
    return (
        f"8L + coalesce(octet_length({value}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8L"
    )


def _row_size_sql(rows: DataFrame) -> str:
    size_exprs = [
        _value_size_sql(quoted(field.name), field.dataType) for field in rows.schema
    ]
    return " + ".join(
        [
            f"{16 + 8 * size_exprs.count('8L')}L",
            *(expr for expr in size_exprs if expr != "8L"),
        ]
    )


def get_table_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and byte size of a materialized or local DataFrame. A local one needs no Spark job."""
    row_sizes = rows.selectExpr(f"{_row_size_sql(rows)} AS width")
    if rows.isLocal():
        sizes = [row.width for row in row_sizes.collect()]
        return len(sizes), sum(sizes)
    return tuple(row_sizes.selectExpr("count(*)", "coalesce(sum(width), 0)").first())


def count_rows(rows: DataFrame) -> int:
    """Count rows like ``DataFrame.count``, but without a Spark job if the DataFrame is local."""
    return get_table_size(rows.select())[0]


def materialize_with_size(facts: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and return it with its in-memory size in bytes, measured in the same pass."""
    observation = Observation()
    materialized = materialize(
        facts.observe(observation, F.expr(f"sum({_row_size_sql(facts)}) AS n_bytes"))
    )
    return materialized, observation.get.get("n_bytes") or 0


def materialize_for_reuse(facts: DataFrame) -> DataFrame:
    """Materialize a table for repeated use, returning a local DataFrame if it fits in ``LOCAL_BYTES``."""
    materialized, n_bytes = materialize_with_size(facts)
    return (
        facts.sparkSession.createDataFrame(materialized.toArrow(), materialized.schema)
        if n_bytes <= LOCAL_BYTES
        else materialized
    )


def prepare_join_side(facts: DataFrame) -> DataFrame:
    """Materialize a table for joins, with a broadcast hint if it fits in ``BROADCAST_BYTES``.

    A larger one is shuffled straight from storage, which lets adaptive execution split the other side's hot keys.
    """
    materialized, n_bytes = materialize_with_size(facts)
    return (
        F.broadcast(materialized)
        if n_bytes <= BROADCAST_BYTES
        else materialized.hint("merge")
    )


def attach(
    rows: DataFrame, facts: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the lookup table ``facts``, which has one row per join key, to ``rows``; ``how`` is ``inner`` or ``left``.

    A single-row lookup is inlined as literals in inner or keyless joins; otherwise it is broadcast if small enough.
    Larger lookups use a sort-merge join, with each hot key salted in proportion to its row count.
    """
    if not on:
        return _join_as_literals(rows, facts, on)
    n_lookup_rows, n_bytes = get_table_size(facts)
    if n_lookup_rows == 1 and how == "inner":
        return _join_as_literals(rows, facts, on)
    return _join_by_size(rows, facts, n_bytes, on, how)


def materialize_and_join(
    rows: DataFrame, facts: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``attach``, first materializing the lookup table and measuring its size in one pass."""
    return _join_by_size(rows, *materialize_with_size(facts), on, how)


def _join_by_size(
    rows: DataFrame, facts: DataFrame, n_bytes: int, on: Sequence[str], how: str
) -> DataFrame:
    if n_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(facts), list(on), how)
    return _salted_join(rows, facts, list(on), how)


def _join_as_literals(
    rows: DataFrame, facts: DataFrame, on: Sequence[str]
) -> DataFrame:
    json_row = facts.select(F.to_json(F.struct("*"), _EXACT_JSON)).first()
    literal_struct = F.from_json(
        F.lit(json_row[0] if json_row else "{}"), facts.schema, _EXACT_JSON
    )
    return (
        rows.withColumn("_facts", literal_struct)
        .where(
            " AND ".join(f"{quoted(key)} = _facts.{quoted(key)}" for key in on)
            or "true"
        )
        .selectExpr(
            "* EXCEPT (_facts)",
            *(f"_facts.{quoted(name)}" for name in facts.columns if name not in on),
        )
    )


def _salted_join(
    rows: DataFrame, facts: DataFrame, on: list[str], how: str
) -> DataFrame:
    salt_counts = (
        rows.groupBy(*on)
        .agg(F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _salts"))
        .where("_salts > 1")
    )
    # Only the most frequent keys are salted. Keys beyond the limit are still joined in full, without salting.
    hot_keys = F.broadcast(
        materialize_for_reuse(
            salt_counts.orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS)
        )
    )
    # Salting by input partition also spreads identical rows across tasks, and gives a retried task the same salts.
    salt = F.expr("pmod(spark_partition_id(), coalesce(_salts, 1))")
    salted = rows.join(hot_keys, on, "left").withColumn("_salt", salt)
    replicated_lookup = facts.join(hot_keys, on, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated_lookup.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )
