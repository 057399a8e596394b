"""Save and load models.

A model directory contains the Parquet tables ``saved_models``, ``model_features`` and ``model_nodes``, plus
``model_clusters`` if the model uses cluster-based imputation. Each trained model is saved as a registry version in
the layout that the scoring jobs read, so any version can be deployed.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from volute.operators.boosting import NODE_SCHEMA, PARAMS_SCHEMA, TreeParams
from volute.operators.cleaner import Cleaner, CleaningConfig
from volute.operators.clustering import CLUSTER_FILL_SCHEMA, ClusterFill
from volute.operators.lookups import collect_as_arrow, create_local_df
from volute.operators.model import FailureModel, FeatureWeights, Node
from volute.session import run_concurrently
from volute.sources.store import Table
from volute.sources.tables import load_table

# Row limit per model. Sixty full trees of depth ten have about 123,000 nodes.
MAX_MODEL_ROWS = 1_000_000

_MODEL_SCHEMA = f"saved_at timestamp_ntz, {PARAMS_SCHEMA}, fill_method string, max_null_pct double, horizon int"


def save_model(model: FailureModel, registry: Table, number: int | None = None) -> str:
    """Save the model as the next registry version and return its directory. No version is added if this raises."""
    tables = {
        "saved_models": (
            [(model.saved_at, *model.params, *model.cleaner.settings, model.horizon)],
            _MODEL_SCHEMA,
        ),
        "model_features": (
            map(FeatureWeights.as_record, model.features),
            FeatureWeights.schema(len(model.components)),
        ),
        "model_nodes": (model.nodes, NODE_SCHEMA),
    }
    if model.cleaner.settings.fill_method == "cluster":
        tables["model_clusters"] = (model.cleaner.clusters, CLUSTER_FILL_SCHEMA)

    def write_table(model_dir: str, name: str) -> None:
        records, schema = tables[name]
        df = create_local_df(
            registry.spark,
            ((model.model_id, *row) for row in records),
            f"model_id long, {schema}",
        )
        df.coalesce(1).write.parquet(f"{model_dir}/{name}.parquet")

    def write_all_tables(model_dir: str) -> None:
        run_concurrently(
            registry.spark, *(partial(write_table, model_dir, name) for name in tables)
        )

    return registry.commit(write_all_tables, number)


def load_models(spark: SparkSession, path: str) -> Iterator[FailureModel]:
    """Yield the models in a directory or in all versions of a registry, by descending ``saved_at`` and model ID.

    A model saved in multiple versions is loaded from the latest one.
    """
    version_dirs = list(Table(spark, path).commits().values())
    models_df = spark.read.parquet(
        *(f"{model_dir}/saved_models.parquet" for model_dir in version_dirs or [path])
    )
    version = F.regexp_extract(
        "_metadata.file_path", r".*/([^/]+)/saved_models\.parquet", 1
    )
    entries_df = models_df.select(
        F.struct(version.alias("version"), "*").alias("entry")
    )
    latest_df = (
        entries_df.groupBy("entry.model_id")
        .agg(F.max("entry").alias("entry"))
        .select("entry.*")
    )
    for entry in latest_df.orderBy(
        F.desc("saved_at"), F.desc("model_id")
    ).toLocalIterator():
        yield _load_model(
            spark, f"{path}/{entry.version}" if version_dirs else path, entry
        )


def _load_model(spark: SparkSession, model_dir: str, entry: Row) -> FailureModel:
    def load_records(table_name: str) -> list[dict]:
        model_df = load_table(spark, model_dir, table_name).filter(
            F.col("model_id") == entry.model_id
        )
        return collect_as_arrow(
            model_df, MAX_MODEL_ROWS, f"The {table_name} of model {entry.model_id}"
        ).to_pylist()

    def to_named_tuple(tuple_type: type, record: dict) -> tuple:
        return tuple_type(
            **{name: record[name] for name in tuple_type._fields if name in record}
        )

    metadata = entry.asDict()
    cleaning_config = to_named_tuple(CleaningConfig, metadata)
    clusters = (
        load_records("model_clusters")
        if cleaning_config.fill_method == "cluster"
        else ()
    )
    features, nodes = run_concurrently(
        spark,
        partial(load_records, "model_features"),
        partial(load_records, "model_nodes"),
    )
    return FailureModel(
        entry.model_id,
        entry.saved_at,
        to_named_tuple(TreeParams, metadata),
        sorted(map(FeatureWeights.from_record, features)),
        [to_named_tuple(Node, record) for record in nodes],
        Cleaner(
            cleaning_config,
            tuple(sorted(to_named_tuple(ClusterFill, record) for record in clusters)),
        ),
        metadata.get("horizon", 0),
    )


def load_latest_model(spark: SparkSession, path: str) -> FailureModel:
    """Return the model under ``path`` with the latest ``saved_at``."""
    for model in load_models(spark, path):
        return model
    raise ValueError(f"There is no saved model in {path}")
