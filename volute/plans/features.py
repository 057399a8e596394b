"""Jobs for feature engineering, scaling, dimensionality reduction and clustering."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import clustering
from volute.operators.columns import (
    drop_sparse_columns,
    missing_as_null,
    one_hot_encode,
    one_hot_encode_long,
)
from volute.operators.components import Components
from volute.operators.history import (
    READING_ID,
    clean_history,
    timed,
    deduplicate_readings,
)
from volute.operators.scaling import assign_main_fit
from volute.plans.inputs import load_scaled_rows
from volute.schema import COMPONENTS, all_sensor_exprs, feature_columns, sensor_columns
from volute.sources.folders import materialize, scratch_scope
from volute.sources.store import Output
from volute.sources.tables import load_table


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature table from the cleaned history: retained sensors, operating hours and a 0/1 failure label.

    Returns one unscaled row per timestamped reading, with dropped sensors as null. Writes ``features``, which omits
    those columns. The ID columns are included but are never used for training.
    """
    cleaned = clean_history(load_table(spark, data_dir, "sensor_readings"))
    features = cleaned.select(
        "reading_id", "pump_id", *feature_columns(cleaned), "label"
    )
    saved_features = Output(spark, output_dir).table("features").write(features)
    return saved_features.selectExpr(
        "reading_id",
        "pump_id",
        *all_sensor_exprs(saved_features),
        "operational_hr",
        "label"
    )


def status_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the machine status in long format, so the schema does not depend on the status values.

    Returns one row per reading and distinct status. ``column_no`` orders the statuses by code point. All indicators
    are 0 for a reading with a null status.
    """
    return one_hot_encode_long(
        load_table(spark, data_dir, "sensor_readings"), "machine_status", READING_ID
    )


def status_indicator_columns(
    spark: SparkSession, data_dir: str, categories: str | None = None
) -> DataFrame:
    """One-hot encode the machine status in wide format, with one 0/1 column per distinct status.

    Pass comma-separated ``categories`` to get a fixed schema, or if the data has more than 1,000 distinct statuses.
    """
    statuses = load_table(spark, data_dir, "sensor_readings").select(
        *READING_ID, "machine_status"
    )
    return one_hot_encode(
        statuses, "machine_status", categories.split(",") if categories else None
    ).distinct()


@scratch_scope()
def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the features so that none dominates distance calculations or PCA.

    Returns one row per timestamped reading. Values are z-scores based on the fleet-wide mean and population standard
    deviation; remaining nulls and constant features become 0. Writes ``vectors`` (one feature vector per reading) and
    ``scaling`` (each feature's vector position, mean and standard deviation).
    """
    output = Output(spark, output_dir)
    scaler, scaled = load_scaled_rows(spark, data_dir)
    output.table("scaling").write(scaler.table(spark).drop("fit_id"))
    unpacked = scaler.unpack(
        output.table("vectors").write(scaled.select("reading_id", "vector", "label"))
    )
    return unpacked.selectExpr(
        "reading_id", *all_sensor_exprs(unpacked), "operational_hr", "label"
    )


@scratch_scope()
def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by each principal component of the standardised features.

    Returns one row per component, largest first, with its sample variance, explained variance ratio and cumulative
    ratio.
    """
    scaler, scaled = load_scaled_rows(spark, data_dir)
    return Components.fit(scaled, scaler.features).variances(spark).drop("fit_id")


@scratch_scope()
def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature loadings of the top three principal components.

    Returns one row per component and feature. Each component has unit length, and its largest loading is positive.
    """
    scaler, scaled = load_scaled_rows(spark, data_dir)
    return Components.fit(scaled, scaler.features).loadings(spark).drop("fit_id")


def pca_project(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project each timestamped reading's standardised features onto the top three principal components.

    Writes the scaling parameters, centre and loadings to ``axes``, so new data can be projected into the same space.
    """
    scaler, scaled = load_scaled_rows(spark, data_dir)
    components = Components.fit(scaled, scaler.features)
    Output(spark, output_dir).table("axes").write(
        components.with_scaling(spark, scaler).drop("fit_id")
    )
    return components.project(scaled).select("reading_id", *COMPONENTS, "label")


def operating_mode_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = clustering.N_CLUSTERS
) -> DataFrame:
    """Cluster readings into operating modes with k-means on the standardised features, ignoring the label.

    Returns one row per timestamped reading, with its cluster, distance to the centroid and label. Cluster 1 is the
    largest.
    """
    _, scaled = load_scaled_rows(spark, data_dir)
    return clustering.assign_operating_modes(scaled, n_clusters).select(
        "reading_id", "cluster_no", "distance", "label"
    )


def cluster_impute(
    spark: SparkSession, data_dir: str, n_clusters: int = clustering.N_CLUSTERS
) -> DataFrame:
    """Impute each missing value with the sensor's mean in the reading's k-means cluster.

    Suitable for outages that are too long to forward-fill. Returns one row per timestamped reading, in the original
    units, with its cluster. Dropped sensors are null.
    """
    readings = timed(load_table(spark, data_dir, "sensor_readings"))
    sensors = sensor_columns(
        drop_sparse_columns(readings, sensor_columns(readings), READING_ID)
    )
    deduplicated = deduplicate_readings(
        missing_as_null(readings.select(*READING_ID, *sensors), sensors)
    )
    materialized = materialize(assign_main_fit(deduplicated))
    imputed = clustering.fill_from_clusters(
        materialized, clustering.fit_cluster_fills(materialized, n_clusters)
    )
    return imputed.selectExpr("reading_id", "cluster_no", *all_sensor_exprs(imputed))
