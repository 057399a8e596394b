"""K-means clustering of readings, used to identify operating modes and to impute missing values."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.sql import pushdown_barrier, exprs, number, quoted
from volute.operators.lookups import attach, create_local_df
from volute.operators.scaling import MAIN_FIT, Scaler
from volute.operators.task_sizes import in_bounded_tasks
from volute.schema import SEED, sensor_columns

N_CLUSTERS = 5
MAX_ITERATIONS = 100
# k-means converges once no centroid moves more than this many standard deviations.
TOLERANCE = 0.02
# k-means caches each task's points as one block, several times their stored size, and reads it in every iteration.
TASK_POINTS = 250_000

CLUSTER_FILL_SCHEMA = (
    "cluster_no int, sensor string, centre double, scale double, fill double"
)


def _fit_k_means(df: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    k_means = KMeans(
        featuresCol="_point",
        predictionCol="cluster",
        k=n_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    with in_bounded_tasks(df.select("vector"), TASK_POINTS) as vectors:
        points = vectors.select(array_to_vector("vector").alias("_point"))
        model = k_means.fit(points)
        if len(model.clusterCenters()) < n_clusters and model.summary.trainingCost > 0:
            # Extreme outliers can dominate the sampling of initial centroids, so retry with more init steps.
            model = k_means.setInitSteps(2 * n_clusters).fit(points)
    return model


def assign_clusters(
    df: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add the k-means ``cluster`` of each row's standardised ``vector``."""
    if df.filter("size(vector) > 0").isEmpty():
        return df.withColumn("cluster", F.lit(0))
    points = df.withColumn("_point", array_to_vector("vector"))
    return _fit_k_means(df, n_clusters, seed).transform(points).drop("_point")


def assign_operating_modes(
    scaled_df: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add ``cluster_no`` and the Euclidean ``distance`` to the cluster's mean.

    Clusters are numbered from 1 by descending size, with ties broken by the lowest ``reading_id``.
    """
    clustered_df = assign_clusters(scaled_df, n_clusters, seed)
    clusters = (
        clustered_df.selectExpr(
            "cluster", "reading_id", "posexplode(vector) AS (place, value)"
        )
        .groupBy("cluster", "place")
        .agg(
            *exprs("count(*) AS n", "min(reading_id) AS first_id", "avg(value) AS mean")
        )
        .groupBy("cluster", "n", "first_id")
        .agg(F.expr("sort_array(collect_list(struct(place, mean))).mean AS centre"))
        .collect()
    )
    ranked_clusters = sorted(
        clusters, key=lambda cluster: (-cluster.n, cluster.first_id)
    )
    modes = create_local_df(
        scaled_df.sparkSession,
        (
            (cluster.cluster, cluster_no, cluster.centre)
            for cluster_no, cluster in enumerate(ranked_clusters, start=1)
        ),
        "cluster int, cluster_no int, centre array<double>",
    )
    distance = "sqrt(aggregate(zip_with(vector, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, part) -> sum + part))"
    return (
        attach(clustered_df, modes, ["cluster"])
        .withColumn("distance", F.expr(distance))
        .drop("cluster", "centre")
    )


class ClusterFill(NamedTuple):
    """Imputation parameters for one sensor in one cluster: centroid value, distance scale factor and fill value."""

    cluster_no: int
    sensor: str
    centre: float
    scale: float
    fill: float


def fit_cluster_fills(
    readings: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> tuple[ClusterFill, ...]:
    """Cluster a single fit's deduplicated readings and compute a fill value per cluster and sensor.

    The fill value is the sensor's cluster mean, or its global mean if the cluster has no values for it. Clusters are
    numbered from 1. Cluster 0 holds the global means, which replace missing values when computing distances.
    """
    sensors = sensor_columns(readings)
    scaler = Scaler.fit(readings, sensors)
    if not scaler.statistics:
        return ()
    means, stddevs = scaler.statistics[MAIN_FIT].tolist()
    centroids = [
        [0.0] * len(sensors),
        *_fit_k_means(scaler.transform(readings), n_clusters, seed).clusterCenters(),
    ]
    clusters = [
        ClusterFill(
            cluster_no,
            sensor,
            mean + stddev * float(z),
            1 / stddev if stddev else 0.0,
            mean,
        )
        for cluster_no, centroid in enumerate(centroids)
        for sensor, mean, stddev, z in zip(sensors, means, stddevs, centroid)
    ]
    by_cluster = _with_nearest_cluster(readings, clusters).groupBy("cluster_no")
    means_df = by_cluster.agg(*(F.avg(sensor).alias(sensor) for sensor in sensors))
    cluster_means = {
        (row.cluster_no, s): row[s]
        for row in means_df.collect()
        for s in sensors
        if row[s] is not None
    }
    return tuple(
        sorted(
            entry._replace(
                fill=cluster_means.get((entry.cluster_no, entry.sensor), entry.fill)
            )
            for entry in clusters
        )
    )


def _with_nearest_cluster(
    readings: DataFrame, clusters: Sequence[ClusterFill]
) -> DataFrame:
    global_means, *centroids = [
        list(group)
        for _, group in groupby(sorted(clusters), lambda entry: entry.cluster_no)
    ] or [[]]
    values = [
        f"coalesce({quoted(entry.sensor)}, {number(entry.centre)})"
        for entry in global_means
    ]
    df = readings.selectExpr("*", "1 AS cluster_no", "double('inf') AS _least")
    for centroid in centroids:
        diffs = (
            f"({value} - {number(entry.centre)}) * {number(entry.scale)}"
            for value, entry in zip(values, centroid)
        )
        df = df.selectExpr(
            "*",
            pushdown_barrier(
                {"_square": " + ".join(f"pow({diff}, 2)" for diff in diffs)}
            ),
        )
        nearest_expr = (
            f"if(_square < _least, {centroid[0].cluster_no}, cluster_no) AS cluster_no"
        )
        df = df.selectExpr(
            "* EXCEPT (cluster_no, _least, _square)",
            nearest_expr,
            "least(_least, _square) AS _least",
        )
    return df.drop("_least")


def fill_from_clusters(
    readings: DataFrame, clusters: Sequence[ClusterFill]
) -> DataFrame:
    """Add the nearest ``cluster_no`` and impute null sensor values from that cluster, without refitting."""
    fill_values = defaultdict(list)
    for entry in sorted(clusters):
        fill_values[entry.sensor].append(entry.fill)
    imputed_cols = {
        sensor: F.coalesce(sensor, F.lit(values)[F.col("cluster_no")])
        for sensor, values in fill_values.items()
    }
    return _with_nearest_cluster(readings, clusters).withColumns(imputed_cols)
