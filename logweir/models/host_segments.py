"""Segment hosts by behaviour using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.http import is_error, is_page
from logweir.session import run_concurrently
from logweir.storage.scratch import ScratchTable, materialize

FEATURES = ("log_requests", "log_resources", "error_share", "page_share")

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.005


def host_features(records: DataFrame) -> DataFrame:
    """Compute each host's log-scaled request and distinct resource counts, and its error and page shares."""
    return records.groupBy("host").agg(
        F.log(F.count("*")).alias("log_requests"),
        F.log(F.count_distinct("resource_path")).alias("log_resources"),
        (F.count_if(is_error()) / F.count("*")).alias("error_share"),
        (F.count_if(is_page()) / F.count("*")).alias("page_share"),
    )


def segment_hosts(records: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each host with its features and ``segment``, numbered in ascending order of request volume.

    Each feature is divided by its standard deviation across hosts. Constant features are ignored.
    """
    hosts = materialize(host_features(records))
    stddevs = hosts.agg(
        *(F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev]
    if not scaled:
        return hosts.withColumn("segment", F.lit(0))
    # Most hosts make few requests and have identical features, so cluster duplicates as one weighted point.
    with ScratchTable(hosts.groupBy(F.array(*scaled).alias("point")).count()) as points:
        centroids = _fit_centroids(points, num_segments)
    return hosts.withColumn("segment", _nearest_centroid(scaled, centroids))


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    sample = points.limit(num_clusters + 1).collect()
    if len(sample) <= num_clusters:
        return sorted(row.point for row in sample)
    vectors = points.select(array_to_vector("point").alias("features"), "count")
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    fit_jobs = (partial(kmeans.fit, vectors, {kmeans.seed: seed}) for seed in _SEEDS)
    models = run_concurrently(points.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((value - mean) ** 2 for value, mean in zip(point, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
