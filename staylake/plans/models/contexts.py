"""Clustering of listings by the attractions within walking distance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.geo import squared_norm
from staylake.operators.checkpoints import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from staylake.operators.joins import skew_aware_join
from staylake.plans.attractions.personas import PERSONAS, tag_personas
from staylake.plans.lake import Lake
from staylake.session import resolve_output_dir
from staylake.sources.reports import write_report

NUM_CLUSTERS = 5
MAX_ITERATIONS = 50
TOLERANCE = 1e-3
SEED = 7

PLACE_KINDS = list(PERSONAS)


def cluster_contexts(
    place_counts: DataFrame, clusters: int = NUM_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Cluster listings with k-means on their log-transformed counts of nearby places.

    Returns each listing's ``cluster`` and ``squared_distance`` to its centroid, and each cluster's
    ``size`` and ``mean``. The model is fitted on the distinct vectors, weighted by listing count.
    """
    place_counts = materialize(place_counts.select("listing_id", *PLACE_KINDS))
    vectors, num_vectors = materialize_and_count(
        place_counts.groupBy(*PLACE_KINDS).agg(F.count("*").alias("listings"))
    )
    assignments = _assign_clusters(vectors, min(clusters, num_vectors))
    labelled = skew_aware_join(
        place_counts, _with_squared_distance(assignments), PLACE_KINDS
    )
    return labelled.select(
        "listing_id", "cluster", "squared_distance"
    ), _compute_centroids(assignments)


def attraction_context_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster listings by nearby attractions, as a basis for traveller profiles."""
    lake = Lake(spark, data_dir)
    place_counts = tag_personas(lake.latest_listings(), lake.located_places())
    labelled, centroids = cluster_contexts(place_counts, clusters)
    write_report(centroids, resolve_output_dir(spark, output_dir), "context_clusters")
    return labelled


def _assign_clusters(vectors: DataFrame, clusters: int) -> DataFrame:
    if clusters < 2:
        return vectors.withColumn("cluster", F.lit(0))
    features = vectors.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, PLACE_KINDS)))
    )
    model = KMeans(
        k=clusters,
        weightCol="listings",
        predictionCol="cluster",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=SEED,
    ).fit(features)
    assignments, nonempty_clusters = materialize_and_measure(
        model.transform(features).drop("features"), F.collect_set("cluster")
    )

    # K-means can leave clusters empty. Fill each one with the vector farthest from its centroid.
    for empty_cluster in sorted(set(range(clusters)) - set(nonempty_clusters)):
        by_distance = _with_squared_distance(assignments).orderBy(
            F.desc("squared_distance"), *PLACE_KINDS
        )
        is_farthest = F.array(*PLACE_KINDS) == F.lit(
            list(by_distance.select(*PLACE_KINDS).first())
        )
        cluster = F.when(is_farthest, empty_cluster).otherwise(F.col("cluster"))
        assignments = assignments.withColumn("cluster", cluster)
    return assignments


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    size = F.sum("listings")
    centroid = F.array(
        *(F.sum(F.log1p(kind) * F.col("listings")) / size for kind in PLACE_KINDS)
    )
    return assignments.groupBy("cluster").agg(
        size.alias("size"), centroid.alias("mean")
    )


def _with_squared_distance(assignments: DataFrame) -> DataFrame:
    offsets = [
        F.log1p(kind) - F.col("mean")[index] for index, kind in enumerate(PLACE_KINDS)
    ]
    centroids = F.broadcast(_compute_centroids(assignments))
    return assignments.join(centroids, "cluster").select(
        *PLACE_KINDS, "cluster", squared_norm(offsets).alias("squared_distance")
    )
