"""Cluster supervisor-weeks by their indicator score profiles using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    element_at,
    expr,
    sqrt,
)

from crewscore.folders import checkpoint
from crewscore.model.policy import INDICATORS
from crewscore.model.schemas import ROSTER_KEY

PROFILE_COLUMNS = tuple(f"{name}_ach" for name in INDICATORS)

Centroids = Sequence[Sequence[float]]


def cluster_profiles(
    history: DataFrame, centroids_path: str, k: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each scored row a ``cluster_no`` and compute its ``distance`` to the cluster centroid.

    Centroids are written to ``centroids_path``. No cluster is empty if there are at least ``k`` distinct profiles.
    """
    scored_df = checkpoint(
        history.filter("ach_total IS NOT NULL").select(
            *ROSTER_KEY, "ach_total", *PROFILE_COLUMNS
        )
    )
    centroids = _fit_kmeans(scored_df, k, seed)
    while True:
        assigned_df = scored_df.withColumn("cluster_no", _nearest_cluster(centroids))
        means_df = assigned_df.groupBy("cluster_no").agg(
            *(avg(name).alias(name) for name in PROFILE_COLUMNS)
        )
        cluster_means = {row.cluster_no: row[1:] for row in means_df.collect()}
        active_centroids = [
            centroids[cluster_no - 1] for cluster_no in sorted(cluster_means)
        ]
        outlier = (
            _find_farthest_profile(scored_df, active_centroids)
            if 0 < len(active_centroids) < k
            else None
        )
        if outlier is None:
            break
        centroids = [*active_centroids, outlier]
    means_df.write.parquet(centroids_path)
    final_centroids = [
        cluster_means.get(cluster_no, centroid)
        for cluster_no, centroid in enumerate(centroids, start=1)
    ]
    distance = sqrt(element_at(_squared_distances(final_centroids), col("cluster_no")))
    return assigned_df.select(
        *ROSTER_KEY, "ach_total", "cluster_no", distance.alias("distance")
    )


def _fit_kmeans(df: DataFrame, k: int, seed: int) -> Centroids:
    if df.isEmpty():
        return [[0.0] * len(PROFILE_COLUMNS)]
    features_df = VectorAssembler(
        inputCols=list(PROFILE_COLUMNS), outputCol="features"
    ).transform(df)
    return KMeans(k=k, seed=seed, maxIter=50, tol=0.1).fit(features_df).clusterCenters()


def _squared_distances(centroids: Centroids) -> Column:
    exprs = (
        " + ".join(
            f"pow({name} - {float(coord)!r}D, 2)"
            for name, coord in zip(PROFILE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(exprs)})")


def _nearest_cluster(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _find_farthest_profile(
    df: DataFrame, centroids: Centroids
) -> Sequence[float] | None:
    """Return the profile farthest from its nearest centroid, or None if every profile equals a centroid."""
    min_sq_dist = array_min(_squared_distances(centroids))
    return (
        df.filter(min_sq_dist > 0)
        .orderBy(min_sq_dist.desc(), *PROFILE_COLUMNS)
        .select(*PROFILE_COLUMNS)
        .first()
    )
