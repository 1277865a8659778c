"""Clustering of supply points by their average daily yield profile.

This is k-means with two guarantees that Spark's implementation lacks: no cluster ends up empty,
and the result does not depend on how the input is partitioned.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from heliolake import settled
from heliolake.functions import utc
from heliolake.functions.literals import typed_literal
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_table

Centroids = list[list[float]]

_HOURS = range(24)
# Stop iterating once at most this fraction of the regions would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002


def build_daily_profiles(periods: DataFrame) -> DataFrame:
    """Compute the mean yield by hour of day for each supply point with data for all 24 hours."""
    # Round to 12 decimals to remove floating-point noise that depends on summation order.
    hourly_yields = sort_array(
        collect_list(struct("hour", F.round("yield", 12).alias("yield")))
    )
    return (
        settled.with_yield(settled.get_supply_point_output(periods))
        .groupBy("region_id", utc.slot_of_day("time", utc.HOUR).alias("hour"))
        .agg(F.count("*").alias("periods"), avg("yield").alias("yield"))
        .groupBy("region_id")
        .agg(F.sum("periods").alias("periods"), hourly_yields["yield"].alias("profile"))
        .filter(size("profile") == len(_HOURS))
    )


def cluster_profiles(profiles: DataFrame, count: int) -> DataFrame:
    """Assign profiles to ``count`` clusters, capped at the number of distinct profiles.

    Adds ``cluster``, numbered from 1 by minimum region ID, and the ``distance`` to its centroid.
    """
    profiles = materialize(profiles)
    seeds = profiles.groupBy("profile").agg(F.min(xxhash64("region_id")).alias("lot"))
    centroids = [seed.profile for seed in seeds.orderBy("lot").take(count)]
    clusters = _summarise_clusters(profiles, centroids, centroids)
    while True:
        next_centroids = _update_centroids(clusters, len(centroids))
        next_clusters = _summarise_clusters(profiles, next_centroids, centroids)
        num_reassigned = sum(cluster.arrivals for cluster in next_clusters)
        num_regions = sum(cluster.regions for cluster in next_clusters)
        if (
            len(clusters) == len(centroids)
            and num_reassigned <= _CONVERGENCE_TOLERANCE * num_regions
        ):
            break
        centroids, clusters = next_centroids, next_clusters

    min_region_ids = sorted(cluster.lowest for cluster in clusters)
    labels = [
        {"number": min_region_ids.index(cluster.lowest) + 1, "mean": cluster.mean}
        for cluster in clusters
    ]
    assignment = typed_literal(labels, "array<struct<number int, mean array<double>>>")[
        _nearest_centroid(centroids).index
    ]
    return profiles.withColumn("own", assignment).select(
        *profiles.columns,
        col("own.number").alias("cluster"),
        sqrt(_squared_distance(col("own.mean"))).alias("distance"),
    )


def region_profile_clusters(
    spark: SparkSession, data_dir: str, count: int = 4
) -> DataFrame:
    """Cluster regions with similar daily output profiles so that they can share a model."""
    profiles = build_daily_profiles(read_table(spark, data_dir, "generation_periods"))
    return cluster_profiles(profiles, count).drop("profile")


def _summarise_clusters(
    profiles: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Collect one row of summary statistics per non-empty cluster, ordered by centroid index."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    clusters = (
        profiles.withColumns(
            {
                "now": _nearest_centroid(centroids),
                "was": _nearest_centroid(prev_centroids),
            }
        )
        .groupBy(col("now.index").alias("place"))
        .agg(
            F.count("*").alias("regions"),
            expr("count_if(now.index != was.index) AS arrivals"),
            F.min("region_id").alias("lowest"),
            expr(f"array({means_sql}) AS mean"),
            expr("max(struct(now.gap, region_id, profile)) AS outlier"),
        )
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.place)


def _update_centroids(clusters: list[Row], count: int) -> Centroids:
    """Return the cluster means, reseeding empty clusters at the profile farthest from its centroid."""
    means = [cluster.mean for cluster in clusters]
    if len(means) == count:
        return means
    farthest = max(cluster.outlier for cluster in clusters)
    return means + [farthest.profile] * (count - len(means))


def _nearest_centroid(centroids: Centroids) -> Column:
    def distance_with_index(centroid: Column, index: Column) -> Column:
        return struct(_squared_distance(centroid).alias("gap"), index.alias("index"))

    return array_min(
        transform(typed_literal(centroids, "array<array<double>>"), distance_with_index)
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
