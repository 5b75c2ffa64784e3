"""Cluster cities into climate types by mean temperature, humidity and wind speed."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from obslake.functions.numbers import finite_or_null
from obslake.sources.scratch import materialize_with_metric

_FEATURES = {
    "avg_temp_c": "temp_celsius",
    "avg_humidity_pct": "humidity_pct",
    "avg_wind_speed": "wind_speed_m_s",
}
_POINTS_PER_TASK = 200_000
# Floating-point sums vary in their last digits between runs; rounding to this precision keeps results reproducible.
_DECIMALS = 9


def cluster_climates(
    readings: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each city a `cluster` using k-means on its standardised feature means.

    Cities missing any of the three means are dropped. Clusters are numbered in order of their minimum city_id and
    are never empty, so there are fewer than `num_clusters` only if there are fewer distinct points.
    """
    means = [
        avg(finite_or_null(measure)).alias(name) for name, measure in _FEATURES.items()
    ]
    cities, city_count = materialize_with_metric(
        readings.groupBy("city_id").agg(*means).dropna(), count("*")
    )
    if not city_count:
        return cities.withColumn("cluster", lit(1))
    cities = cities.withColumn("point", _standardise_features(cities))

    centres = _fit_centres(cities, city_count, num_clusters, seed)
    while True:
        assigned = cities.select("*", _nearest_centre(centres).alias("nearest"))
        cluster_stats = assigned.groupBy("nearest.centre").agg(
            F.min("city_id").alias("least_id"),
            F.max(struct("nearest.distance", "point")).alias("farthest"),
        )
        cluster_stats = sorted(cluster_stats.collect(), key=lambda row: row.least_id)
        farthest = max(row.farthest for row in cluster_stats)
        if len(cluster_stats) == num_clusters or farthest.distance < 10 ** (
            -2 * _DECIMALS - 2
        ):
            break
        # k-means can produce an empty cluster. Reseed it with the point farthest from its assigned centre.
        centres = [centres[row.centre] for row in cluster_stats] + [farthest.point]

    cluster_id = array_position(
        lit([row.centre for row in cluster_stats]), col("nearest.centre")
    )
    return assigned.select(
        "city_id", *_FEATURES, cluster_id.cast("int").alias("cluster")
    )


def _fit_centres(
    cities: DataFrame, city_count: int, num_clusters: int, seed: int
) -> list[list[float]]:
    # k-means initialisation depends on row order, so partition and sort the points deterministically.
    points = (
        cities.groupBy("point")
        .count()
        .repartition(math.ceil(city_count / _POINTS_PER_TASK), "point")
    )
    points, distinct_count = materialize_with_metric(
        points.sortWithinPartitions("point"), count("*")
    )
    if distinct_count <= num_clusters:
        return [row.point for row in points.collect()]
    # Spark's k-means fails with fewer than k initial centres. When outliers dominate, each init step finds only one.
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        weightCol="count",
    )
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    return [centre.tolist() for centre in model.clusterCenters()]


def _standardise_features(cities: DataFrame) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = cities.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    scaled = [
        (
            F.round((col(name) - mean) / stddev, _DECIMALS)
            if stddev > 10**-_DECIMALS
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    ]
    return array(*scaled)


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its index (`centre`)."""
    candidates = [
        struct(
            sum(
                (col("point")[axis] - value) ** 2 for axis, value in enumerate(centre)
            ).alias("distance"),
            lit(index).alias("centre"),
        )
        for index, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))
