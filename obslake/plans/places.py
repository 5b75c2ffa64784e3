"""Relationships between cities: spatial neighbours and entity resolution of city ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lower,
    timestamp_seconds,
)

from obslake.functions.instants import DAY, HOUR, hour_of_day, period_number
from obslake.functions.numbers import bit_mask
from obslake.operators.components import with_component_aggregates
from obslake.operators.joins import lookup_join
from obslake.operators.neighbour_medians import compute_hourly_neighbour_medians
from obslake.operators.proximity import find_hourly_clusters
from obslake.operators.tiles import SearchRadius, to_points
from obslake.sources.scratch import materialize

NEIGHBOUR_RADIUS_KM = 50

# Weather conditions that count as precipitation.
WET_CONDITIONS = ("Drizzle", "Rain", "Snow", "Storm")


def compare_with_neighbours(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 3,
    tolerance_celsius: float = 8,
) -> DataFrame:
    """Compare each city's hourly mean temperature with its neighbours' median and flag outliers."""
    hourly_temps = (
        readings.where(col("temp_celsius").isNotNull())
        .groupBy(
            col("city_id").alias("id"),
            period_number("reading_timestamp", HOUR).alias("hour"),
        )
        .agg(avg("temp_celsius").alias("value"))
    )
    medians = compute_hourly_neighbour_medians(
        materialize(to_points(cities, "city_id")), hourly_temps, SearchRadius(radius_km)
    )
    return medians.where(col("neighbours") >= min_neighbours).select(
        col("id").alias("city_id"),
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        col("value").alias("hourly_temp_c"),
        "neighbours",
        col("median").alias("neighbour_median_c"),
        (F.round(F.abs(col("value") - col("median")), 6) > tolerance_celsius).alias(
            "is_suspect"
        ),
    )


def find_precipitation_areas(
    readings: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Assign cities with precipitation to hourly areas: connected components of neighbours within `radius_km`."""
    precipitation_hours = (
        readings.where(col("weather_condition").isin(*WET_CONDITIONS))
        .groupBy(
            col("city_id").alias("id"),
            period_number("reading_timestamp", DAY).alias("day"),
        )
        .agg(bit_or(bit_mask(hour_of_day("reading_timestamp"))).alias("hours"))
    )
    # Most areas fit in one tile. Only cities shared by several local clusters produce edges between clusters.
    members = materialize(
        find_hourly_clusters(
            materialize(to_points(cities, "city_id")),
            precipitation_hours,
            SearchRadius(radius_km),
        )
        .groupBy("hour", "id")
        .agg(F.min("cluster").alias("node"), collect_set("cluster").alias("clusters"))
    )
    edges = members.select("hour", "node", explode("clusters").alias("other"))
    areas = with_component_aggregates(
        members.drop("clusters"),
        edges,
        "id",
        by=["hour"],
        area_id=F.min("id"),
        area_cities=count("*"),
    )
    hour_start = timestamp_seconds(col("hour") * HOUR).alias("hour_start")
    return areas.select(
        hour_start, col("id").alias("city_id"), "area_id", "area_cities"
    )


def find_identity_groups(observations: DataFrame) -> DataFrame:
    """Assign each city id to a group of ids linked, directly or transitively, by shared requested location names.

    The ids for a name are linked to its minimum id rather than pairwise, so there is one edge per name and id.
    """
    name_ids = (
        observations.where(col("id").isNotNull())
        .select("location_name", "id")
        .distinct()
    )
    name_ids = materialize(
        name_ids.select(
            lower("location_name").alias("name"), col("id").alias("node")
        ).distinct()
    )
    min_ids = name_ids.groupBy("name").agg(F.min("node").alias("other"))
    edges = lookup_join(name_ids, min_ids, ["name"], spread_by=["node"])
    # Count each name only at its minimum id to avoid double counting.
    cities = edges.groupBy("node").agg(
        count_if(col("node") == col("other")).alias("names")
    )
    return with_component_aggregates(
        cities.withColumn("city_id", col("node")),
        edges,
        "city_id",
        group_id=F.min("city_id"),
        group_cities=count("*"),
        group_names=F.sum("names"),
    )
