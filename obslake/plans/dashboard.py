"""Dashboard queries on the warehouse. `readings` and `cities` are the fact and dimension tables, or equivalents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    desc,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    when,
)

from obslake.functions.instants import format_iso_timestamp
from obslake.operators.joins import lookup_join, prefilter_by_keys
from obslake.operators.numbering import number_computed_rows
from obslake.operators.picking import top_n, top_n_per_key
from obslake.schemas import MEASURES
from obslake.session import get_shuffle_partitions
from obslake.sources.scratch import materialize_with_metric
from obslake.sources.warehouse import Warehouse, latest

# Default and maximum number of rows in a response.
DEFAULT_READINGS, MAX_READINGS = 25, 500
DEFAULT_POINTS, MAX_POINTS = 2_000, 10_000

_OBSERVATION_COLUMNS = [*MEASURES, "weather_condition", "weather_description"]
_DISPLAY_COLUMNS = ["reading_timestamp", "city_name", "country", *_OBSERVATION_COLUMNS]
_CHART_COLUMNS = ["temp_celsius", "feels_like_celsius", "humidity_pct"]


def newest_first() -> list[Column]:
    return [desc("reading_timestamp"), asc("city_id")]


def rank_by_city_name(metrics: DataFrame) -> DataFrame:
    """Add `position`, ranking the metrics by city name and then country, in code point order with nulls last."""
    order_by = [isnull("city_name"), "city_name", isnull("country"), "country"]
    return number_computed_rows(metrics, order_by, "position")


def newest_readings(
    readings: DataFrame,
    cities: DataFrame,
    limit: int = DEFAULT_READINGS,
    city_id: int | None = None,
) -> DataFrame:
    """Return the latest readings for one city, or across all cities, with their `position`."""
    _check_limit(limit, MAX_READINGS)
    if city_id is not None:
        readings = readings.where(col("city_id") == city_id)
    latest_readings = top_n(
        readings.select("city_id", "reading_timestamp", *_OBSERVATION_COLUMNS),
        newest_first(),
        limit,
    )
    return (
        cities.join(broadcast(latest_readings), "city_id")
        .select("position", *_DISPLAY_COLUMNS)
        .orderBy("position")
        .limit(limit)
    )


def answer_reading_requests(
    requests: DataFrame, readings: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return (request_id, status, readings) per request, newest reading first. Batch version of `newest_readings`.

    An out-of-range limit gets status 422 and no readings. Results are computed once per distinct city, up to the
    largest limit requested for it, and then truncated to each request's limit.
    """
    limit = coalesce("row_limit", lit(DEFAULT_READINGS))
    is_valid_limit = limit.between(1, MAX_READINGS)
    requests = requests.select(
        "request_id",
        "city_id",
        when(is_valid_limit, limit).otherwise(0).alias("wanted"),
    )
    readings = readings.select("city_id", "reading_timestamp", *_OBSERVATION_COLUMNS)

    city_limits = (
        requests.where("wanted > 0")
        .groupBy("city_id")
        .agg(F.max("wanted").alias("wanted"))
    )
    city_limits, max_limit = materialize_with_metric(
        city_limits.where("city_id IS NOT NULL"), F.max("wanted")
    )
    candidates = prefilter_by_keys(readings, city_limits.select("city_id"))
    latest_by_city = top_n_per_key(
        candidates, ["city_id"], newest_first(), max(max_limit, 1)
    ).join(city_limits, "city_id")
    latest_by_city = (
        latest_by_city.where("position <= wanted")
        .drop("wanted")
        .withColumn("scope", col("city_id").cast("string"))
    )
    latest_overall = top_n(readings, newest_first(), MAX_READINGS).withColumn(
        "scope", lit("all")
    )
    enriched = latest_by_city.unionByName(latest_overall).join(
        cities.select("city_id", "city_name", "country"), "city_id"
    )
    responses = enriched.groupBy("scope").agg(
        sort_array(collect_list(struct("position", *_DISPLAY_COLUMNS))).alias("newest")
    )

    scoped_requests = requests.withColumn(
        "scope", coalesce(col("city_id").cast("string"), lit("all"))
    )
    return lookup_join(
        scoped_requests, responses, ["scope"], spread_by=["request_id"], how="left"
    ).select(
        "request_id",
        when(col("wanted") > 0, 200).otherwise(422).alias("status"),
        coalesce(F.slice("newest", 1, "wanted"), array()).alias("readings"),
    )


def get_oldest_readings(
    readings: DataFrame, cities: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` readings by timestamp, current city name (nulls last) and city id, with their `position`.

    City names only break ties, so the cutoff timestamp is computed first and only readings up to it are joined to `cities`.
    """
    timestamp = col("reading_timestamp")
    cutoff = (
        readings.select(timestamp)
        .orderBy(timestamp)
        .limit(limit)
        .agg(F.max(timestamp))
        .scalar()
    )
    candidates = readings.drop("city_name", "country").where(timestamp <= cutoff)
    enriched = candidates.join(
        cities.select("city_id", "city_name", "country"), "city_id"
    )
    return top_n(enriched, [timestamp, asc_nulls_last("city_name"), "city_id"], limit)


def chart_points(
    readings: DataFrame,
    cities: DataFrame,
    limit: int = DEFAULT_POINTS,
    *,
    newest: bool = False,
) -> DataFrame:
    """Return the oldest or newest readings across all cities in time order. `limit` bounds all downstream chart data."""
    _check_limit(limit, MAX_POINTS)
    if newest:
        readings = readings.orderBy(*newest_first()).limit(limit)
    points = get_oldest_readings(readings, cities, limit)
    return points.select(
        "position",
        "city_id",
        "city_name",
        col("reading_timestamp").alias("ts"),
        *_CHART_COLUMNS,
    )


def build_chart_series(points: DataFrame) -> DataFrame:
    """Return one row per city with its `points` in time order. `series_position` ranks cities by first appearance."""
    series = points.groupBy("city_id", "city_name").agg(
        F.min("position").alias("first"),
        sort_array(collect_list(struct("ts", *_CHART_COLUMNS))).alias("points"),
    )
    position = row_number().over(Window.orderBy("first")).alias("series_position")
    return series.select(position, "city_id", "city_name", "points")


def build_chart_axis(points: DataFrame) -> DataFrame:
    """Return the distinct timestamps of the points, numbered in ascending order."""
    return (
        points.select("ts")
        .distinct()
        .select("ts", row_number().over(Window.orderBy("ts")).alias("axis_position"))
    )


def build_chart_grid(points: DataFrame) -> DataFrame:
    """Return each city's temperature at every shared axis timestamp, null if missing. Cities are ranked alphabetically."""
    name_window = Window.orderBy(
        collate("city_name", "UNICODE").asc_nulls_last(), "city_id"
    )
    series = points.groupBy("city_id", "city_name").agg(
        map_from_entries(collect_list(struct("ts", "temp_celsius"))).alias(
            "temperatures"
        )
    )
    axis = points.agg(sort_array(collect_set("ts"))).scalar()
    return (
        series.withColumn("series_position", row_number().over(name_window))
        # Repartition first: the series are small, but each explodes into one row per axis timestamp.
        .repartition(get_shuffle_partitions(points.sparkSession), "city_id")
        .withColumn("axis", axis)
        .select("*", posexplode("axis").alias("index", "ts"))
        .select(
            "city_id",
            "city_name",
            "series_position",
            "ts",
            (col("index") + 1).alias("axis_position"),
            try_element_at("temperatures", "ts").alias("temp_celsius"),
        )
    )


def get_freshness(warehouse: Warehouse) -> DataFrame:
    """Return one row with whether the warehouse exists and its latest reading and processing times (ISO strings or null).

    The timestamps are recorded when the fact table is published, so this can be polled without scanning any data.
    """
    days = warehouse.days()

    def format_micros(micros: int | None) -> Column:
        return format_iso_timestamp(timestamp_micros(lit(micros).cast("bigint")))

    return warehouse.spark.range(1, numPartitions=1).select(
        lit(bool(days)).alias("warehouse_exists"),
        format_micros(latest(*(day.latest_reading for day in days))).alias(
            "latest_reading_ts"
        ),
        format_micros(latest(*(day.latest_processed for day in days))).alias(
            "latest_processed_at"
        ),
    )


def _check_limit(limit: int, max_limit: int) -> None:
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be from 1 to {max_limit}, not {limit}")
