"""City metrics at every grain.

Metrics are derived from *totals*: mergeable partial aggregates (count, sum, min and max). Readings are aggregated
map-side, so only totals are shuffled, and stored totals can be rolled up without rescanning the readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    get,
    grouping,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from obslake.functions.instants import utc_date
from obslake.functions.numbers import is_finite
from obslake.operators.picking import last_per_key, top_n_per_key
from obslake.plans.readings import get_clean_arrivals
from obslake.schemas import BIGINT, DOUBLE, record

TOTALS_SCHEMA = record(
    readings=BIGINT,
    temp_count=BIGINT,
    temp_sum=DOUBLE,
    temp_max=DOUBLE,
    temp_min=DOUBLE,
    humidity_count=BIGINT,
    humidity_sum=DOUBLE,
    wind_count=BIGINT,
    wind_sum=DOUBLE,
)

# Compass sectors clockwise from north, 45 degrees each.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

NAME = ["city_name", "country"]


def build_totals_aggs() -> dict[str, Column]:
    """Build the aggregate expressions that compute totals from readings."""
    return {
        "readings": count("*"),
        "temp_count": count("temp_celsius"),
        "temp_sum": F.sum("temp_celsius"),
        "temp_max": F.max("temp_celsius"),
        "temp_min": F.min("temp_celsius"),
        "humidity_count": count("humidity_pct"),
        "humidity_sum": F.sum(col("humidity_pct").cast("double")),
        "wind_count": count("wind_speed_m_s"),
        "wind_sum": F.sum("wind_speed_m_s"),
    }


def build_merge_totals_aggs() -> dict[str, Column]:
    """Build the aggregate expressions that merge totals to a coarser grain."""
    agg_overrides = {"temp_max": F.max, "temp_min": F.min}
    return {name: agg_overrides.get(name, F.sum)(name) for name in TOTALS_SCHEMA.names}


def build_metric_aggs() -> list[Column]:
    """Build the aggregate expressions that compute the six metrics from totals.

    Means are weighted by reading count, ignore nulls, and are null when there are no values.
    """

    def mean(measure: str) -> Column:
        return expr(f"try_divide(sum({measure}_sum), sum({measure}_count))")

    return [
        F.sum("readings").alias("total_readings"),
        mean("temp").alias("avg_temp_c"),
        F.max("temp_max").alias("max_temp_c"),
        F.min("temp_min").alias("min_temp_c"),
        mean("humidity").alias("avg_humidity_pct"),
        mean("wind").alias("avg_wind_speed"),
    ]


def aggregate_totals(
    readings: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    return readings.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in (build_totals_aggs() | extra_aggs).items())
    )


def aggregate_totals_by_city_name(
    readings: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate totals per city id, name and country, with the group's latest reading timestamp as `as_of`."""
    return aggregate_totals(
        readings,
        "city_id",
        *NAME,
        *keys,
        as_of=F.max("reading_timestamp"),
        **extra_aggs,
    )


def merge_totals_under_latest_name(
    totals_by_name: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Merge the output of `aggregate_totals_by_city_name` into one row per city, labelled with its latest name."""
    return last_per_key(
        totals_by_name,
        ["city_id"],
        ["as_of"],
        NAME,
        **build_merge_totals_aggs(),
        **extra_aggs,
    )


def compute_metrics_by_name(readings: DataFrame) -> DataFrame:
    """Compute metrics per latest city name and country, in one scan and without a join.

    Cities that share a name and country are combined.
    """
    return (
        merge_totals_under_latest_name(aggregate_totals_by_city_name(readings))
        .groupBy(*NAME)
        .agg(*build_metric_aggs())
    )


def compute_metrics_rollup(readings: DataFrame) -> DataFrame:
    """Compute metrics per city name, per country and overall, with `level` identifying the grain."""
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("city_name") == 1, "country")
        .otherwise("city")
    )
    rollup = (
        merge_totals_under_latest_name(aggregate_totals_by_city_name(readings))
        .rollup("country", "city_name")
        .agg(level.alias("level"), count("*").alias("cities"), *build_metric_aggs())
    )
    return rollup.select("level", *(name for name in rollup.columns if name != "level"))


def compute_daily_metrics(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute metrics and the most frequent condition per city and UTC date. Ties go to the first by code point."""
    condition = col("weather_condition")
    mode_sort_key = when(condition.isNotNull(), struct(-col("readings"), condition))
    return (
        aggregate_totals(
            readings,
            "city_id",
            utc_date("reading_timestamp").alias("reading_date"),
            condition,
        )
        .groupBy("city_id", "reading_date")
        .agg(
            *build_metric_aggs(),
            min_by(condition, mode_sort_key).alias("main_condition"),
        )
        .join(cities.select("city_id", *NAME), "city_id")
    )


def rank_cities_by_temperature(
    readings: DataFrame, cities: DataFrame, limit: int = 3
) -> DataFrame:
    """Rank the warmest and coldest cities per country and UTC date, with the time each first hit its high or low."""
    temp = col("temp_celsius")
    reached_at = col("reading_timestamp").alias("reached_at")
    daily_extremes = (
        readings.where(temp.isNotNull())
        .groupBy("city_id", utc_date("reading_timestamp").alias("reading_date"))
        .agg(
            max_by(
                struct(temp, reached_at),
                struct(temp, -unix_micros("reading_timestamp")),
            ).alias("warmest"),
            F.min(struct(temp, reached_at)).alias("coldest"),
        )
        .join(cities.select("city_id", *NAME), "city_id")
        .unpivot(
            ["city_id", "reading_date", *NAME],
            ["warmest", "coldest"],
            "kind",
            "extreme",
        )
        .select("*", "extreme.*")
    )
    rank_order = [when(col("kind") == "warmest", temp).desc(), temp, "city_id"]
    return top_n_per_key(
        daily_extremes, ["country", "reading_date", "kind"], rank_order, limit
    ).select(
        "country",
        "reading_date",
        "kind",
        "position",
        "city_id",
        "city_name",
        "temp_celsius",
        "reached_at",
    )


def aggregate_wind_by_sector(observations: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per city and compass sector. Only the raw layer has the wind direction."""
    winds = get_clean_arrivals(
        observations.withColumn("degrees", col("wind.deg")),
        ["degrees", "wind_speed_m_s"],
    )
    speed = col("wind_speed_m_s")
    degrees = col("degrees")
    sector = get(
        lit(list(SECTORS)), (floor((degrees + 22.5) / 45) % len(SECTORS)).cast("int")
    )
    return (
        winds.where(
            degrees.between(0, 360) & is_finite("wind_speed_m_s") & (speed >= 0)
        )
        .groupBy("city_id", sector.alias("sector"))
        .agg(
            count("*").alias("readings"),
            avg(speed).alias("avg_wind_speed"),
            F.max(speed).alias("max_wind_speed"),
        )
        .withColumn(
            "share",
            col("readings") / F.sum("readings").over(Window.partitionBy("city_id")),
        )
        .select(
            "city_id", "sector", "readings", "share", "avg_wind_speed", "max_wind_speed"
        )
    )
