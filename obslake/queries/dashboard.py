"""Queries for the dashboard's tables, charts and feeds. Nested results are exploded to one row per element."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer, posexplode
from pyspark.sql.types import NumericType

from obslake.jobs.export import export_feeds, export_history
from obslake.plans import dashboard
from obslake.plans.metrics import compute_metrics_by_name
from obslake.queries import sql
from obslake.queries.stages import load_stored_readings
from obslake.queries.warehouse import load_readings_and_cities
from obslake.schemas import BIGINT, DOUBLE, MEASURES, METRICS_SCHEMA, STRING, record
from obslake.sources.datasets import read_table
from obslake.sources.lake import Lake
from obslake.sources.parquet import create_empty_df

_OBSERVATION_COLUMNS = ", ".join(
    [*MEASURES, "weather_condition", "weather_description"]
)
_FEED_FIELD_SCHEMA = record(
    feed=STRING, position=BIGINT, field=STRING, number_value=DOUBLE, text_value=STRING
)


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading counts and temperature, humidity and wind statistics per city name and country, in name order."""
    return dashboard.rank_by_city_name(
        compute_metrics_by_name(read_table(spark, data_dir, "stored_readings"))
    )


CITY_METRICS_SQL = f"""
    SELECT row_number() OVER (ORDER BY city_name NULLS LAST, country NULLS LAST) AS position,
           city_name, country, {sql.METRICS}
    FROM {sql.READINGS_WITH_CITY} GROUP BY city_name, country"""


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings for each request. A request with no readings yields one row at position 0."""
    requests = read_table(spark, data_dir, "reading_requests")
    responses = dashboard.answer_reading_requests(
        requests, *load_readings_and_cities(spark, data_dir)
    )
    return responses.select("request_id", "status", inline_outer("readings")).fillna(
        {"position": 0}
    )


RECENT_READINGS_SQL = f"""
    WITH named AS {sql.READINGS_WITH_CITY},
         ranked AS (
            SELECT *, (row_number() OVER (PARTITION BY scope ORDER BY reading_timestamp DESC, city_id))::INT AS place
            FROM (SELECT *, city_id AS scope FROM named UNION ALL SELECT *, NULL FROM named) QUALIFY place <= 500),
         calls AS (SELECT *, coalesce(row_limit, 25) AS wanted, if(wanted BETWEEN 1 AND 500, 200, 422) AS status
                   FROM reading_requests)
    SELECT request_id, status, coalesce(place, 0) AS position, reading_timestamp, city_name, country, {_OBSERVATION_COLUMNS}
    FROM calls LEFT JOIN ranked ON calls.city_id IS NOT DISTINCT FROM scope AND place <= if(status = 200, wanted, 0)"""


def timeseries_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend chart's points: the oldest 2,000 readings across all cities."""
    return dashboard.chart_points(*load_readings_and_cities(spark, data_dir))


TIMESERIES_POINTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY reading_timestamp, city_name NULLS LAST, city_id))::INT AS position,
           city_id, city_name, reading_timestamp AS ts, temp_celsius, feels_like_celsius, humidity_pct
    FROM {sql.READINGS_WITH_CITY} QUALIFY position <= 2000"""


def city_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart's points as one chronological series per city."""
    series = dashboard.build_chart_series(timeseries_points(spark, data_dir))
    points = series.select("*", posexplode("points").alias("index", "point"))
    return points.selectExpr(
        "series_position",
        "city_id",
        "city_name",
        "index + 1 AS point_position",
        "point.*",
    )


CITY_TIMESERIES_SQL = f"""
    SELECT (dense_rank() OVER (ORDER BY debut))::INT AS series_position, city_id, city_name,
           (row_number() OVER (PARTITION BY city_id ORDER BY ts))::INT AS point_position,
           ts, temp_celsius, feels_like_celsius, humidity_pct
    FROM (SELECT *, min(position) OVER (PARTITION BY city_id) AS debut FROM ({TIMESERIES_POINTS_SQL}))"""


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart's time axis: the distinct timestamps across all series."""
    return dashboard.build_chart_axis(timeseries_points(spark, data_dir))


TIME_AXIS_SQL = f"""
    SELECT ts, (row_number() OVER (ORDER BY ts))::INT AS axis_position FROM ({TIMESERIES_POINTS_SQL}) GROUP BY ts"""


def trend_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the chart's temperature series to its time axis, leaving gaps null."""
    return dashboard.build_chart_grid(timeseries_points(spark, data_dir))


TREND_GRID_SQL = f"""
    WITH points AS ({TIMESERIES_POINTS_SQL}),
         series AS (
            SELECT *, (row_number() OVER (ORDER BY city_name COLLATE en NULLS LAST, city_id))::INT AS series_position
            FROM (SELECT DISTINCT city_id, city_name FROM points))
    SELECT city_id, series.city_name, series_position, ts, axis_position, temp_celsius
    FROM series JOIN ({TIME_AXIS_SQL}) ON true LEFT JOIN points USING (city_id, ts)"""


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's three JSON feeds and read them back as one row per field of each object."""
    lake = load_stored_readings(Lake.temporary(spark), data_dir)
    feeds = export_feeds(lake) if lake.warehouse.exists() else {}
    return reduce(
        DataFrame.union,
        (_unpivot_feed(*feed) for feed in feeds.items()),
        create_empty_df(spark, _FEED_FIELD_SCHEMA),
    )


def _unpivot_feed(feed_name: str, feed_df: DataFrame) -> DataFrame:
    fields = [
        (
            f"'{field.name}', double({field.name}), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', double(NULL), string({field.name})"
        )
        for field in feed_df.drop("position", "key_count").schema
    ]
    return feed_df.selectExpr(
        f"'{feed_name}'", "position", f"stack({len(fields)}, {', '.join(fields)})"
    )


def _unpivot_feed_sql(
    feed_name: str, numeric_columns: list[str], text_columns: list[str]
) -> str:
    values = [f"'{name}', {name}::DOUBLE, NULL" for name in numeric_columns] + [
        f"'{name}', NULL, {name}" for name in text_columns
    ]
    return " UNION ALL ".join(
        f"SELECT '{feed_name}', position::BIGINT, {value} FROM {feed_name}"
        for value in values
    )


_READING_TEXT_COLUMNS = [
    "reading_timestamp",
    "city_name",
    "country",
    "weather_condition",
    "weather_description",
]
EXPORT_DASHBOARD_SQL = f"""
    WITH metrics AS ({CITY_METRICS_SQL}),
         newest AS (SELECT *, row_number() OVER (ORDER BY reading_timestamp DESC, city_id) AS position
                    FROM {sql.READINGS_WITH_CITY} QUALIFY position <= 25),
         readings AS (SELECT * REPLACE ({sql.format_iso_timestamp("reading_timestamp")} AS reading_timestamp) FROM newest),
         status AS (SELECT 1 AS position, 'true' AS warehouse_exists,
                           {sql.format_iso_timestamp("max(reading_timestamp)")} AS latest_reading_ts,
                           {sql.format_iso_timestamp("max(processed_at)")} AS latest_processed_at
                    FROM stored_readings HAVING count(*) > 0)
    FROM ({_unpivot_feed_sql("metrics", METRICS_SCHEMA.names, ["city_name", "country"])}
          UNION ALL {_unpivot_feed_sql("readings", MEASURES, _READING_TEXT_COLUMNS)}
          UNION ALL {_unpivot_feed_sql("status", [], ["warehouse_exists", "latest_reading_ts", "latest_processed_at"])}
         ) AS fields(feed, position, field, number_value, text_value)"""


def export_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as JSON Lines and read it back, with the number of keys on each line."""
    return export_history(
        Lake.temporary(spark), *load_readings_and_cities(spark, data_dir)
    )


EXPORT_READINGS_JSON_SQL = f"""
    SELECT city_id, {sql.format_iso_timestamp("reading_timestamp")} AS reading_timestamp, city_name, country, {_OBSERVATION_COLUMNS},
           {sql.format_iso_timestamp("processed_at")} AS processed_at, 12 AS key_count
    FROM {sql.READINGS_WITH_CITY}"""
