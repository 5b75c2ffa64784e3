"""Time series queries on each city's stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from obslake.plans import series
from obslake.queries import sql
from obslake.queries.warehouse import load_readings_and_cities
from obslake.sources.datasets import read_table

_TEMPERATURES = "(FROM stored_readings WHERE temp_celsius IS NOT NULL)"


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over three hours in each city's series, including ongoing gaps where a city stopped reporting."""
    return series.find_gaps(*load_readings_and_cities(spark, data_dir, "city_name"))


READING_GAPS_SQL = f"""
    SELECT city_id, city_name, gap_start, gap_end,
           floor({sql.seconds("gap_start", "gap_end")})::BIGINT AS gap_seconds, ongoing
    FROM (SELECT *, reading_timestamp AS gap_start, lead(gap_start) OVER w IS NULL AS ongoing,
                 coalesce(lead(gap_start) OVER w, max(gap_start) OVER ()) AS gap_end
          FROM {sql.READINGS_WITH_CITY} WINDOW w AS {sql.CITY_TIME_WINDOW})
    WHERE {sql.seconds("gap_start", "gap_end")} > 10800"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than 8 degrees above or below both the previous and the next reading."""
    return series.find_spikes(read_table(spark, data_dir, "stored_readings"))


TEMPERATURE_SPIKES_SQL = f"""
    SELECT city_id, reading_timestamp, temp_celsius,
           lag(temp_celsius) OVER w AS previous_temp_celsius, lead(temp_celsius) OVER w AS next_temp_celsius
    FROM {_TEMPERATURES} WINDOW w AS {sql.CITY_TIME_WINDOW}
    QUALIFY {sql.seconds("lag(reading_timestamp) OVER w", "reading_timestamp")} <= 10800
        AND {sql.seconds("reading_timestamp", "lead(reading_timestamp) OVER w")} <= 10800
        AND (round(temp_celsius - previous_temp_celsius, 2) > 8
                 AND round(temp_celsius - next_temp_celsius, 2) > 8
             OR round(temp_celsius - previous_temp_celsius, 2) < -8
                 AND round(temp_celsius - next_temp_celsius, 2) < -8)"""


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive readings in which the provider returned identical measures."""
    return series.find_frozen_runs(read_table(spark, data_dir, "stored_readings"))


_MEASURES_CHANGED = sql.any_column_changed(
    "temp_celsius", "humidity_pct", "pressure_hpa", "wind_speed_m_s"
)
FROZEN_FEEDS_SQL = f"""
    SELECT city_id, min(reading_timestamp) AS first_ts, max(reading_timestamp) AS last_ts,
           count(*) AS readings, temp_celsius
    FROM {sql.number_runs("stored_readings", _MEASURES_CHANGED)}
    WHERE temp_celsius IS NOT NULL GROUP BY city_id, run, temp_celsius HAVING readings >= 4"""


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of the same weather condition, with each run's duration and the next condition."""
    return series.find_condition_runs(read_table(spark, data_dir, "stored_readings"))


_IS_RUN_START = f"""{sql.any_column_changed("weather_condition")}
    OR {sql.seconds("lag(reading_timestamp) OVER w", "reading_timestamp")} > 10800"""
CONDITION_SPELLS_SQL = f"""
    WITH spells AS (
        SELECT city_id, min(reading_timestamp) AS first_ts, max(reading_timestamp) AS last_ts,
               weather_condition, count(*) AS readings
        FROM {sql.number_runs("(FROM stored_readings WHERE weather_condition IS NOT NULL)", _IS_RUN_START)}
        GROUP BY city_id, run, weather_condition)
    SELECT city_id, first_ts, last_ts, weather_condition, readings,
           floor({sql.seconds("first_ts", "if(is_followed, next_ts, last_ts)")})::BIGINT AS duration_s,
           if(is_followed, successor, NULL) AS next_condition
    FROM (SELECT *, lead(first_ts) OVER w AS next_ts, lead(weather_condition) OVER w AS successor,
                 {sql.seconds("last_ts", "next_ts")} <= 10800 AS is_followed
          FROM spells WINDOW w AS (PARTITION BY city_id ORDER BY first_ts))"""


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its city's mean, minimum and maximum temperature over the trailing 24 hours."""
    return series.with_rolling_24h_stats(read_table(spark, data_dir, "stored_readings"))


ROLLING_TEMPERATURE_SQL = """
    SELECT city_id, reading_timestamp, temp_celsius, count(temp_celsius) OVER w AS window_readings,
           avg(temp_celsius) OVER w AS avg_temp_24h, min(temp_celsius) OVER w AS min_temp_24h,
           max(temp_celsius) OVER w AS max_temp_24h
    FROM stored_readings
    WINDOW w AS (PARTITION BY city_id ORDER BY epoch_us(reading_timestamp) RANGE 86399999999 PRECEDING)"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature series to whole hours, interpolating gaps of up to six hours."""
    return series.resample_hourly(read_table(spark, data_dir, "stored_readings"))


HOURLY_RESAMPLE_SQL = f"""
    WITH points AS (SELECT city_id, epoch(reading_timestamp) AS t, temp_celsius AS c FROM {_TEMPERATURES}),
         hours AS (
            SELECT city_id,
                   3600 * unnest(generate_series(ceil(min(t) / 3600)::BIGINT, floor(max(t) / 3600)::BIGINT)) AS t
            FROM points GROUP BY city_id)
    SELECT h.city_id, to_timestamp(h.t) AS ts,
           CASE WHEN a.t = b.t THEN a.c
                WHEN b.t - a.t <= 21600 THEN a.c + (b.c - a.c) * (h.t - a.t) / (b.t - a.t) END AS temp_celsius,
           CASE WHEN a.t = b.t THEN 'observed' WHEN b.t - a.t <= 21600 THEN 'interpolated' ELSE 'gap' END AS fill
    FROM hours h
    ASOF JOIN points a ON a.city_id = h.city_id AND a.t <= h.t
    ASOF JOIN points b ON b.city_id = h.city_id AND b.t >= h.t"""


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's full temperature series to at most four points per day, preserving daily extremes."""
    downsampled = series.downsample_series(
        read_table(spark, data_dir, "stored_readings")
    )
    points = downsampled.select("city_id", posexplode("points").alias("index", "point"))
    return points.selectExpr("city_id", "index + 1L AS point_position", "point.*")


TREND_DOWNSAMPLE_SQL = f"""
    SELECT city_id, row_number() OVER {sql.CITY_TIME_WINDOW} AS point_position, reading_timestamp AS ts, temp_celsius
    FROM (FROM {_TEMPERATURES} WINDOW d AS (PARTITION BY city_id, {sql.utc_date("reading_timestamp")})
          QUALIFY 1 IN (row_number() OVER (d ORDER BY reading_timestamp),
                        row_number() OVER (d ORDER BY reading_timestamp DESC),
                        row_number() OVER (d ORDER BY temp_celsius, reading_timestamp),
                        row_number() OVER (d ORDER BY temp_celsius DESC, reading_timestamp)))"""
