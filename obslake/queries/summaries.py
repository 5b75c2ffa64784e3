"""Weather statistics by day, country and wind direction."""

from pyspark.sql import DataFrame, SparkSession

from obslake.jobs.incremental import daily_metrics_table, publish_daily_metrics
from obslake.plans import metrics
from obslake.queries import sql
from obslake.queries.warehouse import load_readings_and_cities
from obslake.sources.datasets import read_table
from obslake.sources.lake import Lake

_READINGS_WITH_DATE = f"(SELECT *, {sql.utc_date('reading_timestamp')} AS reading_date FROM {sql.READINGS_WITH_CITY})"


def daily_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return metrics per city and date, including the most frequent weather condition."""
    lake = Lake.temporary(spark)
    publish_daily_metrics(lake, *load_readings_and_cities(spark, data_dir))
    return daily_metrics_table(lake).read()


DAILY_CITY_METRICS_SQL = f"""
    SELECT city_id, reading_date, city_name, country, {sql.METRICS},
           first(weather_condition ORDER BY frequency DESC, weather_condition) AS main_condition
    FROM (SELECT *, count(weather_condition) OVER (PARTITION BY city_id, reading_date, weather_condition) AS frequency
          FROM {_READINGS_WITH_DATE})
    GROUP BY ALL"""


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city metrics with subtotals per country and a grand total."""
    return metrics.compute_metrics_rollup(
        read_table(spark, data_dir, "stored_readings")
    )


COUNTRY_ROLLUP_SQL = f"""
    SELECT CASE grouping(country, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
           country, city_name, count(DISTINCT city_id) AS cities, {sql.METRICS}
    FROM {sql.READINGS_WITH_CITY} GROUP BY ROLLUP (country, city_name) HAVING count(*) > 0"""


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest and three coldest cities per country and day."""
    return metrics.rank_cities_by_temperature(
        *load_readings_and_cities(spark, data_dir)
    )


DAILY_EXTREMES_SQL = " UNION ALL ".join(
    f"""(SELECT country, reading_date, '{kind}' AS kind,
                (row_number() OVER (PARTITION BY country, reading_date ORDER BY {order_by}, city_id))::INT AS position,
                city_id, city_name, temp_celsius, reading_timestamp AS reached_at
         FROM (FROM {_READINGS_WITH_DATE} WHERE temp_celsius IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY city_id, reading_date ORDER BY {order_by}, reading_timestamp) = 1)
         QUALIFY position <= 3)"""
    for kind, order_by in (
        ("warmest", "temp_celsius DESC"),
        ("coldest", "temp_celsius"),
    )
)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind readings by city and compass sector."""
    return metrics.aggregate_wind_by_sector(
        read_table(spark, data_dir, "raw_observations")
    )


WIND_ROSE_SQL = f"""
    SELECT city_id, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind.deg / 45)::INT + 1] AS sector,
           count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
           avg(wind_speed_m_s) AS avg_wind_speed, max(wind_speed_m_s) AS max_wind_speed
    FROM {sql.CLEAN_ARRIVALS}
    WHERE wind.deg BETWEEN 0 AND 360 AND isfinite(wind_speed_m_s) AND wind_speed_m_s >= 0 GROUP BY city_id, sector"""
