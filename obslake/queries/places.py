"""Queries on spatial and identity relationships between cities."""

from pyspark.sql import DataFrame, SparkSession

from obslake.plans import places
from obslake.queries import sql
from obslake.queries.warehouse import load_readings_and_cities
from obslake.sources.datasets import read_table

_NEIGHBOUR_CTES = f"""
    located AS {sql.filter_valid_coordinates(sql.CITIES)},
    near AS (SELECT a.city_id, b.city_id AS other FROM located a JOIN located b ON abs(a.latitude - b.latitude) < 1
             WHERE a.city_id <> b.city_id AND {sql.distance_km("a", "b")} <= 50)"""


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly temperature with the median of cities within 50 km, if at least three have data."""
    return places.compare_with_neighbours(
        *load_readings_and_cities(spark, data_dir, "latitude", "longitude")
    )


NEIGHBOUR_CHECK_SQL = f"""
    WITH {_NEIGHBOUR_CTES},
         hourly AS (SELECT city_id, {sql.utc_hour("reading_timestamp")} AS hour_start, avg(temp_celsius) AS mean
                    FROM stored_readings WHERE temp_celsius IS NOT NULL GROUP BY ALL)
    SELECT a.city_id, a.hour_start, a.mean AS hourly_temp_c, count(*) AS neighbours,
           median(b.mean) AS neighbour_median_c, round(abs(a.mean - neighbour_median_c), 6) > 8 AS is_suspect
    FROM hourly a JOIN near USING (city_id) JOIN hourly b ON b.city_id = other AND b.hour_start = a.hour_start
    GROUP BY a.city_id, a.hour_start, a.mean HAVING neighbours >= 3"""


def precipitation_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly connected components of cities with precipitation, linking cities within 50 km of each other."""
    return places.find_precipitation_areas(
        *load_readings_and_cities(spark, data_dir, "latitude", "longitude")
    )


PRECIPITATION_AREAS_SQL = f"""
    WITH RECURSIVE {_NEIGHBOUR_CTES},
         wet AS (SELECT DISTINCT {sql.utc_hour("reading_timestamp")} AS hour_start, city_id
                 FROM stored_readings SEMI JOIN located USING (city_id)
                 WHERE weather_condition IN ('Drizzle', 'Rain', 'Snow', 'Storm')),
         reached AS (
            SELECT hour_start, city_id, city_id AS member FROM wet
            UNION
            SELECT r.hour_start, r.city_id, other FROM reached r JOIN near ON near.city_id = member
            JOIN wet ON wet.city_id = other AND wet.hour_start = r.hour_start)
    SELECT hour_start, city_id, min(member) AS area_id, count(*) AS area_cities FROM reached GROUP BY ALL"""


def city_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city ids linked by shared requested names. A group may be one city whose history is split across ids."""
    return places.find_identity_groups(read_table(spark, data_dir, "raw_observations"))


CITY_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE answers AS (
            SELECT DISTINCT id, lower(location_name) AS asked FROM raw_observations WHERE id IS NOT NULL),
         reached AS (
            SELECT id AS city_id, id FROM answers
            UNION
            SELECT city_id, b.id FROM reached JOIN answers a USING (id) JOIN answers b USING (asked))
    SELECT city_id, min(id) AS group_id, count(DISTINCT id) AS group_cities, count(DISTINCT asked) AS group_names
    FROM reached JOIN answers USING (id) GROUP BY city_id"""
