"""Queries that combine recorded live searches with the stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer

from obslake.plans import search
from obslake.queries import sql
from obslake.queries.warehouse import load_readings_and_cities
from obslake.schemas import MEASURES
from obslake.sources.datasets import read_table

_LIVE_COLUMNS = [
    "city.name AS city_name",
    "city.country",
    "city.latitude",
    "city.longitude",
    "current.observed_at_utc",
    *(f"current.{name}" for name in MEASURES),
    "current.condition AS weather_condition",
    "current.description AS weather_description",
]


def classify_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status of each search request."""
    return (
        search.classify_searches(read_table(spark, data_dir, "search_requests"))
        .select("request_id", "status")
        .distinct()
    )


CLASSIFY_LOOKUPS_SQL = f"SELECT request_id, status FROM {sql.SEARCHES}"


def explain_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response source or failure reason for each search."""
    classified_searches = search.classify_searches(
        read_table(spark, data_dir, "search_requests")
    )
    source, reason, message = search.build_explanation_columns()
    outcomes = classified_searches.select(
        "request_id", "status", "reason", "provider_status", "unknown_name"
    ).distinct()
    return outcomes.select(
        "request_id",
        "status",
        reason,
        source,
        "provider_status",
        "unknown_name",
        message,
    )


_MESSAGE_CASES = " ".join(
    f"WHEN '{reason}' THEN '{message}'"
    for reason, (_, message) in search.OUTCOMES.items()
    if message
)
EXPLAIN_SEARCH_ANSWERS_SQL = f"""
    SELECT request_id, status,
           CASE WHEN status = 422 THEN if(length(query_text) > 100, 'name_too_long', 'blank_name')
                WHEN status = 503 THEN 'no_key' WHEN status = 404 THEN 'not_found' WHEN status = 200 THEN 'ok'
                WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
                ELSE 'bad_body' END AS reason,
           if(status = 200, 'live_provider', NULL) AS source,
           if(reason = 'http_error', http_status, NULL) AS provider_status,
           if(status = 404, {sql.strip_whitespace("query_text")}, NULL) AS unknown_name,
           CASE reason {_MESSAGE_CASES} END AS message
    FROM {sql.SEARCHES}"""


def shape_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and current conditions for each successful search."""
    conditions = search.build_current_conditions(
        search.classify_distinct_searches(
            read_table(spark, data_dir, "search_requests")
        )
    )
    return conditions.where("status = 200").selectExpr("request_id", *_LIVE_COLUMNS)


SHAPE_CURRENT_CONDITIONS_SQL = f"""
    SELECT request_id, city_name, country, latitude, longitude,
           {sql.format_iso_timestamp("reading_timestamp")} || '+00:00' AS observed_at_utc,
           {", ".join(MEASURES)}, weather_condition, weather_description
    FROM {sql.SUCCESSFUL_SEARCHES}"""


def city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings per lowercased stored city name. Cities with the same name share that limit."""
    return search.get_all_city_histories(
        *load_readings_and_cities(spark, data_dir, "city_name")
    )


CITY_HISTORY_SQL = f"""
    SELECT lower(city_name) AS place,
           (row_number() OVER (PARTITION BY place ORDER BY reading_timestamp DESC, city_id))::INT AS position,
           reading_timestamp, temp_celsius, humidity_pct, weather_description
    FROM {sql.READINGS_WITH_CITY} WHERE city_name IS NOT NULL QUALIFY position <= 10"""


def live_city_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search response as one row per history entry, or a single row at position 0 if it has no history."""
    searches = read_table(spark, data_dir, "search_requests")
    responses = search.answer_searches(
        searches, *load_readings_and_cities(spark, data_dir, "city_name")
    )
    return responses.withColumn("entry", explode_outer("warehouse_history")).selectExpr(
        "request_id",
        "status",
        *_LIVE_COLUMNS,
        "coalesce(entry.position, 0) AS history_position",
        "entry.reading_timestamp AS history_timestamp",
        "entry.temp_celsius AS history_temp_celsius",
        "entry.humidity_pct AS history_humidity_pct",
        "entry.weather_description AS history_description",
    )


LIVE_CITY_SEARCH_SQL = f"""
    SELECT request_id, status, live.* EXCLUDE (request_id), coalesce(h.position, 0) AS history_position,
           h.reading_timestamp AS history_timestamp, h.temp_celsius AS history_temp_celsius,
           h.humidity_pct AS history_humidity_pct, h.weather_description AS history_description
    FROM ({CLASSIFY_LOOKUPS_SQL})
    LEFT JOIN ({SHAPE_CURRENT_CONDITIONS_SQL}) live USING (request_id)
    LEFT JOIN ({CITY_HISTORY_SQL}) h ON place = lower(live.city_name)"""


def untracked_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places with successful searches but no stored history as candidates for tracking."""
    _, cities = load_readings_and_cities(spark, data_dir, "city_name")
    return search.rank_untracked_places(
        read_table(spark, data_dir, "search_requests"), cities
    )


UNTRACKED_SEARCH_DEMAND_SQL = f"""
    SELECT lower(s.city_name) AS place, s.country, count(*) AS searches,
           count(DISTINCT {sql.utc_date("requested_at")}) AS search_days, max(requested_at) AS last_searched_at,
           rank() OVER (ORDER BY searches DESC) AS demand_rank
    FROM {sql.SUCCESSFUL_SEARCHES} s ANTI JOIN {sql.CITIES} c ON lower(s.city_name) = lower(c.city_name)
    GROUP BY place, s.country"""


def nearest_stored_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each successful search's nearest stored city within 100 km and its latest reading as of the search."""
    readings, cities = load_readings_and_cities(
        spark, data_dir, "city_name", "latitude", "longitude"
    )
    return search.find_nearest_stored_city(
        read_table(spark, data_dir, "search_requests"), readings, cities
    )


NEAREST_STORED_CITY_SQL = f"""
    WITH asked AS {sql.SUCCESSFUL_SEARCHES},
         nearest AS (
            SELECT request_id, c.city_id, c.city_name, {sql.distance_km("s", "c")} AS distance_km
            FROM {sql.filter_valid_coordinates("asked")} s JOIN {sql.filter_valid_coordinates(sql.CITIES)} c ON abs(s.latitude - c.latitude) < 1
            WHERE distance_km <= 100
            QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 9), c.city_id) = 1)
    SELECT request_id, s.temp_celsius AS live_temp_celsius, n.city_id, n.city_name, distance_km,
           r.reading_timestamp AS stored_timestamp, r.temp_celsius AS stored_temp_celsius
    FROM asked s LEFT JOIN nearest n USING (request_id)
    ASOF LEFT JOIN stored_readings r ON r.city_id = n.city_id AND r.reading_timestamp <= requested_at"""
