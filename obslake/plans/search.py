"""Live city searches: classification, responses, and comparisons with the stored history."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    get,
    inline,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from obslake.functions.bodies import try_fast_parse, parse_single_payload
from obslake.functions.instants import (
    HOUR,
    format_iso_timestamp,
    seconds_between,
    utc_date,
    is_within_seconds,
)
from obslake.functions.text import is_blank, strip
from obslake.operators.joins import lookup_join, prefilter_by_keys
from obslake.operators.picking import top_n, top_n_per_key
from obslake.operators.proximity import find_nearest_within_radius
from obslake.operators.sequences import as_of_join
from obslake.operators.tiles import SearchRadius, to_points
from obslake.plans.dashboard import newest_first
from obslake.plans.fetching import has_usable_key
from obslake.plans.readings import flatten
from obslake.schemas import MEASURES, READING_SCHEMA
from obslake.session import run_concurrently
from obslake.sources.provider import LiveProvider
from obslake.sources.scratch import materialize

MAX_QUERY_LENGTH = 100
HISTORY_LENGTH = 10

# A payload needs these columns, plus a weather element, to be shown as current conditions.
_REQUIRED_COLUMNS = [
    "city_name",
    "latitude",
    "longitude",
    "reading_timestamp",
    "temp_celsius",
    "feels_like_celsius",
    "humidity_pct",
    "pressure_hpa",
]
_HISTORY_COLUMNS = [
    "reading_timestamp",
    "temp_celsius",
    "humidity_pct",
    "weather_description",
]


class Outcome(NamedTuple):
    status: int
    message: str | None


OUTCOMES = {
    "name_too_long": Outcome(
        422, f"A name may have at most {MAX_QUERY_LENGTH} characters."
    ),
    "blank_name": Outcome(422, "Enter the name of a place."),
    "no_key": Outcome(503, "Live search is not set up yet."),
    "no_answer": Outcome(502, "The weather provider did not answer."),
    "not_found": Outcome(404, "The weather provider knows no place of that name."),
    "http_error": Outcome(502, "The weather provider refused the request."),
    "bad_body": Outcome(502, "The weather provider sent an incomplete answer."),
    "ok": Outcome(200, None),
}


def _is_valid_query() -> Column:
    return ~is_blank("query_text") & (length("query_text") <= MAX_QUERY_LENGTH)


def query_provider(requests: DataFrame, provider: LiveProvider) -> DataFrame:
    """Call the provider with each request's `query_text` and add key_state, http_status and body.

    Searches are interactive, so calls are not retried. Only valid queries are sent, and only with a usable API key.
    """
    requests = requests.withColumn("key_state", lit(provider.key_state).cast("string"))
    null_responses = requests.selectExpr(
        "*", "int(NULL) AS http_status", "string(NULL) AS body"
    )
    if provider.key_state != "set":
        return null_responses
    valid_requests = requests.where(_is_valid_query()).withColumn(
        "location_name", strip("query_text")
    )
    responses = materialize(
        replace(provider, max_attempts=1)
        .fetch(valid_requests)
        .select(*null_responses.columns)
    )
    return responses.unionByName(null_responses.where(~_is_valid_query()))


def classify_searches(searches: DataFrame) -> DataFrame:
    """Return each search's `status` and `reason`, plus its unvalidated reading columns when the reason is 'ok'.

    `provider_status` is set for 'http_error', and `unknown_name` for 'not_found'.
    """
    http_status = col("http_status")
    body = col("body")
    reason = col("reason")
    failure_reason = (
        when(length("query_text") > MAX_QUERY_LENGTH, "name_too_long")
        .when(is_blank("query_text"), "blank_name")
        .when(~has_usable_key(), "no_key")
        .when(http_status.isNull(), "no_answer")
        .when(http_status == 404, "not_found")
        .when(http_status >= 400, "http_error")
    )
    error_details = {
        "provider_status": when(reason == "http_error", http_status),
        "unknown_name": when(reason == "not_found", strip("query_text")),
    }
    request_columns = ["request_id", "requested_at", *error_details]
    payloads = (
        searches.withColumn("reason", failure_reason)
        .withColumns(error_details | {"body": when(reason.isNull(), body)})
        .withColumn("attempt", try_fast_parse(body))
        # Use a generator so Spark does not duplicate the parse expression in every downstream filter on its fields.
        .select(
            *request_columns,
            "reason",
            inline(array(parse_single_payload(body, col("attempt")))),
        )
    )
    flattened = flatten(
        payloads.withColumn("has_weather", get("weather", 0).isNotNull())
    )

    is_complete = expr(
        " AND ".join(
            ["has_weather", *(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)]
        )
    )
    final_reason = coalesce(
        reason, when(is_complete, "ok").otherwise("bad_body")
    ).alias("reason")
    classified = flattened.select(
        *request_columns,
        final_reason,
        when(is_complete, struct(*READING_SCHEMA.names)).alias("live"),
    )
    return classified.select(
        *request_columns,
        _lookup_outcome_field("status").alias("status"),
        "reason",
        "live.*",
    )


def build_explanation_columns() -> list[Column]:
    """Build a classified search's `source`, `reason` and `message`. Messages never expose provider text or the key."""
    source = when(col("reason") == "ok", "live_provider")
    return [
        source.alias("source"),
        col("reason"),
        _lookup_outcome_field("message").alias("message"),
    ]


def _lookup_outcome_field(field: str) -> Column:
    mapping = {
        reason: value
        for reason, outcome in OUTCOMES.items()
        if (value := getattr(outcome, field))
    }
    return expr(
        f"CASE reason {' '.join(f'WHEN {reason!r} THEN {value!r}' for reason, value in mapping.items())} END"
    )


def classify_distinct_searches(searches: DataFrame) -> DataFrame:
    """Apply `classify_searches`, then deduplicate. Parsing first avoids shuffling the response bodies."""
    return classify_searches(searches).distinct()


def get_successful_searches(searches: DataFrame) -> DataFrame:
    return (
        classify_distinct_searches(searches)
        .where("status = 200")
        .select("request_id", "requested_at", *READING_SCHEMA.names)
    )


def build_current_conditions(classified: DataFrame) -> DataFrame:
    """Return each search's status and explanation columns, plus `city` and `current` structs if it succeeded."""
    city = struct(col("city_name").alias("name"), "country", "latitude", "longitude")
    current = struct(
        format_iso_timestamp("reading_timestamp", offset="+00:00").alias(
            "observed_at_utc"
        ),
        *MEASURES,
        col("weather_condition").alias("condition"),
        col("weather_description").alias("description"),
    )
    result_columns = (
        when(col("status") == 200, column).alias(name)
        for name, column in (("city", city), ("current", current))
    )
    return classified.select(
        "request_id", "status", *build_explanation_columns(), *result_columns
    )


def get_city_history(
    city_name: str, readings: DataFrame, cities: DataFrame, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the latest readings of the cities whose current name matches `city_name`, ignoring case."""
    matching_cities = cities.where(lower("city_name") == lower(lit(city_name))).select(
        "city_id"
    )
    city_readings = lookup_join(
        readings.select("city_id", *_HISTORY_COLUMNS),
        matching_cities,
        ["city_id"],
        ["reading_timestamp"],
    )
    return top_n(city_readings, newest_first(), limit).select(
        "position", *_HISTORY_COLUMNS
    )


def get_all_city_histories(
    readings: DataFrame, cities: DataFrame, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Return `get_city_history` results for all names as (place, position, ...); `place` is the lowercase name."""
    recent_readings = top_n_per_key(
        readings.select("city_id", *_HISTORY_COLUMNS),
        ["city_id"],
        newest_first(),
        limit,
    )
    with_place = recent_readings.join(
        cities.select("city_id", lower("city_name").alias("place")).dropna(), "city_id"
    )
    return top_n_per_key(with_place, ["place"], newest_first(), limit).select(
        "place", "position", *_HISTORY_COLUMNS
    )


def answer_searches(
    searches: DataFrame, readings: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return each search's current conditions and its `warehouse_history`, newest first.

    History is joined on the city name the provider returned, not the query text, and is empty if there is no match.
    It is computed only for cities that appear in the search results.
    """
    responses = materialize(
        build_current_conditions(classify_distinct_searches(searches)).withColumn(
            "place", lower("city.name")
        )
    )
    places = responses.select("place").distinct()
    matching_cities = materialize(
        cities.join(places, lower("city_name") == col("place"), "left_semi")
    )
    history = sort_array(collect_list(struct("position", *_HISTORY_COLUMNS))).alias(
        "history"
    )
    history_by_place = (
        get_all_city_histories(
            prefilter_by_keys(readings, matching_cities.select("city_id")),
            matching_cities,
        )
        .groupBy("place")
        .agg(history)
    )
    joined = lookup_join(
        responses, history_by_place, ["place"], spread_by=["request_id"], how="left"
    )
    return joined.withColumn("warehouse_history", coalesce("history", array())).drop(
        "place", "history"
    )


def rank_untracked_places(searches: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank places that match no stored city name by their number of successful searches."""
    tracked = cities.select(lower("city_name").alias("place")).distinct()
    untracked = materialize(
        get_successful_searches(searches)
        .groupBy(lower("city_name").alias("place"), "country")
        .agg(
            count("*").alias("searches"),
            count_distinct(utc_date("requested_at")).alias("search_days"),
            F.max("requested_at").alias("last_searched_at"),
        )
        .join(tracked, "place", "left_anti")
    )
    # N searches produce at most sqrt(2N) distinct counts, which bounds the size of this unpartitioned window.
    preceding_count = F.sum("count").over(Window.orderBy(desc("searches"))) - col(
        "count"
    )
    ranks = (
        untracked.groupBy("searches")
        .count()
        .select("searches", (preceding_count + 1).alias("demand_rank"))
    )
    ranked = lookup_join(untracked, ranks, ["searches"], spread_by=["place", "country"])
    return ranked.select(*untracked.columns, "demand_rank")


def find_nearest_stored_city(
    searches: DataFrame, readings: DataFrame, cities: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Find each successful search's nearest stored city within `radius_km` and its reading as of the search time."""
    successful = get_successful_searches(searches).select(
        "request_id",
        "requested_at",
        "latitude",
        "longitude",
        col("temp_celsius").alias("live_temp_celsius"),
    )
    successful, cities = run_concurrently(
        searches.sparkSession,
        partial(materialize, successful),
        partial(materialize, cities),
    )
    locations = successful.groupBy("latitude", "longitude").agg(
        F.min("request_id").alias("id")
    )
    nearest = (
        find_nearest_within_radius(
            to_points(locations, "id"),
            to_points(cities, "city_id"),
            SearchRadius(radius_km),
        )
        .join(locations, "id")
        .select(
            "latitude", "longitude", col("nearest_id").alias("city_id"), "distance_km"
        )
    )
    city_names = cities.select("city_id", "city_name")
    nearest_cities = lookup_join(
        nearest,
        city_names,
        ["city_id"],
        spread_by=["latitude", "longitude"],
        costly_rows=True,
    )
    enriched = materialize(
        lookup_join(
            successful,
            nearest_cities,
            ["latitude", "longitude"],
            spread_by=["request_id"],
            how="left",
        )
    )
    enriched = enriched.select(
        "request_id",
        "requested_at",
        "live_temp_celsius",
        "city_id",
        "city_name",
        "distance_km",
    )
    stored = readings.selectExpr(
        "city_id",
        "reading_timestamp AS stored_timestamp",
        "temp_celsius AS stored_temp_celsius",
    )
    return as_of_join(
        enriched, stored, "city_id", "requested_at", "stored_timestamp"
    ).drop("requested_at")


def join_with_latest_fetch(
    successful_searches: DataFrame, fetches: DataFrame, max_wait_seconds: int = HOUR
) -> DataFrame:
    """Join each search to its city's latest fetch within `max_wait_seconds`, adding its lag behind the live reading."""
    live = successful_searches.selectExpr(
        "request_id",
        "requested_at",
        "city_id",
        "reading_timestamp AS live_time",
        "temp_celsius AS live_temp_celsius",
    )
    polled = fetches.selectExpr(
        "city_id",
        "fetched_at",
        "fetch_id",
        "reading_timestamp AS polled_time",
        "temp_celsius AS polled_temp_celsius",
    )
    return (
        as_of_join(live, polled, "city_id", "requested_at", "fetched_at")
        .where(is_within_seconds("fetched_at", "requested_at", max_wait_seconds))
        .withColumn("age_s", seconds_between("polled_time", "live_time"))
        .drop("fetched_at", "polled_time", "live_time")
    )
