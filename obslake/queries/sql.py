"""Shared SQL fragments for the DuckDB reference queries, written for readability rather than scale."""

from obslake.schemas import READING_SCHEMA

READING_COLUMNS = ", ".join(READING_SCHEMA.names)

METRICS = """count(*) AS total_readings, avg(temp_celsius) AS avg_temp_c,
    max(temp_celsius) AS max_temp_c, min(temp_celsius) AS min_temp_c,
    avg(humidity_pct) AS avg_humidity_pct, avg(wind_speed_m_s) AS avg_wind_speed"""

CITY_TIME_WINDOW = "(PARTITION BY city_id ORDER BY reading_timestamp)"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def utc_date(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def utc_hour(timestamp: str) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def format_iso_timestamp(timestamp: str) -> str:
    return f"replace(strftime(timezone('UTC', {timestamp}), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def object_key(name: str, timestamp: str) -> str:
    return f"""strftime(timezone('UTC', {timestamp}), '%Y/%m/%d/') || replace(lower({name}), ' ', '_')
        || strftime(timezone('UTC', {timestamp}), '_%Y%m%d_%H%M%S.json')"""


def distance_km(left_alias: str, right_alias: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({left_alias}.latitude - {right_alias}.latitude) / 2) ** 2
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
        * sin(radians({left_alias}.longitude - {right_alias}.longitude) / 2) ** 2)))"""


def filter_valid_coordinates(relation: str) -> str:
    return f"(FROM {relation} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"


def _extract_bigint(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '$.{path}' AS BIGINT), NULL)"


def _extract_double(path: str) -> str:
    is_number = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(doc ->> '$.{path}' AS DOUBLE), NULL)"


def _extract_string(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') = 'VARCHAR', doc ->> '$.{path}', NULL)"


def extract_payload_fields(documents: str) -> str:
    """Build a subquery that adds the payload fields extracted from each row's JSON object `doc`."""
    return f"""(SELECT *, {_extract_bigint("id")} AS id, {_extract_string("name")} AS name, {_extract_bigint("dt")} AS dt,
        struct_pack(lat := {_extract_double("coord.lat")}, lon := {_extract_double("coord.lon")}) AS coord,
        struct_pack(country := {_extract_string("sys.country")}) AS sys,
        struct_pack("temp" := {_extract_double("main.temp")}, feels_like := {_extract_double("main.feels_like")},
                    humidity := {_extract_bigint("main.humidity")}, pressure := {_extract_bigint("main.pressure")}) AS main,
        struct_pack(speed := {_extract_double("wind.speed")}, deg := {_extract_bigint("wind.deg")}) AS wind,
        [struct_pack(main := {_extract_string("weather[0].main")}, description := {_extract_string("weather[0].description")})] AS weather
        FROM {documents})"""


def parsed(relation: str) -> str:
    """Build a subquery that parses the `body` column into one row per payload."""
    return extract_payload_fields(
        f"""(
        SELECT * EXCLUDE (docs), unnest(docs) AS doc, generate_subscripts(docs, 1)::INT AS position
        FROM (SELECT *, CASE
                WHEN coalesce({strip_whitespace("body")}, '') = '' THEN []::JSON[]
                WHEN json_type(whole) = 'OBJECT' THEN [whole]
                WHEN json_type(whole) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(whole, '$[*]'))
                    THEN json_extract(whole, '$[*]')
                ELSE [NULL::JSON] END AS docs
              FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS whole FROM {relation})))"""
    )


def flatten_payloads(payloads: str) -> str:
    return f"""(SELECT *, id AS city_id, name AS city_name, p.sys.country AS country,
        p.coord.lat AS latitude, p.coord.lon AS longitude,
        to_timestamp(if(dt BETWEEN -62135596800 AND 253402300799, dt, NULL)) AS reading_timestamp,
        p.main.temp AS temp_celsius, p.main.feels_like AS feels_like_celsius, p.main.humidity AS humidity_pct,
        p.main.pressure AS pressure_hpa, p.wind.speed AS wind_speed_m_s,
        weather[1].main AS weather_condition, weather[1].description AS weather_description
        FROM {payloads} AS p)"""


def validate(readings: str) -> str:
    return f"""(SELECT *, concat_ws(', ',
            if(city_id IS NULL, 'NULL_CITY_ID', NULL),
            if(reading_timestamp IS NULL, 'NULL_READING_TIMESTAMP', NULL),
            if(temp_celsius NOT BETWEEN -90 AND 60, 'TEMP_OUT_OF_BOUNDS', NULL),
            if(humidity_pct NOT BETWEEN 0 AND 100, 'HUMIDITY_OUT_OF_BOUNDS', NULL),
            if(latitude NOT BETWEEN -90 AND 90, 'LATITUDE_OUT_OF_BOUNDS', NULL),
            if(longitude NOT BETWEEN -180 AND 180, 'LONGITUDE_OUT_OF_BOUNDS', NULL)) AS validation_errors,
        validation_errors = '' AS is_valid FROM {readings})"""


def deduplicate(readings: str, order_by: str) -> str:
    return f"""(FROM {readings}
        QUALIFY row_number() OVER (PARTITION BY city_id, reading_timestamp ORDER BY {order_by}) = 1)"""


def apply_quality_gate(validated_readings: str) -> str:
    """Build a subquery that returns all rows, or none if more than 20% are invalid."""
    return f"(FROM {validated_readings} QUALIFY 5 * count(*) FILTER (NOT is_valid) OVER () <= count(*) OVER ())"


def latest_per_city(readings: str) -> str:
    return f"(FROM {readings} QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY reading_timestamp DESC) = 1)"


def with_latest_city(readings: str) -> str:
    """Build a subquery that replaces each reading's city attributes with those from the city's latest reading."""
    return f"""(WITH readings AS {readings}
        SELECT r.* EXCLUDE (city_name, country, latitude, longitude), c.city_name, c.country, c.latitude, c.longitude
        FROM readings r JOIN {latest_per_city("readings")} c USING (city_id))"""


def number_runs(readings: str, start_condition: str) -> str:
    """Add a per-city `run` number that increments when `start_condition` is true. The condition may use window `w`."""
    return f"""(SELECT *, count(*) FILTER (starts) OVER {CITY_TIME_WINDOW} AS run
        FROM (SELECT *, row_number() OVER w = 1 OR {start_condition} AS starts
              FROM {readings} WINDOW w AS {CITY_TIME_WINDOW}))"""


def any_column_changed(*columns: str) -> str:
    return " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in columns
    )


_NUMERIC_COLUMNS = [
    field.name
    for field in READING_SCHEMA
    if field.dataType.simpleString() in ("bigint", "double")
]
_RULE_VALUE = (
    "CASE field_name "
    + " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in _NUMERIC_COLUMNS)
    + " END"
)
_RULE_VALUE_IS_NULL = (
    "CASE field_name "
    + " ".join(f"WHEN '{name}' THEN {name} IS NULL" for name in READING_SCHEMA.names)
    + " END"
)
VIOLATES_RULE = f"""((is_required AND {_RULE_VALUE_IS_NULL}) OR {_RULE_VALUE} < min_value OR {_RULE_VALUE} > max_value
    OR (isnan({_RULE_VALUE}) AND coalesce(min_value, max_value) IS NOT NULL))"""

OBSERVATIONS = validate(flatten_payloads("raw_observations"))
DISTINCT_OBSERVATIONS = validate(
    flatten_payloads("(SELECT DISTINCT * FROM raw_observations)")
)
FIRST_ARRIVALS = deduplicate(OBSERVATIONS, "fetched_at, fetch_id")
CLEAN_ARRIVALS = f"(FROM {FIRST_ARRIVALS} WHERE is_valid)"
DOCUMENT_ARRIVALS = deduplicate(
    validate(flatten_payloads(parsed("raw_documents"))),
    "fetched_at, document_id, position",
)

CITIES = latest_per_city("stored_readings")
READINGS_WITH_CITY = with_latest_city("(FROM stored_readings)")
MERGED_HISTORY = f"""(
    SELECT {READING_COLUMNS}, 'stored' AS origin FROM stored_readings
    UNION ALL
    SELECT {READING_COLUMNS}, 'inserted'
    FROM {CLEAN_ARRIVALS} ANTI JOIN stored_readings USING (city_id, reading_timestamp))"""

FETCHES = f"""(
    SELECT r.run_id, started_at, l.location_id, {strip_whitespace("location_name")} AS location_name,
        n::INT AS attempts, responded_at AS fetched_at, http_status, body,
        CASE WHEN http_status IS NULL THEN 'no_answer'
             WHEN http_status IN (429, 500, 502, 503, 504) THEN 'retries_exhausted'
             WHEN http_status = 404 THEN 'not_found'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN json_valid(body) THEN 'ok' ELSE 'bad_body' END AS outcome
    FROM extraction_runs r
    JOIN tracked_locations l ON key_state = 'set' AND {strip_whitespace("location_name")} <> ''
    JOIN range(1, 4) AS attempts(n) ON true
    LEFT JOIN provider_responses p ON (p.run_id, p.location_id, p.attempt) = (r.run_id, l.location_id, n)
    WHERE n = 3 OR http_status NOT IN (429, 500, 502, 503, 504)
    QUALIFY row_number() OVER (PARTITION BY r.run_id, l.location_id ORDER BY n) = 1)"""

_SEARCH_DOCUMENTS = "(SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS doc FROM search_requests)"
SEARCHES = f"""(SELECT *, CASE
        WHEN coalesce({strip_whitespace("query_text")}, '') = '' OR length(query_text) > 100 THEN 422
        WHEN key_state IS DISTINCT FROM 'set' THEN 503
        WHEN http_status = 404 THEN 404
        WHEN http_status < 400 AND json_type(doc, '$.weather[0]') = 'OBJECT'
            AND city_name IS NOT NULL AND reading_timestamp IS NOT NULL
            AND latitude + longitude + temp_celsius + feels_like_celsius + humidity_pct + pressure_hpa IS NOT NULL
        THEN 200 ELSE 502 END AS status
    FROM {flatten_payloads(extract_payload_fields(_SEARCH_DOCUMENTS))})"""
SUCCESSFUL_SEARCHES = f"(FROM {SEARCHES} WHERE status = 200)"
