"""Transform raw bodies into readings: parse, flatten, deduplicate, validate, and split into clean and rejected rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, posexplode, xxhash64

from obslake.functions.bodies import try_fast_parse, payloads
from obslake.functions.instants import from_epoch
from obslake.operators.picking import first_per_key
from obslake.operators.rules import Rule, apply_rules
from obslake.schemas import CLEAN_SCHEMA, NATURAL_KEY, PAYLOAD_SCHEMA, REJECT_SCHEMA

# Validation rules for clean readings, in the order their error codes are reported.
_KEY_RULES = (
    Rule("NULL_CITY_ID", "city_id", required=True),
    Rule("NULL_READING_TIMESTAMP", "reading_timestamp", required=True),
)
STANDARD_RULES = (
    *_KEY_RULES,
    Rule("TEMP_OUT_OF_BOUNDS", "temp_celsius", low=-90, high=60),
    Rule("HUMIDITY_OUT_OF_BOUNDS", "humidity_pct", low=0, high=100),
    Rule("LATITUDE_OUT_OF_BOUNDS", "latitude", low=-90, high=90),
    Rule("LONGITUDE_OUT_OF_BOUNDS", "longitude", low=-180, high=180),
)

# Arrival order for observations, which are payloads stored already parsed, each with a sequence number.
ARRIVAL_ORDER = ("fetched_at", "fetch_id")


def envelope_arrival_order() -> list[Column | str]:
    """Return the raw store's arrival order. On timestamp ties, imported documents sort before polled payloads."""
    return [
        "fetched_at",
        col("document_id").isNull(),
        "document_id",
        "run_id",
        "location_id",
        "position",
    ]


def parse_bodies(df: DataFrame) -> DataFrame:
    """Parse and explode `body` into one row per payload, with a 1-based `position`, `is_corrupt` and its fields."""
    body = col("body")
    other_columns = [f"`{name}`" for name in df.columns if name != "body"]
    return (
        df.withColumn("_attempt", try_fast_parse(body))
        .select(
            *other_columns,
            posexplode(payloads(body, col("_attempt"))).alias("_index", "_payload"),
        )
        .selectExpr(
            *other_columns,
            "_index + 1 AS position",
            "_payload IS NULL AS is_corrupt",
            "_payload.*",
        )
    )


def parse_observations(envelopes: DataFrame) -> DataFrame:
    """Parse raw envelopes into observations. They have no sequence number, so `fetch_id` hashes the arrival order."""
    fetch_id = xxhash64(*envelope_arrival_order()).alias("fetch_id")
    return parse_bodies(envelopes).select(
        fetch_id, "location_name", "fetched_at", *PAYLOAD_SCHEMA.names
    )


def flatten(df: DataFrame) -> DataFrame:
    """Replace the payload's nested fields with the 13 reading columns. Other columns are kept."""
    return df.selectExpr(
        *(f"`{name}`" for name in df.columns if name not in PAYLOAD_SCHEMA.names),
        "id AS city_id",
        "name AS city_name",
        "sys.country AS country",
        "coord.lat AS latitude",
        "coord.lon AS longitude",
        "dt AS reading_timestamp",
        "main.temp AS temp_celsius",
        "main.feels_like AS feels_like_celsius",
        "main.humidity AS humidity_pct",
        "main.pressure AS pressure_hpa",
        "wind.speed AS wind_speed_m_s",
        "get(weather, 0).main AS weather_condition",
        "get(weather, 0).description AS weather_description",
    ).withColumn("reading_timestamp", from_epoch(col("reading_timestamp")))


def validate(readings: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Add `validation_errors` and `is_valid`. The natural key columns are always required, regardless of `rules`."""
    required_columns = {rule.column for rule in rules if rule.required}
    return apply_rules(
        readings,
        [*(rule for rule in _KEY_RULES if rule.column not in required_columns), *rules],
    )


def deduplicate_arrivals(
    readings: DataFrame,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Keep the earliest arrival per natural key (null-safe), with the given `columns` (default: all).

    The earliest row is kept even if only a later duplicate is valid, so a reading's validation result never changes.
    """
    return first_per_key(readings, NATURAL_KEY, order_by, columns)


def deduplicate_with_counts(
    readings: DataFrame,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate like `deduplicate_arrivals`, adding the input row count per key as `copies`."""
    return first_per_key(readings, NATURAL_KEY, order_by, columns, copies=count("*"))


def get_validated_arrivals(
    observations: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each reading's earliest arrival with its natural key, `is_valid` and the given `columns`.

    Rules are row-level, so they run before the shuffle, which lets unused columns be pruned from it.
    """
    return deduplicate_arrivals(validate(flatten(observations)), [*columns, "is_valid"])


def get_clean_arrivals(
    observations: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest arrivals that pass validation, with their natural key and the given `columns`."""
    return (
        get_validated_arrivals(observations, columns).where("is_valid").drop("is_valid")
    )


def with_processed_at(df: DataFrame, processed_at: datetime) -> DataFrame:
    """Add a `processed_at` column with the timestamp of the run that writes the rows."""
    return df.withColumn("processed_at", lit(processed_at))


def select_clean_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows in the clean layer schema. The input must be validated and have `processed_at`."""
    return validated.where("is_valid").select(*CLEAN_SCHEMA.names)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid rows in the quarantine schema. The input must be validated and have `processed_at`."""
    return validated.where("NOT is_valid").select(*REJECT_SCHEMA.names)
