"""Explicit schemas for every layer. Reads from the lake never rely on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The provider's JSON object for one reading, in metric units.
PAYLOAD_SCHEMA = record(
    id=BIGINT,
    name=STRING,
    dt=BIGINT,
    coord=record(lon=DOUBLE, lat=DOUBLE),
    sys=record(country=STRING),
    main=record(temp=DOUBLE, feels_like=DOUBLE, pressure=BIGINT, humidity=BIGINT),
    wind=record(speed=DOUBLE, deg=BIGINT),
    weather=ArrayType(record(main=STRING, description=STRING)),
)

# One record in the raw store. Imported files have a document_id; polled payloads have a run_id and a location_id.
ENVELOPE_SCHEMA = record(
    document_id=BIGINT,
    run_id=BIGINT,
    location_id=BIGINT,
    location_name=STRING,
    fetched_at=TIMESTAMP,
    object_key=STRING,
    body=STRING,
)

# The result of a fetch's final attempt.
_ATTEMPT_SCHEMA = record(attempts=INT, fetched_at=TIMESTAMP, http_status=INT)
RESPONSE_SCHEMA = record(_ATTEMPT_SCHEMA, body=STRING)
PLANNED_FETCH_SCHEMA = record(
    run_id=BIGINT, started_at=TIMESTAMP, location_id=BIGINT, location_name=STRING
)
FETCH_LOG_SCHEMA = record(PLANNED_FETCH_SCHEMA, _ATTEMPT_SCHEMA, outcome=STRING)

LEDGER_SCHEMA = record(
    run_id=BIGINT,
    started_at=TIMESTAMP,
    status=STRING,
    landed=BIGINT,
    total_readings=BIGINT,
    invalid_readings=BIGINT,
    fact_rows=BIGINT,
)

CITY_SCHEMA = record(
    city_id=BIGINT, city_name=STRING, country=STRING, latitude=DOUBLE, longitude=DOUBLE
)
_OBSERVATION_SCHEMA = record(
    reading_timestamp=TIMESTAMP,
    temp_celsius=DOUBLE,
    feels_like_celsius=DOUBLE,
    humidity_pct=BIGINT,
    pressure_hpa=BIGINT,
    wind_speed_m_s=DOUBLE,
    weather_condition=STRING,
    weather_description=STRING,
)
READING_SCHEMA = record(CITY_SCHEMA, _OBSERVATION_SCHEMA)
CLEAN_SCHEMA = record(READING_SCHEMA, processed_at=TIMESTAMP)
REJECT_SCHEMA = record(READING_SCHEMA, validation_errors=STRING, processed_at=TIMESTAMP)
COMPACTED_REJECT_SCHEMA = record(
    REJECT_SCHEMA, last_processed_at=TIMESTAMP, times_appended=BIGINT
)

DIMENSION_SCHEMA = record(record(city_key=BIGINT), CITY_SCHEMA)
FACT_SCHEMA = record(
    record(reading_key=BIGINT, city_id=BIGINT),
    _OBSERVATION_SCHEMA,
    processed_at=TIMESTAMP,
)
METRICS_SCHEMA = record(
    total_readings=BIGINT,
    avg_temp_c=DOUBLE,
    max_temp_c=DOUBLE,
    min_temp_c=DOUBLE,
    avg_humidity_pct=DOUBLE,
    avg_wind_speed=DOUBLE,
)

FETCH_KEY = ["run_id", "location_id"]
NATURAL_KEY = ["city_id", "reading_timestamp"]
CITY_ATTRIBUTES = ["city_name", "country", "latitude", "longitude"]
MEASURES = [
    "temp_celsius",
    "feels_like_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_m_s",
]
