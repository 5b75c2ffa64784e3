"""Readers for the <name>.parquet tables in a data directory: recorded traffic and the output of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from obslake.schemas import (
    BIGINT,
    BOOLEAN,
    CLEAN_SCHEMA,
    DOUBLE,
    INT,
    PAYLOAD_SCHEMA,
    REJECT_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from obslake.sources.provider import RecordedProvider

SCHEMAS = {
    "tracked_locations": record(location_id=BIGINT, location_name=STRING),
    "extraction_runs": record(run_id=BIGINT, started_at=TIMESTAMP, key_state=STRING),
    "provider_responses": record(
        run_id=BIGINT,
        location_id=BIGINT,
        attempt=INT,
        responded_at=TIMESTAMP,
        http_status=INT,
        elapsed_ms=INT,
        body=STRING,
    ),
    "raw_documents": record(
        document_id=BIGINT, location_name=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "raw_observations": record(
        record(fetch_id=BIGINT, location_name=STRING, fetched_at=TIMESTAMP),
        PAYLOAD_SCHEMA,
    ),
    "stored_readings": CLEAN_SCHEMA,
    "stored_rejects": REJECT_SCHEMA,
    "quality_rules": record(
        rule_id=BIGINT,
        rule_set=STRING,
        error_code=STRING,
        field_name=STRING,
        is_required=BOOLEAN,
        min_value=DOUBLE,
        max_value=DOUBLE,
    ),
    "search_requests": record(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        query_text=STRING,
        key_state=STRING,
        http_status=INT,
        body=STRING,
    ),
    "reading_requests": record(
        request_id=BIGINT, requested_at=TIMESTAMP, city_id=BIGINT, row_limit=INT
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from `path` using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_stream_with_schema(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the named table's schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(source_dir)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)


def load_recorded_polling(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, RecordedProvider]:
    """Return the scheduled runs, the tracked locations and a provider that replays recorded responses."""
    runs = read_table(spark, data_dir, "extraction_runs")
    locations = read_table(spark, data_dir, "tracked_locations")
    return (
        runs,
        locations,
        RecordedProvider(read_table(spark, data_dir, "provider_responses")),
    )
