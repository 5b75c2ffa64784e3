"""Queries for the individual transform steps, useful for tracing a payload through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.text import object_key
from obslake.plans import readings
from obslake.queries import sql
from obslake.schemas import NATURAL_KEY, READING_SCHEMA
from obslake.sources.datasets import read_table


def raw_object_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw document's object key in the one-file-per-payload layout."""
    documents = read_table(spark, data_dir, "raw_documents")
    return documents.select(
        "document_id", object_key("location_name", "fetched_at").alias("object_key")
    )


RAW_OBJECT_KEY_SQL = f"""
    SELECT document_id, {sql.object_key("location_name", "fetched_at")} AS object_key FROM raw_documents"""


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten observations to the 13 reading columns, with the epoch as a timestamp and the first weather condition."""
    return readings.flatten(read_table(spark, data_dir, "raw_observations"))


FLATTEN_READINGS_SQL = f"SELECT fetch_id, location_name, fetched_at, {sql.READING_COLUMNS} FROM {sql.OBSERVATIONS}"


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the earliest arrival of each along with its occurrence count."""
    return readings.deduplicate_with_counts(flatten_readings(spark, data_dir)).select(
        "fetch_id", *READING_SCHEMA.names, "copies"
    )


_OBSERVATIONS_WITH_COUNTS = f"(SELECT *, count(*) OVER (PARTITION BY city_id, reading_timestamp) AS copies FROM {sql.OBSERVATIONS})"
DEDUP_READINGS_SQL = f"""
    SELECT fetch_id, {sql.READING_COLUMNS}, copies FROM {sql.deduplicate(_OBSERVATIONS_WITH_COUNTS, "fetched_at, fetch_id")}"""


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated reading with the error codes of all validation rules it fails."""
    observations = read_table(spark, data_dir, "raw_observations")
    validated = readings.get_validated_arrivals(
        observations, ["fetch_id", "validation_errors"]
    )
    return validated.select("fetch_id", *NATURAL_KEY, "validation_errors", "is_valid")


VALIDATE_READINGS_SQL = f"""
    SELECT fetch_id, city_id, reading_timestamp, validation_errors, is_valid FROM {sql.FIRST_ARRIVALS}"""


def _prepare_for_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate the readings, setting processed_at to the latest fetch time."""
    last_fetch = (
        read_table(spark, data_dir, "raw_observations")
        .agg(F.max("fetched_at"))
        .scalar()
    )
    return readings.with_processed_at(
        readings.validate(
            readings.deduplicate_arrivals(flatten_readings(spark, data_dir))
        ),
        last_fetch,
    )


_LAST_FETCH = "(SELECT max(fetched_at) FROM raw_observations) AS processed_at"


def route_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations routed to the clean layer, ignoring the quality gates."""
    return readings.select_clean_rows(_prepare_for_routing(spark, data_dir))


ROUTE_CLEAN_SQL = (
    f"SELECT {sql.READING_COLUMNS}, {_LAST_FETCH} FROM {sql.CLEAN_ARRIVALS}"
)


def route_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations routed to quarantine. Useful when a failed quality gate prevents writing them."""
    return readings.rejected_rows(_prepare_for_routing(spark, data_dir))


ROUTE_QUARANTINE_SQL = f"""
    SELECT {sql.READING_COLUMNS}, validation_errors, {_LAST_FETCH} FROM {sql.FIRST_ARRIVALS} WHERE NOT is_valid"""
