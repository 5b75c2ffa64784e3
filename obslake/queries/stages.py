"""Queries that run the extract, transform and load stages on recorded traffic, individually and end to end."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from obslake.errors import (
    AllFetchesFailedError,
    QualityGateError,
    MissingApiKeyError,
    EmptySourceError,
)
from obslake.functions.instants import now
from obslake.jobs.end_to_end import run_all_stages, backfill_runs
from obslake.jobs.extract import extract
from obslake.jobs.load import load
from obslake.jobs.transform import transform
from obslake.plans.readings import deduplicate_with_counts, flatten, parse_bodies
from obslake.plans.star import join_city_dimension
from obslake.queries import sql
from obslake.schemas import CITY_ATTRIBUTES, CLEAN_SCHEMA, READING_SCHEMA
from obslake.sources.datasets import read_table, load_recorded_polling, table_path
from obslake.sources.lake import Lake


def load_stored_readings(lake: Lake, data_dir: str) -> Lake:
    """Load the stored readings into the lake's warehouse. Nothing is published if the source is empty."""
    with suppress(EmptySourceError):
        load(lake, table_path(data_dir, "stored_readings"))
    return lake


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all tracked locations for every run, with retries, and return one raw row per landed payload."""
    lake = Lake.temporary(spark)
    extract(lake, *load_recorded_polling(spark, data_dir))
    return lake.raw.read().selectExpr(
        "run_id",
        "location_id",
        "location_name",
        "fetched_at",
        "object_key",
        "body AS payload",
    )


EXTRACT_TO_BRONZE_SQL = f"""
    SELECT run_id, location_id, location_name, fetched_at,
           {sql.object_key("location_name", "fetched_at")} AS object_key, body AS payload
    FROM {sql.FETCHES} WHERE outcome = 'ok'"""


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw documents and flatten their payloads without validation. A corrupt body yields one flagged row."""
    lake = Lake.temporary(spark)
    lake.raw.land(read_table(spark, data_dir, "raw_documents"))
    payloads = parse_bodies(lake.raw.read().select("document_id", "body")).withColumn(
        "wind_deg", col("wind.deg")
    )
    return flatten(payloads).select(
        "document_id", "position", "is_corrupt", *READING_SCHEMA.names, "wind_deg"
    )


SCAN_RAW_JSON_SQL = f"""
    SELECT document_id, position, doc IS NULL AS is_corrupt, {sql.READING_COLUMNS}, wind.deg AS wind_deg
    FROM {sql.flatten_payloads(sql.parsed("raw_documents"))}"""


def transform_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw documents and return the clean layer, which is empty if a quality gate fails."""
    lake = Lake.temporary(spark)
    lake.raw.land(read_table(spark, data_dir, "raw_documents"))
    with suppress(QualityGateError):
        transform(lake)
    return lake.clean.read()


# Excludes processed_at, which depends on when the job runs.
CLEAN_DOCUMENT_READINGS_SQL = f"SELECT {sql.READING_COLUMNS} FROM {sql.apply_quality_gate(sql.DOCUMENT_ARRIVALS)} WHERE is_valid"


def transform_to_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the observations and return the newly quarantined rows, or no rows if a quality gate fails."""
    lake, run_time = Lake.temporary(spark), now()
    lake.quarantine.append(read_table(spark, data_dir, "stored_rejects"))
    arrivals = deduplicate_with_counts(
        flatten(read_table(spark, data_dir, "raw_observations")), READING_SCHEMA.names
    )
    with suppress(QualityGateError):
        transform(lake, arrivals, processed_at=run_time)
    return lake.quarantine.read().where(col("processed_at") == lit(run_time))


# Excludes processed_at, which depends on when the job runs.
NEW_REJECTS_SQL = f"""
    SELECT {sql.READING_COLUMNS}, validation_errors
    FROM {sql.apply_quality_gate(sql.FIRST_ARRIVALS)} n
    ANTI JOIN stored_rejects o
        ON n.city_id IS NOT DISTINCT FROM o.city_id AND n.reading_timestamp IS NOT DISTINCT FROM o.reading_timestamp
    WHERE NOT is_valid"""


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse from the stored readings and return the fact table joined to the city dimension."""
    cities, readings, _ = load_stored_readings(
        Lake.temporary(spark), data_dir
    ).warehouse.open(missing_ok=True)
    return join_city_dimension(readings, cities, "city_key", *CITY_ATTRIBUTES).select(
        "reading_key", "city_key", *CLEAN_SCHEMA.names
    )


BUILD_WAREHOUSE_SQL = f"""
    SELECT row_number() OVER (ORDER BY reading_timestamp, city_id) AS reading_key,
           dense_rank() OVER (ORDER BY city_id) AS city_key, {sql.READING_COLUMNS}, processed_at
    FROM {sql.READINGS_WITH_CITY}"""


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw documents, run all stages and return the published city metrics, or no rows if a stage fails."""
    lake = Lake.temporary(spark)
    lake.raw.land(read_table(spark, data_dir, "raw_documents"))
    with suppress(MissingApiKeyError, AllFetchesFailedError, QualityGateError):
        run_all_stages(lake, *load_recorded_polling(spark, data_dir))
    return lake.warehouse.open(missing_ok=True).metrics


_ALL_BODIES = """(SELECT fetched_at, document_id, body FROM raw_documents
    UNION ALL BY NAME SELECT fetched_at, run_id, location_id, body FROM landed)"""
_ALL_ARRIVALS = sql.deduplicate(
    sql.validate(sql.flatten_payloads(sql.parsed(_ALL_BODIES))),
    "fetched_at, document_id NULLS LAST, run_id, location_id, position",
)
RUN_END_TO_END_SQL = f"""
    WITH landed AS (FROM {sql.FETCHES} WHERE outcome = 'ok'),
         clean AS (FROM {sql.apply_quality_gate(_ALL_ARRIVALS)} WHERE is_valid AND EXISTS (FROM landed))
    SELECT city_name, country, {sql.METRICS} FROM {sql.with_latest_city("(FROM clean)")} GROUP BY ALL"""


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scheduled runs into an empty lake and return the ledger of each run's status and row counts."""
    lake = Lake.temporary(spark)
    backfill_runs(lake, *load_recorded_polling(spark, data_dir))
    return lake.ledger.read().drop("started_at")


_RUN_ARRIVALS = sql.deduplicate(
    sql.validate(sql.flatten_payloads(sql.parsed("payloads"))),
    "started_at, run_id, fetched_at, location_id, position",
)
SCHEDULED_RUNS_SQL = f"""
    WITH payloads AS (FROM {sql.FETCHES} WHERE outcome = 'ok'),
         arrivals AS {_RUN_ARRIVALS},
         counted AS (
            SELECT r.*, (SELECT count(*) FROM payloads p WHERE p.run_id = r.run_id) AS landed,
                   count(a.run_id) AS total_readings, count(*) FILTER (NOT is_valid) AS invalid_readings
            FROM extraction_runs r LEFT JOIN arrivals a ON (a.started_at, a.run_id) <= (r.started_at, r.run_id)
            GROUP BY r.run_id, r.started_at, r.key_state),
         judged AS (
            SELECT *, CASE WHEN key_state IS DISTINCT FROM 'set' THEN 'no_key'
                           WHEN landed = 0 THEN 'all_fetches_failed'
                           WHEN total_readings = 0 THEN 'empty'
                           WHEN 5 * invalid_readings > total_readings THEN 'error_rate'
                           ELSE 'published' END AS status
            FROM counted)
    SELECT run_id, status, landed, total_readings, invalid_readings,
           max(if(status = 'published', total_readings - invalid_readings, 0))
               OVER (ORDER BY started_at, run_id) AS fact_rows
    FROM judged"""
