"""Queries that run the incremental and housekeeping jobs on a copy of the stored layers."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from obslake.errors import QualityGateError
from obslake.functions.instants import now
from obslake.jobs import history, housekeeping, incremental
from obslake.jobs.transform import transform
from obslake.operators.rules import Rule
from obslake.plans.quality import load_rule_sets
from obslake.queries import sql
from obslake.schemas import READING_SCHEMA
from obslake.session import run_concurrently
from obslake.sources.datasets import read_table
from obslake.sources.lake import Lake


def _create_lake_with_stored_readings(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    lake.clean.append(read_table(spark, data_dir, "stored_readings"))
    return lake


def _load_relaxed_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    return load_rule_sets(
        read_table(spark, data_dir, "quality_rules").where("rule_set = 'relaxed'")
    ).get("relaxed", [])


def merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the observations into the clean layer and return it, marking each reading as 'stored' or 'inserted'."""
    lake = _create_lake_with_stored_readings(spark, data_dir)
    run_time = now()
    incremental.merge_batch(
        lake, read_table(spark, data_dir, "raw_observations"), run_time
    )
    origin = when(col("processed_at") == lit(run_time), "inserted").otherwise("stored")
    return lake.clean.read().select(*READING_SCHEMA.names, origin.alias("origin"))


MERGE_NEW_READINGS_SQL = f"FROM {sql.MERGED_HISTORY}"


def upsert_revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider's latest valid revisions into the stored readings and return the inserts and updates."""
    lake = _create_lake_with_stored_readings(spark, data_dir)
    return incremental.apply_revisions(
        lake, read_table(spark, data_dir, "raw_observations")
    )


UPSERT_REVISED_READINGS_SQL = f"""
    SELECT n.*, if(o.city_id IS NULL, 'insert', 'update') AS action, o.temp_celsius AS old_temp_celsius
    FROM (SELECT {sql.READING_COLUMNS}, fetch_id
          FROM {sql.deduplicate(f"{sql.OBSERVATIONS} WHERE is_valid", "fetched_at DESC, fetch_id DESC")}) n
    LEFT JOIN stored_readings o USING (city_id, reading_timestamp)
    WHERE {" OR ".join(f"n.{name} IS DISTINCT FROM o.{name}" for name in READING_SCHEMA.names)}"""


def upsert_dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension from the stored readings, upsert the observations, and return it with change types."""
    cities = incremental.CityDimension(Lake.temporary(spark))
    cities.apply_readings(read_table(spark, data_dir, "stored_readings"))
    cities.apply_batch(read_table(spark, data_dir, "raw_observations"))
    return cities.read()


UPSERT_DIM_CITIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY city_id) AS city_key, city_id, n.city_name, n.country, n.latitude, n.longitude,
           n.reading_timestamp AS as_of,
           CASE WHEN o.city_id IS NULL THEN 'inserted'
                WHEN (n.city_name, n.country, n.latitude, n.longitude)
                     IS DISTINCT FROM (o.city_name, o.country, o.latitude, o.longitude) THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM {sql.latest_per_city(sql.MERGED_HISTORY)} n LEFT JOIN {sql.CITIES} o USING (city_id)"""


def refresh_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the observations to the stored metrics table and return it with the number of readings added."""
    metrics = incremental.IncrementalCityMetrics(
        _create_lake_with_stored_readings(spark, data_dir)
    )
    metrics.refresh()
    metrics.apply_batch(read_table(spark, data_dir, "raw_observations"))
    return metrics.read()


REFRESH_CITY_METRICS_SQL = f"""
    SELECT city_name, country, {sql.METRICS}, count(*) FILTER (origin = 'inserted') AS added_readings
    FROM {sql.with_latest_city(sql.MERGED_HISTORY)} GROUP BY ALL"""


def compact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the quarantine and return the deduplicated rejects, with when and how often each was appended."""
    lake = Lake.temporary(spark)
    lake.quarantine.append(read_table(spark, data_dir, "stored_rejects"))
    housekeeping.compact_quarantine(lake)
    return housekeeping.compacted_quarantine(lake).read()


COMPACT_QUARANTINE_SQL = f"""
    SELECT {sql.READING_COLUMNS}, validation_errors, min(processed_at) AS processed_at,
           max(processed_at) AS last_processed_at, count(*) AS times_appended
    FROM stored_rejects GROUP BY ALL"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate rejects with the 'relaxed' rules, add released ones to the clean layer, and return each outcome."""
    lake = _create_lake_with_stored_readings(spark, data_dir)
    rejects = read_table(spark, data_dir, "stored_rejects")
    return housekeeping.release_from_quarantine(
        lake, _load_relaxed_rules(spark, data_dir), rejects
    )


REPLAY_QUARANTINE_SQL = f"""
    SELECT {sql.READING_COLUMNS},
           CASE WHEN is_rejected THEN 'rejected'
                WHEN (city_id, reading_timestamp) IN (SELECT (city_id, reading_timestamp) FROM stored_readings)
                    THEN 'known'
                WHEN count(*) OVER (PARTITION BY city_id, reading_timestamp, is_rejected) > 1 THEN 'conflict'
                ELSE 'released' END AS outcome
    FROM (SELECT *, city_id IS NULL OR reading_timestamp IS NULL
                    OR EXISTS (FROM quality_rules WHERE rule_set = 'relaxed' AND {sql.VIOLATES_RULE}) AS is_rejected
          FROM (SELECT DISTINCT {sql.READING_COLUMNS} FROM stored_rejects))"""


def compact_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw store and return each document's partition date, body size and body SHA-256 digest."""
    lake = Lake.temporary(spark)
    housekeeping.compact_documents(lake, read_table(spark, data_dir, "raw_documents"))
    partition_date = regexp_replace(
        input_file_name(), r"^.*/year=(\d+)/month=(\d+)/day=(\d+)/[^/]*$", "$1-$2-$3"
    )
    return lake.raw.read().select(
        "document_id",
        "location_name",
        "fetched_at",
        partition_date.cast("date").alias("fetch_date"),
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


COMPACT_RAW_STORE_SQL = f"""
    SELECT document_id, location_name, fetched_at, {sql.utc_date("fetched_at")} AS fetch_date,
           strlen(body) AS body_bytes, sha256(body) AS body_sha256
    FROM raw_documents"""


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention and return the temperatures: full detail for the last seven days, daily rollups before that."""
    lake = _create_lake_with_stored_readings(spark, data_dir)
    housekeeping.apply_retention(lake)
    return housekeeping.temperature_history(lake)


def _retention_tiers_sql(readings: str) -> str:
    return f"""
    SELECT city_id, if(is_kept, reading_timestamp, timezone('UTC', day::TIMESTAMP)) AS period_start,
           if(is_kept, 'detail', 'daily') AS tier, count(*) AS readings,
           avg(temp_celsius) AS avg_temp_c, min(temp_celsius) AS min_temp_c, max(temp_celsius) AS max_temp_c
    FROM (SELECT *, {sql.utc_date("reading_timestamp")} AS day, day >= max(day) OVER () - 6 AS is_kept
          FROM {readings})
    GROUP BY ALL"""


APPLY_RETENTION_SQL = _retention_tiers_sql("stored_readings")


def maintain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run revisions, quarantine replay, retention, transform and retention again, then return both history tiers."""
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda: history.add_readings(
            lake, read_table(spark, data_dir, "stored_readings")
        ),
        lambda: lake.quarantine.append(read_table(spark, data_dir, "stored_rejects")),
        lambda: lake.raw.land(
            read_table(spark, data_dir, "raw_documents"), compressed=True
        ),
    )
    incremental.apply_revisions(lake, read_table(spark, data_dir, "raw_observations"))
    housekeeping.release_from_quarantine(lake, _load_relaxed_rules(spark, data_dir))
    housekeeping.apply_retention(lake)
    with suppress(QualityGateError):
        transform(lake)
    housekeeping.apply_retention(lake)
    return housekeeping.temperature_history(lake)


_VERSIONS = f"""(
    SELECT 1 AS precedence, {sql.READING_COLUMNS} FROM ({UPSERT_REVISED_READINGS_SQL})
    UNION ALL SELECT 2, {sql.READING_COLUMNS} FROM stored_readings
    UNION ALL SELECT 3, {sql.READING_COLUMNS} FROM ({REPLAY_QUARANTINE_SQL}) WHERE outcome = 'released'
    UNION ALL SELECT 4, {sql.READING_COLUMNS} FROM {sql.apply_quality_gate(sql.DOCUMENT_ARRIVALS)} WHERE is_valid)"""
MAINTAIN_HISTORY_SQL = _retention_tiers_sql(sql.deduplicate(_VERSIONS, "precedence"))
