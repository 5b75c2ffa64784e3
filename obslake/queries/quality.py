"""Data quality queries on the raw history and quarantined readings."""

from pyspark.sql import DataFrame, SparkSession

from obslake.plans import quality
from obslake.plans.drift import profile_json_fields, list_schema_paths
from obslake.plans.quarantine import count_rejects_by_day_and_reason
from obslake.queries import sql
from obslake.sources.datasets import read_table


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with raw, deduplicated and invalid counts, the error rate and the quality gate result."""
    return quality.audit_observations(read_table(spark, data_dir, "raw_observations"))


QUALITY_AUDIT_SQL = f"""
    SELECT raw_rows, deduplicated_rows, raw_rows - deduplicated_rows AS collapsed_rows, invalid_rows,
           invalid_rows / nullif(deduplicated_rows, 0) AS error_rate,
           CASE WHEN deduplicated_rows = 0 THEN 'empty'
                WHEN 5 * invalid_rows > deduplicated_rows THEN 'error_rate' ELSE 'pass' END AS verdict
    FROM (SELECT (SELECT count(*) FROM raw_observations) AS raw_rows, count(*) AS deduplicated_rows,
                 count(*) FILTER (NOT is_valid) AS invalid_rows
          FROM {sql.FIRST_ARRIVALS})"""


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate for each hour, both on the cumulative history and on that hour alone."""
    return quality.gate_by_hour(read_table(spark, data_dir, "raw_observations"))


GATE_HISTORY_SQL = f"""
    SELECT *, total_invalid / total_readings AS error_rate, 5 * total_invalid > total_readings AS gate_tripped,
           5 * new_invalid > new_readings AS hour_over_limit
    FROM (SELECT *, (sum(new_readings) OVER w)::BIGINT AS total_readings,
                 (sum(new_invalid) OVER w)::BIGINT AS total_invalid
          FROM (SELECT {sql.utc_hour("fetched_at")} AS fetch_hour, count(*) AS new_readings,
                       count(*) FILTER (NOT is_valid) AS new_invalid
                FROM {sql.FIRST_ARRIVALS} GROUP BY ALL)
          WINDOW w AS (ORDER BY fetch_hour))"""


def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per rule. Reads the raw history because nothing is quarantined when the quality gate fails."""
    return quality.failures_by_rule(read_table(spark, data_dir, "raw_observations"))


RULE_FAILURES_SQL = f"""
    SELECT error_code, count(*) AS readings, count(*) FILTER (validation_errors NOT LIKE '%,%') AS sole_reason,
           count(DISTINCT city_id) AS cities, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM {sql.FIRST_ARRIVALS}, unnest(string_split(validation_errors, ', ')) AS reasons(error_code)
    WHERE NOT is_valid GROUP BY error_code"""


def validate_with_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings each configured rule set would reject, with their validation errors."""
    rule_sets = quality.load_rule_sets(read_table(spark, data_dir, "quality_rules"))
    return quality.rejects_by_rule_set(
        read_table(spark, data_dir, "raw_observations"), rule_sets
    )


VALIDATE_WITH_RULE_SETS_SQL = f"""
    SELECT rule_set, fetch_id, city_id, reading_timestamp,
           string_agg(error_code, ', ' ORDER BY rule_id) AS validation_errors, count(*)::INT AS error_count
    FROM {sql.FIRST_ARRIVALS} JOIN quality_rules ON {sql.VIOLATES_RULE} GROUP BY ALL"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with conflicting duplicates and flag those where an invalid first copy is kept over a valid one."""
    return quality.conflicting_copies(read_table(spark, data_dir, "raw_observations"))


DUPLICATE_CONFLICTS_SQL = f"""
    SELECT city_id, reading_timestamp, count(*) AS copies, count(DISTINCT ({sql.READING_COLUMNS})) AS versions,
           count(*) FILTER (is_valid) AS clean_copies,
           first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
           NOT first(is_valid ORDER BY fetched_at, fetch_id) AND clean_copies > 0 AS good_copy_lost
    FROM {sql.DISTINCT_OBSERVATIONS} WHERE city_id IS NOT NULL AND reading_timestamp IS NOT NULL
    GROUP BY city_id, reading_timestamp HAVING versions > 1"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's raw row count against its duplicate, rejected, already stored and new rows."""
    stored_readings = read_table(spark, data_dir, "stored_readings")
    return quality.reconcile(
        read_table(spark, data_dir, "raw_observations"), stored_readings
    )


RECONCILE_LAYERS_SQL = f"""
    SELECT city_id, count(*) AS raw_rows, count(*) FILTER (copy > 1) AS duplicate_rows,
           count(*) FILTER (copy = 1 AND NOT is_valid) AS rejected_rows,
           count(*) FILTER (copy = 1 AND is_valid AND processed_at IS NOT NULL) AS already_stored_rows,
           count(*) FILTER (copy = 1 AND is_valid AND processed_at IS NULL) AS new_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY city_id, reading_timestamp ORDER BY fetched_at, fetch_id) AS copy
          FROM {sql.OBSERVATIONS})
    LEFT JOIN stored_readings USING (city_id, reading_timestamp) GROUP BY city_id"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the raw documents, and whether the field is in the fixed schema."""
    return profile_json_fields(read_table(spark, data_dir, "raw_documents"))


SCHEMA_DRIFT_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT document_id, fetched_at, NULL::VARCHAR AS path, doc AS node FROM {sql.parsed("raw_documents")}
        UNION ALL
        SELECT document_id, fetched_at,
               if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, member.key)), member.value
        FROM nodes, json_each(node) AS member WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
    SELECT path,
           CASE coalesce(json_type(node), 'NULL') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' ELSE 'integer' END AS json_type,
           path IN {tuple(list_schema_paths())} AS in_schema,
           count(DISTINCT document_id) AS documents, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM nodes WHERE path IS NOT NULL AND coalesce(json_type(node), 'NULL') NOT IN ('ARRAY', 'OBJECT') GROUP BY ALL"""


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined readings by date and reason, deduplicating repeated appends."""
    return count_rejects_by_day_and_reason(
        read_table(spark, data_dir, "stored_rejects")
    )


QUARANTINE_REPORT_SQL = f"""
    WITH rejects AS (
        SELECT city_id, reading_timestamp, count(*) AS copies,
               list_distinct([code FOR code IN string_split(validation_errors, ', ') IF code <> '']) AS codes
        FROM stored_rejects GROUP BY {sql.READING_COLUMNS}, validation_errors)
    SELECT {sql.utc_date("reading_timestamp")} AS reading_date, error_code, count(*) AS rejects,
           count(*) FILTER (len(codes) = 1) AS sole_reason, count(DISTINCT city_id) AS cities,
           sum(copies)::BIGINT AS stored_rows
    FROM rejects, unnest(codes) AS reasons(error_code) GROUP BY ALL"""
