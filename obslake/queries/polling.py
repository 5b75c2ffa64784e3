"""Queries on the outcomes, reliability and efficiency of provider polling."""

from pyspark.sql import DataFrame, SparkSession

from obslake.plans import fetching
from obslake.queries import sql
from obslake.sources.datasets import read_table, load_recorded_polling


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's attempt count, final HTTP status and outcome under the retry policy."""
    runs, locations, provider = load_recorded_polling(spark, data_dir)
    fetches = provider.fetch(fetching.plan_fetches(runs, locations))
    return fetches.select("run_id", "location_id", "attempts", "http_status", "outcome")


FETCH_OUTCOMES_SQL = (
    f"SELECT run_id, location_id, attempts, http_status, outcome FROM {sql.FETCHES}"
)


def gate_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's total and successful fetch counts and whether downstream stages may proceed."""
    runs = read_table(spark, data_dir, "extraction_runs")
    return fetching.compute_extraction_status(runs, fetch_outcomes(spark, data_dir))


GATE_EXTRACTION_SQL = f"""
    SELECT run_id, r.started_at, count(outcome) AS fetches, count(*) FILTER (outcome = 'ok') AS landed,
           CASE WHEN key_state IS DISTINCT FROM 'set' THEN 'no_key'
                WHEN landed = 0 THEN 'all_fetches_failed' ELSE 'ok' END AS status
    FROM extraction_runs r LEFT JOIN {sql.FETCHES} USING (run_id)
    GROUP BY run_id, r.started_at, key_state"""


def provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize provider throttling, errors, timeouts and latency per run."""
    return fetching.summarize_provider_health(
        read_table(spark, data_dir, "provider_responses")
    )


PROVIDER_HEALTH_SQL = """
    SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS p50_ms, times[(len(times) * 95 + 99) // 100] AS p95_ms
    FROM (SELECT run_id, count(*) AS attempts, count(DISTINCT location_id) AS locations,
                 count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status = 429) AS throttled,
                 count(*) FILTER (http_status >= 500) AS server_errors,
                 count(*) FILTER (http_status IS NULL) AS unanswered,
                 list(elapsed_ms ORDER BY elapsed_ms) FILTER (http_status IS NOT NULL) AS times
          FROM (SELECT DISTINCT * FROM provider_responses) GROUP BY run_id)"""


def retry_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often fetches succeed on the second or third attempt, grouped by the initial failure."""
    responses = read_table(spark, data_dir, "provider_responses")
    return fetching.summarize_retries_by_cause(
        fetch_outcomes(spark, data_dir), responses
    )


RETRY_PAYOFF_SQL = f"""
    SELECT first_status, count(*) AS retried,
           count(*) FILTER (outcome = 'ok' AND attempts = 2) AS landed_at_second,
           count(*) FILTER (outcome = 'ok' AND attempts = 3) AS landed_at_third,
           (landed_at_second + landed_at_third) / retried AS landed_share
    FROM (SELECT *, (SELECT max(http_status) FROM provider_responses p
                     WHERE p.run_id = f.run_id AND p.location_id = f.location_id AND attempt = 1) AS first_status
          FROM {sql.FETCHES} f WHERE attempts > 1)
    GROUP BY first_status"""


def redundant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked locations that waste provider quota on a city already covered by another location."""
    runs, locations, provider = load_recorded_polling(spark, data_dir)
    return fetching.find_redundant_locations(
        provider.fetch(fetching.plan_fetches(runs, locations))
    )


REDUNDANT_LOCATIONS_SQL = f"""
    WITH landed AS (FROM {sql.FETCHES} WHERE outcome = 'ok')
    SELECT location_id, location_name, city_id,
           min(location_id) OVER (PARTITION BY city_id) AS kept_location_id, payloads
    FROM (SELECT location_id, location_name, any_value(id) AS city_id, count(id) AS payloads
          FROM {sql.parsed("landed")} GROUP BY ALL HAVING count(DISTINCT id) = 1)
    QUALIFY location_id > kept_location_id"""


def failing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more runs in which a tracked location failed while others succeeded."""
    runs, locations, provider = load_recorded_polling(spark, data_dir)
    return fetching.find_failure_streaks(runs, locations, provider.final_attempts())


FAILING_LOCATIONS_SQL = f"""
    WITH kept AS (FROM {sql.FETCHES} QUALIFY bool_or(outcome = 'ok') OVER (PARTITION BY run_id)),
         marked AS (
            SELECT *, count(*) FILTER (outcome = 'ok') OVER w AS successes, lead(run_id) OVER w IS NULL AS is_last
            FROM kept WINDOW w AS (PARTITION BY location_id ORDER BY started_at, run_id))
    SELECT location_id, l.location_name,
           first(run_id ORDER BY started_at, run_id) AS first_run_id,
           last(run_id ORDER BY started_at, run_id) AS last_run_id,
           count(*) AS failed_runs, bool_or(is_last) AS ongoing
    FROM marked JOIN tracked_locations l USING (location_id)
    WHERE outcome <> 'ok' GROUP BY location_id, l.location_name, successes HAVING count(*) >= 3"""


def polling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's redundant fetch rate and ingestion lag, for tuning the polling schedule."""
    return fetching.compute_polling_efficiency(
        read_table(spark, data_dir, "raw_observations")
    )


POLLING_EFFICIENCY_SQL = f"""
    SELECT city_id, sum(copies)::BIGINT AS fetches, count(*) AS readings,
           (fetches - readings) / fetches AS redundant_share, count(*) FILTER (age < 0) AS future_readings,
           list(age ORDER BY age)[(count(*) + 1) // 2] AS median_lag_s, max(age) AS max_lag_s
    FROM (SELECT city_id, count(*) AS copies,
                 floor({sql.seconds("reading_timestamp", "min(fetched_at)")})::BIGINT AS age
          FROM {sql.DISTINCT_OBSERVATIONS} WHERE city_id IS NOT NULL AND reading_timestamp IS NOT NULL
          GROUP BY city_id, reading_timestamp)
    GROUP BY city_id"""
