"""Stage 1: ingest payloads for the tracked locations into the raw store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds, when

from obslake.errors import AllFetchesFailedError, MissingApiKeyError
from obslake.functions.instants import utc_date
from obslake.operators.joins import anti_join
from obslake.plans.fetching import compute_extraction_status, plan_fetches
from obslake.schemas import FETCH_KEY
from obslake.sources.lake import Lake
from obslake.sources.parquet import rebalance_by
from obslake.sources.provider import Provider
from obslake.sources.scratch import materialize, staged


def create_single_run_df(
    spark: SparkSession, started_at: datetime, key_state: str | None
) -> DataFrame:
    """Create a DataFrame of one run, with its start in epoch seconds as the id. Reusing a start resumes that run."""
    return spark.range(1).select(
        unix_seconds(lit(started_at)).alias("run_id"),
        lit(started_at).alias("started_at"),
        lit(key_state).cast("string").alias("key_state"),
    )


def extract(
    lake: Lake, runs: DataFrame, locations: DataFrame, provider: Provider
) -> DataFrame:
    """Fetch every location for each run with a usable API key, land the payloads, and return each run's status.

    Each fetch is first written to the fetch log, with its outcome but not its body. Payloads then land in the raw
    store, their only durable copy. A restart skips fetches that have already failed or landed. Runs absent from the
    log cannot have landed anything, so a typical run does not read the raw store at all.
    """
    dates = lake.fetch_log.dates_of(runs)
    succeeded = col("outcome") == "ok"

    def read_fetch_log() -> DataFrame:
        return lake.fetch_log.read(dates).join(
            runs.select("run_id"), "run_id", "left_semi"
        )

    planned = plan_fetches(runs, locations)
    prior_fetches = read_fetch_log()
    write_fetch_log = lake.fetch_log.append
    if not prior_fetches.isEmpty():
        landed_keys = (
            lake.raw.read_dates_of(prior_fetches.where(succeeded))
            .select(*FETCH_KEY)
            .dropna()
        )
        planned = anti_join(
            planned,
            prior_fetches.where(~succeeded).select(*FETCH_KEY).union(landed_keys),
        )
        write_fetch_log = lake.fetch_log.upsert_stored

    # An error page may echo the request, including the API key, so keep only the bodies of successful fetches.
    column_exprs = {
        "body": when(succeeded, col("body")),
        "date": utc_date("fetched_at"),
    }
    with staged(
        rebalance_by(
            provider.fetch(planned).withColumns(column_exprs),
            "date",
            spread_by=FETCH_KEY,
        )
    ) as fetches:
        write_fetch_log(fetches)
        lake.raw.append(fetches.where(succeeded))
    run_statuses = materialize(compute_extraction_status(runs, read_fetch_log()))
    lake.reports.store("extraction", run_statuses)
    return run_statuses


def require_payloads(run_statuses: DataFrame) -> None:
    """Raise unless at least one run landed a payload. Failures of individual locations or runs are tolerated."""
    statuses = {
        row.status for row in run_statuses.select("status").distinct().collect()
    }
    if statuses == {"no_key"}:
        raise MissingApiKeyError(
            "the provider's access key is missing or still the placeholder"
        )
    if "ok" not in statuses:
        raise AllFetchesFailedError(
            "no fetch succeeded; the fetch log has the outcome of each"
        )
