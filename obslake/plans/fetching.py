"""Fetch planning, run status and polling metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    last,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
)

from obslake.functions.instants import seconds_between
from obslake.functions.text import is_blank, strip
from obslake.operators.joins import lookup_join
from obslake.operators.quantiles import compute_exact_percentiles
from obslake.plans.quality import MAX_ERROR_RATE
from obslake.plans.readings import flatten, parse_bodies
from obslake.schemas import FETCH_KEY, LEDGER_SCHEMA, NATURAL_KEY, PLANNED_FETCH_SCHEMA
from obslake.session import get_shuffle_partitions
from obslake.sources.scratch import materialize, materialize_with_metric

# Runs are at least a minute apart, so unpartitioned windows with this ordering stay small.
RUN_ORDER = ("started_at", "run_id")


def has_usable_key() -> Column:
    return col("key_state").eqNullSafe("set")


def plan_fetches(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Plan one fetch per run with a usable API key and location with a non-blank name. Names are trimmed.

    Locations are sharded and runs are replicated to every shard, so neither table has to fit on one executor.
    """
    num_shards = 4 * get_shuffle_partitions(runs.sparkSession)
    run_shards = runs.where(has_usable_key()).withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    sharded_locations = locations.where(~is_blank("location_name")).withColumns(
        {
            "location_name": strip("location_name"),
            "shard": pmod(F.hash("location_id"), lit(num_shards)),
        }
    )
    return sharded_locations.join(run_shards, "shard").select(
        *PLANNED_FETCH_SCHEMA.names
    )


def compute_extraction_status(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each run's fetch count, success count (`landed`) and `status`: 'no_key', 'all_fetches_failed' or 'ok'."""
    counts = fetches.groupBy("run_id").agg(
        count("*").alias("fetches"), count_if(col("outcome") == "ok").alias("landed")
    )
    status = (
        when(~has_usable_key(), "no_key")
        .when(col("landed") == 0, "all_fetches_failed")
        .otherwise("ok")
    )
    runs_with_counts = runs.join(counts, "run_id", "left").fillna(
        {"fetches": 0, "landed": 0}
    )
    return runs_with_counts.select(
        "run_id", "started_at", "fetches", "landed", status.alias("status")
    )


def build_run_ledger(
    run_statuses: DataFrame,
    validated: DataFrame,
    initial_fact_rows: int = 0,
    max_error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Return the cumulative reading counts, final status and published fact row count as of each run.

    `validated` has one row per reading, with `is_valid` and the run that first ingested it. Readings whose run is
    not in `run_statuses` are treated as predating the first run, as are the `initial_fact_rows` published facts.
    """
    is_invalid = ~col("is_valid")
    run_counts = validated.groupBy("run_id").agg(
        count("*").alias("readings"), count_if(is_invalid).alias("invalid")
    )
    running_window = Window.orderBy(*RUN_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = col("total_readings")
    invalid = col("invalid_readings")
    status = (
        when(col("status") != "ok", col("status"))
        .when(total == 0, "empty")
        .when(try_divide(invalid, total) > max_error_rate, "error_rate")
        .otherwise("published")
    )
    published_count = last(
        when(col("status") == "published", total - invalid), ignorenulls=True
    ).over(running_window)
    return (
        run_statuses.join(run_counts, "run_id", "full")
        .fillna({"readings": 0, "invalid": 0})
        .withColumn("total_readings", F.sum("readings").over(running_window))
        .withColumn("invalid_readings", F.sum("invalid").over(running_window))
        .where(col("started_at").isNotNull())
        .withColumn("status", status)
        .withColumn("fact_rows", coalesce(published_count, lit(initial_fact_rows)))
        .select(*LEDGER_SCHEMA.names)
    )


def summarize_provider_health(responses: DataFrame) -> DataFrame:
    """Count throttled, server-error and unanswered attempts per run, and compute exact latency percentiles."""
    attempts = responses.select(
        "run_id", "location_id", "attempt", "http_status", "elapsed_ms"
    ).distinct()
    attempts = materialize(attempts)
    status = col("http_status")
    counts = attempts.groupBy("run_id").agg(
        count("*").alias("attempts"),
        count_distinct("location_id").alias("locations"),
        count_if(col("attempt") > 1).alias("retries"),
        count_if(status == 429).alias("throttled"),
        count_if(status >= 500).alias("server_errors"),
        count_if(status.isNull()).alias("unanswered"),
    )
    latencies = (
        attempts.where(status.isNotNull()).groupBy("run_id", "elapsed_ms").count()
    )
    percentiles = compute_exact_percentiles(
        latencies, "run_id", "elapsed_ms", {"p50_ms": 50, "p95_ms": 95}
    )
    return counts.join(percentiles, "run_id", "left")


def summarize_retries_by_cause(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count retried fetches and their successes by the first attempt's HTTP status (null if there was no response)."""
    causes = (
        responses.where("attempt = 1")
        .select(*FETCH_KEY, col("http_status").alias("first_status"))
        .distinct()
    )
    succeeded = col("outcome") == "ok"
    return (
        fetches.where("attempts > 1")
        .join(causes, FETCH_KEY, "left")
        .groupBy("first_status")
        .agg(
            count("*").alias("retried"),
            count_if(succeeded & (col("attempts") == 2)).alias("landed_at_second"),
            count_if(succeeded & (col("attempts") == 3)).alias("landed_at_third"),
            (count_if(succeeded) / count("*")).alias("landed_share"),
        )
    )


def find_redundant_locations(fetches: DataFrame) -> DataFrame:
    """Find locations that always resolve to the same city as a location with a lower id (`kept_location_id`).

    Locations that have resolved to more than one city are never reported as redundant or chosen as the one to keep.
    """
    successes = fetches.where("outcome = 'ok'").select(
        "location_id", "location_name", "body"
    )
    stable_locations = materialize(
        parse_bodies(successes)
        .groupBy("location_id", "location_name")
        .agg(
            F.min("id").alias("city_id"),
            F.max("id").alias("greatest_id"),
            count("id").alias("payloads"),
        )
        .where("city_id = greatest_id")
    )
    canonical = stable_locations.groupBy("city_id").agg(
        F.min("location_id").alias("kept_location_id")
    )
    redundant = lookup_join(
        stable_locations, canonical, ["city_id"], spread_by=["location_id"]
    ).where("location_id != kept_location_id")
    return redundant.select(
        "location_id", "location_name", "city_id", "kept_location_id", "payloads"
    )


def find_failure_streaks(
    runs: DataFrame, locations: DataFrame, fetches: DataFrame, min_runs: int = 3
) -> DataFrame:
    """Find streaks of at least `min_runs` consecutive runs in which a location failed while others succeeded.

    Runs with no successful fetch are ignored. Streaks are derived from the gaps between a location's successes, so
    `fetches` does not need to list failures and may contain only the fetches that got a response.
    """
    tracked_locations = locations.where(~is_blank("location_name"))
    successes = fetches.where("outcome = 'ok'").join(
        tracked_locations, "location_id", "left_semi"
    )
    successes = materialize(successes.select("run_id", "location_id"))
    successful_runs = runs.where(has_usable_key()).join(
        successes.select("run_id").distinct(), "run_id"
    )
    run_numbers = successful_runs.select(
        "run_id",
        row_number().over(Window.orderBy(*RUN_ORDER)).cast("bigint").alias("turn"),
    )
    run_numbers, last_run_number = materialize_with_metric(run_numbers, F.max("turn"))

    end_sentinels = tracked_locations.select(
        "location_id", lit(last_run_number + 1).alias("turn")
    )
    boundaries = (
        lookup_join(successes, run_numbers, ["run_id"], ["location_id"])
        .drop("run_id")
        .unionByName(end_sentinels)
    )
    prev_success = lag("turn", default=0).over(
        Window.partitionBy("location_id").orderBy("turn")
    )
    gaps = boundaries.select(
        "location_id",
        (prev_success + 1).alias("first"),
        (col("turn") - 1).alias("last"),
    )
    return (
        gaps.withColumn("failed_runs", col("last") - col("first") + 1)
        .where(col("failed_runs") >= min_runs)
        .transform(
            lookup_join,
            run_numbers.toDF("first_run_id", "first"),
            ["first"],
            ["location_id"],
        )
        .transform(
            lookup_join,
            run_numbers.toDF("last_run_id", "last"),
            ["last"],
            ["location_id"],
        )
        .join(tracked_locations, "location_id")
        .withColumn("ongoing", col("last") == last_run_number)
        .select(
            "location_id",
            "location_name",
            "first_run_id",
            "last_run_id",
            "failed_runs",
            "ongoing",
        )
    )


def compute_polling_efficiency(observations: DataFrame) -> DataFrame:
    """Compute each city's share of duplicate fetches and the lag from reading timestamp to first fetch."""
    fetches = (
        flatten(observations)
        .dropna(subset=NATURAL_KEY)
        .select("fetch_id", "fetched_at", *NATURAL_KEY)
        .distinct()
    )
    readings = fetches.groupBy(*NATURAL_KEY).agg(
        count("*").alias("fetches"), F.min("fetched_at").alias("first_seen")
    )
    lags = materialize(
        readings.groupBy(
            "city_id", seconds_between("reading_timestamp", "first_seen").alias("lag")
        ).agg(count("*").alias("count"), F.sum("fetches").alias("fetches"))
    )
    fetch_count = F.sum("fetches")
    reading_count = F.sum("count")
    city_stats = lags.groupBy("city_id").agg(
        fetch_count.alias("fetches"),
        reading_count.alias("readings"),
        ((fetch_count - reading_count) / fetch_count).alias("redundant_share"),
        F.sum(when(col("lag") < 0, col("count")).otherwise(0)).alias("future_readings"),
        F.max("lag").alias("max_lag_s"),
    )
    return city_stats.join(
        compute_exact_percentiles(lags, "city_id", "lag", {"median_lag_s": 50}),
        "city_id",
    ).select(
        "city_id",
        "fetches",
        "readings",
        "redundant_share",
        "future_readings",
        "median_lag_s",
        "max_lag_s",
    )
