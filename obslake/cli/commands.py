"""CLI command handlers. Each handler's docstring is its help text, and any DataFrame it returns is printed."""

import os
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from obslake.errors import LakeError
from obslake.functions.instants import now
from obslake.jobs import end_to_end, housekeeping, incremental
from obslake.jobs import export as export_job
from obslake.jobs import extract as extract_job
from obslake.jobs import load as load_job
from obslake.jobs import transform as transform_job
from obslake.operators.rules import Rule
from obslake.plans import dashboard, search, star
from obslake.plans.quality import load_rule_sets
from obslake.plans.readings import STANDARD_RULES, parse_observations
from obslake.queries.catalog import all_queries
from obslake.reporting import log
from obslake.sources.datasets import (
    read_with_schema,
    load_recorded_polling,
    read_stream_with_schema,
)
from obslake.sources.lake import Lake
from obslake.sources.parquet import count_rows_per_file
from obslake.sources.provider import LiveProvider, Provider
from obslake.sources.raw_store import read_document_files
from obslake.streaming.alerts import ErrorRateAlerts
from obslake.streaming.arrivals import (
    HourlyMetrics,
    LateArrivals,
    ReadingStore,
    ReportingSessions,
)
from obslake.streaming.job import StreamJob
from obslake.streaming.latest import LatestConditions
from obslake.streaming.pairing import SearchFetchAsOfJoin
from obslake.streaming.refresh import WarehouseRefresh

# The API key is read from the environment because CLI arguments show up in process lists and in Spark's event log.
URL_VARIABLE = "OBSLAKE_PROVIDER_URL"
KEY_VARIABLE = "OBSLAKE_API_KEY"

STREAM_JOBS = {
    job.name: job
    for job in (
        ReadingStore,
        LatestConditions,
        HourlyMetrics,
        ReportingSessions,
        LateArrivals,
        ErrorRateAlerts,
        SearchFetchAsOfJoin,
    )
}


def extract(lake: Lake, options: Namespace) -> None:
    """Fetch the tracked locations and land the payloads."""
    extract_job.require_payloads(
        extract_job.extract(lake, *_build_extract_inputs(lake, options))
    )


def transform(lake: Lake, options: Namespace) -> None:
    """Rebuild the clean layer from the raw history, and quarantine new rejects."""
    transform_job.transform(
        lake, rules=_load_rules(lake, options), max_error_rate=options.max_error_rate
    )


def load(lake: Lake, options: Namespace) -> None:
    """Publish the warehouse from the clean layer."""
    load_job.load(lake, options.clean)


def run(lake: Lake, options: Namespace) -> None:
    """Extract, transform and load."""
    rules = _load_rules(lake, options)
    end_to_end.run_all_stages(
        lake,
        *_build_extract_inputs(lake, options),
        rules=rules,
        max_error_rate=options.max_error_rate,
    )


def catch_up(lake: Lake, options: Namespace) -> DataFrame:
    """Backfill runs, continuing past failures, and print the run ledger."""
    end_to_end.backfill_runs(lake, *_build_extract_inputs(lake, options))
    return lake.ledger.read().orderBy("started_at", "run_id")


def refresh(lake: Lake, options: Namespace) -> None:
    """Refresh the warehouse as payloads land."""
    _run_streaming_job(
        WarehouseRefresh(lake, options.max_error_rate),
        [lake.raw.read_stream()],
        options,
    )


def stream(lake: Lake, options: Namespace) -> None:
    """Update a monitoring table as payloads land, or as Parquet files of observations arrive."""
    job = STREAM_JOBS[options.job](lake)
    if options.observations:
        sources = [
            read_stream_with_schema(
                lake.spark, options.observations, "raw_observations"
            )
        ]
    else:
        sources = [parse_observations(lake.raw.read_stream())]
    if isinstance(job, SearchFetchAsOfJoin):
        if not options.searches:
            raise LakeError(f"{job.name} needs --searches too")
        sources.insert(
            0, read_stream_with_schema(lake.spark, options.searches, "search_requests")
        )
    _run_streaming_job(job, sources, options)


def show(lake: Lake, options: Namespace) -> DataFrame:
    """Print a monitoring table."""
    return STREAM_JOBS[options.job](lake).read()


def merge(lake: Lake, options: Namespace) -> None:
    """Merge a Parquet batch of observations into the clean layer."""
    batch = read_with_schema(lake.spark, options.batch, "raw_observations")
    if options.revise:
        incremental.apply_revisions(lake, batch)
    elif options.summarise:
        incremental.merge_and_refresh_aggregates(lake, batch)
    else:
        incremental.merge_batch(lake, batch)


def export(lake: Lake, options: Namespace) -> None:
    """Write the dashboard's JSON feeds."""
    export_job.export_feeds(lake)
    if options.history:
        published = lake.warehouse.open()
        export_job.export_history(lake, published.fact, published.dimension)


def pack(lake: Lake, options: Namespace) -> None:
    """Compact a folder of single-payload JSON files into the raw store."""
    housekeeping.compact_documents(
        lake, read_document_files(lake.spark, options.folder)
    )


def compact_quarantine(lake: Lake, options: Namespace) -> None:
    """Compact and deduplicate the quarantine."""
    housekeeping.compact_quarantine(lake)


def release(lake: Lake, options: Namespace) -> DataFrame:
    """Add quarantined rows that pass another rule set to the clean layer."""
    return (
        housekeeping.release_from_quarantine(lake, _load_rules(lake, options))
        .groupBy("outcome")
        .count()
    )


def retain(lake: Lake, options: Namespace) -> None:
    """Roll up old readings into daily summaries."""
    housekeeping.apply_retention(lake, options.days)


def query(lake: Lake, options: Namespace) -> None:
    """Run a predefined query over a data folder, and store its result under the lake's `reports` folder."""
    folder = lake.folder(f"reports/{options.name}")
    all_queries()[options.name](lake.spark, options.data).write.mode(
        "overwrite"
    ).parquet(folder)
    log.info("The result is in %s", folder)


def report(lake: Lake, options: Namespace) -> DataFrame:
    """Print the latest stored report of a job in full."""
    return lake.reports.latest(options.name)


def metrics(lake: Lake, options: Namespace) -> DataFrame:
    """Print the city metrics in name order."""
    return lake.warehouse.open().metrics.orderBy(
        asc_nulls_last("city_name"), asc_nulls_last("country")
    )


def readings(lake: Lake, options: Namespace) -> DataFrame:
    """Print the newest readings."""
    if options.city_id is None:
        return dashboard.newest_readings(
            *lake.warehouse.open_end(options.limit, newest=True), options.limit
        )
    published = lake.warehouse.open()
    return dashboard.newest_readings(
        published.fact, published.dimension, options.limit, options.city_id
    )


def timeseries(lake: Lake, options: Namespace) -> DataFrame:
    """Print the chart's series, or their temperatures on a shared time axis."""
    fact, cities = lake.warehouse.open_end(options.limit, newest=options.newest)
    points = dashboard.chart_points(fact, cities, options.limit, newest=options.newest)
    if options.aligned:
        return dashboard.build_chart_grid(points).orderBy(
            "series_position", "axis_position"
        )
    return dashboard.build_chart_series(points).orderBy("series_position")


def live_search(lake: Lake, options: Namespace) -> DataFrame:
    """Print the live conditions and stored history of the given cities."""
    published = lake.warehouse.open(missing_ok=True)
    searches = search.query_provider(
        _create_numbered_df(lake, options.city, "request_id", "query_text"),
        _live_provider(),
    )
    searches = searches.withColumn("requested_at", lit(now()))
    return search.answer_searches(
        searches, published.fact, published.dimension
    ).orderBy("request_id")


def history(lake: Lake, options: Namespace) -> DataFrame:
    """Print the newest stored readings for a city name."""
    published = lake.warehouse.open(missing_ok=True)
    return search.get_city_history(options.city, published.fact, published.dimension)


def status(lake: Lake, options: Namespace) -> DataFrame:
    """Print whether the warehouse exists and how fresh it is."""
    return dashboard.get_freshness(lake.warehouse)


def profile(lake: Lake, options: Namespace) -> DataFrame:
    """Print a profile of the clean layer's columns."""
    return load_job.inspect_source(lake.clean.read(), lake.reports).orderBy("position")


def files(lake: Lake, options: Namespace) -> DataFrame:
    """Print the row count of each Parquet file under a folder, by default the clean layer."""
    return count_rows_per_file(lake.spark, options.folder or lake.clean.path).orderBy(
        "path"
    )


def check(lake: Lake, options: Namespace) -> DataFrame:
    """Check the warehouse's integrity against the clean layer and print the results."""
    return star.run_integrity_checks(lake.clean.read(), lake.warehouse.open())


def _live_provider() -> LiveProvider:
    if not os.environ.get(URL_VARIABLE):
        raise LakeError(
            f"set {URL_VARIABLE} to the provider's endpoint for current weather"
        )
    return LiveProvider(os.environ[URL_VARIABLE], os.environ.get(KEY_VARIABLE))


def _create_numbered_df(
    lake: Lake, values: Sequence[str], id_column: str, text: str
) -> DataFrame:
    return lake.spark.createDataFrame(
        list(enumerate(values, start=1)), f"{id_column} bigint, {text} string"
    )


def _build_extract_inputs(
    lake: Lake, options: Namespace
) -> tuple[DataFrame, DataFrame, Provider]:
    if options.recorded:
        return load_recorded_polling(lake.spark, options.recorded)
    if options.locations:
        locations = read_with_schema(lake.spark, options.locations, "tracked_locations")
    else:
        locations = _create_numbered_df(
            lake, options.cities.split(","), "location_id", "location_name"
        )
    provider = replace(
        _live_provider(),
        tasks=options.tasks,
        requests_per_second=options.requests_per_second,
    )
    return (
        extract_job.create_single_run_df(
            lake.spark, options.started_at or now(), provider.key_state
        ),
        locations,
        provider,
    )


def _load_rules(lake: Lake, options: Namespace) -> Sequence[Rule]:
    if not options.rules:
        return STANDARD_RULES
    rule_sets = load_rule_sets(
        read_with_schema(lake.spark, options.rules, "quality_rules")
    )
    if options.rule_set not in rule_sets:
        raise LakeError(f"{options.rules} has no rule set {options.rule_set!r}")
    return rule_sets[options.rule_set]


def _run_streaming_job(
    job: StreamJob, sources: Sequence[DataFrame], options: Namespace
) -> None:
    if options.once:
        job.drain(*sources)
    else:
        job.start(*sources, interval_seconds=options.interval).awaitTermination()
