"""Stage 3: load the clean layer into the warehouse."""

from pyspark.sql import DataFrame

from obslake.errors import EmptySourceError
from obslake.plans import star
from obslake.plans.load_report import (
    SOURCE_SAMPLE_SIZE,
    build_source_report,
    build_warehouse_report,
)
from obslake.plans.profiling import profile_columns
from obslake.reporting import ReportStore, log
from obslake.schemas import CLEAN_SCHEMA
from obslake.session import run_concurrently
from obslake.sources.lake import Lake
from obslake.sources.parquet import read_required
from obslake.sources.scratch import materialize
from obslake.sources.warehouse import collect_daily_stats


def load(lake: Lake, clean_folder: str | None = None) -> None:
    """Publish the star schema from all Parquet files under `clean_folder`, by default the lake's clean layer.

    The 'load' report describes the source and the published tables. Raises `EmptySourceError` without modifying the
    warehouse if the folder is missing or contains no files or no rows.
    """
    lake.clean.finish_rewrite()
    source_path = clean_folder or lake.clean.path
    readings = read_required(lake.spark, CLEAN_SCHEMA, source_path)
    daily_stats = collect_daily_stats(readings)
    row_count = sum(day.rows for day in daily_stats)
    if not row_count:
        lake.reports.store(
            "load", build_source_report(readings, source_path, row_count)
        )
        raise EmptySourceError("the clean layer holds no readings")

    source_report, cities, fact = run_concurrently(
        lake.spark,
        lambda: materialize(build_source_report(readings, source_path, row_count)),
        lambda: star.with_city_keys(star.get_latest_per_city(readings)),
        lambda: star.fact(readings, row_count),
    )
    lake.warehouse.publish(cities, fact, daily_stats)
    warehouse_report, _ = run_concurrently(
        lake.spark,
        lambda: build_warehouse_report(lake.warehouse),
        lake.warehouse.register,
    )
    lake.reports.store("load", warehouse_report.union(source_report))


def inspect_source(readings: DataFrame, reports: ReportStore) -> DataFrame:
    """Inspect the source before a load: store a 'source_sample' report, warn if empty, and profile every column."""
    reports.store("source_sample", readings.limit(SOURCE_SAMPLE_SIZE))
    if readings.isEmpty():
        log.warning("The source holds no rows and is unfit to load")
    return profile_columns(readings)
