"""Incremental table updates from a batch of observations, touching only the date partitions in the batch."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from obslake.functions.instants import now, utc_date
from obslake.jobs import history
from obslake.plans import metrics, star
from obslake.plans.readings import (
    get_clean_arrivals,
    select_clean_rows,
    deduplicate_arrivals,
    flatten,
    rejected_rows,
    with_processed_at,
    validate,
)
from obslake.schemas import (
    BIGINT,
    CITY_ATTRIBUTES,
    DATE,
    DIMENSION_SCHEMA,
    METRICS_SCHEMA,
    NATURAL_KEY,
    READING_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from obslake.session import run_concurrently
from obslake.sources.dated_table import DatePartitionedTable
from obslake.sources.lake import Lake
from obslake.sources.releases import VersionedTables
from obslake.sources.scratch import materialize, staged

_NAME = record(city_name=STRING, country=STRING)
_CITY_DAY = record(city_id=BIGINT, reading_date=DATE)


def merge_batch(
    lake: Lake, observations: DataFrame, processed_at: datetime | None = None
) -> set[str]:
    """Insert the batch's new readings into the clean layer and its new rejects into the quarantine.

    Readings that are already stored or were removed by retention are skipped. Returns the batch's reading dates.
    """
    readings = flatten(observations)
    dates = lake.clean.dates_of(readings)
    existing_keys = lake.clean.read_matching(readings, dates).select(
        *NATURAL_KEY, lit(True).alias("is_stored")
    )
    # Deduplication leaves the batch partitioned by the join key, so this join does not shuffle it again.
    with staged(
        validate(deduplicate_arrivals(readings, READING_SCHEMA.names)).join(
            existing_keys, NATURAL_KEY, "left"
        )
    ) as arrivals:
        validated = with_processed_at(arrivals, processed_at or now())
        new_readings = history.exclude_expired_readings(
            lake, select_clean_rows(validated.where("is_stored IS NULL")), dates
        )
        run_concurrently(
            lake.spark,
            lambda: history.add_readings(lake, new_readings),
            lambda: lake.quarantine.insert_new(rejected_rows(validated)),
        )
    return set(dates)


def apply_revisions(lake: Lake, observations: DataFrame) -> DataFrame:
    """Upsert the latest valid version of each reading in the batch, and return the resulting inserts and updates.

    Only partitions with updates are rewritten; inserts are appended. Readings removed by retention cannot be revised.
    """
    readings = flatten(observations)
    dates = lake.clean.dates_of(readings)
    revisions = history.exclude_expired_readings(
        lake, star.get_latest_revisions(observations), dates
    )
    changes = materialize(
        star.diff_revisions(revisions, lake.clean.read_matching(readings, dates))
    )
    timestamped_changes = with_processed_at(changes, now())
    history.upsert_readings(lake, timestamped_changes.where("action = 'update'"))
    history.add_readings(lake, timestamped_changes.where("action = 'insert'"))
    return changes


class CityDimension:
    """A city dimension that is updated incrementally, without rescanning the history."""

    def __init__(self, lake: Lake):
        schema = record(DIMENSION_SCHEMA, as_of=TIMESTAMP, change=STRING)
        self._tables = VersionedTables(
            lake.spark, lake.folder("city_dimension"), {"cities": schema}
        )

    def read(self) -> DataFrame:
        return self._tables.read("cities")

    def apply_readings(self, readings: DataFrame) -> None:
        """Upsert cities from clean readings. The first call creates the dimension."""
        self._tables.publish({"cities": star.upsert_dimension(self.read(), readings)})

    def apply_batch(self, observations: DataFrame) -> None:
        self.apply_readings(get_clean_arrivals(observations, CITY_ATTRIBUTES))


class IncrementalCityMetrics:
    """A city metrics table backed by stored totals per city and date.

    Totals are never incremented. The dates in a batch are recomputed from the clean layer, so neither a replayed
    batch nor a failure between two writes can double count or miss a reading.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        totals_schema = record(
            _CITY_DAY,
            _NAME,
            metrics.TOTALS_SCHEMA,
            as_of=TIMESTAMP,
            added_at=TIMESTAMP,
            added=BIGINT,
        )
        key_cols = [*_CITY_DAY.names, *_NAME.names]
        self._totals = DatePartitionedTable(
            lake.spark,
            lake.folder("city_totals"),
            totals_schema,
            "reading_date",
            key_cols,
        )
        metrics_schema = record(_NAME, METRICS_SCHEMA, added_readings=BIGINT)
        self._tables = VersionedTables(
            lake.spark, lake.folder("city_metrics"), {"metrics": metrics_schema}
        )

    def read(self) -> DataFrame:
        return self._tables.read("metrics")

    def apply_batch(self, observations: DataFrame) -> None:
        """Merge the batch into the clean layer and refresh the metrics. `added_readings` counts the inserted rows."""
        run_time = now()
        self.refresh(merge_batch(self._lake, observations, run_time), run_time)

    def refresh(
        self, changed_dates: Collection[str] = (), run_time: datetime | None = None
    ) -> None:
        """Recompute totals for the changed dates, backfill dates that have none, and publish the metrics."""
        run_ts = lit(run_time or now())
        dates = set(changed_dates) | (
            set(self._lake.clean.dates()) - set(self._totals.dates())
        )
        totals = metrics.aggregate_totals_by_city_name(
            self._lake.clean.read(dates),
            utc_date("reading_timestamp").alias("reading_date"),
            added=count_if(col("processed_at") == run_ts),
        )
        self._totals.replace(
            totals.withColumn("added_at", run_ts), only_their_dates=True
        )

        added_count = F.sum(when(col("added_at") == run_ts, col("added")).otherwise(0))
        grouped_by_name = metrics.merge_totals_under_latest_name(
            self._totals.read(), added=added_count
        ).groupBy(*_NAME.names)
        city_metrics = grouped_by_name.agg(
            *metrics.build_metric_aggs(), F.sum("added").alias("added_readings")
        )
        self._tables.publish({"metrics": city_metrics})


def daily_metrics_table(lake: Lake) -> DatePartitionedTable:
    schema = record(_CITY_DAY, _NAME, METRICS_SCHEMA, main_condition=STRING)
    return DatePartitionedTable(
        lake.spark,
        lake.folder("daily_city_metrics"),
        schema,
        "reading_date",
        _CITY_DAY.names,
    )


def publish_daily_metrics(lake: Lake, readings: DataFrame, cities: DataFrame) -> None:
    """Overwrite the daily metrics partitions for the dates in `readings`, which must be complete for those dates."""
    daily_metrics_table(lake).replace(
        metrics.compute_daily_metrics(readings, cities), only_their_dates=True
    )


def merge_and_refresh_aggregates(lake: Lake, observations: DataFrame) -> None:
    """Merge a batch, then refresh the stored metrics, the city dimension and the daily metrics.

    Reads only the batch's dates and dates that have not been aggregated yet. Other daily metrics partitions keep the
    city names they were written with.
    """
    run_time = now()
    city_dimension = CityDimension(lake)
    changed_dates = merge_batch(lake, observations, run_time)
    IncrementalCityMetrics(lake).refresh(changed_dates, run_time)

    backfill_dates = set(lake.clean.dates()) - set(daily_metrics_table(lake).dates())
    readings = lake.clean.read(changed_dates | backfill_dates)
    city_dimension.apply_readings(readings)
    publish_daily_metrics(lake, readings, city_dimension.read())
