"""Change tracking that keeps the clean layer consistent across transforms, merges, revisions, releases and retention.

A transform rebuilds the clean layer from the raw store, which does not reflect the other jobs' changes. Their inserts
and updates are therefore first recorded as *amendments*, and retention deletes as *retired keys* (tombstones).
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from obslake.functions.instants import DAY, period_start
from obslake.operators.joins import anti_join
from obslake.plans.metrics import TOTALS_SCHEMA
from obslake.schemas import BIGINT, CLEAN_SCHEMA, NATURAL_KEY, TIMESTAMP, record
from obslake.sources.dated_table import DatePartitionedTable
from obslake.sources.lake import Lake


def amendments(lake: Lake) -> DatePartitionedTable:
    return DatePartitionedTable(
        lake.spark,
        lake.folder("amendments"),
        CLEAN_SCHEMA,
        "reading_timestamp",
        NATURAL_KEY,
    )


def daily_summaries_table(lake: Lake) -> DatePartitionedTable:
    """Return the table of expired readings aggregated by city, day and retention run."""
    key_schema = record(city_id=BIGINT, period_start=TIMESTAMP, retired_at=TIMESTAMP)
    return DatePartitionedTable(
        lake.spark,
        lake.folder("daily_summaries"),
        record(key_schema, TOTALS_SCHEMA),
        "period_start",
        key_schema.names,
    )


def retention_log_table(lake: Lake) -> DatePartitionedTable:
    """Return the table that records which retention run marked each reading for deletion."""
    schema = record(city_id=BIGINT, reading_timestamp=TIMESTAMP, retired_at=TIMESTAMP)
    return DatePartitionedTable(
        lake.spark,
        lake.folder("retired_keys"),
        schema,
        "reading_timestamp",
        NATURAL_KEY,
    )


def retired_keys(lake: Lake, dates: Collection[str] | None = None) -> DataFrame:
    """Return the natural keys rolled up into a daily summary, excluding runs interrupted before writing theirs."""
    summaries = daily_summaries_table(lake)
    logged_keys = (
        retention_log_table(lake)
        .read(dates)
        .withColumn("period_start", period_start("reading_timestamp", DAY))
    )
    return logged_keys.join(summaries.read(dates), summaries.key, "left_semi").select(
        *NATURAL_KEY
    )


def exclude_expired_readings(
    lake: Lake, readings: DataFrame, dates: Collection[str] | None = None
) -> DataFrame:
    return (
        anti_join(readings, retired_keys(lake, dates))
        if daily_summaries_table(lake).dates()
        else readings
    )


def add_readings(lake: Lake, readings: DataFrame) -> None:
    """Append materialized readings to the clean layer, recording them as amendments so that rebuilds keep them.

    Their keys must not be retired or already in the clean layer.
    """
    dates = lake.clean.dates_of(readings)
    amendments(lake).upsert_stored(readings, dates)
    lake.clean.append_stored(readings, dates)


def upsert_readings(lake: Lake, readings: DataFrame) -> None:
    """Upsert materialized readings into the clean layer, recording them as amendments so that rebuilds keep them."""
    dates = lake.clean.dates_of(readings)
    amendments(lake).upsert_stored(readings, dates)
    lake.clean.upsert_stored(readings, dates)


def rebuild_clean_layer(lake: Lake, readings: DataFrame) -> None:
    """Overwrite the clean layer with readings from the raw history, applying amendments and excluding retired keys.

    Dates without a summary have no retired keys, so their amendments are copied without a shuffle.
    """
    amendments_table = amendments(lake)
    summary_dates = daily_summaries_table(lake).dates()
    passthrough_amendments = None
    if amendments_table.dates():
        readings = anti_join(
            readings, amendments_table.read().select(*NATURAL_KEY)
        ).unionByName(amendments_table.read(summary_dates))
        passthrough_amendments = amendments_table.read_except(summary_dates)
    lake.clean.replace(
        exclude_expired_readings(lake, readings), filed=passthrough_amendments
    )
