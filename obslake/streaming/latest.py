"""Streaming job that maintains each city's current conditions without storing reading history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obslake.operators.joins import lookup_join
from obslake.operators.picking import last_per_key
from obslake.plans.readings import deduplicate_arrivals, flatten, validate
from obslake.schemas import (
    BIGINT,
    BOOLEAN,
    NATURAL_KEY,
    READING_SCHEMA,
    TIMESTAMP,
    record,
)
from obslake.sources.lake import Lake
from obslake.sources.releases import VersionedTables
from obslake.streaming.job import StreamJob

_VALIDATION_RESULT_SCHEMA = record(
    fetched_at=TIMESTAMP, fetch_id=BIGINT, is_valid=BOOLEAN
)
_CURRENT_SCHEMA = record(READING_SCHEMA, _VALIDATION_RESULT_SCHEMA)
_INVALIDATED_SCHEMA = record(
    _VALIDATION_RESULT_SCHEMA, city_id=BIGINT, reading_timestamp=TIMESTAMP
)


class LatestConditions(StreamJob):
    """Maintains the latest clean reading per city by event time, regardless of when it arrived.

    A reading older than a city's current one can never become current. Besides `current`, the only state needed is
    `spoiled`: the keys of newer readings whose first arrival was invalid, so later valid duplicates are dropped. Both
    tables retain arrival order, which makes replaying a batch idempotent.
    """

    name = "latest_conditions"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._tables = VersionedTables(
            self.spark,
            self.folder("cities"),
            {"current": _CURRENT_SCHEMA, "spoiled": _INVALIDATED_SCHEMA},
        )

    def prepare(self, observations_df: DataFrame) -> DataFrame:
        return (
            validate(flatten(observations_df))
            .dropna(subset=NATURAL_KEY)
            .select(*_CURRENT_SCHEMA.names)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        current_df = self._tables.read("current")
        invalidated_df = self._tables.read("spoiled")
        current_timestamps_df = current_df.select(
            "city_id", col("reading_timestamp").alias("as_of")
        )
        newer_invalidated_df = (
            lookup_join(
                invalidated_df,
                current_timestamps_df,
                ["city_id"],
                spread_by=["reading_timestamp"],
                how="left",
            )
            .where("as_of IS NULL OR reading_timestamp > as_of")
            .drop("as_of")
        )
        deduplicated_df = deduplicate_arrivals(
            batch_df.union(current_df).unionByName(
                newer_invalidated_df, allowMissingColumns=True
            )
        )
        latest_df = last_per_key(
            deduplicated_df.where("is_valid"), ["city_id"], ["reading_timestamp"]
        )
        self._tables.publish(
            {"current": latest_df, "spoiled": deduplicated_df.where("NOT is_valid")}
        )

    def read(self) -> DataFrame:
        return self._tables.read("current").select(*READING_SCHEMA.names, "fetched_at")
