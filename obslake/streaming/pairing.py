"""Streaming job that measures how far polled data lags live data by joining searches to scheduled fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from obslake.functions.instants import HOUR, dates_between
from obslake.plans.readings import flatten, validate
from obslake.plans.search import classify_searches, join_with_latest_fetch
from obslake.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, record
from obslake.sources.dated_table import DatePartitionedTable
from obslake.sources.lake import Lake
from obslake.streaming.job import StreamJob

_READING_COLUMNS = ["city_id", "reading_timestamp", "temp_celsius"]
_EVENT_SCHEMA = record(
    is_search=BOOLEAN,
    serial=BIGINT,
    time=TIMESTAMP,
    city_id=BIGINT,
    reading_timestamp=TIMESTAMP,
    temp_celsius=DOUBLE,
)
_PAIR_SCHEMA = record(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    fetch_id=BIGINT,
    city_id=BIGINT,
    live_temp_celsius=DOUBLE,
    polled_temp_celsius=DOUBLE,
    age_s=BIGINT,
)


class SearchFetchAsOfJoin(StreamJob):
    """Joins each successful search to the latest valid fetch for the same city within the preceding hour.

    A stream-stream join would produce every search-fetch pair within the hour, which is quadratic for a popular
    city. Instead, both streams are appended to one event table, and an as-of join is recomputed for the searches that
    a batch can affect. The result is therefore unaffected by lag between the streams or by duplicate events.
    """

    name = "live_versus_polled"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._events = DatePartitionedTable(
            self.spark,
            self.folder("events"),
            _EVENT_SCHEMA,
            "time",
            ["is_search", "serial"],
        )
        self._pairs = DatePartitionedTable(
            self.spark,
            self.folder("pairs"),
            _PAIR_SCHEMA,
            "requested_at",
            ["request_id"],
        )

    def prepare(self, searches_df: DataFrame, observations_df: DataFrame) -> DataFrame:
        search_events_df = classify_searches(searches_df)
        fetch_events_df = validate(flatten(observations_df))
        search_events_df = search_events_df.where("status = 200").select(
            lit(True), "request_id", "requested_at", *_READING_COLUMNS
        )
        fetch_events_df = fetch_events_df.where("is_valid").select(
            lit(False), "fetch_id", "fetched_at", *_READING_COLUMNS
        )
        return search_events_df.union(fetch_events_df).toDF(*_EVENT_SCHEMA.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_epoch = unix_seconds("time")
        min_epoch, max_epoch = batch_df.agg(
            F.min(event_epoch), F.max(event_epoch)
        ).first()
        if min_epoch is None:
            return
        self._events.append(batch_df.distinct())

        events_df = self._events.read(dates_between(min_epoch - HOUR, max_epoch + HOUR))
        searches_df = events_df.where(
            col("is_search") & event_epoch.between(min_epoch, max_epoch + HOUR)
        ).distinct()
        fetches_df = events_df.where(
            ~col("is_search") & event_epoch.between(min_epoch - HOUR, max_epoch + HOUR)
        )
        pairs_df = join_with_latest_fetch(
            searches_df.withColumnsRenamed(
                {"serial": "request_id", "time": "requested_at"}
            ),
            fetches_df.withColumnsRenamed({"serial": "fetch_id", "time": "fetched_at"}),
            max_wait_seconds=HOUR,
        )
        self._pairs.upsert(pairs_df)

    def read(self) -> DataFrame:
        return self._pairs.read().drop("requested_at")
