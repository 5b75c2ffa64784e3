"""Alerts on spikes of invalid payloads, which the quality gate misses because it averages over the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    sequence,
    timestamp_seconds,
)

from obslake.functions.instants import HOUR, period_number, with_adjacent_dates
from obslake.plans.quality import MAX_ERROR_RATE
from obslake.plans.readings import ARRIVAL_ORDER, flatten, validate
from obslake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, record
from obslake.sources.dated_table import DatePartitionedTable
from obslake.sources.lake import Lake
from obslake.sources.scratch import staged
from obslake.streaming.job import StreamJob

_QUARTERS, _QUARTER = 4, HOUR // 4


class ErrorRateAlerts(StreamJob):
    """Tracks the rate of invalid fetches per country over one-hour windows that slide every 15 minutes.

    There is no watermark, so no fetch is dropped for being late or early. Fetches are deduplicated into a
    date-partitioned table, from which the windows affected by each micro-batch are recomputed.
    """

    name = "error_rate_alerts"

    def __init__(self, lake: Lake, max_error_rate: float = MAX_ERROR_RATE):
        super().__init__(lake)
        self._max_error_rate = max_error_rate
        fetch_schema = record(
            fetched_at=TIMESTAMP, fetch_id=BIGINT, country=STRING, is_valid=BOOLEAN
        )
        self._fetches = DatePartitionedTable(
            self.spark,
            self.folder("fetches"),
            fetch_schema,
            "fetched_at",
            ARRIVAL_ORDER,
        )
        key_schema = record(window_start=TIMESTAMP, country=STRING)
        window_schema = record(
            key_schema, fetches=BIGINT, invalid=BIGINT, error_rate=DOUBLE, alert=BOOLEAN
        )
        self._windows = DatePartitionedTable(
            self.spark,
            self.folder("windows"),
            window_schema,
            "window_start",
            key_schema.names,
        )

    def prepare(self, observations_df: DataFrame) -> DataFrame:
        return validate(flatten(observations_df)).select(*self._fetches.schema.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quarter_hour = period_number("fetched_at", _QUARTER).alias("quarter")
        window_ids = explode(
            sequence(col("quarter") - (_QUARTERS - 1), "quarter")
        ).alias("window")
        with staged(batch_df.dropDuplicates(list(ARRIVAL_ORDER))) as fetches_df:
            dates = self._fetches.dates_of(fetches_df)
            self._fetches.insert_new(fetches_df, dates)
            affected_windows_df = (
                fetches_df.select(quarter_hour).distinct().select(window_ids).distinct()
            )
            error_rate = col("invalid") / col("fetches")
            self._windows.upsert(
                self._fetches.read(with_adjacent_dates(dates))
                .groupBy(quarter_hour, "country")
                .agg(
                    count("*").alias("fetches"),
                    count_if(~col("is_valid")).alias("invalid"),
                )
                .select("*", window_ids)
                .join(affected_windows_df, "window", "left_semi")
                .groupBy(
                    timestamp_seconds(col("window") * _QUARTER).alias("window_start"),
                    "country",
                )
                .agg(
                    F.sum("fetches").alias("fetches"), F.sum("invalid").alias("invalid")
                )
                .withColumns(
                    {
                        "error_rate": error_rate,
                        "alert": error_rate > self._max_error_rate,
                    }
                )
            )

    def read(self) -> DataFrame:
        return self._windows.read()
