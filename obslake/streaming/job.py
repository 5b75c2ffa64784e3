"""Base class for streaming jobs: a lake directory, a checkpoint, and processing-time or available-now triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from obslake.session import using_settings
from obslake.sources import files
from obslake.sources.lake import Lake

# Polling intervals. The minimum is set by the provider's rate limits.
DEFAULT_INTERVAL_SECONDS = 300
MIN_INTERVAL_SECONDS = 60

# Renames are atomic on a mounted file system, so avoid Spark's default manager, which forks several processes per file.
_LOCAL_FS_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """Incrementally updates tables from streams that deliver rows in arrival order.

    Spark replays the unfinished micro-batch on restart, so `process` must be idempotent, even after a partial run.
    The checkpoint is stored alongside the job's tables, and neither is valid without the other.
    """

    name: str

    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark

    def folder(self, table_name: str) -> str:
        return self.lake.folder(f"streams/{self.name}/{table_name}")

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the sources."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    def start(
        self, *sources: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start a query that processes available data immediately, then new data at each trigger interval."""
        if interval_seconds < MIN_INTERVAL_SECONDS:
            raise ValueError(
                f"the interval must be at least {MIN_INTERVAL_SECONDS} seconds, not {interval_seconds}"
            )
        return self._start(sources, processingTime=f"{interval_seconds} seconds")

    def drain(self, *sources: DataFrame) -> None:
        """Process all available data, then stop."""
        self._start(sources, availableNow=True).awaitTermination()

    def _start(
        self, sources: tuple[DataFrame, ...], **trigger_options: str | bool
    ) -> StreamingQuery:
        checkpoint_path = self.folder("checkpoint")
        # In update mode, a no-data micro-batch only evicts state, which the next non-empty batch does anyway.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if files.is_mounted(self.spark, checkpoint_path):
            settings |= _LOCAL_FS_CHECKPOINT_CONF
        writer = (
            self.prepare(*sources)
            .writeStream.outputMode("update")
            .trigger(**trigger_options)
        )
        # The query copies the session config at startup.
        with using_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .foreachBatch(self.process)
                .start()
            )
