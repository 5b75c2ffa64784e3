"""Directory layout of the data lake's layers."""

from pyspark.sql import SparkSession

from obslake import schemas
from obslake.reporting import ReportStore
from obslake.schemas import FETCH_KEY, NATURAL_KEY
from obslake.sources import scratch
from obslake.sources.dated_table import DatePartitionedTable
from obslake.sources.raw_store import RawStore
from obslake.sources.warehouse import RETAINED_RELEASES, Warehouse


class Lake:
    """Storage layers shared by jobs. Jobs write only to library-defined subdirectories, never to the root itself."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "obslake",
        kept_releases: int = RETAINED_RELEASES,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.fetch_log = DatePartitionedTable(
            spark,
            self.folder("fetch_log"),
            schemas.FETCH_LOG_SCHEMA,
            "started_at",
            FETCH_KEY,
        )
        self.raw = RawStore(spark, self.folder("raw"))
        self.clean = DatePartitionedTable(
            spark,
            self.folder("clean"),
            schemas.CLEAN_SCHEMA,
            "reading_timestamp",
            NATURAL_KEY,
        )
        self.quarantine = DatePartitionedTable(
            spark,
            self.folder("quarantine"),
            schemas.REJECT_SCHEMA,
            "reading_timestamp",
            NATURAL_KEY,
            repeats_keys=True,
        )
        self.warehouse = Warehouse(
            spark, self.folder("warehouse"), database, kept_releases
        )
        self.reports = ReportStore(spark, self.folder("reports"))
        self.ledger = DatePartitionedTable(
            spark,
            self.folder("ledger"),
            schemas.LEDGER_SCHEMA,
            "started_at",
            ["run_id"],
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory. Its files are deleted when the application exits.

        Loading it creates a dedicated catalog database, which remains if the metastore is persistent.
        """
        root = scratch.create_scratch_dir(spark, "lake")
        return cls(spark, root, database=f"obslake_{root[-12:]}")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"
