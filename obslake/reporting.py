"""Storage and logging of job reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from obslake.errors import TableNotPublishedError
from obslake.functions.instants import now
from obslake.sources import files

log = logging.getLogger("obslake")

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class ReportStore:
    """Append-only store of full reports, written as Parquet under <name>/<timestamp> regardless of log level."""

    spark: SparkSession
    path: str

    def store(self, name: str, df: DataFrame) -> None:
        """Write a report and log its path, row count and a preview."""
        report_dir = f"{self.path}/{name}/{now():%Y%m%dT%H%M%S.%f}"
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(report_dir)
        if log.isEnabledFor(logging.INFO):
            preview = (
                self.spark.read.schema(df.schema)
                .parquet(report_dir)
                .limit(PREVIEW_ROWS)
                .toArrow()
                .to_pandas()
            )
            heading = f"Report {name}: {len(preview)} of {observation.get['rows']} rows in {report_dir}"
            log.info("%s\n%s", heading, preview.to_string(index=False))

    def latest(self, name: str) -> DataFrame:
        """Read the latest report with this name, skipping incomplete writes."""
        for timestamp in reversed(files.list_names(self.spark, f"{self.path}/{name}")):
            if not files.exists(
                self.spark, f"{self.path}/{name}/{timestamp}/_temporary"
            ):
                return self.spark.read.parquet(f"{self.path}/{name}/{timestamp}")
        raise TableNotPublishedError(f"there is no report {name} in {self.path}")
