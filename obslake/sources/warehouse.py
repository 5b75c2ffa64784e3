"""The published star schema: a city dimension, a readings fact table and the city metrics view."""

import math
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, unix_micros

from obslake.errors import TableNotPublishedError
from obslake.functions.instants import utc_date
from obslake.schemas import (
    BIGINT,
    DIMENSION_SCHEMA,
    FACT_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    record,
)
from obslake.sources import files
from obslake.sources.parquet import create_literal_df, partitioned_writer, read_folders
from obslake.sources.releases import Release, VersionedTables

DIMENSION_TABLE = "dim_cities"
FACT_TABLE = "fact_weather_readings"
METRICS_VIEW = "vw_city_weather_metrics"

# With a refresh every five minutes, this retention lets a query run for 25 minutes.
RETAINED_RELEASES = 6

_STORED_FACT_SCHEMA = record(FACT_SCHEMA[1:], part=INT, place=BIGINT)

# Pre-aggregate the fact table by city before joining the dimension, so individual readings are never shuffled or joined.
_METRICS_VIEW_QUERY = """
    SELECT city_name, country,
           sum(readings) AS total_readings,
           try_divide(sum(temp_sum), sum(temp_count)) AS avg_temp_c,
           max(temp_max) AS max_temp_c,
           min(temp_min) AS min_temp_c,
           try_divide(sum(humidity_sum), sum(humidity_count)) AS avg_humidity_pct,
           try_divide(sum(wind_sum), sum(wind_count)) AS avg_wind_speed
    FROM (SELECT city_id, count(*) AS readings,
                 sum(temp_celsius) AS temp_sum, count(temp_celsius) AS temp_count,
                 max(temp_celsius) AS temp_max, min(temp_celsius) AS temp_min,
                 sum(double(humidity_pct)) AS humidity_sum, count(humidity_pct) AS humidity_count,
                 sum(wind_speed_m_s) AS wind_sum, count(wind_speed_m_s) AS wind_count
          FROM {fact} GROUP BY city_id) AS totals
    JOIN {dimension} AS cities USING (city_id)
    GROUP BY city_name, country
"""


class StarSchema(NamedTuple):
    dimension: DataFrame
    fact: DataFrame
    metrics: DataFrame


class Day(NamedTuple):
    """Statistics for one UTC date: row count and the latest reading and processing timestamps in epoch microseconds."""

    date: str
    rows: int
    latest_reading: int | None
    latest_processed: int | None

    def order(self) -> float:
        """Return a sort key that matches `reading_key` order, even for years whose date strings sort incorrectly."""
        return -math.inf if self.latest_reading is None else self.latest_reading

    def plus(self, other: "Day") -> "Day":
        return Day(self.date, self.rows + other.rows, *map(latest, self[2:], other[2:]))


def latest(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def collect_daily_stats(readings_df: DataFrame) -> list[Day]:
    """Collect per-date statistics to the driver. The result size is bounded by the number of calendar dates."""
    max_timestamps = (
        unix_micros(F.max(name)) for name in ("reading_timestamp", "processed_at")
    )
    stats_df = readings_df.groupBy(utc_date("reading_timestamp").alias("date")).agg(
        F.count("*"), *max_timestamps
    )
    return [
        Day(*row)
        for row in stats_df.withColumn(
            "date", expr("coalesce(string(date), '')")
        ).collect()
    ]


class Warehouse:
    """Publishes the dimension and fact tables atomically, so readers never join across releases.

    The fact table has one numbered partition (`part`) per date, and each reading stores its row number within that
    partition (`place`). A release lists its partitions and their row counts, from which `reading_key` is derived at
    read time. A late-arriving reading therefore shifts all later keys but rewrites only its own partition. A partition
    is overwritten only once none of the `kept_releases` references it.

    The files are the source of truth. For SQL users, each job also points the catalog objects in `database` at its
    release.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        kept_releases: int = RETAINED_RELEASES,
    ):
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.path = path
        self.database = database
        self._tables = VersionedTables(
            spark,
            path,
            {DIMENSION_TABLE: record(DIMENSION_SCHEMA, as_of=TIMESTAMP)},
            kept_releases,
        )

    def exists(self) -> bool:
        return self._tables.current() is not None

    def publisher(self) -> str | None:
        """Return the name of the job that published the current release."""
        return self._tables.note().get("publisher")

    def days(self) -> list[Day]:
        """Return the current fact table's daily statistics, as recorded at publish time, without scanning data."""
        return list(self._parts(self._tables.current()).values())

    def dated_cities(self) -> DataFrame:
        """Read the current dimension with `as_of`, the timestamp of the reading that supplied each city's attributes."""
        return self._tables.read(DIMENSION_TABLE)

    def open(self, *, missing_ok: bool = False) -> StarSchema:
        """Read the current release. With `missing_ok`, return empty tables if the warehouse was never loaded."""
        release = self._tables.current() if missing_ok else self._current()
        dimension_df = self._dimension(release)
        partitions = self._parts(release)
        fact_df = self._fact(partitions, wanted=partitions)
        return StarSchema(
            dimension_df,
            fact_df,
            self.spark.sql(_METRICS_VIEW_QUERY, fact=fact_df, dimension=dimension_df),
        )

    def open_end(self, num_rows: int, *, newest: bool) -> tuple[DataFrame, DataFrame]:
        """Read the full fact partitions covering the oldest or newest `num_rows` rows, and the same release's dimension.

        Partitions are pruned using the release's row counts, so no other date is read or listed, however long the history.
        """
        release = self._current()
        partitions = self._parts(release)
        ordered_ids = list(reversed(partitions) if newest else partitions)
        offsets = accumulate(
            (partitions[part_id].rows for part_id in ordered_ids), initial=0
        )
        selected_ids = [
            part_id
            for part_id, offset in zip(ordered_ids, offsets)
            if offset < num_rows
        ]
        return self._fact(partitions, selected_ids), self._dimension(release)

    def open_in_catalog(self) -> StarSchema:
        """Read the tables and the view through the catalog. This session must have loaded or registered them."""
        names = (DIMENSION_TABLE, FACT_TABLE, METRICS_VIEW)
        return StarSchema(*(self.spark.table(self._qualified(name)) for name in names))

    def publish(
        self,
        cities_df: DataFrame,
        fact_df: DataFrame,
        days: Sequence[Day],
        *,
        publisher: str = "load",
        keep_other_days: bool = False,
    ) -> None:
        """Publish a dimension with `as_of` and a fact table with all readings for `days`, keyed sequentially from 1.

        The release is visible immediately to file readers, and to SQL users after `register`.
        """
        manifests = [self._parts(release) for release in self._tables.protected()]
        protected_ids = {part_id for manifest in manifests for part_id in manifest}
        partitions = dict(
            zip(
                (part_id for part_id in count() if part_id not in protected_ids),
                sorted(days, key=Day.order),
            )
        )
        new_partitions = dict(partitions)
        if keep_other_days and manifests:
            updated_dates = {day.date for day in days}
            partitions |= {
                part_id: day
                for part_id, day in manifests[0].items()
                if day.date not in updated_dates
            }
        metadata = {
            "publisher": publisher,
            "parts": sorted(partitions.items(), key=lambda entry: entry[1].order()),
        }
        self._tables.publish(
            {DIMENSION_TABLE: cities_df},
            note=metadata,
            other_writes=[lambda: self._write(fact_df, new_partitions)],
        )

    def register(self) -> None:
        """Point the catalog at the current release. Without a shared metastore, each new session has to call this."""
        release, sql = self._current(), self.spark.sql
        dimension_table, fact_view, metrics_view = map(
            self._qualified, (DIMENSION_TABLE, FACT_TABLE, METRICS_VIEW)
        )
        sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(f'{self.path}/catalog')}"
        )
        location = _quote_sql_string(f"{release.folder}/{DIMENSION_TABLE}")
        sql(
            f"CREATE TABLE IF NOT EXISTS {dimension_table} ({DIMENSION_SCHEMA.toDDL()}) USING parquet LOCATION {location}"
        )
        sql(f"ALTER TABLE {dimension_table} SET LOCATION {location}")

        partitions = self._parts(release)
        root = files.qualify_path(self.spark, self.path).replace("`", "``")
        fact_source = (
            f"parquet.`{root}/fact/folder={{{','.join(map(str, partitions))}}}`"
        )
        sql(
            f"CREATE OR REPLACE VIEW {fact_view} AS SELECT {', '.join(_fact_columns(partitions))} FROM {fact_source}"
        )
        sql(
            f"CREATE OR REPLACE VIEW {metrics_view} AS {_METRICS_VIEW_QUERY.format(fact=fact_view, dimension=dimension_table)}"
        )

    def _parts(self, release: Release | None) -> dict[int, Day]:
        """Return a release's manifest: daily statistics keyed by partition id, in chronological order."""
        return (
            {part_id: Day(*day) for part_id, day in self._tables.note(release)["parts"]}
            if release
            else {}
        )

    def _dimension(self, release: Release | None) -> DataFrame:
        return self._tables.read(DIMENSION_TABLE, release).drop("as_of")

    def _fact(self, partitions: dict[int, Day], wanted: Iterable[int]) -> DataFrame:
        """Read the `wanted` partitions, deriving `reading_key` relative to the full fact table."""
        stored_df = read_folders(
            self.spark,
            _STORED_FACT_SCHEMA,
            [f"{self.path}/fact/folder={part_id}" for part_id in wanted],
        )
        return stored_df.selectExpr(*_fact_columns(partitions))

    def _write(self, fact_df: DataFrame, partitions: dict[int, Day]) -> None:
        offsets = accumulate((day.rows for day in partitions.values()), initial=0)
        rows = [
            (day.date, part_id, offset)
            for (part_id, day), offset in zip(partitions.items(), offsets)
        ]
        offsets_df = create_literal_df(
            self.spark, record(date=STRING, part=INT, keys_before=BIGINT), rows
        )
        output_df = fact_df.join(
            broadcast(offsets_df),
            utc_date("reading_timestamp").eqNullSafe(col("date").try_cast("date")),
        )
        output_df = output_df.selectExpr(
            *FACT_SCHEMA.names[1:],
            "part",
            "reading_key - keys_before AS place",
            "part AS folder",
        )
        writer = partitioned_writer(
            output_df.sortWithinPartitions("folder", "place"), "folder"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            f"{self.path}/fact"
        )

    def _current(self) -> Release:
        release = self._tables.current()
        if release is None:
            raise TableNotPublishedError(
                f"there is no warehouse in {self.path}; run the load stage first"
            )
        return release

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.{name}"


def _fact_columns(partitions: dict[int, Day]) -> list[str]:
    """Build the fact table's SQL select expressions, deriving `reading_key` from partition offsets."""
    offsets = dict(
        zip(
            partitions, accumulate((day.rows for day in partitions.values()), initial=0)
        )
    )
    offsets_sql = ", ".join(
        f"{offsets.get(part_id, 0)}L"
        for part_id in range(max(partitions, default=0) + 1)
    )
    return [
        f"array({offsets_sql})[part] + place AS reading_key",
        *FACT_SCHEMA.names[1:],
    ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
