"""A plain Parquet table partitioned by UTC date, with writes that are safe to retry after an interruption."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from obslake.functions.instants import utc_date
from obslake.operators.joins import KEY_BYTES, semi_join, anti_join
from obslake.schemas import DATE
from obslake.session import get_broadcast_threshold, clone_session
from obslake.sources import files
from obslake.sources.parquet import (
    rebalance_by,
    bind_to_session,
    partitioned_writer,
    read_folders,
)
from obslake.sources.scratch import staged

_PARTITION_COLUMN = "utc_date"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker files that record a staged rewrite's overwrite scope, or that it has been applied.
_REPLACES_ALL = "_REPLACES_ALL"
_REPLACES_DATES = "_REPLACES_DATES"
_APPLIED = "_APPLIED"

# Number of partitions a task can write concurrently, which avoids sorting its rows by date and spilling.
_MAX_OPEN_FILES = 32
# Partitions with fewer new rows are always rebalanced, to avoid one small file per task.
_BULK_ROW_THRESHOLD = 100_000


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the date of its `dated_by` column, so a batch only touches its own partitions.

    Rows with the same `key` must share a date. `repeats_keys` indicates that the table may contain duplicate keys,
    and `spread_by` is passed to `rebalance_by`. Only one job may write to a table at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str
    key: Sequence[str]
    repeats_keys: bool = False
    spread_by: Sequence[str] = ()

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the given date partitions (YYYY-MM-DD), or all by default. Files in other partitions are not listed."""
        partition_paths = self._folders()
        selected_dates = (
            partition_paths if dates is None else partition_paths.keys() & set(dates)
        )
        return read_folders(
            self.spark,
            self.schema,
            [partition_paths[date] for date in sorted(selected_dates)],
        )

    def read_except(self, dates: Collection[str]) -> DataFrame:
        """Read all partitions not in `dates`, including the null partition."""
        return self.read(self._folders().keys() - set(dates))

    def read_matching(
        self, batch: DataFrame, date_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Read all stored rows that share a key with `batch`, and possibly others from the same partitions.

        A few late-arriving rows can touch many large partitions. To avoid shuffling those, keys are broadcast for
        the dates with the fewest batch rows, up to the broadcast threshold, and used to filter during the scan.
        """
        sparse_dates, dense_dates = self._sparse_and_dense(
            self.dates_of(batch) if date_counts is None else date_counts
        )
        if not sparse_dates:
            return self.read(dense_dates)
        return semi_join(
            self.read(sparse_dates), broadcast(self._keys_on(batch, sparse_dates))
        ).union(self.read(dense_dates))

    def dates(self) -> list[str]:
        """List the non-null partition dates, oldest first."""
        return sorted(self._folders().keys() - {_NULL_PARTITION})

    def dates_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` per partition date."""
        counts = df.groupBy(self._date().alias("date")).count()
        return dict(counts.select(_partition_value(col("date")), "count").collect())

    def append(self, df: DataFrame) -> None:
        self.finish_rewrite()
        self._write(self._gathered(df), self.path, "append")

    def append_stored(
        self, df: DataFrame, date_counts: Mapping[str, int] | None = None
    ) -> None:
        """Append a DataFrame that is cheap to re-read. `date_counts` is `dates_of(df)`, if already known.

        Dates with a large share of a large batch produce well-sized files as is, so only the others are shuffled.
        """
        date_counts = self.dates_of(df) if date_counts is None else date_counts
        min_bulk_rows = max(
            _BULK_ROW_THRESHOLD, sum(date_counts.values()) / _MAX_OPEN_FILES
        )
        if bulk_dates := [
            date for date, count in date_counts.items() if count >= min_bulk_rows
        ]:
            is_bulk = self._is_on(bulk_dates)
            self.finish_rewrite()
            self._write(
                self._gathered(df.where(~is_bulk), df.where(is_bulk)),
                self.path,
                "append",
            )
        else:
            self.append(df)

    def insert_new(
        self, df: DataFrame, date_counts: Mapping[str, int] | None = None
    ) -> None:
        """Append rows whose key is not already in the table, using null-safe equality.

        Passing `date_counts` saves a pass over `df`. It may be the `dates_of` result for any superset of `df`.
        """
        date_counts = self.dates_of(df) if date_counts is None else date_counts
        if date_counts:
            existing_keys = self.read_matching(df, date_counts).select(*self.key)
            self.append(
                anti_join(
                    df, existing_keys.distinct() if self.repeats_keys else existing_keys
                )
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key, evaluating `df` once and touching only the affected partitions."""
        with staged(df.select(*self.schema.names)) as changes:
            self.upsert_stored(changes)

    def upsert_stored(
        self, df: DataFrame, date_counts: Mapping[str, int] | None = None
    ) -> None:
        """Upsert a DataFrame that is cheap to re-read, using a plain append if none of its keys exist yet.

        As in `read_matching`, partitions with few changes are filtered in the scan to avoid shuffling unchanged rows.
        """
        date_counts = self.dates_of(df) if date_counts is None else date_counts
        keys = df.select(*self.key)
        partitions_overlap = not self._folders().keys().isdisjoint(date_counts)
        if (
            partitions_overlap
            and not semi_join(self.read_matching(df, date_counts), keys).isEmpty()
        ):
            sparse_dates, dense_dates = self._sparse_and_dense(date_counts)
            unshuffled_df = (
                anti_join(
                    self.read(sparse_dates), broadcast(self._keys_on(df, sparse_dates))
                )
                if sparse_dates
                else None
            )
            merged_df = anti_join(self.read(dense_dates), keys).union(
                df.select(*self.schema.names)
            )
            self.rewrite(merged_df, filed=unshuffled_df, only_their_dates=True)
        elif date_counts:
            self.append_stored(df, date_counts)

    def replace(
        self,
        df: DataFrame,
        *,
        filed: DataFrame | None = None,
        only_their_dates: bool = False,
    ) -> None:
        """Overwrite the table, or only the partitions present in the input, with data that can be recomputed.

        `filed` holds additional rows read directly from a date-partitioned table, which need no shuffle.
        """
        self.finish_rewrite()
        self._overwrite(self._gathered(df, filed), only_their_dates)

    def rewrite(
        self,
        df: DataFrame,
        *,
        filed: DataFrame | None = None,
        only_their_dates: bool = False,
    ) -> None:
        """Like `replace`, but for data derived from this table, which an interrupted overwrite would lose.

        The data is first written in full to a staging directory. From then on readers see the staged copy, and
        the next writer completes the overwrite if this one is interrupted.
        """
        self.finish_rewrite()
        staging = files.ManagedFolder(self.spark, self._rewrites, "rewrite")
        self._write(self._gathered(df, filed), staging.path, "error")
        files.touch(
            self.spark,
            f"{staging.path}/{_REPLACES_DATES if only_their_dates else _REPLACES_ALL}",
        )
        self.finish_rewrite()
        staging.remove()

    def archive(self, dates: Collection[str], archive_dir: str) -> None:
        """Move the given date partitions to `archive_dir`. Other partitions are untouched, and nothing is deleted."""
        self.finish_rewrite()
        for date, path in self._folders().items():
            if date in dates:
                files.rename(
                    self.spark, path, f"{archive_dir}/{_PARTITION_COLUMN}={date}"
                )

    def finish_rewrite(self) -> None:
        """Apply any pending staged rewrite to the table."""
        for staging_dir, marker in self._pending_rewrites():
            staged_df = read_folders(self.spark, self.schema, [staging_dir])
            self._overwrite(
                self._in_place(staged_df), only_their_dates=marker == _REPLACES_DATES
            )
            files.rename(
                self.spark, f"{staging_dir}/{marker}", f"{staging_dir}/{_APPLIED}"
            )

    @property
    def _rewrites(self) -> str:
        return f"{self.path}.rewrites"

    def _pending_rewrites(self) -> list[tuple[str, str]]:
        staging_dirs = [
            f"{self._rewrites}/{name}"
            for name in files.list_names(self.spark, self._rewrites)
        ]
        return [
            (staging_dir, name)
            for staging_dir in staging_dirs
            for name in files.list_names(self.spark, staging_dir)
            if name in (_REPLACES_ALL, _REPLACES_DATES)
        ]

    def _folders(self) -> dict[str, str]:
        partition_paths = self._folders_in(self.path)
        for staging_dir, marker in self._pending_rewrites():
            partition_paths = (
                partition_paths if marker == _REPLACES_DATES else {}
            ) | self._folders_in(staging_dir)
        return partition_paths

    def _folders_in(self, root: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        names = files.list_names(self.spark, root)
        return {
            name.removeprefix(prefix): f"{root}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _date(self) -> Column:
        return (
            col(self.dated_by)
            if self.schema[self.dated_by].dataType == DATE
            else utc_date(self.dated_by)
        )

    def _is_on(self, dates: list[str]) -> Column:
        return _partition_value(self._date()).isin(dates)

    def _keys_on(self, batch: DataFrame, dates: list[str]) -> DataFrame:
        return batch.where(self._is_on(dates)).select(*self.key)

    def _sparse_and_dense(
        self, date_counts: Mapping[str, int]
    ) -> tuple[list[str], list[str]]:
        """Split a batch's existing partitions into sparse ones, whose keys are broadcast, and dense ones.

        All are treated as dense if their combined size is within the broadcast threshold.
        """
        partition_paths = self._folders()
        broadcast_threshold = get_broadcast_threshold(self.spark)
        affected_dates = sorted(
            partition_paths.keys() & date_counts.keys(),
            key=lambda date: (date_counts[date], date),
        )
        if (
            sum(
                files.size(self.spark, partition_paths[date]) for date in affected_dates
            )
            <= broadcast_threshold
        ):
            return [], affected_dates
        num_sparse = sum(
            row_count * KEY_BYTES <= broadcast_threshold
            for row_count in accumulate(date_counts[date] for date in affected_dates)
        )
        return affected_dates[:num_sparse], affected_dates[num_sparse:]

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._date().alias(_PARTITION_COLUMN))

    def _gathered(
        self, df: DataFrame, unshuffled_df: DataFrame | None = None
    ) -> DataFrame:
        """Rebalance `df` into a few evenly sized files per date, then union `unshuffled_df` without shuffling it."""
        rebalanced_df = rebalance_by(self._dated(df), _PARTITION_COLUMN, self.spread_by)
        return (
            rebalanced_df
            if unshuffled_df is None
            else self._in_place(unshuffled_df).union(rebalanced_df)
        )

    def _in_place(self, df: DataFrame) -> DataFrame:
        """Prepare `df` to be written by the tasks that read it, without a shuffle or sort."""
        write_session = clone_session(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES + 1)},
        )
        return bind_to_session(write_session, self._dated(df))

    def _overwrite(self, df: DataFrame, only_their_dates: bool) -> None:
        self._write(
            df,
            self.path,
            "overwrite",
            partitionOverwriteMode="dynamic" if only_their_dates else "static",
        )

    def _write(self, df: DataFrame, path: str, mode: str, **options: str) -> None:
        partitioned_writer(df, _PARTITION_COLUMN).options(
            compression="zstd", **options
        ).mode(mode).parquet(path)


def _partition_value(date: Column) -> Column:
    return coalesce(date.cast("string"), lit(_NULL_PARTITION))
