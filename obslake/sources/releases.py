"""Versioned tables that are atomically replaced as a group without disrupting concurrent readers."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obslake.session import run_concurrently
from obslake.sources import files
from obslake.sources.parquet import read_folders

_SLOT = "slot-"
_MARKER = "_RELEASE_"
_DRAFT = "_DRAFT"


class Release(NamedTuple):
    number: int
    folder: str


@dataclass(frozen=True)
class VersionedTables:
    """Publishes Parquet tables to a rotating set of directories.

    A new release overwrites the oldest of the `kept` retained releases and is committed by its marker file. Readers
    therefore never see a partial release, and a failed job leaves the previous one in place. A release stays readable
    through the next `kept` - 1 releases.
    """

    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType]
    kept: int = 2

    def __post_init__(self):
        if self.kept < 2:
            raise ValueError(f"at least two releases must be kept, not {self.kept}")

    def releases(self) -> list[Release]:
        """Return the committed releases, newest first."""
        slots = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name.startswith(_SLOT)
        ]
        entries = [
            (name, slot)
            for slot in slots
            for name in files.list_names(self.spark, slot)
        ]
        committed = [
            Release(int(name.removeprefix(_MARKER)), slot)
            for name, slot in entries
            if name.startswith(_MARKER)
        ]
        return sorted(committed, reverse=True)

    def current(self) -> Release | None:
        return next(iter(self.releases()), None)

    def protected(self) -> list[Release]:
        """Return the releases that must stay readable while the next one is written, newest first."""
        return self.releases()[: self.kept - 1]

    def has_release(self, number: int) -> bool:
        """Return whether this release or a later one is published. Streaming jobs use it to skip replayed batches."""
        current = self.current()
        return current is not None and current.number >= number

    def read(self, name: str, release: Release | None = None) -> DataFrame:
        """Read a table from a release (default: current). The result is empty if nothing has been published."""
        release = release or self.current()
        return read_folders(
            self.spark,
            self.schemas[name],
            [f"{release.folder}/{name}"] if release else [],
        )

    def note(self, release: Release | None = None) -> dict[str, Any]:
        """Return the metadata of a release (default: current) without running a Spark job."""
        release = release or self.current()
        return (
            json.loads(files.read_text(self.spark, _marker_path(release)))
            if release
            else {}
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        number: int | None = None,
        note: Mapping[str, Any] | None = None,
        other_writes: Sequence[Callable[[], None]] = (),
    ) -> Release:
        """Commit `tables` as a new release once `other_writes` also finish. They may derive from the current release."""
        releases = self.releases()
        latest_number = releases[0].number if releases else -1
        if number is not None and number <= latest_number:
            raise ValueError(
                f"release {number} would not supersede release {latest_number} in {self.path}"
            )
        protected_slots = {release.folder for release in releases[: self.kept - 1]}
        target_slot = next(
            slot
            for index in count()
            if (slot := f"{self.path}/{_SLOT}{index}") not in protected_slots
        )
        for expired_release in (
            release for release in releases if release.folder == target_slot
        ):
            files.rename(
                self.spark, _marker_path(expired_release), f"{target_slot}/{_DRAFT}"
            )

        writes = [
            partial(
                tables[name].select(*schema.names).write.parquet,
                f"{target_slot}/{name}",
                mode="overwrite",
            )
            for name, schema in self.schemas.items()
        ]
        write_metadata = partial(
            files.touch, self.spark, f"{target_slot}/{_DRAFT}", json.dumps(note or {})
        )
        run_concurrently(self.spark, *writes, *other_writes, write_metadata)
        release = Release(latest_number + 1 if number is None else number, target_slot)
        files.rename(self.spark, f"{target_slot}/{_DRAFT}", _marker_path(release))
        return release


def _marker_path(release: Release) -> str:
    return f"{release.folder}/{_MARKER}{release.number}"
