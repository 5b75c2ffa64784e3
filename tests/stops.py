"""Fault injection helpers that crash jobs mid-write to simulate a cluster failure."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count
from pathlib import Path
from threading import Lock
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from obslake.sources import files
from tests.inspection import get_file_mtimes

_WRITE_OPERATIONS = [
    (DataFrameWriter, "parquet"),
    (DataFrameWriter, "json"),
    (files, "touch"),
    (files, "rename"),
]


class Stopped(Exception):
    pass


@contextmanager
def stopping_at_write(number: int, folder: str) -> Iterator[None]:
    """Raise `Stopped` on the n-th write under `folder`, deleting one of that write's data files, if any."""
    write_counter, lock = count(1), Lock()

    def inject_crash(write: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            with lock:
                mtimes_before = get_file_mtimes(folder)
                write(*args, **kwargs)
                new_files = get_file_mtimes(folder).keys() - mtimes_before.keys()
                if new_files and next(write_counter) == number:
                    for path in sorted(
                        path
                        for path in new_files
                        if path.endswith((".parquet", ".json"))
                    )[:1]:
                        Path(path).unlink()
                    raise Stopped

        return wrapper

    with ExitStack() as patches:
        for target, name in _WRITE_OPERATIONS:
            patches.enter_context(
                mock.patch.object(target, name, inject_crash(getattr(target, name)))
            )
        yield


def run_with_simulated_crashes(job: Callable[[], object], folder: str) -> None:
    """Rerun a job over its own partial output, crashing one write later each time, until it completes."""
    for write_number in count(1):
        try:
            with stopping_at_write(write_number, folder):
                job()
        except Stopped:
            continue
        except StreamingQueryException as exc:
            if Stopped.__name__ not in str(exc):
                raise
        else:
            assert write_number > 1, "the job wrote nothing"
            return
