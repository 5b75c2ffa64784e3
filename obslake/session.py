"""SparkSession helpers for default tuning, configuration access and concurrent actions."""

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, so the library works with any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has row-group statistics, which enables data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with data volume, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has more stages than the default codegen cache holds, and isolation would recompile them for each stream.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def session_builder(app_name: str = "obslake") -> SparkSession.Builder:
    """Return a builder with the library's defaults. Master, memory and partition counts are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with `settings` overridden, for a scan or write that must not affect concurrent ones."""
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - new_session.conf.getAll.items():
        # Application-level settings cannot be set on a session, but filesystem settings such as credentials can.
        if new_session.conf.isModifiable(name) or not name.startswith("spark."):
            new_session.conf.set(name, value)
    return new_session


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs can use the cores that large ones leave idle.

    Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
