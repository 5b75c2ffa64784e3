"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from obslake.errors import LakeError
from obslake.sources.files import ManagedFolder, is_subpath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and is_subpath(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise LakeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            _create_app_scoped_dir(spark, f"file://{tempfile.gettempdir()}", "obslake")
        )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    return _create_app_scoped_dir(spark, get_checkpoint_dir(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return a count or sum observed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the DataFrame as Parquet and delete the files on exit. Use for wide results that are read several times."""
    spark = rows.sparkSession
    staging_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "staged")
    try:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()


def _create_app_scoped_dir(spark: SparkSession, parent: str, label: str) -> str:
    temp_dir = ManagedFolder(spark, parent, label)
    temp_dir.remove_at_exit()
    return temp_dir.path
