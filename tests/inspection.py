"""Helpers for inspecting Spark query plans, execution metrics and job output files."""

from pathlib import Path

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def get_formatted_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output. Capturing stdout instead would interleave plans across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return pc.max(partition_ids.value_counts().field("counts")).as_py() / len(
        partition_ids
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application's finished tasks."""
    return _totals(spark).totalShuffleWrite()


def count_completed_tasks(spark: SparkSession) -> int:
    return _totals(spark).completedTasks()


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each file under a directory to its modification time, to detect whether a job changed any files."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _totals(spark: SparkSession):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head()
