"""Helpers for reading and writing file-based datasets."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obslake.errors import EmptySourceError
from obslake.sources import files

_RECURSIVE_PARQUET_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.parquet",
}
_SALT_BUCKETS = 16


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to `spark`. The original session still handles file listing and input splits."""
    return create_empty_df(spark, df.schema).union(df)


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_folders(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    """Recursively read all Parquet files under `paths`, ignoring other files."""
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).options(**_RECURSIVE_PARQUET_OPTIONS).parquet(*paths)
    )


def read_required(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Like `read_folders`, but raise `EmptySourceError` if the directory is missing or has no Parquet files."""
    if not files.exists(spark, path):
        raise EmptySourceError(f"{path} does not exist")
    df = read_folders(spark, schema, [path])
    # Count in the JVM to avoid copying the file names to Python.
    if not len(df._jdf.inputFiles()):
        raise EmptySourceError(f"{path} holds no Parquet file")
    return df


def list_parquet_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the `path` of every Parquet file under a directory without opening any file."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**_RECURSIVE_PARQUET_OPTIONS)
        .load(directory)
    )
    return files_df.select(col("_metadata.file_path").alias("path"))


def count_rows_per_file(spark: SparkSession, directory: str) -> DataFrame:
    """Return (path, row_count) for every Parquet file under a directory without reading column data.

    Empty files do not appear in a scan, so the counts are joined to a file listing.
    """
    path = col("_metadata.file_path").alias("path")
    counts_df = (
        read_folders(spark, StructType(), [directory])
        .groupBy(path)
        .agg(count("*").alias("row_count"))
    )
    return (
        list_parquet_files(spark, directory)
        .join(counts_df, "path", "left")
        .fillna({"row_count": 0})
    )


def rebalance_by(
    df: DataFrame, column: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance into a few evenly sized partitions per value of `column` to avoid small output files.

    Spark splits a skewed partition only when its compressed size is large. For highly compressible data such as JSON,
    pass `spread_by` columns to salt the key, so that a value is split across tasks sooner.
    """
    if not spread_by:
        return df.hint("rebalance", column)
    salted_df = df.withColumn("_lane", pmod(F.hash(*spread_by), lit(_SALT_BUCKETS)))
    return salted_df.hint("rebalance", column, "_lane").drop("_lane")


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a Hive-style partitioned writer whose appends are safe to retry after an interrupted write."""
    return (
        df.write.partitionBy(*columns)
        # With the default attempt id, an append would also commit the finished tasks of a killed earlier write.
        .option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(1, 2**31),
        )
        # Skip the _SUCCESS marker so that an empty append modifies no files.
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    )
