"""Sigma clipping: drop each group's outliers, recompute its mean and stddev, and repeat until convergence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    stddev_pop,
    when,
)

from obslake.functions.numbers import is_finite
from obslake.operators.joins import lookup_join
from obslake.sources.scratch import materialize, materialize_with_metric

# Groups up to this size (8 MB) are clipped in memory. Larger groups are never collected into one task.
MAX_VALUES_PER_TASK = 1_000_000

# Keep values exactly on the threshold, even if floating-point error pushes them slightly past it.
_TOLERANCE_FACTOR = 1 + 1e-9
_RESULT_SCHEMA = "kept bigint, discarded bigint, passes int, mean double, stddev double, min double, max double"


def sigma_clip(
    df: DataFrame,
    key_col: str,
    value_col: str,
    sigmas: float,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip the values of each bigint key and return summary statistics per key.

    The result has the kept and discarded counts, the number of passes that removed outliers, and the mean, stddev,
    min and max of the kept values.

    Groups that fit in a task need a single shuffle regardless of the number of passes. Only oversized groups cost
    one Spark aggregation per pass.
    """
    values_df = df.select(
        col(key_col).alias("key"), col(value_col).alias("value")
    ).where("value IS NOT NULL")
    oversized = (
        values_df.groupBy("key").count().where(col("count") > max_values_per_task)
    )
    oversized, oversized_count = materialize_with_metric(oversized, count("*"))
    if not oversized_count:
        return _clip_in_memory(values_df, sigmas * _TOLERANCE_FACTOR).withColumnRenamed(
            "key", key_col
        )

    with_counts = lookup_join(
        values_df, oversized, ["key"], spread_by=["value"], how="left"
    )
    small_group_stats = _clip_in_memory(
        with_counts.where("count IS NULL"), sigmas * _TOLERANCE_FACTOR
    )
    oversized_stats = _clip_by_aggregation(
        with_counts.where("count IS NOT NULL"), oversized, sigmas * _TOLERANCE_FACTOR
    )
    return small_group_stats.unionByName(oversized_stats).withColumnRenamed(
        "key", key_col
    )


def _clip_in_memory(df: DataFrame, sigmas: float) -> DataFrame:
    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy()
            group_ids = batch["values"].value_parent_indices().to_numpy()
            totals = np.bincount(group_ids)
            passes = np.zeros(len(batch), np.int32)
            while True:
                counts = np.bincount(group_ids)
                mean = np.bincount(group_ids, values) / counts
                deviation = np.abs(values - mean[group_ids])
                stddev = np.sqrt(np.bincount(group_ids, deviation**2) / counts)
                is_outlier = deviation > sigmas * stddev[group_ids]
                if not is_outlier.any():
                    break
                passes[np.unique(group_ids[is_outlier])] += 1
                values = values[~is_outlier]
                group_ids = group_ids[~is_outlier]
            offsets = np.cumsum(counts) - counts
            min_values = np.fmin.reduceat(values, offsets)
            max_values = np.maximum.reduceat(values, offsets)
            columns = {
                "kept": counts,
                "discarded": totals - counts,
                "passes": passes,
                "mean": mean,
                "stddev": stddev,
            }
            yield pa.record_batch(
                {"key": batch["key"], **columns, "min": min_values, "max": max_values}
            )

    return (
        df.groupBy("key")
        .agg(collect_list("value").alias("values"))
        .mapInArrow(clip_batches, f"key bigint, {_RESULT_SCHEMA}")
    )


def _clip_by_aggregation(
    df: DataFrame, group_sizes: DataFrame, sigmas: float
) -> DataFrame:
    """Clip by narrowing each group's `low` and `high` bounds per pass, as the kept values always form an interval."""
    df = materialize(df.select("key", "value"))
    # Spark sorts NaN above every number, so the initial bounds include all values.
    bounds = group_sizes.selectExpr(
        "key",
        "count AS total",
        "double('-inf') AS low",
        "double('NaN') AS high",
        "0 AS passes",
    )
    low = col("mean") - sigmas * col("stddev")
    high = col("mean") + sigmas * col("stddev")
    has_outliers = (
        (col("min") < col("max"))
        & is_finite("mean")
        & ((col("min") < low) | (col("max") > high))
    )
    agg_funcs = {
        "kept": count,
        "mean": avg,
        "stddev": stddev_pop,
        "min": F.min,
        "max": F.max,
    }
    while True:
        inliers = lookup_join(df, bounds, ["key"], spread_by=["value"]).where(
            "value BETWEEN low AND high"
        )
        stats = inliers.groupBy(*bounds.columns).agg(
            *(func("value").alias(name) for name, func in agg_funcs.items())
        )
        stats, unconverged_count = materialize_with_metric(
            stats, count_if(has_outliers)
        )
        if not unconverged_count:
            return stats.select(
                "key",
                (col("total") - col("kept")).alias("discarded"),
                "passes",
                *agg_funcs,
            )
        bounds = stats.select(
            "key",
            "total",
            greatest("low", when(has_outliers, low)).alias("low"),
            least("high", when(has_outliers, high)).alias("high"),
            (col("passes") + has_outliers.cast("int")).alias("passes"),
        )
