"""Exact percentiles of integer values per group."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, when

# Each bucket (`_band`) spans 2**16 consecutive values, which bounds the size of a sorted window partition.
_BAND_BITS = 16


def compute_exact_percentiles(
    histogram: DataFrame, key: str, value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named nearest-rank percentiles per key: the values at ascending rank ceil(n * percent / 100).

    `histogram` has one row per non-null key and value, with its `count`. Spark's built-in exact percentile holds a
    whole group in memory. Instead, this uses cumulative bucket counts to find the bucket containing each rank, and
    sorts only that bucket.
    """
    bucketed = histogram.select(
        key, value, "count", shiftright(value, _BAND_BITS).alias("_band")
    )
    key_window = Window.partitionBy(key)
    buckets = bucketed.groupBy(key, "_band").agg(F.sum("count").alias("_size"))
    buckets = buckets.withColumns(
        {
            "_total": F.sum("_size").over(key_window),
            "_below": F.sum("_size").over(key_window.orderBy("_band")) - col("_size"),
        }
    )
    rank_in_bucket = {
        name: expr(f"(_total * {percent} + 99) div 100 - _below")
        for name, percent in percentiles.items()
    }
    target_buckets = buckets.withColumns(rank_in_bucket).where(
        " OR ".join(f"`{name}` BETWEEN 1 AND _size" for name in percentiles)
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(key, "_band").orderBy(value)
    )
    ranked = bucketed.join(target_buckets, [key, "_band"]).withColumn(
        "_reached", cumulative_count
    )
    contains_rank = {
        name: col(name).between(col("_reached") - col("count") + 1, col("_reached"))
        for name in percentiles
    }
    return ranked.groupBy(key).agg(
        *(
            F.min(when(contains_rank[name], col(value))).alias(name)
            for name in percentiles
        )
    )
