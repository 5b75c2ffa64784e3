"""Training helpers for the text classifiers: count aggregation over all examples, and bounded stratified sampling.

Examples are DataFrames with the columns (label, text).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    create_map,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from obslake.llm.columns import SLICE_ROWS, slices

# Limits the size of the sampling rate map and of any model with per-label parameters.
MAX_LABELS = 256


def aggregate_counts(
    examples: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_counters: int,
    max_rows: int = SLICE_ROWS,
) -> np.ndarray:
    """Apply `count_fn`, which returns `num_counters` counts, to every slice of the examples and sum the results.

    Each task pre-aggregates its slices, so it shuffles at most `num_counters` counts, and only the totals are
    collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for rows in slices(batch["text"], max_rows):
                counts += count_fn(batch[rows])
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero_indices, "count": counts[nonzero_indices]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "counter bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_counters, np.int64)
    counts[totals["counter"].to_numpy()] = totals["count"].to_numpy()
    return counts


def bounded_sample(examples: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Return a deterministic, hash-based sample of distinct texts per label, with the columns (label, text, draw).

    Each label's sample stops at `max_texts` texts, or with the text that takes it past `max_bytes`. Texts are never
    truncated. Only about as many rows as are sampled get shuffled, and every label keeps at least one text.
    """
    candidates = examples.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", lit("sample")), 11) / 2**53
    )
    target_count = least(
        lit(max_texts),
        float(max_bytes) * count("*") / (F.sum(octet_length("text")) + 1),
    )
    sampling_rate = greatest(
        target_count / approx_count_distinct("draw"), F.min("draw")
    )
    rates = candidates.groupBy("label").agg(sampling_rate).take(MAX_LABELS + 1)
    if len(rates) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    label_rate = (
        create_map(*(lit(value) for row in rates for value in row))[col("label")]
        if rates
        else lit(0)
    )

    candidates = candidates.where(col("draw") <= label_rate).dropDuplicates(
        ["label", "draw"]
    )
    label_window = Window.partitionBy("label").orderBy("draw")
    preceding_bytes = F.sum(octet_length("text")).over(label_window) - octet_length(
        "text"
    )
    within_limits = (row_number().over(label_window) <= max_texts) & (
        preceding_bytes < max_bytes
    )
    return candidates.withColumn("fits", within_limits).where("fits").drop("fits")
