"""Assign consecutive global row numbers without the single-task bottleneck of an unpartitioned window."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, count_if, get, lit, when
from pyspark.sql.types import LongType

from obslake.operators.ranges import MAX_RANGES, constant, with_range_id
from obslake.session import get_shuffle_partitions
from obslake.sources.scratch import materialize_with_metric

# Bounds on rows per task. Within them, the number of ranges follows the session's shuffle partition count.
_MIN_ROWS_PER_RANGE = 25_000
_MAX_ROWS_PER_RANGE = 10_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    row_count: int | None = None,
    **subsets: Column,
) -> DataFrame:
    """Number the rows of a materialized DataFrame 1..N by `order_by`, which must be unique. Nulls sort first.

    Each entry in `subsets` adds a column that numbers only the rows matching its condition. Pass `row_count` if it is
    known; it only affects partitioning.

    Each task numbers one range partition, offset by the row count of the preceding ranges. Range boundaries use the
    full sort key, so partitions stay balanced even if the leading column is skewed. Sampling and counting scan only
    the key columns; full rows are shuffled once, and the output is sorted.
    """
    row_count = df.count() if row_count is None else row_count
    conditions = {name: lit(True), **subsets}
    if row_count <= _MIN_ROWS_PER_RANGE:
        ranged_df, window, offsets = (
            df,
            Window.orderBy(*order_by),
            dict.fromkeys(conditions, lit(0)),
        )
    else:
        num_ranges = _choose_range_count(
            row_count, get_shuffle_partitions(df.sparkSession)
        )
        ranged_df = with_range_id(df, order_by, num_ranges, row_count)
        window, offsets = Window.partitionBy("_range").orderBy(
            *order_by
        ), _compute_range_offsets(ranged_df, num_ranges, conditions)
        ranged_df = ranged_df.repartitionById(num_ranges, "_range")

    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row_numbers = {
        col_name: when(cond, offsets[col_name] + count_if(cond).over(running_window))
        for col_name, cond in conditions.items()
    }
    return ranged_df.withColumns(row_numbers).selectExpr(*row_numbers, *df.columns)


def number_computed_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, **subsets: Column
) -> DataFrame:
    """Materialize `df` and apply `number_rows`, so that upstream joins or aggregations are computed only once."""
    materialized_df, row_count = materialize_with_metric(df, count("*"))
    return number_rows(materialized_df, order_by, name, row_count, **subsets)


def _choose_range_count(row_count: int, num_partitions: int) -> int:
    lower_bound = math.ceil(row_count / _MAX_ROWS_PER_RANGE)
    upper_bound = math.ceil(row_count / _MIN_ROWS_PER_RANGE)
    return min(max(2, lower_bound, min(num_partitions, upper_bound)), MAX_RANGES)


def _compute_range_offsets(
    ranged_df: DataFrame, num_ranges: int, conditions: dict[str, Column]
) -> dict[str, Column]:
    """For each condition, count the matching rows in preceding ranges. Collects one row per range to the driver."""
    counts = ranged_df.groupBy("_range").agg(
        *(count_if(cond).alias(col_name) for col_name, cond in conditions.items())
    )
    sizes = {row["_range"]: row for row in counts.collect()}

    def build_offset(col_name: str) -> Column:
        offsets = accumulate(
            (
                sizes[index][col_name] if index in sizes else 0
                for index in range(num_ranges)
            ),
            initial=0,
        )
        return get(constant(list(offsets), LongType()), "_range")

    return {col_name: build_offset(col_name) for col_name in conditions}
