"""Skew-tolerant window operations on per-key time series.

A window partitioned only by key would sort a hot key's entire history in one task. Instead, hot keys are split into
time slices, however their rows are distributed, and each window covers one slice. State is carried across slices
through a summary of one or two rows per slice. Other keys are not split and need no summary.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from obslake.functions.instants import (
    DAY,
    micros_of_day,
    period_number,
    is_within_seconds,
)
from obslake.operators.ranges import with_hot_key_slice

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_IS_HOT_KEY = "_slice IS NOT NULL"


def with_preceding_aggregate(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum, minimum or maximum of `value` over all preceding rows of the key; null for its first row."""
    sliced = with_hot_key_slice(rows, [key], order_by).withColumn("_value", value)
    slice_totals = (
        sliced.where(_IS_HOT_KEY)
        .groupBy(key, "_slice")
        .agg(agg_func("_value").alias("_value"))
    )
    preceding_slices = (
        Window.partitionBy(key).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    carryover = slice_totals.withColumns(
        {"_value": agg_func("_value").over(preceding_slices), "_is_row": lit(False)}
    )

    preceding_rows = (
        Window.partitionBy(key, "_slice")
        .orderBy("_is_row", *order_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        sliced.withColumn("_is_row", lit(True))
        .unionByName(carryover, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(preceding_rows))
        .where("_is_row")
        .select(*rows.columns, output_col)
    )


def with_neighbours(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Return (key, time, value) with lag and lead columns: previous_<time>, previous_<value>, next_<time>, next_<value>.

    Timestamps must be unique within a key.
    """
    sliced = with_hot_key_slice(rows.select(key, time, value), [key], [time])
    first = struct(F.min(time).alias(time), min_by(value, time).alias(value))
    last = struct(F.max(time).alias(time), max_by(value, time).alias(value))
    endpoints = (
        sliced.where(_IS_HOT_KEY)
        .groupBy(key, "_slice")
        .agg(first.alias("_first"), last.alias("_last"))
    )
    slice_window = Window.partitionBy(key).orderBy("_slice")
    adjacent = endpoints.withColumn(
        "_beside",
        array(lag("_last").over(slice_window), lead("_first").over(slice_window)),
    )
    padding_rows = adjacent.select(
        key, "_slice", inline("_beside"), lit(False).alias("_is_row")
    ).dropna(subset=[time])

    row_window = Window.partitionBy(key, "_slice").orderBy(time)
    neighbours = {
        f"previous_{name}": lag(name).over(row_window) for name in (time, value)
    }
    neighbours |= {
        f"next_{name}": lead(name).over(row_window) for name in (time, value)
    }
    padded = sliced.withColumn("_is_row", lit(True)).unionByName(padding_rows)
    return (
        padded.withColumns(neighbours)
        .where("_is_row")
        .select(key, time, value, *neighbours)
    )


def find_runs(
    rows: DataFrame,
    key: str,
    time: str,
    value_cols: Sequence[str],
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal `value_cols` (null-safe), at most `max_gap_seconds` apart.

    Returns the key, the value columns, first_ts, last_ts, length and `following`: a struct with the `first_ts` and
    `values` of the key's next run, or null for its last run. Timestamps must be unique within a key.
    """
    single_row_runs = with_hot_key_slice(rows, [key], [time]).withColumns(
        {
            "values": struct(*value_cols),
            "first_ts": F.col(time),
            "last_ts": F.col(time),
            "length": lit(1),
        }
    )
    slice_window = Window.partitionBy(key, "_slice")
    partial_runs = _merge_partial_runs(
        single_row_runs.withColumn("following", lit(None)),
        slice_window,
        max_gap_seconds,
    )

    # Only the first and last partial runs of a slice can extend into another slice.
    at_boundary = expr(f"{_IS_HOT_KEY} AND (_is_first OR following IS NULL)")
    runs = partial_runs.where(~at_boundary).union(
        _merge_partial_runs(
            partial_runs.where(at_boundary), Window.partitionBy(key), max_gap_seconds
        )
    )
    return runs.select(key, "values.*", "first_ts", "last_ts", "length", "following")


def trailing_day(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Return (key, time, value) with the rolling count, mean, min and max over the 24 hours up to each row.

    A row exactly 24 hours older is excluded. Spark recomputes a sliding frame for every row, which is quadratic in
    the rows per day. Instead, the frame is split into two expanding frames that each take one pass: the current day
    up to this time of day, and the previous day after it. Keys must be non-null and timestamps unique within a key.
    """
    duplicated = rows.select(
        key, time, value, explode(array(lit(0), lit(1))).alias("_days_ago")
    )
    duplicated = duplicated.withColumns(
        {
            "_day": period_number(time, DAY) + F.col("_days_ago"),
            "_clock": micros_of_day(time),
        }
    )
    sliced = with_hot_key_slice(duplicated, [key, "_day"], ["_clock"])
    slice_keys = [key, "_day", "_slice"]

    aggregates = {
        "count": (F.count, F.sum),
        "sum": (F.sum, F.sum),
        "min": (F.min, F.min),
        "max": (F.max, F.max),
    }
    in_slice_aggs, cross_slice_aggs = {}, {}
    for days_ago, direction in enumerate((asc, desc)):
        day_value = when(F.col("_days_ago") == days_ago, F.col(value))
        row_window = (
            Window.partitionBy(*slice_keys)
            .orderBy(direction("_clock"), "_days_ago")
            .rowsBetween(*_CUMULATIVE_FRAME)
        )
        slice_window = (
            Window.partitionBy(key, "_day")
            .orderBy(direction("_slice"))
            .rowsBetween(*_PRECEDING_FRAME)
        )
        for name, (agg_func, merge_func) in aggregates.items():
            in_slice_aggs[f"{name}_near_{days_ago}"] = agg_func(day_value).over(
                row_window
            )
            cross_slice_aggs[f"{name}_far_{days_ago}"] = merge_func(
                agg_func(day_value)
            ).over(slice_window)

    # Safe to broadcast: there is only one row per slice of a hot key.
    carryover = (
        sliced.where(_IS_HOT_KEY)
        .groupBy(*slice_keys)
        .agg(*(col.alias(name) for name, col in cross_slice_aggs.items()))
    )
    partials = (
        sliced.withColumns(in_slice_aggs)
        .where("_days_ago = 0")
        .join(broadcast(carryover), slice_keys, "left")
    )
    count_cols, sum_cols, min_cols, max_cols = (
        [col for col in partials.columns if col.startswith(f"{name}_")]
        for name in aggregates
    )
    count, total = (
        sum(coalesce(col, lit(0)) for col in cols) for cols in (count_cols, sum_cols)
    )
    statistics = {
        "count": count,
        "mean": try_divide(total, count),
        "min": least(*min_cols),
        "max": greatest(*max_cols),
    }
    return partials.withColumns(statistics).select(key, time, value, *statistics)


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """Left-join each left row to the latest right row with the same key at or before its timestamp.

    Timestamp ties go to the right row whose other columns sort last. Both sides are unioned into one timeline, which
    avoids generating row pairs. The join key must be their only shared column; null keys never match.
    """

    def with_timeline_columns(df: DataFrame, time: str, is_left: bool) -> DataFrame:
        """Add the timeline sort columns. The hash lets rows with identical timestamps be split across slices."""
        return df.withColumns(
            {
                "_time": F.col(time),
                "_is_left": lit(is_left),
                "_hash": F.hash(*df.columns),
            }
        )

    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (key, right_time)),
    ]
    left_events = with_timeline_columns(left, left_time, True)
    right_events = with_timeline_columns(right.dropna(subset=[key]), right_time, False)
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    right_struct = when(~F.col("_is_left"), struct(*right_cols))
    matched = with_preceding_aggregate(
        timeline, key, ["_time", "_is_left", "_hash"], F.max, right_struct, "_match"
    )
    return matched.where("_is_left").select(*left.columns, "_match.*")


def _merge_partial_runs(
    partial_runs: DataFrame, window: WindowSpec, max_gap_seconds: int | None
) -> DataFrame:
    """Merge consecutive partial runs of the same run. A partial run with a non-null `following` ends its run.

    Only the last partial run of each run is kept, with its start time and length updated to cover the whole run.
    """
    ordered_window = window.orderBy("first_ts")
    run_continues = isnull("following") & (F.col("_next.values") == F.col("values"))
    if max_gap_seconds is not None:
        run_continues &= is_within_seconds("last_ts", "_next.first_ts", max_gap_seconds)
    window_cols = {
        "_next": lead(struct("first_ts", "values")).over(ordered_window),
        "_length_so_far": F.sum("length").over(
            ordered_window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        "_opening": F.first("first_ts").over(
            ordered_window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
    }
    run_start = lag("_next.first_ts").over(ordered_window)
    merged_cols = {
        "first_ts": coalesce(run_start, "_opening"),
        "length": F.col("_length_so_far")
        - lag("_length_so_far", default=0).over(ordered_window),
        "following": coalesce("following", "_next"),
        "_is_first": run_start.isNull(),
    }
    return (
        partial_runs.withColumns(window_cols)
        .where(~run_continues.eqNullSafe(True))
        .withColumns(merged_cols)
    )
