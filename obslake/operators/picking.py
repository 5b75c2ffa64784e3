"""Deduplication and top-N operators. All reduce map-side, so hot keys shrink before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, max_by, min_by, row_number, struct

# Above this rank Spark no longer limits each group before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
_MAX_TOP_N = 1_000


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep_cols: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by `keys`, returning the keys and `keep_cols` (default: all) of the first row by `order_by`.

    Null keys compare equal. All values come from the same row, including its nulls. `aggregates` are computed over
    all rows of each key in the same pass.
    """
    return _select_row_per_key(min_by, asc, df, keys, order_by, keep_cols, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep_cols: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate like `first_per_key`, but keep the last row by `order_by`."""
    return _select_row_per_key(max_by, desc, df, keys, order_by, keep_cols, aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `rank_col`."""
    if not 1 <= count <= _MAX_TOP_N:
        raise ValueError(f"count must be from 1 to {_MAX_TOP_N}, not {count}")
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= count)


def top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `count` rows overall, numbered from 1. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    sort_direction: Callable[[Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep_cols: Sequence[str] | None,
    aggregates: dict[str, Column],
) -> DataFrame:
    """Select one row per key, using a window rank filter or, if `aggregates` are given, a group-by.

    The rank filter is faster because it copies no rows into an aggregation buffer, but it cannot compute aggregates.
    """
    value_cols = [
        name
        for name in (df.columns if keep_cols is None else keep_cols)
        if name not in keys
    ]
    if not aggregates:
        return top_n_per_key(
            df, keys, [sort_direction(col) for col in order_by], 1, "_rank"
        ).selectExpr(*keys, *value_cols)
    selected_row = agg_func(
        F.expr(f"struct({', '.join(value_cols)})"), struct(*order_by)
    ).alias("_winner")
    grouped = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.selectExpr(*keys, "_winner.*", *aggregates)
