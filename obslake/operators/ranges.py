"""Range partitioning into roughly equal sizes, for windows too large for a single task.

`repartitionByRange` resamples every time a plan runs, so two passes over a table would get different ranges unless
it were fully materialized in between. Here the boundaries are sampled once and embedded in the plan as literals.
Results are correct for any boundaries; the sample only affects how balanced the ranges are.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from obslake.session import get_shuffle_partitions

# These cap the sample size and the number of literals in the plan, regardless of table size.
MAX_RANGES, _SAMPLES_PER_RANGE = 50_000, 50

# A slice is a quarter of one task's share of the rows. A key is hot if it fills at least two slices.
_SLICES_PER_TASK = 4
_MIN_ROWS_PER_SLICE = 10_000
_CUTS_IN_A_HOT_KEY = 3

_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def with_range_id(
    df: DataFrame, order_by: Sequence[Column | str], num_ranges: int, row_count: int
) -> DataFrame:
    """Add `_range`, an id from 0 to `num_ranges` - 1 that is non-decreasing in `order_by` order. Nulls sort first."""
    keyed = _with_sort_key(df, order_by)
    return _assign_range_ids(
        keyed, _sample_range_boundaries(keyed, num_ranges, row_count)
    )


def with_hot_key_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `_slice`, which range-partitions each hot key's rows by `order_by` and is null for all other keys.

    Produces fewer than 2 * `MAX_RANGES` (key, slice) pairs. If there are no hot keys the column is a literal, so
    Spark can prune the plan branches that only handle slices. The input is counted and sampled eagerly, so it
    should be materialized or cheap to compute.
    """
    key_hash = xxhash64(*keys)
    keyed = _with_sort_key(df, [key_hash, *order_by])
    row_count = df.count()
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession),
        row_count // _MIN_ROWS_PER_SLICE,
        MAX_RANGES,
    )
    boundaries = (
        _sample_range_boundaries(keyed, num_slices, row_count)
        if num_slices > _CUTS_IN_A_HOT_KEY
        else []
    )

    hot_hashes = [
        value
        for value, count in Counter(
            boundary["part0"] for boundary in boundaries
        ).items()
        if count >= _CUTS_IN_A_HOT_KEY
    ]
    if not hot_hashes:
        return df.withColumn("_slice", lit(None).cast("int"))
    return (
        _assign_range_ids(keyed, boundaries)
        .withColumn("_slice", when(key_hash.isin(hot_hashes), F.col("_range")))
        .drop("_range")
    )


def constant(elements: list, kind: DataType) -> Column:
    """Build an array literal from JSON values. Unlike `lit`, this sends the whole array to the JVM in one call."""
    return from_json(lit(json.dumps(elements)), ArrayType(kind), _EXACT_TIMES)


def _with_sort_key(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `_place`, a struct that combines the `order_by` columns into a single sort key."""
    sort_cols = (F.col(col) if isinstance(col, str) else col for col in order_by)
    return df.withColumn(
        "_place",
        struct(*(col.alias(f"part{index}") for index, col in enumerate(sort_cols))),
    )


def _sample_range_boundaries(
    df: DataFrame, num_ranges: int, row_count: int
) -> list[dict]:
    """Return the sorted lower bounds of ranges 1, 2, ... as JSON values, avoiding Spark-to-Python type conversion."""
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count)
    sample = df.sample(fraction, seed=0).agg(
        sort_array(collect_list("_place")).alias("places")
    )
    boundaries_sql = f"transform(sequence(1L, {num_ranges - 1}), cut -> get(places, int(cut * size(places) / {num_ranges})))"
    return json.loads(
        sample.select(
            to_json(array_compact(expr(boundaries_sql)), _EXACT_TIMES)
        ).first()[0]
    )


def _assign_range_ids(df: DataFrame, boundaries: list[dict]) -> DataFrame:
    """Replace `_place` with `_range`, the number of boundaries at or below it, by binary search (one bit per step)."""
    sort_key_type = df.schema["_place"].dataType
    result = df.withColumn("_bits", lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = constant(
            boundaries[2**power - 1 :: 2 ** (power + 1)], sort_key_type
        )
        bit = when(get(midpoints, "_bits") <= F.col("_place"), 1).otherwise(0)
        result = result.withColumn("_bits", 2 * F.col("_bits") + bit)
    # The explode blocks predicate pushdown, which would double the size of a filter expression at every step.
    return result.selectExpr(
        "* EXCEPT (_place, _bits)", "explode(array(_bits)) AS _range"
    )
