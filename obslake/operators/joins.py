"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from obslake.session import get_broadcast_threshold, get_shuffle_partitions
from obslake.sources.scratch import materialize, materialize_with_metric

# Hot keys are split into salt buckets, sized so that roughly this many fit in one task.
_SALT_BUCKETS_PER_TASK = 4

# Estimated broadcast size of a key with up to three numeric or timestamp columns.
KEY_BYTES = 32


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all of its columns, using null-safe equality."""
    return _null_safe_join(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match no row of `keys` on all of its columns, using null-safe equality."""
    return _null_safe_join(rows, keys, "left_anti")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` with a broadcast semi join on already materialized `keys` to reduce a downstream shuffle.

    If the keys exceed the broadcast threshold, return `rows` unchanged, since filtering would need its own shuffle.
    """
    if keys.count() * KEY_BYTES > get_broadcast_threshold(rows.sparkSession):
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    costly_rows: bool = False,
) -> DataFrame:
    """Inner or left join `rows` to a lookup table with few rows per key.

    The lookup is materialized first to estimate its size. If it is within the session's broadcast threshold, it is
    broadcast and `rows` is not shuffled. Otherwise this falls back to a salted join, which reads `rows` twice; set
    `costly_rows` to materialize it first if it is expensive to recompute.
    """
    lookup, size_bytes = materialize_with_metric(
        lookup, F.sum(octet_length(to_json(struct(*lookup.columns))))
    )
    if size_bytes <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(
        materialize(rows) if costly_rows else rows, lookup, on, spread_by, how
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys with the hash of `spread_by` to distribute them across tasks.

    Lookup rows are replicated only for hot keys. Rows with a null in the join key never match, so they are spread
    across all tasks. The salt is a hash, so it is deterministic across task retries. Detecting hot keys takes an
    extra pass over `rows`.
    """
    on = list(on)
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(*on).count()
    key_fraction = try_divide("count", key_counts.select(F.sum("count")).scalar())
    # Fewer than `total_buckets` keys can need more than one bucket, which bounds the size of this broadcast.
    hot_keys = key_counts.select(
        *on, ceil(key_fraction * total_buckets).alias("_ways")
    ).where("_ways > 1")
    hot_keys = broadcast(materialize(hot_keys))

    key_buckets = coalesce("_ways", lit(1))
    has_null_key = expr(" OR ".join(f"`{name}` IS NULL" for name in on))
    salt = pmod(
        xxhash64(*spread_by), when(has_null_key, total_buckets).otherwise(key_buckets)
    ).alias("_salt")
    salted_rows = rows.join(hot_keys, on, "left").select(*rows.columns, salt)
    exploded_salt = explode(sequence(lit(0), key_buckets - 1)).alias("_salt")
    replicated_lookup = lookup.join(hot_keys, on, "left").select(
        *lookup.columns, exploded_salt
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    prefixed_keys = keys.toDF(*(f"_known_{name}" for name in keys.columns))
    join_condition = " AND ".join(
        f"`{name}` <=> `_known_{name}`" for name in keys.columns
    )
    return rows.join(prefixed_keys, expr(join_condition), how)
