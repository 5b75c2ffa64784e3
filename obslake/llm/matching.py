"""Join a small set of matches to a large text table, using a Bloom filter to avoid shuffling unmatched rows."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from obslake.llm.columns import unique_column_name

# Maximum number of 64-bit words in the Bloom filter, which caps the broadcast size regardless of key count.
# The false positive rate is 2% at 8 million keys. Far beyond that it stops pruning rows, but results stay correct.
_FILTER_WORDS = 1 << 20


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, so rows with null or duplicate ids are distinguished by their text."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def likely_among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in the single column of `keys`, plus some false positives, without shuffling `rows`."""
    return _apply_bloom_filter(rows, key, keys, "left_semi")


def certainly_not_among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows that `likely_among` filters out, including all rows with a null key."""
    return _apply_bloom_filter(rows, key, keys, "left_anti")


def join_and_apply_matches(
    rows: DataFrame,
    key: Column,
    matches: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    default_columns: dict[str, Column],
) -> DataFrame:
    """Left-join `rows` to `matches`, a materialized (key, array) table with unique keys, and apply `transform`.

    `transform` receives the rows that pass the Bloom filter and the column of their match arrays, which are empty for
    false positives. All other rows bypass the join and get `default_columns`.
    """
    key_col = unique_column_name(rows, "finding_key")
    matches_col = unique_column_name(rows, "findings")
    matches = matches.toDF(key_col, matches_col)
    keys = matches.select(key_col)
    joined = likely_among(rows, key, keys).join(
        matches.hint("merge"), key == col(key_col), "left"
    )
    transformed = transform(joined, coalesce(matches_col, array())).drop(
        key_col, matches_col
    )
    return transformed.union(
        certainly_not_among(rows, key, keys).withColumns(default_columns)
    )


def _apply_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    word_col = unique_column_name(rows, "filter_word")
    bits_col = unique_column_name(rows, "filter_bits")
    build_key = col("key")
    bloom = (
        keys.toDF("key")
        .groupBy(_filter_word_index(build_key).alias(word_col))
        .agg(bit_or(_bits(build_key)).alias(bits_col))
    )
    bits_match = (col(word_col) == _filter_word_index(key)) & (
        col(bits_col).bitwiseAND(_bits(key)) == _bits(key)
    )
    return rows.join(broadcast(bloom), bits_match & key.isNotNull(), how)


def _filter_word_index(key: Column) -> Column:
    return pmod(xxhash64(key), lit(_FILTER_WORDS))


def _bits(key: Column) -> Column:
    bit_positions = (
        shiftright(xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
