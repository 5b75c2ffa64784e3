import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obslake.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    salted_join,
    semi_join,
    anti_join,
)
from obslake.session import using_settings
from tests.comparison import assert_same_rows
from tests.inspection import max_partition_fraction, get_formatted_plan
from tests.samples import make_df, collect_sorted_tuples


def make_skewed_df(spark, hot_key: str) -> DataFrame:
    """Create a DataFrame in which half of the rows have the hot key."""
    return spark.range(8_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 499) AS key"
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(400).selectExpr(
        "if(id = 399, NULL, id) AS key", "concat('label ', id) AS label"
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(spark, [(1, None), (1, 2), (None, None), (3, 3)], "a int, b int")
    keys_df = make_df(spark, [(1, None), (None, None), (None, None)], "a int, b int")
    assert collect_sorted_tuples(semi_join(df, keys_df)) == [(None, None), (1, None)]
    assert collect_sorted_tuples(anti_join(df, keys_df)) == [(1, 2), (3, 3)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_matches_unsalted_join(spark, lookup, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    assert_same_rows(
        salted_join(df, lookup, ["key"], ["id"], how), df.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, lookup, hot_key):
    assert (
        max_partition_fraction(
            salted_join(make_skewed_df(spark, hot_key), lookup, ["key"], ["id"], "left")
        )
        < 0.15
    )


@pytest.mark.parametrize(
    ("limit", "is_shuffled"), [("1m", False), ("1k", True), ("-1", True)]
)
def test_lookup_is_broadcast_only_within_threshold(spark, lookup, limit, is_shuffled):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = lookup_join(make_skewed_df(spark, "7"), lookup, ["key"], ["id"])
        assert ("SortMergeJoin" in get_formatted_plan(joined)) == is_shuffled
        assert joined.where(col("label") == "label 7").count() > 4_000


@pytest.mark.parametrize(("limit", "remaining"), [("1m", 10), ("100", 1_000)])
def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(
    spark, limit, remaining
):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            prefilter_by_keys(spark.range(1_000), spark.range(-5, 10)).count()
            == remaining
        )
