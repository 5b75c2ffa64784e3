import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from obslake.operators.picking import first_per_key, last_per_key, top_n, top_n_per_key
from tests.inspection import get_formatted_plan
from tests.samples import make_df, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    records = [(1, 2, "b"), (1, 1, None), (1, 3, "c"), (None, 5, None), (None, 4, "d")]
    return make_df(spark, records, "key int, serial int, text string")


def test_first_and_last_per_key_return_whole_rows_and_keep_null_keys(rows):
    assert collect_sorted_tuples(first_per_key(rows, ["key"], ["serial"])) == [
        (None, 4, "d"),
        (1, 1, None),
    ]
    assert collect_sorted_tuples(last_per_key(rows, ["key"], ["serial"])) == [
        (None, 5, None),
        (1, 3, "c"),
    ]


def test_aggregates_include_all_rows_in_group(rows):
    assert collect_sorted_tuples(
        first_per_key(rows, ["key"], ["serial"], ["text"], n=F.count("*"))
    ) == [(None, "d", 2), (1, None, 3)]


def test_top_n_positions_start_at_one(rows):
    per_key = top_n_per_key(rows, ["key"], [desc("serial")], 2)
    assert collect_sorted_tuples(per_key, "serial", "position") == [
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 1),
    ]
    assert collect_sorted_tuples(
        top_n(rows, [desc("serial")], 2), "serial", "position"
    ) == [(4, 2), (5, 1)]


def test_window_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(5_000).selectExpr("id % 2 AS key", "id")
    assert "1000, Partial" in get_formatted_plan(
        top_n_per_key(df, ["key"], ["id"], 1_000)
    )


@pytest.mark.parametrize("count", [0, 1_001])
def test_rejects_count_outside_window_group_limit_range(rows, count):
    with pytest.raises(ValueError):
        top_n_per_key(rows, ["key"], ["serial"], count)
