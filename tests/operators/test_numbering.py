import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number

from obslake.operators import numbering
from obslake.operators.numbering import number_computed_rows, number_rows
from tests.comparison import assert_same_rows
from tests.inspection import max_partition_fraction
from tests.samples import at, make_df


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    """Lower the minimum range size so that a few hundred rows exercise the large-table code path."""
    monkeypatch.setattr(numbering, "_MIN_ROWS_PER_RANGE", 50)


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    names = [None, "", "a", "B", "Ż", "\N{SUN WITH FACE}", "\uffee", 'q"\\']
    times = [None, at(), at(microseconds=1), at(days=-700_000), at(days=9)]
    numbers = [None, float("nan"), float("-inf"), -1.5, 2.0]
    records = [
        (row_id, rng.choice(names), rng.choice(times), rng.choice(numbers))
        for row_id in range(600)
    ]
    return make_df(
        spark,
        rng.sample(records, len(records)),
        "id bigint, name string, time timestamp, number double",
    )


@pytest.mark.parametrize("leading", ["name", "time", "number"])
def test_row_numbers_match_global_window(rows, leading):
    expected = rows.select(
        row_number().over(Window.orderBy(leading, "id")).cast("bigint").alias("n"), "*"
    )
    assert_same_rows(number_rows(rows, [leading, "id"], "n"), expected)


def test_subset_is_numbered_independently(spark):
    numbered = number_computed_rows(
        spark.range(300), ["id"], "n", nth_even=col("id") % 2 == 0
    )
    expected = spark.range(300).selectExpr(
        "id + 1 AS n", "if(id % 2 = 0, id div 2 + 1, NULL) AS nth_even", "id"
    )
    assert_same_rows(numbered, expected)


@pytest.mark.parametrize(
    ("actual", "claimed"), [(0, 0), (0, 500), (1, 500), (500, 1), (500, 10**6)]
)
def test_inaccurate_row_count_does_not_affect_row_numbers(spark, actual, claimed):
    df = spark.range(actual)
    assert_same_rows(
        number_rows(df, ["id"], "n", claimed), df.selectExpr("id + 1 AS n", "id")
    )


def test_skewed_leading_sort_key_is_distributed_across_partitions(spark):
    df = spark.range(8_000).selectExpr("id", "if(id % 10 = 0, id, 4000) AS time")
    assert max_partition_fraction(number_rows(df, ["time", "id"], "n")) < 0.2
