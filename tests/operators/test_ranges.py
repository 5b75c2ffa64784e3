from pyspark.sql import functions as F

from obslake.operators import ranges
from obslake.operators.ranges import with_hot_key_slice
from obslake.session import using_settings
from tests.inspection import get_formatted_plan
from tests.samples import collect_sorted_tuples


def test_slice_branch_is_pruned_without_hot_keys(spark):
    sliced_df = with_hot_key_slice(
        spark.range(100_000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
    )
    assert "Range" not in get_formatted_plan(sliced_df.where("_slice IS NOT NULL"))


def test_many_shuffle_partitions_yield_thousands_of_ordered_slices_with_small_plan(
    spark, monkeypatch
):
    monkeypatch.setattr(ranges, "_MIN_ROWS_PER_SLICE", 10)
    skewed_df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, 50000, id) AS key", "id"
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        hot_key_df = with_hot_key_slice(skewed_df, ["key"], ["id"]).where(
            "_slice IS NOT NULL"
        )

    slices = collect_sorted_tuples(
        hot_key_df.groupBy("key", "_slice").agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert {key for key, *_ in slices} == {50_000}
    assert len(slices) > 3_000 and sum(count for *_, count in slices) == 50_000
    bounds = [bound for _, _, min_id, max_id, _ in slices for bound in (min_id, max_id)]
    assert bounds == sorted(bounds)
    assert get_formatted_plan(hot_key_df).count("CASE WHEN") < 50
