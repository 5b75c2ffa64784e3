"""Compare the time-series operators with per-key Python loops, with and without hot-key slicing."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from obslake.functions.instants import HOUR
from obslake.operators import ranges
from obslake.operators.sequences import (
    as_of_join,
    find_runs,
    trailing_day,
    with_neighbours,
    with_preceding_aggregate,
)
from tests.comparison import assert_same_rows
from tests.inspection import max_partition_fraction
from tests.samples import at, make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple]]:
    """Return time-ordered (time, value) pairs per key: single-point, sparse, dense and multi-day constant series."""
    rng, series_by_key = random.Random(0), {}
    for key, count in enumerate([1, 9, 150]):
        hours = sorted(rng.sample(range(-48, 200), count))
        series_by_key[key] = [
            (at(hour), rng.choice([None, 1.0, 1.0, 1.0, 2.5, -4.0])) for hour in hours
        ]
    return series_by_key | {3: [(at(hour), 7.0) for hour in range(0, 99, 3)]}


@pytest.fixture(params=["whole", "sliced"])
def rows(spark, series, request, monkeypatch):
    if request.param == "sliced":
        monkeypatch.setattr(ranges, "_MIN_ROWS_PER_SLICE", 1)
    records = [
        (key, *point) for key, points in series.items() for point in reversed(points)
    ]
    return make_df(spark, records, "key bigint, time timestamp, value double")


def test_preceding_aggregate_covers_all_earlier_rows(spark, series, rows):
    expected = [
        (
            key,
            time,
            value,
            max(
                (other for _, other in points[:index] if other is not None),
                default=None,
            ),
        )
        for key, points in series.items()
        for index, (time, value) in enumerate(points)
    ]
    actual_df = with_preceding_aggregate(
        rows, "key", ["time"], F.max, col("value"), "record"
    )
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


def test_with_neighbours_adds_previous_and_next_rows(spark, series, rows):
    expected = []
    for key, points in series.items():
        padded = [(None, None), *points, (None, None)]
        expected += [
            (key, *point, *previous, *following)
            for previous, point, following in zip(padded, points, padded[2:])
        ]
    actual_df = with_neighbours(rows, "key", "time", "value")
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


@pytest.mark.parametrize("max_gap_seconds", [None, 3 * HOUR])
def test_runs_split_only_on_value_change_or_gap(spark, series, rows, max_gap_seconds):
    expected = []
    for key, points in series.items():
        runs = [[points[0]]]
        for (previous_time, previous_value), (time, value) in zip(points, points[1:]):
            within_max_gap = (
                max_gap_seconds is None
                or (time - previous_time).total_seconds() <= max_gap_seconds
            )
            if not within_max_gap or value != previous_value:
                runs.append([])
            runs[-1].append((time, value))
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.append(
                (key, run[0][1], run[0][0], run[-1][0], len(run), *next_run[0])
            )

    actual_df = find_runs(rows, "key", "time", ["value"], max_gap_seconds).selectExpr(
        "* EXCEPT (following)",
        "following.first_ts AS next_ts",
        "following.values.value AS next_value",
    )
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


def test_trailing_day_excludes_window_lower_bound(spark, series, rows):
    expected = []
    for key, points in series.items():
        for time, value in points:
            window = [
                other
                for ts, other in points
                if time - timedelta(days=1) < ts <= time and other is not None
            ]
            summary = (
                (statistics.mean(window), min(window), max(window))
                if window
                else (None, None, None)
            )
            expected.append((key, time, value, len(window), *summary))
    actual_df = trailing_day(rows, "key", "time", "value")
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, series, rows):
    lookups = [
        (key, at(hour)) for key in (None, 0, 1, 2, 2, 99) for hour in range(-60, 220, 7)
    ]
    expected = [
        (
            key,
            as_of_ts,
            *max(
                (point for point in series.get(key, []) if point[0] <= as_of_ts),
                default=(None, None),
            ),
        )
        for key, as_of_ts in lookups
    ]
    null_key_df = make_df(spark, [(None, at(-99), 1.0)], rows.schema)
    left_df = make_df(spark, lookups, "key bigint, asked timestamp")
    actual_df = as_of_join(left_df, rows.union(null_key_df), "key", "asked", "time")
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


def test_as_of_join_breaks_ties_by_remaining_columns(spark):
    left_df = make_df(spark, [(1, at(0)), (1, at(5))], "key int, asked timestamp")
    right_df = make_df(
        spark,
        [(1, at(0), 8), (1, at(0), 9), (1, at(0), 7)],
        "key int, time timestamp, serial int",
    )
    assert collect_sorted_tuples(
        as_of_join(left_df, right_df, "key", "asked", "time"), "asked", "serial"
    ) == [(at(0), 9), (at(5), 9)]


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("micros_apart", [1, 200_000_000])
@pytest.mark.parametrize("operator", [with_neighbours, trailing_day])
def test_hot_key_is_distributed_across_partitions(spark, operator, micros_apart):
    skewed_df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key",
        f"timestamp_micros(id * {micros_apart}) AS time",
        "double(id) AS value",
    )
    assert max_partition_fraction(operator(skewed_df, "key", "time", "value")) < 0.15


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("key", ["1", "NULL"])
def test_as_of_join_avoids_skew_when_left_rows_share_key_and_timestamp(spark, key):
    left_df = spark.range(200_000).selectExpr(
        "id", f"bigint({key}) AS key", "timestamp_seconds(5) AS asked"
    )
    right_df = spark.range(9).selectExpr("1L AS key", "timestamp_seconds(id) AS time")
    assert (
        max_partition_fraction(as_of_join(left_df, right_df, "key", "asked", "time"))
        < 0.15
    )
