"""Compare sketch estimates with exact results, on inputs large enough that the sketches have to discard data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import rand

from obslake.plans import profiling
from obslake.schemas import MEASURES
from obslake.sources.datasets import read_table
from tests.samples import (
    at,
    collect_dicts,
    observations,
    payload,
    searches,
    collect_sorted_tuples,
)


def test_quantile_estimates_are_within_rank_error(spark, odd_data):
    large_df = spark.range(120_000).selectExpr(
        "'XA' AS country", "exp(randn(1)) AS temp_celsius", "id % 7 AS humidity_pct"
    )
    readings_df = read_table(spark, odd_data, "stored_readings").unionByName(
        large_df, allowMissingColumns=True
    )
    values_by_group = defaultdict(list)
    for row in collect_dicts(readings_df.select("country", *MEASURES)):
        for measure in MEASURES:
            if row[measure] is not None and not math.isnan(row[measure]):
                values_by_group[row["country"], measure].append(row[measure])

    estimates = {
        (row["country"], row["measure"]): row
        for row in collect_dicts(profiling.estimate_measure_quantiles(readings_df))
    }
    assert estimates.keys() == values_by_group.keys()
    for group, row in estimates.items():
        sorted_values = np.sort(values_by_group[group])
        count = row["value_count"]
        assert count == len(sorted_values)
        for name, quantile in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_history_growth_deduplicates_readings_across_days(spark):
    # Each day has 60,000 readings, 20,000 of which are duplicates from the previous day.
    fetched_df = spark.range(180_000).selectExpr(
        "id div 60000 AS day", "id - id div 60000 * 20000 AS serial"
    )
    fetched_df = fetched_df.selectExpr(
        "timestamp_seconds(day * 86400) AS fetched_at",
        "serial % 9000 AS id",
        "serial AS dt",
    )
    edge_cases_df = observations(
        spark,
        [
            payload(),
            payload(),
            payload(None),
            payload(2, dt=None),
            payload(3, dt=10**15),
        ],
    )
    expected = [
        (60_000, 9_000, 60_000, cumulative) for cumulative in (60_000, 100_000, 140_000)
    ] + [(2, 1, 1, 140_001)]

    daily_stats = collect_sorted_tuples(
        profiling.estimate_history_growth(
            edge_cases_df.unionByName(fetched_df, allowMissingColumns=True)
        )
    )
    assert daily_stats[-1][0] == at().date()
    assert [row[1] for row in daily_stats] == [row_count for row_count, *_ in expected]
    assert [row[1:] for row in daily_stats] == [
        pytest.approx(counts, rel=0.05) for counts in expected
    ]


def test_finds_frequent_terms_in_long_tail_distribution(spark):
    term_expr = "if(id % 3 = 0, ' HOT\t', if(id % 300 IN (1, 2, 4), 'Żuraw', if(id % 300 = 5, 'rare', NULL)))"
    queries_df = spark.range(60_000).selectExpr(
        "id AS request_id", f"coalesce({term_expr}, string(id)) AS query_text"
    )
    blank_df = searches(
        spark,
        [
            {"request_id": -1, "query_text": None},
            {"request_id": -2, "query_text": "\xa0"},
        ],
    )
    searches_df = blank_df.unionByName(
        queries_df.union(queries_df.where("query_text = 'rare'")),
        allowMissingColumns=True,
    )
    assert collect_sorted_tuples(profiling.find_frequent_terms(searches_df)) == [
        ("hot", pytest.approx(20_000, abs=120), 60_000),
        ("żuraw", pytest.approx(600, abs=120), 60_000),
    ]


def test_sample_is_uniform_and_independent_of_row_order(spark):
    readings_df = spark.range(-3, 20_000).selectExpr(
        "floor(id / 50) AS city_id",
        "timestamp_seconds(pmod(id, 50)) AS reading_timestamp",
        "pmod(id, 50) AS place",
    )
    sample = collect_sorted_tuples(
        profiling.sample_per_city(readings_df), "city_id", "place"
    )
    assert sample == collect_sorted_tuples(
        profiling.sample_per_city(readings_df.orderBy(rand(1))), "city_id", "place"
    )
    assert Counter(city for city, _ in set(sample)) == {-1: 3} | dict.fromkeys(
        range(400), 5
    )
    assert np.mean([(position + 0.5) / 50 for _, position in sample]) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )
