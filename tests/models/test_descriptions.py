"""Tests for the descriptive models: climate clustering, daily cycles and anomaly detection."""

import math

import numpy as np
import pytest

from obslake.models.anomalies import score_anomalies
from obslake.models.climate import cluster_climates
from obslake.models.daily_cycle import fit_daily_cycles
from tests.samples import (
    at,
    collect_dicts,
    reading,
    readings,
    collect_sorted_tuples,
    values,
)


def test_climate_clusters_are_compact_and_independent_of_row_order(typical):
    cities = np.array(collect_sorted_tuples(cluster_climates(typical)))
    means = cities[:, 1:4]
    labels = cities[:, 4].astype(int)
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]

    points = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.65 * (points**2).sum()
    assert [
        city[-1]
        for city in collect_sorted_tuples(cluster_climates(typical.repartition(7)))
    ] == labels.tolist()


def test_assigns_one_cluster_per_distinct_climate_when_fewer_than_k(spark):
    temperatures = {9: 10.0, 4: 20.0, 7: 10.0, 1: None, 2: math.nan}
    rows = [reading(city, temp=temp) for city, temp in temperatures.items()] + [
        reading(4, 1, math.inf)
    ]
    result = collect_sorted_tuples(
        cluster_climates(readings(spark, rows)), "city_id", "avg_temp_c", "cluster"
    )
    assert result == [(4, 20.0, 1), (7, 10.0, 2), (9, 10.0, 2)]


def test_outliers_of_varying_magnitude_produce_no_empty_clusters(spark):
    rows = [reading(city, wind_speed_m_s=40.0**city) for city in range(6)]
    assert values(cluster_climates(readings(spark, rows)), "cluster") == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]


def test_recovers_noise_free_daily_cycle(spark):
    def make_cycle_reading(city_id: int, hours: float) -> dict:
        return reading(
            city_id,
            hours,
            12
            + 3 * math.sin(hours * math.pi / 12)
            - 4 * math.cos(hours * math.pi / 12),
        )

    six_distinct_hours = [
        make_cycle_reading(1, hours) for hours in (0, 1.5, 7, 13, 22, 47)
    ]
    five_distinct_hours = [
        make_cycle_reading(2, hours) for hours in (0, 1, 2, 3, 4, 4.5, 24)
    ]
    fits = collect_sorted_tuples(
        fit_daily_cycles(readings(spark, six_distinct_hours + five_distinct_hours))
    )
    assert fits == [pytest.approx((1, 6, 12, 3, -4, 5, 0), abs=1e-6)]


def test_multivariate_and_city_specific_outliers_score_highest(spark):
    rng = np.random.default_rng(0)

    def make_normal_reading(city_id: int, hours: int) -> dict:
        temp = 20 * city_id + 8 * (hours % 24 >= 12) + rng.normal(0, 3)
        return reading(
            city_id, hours, temp, feels_like_celsius=temp + rng.normal(0, 0.3)
        )

    multivariate_outlier = reading(0, 0.5, 3.0, feels_like_celsius=-3.0)
    city_outlier = reading(0, 1.5, 28.0, feels_like_celsius=None)
    rows = [
        make_normal_reading(city_id, hours)
        for city_id in (0, 1)
        for hours in range(960)
    ] + [multivariate_outlier, city_outlier]
    scores = collect_dicts(
        score_anomalies(readings(spark, rows)).orderBy("anomaly_score", ascending=False)
    )

    assert {row["reading_timestamp"] for row in scores[:2]} == {at(0.5), at(1.5)}
    assert [row["is_anomaly"] for row in scores[:10]].count(True) in (2, 3)
    assert len(scores) == len(rows)


def test_edge_case_readings_have_finite_anomaly_scores(odd):
    scores = values(score_anomalies(odd), "anomaly_score")
    assert len(scores) == odd.count()
    assert all(0 <= score < math.inf for score in scores)
