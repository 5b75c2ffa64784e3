import pytest

from obslake.jobs import incremental
from obslake.plans.metrics import compute_metrics_by_name
from obslake.plans.star import get_latest_per_city
from tests.comparison import assert_same_rows
from tests.inspection import get_file_mtimes
from tests.samples import (
    at,
    observations,
    payload,
    reading,
    readings,
    collect_sorted_tuples,
    values,
)
from tests.stops import run_with_simulated_crashes

STORED_AT = reading()["processed_at"]


@pytest.fixture
def lake(spark, lake):
    lake.clean.append(readings(spark, [reading(1, 0), reading(1, 24), reading(2, 48)]))
    return lake


def test_merge_inserts_new_and_late_readings_exactly_once(spark, lake):
    payloads = [
        payload(1, 0, temp=5),
        payload(1, -500),
        payload(2, 49),
        payload(2, 49, temp=6),
        payload(3, temp=99),
    ]
    mtimes_before = get_file_mtimes(f"{lake.clean.path}/utc_date=2025-03-02")
    run_with_simulated_crashes(
        lambda: incremental.merge_batch(lake, observations(spark, payloads), at(99)),
        lake.root,
    )
    assert collect_sorted_tuples(
        lake.clean.read(), "reading_timestamp", "temp_celsius", "processed_at"
    ) == [
        (at(-500), 10.0, at(99)),
        (at(0), 10.0, STORED_AT),
        (at(24), 10.0, STORED_AT),
        (at(48), 10.0, STORED_AT),
        (at(49), 10.0, at(99)),
    ]
    assert values(lake.quarantine.read(), "city_id") == [3]
    assert get_file_mtimes(f"{lake.clean.path}/utc_date=2025-03-02") == mtimes_before


def test_latest_valid_revision_overwrites_entire_row(spark, lake):
    revisions = [
        payload(1, 0, temp=5),
        payload(1, 0, temp=None),
        payload(1, 0, temp=99),
        payload(2, 48, temp=7),
    ]
    batch_df = observations(spark, [*revisions, payload(1, 24), payload(3, 1)])
    run_with_simulated_crashes(
        lambda: incremental.apply_revisions(lake, batch_df), lake.root
    )
    stored_rows = collect_sorted_tuples(
        lake.clean.read(), "reading_timestamp", "temp_celsius"
    )
    assert stored_rows == [(at(0), None), (at(1), 10.0), (at(24), 10.0), (at(48), 7.0)]

    mtimes_before = get_file_mtimes(lake.root)
    assert incremental.apply_revisions(lake, batch_df).isEmpty()
    assert get_file_mtimes(lake.root) == mtimes_before


def test_city_dimension_updates_only_on_newer_reading(spark, lake):
    city_dimension = incremental.CityDimension(lake)
    city_dimension.apply_readings(lake.clean.read())
    batch_df = observations(
        spark,
        [payload(0), payload(1, 25, name=None), payload(2, 48, name="Just as old")],
    )
    city_dimension.apply_batch(batch_df)
    changes = collect_sorted_tuples(
        city_dimension.read(), "city_key", "city_name", "change"
    )
    assert changes == [
        (1, "Town 0", "inserted"),
        (2, None, "updated"),
        (3, "Town 2", "unchanged"),
    ]

    city_dimension.apply_batch(batch_df)
    assert collect_sorted_tuples(
        city_dimension.read(), "city_key", "city_name", "change"
    ) == [(*city, "unchanged") for *city, _ in changes]


def test_incremental_metrics_match_full_rebuild(spark, lake):
    metrics = incremental.IncrementalCityMetrics(lake)
    metrics.refresh()
    batch_df = observations(
        spark,
        [payload(1, 0, temp=50), payload(1, 1, temp=2), payload(1, 99, name="Town 2")],
    )
    run_with_simulated_crashes(lambda: metrics.apply_batch(batch_df), lake.root)
    assert_same_rows(
        metrics.read().drop("added_readings"),
        compute_metrics_by_name(lake.clean.read()),
    )
    assert collect_sorted_tuples(metrics.read(), "city_name", "total_readings") == [
        ("Town 2", 5)
    ]


def test_daily_metrics_overwrite_only_affected_dates(spark, lake):
    cities_df = get_latest_per_city(lake.clean.read())
    incremental.publish_daily_metrics(lake, lake.clean.read(), cities_df)
    incremental.publish_daily_metrics(
        lake, readings(spark, [reading(1, 24, 0.0), reading(1, 25, 3.0)]), cities_df
    )
    daily_metrics = collect_sorted_tuples(
        incremental.daily_metrics_table(lake).read(), "reading_date", "avg_temp_c"
    )
    assert daily_metrics == [
        (at(0).date(), 10.0),
        (at(24).date(), 1.5),
        (at(48).date(), 10.0),
    ]


def test_aggregates_include_existing_history_and_all_batches(spark, lake):
    for payloads in ([payload(3, 72)], [payload(1, 25, temp=0, name="Renamed")]):
        incremental.merge_and_refresh_aggregates(lake, observations(spark, payloads))
    assert values(incremental.CityDimension(lake).read(), "city_name") == [
        "Renamed",
        "Town 2",
        "Town 3",
    ]
    metrics = collect_sorted_tuples(
        incremental.IncrementalCityMetrics(lake).read(),
        "city_name",
        "total_readings",
        "added_readings",
    )
    assert metrics == [("Renamed", 3, 1), ("Town 2", 1, 0), ("Town 3", 1, 0)]
    daily_metrics = collect_sorted_tuples(
        incremental.daily_metrics_table(lake).read(), "reading_date", "avg_temp_c"
    )
    assert [avg_temp for _, avg_temp in daily_metrics] == [10.0, 5.0, 10.0, 10.0]
