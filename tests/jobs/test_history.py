"""Tests for merges, revisions, quarantine releases and retention, each followed by a regular pipeline run."""

import pytest
from pyspark.sql.functions import expr

from obslake.jobs import history, housekeeping, incremental
from obslake.jobs.end_to_end import run_all_stages
from obslake.jobs.transform import transform
from obslake.operators.rules import Rule
from obslake.plans.readings import flatten, with_processed_at
from obslake.session import using_settings
from tests.inspection import get_shuffle_write_bytes
from tests.samples import (
    at,
    documents,
    observations,
    payload,
    make_polling_inputs,
    collect_sorted_tuples,
    values,
)
from tests.stops import Stopped, stopping_at_write

LATER_HOURS = 10 * 24
RELAXED_RULES = [Rule("TOO_WARM", "temp_celsius", high=65)]


def collect_tiers(lake) -> list[tuple]:
    history_df = housekeeping.temperature_history(lake).where("city_id < 100")
    return collect_sorted_tuples(
        history_df, "city_id", "tier", "readings", "avg_temp_c"
    )


def test_interleaved_jobs_do_not_drop_revert_or_duplicate_readings(spark, lake):
    recent_payloads = [payload(100 + i, LATER_HOURS) for i in range(6)]
    lake.raw.land(
        documents(
            spark, [payload(1), payload(2), payload(3, temp=61.0), *recent_payloads]
        )
    )
    transform(lake)
    batch_df = observations(spark, [payload(4)])
    revisions_df = observations(spark, [payload(2, temp=20.0), payload(5)])

    def run_maintenance_then_pipeline(run_id: int) -> None:
        incremental.merge_batch(lake, batch_df, at(99))
        incremental.apply_revisions(lake, revisions_df)
        housekeeping.release_from_quarantine(lake, RELAXED_RULES)
        run_all_stages(
            lake,
            *make_polling_inputs(spark, {run_id: [payload(200 + run_id, LATER_HOURS)]}),
        )

    expected_temps = list(enumerate([10.0, 20.0, 61.0, 10.0, 10.0], start=1))
    run_maintenance_then_pipeline(1)
    assert collect_tiers(lake) == [
        (city_id, "detail", 1, temp) for city_id, temp in expected_temps
    ]
    assert values(lake.warehouse.open().fact.where("city_id = 4"), "processed_at") == [
        at(99)
    ]

    housekeeping.apply_retention(lake)
    run_maintenance_then_pipeline(2)
    assert collect_tiers(lake) == [
        (city_id, "daily", 1, temp) for city_id, temp in expected_temps
    ]
    assert (
        lake.warehouse.open().fact.count(),
        values(lake.quarantine.read(), "city_id"),
    ) == (8, [3])


def test_transform_preserves_unaggregated_readings_after_retention_crash(spark, lake):
    lake.raw.land(
        documents(spark, [payload(1), payload(2, 24), payload(100, LATER_HOURS)])
    )
    transform(lake)
    with pytest.raises(Stopped), stopping_at_write(2, lake.root):
        housekeeping.apply_retention(lake)
    transform(lake)
    assert collect_tiers(lake) == [(1, "detail", 1, 10.0), (2, "daily", 1, 10.0)]
    housekeeping.apply_retention(lake)
    assert collect_tiers(lake) == [(1, "daily", 1, 10.0), (2, "daily", 1, 10.0)]


def test_insert_upsert_and_rebuild_do_not_shuffle_large_history(spark, lake):
    def make_readings_df(*payloads: dict):
        return with_processed_at(flatten(observations(spark, list(payloads))), at())

    num_cities = 120_000
    large_df = make_readings_df(payload(0, LATER_HOURS)).withColumn(
        "city_id", expr(f"explode(sequence(1L, {num_cities}))")
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        history.add_readings(lake, large_df.union(make_readings_df(payload(1))))
        history.upsert_readings(
            lake, make_readings_df(payload(2, LATER_HOURS, temp=20.0))
        )
    housekeeping.apply_retention(lake)
    history.rebuild_clean_layer(
        lake,
        make_readings_df(payload(1), payload(2, LATER_HOURS)).select(
            *lake.clean.schema.names
        ),
    )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < num_cities

    assert lake.clean.read().count() == num_cities
    assert collect_tiers(lake)[:3] == [
        (1, "daily", 1, 10.0),
        (1, "detail", 1, 10.0),
        (2, "detail", 1, 20.0),
    ]
