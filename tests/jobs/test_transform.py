from pathlib import Path

import pytest

from obslake.errors import QualityGateError
from obslake.jobs.transform import transform
from obslake.operators.rules import Rule
from obslake.plans.readings import STANDARD_RULES
from tests.inspection import get_file_mtimes
from tests.samples import (
    at,
    collect_dicts,
    documents,
    payload,
    reading,
    collect_sorted_tuples,
    values,
)
from tests.stops import run_with_simulated_crashes


def make_valid_payloads(count: int) -> list[dict]:
    return [payload(100 + index, hours=7 * index) for index in range(count)]


def test_each_rule_quarantines_invalid_readings(spark, lake):
    boundary_payloads = [
        payload(1, coord={"lat": 90, "lon": 180}, main={"temp": 60, "humidity": 100}),
        payload(2, coord={"lat": -90, "lon": -180}, main={"temp": -90, "humidity": 0}),
        payload(3, coord=None, main=None, weather=[]),
    ]
    invalid_payloads = {
        "NULL_CITY_ID": payload(None),
        "NULL_READING_TIMESTAMP": payload(4, dt=1_761_438_600_000),
        "TEMP_OUT_OF_BOUNDS": payload(5, temp=60.01),
        "HUMIDITY_OUT_OF_BOUNDS": payload(6, main={"humidity": -1}),
        "LATITUDE_OUT_OF_BOUNDS": payload(7, coord={"lat": 90.5}),
        "LONGITUDE_OUT_OF_BOUNDS": payload(8, coord={"lon": -180.5}),
        "TEMP_OUT_OF_BOUNDS, HUMIDITY_OUT_OF_BOUNDS": payload(
            9, main={"temp": -91, "humidity": 101}
        ),
        # Simulate a truncated JSON file.
        "NULL_CITY_ID, NULL_READING_TIMESTAMP": '{"id": 10, "na',
    }
    lake.raw.land(
        documents(
            spark,
            [
                *make_valid_payloads(40),
                *make_valid_payloads(2),
                *boundary_payloads,
                *invalid_payloads.values(),
            ],
        )
    )

    audit = transform(lake, processed_at=at(99))
    assert (
        audit.raw_rows,
        audit.deduplicated_rows,
        audit.invalid_rows,
        audit.verdict,
    ) == (53, 51, 8, "pass")
    assert values(lake.clean.read(), "city_id") == [1, 2, 3, *range(100, 140)]
    quarantined_rows = collect_sorted_tuples(
        lake.quarantine.read(), "validation_errors", "processed_at"
    )
    assert quarantined_rows == [(codes, at(99)) for codes in sorted(invalid_payloads)]


def test_valid_payload_is_flattened_without_creating_quarantine(spark, lake):
    raw_payload = payload()
    lake.raw.land(
        documents(
            spark,
            [raw_payload | {"weather": [*raw_payload["weather"], {"main": "Fog"}]}],
        )
    )
    transform(lake, processed_at=reading()["processed_at"])
    assert collect_dicts(lake.clean.read()) == [reading()]
    assert not Path(lake.quarantine.path).exists()


def test_dedup_keeps_first_record_even_if_invalid_and_error_threshold_is_inclusive(
    spark, lake
):
    duplicates = [
        payload(1, temp=99),
        payload(1, temp=5),
        [payload(2, temp=6), payload(2, temp=7)],
    ]
    lake.raw.land(documents(spark, [*duplicates, *make_valid_payloads(3)]))
    assert transform(lake).error_rate == 0.2
    assert collect_sorted_tuples(
        lake.clean.read().where("city_id < 100"), "city_id", "temp_celsius"
    ) == [(2, 6.0)]


def test_quality_gate_failure_leaves_lake_unchanged(spark, lake):
    lake.raw.land(documents(spark, make_valid_payloads(3)))
    transform(lake)
    lake.raw.land(documents(spark, [payload(1, temp=99)], first_id=3))
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(QualityGateError) as exc_info:
        transform(lake)
    assert (exc_info.value.audit.verdict, exc_info.value.audit.error_rate) == (
        "error_rate",
        0.25,
    )
    assert get_file_mtimes(lake.root) == mtimes_before


def test_empty_raw_layer_fails_quality_gate(lake):
    with pytest.raises(QualityGateError, match="empty"):
        transform(lake)
    assert not Path(lake.root).exists()


def test_rules_and_max_error_rate_are_configurable(spark, lake):
    lake.raw.land(documents(spark, [payload(1), payload(2, wind={"speed": -1})]))
    transform(
        lake,
        rules=[*STANDARD_RULES, Rule("BACKWARD", "wind_speed_m_s", low=0)],
        max_error_rate=0.5,
    )
    assert collect_sorted_tuples(
        lake.quarantine.read(), "city_id", "validation_errors"
    ) == [(2, "BACKWARD")]


def test_null_keys_are_quarantined_regardless_of_rules(spark, lake):
    lake.raw.land(documents(spark, [payload(1, temp=99), payload(None)]))
    transform(lake, rules=[], max_error_rate=0.5)
    assert values(lake.clean.read(), "city_id") == [1]
    assert values(lake.quarantine.read(), "validation_errors") == ["NULL_CITY_ID"]


def test_quarantine_is_idempotent_across_restarts_and_reruns(spark, lake):
    lake.raw.land(
        documents(
            spark,
            [
                *make_valid_payloads(12),
                payload(None),
                payload(1, dt=None),
                payload(2, hours=30, temp=99),
            ],
        )
    )
    run_with_simulated_crashes(lambda: transform(lake), lake.root)
    mtimes_before = get_file_mtimes(lake.quarantine.path)
    transform(lake)
    assert (lake.clean.read().count(), values(lake.quarantine.read(), "city_id")) == (
        12,
        [None, 1, 2],
    )
    assert get_file_mtimes(lake.quarantine.path) == mtimes_before
