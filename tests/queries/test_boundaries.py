"""Test query boundary conditions against hand-computed expected rows. All input data is synthetic."""

import json
import logging
import math
from collections import Counter

import pytest

from obslake.queries.catalog import all_queries
from tests.odd_tables import write_tables
from tests.samples import at, collect_dicts, payload, reading

QUERIES = all_queries()
SECOND_IN_HOURS = 1 / 3_600


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables (all others empty) and checks its rows, ignoring order."""

    def assert_query_result(
        name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        actual = collect_dicts(QUERIES[name](spark, write_tables(tmp_path, tables)))
        assert Counter(tuple(row.values()) for row in actual) == Counter(expected)

    return assert_query_result


def observed(*payloads: dict) -> list[dict]:
    return [
        {
            "fetch_id": fetch_id,
            "location_name": "Town",
            "fetched_at": at(minutes=fetch_id),
        }
        | fields
        for fetch_id, fields in enumerate(payloads)
    ]


def make_polling_tables(
    statuses: dict[tuple[int, int], list[int | None]],
) -> dict[str, list[dict]]:
    """Build polling tables from per-attempt HTTP statuses keyed by (run, location). The nth attempt overall takes n ms."""
    attempts = [
        (*key, attempt, status)
        for key, codes in statuses.items()
        for attempt, status in enumerate(codes, 1)
    ]
    run_ids, location_ids = map(set, zip(*statuses))
    columns = "run_id", "location_id", "attempt", "http_status"
    return {
        "extraction_runs": [
            {"run_id": run_id, "started_at": at(run_id), "key_state": "set"}
            for run_id in run_ids
        ],
        "tracked_locations": [
            {"location_id": location_id, "location_name": f" Town {location_id}"}
            for location_id in location_ids
        ],
        "provider_responses": [
            dict(
                zip(columns, attempt),
                responded_at=at(),
                elapsed_ms=elapsed_ms,
                body="{}",
            )
            for elapsed_ms, attempt in enumerate(attempts, 1)
        ],
    }


def test_provider_health(check):
    tables = make_polling_tables(
        {(1, 1): [429, 500, 200], (1, 2): [None, 499], (2, 1): [None]}
    )
    tables["provider_responses"] *= 2
    check(
        "provider_health",
        [(1, 5, 2, 3, 1, 1, 1, 2, 5), (2, 1, 1, 0, 0, 0, 1, None, None)],
        **tables,
    )


def test_retry_payoff(check):
    statuses = [
        [429, 200],
        [429, 503, 200],
        [429, 404],
        [429, 429, 429, 200],
        [None, 200],
        [200],
        [501, 200],
    ]
    tables = make_polling_tables(
        {(1, location_id): codes for location_id, codes in enumerate(statuses)}
    )
    check("retry_payoff", [(429, 4, 1, 1, 0.5), (None, 1, 1, 0, 1.0)], **tables)


def test_failing_locations(check):
    # Every location fails in run 2, so that run neither extends nor breaks a failure streak.
    outcomes = {1: "..x...", 2: "xxxx..", 3: "xxx.xx", 4: "..xxxx"}
    statuses = {
        (run_id, location_id): [404 if outcome == "x" else 200]
        for location_id in outcomes
        for run_id, outcome in enumerate(outcomes[location_id])
    }
    check(
        "failing_locations",
        [(2, " Town 2", 0, 3, 3, False), (4, " Town 4", 3, 5, 3, True)],
        **make_polling_tables(statuses),
    )


def test_polling_efficiency(check):
    early = payload(1, 1, temp=99, fetched_at=at(1, microseconds=-1))
    rows = observed(
        payload(1), payload(1), early, payload(1), payload(None), payload(1, dt=None)
    )
    check(
        "polling_efficiency",
        [(1, 4, 2, 0.5, 1, -1, 0)],
        raw_observations=rows + rows[:1],
    )


def test_schema_drift(check):
    bodies = [
        '{"id": 1, "ID": -20, "main": {"temp": 1.0}, "a": [[1e3, true], []], "none": {}}',
        '[{"id": "7 \\" : 8", "k 1\\"": null}, {"id": 2, "main": {"temp": -1E-2}}]',
        *(
            '{"cut": 1',
            '{"zero": 01}',
            '{"nan": NaN}',
            '[{"mixed": 1}, 2]',
            '{"two": 1 2}',
            "",
            "3",
        ),
    ]
    rows = [
        {"document_id": n, "location_name": "", "fetched_at": at(n), "body": body}
        for n, body in enumerate(bodies)
    ]
    expected = [
        ("id", "integer", True, 2, at(0), at(1)),
        ("id", "string", True, 1, at(1), at(1)),
        ("ID", "integer", False, 1, at(0), at(0)),
        ("main.temp", "float", True, 2, at(0), at(1)),
        ("a[][]", "float", False, 1, at(0), at(0)),
        ("a[][]", "boolean", False, 1, at(0), at(0)),
        ('k 1"', "null", False, 1, at(1), at(1)),
    ]
    check("schema_drift", expected, raw_documents=rows)


def test_gate_history(check):
    first_hour = [
        *map(payload, range(4)),
        payload(4, temp=99, fetched_at=at(1, microseconds=-1)),
    ]
    later = [payload(5, temp=99, fetched_at=at(1)), payload(4, fetched_at=at(2))]
    expected = [
        (at(0), 5, 1, 5, 1, 0.2, False, False),
        (at(1), 1, 1, 6, 2, 1 / 3, True, True),
    ]
    check("gate_history", expected, raw_observations=observed(*first_hour, *later))


def test_rule_failures(check):
    rows = observed(
        payload(1, temp=60.5),
        payload(None, temp=-91),
        payload(2, temp=60),
        payload(2, temp=99),
    )
    second_fetch_ts = at(minutes=1)
    expected = [
        ("TEMP_OUT_OF_BOUNDS", 2, 1, 1, at(), second_fetch_ts),
        ("NULL_CITY_ID", 1, 0, 0, second_fetch_ts, second_fetch_ts),
    ]
    check("rule_failures", expected, raw_observations=rows)


def test_validate_with_rule_sets(check):
    columns = (
        "rule_id",
        "rule_set",
        "error_code",
        "field_name",
        "is_required",
        "max_value",
    )
    rules = [
        (2, "a", "WARM", "temp_celsius", False, 30),
        (1, "a", "NAME", "city_name", True),
        (3, "b", "X", "x", True),
    ]
    rows = observed(
        payload(1, temp=30, name=""),
        payload(2, temp=math.nan, name=None),
        payload(None, temp=None),
    )
    tables = {
        "raw_observations": rows,
        "quality_rules": [dict(zip(columns, rule)) for rule in rules],
    }
    check("validate_with_rule_sets", [("a", 1, 2, at(), "NAME, WARM", 2)], **tables)


def test_duplicate_conflicts(check):
    temps = [
        (1, 99),
        (1, 5),
        (1, 5),
        (2, 5),
        (2, 99),
        (3, math.nan),
        (3, math.nan),
        (None, 1),
        (None, 2),
    ]
    rows = observed(*(payload(city, temp=temp) for city, temp in temps))
    check(
        "duplicate_conflicts",
        [(1, at(), 3, 2, 2, 0, True), (2, at(), 2, 2, 1, 3, False)],
        raw_observations=rows * 2,
    )


def test_reconcile_layers(check):
    rows = observed(
        payload(1, 0),
        payload(1, 1),
        payload(1, 2, temp=99),
        payload(1, 2),
        payload(None),
        payload(None),
    )
    tables = {
        "raw_observations": rows + rows[:1],
        "stored_readings": [reading(1, 0), reading(1, 2), reading(2)],
    }
    check("reconcile_layers", [(1, 5, 2, 1, 1, 1), (None, 2, 1, 1, 0, 0)], **tables)


def test_quarantine_report(check):
    rows = [reading(1, 24 - SECOND_IN_HOURS, math.nan, validation_errors="A, A")] * 2
    rows += [
        reading(None, validation_errors="A, B"),
        reading(2, reading_timestamp=None, validation_errors="B"),
    ]
    expected = [
        (at().date(), "A", 2, 1, 1, 3),
        (at().date(), "B", 1, 0, 0, 1),
        (None, "B", 1, 1, 1, 1),
    ]
    check(
        "quarantine_report",
        expected,
        stored_rejects=[*rows, reading(3, validation_errors="")],
    )


def test_reading_gaps(check):
    end = 6 + SECOND_IN_HOURS
    rows = [
        reading(1, 0),
        reading(1, 3),
        reading(1, end, city_name=None),
        reading(2, 3),
        reading(3, 3 + SECOND_IN_HOURS),
    ]
    expected = [
        (1, None, at(3), at(end), 10_801, False),
        (2, "Town 2", at(3), at(end), 10_801, True),
    ]
    check("reading_gaps", expected, stored_readings=rows)


def test_temperature_spikes(check):
    series = {
        1: (0.0, 8.01, 0.0),
        2: (8.1, 16.1, 0.0),
        3: (0.0, -9.0, 1.0),
        4: (0.0, 9.0, 18.0),
    }
    rows = [
        reading(city, 3 * step, temp)
        for city, temps in series.items()
        for step, temp in enumerate(temps)
    ]
    rows += [
        reading(1, 1, None),
        reading(5, 0, 0.0),
        reading(5, 3 + SECOND_IN_HOURS, 20.0),
        reading(5, 4, 0.0),
    ]
    check(
        "temperature_spikes",
        [(1, at(3), 8.01, 0.0, 0.0), (3, at(3), -9.0, 0.0, 1.0)],
        stored_readings=rows,
    )


def test_frozen_feeds(check):
    rows = [reading(1, hours, humidity_pct=None) for hours in (0, 1, 2, 90)]
    rows += [reading(2, hours, pressure_hpa=1_000 + (hours == 3)) for hours in range(7)]
    rows += [reading(3, hours, None) for hours in range(4)]
    check("frozen_feeds", [(1, at(0), at(90), 4, 10.0)], stored_readings=rows)


def test_condition_spells(check):
    after_gap = 10 + SECOND_IN_HOURS
    conditions = {0: "Fog", 1: None, 3: "Fog", 6: "Rain", 7: "Rain", after_gap: "Rain"}
    expected = [
        (1, at(0), at(3), "Fog", 2, 21_600, "Rain"),
        (1, at(6), at(7), "Rain", 2, 3_600, None),
        (1, at(after_gap), at(after_gap), "Rain", 1, 0, None),
    ]
    rows = [
        reading(1, hours, weather_condition=condition)
        for hours, condition in conditions.items()
    ]
    check("condition_spells", expected, stored_readings=rows)


def test_hourly_resample(check):
    rows = [reading(1, 0, 0.0), reading(1, 3, None), reading(1, 6, 6.0)]
    rows += [reading(2, -SECOND_IN_HOURS), reading(2, 6), reading(3, 0.5)]
    expected = [
        (1, at(hours), float(hours), "interpolated" if hours % 6 else "observed")
        for hours in range(7)
    ]
    expected += [
        *((2, at(hours), None, "gap") for hours in range(6)),
        (2, at(6), 10.0, "observed"),
    ]
    check("hourly_resample", expected, stored_readings=rows)


def test_trend_downsample(check):
    temps = {
        0: None,
        1: 5.0,
        2: 9.0,
        3: 9.0,
        4: 1.0,
        5: 1.0,
        24 - SECOND_IN_HOURS: 4.0,
        24: 7.0,
    }
    expected = [
        (1, position, at(hours), temps[hours])
        for position, hours in enumerate((1, 2, 4, 24 - SECOND_IN_HOURS, 24), 1)
    ]
    check(
        "trend_downsample",
        expected,
        stored_readings=[reading(1, *point) for point in temps.items()],
    )


def test_country_rollup(check):
    rows = [
        reading(1, 0, 0.0, country="XB"),
        reading(1, 1, 0.0),
        reading(2, 0, 9.0, city_name="Town 1"),
    ]
    expected = [
        ("city", "XA", "Town 1", 2, 3, 3.0, 9.0, 0.0, 50.0, 2.5),
        ("city", None, None, 1, 1, None, None, None, 50.0, 2.5),
        ("country", "XA", None, 2, 3, 3.0, 9.0, 0.0, 50.0, 2.5),
        ("country", None, None, 1, 1, None, None, None, 50.0, 2.5),
        ("all", None, None, 3, 4, 3.0, 9.0, 0.0, 50.0, 2.5),
    ]
    check(
        "country_rollup",
        expected,
        stored_readings=[*rows, reading(3, 0, None, city_name=None, country=None)],
    )


def test_daily_extremes(check):
    rows = [
        reading(4, 1, 20.0),
        reading(4, 2, 20.0),
        *map(reading, (1, 2, 3)),
        reading(0, 0, None),
    ]
    ranked = {
        "warmest": [(4, 20.0, 1), (1, 10.0, 0), (2, 10.0, 0)],
        "coldest": [(city, 10.0, 0) for city in (1, 2, 3)],
    }
    expected = [
        ("XA", at().date(), kind, rank, city, f"Town {city}", temp, at(hours))
        for kind in ranked
        for rank, (city, temp, hours) in enumerate(ranked[kind], 1)
    ]
    check("daily_extremes", expected, stored_readings=rows)


def test_wind_rose(check):
    winds = [
        (22, 0),
        (338, 3),
        (360, 6),
        (23, 1),
        (337, 2),
        (361, 1),
        (-1, 1),
        (0, -1),
        (0, math.inf),
        (None, 1),
    ]
    rows = observed(
        *(
            payload(1, hours, wind={"deg": deg, "speed": speed})
            for hours, (deg, speed) in enumerate(winds)
        )
    )
    expected = [
        (1, "N", 3, 0.6, 3.0, 6.0),
        (1, "NE", 1, 0.2, 1.0, 1.0),
        (1, "NW", 1, 0.2, 2.0, 2.0),
    ]
    check("wind_rose", expected, raw_observations=rows)


def test_untracked_search_demand(check):
    search_results = [
        ("Elm", 24 - SECOND_IN_HOURS),
        ("ELM", 24),
        ("Élm", 0),
        ("Old", 0),
        ("TOWN 1", 0),
        (7, 0),
    ]
    base_request = {"query_text": "x", "key_state": "set", "http_status": 200}
    rows = [
        base_request
        | {
            "request_id": request_id,
            "requested_at": at(hours),
            "body": json.dumps(payload(name=name)),
        }
        for request_id, (name, hours) in enumerate(search_results)
    ]
    expected = [
        ("elm", "XA", 2, 2, at(24), 1),
        ("élm", "XA", 1, 1, at(), 2),
        ("old", "XA", 1, 1, at(), 2),
    ]
    stored = [reading(1, 0, city_name="Old"), reading(1, 1)]
    check(
        "untracked_search_demand",
        expected,
        search_requests=rows * 2,
        stored_readings=stored,
    )


def test_rekey_fact_readings(check):
    rows = observed(payload(1, 1), payload(2, 1), payload(3, 0, temp=99), payload(3, 0))
    expected = [(5, at(0), 1, 1), (1, at(1), None, 2), (2, at(1), 2, 3)]
    check(
        "rekey_fact_readings",
        expected,
        raw_observations=rows,
        stored_readings=[reading(5, 0), reading(2, 1)],
    )


def test_city_attribute_history(check):
    rows = [reading(1, 0), reading(1, 1), reading(1, 2, country=None), reading(1, 3)]
    versions = [
        (1, "XA", at(0), at(2), 2),
        (2, None, at(2), at(3), 1),
        (3, "XA", at(3), None, 1),
    ]
    expected = [
        (1, version, "Town 1", country, 40.0, 20.0, *rest)
        for version, country, *rest in versions
    ]
    check("city_attribute_history", expected, stored_readings=rows)


def test_city_identity_groups(check):
    name_city_pairs = [
        ("Elm", 3),
        ("ELM", 2),
        ("Oak", 2),
        ("oak", 0),
        ("Élm", 7),
        ("elm ", 7),
        ("Elm", None),
        ("Élm", None),
    ]
    rows = observed(
        *(payload(city, temp=99, location_name=name) for name, city in name_city_pairs)
    )
    check(
        "city_identity_groups",
        [(0, 0, 3, 2), (2, 0, 3, 2), (3, 0, 3, 2), (7, 7, 1, 2)],
        raw_observations=rows,
    )


@pytest.mark.parametrize(
    "name", ["impute_feels_like", "forecast_temperature", "classify_precipitation"]
)
def test_model_writes_holdout_report_at_default_log_level(
    spark, odd_data, lake, monkeypatch, name
):
    assert not logging.getLogger("obslake").isEnabledFor(logging.INFO)
    monkeypatch.setattr(type(lake), "temporary", lambda spark: lake)
    QUERIES[name](spark, odd_data)
    assert spark.read.parquet(f"{lake.reports.path}/*_holdout/*").count() == 1
