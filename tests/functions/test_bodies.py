"""Tests for response body parsing. The malformed JSON is synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from obslake.functions.bodies import is_valid_json
from obslake.plans.drift import skeleton
from obslake.plans.readings import parse_bodies
from tests.samples import collect_dicts, make_df, payload, collect_sorted_tuples


def make_bodies_df(spark, bodies):
    return make_df(spark, enumerate(bodies), "serial int, body string")


def is_json(text: str | None) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return False
    return True


@pytest.mark.parametrize("reduced", [col, skeleton], ids=["body", "skeleton"])
def test_is_valid_json_matches_strict_parser(spark, reduced):
    rng = random.Random(0)
    valid_json = json.dumps([payload(name='a "b" \\ ż', extra=[-1.05e-20, 3e30, True])])
    offsets = [rng.randrange(len(valid_json)) for _ in range(6_000)]
    bodies = [
        valid_json[:i]
        + rng.choice(["", *"[]{},:\"'\\ 0x\n-.e+"])
        + valid_json[i + rng.randrange(2) :]
        for i in offsets
    ]
    bodies += [valid_json[:i] for i in range(len(valid_json) + 1)]
    bodies += [
        None,
        "null",
        "7",
        "07",
        "1,2",
        '""',
        "NaN",
        "{} {}",
        "{}]",
        "{}],[{}",
        " {}\r\n",
        "\xa0{}",
        "{}//",
    ]

    actual = collect_dicts(
        make_bodies_df(spark, bodies).select(
            "body", is_valid_json(reduced("body")).alias("verdict")
        )
    )
    assert [row for row in actual if row["verdict"] is not is_json(row["body"])] == []


def test_blank_bodies_and_empty_arrays_yield_no_rows(spark):
    assert parse_bodies(
        make_bodies_df(spark, [None, "", " \t\n\u2003", "[]", " [ ] "])
    ).isEmpty()


def test_malformed_body_yields_one_corrupt_row_with_null_fields(spark):
    bodies = [
        '{"id": 1, "main": {',
        '{"id": 1} x',
        '{"id": 1}, {"id": 2}',
        '[{"id": 1}, 2]',
        "<p>",
        "null",
        "[null]",
    ]
    actual = collect_sorted_tuples(
        parse_bodies(make_bodies_df(spark, bodies)),
        "serial",
        "position",
        "is_corrupt",
        "id",
    )
    assert actual == [(serial, 1, True, None) for serial in range(len(bodies))]


def test_array_yields_one_row_per_object(spark):
    actual = collect_sorted_tuples(
        parse_bodies(make_bodies_df(spark, ['[{"id": 5}, {}, {"id": "x"}]'])),
        "position",
        "is_corrupt",
        "id",
    )
    assert actual == [(1, False, 5), (2, False, None), (3, False, None)]


def test_type_mismatch_nulls_only_affected_field(spark):
    input_payload = payload(
        name="Żuraw",
        main={"temp": "NaN", "humidity": 65.5, "pressure": 990, "feels_like": 3},
        extra=[1],
    )
    (parsed,) = collect_dicts(
        parse_bodies(make_bodies_df(spark, [json.dumps(input_payload)]))
    )
    assert parsed["main"] == {
        "temp": None,
        "feels_like": 3.0,
        "pressure": 990,
        "humidity": None,
    }
    assert (parsed["is_corrupt"], parsed["name"], parsed["weather"]) == (
        False,
        "Żuraw",
        input_payload["weather"],
    )


@pytest.mark.parametrize(
    "humidity", [50, 65.5], ids=["alone", "beside a mistyped number"]
)
def test_string_fields_accept_only_strings(spark, humidity):
    inputs = [123, 1.5, False, {"a": 1}, ["x"], None, "123", "", '{"a": 1}']
    measurements = {"humidity": humidity}
    bodies = [
        json.dumps(
            payload(
                name=x,
                sys={"country": x},
                weather=[{"main": x, "description": x}],
                main=measurements,
            )
        )
        for x in inputs
    ]
    fields = "name", "sys.country", "weather[0].main", "weather[0].description", "id"
    actual = [
        tuple(row)
        for row in parse_bodies(make_bodies_df(spark, bodies))
        .selectExpr(*fields)
        .collect()
    ]
    assert actual == [(*[x if isinstance(x, str) else None] * 4, 1) for x in inputs]


def test_weather_elements_are_parsed_independently(spark):
    fog = {"main": "Fog", "description": "fog"}
    inputs = [[fog, 5], [fog, [], "x", None], [json.dumps(fog), fog], fog, "Fog"]
    actual = collect_dicts(
        parse_bodies(
            make_bodies_df(
                spark, [json.dumps(payload(weather=weather)) for weather in inputs]
            )
        )
    )
    assert [row["weather"] for row in actual] == [
        [fog, None],
        [fog, None, None, None],
        [None, fog],
        None,
        None,
    ]
    assert all(row["name"] == "Town 1" for row in actual)
