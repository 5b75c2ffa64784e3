"""Tests for live search. The API key and all provider responses, valid or malformed, are synthetic."""

import json
from pathlib import Path

from obslake.plans import search
from obslake.sources.provider import LiveProvider, Response
from tests.samples import (
    collect_dicts,
    make_df,
    payload,
    searches,
    collect_sorted_tuples,
    values,
)


def test_first_failed_check_determines_status(spark):
    cases = [
        ({"query_text": "x" * 100}, 200),
        ({"body": json.dumps(payload(None, temp=999, wind=None, sys=None))}, 200),
        (
            {
                "body": json.dumps(
                    payload(weather=[{"main": "Fog"}, 5], sys={"country": False})
                )
            },
            200,
        ),
        *(
            ({"body": json.dumps(payload(name=name))}, 502)
            for name in (123, True, {"a": 1}, ["Town"])
        ),
        ({"body": json.dumps(payload(weather=[5, {"main": "Fog"}]))}, 502),
        ({"query_text": " " + "x" * 100, "key_state": None}, 422),
        ({"query_text": "\t\xa0"}, 422),
        ({"key_state": "placeholder", "http_status": 404}, 503),
        ({"http_status": 404}, 404),
        ({"http_status": 429}, 502),
        ({"http_status": None}, 502),
        ({"body": json.dumps(payload(weather=[]))}, 502),
        ({"body": json.dumps(payload(temp=None))}, 502),
        ({"body": json.dumps([payload()])}, 502),
        ({"body": json.dumps(payload())[:-1]}, 502),
    ]
    classified = collect_dicts(
        search.classify_searches(searches(spark, [overrides for overrides, _ in cases]))
    )
    assert [row["status"] for row in classified] == [status for _, status in cases]
    assert all(
        (row["city_name"] is None) == (row["status"] != 200) for row in classified
    )


def test_history_matches_provider_city_name_case_insensitively(spark, stored):
    searches_df = searches(
        spark, [{"query_text": "Älder", "body": json.dumps(payload(name="Birch"))}]
    )
    (response,) = collect_dicts(search.answer_searches(searches_df, *stored))
    assert response["city"] == {
        "name": "Birch",
        "country": "XA",
        "latitude": 40.0,
        "longitude": 20.0,
    }
    assert response["current"]["observed_at_utc"] == "2025-03-01T00:00:00+00:00"
    assert [entry["temp_celsius"] for entry in response["warehouse_history"]] == [
        2.0,
        3.0,
        1.0,
    ]


def test_responses_include_source_or_failure_reason(spark, stored):
    cases = {
        "name_too_long": {"query_text": " " * 101},
        "blank_name": {"query_text": None, "key_state": None},
        "no_key": {"key_state": "placeholder", "http_status": None},
        "no_answer": {"http_status": None},
        "not_found": {"query_text": "\xa0No Where ", "http_status": 404},
        "http_error": {"http_status": 400},
        "bad_body": {"http_status": 399, "body": "<p>"},
        "ok": {},
    }
    searches_df = searches(spark, cases.values())
    responses = collect_dicts(
        search.answer_searches(searches_df, *stored).orderBy("request_id")
    )
    assert [response["reason"] for response in responses] == list(cases)
    assert [response["source"] for response in responses] == [None] * 7 + [
        "live_provider"
    ]
    assert (
        len({response["message"] for response in responses}) == 8
        and responses[-1]["message"] is None
    )
    details = collect_sorted_tuples(
        search.classify_searches(searches_df), "provider_status", "unknown_name"
    )
    assert details == [*[(None, None)] * 6, (None, "No Where"), (400, None)]


def test_history_lookup_is_accent_sensitive_and_ignores_former_names(stored):
    actual = [
        values(search.get_city_history(name, *stored), "temp_celsius")
        for name in ("äLDER", "Alder", "Old Birch")
    ]
    assert actual == [[5.0], [], []]


def test_history_is_empty_when_warehouse_is_missing(spark, lake):
    cities_df, readings_df, _ = lake.warehouse.open(missing_ok=True)
    responses_df = search.answer_searches(searches(spark, [{}]), readings_df, cities_df)
    assert collect_sorted_tuples(responses_df, "status", "warehouse_history") == [
        (200, [])
    ]


def test_query_provider_sends_only_valid_queries_exactly_once(spark, tmp_path):
    log_path = str(tmp_path / "requests.txt")

    def transport(url: str, timeout: float) -> Response:
        with open(log_path, "a") as log_file:
            log_file.write(f"{url}\n")
        return Response(503, "")

    requests_df = make_df(
        spark, [(" Birch ",), (" ",), (None,), ("x" * 101,)], "query_text string"
    )
    without_key_df = search.query_provider(
        requests_df, LiveProvider("https://provider.invalid", None, transport=transport)
    )
    with_key_df = search.query_provider(
        requests_df,
        LiveProvider("https://provider.invalid", "made-up", transport=transport),
    )
    assert values(without_key_df, "http_status") == [None] * 4
    assert (
        values(with_key_df, "http_status")
        == values(with_key_df, "http_status")
        == [None, None, None, 503]
    )
    assert (
        Path(log_path).read_text()
        == "https://provider.invalid?q=Birch&appid=made-up&units=metric\n"
    )
