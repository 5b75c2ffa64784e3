"""Tests for the live provider using a stub transport. The API key, URL and all responses are synthetic."""

from dataclasses import replace
from urllib.parse import parse_qs, urlsplit

import pytest

from obslake.errors import MissingApiKeyError
from obslake.sources.provider import PLACEHOLDER_KEY, LiveProvider, Response
from tests.inspection import get_formatted_plan
from tests.samples import make_df, collect_sorted_tuples

URL = "https://provider.invalid/current"
KEY = "made-up-key"


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    return sleep_durations


def make_stub_provider(*responses: Response | Exception) -> LiveProvider:
    remaining = iter(responses)

    def transport(url: str, timeout: float) -> Response:
        response = next(remaining)
        if isinstance(response, Exception):
            raise response
        return response

    return LiveProvider(URL, KEY, transport=transport)


def test_request_uses_metric_units_and_timeout():
    echo_provider = LiveProvider(
        URL, KEY, transport=lambda url, timeout: Response(200, f"{timeout} {url}")
    )
    timeout, url = echo_provider.ask("Żuraw & Sons")["body"].split()
    assert timeout == "10"
    assert parse_qs(urlsplit(url).query) == {
        "q": ["Żuraw & Sons"],
        "appid": [KEY],
        "units": ["metric"],
    }


@pytest.mark.parametrize(
    ("answers", "last_status", "expected_waits"),
    [
        ([Response(200, "{}")], 200, []),
        ([Response(404, "")], 404, []),
        ([Response(501, "")], 501, []),
        ([Response(429, ""), Response(503, ""), Response(200, "{}")], 200, [2, 4]),
        ([TimeoutError(), Response(401, "")], 401, [2]),
        ([Response(500, ""), Response(502, ""), ConnectionResetError()], None, [2, 4]),
        (
            [
                Response(429, "", retry_after=7),
                Response(429, "", retry_after=300),
                Response(504, ""),
            ],
            504,
            [7, 300],
        ),
        ([Response(429, "", retry_after=301)], 429, []),
    ],
)
def test_only_transient_failures_are_retried(
    waits, answers, last_status, expected_waits
):
    result = make_stub_provider(*answers).ask("Town")
    assert (result["attempts"], result["http_status"], waits) == (
        len(answers),
        last_status,
        expected_waits,
    )


def test_rate_limit_is_split_across_threads(waits):
    provider = replace(
        make_stub_provider(*[Response(200, "{}")] * 5_000),
        tasks=50,
        threads=4,
        requests_per_second=100,
    )
    for _ in range(5_000):
        provider.ask("Town")
    assert 50 * 4 * 5_000 / sum(waits) == pytest.approx(100, rel=0.1)


@pytest.mark.parametrize("key", [None, "", PLACEHOLDER_KEY])
def test_fetch_raises_on_missing_or_placeholder_api_key(spark, key):
    with pytest.raises(MissingApiKeyError):
        LiveProvider(URL, key).fetch(
            make_df(spark, [("Town",)], "location_name string")
        )


def test_failures_are_returned_as_rows_without_leaking_api_key(spark):
    def transport(url: str, timeout: float) -> Response:
        status, body = parse_qs(urlsplit(url).query)["q"][0].split()
        if status == "none":
            raise OSError(f"cannot reach {url}")
        return Response(int(status), body, retry_after=9_999 if status == "429" else 0)

    provider = LiveProvider(URL, KEY, backoff_seconds=0, tasks=2, transport=transport)
    expected = [
        ("200 <p>", 1, "bad_body"),
        ("200 {}", 1, "ok"),
        ("401 {}", 1, "http_error"),
        ("404 {}", 1, "not_found"),
        ("429 {}", 1, "deferred"),
        ("503 {}", 3, "retries_exhausted"),
        ("none {}", 3, "no_answer"),
    ]
    fetched_df = provider.fetch(
        make_df(spark, [row[:1] for row in expected], "location_name string")
    )
    assert (
        collect_sorted_tuples(fetched_df, "location_name", "attempts", "outcome")
        == expected
    )
    assert (
        KEY
        not in f"{provider!r} {get_formatted_plan(fetched_df)} {fetched_df.collect()}"
    )
