from pathlib import Path

import pytest

from obslake.errors import AllFetchesFailedError, MissingApiKeyError
from obslake.jobs.extract import extract, require_payloads, create_single_run_df
from obslake.sources.provider import LiveProvider, Response
from tests.samples import (
    at,
    payload,
    make_polling_inputs,
    table,
    collect_sorted_tuples,
    values,
)
from tests.stops import run_with_simulated_crashes


def test_fetch_failures_are_logged_and_isolated(spark, lake):
    run_status_df = extract(
        lake, *make_polling_inputs(spark, {1: [payload(), 404], 2: [401, 503], 3: None})
    )
    require_payloads(run_status_df)
    assert collect_sorted_tuples(run_status_df, "run_id", "landed", "status") == [
        (1, 1, "ok"),
        (2, 0, "all_fetches_failed"),
        (3, 0, "no_key"),
    ]
    assert collect_sorted_tuples(
        lake.reports.latest("extraction")
    ) == collect_sorted_tuples(run_status_df)
    assert "body" not in spark.read.parquet(lake.fetch_log.path).columns
    assert collect_sorted_tuples(lake.raw.read(), "run_id", "object_key") == [
        (1, "2025/03/01/town_0_20250301_010000.json")
    ]
    assert collect_sorted_tuples(
        lake.fetch_log.read().where("outcome != 'ok'"),
        "run_id",
        "location_name",
        "outcome",
    ) == [
        (1, "Town 1", "not_found"),
        (2, "Town 0", "http_error"),
        (2, "Town 1", "no_answer"),
    ]


@pytest.mark.parametrize(
    ("answers", "refusal"),
    [(None, MissingApiKeyError), ([404, 500], AllFetchesFailedError)],
)
def test_extract_without_payloads_raises(spark, lake, answers, refusal):
    with pytest.raises(refusal):
        require_payloads(extract(lake, *make_polling_inputs(spark, {1: answers})))


def test_restart_ingests_each_fetch_exactly_once(spark, lake):
    polling_inputs = make_polling_inputs(
        spark, {1: [payload(), payload()], 30: [payload(), 404]}
    )
    run_with_simulated_crashes(lambda: extract(lake, *polling_inputs), lake.root)
    assert collect_sorted_tuples(lake.raw.read(), "run_id", "location_id") == [
        (1, 0),
        (1, 1),
        (30, 0),
    ]
    assert lake.fetch_log.read().count() == 4


def test_resumed_live_run_fetches_only_missing_locations(spark, lake, tmp_path):
    # The API key is fake. The error response echoes it, as a real provider's might.
    api_key = "made-up-key"
    request_log_path = str(tmp_path / "requests.txt")

    def fake_transport(url: str, timeout: float) -> Response:
        with open(request_log_path, "a") as request_log:
            request_log.write(f"{url}\n")
        return (
            Response(403, f"refused: {url}") if "Closed" in url else Response(200, "{}")
        )

    provider = LiveProvider(
        "https://provider.invalid", api_key, tasks=1, transport=fake_transport
    )
    run_df = create_single_run_df(spark, at(), provider.key_state)
    location_names = ["Alder", "Closed", " \t", "Birch"]
    extract(
        lake,
        run_df,
        table(spark, "tracked_locations", enumerate(location_names[:2])),
        provider,
    )
    extract(
        lake,
        run_df,
        table(spark, "tracked_locations", enumerate(location_names)),
        provider,
    )

    assert len(Path(request_log_path).read_text().splitlines()) == 3
    assert values(lake.raw.read(), "location_name") == ["Alder", "Birch"]
    assert api_key not in str(lake.fetch_log.read().collect())
