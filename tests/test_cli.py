"""Tests for the CLI, run in-process using the test Spark session."""

import json

import pytest

from obslake.cli import commands, main
from obslake.reporting import log
from obslake.sources.datasets import table_path
from obslake.sources.provider import LiveProvider, Response
from tests.samples import observations, payload, values


@pytest.fixture
def command(lake, capsys):
    """Provide a function that runs a command on the lake, checks its exit code and returns its parsed JSON output."""

    def run(*args: str, exit_code: int = 0) -> list[dict]:
        assert (
            main(["--lake", lake.root, "--database", lake.warehouse.database, *args])
            == exit_code
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    original_level = log.level
    yield run
    log.setLevel(original_level)


def test_polling_then_querying_warehouse(command, monkeypatch, tmp_path):
    # Use a stub provider and a fake API key.
    bodies = {
        "Alder": json.dumps(payload(1, name="Alder")),
        "Birch": json.dumps(payload(2, 1, name="Birch")),
    }

    def transport(url: str, timeout: float) -> Response:
        return next(
            (Response(200, body) for name, body in bodies.items() if name in url),
            Response(404, ""),
        )

    provider = LiveProvider(
        "https://provider.invalid", "made-up-key", transport=transport
    )
    monkeypatch.setattr(commands, "_live_provider", lambda: provider)

    command("metrics", exit_code=1)
    assert command("status")[0]["warehouse_exists"] is False
    command(
        "run",
        "--cities",
        "Alder, Birch,,Nowhere",
        "--tasks",
        "2",
        "--requests-per-second",
        "500",
    )

    assert [city["city_name"] for city in command("metrics")] == ["Alder", "Birch"]
    assert [row["city_name"] for row in command("readings", "--limit", "1")] == [
        "Birch"
    ]
    assert command("timeseries")[0]["points"][0]["ts"] == "2025-03-01T00:00:00"
    assert [row["temp_celsius"] for row in command("timeseries", "--aligned")] == [
        10.0,
        None,
        None,
        10.0,
    ]
    assert len(command("history", "ALDER")) == 1
    assert all(check["passed"] for check in command("check"))
    results = command("search", "Birch", "Nowhere", " ")
    assert [
        (result["status"], len(result["warehouse_history"])) for result in results
    ] == [(200, 1), (404, 0), (422, 0)]
    command("readings", "--limit", "0", exit_code=1)
    assert [run["landed"] for run in command("report", "extraction")] == [2]
    assert command("--output", str(tmp_path / "answer"), "metrics") == []
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in (tmp_path / "answer").glob("part-*")
        )
        == 2
    )


def test_polling_requires_endpoint_and_api_key(command, monkeypatch, caplog):
    monkeypatch.delenv(commands.URL_VARIABLE, raising=False)
    monkeypatch.delenv(commands.KEY_VARIABLE, raising=False)
    command("extract", exit_code=1)
    assert commands.URL_VARIABLE in caplog.messages[-1]
    monkeypatch.setenv(commands.URL_VARIABLE, "https://provider.invalid")
    command("extract", exit_code=1)
    assert "access key" in caplog.messages[-1]


def test_individual_etl_stages_then_maintenance_commands(
    spark, lake, command, data_root
):
    data_dir = f"{data_root}/sf0.001"
    command("extract", "--recorded", data_dir)
    command("transform", "--max-error-rate", "0", exit_code=1)
    command("transform")
    command("load")
    command("export", "--history")
    exported_count = spark.read.text(lake.folder("exports/history")).count()
    assert (
        exported_count
        == sum(file["row_count"] for file in command("files"))
        == command("profile")[0]["row_count"]
        > 0
    )

    command("compact-quarantine")
    outcomes = command("release", "--rules", table_path(data_dir, "quality_rules"))
    assert (
        sum(outcome["count"] for outcome in outcomes) == lake.quarantine.read().count()
    )
    command("retain", "--days", "1")
    assert len(lake.clean.dates()) == 1


def test_ingests_files_batches_and_streams(spark, lake, command, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old/town_20250301_000000.json").write_text(json.dumps(payload(1)))
    command("pack", str(tmp_path / "old"))
    command("refresh", "--once")
    assert values(lake.warehouse.open().fact, "city_id") == [1]
    command("stream", "error_rate_alerts", "--once")
    assert [window["fetches"] for window in command("show", "error_rate_alerts")] == [
        1
    ] * 4

    observations(spark, [payload(2)]).write.parquet(str(tmp_path / "batch"))
    command("merge", str(tmp_path / "batch"))
    assert values(lake.clean.read(), "city_id") == [2]
    command("stream", "latest_conditions", str(tmp_path / "batch"), "--once")
    assert [city["city_id"] for city in command("show", "latest_conditions")] == [2]


def test_query_result_is_saved_as_report(spark, lake, command, odd_data):
    command("query", "quality_audit", odd_data)
    assert values(
        spark.read.parquet(lake.folder("reports/quality_audit")), "verdict"
    ) == ["pass"]
