import pytest

from obslake.errors import AllFetchesFailedError, QualityGateError
from obslake.jobs.end_to_end import run_all_stages, backfill_runs
from tests.inspection import get_file_mtimes
from tests.samples import payload, make_polling_inputs, collect_sorted_tuples, values
from tests.stops import run_with_simulated_crashes


def make_valid_payloads(hours: int) -> list[dict]:
    return [payload(city_id, hours) for city_id in range(4)]


RUNS = {
    1: None,
    2: make_valid_payloads(2),
    3: [404, 503],
    4: [payload(0, 4, temp=99), payload(1, 4, temp=99), payload(2, 4), payload(3, 2)],
    25: make_valid_payloads(25),
    26: [payload(0, 26, temp=99), payload(1, 26)],
}
EXPECTED_LEDGER = [
    (1, "no_key", 0, 0, 0, 0),
    (2, "published", 4, 4, 0, 4),
    (3, "all_fetches_failed", 0, 4, 0, 4),
    (4, "error_rate", 4, 7, 2, 4),
    (25, "published", 4, 11, 2, 9),
    (26, "error_rate", 2, 13, 3, 9),
]


def assert_all_runs_are_done(lake) -> None:
    assert (
        collect_sorted_tuples(lake.ledger.read().drop("started_at")) == EXPECTED_LEDGER
    )
    layers = (
        lake.raw.read(),
        lake.quarantine.read(),
        lake.clean.read(),
        lake.warehouse.open().fact,
    )
    assert [layer.count() for layer in layers] == [14, 2, 9, 9]


def test_pipeline_is_restartable_from_any_stage(spark, lake):
    polling_inputs = make_polling_inputs(
        spark,
        {1: make_valid_payloads(1), 30: [*make_valid_payloads(30), payload(None)]},
    )
    run_with_simulated_crashes(lambda: run_all_stages(lake, *polling_inputs), lake.root)
    assert values(lake.warehouse.open().metrics, "total_readings") == [2, 2, 2, 2]
    assert (lake.raw.read().count(), lake.quarantine.read().count()) == (9, 1)


def test_stage_failure_skips_downstream_stages(spark, lake):
    def get_output_mtimes():
        return [
            get_file_mtimes(layer.path)
            for layer in (lake.clean, lake.quarantine, lake.warehouse)
        ]

    assert (
        run_all_stages(
            lake, *make_polling_inputs(spark, {2: RUNS[2]})
        ).deduplicated_rows
        == 4
    )
    mtimes_before = get_output_mtimes()
    with pytest.raises(AllFetchesFailedError):
        run_all_stages(lake, *make_polling_inputs(spark, {3: RUNS[3]}))
    with pytest.raises(QualityGateError):
        run_all_stages(lake, *make_polling_inputs(spark, {4: RUNS[4]}))
    assert get_output_mtimes() == mtimes_before
    assert lake.raw.read().count() == 8


def test_backfill_is_restartable_from_any_stage(spark, lake):
    polling_inputs = make_polling_inputs(spark, RUNS)
    run_with_simulated_crashes(lambda: backfill_runs(lake, *polling_inputs), lake.root)
    assert_all_runs_are_done(lake)


def test_backfill_handles_overlapping_batches(spark, lake):
    for run_ids in ([1, 2], [3, 4], [4, 25, 26]):
        backfill_runs(
            lake,
            *make_polling_inputs(spark, {run_id: RUNS[run_id] for run_id in run_ids})
        )
    assert_all_runs_are_done(lake)
