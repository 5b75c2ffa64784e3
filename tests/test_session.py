import time

import pytest

from obslake.session import get_broadcast_threshold, run_concurrently, using_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("500", 500), ("10485760b", 10 << 20), ("2GB", 2 << 30)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    with using_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == limit


def test_settings_are_restored_after_failure(spark):
    keys = [BROADCAST_THRESHOLD_KEY, "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key) for key in keys]
    with pytest.raises(OSError), using_settings(spark, dict.fromkeys(keys, "3")):
        raise OSError
    assert [spark.conf.get(key) for key in keys] == original_values


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed


def test_run_concurrently_propagates_job_properties_and_preserves_result_order(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly load")
    try:
        results = run_concurrently(
            spark,
            lambda: sc.getLocalProperty("spark.job.description"),
            spark.range(3).count,
        )
    finally:
        sc.setJobDescription(None)
    assert results == ["nightly load", 3]
