"""Test recovery from executor loss, where missing shuffle output forces Spark to recompute parts of earlier stages."""

import threading

import pytest

from obslake.operators import numbering, ranges
from tests.comparison import assert_same_rows, run_sql
from tests.queries.statements import SQL_TEST_CASES


@pytest.fixture
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output, with exponential backoff so that every stage can eventually finish."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output_periodically(interval_seconds: float = 0.1) -> None:
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.1

    thread = threading.Thread(target=drop_shuffle_output_periodically)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.usefixtures("losing_shuffle_output", "without_broadcasts")
@pytest.mark.parametrize("name", ["build_warehouse", "city_attribute_history"])
def test_range_partitioning_slicing_and_salting_tolerate_stage_retries(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(numbering, "_MIN_ROWS_PER_RANGE", 10)
    monkeypatch.setattr(ranges, "_MIN_ROWS_PER_SLICE", 10)
    query, statement, _ = SQL_TEST_CASES[name]
    assert_same_rows(query(spark, odd_data), run_sql(statement, odd_data))
