from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import upper

from obslake.schemas import BIGINT, STRING, TIMESTAMP, record
from obslake.session import using_settings
from obslake.sources.dated_table import DatePartitionedTable
from tests.inspection import get_file_mtimes
from tests.samples import at, make_df, collect_sorted_tuples, values
from tests.stops import Stopped, stopping_at_write

SCHEMA = record(id=BIGINT, time=TIMESTAMP, text=STRING)
STORED_ROWS = [
    (None, None, "undated"),
    (1, at(0), "one"),
    (2, at(23), "two"),
    (3, at(24), "three"),
]


@pytest.fixture
def table(spark, tmp_path) -> DatePartitionedTable:
    table = DatePartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, "time", ["id", "time"]
    )
    table.append(make_df(spark, STORED_ROWS, SCHEMA))
    return table


def test_rows_are_partitioned_and_read_by_utc_date(table):
    assert table.dates() == ["2025-03-01", "2025-03-02"]
    assert values(table.read(["2025-03-01", "1999-01-01"]), "text") == ["one", "two"]
    assert collect_sorted_tuples(table.read()) == STORED_ROWS


def test_missing_table_reads_as_empty_and_empty_writes_do_not_create_it(
    spark, tmp_path
):
    table = DatePartitionedTable(
        spark, str(tmp_path / "missing"), SCHEMA, "time", ["id"]
    )
    table.insert_new(make_df(spark, [], SCHEMA))
    table.upsert(make_df(spark, [], SCHEMA))
    assert table.read().isEmpty()
    assert not Path(table.path).exists()


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(
        make_df(
            spark,
            [(None, None, "again"), (1, at(0), "again"), (4, at(0), "four")],
            SCHEMA,
        )
    )
    assert collect_sorted_tuples(table.read()) == [*STORED_ROWS, (4, at(0), "four")]


def test_upsert_replaces_rows_without_rewriting_other_partitions(spark, table):
    second_day_mtimes = get_file_mtimes(f"{table.path}/utc_date=2025-03-02")
    table.upsert(
        make_df(
            spark, [(None, None, "new"), (1, at(0), None), (5, at(50), "five")], SCHEMA
        )
    )
    assert collect_sorted_tuples(table.read(), "id", "text") == [
        (None, "new"),
        (1, None),
        (2, "two"),
        (3, "three"),
        (5, "five"),
    ]
    assert get_file_mtimes(f"{table.path}/utc_date=2025-03-02") == second_day_mtimes
    assert get_file_mtimes(f"{table.path}.rewrites") == {}


def test_partitions_with_few_new_rows_are_filtered_in_scan(spark, table):
    late_rows = [(None, None, "late"), (2, at(23), "late")]
    batch_df = make_df(
        spark,
        late_rows + [(row_id, at(25), "fresh") for row_id in range(10, 60)],
        SCHEMA,
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        assert values(table.read_matching(batch_df), "text") == [
            "three",
            "two",
            "undated",
        ]
        table.insert_new(batch_df)
    assert values(table.read(), "text") == ["fresh"] * 50 + [
        "one",
        "three",
        "two",
        "undated",
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_read_matching_returns_whole_partitions_with_broadcasts_disabled(spark, table):
    assert values(
        table.read_matching(make_df(spark, [(2, at(23), "late")], SCHEMA)), "text"
    ) == ["one", "two"]


@pytest.mark.parametrize(
    ("write", "has_happened"), [(1, False), (2, True), (3, True), (4, True)]
)
def test_interrupted_rewrite_is_atomic(spark, tmp_path, table, write, has_happened):
    with pytest.raises(Stopped), stopping_at_write(write, str(tmp_path)):
        table.rewrite(table.read().withColumn("text", upper("text")))
    expected = [
        (*key, text.upper() if has_happened else text) for *key, text in STORED_ROWS
    ]
    assert collect_sorted_tuples(table.read()) == expected

    table.insert_new(make_df(spark, [STORED_ROWS[1], (4, at(0), "four")], SCHEMA))
    assert collect_sorted_tuples(spark.read.parquet(table.path), *SCHEMA.names) == [
        *expected,
        (4, at(0), "four"),
    ]


def test_append_ignores_task_output_of_uncommitted_write(spark, table):
    stale_task_path = (
        f"{table.path}/_temporary/0/task_202503010000_0001_m_000000/utc_date=2025-03-01"
    )
    make_df(spark, [(9, at(0), "never committed")], SCHEMA).write.parquet(
        stale_task_path
    )
    table.append(make_df(spark, [(4, at(0), "four")], SCHEMA))
    assert values(table.read(), "id") == [None, 1, 2, 3, 4]


def test_rewrite_succeeds_when_session_overrides_application_setting(spark, table):
    session = SparkSession(
        spark.sparkContext,
        spark.newSession()._jsparkSession,
        {"spark.task.maxFailures": "7"},
    )
    table = replace(table, spark=session)
    settings = session.conf.getAll
    table.rewrite(table.read())
    assert collect_sorted_tuples(table.read()) == STORED_ROWS
    assert session.conf.getAll == settings
