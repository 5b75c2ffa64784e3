import json
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from obslake.errors import EmptySourceError, TableNotPublishedError
from obslake.jobs.export import export_feeds
from obslake.jobs.load import inspect_source, load
from obslake.plans.dashboard import chart_points, get_freshness, newest_readings
from obslake.plans.star import run_integrity_checks
from tests.comparison import assert_same_rows
from tests.inspection import get_file_mtimes, get_formatted_plan
from tests.samples import reading, readings, collect_sorted_tuples

RENAMED_CITY_READINGS = [
    reading(7, 0, 18.0, city_name="Old Alder"),
    reading(7, 26, 21.0, city_name="Alder", country=None),
]
OTHER_CITY_READINGS = [reading(3, 26, 30.0, city_name="Birch")]


@pytest.fixture
def loaded(spark, lake):
    lake.clean.append(readings(spark, RENAMED_CITY_READINGS + OTHER_CITY_READINGS))
    load(lake)
    return lake


def test_star_schema_has_dense_keys_and_latest_city_attributes(loaded):
    cities_df, fact_df, metrics_df = loaded.warehouse.open()
    assert collect_sorted_tuples(cities_df.drop("latitude", "longitude")) == [
        (1, 3, "Birch", "XA"),
        (2, 7, "Alder", None),
    ]
    assert collect_sorted_tuples(fact_df, "reading_key", "city_id", "temp_celsius") == [
        (1, 7, 18.0),
        (2, 3, 30.0),
        (3, 7, 21.0),
    ]
    assert collect_sorted_tuples(
        metrics_df, "city_name", "total_readings", "avg_temp_c"
    ) == [("Alder", 2, 19.5), ("Birch", 1, 30.0)]


def test_surrogate_keys_are_chronological_beyond_four_digit_years(
    spark, lake, tmp_path
):
    extreme_timestamp = timestamp_seconds((col("city_id") - 2) * 400_000_000_000)
    source_df = readings(spark, map(reading, (1, 2, 3))).withColumn(
        "reading_timestamp", extreme_timestamp
    )
    source_df.write.parquet(str(tmp_path / "source"))
    load(lake, str(tmp_path / "source"))
    assert collect_sorted_tuples(
        lake.warehouse.open().fact, "reading_key", "city_id"
    ) == [(1, 1), (2, 2), (3, 3)]


def test_catalog_is_refreshed_after_each_load(spark, loaded):
    for hours in (-1, -2):
        loaded.warehouse.open_in_catalog().metrics.collect()
        loaded.clean.append(readings(spark, [reading(9, hours)]))
        load(loaded)
        for catalog_df, files_df in zip(
            loaded.warehouse.open_in_catalog(), loaded.warehouse.open(), strict=True
        ):
            assert_same_rows(catalog_df, files_df)
    assert collect_sorted_tuples(
        loaded.warehouse.open().fact, "reading_key", "city_id"
    ) == [(1, 9), (2, 9), (3, 7), (4, 3), (5, 7)]


def test_load_finds_parquet_files_recursively_and_writes_report(
    spark, lake, tmp_path, caplog
):
    readings(spark, RENAMED_CITY_READINGS).write.parquet(str(tmp_path / "source"))
    readings(spark, OTHER_CITY_READINGS).write.parquet(str(tmp_path / "source/deep/er"))
    (tmp_path / "source/notes.txt").write_text("not Parquet")
    load(lake, str(tmp_path / "source"))
    report_df = lake.reports.latest("load")

    def get_report_values(section: str, field: str) -> list:
        field_df = report_df.where(f"section = '{section}' AND field = '{field}'")
        return [
            number or text
            for _, number, text in collect_sorted_tuples(
                field_df, "position", "number_value", "text_value"
            )
        ]

    assert (
        get_report_values("source", "row_count"),
        get_report_values("counts", "row_count"),
    ) == ([3], [2, 3])
    assert (
        get_report_values("joined", "city_name"),
        get_report_values("metrics", "avg_temp_c"),
    ) == (["Alder", "Alder", "Birch"], [19.5, 30])
    assert (
        get_report_values("schema", "data_type")[:2],
        get_report_values("sample", "city_id"),
    ) == (["bigint", "string"], [3, 7, 7])
    assert len(get_report_values("files", "path")) == len(
        list((tmp_path / "source").rglob("*.parquet"))
    )
    assert not caplog.messages


def test_long_report_is_stored_in_full_and_preview_logs_truncation(spark, lake, caplog):
    with caplog.at_level(logging.INFO, "obslake"):
        lake.reports.store("numbers", spark.range(45))
    assert lake.reports.latest("numbers").count() == 45
    assert f"20 of 45 rows in {lake.reports.path}/numbers/" in caplog.text


def test_get_freshness_does_not_scan_data_files(loaded):
    freshness_df = get_freshness(loaded.warehouse)
    assert collect_sorted_tuples(freshness_df) == [
        (True, "2025-03-02T02:00:00", "2025-03-31T00:00:00")
    ]
    assert "parquet" not in get_formatted_plan(freshness_df)


def test_reading_oldest_or_newest_rows_prunes_date_partitions(spark, lake):
    daily_readings = [
        reading(city_id, 24 * day, float(day)) for day in range(4) for city_id in (1, 2)
    ]
    lake.clean.append(readings(spark, daily_readings))
    load(lake)
    cities_df, fact_df, _ = lake.warehouse.open()
    expected_keys = {
        (1, False): [1, 2],
        (2, True): [7, 8],
        (3, True): [5, 6, 7, 8],
        (9, False): range(1, 9),
    }
    for (num_rows, newest), keys in expected_keys.items():
        pruned_df, _ = lake.warehouse.open_end(num_rows, newest=newest)
        assert collect_sorted_tuples(pruned_df, "reading_key") == [
            (key,) for key in keys
        ]
        assert (
            len({Path(path).parent for path in pruned_df.inputFiles()})
            == len(keys) // 2
        )

    assert_same_rows(
        chart_points(*lake.warehouse.open_end(3, newest=False), 3),
        chart_points(fact_df, cities_df, 3),
    )
    assert_same_rows(
        newest_readings(*lake.warehouse.open_end(3, newest=True), 3),
        newest_readings(fact_df, cities_df, 3),
    )


def test_missing_or_empty_source_leaves_warehouse_unchanged(spark, loaded, tmp_path):
    (tmp_path / "no files").mkdir()
    readings(spark, []).write.parquet(str(tmp_path / "no rows"))
    mtimes_before = get_file_mtimes(loaded.warehouse.path)
    for source_dir, message in [
        ("missing", "does not exist"),
        ("no files", "no Parquet file"),
        ("no rows", "no readings"),
    ]:
        with pytest.raises(EmptySourceError, match=message):
            load(loaded, str(tmp_path / source_dir))
    assert get_file_mtimes(loaded.warehouse.path) == mtimes_before


def test_inspect_source_warns_on_empty_source(spark, lake, caplog):
    inspect_source(readings(spark, RENAMED_CITY_READINGS * 4), lake.reports)
    assert lake.reports.latest("source_sample").count() == 5 and not caplog.text
    inspect_source(readings(spark, []), lake.reports)
    assert "unfit to load" in caplog.text


def test_integrity_checks_detect_duplicate_keys_and_missing_rows(loaded):
    def get_failed_checks(star):
        return collect_sorted_tuples(
            run_integrity_checks(loaded.clean.read(), star)
            .where("NOT passed")
            .drop("passed")
        )

    star = loaded.warehouse.open()
    star_with_duplicates = star._replace(
        dimension=star.dimension.union(star.dimension.where("city_id = 7"))
    )
    assert get_failed_checks(star) == []
    assert get_failed_checks(star_with_duplicates) == [
        ("dim_rows", 2, 3),
        ("duplicate_dim_keys", 0, 1),
        ("joined_rows", 3, 5),
    ]
    assert get_failed_checks(star._replace(fact=star.fact.where("city_id = 7"))) == [
        ("fact_rows", 3, 2),
        ("joined_rows", 3, 2),
    ]


def test_export_feeds_writes_json_lines_and_leaves_warehouse_unchanged(loaded):
    def read_feed(feed: str) -> list[dict]:
        paths = Path(loaded.folder(f"exports/dashboard/{feed}")).glob("*.json")
        return sorted(
            (json.loads(line) for path in paths for line in path.open()),
            key=lambda row: row["position"],
        )

    mtimes_before = get_file_mtimes(loaded.warehouse.path)
    export_feeds(loaded)
    assert [(row["country"], row["avg_temp_c"]) for row in read_feed("metrics")] == [
        (None, 19.5),
        ("XA", 30.0),
    ]
    assert [row["temp_celsius"] for row in read_feed("readings")] == [30.0, 21.0, 18.0]
    assert [row["latest_reading_ts"] for row in read_feed("status")] == [
        "2025-03-02T02:00:00"
    ]
    assert get_file_mtimes(loaded.warehouse.path) == mtimes_before


def test_export_feeds_requires_published_warehouse(lake):
    with pytest.raises(TableNotPublishedError):
        export_feeds(lake)
