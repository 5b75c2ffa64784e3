import math

import pytest

from obslake.errors import RowCountMismatchError
from obslake.jobs import housekeeping
from obslake.operators.rules import Rule
from tests.inspection import get_file_mtimes
from tests.samples import (
    at,
    documents,
    reading,
    readings,
    table,
    collect_sorted_tuples,
    values,
)
from tests.stops import run_with_simulated_crashes


def rejects(spark, rows):
    return table(
        spark,
        "stored_rejects",
        [row | {"validation_errors": "TEMP_OUT_OF_BOUNDS"} for row in rows],
    )


def test_document_compaction_is_restartable(spark, lake):
    cross_midnight_df = documents(spark, ["same"] * 6, first_id=-3)
    run_with_simulated_crashes(
        lambda: housekeeping.compact_documents(lake, cross_midnight_df), lake.root
    )
    assert housekeeping.compact_documents(lake, cross_midnight_df) == 6
    assert values(lake.raw.read(), "document_id") == list(range(-3, 3))


def test_document_compaction_detects_duplicates(spark, lake):
    document_df = documents(spark, ["{}"])
    lake.raw.append(document_df.union(document_df))
    with pytest.raises(RowCountMismatchError):
        housekeeping.compact_documents(lake, document_df)


def test_quarantine_compaction_preserves_counts_across_crashes_and_appends(spark, lake):
    duplicate_rows = [
        reading(None, temp=math.nan, processed_at=at(hours)) for hours in (1, 2, 2)
    ]
    lake.quarantine.append(
        rejects(spark, [*duplicate_rows, reading(5, 30, 99.0, processed_at=at(1))])
    )
    run_with_simulated_crashes(lambda: housekeeping.compact_quarantine(lake), lake.root)
    lake.quarantine.append(
        rejects(spark, [duplicate_rows[0] | {"processed_at": at(3)}])
    )
    housekeeping.compact_quarantine(lake)

    compacted_df = housekeeping.compacted_quarantine(lake).read()
    append_counts = collect_sorted_tuples(
        compacted_df, "city_id", "processed_at", "last_processed_at", "times_appended"
    )
    assert append_counts == [(None, at(1), at(3), 4), (5, at(1), at(1), 1)]


def test_quarantine_release_keeps_natural_key_unique(spark, lake):
    relaxed_rules = [Rule("TOO_WARM", "temp_celsius", high=65)]
    city_temps = [
        (None, 61.0),
        (1, 61.0),
        (2, 61.0),
        (2, 61.0),
        (2, 70.0),
        (3, 61.0),
        (3, 62.0),
    ]
    lake.clean.append(readings(spark, [reading(1)]))
    lake.quarantine.append(
        rejects(spark, [reading(city_id, temp=temp) for city_id, temp in city_temps])
    )
    mtimes_before = get_file_mtimes(lake.quarantine.path)

    outcomes = collect_sorted_tuples(
        housekeeping.release_from_quarantine(lake, relaxed_rules),
        "city_id",
        "temp_celsius",
        "outcome",
    )
    assert [outcome for *_, outcome in outcomes] == [
        "rejected",
        "known",
        "released",
        "rejected",
        *["conflict"] * 2,
    ]
    housekeeping.release_from_quarantine(lake, relaxed_rules)
    assert collect_sorted_tuples(lake.clean.read(), "city_id", "temp_celsius") == [
        (1, 10.0),
        (2, 61.0),
    ]
    assert get_file_mtimes(lake.quarantine.path) == mtimes_before


def test_retention_counts_each_reading_exactly_once(spark, lake):
    def collect_history():
        return collect_sorted_tuples(
            housekeeping.temperature_history(lake),
            "period_start",
            "tier",
            "readings",
            "avg_temp_c",
        )

    expired_rows = [
        reading(1, 0, 1.0),
        reading(1, 1, 3.0),
        reading(1, 2, None),
        reading(1, 47.9, 9.0),
    ]
    retained_rows = [reading(1, 48), reading(1, 8 * 24)]
    lake.clean.append(readings(spark, expired_rows + retained_rows))
    mtimes_before = get_file_mtimes(lake.clean.path)
    run_with_simulated_crashes(lambda: housekeeping.apply_retention(lake), lake.root)
    assert get_file_mtimes(lake.clean.path).items() < mtimes_before.items()
    later_periods = [
        (at(24), "daily", 1, 9.0),
        (at(48), "detail", 1, 10.0),
        (at(8 * 24), "detail", 1, 10.0),
    ]
    assert collect_history() == [(at(0), "daily", 3, 2.0), *later_periods]
    assert collect_sorted_tuples(lake.clean.read()) == collect_sorted_tuples(
        readings(spark, retained_rows)
    )

    replayed_row = expired_rows[0]
    late_row = reading(1, 3, 8.0)
    lake.clean.append(readings(spark, [replayed_row, late_row]))
    housekeeping.apply_retention(lake)
    assert collect_history() == [(at(0), "daily", 4, 4.0), *later_periods]


def test_retention_requires_at_least_one_day(lake):
    with pytest.raises(ValueError):
        housekeeping.apply_retention(lake, days=0)
