import sys
from datetime import date, datetime, timezone

from pyspark.sql.functions import col, lit, struct, unix_seconds

from obslake.functions import instants, text
from tests.samples import at, make_df


def evaluate_expression(spark, expression, data_type: str, inputs: list) -> list:
    """Evaluate the expression on a `value` column containing the inputs and return the results."""
    return (
        make_df(spark, [(value,) for value in inputs], f"value {data_type}")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_from_epoch_returns_null_when_out_of_range(spark):
    min_epoch = -62_135_596_800
    max_epoch = 253_402_300_799
    epochs = [
        None,
        min_epoch - 1,
        min_epoch,
        0,
        max_epoch,
        max_epoch + 1,
        1_761_438_600_000,
        2**63 - 1,
    ]
    round_trip = unix_seconds(instants.from_epoch(col("value")))
    assert evaluate_expression(spark, round_trip, "bigint", epochs) == [
        None,
        None,
        min_epoch,
        0,
        max_epoch,
        None,
        None,
        None,
    ]


def test_timestamps_stay_distinct_during_dst_overlap(spark):
    dst_overlap_epochs = [1_762_056_000, 1_762_059_600]
    formatted = evaluate_expression(
        spark,
        instants.format_iso_timestamp(instants.from_epoch(col("value"))),
        "bigint",
        dst_overlap_epochs,
    )
    assert formatted == ["2025-11-02T04:00:00", "2025-11-02T05:00:00"]


def test_date_parts_and_iso_format_match_python(spark):
    timestamps = [
        at(),
        at(microseconds=-1),
        at(2, microseconds=120),
        datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
    ]
    timestamps += [
        datetime(1, 1, 1, tzinfo=timezone.utc),
        datetime(9999, 12, 31, 23, tzinfo=timezone.utc),
    ]
    parts = struct(
        instants.utc_date("value"),
        instants.hour_of_day("value"),
        instants.format_iso_timestamp("value", "+00:00"),
    )
    actual = [
        tuple(row.values())
        for row in evaluate_expression(spark, parts, "timestamp", timestamps)
    ]
    assert actual == [(ts.date(), ts.hour, ts.isoformat()) for ts in timestamps]


def test_seconds_between_rounds_down(spark):
    timestamps = [
        at(microseconds=-1),
        at(),
        at(seconds=1.999),
        at(days=200_000, microseconds=-1),
    ]
    seconds = evaluate_expression(
        spark, instants.seconds_between(lit(at()), "value"), "timestamp", timestamps
    )
    assert seconds == [-1, 0, 1, 200_000 * 86_400 - 1]


def test_dates_between_is_inclusive_and_clamped_to_valid_range():
    assert instants.dates_between(-1, 86_400) == {
        "1969-12-31",
        "1970-01-01",
        "1970-01-02",
    }
    assert instants.dates_between(253_402_300_000, 253_402_400_000) == {
        date.max.isoformat()
    }


def test_strips_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    )
    names = [f"{whitespace}New  Town{whitespace}", "\u200bTown", whitespace, None]
    assert evaluate_expression(spark, text.strip("value"), "string", names) == [
        "New  Town",
        "\u200bTown",
        "",
        None,
    ]
    assert evaluate_expression(spark, text.is_blank("value"), "string", names) == [
        False,
        False,
        True,
        True,
    ]


def test_object_key_only_lowercases_name_and_replaces_spaces(spark):
    key = text.object_key("value", lit(at(seconds=-0.5)))
    assert evaluate_expression(spark, key, "string", ["St. Żuraw-T"]) == [
        "2025/02/28/st._żuraw-t_20250228_235959.json"
    ]
