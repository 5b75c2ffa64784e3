"""UTC calendar arithmetic on timestamps.

All calculations use epoch values, so results do not depend on the session time zone and no timestamps
are lost at daylight saving transitions.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

HOUR, DAY = 3_600, 86_400
HOURS_PER_DAY = DAY // HOUR
MICROS = 1_000_000

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def now() -> datetime:
    return datetime.now(timezone.utc)


def dates_between(start_epoch: int, end_epoch: int) -> set[str]:
    """Return the UTC dates (YYYY-MM-DD) covered by an inclusive range of epoch seconds."""
    first_day = max(start_epoch, _EPOCH_SECONDS_RANGE[0]) // DAY
    last_day = min(end_epoch, _EPOCH_SECONDS_RANGE[1]) // DAY
    return {
        (date(1970, 1, 1) + timedelta(days=day)).isoformat()
        for day in range(first_day, last_day + 1)
    }


def with_adjacent_dates(dates: Iterable[str]) -> set[str]:
    """Return the given dates (YYYY-MM-DD) plus the day before and after each."""
    day_starts = [
        (date.fromisoformat(iso_date) - date(1970, 1, 1)).days * DAY
        for iso_date in dates
    ]
    return {
        iso_date
        for start in day_starts
        for iso_date in dates_between(start - DAY, start + DAY)
    }


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside years 1 to 9999 (e.g. epochs sent in milliseconds)."""
    return timestamp_seconds(when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def micros_of_day(timestamp: Column | str) -> Column:
    return pmod(unix_micros(timestamp), lit(DAY * MICROS))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded down. Exact over any span, unlike floating-point division."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def is_within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Return whether `end` is at most `seconds` after `start`."""
    return micros_between(start, end) <= seconds * MICROS


def format_iso_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS in UTC."""
    timestamp_ntz = expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL '1' SECOND"
    ) * unix_seconds(timestamp)
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))


def format_iso_timestamp(timestamp: Column | str, offset: str = "") -> Column:
    """Format a timestamp as ISO 8601 in UTC, including six-digit microseconds only when they are non-zero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS))
    fraction = when(micros == 0, "").otherwise(format_string(".%06d", micros))
    return concat(format_iso_seconds(timestamp), fraction, lit(offset))
