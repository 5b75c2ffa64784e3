"""String helpers for user-entered location names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    replace,
    substring,
    translate,
)

from obslake.functions.instants import format_iso_seconds

# Code points with the Unicode White_Space property. By default, Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return coalesce(strip(text) == "", lit(True))


def object_key(location_name: Column | str, fetched_at: Column | str) -> Column:
    """Build the object key for the one-file-per-payload layout: YYYY/MM/DD/<slug>_<YYYYMMDD_HHMMSS>.json, in UTC."""
    iso_timestamp = format_iso_seconds(fetched_at)
    date_prefix = translate(substring(iso_timestamp, 1, 11), "-T", "//")
    slug = replace(lower(location_name), lit(" "), lit("_"))
    return concat(
        date_prefix, slug, lit("_"), translate(iso_timestamp, "T-:", "_"), lit(".json")
    )
