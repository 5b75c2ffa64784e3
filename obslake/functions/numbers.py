"""Small numeric helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, when


def is_finite(column_name: str) -> Column:
    """Return whether the value is finite: false for NaN and infinity, null for null."""
    return col(column_name).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(column_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return when(is_finite(column_name), col(column_name).cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bit_mask(position: Column) -> Column:
    """Return an integer with only the given bit set, so that sets of hours can be aggregated with `bit_or`."""
    return call_function("shiftleft", lit(1), position)
