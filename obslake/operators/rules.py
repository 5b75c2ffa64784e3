"""Row-level data quality rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when
from pyspark.sql.types import NumericType, StructType

CODE_SEPARATOR = ", "


@dataclass(frozen=True)
class Rule:
    """A not-null check, an inclusive range check, or both, on a single column."""

    code: str
    column: str
    required: bool = False
    low: float | None = None
    high: float | None = None

    def is_broken(self, schema: StructType) -> Column:
        """Return a boolean column that is true where the rule is violated.

        The range check applies only to numeric columns; null passes it and NaN fails it. The rule is skipped if its
        column is not in the schema.
        """
        if self.column not in schema.names:
            return lit(False)
        value = col(self.column)
        if not isinstance(schema[self.column].dataType, NumericType) or (
            self.low is None and self.high is None
        ):
            return value.isNull() if self.required else lit(False)
        low = float("-inf") if self.low is None else self.low
        high = float("inf") if self.high is None else self.high
        # Spark orders NaN above infinity, so NaN fails even without an upper bound.
        return coalesce(~value.between(low, high), lit(self.required))


def build_error_code_columns(rules: Sequence[Rule], schema: StructType) -> list[Column]:
    """Return one column per rule, holding its error code where the rule is violated and null otherwise."""
    return [when(rule.is_broken(schema), rule.code) for rule in rules]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `validation_errors` (the codes of all violated rules, in rule order) and `is_valid` (true if there are none).

    To add a custom check, subclass `Rule` and override `is_broken`.
    """
    error_codes = build_error_code_columns(rules, df.schema)
    is_valid = coalesce(*error_codes, lit(None)).isNull()
    return df.withColumns(
        {
            "validation_errors": concat_ws(CODE_SEPARATOR, *error_codes),
            "is_valid": is_valid,
        }
    )
