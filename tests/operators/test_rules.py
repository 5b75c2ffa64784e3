import math

import pytest

from obslake.operators.rules import Rule, apply_rules
from tests.samples import collect_dicts, make_df

NUMBERS = [None, -math.inf, -0.5, 0.0, 10.0, 10.5, math.inf, math.nan]


@pytest.mark.parametrize(
    ("rule", "passing"),
    [
        (Rule("BAD", "value", low=0, high=10), [None, 0.0, 10.0]),
        (Rule("BAD", "value", required=True, low=0, high=10), [0.0, 10.0]),
        (Rule("BAD", "value", low=10), [None, 10.0, 10.5, math.inf]),
        (Rule("BAD", "value", high=0), [None, -math.inf, -0.5, 0.0]),
        (Rule("BAD", "value", required=True), NUMBERS[1:]),
        (Rule("BAD", "absent", required=True, low=0), NUMBERS),
    ],
)
def test_validates_numeric_values(spark, rule, passing):
    validated = collect_dicts(
        apply_rules(
            make_df(spark, [(number,) for number in NUMBERS], "value double"), [rule]
        )
    )
    assert [row["value"] for row in validated if row["is_valid"]] == pytest.approx(
        passing, nan_ok=True
    )


def test_strings_skip_range_checks_and_empty_string_satisfies_required(spark):
    text_df = make_df(spark, [("",), ("99",), (None,)], "text string")
    validated = collect_dicts(
        apply_rules(text_df, [Rule("BAD", "text", required=True, high=1)])
    )
    assert [row["is_valid"] for row in validated] == [True, True, False]


def test_all_violations_are_listed_in_rule_order(spark):
    rules = [
        Rule("Z", "b", required=True),
        Rule("M", "a", low=0),
        Rule("A", "a", high=5),
    ]
    validated = collect_dicts(
        apply_rules(make_df(spark, [(9, None), (1, 1)], "a int, b int"), rules)
    )
    assert [row["validation_errors"] for row in validated] == ["Z, A", ""]


def test_all_rows_are_valid_without_rules(spark):
    assert collect_dicts(apply_rules(spark.range(1), [])) == [
        {"id": 0, "validation_errors": "", "is_valid": True}
    ]
