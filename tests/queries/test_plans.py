"""Query invariants at any scale: scans are pruned, and queries work with broadcasts disabled or on empty input."""

import re
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from obslake.plans.dashboard import newest_readings
from obslake.queries import models, sketches
from obslake.queries.catalog import all_queries
from obslake.queries.warehouse import load_readings_and_cities
from tests.comparison import assert_same_rows, run_sql
from tests.inspection import get_formatted_plan
from tests.queries.statements import SQL_TEST_CASES

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("city_metrics", ["weather_description", "latitude", "pressure_hpa"]),
        ("reading_gaps", ["temp_celsius", "country"]),
        ("quality_audit", ["weather", "location_name", "feels_like"]),
        ("polling_efficiency", ["main", "coord"]),
        ("provider_health", ["body"]),
        ("approx_top_searches", ["body"]),
    ],
)
def test_scans_prune_unused_columns(spark, odd_data, name, unread):
    with mock.patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=DataFrame.checkpoint
    ) as checkpoint:
        result_df = QUERIES[name](spark, odd_data)
    plans = [
        get_formatted_plan(result_df),
        *(get_formatted_plan(call.args[0]) for call in checkpoint.call_args_list),
    ]
    read_schemas = " ".join(re.findall("ReadSchema: .*", "\n".join(plans)))
    assert (
        read_schemas and [column for column in unread if column in read_schemas] == []
    )


def test_city_filter_is_pushed_down(spark, odd_data):
    assert "EqualTo(city_id,5)" in get_formatted_plan(
        newest_readings(*load_readings_and_cities(spark, odd_data), city_id=5)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "join_fact_dim",
        "recent_readings",
        "live_city_search",
        "nearest_stored_city",
        "precipitation_areas",
    ],
)
def test_results_match_sql_with_broadcasts_disabled(spark, odd_data, name):
    assert_same_rows(
        QUERIES[name](spark, odd_data),
        run_sql(SQL_TEST_CASES[name].statement, odd_data),
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_TEST_CASES.keys()))
def test_models_and_sketches_return_no_rows_for_empty_input(spark, empty_data, name):
    assert QUERIES[name].__module__ in (models.__name__, sketches.__name__)
    assert QUERIES[name](spark, empty_data).collect() == []
