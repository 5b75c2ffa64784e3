"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.inspection import get_formatted_plan
from tests.queries.statements import SQL_TEST_CASES


@pytest.fixture(scope="module")
def folders(request, odd_data, empty_data) -> dict[str, str]:
    optional_dirs = (
        {"typical": f"{request.getfixturevalue('data_root')}/sf0.001"}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return {"odd": odd_data, "empty": empty_data} | optional_dirs


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a (plan, rows) future per selected test. Planning dominates small queries, so they run concurrently."""

    def run_query(name: str, data: str) -> tuple[str, pa.Table]:
        df = SQL_TEST_CASES[name].query(spark, folders[data])
        return get_formatted_plan(df), df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in cases
        if case["data"] in folders
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_TEST_CASES)
@pytest.mark.parametrize("data", ["odd", "typical", "empty"])
def test_query_matches_reference_sql_and_uses_only_equi_joins(
    results, folders, name, data
):
    if data not in folders:
        pytest.skip("TEST_DATA_DIR is not set")
    plan, actual = results[name, data].result()
    _, statement, excluded_columns = SQL_TEST_CASES[name]
    assert_same_rows(
        actual.drop_columns(list(excluded_columns)), run_sql(statement, folders[data])
    )
    assert not any(actual[column].null_count for column in excluded_columns)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
