"""Helpers for comparing Spark results against DuckDB or other Spark results, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from obslake.sources.datasets import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so that rounding errors do not reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match within floating-point tolerance. Null and NaN are distinct."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches = matches & np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
        else:
            matches = (
                matches & pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            not mismatches.size
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"
