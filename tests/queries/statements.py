"""Map queries to their reference SQL. Any ``open_columns`` are not covered by the SQL and are not compared."""

import inspect
from collections.abc import Sequence
from typing import NamedTuple

from obslake.queries import models, stages
from obslake.queries.catalog import Query, all_queries


class SqlTestCase(NamedTuple):
    query: Query
    statement: str
    open_columns: Sequence[str] = ()


SQL_TEST_CASES = {
    name: SqlTestCase(query, statement)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {
    "transform_to_silver": SqlTestCase(
        stages.transform_to_silver, stages.CLEAN_DOCUMENT_READINGS_SQL, ["processed_at"]
    ),
    "transform_to_quarantine": SqlTestCase(
        stages.transform_to_quarantine, stages.NEW_REJECTS_SQL, ["processed_at"]
    ),
    "climate_clusters": SqlTestCase(
        models.climate_clusters, models.CITY_CLIMATES_SQL, ["cluster"]
    ),
    "impute_feels_like": SqlTestCase(
        models.impute_feels_like, models.FEELS_LIKE_CASES_SQL, ["predicted_c"]
    ),
    "forecast_temperature": SqlTestCase(
        models.forecast_temperature, models.FORECAST_CASES_SQL, ["forecast_c"]
    ),
    "classify_precipitation": SqlTestCase(
        models.classify_precipitation,
        models.PRECIPITATION_CASES_SQL,
        ["wet_probability"],
    ),
}
