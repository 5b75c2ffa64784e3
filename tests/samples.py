"""Builders for small test inputs. All cities, readings and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obslake.sources.datasets import SCHEMAS
from obslake.sources.provider import RecordedProvider

DAY_ONE = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(hours: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from `DAY_ONE`."""
    return DAY_ONE + timedelta(hours=hours, **offset)


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict | Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named dataset table."""
    return make_df(spark, rows, SCHEMAS[name])


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in collect_dicts(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def payload(
    city_id: int | None = 1, hours: float = 0, temp: float | None = 10.0, **fields
) -> dict:
    """Build a valid payload timestamped `hours` after `DAY_ONE`. `fields` override top-level fields."""
    return {
        "id": city_id,
        "name": f"Town {city_id}",
        "dt": int(at(hours).timestamp()),
        "coord": {"lon": 20.0, "lat": 40.0},
        "sys": {"country": "XA"},
        "main": {"temp": temp, "feels_like": 9.0, "pressure": 1000, "humidity": 50},
        "wind": {"speed": 2.5, "deg": 90},
        "weather": [{"main": "Fair", "description": "fair"}],
    } | fields


def observations(
    spark: SparkSession, payloads: Iterable[dict], first_id: int = 0
) -> DataFrame:
    """Create raw observations from payloads, with fetch times one minute apart in input order."""
    rows = [
        {
            "fetch_id": fetch_id,
            "location_name": "Town",
            "fetched_at": at(minutes=fetch_id),
        }
        | payload_fields
        for fetch_id, payload_fields in enumerate(payloads, first_id)
    ]
    return table(spark, "raw_observations", rows)


def documents(
    spark: SparkSession, bodies: Iterable[dict | list | str], first_id: int = 0
) -> DataFrame:
    """Create raw documents from payloads or raw text, with fetch times one minute apart in input order."""
    rows = [
        (
            doc_id,
            "Town",
            at(minutes=doc_id),
            body if isinstance(body, str) else json.dumps(body, indent=2),
        )
        for doc_id, body in enumerate(bodies, first_id)
    ]
    return table(spark, "raw_documents", rows)


def reading(
    city_id: int | None = 1, hours: float = 0, temp: float | None = 10.0, **columns
) -> dict:
    """Build the cleaned row corresponding to `payload(city_id, hours, temp)`."""
    return {
        "city_id": city_id,
        "city_name": f"Town {city_id}",
        "country": "XA",
        "latitude": 40.0,
        "longitude": 20.0,
        "reading_timestamp": at(hours),
        "temp_celsius": temp,
        "feels_like_celsius": 9.0,
        "humidity_pct": 50,
        "pressure_hpa": 1000,
        "wind_speed_m_s": 2.5,
        "weather_condition": "Fair",
        "weather_description": "fair",
        "processed_at": at(days=30),
    } | columns


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, "stored_readings", rows)


def searches(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Create one search request per dict of column overrides. The default response is `payload()`."""
    defaults = {
        "requested_at": at(),
        "query_text": "town",
        "key_state": "set",
        "http_status": 200,
        "body": json.dumps(payload()),
    }
    rows = [
        defaults | {"request_id": request_id} | override
        for request_id, override in enumerate(overrides)
    ]
    return table(spark, "search_requests", rows)


def make_polling_inputs(
    spark: SparkSession, results_by_run: Mapping[int, Sequence[dict | int] | None]
) -> tuple[DataFrame, DataFrame, RecordedProvider]:
    """Build runs, locations and a provider from each run's per-location results (a payload or HTTP error status).

    Run n starts n hours after `DAY_ONE`. A run whose results are None has no API key.
    """
    runs = [
        (run_id, at(run_id), None if results is None else "set")
        for run_id, results in results_by_run.items()
    ]
    responses = [
        (
            run_id,
            location,
            1,
            at(run_id),
            *(
                (result, 5, "")
                if isinstance(result, int)
                else (200, 5, json.dumps(result))
            ),
        )
        for run_id, results in results_by_run.items()
        for location, result in enumerate(results or [])
    ]
    locations = {(location, f" Town {location} ") for _, location, *_ in responses}
    provider = RecordedProvider(table(spark, "provider_responses", responses))
    return (
        table(spark, "extraction_runs", runs),
        table(spark, "tracked_locations", locations),
        provider,
    )
