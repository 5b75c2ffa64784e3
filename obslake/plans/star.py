"""The star schema: dimension and fact tables, incremental updates, and post-load integrity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from obslake.operators.joins import lookup_join
from obslake.operators.numbering import number_computed_rows, number_rows
from obslake.operators.picking import last_per_key
from obslake.operators.sequences import find_runs, with_preceding_aggregate
from obslake.plans.readings import ARRIVAL_ORDER, flatten, validate
from obslake.schemas import (
    CITY_ATTRIBUTES,
    DIMENSION_SCHEMA,
    FACT_SCHEMA,
    NATURAL_KEY,
    READING_SCHEMA,
)
from obslake.sources.scratch import materialize
from obslake.sources.warehouse import DIMENSION_TABLE, FACT_TABLE, StarSchema

_FACT_ORDER = ["reading_timestamp", "city_id"]


def get_latest_per_city(
    readings: DataFrame, attributes: Sequence[str] = CITY_ATTRIBUTES
) -> DataFrame:
    """Return the attributes of each city's latest reading, including nulls, with its timestamp as `as_of`."""
    return last_per_key(
        readings,
        ["city_id"],
        ["reading_timestamp"],
        attributes,
        as_of=F.max("reading_timestamp"),
    )


def with_city_keys(cities: DataFrame) -> DataFrame:
    return number_computed_rows(cities, ["city_id"], "city_key")


def dimension(readings: DataFrame) -> DataFrame:
    """Build the city dimension: one row per city, with the surrogate `city_key` assigned in city_id order."""
    return with_city_keys(get_latest_per_city(readings)).select(*DIMENSION_SCHEMA.names)


def fact(readings: DataFrame, row_count: int | None = None) -> DataFrame:
    """Build the fact table: one row per reading, with the surrogate `reading_key` ordered by timestamp, then city.

    Keys are dense and reassigned on every load, so a late reading shifts them. They are not stable across loads.
    """
    return number_rows(
        readings.select(*FACT_SCHEMA.names[1:]), _FACT_ORDER, "reading_key", row_count
    )


def join_city_dimension(
    readings: DataFrame, cities: DataFrame, *columns: str
) -> DataFrame:
    """Join readings to the city dimension, replacing `columns` with the dimension's values."""
    return lookup_join(
        readings.drop(*columns),
        cities.select("city_id", *columns),
        ["city_id"],
        ["reading_timestamp"],
    )


def upsert_dimension(cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert clean readings into a dimension that has `as_of`, recording each city's change type in `change`.

    Only a strictly newer reading overwrites a city's attributes, so late readings and replayed batches are no-ops.
    """
    state = struct(struct(*CITY_ATTRIBUTES).alias("attributes"), "as_of")
    joined = cities.select("city_id", state.alias("old")).join(
        get_latest_per_city(readings).select("city_id", state.alias("new")),
        "city_id",
        "full",
    )
    is_new = col("old").isNull()
    current = when(
        is_new | (col("new.as_of") > col("old.as_of")), col("new")
    ).otherwise(col("old"))
    is_unchanged = col("current.attributes") == col("old.attributes")
    change_type = (
        when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    merged = joined.withColumn("current", current)
    return with_city_keys(
        merged.select(
            "city_id",
            "current.attributes.*",
            "current.as_of",
            change_type.alias("change"),
        )
    )


def get_latest_revisions(observations: DataFrame) -> DataFrame:
    """Return the last valid record to arrive for each natural key, with its fetch_id."""
    valid_readings = validate(flatten(observations)).where("is_valid")
    return last_per_key(
        valid_readings, NATURAL_KEY, ARRIVAL_ORDER, [*READING_SCHEMA.names, "fetch_id"]
    )


def diff_revisions(revisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return revisions that differ from the stored history, marked 'insert' or 'update', with the old temperature."""
    reading = struct(*READING_SCHEMA.names)
    old_reading = col("old")
    return (
        revisions.join(
            stored.select(*NATURAL_KEY, reading.alias("old")), NATURAL_KEY, "left"
        )
        .where(~old_reading.eqNullSafe(reading))
        .select(
            *READING_SCHEMA.names,
            "fetch_id",
            when(old_reading.isNull(), "insert").otherwise("update").alias("action"),
            col("old.temp_celsius").alias("old_temp_celsius"),
        )
    )


def build_key_mapping(stored: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Map each reading's pre-merge reading_key (null for new readings) to its post-merge reading_key."""
    stored_keys = stored.select(*NATURAL_KEY, lit(True).alias("is_stored"))
    merged = stored_keys.join(new_readings.select(*NATURAL_KEY), NATURAL_KEY, "full")
    numbered = number_computed_rows(
        merged, _FACT_ORDER, "new_reading_key", old_reading_key=col("is_stored")
    )
    return numbered.select(*NATURAL_KEY, "old_reading_key", "new_reading_key")


def build_scd2_history(readings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 city history: one numbered version and validity period per run of unchanged attributes."""
    runs = materialize(
        find_runs(readings, "city_id", "reading_timestamp", CITY_ATTRIBUTES)
    )
    numbered_runs = with_preceding_aggregate(
        runs, "city_id", ["first_ts"], F.sum, lit(1), "earlier"
    )
    return numbered_runs.selectExpr(
        "city_id",
        "coalesce(earlier, 0) + 1 AS version",
        *CITY_ATTRIBUTES,
        "first_ts AS valid_from",
        "following.first_ts AS valid_to",
        "length AS readings",
    )


def count_table_rows(star: StarSchema) -> DataFrame:
    """Return (table_name, row_count) for the dimension and fact tables."""
    dimension_count, fact_count = (
        table.select(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in ((DIMENSION_TABLE, star.dimension), (FACT_TABLE, star.fact))
    )
    return dimension_count.unionByName(fact_count)


def run_integrity_checks(source: DataFrame, star: StarSchema) -> DataFrame:
    """Reconcile warehouse counts against the source. Failed checks are reported as rows rather than raised.

    All row counts are derived from per-city counts. The star join's row count is the sum of each city's fact count
    times its dimension count, so it can be checked without running the join.
    """
    source_ids, dimension_ids, fact_ids = (
        table.select("city_id", lit(index).alias("table"))
        for index, table in enumerate((source, star.dimension, star.fact))
    )
    counts_by_city = (
        source_ids.union(dimension_ids)
        .union(fact_ids)
        .groupBy("city_id")
        .agg(
            *(
                count_if(col("table") == index).alias(name)
                for index, name in enumerate(("source", "dim", "fact"))
            )
        )
    )
    reading_count = F.sum("source")
    city_count = count_if(col("source") > 0)
    metrics_totals = star.metrics.agg(
        struct(F.sum("total_readings").alias("readings"), F.count("*").alias("rows"))
    ).scalar()
    checks = {
        "dim_rows": (city_count, F.sum("dim")),
        "duplicate_dim_keys": (lit(0), count_if(col("dim") > 1)),
        "fact_rows": (reading_count, F.sum("fact")),
        "joined_rows": (
            reading_count,
            F.sum(when(col("city_id").isNotNull(), col("fact") * col("dim"))),
        ),
        "metrics_readings": (reading_count, metrics_totals["readings"]),
        "metrics_rows": (city_count, metrics_totals["rows"]),
    }
    rows = [
        struct(lit(name), *(coalesce(count, lit(0)) for count in counts))
        for name, counts in checks.items()
    ]
    checks_array = array(*rows).cast(
        "array<struct<check_name: string, expected: bigint, actual: bigint>>"
    )
    results = counts_by_city.agg(checks_array.alias("checks")).select(inline("checks"))
    return results.withColumn("passed", col("actual") == col("expected"))
