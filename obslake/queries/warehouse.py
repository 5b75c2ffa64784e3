"""Star schema queries over the stored readings, plus pre-load and post-load reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obslake.jobs.load import inspect_source
from obslake.plans import star
from obslake.plans.dashboard import get_freshness
from obslake.plans.load_report import sample_star_join
from obslake.plans.readings import get_clean_arrivals
from obslake.queries import sql
from obslake.queries.stages import load_stored_readings
from obslake.schemas import CITY_ATTRIBUTES, CLEAN_SCHEMA, METRICS_SCHEMA
from obslake.sources.datasets import read_table
from obslake.sources.lake import Lake


def load_readings_and_cities(
    spark: SparkSession, data_dir: str, *attributes: str
) -> tuple[DataFrame, DataFrame]:
    """Return the stored readings and each city's latest `attributes`, as a star schema without surrogate keys."""
    readings = read_table(spark, data_dir, "stored_readings")
    return readings, star.get_latest_per_city(
        readings, attributes or ("city_name", "country")
    )


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored reading for each city, with all columns."""
    return star.get_latest_per_city(
        read_table(spark, data_dir, "stored_readings"), CLEAN_SCHEMA.names
    ).drop("as_of")


LATEST_PER_CITY_SQL = f"FROM {sql.CITIES}"


def dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension from each city's latest attributes, with consecutive surrogate keys."""
    return star.dimension(read_table(spark, data_dir, "stored_readings"))


DIM_CITIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY city_id) AS city_key, city_id, city_name, country, latitude, longitude
    FROM {sql.CITIES}"""


def fact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the readings fact table, with consecutive surrogate keys in time order and no city attributes."""
    return star.fact(read_table(spark, data_dir, "stored_readings"))


FACT_READINGS_SQL = """
    SELECT row_number() OVER (ORDER BY reading_timestamp, city_id) AS reading_key,
           * EXCLUDE (city_name, country, latitude, longitude)
    FROM stored_readings"""


def join_fact_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored reading to its city's latest attributes."""
    readings, cities = load_readings_and_cities(spark, data_dir, *CITY_ATTRIBUTES)
    return star.join_city_dimension(readings, cities, *CITY_ATTRIBUTES).select(
        *CLEAN_SCHEMA.names
    )


JOIN_FACT_DIM_SQL = (
    f"SELECT {sql.READING_COLUMNS}, processed_at FROM {sql.READINGS_WITH_CITY}"
)


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stored readings: data type and exact row, null and distinct counts."""
    return inspect_source(
        read_table(spark, data_dir, "stored_readings"), Lake.temporary(spark).reports
    )


PROFILE_SOURCE_SQL = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count(*) AS row_count, count(*) - count({field.name}) AS null_count,
               count(DISTINCT {field.name}) AS distinct_count
        FROM stored_readings"""
    for position, field in enumerate(CLEAN_SCHEMA, start=1)
)


def star_join_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest readings with their city's current name, as shown in the load report."""
    return sample_star_join(*load_readings_and_cities(spark, data_dir))


STAR_JOIN_SAMPLE_SQL = f"""
    SELECT (row_number() OVER (ORDER BY reading_timestamp, city_name NULLS LAST, city_id))::INT AS position,
           reading_timestamp, city_name, country, temp_celsius, weather_condition
    FROM {sql.READINGS_WITH_CITY} QUALIFY position <= 10"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the published dimension and fact tables."""
    return star.count_table_rows(
        load_stored_readings(Lake.temporary(spark), data_dir).warehouse.open(
            missing_ok=True
        )
    )


TABLE_ROW_COUNTS_SQL = """
    SELECT 'dim_cities' AS table_name, count(DISTINCT city_id) AS row_count FROM stored_readings
    UNION ALL SELECT 'fact_weather_readings', count(*) FROM stored_readings"""


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored load report, one row per field, excluding the file list and the nondeterministic sample."""
    report = load_stored_readings(Lake.temporary(spark), data_dir).reports.latest(
        "load"
    )
    return report.where("section NOT IN ('files', 'sample')")


def _section_sql(
    section: str,
    source_sql: str,
    texts: Sequence[str] = (),
    numbers: Sequence[str] = (),
) -> str:
    cells = [f"('{field}', NULL, {field})" for field in texts] + [
        f"('{field}', {field}, NULL)" for field in numbers
    ]
    structs = (
        f"{cell}::STRUCT(field VARCHAR, number_value DOUBLE, text_value VARCHAR)"
        for cell in cells
    )
    return f"""SELECT '{section}' AS section, position::BIGINT AS position, unnest([{", ".join(structs)}], recursive := true)
        FROM ({source_sql})"""


_SOURCE_ROW_COUNT = "SELECT 1 AS position, count(*) AS row_count FROM stored_readings"
_RANKED_METRICS = f"""
    SELECT row_number() OVER (ORDER BY city_name NULLS LAST, country NULLS LAST) AS position, city_name, country,
           {sql.METRICS}
    FROM {sql.READINGS_WITH_CITY} GROUP BY city_name, country"""
_JOINED_SAMPLE = f"SELECT * REPLACE ({sql.format_iso_timestamp('reading_timestamp')} AS reading_timestamp) FROM ({STAR_JOIN_SAMPLE_SQL})"
_RANKED_TABLE_COUNTS = f"SELECT *, rank() OVER (ORDER BY table_name) AS position FROM ({TABLE_ROW_COUNTS_SQL}) WHERE row_count > 0"
LOAD_REPORT_SQL = f"""
    {_section_sql("source", _SOURCE_ROW_COUNT, numbers=["row_count"])}
    UNION ALL {_section_sql("schema", PROFILE_SOURCE_SQL, ["column_name", "data_type"])}
    UNION ALL {_section_sql("metrics", _RANKED_METRICS, ["city_name", "country"], METRICS_SCHEMA.names)}
    UNION ALL {_section_sql("joined", _JOINED_SAMPLE, ["reading_timestamp", "city_name", "country", "weather_condition"])}
    UNION ALL {_section_sql("joined", _JOINED_SAMPLE, numbers=["temp_celsius"])}
    UNION ALL {_section_sql("counts", _RANKED_TABLE_COUNTS, ["table_name"], ["row_count"])}"""


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored readings and run six integrity checks on the catalog's tables and view."""
    warehouse = load_stored_readings(Lake.temporary(spark), data_dir).warehouse
    published = (
        warehouse.open_in_catalog()
        if warehouse.exists()
        else warehouse.open(missing_ok=True)
    )
    return star.run_integrity_checks(
        read_table(spark, data_dir, "stored_readings"), published
    )


WAREHOUSE_INTEGRITY_SQL = f"""
    WITH sizes AS (SELECT count(*) AS readings, count(DISTINCT city_id) AS cities,
                          count(DISTINCT (city_name, country)) AS names FROM {sql.READINGS_WITH_CITY})
    SELECT *, expected = actual AS passed
    FROM (SELECT unnest(['dim_rows', 'duplicate_dim_keys', 'fact_rows', 'joined_rows', 'metrics_readings',
                         'metrics_rows']) AS check_name,
                 unnest([cities, 0, readings, readings, readings, cities]) AS expected,
                 unnest([cities, 0, readings, readings, readings, names]) AS actual
          FROM sizes)"""


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse existence and freshness 'before' and 'after' loading the stored readings."""
    lake = Lake.temporary(spark)
    status_before = get_freshness(lake.warehouse).select(
        lit("before").alias("moment"), "*"
    )
    load_stored_readings(lake, data_dir)
    return status_before.union(get_freshness(lake.warehouse).select(lit("after"), "*"))


WAREHOUSE_STATUS_SQL = f"""
    SELECT 'after' AS moment, count(*) > 0 AS warehouse_exists,
           {sql.format_iso_timestamp("max(reading_timestamp)")} AS latest_reading_ts,
           {sql.format_iso_timestamp("max(processed_at)")} AS latest_processed_at
    FROM stored_readings
    UNION ALL SELECT 'before', false, NULL, NULL"""


def rekey_fact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old to new reading_key values after adding the observations, for consumers that still hold old keys."""
    new_readings = get_clean_arrivals(read_table(spark, data_dir, "raw_observations"))
    return star.build_key_mapping(
        read_table(spark, data_dir, "stored_readings"), new_readings
    )


REKEY_FACT_READINGS_SQL = f"""
    SELECT city_id, reading_timestamp,
           if(origin = 'stored', row_number() OVER (PARTITION BY origin ORDER BY reading_timestamp, city_id), NULL)
               AS old_reading_key,
           row_number() OVER (ORDER BY reading_timestamp, city_id) AS new_reading_key
    FROM {sql.MERGED_HISTORY}"""


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each city's name, country and coordinates, with validity intervals."""
    return star.build_scd2_history(read_table(spark, data_dir, "stored_readings"))


CITY_ATTRIBUTE_HISTORY_SQL = f"""
    SELECT city_id, run AS version, city_name, country, latitude, longitude, min(reading_timestamp) AS valid_from,
           lead(valid_from) OVER (PARTITION BY city_id ORDER BY run) AS valid_to, count(*) AS readings
    FROM {sql.number_runs("stored_readings", sql.any_column_changed(*CITY_ATTRIBUTES))}
    GROUP BY city_id, run, city_name, country, latitude, longitude"""
