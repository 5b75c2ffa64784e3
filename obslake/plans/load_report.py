"""Load reports in long format: (section, position, field, number_value, text_value)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from obslake.functions.instants import format_iso_timestamp
from obslake.operators.picking import top_n
from obslake.plans.dashboard import rank_by_city_name, get_oldest_readings
from obslake.plans.star import count_table_rows
from obslake.schemas import BIGINT, NATURAL_KEY, STRING, TIMESTAMP, record
from obslake.session import run_concurrently
from obslake.sources.parquet import create_literal_df, list_parquet_files
from obslake.sources.scratch import materialize
from obslake.sources.warehouse import DIMENSION_TABLE, Warehouse

SOURCE_SAMPLE_SIZE, JOINED_SAMPLE_SIZE = 5, 10


def build_source_report(readings: DataFrame, folder: str, row_count: int) -> DataFrame:
    """Build the 'source', 'schema', 'files' and 'sample' sections for the readings stored under `folder`."""
    spark = readings.sparkSession
    position_schema = record(position=BIGINT)
    columns = [
        (position, *column) for position, column in enumerate(readings.dtypes, start=1)
    ]
    return _unpivot_sections(
        source=create_literal_df(
            spark, record(position_schema, row_count=BIGINT), [(1, row_count)]
        ),
        schema=create_literal_df(
            spark,
            record(position_schema, column_name=STRING, data_type=STRING),
            columns,
        ),
        files=list_parquet_files(spark, folder).withColumn(
            "position", monotonically_increasing_id() + 1
        ),
        sample=top_n(
            readings.limit(SOURCE_SAMPLE_SIZE), NATURAL_KEY, SOURCE_SAMPLE_SIZE
        ),
    )


def build_warehouse_report(warehouse: Warehouse) -> DataFrame:
    """Build the 'counts', 'joined' and 'metrics' sections for the current release, eagerly and concurrently."""
    release = warehouse.open()
    position = when(col("table_name") == DIMENSION_TABLE, 1).otherwise(2)
    counts, joined, metrics = run_concurrently(
        warehouse.spark,
        lambda: materialize(count_table_rows(release).withColumn("position", position)),
        lambda: materialize(
            sample_star_join(*warehouse.open_end(JOINED_SAMPLE_SIZE, newest=False))
        ),
        lambda: rank_by_city_name(release.metrics),
    )
    return _unpivot_sections(counts=counts, joined=joined, metrics=metrics)


def sample_star_join(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the oldest readings with their current city name, as a sanity check of the star join."""
    return get_oldest_readings(readings, cities, JOINED_SAMPLE_SIZE).select(
        "position",
        "reading_timestamp",
        "city_name",
        "country",
        "temp_celsius",
        "weather_condition",
    )


def _unpivot_sections(**sections: DataFrame) -> DataFrame:
    """Unpivot and union the sections, one row per input row and field. Each must number its rows in `position`."""

    def build_field_struct(field: StructField) -> Column:
        name = field.name
        if field.dataType == TIMESTAMP:
            return struct(
                lit(name), lit(None).cast("double"), format_iso_timestamp(name)
            )
        number_expr, text_expr = (
            (name, "NULL")
            if isinstance(field.dataType, NumericType)
            else ("NULL", name)
        )
        return expr(f"struct('{name}', double({number_expr}), string({text_expr}))")

    unpivoted_dfs = [
        df.select(
            lit(section),
            col("position").cast("bigint"),
            inline(
                array(
                    *(
                        build_field_struct(field)
                        for field in df.schema
                        if field.name != "position"
                    )
                )
            ),
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.union, unpivoted_dfs).toDF(
        "section", "position", "field", "number_value", "text_value"
    )
