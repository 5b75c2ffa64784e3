"""Read and write results as JSON Lines for dashboards and other downstream services."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    json_object_keys,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StructType,
    TimestampType,
)

from obslake.functions.instants import format_iso_timestamp


def to_json_compatible(df: DataFrame) -> DataFrame:
    """Recursively convert timestamps to ISO 8601 UTC strings and decimals to doubles."""
    converted = {
        field.name: _to_json_value(col(field.name), field.dataType)
        for field in df.schema
    }
    return df.withColumns(converted)


def _to_json_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampType():
            return format_iso_timestamp(value)
        case DecimalType():
            return value.cast("double")
        case ArrayType():
            return transform(
                value, lambda element: _to_json_value(element, data_type.elementType)
            )
        case StructType():
            fields = [
                _to_json_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
    return value


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with UTF-8 JSON Lines, preserving null fields, and return the output as read back."""
    output_df = to_json_compatible(df)
    output_df.write.mode("overwrite").json(
        path, ignoreNullFields=False, encoding="UTF-8"
    )
    return read_json_lines(df.sparkSession, output_df.schema, path)


def read_json_lines(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read JSON Lines, adding `key_count` (keys per line) to distinguish null fields from missing ones."""
    lines_df = spark.read.text(path)
    key_count = size(json_object_keys("value")).alias("key_count")
    return lines_df.select(inline(array(from_json("value", schema))), key_count)
