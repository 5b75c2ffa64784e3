"""Schema drift detection: compare the fields the provider sends with the fixed payload schema."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline, regexp_replace, when
from pyspark.sql.types import ArrayType, DataType, StructType

from obslake.functions.bodies import is_valid_json
from obslake.schemas import PAYLOAD_SCHEMA

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    int: "integer",
    float: "float",
}

# JSON token patterns: any string, a valid string, and the digits of a fraction, exponent or integer.
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_DIGITS_PATTERN = r"(?:(?<=[.+])\d++|(?<=[eE])-?\d++|(?<![.+\d])-?(?:0|[1-9]\d*+))"


def list_schema_paths(
    data_type: DataType = PAYLOAD_SCHEMA, path: str = ""
) -> list[str]:
    """Return the paths of a schema's scalar fields, such as main.temp and weather[].main."""
    if isinstance(data_type, StructType):
        prefix = f"{path}." if path else ""
        return [
            leaf_path
            for field in data_type
            for leaf_path in list_schema_paths(field.dataType, prefix + field.name)
        ]
    return (
        list_schema_paths(data_type.elementType, f"{path}[]")
        if isinstance(data_type, ArrayType)
        else [path]
    )


def skeleton(body: Column) -> Column:
    """Normalize a JSON body to its keys and types, replacing string values with "" and digit sequences with 0.

    For example, 12, 1.5 and 1e3 become 0, 0.0 and 0e0. Only valid values are replaced, so malformed JSON stays malformed.
    """
    masked = regexp_replace(
        body,
        rf'\G(?<before>[^"]*+(?:{_STRING_PATTERN}\s*+:[^"]*+)*+){_VALID_STRING_PATTERN}',
        '${before}""',
    )
    return regexp_replace(
        masked,
        rf'\G(?<before>[^"0-9-]*+(?:{_STRING_PATTERN}[^"0-9-]*+)*+){_DIGITS_PATTERN}',
        "${before}0",
    )


def profile_json_fields(documents: DataFrame) -> DataFrame:
    """Return the document count, first and last seen times, and an `in_schema` flag for each path and JSON type.

    Bodies are normalized with `skeleton` and counted in the JVM. Spark has no function to traverse arbitrarily nested
    JSON, so a Python UDF parses the few distinct skeletons.
    """

    @arrow_udf("array<struct<path: string, json_type: string>>")
    def extract_fields(skeletons: pa.Array) -> pa.Array:
        return_type = pa.list_(
            pa.struct({"path": pa.string(), "json_type": pa.string()})
        )
        return pa.array(
            [sorted(set(_iter_scalar_fields(text))) for text in skeletons.to_pylist()],
            return_type,
        )

    first_seen = F.min("first_seen").alias("first_seen")
    last_seen = F.max("last_seen").alias("last_seen")
    return (
        documents.selectExpr(
            "body", "fetched_at AS first_seen", "fetched_at AS last_seen"
        )
        .groupBy(skeleton(col("body")).alias("skeleton"))
        .agg(count("*").alias("documents"), first_seen, last_seen)
        .select(
            "*",
            inline(
                extract_fields(when(is_valid_json(col("skeleton")), col("skeleton")))
            ),
        )
        .groupBy(
            "path",
            "json_type",
            col("path").isin(list_schema_paths()).alias("in_schema"),
        )
        .agg(F.sum("documents").alias("documents"), first_seen, last_seen)
    )


def _iter_scalar_fields(body: str | None) -> Iterator[tuple[str, str]]:
    """Yield (path, JSON type) for every scalar in an object or an array of objects. Other bodies yield nothing."""
    parsed = json.loads(body or "null")
    objects = parsed if isinstance(parsed, list) else [parsed]
    if not all(isinstance(obj, dict) for obj in objects):
        return
    stack = [item for obj in objects for item in obj.items()]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)
        else:
            # A Unicode escape in a key may be an unpaired surrogate, which a UTF-8 string column cannot store.
            yield path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]
