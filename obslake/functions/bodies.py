"""Strict JSON parsing of response bodies, which may be truncated, empty or not JSON at all.

Spark's parsers stop after the first value and ignore trailing content. To detect this, a body is parsed as an array
element next to a sentinel it cannot contain: its own hash. It is well-formed if the sentinel is at the expected index.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from obslake.functions.text import is_blank
from obslake.schemas import PAYLOAD_SCHEMA, STRING, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark coerces any JSON value into a string field, so string fields are read as variants to preserve their JSON type.
_VARIANT = VariantType()
_LENIENT_FIELDS = {field.name: field.dataType for field in PAYLOAD_SCHEMA} | {
    "name": _VARIANT,
    "sys": record(country=_VARIANT),
}
_CONDITION_SCHEMA = record(main=_VARIANT, description=_VARIANT)
_FAST_PATH_SCHEMA = record(
    **_LENIENT_FIELDS | {"weather": ArrayType(_CONDITION_SCHEMA)}
)
# One element of the wrong type would null out an entire array of structs, but not an array of variants.
_FALLBACK_SCHEMA = record(**_LENIENT_FIELDS | {"weather": ArrayType(_VARIANT)})
_PARSE_RESULT_SCHEMA = record(elements=ArrayType(_FAST_PATH_SCHEMA), error=STRING)


def is_valid_json(body: Column) -> Column:
    """Return whether the body is exactly one JSON value. The result is never null."""
    sentinel = xxhash64(body).cast("string")
    elements = from_json(
        concat(lit("["), body, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def try_fast_parse(body: Column) -> Column:
    """Parse and validate the common case in one pass: a single object with correctly typed fields.

    Store the result in its own column so it is computed once, and pass that to `payloads` or `parse_single_payload`.
    They reparse a body only if the fast path fails.
    """
    sentinel = concat(lit('{"id":'), xxhash64(body).cast("string"), lit("}"))
    wrapped = concat(
        lit('{"elements":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    return from_json(
        wrapped,
        _PARSE_RESULT_SCHEMA,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )


def payloads(body: Column, parse_result: Column) -> Column:
    """Parse a body into an array of payloads.

    Unknown fields are ignored. Missing or wrongly typed fields become null, as do non-object weather elements.
    An object yields one payload, an array of objects one per element, and a blank body none. Anything else is
    malformed and yields a single null, so that it is counted and quarantined rather than silently dropped.
    """
    json_strings = (
        when(is_blank(body), array())
        .when(_is_object(body), array(body))
        .when(
            _is_array_of_objects(body),
            from_json(body, "array<string>", _STRICT_JSON_OPTIONS),
        )
        .otherwise(array(lit(None)))
    )
    return when(
        _can_use_fast_path(body, parse_result),
        array(_extract_fast_path_payload(parse_result)),
    ).otherwise(transform(json_strings, _parse_typed_payload))


def parse_single_payload(body: Column, parse_result: Column) -> Column:
    """Return the payload if the body is a single JSON object, otherwise null."""
    return when(
        _can_use_fast_path(body, parse_result), _extract_fast_path_payload(parse_result)
    ).when(_is_object(body), _parse_typed_payload(body))


def _can_use_fast_path(body: Column, parse_result: Column) -> Column:
    elements = parse_result["elements"]
    sentinel = get(parse_result["elements"], 0)["id"]
    sentinels_match = (
        (size(elements) == 3)
        & (sentinel == xxhash64(body))
        & (get(elements, 2)["id"] == sentinel)
    )
    return (
        parse_result["error"].isNull() & sentinels_match & get(elements, 1).isNotNull()
    )


def _extract_fast_path_payload(parse_result: Column) -> Column:
    payload = get(parse_result["elements"], 1)
    return _enforce_payload_schema(
        payload,
        transform(
            payload["weather"],
            lambda x: _extract_string_fields(x, *_CONDITION_SCHEMA.names),
        ),
    )


def _parse_typed_payload(text: Column) -> Column:
    def parse_condition(element: Column) -> Column:
        fields = (
            _string_or_null(try_variant_get(element, f"$.{name}", "variant")).alias(
                name
            )
            for name in _CONDITION_SCHEMA.names
        )
        return when(schema_of_variant(element).startswith("OBJECT"), F.struct(*fields))

    # Wrap the result in an array so that the JSON is parsed once, however often it is referenced.
    parsed = array(from_json(text, _FALLBACK_SCHEMA, _STRICT_JSON_OPTIONS))
    return get(
        transform(
            parsed,
            lambda payload: _enforce_payload_schema(
                payload, transform(payload["weather"], parse_condition)
            ),
        ),
        0,
    )


def _enforce_payload_schema(payload: Column, weather: Column) -> Column:
    typed_fields = {
        "name": _string_or_null(payload["name"]),
        "sys": _extract_string_fields(payload["sys"], "country"),
        "weather": weather,
    }
    return when(
        payload.isNotNull(),
        F.struct(
            *(
                typed_fields.get(name, payload[name]).alias(name)
                for name in PAYLOAD_SCHEMA.names
            )
        ),
    )


def _extract_string_fields(struct: Column, *names: str) -> Column:
    return when(
        struct.isNotNull(),
        F.struct(*(_string_or_null(struct[name]).alias(name) for name in names)),
    )


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _starts_with_bracket(body: Column, bracket: str) -> Column:
    return btrim(body, lit(" \t\r\n")).startswith(bracket)


def _is_object(body: Column) -> Column:
    return _starts_with_bracket(body, "{") & is_valid_json(body)


def _is_array_of_objects(body: Column) -> Column:
    objects = from_json(body, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return (
        _starts_with_bracket(body, "[")
        & is_valid_json(body)
        & forall(objects, lambda x: x.isNotNull())
    )
