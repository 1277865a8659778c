"""Helpers for parsing untrusted JSON. Every parser returns null for invalid input.

Structure is parsed with Spark's variant type, which is strict, case-sensitive and distinguishes
numbers from strings. Bulk values are parsed with ``from_json``, which is several times faster.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get_json_object,
    isnotnull,
    json_object_keys,
    lit,
    octet_length,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Spark's casts also accept "NaN", "1d", " 4" and bare dates, so validate against these first.
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
# Randomly generated so that the input cannot forge it.
_SENTINEL = secrets.token_hex(16)
# Input up to this many bytes always fits within the 128 MiB variant size limit.
_SAFE_VARIANT_SIZE = 8 * 2**20


def parse_with_sentinel(text: Column | str) -> Column:
    """Parse JSON text with a sentinel appended, for use with :func:`object_members`.

    The parser stops after the first value and would ignore trailing content. Wrapping the text and
    sentinel in an array detects this: the sentinel is second only if the text is exactly one value.
    """
    return try_parse_json(_wrap_with_sentinel(text))


def object_members(wrapped: Column) -> Column:
    """Return a sentinel-wrapped JSON object as a map of variants, or null for any other input."""
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == _SENTINEL
    return when(
        is_single_value, try_variant_get(wrapped, "$[0]", "map<string,variant>")
    )


def is_oversized_object(text: Column | str) -> Column:
    """Check whether text is a JSON object that may not fit in a variant, without building one."""
    return (
        (octet_length(text) > _SAFE_VARIANT_SIZE)
        & isnotnull(json_object_keys(text))
        & (get_json_object(_wrap_with_sentinel(text), "$[1]") == _SENTINEL)
    )


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def json_number(value: Column) -> Column:
    """Extract a number from a variant. Strings and booleans return null instead of being cast."""
    is_string_or_boolean = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, _finite_or_null(value.try_cast("double")))


def parse_number_array(array: Column) -> Column:
    """Parse a variant array as numbers, falling back to per-element parsing for mixed types."""
    bulk_parsed = from_json(
        to_json(array), "array<double>", {"allowNonNumericNumbers": "false"}
    )
    elementwise_parsed = transform(array.try_cast("array<variant>"), json_number)
    return coalesce(transform(bulk_parsed, _finite_or_null), elementwise_parsed)


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent."""
    return when(text.rlike(_DECIMAL_PATTERN), _finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer value in any of the forms ``4``, ``4.0`` or ``4e0``."""
    number = parse_number(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        number % 1 == 0, number.try_cast("bigint")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-ddTHH:mm:ssZ`` format."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_minute_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-ddTHH:mm`` format."""
    return parse_timestamp(concat(text, lit(":00Z")))


def _wrap_with_sentinel(text: Column | str) -> Column:
    return concat(lit("["), text, lit(f',"{_SENTINEL}"]'))


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)
