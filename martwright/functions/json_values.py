"""Strict parsing of JSON strings into variants.

``try_parse_json`` stops after the first value, so it accepts ``{} rest``. To reject trailing
content, the input is wrapped in an array whose second element is a sentinel, the hash of the
input. The parser only reaches the sentinel if nothing else follows the value.

Valid JSON is treated as invalid if it exceeds Spark's parser limits: 1,000 levels of nesting (the
wrapper array uses one) and 1,000 digits per number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# JSON allows duplicate keys. Spark only accepts them with this setting, and keeps the last value.
ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_strict_json(text: Column, data_type: str = "variant") -> Column:
    """Parse exactly one JSON value as ``data_type``, returning null for any other input."""
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_valid = try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    # Spark only reuses the parse across both lookups if neither is inside a conditional branch.
    return get(array(try_variant_get(wrapped, "$[0]", data_type)), when(is_valid, 0))


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map of its top-level fields, or return null."""
    return parse_strict_json(text, "map<string,variant>")


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null. Other types are not coerced."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number. Quoted numbers are not coerced."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def is_missing_or_null(value: Column) -> Column:
    """Return whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)
