"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept ``2024`` as a date, ``yes`` as a boolean and ``1e3`` as a
decimal. To avoid silent coercion on load, each string must match its type's format to be cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from martwright.functions.json_values import parse_strict_json

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_NTZ_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# The accepted string format for each scalar type.
_PATTERNS_BY_TYPE = {
    LongType: r"[+-]?[0-9]++",
    IntegerType: r"[+-]?[0-9]++",
    DecimalType: _DECIMAL_PATTERN,
    DoubleType: _DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?",
    BooleanType: r"(?i:true|false|1|0)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _TIMESTAMP_NTZ_PATTERN,
    TimestampType: _TIMESTAMP_NTZ_PATTERN + r"[+-][0-9]{2}:[0-9]{2}",
}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if malformed, invalid or out of range."""
    if isinstance(data_type, (StringType, BinaryType)):
        return text.cast(data_type)
    if isinstance(data_type, VarcharType):
        return when(length(text) <= data_type.length, text)
    if isinstance(data_type, (VariantType, MapType, ArrayType)):
        return parse_strict_json(text).try_cast(data_type)
    if type(data_type) not in _PATTERNS_BY_TYPE:
        raise ValueError(f"Text cannot be converted to {data_type.simpleString()}")
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_PATTERNS_BY_TYPE[type(data_type)]}\z")
    if isinstance(data_type, DoubleType):
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)
