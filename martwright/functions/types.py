"""Map warehouse type names to canonical labels, type categories and Spark types."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, upper, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from martwright.functions.names import as_column

# Type names that a warehouse accepts for each type family.
VARCHAR_TYPE_NAMES = ("VARCHAR", "STRING", "TEXT")
CHAR_TYPE_NAMES = ("CHAR", "CHARACTER")
INTEGER_TYPE_NAMES = ("INTEGER", "INT", "BIGINT", "SMALLINT", "TINYINT", "BYTEINT")
DECIMAL_TYPE_NAMES = ("NUMERIC", "DECIMAL", "NUMBER")
FLOAT_TYPE_NAMES = ("FLOAT", "FLOAT4", "FLOAT8", "DOUBLE", "DOUBLE PRECISION", "REAL")
TIMESTAMP_NTZ_TYPE_NAMES = ("DATETIME", "TIMESTAMP", "TIMESTAMP_NTZ")

# Canonical labels and their aliases. Any other type name is its own label.
TYPE_NAMES_BY_LABEL = {
    "VARCHAR": VARCHAR_TYPE_NAMES,
    "NUMBER": INTEGER_TYPE_NAMES + DECIMAL_TYPE_NAMES,
    "FLOAT": FLOAT_TYPE_NAMES,
    "TIMESTAMP_NTZ": TIMESTAMP_NTZ_TYPE_NAMES,
}

# Spark type for each type name when no length or precision is declared. Integers and floats are
# always 64-bit. TIME and geospatial types are stored as strings.
SPARK_TYPES: dict[str, DataType] = {
    **dict.fromkeys(VARCHAR_TYPE_NAMES + CHAR_TYPE_NAMES, StringType()),
    **dict.fromkeys(("BINARY", "VARBINARY"), BinaryType()),
    **dict.fromkeys(INTEGER_TYPE_NAMES, LongType()),
    **dict.fromkeys(DECIMAL_TYPE_NAMES, DecimalType(38, 0)),
    **dict.fromkeys(FLOAT_TYPE_NAMES, DoubleType()),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIME": StringType(),
    **dict.fromkeys(TIMESTAMP_NTZ_TYPE_NAMES, TimestampNTZType()),
    **dict.fromkeys(("TIMESTAMP_LTZ", "TIMESTAMP_TZ"), TimestampType()),
    "VARIANT": VariantType(),
    "OBJECT": MapType(StringType(), VariantType()),
    "ARRAY": ArrayType(VariantType()),
    **dict.fromkeys(("GEOGRAPHY", "GEOMETRY"), StringType()),
}

_DECLARATION_PATTERN = re.compile(
    r"(?P<spelling>[\w ]+?) ?(?:\( ?(?P<sizes>\d+(?: ?, ?\d+)?) ?\))?"
)


def to_spark_type(declaration: str) -> DataType:
    """Choose the Spark type for a declaration such as ``numeric(12,2)``, in any case."""
    match = _DECLARATION_PATTERN.fullmatch(" ".join(declaration.upper().split()))
    if match is None or match["spelling"] not in SPARK_TYPES:
        raise ValueError(f"Unknown column type {declaration!r}")
    type_name = match["spelling"]
    type_params = (
        [int(param) for param in match["sizes"].split(",")] if match["sizes"] else [0]
    )
    if type_params[0] and type_name in DECIMAL_TYPE_NAMES:
        return DecimalType(*type_params)
    if type_params[0] and type_name in VARCHAR_TYPE_NAMES + CHAR_TYPE_NAMES:
        return VarcharType(type_params[0])
    return SPARK_TYPES[type_name]


def to_spark_schema(declarations: Mapping[str, str]) -> StructType:
    """Build a schema from column names and their warehouse types."""
    return StructType(
        [StructField(name, to_spark_type(t)) for name, t in declarations.items()]
    )


def normalize_type_name(data_type: Column | str) -> Column:
    """Uppercase a type name, defaulting to ``VARCHAR`` if it is null."""
    return coalesce(upper(as_column(data_type)), lit("VARCHAR"))


def type_label(data_type: Column | str) -> Column:
    """Return the canonical label for a type name."""
    type_name = normalize_type_name(data_type)
    labels = [
        when(type_name.isin(*names), label)
        for label, names in TYPE_NAMES_BY_LABEL.items()
    ]
    return coalesce(*labels, type_name)


def format_type_declaration(
    label: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """Write a label with its sizes, as in ``NUMBER(12,2)``. A size of 0 counts as not set."""
    precision_scale = concat_ws(",", precision, when(scale != 0, scale))
    type_params = when(
        (label == "VARCHAR") & (length != 0), length.cast("string")
    ).when((label == "NUMBER") & (precision != 0), precision_scale)
    return coalesce(concat(label, lit("("), type_params, lit(")")), label)


def classify_type(data_type: Column | str) -> list[Column]:
    """Return flags classifying a type as string, integer, exact numeric, float or any number."""
    categories = {
        "is_string": VARCHAR_TYPE_NAMES + CHAR_TYPE_NAMES,
        "is_integer": INTEGER_TYPE_NAMES,
        "is_numeric": INTEGER_TYPE_NAMES + DECIMAL_TYPE_NAMES,
        "is_float": FLOAT_TYPE_NAMES,
        "is_number": INTEGER_TYPE_NAMES + DECIMAL_TYPE_NAMES + FLOAT_TYPE_NAMES,
    }
    type_name = normalize_type_name(data_type)
    return [type_name.isin(*names).alias(flag) for flag, names in categories.items()]
