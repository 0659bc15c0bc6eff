"""Validate, cast and align DataFrame columns to a table schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
)

from martwright.errors import MissingColumnsError
from martwright.functions.names import column
from martwright.functions.parsing import parse_text


def require_columns(df: DataFrame, col_names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any of the columns are missing, ignoring case."""
    _require_names(df.columns, col_names)


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Reorder and cast columns to the target schema, matching by name and dropping extras."""
    target_fields = [
        (field.name, _strip_length_limits(field.dataType)) for field in target_schema
    ]
    if [(field.name, field.dataType) for field in df.schema] == target_fields:
        return df
    require_columns(df, target_schema.names)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        *[
            _cast_by_name(column(name), source_types[name.lower()], type_).alias(name)
            for name, type_ in target_fields
        ]
    )


def find_new_columns(df: DataFrame, target_schema: StructType) -> list[StructField]:
    """Return the fields of ``df`` that are not in the target schema, ignoring case."""
    target_names = {name.lower() for name in target_schema.names}
    return [
        StructField(f.name, f.dataType)
        for f in df.schema
        if f.name.lower() not in target_names
    ]


def comparable(field: StructField) -> Column:
    """Return a column in a form that can be sorted and grouped, keeping distinct values distinct."""
    return _to_orderable(column(field.name), field.dataType).alias(field.name)


def is_orderable(data_type: DataType) -> bool:
    """Return whether a type contains no variants or maps, which Spark cannot compare."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (VariantType, MapType))


def parse_columns(df: DataFrame, schema: StructType, *, trim: bool = True) -> DataFrame:
    """Parse string columns to the types in ``schema``, and count the failures in ``bad_values``.

    Unparseable values become null. Empty strings also become null but do not count as failures.
    Columns that are not in the schema pass through unchanged.
    """
    require_columns(df, schema.names)
    text_cols = {
        name: F.trim(column(name)) if trim else column(name) for name in schema.names
    }
    df = df.withColumns(
        {name: nullif(text, lit("")) for name, text in text_cols.items()}
    )

    # Parse into temporary columns so that counting failures does not parse each value again.
    temp_names = {name: f"_parsed_{i}" for i, name in enumerate(schema.names)}
    df = df.withColumns(
        {temp_names[f.name]: parse_text(column(f.name), f.dataType) for f in schema}
    )
    failures = [
        column(name).isNotNull() & isnull(temp_name)
        for name, temp_name in temp_names.items()
    ]
    return (
        df.withColumn(
            "bad_values", sum((failed.cast("int") for failed in failures), lit(0))
        )
        .withColumns({name: col(temp_name) for name, temp_name in temp_names.items()})
        .drop(*temp_names.values())
    )


def _require_names(available: Sequence[str], required: Iterable[str]) -> None:
    available_lower = {name.lower() for name in available}
    if missing := [name for name in required if name.lower() not in available_lower]:
        raise MissingColumnsError(
            f"Missing {', '.join(missing)} among {', '.join(available)}"
        )


def _cast_by_name(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value, matching struct fields by name. A plain cast matches them by position."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        _require_names(source_type.names, target_type.names)
        field_types = {field.name.lower(): field.dataType for field in source_type}
        fields = [
            _cast_by_name(value[f.name], field_types[f.name.lower()], f.dataType)
            for f in target_type
        ]
        value = when(value.isNotNull(), struct(*fields))
    elif isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        value = transform(
            value,
            lambda item: _cast_by_name(
                item, source_type.elementType, target_type.elementType
            ),
        )
    elif isinstance(source_type, MapType) and isinstance(target_type, MapType):
        value = transform_values(
            value,
            lambda _, v: _cast_by_name(v, source_type.valueType, target_type.valueType),
        )
    return value.cast(target_type)


def _to_orderable(value: Column, data_type: DataType) -> Column:
    """Recursively convert variants to JSON and maps to sorted arrays of entries."""
    if is_orderable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: _to_orderable(item, data_type.elementType))
    if isinstance(data_type, MapType):
        converted_map = transform_values(
            value, lambda _, item: _to_orderable(item, data_type.valueType)
        )
        return sort_array(map_entries(converted_map))
    fields = [_to_orderable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return when(value.isNotNull(), struct(*fields))


def _strip_length_limits(data_type: DataType) -> DataType:
    """Replace CHAR/VARCHAR with STRING. Casts cannot carry a length; the table enforces it on insert."""
    return StringType() if isinstance(data_type, (VarcharType, CharType)) else data_type
