"""Strict parsing of CSV exports ingested as one raw line per row.

Spark's CSV reader is permissive: it closes unterminated quotes and pads missing fields. This
parser flags malformed lines instead, so they can be quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)
from pyspark.sql.types import StructType

from martwright.functions.names import column
from martwright.operators.columns import parse_columns

LOADED = "loaded"
BAD_FORMAT = "bad_format"
BAD_VALUE = "bad_value"

# A field is either fully quoted, with embedded quotes doubled, or has no quotes or commas.
# Possessive quantifiers keep matching linear in time and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_csv_lines(
    lines_df: DataFrame, text_column: str, schema: StructType
) -> DataFrame:
    """Parse lines into typed columns and a ``status``, skipping empty lines and repeated headers.

    The status is ``bad_format`` if the line is malformed or its field count differs from the
    schema, ``bad_value`` if a field cannot be cast to its type, and ``loaded`` otherwise. Parsed
    columns are null unless the status is ``loaded``. Whitespace is not trimmed, and empty fields
    become null.
    """
    raw_line = column(text_column)
    # \G anchors each match to the previous one, so extraction stops at the first malformed field.
    fields = regexp_extract_all(
        concat(raw_line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    is_well_formed = (size("_fields") == len(schema)) & (
        array_join("_fields", ",") == raw_line
    )
    split_df = lines_df.filter(~raw_line.isin("", ",".join(schema.names))).withColumn(
        "_fields", fields
    )
    string_columns = {
        name: _unquote(get("_fields", index)) for index, name in enumerate(schema.names)
    }
    typed_df = parse_columns(split_df.withColumns(string_columns), schema, trim=False)

    status = (
        when(~is_well_formed, BAD_FORMAT)
        .when(col("bad_values") > 0, BAD_VALUE)
        .otherwise(LOADED)
    )
    value_columns = [
        when(col("status") == LOADED, column(n)).alias(n) for n in schema.names
    ]
    return typed_df.withColumn("status", status).select(
        *map(column, lines_df.columns), "status", *value_columns
    )


def _unquote(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
