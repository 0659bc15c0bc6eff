"""Expose the session's catalog as a warehouse-style information schema.

Spark has no ``information_schema``. These functions build its three main tables, so the
operators in :mod:`martwright.catalog.listings` work on both live and exported catalogs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, replace, xxhash64
from pyspark.sql.types import CharType, DataType, DecimalType, VarcharType

from martwright.catalog.relations import Schema
from martwright.functions.names import quote_name
from martwright.session import report_frame

_NAME_COLUMNS = "table_catalog string, table_schema string, table_name string"
_TABLE_TYPES = {"VIEW": "VIEW", "EXTERNAL": "EXTERNAL TABLE"}

# Maps Spark type names to their warehouse equivalents where the two differ.
_WAREHOUSE_TYPE_NAMES = {
    "byte": "TINYINT",
    "short": "SMALLINT",
    "long": "BIGINT",
    "timestamp": "TIMESTAMP_LTZ",
    "map": "OBJECT",
    "struct": "OBJECT",
}


def schemata(spark: SparkSession, catalog: str | None = None) -> DataFrame:
    """List the schemas in a catalog (database), defaulting to the current catalog."""
    catalog = catalog or spark.catalog.currentCatalog()
    schemas_df = spark.sql(f"SHOW SCHEMAS IN {quote_name(catalog)}").toDF("shown")
    # SHOW SCHEMAS wraps names in backticks when they need quoting.
    escaped_name = regexp_replace("shown", r"(?s)\A`(.*)`\z", "$1")
    schema_name = replace(escaped_name, lit("``"), lit("`"))
    return schemas_df.select(
        lit(catalog).alias("catalog_name"), schema_name.alias("schema_name")
    )


def tables(
    spark: SparkSession,
    schemas: Sequence[Schema] | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """List the tables and views in the given schemas, or in the whole catalog.

    Runs one statement per schema. ``table_id`` is a hash of the fully qualified name.
    """
    type_expr = regexp_extract("information", r"(?m)^Type: (\w+)", 1)
    rows = [
        (schema.catalog, schema.name, name, _TABLE_TYPES.get(table_type, "BASE TABLE"))
        for schema in _resolve_schemas(spark, schemas, catalog)
        for name, table_type in spark.sql(f"SHOW TABLE EXTENDED IN {schema} LIKE '*'")
        .filter("NOT isTemporary")
        .select("tableName", type_expr)
        .collect()
    ]
    tables_df = report_frame(spark, rows, f"{_NAME_COLUMNS}, table_type string")
    table_id = xxhash64("table_catalog", "table_schema", "table_name")
    return tables_df.select(table_id.alias("table_id"), "*")


def columns(
    spark: SparkSession,
    schemas: Sequence[Schema] | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """List the columns of every table and view in the given schemas, or in the whole catalog."""
    rows = [
        (schema.catalog, schema.name, relation.name, column.name, position)
        + _describe_type(column.dataType)
        for schema in _resolve_schemas(spark, schemas, catalog)
        for relation in schema.relations()
        for position, column in enumerate(relation.columns(), start=1)
    ]
    return report_frame(
        spark,
        rows,
        f"{_NAME_COLUMNS}, column_name string, ordinal_position int, data_type string, "
        "character_maximum_length int, numeric_precision int, numeric_scale int",
    )


def _resolve_schemas(
    spark: SparkSession, schemas: Sequence[Schema] | None, catalog: str | None
) -> Sequence[Schema]:
    if schemas is not None:
        return schemas
    schema_rows = schemata(spark, catalog).collect()
    return [
        Schema(spark, name, catalog=catalog_name) for catalog_name, name in schema_rows
    ]


def _describe_type(
    data_type: DataType,
) -> tuple[str, int | None, int | None, int | None]:
    spark_type = data_type.typeName()
    warehouse_type = _WAREHOUSE_TYPE_NAMES.get(spark_type, spark_type.upper())
    if isinstance(data_type, (VarcharType, CharType)):
        return warehouse_type, data_type.length, None, None
    if isinstance(data_type, DecimalType):
        return warehouse_type, None, data_type.precision, data_type.scale
    return warehouse_type, None, None, None
