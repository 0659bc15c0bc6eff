"""Jobs that list and search exported catalog metadata across all databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import listings
from martwright.catalog.commits import BATCH_SUFFIX
from martwright.warehouse.sources import INFO_COLUMNS, INFO_SCHEMATA, INFO_TABLES


def list_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemas in every database with their relation counts."""
    schemata = INFO_SCHEMATA.read(spark, data_dir)
    tables = INFO_TABLES.read(spark, data_dir)
    return listings.count_relations_by_schema(schemata, tables)


def schema_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every database for four schema names, treating a SQL injection string as a literal."""
    schema_names = ["staging", "MARTS", "no_such_schema", "test' OR '1'='1"]
    return listings.count_matching_schemas(
        INFO_SCHEMATA.read(spark, data_dir), schema_names
    )


def list_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and views in every database's staging schema."""
    return listings.list_schema_relations(INFO_TABLES.read(spark, data_dir), "staging")


def find_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the event tables and the shared calendar by database, schema and table name."""
    filters = [
        listings.name_matches(name="EVENTS"),
        listings.name_matches(schema="marts", name="events"),
        listings.name_matches(database="events"),
        listings.name_matches(database="common", schema="raw", name="Calendar"),
    ]
    return listings.search_relations(INFO_TABLES.read(spark, data_dir), filters)


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column with its position, normalized type, sizes and full type declaration."""
    return listings.list_column_declarations(INFO_COLUMNS.read(spark, data_dir))


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each column's type categories: text, integer, exact numeric, float and any numeric."""
    return listings.classify_column_types(INFO_COLUMNS.read(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the data dictionary for the staging and marts schemas of all databases."""
    tables = INFO_TABLES.read(spark, data_dir)
    columns = INFO_COLUMNS.read(spark, data_dir)
    return listings.dictionary(tables, columns, ["staging", "marts"])


def inner_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join base tables to their temporal columns to find high-water mark candidates."""
    tables = INFO_TABLES.read(spark, data_dir)
    columns = INFO_COLUMNS.read(spark, data_dir)
    return listings.find_time_columns(tables, columns)


def staging_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in leftover staging tables: missing, extra or type-mismatched columns."""
    return listings.detect_staging_drift(
        INFO_COLUMNS.read(spark, data_dir), BATCH_SUFFIX
    )
