"""Catalog metadata queries over information schema tables.

The ``schemata``, ``tables`` and ``columns`` inputs can be exported from any number of databases or
built by :mod:`martwright.catalog.information_schema`. Caller-supplied names are matched
case-insensitively; join keys between these tables are matched exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    struct,
    upper,
    when,
)

from martwright.functions.text import equals_ignoring_case
from martwright.functions.types import (
    classify_type,
    format_type_declaration,
    type_label,
    normalize_type_name,
)
from martwright.operators.joins import LargeJoinSide
from martwright.session import checkpoint

RELATION_NAME_COLUMNS = ("table_catalog", "table_schema", "table_name")
_SIZE_COLUMNS = ("character_maximum_length", "numeric_precision", "numeric_scale")


def count_relations_by_schema(
    schemata_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Return one row per schema with its relation count."""
    counts_df = tables_df.groupBy(
        col("table_catalog").alias("catalog_name"),
        col("table_schema").alias("schema_name"),
    ).agg(count("*").alias("relations"))
    join_keys = ["catalog_name", "schema_name"]
    return (
        schemata_df.select(*join_keys)
        .distinct()
        .join(counts_df, join_keys, "left")
        .fillna(0, ["relations"])
    )


def count_matching_schemas(
    schemata_df: DataFrame, schema_names: Sequence[str]
) -> DataFrame:
    """Count the schemas matching each requested name, per database."""
    if not schema_names:
        raise ValueError("Ask for at least one schema")
    match_counts = [
        struct(
            lit(name).alias("wanted"),
            count_if(equals_ignoring_case("schema_name", name)).alias("match_count"),
        )
        for name in dict.fromkeys(schema_names)
    ]
    return (
        schemata_df.groupBy("catalog_name")
        .agg(array(*match_counts).alias("answers"))
        .select("catalog_name", inline("answers"))
        .withColumn("is_present", col("match_count") > 0)
    )


def list_schema_relations(tables_df: DataFrame, schema: str) -> DataFrame:
    """List the relations in the named schema, across all databases."""
    return tables_df.filter(name_matches(schema=schema)).select(
        col("table_catalog").alias("database"),
        col("table_schema").alias("schema"),
        col("table_name").alias("name"),
        _relation_kind().alias("type"),
    )


def name_matches(
    database: str | None = None, schema: str | None = None, name: str | None = None
) -> Column:
    """Build a predicate that matches relations on the given parts of their qualified name."""
    if database is None and schema is None and name is None:
        raise ValueError("Give a database, a schema or a name to search for")
    predicate = lit(True)
    for column_name, value in zip(RELATION_NAME_COLUMNS, (database, schema, name)):
        if value is not None:
            predicate &= equals_ignoring_case(column_name, value)
    return predicate


def search_relations(tables_df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Evaluate several :func:`name_matches` predicates in one scan, numbering them from 1."""
    matches = array(
        *[
            when(predicate, search_no)
            for search_no, predicate in enumerate(predicates, start=1)
        ]
    )
    exploded_df = tables_df.select(
        explode(matches).alias("search_no"), "table_id", *RELATION_NAME_COLUMNS
    )
    return exploded_df.filter(col("search_no").isNotNull())


def list_column_declarations(columns_df: DataFrame) -> DataFrame:
    """List every column with its position, standard type, sizes and full type declaration."""
    labelled_df = columns_df.select(
        *RELATION_NAME_COLUMNS,
        "column_name",
        "ordinal_position",
        type_label("data_type").alias("type_label"),
        *_SIZE_COLUMNS,
    )
    return labelled_df.withColumn(
        "declaration",
        format_type_declaration(col("type_label"), *map(col, _SIZE_COLUMNS)),
    )


def classify_column_types(columns_df: DataFrame) -> DataFrame:
    """Flag every column as text, integer, exact numeric, float or any numeric type."""
    return columns_df.select(
        *RELATION_NAME_COLUMNS, "column_name", *classify_type("data_type")
    )


def dictionary(
    tables_df: DataFrame, columns_df: DataFrame, schemas: Sequence[str]
) -> DataFrame:
    """Build a data dictionary for the given schemas, one row per column of each listed relation."""
    schema_filter = equals_ignoring_case("table_schema", *schemas)
    table_types_df = tables_df.filter(schema_filter).select(
        *RELATION_NAME_COLUMNS, _relation_kind().alias("table_type")
    )
    return (
        LargeJoinSide(columns_df.filter(schema_filter), RELATION_NAME_COLUMNS)
        .join(table_types_df)
        .select(
            col("table_catalog").alias("table_database"),
            "table_schema",
            "table_name",
            "table_type",
            "column_name",
            col("ordinal_position").alias("column_index"),
            type_label("data_type").alias("column_type"),
        )
    )


def find_time_columns(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """List the date and timestamp columns of base tables, as candidates for incremental loading."""
    base_tables_df = tables_df.filter(col("table_type") == "BASE TABLE").select(
        "table_id", *RELATION_NAME_COLUMNS
    )
    label = type_label("data_type")
    time_columns_df = columns_df.filter(
        (label == "DATE") | label.startswith("TIMESTAMP")
    )
    return (
        LargeJoinSide(time_columns_df, RELATION_NAME_COLUMNS)
        .join(base_tables_df)
        .select(
            "table_id", *RELATION_NAME_COLUMNS, "column_name", label.alias("type_label")
        )
    )


def detect_staging_drift(columns_df: DataFrame, suffix: str) -> DataFrame:
    """Detect schema drift between each staging table (target name plus ``suffix``) and its target.

    Returns one row per column that is ``missing``, ``extra`` or ``retyped`` in the staging table.
    If column names differ only in case, the one with the lowest ordinal position is used.
    """
    columns_df = columns_df.drop(*_SIZE_COLUMNS)
    staging_df = columns_df.filter(col("table_name").endswith(suffix)).withColumn(
        "table_name", left("table_name", length("table_name") - len(suffix))
    )
    # Checkpoint both sides: each is a small subset of the input and is used more than once.
    staging_df = checkpoint(staging_df)
    target_df = checkpoint(
        LargeJoinSide(columns_df, RELATION_NAME_COLUMNS).found_in(staging_df)
    )
    staging_df = LargeJoinSide(staging_df, RELATION_NAME_COLUMNS).found_in(target_df)
    combined_df = target_df.withColumn("is_staged", lit(False)).unionByName(
        staging_df.withColumn("is_staged", lit(True))
    )

    column_info = struct(
        "ordinal_position",
        "column_name",
        normalize_type_name("data_type").alias("type"),
    )
    comparison_df = combined_df.groupBy(
        *RELATION_NAME_COLUMNS, upper("column_name").alias("column_upper")
    ).agg(
        F.min(when(~col("is_staged"), column_info))["type"].alias("target_type"),
        F.min(when(col("is_staged"), column_info))["type"].alias("staged_type"),
    )
    drift = (
        when(col("staged_type").isNull(), "missing")
        .when(col("target_type").isNull(), "extra")
        .when(col("target_type") != col("staged_type"), "retyped")
    )
    return comparison_df.withColumn("drift", drift).filter(col("drift").isNotNull())


def _relation_kind() -> Column:
    return when(col("table_type") == "BASE TABLE", "table").otherwise(
        lower("table_type")
    )
