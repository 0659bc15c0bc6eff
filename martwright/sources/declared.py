"""Source definitions: externally managed tables referenced by a logical name."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.catalog.relations import TABLE, Relation, Schema
from martwright.errors import RelationExistsError
from martwright.functions.names import quote_name, quote_text
from martwright.operators.columns import align_to_schema, require_columns


@dataclass(frozen=True)
class Source:
    """A file dataset or existing catalog table, with the schema that models can rely on.

    Attributes:
        columns: Mapping of column names to Spark SQL types.
        column_docs: Column descriptions, stored in the catalog along with ``description``.
        location: An absolute path or URI, or a path relative to the data directory. Defaults to
            ``<name>.<format>``.
        format: Any file format Spark can read, such as ``parquet``, ``orc`` or ``csv``.
        options: Reader options for the format, such as ``{"header": "true"}``.
        table: SQL identifier of a table or view to read instead of files.
    """

    name: str
    columns: Mapping[str, str]
    description: str = ""
    column_docs: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    table: str | None = None

    def __post_init__(self) -> None:
        if self.table and (self.location or self.options):
            raise ValueError(
                f"{self.name} is a table, so it takes no location or options"
            )

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        column_defs = [
            f"{quote_name(name)} {type_}" for name, type_ in self.columns.items()
        ]
        return StructType.fromDDL(", ".join(column_defs))

    def path(self, data_dir: str) -> str:
        """Return the absolute path, as the catalog resolves relative paths in its own directory."""
        if self.location and (
            urlparse(self.location).scheme or os.path.isabs(self.location)
        ):
            return self.location
        base_dir = os.fspath(data_dir)
        if not urlparse(base_dir).scheme:
            base_dir = os.path.abspath(base_dir)
        return (
            base_dir.rstrip("/") + "/" + (self.location or f"{self.name}.{self.format}")
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns. Missing columns raise instead of being filled with nulls."""
        return align_to_schema(self._rows(spark, data_dir), self.schema)

    def register(self, schema: Schema, data_dir: str) -> Relation:
        """Register the source in the catalog for views to query, and return a read-only relation.

        Creates a view named after the source that casts columns to their declared types. File
        sources are backed by an external table: no data is copied, and dropping it keeps the files.
        """
        spark = schema.spark
        source_df = self._rows(schema.spark, data_dir)
        require_columns(source_df, self.columns)
        view = replace(schema, read_only=False).create().relation(self.name)
        files_table = view.sibling("_files")
        if view.kind() == TABLE or (
            files_table.exists() and not files_table.is_external()
        ):
            raise RelationExistsError(
                f"Cannot register a source as {view}: the name is taken"
            )

        files_table.discard()
        if not self.table:
            # Spark only discovers partition directories when it also infers the schema.
            spark.catalog.createTable(
                str(files_table), self.path(data_dir), self.format, **self.options
            )
            files_table.repair_partitions()
        table_ref = (
            f"IDENTIFIER({quote_text(self.table)})" if self.table else files_table
        )
        quoted_names = map(quote_name, self.columns)
        casts = [
            f"CAST({n} AS {t}) AS {n}"
            for n, t in zip(quoted_names, self.columns.values())
        ]
        comments = {name: self.column_docs.get(name) for name in self.columns}
        view.define_view(
            f"SELECT {', '.join(casts)} FROM {table_ref}", self.description, comments
        )
        return replace(schema, read_only=True).relation(self.name)

    def _rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if self.table:
            return spark.table(self.table)
        return spark.read.load(self.path(data_dir), self.format, **self.options)
