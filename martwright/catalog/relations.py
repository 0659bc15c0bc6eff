"""References to schemas, tables and views, with their lifecycle operations.

All operations go through the catalog. Spark deletes a managed table's files when the table is
dropped; the library never deletes a path directly.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, DateType, IntegralType, StructField, StructType

from martwright.catalog import commits
from martwright.catalog.partitioning import DerivedPartition, Partitioning
from martwright.errors import ReadOnlyRelationError, RelationExistsError
from martwright.functions.names import quote_name, quote_text
from martwright.operators.columns import align_to_schema
from martwright.session import session_settings

TABLE = "table"
VIEW = "view"

# Field metadata key where Spark stores varchar(n), which a DataFrame reports as plain string.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_LAST_RUN_PROPERTY = "martwright.last_run"
_REDACTED_VALUE = "*********(redacted)"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table definition: columns, partitioning, comment and properties.

    The partition column must be a date or an integer. Other types do not round-trip through
    directory names: an empty string is read back as null, and a timestamp shifts with the session
    time zone. A :class:`DerivedPartition` column is not included in ``columns``.
    """

    columns: StructType
    partition_by: Partitioning = None
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        name = self.partition_name
        types = {f.name.lower(): f.dataType for f in self.stored_columns}
        if name and not isinstance(types.get(name.lower()), (DateType, IntegralType)):
            raise ValueError(f"Cannot partition by {name}: not a date or whole number")

    @classmethod
    def of(cls, df: DataFrame, partition_by: Partitioning = None) -> Layout:
        """Build a layout from a DataFrame's schema, dropping inherited column comments."""
        if isinstance(partition_by, DerivedPartition):
            df = df.drop(partition_by.name)
        fields = [StructField(column.name, column.dataType) for column in df.schema]
        return cls(StructType(fields), partition_by)

    @property
    def derived(self) -> DerivedPartition | None:
        """The derived partition column, if there is one."""
        return (
            self.partition_by
            if isinstance(self.partition_by, DerivedPartition)
            else None
        )

    @property
    def partition_name(self) -> str | None:
        """The name of the partition column, if there is one."""
        return self.derived.name if self.derived else self.partition_by

    @property
    def partition_text(self) -> Column:
        """The partition value as a string, so that any date round-trips through Python."""
        return col(quote_name(self.partition_name)).cast("string")

    @property
    def stored_columns(self) -> StructType:
        """All columns in catalog order, with the partition column last."""
        fields = (
            [*self.columns, self.derived.field] if self.derived else self.columns.fields
        )
        partition_col = (self.partition_name or "").lower()
        return StructType(
            sorted(fields, key=lambda column: column.name.lower() == partition_col)
        )

    def stored_form(self, df: DataFrame) -> DataFrame:
        """Align a DataFrame to the table schema by name and add any derived partition column."""
        if self.derived:
            return align_to_schema(df, self.columns).withColumn(
                self.derived.name, expr(self.derived.sql)
            )
        return align_to_schema(df, self.stored_columns)

    def in_partitions(self, values: Sequence[str | None]) -> Column:
        """Build a filter on the given partition values that supports partition pruning."""
        name = quote_name(self.partition_name)
        dtype = self.stored_columns[-1].dataType.simpleString()
        literals = [
            f"CAST({quote_text(v)} AS {dtype})" for v in values if v is not None
        ]
        filters = [f"{name} IN ({', '.join(literals)})"] if literals else ["false"]
        return expr(
            " OR ".join([*filters, f"{name} IS NULL"] if None in values else filters)
        )

    def after_run(self, run: int) -> Layout:
        """Return a copy with the run number in a property, committed along with the run's data."""
        return replace(
            self, properties={**self.properties, _LAST_RUN_PROPERTY: str(run)}
        )

    def has_run(self, run: int) -> bool:
        """Return whether this run or a later one has been committed."""
        return _LAST_RUN_PROPERTY in self.properties and run <= int(
            self.properties[_LAST_RUN_PROPERTY]
        )


@dataclass(frozen=True)
class Schema:
    """A namespace of tables and views.

    Data is stored in a dedicated subdirectory of ``folder`` or the session's warehouse directory.
    """

    spark: SparkSession = field(repr=False, compare=False)
    name: str
    folder: str | None = None
    catalog: str = "spark_catalog"
    read_only: bool = False

    def __str__(self) -> str:
        return f"{quote_name(self.catalog)}.{quote_name(self.name)}"

    @property
    def location(self) -> str:
        """The storage location of the schema, which must exist."""
        return unquote(self.spark.catalog.getDatabase(str(self)).locationUri)

    def beside(self, suffix: str) -> Schema:
        """Return a sibling schema with a suffixed name, in the same catalog and base directory."""
        return replace(self, name=self.name + suffix)

    def for_sources(self) -> Schema:
        """Return the sibling schema where the sources of this schema's models are registered."""
        return self.beside("_sources")

    def relation(self, name: str) -> Relation:
        """Return a reference to a table or view in this schema, whether or not it exists."""
        return Relation(self, name)

    def exists(self) -> bool:
        """Return whether the schema exists in the catalog (case-insensitive)."""
        return self.spark.catalog.databaseExists(str(self))

    def create(self) -> Schema:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self}"
        if self.folder:
            statement += " LOCATION " + quote_text(
                f"{self.folder.rstrip('/')}/{self.name}.db"
            )
        self.spark.sql(statement)
        return self

    def drop(self) -> None:
        """Drop the schema if it exists, including its views, tables and their data."""
        if self.read_only:
            raise ReadOnlyRelationError(f"{self} is read-only")
        self.spark.sql(f"DROP SCHEMA IF EXISTS {self} CASCADE")

    def relations(self) -> list[Relation]:
        """List tables and views, sorted by name. Raises if the schema does not exist."""
        tables = self.spark.sql(f"SHOW TABLES IN {self}").collect()
        names = sorted(row.tableName for row in tables if not row.isTemporary)
        return [self.relation(name) for name in names]


@dataclass(frozen=True)
class Relation:
    """A reference to a table or view. ``str()`` returns its quoted, fully qualified SQL name."""

    schema: Schema
    name: str

    def __str__(self) -> str:
        return f"{self.schema}.{quote_name(self.name)}"

    @property
    def spark(self) -> SparkSession:
        """The session used to read and write the relation."""
        return self.schema.spark

    def sibling(self, suffix: str) -> Relation:
        """Return a suffixed relation in the same schema, such as a staging or quarantine table."""
        return replace(self, name=self.name + suffix)

    def in_session(self, spark: SparkSession) -> Relation:
        """Return this relation bound to another session that shares the catalog."""
        return replace(self, schema=replace(self.schema, spark=spark))

    def exists(self) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(str(self))

    def kind(self) -> str | None:
        """Return ``"table"``, ``"view"``, or None if the relation does not exist."""
        table_type = self._table_type()
        return table_type and (VIEW if table_type == "VIEW" else TABLE)

    def is_external(self) -> bool:
        """Return whether this is an external (unmanaged) table."""
        return self._table_type() == "EXTERNAL"

    def require_writable(self) -> None:
        """Raise for read-only sources and external tables, whose files are managed elsewhere."""
        if self.schema.read_only or self.is_external():
            raise ReadOnlyRelationError(f"{self} is read-only")

    def read(self, *, with_derived: bool = False) -> DataFrame:
        """Read the current data. Call again after a write, which may have replaced the files."""
        df = self.spark.table(str(self))
        derived = None if with_derived else DerivedPartition.of(df.schema[-1])
        return df.drop(derived.name) if derived else df

    def refresh(self) -> None:
        """Invalidate the cached schema and file listing, which other sessions can make stale."""
        if self.kind() == TABLE:
            self.spark.catalog.refreshTable(str(self))

    def layout(self) -> Layout:
        """Read columns, partitioning, comments and properties from the catalog."""
        details = self._details()
        partition_columns = details.get("partition_columns") or [None]
        is_unbucketed_parquet = (
            details.get("provider", "").lower() == "parquet"
            and "num_buckets" not in details
        )
        if not is_unbucketed_parquet or len(partition_columns) > 1:
            raise ValueError(
                f"{self} must be an unbucketed Parquet table with at most one partition column"
            )
        fields = [
            _to_declared_field(column) for column in self.read(with_derived=True).schema
        ]
        derived = DerivedPartition.of(fields[-1]) if partition_columns[0] else None
        return Layout(
            StructType(fields[:-1] if derived else fields),
            derived or partition_columns[0],
            details.get("comment") or None,
            _get_unredacted_properties(details),
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties, excluding those that Spark redacts as secrets."""
        return _get_unredacted_properties(self._details())

    def columns(self) -> StructType:
        """Return the columns as declared, including char/varchar lengths and comments."""
        return StructType([_to_declared_field(column) for column in self.read().schema])

    def comment(self) -> str | None:
        """Return the table or view comment, if any."""
        return self._details().get("comment") or None

    def create(self, layout: Layout) -> None:
        """Create an empty Parquet table with dynamic partition overwrite enabled."""
        self.require_writable()
        clauses = [
            f"CREATE TABLE {self} ({', '.join(map(_column_definition, layout.stored_columns))})",
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic')",
        ]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({quote_name(layout.partition_name)})")
        if layout.properties:
            clauses.append(_properties_clause(layout.properties))
        self._declare(" ".join(clauses) + _comment_clause(layout.comment))
        self.spark.catalog.refreshTable(str(self))

    def define_view(
        self,
        query: str,
        comment: str | None = None,
        column_comments: Mapping[str, str | None] | None = None,
    ) -> None:
        """Create or replace a view. If given, ``column_comments`` must list all columns in order."""
        self.require_writable()
        statement = f"CREATE OR REPLACE VIEW {self}"
        if column_comments:
            column_defs = (
                quote_name(c) + _comment_clause(text)
                for c, text in column_comments.items()
            )
            statement += f" ({', '.join(column_defs)})"
        self.spark.sql(f"{statement}{_comment_clause(comment)} AS {query}")

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Append columns without rewriting data. The new columns are null for existing rows."""
        definitions = [_column_definition(column) for column in fields]
        if definitions:
            self.require_writable()
            self._declare(f"ALTER TABLE {self} ADD COLUMNS ({', '.join(definitions)})")

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        if properties:
            self.require_writable()
            self.spark.sql(f"ALTER TABLE {self} SET {_properties_clause(properties)}")

    def unset_properties(self, names: Iterable[str]) -> None:
        """Remove table properties, ignoring any that are not set."""
        if quoted_names := ", ".join(map(quote_text, names)):
            self.require_writable()
            self.spark.sql(
                f"ALTER TABLE {self} UNSET TBLPROPERTIES IF EXISTS ({quoted_names})"
            )

    def partitions(self) -> list[str | None]:
        """List a partitioned table's partition values as strings, without scanning any files."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self}").collect()
        values = [unquote(row[0].partition("=")[2]) for row in rows]
        return [None if value == _NULL_PARTITION else value for value in values]

    def drop_partitions(self, name: str, values: Iterable[str | None]) -> None:
        """Drop any partitions where column ``name`` has one of the values, given as strings."""
        if specs := [
            f"PARTITION ({quote_name(name)} = {quote_text(value)})" for value in values
        ]:
            self.require_writable()
            self.spark.sql(f"ALTER TABLE {self} DROP IF EXISTS {', '.join(specs)}")

    def drop(self, kind: str | None = None) -> None:
        """Drop the relation if it exists. ``kind`` defaults to table; a mismatch is an error.

        Also drops rollback tables left by an interrupted write, so stale rows cannot be restored.
        """
        if kind not in (None, TABLE, VIEW):
            raise ValueError(f"kind must be {TABLE!r} or {VIEW!r}, not {kind!r}")
        self._drop(kind or TABLE)
        for suffix in commits.ROLLBACK_SUFFIXES:
            self.sibling(suffix).discard()

    def discard(self) -> None:
        """Drop this table or view if it exists, leaving any rollback tables in place."""
        if kind := self.kind():
            self._drop(kind)

    def truncate(self) -> None:
        """Truncate the table and clear its last-run property so earlier runs can be reloaded."""
        commits.rollback_pending_write(self)
        self.spark.sql(f"TRUNCATE TABLE {self}")
        self.unset_properties([_LAST_RUN_PROPERTY])

    def rename(self, target: Relation) -> None:
        """Rename a table or view, within or across schemas. The target must not exist."""
        commits.rollback_pending_write(self)
        commits.rollback_pending_write(target)
        if target.exists():
            raise RelationExistsError(f"Cannot rename {self}: {target} exists")
        if str(target.schema).lower() == str(self.schema).lower():
            self.relabel(target, self.kind() or TABLE)
        else:
            self._move(target)

    def relabel(self, target: Relation, kind: str = TABLE) -> None:
        """Rename within the schema as part of a write, without rolling back pending writes."""
        new_name = f"{quote_name(target.schema.name)}.{quote_name(target.name)}"
        self.spark.sql(f"ALTER {kind} {self} RENAME TO {new_name}")
        if kind == TABLE:
            self.spark.catalog.refreshTable(str(target))
            # The in-memory catalog updates partition paths by string replacement, which breaks if
            # a parent directory's name contains a space or starts with the table name.
            if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
                target.repair_partitions()

    def repair_partitions(self) -> None:
        """Sync the catalog's partition metadata with the table's directories."""
        if self._details().get("partition_columns"):
            self.spark.sql(f"REPAIR TABLE {self} SYNC PARTITIONS")

    def _drop(self, kind: str) -> None:
        if self.schema.read_only:
            raise ReadOnlyRelationError(f"{self} is read-only")
        self.spark.sql(f"DROP {kind} IF EXISTS {self}")

    def _move(self, target: Relation) -> None:
        """Copy, then drop the original, since the catalog cannot rename across schemas."""
        if self.kind() == VIEW:
            details = self._details()
            comments = {
                column["name"]: column.get("comment") for column in details["columns"]
            }
            with session_settings(self.spark, _get_parser_settings(details)):
                target.define_view(
                    details["view_text"], details.get("comment"), comments
                )
            self.drop(VIEW)
            return
        staging = target.sibling(f"__move_{uuid.uuid4().hex[:8]}")
        layout = self.layout()
        staging.create(layout)
        try:
            commits.insert(staging, layout, self.read(), arranged=True)
            staging.relabel(target)
        finally:
            staging.discard()
        self.drop()

    def _declare(self, statement: str) -> None:
        """Run DDL with TIMESTAMP resolved to TIMESTAMP_LTZ, regardless of the session default."""
        with session_settings(self.spark, {"spark.sql.timestampType": "TIMESTAMP_LTZ"}):
            self.spark.sql(statement)

    def _table_type(self) -> str | None:
        return (
            self.spark.catalog.getTable(str(self)).tableType if self.exists() else None
        )

    def _details(self) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self} AS JSON").first()[0]
        )


def _to_declared_field(column: StructField) -> StructField:
    declared_type = column.metadata.get(_CHAR_VARCHAR_METADATA_KEY)
    comment = column.metadata.get("comment")
    data_type = DataType.fromDDL(declared_type) if declared_type else column.dataType
    return StructField(
        column.name, data_type, metadata={"comment": comment} if comment else None
    )


def _get_unredacted_properties(details: Mapping[str, Any]) -> dict[str, str]:
    return {
        k: v
        for k, v in details.get("table_properties", {}).items()
        if v != _REDACTED_VALUE
    }


def _column_definition(column: StructField) -> str:
    name_and_type = StructType([StructField(column.name, column.dataType)]).toDDL()
    return name_and_type + _comment_clause(column.metadata.get("comment"))


def _comment_clause(comment: str | None) -> str:
    return f" COMMENT {quote_text(comment)}" if comment else ""


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{quote_text(name)} = {quote_text(value)}"
        for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _get_parser_settings(view_details: Mapping[str, Any]) -> dict[str, str]:
    """Return a view's stored ANSI and time zone settings, which affect its SQL semantics."""
    view_conf = view_details.get("view_creation_spark_configuration", {})
    prefixes = ("spark.sql.ansi.", "spark.sql.session.timeZone")
    return {
        name: value for name, value in view_conf.items() if name.startswith(prefixes)
    }
