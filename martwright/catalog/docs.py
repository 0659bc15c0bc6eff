"""Table and column descriptions, stored as comments in the catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from martwright.catalog.relations import Layout, Relation
from martwright.functions.names import quote_name, quote_text
from martwright.session import report_frame


@dataclass(frozen=True)
class Docs:
    """Descriptions of a relation and its columns."""

    description: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def for_columns(self, names: Sequence[str]) -> dict[str, str | None]:
        """Map each column name to its description or ``None``, matching case-insensitively."""
        descriptions = {name.lower(): text for name, text in self.columns.items()}
        return {name: descriptions.get(name.lower()) for name in names}

    def applied_to(self, layout: Layout) -> Layout:
        """Return a copy of the layout with these descriptions as comments, for table creation."""
        comments = self.for_columns(layout.columns.names)
        fields = [
            StructField(
                column.name,
                column.dataType,
                metadata={"comment": comments[column.name]},
            )
            for column in layout.columns
        ]
        return replace(layout, columns=StructType(fields), comment=self.description)


def persist_docs(table: Relation, docs: Docs) -> None:
    """Update an existing table's comments, clearing any that are no longer in ``docs``.

    Spark cannot alter a partition column, so its comment only changes on a full rebuild.
    """
    table.require_writable()
    layout = table.layout()
    if layout.comment != docs.description:
        table.spark.sql(f"COMMENT ON TABLE {table} IS {quote_text(docs.description)}")
    for name, comment in docs.for_columns(layout.columns.names).items():
        if (
            layout.columns[name].metadata.get("comment") != comment
            and name != layout.partition_by
        ):
            alter_clause = (
                f"ALTER COLUMN {quote_name(name)} COMMENT {quote_text(comment or '')}"
            )
            table.spark.sql(f"ALTER TABLE {table} {alter_clause}")


def read_docs(relation: Relation) -> DataFrame:
    """Return one description row per column, plus one for the relation (null ``column_name``)."""
    rows = [(None, relation.comment())]
    rows += [
        (column.name, column.metadata.get("comment")) for column in relation.columns()
    ]
    return report_frame(relation.spark, rows, "column_name string, description string")
