"""Partition columns derived from a table's other columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, IntegerType, StructField

from martwright.functions.names import quote_name

_DERIVED_COMMENT_PREFIX = "Partition derived as "


@dataclass(frozen=True)
class DerivedPartition:
    """A partition column and the SQL expression that computes it on every write.

    The column is a storage detail: models do not output it, and ``Relation.read`` and the data
    dictionary omit it. SQL queries see it as the last column and can use it for partition pruning.
    """

    name: str
    sql: str
    data_type: DataType

    @classmethod
    def of(cls, column: StructField) -> DerivedPartition | None:
        """Parse a derived partition from a column's comment, or return ``None`` if not derived."""
        comment = column.metadata.get("comment") or ""
        if not comment.startswith(_DERIVED_COMMENT_PREFIX):
            return None
        return cls(
            column.name, comment.removeprefix(_DERIVED_COMMENT_PREFIX), column.dataType
        )

    @property
    def field(self) -> StructField:
        """The column definition as stored in the catalog."""
        return StructField(
            self.name,
            self.data_type,
            metadata={"comment": _DERIVED_COMMENT_PREFIX + self.sql},
        )


Partitioning = str | DerivedPartition | None


def date_of(time_column: str, name: str) -> DerivedPartition:
    """Partition by the date of a time column.

    ``TIMESTAMP_LTZ`` values use the UTC date, so partitions do not depend on the session time zone.
    """
    quoted_column = quote_name(time_column)
    utc_date_sql = f"date_from_unix_date(int(floor(unix_seconds(to_timestamp_ltz({quoted_column})) / 86400)))"
    return DerivedPartition(
        name,
        f"if(typeof({quoted_column}) = 'timestamp', {utc_date_sql}, date({quoted_column}))",
        DateType(),
    )


def bucket_of(
    keys: Sequence[str], num_buckets: int = 16, name: str = "key_bucket"
) -> DerivedPartition:
    """Partition by a hash of the key columns, for tables without a suitable date column."""
    quoted_keys = ", ".join(map(quote_name, keys))
    return DerivedPartition(
        name, f"int(pmod(xxhash64({quoted_keys}), {num_buckets:d}))", IntegerType()
    )
