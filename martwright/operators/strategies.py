"""Merge and delete+insert as functions from stored rows and a batch to the new rows.

Keys are used for matching and never enforced, so either side may repeat one:

==============================  ====================  ==============
Rows with the same key          merge                 delete+insert
==============================  ====================  ==============
m stored, none in the batch     m stay                m stay
none stored, n in the batch     n are inserted        n are inserted
m stored, one in the batch      m, all updated        the one
m stored, n > 1 in the batch    the batch is refused  the n
a null in any part of the key   never matches         never matches
==============================  ====================  ==============

Both start from the keys that the two sides share, which are found from the key columns alone.
They are usually few even when the batch is large, and then the stored rows are never shuffled.
With tens of millions of keys, a Bloom filter still keeps most other stored rows out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from martwright.errors import AmbiguousMergeError
from martwright.functions.names import column, columns
from martwright.operators.joins import (
    LargeJoinSide,
    fits_broadcast,
    has_non_null_key,
    total_bytes,
)
from martwright.session import checkpoint_with_metrics, shuffle_partitions

_STORED_COUNT_COLUMN = "_stored_rows"
_BATCH_COUNT_COLUMN = "_batch_rows"
_COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class MatchedKeys:
    """The keys present in both a table and a batch.

    Attributes:
        in_range: A cheap predicate that every row with a matched key satisfies.
        counts: One row per key, with its stored and batch row counts.
        size: The size of ``counts`` in bytes.
        stored_rows: The number of stored rows with a matched key.
        most_copies: The maximum number of stored rows for any one matched key.
        batch_rows: The number of batch rows with a matched key.
        ambiguous_keys: The number of matched keys with multiple batch rows.
    """

    keys: tuple[str, ...]
    in_range: Column
    counts: DataFrame
    size: int
    key_count: int
    stored_rows: int
    most_copies: int
    batch_rows: int
    ambiguous_keys: int

    def rows_matched(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that the batch replaces."""
        candidates = LargeJoinSide(stored.filter(self.in_range), self.keys)
        return candidates.join(
            self.counts, "left_semi", size=self.size, key_count=self.key_count
        )

    def rows_unmatched(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that have no match in the batch."""
        large_side = LargeJoinSide(stored, self.keys)
        return large_side.join(
            self.counts, "left_anti", size=self.size, key_count=self.key_count
        )

    def require_unambiguous(self) -> None:
        """Raise if a stored key matches multiple batch rows, even identical ones."""
        if self.ambiguous_keys:
            ambiguous = self.counts.filter(col(_BATCH_COUNT_COLUMN) > 1).select(
                *columns(self.keys)
            )
            raise AmbiguousMergeError(
                f"The batch has several rows for {self.ambiguous_keys} stored keys, "
                f"such as {ambiguous.first().asDict()}"
            )


def key_summary_aggregates(batch: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Return the aggregate expressions for the batch summary that :func:`find_matched_keys` needs.

    A caller that already writes the batch can compute them during that write.
    """
    key_schema = batch.select(*columns(keys)).schema
    aggregates = {
        "key_bytes": total_bytes(key_schema),
        "keyed_rows": count_if(has_non_null_key(keys)),
    }
    for index, field in enumerate(key_schema):
        if isinstance(field.dataType, (IntegralType, DateType)):
            aggregates[f"least_{index}"] = F.min(column(field.name))
            aggregates[f"greatest_{index}"] = F.max(column(field.name))
    return aggregates


def find_matched_keys(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    summary: Mapping[str, Any] | None = None,
) -> MatchedKeys:
    """Count the stored rows and batch rows for every key present on both sides.

    Counts are partially aggregated before the shuffle, so a hot key shuffles one row per task.
    """
    if summary is None:
        aggregates = [
            expr.alias(name)
            for name, expr in key_summary_aggregates(batch, keys).items()
        ]
        summary = batch.agg(*aggregates).first().asDict()

    # When keys increase over time, filtering on the batch's key range lets Parquet skip old files.
    in_range = has_non_null_key(keys)
    for index, key in enumerate(columns(keys)):
        if f"least_{index}" in summary:
            in_range &= key.between(
                summary[f"least_{index}"], summary[f"greatest_{index}"]
            )
    stored_keys = stored.select(*columns(keys)).filter(in_range)
    batch_keys = batch.select(*columns(keys)).filter(has_non_null_key(keys))
    if fits_broadcast(stored.sparkSession, summary["key_bytes"]):
        stored_keys = stored_keys.join(broadcast(batch_keys), list(keys), "left_semi")
    else:
        stored_keys, _ = LargeJoinSide(stored_keys, keys).sift(
            batch_keys, summary["keyed_rows"]
        )

    is_stored = col("_is_stored")
    counts = (
        stored_keys.withColumn("_is_stored", lit(True))
        .unionByName(batch_keys.withColumn("_is_stored", lit(False)))
        .groupBy(*columns(keys))
        .agg(
            count_if(is_stored).alias(_STORED_COUNT_COLUMN),
            count_if(~is_stored).alias(_BATCH_COUNT_COLUMN),
        )
        .filter((col(_STORED_COUNT_COLUMN) > 0) & (col(_BATCH_COUNT_COLUMN) > 0))
    )
    counts, metrics = checkpoint_with_metrics(
        counts,
        size=total_bytes(counts.schema),
        key_count=count("*"),
        stored_rows=coalesce(F.sum(_STORED_COUNT_COLUMN), lit(0)),
        most_copies=coalesce(F.max(_STORED_COUNT_COLUMN), lit(0)),
        batch_rows=coalesce(F.sum(_BATCH_COUNT_COLUMN), lit(0)),
        ambiguous_keys=count(when(col(_BATCH_COUNT_COLUMN) > 1, 1)),
    )
    return MatchedKeys(tuple(keys), in_range, counts, **metrics)


def delete_insert(
    stored: DataFrame, batch: DataFrame, shared: MatchedKeys
) -> DataFrame:
    """Delete the stored rows that match a batch key, then insert all batch rows."""
    return shared.rows_unmatched(stored).unionByName(batch)


def merge(stored: DataFrame, batch: DataFrame, shared: MatchedKeys) -> DataFrame:
    """Upsert the batch: update every matched stored row and insert the unmatched batch rows.

    An update overwrites all columns, so m updated rows become m copies of their batch row.
    """
    shared.require_unambiguous()
    if shared.most_copies > 1:
        duplicate_keys = shared.counts.filter(col(_STORED_COUNT_COLUMN) > 1).drop(
            _BATCH_COUNT_COLUMN
        )
        batch_with_counts = LargeJoinSide(batch, shared.keys).join(
            duplicate_keys, "left", size=shared.size
        )
        batch = _replicate_rows(
            batch_with_counts.fillna(1, [_STORED_COUNT_COLUMN]), shared
        ).select(*columns(batch.columns))
    return delete_insert(stored, batch, shared)


def _replicate_rows(df: DataFrame, shared: MatchedKeys) -> DataFrame:
    """Repeat each row by its stored row count, splitting hot keys into chunks across tasks."""
    num_copies = col(_STORED_COUNT_COLUMN)
    if shared.most_copies > _COPIES_PER_CHUNK:
        chunk_starts = sequence(lit(0), num_copies - 1, lit(_COPIES_PER_CHUNK))
        df = df.withColumn("_made", explode(chunk_starts)).repartition(
            shuffle_partitions(df.sparkSession), "_made", spark_partition_id()
        )
        num_copies = least(num_copies - col("_made"), lit(_COPIES_PER_CHUNK))
    return df.withColumn("_copy", explode(sequence(lit(1), num_copies.cast("int"))))
