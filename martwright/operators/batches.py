"""Split a backlog into its individual batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame

from martwright.functions.names import column


def iter_sorted_batches(
    df: DataFrame, batch_column: str
) -> Iterator[tuple[Any, DataFrame]]:
    """Yield each distinct batch number or date with its rows, in ascending order.

    Only the batch ids are collected to the driver, one per downstream write.
    """
    batch_ids = [row[0] for row in df.select(column(batch_column)).distinct().collect()]
    if None in batch_ids:
        raise ValueError(f"Rows without a {batch_column} belong to no batch")
    for batch_id in sorted(batch_ids):
        yield batch_id, df.filter(column(batch_column) == batch_id)
