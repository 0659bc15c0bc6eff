"""Incremental aggregates that can be updated without rescanning previously processed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame

from martwright.catalog.partitioning import Partitioning
from martwright.functions.names import column, columns


@dataclass(frozen=True)
class Rollup:
    """The grouping keys and per-measure aggregate functions used to merge partial aggregates.

    Counts merge with ``sum``, extremes with ``min`` or ``max``, and sketches with a union.
    ``partition_by`` partitions the stored aggregate and must be derivable from the keys.
    """

    keys: tuple[str, ...]
    measures: Mapping[str, Callable[[Column], Column]]
    partition_by: Partitioning = None

    def total(self, *partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group. Null keys are grouped like any other."""
        aggregates = [
            agg_func(column(name)).alias(name)
            for name, agg_func in self.measures.items()
        ]
        return (
            reduce(DataFrame.unionByName, partials)
            .groupBy(*columns(self.keys))
            .agg(*aggregates)
        )
