"""Data quality checks. Each returns its violations, so an empty result means it passed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from martwright.functions.names import column

# Reads another source or model by name, for cross-table checks.
Reader = Callable[[str], DataFrame]

CHECK_RESULT_SCHEMA = "column_name string, check_name string, failures bigint, failing_rows bigint, status string"


def value_counts(df: DataFrame, col_name: str, *extra_aggs: Column) -> DataFrame:
    """Return ``row_count`` and any extra aggregates for each non-null value of a column."""
    grouped = df.filter(column(col_name).isNotNull()).groupBy(column(col_name))
    return grouped.agg(count("*").alias("row_count"), *extra_aggs)


def find_duplicate_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the non-null values that occur in more than one row."""
    return value_counts(df, col_name).filter(col("row_count") > 1)


def find_null_rows(df: DataFrame, col_name: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(column(col_name).isNull())


def find_orphan_values(
    df: DataFrame, col_name: str, parent_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the non-null values that are missing from the same column of ``parent_df``.

    Both sides are reduced to one row per value first, to avoid hot keys in the join.
    """
    parent_keys_df = parent_df.select(column(col_name)).distinct()
    return value_counts(df, col_name, *extra_aggs).join(
        parent_keys_df, col_name, "left_anti"
    )


@dataclass(frozen=True)
class Check(ABC):
    """Base class for column-level checks that a model can declare."""

    name: ClassVar[str]
    column: str

    @abstractmethod
    def failures(self, df: DataFrame, read_table: Reader) -> DataFrame:
        """Return one row per failure, with the number of affected rows in ``row_count``."""

    def outcome(self, df: DataFrame, read_table: Reader) -> DataFrame:
        """Aggregate the failures into exactly one summary row."""
        return self.failures(df, read_table).agg(
            lit(self.column).alias("column_name"),
            lit(self.name).alias("check_name"),
            count("*").alias("failures"),
            coalesce(F.sum("row_count"), lit(0)).alias("failing_rows"),
            when(count("*") == 0, "pass").otherwise("fail").alias("status"),
        )


class Unique(Check):
    """Check that values are unique. Each duplicated value is one failure; nulls are ignored."""

    name = "unique"

    def failures(self, df: DataFrame, read_table: Reader) -> DataFrame:
        return find_duplicate_values(
            df.select(column(self.column).alias("value")), "value"
        )


class NotNull(Check):
    """Check that the column has no nulls. Each row with a null is one failure."""

    name = "not_null"

    def failures(self, df: DataFrame, read_table: Reader) -> DataFrame:
        return find_null_rows(df, self.column).select(lit(1).alias("row_count"))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that non-null values are in ``values``. Each distinct invalid value is one failure."""

    name = "accepted_values"
    values: Sequence[Any]

    def failures(self, df: DataFrame, read_table: Reader) -> DataFrame:
        values_df = df.select(column(self.column).alias("value"))
        accepted = [value for value in self.values if value is not None]
        return value_counts(values_df.filter(~col("value").isin(accepted)), "value")


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against a parent table. Each orphan value is one failure."""

    name = "relationships"
    parent: str
    parent_column: str

    def failures(self, df: DataFrame, read_table: Reader) -> DataFrame:
        parent_df = read_table(self.parent).select(
            column(self.parent_column).alias("value")
        )
        return find_orphan_values(
            df.select(column(self.column).alias("value")), "value", parent_df
        )


def run_checks(
    df: DataFrame, checks: Sequence[Check], read_table: Reader | None = None
) -> DataFrame:
    """Return one result row per check. Other tables are read from the catalog by default."""
    if not checks:
        raise ValueError("Give at least one check to run")
    results = [
        check.outcome(df, read_table or df.sparkSession.table) for check in checks
    ]
    return reduce(DataFrame.unionByName, results)
