"""Row-level reconciliation of two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, struct

from martwright.functions.names import columns
from martwright.operators.columns import align_to_schema, comparable


def reconcile(expected: DataFrame, actual: DataFrame, *group_by: Column) -> DataFrame:
    """Count the matching, missing and surplus rows of ``actual`` against ``expected`` per group.

    Rows are compared on all columns of ``expected``. The comparison is null-safe and counts every
    duplicate, so no key is needed. Duplicates are aggregated before the shuffle.
    """
    row_struct = struct(*map(comparable, expected.schema)).alias("_row")
    is_expected = col("_is_expected")
    row_counts = (
        expected.withColumn("_is_expected", lit(True))
        .unionByName(
            align_to_schema(actual, expected.schema).withColumn(
                "_is_expected", lit(False)
            )
        )
        .groupBy(*group_by, row_struct)
        .agg(
            count_if(is_expected).alias("_expected"),
            count_if(~is_expected).alias("_actual"),
        )
    )
    match_count = least("_expected", "_actual")
    return row_counts.groupBy(*columns(row_counts.columns[: len(group_by)])).agg(
        F.sum(match_count).alias("matching_rows"),
        F.sum(col("_expected") - match_count).alias("missing_rows"),
        F.sum(col("_actual") - match_count).alias("surplus_rows"),
    )
