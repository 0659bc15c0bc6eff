"""Exact column statistics for choosing keys and data quality checks."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from martwright.functions.names import column
from martwright.operators.columns import comparable
from martwright.session import report_frame


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, and the count of its most common value.

    Columns of the same type are profiled together, so values keep their type, each column is read
    once, and a wide table needs no more shuffles than a narrow one.
    """
    df = df.select(*map(comparable, df.schema))
    indices_by_type = defaultdict(list)
    for index, (_, data_type) in enumerate(df.dtypes):
        indices_by_type[data_type].append(index)
    profiles = [
        _profile_column_group(df, indices) for indices in indices_by_type.values()
    ]

    # An empty table produces no counts, but its columns are still listed.
    column_names = report_frame(
        df.sparkSession,
        [(index, name.lower()) for index, name in enumerate(df.columns)],
        "place int, column_name string",
    )
    return (
        column_names.join(reduce(DataFrame.unionByName, profiles), "place", "left")
        .fillna(0)
        .withColumn("is_key", (col("null_count") == 0) & (col("top_count") <= 1))
        .drop("place")
    )


def _profile_column_group(df: DataFrame, indices: list[int]) -> DataFrame:
    selected = df.select(
        *[column(df.columns[index]).alias(str(index)) for index in indices]
    )
    frequencies = (
        selected.unpivot([], None, "place", "value")
        .groupBy(col("place").cast("int").alias("place"), "value")
        .count()
    )
    return frequencies.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("value"), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(isnotnull("value"), col("count"))).alias("top_count"),
    )
