"""Compaction of the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from martwright.catalog import commits
from martwright.catalog.relations import Relation
from martwright.functions.names import column
from martwright.session import session_settings


def get_partition_stats(table: Relation) -> DataFrame:
    """Return the number of rows (``row_count``) and data files (``files``) in each partition."""
    partition_column = table.layout().partition_name
    if not partition_column:
        raise ValueError(f"{table} has no partitions")
    stored = table.read(with_derived=True)
    file_path = stored.metadataColumn("_metadata")["file_path"]
    return stored.groupBy(column(partition_column)).agg(
        count("*").alias("row_count"), count_distinct(file_path).alias("files")
    )


def compact(table: Relation, rows_per_file: int = 1_000_000) -> int:
    """Rewrite partitions that have too many files, and return the number of partitions rewritten.

    A partition of n rows may have up to ``ceil(n / rows_per_file)`` files. Partitions within that
    limit are untouched, so compaction is idempotent. A failed run leaves the existing rows intact.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row")
    commits.recover_interrupted_write(table)
    layout = table.layout()
    max_files = ceil(col("row_count") / rows_per_file)
    fragmented_partitions = get_partition_stats(table).filter(col("files") > max_files)
    # Collects one row per partition, which is no larger than the catalog's partition listing.
    file_limits = dict(
        fragmented_partitions.select(layout.partition_text, max_files).collect()
    )
    # JSON serializes the null partition's key as "null".
    file_limit_map = from_json(lit(json.dumps(file_limits)), "map<string,bigint>")

    def repartition_into_files(df: DataFrame) -> DataFrame:
        """Assign rows to files round-robin. Unlike hashing, this also spreads exact duplicates."""
        num_files = file_limit_map[coalesce(layout.partition_text, lit("null"))]
        row_index = monotonically_increasing_id() + spark_partition_id()
        assigned = layout.stored_form(df).withColumn("_file", row_index % num_files)
        return assigned.repartition(column(layout.partition_name), "_file")

    if file_limits:
        with session_settings(table.spark, {"spark.sql.files.maxRecordsPerFile": "0"}):
            commits.replace_partitions(
                table, layout, list(file_limits), repartition_into_files, arranged=True
            )
    return len(file_limits)
