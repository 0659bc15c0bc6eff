"""Global row numbering in sort order."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from martwright.session import checkpoint


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str = "row_no"
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 and following ``order_by``.

    ``row_number`` over an unpartitioned window would sort everything in one task. Instead, each
    task sorts and numbers one range partition, offset by the row counts of earlier partitions.
    The input partition ID breaks ties, so large groups of duplicates can span several partitions.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (max(partition_stats, default=[0])[0] + 1)
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count

    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_range"))
    return sorted_df.select((col("_id") + offset).alias(output_column), "*").drop(
        "_range", "_id"
    )
