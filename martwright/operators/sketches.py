"""Aggregations based on compact sketches that each task builds from its own partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from martwright.functions.names import columns
from martwright.session import shuffle_partitions

_SKETCH_DEPTH = 3
# Counters per possible heavy hitter. The worst-case false positive rate is 1 in 8 ** 3.
_COUNTERS_PER_KEY = 8


def group_for_partial_sketches(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by keys and salt for the first of two sketch stages. The second groups by keys only.

    The scan keeps its full parallelism. Each key's per-task sketches are merged in as many buckets
    as there are shuffle partitions, so no single task has to merge them all.
    """
    salt = spark_partition_id() % shuffle_partitions(df.sparkSession)
    return df.withColumn("_place", salt).groupBy(*columns(keys), "_place")


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Return the keys that account for more than ``share`` of all rows, with their ``row_count``.

    A count-min sketch selects candidates with no false negatives. Each task shuffles at most its
    counters, which are summed in parallel. A second scan counts only the candidates. Null is
    treated as a regular value.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    width = math.ceil(_COUNTERS_PER_KEY / share)
    threshold = df.count() * share
    counter_ids = [
        pmod(xxhash64(lit(sketch_row), *columns(keys)), lit(width)) + sketch_row * width
        for sketch_row in range(_SKETCH_DEPTH)
    ]
    sketch = (
        df.select(explode(array(*counter_ids)).alias("counter"))
        .groupBy("counter")
        .count()
    )
    # Fewer than 1 / share counters in each sketch row can exceed the threshold.
    heavy_ids = ", ".join(
        str(row.counter) for row in sketch.filter(col("count") > threshold).collect()
    )
    candidates = df.select(*columns(keys))
    for counter_id in counter_ids:
        candidates = candidates.withColumn("_counter", counter_id).filter(
            f"_counter IN ({heavy_ids or -1})"
        )
    counts = candidates.groupBy(*columns(keys)).agg(count("*").alias("row_count"))
    return counts.filter(col("row_count") > threshold)
