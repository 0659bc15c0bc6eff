"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, struct

from martwright.functions.names import columns
from martwright.operators.columns import comparable, is_orderable, require_columns
from martwright.operators.joins import LargeJoinSide, fits_broadcast, total_bytes
from martwright.session import checkpoint_with_metrics


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, sorting nulls first and strings by code point.

    The remaining columns break ties, so the result does not depend on input order. ``count_as``
    adds a column with the number of input rows per key. Partial aggregation runs before the
    shuffle, so a hot key shuffles only one row per task.
    """
    require_columns(df, [*keys, *order_by])
    fields = {field.name.lower(): field for field in df.schema}
    sort_names = dict.fromkeys([*map(str.lower, order_by), *fields])
    sort_fields = [
        fields[name] for name in sort_names if name not in map(str.lower, keys)
    ]
    values = struct(*columns(field.name for field in sort_fields))
    if all(is_orderable(field.dataType) for field in sort_fields):
        latest_row = F.max(values)
    else:
        latest_row = max_by(values, struct(*map(comparable, sort_fields)))

    count_columns = [count_as] if count_as else []
    deduplicated = df.groupBy(*columns(keys)).agg(
        latest_row.alias("_winner"), *[count("*").alias(name) for name in count_columns]
    )
    output_columns = [*df.columns, *count_columns]
    return (
        deduplicated.select("*", "_winner.*")
        .select(*columns(output_columns))
        .toDF(*output_columns)
    )


def deduplicate_mostly_unique(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Like :func:`latest_per_key`, but for materialized rows with non-null, mostly unique keys.

    Duplicate keys are found from the key columns alone. Only their rows are ranked; the rest are
    neither sorted nor shuffled. If even a Bloom filter of the duplicate keys is too large to
    broadcast, splitting would itself shuffle every row, so all rows are ranked in one shuffle.
    """
    duplicate_keys = (
        df.groupBy(*columns(keys)).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        duplicate_keys, size=total_bytes(duplicate_keys.schema), count=count("*")
    )
    large_side = LargeJoinSide(df, keys)
    if fits_broadcast(df.sparkSession, metrics["size"]):
        candidates, unique_rows = (
            large_side.join(duplicate_keys, how, size=metrics["size"])
            for how in ("left_semi", "left_anti")
        )
    else:
        candidates, unique_rows = large_side.sift(duplicate_keys, metrics["count"])
    if unique_rows is None:
        return latest_per_key(df, keys, order_by, count_as)
    if count_as:
        unique_rows = unique_rows.withColumn(count_as, lit(1).cast("bigint"))
    return unique_rows.unionByName(latest_per_key(candidates, keys, order_by, count_as))
