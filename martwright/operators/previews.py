"""Dry-run previews of how pending batches would change a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, struct, when

from martwright.functions.names import columns
from martwright.operators.columns import comparable
from martwright.operators.joins import LargeJoinSide, has_non_null_key, total_bytes
from martwright.session import checkpoint_with_metrics


def preview_merge_actions(
    stored: DataFrame, batches: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Label each batch row with its merge action: ``insert``, ``update`` or ``conflict``.

    Adds ``merge_action``, plus ``target_rows`` and ``batch_rows``, the row counts for the key in
    the table and in the row's own batch. Each batch is compared with the table's current state.
    """
    batch_keys = [batch_column, *keys]
    batch_counts = _count_rows_by_key(
        batches.filter(has_non_null_key(keys)), batch_keys, "batch_rows"
    )
    stored_counts = _count_rows_by_key(
        LargeJoinSide(stored, keys).found_in(batches), keys, "target_rows"
    )
    counts = stored_counts.join(batch_counts, list(keys), "right")
    counts, metrics = checkpoint_with_metrics(counts, size=total_bytes(counts.schema))

    action = (
        when(col("target_rows") == 0, "insert")
        .when(col("batch_rows") == 1, "update")
        .otherwise("conflict")
    )
    return (
        LargeJoinSide(batches, batch_keys)
        .join(counts, "left", size=metrics["size"])
        .fillna({"target_rows": 0, "batch_rows": 1})
        .withColumn("merge_action", action)
    )


def detect_changed_columns(
    stored: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    batch_column: str,
    flags: Mapping[str, str],
) -> DataFrame:
    """Classify each key in each batch as ``new``, ``changed`` or ``same``.

    ``flags`` maps each output column to the column it compares. A column has changed if the two
    sides have different sets of values for the key, counting null as a value.

    The sets are never collected. Summary statistics resolve most keys; only those with multiple
    values and identical statistics on both sides are compared value by value.
    """
    batch_keys = [batch_column, *keys]
    batches = batches.filter(has_non_null_key(keys))
    stored = LargeJoinSide(stored, keys).found_in(batches)
    stats = _summarize_values(batches, batch_keys, flags, "_batch").join(
        _summarize_values(stored, keys, flags, "_stored"), list(keys), "left"
    )
    stats_differ = {flag: col("_batch")[flag] != col("_stored")[flag] for flag in flags}
    needs_exact_check = [
        ~stats_differ[flag] & col("_batch")[flag]["has_several"] for flag in flags
    ]
    compared, metrics = checkpoint_with_metrics(
        stats.withColumns(stats_differ).select(
            *columns([*batch_keys, *flags]),
            _any(needs_exact_check).eqNullSafe(True).alias("_is_open"),
        ),
        open_keys=count(when(col("_is_open"), 1)),
    )
    if metrics["open_keys"]:
        unresolved_keys = compared.filter("_is_open").select(*columns(batch_keys))
        exact_results = _compare_values(stored, batches, unresolved_keys, keys, flags)
        compared = (
            compared.filter(~col("_is_open"))
            .drop("_is_open")
            .unionByName(exact_results)
        )

    has_changed = _any(columns(flags))
    status = when(has_changed, "changed").when(~has_changed, "same").otherwise("new")
    return compared.select(
        *columns(batch_keys), status.alias("status"), *columns(flags)
    )


def _count_rows_by_key(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    return df.groupBy(*columns(keys)).agg(count("*").alias(output_column))


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions)


def _summarize_values(
    df: DataFrame, keys: Sequence[str], flags: Mapping[str, str], output_column: str
) -> DataFrame:
    """Compute the min, max, and multiple-value and null indicators for each key and column."""
    compared_schema = df.select(*columns(flags.values())).schema
    stats = [
        struct(
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (F.min(value) < F.max(value)).alias("has_several"),
            F.max(value.isNull()).alias("has_null"),
        ).alias(flag)
        for flag, value in zip(flags, map(comparable, compared_schema))
    ]
    return df.groupBy(*columns(keys)).agg(struct(*stats).alias(output_column))


def _compare_values(
    stored: DataFrame,
    batches: DataFrame,
    unresolved_keys: DataFrame,
    keys: Sequence[str],
    flags: Mapping[str, str],
) -> DataFrame:
    """Compare value sets by cardinality: they are equal if both match their intersection's size."""
    stored_values = _unpivot_distinct_values(
        LargeJoinSide(stored, keys).found_in(unresolved_keys), keys, flags
    )
    batch_values = _unpivot_distinct_values(
        LargeJoinSide(batches, unresolved_keys.columns).found_in(unresolved_keys),
        unresolved_keys.columns,
        flags,
    )
    batch_counts = (
        batch_values.join(
            stored_values.withColumn("_known", lit(1)), stored_values.columns, "left"
        )
        .groupBy(*columns(unresolved_keys.columns), "_flag")
        .agg(count("*").alias("_in_batch"), count("_known").alias("_in_both"))
    )
    stored_counts = _count_rows_by_key(stored_values, [*keys, "_flag"], "_in_stored")
    sets_differ = col("_in_both") < greatest("_in_batch", "_in_stored")
    return (
        batch_counts.join(stored_counts, [*keys, "_flag"])
        .groupBy(*columns(unresolved_keys.columns))
        .agg(
            *[F.max(sets_differ & (col("_flag") == flag)).alias(flag) for flag in flags]
        )
    )


def _unpivot_distinct_values(
    df: DataFrame, keys: Sequence[str], flags: Mapping[str, str]
) -> DataFrame:
    """Return one row per key, compared column and distinct value.

    Each column gets its own struct field, which preserves its type and makes joins null-safe.
    """
    compared_schema = df.select(*columns(flags.values())).schema
    value_fields = [
        when(col("_flag") == flag, comparable(field)).alias(flag)
        for flag, field in zip(flags, compared_schema)
    ]
    exploded = df.withColumn("_flag", explode(lit(list(flags))))
    return exploded.select(
        *columns(keys), "_flag", struct(*value_fields).alias("_value")
    ).distinct()
