"""SCD Type 2 history tables, with one row per record version and its validity interval.

A version is open (current) while its ``valid_to`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    raise_error,
    struct,
    when,
)

from martwright.functions.names import column, columns
from martwright.operators.joins import (
    LargeJoinSide,
    has_non_null_key,
    measure_size_bytes,
)


def build_candidate_versions(
    extract_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    valid_from: Column,
) -> DataFrame:
    """Build one open candidate version per key from an extract.

    Duplicates and rows with a null key or ``valid_from`` are dropped. Conflicting rows for the same
    key fail the query, since picking one arbitrarily would corrupt the history.
    """
    versions_df = extract_df.select(
        *columns([*keys, *tracked_cols]), valid_from.alias("valid_from")
    )
    values = struct(*columns([*tracked_cols, "valid_from"]))
    error_message = concat_ws(
        " ", lit("The extract has conflicting rows for key"), *columns(keys)
    )
    consistent_values = when(F.min(values) == F.max(values), F.min(values))
    return (
        versions_df.filter(has_non_null_key([*keys, "valid_from"]))
        .groupBy(*columns(keys))
        .agg(consistent_values.otherwise(raise_error(error_message)).alias("_values"))
        .select(*columns(keys), "_values.*")
        .withColumn(
            "valid_to", lit(None).cast(versions_df.schema["valid_from"].dataType)
        )
    )


def update_history_by_timestamp(
    history_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Supersede each open version whose candidate has a strictly later ``valid_from``.

    Records missing from the extract stay open.
    """
    new_valid_from = col("offered.valid_from")
    return _advance(
        history_df,
        candidates_df,
        keys,
        when(new_valid_from > col("open.valid_from"), new_valid_from),
    )


def update_history_by_columns(
    history_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    extracted_at: Column,
) -> DataFrame:
    """Close open versions that are changed in or missing from a full extract, and insert new ones."""

    def tracked_values(side: str) -> Column:
        return struct(*[col(side)[name] for name in tracked_cols])

    is_deleted_or_changed = isnull("offered") | (
        tracked_values("open") != tracked_values("offered")
    )
    is_newer = extracted_at > col("open.valid_from")
    return _advance(
        history_df,
        candidates_df,
        keys,
        when(is_deleted_or_changed & is_newer, extracted_at),
    )


def join_as_of(
    df: DataFrame,
    extracts_df: DataFrame,
    keys: Sequence[str],
    extracted_at_col: str,
    as_of: Column,
) -> DataFrame:
    """Left join each row to the latest extract row for its key at or before ``as_of``.

    Each extract row is valid until the next one for its key, so a row has at most one match and
    no ranking is needed after the join. Each window partition holds one row per extract.
    """
    next_extracted_at = lead(column(extracted_at_col)).over(
        Window.partitionBy(*columns(keys)).orderBy(column(extracted_at_col))
    )
    intervals_df = extracts_df.distinct().withColumn("_until", next_extracted_at)
    in_interval = (column(extracted_at_col) <= as_of) & (
        isnull("_until") | (as_of < col("_until"))
    )
    size_bytes = measure_size_bytes(
        extracts_df.withColumn("_until", column(extracted_at_col))
    )
    return (
        LargeJoinSide(df, keys)
        .join(intervals_df, "left", size=size_bytes, where=in_interval)
        .drop("_until")
    )


def _advance(
    history_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    valid_to: Column,
) -> DataFrame:
    """Join each key's ``open`` and candidate (``offered``) versions, closing the open one at ``valid_to``.

    The candidate is inserted if the open version gets closed or does not exist. Already closed
    versions bypass the join.
    """

    def pack_versions(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *columns(keys), struct(*columns(history_df.columns)).alias(side)
        )

    is_open = isnull("valid_to")
    joined_df = pack_versions(history_df.filter(is_open), "open").join(
        pack_versions(candidates_df, "offered"), list(keys), "full"
    )
    output_versions = array(
        col("open").withField("valid_to", valid_to),
        when(isnull("open") | valid_to.isNotNull(), col("offered")),
    )
    versions_df = joined_df.select(explode(output_versions).alias("version")).filter(
        isnotnull("version")
    )
    return history_df.filter(~is_open).unionByName(versions_df.select("version.*"))
