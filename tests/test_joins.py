"""Tests that broadcast and salted lookup joins return the same rows and mitigate key skew."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from martwright.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    UNBOUNDED,
    LargeJoinSide,
    measure_size_bytes,
)
from martwright.session import session_settings
from tests.helpers import multiset, physical_plan, rows_per_task


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(24_000, numPartitions=8).select(key.alias("k"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_join, frame, skewed, how):
    lookup_df = frame(
        [(0, "hot"), (0, "too"), (1, "cold"), (None, "a"), (-5, "b")], "k int, v string"
    )
    assert multiset(LargeJoinSide(skewed, ["k"]).join(lookup_df, how)) == multiset(
        skewed.join(lookup_df, "k", how)
    )


def test_semi_and_anti_joins_ignore_duplicate_and_null_lookup_keys(either_join, frame):
    df = frame([(1, "a"), (1, "a"), (1, None), (2, "a")], "k int, `k.2` string")
    lookup_df = frame(
        [(1, "a"), (1, "a"), (1, None), (None, "a")], "k int, `k.2` string"
    )
    large_side = LargeJoinSide(df, ["K", "k.2"])
    assert multiset(large_side.found_in(lookup_df)) == multiset([(1, "a"), (1, "a")])
    assert multiset(large_side.missing_from(lookup_df)) == multiset(
        [(1, None), (2, "a")]
    )


def test_salting_distributes_hot_and_null_keys_across_tasks(spark, eight_tasks, skewed):
    lookup_df = spark.range(24_000).select(col("id").alias("k"), col("id").alias("v"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unsalted_counts = rows_per_task(skewed.join(lookup_df, "k", "left"))
        salted_counts = rows_per_task(
            LargeJoinSide(skewed, ["k"]).join(lookup_df, "left", size=UNBOUNDED)
        )
    assert sum(salted_counts) == sum(unsalted_counts) == 24_000
    assert max(unsalted_counts) > 8_000 > max(salted_counts)


def test_join_distributes_hot_keys_on_either_or_both_sides(spark, eight_tasks):
    def make_skewed_df(hot_key: int, value_column: str):
        row_id = col("id")
        key = (
            when(row_id % 3 == 0, hot_key).when(row_id % 240 == 1, 7).otherwise(row_id)
        )
        return spark.range(24_000, numPartitions=8).select(
            key.alias("k"), row_id.alias(value_column)
        )

    left_df = make_skewed_df(2, "a")
    right_df = make_skewed_df(4, "b")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = LargeJoinSide(left_df, ["k"]).paired_with(right_df)
        expected_df = left_df.join(right_df, "k")
        assert multiset(joined_df) == multiset(expected_df)
        partition_counts_df = (
            joined_df.filter("k IN (2, 4)").groupBy("k", spark_partition_id()).count()
        )
        assert max(row["count"] for row in partition_counts_df.collect()) < 8_000 * 0.6

        single_key_df = spark.range(2_000, numPartitions=8).select(
            (col("id") * 0).alias("k")
        )
        row_counts = rows_per_task(
            LargeJoinSide(single_key_df, ["k"]).paired_with(single_key_df)
        )
        assert sum(row_counts) == 2_000**2 and max(row_counts) < sum(row_counts) / 3


def test_lookup_is_broadcast_only_within_size_limit(spark, frame, skewed):
    lookup_df = frame([(0, "x" * 1000)], "k bigint, v string")
    assert 1000 < measure_size_bytes(lookup_df) < 1100
    for limit, is_salted in [("1100", False), ("1000", True)]:
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert (
                "_salt" in physical_plan(LargeJoinSide(skewed, ["k"]).join(lookup_df))
            ) == is_salted


@pytest.mark.parametrize(("lookup_rows", "is_salted"), [(50, False), (5000, True)])
def test_only_tiny_lookup_is_broadcast_when_auto_broadcast_is_disabled(
    spark, skewed, lookup_rows, is_salted
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = LargeJoinSide(skewed, ["k"]).join(
            spark.range(lookup_rows).toDF("k")
        )
        assert ("_salt" in physical_plan(joined_df)) == is_salted


def test_joins_that_would_duplicate_salted_lookup_rows_are_rejected(skewed):
    with pytest.raises(ValueError, match="full"):
        LargeJoinSide(skewed, ["k"]).join(skewed, "full")


def test_size_measurement_skips_oversized_files_unless_filtered(spark, tmp_path):
    spark.range(50_000).select(xxhash64("id").alias("k")).write.parquet(
        str(tmp_path / "keys")
    )
    keys_df = spark.read.parquet(str(tmp_path / "keys"))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert (
            measure_size_bytes(keys_df),
            measure_size_bytes(keys_df.filter("k = 0")),
        ) == (UNBOUNDED, 0)
