"""Tests that the Bloom filter keeps all matching rows and prunes most others before a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, lit, nullif, when

from martwright.operators import strategies
from martwright.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    UNBOUNDED,
    LargeJoinSide,
    measure_size_bytes,
)
from martwright.operators.key_filter import KeyBloomFilter
from martwright.operators.latest import deduplicate_mostly_unique
from martwright.session import session_settings
from tests.helpers import multiset, physical_plan


@pytest.fixture
def small_broadcasts(spark):
    settings = {
        BROADCAST_LIMIT_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(("most_bytes", "most_strays"), [(1 << 20, 0.01), (8_000, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, most_bytes, most_strays
):
    bloom_filter = KeyBloomFilter.of(spark.range(10_000), ["id"], 10_000, most_bytes)
    candidates_df, unmatched_df = bloom_filter.split(spark.range(110_000))
    assert measure_size_bytes(bloom_filter.blocks) <= most_bytes
    assert unmatched_df.filter("id < 10000").isEmpty()
    assert (
        110_000 - unmatched_df.count()
        == candidates_df.count()
        <= 10_000 + most_strays * 100_000
    )


@pytest.mark.parametrize(("key_count", "most_bytes"), [(10_000, 1_000), (0, -1)])
def test_bloom_filter_is_skipped_when_size_limit_is_too_small(
    spark, key_count, most_bytes
):
    assert (
        KeyBloomFilter.of(spark.range(key_count), ["id"], key_count, most_bytes) is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_count", [0, 1_200])
def test_bloom_filtered_join_matches_plain_join(
    spark, small_broadcasts, how, key_count
):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id")).alias("k")
    df = spark.range(6_000, numPartitions=4).select(key, "id")
    lookup_df = spark.range(key_count).select(
        nullif("id", lit(5)).alias("k"), array("id")
    )
    joined_df = LargeJoinSide(df, ["k"]).join(
        lookup_df, how, size=UNBOUNDED, key_count=key_count
    )
    assert "_filter_block" in physical_plan(joined_df)
    expected_df = df.join(lookup_df, "k", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(map(str, joined_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("'01'", "1"),
        ("1", "1L"),
        ("collate('a', 'UTF8_LCASE')", "collate('A', 'UTF8_LCASE')"),
        ("double('-0')", "0D"),
        ("double('NaN')", "double('NaN')"),
        ("named_struct('a', int(null))", "named_struct('a', int(null))"),
    ],
)
def test_equal_join_keys_match_across_representations(
    spark, small_broadcasts, left, right
):
    df, lookup_df = (spark.range(1).selectExpr(f"{key} AS k") for key in (left, right))
    assert (
        LargeJoinSide(df, ["k"]).join(lookup_df, size=UNBOUNDED, key_count=1).count()
        == 1
    )


def test_deduplication_uses_bloom_filter_when_duplicates_exceed_broadcast_limit(
    spark, small_broadcasts
):
    df = spark.range(5_500).select((col("id") % 5_000).alias("k"), "id")
    deduplicated_df = deduplicate_mostly_unique(df, ["k"], ["id"], count_as="copies")
    assert "_filter_block" in physical_plan(deduplicated_df)
    assert multiset(deduplicated_df) == multiset(
        (n % 5_000, n, 1 + n // 5_000) for n in range(500, 5_500)
    )


def test_merge_uses_bloom_filter_when_batch_exceeds_broadcast_limit(
    spark, small_broadcasts
):
    target_df = spark.range(5_000).withColumn("v", lit("old"))
    batch_df = spark.range(4_700, 5_300).withColumn("v", lit("new"))
    merged_df = strategies.merge(
        target_df, batch_df, strategies.find_matched_keys(target_df, batch_df, ["id"])
    )
    assert "_filter_block" in physical_plan(merged_df)
    assert multiset(merged_df) == multiset(
        (n, "old" if n < 4_700 else "new") for n in range(5_300)
    )
