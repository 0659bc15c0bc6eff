"""The lookup table is balanced and stable, and assigns rows to shards without a shuffle."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from martwright.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.helpers import multiset, physical_plan
from tests.llm.helpers import DOC_SCHEMA, with_conflicting_columns


@pytest.mark.parametrize("shards, slots", [(1, 2), (7, 7), (10, 1_009), (256, 65_537)])
def test_slots_are_evenly_distributed_across_shards(shards, slots):
    slots_per_shard = Counter(build_lookup_table(shards, slots))
    assert set(slots_per_shard) == set(range(shards))
    assert max(slots_per_shard.values()) - min(slots_per_shard.values()) <= 1


def test_adding_shard_causes_near_minimal_reassignment():
    num_reassigned = sum(
        old != new
        for old, new in zip(
            build_lookup_table(64, 65_537), build_lookup_table(65, 65_537)
        )
    )
    assert num_reassigned / 65_537 < 1 / 65 + 0.01


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2_000_003)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_by_hash_lookup_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(-50, 2_000).toDF("doc_id"), shards=10, slots=1_009
    )
    lookup_table = build_lookup_table(10, 1_009)

    def hash_to_slot(key: int) -> int:
        digest = xxhash.xxh64_digest(key.to_bytes(8, "little", signed=True), seed=42)
        return int.from_bytes(digest, "big", signed=True) % 1_009

    assert multiset(sharded_df) == multiset(
        (k, hash_to_slot(k), lookup_table[hash_to_slot(k)]) for k in range(-50, 2_000)
    )
    assert "hashpartitioning" not in physical_plan(sharded_df)


def test_assigns_shards_to_edge_case_rows_and_preserves_columns(frame):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 200_000)]
    sharded_df = assign_shards(with_conflicting_columns(frame(rows, DOC_SCHEMA)))
    assert multiset(sharded_df.select("doc_id", "text")) == multiset(rows)
    assert (
        sharded_df.select("doc_id", "shard").dropna(subset="shard").distinct().count()
        == 3
    )
    assert multiset(sharded_df.select("row", "`a.b`").distinct()) == multiset(
        [("row", "a.b")]
    )
    assert [dtype for name, dtype in sharded_df.dtypes if name == "shard"] == ["int"]
    assert assign_shards(frame([], DOC_SCHEMA)).count() == 0


def test_write_round_trips_with_one_file_per_shard(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(0, 500, 1, 6).toDF("doc_id"), shards=4, slots=101
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert multiset(spark.read.parquet(str(tmp_path / "shards"))) == multiset(
        sharded_df
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 4
