"""Assign rows to shards with Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev" (2016). Slot counts per shard differ by at most
one, and adding or removing a shard moves few rows between the other shards.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from martwright.functions.names import column
from martwright.llm.frames import pack_columns, unpack_columns

# The lookup table is broadcast to every executor, so cap its size regardless of data volume.
MAX_SLOTS = 2_000_000


def build_lookup_table(shards: int, slots: int) -> list[int]:
    """Return the shard for each slot. Shards claim their next preferred free slot round-robin."""
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(
            f"Need 1 <= shards <= slots <= {MAX_SLOTS}, not {shards} and {slots}"
        )
    if slots < 2 or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be prime, not {slots}")

    permutations = [_slot_permutation(shard, slots) for shard in range(shards)]
    lookup = [-1] * slots
    for shard in islice(cycle(range(shards)), slots):
        lookup[next(slot for slot in permutations[shard] if lookup[slot] < 0)] = shard
    return lookup


def assign_shards(
    df: DataFrame, key: str = "doc_id", *, shards: int = 256, slots: int = 65_537
) -> DataFrame:
    """Add a ``slot`` column, hashed from the key, and the ``shard`` that the slot maps to.

    The lookup table is broadcast to avoid a shuffle. ``slots`` must be prime; about 100 slots per
    shard keeps the shards balanced to within 1%. Keep ``slots`` and the key's data type fixed when
    changing ``shards``.

    All rows are returned, regardless of their other columns. Rows with the same key, including
    duplicates, go to the same shard, as do all rows with a null key. Empty input yields no rows.
    """
    slot_to_shard = from_json(
        lit(json.dumps(build_lookup_table(shards, slots))), "array<int>"
    )
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )
    hashed_df = pack_columns(
        df, slot=pmod(xxhash64(column(key)), lit(slots)).cast("int")
    )
    sharded_df = hashed_df.join(broadcast(lookup_df), "slot")
    return unpack_columns(sharded_df, {"slot": col("slot"), "shard": col("shard")})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by shard.

    Spark splits a shard that is too large for one task into several files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Iterate over slots using a per-shard offset and stride. A prime count ensures full coverage."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:16], "big") % slots
    stride = int.from_bytes(digest[16:], "big") % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))
