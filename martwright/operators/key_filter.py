"""A Bloom filter over keys, made of SQL functions.

It takes a few bits per key, so it can be broadcast long after the keys' rows cannot. The layout is
the split-block one that Parquet uses: a key chooses one block, and one bit in each of its words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from martwright.functions.names import columns
from martwright.session import checkpoint

_HASH_COLUMN = "_filter_hash"
_BLOCK_COLUMN = "_filter_block"
_WORD_COLUMNS = [f"_filter_word_{place}" for place in range(4)]
# A block's row in memory: its words, its number and the mask of nulls.
_BLOCK_BYTES = 8 * (len(_WORD_COLUMNS) + 2)
# At the first load about one absent key in 250 passes, and at the second one in six.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 16, 64


@dataclass(frozen=True)
class KeyBloomFilter:
    """Passes every key that it was built from, and few others."""

    keys: tuple[str, ...]
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], key_count: int, most_bytes: int
    ) -> KeyBloomFilter | None:
        """Sum up at most ``key_count`` keys, or give None if ``most_bytes`` are too few."""
        block_count = min(key_count // _KEYS_PER_BLOCK + 1, most_bytes // _BLOCK_BYTES)
        if block_count < max(math.ceil(key_count / _MOST_KEYS_PER_BLOCK), 1):
            return None
        one = lit(1).cast("bigint")
        words = [
            bit_or(call_function("shiftleft", one, _bit_mask(place))).alias(word)
            for place, word in enumerate(_WORD_COLUMNS)
        ]
        hashes = rows.select(xxhash64(*columns(keys)).alias(_HASH_COLUMN))
        blocks = hashes.groupBy(_block_index(block_count).alias(_BLOCK_COLUMN)).agg(
            *words
        )
        return cls(tuple(keys), block_count, checkpoint(blocks))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Give the rows that may have one of the keys and those that have none, with no shuffle."""
        probed = rows.withColumn(_HASH_COLUMN, xxhash64(*columns(self.keys))).join(
            broadcast(self.blocks),
            _block_index(self.block_count) == col(_BLOCK_COLUMN),
            "left",
        )
        is_set = [
            getbit(word, _bit_mask(place)).eqNullSafe(1)
            for place, word in enumerate(_WORD_COLUMNS)
        ]
        passes = reduce(and_, is_set)
        own = (_HASH_COLUMN, _BLOCK_COLUMN, *_WORD_COLUMNS)
        return probed.filter(passes).drop(*own), probed.filter(~passes).drop(*own)


def are_hash_compatible(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Tell whether keys that a join takes as equal are sure to have equal hashes.

    That fails where the join converts a type, pads ``char(n)`` text or follows a collation.
    """
    schemas = [side.select(*columns(keys)).schema for side in (left, right)]
    left_types, right_types = (
        [f.dataType.simpleString() for f in schema] for schema in schemas
    )
    declared = "".join(schema.json() for schema in schemas).replace("varchar(", "")
    return (
        left_types == right_types
        and "char(" not in declared
        and "__COLLATIONS" not in declared
    )


def _bit_mask(place: int) -> Column:
    """Take the bit of each word from six of the hash's low bits."""
    return shiftright(_HASH_COLUMN, 6 * place).bitwiseAND(63).cast("int")


def _block_index(block_count: int) -> Column:
    return shiftrightunsigned(_HASH_COLUMN, 6 * len(_WORD_COLUMNS)) % block_count
