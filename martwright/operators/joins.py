"""Skew-aware joins of a large table to a lookup, where one key may hold a third of the rows.

A lookup known to be small is broadcast, which avoids shuffling the large table. Otherwise both
sides are shuffled, and hot keys are salted across all tasks. If a Bloom filter of the lookup's
keys is small enough to broadcast, the rows it rejects skip that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from martwright.functions.names import column, columns
from martwright.operators.key_filter import KeyBloomFilter, are_hash_compatible
from martwright.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.martwright.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Sentinel size for a lookup that is not worth measuring. It never gets a broadcast hint.
UNBOUNDED = math.inf

_ALWAYS_BROADCAST_BYTES = 16 * 1024
_SLOT_BYTES = 8
_ESTIMATE_MARGIN = 16
_HOT_KEY_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 200
_SALT, _OTHER_SALT = "_salt", "_other_salt"


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate of in-memory row size: one slot per column plus variable-length data."""
    size = lit(_SLOT_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(column(field.name)), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            string_bytes = coalesce(
                octet_length(column(field.name).cast("string")), lit(0)
            )
            size += string_bytes.cast("bigint") * _SLOT_BYTES
    return coalesce(F.sum(size), lit(0))


def measure_size_bytes(rows: DataFrame) -> float:
    """Measure the in-memory size in bytes, skipping the scan for files far too large to broadcast.

    Spark's size estimate ignores filters, so it is only trusted for projections of a file scan.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    node_types = {
        line.lstrip(" +-").partition(" ")[0] for line in plan.toString().splitlines()
    }
    if node_types <= {"Project", "Relation"}:
        min_bytes = plan.stats().sizeInBytes() / _ESTIMATE_MARGIN
        if not fits_broadcast(rows.sparkSession, min_bytes):
            return UNBOUNDED
    return rows.agg(total_bytes(rows.schema)).first()[0]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes.

    If automatic broadcast joins are disabled for the session, only tiny broadcasts are allowed.
    """
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        limit = min(limit, _ALWAYS_BROADCAST_BYTES)
    return limit


def fits_broadcast(spark: SparkSession, size: float) -> bool:
    """Return whether ``size`` bytes is within the broadcast limit."""
    return size <= broadcast_limit(spark)


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that every key column is non-null, which a row needs in order to match."""
    return reduce(and_, [key_col.isNotNull() for key_col in columns(keys)])


class LargeJoinSide:
    """The large side of one or more joins on the same key. Keys containing a null never match."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        if not keys:
            raise ValueError("A join needs at least one key column")
        self.rows = rows
        self.keys = tuple(keys)

    def found_in(self, other: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``other``. Duplicates in ``other`` have no effect."""
        return self._filter_by_keys(other, "left_semi")

    def missing_from(self, other: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``other``, including rows with null keys."""
        return self._filter_by_keys(other, "left_anti")

    def join(
        self,
        lookup: DataFrame,
        how: str = "inner",
        *,
        size: float | None = None,
        key_count: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Join to a lookup that has the same key columns and few rows per key.

        ``size`` is an upper bound on the lookup's bytes; if omitted, the lookup is measured.
        ``key_count`` is an upper bound on its number of keys. If given, only rows that pass a Bloom
        filter of those keys are shuffled. Left and anti joins then read the rows twice, so the
        rows must be deterministic. ``where`` is an additional join condition.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined by {how!r}")
        if fits_broadcast(
            self.rows.sparkSession, measure_size_bytes(lookup) if size is None else size
        ):
            return _join(self.rows, broadcast(lookup), self.keys, how, where)

        candidates, unmatched = (
            (self.rows, None) if key_count is None else self.sift(lookup, key_count)
        )
        joined = _join(
            *self._salted(candidates, lookup), (*self.keys, _SALT), how, where
        ).drop(_SALT)
        if unmatched is None or how in ("inner", "left_semi"):
            return joined
        lookup_fields = joined.schema.fields[len(unmatched.columns) :]
        return joined.union(
            unmatched.select("*", *[lit(None).cast(f.dataType) for f in lookup_fields])
        )

    def paired_with(self, other: DataFrame) -> DataFrame:
        """Inner-join to materialized rows with the same key columns, allowing skew on either side.

        Each side salts its own hot keys, so a key that is hot on both is split by both salts.
        """
        left, right = self._salted(self.rows, other)
        right, left = LargeJoinSide(other, self.keys)._salted(right, left, _OTHER_SALT)
        salt_columns = (_SALT, _OTHER_SALT)
        return _join(left, right, (*self.keys, *salt_columns), "inner", None).drop(
            *salt_columns
        )

    def sift(
        self, other: DataFrame, key_count: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the rows into possible matches and definite non-matches using a Bloom filter.

        ``key_count`` is an upper bound on the number of keys in ``other``. If no useful filter can
        be broadcast, return all rows and None.
        """
        if not are_hash_compatible(self.rows, other, self.keys):
            return self.rows, None
        bloom_filter = KeyBloomFilter.of(
            other, self.keys, key_count, broadcast_limit(other.sparkSession)
        )
        return bloom_filter.split(self.rows) if bloom_filter else (self.rows, None)

    def _filter_by_keys(self, other: DataFrame, how: str) -> DataFrame:
        other_keys = other.select(*columns(self.keys))
        return self.join(
            other_keys.filter(has_non_null_key(self.keys)).distinct(),
            how,
            size=measure_size_bytes(other_keys),
        )

    def _salted(
        self, rows: DataFrame, lookup: DataFrame, salt_column: str = _SALT
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the rows of each hot key, and replicate its lookup rows for every salt value.

        The salt is derived from the input partition ID. Unlike a row hash it separates exact
        duplicates, and unlike a random number it is stable across task retries.
        """
        num_salts = shuffle_partitions(self.rows.sparkSession)
        # Equal values of different types hash differently, so cast to the large side's key types.
        key_schema = self.rows.select(*columns(self.keys)).schema
        key_hash = xxhash64(
            *[column(field.name).try_cast(field.dataType) for field in key_schema]
        )
        is_hot = key_hash.isin(self._hot_hashes)
        row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        lookup_salts = explode(
            sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        )
        return rows.withColumn(salt_column, row_salt), lookup.withColumn(
            salt_column, lookup_salts
        )

    @cached_property
    def _hot_hashes(self) -> list[int]:
        """Return the hashes of keys that each exceed half an average shuffle partition.

        The counts come from a sample, which only affects salting and never the join result.
        Milder skew is left to adaptive query execution.
        """
        hashes = self.rows.select(xxhash64(*columns(self.keys)).alias("hash"))
        counts = hashes.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).rollup("hash").count()
        top_counts = dict(
            counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
        )
        rows_per_partition = top_counts.pop(None, 0) / shuffle_partitions(
            self.rows.sparkSession
        )
        return [
            key_hash
            for key_hash, count in top_counts.items()
            if count > rows_per_partition / 2
        ]


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``rows``."""
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    conditions = [column(key) == col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
