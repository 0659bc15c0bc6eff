"""Deterministic sampling that keeps rows with the same key together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from martwright.functions.names import column

_RANDOM_BITS = 53


def sample_by_key(rows: DataFrame, key: str, share: float, seed: int = 0) -> DataFrame:
    """Sample about ``share`` of the non-null keys and return all their rows, without a shuffle.

    Keys are selected by hashing the key and seed, so the selection is consistent across runs and
    tables, and a smaller sample is a subset of a larger one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), column(key)), 64 - _RANDOM_BITS)
    return rows.filter(
        column(key).isNotNull() & (key_hash < int(share * 2**_RANDOM_BITS))
    )
