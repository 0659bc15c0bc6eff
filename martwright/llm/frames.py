"""DataFrame helpers shared by several operators. None of them runs Python on executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from martwright.functions.names import column, columns
from martwright.operators.joins import LargeJoinSide, total_bytes
from martwright.session import checkpoint_with_metrics, shuffle_partitions

_UNIFORM_BITS = 53
_CHUNKS_PER_TASK = 4


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < math.inf), lit(False))


def document_key(doc_id: Column, fingerprint: Column) -> Column:
    """Build a non-null key that sorts by id (nulls last) and distinguishes texts sharing an id."""
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        fingerprint.alias("fingerprint"),
    )


def deterministic_uniform(seed: int, *values: Column) -> Column:
    """Hash values to a uniform number in [0, 1) that is stable across runs and task retries."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *values), 64 - _UNIFORM_BITS)
        / 2**_UNIFORM_BITS
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with ``extra_columns``."""
    aliased = [value.alias(name) for name, value in extra_columns.items()]
    return df.select(struct(*columns(df.columns)).alias("row"), *aliased)


def unpack_columns(packed: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore packed columns and add ``results``, replacing any columns with the same name."""
    original_columns = {
        name: col("row").getField(name) for name in packed.schema["row"].dataType.names
    }
    output_columns = {
        name.lower(): value.alias(name)
        for name, value in [*original_columns.items(), *results.items()]
    }
    return packed.select(*output_columns.values())


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a function's struct result as columns. Spark evaluates it once."""
    field_names = df.select(result).schema[0].dataType.names
    return df.withColumns({name: result.getField(name) for name in field_names})


def join_lookup(
    df: DataFrame, keys: Sequence[str], lookup: DataFrame, how: str
) -> DataFrame:
    """Materialize and join a lookup table, broadcasting it if small or else salting hot keys.

    For a mid-sized lookup, a broadcast filter on its keys keeps unmatched rows out of the shuffle.
    """
    size = total_bytes(lookup.schema)
    lookup, metrics = checkpoint_with_metrics(lookup, size=size, key_count=count("*"))
    return LargeJoinSide(df, keys).join(lookup, how, **metrics)


def bounded_sample(
    df: DataFrame, sample_key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``total_rows`` rows, taking the lowest uniform ``sample_key``.

    Rows very unlikely to be selected are filtered out first, so only about ``max_rows`` are sorted.
    """
    fraction = (max_rows + 8 * math.sqrt(max_rows) + 32) / max(total_rows, 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def choose_chunk_size(
    spark: SparkSession, total_size: float, min_size: int, max_size: int
) -> int:
    """Choose a chunk size that gives each task a few chunks, within memory bounds."""
    target_size = total_size / (_CHUNKS_PER_TASK * shuffle_partitions(spark))
    return int(min(max(target_size, min_size), max_size))
