"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using an explicit schema.

    ``max_batch_bytes`` splits a backlog into multiple micro-batches without skipping any files.
    """
    reader = spark.readStream.schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(source_dir)
