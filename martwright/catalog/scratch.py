"""Scratch schemas that isolate temporary work from existing tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import replace

from pyspark.sql import SparkSession

from martwright.catalog.relations import Schema
from martwright.functions.names import quote_name
from martwright.session import shared_folder

_scoped_schemas: ContextVar[list[Schema]] = ContextVar("scratch_schemas")


def scratch_schema(spark: SparkSession, prefix: str) -> Schema:
    """Return a uniquely named schema in the shared folder, without creating it."""
    schema = Schema(spark, f"{prefix}_{uuid.uuid4().hex[:12]}", shared_folder(spark))
    _scoped_schemas.get([]).append(schema)
    return schema


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, drop the block's scratch schemas and any schemas prefixed with their names.

    DataFrames that read from these schemas must be consumed inside the block.
    """
    schemas: list[Schema] = []
    token = _scoped_schemas.set(schemas)
    try:
        yield
    finally:
        _scoped_schemas.reset(token)
        for schema in schemas:
            query = (
                f"SHOW SCHEMAS IN {quote_name(schema.catalog)} LIKE '{schema.name}*'"
            )
            for (name,) in schema.spark.sql(query).collect():
                replace(schema, name=name.strip("`")).drop()
