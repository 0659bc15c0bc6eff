"""Quoting helpers that prevent identifiers and literals from being interpreted as SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_name(name: str) -> str:
    """Quote a single identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str | None) -> str:
    """Quote a string as a SQL literal, escaping ``{`` to prevent ``${...}`` substitution."""
    if text is None:
        return "NULL"
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def column(name: str) -> Column:
    """Select a top-level column by its exact name, which may contain dots and spaces."""
    return col(quote_name(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Select multiple top-level columns by their exact names."""
    return [column(name) for name in names]


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning expressions unchanged."""
    return column(value) if isinstance(value, str) else value
