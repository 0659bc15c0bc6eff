"""String column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, upper, when

from martwright.functions.names import as_column


def concat_literal(
    text: Column | str, literal: str, location: str = "append"
) -> Column:
    """Add a literal suffix (``"append"``) or prefix (``"prepend"``), preserving nulls."""
    if location not in ("append", "prepend"):
        raise ValueError(f"location must be 'append' or 'prepend', not {location!r}")
    parts = [as_column(text), lit(literal)]
    return concat(*(parts if location == "append" else reversed(parts)))


def equals_ignoring_case(text: Column | str, *candidates: str) -> Column:
    """Return whether a string equals any candidate after uppercasing both, without trimming."""
    return upper(as_column(text)).isin(
        [upper(lit(candidate)) for candidate in candidates]
    )


def recode(
    text: Column | str, groups: Mapping[str, Iterable[str]], fallback: Column
) -> Column:
    """Map a string to the name of the first matching group (case-insensitive), or ``fallback``."""
    result = fallback
    for group, members in reversed(list(groups.items())):
        result = when(equals_ignoring_case(text, *members), group).otherwise(result)
    return result
