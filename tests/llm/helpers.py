"""Synthetic text generators and reference implementations for verifying results."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOC_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row doc id node key line place size luck slot shard score result group component copies "
    "target ids passages label cell family part _salt row_no a.b"
).split()


def random_words(
    count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns that collide with internal column names, each set to its own name."""
    return df.select(
        "*", *[lit(n).alias(n) for n in _CONFLICTING_COLUMNS if n not in df.columns]
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
