"""Checksums for validating formatted conversations against their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.functions.names import column
from martwright.llm.chat import ChatTemplate, parse_conversations

_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "escaped_turns")
_DIGEST_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}


def digest_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
) -> DataFrame:
    """Parse formatted conversations and return one row of counts and checksums for each.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is
    sequential, so multi-part conversations are parsed in parallel and then hashed incrementally
    in part order.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = parse_conversations(formatted, template).select(
        column(id_column).alias("id"),
        "part",
        array_join(lines, "").alias("transcript"),
        "loss_text",
        size("turns").cast("bigint").alias("n_turns"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        length("text").cast("bigint").alias("formatted_chars"),
        col("escaped_turns").cast("bigint"),
    )
    single_part_digests = parsed.where(col("part").isNull()).select(
        "id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
    )
    schema = to_arrow_schema(single_part_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, itemgetter("id")):
            yield pa.RecordBatch.from_pylist(
                [{"id": conv_id, **_combine_parts(parts)}], schema
            )

    multi_part_rows = parsed.where(col("part").isNotNull()).repartition("id")
    multi_part_digests = multi_part_rows.sortWithinPartitions("id", "part").mapInArrow(
        digest_partition, single_part_digests.schema
    )
    return single_part_digests.unionByName(multi_part_digests).withColumnRenamed(
        "id", id_column
    )


def _combine_parts(parts: Iterator[dict]) -> dict:
    sums = dict.fromkeys(_SUM_COLUMNS, 0)
    digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    for part in parts:
        for name in _SUM_COLUMNS:
            sums[name] += part[name]
        for name, source_column in _DIGEST_COLUMNS.items():
            digests[name].update(part[source_column].encode())
    return sums | {name: digest.hexdigest() for name, digest in digests.items()}
