"""Exact top-k search by inner product, with block-at-a-time pruning.

Follows Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024), treating
vector dimensions as terms. Weights may be negative, so blocks also store their minima. Pruning is
most effective when weights are sparse or adjacent ids have similar vectors, but results are always
exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from martwright.functions.names import column
from martwright.llm.batches import to_matrix
from martwright.llm.frames import is_finite_vector, choose_chunk_size
from martwright.operators.ordering import with_row_numbers

# Minimum and maximum number of document or query rows per task.
_TILE_ROW_BOUNDS = (4_096, 65_536)


class BlockIndex:
    """Block-max index over id-sorted documents, with each term's min and max weight per block."""

    def __init__(self, weights: np.ndarray, block_size: int) -> None:
        self.documents, num_terms = weights.shape
        # Pad the final block by repeating the last document, which leaves its bounds unchanged.
        padded = np.concatenate(
            [weights, weights[-1:].repeat(-self.documents % block_size, 0)]
        )
        self.forward = padded.reshape(len(padded) // block_size, block_size, num_terms)
        self.members = np.arange(len(padded)).reshape(-1, block_size)
        self.maxima, self.minima = self.forward.max(axis=1), self.forward.min(axis=1)

    def search(
        self, query: np.ndarray, k: int, excluded: range = range(0)
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k document indices, their scores, and the number of blocks scored.

        Blocks are visited in descending order of upper bound, in batches that double in size. A
        block whose bound equals the kth score is still scored, as it may contain a tie with a
        smaller id.
        """
        upper_bounds = self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(
            query, 0
        )
        pending = np.argsort(-upper_bounds, kind="stable")
        indices = np.empty(0, int)
        scores = np.empty(0, query.dtype)
        num_scored = 0
        while len(pending):
            blocks = pending[: num_scored + 1]
            pending = pending[num_scored + 1 :]
            num_scored += len(blocks)
            candidates = self.members[blocks].ravel()
            batch_scores = (self.forward[blocks] @ query).ravel()
            is_eligible = (candidates < self.documents) & (
                (candidates < excluded.start) | (candidates >= excluded.stop)
            )
            if len(scores) == k:
                is_eligible &= batch_scores >= scores[-1]
            indices = np.append(indices, candidates[is_eligible])
            scores = np.append(scores, batch_scores[is_eligible])
            top_k = np.lexsort((indices, -scores))[:k]
            indices, scores = indices[top_k], scores[top_k]
            if len(scores) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return indices, scores, num_scored


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Non-finite vectors become null."""
    weights = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), weights)


def top_k_search(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    block_size: int = 16,
    tile_rows: int | None = None,
    id_column: str = "vec_id",
    weights_column: str = "weights",
) -> DataFrame:
    """Find the top ``k`` documents for each query by inner product of integer weights.

    Both inputs must have integer ids. Documents are partitioned into id ranges and queries into
    groups, each with at most ``tile_rows`` rows. Each task searches one range for one group, so
    neither side is broadcast or has to fit in memory. ``skip_own`` excludes documents with the same
    id as the query.

    Returns:
        ``query_id``, 1-based ``rank``, ``match_id`` and ``score``. Ties go to the smaller id, and a
        query with fewer than ``k`` candidates returns all of them. Rows with a null id, vector or
        weight are ignored. Shorter or empty vectors are zero-padded. Identical rows are
        deduplicated. Distinct documents with the same id are ranked separately, while distinct
        queries with the same id share one ranking. If either input is empty, so is the result. A
        top-k score that exceeds 64 bits raises an error instead of silently overflowing.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be at least 1")
    doc_ranges, num_ranges = _partition_by_id_range(
        documents, id_column, weights_column, tile_rows, "id_range"
    )
    query_groups, num_groups = _partition_by_id_range(
        queries, id_column, weights_column, tile_rows, "query_group"
    )

    def search(tile_queries: pa.Table, tile_docs: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_docs, k, block_size, skip_own)

    tile_keys = ["id_range", "query_group"]
    replicated_queries = query_groups.withColumn(
        "id_range", explode(sequence(lit(0), lit(num_ranges - 1)))
    )
    replicated_docs = doc_ranges.withColumn(
        "query_group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    hits = (
        replicated_queries.groupBy(*tile_keys)
        .cogroup(replicated_docs.groupBy(*tile_keys))
        .applyInArrow(search, "query_id bigint, match_id bigint, score bigint")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "match_id")
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "match_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _partition_by_id_range(
    df: DataFrame,
    id_column: str,
    weights_column: str,
    max_rows: int | None,
    range_column: str,
) -> tuple[DataFrame, int]:
    """Assign distinct valid rows to equal-sized id ranges. Return the rows and the range count."""
    valid_rows = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(weights_column).cast("array<bigint>").alias("weights"),
    ).filter(
        col("id").isNotNull() & forall("weights", lambda weight: weight.isNotNull())
    )
    numbered = with_row_numbers(valid_rows.distinct(), [col("id")])
    num_rows = max(numbered.count(), 1)
    num_ranges = math.ceil(
        num_rows
        / (max_rows or choose_chunk_size(df.sparkSession, num_rows, *_TILE_ROW_BOUNDS))
    )
    range_index = floor((col("row_no") - 1) / math.ceil(num_rows / num_ranges)).cast(
        "int"
    )
    return numbered.select(range_index.alias(range_column), "id", "weights"), num_ranges


def _search_tile(
    queries: pa.Table, documents: pa.Table, k: int, block_size: int, skip_own: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if queries.num_rows and documents.num_rows:
        documents = documents.sort_by("id")
        doc_ids = documents["id"].to_numpy()
        doc_vectors = to_matrix(documents["weights"])
        query_vectors = to_matrix(queries["weights"], doc_vectors.shape[1])
        if (
            _max_abs_weight(doc_vectors)
            * _max_abs_weight(query_vectors)
            * doc_vectors.shape[1]
            >= 2**63
        ):
            # Bounds could overflow int64, so fall back to arbitrary-precision integers.
            doc_vectors = doc_vectors.astype(object)
            query_vectors = query_vectors.astype(object)
        index = BlockIndex(doc_vectors, block_size)
        for query_id, vector in zip(queries["id"].to_numpy(), query_vectors):
            self_matches = range(
                doc_ids.searchsorted(query_id), doc_ids.searchsorted(query_id, "right")
            )
            indices, scores, _ = index.search(
                vector, k, self_matches if skip_own else range(0)
            )
            hits.append(
                np.array(
                    [[query_id] * len(indices), doc_ids[indices], scores], np.int64
                )
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "match_id", "score"])


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
