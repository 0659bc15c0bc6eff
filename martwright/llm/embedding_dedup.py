"""Near-duplicate embedding detection within the cells of a spherical k-means clustering.

Based on Abbas et al., "SemDeDup" (2023). Each vector also probes every cell whose boundary is close
enough for a matching pair to span it, so the result is the same as an all-pairs comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.names import column
from martwright.llm.batches import make_batch_udf, to_matrix, lengths_to_offsets
from martwright.llm.frames import (
    bounded_sample,
    deterministic_uniform,
    is_finite_vector,
    join_lookup,
    choose_chunk_size,
)
from martwright.llm.groups import TILE_KEY_COLUMNS, connected_components, assign_tiles
from martwright.session import checkpoint, checkpoint_with_metrics

# Two 64-bit hashes that together identify a (label, vector) pair.
_VECTOR_KEY_COLUMNS = ["high_hash", "low_hash"]
# Minimum and maximum vectors per block when a cell is too large for one task.
_BLOCK_ROW_BOUNDS = (128, 1_024)
_ASSIGNMENT_BATCH_SIZE = 1_024
_KMEANS_ITERATIONS = 10
# Allows for rounding error in a distance derived from a cosine near 1.
_TOLERANCE = 1e-6


def dedup_embeddings(
    df: DataFrame,
    *,
    threshold: float = 0.98,
    visits: int = 3,
    most_cells: int = 4_096,
    sample_rows: int = 50_000,
    block_rows: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Match vectors with cosine similarity >= ``threshold`` and flag one to keep per component.

    Centroids are fitted on at most ``sample_rows`` vectors collected to the driver. The centroid
    count is the square root of the distinct vector count, capped at ``most_cells``. A vector's
    primary cell is its nearest one. It probes its ``visits`` nearest cells, plus any other needed
    to find a match, and is compared in double precision with each probed cell's primary vectors.
    Cells of any size are compared exhaustively, in blocks of about ``block_rows``. These four
    settings affect only performance. Exact duplicates are compared once. With ``label_column``,
    only vectors with the same non-null label are compared.

    Returns:
        One row per input row, with its id, ``n_links`` (the number of other rows it matches
        directly), ``component_id`` (the smallest id in its connected component) and ``kept``
        (whether that is its own id). There are no false positives or false negatives. Null, empty,
        zero and non-finite vectors match nothing, and shorter vectors are zero-padded.
        Rows are identified by content: duplicate rows match each other and get the same result.
        A null id is kept only if all ids in its component are null. Empty input gives empty output.
    """
    if not 0 < threshold <= 1 or min(visits, most_cells, sample_rows) < 1:
        raise ValueError(
            "Need 0 < threshold <= 1, and at least one visit, cell and sample row"
        )
    vector = column(vector_column)
    label = lit(0) if label_column is None else column(label_column)
    is_valid = (
        label.isNotNull() & is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    )
    hashed = df.select(
        column(id_column).alias("id"),
        label.alias("label"),
        vector.alias("vector"),
        *[
            when(is_valid, xxhash64(lit(name), label, vector)).alias(name)
            for name in _VECTOR_KEY_COLUMNS
        ],
    )
    # Checkpoint so that the generated node ids stay stable across task retries.
    distinct_vectors, metrics = checkpoint_with_metrics(
        hashed.dropna(subset=_VECTOR_KEY_COLUMNS)
        .groupBy(*_VECTOR_KEY_COLUMNS, "label", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        vectors=count("*"),
    )
    num_vectors = metrics["vectors"]
    sample = bounded_sample(
        distinct_vectors,
        deterministic_uniform(0, col("high_hash")),
        sample_rows,
        num_vectors,
    )
    centroids = _fit_centroids(
        sample, min(math.ceil(math.sqrt(num_vectors)), most_cells)
    )
    centroids = _merge_centroids(centroids, threshold)

    matches = _compare_in_cells(
        distinct_vectors, centroids, visits, threshold, block_rows
    )
    component_id = coalesce("component_id", "id")
    return join_lookup(
        hashed.select("id", *_VECTOR_KEY_COLUMNS),
        _VECTOR_KEY_COLUMNS,
        _build_duplicate_groups(distinct_vectors, matches),
        "left",
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def spherical_kmeans(unit_vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit unit-norm centroids to unit vectors, which must already be in random order."""
    centroids = unit_vectors[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS if len(unit_vectors) else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(unit_vectors, centroids), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _fit_centroids(sample: DataFrame, num_cells: int) -> np.ndarray:
    """Fit centroids at the median dimension, so one oversized vector cannot widen them all."""
    vectors = sample.select("vector").toArrow()["vector"]
    median_dim = pc.quantile(pc.list_value_length(vectors), interpolation="higher")[
        0
    ].as_py()
    return spherical_kmeans(_normalize_vectors(vectors, median_dim), num_cells)


def _merge_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Keep the first of any near-duplicate centroids, so dense clusters don't probe them all."""
    keep_mask = np.ones(len(centroids), bool)
    for cell, centroid in enumerate(centroids):
        if keep_mask[cell]:
            keep_mask[cell + 1 :] &= centroids[cell + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    matrix = to_matrix(vectors, dim).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme components.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in _split_batches(unit_vectors)]
    )


def _split_batches(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        unit_vectors,
        range(_ASSIGNMENT_BATCH_SIZE, len(unit_vectors), _ASSIGNMENT_BATCH_SIZE),
    )


def _normalize_and_truncate(vectors: pa.Array, dim: int) -> np.ndarray:
    """Normalize vectors before truncating them to ``dim``, so distances never increase."""
    unit_vectors = _normalize_vectors(vectors, dim)
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths[lengths > dim]):
        unit_vectors[lengths == length] = _normalize_vectors(
            vectors.filter(lengths == length)
        )[:, :dim]
    return unit_vectors


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _select_probe_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, visits: int, threshold: float
) -> pa.Array:
    """Return the cells each vector probes, with its primary cell first.

    In every matching pair, at least one vector probes the other's primary cell. Vectors with
    different primary cells lie on opposite sides of the hyperplane bisecting the two centroids.
    Their distances to it sum to at most the maximum match distance, so one is within half of that.
    """
    similarities = unit_vectors @ centroids.T
    primary_cell = similarities.argmax(axis=1)
    # The margin is the distance to the hyperplane times the distance between the centroids.
    margin = similarities.max(axis=1, keepdims=True) - similarities
    probe_mask = (
        margin
        <= _cosine_to_euclidean(threshold)
        / 2
        * _cosine_to_euclidean(centroids[primary_cell] @ centroids.T)
        + _TOLERANCE
    )
    kth = min(visits, len(centroids)) - 1
    probe_mask |= margin <= np.partition(margin, kth, axis=1)[:, [kth]]
    rows, cells = np.nonzero(probe_mask)
    cells = cells[np.lexsort((cells != primary_cell[rows], rows))]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(probe_mask.sum(axis=1)), cells.astype(np.int32)
    )


def _compare_in_cells(
    distinct_vectors: DataFrame,
    centroids: np.ndarray,
    visits: int,
    threshold: float,
    block_rows: int | None,
) -> DataFrame:
    """Return each matched node's match count (``links``) and component ``root``, per tile."""

    def assign_cells(vectors: pa.Array) -> pa.Array:
        batches = _split_batches(_normalize_and_truncate(vectors, centroids.shape[1]))
        cell_lists = [
            _select_probe_cells(batch, centroids, visits, threshold)
            for batch in batches
        ]
        return pa.concat_arrays(cell_lists)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    cells = make_batch_udf(lambda: assign_cells, "array<int>")(col("vector"))
    assignments, metrics = checkpoint_with_metrics(
        distinct_vectors.select(
            "node", "label", "vector", "copies", cells.alias("cells")
        ),
        members=zeroifnull(F.sum(size("cells"))),
    )
    block_rows = block_rows or choose_chunk_size(
        assignments.sparkSession, metrics["members"], *_BLOCK_ROW_BOUNDS
    )
    primary_cell = col("cells")[0]
    is_primary = col("cell") == primary_cell
    members = assignments.withColumn("cell", explode("cells")).withColumns(
        {
            "group": struct("label", "cell"),
            "size": lit(1),
            "is_probe": is_primary,
            "home": primary_cell,
            "cells": when(is_primary, col("cells")),
        }
    )
    tiles = assign_tiles(members, block_rows).groupBy(*TILE_KEY_COLUMNS)
    return checkpoint(
        tiles.applyInArrow(compare, "node bigint, root bigint, links bigint")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Multiply a tile's blocks, then count matches and merge components without emitting pairs."""
    tile = tile.sort_by("node")
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low_block, high_block, cell = (
        tile[name][0].as_py() for name in ("low_block", "high_block", "cell")
    )
    primary_cell = tile["home"].to_numpy()
    left = np.flatnonzero((block == low_block) & (primary_cell == cell))
    right = np.flatnonzero(block == high_block)
    unit_vectors = _normalize_vectors(tile["vector"])
    is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if low_block == high_block:
        is_match &= (left[:, None] < right) | (primary_cell[right] != cell)

    roots = np.arange(len(nodes))
    for row in np.flatnonzero(is_match.any(axis=1)):
        roots_to_merge = np.unique(
            np.append(roots[right[is_match[row]]], roots[left[row]])
        )
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]

    # If two vectors probe each other's primary cells, count the pair only in the lower cell.
    cells = tile["cells"].take(left).combine_chunks()
    rows = pc.list_parent_indices(cells).to_numpy()
    probed_cells = cells.flatten().to_numpy()
    already_compared = np.zeros((len(left), cell + 1), bool)
    already_compared[rows[probed_cells < cell], probed_cells[probed_cells < cell]] = (
        True
    )
    is_match &= ~already_compared[:, np.minimum(primary_cell[right], cell)]
    match_counts = np.zeros(len(nodes), np.int64)
    match_counts[left] += is_match @ copies[right]
    match_counts[right] += copies[left] @ is_match
    result = pa.table({"node": nodes, "root": nodes[roots], "links": match_counts})
    return result.filter(match_counts > 0)


def _build_duplicate_groups(
    distinct_vectors: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for vectors with a near or exact duplicate."""
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    duplicates = checkpoint(
        distinct_vectors.join(match_counts, "node", "left")
        .join(connected_components(matches.select("node", "root")), "node", "left")
        .select(
            *_VECTOR_KEY_COLUMNS,
            "first_id",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
        .filter(col("n_links") > 0)
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    with_component_ids = join_lookup(duplicates, ["component"], component_ids, "inner")
    return with_component_ids.select(*_VECTOR_KEY_COLUMNS, "n_links", "component_id")
