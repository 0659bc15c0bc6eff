"""Test cell-based embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martwright.llm.embedding_dedup import dedup_embeddings, spherical_kmeans
from tests.helpers import multiset
from tests.llm.helpers import reference_connected_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = reference_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


@pytest.fixture(scope="module")
def planted(frame):
    """Return synthetic embeddings and their expected adjacency matrix.

    Includes near-threshold pairs, a chain, exact duplicates, and a dense cluster holding a third
    of the rows.
    """
    rng = np.random.default_rng(0)
    bases = unit(rng.normal(size=(250, 32)))
    arc = np.zeros((12, 32))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(12) * 0.15), np.sin(np.arange(12) * 0.15)
    near_duplicates = [
        bases + rng.normal(0, 0.033, (250, 32)),
        bases[0] + rng.normal(0, 0.024, (280, 32)),
    ]
    vectors = np.vstack([bases, *near_duplicates, arc * 7, bases[:20], bases[:20]])
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return (
        frame(
            zip(range(len(vectors)), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
        ),
        adjacency,
    )


def test_centroids_converge_to_cluster_centers():
    points = unit(
        np.tile(np.eye(4), (200, 1))
        + np.random.default_rng(0).normal(0, 0.15, (800, 4))
    )
    assert spherical_kmeans(points, 4) == pytest.approx(np.eye(4), abs=0.04)


def test_counts_each_link_once_across_blocks_and_shared_cells(planted, either_join):
    df, adjacency = planted
    # Each vector is assigned to two of the three cells, so any two vectors share a cell.
    result = dedup_embeddings(
        df, label_column="label", most_cells=3, visits=2, block_rows=60
    )
    component_ids = reference_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    assert multiset(result) == multiset(
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    )


def test_default_cells_have_high_recall_and_no_false_positives(planted):
    df, adjacency = planted
    result = sorted(
        dedup_embeddings(df, label_column="label", sample_rows=300).collect()
    )
    link_counts = np.array([row.n_links for row in result])
    expected_counts = adjacency.sum(axis=1)
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() >= 0.99 * expected_counts.sum()
    assert link_counts[expected_counts == 1].mean() >= 0.97


def test_finds_all_links_in_dense_near_duplicate_cluster(frame):
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(10_200, 64)))
    vectors[:3_400] = unit(vectors[0] + rng.normal(0, 0.0125, (3_400, 64)))
    expected_counts = [
        ((chunk @ vectors.T) >= 0.98).sum(axis=1) - 1 for chunk in np.split(vectors, 10)
    ]
    df = frame(
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], VECTOR_SCHEMA
    )
    result = sorted(dedup_embeddings(df, label_column="label").collect())
    assert sum(row.n_links for row in result) == np.sum(expected_counts)
    assert [row.n_links for row in result] == np.concatenate(expected_counts).tolist()
    assert [row.component_id for row in result] == [0] * 3_400 + list(
        range(3_400, 10_200)
    )


@pytest.mark.parametrize(("threshold", "block_rows"), [(0.5, None), (0.7, 20)])
def test_finds_links_beyond_nearest_cells(frame, threshold, block_rows):
    vectors = np.random.default_rng(0).normal(size=(900, 16))
    df = frame(
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], VECTOR_SCHEMA
    )
    result = dedup_embeddings(df, threshold=threshold, block_rows=block_rows)
    assert multiset(result) == multiset(brute_force_dedup(vectors, threshold))


def test_vectors_longer_than_centroids_are_compared_on_all_dimensions(frame):
    vectors = np.random.default_rng(0).normal(size=(600, 17))
    vectors[:, 16] = np.where(np.arange(600) < 60, 40, 0)
    rows = [
        (n, np.trim_zeros(vector, "b").tolist(), 0) for n, vector in enumerate(vectors)
    ]
    assert multiset(dedup_embeddings(frame(rows, VECTOR_SCHEMA))) == multiset(
        brute_force_dedup(vectors, 0.98)
    )


def test_single_precision_vectors_are_compared_in_double_precision(frame):
    """The two cosine similarities straddle the threshold by less than float32 can resolve."""
    low = np.float32(0.2)
    high = np.nextafter(low, np.float32(1))
    threshold = sum(1 / math.hypot(1, x) for x in (low, high)) / 2
    rows = [(1, [1.0, 0.0]), (2, [1.0, float(low)]), (3, [1.0, -float(high)])]
    vectors = frame(rows, "vec_id bigint, embedding array<float>")
    assert multiset(dedup_embeddings(vectors, threshold=threshold)) == multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (120, [1.0], None),
        (121, [1.0], None),
        (122, [1.0], 1),
        (123, [1.0] * 20_000, 0),
    ]
    duplicates = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300], 0),
        (None, [1e-300, 0.0], 0),
    ]
    result = dedup_embeddings(
        with_conflicting_columns(frame(rows + duplicates, VECTOR_SCHEMA)),
        label_column="label",
    )
    assert multiset(result) == multiset(
        [(n, 0, n, True) for n, _, _ in rows]
        + [(n, 3, 1, n == 1) for n, _, _ in duplicates]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_handles_input_without_valid_vectors(frame, rows):
    assert multiset(dedup_embeddings(frame(rows, VECTOR_SCHEMA))) == multiset(
        (n, 0, n, True) for n, _, _ in rows
    )
