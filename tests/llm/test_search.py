"""Block-max search exactly matches brute-force scoring of every query-document pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from martwright.llm.search import BlockIndex, quantize, top_k_search
from tests.helpers import multiset
from tests.llm.helpers import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"
_SMALL_VECTOR = st.lists(st.integers(-2, 2), min_size=3, max_size=3)


def brute_force_top_k(queries, documents, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in documents
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -score


@given(
    st.lists(_SMALL_VECTOR, min_size=1),
    _SMALL_VECTOR,
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_index_returns_top_k_and_breaks_ties_by_position(vectors, query, k, block_size):
    indices, scores, _ = BlockIndex(np.array(vectors), block_size).search(
        np.array(query), k
    )
    expected = brute_force_top_k([(None, query)], list(enumerate(vectors)), k)
    assert list(zip(indices, scores)) == [
        (vec_id, score) for _, _, vec_id, score in expected
    ]


def test_prunes_most_blocks_when_adjacent_vectors_are_similar():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (40, 16)).repeat(64, 0) + rng.integers(
        -2, 3, (2_560, 16)
    )
    indices, _, num_scored_blocks = BlockIndex(vectors, 16).search(vectors[100], 5)
    assert list(indices) == list(
        np.argsort(-(vectors @ vectors[100]), kind="stable")[:5]
    )
    assert num_scored_blocks <= 160 / 10


@pytest.mark.parametrize("tile_rows", [None, 40])
def test_results_are_independent_of_tile_size(frame, tile_rows):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-3, 4, (300, 6)).tolist(), start=-20
        )
    )
    hits_df = top_k_search(
        frame(rows[::3], VECTOR_SCHEMA),
        frame(rows, VECTOR_SCHEMA),
        5,
        tile_rows=tile_rows,
    )
    assert multiset(hits_df) == multiset(brute_force_top_k(rows[::3], rows, 5))


def test_handles_edge_case_rows(frame):
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (3, []),
        (4, [5]),
        (5, [0, 1, 9] + [1] * 50_000),
    ]
    df = with_conflicting_columns(
        frame(
            [*valid_rows, valid_rows[0], (None, [9, 9]), (6, None), (7, [9, None])],
            VECTOR_SCHEMA,
        )
    )
    assert multiset(top_k_search(df, df, 10)) == multiset(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_empty_input_and_single_row_self_search_return_no_hits(frame):
    empty_df = frame([], VECTOR_SCHEMA)
    single_row_df = frame([(1, [2])], VECTOR_SCHEMA)
    for queries_df, docs_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_search(queries_df, docs_df, 3).count() == 0
    assert multiset(
        top_k_search(single_row_df, single_row_df, 3, skip_own=False)
    ) == multiset([(1, 1, 1, 4)])


def test_large_weights_do_not_lose_precision(frame):
    weight = 2**31 + 1
    rows = [
        (1, [weight, weight, 1]),
        (2, [weight, -weight, 3]),
        (3, [-weight, weight, 2]),
        (4, [weight, 0, 0]),
    ]
    hits_df = top_k_search(
        frame(rows[:1], VECTOR_SCHEMA), frame(rows, VECTOR_SCHEMA), 2
    )
    assert multiset(hits_df) == multiset(brute_force_top_k(rows[:1], rows, 2))


def test_quantize_floors_values_and_returns_null_for_non_finite_input(frame):
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    quantized = frame(rows, "v array<double>").select(quantize(col("v"), 256)).collect()
    assert [row[0] for row in quantized] == [[128, -1], None, None, None, None]
