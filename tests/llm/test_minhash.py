"""MinHash near-duplicate clusters match a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import minhash, shingle_weights
from martwright.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_duplicate_classes,
    weighted_samples,
)
from martwright.llm.words import mix64, shingle_hashes
from tests.helpers import multiset
from tests.llm.helpers import (
    DOC_SCHEMA,
    random_words,
    tokenize,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def shingles(text: str, width: int = 5) -> list[tuple]:
    words = tokenize(text)
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def brute_force_clusters(texts: list[str], idf_floor: float) -> dict[int, int]:
    counts = {text: Counter(shingles(text)) for text in texts}
    doc_freq = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )
    idf = {
        s: 1 - (1 - idf_floor) * math.log(n, len(counts) + 1)
        for s, n in doc_freq.items()
    }

    def sum_weights(shingle_counts: Counter) -> float:
        return sum(idf[shingle] * count for shingle, count in shingle_counts.items())

    def is_similar(a: str, b: str) -> bool:
        overlap = sum_weights(counts[a] & counts[b])
        return (
            a == b
            or overlap > 0
            and overlap >= 0.8 * sum_weights(counts[a] | counts[b])
        )

    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if is_similar(a, b)
    ]
    return reference_connected_components(range(len(texts)), edges)


def corpus() -> list[str]:
    """Build unrelated texts, a chain of successive edits, and two similar near-duplicate groups."""
    rng = random.Random(0)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        replacements = dict(zip(positions, random_words(num_edits, rng.random())))
        return [replacements.get(pos, word) for pos, word in enumerate(words)]

    texts = [random_words(60, seed) + random_words(40, -1) for seed in range(2, 30)]
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 1))
    original_words = random_words(150, 100)
    for base in (original_words, replace_random_words(original_words, 6)):
        texts += [replace_random_words(base, rng.randint(0, 4)) for _ in range(60)]
    texts += [["echo"] * count for count in (10, 50, 55)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@given(st.lists(st.text("abÉ1 ,\n…", max_size=25)), st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, counts = shingle_hashes(pa.array(texts, pa.string()), width)
    expected_shingles = [shingle for text in texts for shingle in shingles(text, width)]
    assert list(counts) == [len(shingles(text, width)) for text in texts]
    assert (
        len(set(zip(hashes, expected_shingles)))
        == len(set(hashes))
        == len(set(expected_shingles))
    )


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_sample_match_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    hashes = mix64(np.arange(600, dtype=np.uint64) + 10**6)
    left = rng.uniform(0.1, 5, 600)
    right = left * rng.lognormal(0, spread, 600)
    right_samples = weighted_samples(hashes[::-1], right[::-1], 4_000)
    matches = weighted_samples(hashes, left, 4_000) == right_samples
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert matches.mean() == pytest.approx(similarity, abs=0.025)


def test_clusters_match_brute_force_without_idf_floor(frame):
    texts = corpus()
    clusters_df = find_duplicate_classes(
        frame(enumerate(texts), DOC_SCHEMA), MinHash(idf_floor=0)
    )
    assert multiset(clusters_df.select("doc_id", "class_id")) == multiset(
        brute_force_clusters(texts, 0).items()
    )


def test_clusters_match_brute_force_with_small_chunks_and_blocks(
    frame, monkeypatch, either_join
):
    monkeypatch.setattr(shingle_weights, "_CHUNK_BYTES", (9_000, 9_000))
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", (500, 500))
    texts = corpus()
    expected = brute_force_clusters(texts, MinHash().idf_floor)
    sizes = Counter(expected.values())
    assert max(sizes.values()) > 30 and len(sizes) > 30
    assert multiset(
        find_duplicate_classes(frame(enumerate(texts), DOC_SCHEMA))
    ) == multiset(
        (doc_id, class_id, sizes[class_id], doc_id == class_id)
        for doc_id, class_id in expected.items()
    )


def test_long_texts_are_compared_without_truncation(frame):
    prefix = random_text(30_000, 1)
    suffix = random_text(30_000, 2)
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} and {suffix}"),
        (3, f"{prefix} {random_text(30_000, 3)}"),
    ]
    clusters_df = find_duplicate_classes(frame(rows, DOC_SCHEMA))
    assert multiset(clusters_df.select("doc_id", "class_id")) == multiset(
        [(1, 1), (2, 1), (3, 3)]
    )


def test_edge_case_rows_deduplicate_to_one_row_per_cluster(frame):
    text = random_text(30, 1)
    other_text = random_text(30, 2)
    canonical_rows = [
        (1, None),
        (3, "?!"),
        (4, "Hi, you"),
        (6, text),
        (6, other_text),
        (None, "alone"),
    ]
    duplicate_rows = [(2, ""), (5, "hi you!"), (6, text), (None, text), (None, "alone")]
    docs_df = with_conflicting_columns(
        frame(canonical_rows + duplicate_rows, DOC_SCHEMA)
    )
    assert multiset(find_duplicate_classes(docs_df).drop("class_size")) == multiset(
        [(doc_id, doc_id, True) for doc_id, _ in canonical_rows]
        + [
            (2, 1, False),
            (5, 4, False),
            (6, 6, False),
            (None, 6, False),
            (None, None, False),
        ]
    )
    assert multiset(drop_near_duplicates(docs_df)) == multiset(
        with_conflicting_columns(frame(canonical_rows, DOC_SCHEMA))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_shingles(frame, rows):
    assert multiset(drop_near_duplicates(frame(rows, DOC_SCHEMA))) == multiset(rows)
