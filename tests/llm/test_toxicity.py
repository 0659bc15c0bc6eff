"""Maximal segments match brute force, and synthetic insults are detected in held-out text."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.segments import GumbelDistribution, find_maximal_segments
from martwright.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.helpers import DOC_SCHEMA, random_words, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = random_words(800, seed=1)
# Synthetic words used as placeholders for real insults.
INSULTS = ["grobnik", "zárfle", "snorgle"]


def make_text(seed: int, is_toxic: bool, length: int = 120) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length)
    for pos in rng.sample(range(length), 4 if is_toxic else 0):
        words[pos] = rng.choice([*INSULTS, "blargh" + rng.choice(VOCABULARY)])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(frame):
    """Train a model where a third of the rows are exact or near duplicates of one toxic text."""
    docs = [(n, make_text(n, n % 6 == 0)) for n in range(400)]
    docs += [(n, docs[0][1] + " again" * (n % 3)) for n in range(400, 600)]
    labels = [(n, int(n % 6 == 0 or n >= 400)) for n in range(600)]
    edge_case_docs = [(None, "x"), (600, None)]
    edge_case_labels = [(None, 1), (1, None), (600, 0), (600, 0)]
    return train_toxicity_model(
        with_conflicting_columns(frame(docs + edge_case_docs, DOC_SCHEMA)),
        frame(labels + edge_case_labels, LABEL_SCHEMA),
    )


def brute_force_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or max(scores) <= 0:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *brute_force_maximal_segments(scores[:a], offset),
        best,
        *brute_force_maximal_segments(scores[b:], offset + b),
    ]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, int)) == brute_force_maximal_segments(
        scores
    )


def test_p_values_are_calibrated_on_held_out_background_sequences():
    rng = np.random.default_rng(0)

    def sample_segment_scores(length: int) -> list[float]:
        return [
            score for _, _, score in find_maximal_segments(rng.normal(-0.6, 1, length))
        ]

    distribution = GumbelDistribution.fit(sample_segment_scores(200_000), 200_000)
    assert distribution.decay == pytest.approx(1.2, abs=0.15)
    false_positives = [
        distribution.p_value(max(sample_segment_scores(500)), 500) <= 0.1
        for _ in range(600)
    ]
    assert np.mean(false_positives) == pytest.approx(0.1, abs=0.04)


def test_multiple_passages_are_more_significant_than_one():
    distribution = GumbelDistribution(decay=1.0, density=0.01)
    one_passage, with_noise, two_passages = (
        distribution.surprise(s, 1_000, 0.05) for s in ([12], [12, 1], [12, 11])
    )
    assert 0 < one_passage == with_noise < two_passages


def test_classifies_held_out_texts_correctly(frame, model):
    docs_df = frame(
        [(n, make_text(n, n % 2 == 0)) for n in range(1_000, 1_200)], DOC_SCHEMA
    )
    for row in score_toxicity(docs_df, model).collect():
        assert (row.score >= 0.7) == (row.doc_id % 2 == 0)


def test_locates_all_toxic_passages_in_long_text(frame, model):
    passages = ["Grobnik, «ZÁRFLE» snorgle", "blarghnever blarghseen… blarghbefore"]
    filler = "😀 " + make_text(5, False, 60_000) + " "
    text = filler + passages[0] + " " + filler + passages[1]
    row = score_toxicity(frame([(1, text)], DOC_SCHEMA), model).first()
    assert [text[p.start : p.end] for p in row.passages] == passages
    assert row.score >= 0.7


def test_dialect_correlated_with_toxic_label_is_not_flagged(frame):
    def make_document(n: int) -> str:
        dialect = [f"dial{word}" for word in random.Random(n).choices(VOCABULARY, k=60)]
        return " ".join([make_text(n, n % 6 == 0), *(dialect if n % 6 < 2 else [])])

    docs_df = frame([(n, make_document(n)) for n in range(300)], DOC_SCHEMA)
    model = train_toxicity_model(
        docs_df, frame([(n, int(n % 6 == 0)) for n in range(200)], LABEL_SCHEMA)
    )
    for row in score_toxicity(docs_df.filter("doc_id >= 200"), model).collect():
        assert (row.score >= 0.7) == (row.doc_id % 6 == 0)


def test_handles_edge_case_rows(frame, model):
    insult = " ".join(INSULTS)
    rows = [(1, None), (2, ""), (3, "?!"), (None, insult), (4, insult), (4, insult)]
    scored = score_toxicity(
        with_conflicting_columns(frame(rows, DOC_SCHEMA)), model
    ).collect()
    assert [(row.doc_id, row.text, row.result) for row in scored] == [
        (*r, "result") for r in rows
    ]
    low_score = scored[0].score
    high_score = scored[-1].score
    assert [row.score for row in scored] == [low_score] * 3 + [high_score] * 3
    assert 0 <= low_score < 0.1 and 0.9 < high_score <= 1
    assert score_toxicity(frame([], DOC_SCHEMA), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_model_trained_without_both_classes_flags_nothing(frame, labels):
    docs_df = frame([(1, make_text(1, True)), (2, make_text(2, True))], DOC_SCHEMA)
    scored = score_toxicity(
        docs_df, train_toxicity_model(docs_df, frame(labels, LABEL_SCHEMA))
    ).collect()
    assert all(row.score < 0.7 and not row.passages for row in scored)
