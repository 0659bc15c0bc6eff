"""Test the language classifier's gradients and its predictions on unseen synthetic text."""

from __future__ import annotations

import numpy as np
import pytest

from martwright.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.llm.helpers import DOC_SCHEMA, random_words, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
# The first two languages share an alphabet, so only multi-byte filters can distinguish them.
SYLLABLES = {
    "ab": ["ka", "ti", "mo"],
    "ba": ["ki", "to", "ma"],
    "cy": ["да", "не", "ту"],
}


def make_text(language: str, seed: int, num_words: int = 12) -> str:
    return " ".join(random_words(num_words, seed, SYLLABLES[language]))


@pytest.fixture(scope="module")
def labelled(frame):
    rows = [(make_text(lang, seed), lang) for lang in SYLLABLES for seed in range(30)]
    edge_cases = [(None, "xx"), ("", "xx"), ("123", "xx"), ("words", None)]
    return with_conflicting_columns(
        frame(rows + rows[:1] * 60 + edge_cases, LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, most_windows=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 257, 3)) for width in (1, 3)]
    model = LanguageModel(
        ["a", "b"], filters, rng.normal(size=(6, 2)) / 5, rng.normal(size=2)
    )
    batch = rng.integers(0, 257, (64, 5)), rng.integers(0, 2, 5)
    for param, gradient in zip(model.parameters, model.gradients(*batch)[1]):
        delta = rng.normal(size=param.shape) * 1e-7
        loss_before = model.gradients(*batch)[0]
        param += delta
        assert model.gradients(*batch)[0] - loss_before == pytest.approx(
            (gradient * delta).sum(), 1e-3
        )


def test_identifies_language_of_unseen_text(frame, model):
    rows = [
        (make_text(lang, seed, 3 + seed % 40), lang)
        for lang in SYLLABLES
        for seed in range(50, 90)
    ]
    assert model.languages == sorted(SYLLABLES)
    for row in identify_language(frame(rows, LABELLED_SCHEMA), model).collect():
        assert row.lang_pred == row.lang and 0.5 < row.score <= 1


def test_scores_long_text_without_truncation(frame, model):
    text = make_text("ab", 1, 10_000) + " " + make_text("ba", 1, 30_000)
    row = identify_language(frame([(1, text)], DOC_SCHEMA), model).first()
    assert (row.lang_pred, row.score) == ("ba", pytest.approx(0.75, abs=0.02))


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(5), most_windows=150)
    assert all(map(np.array_equal, model.parameters, retrained.parameters))


def test_handles_edge_case_rows(frame, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "данету"),
        (4, "данету"),
        (4, "данету"),
    ]
    result = identify_language(
        with_conflicting_columns(frame(rows, DOC_SCHEMA)), model
    ).collect()
    assert [(row.doc_id, row.text, row.label) for row in result] == [
        (*r, "label") for r in rows
    ]
    predictions = [(row.lang_pred, row.score) for row in result]
    assert (
        predictions == [("und", 0.0)] * 3 + [("cy", pytest.approx(result[3].score))] * 3
    )
    assert identify_language(frame([], DOC_SCHEMA), model).collect() == []


def test_predicts_undetermined_without_training_data(frame):
    result = identify_language(
        frame([(1, "words")], DOC_SCHEMA),
        train_language_model(frame([], LABELLED_SCHEMA)),
    )
    assert result.collect() == [(1, "words", "und", 0.0)]
