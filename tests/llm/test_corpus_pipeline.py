"""End-to-end tests for the corpus pipeline, and edge case tests for each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from martwright.llm.jobs import DOCUMENTS, LABELS
from martwright.llm.pieces import decode_pieces
from tests.helpers import multiset
from tests.llm.helpers import random_words, random_text, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)
# Nonsense words used as placeholders for toxic content.
INSULT = " grobnik snorgle grobnik"
FOOTER = "All rights reserved by nobody in particular"


def make_clean_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(random_words(300, seed=0), k=150))


@pytest.fixture(scope="module")
def documents(frame):
    def build(texts):
        rows = [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in texts
        ]
        return frame(rows, DOCUMENTS.schema.toDDL())

    return build


@pytest.fixture(scope="module")
def data_dir(frame, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = frame([(n, int(n < 20)) for n in range(100)], LABELS.schema.toDDL())
    labels.write.parquet(LABELS.path(corpus_dir))
    return corpus_dir


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(
    spark, documents, data_dir
):
    clean = {n: make_clean_text(n) for n in range(20, 100)} | {
        100: f"{make_clean_text(100)}\n{FOOTER}"
    }
    toxic = {n: make_clean_text(n) + INSULT for n in [*range(20), 101]}
    duplicates = {
        102: clean[20],
        103: clean[21] + " with more",
        104: f"{make_clean_text(104)}\n{FOOTER}!",
    }
    documents((clean | toxic | duplicates).items()).write.parquet(
        DOCUMENTS.path(data_dir)
    )
    tokens = decode_pieces(corpus_pipeline.run(spark, data_dir))
    assert multiset(tokens.select("doc_id", "decoded")) == multiset(
        (clean | {104: make_clean_text(104)}).items()
    )


LONG_TEXT = random_text(40_000, seed=1)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (None, "twice"),
    (4, LONG_TEXT),
]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("toxicity", EDGE_CASE_DOCS),
        ("line_dedup", [*EDGE_CASE_DOCS[:4], EDGE_CASE_DOCS[5]]),
        ("near_dedup", [EDGE_CASE_DOCS[0], EDGE_CASE_DOCS[2], EDGE_CASE_DOCS[5]]),
        ("source_mixing", EDGE_CASE_DOCS),
    ],
)
def test_handles_edge_case_rows(spark, documents, data_dir, stage, kept):
    result = STAGES[stage](
        spark, with_conflicting_columns(documents(EDGE_CASE_DOCS)), data_dir
    )
    assert result.dtypes == list(DOCUMENTS.columns.items())
    assert multiset(result.select("doc_id", "text")) == multiset(kept)


def test_tokenizes_all_edge_case_rows(spark, documents, data_dir):
    tokens = corpus_pipeline.tokenize(
        spark, with_conflicting_columns(documents(EDGE_CASE_DOCS)), data_dir
    )
    decoded = decode_pieces(tokens).select("doc_id", "decoded")
    assert multiset(decoded) == multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_returns_no_rows(spark, documents, data_dir, stage):
    assert STAGES[stage](spark, documents([]), data_dir).collect() == []
