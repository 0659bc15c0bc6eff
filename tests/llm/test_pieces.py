"""Encoding and decoding of full texts match the SentencePiece library."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import pieces
from martwright.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    PieceMismatchError,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from tests.llm.helpers import DOC_SCHEMA, random_text, with_conflicting_columns

_ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["<s>", "<unk>", "<0x41>", "the", *" ▁\n\t.=-aé😀\x00"])
).map("".join)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | _ADVERSARIAL_TEXT, min_size=1))
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert codec.decode(token_ids).to_pylist() == [
        library.decode(row) for row in token_ids.to_pylist()
    ]


def test_tied_scores_merge_left_to_right(codec, library):
    texts = [char * count + "x" for char in " =a" for count in [*range(40), 5_000]]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_cache_eviction_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 100)
    codec = PieceCodec(model)
    for seed in (1, 2, 1):
        assert codec.encode(pa.array([random_text(50, seed)]))[
            0
        ].as_py() == library.encode(random_text(50, seed))


def test_mismatch_with_sentencepiece_raises(model, monkeypatch):
    codec = PieceCodec(model)
    monkeypatch.setattr(
        codec, "merge", lambda chunk: PieceCodec.merge(codec, chunk.upper())
    )
    with pytest.raises(PieceMismatchError):
        codec.encode(pa.array(["some words"]))


@pytest.mark.parametrize(
    "both", [round_trip_pieces, lambda df: decode_pieces(encode_pieces(df))]
)
def test_round_trip_handles_edge_case_rows(frame, library, both):
    rows = [
        (1, None),
        (2, ""),
        (None, " a  b "),
        (3, "x"),
        (3, "x"),
        (4, random_text(2_000, 1) * 200),
    ]
    actual = both(with_conflicting_columns(frame(rows, DOC_SCHEMA))).collect()
    assert [(row.doc_id, row.ids, row.decoded) for row in actual] == [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert both(frame([], DOC_SCHEMA)).collect() == []


def test_decode_ignores_null_and_control_ids(frame, library):
    rows = [
        (None,),
        ([],),
        ([library.bos_id(), None, *library.encode("hi"), library.eos_id()],),
    ]
    decoded = decode_pieces(frame(rows, "ids array<bigint>")).collect()
    assert [row.decoded for row in decoded] == ["", "", "hi"]
