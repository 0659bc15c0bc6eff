"""Encode and decode text with a SentencePiece BPE vocabulary.

Adjacent symbol pairs are held in a priority queue, and the highest-scoring pair is merged first. No
merge can span two characters that are never adjacent in a piece, so text is split at those points
into runs, mostly words. Each task encodes a distinct run once, validates it against the
sentencepiece library, and assembles whole batches from the cached results with Arrow.
"""

from __future__ import annotations

import heapq
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from martwright.functions.names import column
from martwright.llm.batches import make_batch_udf, from_byte_buffer, lengths_to_offsets
from martwright.llm.frames import sanitize_text, with_struct_fields
from martwright.llm.words import is_code_point_start

DEFAULT_MODEL = "piece_bpe_32k.model"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REMEMBERED_BYTES = 1 << 23
# A private-use character that separates runs when the library encodes many in one call.
_SEPARATOR = "\U000f0000"


class PieceMismatchError(RuntimeError):
    """Raised when the encoding differs from sentencepiece's, e.g. with user-defined symbols."""


class PieceCodec:
    """Per-task encoder and decoder for a BPE model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("The model needs byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        self._ids = dict(zip(processor.id_to_piece(regular_ids), regular_ids))
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }

        bigrams = {pair for piece in self._ids for pair in zip(piece, piece[1:])}
        code_points = np.array([[ord(left), ord(right)] for left, right in bigrams]).T
        alphabet = np.unique(code_points)
        self._letters = np.zeros(0x110000, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._may_cut = np.ones((len(alphabet) + 1,) * 2, bool)
        self._may_cut[tuple(self._letters[code_points])] = False
        self._forget()

    def merge(self, run: str) -> list[int]:
        """Encode normalised text with BPE, merging the leftmost pair first when scores tie."""
        costs, length = self._costs, len(run)
        # Symbols are indexed by start offset. A symbol's end is the next symbol's start, or 0 once
        # it has been merged into the previous one.
        ends = list(range(1, length + 2))
        prev_starts = list(range(-1, length))
        heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := costs.get(run[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start > 0
                and (cost := costs.get(run[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (cost, prev_starts[start], start, end))
            if end < length and (cost := costs.get(run[start : ends[end]])) is not None:
                heapq.heappush(heap, (cost, start, end, ends[end]))

        ids, start = [], 0
        while start < length:
            symbol, start = run[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text. Texts must be non-null."""
        runs, run_offsets = self._cut(self._library.normalize(texts.to_pylist()))
        dict_encoded = runs.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(run_offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, treating null lists as empty and skipping null ids."""
        id_lists = [row.values.drop_null().to_numpy() for row in ids.fill_null([])]
        texts = [self._library.decode(row) if len(row) else "" for row in id_lists]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return the token ``ids`` of each non-null text and the text ``decoded`` from them."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the runs and per-text run offsets."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        char_ids = self._letters[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            char_ids[:-1] * len(self._may_cut) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        runs = from_byte_buffer(
            data, np.flatnonzero(is_code_point_start(data))[boundaries], pa.string()
        )
        return runs, np.searchsorted(boundaries, text_offsets)

    def _recall(self, runs: pa.Array) -> pa.Array:
        """Look up cached token ids for distinct runs, encoding and validating any cache misses."""
        if self._known_runs.nbytes > _REMEMBERED_BYTES:
            self._forget()
        indices = pc.index_in(runs, self._known_runs).fill_null(-1).to_numpy().copy()
        new_runs = runs.filter(indices < 0)
        indices[indices < 0] = len(self._known_runs) + np.arange(len(new_runs))
        new_ids = pa.array(self._merge_checked(new_runs.to_pylist()), _TOKEN_IDS_TYPE)
        self._known_runs = pa.concat_arrays([self._known_runs, new_runs])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(indices)

    def _merge_checked(self, runs: list[str]) -> list[list[int]]:
        encoded_runs = [self.merge(run) for run in runs]
        expected = self._library.encode(_SEPARATOR)
        separator_ids = self.merge(_SEPARATOR)
        for ids in encoded_runs:
            expected += ids + separator_ids
        if self._library.encode(_SEPARATOR.join(["", *runs, ""])) != expected:
            raise PieceMismatchError(
                "Merging by score does not reproduce this model's encoding"
            )
        return encoded_runs

    def _forget(self) -> None:
        self._known_runs, self._known_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's SentencePiece token ids, without BOS or EOS tokens.

    ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. The model is
    shipped with the job, so executors do not need access to the file. No shuffle is required.

    Rows are encoded independently, without truncation or deduplication. Null or empty text yields
    no ids, and empty input returns no rows.
    """
    model = _read_model(model_path)
    encode_udf = make_batch_udf(lambda: PieceCodec(model).encode, "array<int>")
    return docs.withColumn("ids", encode_udf(sanitize_text(text_column)))


def decode_pieces(
    rows: DataFrame, model_path: str | None = None, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column. Null or empty ids yield empty text."""
    model = _read_model(model_path)
    decode_udf = make_batch_udf(lambda: PieceCodec(model).decode, "string")
    return rows.withColumn("decoded", decode_udf(column(ids_column).cast("array<int>")))


def round_trip_pieces(
    docs: DataFrame, model_path: str | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Add both ``ids`` and ``decoded``, using one Python worker per task instead of two."""
    model = _read_model(model_path)
    round_trip_udf = make_batch_udf(
        lambda: PieceCodec(model).round_trip, "ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text_column)))


def _read_model(path: str | None) -> bytes:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a model file, or set TOKENIZER_DIR to the folder of the default one"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
