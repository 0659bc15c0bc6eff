"""Executor-side conversion between Arrow batches and NumPy arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 1 << 21

Converter = Callable[[pa.Array], pa.Array]


def make_batch_udf(
    converter_factory: Callable[[], Converter], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds a converter once per task and applies it to each slice."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = converter_factory()
        for batch in batches:
            yield from map(convert, iter_slices(batch))

    return arrow_udf(convert_batches, return_type)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_SIZE`` string bytes or list elements. No value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(run_start_mask(starts // SLICE_SIZE)), len(values)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run ID and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View non-null string or binary values as a contiguous byte buffer and offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """View a NumPy buffer as an Arrow string or binary array delimited by byte offsets."""
    int32_offsets = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, int32_offsets, pa.py_buffer(data)]
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the max length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    padded_width = max(lengths.max(initial=0), width or 0)
    matrix = np.zeros((len(lengths), padded_width), values.dtype)
    matrix[np.arange(padded_width) < lengths[:, None]] = values
    return matrix[:, :width]
