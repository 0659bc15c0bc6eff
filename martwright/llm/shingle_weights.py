"""Corpus-wide TF-IDF weights for word shingles.

A corpus has about as many distinct shingles as words, so document frequencies are too large to
collect or broadcast. Texts are hash-partitioned into chunks and shingles into buckets, both of
bounded size. Each chunk sends one packet of local counts to each bucket and receives the global
counts in the same order. This avoids skew: even a very common shingle costs one entry per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from martwright.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    run_start_mask,
    iter_slices,
)
from martwright.llm.frames import choose_chunk_size
from martwright.llm.words import shingle_hashes
from martwright.session import shuffle_partitions

# Minimum and maximum bytes of text per chunk. The bucket count equals the chunk count.
_CHUNK_BYTES = (1 << 18, 1 << 23)
# A hash's high bits select its bucket; this many low bytes distinguish a million shingles within it.
_KEY_BYTES = 5
_COUNT_DTYPE = np.dtype(np.float32)
_MAX_CACHED_TEXTS = 200_000


@dataclass(frozen=True)
class WeightedShingles:
    """TF-IDF weights for a chunk, with one entry per distinct (text, shingle) pair.

    Attributes:
        nodes: Fingerprint of each text.
        owners: Index into ``nodes`` of each entry's text.
        hashes: Shingle hash of each entry.
        weights: TF-IDF weight of the shingle in that text.
        is_shared: Whether the shingle also occurs in another text in the corpus.
    """

    nodes: pa.Array
    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    is_shared: np.ndarray


def inverse_document_frequency(
    doc_freq: np.ndarray, texts: int, floor: float
) -> np.ndarray:
    """Return IDF scaled from 1 (shingle in one text) down to about ``floor`` (in every text)."""
    return floor + (1 - floor) * np.log((texts + 1) / doc_freq) / math.log(texts + 1)


def map_weighted_shingles(
    texts: DataFrame,
    func: Callable[[WeightedShingles], pa.Table],
    output_schema: str,
    *,
    distinct_texts: int,
    distinct_bytes: int,
    shingle_words: int,
    idf_floor: float,
) -> DataFrame:
    """Compute TF-IDF shingle weights and apply ``func`` to each chunk to produce output rows.

    ``texts`` has the columns ``text`` and ``node`` (its fingerprint). Duplicate texts count once.
    """
    chunk_bytes = choose_chunk_size(texts.sparkSession, distinct_bytes, *_CHUNK_BYTES)
    num_chunks = max(math.ceil(distinct_bytes / chunk_bytes), 1)
    num_partitions = min(num_chunks, shuffle_partitions(texts.sparkSession))

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _pack_counts_by_bucket(
            chunk["chunk"][0], _build_postings(chunk, shingle_words)[0], num_chunks
        )

    def apply_weights(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        hashes, text_indices, term_freq = _build_postings(chunk, shingle_words)
        counts = np.frombuffer(
            b"".join(global_counts.sort_by("bucket")["counts"].to_pylist()),
            _COUNT_DTYPE,
        )
        doc_freq = counts[np.cumsum(run_start_mask(hashes)) - 1].astype(np.float64)
        weights = term_freq * inverse_document_frequency(
            doc_freq, distinct_texts, idf_floor
        )
        nodes = chunk["node"].combine_chunks()
        return func(
            WeightedShingles(nodes, text_indices, hashes, weights, doc_freq > 1)
        )

    # Both passes over the chunks reuse the same shuffle, the only one that includes the text.
    # Partition by id, since hash partitioning would give some tasks several times the average load.
    grouped_chunks = (
        texts.mapInArrow(_drop_recent_duplicates, texts.schema)
        .withColumn("chunk", pmod(xxhash64("node"), lit(num_chunks)).cast("int"))
        .repartitionById(num_partitions, "chunk")
        .dropDuplicates(["chunk", "node"])
        .groupBy("chunk")
    )
    global_counts_df = (
        grouped_chunks.applyInArrow(
            count_shingles, "chunk int, bucket int, keys binary, counts binary"
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, "chunk int, bucket int, counts binary")
        .repartitionById(num_partitions, "chunk")
    )
    return grouped_chunks.cogroup(global_counts_df.groupBy("chunk")).applyInArrow(
        apply_weights, output_schema
    )


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partially deduplicate before the shuffle so that heavily duplicated texts don't cause skew."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_TEXTS:
            seen.clear()
        unseen = {
            node: i
            for i, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int64()))


def _build_postings(
    chunk: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of shingle hash, text index and term frequency, sorted by hash."""
    parts = [
        shingle_hashes(part, shingle_words)
        for batch in chunk["text"].chunks
        for part in iter_slices(batch)
    ]
    hashes, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(text_indices))
    return (
        hashes[run_starts],
        text_indices[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )


def _pack_counts_by_bucket(
    chunk: pa.Scalar, hashes: np.ndarray, buckets: int
) -> pa.Table:
    """Count a chunk's sorted hashes and pack the keys and counts into one row per bucket."""
    run_starts = np.flatnonzero(run_start_mask(hashes))
    unique_hashes = hashes[run_starts]
    counts = np.diff(run_starts, append=len(hashes)).astype(_COUNT_DTYPE)
    bucket_ids = ((unique_hashes >> 32) * buckets >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    keys = (
        unique_hashes.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_KEY_BYTES]
        .ravel()
    )
    return pa.table(
        {
            "chunk": pa.repeat(chunk, len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]],
            "keys": from_byte_buffer(keys, offsets * _KEY_BYTES, pa.binary()),
            "counts": from_byte_buffer(
                counts, offsets * _COUNT_DTYPE.itemsize, pa.binary()
            ),
        }
    )


def _sum_bucket_counts(packets: pa.Table) -> pa.Table:
    """Replace each local count in a bucket's packets with the shingle's total across all chunks."""
    key_bytes = to_byte_buffer(packets["keys"].combine_chunks())[0].reshape(
        -1, _KEY_BYTES
    )
    keys = np.pad(key_bytes, [(0, 0), (0, 8 - _KEY_BYTES)]).view("<u8").ravel()
    counts, offsets = to_byte_buffer(packets["counts"].combine_chunks())
    _, shingle_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(shingle_ids, counts.view(_COUNT_DTYPE)).astype(_COUNT_DTYPE)[
        shingle_ids
    ]
    packed_totals = from_byte_buffer(totals, offsets, pa.binary())
    return packets.select(["chunk", "bucket"]).append_column("counts", packed_totals)
