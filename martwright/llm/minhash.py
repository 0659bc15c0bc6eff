"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

Signatures follow Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
Texts whose signatures match in an LSH band are candidates, and are linked only if their exact
weighted Jaccard similarity meets the threshold.

A text's weight is either *shared* (shingles that also occur in another text) or *private*. Private
weight only adds to the union, which gives bounds that prune candidates without false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    md5,
    octet_length,
    sequence,
    struct,
    unhex,
)

from martwright.functions.names import column
from martwright.llm.batches import lengths_to_offsets
from martwright.llm.frames import (
    document_key,
    join_lookup,
    pack_columns,
    choose_chunk_size,
    sanitize_text,
    unpack_columns,
)
from martwright.llm.groups import TILE_KEY_COLUMNS, connected_components, assign_tiles
from martwright.llm.shingle_weights import WeightedShingles, map_weighted_shingles
from martwright.llm.words import mix64
from martwright.session import checkpoint, checkpoint_with_metrics

_SIGNATURE_SCHEMA = (
    "node binary, shared double, private double, "
    "shingles array<bigint>, weights array<double>, buckets array<bigint>"
)
# Minimum and maximum shingles per block when splitting a bucket that is too large for one task.
_BLOCK_SHINGLES = (2_500, 500_000)
# Added to each text's shingle count to cap the number of texts per block, even for short texts.
_TEXT_OVERHEAD = 100
_SAMPLING_BATCH_SIZE = 256
# Prevents floating-point summation order from affecting comparisons exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two texts to be linked.
        shingle_words: Number of words per shingle. Case and punctuation are ignored.
        bands: Number of LSH bands per signature.
        band_samples: Number of samples per band. With the defaults, the false negative rate is one
            in 20,000 for pairs exactly at the threshold, and lower above it.
        idf_floor: Weight of a shingle that occurs in every text, relative to 1 for the rarest. A
            value of 0 gives plain IDF, which downweights heavily duplicated texts so much that
            small edits make them look different.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    idf_floor: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 1):
            raise ValueError("Need 0 < threshold <= 1 and 0 <= idf_floor <= 1")
        if min(self.shingle_words, self.bands, self.band_samples) < 1:
            raise ValueError("shingle_words, bands and band_samples must be at least 1")

    @property
    def cutoff(self) -> float:
        """The similarity threshold, adjusted for floating-point tolerance."""
        return self.threshold * (1 - _TOLERANCE)


def find_duplicate_classes(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents that are direct or transitive near duplicates.

    Returns:
        One row per input row, with its id, ``class_id`` (the smallest id in the class),
        ``class_size`` in rows, and ``kept``, which is true for exactly one row per class, even
        among duplicate rows. Null ids sort last, and ties on id are broken by text hash. Texts are
        never truncated. A text shorter than a shingle is treated as one shingle. A text with no
        words matches only exact copies, and null is treated as empty. Empty input returns no rows.
    """
    members = _assign_classes(docs, minhash, id_column, text_column)
    # Explode in two steps so that a row with billions of copies does not need one huge array.
    chunk_size, copies = 1 << 16, col("copies")
    chunk_start = explode(sequence(lit(0), copies - 1, lit(chunk_size)))
    copy_index = explode(
        sequence("start", least(col("start") + chunk_size, copies) - 1)
    )
    return (
        members.withColumn("start", chunk_start)
        .withColumn("copy", copy_index)
        .select(
            col("doc.id").alias(id_column),
            col("keeper.id").alias("class_id"),
            "class_size",
            ((col("doc") == col("keeper")) & (col("copy") == 0)).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per class from ``find_duplicate_classes``, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    is_canonical = col("doc") == col("keeper")
    duplicates, metrics = checkpoint_with_metrics(
        _assign_classes(docs, minhash, id_column, text_column).filter(
            ~is_canonical | (col("copies") > 1)
        ),
        repeated_keepers=count_if(is_canonical),
    )
    packed = pack_columns(
        docs,
        doc=document_key(column(id_column), _fingerprint(sanitize_text(text_column))),
    )
    deduplicated = join_lookup(packed, ["doc"], duplicates.select("doc"), "left_anti")
    if metrics["repeated_keepers"]:
        canonical_copies = join_lookup(
            packed, ["doc"], duplicates.filter(is_canonical).select("doc"), "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["doc"])
        )
    return unpack_columns(deduplicated, {})


def weighted_samples(
    hashes: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw consistent weighted samples, whose collision probability is the Jaccard similarity."""
    seeds = mix64(np.arange(num_samples, dtype=np.uint64))
    columns = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(hashes), _SAMPLING_BATCH_SIZE):
        batch = slice(start, start + _SAMPLING_BATCH_SIZE)
        bits = mix64(hashes[batch, None] ^ seeds)
        uniform16 = _bits_to_uniforms(bits, np.uint16)
        uniform32 = _bits_to_uniforms(mix64(bits), np.uint32)
        # As in the paper, r and c follow Gamma(2, 1) and beta is uniform.
        r = -np.log(uniform16[0] * uniform16[1])
        c = -np.log(uniform32[0] * uniform32[1])
        beta = uniform16[2]
        level = np.floor(np.log(weights[batch, None], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)

        min_index = log_a.argmin(axis=0), columns
        batch_samples = bits[min_index] + level[min_index].astype(np.int64).view(
            np.uint64
        )
        samples = np.where(log_a[min_index] < min_log_a, batch_samples, samples)
        min_log_a = np.minimum(log_a[min_index], min_log_a)
    return samples


def _bits_to_uniforms(bits: np.ndarray, dtype: type) -> np.ndarray:
    """Split 64 random bits into several uniform values between 0 and 1, along a new first axis."""
    parts = np.moveaxis(bits.view(dtype).reshape(*bits.shape, -1), -1, 0)
    return (parts.astype(np.float32, order="C") + 0.5) / (np.iinfo(dtype).max + 1)


def _fingerprint(text: Column) -> Column:
    return unhex(md5(text))


def _assign_classes(
    docs: DataFrame, minhash: MinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each distinct ``doc`` with ``copies`` and its class's ``keeper`` and ``class_size``."""
    text = sanitize_text(text_column)
    node = col("doc.fingerprint").alias("node")
    keyed_docs = docs.select(
        document_key(column(id_column), _fingerprint(text)).alias("doc"),
        text.alias("text"),
    )
    by_doc = keyed_docs.groupBy("doc", octet_length("text").alias("bytes"))
    doc_counts = checkpoint(by_doc.agg(count("*").alias("copies")))
    class_aggs = F.min("keeper").alias("keeper"), F.sum("class_size").alias(
        "class_size"
    )
    distinct_texts, metrics = checkpoint_with_metrics(
        doc_counts.withColumns({"keeper": col("doc"), "class_size": col("copies")})
        .groupBy(node, "bytes")
        .agg(*class_aggs),
        texts=count("*"),
        bytes=F.sum("bytes"),
    )
    signed = map_weighted_shingles(
        keyed_docs.select(node, "text"),
        lambda chunk: _compute_signatures(chunk, minhash),
        _SIGNATURE_SCHEMA,
        distinct_texts=metrics["texts"],
        distinct_bytes=metrics["bytes"] or 0,
        shingle_words=minhash.shingle_words,
        idf_floor=minhash.idf_floor,
    )
    duplicate_texts = checkpoint(
        distinct_texts.join(_find_components(signed, minhash.cutoff), "node", "left")
        .filter(col("component").isNotNull() | (col("class_size") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    classes = duplicate_texts.groupBy("component").agg(*class_aggs)
    node_classes = join_lookup(
        duplicate_texts.select("node", "component"), ["component"], classes, "inner"
    )
    return join_lookup(
        doc_counts.select("*", node), ["node"], node_classes.drop("component"), "left"
    ).select(
        "doc",
        "copies",
        coalesce("keeper", "doc").alias("keeper"),
        coalesce("class_size", "copies").alias("class_size"),
    )


def _compute_signatures(chunk: WeightedShingles, minhash: MinHash) -> pa.Table:
    """Compute signatures for texts with enough shared weight to possibly meet the threshold."""
    num_texts = len(chunk.nodes)
    shared = np.bincount(
        chunk.owners, chunk.weights * chunk.is_shared, num_texts
    ).astype(float)
    private = np.bincount(
        chunk.owners, chunk.weights * ~chunk.is_shared, num_texts
    ).astype(float)
    is_candidate = (shared > 0) & (shared >= minhash.cutoff * (shared + private))
    entries = np.flatnonzero(is_candidate[chunk.owners])
    entries = entries[np.argsort(chunk.owners[entries], kind="stable")]

    def compute_offsets(indices: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(
            np.bincount(chunk.owners[indices], minlength=num_texts)[is_candidate]
        )

    def compute_buckets(indices: np.ndarray) -> np.ndarray:
        num_samples = minhash.bands * minhash.band_samples
        samples = weighted_samples(
            chunk.hashes[indices], chunk.weights[indices], num_samples
        )
        return mix64(samples).reshape(minhash.bands, -1).sum(axis=1).view(np.int64)

    offsets = compute_offsets(entries)
    shared_entries = entries[chunk.is_shared[entries]]
    signatures = [
        compute_buckets(entries[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    shared_offsets = compute_offsets(shared_entries)
    return pa.table(
        {
            "node": chunk.nodes.filter(is_candidate),
            "shared": shared[is_candidate],
            "private": private[is_candidate],
            "shingles": pa.ListArray.from_arrays(
                shared_offsets, chunk.hashes[shared_entries].view(np.int64)
            ),
            "weights": pa.ListArray.from_arrays(
                shared_offsets, chunk.weights[shared_entries]
            ),
            "buckets": pa.array(signatures, pa.list_(pa.int64())),
        }
    )


def _find_components(signed: DataFrame, cutoff: float) -> DataFrame:
    """Find the same connected components as all-pairs checks per bucket, with fewer comparisons.

    Each member is first verified against its bucket's pivot, which resolves large groups of near
    duplicates in linear time. If a bucket still has several components, members outside the largest
    are compared with all the others.
    """
    signed, metrics = checkpoint_with_metrics(
        signed, shingles=F.sum(F.size("shingles"))
    )
    block_size = choose_chunk_size(
        signed.sparkSession, metrics["shingles"] or 0, *_BLOCK_SHINGLES
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, cutoff)

    def find_edges(members: DataFrame) -> DataFrame:
        tiles = assign_tiles(checkpoint(members), block_size).join(
            signed.drop("buckets"), "node"
        )
        return tiles.groupBy(*TILE_KEY_COLUMNS).applyInArrow(
            verify, "node binary, other binary"
        )

    candidates = checkpoint(_find_bucket_candidates(signed, cutoff))
    pivot_components = connected_components(find_edges(_group_by_pivot(candidates)))
    return connected_components(
        pivot_components.union(
            find_edges(_group_unresolved_buckets(candidates, pivot_components))
        )
    )


def _find_bucket_candidates(signed: DataFrame, cutoff: float) -> DataFrame:
    """Return the non-pivot members of each bucket that could have a match within it.

    The pivot is the member with the lowest ratio of private to shared weight (``oddness``). A
    pair's similarity is at most 1 / (1 + the sum of both ratios), and at most
    shared / (private + the other text's total weight).
    """
    shared = col("shared")
    private = col("private")
    size = F.size("shingles") + _TEXT_OVERHEAD
    member = struct((private / shared).alias("oddness"), "node", size.alias("size"))
    entries = signed.select(
        explode("buckets").alias("bucket"), member.alias("member"), shared, private
    )
    pivots = (
        entries.groupBy("bucket")
        .agg(
            F.min("member").alias("pivot"),
            F.min(shared + private).alias("lightest"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return (
        join_lookup(entries, ["bucket"], pivots, "inner")
        .filter(col("member.node") != col("pivot.node"))
        .filter(cutoff * (1 + col("member.oddness") + col("pivot.oddness")) <= 1)
        .filter(cutoff * (private + col("lightest")) <= shared)
        .select("bucket", "member", "pivot")
    )


def _group_by_pivot(candidates: DataFrame) -> DataFrame:
    """Group candidates by pivot across all buckets, with the pivot as each group's only probe."""
    node = col("node")
    return (
        candidates.select(
            col("pivot.node").alias("group"), inline(array("member", "pivot"))
        )
        .select("group", node, "size")
        .distinct()
        .withColumns({"component": node, "is_probe": node == col("group")})
    )


def _group_unresolved_buckets(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Group candidates by bucket, keeping only buckets that span multiple components."""
    members = checkpoint(
        candidates.select(col("bucket").alias("group"), "member.node", "member.size")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    unresolved = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("parts"),
        )
        .filter(col("parts") > 1)
        .select("group", col("largest.component").alias("largest"))
    )
    is_probe = (col("component") != col("largest")).alias("is_probe")
    return join_lookup(members, ["group"], unresolved, "inner").select(
        *members.columns, is_probe
    )


def _verify_tile(tile: pa.Table, cutoff: float) -> pa.Table:
    """Compare a tile's probes with its target block and return the edges that merge components."""
    is_target = pc.equal(tile["block"], tile["high_block"]).to_numpy()
    is_probe = pc.and_(
        pc.equal(tile["block"], tile["low_block"]), tile["is_probe"]
    ).to_numpy()
    labels = (
        tile["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    shared = tile["shared"].to_numpy()
    total_weights = shared + tile["private"].to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tile["shingles"]).to_numpy())
    weights = pc.list_flatten(tile["weights"]).to_numpy()
    hashes = pc.list_flatten(tile["shingles"]).to_numpy()
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)

    edges = []
    for probe in np.flatnonzero(is_probe):
        # Solve overlap / (sum of both weights - overlap) >= cutoff for the overlap.
        min_overlap = (total_weights + total_weights[probe]) * cutoff / (1 + cutoff)
        is_candidate = is_target & (labels != labels[probe])
        if not (
            is_candidate & (np.minimum(shared, shared[probe]) >= min_overlap)
        ).any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights = np.zeros(len(unique_hashes))
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_weights[shingle_ids], weights), offsets[:-1]
        )
        matches = np.flatnonzero(is_candidate & (overlap >= min_overlap))
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[probe]
        edges += [(probe, other) for other in matches[first_indices]]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [tile["node"].take(indices) for indices in endpoints], names=["node", "other"]
    )
