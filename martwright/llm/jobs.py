"""Predefined jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, crc32, sha2, size

from martwright.llm.embedding_dedup import dedup_embeddings
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.line_dedup import dedup_lines
from martwright.llm.minhash import find_duplicate_classes
from martwright.llm.mixing import mix_sources
from martwright.llm.pieces import round_trip_pieces
from martwright.llm.search import quantize, top_k_search
from martwright.llm.sharding import assign_shards
from martwright.llm.toxicity import score_toxicity, train_toxicity_model
from martwright.sources.declared import Source

DOCUMENTS = Source(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Source("labels", {"doc_id": "bigint", "toxic": "int"})
EMBEDDINGS = Source(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
)
CONVERSATIONS = Source(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.7
# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(DOCUMENTS.read(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector by quantized inner product."""
    vectors = EMBEDDINGS.read(spark, data_dir).withColumn(
        "weights", quantize(col("embedding"), 256)
    )
    hits = top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
    return hits.withColumnRenamed("match_id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    predictions = train_and_predict_toxicity(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )
    return predictions.select("doc_id", "held_out", "score", "predicted", "passages")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep."""
    return find_duplicate_classes(DOCUMENTS.read(spark, data_dir))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums for comparing tokenizer runs."""
    encoded = encode_with_digests(DOCUMENTS.read(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line in the corpus."""
    cleaned = dedup_lines(DOCUMENTS.read(spark, data_dir))
    return cleaned.select("doc_id", "text", "repeated_lines", "similar_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    predictions = identify_language(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    mixed = mix_sources(
        DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS, keep_unused=True
    )
    num_copies = count("copy_no")
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(
        (col("size") * num_copies).alias("taken"), num_copies.alias("copies")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.98 and flag the one to keep."""
    # Vectors are shuffled in their stored precision and upcast only for comparison.
    return dedup_embeddings(
        spark.read.parquet(EMBEDDINGS.path(data_dir)), label_column="label"
    )


def train_and_predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels that are not ``held_out``, then add scores and ``predicted`` (0 or 1)."""
    held_out = _in_fold(1, of=3)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.withColumns({"held_out": held_out, "predicted": predicted})


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Add token ``ids``, the token count, and checksums of the ids and the decoded text."""
    digests = {
        "n_tokens": size("ids").cast("bigint"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return round_trip_pieces(docs).withColumns(digests).drop("decoded")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the id's CRC32, reproducible in any tool. Null ids have no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
