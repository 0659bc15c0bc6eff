"""Build a cleaned, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return the ``documents`` schema. Extra columns are dropped, and empty input produces empty output.
See each operator for how it handles nulls, ties and duplicate rows. No stage truncates text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, size

from martwright.llm.jobs import (
    DOCUMENTS,
    LABELS,
    SOURCE_WEIGHTS,
    encode_with_digests,
    train_and_predict_toxicity,
)
from martwright.llm.line_dedup import dedup_lines, has_content
from martwright.llm.minhash import drop_near_duplicates
from martwright.llm.mixing import mix_sources
from martwright.session import shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Documents with null or empty text are kept."""
    predictions_df = train_and_predict_toxicity(docs, LABELS.read(spark, sf_dir))
    return predictions_df.filter(col("predicted") == 0).select(*DOCUMENTS.columns)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, drop emptied documents and recompute ``n_chars``.

    Documents whose text was already null or blank are kept.
    """
    is_unchanged = size(concat("repeated_lines", "similar_lines")) == 0
    deduped_df = dedup_lines(docs).filter(is_unchanged | has_content(col("text")))
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENTS.columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents by source weight. Upsampled copies keep the original id."""
    return mix_sources(docs, SOURCE_WEIGHTS).select(*DOCUMENTS.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and checksums. Null text produces no token ids."""
    return encode_with_digests(docs).select(
        "doc_id", "lang", "source", "ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and
    read back, so losing an executor never recomputes an earlier stage. The directory is kept for
    the caller to inspect.
    """
    checkpoint_dir = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
