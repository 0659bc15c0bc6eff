"""Test the built-in jobs on sample data against reference SQL, SentencePiece or held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
from importlib import resources
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from martwright.llm import jobs
from martwright.llm.pieces import DEFAULT_MODEL
from tests.helpers import assert_equals_sql, multiset, connect_duckdb


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    if not (data_root / request.param).is_dir():
        pytest.skip(f"The test data has no folder named {request.param}")
    return str(data_root / request.param)


def sql(name: str) -> str:
    return (resources.files("martwright.llm") / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def test_nearest_vectors_match_brute_force(spark, data_dir):
    assert_equals_sql(
        jobs.nearest_vectors(spark, data_dir), sql("nearest_vectors"), data_dir
    )


def test_embedding_groups_match_brute_force(spark, data_dir):
    assert_equals_sql(
        jobs.embedding_groups(spark, data_dir), sql("all_pairs_groups"), data_dir
    )


def test_source_mix_meets_expected_targets_within_sampling_error(spark, data_dir):
    mix = jobs.source_mix(spark, data_dir).orderBy("doc_id").toPandas()
    expected = connect_duckdb(data_dir).sql(sql("source_targets")).order("doc_id").df()
    assert mix[expected.columns].to_numpy() == pytest.approx(expected.to_numpy())
    assert (mix["taken"] <= 3 * mix["size"]).all()
    for (source_size, target), source in mix.groupby(["source_size", "target"]):
        probability = target / source_size % 1
        stddev = math.sqrt(
            probability * (1 - probability) * (source["size"] ** 2).sum()
        )
        assert abs(source["taken"].sum() - target) <= 4 * stddev


def test_piece_digests_match_sentencepiece(spark, data_dir):
    model_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model_path))

    def compute_digests(doc_id: int, text: str | None) -> tuple:
        ids = tokenizer.encode(text or "")
        hash_inputs = [",".join(map(str, ids)), tokenizer.decode(ids)]
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs],
        )

    docs = connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    assert multiset(jobs.piece_digests(spark, data_dir)) == multiset(
        compute_digests(*doc) for doc in docs
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir).where("held_out")
    held_out = (
        scores.join(jobs.LABELS.read(spark, data_dir), "doc_id")
        .drop("passages")
        .toPandas()
    )
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] >= 0.88 and positive_rates[0] <= 0.005


def test_identifies_language_of_held_out_documents(spark, data_dir):
    predictions = jobs.document_languages(spark, data_dir).where("held_out")
    rows = predictions.join(jobs.DOCUMENTS.read(spark, data_dir), "doc_id").collect()
    assert all(
        (r.lang_pred == "und") != any(map(str.isalpha, r.text or "")) for r in rows
    )
    assert (
        np.mean(
            [r.lang_pred == r.lang for r in rows if r.lang and r.lang_pred != "und"]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "job", [jobs.document_shards, jobs.deduplicated_lines, jobs.source_mix]
)
def test_sql_only_jobs_avoid_python_udfs_and_slow_joins(
    spark, data_root, monkeypatch, job
):
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    captured_dfs.append(job(spark, str(data_root / "sf0.001")))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    slow_operators = ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    assert [operator for operator in slow_operators if operator in plans] == []


def test_readme_example_writes_shards(spark, data_root, tmp_path):
    readme = (resources.files("martwright.llm") / "README.md").read_text(
        encoding="utf-8"
    )
    namespace = {
        "spark": spark,
        "data_dir": data_root / "sf0.001",
        "output_folder": f"{tmp_path}/out",
    }
    exec(readme.split("```python\n")[1].split("```")[0], namespace)
    assert (
        spark.read.parquet(namespace["output_folder"])
        .select("shard")
        .distinct()
        .count()
        == 4
    )
