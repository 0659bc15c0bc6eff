"""Detect toxic passages and use them to score documents.

Each word is scored by its log-odds of occurring in toxic versus clean text, smoothed by a Dirichlet
prior. Neutral words score slightly below zero, so a text's maximal-scoring segments are the passages
dense in toxic terms, regardless of document length. A Gumbel distribution fitted to clean texts
determines which passages are significant and gives their combined surprisal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, left, lit, pmod, xxhash64

from martwright.functions.names import column
from martwright.llm.batches import (
    make_batch_udf,
    lengths_to_offsets,
    run_ids_and_positions,
    run_start_mask,
)
from martwright.llm.frames import (
    bounded_sample,
    deterministic_uniform,
    join_lookup,
    sanitize_text,
    with_struct_fields,
)
from martwright.llm.segments import GumbelDistribution, find_maximal_segments
from martwright.llm.words import TokenizedTexts, shingle_hashes, split_words
from martwright.session import checkpoint

_NUM_FOLDS = 5
# A word with too little evidence of its own backs off to prefixes of these lengths, longest first.
_STEM_LENGTHS = (6, 5, 4)
_STEM_MARKER = "*"
# Sentinel term that holds the total count over all words.
_ANY_WORD = ""
# Minimum share of the toxic counts for a term, which caps each term type at a million candidates.
_MIN_FREQUENCY = 1e-6
# Weaker terms mostly reflect language and topic bias in the toxic examples.
_MIN_LOG_ODDS = 2.0
# Prior slope and intercept of the logistic curve that maps surprisal to probability.
_CALIBRATION_PRIOR = np.array([1.0, -4.0])
_MAX_FITTED_SURPRISAL = 20.0

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_RESULT_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"

Segments = list[tuple[int, int, float]]


@dataclass(frozen=True)
class Lexicon:
    """Predictive words and stems. ``log_odds`` has one value per term, then the out-of-vocabulary value."""

    terms: pa.Array
    log_odds: np.ndarray

    def scan(self, words: TokenizedTexts) -> Iterator[tuple[int, Segments]]:
        """Yield the word count and maximal-scoring segments of each text."""
        stems = [_stem_words(words.vocabulary, length) for length in _STEM_LENGTHS]
        term_indices = pc.coalesce(
            *[pc.index_in(t, self.terms) for t in (words.vocabulary, *stems)]
        )
        scores = self.log_odds[term_indices.fill_null(len(self.terms)).to_numpy()][
            words.codes
        ]
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            yield end - start, find_maximal_segments(scores[start:end])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a calibration curve for surprisal."""

    lexicon: Lexicon
    chance: GumbelDistribution
    curve: np.ndarray
    significance: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the ``score`` and significant ``passages`` of each text. Texts must be non-null."""
        words = split_words(texts)
        surprisals = []
        passages = []
        for text_index, (length, segments) in enumerate(self.lexicon.scan(words)):
            scores = [score for _, _, score in segments]
            surprisals.append(self.chance.surprise(scores, length, self.significance))
            significant = [
                (start, end, score, p_value)
                for start, end, score in segments
                if (p_value := self.chance.p_value(score, length)) <= self.significance
            ]
            spans = words.character_extents(text_index) if significant else None
            passages.append(
                [(spans[a, 0], spans[b - 1, 1], *rest) for a, b, *rest in significant]
            )
        scores = _logistic(self.curve[0] * np.array(surprisals) + self.curve[1])
        columns = [pa.array(scores), pa.array(passages, pa.list_(_PASSAGE_TYPE))]
        return pa.StructArray.from_arrays(columns, ["score", "passages"])


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    most_examples: int = 50_000,
    prior_count: float = 1.0,
    least_evidence: float = 6.0,
    significance: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled toxic (1) or clean (0) in ``labels_df``.

    Exact duplicates and most near-duplicates count once. The null distribution and calibration
    curve are fitted on out-of-fold scores, so no text is scored by a lexicon trained on it.

    Args:
        most_examples: Maximum number of labelled documents to use, sampled by a hash of the id.
        prior_count: Dirichlet pseudo-count per term, split across labels by overall word share.
        least_evidence: Minimum log-likelihood ratio for a term to get its own score.
        significance: Maximum p-value of a reported passage. Must not exceed 0.5.

    Rows with a null id or label are ignored. The lexicon is empty unless both classes are present.
    """
    if most_examples < 1 or prior_count <= 0 or not 0 < significance <= 0.5:
        raise ValueError(
            "Need most_examples >= 1, prior_count > 0 and 0 < significance <= 0.5"
        )
    texts_df = docs_df.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    binary_labels_df = labels_df.select(
        column(id_column).alias("id"),
        column(label_column).cast("boolean").alias("toxic"),
    )
    examples_df = checkpoint(
        _select_training_examples(texts_df, binary_labels_df.dropna(), most_examples)
    )
    terms, counts = _count_terms(examples_df)
    fit_lexicon = partial(
        _learn_lexicon, terms, prior_count=prior_count, least_evidence=least_evidence
    )
    total_counts = counts.sum(axis=1)
    lexicons = [
        fit_lexicon(total_counts - counts[:, fold]) for fold in range(_NUM_FOLDS)
    ]
    # Reapply the limit, since one labelled id can match any number of texts.
    oof_results = (
        _score_out_of_fold(examples_df, lexicons)
        .limit(most_examples)
        .toArrow()
        .to_pylist()
    )

    clean_results = [result for result in oof_results if not result["toxic"]]
    null_distribution = GumbelDistribution.fit(
        [score for result in clean_results for score in result["scores"]],
        sum(r["length"] for r in clean_results),
    )
    surprisals = [
        null_distribution.surprise(r["scores"], r["length"], significance)
        for r in oof_results
    ]
    curve = _fit_calibration_curve(
        np.array(surprisals), np.array([r["toxic"] for r in oof_results], float)
    )
    return ToxicityModel(
        fit_lexicon(total_counts), null_distribution, curve, significance
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

    Each passage has ``start`` and ``end`` (exclusive) offsets in code points, ``log_odds`` and
    ``p_value``. Rows are scored independently on their full text, so identical texts get the same
    score and no shuffle is needed. Null or empty text gets no passages and the minimum score.
    Empty input yields no rows.
    """
    return with_struct_fields(
        docs_df,
        make_batch_udf(lambda: model.judge, _RESULT_SCHEMA)(sanitize_text(text_column)),
    )


def _select_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, keep one per label and near-duplicate cluster, and assign folds by cluster."""

    def compute_minhash(batch: pa.Array) -> pa.Array:
        """Return each text's minimum shingle hash, which near-duplicates usually share."""
        hashes, counts = shingle_hashes(batch, 5)
        min_hashes = np.zeros(len(batch), np.uint64)
        min_hashes[counts > 0] = np.minimum.reduceat(
            hashes, lengths_to_offsets(counts)[:-1][counts > 0]
        )
        return pa.array(min_hashes.view(np.int64))

    sampled_df = bounded_sample(
        labels_df, deterministic_uniform(0, col("id")), max_examples, labels_df.count()
    ).distinct()
    return (
        join_lookup(texts_df, ["id"], sampled_df, "inner")
        .withColumn(
            "family", make_batch_udf(lambda: compute_minhash, "bigint")(col("text"))
        )
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("family"), lit(_NUM_FOLDS)))
    )


def _count_terms(examples_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Compute word document frequencies by fold and label (clean, toxic), and sum them by stem.

    The first term is ``_ANY_WORD``. Terms too rare in toxic texts to be informative are dropped.
    """
    count_cols = [f"cell_{number}" for number in range(2 * _NUM_FOLDS)]
    word_counts_df = examples_df.select(
        "text", (col("fold") * 2 + col("toxic").cast("int")).alias("cell")
    ).mapInArrow(_count_words, "word string, counts array<int>")
    stems = [
        concat(left("word", lit(n)), lit(f"{_STEM_MARKER}{n}")) for n in _STEM_LENGTHS
    ]
    term_counts_df = checkpoint(
        word_counts_df.select(
            explode(array("word", *stems, lit(_ANY_WORD))).alias("term"), "counts"
        )
        .groupBy("term")
        .agg(
            *[
                F.sum(col("counts")[i]).alias(col_name)
                for i, col_name in enumerate(count_cols)
            ]
        )
    )
    toxic_count = sum(col(col_name) for col_name in count_cols[1::2])
    min_count = max(
        2, _MIN_FREQUENCY * (term_counts_df.agg(F.max(toxic_count)).first()[0] or 0)
    )
    table = term_counts_df.filter(toxic_count >= min_count).toArrow().sort_by("term")
    counts = np.column_stack([table[col_name].to_numpy() for col_name in count_cols])
    return table["term"].combine_chunks(), counts.reshape(-1, _NUM_FOLDS, 2)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num_cells = 2 * _NUM_FOLDS
    for batch in batches:
        for start in range(0, batch.num_rows, 2_000):
            batch_slice = batch.slice(start, 2_000)
            words = split_words(batch_slice["text"])
            text_indices, _ = run_ids_and_positions(np.diff(words.offsets))
            pairs = np.sort(text_indices << 32 | words.codes)
            pairs = pairs[run_start_mask(pairs)]
            cell_indices = (pairs & 0xFFFFFFFF) * num_cells + batch_slice[
                "cell"
            ].to_numpy()[pairs >> 32]
            counts = np.bincount(
                cell_indices, minlength=len(words.vocabulary) * num_cells
            ).astype(np.int32)
            counts_by_word = pa.ListArray.from_arrays(
                np.arange(0, len(counts) + 1, num_cells), counts
            )
            yield pa.record_batch({"word": words.vocabulary, "counts": counts_by_word})


def _stem_words(words: pa.Array, length: int) -> pa.Array:
    prefixes = pc.utf8_slice_codeunits(words, 0, length)
    return pc.binary_join_element_wise(prefixes, str(length), _STEM_MARKER)


def _learn_lexicon(
    terms: pa.Array, counts: np.ndarray, prior_count: float, least_evidence: float
) -> Lexicon:
    """Select predictive words, then stems by residual counts, and score them and out-of-vocabulary words."""
    if not len(terms) or not counts[0].all():
        return Lexicon(pa.array([], pa.string()), np.zeros(1))
    label_shares = counts[0] / counts[0].sum()
    residual_counts = counts.astype(float)
    base_terms = pc.list_element(pc.split_pattern(terms, _STEM_MARKER), 0)
    forms = [base_terms, *[_stem_words(base_terms, length) for length in _STEM_LENGTHS]]
    level_masks = [pc.equal(terms, form) for form in forms]

    def compute_log_odds(label_counts: np.ndarray) -> np.ndarray:
        rates = label_counts / label_shares + prior_count
        return np.log(rates[:, 1] / rates[:, 0])

    is_predictive = np.zeros(len(terms), bool)
    for level, level_mask in enumerate(level_masks):
        expected = (
            np.maximum(residual_counts.sum(axis=1, keepdims=True), 1) * label_shares
        )
        evidence = (
            residual_counts * np.log(np.maximum(residual_counts, 1) / expected)
        ).sum(axis=1)
        meets_thresholds = (evidence >= least_evidence) & (
            compute_log_odds(residual_counts) >= _MIN_LOG_ODDS
        )
        selected = np.array(level_mask) & meets_thresholds
        is_predictive |= selected
        for length in _STEM_LENGTHS[level:]:
            stem_indices = pc.index_in(
                _stem_words(base_terms.filter(selected), length), terms
            ).to_numpy()
            np.subtract.at(residual_counts, stem_indices, residual_counts[selected])

    predictive_counts = residual_counts[is_predictive]
    counts_with_oov = np.vstack(
        [predictive_counts, counts[0] - predictive_counts.sum(axis=0)]
    )
    return Lexicon(terms.filter(is_predictive), compute_log_odds(counts_with_oov))


def _score_out_of_fold(examples_df: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Return each example's label, length and segment scores using its out-of-fold lexicon."""
    result_type = pa.struct({"length": pa.int64(), "scores": pa.list_(pa.float64())})

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                scanned = lexicon.scan(split_words(held_out["text"]))
                results = [
                    (length, [score for _, _, score in segments])
                    for length, segments in scanned
                ]
                yield held_out.select(["family", "toxic"]).append_column(
                    "trial", pa.array(results, result_type)
                )

    output_schema = "family bigint, toxic boolean, trial struct<length: bigint, scores: array<double>>"
    return (
        examples_df.mapInArrow(score_batches, output_schema)
        .orderBy("family", "toxic")
        .select("toxic", "trial.*")
    )


def _fit_calibration_curve(surprisals: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing logistic curve by damped Newton steps, with a unit-variance Gaussian prior."""
    features = np.column_stack(
        [np.minimum(surprisals, _MAX_FITTED_SURPRISAL), np.ones(len(labels))]
    )
    coefs = _CALIBRATION_PRIOR.copy()
    for _ in range(100):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (probs - labels) + coefs - _CALIBRATION_PRIOR
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(2), gradient
        )
        coefs -= step / max(1, 4 * np.abs(step).max())
        coefs[0] = max(coefs[0], 0)
    return coefs


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
