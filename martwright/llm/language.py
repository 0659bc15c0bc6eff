"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a byte window, max-pooled and fed to a softmax layer.
Each text is split into overlapping windows, whose predictions are averaged, weighted by length.
The network is trained in NumPy on a bounded sample, and inference runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
)

from martwright.functions.names import column
from martwright.llm.batches import make_batch_udf, to_byte_buffer, run_ids_and_positions
from martwright.llm.frames import (
    deterministic_uniform,
    join_lookup,
    sanitize_text,
    with_struct_fields,
)
from martwright.session import checkpoint_with_metrics

UNDETERMINED = "und"

_WINDOW_BYTES = 64
# Padding token for positions before the start or after the end of a text.
_PADDING_ID = 256
_WINDOWS_PER_TEXT = 32
_BATCH_SIZE = 64
_EPOCHS = 2
_MIN_STEPS = 300
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Attributes:
        languages: The class labels, in output order.
        filters: Weights for each filter width, indexed by (position, byte, filter). Bytes are
            one-hot encoded, so a convolution is a sum of table lookups.
        dense: The output layer weights, mapping pooled features to languages.
        bias: The output bias for each language.
    """

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each non-null text."""
        data, offsets = to_byte_buffer(texts)
        overlap = max(len(weights) for weights in self.filters) - 1
        stride = _WINDOW_BYTES - overlap
        lengths = np.diff(offsets)
        window_counts = np.maximum(np.ceil((lengths - overlap) / stride), 1).astype(int)
        text_indices, window_indices = run_ids_and_positions(window_counts)
        starts = offsets[text_indices] + window_indices * stride
        sizes = np.minimum(offsets[text_indices + 1] - starts, _WINDOW_BYTES)

        data = _append_padding(data)
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            feature_maps = self._convolve(
                _extract_windows(data, starts[batch], sizes[batch])
            )
            probs = self._softmax(_max_pool_relu(feature_maps))
            np.add.at(weighted_probs, text_indices[batch], probs * sizes[batch, None])

        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(weighted_probs.argmax(axis=1))
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-9
        )
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letter, predictions, UNDETERMINED),
                pc.if_else(has_letter, scores, 0.0),
            ],
            ["lang_pred", "score"],
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return a batch's mean cross-entropy loss and its gradient for each of ``parameters``."""
        feature_maps = self._convolve(windows)
        example_indices = np.arange(len(labels))
        features = _max_pool_relu(feature_maps)
        errors = self._softmax(features)
        loss = -np.log(np.maximum(errors[example_indices, labels], 1e-30)).mean()
        errors[example_indices, labels] -= 1
        errors /= len(labels)

        pooled_gradients = np.split(
            (errors @ self.dense.T) * (features > 0), len(self.filters), axis=1
        )
        gradients = [np.zeros_like(weights) for weights in self.filters]
        for gradient, feature_map, pooled_gradient in zip(
            gradients, feature_maps, pooled_gradients
        ):
            max_positions = feature_map.argmax(axis=0)
            filter_indices = np.arange(feature_map.shape[2])
            for offset, table in enumerate(gradient):
                np.add.at(
                    table,
                    (
                        windows[max_positions + offset, example_indices[:, None]],
                        filter_indices,
                    ),
                    pooled_gradient,
                )
        return loss, [*gradients, features.T @ errors, errors.sum(axis=0)]

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [*self.filters, self.dense, self.bias]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return a feature map for each filter width, indexed by (position, window, filter)."""
        feature_maps = []
        for weights in self.filters:
            num_positions = _WINDOW_BYTES - len(weights) + 1
            feature_map = weights[0].take(windows[:num_positions], axis=0)
            for offset in range(1, len(weights)):
                feature_map += weights[offset].take(
                    windows[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame,
    *,
    most_windows: int = 40_000,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 32,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel | None:
    """Train on the labelled rows whose text contains a letter, or return None if there are none.

    At most ``most_windows`` 64-byte windows are collected to the driver, roughly balanced across
    languages and drawn from anywhere in the texts. Sampling is based on text hashes, so duplicates
    count once and the model does not depend on how the input is partitioned.
    """
    if not widths or not all(1 <= width < _WINDOW_BYTES for width in widths):
        raise ValueError(f"Filter widths must lie between 1 and {_WINDOW_BYTES - 1}")
    examples = labelled_docs.select(
        column(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    )
    sample = _sample_windows(
        examples.filter(col("label").isNotNull()), most_windows, seed
    )
    if not sample.num_rows:
        return None

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    shapes = [(width, _PADDING_ID + 1, filters_per_width) for width in widths]
    model = LanguageModel(
        languages.tolist(),
        [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes],
        rng.normal(0, 0.1, (len(widths) * filters_per_width, len(languages))),
        np.zeros(len(languages)),
    )
    _fit(model, sample["window"].combine_chunks(), labels, rng)
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel | None, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over all of the text's windows.

    Each row is classified independently on its full text, so duplicate rows get the same result and
    no shuffle is needed. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if ``model`` is None. Ties go to the language that sorts first. Empty input gives empty
    output.
    """
    if model is None:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    predict_udf = make_batch_udf(
        lambda: model.predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text_column)))


def _sample_windows(df: DataFrame, max_windows: int, seed: int) -> pa.Table:
    """Collect at most ``max_windows`` labelled windows, in random order."""
    text = col("text")
    data = col("data")
    start = col("start")
    num_windows = least(
        ceil(octet_length(text) / _WINDOW_BYTES), lit(_WINDOWS_PER_TEXT)
    )
    df = df.filter(text.rlike(r"\p{L}")).withColumns(
        {"held": num_windows, "luck": deterministic_uniform(seed, text)}
    )
    windows_per_label, metrics = checkpoint_with_metrics(
        df.drop("text").distinct().groupBy("label").agg(F.sum("held").alias("supply")),
        languages=count("*"),
    )
    fraction = max_windows / max(metrics["languages"], 1) / col("supply")
    # Space windows evenly over each text, sample them independently and extract only those sampled.
    starts = transform(
        sequence(lit(0), col("held") - 1),
        lambda index: floor(index * length(data) / col("held")).cast("int"),
    )
    sampled_starts = F.filter(
        starts,
        lambda offset: deterministic_uniform(seed, col("luck"), offset) < fraction,
    )
    return (
        join_lookup(df, ["label"], windows_per_label, "inner")
        .withColumn("data", text.cast("binary"))
        .withColumn("start", explode(sampled_starts))
        .select(
            deterministic_uniform(seed + 1, col("luck"), start).alias("turn"),
            "label",
            substring(data, start + 1, _WINDOW_BYTES).alias("window"),
        )
        .distinct()
        .orderBy("turn", "label")
        .limit(max_windows)
        .toArrow()
    )


def _fit(
    model: LanguageModel,
    windows: pa.Array,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train with Adam and learning rate decay, truncating half the windows to learn short texts."""
    data, offsets = to_byte_buffer(windows)
    data = _append_padding(data)
    lengths = np.diff(offsets)
    first_moments = [np.zeros_like(param) for param in model.parameters]
    second_moments = [np.zeros_like(param) for param in model.parameters]
    num_steps = max(_EPOCHS * len(labels) // _BATCH_SIZE, _MIN_STEPS)
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        sizes = np.minimum(
            lengths[batch], rng.integers(4, 2 * _WINDOW_BYTES, _BATCH_SIZE)
        )
        _, gradients = model.gradients(
            _extract_windows(data, offsets[batch], sizes), labels[batch]
        )
        bias_correction = math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        learning_rate = _LEARNING_RATE * (1 - step / (num_steps + 1)) * bias_correction
        for param, gradient, first_moment, second_moment in zip(
            model.parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _append_padding(data: np.ndarray) -> np.ndarray:
    return np.append(data.astype(np.uint16), np.uint16(_PADDING_ID))


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a (position, window) array, padding short windows with the buffer's last value."""
    positions = np.arange(_WINDOW_BYTES)[:, None]
    return padded[np.where(positions < sizes, starts + positions, -1)].astype(np.intp)


def _max_pool_relu(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.maximum(
        np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
    )
