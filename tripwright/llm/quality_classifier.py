"""An attention-based quality classifier that learns passage weights from document-level labels.

A document is a bag of passages. One dense layer encodes each passage's features, a gated attention
network weights the passages, and a logistic output unit scores their weighted mean
(Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    expand_ranges,
    flatten_bytes,
    sum_segments,
    make_text_udf,
    sanitise_text,
)
from tripwright.llm.training import sigmoid
from tripwright.llm.words import (
    RATE_FEATURES,
    TokenizedTexts,
    count_segment_features,
    compute_rate_features,
)

PASSAGE_WORDS = 64
DEFAULT_THRESHOLD = 0.3

_ENCODING, _ATTENTION = 24, 12
_BAGS_PER_STEP = 128
# No weight decay on the attention layers, as it would push them towards mean pooling.
_WEIGHT_DECAY = {"encode": 1e-4, "output": 1e-4}
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class AttentionModel:
    """Feature standardisation parameters and the network's weights, keyed by name."""

    center: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]
    passage_words: int

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.center) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )

    def judge(self, texts: pa.Array) -> dict[str, object]:
        """Return each text's ``score`` and the ``attention`` weight of each of its passages."""
        features, offsets = encode_passages(texts, self.passage_words)
        activations = forward(self.weights, self.scaled(features), offsets)
        attention = pa.ListArray.from_arrays(
            offsets, activations["attention"].astype(np.float32)
        )
        return {"score": activations["score"], "attention": attention}


def fit_quality_classifier(
    sample: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    steps: int = 1200,
    seed: int = 0,
) -> AttentionModel:
    """Train on the output of ``training.sample_labelled_documents``.

    Passage features are computed on the executors, and the sample's limits bound how much is
    collected to the driver. An empty sample yields a model that scores every text 0.5.
    """

    def serialise_features(texts: pa.Array) -> dict[str, pa.Array]:
        features, offsets = encode_passages(texts, passage_words)
        return {"bag": to_binary_array(features.ravel(), offsets * len(RATE_FEATURES))}

    bag = make_text_udf(serialise_features, "bag binary")("text")["bag"]
    table = (
        sample.select("doc_id", "label", bag.alias("bag")).toArrow().sort_by("doc_id")
    )
    data, byte_offsets = flatten_bytes(table["bag"].combine_chunks())
    features = data.view(np.float32).reshape(-1, len(RATE_FEATURES))
    rng = np.random.default_rng(seed)
    weights = initialise_weights(rng)
    if not len(features):
        return AttentionModel(
            np.zeros(len(RATE_FEATURES)),
            np.ones(len(RATE_FEATURES)),
            weights,
            passage_words,
        )
    mean = features.mean(0, dtype=float)
    std = features.std(0, dtype=float) + 0.01
    model = AttentionModel(mean, std, weights, passage_words)
    offsets = byte_offsets // (len(RATE_FEATURES) * features.itemsize)
    _train(model, features, offsets, table["label"].to_numpy(), steps, rng)
    return model


def score_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``attention`` columns.

    ``attention`` holds each passage's weight. Only ``text`` is read, in full, in one pass without
    a shuffle. Existing columns with the same names are overwritten. No rows are dropped, and
    identical texts get identical scores. A null or empty text is scored as one empty passage.
    """
    prediction = predict_quality(model)
    scored_df = docs.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def predict_quality(model: AttentionModel, column: str = "text") -> Column:
    """Return ``score`` and ``attention`` as a struct column, for use in a filter."""
    return make_text_udf(model.judge, "score double, attention array<float>")(
        sanitise_text(column)
    )


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages; return their features and the bag offsets."""
    words = TokenizedTexts(texts)
    passage_counts = np.maximum(-(-words.sizes // passage_words), 1)
    doc_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    passage_indices = expand_ranges(np.zeros_like(passage_counts), passage_counts)
    starts = (
        words.bounds[doc_indices]
        + passage_indices * words.sizes[doc_indices] // passage_counts[doc_indices]
    )
    return compute_rate_features(
        count_segment_features(words, np.append(starts, words.bounds[-1]))
    ), sizes_to_offsets(passage_counts)


def initialise_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {
        "encode": (len(RATE_FEATURES), _ENCODING),
        "signal": (_ENCODING, _ATTENTION),
        "gate": (_ENCODING, _ATTENTION),
        "attend": (_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    zero_init_sizes = {"encode_bias": _ENCODING, "output": _ENCODING, "output_bias": 1}
    return weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}


def forward(
    weights: dict, features: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Run the forward pass on non-empty bags and return every layer's activations."""
    bag_sizes = np.diff(offsets)
    encoded = np.tanh(features @ weights["encode"] + weights["encode_bias"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = sigmoid(encoded @ weights["gate"])
    # Use row-wise sums: a matrix-vector product's rounding depends on a row's position in the batch.
    logits = (signal * gate * weights["attend"]).sum(1)
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets[:-1]), bag_sizes)
    )
    attention = exp_logits / np.repeat(sum_segments(exp_logits, offsets), bag_sizes)
    pooled = sum_segments(attention[:, None] * encoded, offsets)
    return {
        "encoded": encoded,
        "signal": signal,
        "gate": gate,
        "attention": attention,
        "pooled": pooled,
        "score": sigmoid((pooled * weights["output"]).sum(1) + weights["output_bias"]),
    }


def compute_gradients(
    weights: dict, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> dict:
    """Return the gradient of the bags' mean cross-entropy loss with respect to each weight."""
    bag_sizes = np.diff(offsets)
    activations = forward(weights, features, offsets)
    encoded = activations["encoded"]
    signal = activations["signal"]
    gate = activations["gate"]
    errors = (activations["score"] - labels) / len(labels)
    weighted_errors = np.repeat(errors, bag_sizes) * activations["attention"]
    d_logits = weighted_errors * (
        (encoded - np.repeat(activations["pooled"], bag_sizes, 0)) @ weights["output"]
    )
    d_gated = np.outer(d_logits, weights["attend"])
    d_signal = d_gated * gate * (1 - signal**2)
    d_gate = d_gated * signal * gate * (1 - gate)
    d_encoded = np.outer(weighted_errors, weights["output"])
    d_encoded += d_signal @ weights["signal"].T + d_gate @ weights["gate"].T
    d_preactivation = d_encoded * (1 - encoded**2)
    return {
        "encode": features.T @ d_preactivation,
        "encode_bias": d_preactivation.sum(0),
        "signal": encoded.T @ d_signal,
        "gate": encoded.T @ d_gate,
        "attend": (signal * gate).T @ d_logits,
        "output": activations["pooled"].T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def _train(model, features, offsets, labels, steps, rng) -> None:
    """Fit the model's weights in place using Adam, with linear learning rate decay."""
    bag_sizes = np.diff(offsets)
    first_moments = {
        name: np.zeros_like(value) for name, value in model.weights.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in model.weights.items()
    }
    for step in range(1, steps + 1):
        bag_indices = rng.integers(len(labels), size=min(_BAGS_PER_STEP, len(labels)))
        batch = model.scaled(
            features[expand_ranges(offsets[bag_indices], bag_sizes[bag_indices])]
        )
        gradients = compute_gradients(
            model.weights,
            batch,
            sizes_to_offsets(bag_sizes[bag_indices]),
            labels[bag_indices],
        )
        learning_rate = (
            0.01 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, weight in model.weights.items():
            gradient = gradients[name] + _WEIGHT_DECAY.get(name, 0) * weight
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weight -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
