"""Quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages with a single label. Every passage is encoded, gated attention learns which
passages determine the label, and the score is computed from the attention-weighted mean of the encodings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns
from flowsift.llm.batches import (
    RaggedArray,
    add_batch_columns,
    lengths_to_offsets,
    concat_ranges,
)
from flowsift.llm.learning import SEED, Adam, Gradients, Weights, init_weights, sigmoid
from flowsift.llm.tables import (
    collect_labelled_sample,
    sample_by_hash,
    materialize,
    sanitize_text,
    semi_join_ids,
)

PASSAGE_BYTES = 320
BYTE_BUCKETS = 129
TRIGRAM_BUCKETS = 128
N_FEATURES = BYTE_BUCKETS + TRIGRAM_BUCKETS + 3
PASSAGES_PER_BATCH = 512
ENCODING_WIDTH = 32
ATTENTION_WIDTH = 16
BAGS_PER_STEP = 32
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-3


class PassageBags(NamedTuple):
    """Passage features grouped by bag. Bag ``i`` spans rows ``offsets[i]`` to ``offsets[i + 1]`` and is never empty."""

    passages: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return PassageBags(
            self.passages[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def total(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        return reducer.reduceat(values, self.offsets[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.offsets), axis=0)


def to_bags(texts: pa.Array) -> PassageBags:
    """Split each text into equal-length passages and extract their features. An empty text yields one empty passage."""
    data = RaggedArray.of_bytes(texts)
    counts = np.maximum(1, -(-data.lengths // PASSAGE_BYTES))
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = (
        data.offsets[text_indices]
        + concat_ranges(0, counts) * data.lengths[text_indices] // counts[text_indices]
    )
    bounds = np.append(starts, len(data.values))
    features = np.empty((len(starts), N_FEATURES), np.float32)
    for batch_start in range(0, len(starts), PASSAGES_PER_BATCH):
        offsets = bounds[batch_start : batch_start + PASSAGES_PER_BATCH + 1]
        features[batch_start : batch_start + PASSAGES_PER_BATCH] = _extract_features(
            RaggedArray(data.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        )
    return PassageBags(features, lengths_to_offsets(counts))


def _extract_features(passages: RaggedArray) -> np.ndarray:
    """Return square-root frequencies of bytes and hashed byte trigrams, a diversity score for each, and the length."""
    values = passages.values.astype(np.uint32)
    passage_indices = passages.owners
    lengths = passages.lengths[:, None]
    trigrams = (values[:-2] << 16 | values[1:-1] << 8 | values[2:]) * np.uint32(
        0x9E3779B1
    ) >> 25
    in_same_passage = passage_indices[:-2] == passage_indices[2:]

    def sqrt_frequencies(flat_indices: np.ndarray, n_buckets: int) -> np.ndarray:
        return np.sqrt(
            np.bincount(flat_indices, minlength=len(passages) * n_buckets).reshape(
                -1, n_buckets
            )
            / np.maximum(lengths, 1)
        )

    histograms = [
        sqrt_frequencies(
            passage_indices * BYTE_BUCKETS + np.minimum(values, BYTE_BUCKETS - 1),
            BYTE_BUCKETS,
        ),
        sqrt_frequencies(
            (passage_indices[2:] * TRIGRAM_BUCKETS + trigrams)[in_same_passage],
            TRIGRAM_BUCKETS,
        ),
    ]
    diversity = [
        4
        * hist.sum(axis=1, keepdims=True)
        / np.sqrt(np.clip(lengths, 1, hist.shape[1]))
        - 2
        for hist in histograms
    ]
    return np.hstack([*histograms, *diversity, lengths / PASSAGE_BYTES])


class _ForwardCache(NamedTuple):
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityModel:
        """Return a newly initialized model, which scores every text as 0.5."""
        return cls(
            {
                "encoder": init_weights(rng, N_FEATURES, ENCODING_WIDTH),
                "encoder_bias": np.zeros(ENCODING_WIDTH, np.float32),
                "signal": init_weights(rng, ENCODING_WIDTH, ATTENTION_WIDTH),
                "gate": init_weights(rng, ENCODING_WIDTH, ATTENTION_WIDTH),
                "attention": init_weights(rng, ATTENTION_WIDTH),
                "output": np.zeros(ENCODING_WIDTH, np.float32),
                "output_bias": np.zeros(1, np.float32),
            }
        )

    def forward(self, bags: PassageBags) -> _ForwardCache:
        weights = self.weights
        encoded = np.tanh(bags.passages @ weights["encoder"] + weights["encoder_bias"])
        signal = np.tanh(encoded @ weights["signal"])
        gate = sigmoid(encoded @ weights["gate"])
        attention_logits = (signal * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits - bags.spread(bags.total(attention_logits, np.maximum))
        )
        attention /= bags.spread(bags.total(attention))
        pooled = bags.total(attention[:, None] * encoded)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardCache(encoded, signal, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> Gradients:
        """Return the gradients of the mean cross-entropy loss over the bags."""
        weights, cache = self.weights, self.forward(bags)
        errors = (cache.scores - labels) / len(labels)
        grad_pooled = bags.spread(errors[:, None] * weights["output"])
        grad_attention_logits = cache.attention * (
            (cache.encoded - bags.spread(cache.pooled)) * grad_pooled
        ).sum(axis=1)
        grad_product = grad_attention_logits[:, None] * weights["attention"]
        grad_signal = grad_product * cache.gate * (1 - cache.signal**2)
        grad_gate = grad_product * cache.signal * cache.gate * (1 - cache.gate)
        grad_encoded = (
            cache.attention[:, None] * grad_pooled
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - cache.encoded**2
        return {
            "encoder": bags.passages.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "signal": cache.encoded.T @ grad_signal,
            "gate": cache.encoded.T @ grad_gate,
            "attention": grad_attention_logits @ (cache.signal * cache.gate),
            "output": errors @ cache.pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def predict(self, texts: pa.Array) -> Columns:
        bags = to_bags(texts)
        cache = self.forward(bags)
        sizes = np.diff(bags.offsets)
        is_top = cache.attention == bags.spread(bags.total(cache.attention, np.maximum))
        return {
            "score": cache.scores.astype(np.float64),
            "n_passages": sizes,
            "key_passage": bags.total(
                np.where(is_top, concat_ranges(0, sizes), len(is_top)), np.minimum
            ),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 2**24,
    steps: int = 1_500,
    seed: int = SEED,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``). The lower label wins a conflict.

    The model is fitted on a random sample of at most ``max_documents`` whole texts and ``max_bytes`` bytes.
    If no document is labelled, the model is returned untrained.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        sample_by_hash(valid_labels, F.xxhash64(F.lit(seed), "doc_id"), max_documents)
    )
    examples = semi_join_ids(docs.select("doc_id", "text"), sampled_labels).join(
        sampled_labels, "doc_id"
    )
    sample = collect_labelled_sample(examples, max_documents, max_bytes, seed)

    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    if len(sample):
        bags = to_bags(sample["text"].combine_chunks())
        targets = sample["label"].to_numpy().astype(np.float32)
        optimizer = Adam(model.weights, LEARNING_RATE, steps)
        for batch in rng.integers(len(targets), size=(steps, BAGS_PER_STEP)):
            gradients = model.gradients(bags.take(batch), targets[batch])
            gradients["encoder"] += WEIGHT_DECAY * model.weights["encoder"]
            optimizer.step(gradients)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1), ``n_passages`` and ``key_passage``.

    ``key_passage`` is the zero-based index of the first passage with the highest attention weight. Null and empty
    texts are scored as one empty passage.
    """
    return add_batch_columns(
        docs,
        sanitize_text(),
        model.predict,
        "score double, n_passages long, key_passage long",
    )
