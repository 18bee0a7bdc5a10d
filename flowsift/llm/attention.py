"""A single-layer causal self-attention language model over subword ids, with its backward pass.

Each text is split into overlapping windows. A window predicts only its last ``stride`` tokens and uses the
preceding ones as context, so every token, plus one end-of-sequence (EOS) token per text, is predicted exactly once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from flowsift.llm.batches import RaggedArray, concat_ranges
from flowsift.llm.learning import (
    Gradients,
    SparseGradient,
    RowAccumulator,
    Weights,
    allocate_aligned_matrix,
    distinct_rows,
    exp_and_sum_logits,
    init_weights,
)
from flowsift.llm.tree_softmax import HierarchicalSoftmax

SCORING_BATCH_TOKENS = 2**17
# Batches are processed in chunks of about this many tokens, so that intermediate arrays fit in the CPU cache.
RUN_TOKENS = 3_400
UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class AttentionConfig:
    """Embedding dimension (``width``), window length (``context``) and tokens between window starts (``stride``)."""

    width: int = 16
    context: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must be between 1 and the context length")


class TokenWindows(NamedTuple):
    """A batch of windows. ``tokens`` holds the context plus the final target; ``n_targets`` excludes padding."""

    tokens: np.ndarray
    n_targets: np.ndarray

    def take(self, rows: np.ndarray | slice) -> TokenWindows:
        tokens = (
            self.tokens[rows]
            if isinstance(rows, slice)
            else self.tokens.take(rows, axis=0)
        )
        return TokenWindows(tokens, self.n_targets[rows])


class _ForwardCache(NamedTuple):
    """One chunk's activations, saved for the backward pass. ``attention`` has a row per key and a column per query."""

    windows: slice
    attention: np.ndarray
    mixed: np.ndarray
    is_active: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Single-head attention model. The query and key projections are fused into one matrix, as are value and output."""

    shape: AttentionConfig
    output: HierarchicalSoftmax
    weights: Weights

    @classmethod
    def untrained(
        cls, counts: np.ndarray, config: AttentionConfig, seed: int
    ) -> AttentionModel:
        """Initialize a model that predicts from the unigram ``counts`` alone. The last count is the EOS token's."""
        rng = np.random.default_rng(seed)
        output = HierarchicalSoftmax(counts + UNSEEN_PSEUDOCOUNT)
        weights = {
            "embedding": init_weights(rng, len(counts), config.width, scale=0.3),
            "query": init_weights(
                rng, config.width, config.width, scale=1 / config.width
            ),
            "value": init_weights(rng, config.width, config.width),
            "distance_bias": -0.5
            * np.abs(np.arange(config.context, dtype=np.float32) - 1),
        }
        return cls(config, output, weights | output.initial_weights(config.width))

    def windows(self, ids: RaggedArray) -> TokenWindows:
        """Split all texts into sliding windows, in order. The EOS token is also used for left padding."""
        context = self.shape.context
        stride = self.shape.stride
        counts = ids.lengths // stride + 1
        tokens = ids.windows(
            context + 1,
            stride,
            counts,
            len(self.weights["embedding"]) - 1,
            context - stride + 1,
        )
        return TokenWindows(
            tokens,
            np.minimum(
                np.repeat(ids.lengths + 1, counts) - stride * concat_ranges(0, counts),
                stride,
            ),
        )

    def token_scores(self, ids: RaggedArray) -> RaggedArray:
        """Return the log10 probability of every token in each text, followed by that of its EOS token."""
        windows = self.windows(ids)
        batch_size = max(1, SCORING_BATCH_TOKENS // self.shape.stride)
        scores = [np.empty(0)]
        for start in range(0, len(windows.tokens), batch_size):
            batch = windows.take(slice(start, start + batch_size))
            states = self._attend(self.weights["embedding"], batch.tokens[:, :-1])
            scores.append(
                self.output.log10_probabilities(
                    self.weights, states, *self._targets(batch)
                )
            )
        return RaggedArray(
            np.concatenate(scores), ids.offsets + np.arange(len(ids) + 1)
        )

    def gradients(self, batch: TokenWindows) -> Gradients:
        """Compute the gradients of the mean negative log-likelihood of a batch's targets."""
        weights = self.weights
        stride = self.shape.stride
        width = self.shape.width
        (unique_ids, inverse_indices), caches = distinct_rows(batch.tokens[:, :-1]), []
        embedding = weights["embedding"].take(unique_ids, axis=0)
        query = weights["query"]
        value = weights["value"]
        grad_states = self._attend(embedding, inverse_indices, caches)
        gradients = self.output.gradients(weights, grad_states, *self._targets(batch))

        grad_embedding = RowAccumulator(embedding)
        grad_query_weight = np.zeros_like(query)
        grad_value_weight = np.zeros_like(value)
        query_t = query.T.copy()
        value_t = value.T.copy()
        grad_scores_sum = np.zeros_like(caches[0].attention)
        for cache in caches:
            inputs = embedding.take(inverse_indices[cache.windows], axis=0)
            query_inputs = inputs[:, -stride:].reshape(-1, width)
            grad_chunk_states = grad_states[cache.windows.start * stride :][
                : len(query_inputs)
            ]
            grad_update = cache.is_active.view(np.uint8).astype(grad_chunk_states.dtype)
            grad_update *= grad_chunk_states
            grad_value_weight += cache.mixed.T @ grad_update

            grad_scores = self._match(inputs, grad_update, value_t)
            grad_inputs = self._by_window(cache.attention) @ (
                grad_update @ value_t
            ).reshape(-1, stride, width)
            grad_scores -= np.einsum("ks,ks->s", grad_scores, cache.attention)
            grad_scores *= cache.attention
            grad_scores_sum[:, : len(query_inputs)] += grad_scores
            grad_inputs += self._by_window(grad_scores) @ (
                query_inputs @ query
            ).reshape(-1, stride, width)
            grad_query = (self._by_window(grad_scores).mT @ inputs).reshape(-1, width)
            grad_query_weight += query_inputs.T @ grad_query
            grad_chunk_states += grad_query @ query_t
            grad_inputs[:, -stride:] += grad_chunk_states.reshape(-1, stride, width)
            grad_embedding.add(inverse_indices[cache.windows], grad_inputs)

        distances = self._distances()
        grad_bias = np.einsum("wkq->qk", self._by_window(grad_scores_sum))
        return gradients | {
            "embedding": SparseGradient(unique_ids, grad_embedding.totals),
            "query": grad_query_weight,
            "value": grad_value_weight,
            "distance_bias": np.bincount(
                distances[distances >= 0], grad_bias[distances >= 0]
            ),
        }

    def _targets(self, batch: TokenWindows) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(
            np.arange(self.shape.stride) < batch.n_targets[:, None]
        )
        return indices, batch.tokens[:, -self.shape.stride :].take(indices)

    def _distances(self) -> np.ndarray:
        """Return the relative distance from each query position back to each key; negative for future keys."""
        positions = np.arange(self.shape.context)
        return positions[-self.shape.stride :, None] - positions

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        """View a matrix with a column per query position as one matrix per window."""
        return columns.reshape(len(columns), -1, self.shape.stride).swapaxes(0, 1)

    def _match(
        self, inputs: np.ndarray, vectors: np.ndarray, projection: np.ndarray
    ) -> np.ndarray:
        """Compute dot products of each query position's projected vector with its window's inputs, one row per key.

        With this layout, sums over a window add long rows, and BLAS multiplies the small matrices without repacking.
        """
        products = np.empty((self.shape.context, len(vectors)), vectors.dtype)
        np.matmul(
            inputs,
            self._by_window(projection.T @ vectors.T),
            out=self._by_window(products),
        )
        return products

    def _attend(
        self,
        embedding: np.ndarray,
        tokens: np.ndarray,
        caches: list[_ForwardCache] | None = None,
    ) -> np.ndarray:
        """Return the hidden states of all query positions plus a zero row, saving chunk activations in ``caches``."""
        weights = self.weights
        stride = self.shape.stride
        width = self.shape.width
        chunk_size = math.ceil(
            len(tokens) / math.ceil(len(tokens) * stride / RUN_TOKENS)
        )
        distances = self._distances().T
        bias = np.tile(
            np.where(distances >= 0, weights["distance_bias"][distances], -np.inf),
            chunk_size,
        )
        states = allocate_aligned_matrix(
            len(tokens) * stride + 1, width, embedding.dtype
        )
        zeros = np.zeros((chunk_size * stride, width), states.dtype)
        for start in range(0, len(tokens), chunk_size):
            inputs = embedding.take(tokens[start : start + chunk_size], axis=0)
            query_inputs = inputs[:, -stride:].reshape(-1, width)
            compute_scores = partial(
                self._match, inputs, query_inputs, weights["query"]
            )
            attention, exp_sums = exp_and_sum_logits(
                compute_scores, bias[:, : len(query_inputs)]
            )
            attention *= 1 / exp_sums
            context_vectors = (self._by_window(attention).mT @ inputs).reshape(
                -1, width
            )
            update = np.matmul(
                context_vectors,
                weights["value"],
                out=states[start * stride :][: len(query_inputs)],
            )
            if caches is not None:
                caches.append(
                    _ForwardCache(
                        slice(start, start + chunk_size),
                        attention,
                        context_vectors,
                        update > 0,
                    )
                )
            np.maximum(update, zeros[: len(update)], out=update)
            update += query_inputs
        states[-1] = 0
        return states
