"""Gradient descent utilities shared by the small neural networks."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

SEED = 42
# Logits within this bound can be exponentiated and summed in float32 without subtracting their maximum first.
MAX_LOGIT = 60.0
MAX_SAFE_EXP_SUM = math.exp(MAX_LOGIT - 20)
CACHE_LINE_BYTES = 64

Weights = dict[str, np.ndarray]


class SparseGradient(NamedTuple):
    """Gradient of an embedding table, stored only for the distinct rows used in a batch."""

    rows: np.ndarray
    values: np.ndarray


Gradients = dict[str, np.ndarray | SparseGradient]


def init_weights(
    rng: np.random.Generator, *shape: int, scale: float | None = None
) -> np.ndarray:
    """Sample normally distributed weights. The default scale preserves the variance of the layer's input."""
    return (
        rng.standard_normal(shape) * (shape[0] ** -0.5 if scale is None else scale)
    ).astype(np.float32)


def exp_and_sum_logits(
    logits_fn: Callable[[], np.ndarray], bias: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Exponentiate logits, clipped to ``MAX_LOGIT`` before adding any bias, and sum over the second-to-last axis.

    The first pass skips clipping. Logits are recomputed and clipped only if a sum falls outside the safe range.
    """
    for must_clip in (False, True):
        scores = logits_fn()
        if must_clip:
            scores.clip(-MAX_LOGIT, MAX_LOGIT, out=scores)
        if bias is not None:
            scores += bias
        with np.errstate(over="ignore"):
            totals = np.add.reduce(np.exp(scores, out=scores), axis=-2, keepdims=True)
        if 1 / MAX_SAFE_EXP_SUM < totals.min() and totals.max() < MAX_SAFE_EXP_SUM:
            break
    return scores, totals


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis, keepdims=True)
    return logits


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values`` for contiguous arrays of the same dtype, copying each row as one element."""
    row_dtype = f"V{table[0].nbytes}"
    np.frombuffer(table, row_dtype)[rows] = np.frombuffer(values, row_dtype)


def allocate_aligned_matrix(n_rows: int, width: int, dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned matrix so random row access touches fewer cache lines."""
    n_bytes = n_rows * width * dtype.itemsize
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(n_rows, width)
    )


class RowAccumulator:
    """Scatter-adds vectors into the rows of ``totals``, a zero-initialized array with the shape of ``table``."""

    def __init__(self, table: np.ndarray):
        self.totals = np.zeros_like(table)
        # View column pairs as complex numbers to halve the number of scatter-add operations.
        self._cells = self.totals.ravel().view(
            table.dtype if table[0].size % 2 else np.result_type(table, 1j)
        )
        self._places = np.arange(len(self._cells)).reshape(len(table), -1)

    def add(self, rows: np.ndarray, vectors: np.ndarray) -> None:
        np.add.at(
            self._cells,
            self._places.take(rows, axis=0).ravel(),
            vectors.ravel().view(self._cells.dtype),
        )


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique row indices and their inverse mapping, like ``np.unique(return_inverse=True)``."""
    rows = rows.astype(np.intp)
    is_used = np.zeros(rows.max(initial=0) + 1, bool)
    is_used[rows] = True
    unique_rows = np.flatnonzero(is_used)
    positions = np.empty(len(is_used), np.intp)
    positions[unique_rows] = np.arange(len(unique_rows))
    return unique_rows, positions.take(rows)


def embedding_gradient(rows: np.ndarray, gradients: np.ndarray) -> SparseGradient:
    """Sum the gradients of embedding lookups by table row."""
    unique_rows, inverse = distinct_rows(rows)
    accumulator = RowAccumulator(
        np.empty((len(unique_rows), gradients.shape[-1]), gradients.dtype)
    )
    accumulator.add(inverse, gradients)
    return SparseGradient(unique_rows, accumulator.totals)


class Adam:
    """Adam optimizer with linear learning rate decay over a fixed number of steps. Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, steps: int):
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Gradients) -> None:
        decay = 1 - self.taken / self.steps
        self.taken += 1
        rate = self.rate * decay * (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for name, gradient in gradients.items():
            tables = self.weights[name], self.means[name], self.squares[name]
            if isinstance(gradient, SparseGradient):
                gathered = [table.take(gradient.rows, axis=0) for table in tables]
                self._move(*gathered, gradient.values, rate)
                for table, updated_rows in zip(tables, gathered, strict=True):
                    put_rows(table, gradient.rows, updated_rows)
            else:
                self._move(*tables, gradient, rate)

    @staticmethod
    def _move(
        weight: np.ndarray,
        mean: np.ndarray,
        mean_sq: np.ndarray,
        gradient: np.ndarray,
        rate: float,
    ) -> None:
        mean += 0.1 * (gradient - mean)
        mean_sq += 0.01 * (gradient * gradient - mean_sq)
        weight -= mean / (np.sqrt(mean_sq) + 1e-7) * rate
