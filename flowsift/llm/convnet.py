"""A convolutional classifier for fixed-length windows of symbols.

The network consists of an embedding layer, 1D convolutions of several widths, global max pooling with ReLU,
and a softmax output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flowsift.llm.learning import (
    Adam,
    Gradients,
    Weights,
    embedding_gradient,
    init_weights,
    softmax,
)

SYMBOLS_PER_BATCH = 2**12
WINDOWS_PER_STEP = 64
LEARNING_RATE = 0.01


@dataclass(frozen=True)
class ConvNetConfig:
    n_symbols: int
    embedding: int
    widths: tuple[int, ...]
    filters_per_width: int


@dataclass(frozen=True)
class ConvNet:
    shape: ConvNetConfig
    weights: Weights

    @classmethod
    def untrained(
        cls, config: ConvNetConfig, n_classes: int, rng: np.random.Generator
    ) -> ConvNet:
        n_filters = len(config.widths) * config.filters_per_width
        filters = {
            f"filters_{width}": init_weights(
                rng, width * config.embedding, config.filters_per_width
            )
            for width in config.widths
        }
        other_weights = {
            "embedding": init_weights(
                rng, config.n_symbols, config.embedding, scale=0.2
            ),
            "filter_bias": np.zeros(n_filters, np.float32),
            "output": init_weights(rng, n_filters, n_classes),
            "output_bias": np.zeros(n_classes, np.float32),
        }
        return cls(config, filters | other_weights)

    @classmethod
    def fit(
        cls,
        config: ConvNetConfig,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> ConvNet:
        """Train with class-balanced mini-batch sampling. Every class index must have at least one window."""
        rng = np.random.default_rng(seed)
        class_sizes = np.bincount(labels)
        by_class = np.argsort(labels, kind="stable")
        offsets = np.cumsum(class_sizes) - class_sizes
        net = cls.untrained(config, len(class_sizes), rng)
        optimizer = Adam(net.weights, LEARNING_RATE, steps)
        for _ in range(steps):
            targets = rng.integers(len(class_sizes), size=WINDOWS_PER_STEP)
            optimizer.step(
                net.gradients(
                    windows[
                        by_class[offsets[targets] + rng.integers(class_sizes[targets])]
                    ],
                    targets,
                )
            )
        return net

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class logits per window, computed in batches that fit in the CPU cache."""
        batch_size = max(1, SYMBOLS_PER_BATCH // windows.shape[1])
        pooled = np.empty(
            (len(windows), len(self.weights["filter_bias"])),
            self.weights["filter_bias"].dtype,
        )
        for start in range(0, len(windows), batch_size):
            feature_maps = self._responses(windows[start : start + batch_size])
            pooled[start : start + batch_size] = np.hstack(
                [fmap.max(axis=0) for fmap in feature_maps]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Gradients:
        """Compute the gradients of the mean cross-entropy. They flow only through each filter's argmax position."""
        weights = self.weights
        feature_maps = self._responses(windows)
        features, logits = self._classify(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        )
        d_logits = softmax(logits)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ weights["output"].T) * (features > 0)
        gradients = {
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(0),
            "filter_bias": d_pooled.sum(0),
        }

        symbols, d_embeddings = [], []
        for width, fmap, d_max in zip(
            self.shape.widths,
            feature_maps,
            np.hsplit(d_pooled, len(feature_maps)),
            strict=True,
        ):
            patch_symbols = windows[
                np.arange(len(windows))[:, None, None],
                fmap.argmax(0)[..., None] + np.arange(width),
            ]
            patches = (
                weights["embedding"]
                .take(patch_symbols, axis=0)
                .reshape(*d_max.shape, -1)
            )
            gradients[f"filters_{width}"] = np.einsum("wf,wfp->pf", d_max, patches)
            symbols.append(patch_symbols.ravel())
            d_embeddings.append(
                (d_max[..., None] * weights[f"filters_{width}"].T).reshape(
                    -1, self.shape.embedding
                )
            )
        return gradients | {
            "embedding": embedding_gradient(
                np.concatenate(symbols), np.concatenate(d_embeddings)
            )
        }

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, with shape (position, window, filter)."""
        (n_windows, length), max_width = windows.shape, max(self.shape.widths)
        padded = np.zeros((length + max_width - 1, n_windows), np.intp)
        padded[:length] = windows.T
        patches = self.weights["embedding"].take(
            sliding_window_view(padded, max_width, axis=0), axis=0
        )
        patches = patches.reshape(length * n_windows, -1)
        feature_maps = []
        for width in self.shape.widths:
            filters = self.weights[f"filters_{width}"]
            n_positions = length - width + 1
            feature_maps.append(
                (patches[: n_positions * n_windows, : len(filters)] @ filters).reshape(
                    n_positions, n_windows, -1
                )
            )
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, features @ self.weights["output"] + self.weights["output_bias"]
