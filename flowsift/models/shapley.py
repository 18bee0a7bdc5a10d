"""Exact Shapley values (TreeSHAP) of a tree model's margins for a batch of flows.

The value function follows Lundberg, Erion and Lee (2018): splits on features outside the coalition
average their children by cover. Along the path to a leaf, let z (the zero fraction) be the product
of a feature's cover ratios, and o (the one fraction) be 1 if the flow follows all of that feature's
splits and 0 otherwise. The leaf's contribution to feature i is then

    value * (o_i - z_i) * integral over t in [0, 1] of prod over j != i of (z_j + t * (o_j - z_j))

(Owen, 1972). The integrand is a polynomial of degree less than the tree depth, so a few
Gauss-Legendre points integrate it exactly. The result depends on a flow only through its pattern
of o, so each leaf's contributions are computed once per pattern and then looked up (Yang, 2021).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from flowsift.models.bundle import ModelBundle
from flowsift.models.trees import gather

MAX_CACHED_PAYOFFS = 8_000_000


def compute_base_values(model: ModelBundle) -> np.ndarray:
    """Return the expected margin of each margin class when no feature is known."""
    tree_nos = model.trees.tree_of_node()
    leaf_prob = np.where(
        model.trees.feature < 0,
        model.cover / model.cover[model.trees.roots][tree_nos],
        0.0,
    )
    return model.base_margin + np.bincount(
        model.tree_class[tree_nos],
        leaf_prob * model.leaf_value,
        len(model.margin_classes),
    )


class ShapleyExplainer:
    """Computes Shapley values in batches, caching per-leaf contributions up to ``MAX_CACHED_PAYOFFS`` values."""

    def __init__(self, model: ModelBundle):
        self._model = model
        points, weights = np.polynomial.legendre.leggauss(
            max(1, (len(model.trees.split_levels()) + 1) // 2)
        )
        self._points = (points[:, None, None] + 1) / 2
        self._weights = weights[:, None, None] / 2
        self._cache: dict[int, np.ndarray] = {}
        self._room = MAX_CACHED_PAYOFFS

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return Shapley values with shape flows x (margin classes * features).

        Each class's Shapley values plus its base value sum to its margin.
        """
        model = self._model
        columns = np.ascontiguousarray(values.T)
        result = np.zeros((len(model.margin_classes), *columns.shape))
        for root, class_no in zip(model.trees.roots, model.tree_class, strict=True):
            totals = list(result[class_no])
            for leaf, zero_fractions, patterns in self._paths(
                columns, root, {}, np.zeros(len(values), np.intp)
            ):
                contribs, indices = self._payoffs_for(leaf, zero_fractions, patterns)
                for feature, contrib in zip(zero_fractions, contribs, strict=True):
                    totals[feature] += gather(contrib, indices)
        return result.reshape(len(result) * len(columns), len(values)).T

    def _paths(
        self,
        columns: np.ndarray,
        node: int,
        zero_fractions: dict[int, float],
        patterns: np.ndarray,
    ) -> Iterator[tuple[int, dict[int, float], np.ndarray]]:
        """Yield each leaf below ``node``, z per path feature, and a per-flow bitmask of the features where o is 0."""
        trees = self._model.trees
        cover = self._model.cover
        feature = trees.feature[node]
        if feature < 0:
            yield node, zero_fractions, patterns
            return
        column = columns[feature]
        threshold = trees.threshold[node]
        goes_right = (
            column >= threshold if trees.missing_left[node] else ~(column < threshold)
        )
        for child, is_off_path in zip(
            trees.children[node], (goes_right, ~goes_right), strict=True
        ):
            child_fractions = {
                **zero_fractions,
                feature: zero_fractions.get(feature, 1.0) * cover[child] / cover[node],
            }
            yield from self._paths(
                columns,
                child,
                child_fractions,
                patterns | is_off_path * (1 << list(child_fractions).index(feature)),
            )

    def _payoffs_for(
        self, leaf: int, zero_fractions: dict[int, float], patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a leaf's contribution table (path features x patterns) and each flow's column index in it."""
        if leaf in self._cache:
            return self._cache[leaf], patterns
        if 2 ** len(zero_fractions) > len(patterns):
            unique_patterns, indices = np.unique(patterns, return_inverse=True)
            return self._payoffs(leaf, zero_fractions, unique_patterns), indices
        contribs = self._payoffs(
            leaf, zero_fractions, np.arange(2 ** len(zero_fractions))
        )
        if contribs.size <= self._room:
            self._cache[leaf], self._room = contribs, self._room - contribs.size
        return contribs, patterns

    def _payoffs(
        self, leaf: int, zero_fractions: dict[int, float], patterns: np.ndarray
    ) -> np.ndarray:
        z = np.fromiter(zero_fractions.values(), float)[:, None]
        o = 1 - (patterns >> np.arange(len(z))[:, None] & 1)
        factors = z + self._points * (o - z)
        integrals = sum(self._weights * factors.prod(axis=1, keepdims=True) / factors)
        return self._model.leaf_value[leaf] * (o - z) * integrals
