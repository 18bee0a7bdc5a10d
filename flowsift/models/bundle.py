"""A fitted gradient-boosted model, bundled with the metadata needed for standalone inference."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

import numpy as np

from flowsift.models.trees import TreeEnsemble, gather
from flowsift.schema import BINARY


def margin_classes(task: str, classes: list[str]) -> list[str]:
    """Return the classes that have trees: only ATTACK for the binary task, otherwise every family."""
    return classes[1:] if task == BINARY else classes


def to_probabilities(task: str, margins: np.ndarray) -> np.ndarray:
    """Convert margins (margin classes x flows) to probabilities (all classes x flows) with a sigmoid or softmax."""
    if task == BINARY:
        with np.errstate(over="ignore"):
            attack_prob = 1.0 / (1.0 + np.exp(-margins))
        return np.vstack([1.0 - attack_prob, attack_prob])
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / sum(exp_margins)


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """Boosted trees with their feature order, class names, hyperparameters and evaluation metrics.

    ``tree_class`` holds each tree's index into ``margin_classes``; ``leaf_value``, ``gain`` and
    ``cover`` (the number of training flows that reached a node) have one entry per node.
    """

    task: str
    features: list[str]
    classes: list[str]
    base_margin: float
    params: dict[str, Any]
    train_rows: int
    created: datetime
    trees: TreeEnsemble
    tree_class: np.ndarray
    leaf_value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray
    metrics: dict[str, float | None] = field(default_factory=dict)

    @property
    def margin_classes(self) -> list[str]:
        return margin_classes(self.task, self.classes)

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Return margins (flows x margin classes). Trees are summed in order, so equal flows tie exactly in any batch."""
        margins = np.full((len(self.margin_classes), len(vectors)), self.base_margin)
        for class_no, leaves in zip(
            self.tree_class, self.trees.leaves(vectors), strict=True
        ):
            margins[class_no] += gather(self.leaf_value, leaves)
        return margins.T

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return class probabilities (flows x classes)."""
        return to_probabilities(self.task, self.margins(vectors).T).T
