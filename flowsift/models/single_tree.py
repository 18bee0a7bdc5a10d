"""A Gini decision tree trained on all training flows, with cheap refitting on a subset of its features.

Flows are binned and cached in blocks. Each tree level takes one Spark job: every block builds class histograms for the
active nodes, the nonzero entries are shuffled by node, and the executors select the splits. Thresholds, tie-breaking
and pruning follow MLlib's rules, so the tree matches MLlib's except where the result depends on random sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD, StorageLevel

from flowsift.errors import SizeLimitError
from flowsift.functions.batches import to_matrix
from flowsift.functions.workers import init_worker
from flowsift.models.binning import (
    MAX_BINS,
    BinnedBlock,
    build_binned_blocks,
    partition_blocks_by_fold,
    group_indices_by_key,
    to_bins,
)
from flowsift.models.experiment import (
    Classifier,
    Experiment,
    Fold,
    Hyperparams,
    make_classifier,
)
from flowsift.models.forest import WEIGHT_UNIT
from flowsift.models.gini import downcast_counts
from flowsift.models.trees import MAX_MODEL_NODES, gather, route_one_level
from flowsift.operators.ordering import seeded_hash, uniform

BLOCK_ROWS = 2**18
MIN_BLOCK_ROWS = 2**15
BATCH_ROWS = 2**12
MIN_THRESHOLD_SAMPLE_ROWS = 10_000

# (feature index, last left bin, gain, left class weights, right class weights)
Split = tuple[int, int, float, np.ndarray, np.ndarray]
# Per-node feature and jump arrays in the format ``route_one_level`` expects, and the tree depth.
TreeRouting = tuple[np.ndarray, np.ndarray, int]


@dataclass(eq=False)
class _Node:
    """A tree node. ``weights`` holds its per-class weights, and is None for the root until the first fit."""

    depth: int
    weights: np.ndarray | None = None
    feature: int = 0
    last_left_bin: int = 0
    gain: float = 0.0
    children: tuple[_Node, ...] = ()

    def pruned(self) -> _Node:
        """Return a copy without the splits whose leaves all predict the same class."""
        children = tuple(child.pruned() for child in self.children)
        keep_split = (
            any(child.children for child in children)
            or len({child.weights.argmax() for child in children}) > 1
        )
        return replace(self, children=children if keep_split else ())

    def splits(self) -> Iterator[_Node]:
        if self.children:
            yield self
            for child in self.children:
                yield from child.splits()

    def outdated(self, features: set[int]) -> list[_Node]:
        """Return the topmost nodes that are unfitted or split on a feature outside ``features``."""
        if self.weights is None or (self.children and self.feature not in features):
            return [self]
        return [node for child in self.children for node in child.outdated(features)]

    def flattened(self) -> tuple[list[_Node], TreeRouting]:
        """Return this subtree's nodes in breadth-first order, along with its routing arrays."""
        nodes, jumps = [self], []
        for node_idx, node in enumerate(nodes):
            jumps.append(
                (len(nodes) << 8) + 255 - node.last_left_bin
                if node.children
                else node_idx << 8
            )
            nodes += node.children
        if len(nodes) > MAX_MODEL_NODES:
            raise SizeLimitError(
                f"The tree has over {MAX_MODEL_NODES:,} nodes; use a shallower one"
            )
        return nodes, (
            np.array([node.feature for node in nodes]),
            np.array(jumps),
            nodes[-1].depth,
        )


class SingleTree:
    """A decision tree and its binned training data."""

    def __init__(
        self,
        blocks: RDD[BinnedBlock],
        edges: np.ndarray,
        n_classes: int,
        max_depth: int,
    ):
        self.blocks = blocks
        self.edges = edges
        self.n_classes = n_classes
        self.max_depth = max_depth
        self.root = _Node(0)

    def fit(self, features: Sequence[int]) -> None:
        """Fit the tree on ``features``. When refitting, these must be a subset of the previous fit's features.

        Splits on retained features are still optimal, so only subtrees that split on a removed feature are rebuilt.
        """
        active_nodes = self.root.outdated(set(features))
        for node in active_nodes:
            node.children = ()
        while active_nodes:
            for node_idx, (
                feature,
                last_left_bin,
                gain,
                left,
                right,
            ) in self._best_splits(active_nodes, features):
                node = active_nodes[node_idx]
                node.weights = left + right
                if gain > 0 and node.depth < self.max_depth:
                    node.feature, node.last_left_bin, node.gain = (
                        features[feature],
                        last_left_bin,
                        gain,
                    )
                    node.children = _Node(node.depth + 1, left), _Node(
                        node.depth + 1, right
                    )
            children = (
                child
                for node in active_nodes
                for child in node.children
                if child.depth < self.max_depth
            )
            active_nodes = [
                child for child in children if np.count_nonzero(child.weights) > 1
            ]

    def importances(self) -> np.ndarray:
        """Return each feature's normalized, weighted impurity decrease, or all zeros if the tree has no splits."""
        decreases = np.zeros(len(self.edges))
        for node in self.root.pruned().splits():
            decreases[node.feature] += node.gain * node.weights.sum()
        return decreases / (decreases.sum() or 1)

    def classifier(self) -> Classifier:
        """Return a classifier that predicts the class probabilities of each flow's leaf."""
        (nodes, routing), edges = self.root.pruned().flattened(), self.edges
        weights = np.array([node.weights for node in nodes])
        probabilities = weights / weights.sum(axis=1, keepdims=True)
        return make_classifier(
            lambda values: probabilities[
                _route_to_leaves(to_bins(values, edges), routing)
            ],
            len(edges),
        )

    def _best_splits(
        self, nodes: list[_Node], features: Sequence[int]
    ) -> list[tuple[int, Split]]:
        """Return each active node's index in ``nodes`` and its best split, using histograms summed over all blocks."""
        all_nodes, routing = self.root.flattened()
        node_to_idx = {node: node_idx for node_idx, node in enumerate(nodes)}
        routing_bc = self.blocks.context.broadcast(
            (routing, np.array([node_to_idx.get(node, -1) for node in all_nodes]))
        )
        shape = self.n_classes, len(features), self.edges.shape[1]

        def build_histograms(
            block: BinnedBlock,
        ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
            init_worker()
            node_indices = gather(
                routing_bc.value[1], _route_to_leaves(block.bins, routing_bc.value[0])
            )
            active_rows = np.flatnonzero(node_indices >= 0)
            for node_idx, group_indices in group_indices_by_key(
                downcast_counts(node_indices[active_rows])
            ):
                yield node_idx, _sum_class_weights(
                    block, active_rows[group_indices], features, shape
                )

        def select_split(
            partial_histograms: Iterable[tuple[np.ndarray, np.ndarray]],
        ) -> Split:
            init_worker()
            histogram = np.zeros(shape)
            for flat_indices, weights in partial_histograms:
                np.add.at(
                    histogram.ravel(),
                    flat_indices.astype(np.intp),
                    weights.astype(np.float64),
                )
            return _find_best_split(histogram)

        histograms_by_node = self.blocks.flatMap(build_histograms).groupByKey(
            min(self.blocks.getNumPartitions(), len(nodes)), int
        )
        try:
            return histograms_by_node.mapValues(select_split).collect()
        finally:
            routing_bc.destroy()


@contextmanager
def single_tree(
    experiment: Experiment, fold: Fold, max_depth: int = 20, max_bins: int = MAX_BINS
) -> Iterator[SingleTree]:
    """Yield an unfitted tree whose training data is binned once and cached until the context exits."""
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must be between 2 and {MAX_BINS}")
    n_rows = max(1, fold.train_rows)
    edges = _compute_bin_edges(experiment, fold, max_bins)
    cores_per_fold = max(
        2,
        math.ceil(
            experiment.spark.sparkContext.defaultParallelism / len(experiment.folds)
        ),
    )
    n_cores = min(cores_per_fold, math.ceil(n_rows / MIN_BLOCK_ROWS))
    n_blocks = n_cores * math.ceil(n_rows / (n_cores * BLOCK_ROWS))
    blocks = partition_blocks_by_fold(
        build_binned_blocks(replace(experiment, folds=[fold]), edges[None], n_blocks),
        n_blocks,
    ).values()
    try:
        yield SingleTree(
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER),
            edges,
            len(experiment.classes),
            max_depth,
        )
    finally:
        blocks.unpersist()


def fit_decision_tree(
    experiment: Experiment, fold: Fold, hyperparams: Hyperparams
) -> Classifier:
    with single_tree(experiment, fold, **hyperparams) as tree:
        tree.fit(list(range(len(experiment.features))))
        return tree.classifier()


def _compute_bin_edges(experiment: Experiment, fold: Fold, n_bins: int) -> np.ndarray:
    """Return a (features, bins) array of lower bin edges, each just above the midpoint of two adjacent values.

    As in MLlib, quantiles are estimated from a sample of about ``max(n_bins**2, 10_000)`` flows.
    """
    fraction = max(MIN_THRESHOLD_SAMPLE_ROWS, n_bins**2) / max(1, fold.train_rows)
    sample = (
        fold.train.where(uniform(seeded_hash("thresholds", experiment.seed)) < fraction)
        .select("vector", "weight")
        .toArrow()
    )
    edges = np.full((len(experiment.features), n_bins), np.inf)
    edge_indices = np.arange(1, n_bins)
    edges[:, 0], weights = -np.inf, _quantize_weights(sample["weight"].to_numpy())
    for feature_edges, column in zip(
        edges, to_matrix(sample["vector"], len(edges)).T, strict=True
    ):
        values, inverse = np.unique(
            column[is_finite := np.isfinite(column)], return_inverse=True
        )
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > n_bins:
            cum_weights = np.bincount(inverse, weights[is_finite]).cumsum()
            nearest_indices = np.searchsorted(
                (cum_weights[:-1] + cum_weights[1:]) / 2,
                edge_indices * cum_weights[-1] / n_bins,
                side="right",
            )
            distinct_indices = (
                np.maximum.accumulate(nearest_indices - edge_indices) + edge_indices
            )
            midpoints = midpoints[distinct_indices[distinct_indices < len(midpoints)]]
        feature_edges[1 : 1 + len(midpoints)] = np.nextafter(midpoints, np.inf)
    return edges


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to multiples of ``WEIGHT_UNIT`` so that their sum is independent of summation order."""
    return np.rint(weights / WEIGHT_UNIT) * WEIGHT_UNIT


def _route_to_leaves(bins: np.ndarray, routing: TreeRouting) -> np.ndarray:
    """Return the leaf index for each flow."""
    (feature, jump, depth), leaves = routing, np.zeros(len(bins), np.intp)
    for start in range(0, len(bins), BATCH_ROWS):
        batch = slice(start, start + BATCH_ROWS)
        row_offsets = np.arange(0, bins[batch].size, bins.shape[1])
        nodes = leaves[batch]
        for _ in range(depth):
            nodes = route_one_level(feature, jump, bins[batch], row_offsets, nodes)
        leaves[batch] = nodes
    return leaves


def _sum_class_weights(
    block: BinnedBlock,
    rows: np.ndarray,
    features: Sequence[int],
    shape: tuple[int, int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse (classes, features, bins) histogram of ``rows`` as flat indices and their weights."""
    (_, n_features, n_bins), histogram = shape, None
    is_weighted = (block.weights[rows] != 1).any()
    for start in range(0, len(rows), BATCH_ROWS):
        batch_rows = rows[start : start + BATCH_ROWS]
        flat_indices = block.bins.take(batch_rows, axis=0).take(
            features, axis=1
        ) + np.arange(0, n_features * n_bins, n_bins)
        flat_indices += block.class_nos[batch_rows, None].astype(np.intp) * (
            n_features * n_bins
        )
        weights = (
            _quantize_weights(block.weights[batch_rows]).repeat(n_features)
            if is_weighted
            else None
        )
        batch_histogram = np.bincount(flat_indices.ravel(), weights, math.prod(shape))
        histogram = (
            batch_histogram if histogram is None else histogram + batch_histogram
        )
    nonzero_indices = np.flatnonzero(histogram > 0)
    return downcast_counts(nonzero_indices), (
        histogram[nonzero_indices]
        if is_weighted
        else downcast_counts(histogram[nonzero_indices])
    )


def _compute_gini_impurity(weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of each column of class weights."""
    impurity = 1.0
    for proportion in weights / np.maximum(weights.sum(axis=0), WEIGHT_UNIT):
        impurity = impurity - proportion * proportion
    return impurity


def _find_best_split(histogram: np.ndarray) -> Split:
    """Find the best split in a (classes, features, bins) histogram. Ties go to the first feature and lowest bin."""
    class_totals = histogram[:, 0].sum(axis=1)
    present_histogram = histogram[class_totals > 0]
    parent_weights = class_totals[class_totals > 0, None]
    if len(present_histogram) < 2:
        return 0, 0, 0.0, class_totals, 0 * class_totals
    candidates = np.flatnonzero(present_histogram.sum(axis=0) > 0)
    left_weights = (
        present_histogram.cumsum(axis=2)
        .reshape(len(present_histogram), -1)
        .take(candidates, axis=1)
    )
    gains = _compute_gini_impurity(parent_weights)
    for child_weights in (left_weights, parent_weights - left_weights):
        gains = gains - child_weights.sum(
            axis=0
        ) / parent_weights.sum() * _compute_gini_impurity(child_weights)
    feature, last_left_bin = divmod(int(candidates[gains.argmax()]), histogram.shape[2])
    best_left_weights = histogram[:, feature, : last_left_bin + 1].sum(axis=1)
    return (
        feature,
        last_left_bin,
        float(gains.max()),
        best_left_weights,
        class_totals - best_left_weights,
    )
