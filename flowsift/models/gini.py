"""A Gini decision tree grown level by level from class counts, which can be summed across any partitioning."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from flowsift.models.trees import gather, route_one_level

MIN_IMPURITY_DECREASE = 1e-12
LEVELS_PER_COMPACTION = 4


class Tree(NamedTuple):
    """A decision tree with nodes in breadth-first order. The last ``len(classes)`` nodes form the deepest level.

    A flow moves from a node to ``(jump + its bin of the node's feature) >> 8``; a leaf maps to itself.
    For the deepest level, ``classes`` masks the classes present at each open (still splittable) node, and ``tried``
    holds each node's candidate features. ``leaf_cells`` and ``leaf_shares`` are the flat indices and values of a
    sparse nodes x classes matrix of leaf probabilities.
    """

    depth: int
    feature: np.ndarray
    jump: np.ndarray
    classes: np.ndarray
    tried: np.ndarray
    leaf_cells: np.ndarray
    leaf_shares: np.ndarray
    decrease: np.ndarray

    @property
    def is_growing(self) -> bool:
        return bool(self.classes.any())

    def shares(self, bins: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that each flow reaches (flows x classes)."""
        feature = self.feature.astype(np.intp)
        jump = self.jump.astype(np.intp)
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        nodes = np.zeros(len(bins), np.intp)
        for _ in range(self.depth):
            nodes = route_one_level(feature, jump, bins, row_offsets, nodes)
        probabilities = np.zeros((len(feature), self.classes.shape[1]), np.float32)
        probabilities.put(self.leaf_cells, self.leaf_shares)
        return probabilities.take(nodes, axis=0)


class BootstrapBatch(NamedTuple):
    """A batch of a tree's bootstrap sample: row indices into ``bins``, class indices, and values per channel."""

    bins: np.ndarray
    rows: np.ndarray
    class_nos: np.ndarray
    amounts: list[np.ndarray]


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    dtype = np.min_scalar_type(counts.max(initial=0))
    return counts.astype(dtype if dtype.itemsize < 8 else np.int64)


class TreeGrower(NamedTuple):
    """Hyperparameters and split logic for growing the trees of one forest.

    Counts are indexed by channel, candidate feature, (open node, class) pair, and bin.
    The first channel holds flow counts and the last holds weight sums; one channel is used when weights suffice.
    """

    width: int
    n_classes: int
    n_bins: int
    n_channels: int
    n_tried: int
    max_depth: int | None
    min_samples_split: int
    min_samples_leaf: int
    seed: int

    def _tried(self, tree_no: int, depth: int, n_nodes: int) -> np.ndarray:
        random_keys = np.random.default_rng([self.seed, tree_no, depth, 1]).random(
            (n_nodes, self.width)
        )
        return downcast_counts(
            random_keys.argpartition(self.n_tried - 1)[:, : self.n_tried]
        )

    def root(self, tree_no: int) -> Tree:
        leaf = np.zeros(1, np.uint8)
        classes = np.ones((1, self.n_classes), bool)
        candidate_features = self._tried(tree_no, 0, 1)
        return Tree(
            0,
            leaf,
            leaf,
            classes,
            candidate_features,
            leaf[:0],
            np.empty(0, np.float32),
            np.zeros(self.width),
        )

    def no_counts(self, tree: Tree) -> np.ndarray:
        return np.zeros(
            (
                self.n_channels,
                self.n_tried,
                np.count_nonzero(tree.classes),
                self.n_bins,
            ),
            np.int64,
        )

    def count(self, tree: Tree, batches: Iterable[BootstrapBatch]) -> np.ndarray:
        """Route the sampled flows through the tree and accumulate class counts at its open nodes."""
        counts = self.no_counts(tree)
        level_start = len(tree.feature) - len(tree.classes)
        feature, jump, candidate_features = (
            array.astype(np.intp, "C")
            for array in (tree.feature, tree.jump, tree.tried.T)
        )
        pair_offsets = (np.cumsum(tree.classes) - 1) * self.n_bins
        is_active = np.append(
            jump[:level_start] >> 8 != np.arange(level_start), tree.classes.any(axis=1)
        )
        for bins, rows, class_nos, channels in batches:
            positions, row_offsets, nodes = (
                np.arange(len(rows)),
                rows * self.width,
                np.zeros(len(rows), np.intp),
            )
            for depth in range(1, tree.depth + 1):
                nodes = route_one_level(feature, jump, bins, row_offsets, nodes)
                if depth == tree.depth or (
                    depth > 2 * LEVELS_PER_COMPACTION
                    and depth % LEVELS_PER_COMPACTION == 0
                ):
                    active = np.flatnonzero(gather(is_active, nodes))
                    positions, row_offsets, nodes = (
                        gather(positions, active),
                        gather(row_offsets, active),
                        gather(nodes, active),
                    )
            nodes -= level_start
            cell_offsets = gather(
                pair_offsets, nodes * self.n_classes + gather(class_nos, positions)
            )
            channels = [gather(channel, positions) for channel in channels]
            for slot, features in enumerate(candidate_features):
                cells = cell_offsets + gather(
                    bins, gather(features, nodes) + row_offsets
                )
                for total, channel in zip(counts, channels, strict=True):
                    np.add.at(total[slot].ravel(), cells, channel)
        return counts

    def _best_splits(self, tree: Tree, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the best split of each open node.

        Returns the impurity decrease, candidate feature slot and last left bin per node, followed by the left-child
        and total counts per (node, class) pair.
        """
        classes_per_node = tree.classes.sum(axis=1)[tree.classes.any(axis=1)]
        node_offsets = np.cumsum(classes_per_node) - classes_per_node
        pair_nodes = np.repeat(np.arange(len(classes_per_node)), classes_per_node)
        nodes_with_extra_classes = [
            np.flatnonzero(classes_per_node > position)
            for position in range(2, classes_per_node.max())
        ]

        def sum_by_node(values: np.ndarray) -> np.ndarray:
            """Sum over each node's classes. An open node always has at least two."""
            sums = values.take(node_offsets, axis=0) + values.take(
                node_offsets + 1, axis=0
            )
            for position, nodes in enumerate(nodes_with_extra_classes, 2):
                sums[nodes] += values.take(node_offsets[nodes] + position, axis=0)
            return sums

        left = counts.cumsum(axis=-1, out=counts)
        totals = left[:, 0, :, -1]
        class_weights = totals[-1, :, None].astype(np.float64)
        n_flows = sum_by_node(totals[0])[:, None]
        node_weight = sum_by_node(class_weights)
        scores = np.empty((len(classes_per_node), self.n_tried, self.n_bins))
        for slot in range(self.n_tried):
            left_class_weights = left[-1, slot].astype(np.float64)
            left_weight = sum_by_node(left_class_weights)
            n_left = sum_by_node(left[0, slot]) if self.n_channels > 1 else left_weight
            score = sum_by_node(left_class_weights**2) / np.maximum(left_weight, 1)
            score += sum_by_node(
                (class_weights - left_class_weights) ** 2
            ) / np.maximum(node_weight - left_weight, 1)
            scores[:, slot] = score * (
                np.minimum(n_left, n_flows - n_left) >= self.min_samples_leaf
            )
        scores = scores.reshape(len(classes_per_node), -1)
        slots, last_left_bins = np.divmod(scores.argmax(axis=1), self.n_bins)
        decrease = (
            scores.max(axis=1)
            - (sum_by_node(class_weights**2) / np.maximum(node_weight, 1))[:, 0]
        )
        decrease[decrease <= MIN_IMPURITY_DECREASE * node_weight[:, 0]] = 0
        best_left = left[
            :, slots[pair_nodes], np.arange(len(pair_nodes)), last_left_bins[pair_nodes]
        ]
        return decrease, slots, last_left_bins, best_left, totals

    def grow(self, tree_no: int, tree: Tree, counts: np.ndarray) -> Tree:
        """Return the tree grown by one level from the counts of all flows. Overwrites ``counts`` in place."""
        decrease, slots, last_left_bins, *pair_counts = self._best_splits(tree, counts)
        is_split = decrease > 0
        open_nodes = np.flatnonzero(tree.classes.any(axis=1))
        n_nodes = len(tree.feature)
        left, totals = np.zeros(
            (2, self.n_channels, len(open_nodes), self.n_classes), np.int64
        )
        left[:, tree.classes[open_nodes]], totals[:, tree.classes[open_nodes]] = (
            pair_counts
        )
        child_counts = np.stack([left, totals - left], axis=2)[:, is_split].reshape(
            self.n_channels, -1, self.n_classes
        )
        parent_nos = n_nodes - len(tree.classes) + open_nodes
        child_nos = n_nodes + np.arange(child_counts.shape[1])

        split_features = tree.tried[open_nodes, slots][is_split]
        feature = np.append(tree.feature, 0 * child_nos)
        jump = np.append(tree.jump, child_nos << 8)
        feature[parent_nos[is_split]] = split_features
        jump[parent_nos[is_split]] = (
            (child_nos[::2] << 8) + 255 - last_left_bins[is_split]
        )

        classes = child_counts[0] > 0
        depth = tree.depth + 1
        is_open = (classes.sum(axis=1) > 1) & (depth != self.max_depth)
        is_open &= child_counts[0].sum(axis=1) >= max(
            self.min_samples_split, 2 * self.min_samples_leaf
        )
        leaf_nos = np.append(parent_nos[~is_split], child_nos[~is_open])
        leaf_weights = np.vstack([totals[-1, ~is_split], child_counts[-1, ~is_open]])
        rows, class_nos = leaf_weights.nonzero()
        return Tree(
            depth=depth,
            feature=downcast_counts(feature),
            jump=downcast_counts(jump),
            classes=classes & is_open[:, None],
            tried=self._tried(tree_no, depth, len(child_nos)),
            leaf_cells=downcast_counts(
                np.append(tree.leaf_cells, leaf_nos[rows] * self.n_classes + class_nos)
            ),
            leaf_shares=np.append(
                tree.leaf_shares,
                np.float32(
                    leaf_weights[rows, class_nos] / leaf_weights.sum(axis=1)[rows]
                ),
            ),
            decrease=tree.decrease
            + np.bincount(split_features, decrease[is_split], self.width),
        )
