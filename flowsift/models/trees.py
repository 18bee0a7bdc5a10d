"""Decision trees stored as flat arrays for vectorized traversal of batches of flows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Flow-tree pairs routed at once; small enough for the working arrays to stay in CPU cache.
ROUTING_BATCH_PAIRS = 16_384
SMALL_TREE_LEAVES = 256

# Model size is capped because every scoring task holds the whole model in memory.
MAX_MODEL_NODES = 5_000_000

# DataFrame schema for serialized trees: one row per node, with -1 as a leaf's feature and children.
NODE_SCHEMA = "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, missing_left boolean"


def gather(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``array.take(indices)`` using wrap mode, which skips the bounds check and is three times as fast."""
    return array.take(indices, mode="wrap")


def route_one_level(
    feature: np.ndarray,
    jump: np.ndarray,
    bins: np.ndarray,
    row_offsets: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Advance each flow to node ``(jump + bin) >> 8``, reading its bin at its row offset plus its node's ``feature``."""
    flat_indices = gather(feature, nodes)
    flat_indices += row_offsets
    nodes = gather(jump, nodes)
    nodes += gather(bins, flat_indices)
    nodes >>= 8
    return nodes


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """The split structure of a tree ensemble. Each tree's nodes are contiguous, and a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    missing_left: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Mapping[str, np.ndarray]) -> TreeEnsemble:
        """Build an ensemble from the columns of a node table sorted by tree_no and node_no."""
        tree_no = nodes["tree_no"].astype(np.int64)
        keys = (tree_no << 32) + nodes["node_no"]
        feature = nodes["feature_no"].astype(np.intp)
        children = [
            np.searchsorted(
                keys, np.where(feature < 0, keys, (tree_no << 32) + nodes[child_col])
            )
            for child_col in ("left_no", "right_no")
        ]
        return cls(
            roots=np.unique(tree_no, return_index=True)[1],
            feature=feature,
            threshold=nodes["threshold"].astype(np.float64),
            children=np.column_stack(children),
            missing_left=nodes["missing_left"].astype(bool),
        )

    def to_nodes(self) -> dict[str, np.ndarray]:
        """Return the columns of a node table in which every tree's root is node 0."""
        tree_no = self.tree_of_node()
        root = self.roots[tree_no]
        left_no, right_no = np.where(self.feature < 0, -1, self.children.T - root)
        return {
            "tree_no": tree_no,
            "node_no": np.arange(self.size) - root,
            "feature_no": self.feature,
            "threshold": self.threshold,
            "left_no": left_no,
            "right_no": right_no,
            "missing_left": self.missing_left,
        }

    @property
    def size(self) -> int:
        return len(self.feature)

    def tree_of_node(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.roots)), np.diff(self.roots, append=self.size)
        )

    def leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of every row of ``values``.

        A vectorized column comparison is far cheaper per flow than pointer chasing, so large
        batches on small trees evaluate every split. Otherwise, each flow traverses the tree.
        """
        nodes_per_tree = np.diff(self.roots, append=self.size)
        if (
            nodes_per_tree.max() < 2 * SMALL_TREE_LEAVES
            and len(values) >= 16 * nodes_per_tree.mean()
        ):
            yield from self._test_all_splits(values)
        else:
            values, trees_per_batch = np.ascontiguousarray(values), max(
                1, ROUTING_BATCH_PAIRS // max(1, len(values))
            )
            has_missing = bool(np.isnan(values).any())
            for start in range(0, len(self.roots), trees_per_batch):
                yield from self._descend(
                    values, self.roots[start : start + trees_per_batch], has_missing
                )

    def _test_all_splits(self, values: np.ndarray) -> Iterator[np.ndarray]:
        columns = list(np.ascontiguousarray(values.T))
        # Rounding thresholds up to the input dtype's precision preserves every comparison result.
        thresholds = self.threshold.astype(values.dtype)
        thresholds = np.where(
            thresholds < self.threshold, np.nextafter(thresholds, np.inf), thresholds
        )

        def evaluate_subtree(node: int, leaves: list[int]) -> np.ndarray | np.uint8:
            """Append the leaves under ``node`` to ``leaves`` and return each flow's index into that list."""
            feature = self.feature[node]
            if feature < 0:
                leaves.append(node)
                return np.uint8(len(leaves) - 1)
            left = evaluate_subtree(self.children[node, 0], leaves)
            right = evaluate_subtree(self.children[node, 1], leaves)
            if self.missing_left[node]:
                return left + (columns[feature] >= thresholds[node]).view(np.uint8) * (
                    right - left
                )
            return right - (columns[feature] < thresholds[node]).view(np.uint8) * (
                right - left
            )

        for root in self.roots:
            leaf_indices = evaluate_subtree(root, leaves := [])
            yield (
                gather(np.array(leaves), leaf_indices)
                if len(leaves) > 1
                else np.full(len(values), root)
            )

    def _descend(
        self, values: np.ndarray, roots: np.ndarray, has_missing: bool
    ) -> np.ndarray:
        n_rows, n_features = values.shape
        node = np.repeat(roots, n_rows)
        row_offsets = np.tile(np.arange(n_rows) * n_features, len(roots))
        leaves, pending = node.copy(), np.arange(len(node))
        while len(node):
            feature = gather(self.feature, node)
            is_split = feature >= 0
            if 2 * np.count_nonzero(is_split) <= len(node):
                leaves[pending] = node
                active = np.flatnonzero(is_split)
                node, feature, row_offsets, pending = (
                    gather(a, active) for a in (node, feature, row_offsets, pending)
                )
            value = gather(values, row_offsets + feature)
            go_left = value < gather(self.threshold, node)
            if has_missing:
                go_left |= np.isnan(value) & gather(self.missing_left, node)
            node = gather(self.children, 2 * node + ~go_left)
        return leaves.reshape(len(roots), n_rows)

    def split_levels(self) -> list[np.ndarray]:
        """Return the split node indices at each depth, starting from the roots."""
        levels, nodes = [], self.roots
        while len(splits := nodes[self.feature[nodes] >= 0]):
            levels.append(splits)
            nodes = self.children[splits].ravel()
        return levels

    def roll_up(
        self, leaf_values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Return a copy of ``leaf_values`` with each split node's row aggregated from its descendant leaves."""
        node_values = leaf_values.copy()
        for splits in reversed(self.split_levels()):
            node_values[splits] = combine(
                node_values[self.children[splits, 0]],
                node_values[self.children[splits, 1]],
            )
        return node_values
