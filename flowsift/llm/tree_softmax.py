"""Exact hierarchical softmax over a large vocabulary, using a Huffman tree.

A token's probability is the product of the branch probabilities on the path to its leaf, so the probabilities of all
tokens sum to one, while a frequent token costs two or three small softmaxes instead of one over the whole vocabulary.
Tokens with the same parent node share their whole path, so one matrix product computes all their logits.
"""

from __future__ import annotations

import heapq
import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from flowsift.llm.batches import lengths_to_offsets, concat_ranges
from flowsift.llm.learning import (
    MAX_LOGIT,
    Gradients,
    SparseGradient,
    RowAccumulator,
    Weights,
    distinct_rows,
    exp_and_sum_logits,
    put_rows,
)

BRANCHING_FACTOR = 12
# Tiles are processed in chunks of about this many per-node softmax evaluations.
RUN_CHOICES = 14_000
TILE_STEP = 8


class _PathTiles(NamedTuple):
    """Equal-length tiles of targets at the same depth. All targets in a tile share a path.

    Per tile: ``nodes`` holds the nodes on its path, and ``turns`` the branch indices between consecutive nodes.
    Per slot in a tile: ``rows`` holds the state row (-1 for padding), and ``leaves`` the final branch to the leaf.
    """

    nodes: np.ndarray
    turns: np.ndarray
    rows: np.ndarray
    leaves: np.ndarray

    def split(self, columns: np.ndarray) -> np.ndarray:
        """View an array with one column per slot as one matrix per tile."""
        return columns.reshape(-1, *self.rows.shape).swapaxes(0, 1)

    def gather(
        self, table: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tile's weights (one row per branch on its path) and the states as columns with a bias term."""
        columns = np.empty((table.shape[2], self.rows.size), states.dtype)
        columns[:-1], columns[-1] = (
            states.take(self.rows.ravel(), axis=0).T,
            self.rows.ravel() >= 0,
        )
        return (
            table.take(self.nodes, axis=0).reshape(len(self.nodes), -1, len(columns)),
            columns,
        )

    def odds(
        self, path_weights: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated logits, indexed by level, branch and slot, and their sums over the branches."""

        def compute_logits() -> np.ndarray:
            logits = np.empty(
                (self.nodes.shape[1], BRANCHING_FACTOR, self.rows.size), columns.dtype
            )
            np.matmul(path_weights, self.split(columns), out=self.split(logits))
            return logits

        return exp_and_sum_logits(compute_logits)

    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the target branches in the exponentiated logits.

        Inner branches index rows of one tile's length; leaf branches index the flattened last level.
        """
        n_tiles, n_slots = len(self.rows), self.rows.size
        return self.turns.T * n_tiles + np.arange(
            n_tiles
        ), self.leaves.ravel() * n_slots + np.arange(n_slots)


def _build_huffman_tree(counts: np.ndarray) -> tuple[list[list[int]], list[float]]:
    """Return each inner node's children (root last) and every node's total count. Inner node ids follow token ids."""
    node_counts, children = counts.tolist(), []
    heap = sorted(zip(node_counts, range(len(node_counts)), strict=True))
    while len(heap) > 1:
        smallest = [
            heapq.heappop(heap)
            for _ in range(2 + (len(heap) - 2) % (BRANCHING_FACTOR - 1))
        ]
        children.append([node for _, node in smallest])
        node_counts.append(sum(count for count, _ in smallest))
        heapq.heappush(heap, (node_counts[-1], len(node_counts) - 1))
    return children, node_counts


class HierarchicalSoftmax:
    """A softmax tree built from positive token counts. Inner nodes are numbered from the deepest up to the root.

    Methods expect ``states`` to end with a padding row of zeros, and ``rows`` to give the state row of each target.
    """

    def __init__(self, counts: np.ndarray):
        children, node_counts = _build_huffman_tree(counts)
        n_tokens, root = len(counts), len(children) - 1
        self.priors = np.full((len(children), BRANCHING_FACTOR), -MAX_LOGIT, np.float32)
        self.parents = np.empty(n_tokens, np.min_scalar_type(root))
        self.leaves = np.empty(n_tokens, np.uint8)
        paths, branches = {root: [root]}, {root: []}
        for node in reversed(range(len(children))):
            for branch, child in enumerate(children[node]):
                self.priors[node, branch] = np.log(
                    node_counts[child] / node_counts[n_tokens + node]
                )
                if (inner := child - n_tokens) < 0:
                    self.parents[child], self.leaves[child] = node, branch
                else:
                    paths[inner] = [*paths[node], inner]
                    branches[inner] = [
                        *branches[node],
                        len(branches[node]) * BRANCHING_FACTOR + branch,
                    ]
        self.depths = np.array([len(paths[node]) for node in range(len(children))])
        self.paths = np.full((len(children), self.depths.max()), root)
        self.turns = np.zeros_like(self.paths)
        for node, depth in enumerate(self.depths):
            self.paths[node, :depth], self.turns[node, : depth - 1] = (
                paths[node],
                branches[node],
            )

    def initial_weights(self, width: int) -> Weights:
        """Return weights that make each token's probability proportional to its count, regardless of the state."""
        return {"branch": np.pad(self.priors[..., None], [(0, 0), (0, 0), (width, 0)])}

    def log10_probabilities(
        self,
        weights: Weights,
        states: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the log10 probability of each target."""
        nodes, chunks = self._tile(rows, targets)
        table = weights["branch"].take(nodes, axis=0)
        log_probs = np.empty(len(states), states.dtype)
        for tiles in chunks:
            (exp_logits, totals), (inner_idx, leaf_idx) = (
                tiles.odds(*tiles.gather(table, states)),
                tiles.taken(),
            )
            selected = np.append(
                exp_logits.reshape(-1, tiles.rows.shape[1]).take(inner_idx, axis=0),
                exp_logits[-1].take(leaf_idx),
            )
            branch_log_probs = np.log(
                selected.clip(math.exp(-MAX_LOGIT), np.inf, out=selected), out=selected
            )
            branch_log_probs -= np.log(totals.ravel())
            log_probs[tiles.rows.ravel()] = branch_log_probs.reshape(
                len(exp_logits), -1
            ).sum(axis=0)
        return log_probs.take(rows) / np.log(10)

    def gradients(
        self,
        weights: Weights,
        states: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
    ) -> Gradients:
        """Return the weight gradients of the mean negative log-likelihood. Overwrites ``states`` with its gradient."""
        nodes, chunks = self._tile(rows, targets)
        table = weights["branch"].take(nodes, axis=0)
        branch_grads = RowAccumulator(table)
        scale = 1 / len(targets)
        for tiles in chunks:
            path_weights, columns = tiles.gather(table, states)
            (logit_grads, totals), (inner_idx, leaf_idx) = (
                tiles.odds(path_weights, columns),
                tiles.taken(),
            )
            logit_grads *= scale / totals
            logit_grads.reshape(-1, tiles.rows.shape[1])[inner_idx] -= scale
            logit_grads[-1].ravel()[leaf_idx] -= scale
            logit_grads = tiles.split(logit_grads)
            branch_grads.add(tiles.nodes, logit_grads @ tiles.split(columns).mT)
            put_rows(
                states, tiles.rows.ravel(), logit_grads.mT @ path_weights[..., :-1]
            )
            states[-1] = 0
        is_unused = np.ones(len(states), bool)
        is_unused[rows] = False
        states[np.flatnonzero(is_unused)] = 0
        return {"branch": SparseGradient(nodes, branch_grads.totals)}

    def _tile(
        self, rows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, list[_PathTiles]]:
        """Return the distinct nodes on the targets' paths, and chunks of tiles that index into those nodes."""
        parents = self.parents.take(targets)
        order = np.argsort(parents, kind="stable")
        sizes = np.bincount(parents)
        parents = np.flatnonzero(sizes > 0)
        sizes = sizes.take(parents)
        depths = self.depths.take(parents)
        nodes, paths = distinct_rows(self.paths.take(parents, axis=0))

        # Longer tiles need fewer matrix products but more padding; the best length scales with sqrt(mean group size).
        mean_sizes = np.bincount(depths, sizes).take(depths) / np.bincount(depths).take(
            depths
        )
        lengths = TILE_STEP * np.ceil(4 * np.sqrt(mean_sizes) / TILE_STEP).astype(
            np.intp
        )
        n_tiles = -(-sizes // lengths)
        slot_offsets = lengths_to_offsets(n_tiles * lengths)
        tile_offsets = lengths_to_offsets(n_tiles)
        target_idx = np.full(slot_offsets[-1], -1)
        target_idx[concat_ranges(slot_offsets[:-1], sizes)] = order
        slot_arrays = np.append(rows, -1).take(target_idx), self.leaves.take(
            targets
        ).take(target_idx).astype(np.intp)
        paths = paths.repeat(n_tiles, axis=0)
        branches = self.turns.take(parents.repeat(n_tiles), axis=0)

        chunks = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(depths)) + 1, len(depths)]
        ):
            depth, length, tile_slice = (
                int(depths[start]),
                int(lengths[start]),
                slice(tile_offsets[start], tile_offsets[end]),
            )
            slots = (
                array[slot_offsets[start] : slot_offsets[end]].reshape(-1, length)
                for array in slot_arrays
            )
            fields = (
                paths[tile_slice, :depth],
                branches[tile_slice, : depth - 1],
                *slots,
            )
            step = max(1, RUN_CHOICES // (depth * length))
            chunks += [
                _PathTiles(*[field[i : i + step] for field in fields])
                for i in range(0, len(fields[0]), step)
            ]
        return nodes, chunks
