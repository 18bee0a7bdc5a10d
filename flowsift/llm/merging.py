"""Apply byte-pair merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank * size + i`` for the pair that starts at symbol ``i``, and each inner node holds the minimum
of its children. The root is therefore the leftmost pair with the lowest rank. A merge updates three leaves, each
in logarithmic time, so a piece of n bytes costs O(n log n) no matter how repetitive it is.
"""

from __future__ import annotations

import numpy as np

from flowsift.llm.batches import RaggedArray

GAP = -1
MAX_LOCKSTEP_LEAVES = 512
LEAVES_PER_BLOCK = 2**16
# Random access to one node costs about as much as a sequential scan of this many nodes.
NODE_VISIT_COST = 8
# An odd multiplier gives every pair a unique key, and this one mixes all input bits into the high bits.
HASH_MULTIPLIER = 0x1E3779B97F4A7C15


class MergeRules:
    """Hash table of merge rules. Rule ``rank`` merges ``left[rank]`` and ``right[rank]`` into ``merged[rank]``.

    ``firsts`` maps the high bits of a key to the first rule in its bucket, and ``nexts`` chains the few collisions.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.merged = merged.astype(np.int32)
        self.no_rank = len(merged)
        self.keys, self.shift = (
            np.append(_hash_pairs(left.astype(np.int64), right), 0),
            60 - self.no_rank.bit_length(),
        )
        self.firsts = np.full(
            2**63 >> self.shift, self.no_rank, np.min_scalar_type(self.no_rank)
        )
        self.nexts = np.empty(self.no_rank, self.firsts.dtype)
        for rank, slot in enumerate((self.keys[:-1] >> self.shift).tolist()):
            self.nexts[rank], self.firsts[slot] = self.firsts[slot], rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _hash_pairs(left.astype(np.int64), right)
        ranks = self.firsts.take(keys >> self.shift).astype(np.int64)
        collisions = np.flatnonzero(
            (self.keys.take(ranks) != keys) & (ranks < self.no_rank)
        )
        while len(collisions):
            ranks[collisions] = next_ranks = self.nexts.take(ranks.take(collisions))
            collisions = collisions[
                (self.keys.take(next_ranks) != keys.take(collisions))
                & (next_ranks < self.no_rank)
            ]
        return ranks

    def rank(self, left: int, right: int) -> int:
        key = _hash_pairs(left, right)
        rank = self.firsts.item(key >> self.shift)
        while rank < self.no_rank and self.keys.item(rank) != key:
            rank = self.nexts.item(rank)
        return rank


def _hash_pairs(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return ((left << 31) + right) * HASH_MULTIPLIER & (2**63 - 1)


def merge_pieces(pieces: RaggedArray, rules: MergeRules) -> RaggedArray:
    """Apply merges within each piece until no rule matches. Short pieces with the same tree size are batched."""
    lengths = pieces.lengths
    sizes = 2 ** np.frexp(np.maximum(lengths, 1))[1].astype(np.int64)
    symbols = pieces.values.astype(np.int32)
    for size in np.unique(sizes).tolist():
        same_size_rows = np.flatnonzero(sizes == size)
        merge_fn, batch_size = (
            (_merge_vectorized, LEAVES_PER_BLOCK // size)
            if size <= MAX_LOCKSTEP_LEAVES
            else (_merge_single_row, 1)
        )
        for start in range(0, len(same_size_rows), batch_size):
            rows = same_size_rows[start : start + batch_size]
            is_used = np.arange(size) < lengths[rows, None]
            positions = (pieces.offsets[rows, None] + np.arange(size))[is_used]
            block = np.full(is_used.shape, GAP, np.int32)
            block[is_used] = symbols[positions]
            symbols[positions] = merge_fn(block, rules)[is_used]
    return RaggedArray(symbols, pieces.offsets).where(symbols != GAP)


def _build_trees(block: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Build one segment tree per row in a single array. Roots start at ``len(block)`` and leaves at ``block.size``.

    The children of node ``i`` are at ``2i`` and ``2i + 1``. Every row must end with ``GAP``.
    """
    symbols, size = block.ravel(), block.size
    trees = np.full(2 * size, rules.no_rank * size)
    pairs = np.flatnonzero(symbols[1:] != GAP)
    trees[size + pairs] = (
        rules.ranks(symbols.take(pairs), symbols.take(pairs + 1)) * size + pairs
    )
    _rebuild_inner_nodes(trees, len(block))
    return trees


def _rebuild_inner_nodes(trees: np.ndarray, n_trees: int) -> None:
    size = len(trees) // 2
    while size > n_trees:
        np.minimum(
            trees[size : 2 * size : 2],
            trees[size + 1 : 2 * size : 2],
            out=trees[size // 2 : size],
        )
        size //= 2


def _update_leaves(
    trees: np.ndarray, n_trees: int, leaves: np.ndarray, values: np.ndarray
) -> None:
    """Update the leaves and their ancestors, rebuilding all inner nodes if that is cheaper than walking each path."""
    size = len(trees) // 2
    nodes = leaves + size
    levels = (size // n_trees).bit_length() - 1
    trees[nodes] = values
    if len(leaves) * levels * NODE_VISIT_COST > size:
        _rebuild_inner_nodes(trees, n_trees)
        return
    for _ in range(levels):
        values = np.minimum(values, trees.take(nodes ^ 1))
        nodes >>= 1
        trees[nodes] = values


def _merge_vectorized(block: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Apply one merge per step to every unfinished row. Each pair is replaced by its merged symbol and a ``GAP``."""
    trees = _build_trees(block, rules)
    symbols = block.ravel()
    size = block.size
    roots = trees[len(block) : 2 * len(block)]
    no_pair = rules.no_rank * size
    # Each row is preceded by another row's trailing GAP, which matches no rule, so merges never cross rows.
    next_index = np.arange(1, size + 1)
    prev_index = np.arange(-1, size - 1)
    prev_index[0] = size - 1
    while len(best := roots[roots < no_pair]):
        ranks = best // size
        left = best - ranks * size
        before = prev_index.take(left)
        right = next_index.take(left)
        merged = rules.merged.take(ranks)
        after = next_index.take(right)
        symbols[left], symbols[right] = merged, GAP
        next_index[left], prev_index[after] = after, left

        leaves = np.concatenate([before, left, right])
        context = np.concatenate([symbols.take(before), merged, symbols.take(after)])
        scaled_ranks = np.append(
            rules.ranks(context[: -len(left)], context[len(left) :]) * size,
            np.full(len(left), no_pair),
        )
        _update_leaves(trees, len(block), leaves, scaled_ranks + leaves)
    return symbols.reshape(block.shape)


def _merge_single_row(block: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Merge a single long row in pure Python, since NumPy call overhead would outweigh any gain from vectorizing."""
    size = block.shape[1]
    tree = _build_trees(block, rules).tolist()
    symbols = block[0].tolist()
    next_index = [*range(1, size), 0]
    prev_index = [size - 1, *range(size - 1)]
    while tree[1] < rules.no_rank * size:
        rank, left = divmod(tree[1], size)
        right = next_index[left]
        symbols[left], symbols[right] = int(rules.merged[rank]), GAP
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for leaf in (prev_index[left], left, right):
            node = leaf + size
            value = rules.rank(symbols[leaf], symbols[next_index[leaf]]) * size + leaf
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])
    return np.array([symbols], np.int32)
