"""Per-node gradient histograms and histogram-based split finding (Chen and Guestrin, 2016).

A histogram has one cell per feature and bin. The residual and hessian (curvature) are stored as the real and
imaginary parts of a complex number, so one addition updates both. They are quantized to integer multiples of
``QUANTIZATION_UNIT``, so totals do not depend on summation order or on how the flows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from flowsift.models.binning import MAX_BINS
from flowsift.models.trees import gather, route_one_level

QUANTIZATION_UNIT = 2.0**-20
L2_REGULARIZATION = 1.0
MIN_GAIN = 1e-6
HISTOGRAM_BATCH_ROWS = 16_384
SMALL_NODE_ROWS = 2_048
SPARSE_SHARE = 1 / 24
# Minimum flows per cell for a joint two-feature histogram to be worth the cost of zeroing and summing it.
MIN_ROWS_PER_CELL = 8
# Approximate cost of gathering a flow from its block and accumulating it, relative to accumulating it in place.
GATHER_COST = 2
# Evaluating this many splits on whole columns costs about as much as routing every flow down one level.
SPLITS_PER_STEP = 16

# A bitmap of the nonzero cells, and their values.
PackedHistogram = tuple[bytes, bytes]


class LevelSplits(NamedTuple):
    """The nodes of one level. Leaves have ``feature_no`` -1; children of split nodes form the next level, in order."""

    feature_no: np.ndarray
    last_left_bin: np.ndarray
    gain: np.ndarray
    residual: np.ndarray
    curvature: np.ndarray
    left_residual: np.ndarray
    left_curvature: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        return self.feature_no >= 0

    def children_as_leaves(self) -> LevelSplits:
        pairs = (
            (self.left_residual, self.residual),
            (self.left_curvature, self.curvature),
        )
        residual, hessian = (
            np.column_stack([left, total - left])[self.is_split].ravel()
            for left, total in pairs
        )
        zeros = np.zeros(len(residual), np.int32)
        return LevelSplits(zeros - 1, zeros, zeros, residual, hessian, zeros, zeros)


class NodeRows(NamedTuple):
    """A block's flows at an open tree node, stored as a boolean mask or, below a sparse node, as row indices."""

    tree: int
    flows: np.ndarray
    size: int

    @classmethod
    def of_mask(cls, tree: int, mask: np.ndarray) -> NodeRows:
        return cls(tree, mask, np.count_nonzero(mask))

    @property
    def rows(self) -> np.ndarray:
        return self.flows.nonzero()[0] if self.flows.dtype == bool else self.flows

    def children(
        self, columns: np.ndarray, feature: int, last_left_bin: int
    ) -> tuple[NodeRows, NodeRows]:
        """Split the rows into left and right children. ``columns`` holds the block's bins (features x flows)."""
        if not self.size:
            return self, self
        if self.size > SPARSE_SHARE * columns.shape[1]:
            left = NodeRows.of_mask(
                self.tree, (columns[feature] <= last_left_bin) & self.flows
            )
            return left, NodeRows(
                self.tree, left.flows ^ self.flows, self.size - left.size
            )
        rows = self.rows
        goes_left = gather(columns[feature], rows) <= last_left_bin
        left = rows.compress(goes_left)
        right = rows.compress(~goes_left)
        return NodeRows(self.tree, left, len(left)), NodeRows(
            self.tree, right, len(right)
        )


def to_feature_major(bins: np.ndarray) -> np.ndarray:
    """Transpose a block's bins in batches that fit in CPU cache."""
    columns = np.empty(bins.shape[::-1], bins.dtype)
    for start in range(0, len(bins), SMALL_NODE_ROWS):
        columns[:, start : start + SMALL_NODE_ROWS] = bins[
            start : start + SMALL_NODE_ROWS
        ].T
    return columns


def split_nodes(
    nodes: list[NodeRows], splits: LevelSplits, columns: np.ndarray
) -> list[NodeRows]:
    node_splits = zip(
        nodes, splits.feature_no.tolist(), splits.last_left_bin.tolist(), strict=True
    )
    return [
        child
        for node, feature, last_left_bin in node_splits
        if feature >= 0
        for child in node.children(columns, feature, last_left_bin)
    ]


def route_to_nodes(
    columns: np.ndarray, feature_nos: np.ndarray, last_left_bins: np.ndarray
) -> np.ndarray:
    """Return each flow's final node in a tree stored in breadth-first order. The last level may be omitted."""
    left_children = 2 * np.cumsum(feature_nos >= 0) - 1
    level_ends = [0, 1]
    while level_ends[-1] < left_children[-1] + 2:
        level_ends.append(int(left_children[level_ends[-1] - 1]) + 2)
    while len(level_ends) > 2 and level_ends[2] <= min(
        level_ends[1] + 2 * SPLITS_PER_STEP, 256
    ):
        del level_ends[0]
    top_splits = list(
        zip(
            *(
                array[: level_ends[0]].tolist()
                for array in (feature_nos, last_left_bins, left_children)
            ),
            strict=True,
        )
    )
    nodes = np.empty(columns.shape[1], np.intp)
    nodes[:] = _route_subtree(columns, top_splits, range(256), 0)
    if n_steps := len(level_ends) - 2:
        split_nos = np.flatnonzero(feature_nos >= 0)
        feature_offsets = np.zeros(level_ends[-1], np.intp)
        jump = np.arange(level_ends[-1]) << 8
        feature_offsets[split_nos] = feature_nos[split_nos].astype(np.intp) * len(nodes)
        jump[split_nos] = (
            (left_children[split_nos] << 8) + 255 - last_left_bins[split_nos]
        )
        for start in range(0, len(nodes), HISTOGRAM_BATCH_ROWS):
            batch_nodes = nodes[start : start + HISTOGRAM_BATCH_ROWS]
            rows = np.arange(start, start + len(batch_nodes))
            for _ in range(n_steps):
                batch_nodes = route_one_level(
                    feature_offsets, jump, columns, rows, batch_nodes
                )
            nodes[start : start + HISTOGRAM_BATCH_ROWS] = batch_nodes
    return nodes


def _route_subtree(
    columns: np.ndarray,
    top_splits: list[tuple[int, int, int]],
    labels: Sequence[int],
    node: int,
) -> np.ndarray | int:
    """Return the one-byte label of the node each flow reaches from ``node``, skipping splits that cannot affect it.

    ``top_splits`` holds (feature, last left bin, left child) for the first nodes in breadth-first order.
    """
    if node >= len(top_splits) or top_splits[node][0] < 0:
        return labels[node]
    feature, last_left_bin, left_no = top_splits[node]
    left = _route_subtree(columns, top_splits, labels, left_no)
    right = _route_subtree(columns, top_splits, labels, left_no + 1)
    if isinstance(delta := right - left, int) and not (delta := delta % 256):
        return left
    row_labels = (columns[feature] > np.uint8(last_left_bin)).view(np.uint8)
    if not isinstance(delta, int) or delta != 1:
        row_labels *= delta
    if not isinstance(left, int) or left:
        row_labels += left
    return row_labels


def group_rows_by_node(
    columns: np.ndarray,
    feature_nos: np.ndarray,
    last_left_bins: np.ndarray,
    target_nodes: np.ndarray,
    is_sampled: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled rows at ``target_nodes`` of a tree's next level, grouped by node, and the group boundaries."""
    labels = np.zeros(1 + 2 * len(feature_nos), np.min_scalar_type(len(target_nodes)))
    labels[len(feature_nos) + target_nodes] = 1 + np.arange(len(target_nodes))
    n_splits = np.cumsum(feature_nos >= 0)
    if max(n_splits[-1], len(target_nodes)) < 256:
        top_splits = list(
            zip(
                feature_nos.tolist(),
                last_left_bins.tolist(),
                (2 * n_splits - 1).tolist(),
                strict=True,
            )
        )
        row_labels = _route_subtree(columns, top_splits, labels.tolist(), 0)
    else:
        row_labels = gather(
            labels, route_to_nodes(columns, feature_nos, last_left_bins)
        )
    rows = np.flatnonzero((row_labels > 0) & is_sampled)
    rows = gather(rows, gather(row_labels, rows).argsort(kind="stable"))
    return rows, gather(row_labels, rows).searchsorted(
        np.arange(len(target_nodes) + 1, dtype=row_labels.dtype), "right"
    )


def accumulate_histograms(
    totals: np.ndarray, columns: np.ndarray, amounts: np.ndarray, bounds: np.ndarray
) -> None:
    """Add each range of flows delimited by ``bounds`` to its histogram. ``totals`` holds them concatenated."""
    for histogram, (start, end) in zip(
        totals.reshape(len(bounds) - 1, -1), pairwise(bounds.tolist()), strict=True
    ):
        if start < end:
            _accumulate_histogram(histogram, columns[:, start:end], amounts[start:end])


class _FeaturePair(NamedTuple):
    """Two features, their bin counts, and each flow's cell index in their joint histogram."""

    features: tuple[int, int]
    shape: tuple[int, int]
    cells: np.ndarray


def _pair_features(columns: np.ndarray) -> list[_FeaturePair]:
    """Pair low-cardinality with high-cardinality features where there are enough flows for a joint histogram."""
    n_bins = [max_bin + 1 for max_bin in columns.max(axis=1, initial=0).tolist()]
    remaining = sorted(range(len(n_bins)), key=n_bins.__getitem__)
    pairs = []
    while len(remaining) > 1:
        wide = remaining.pop()
        if MIN_ROWS_PER_CELL * n_bins[remaining[0]] * n_bins[wide] <= columns.shape[1]:
            narrow = remaining.pop(0)
            cells = columns[narrow] * np.uint16(n_bins[wide])
            cells += columns[wide]
            pairs.append(
                _FeaturePair((narrow, wide), (n_bins[narrow], n_bins[wide]), cells)
            )
    return pairs


def _add_at(totals: np.ndarray, cells: np.ndarray, amounts: np.ndarray) -> None:
    """Scatter-add in batches so that the upcast cell indices stay in CPU cache."""
    for start in range(0, len(cells), HISTOGRAM_BATCH_ROWS):
        batch = slice(start, start + HISTOGRAM_BATCH_ROWS)
        np.add.at(totals, cells[batch].astype(np.intp), amounts[batch])


def _accumulate_histogram(
    totals: np.ndarray,
    columns: np.ndarray,
    amounts: np.ndarray,
    pairs: Sequence[_FeaturePair] | None = None,
) -> None:
    """Add flows to a histogram. Paired features use their joint histogram's marginals, at one addition per flow."""
    amounts = amounts.astype(np.complex128)
    if len(amounts) <= SMALL_NODE_ROWS:
        cells = np.add(columns.T, np.arange(0, totals.size, MAX_BINS), order="C")
        np.add.at(totals, cells.ravel(), amounts.repeat(len(columns)))
        return
    totals = totals.reshape(-1, MAX_BINS)
    unpaired = set(range(len(columns)))
    for (narrow, wide), (height, width), cells in (
        _pair_features(columns) if pairs is None else pairs
    ):
        joint_histogram = np.zeros((height, width), np.complex128)
        _add_at(joint_histogram.ravel(), cells, amounts)
        totals[narrow, :height] += joint_histogram.sum(axis=1)
        totals[wide, :width] += joint_histogram.sum(axis=0)
        unpaired -= {narrow, wide}
    for feature in unpaired:
        _add_at(totals[feature], columns[feature], amounts)


def build_histogram(
    node: NodeRows,
    bins: np.ndarray,
    gradients: np.ndarray,
    features: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Build one node's histogram over ``features``. ``bins`` is flows x features; ``gradients`` is trees x flows."""
    rows = node.rows
    columns = (
        bins.take(rows, axis=0).T
        if bins.flags.c_contiguous
        else bins.T.take(rows, axis=1, mode="wrap")
    )
    if len(rows) > SMALL_NODE_ROWS and not columns.flags.c_contiguous:
        columns = to_feature_major(columns.T)
    columns = columns[features]
    totals = np.zeros(len(columns) * MAX_BINS, np.complex128)
    _accumulate_histogram(totals, columns, gather(gradients[node.tree], rows))
    return totals


def build_root_histograms(
    roots: Sequence[NodeRows], bins: np.ndarray, gradients: np.ndarray
) -> list[np.ndarray]:
    """Build histograms for root nodes that share the same flows.

    Once a class has converged, most flows have a zero residual and the minimum hessian for it. When it saves work,
    one baseline histogram is built with those values for all flows, and each tree adds only the deltas of its
    unconverged flows.
    """
    if not roots:
        return []
    columns = bins.T
    row_mask = roots[0].flows
    pairs = _pair_features(bins.T)

    def build_full_histogram(amounts: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(columns) * MAX_BINS, np.complex128)
        _accumulate_histogram(
            totals,
            columns,
            amounts if roots[0].size == len(bins) else amounts * row_mask,
            pairs,
        )
        return totals

    unconverged = [
        NodeRows.of_mask(root.tree, row_mask & (gradients[root.tree] != 1j))
        for root in roots
    ]
    savings = [max(0, len(bins) - GATHER_COST * node.size) for node in unconverged]
    if sum(savings) <= len(bins):
        return [build_full_histogram(gradients[root.tree]) for root in roots]
    baseline = build_full_histogram(np.full(len(bins), 1j, gradients.dtype))
    deltas = gradients - 1j
    return [
        (
            baseline + build_histogram(node, bins, deltas)
            if saving
            else build_full_histogram(gradients[node.tree])
        )
        for node, saving in zip(unconverged, savings, strict=True)
    ]


def packed(totals: np.ndarray) -> PackedHistogram:
    """Serialize a histogram in a sparse format, since deep nodes have few flows and so few nonzero cells."""
    is_nonzero = totals.imag > 0
    values = totals.compress(is_nonzero).view(np.float64)
    dtype = np.int32 if np.abs(values).max(initial=0) < 2**31 else np.int64
    return np.packbits(is_nonzero).tobytes(), values.astype(dtype).tobytes()


def sum_histograms(partials: Sequence[PackedHistogram], width: int) -> np.ndarray:
    totals = np.zeros(width * MAX_BINS, np.complex128)
    for bitmap, value_bytes in partials:
        cells = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool).nonzero()[0]
        values = np.frombuffer(
            value_bytes, np.int32 if len(value_bytes) == 8 * len(cells) else np.int64
        )
        np.add.at(totals, cells, values.astype(np.float64).view(np.complex128))
    return totals


def make_leaf(residual: float, hessian: float) -> tuple:
    """Return the ``LevelSplits`` entry for a leaf node."""
    return -1, 0, 0.0, residual, hessian, 0.0, 0.0


def find_best_split(
    totals: np.ndarray, feature_mask: np.ndarray, min_child_weight: float
) -> tuple:
    """Return the ``LevelSplits`` entry for a node's best split. Ties go to the first feature and the lowest bin."""
    total = totals[:MAX_BINS].sum()
    residual, hessian = total.real, total.imag
    min_hessian = max(min_child_weight / QUANTIZATION_UNIT, 1.0)
    sums = (residual * QUANTIZATION_UNIT, hessian * QUANTIZATION_UNIT)
    if hessian < 2 * min_hessian:
        return make_leaf(*sums)
    # Each feature's bins sum to the node total, so a single cumulative sum covers all features.
    cells = (totals.imag > 0).nonzero()[0]
    features = cells // MAX_BINS
    cumulative = gather(totals, cells).cumsum()
    left_residual = cumulative.real - features * residual
    left_hessian = cumulative.imag - features * hessian
    right_hessian = hessian - left_hessian
    reg_lambda = L2_REGULARIZATION / QUANTIZATION_UNIT
    scores = left_residual**2 / (left_hessian + reg_lambda) + (
        residual - left_residual
    ) ** 2 / (right_hessian + reg_lambda)
    scores *= (np.minimum(left_hessian, right_hessian) >= min_hessian) & gather(
        feature_mask, features
    )
    best = scores.argmax()
    gain = (scores[best] - residual**2 / (hessian + reg_lambda)) * QUANTIZATION_UNIT
    if gain <= MIN_GAIN:
        return make_leaf(*sums)
    return (
        *divmod(int(cells[best]), MAX_BINS),
        gain,
        *sums,
        left_residual[best] * QUANTIZATION_UNIT,
        left_hessian[best] * QUANTIZATION_UNIT,
    )
