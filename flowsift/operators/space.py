"""Partitioning of feature space into similarly sized cells, which provide the join key for neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import (
    Columns,
    map_batches,
    apply_in_groups,
    to_numpy_columns,
    to_matrix,
    to_vectors,
)
from flowsift.models.trees import TreeEnsemble
from flowsift.operators.ordering import seeded_hash, uniform

# The index is sent to every task, at about 1 KB per cell. Beyond this limit, cells get their own sub-indexes.
MAX_CELLS = 65_536
BLOCK_ROWS = 8_192
SAMPLE_ROWS = 32_768
SAMPLES_PER_CELL = 32
MAX_REFINEMENTS = 4

_BOX_SCHEMA = "cell int, n bigint, low array<double>, high array<double>"
_SPLIT_SCHEMA = (
    "cell bigint, node_no bigint, feature_no bigint, threshold double, left_no bigint"
)


@dataclass(frozen=True, eq=False)
class SpatialIndex:
    """A k-d tree of axis-aligned cells, each with a minimum bounding box and divided into numbered blocks.

    A cell has one block unless it holds more than BLOCK_ROWS points, in which case they are randomly
    distributed over several. ``low``, ``high`` and ``sizes`` have one row per node of the ``cuts`` tree.
    """

    cuts: TreeEnsemble
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, points_df: DataFrame, width: int, min_cell_size: int) -> SpatialIndex:
        """Build the index by iteratively splitting oversized cells from samples. Each keeps ``min_cell_size`` points."""
        total_points = points_df.count()
        target_cell_size = max(
            min(BLOCK_ROWS, 4 * math.isqrt(total_points)),
            SAMPLES_PER_CELL,
            4 * total_points // MAX_CELLS,
        )
        tree = TreeEnsemble(
            np.zeros(1, np.intp),
            np.full(1, -1),
            np.zeros(1),
            np.zeros((1, 2), np.intp),
            np.zeros(1, bool),
        )
        index = cls(
            tree,
            np.full((1, width), -np.inf),
            np.full((1, width), np.inf),
            np.array([total_points]),
        )
        for _ in range(MAX_REFINEMENTS):
            is_oversized = index.sizes > 2 * target_cell_size
            if not is_oversized.any() or index.cuts.size > 2 * MAX_CELLS:
                break
            sample_rates = is_oversized * np.minimum(
                SAMPLES_PER_CELL / target_cell_size,
                SAMPLE_ROWS / np.maximum(index.sizes, 1),
            )
            index = _compute_cell_bounds(
                points_df,
                width,
                _refine_cells(
                    points_df, width, index.cuts, sample_rates, min_cell_size
                ),
            )
        return index

    @classmethod
    def from_map(cls, rows: pa.Table, width: int) -> SpatialIndex:
        """Load one block's sub-index from its ``build_sub_indexes`` rows. Bounds come from the split thresholds."""
        nodes = to_numpy_columns(rows.sort_by("node_no"))
        feature = nodes["feature_no"]
        threshold = nodes["threshold"]
        left = nodes["left_no"]
        children = np.where(feature < 0, nodes["node_no"], [left, left + 1]).T
        low = np.full((len(rows), width), -np.inf)
        high = np.full((len(rows), width), np.inf)
        for node in np.flatnonzero(feature >= 0):
            low[children[node]], high[children[node]] = low[node], high[node]
            high[left[node], feature[node]] = low[left[node] + 1, feature[node]] = (
                threshold[node]
            )
        tree = TreeEnsemble(
            np.zeros(1, np.intp),
            feature,
            threshold,
            children,
            np.zeros(len(rows), bool),
        )
        return cls(tree, low, high, nodes["size"])

    @property
    def is_coarse(self) -> bool:
        """Whether there are too many points for an index that fits in every task to keep its cells small."""
        return 4 * self.sizes.sum() // MAX_CELLS > BLOCK_ROWS

    def undealt(self) -> SpatialIndex:
        """Return a copy with one block per cell, to be partitioned by sub-indexes rather than at random."""
        return replace(self, sizes=np.minimum(self.sizes, 1))

    @property
    def block_counts(self) -> np.ndarray:
        return -(-self.sizes // BLOCK_ROWS)

    def home_blocks(self, vectors: np.ndarray, random_values: np.ndarray) -> np.ndarray:
        """Assign each vector to a block of its own cell, selected by a random value between 0 and 1."""
        cell = next(self.cuts.leaves(vectors))
        counts = self.block_counts
        return (np.cumsum(counts) - counts)[cell] + (
            random_values * counts[cell]
        ).astype(np.int64)

    def blocks_within(
        self, vectors: np.ndarray, radii: np.ndarray, max_blocks: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and blocks whose bounding box is within each vector's radius, up to the ``max_blocks`` nearest."""
        row, node, matches = (
            np.arange(len(vectors)),
            np.zeros(len(vectors), np.intp),
            [],
        )
        while len(row):
            axis_distances = np.maximum(
                np.maximum(
                    self.low[node] - vectors[row], vectors[row] - self.high[node]
                ),
                0.0,
            )
            distance = np.linalg.norm(axis_distances, axis=1)
            in_radius, is_leaf = distance <= radii[row], self.cuts.feature[node] < 0
            matches.append(
                [column[in_radius & is_leaf] for column in (row, node, distance)]
            )
            row, node = (
                np.repeat(row[in_radius & ~is_leaf], 2),
                self.cuts.children[node[in_radius & ~is_leaf]].ravel(),
            )
        row, cell, distance = map(np.concatenate, zip(*matches, strict=True))
        order = np.lexsort((distance, row))
        counts = self.block_counts[cell[order]]
        ends = np.cumsum(self.block_counts)[cell[order]]
        row = np.repeat(row[order], counts)
        blocks = np.repeat(ends - np.cumsum(counts), counts) + np.arange(len(row))
        within_limit = np.arange(len(row)) - np.searchsorted(row, row) < (
            max_blocks or len(row)
        )
        return row[within_limit], blocks[within_limit]


def find_oversized_blocks(points_df: DataFrame) -> DataFrame:
    """Return each ``block`` that is too large to search as a single group, with its ``count``."""
    return points_df.groupBy("block").count().where(F.col("count") > 2 * BLOCK_ROWS)


def build_sub_indexes(
    points_df: DataFrame,
    oversized_blocks_df: DataFrame,
    width: int,
    min_cell_size: int,
    level: int,
) -> DataFrame:
    """Build a sub-index for each oversized block from a sample of its points: one row per node, keyed by ``block``.

    A block with no valid split is partitioned at random instead, so every level reduces the block size.
    """

    def build_sub_index(block_sample: pa.Table) -> Columns:
        nodes = _build_kd_tree(to_matrix(block_sample["vector"], width), min_cell_size)
        cell_size = 1 if len(nodes["node_no"]) > 1 else block_sample["count"][0].as_py()
        return {**nodes, "size": (nodes["feature_no"] < 0) * cell_size}

    sample_rate = F.least(
        F.lit(SAMPLES_PER_CELL / BLOCK_ROWS), SAMPLE_ROWS / F.col("count")
    )
    samples_df = points_df.join(oversized_blocks_df, "block").where(
        uniform(seeded_hash(f"finer sample {level}")) < sample_rate
    )
    output_schema = f"{_SPLIT_SCHEMA.replace('cell', 'block')}, size bigint"
    return apply_in_groups(
        samples_df.select("block", "count", "vector"),
        ["block"],
        build_sub_index,
        output_schema,
    )


def _compute_cell_bounds(
    points_df: DataFrame, width: int, tree: TreeEnsemble
) -> SpatialIndex:
    """Compute each cell's point count and bounding box."""

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = to_matrix(batch["vector"], width)
        cell = next(tree.leaves(vectors))
        order = np.argsort(cell)
        unique_cells, starts, counts = np.unique(
            cell[order], return_index=True, return_counts=True
        )
        low, high = (
            to_vectors(ufunc.reduceat(vectors[order], starts))
            for ufunc in (np.minimum, np.maximum)
        )
        yield {"cell": unique_cells, "n": counts, "low": low, "high": high}

    partial_bounds_df = map_batches(
        points_df.select("vector"), summarize_batch, _BOX_SCHEMA
    )
    axis_bounds_df = partial_bounds_df.select(
        "cell",
        "n",
        F.posexplode_outer(F.arrays_zip("low", "high")).alias("place", "side"),
    )
    merged_df = axis_bounds_df.groupBy("cell", "place").agg(
        F.sum("n"), F.min("side.low"), F.max("side.high")
    )
    cell, axis, *cell_stats = to_numpy_columns(merged_df.toArrow()).values()
    sizes = np.zeros(tree.size, np.int64)
    low = np.full((tree.size, width), np.inf)
    high = np.full((tree.size, width), -np.inf)
    sizes[cell], low[cell, axis], high[cell, axis] = cell_stats
    return SpatialIndex(
        tree, tree.roll_up(low, np.minimum), tree.roll_up(high, np.maximum), sizes
    )


def _refine_cells(
    points_df: DataFrame,
    width: int,
    tree: TreeEnsemble,
    sample_rates: np.ndarray,
    min_cell_size: int,
) -> TreeEnsemble:
    """Sample each cell at its rate, build subtrees from the samples in parallel, and merge them into the tree."""

    def sample_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        cell = next(tree.leaves(to_matrix(batch["vector"], width)))
        is_sampled = batch["chance"].to_numpy() < sample_rates[cell]
        yield {"cell": cell[is_sampled], "vector": batch["vector"].filter(is_sampled)}

    with_random_df = points_df.select(
        "vector", uniform(seeded_hash("cell sample")).alias("chance")
    )
    samples_df = map_batches(
        with_random_df, sample_batch, "cell bigint, vector array<double>"
    )
    subtrees_df = apply_in_groups(
        samples_df,
        ["cell"],
        lambda cell_sample: _build_kd_tree(
            to_matrix(cell_sample["vector"], width), min_cell_size
        ),
        _SPLIT_SCHEMA,
    )
    new_nodes = to_numpy_columns(
        subtrees_df.toArrow().sort_by([("cell", "ascending"), ("node_no", "ascending")])
    )

    # Each subtree's root replaces the leaf it was built from, and its other nodes are appended.
    is_root = new_nodes["node_no"] == 0
    node_ids = np.where(is_root, new_nodes["cell"], tree.size + np.cumsum(~is_root) - 1)
    left = node_ids[
        np.arange(len(node_ids)) - new_nodes["node_no"] + new_nodes["left_no"]
    ]
    n_nodes = tree.size + np.count_nonzero(~is_root)
    feature = np.resize(tree.feature, n_nodes)
    threshold = np.resize(tree.threshold, n_nodes)
    children = np.resize(tree.children, (n_nodes, 2))
    feature[node_ids], threshold[node_ids] = (
        new_nodes["feature_no"],
        new_nodes["threshold"],
    )
    children[node_ids] = np.where(
        new_nodes["feature_no"] < 0, node_ids, [left, left + 1]
    ).T
    return TreeEnsemble(
        tree.roots, feature, threshold, children, np.zeros(n_nodes, bool)
    )


def _build_kd_tree(sample: np.ndarray, min_cell_size: int) -> dict[str, np.ndarray]:
    """Build a k-d tree from a sample, choosing the split with the largest variance reduction at each node."""
    partitions = [sample]
    nodes = []
    min_leaf_size = max(min_cell_size, SAMPLES_PER_CELL // 4)
    for partition in partitions:
        node, n = (-1, 0.0, 0), len(partition)
        if n > max(SAMPLES_PER_CELL, 2 * min_leaf_size):
            sorted_values = np.sort(partition, axis=0)
            left_sizes = np.arange(min_leaf_size, n - min_leaf_size + 1)
            gains = (
                np.cumsum(sorted_values - sorted_values.mean(axis=0), axis=0)[
                    left_sizes - 1
                ]
                ** 2
                / (left_sizes * (n - left_sizes))[:, None]
            )
            gains *= sorted_values[left_sizes] > sorted_values[left_sizes - 1]
            split_index, feature = np.unravel_index(gains.argmax(), gains.shape)
            if gains[split_index, feature] > 0:
                node = (
                    feature,
                    sorted_values[left_sizes[split_index], feature],
                    len(partitions),
                )
                partitions += [
                    partition[partition[:, feature] < node[1]],
                    partition[partition[:, feature] >= node[1]],
                ]
        nodes.append(node)
    feature_no, threshold, left_no = map(np.array, zip(*nodes, strict=True))
    return {
        "node_no": np.arange(len(nodes)),
        "feature_no": feature_no,
        "threshold": threshold,
        "left_no": left_no,
    }
