"""Random forests of Gini trees, each trained on a bootstrap sample of all training flows.

Flows are stored in cached, binned blocks. Each Spark job adds one level to all trees: every partition computes class
counts at the open nodes, the counts are shuffled by tree, and the executors select the splits. Bootstrap samples and
node assignments are recomputed in each job, so no state is stored per flow and tree. Counts are integers, so the
fitted forest does not depend on how the flows are partitioned.

Every partition writes one count table per tree to the shuffle. To limit shuffle size, flows are split into a few
partitions of bounded size, and any remaining cores process replicas of those partitions for a subset of the trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from flowsift.errors import SizeLimitError
from flowsift.functions.workers import init_worker
from flowsift.models.binning import (
    BinnedBlock,
    compute_bin_edges,
    build_binned_blocks,
    partition_blocks_by_fold,
    to_bins,
)
from flowsift.models.experiment import Experiment, Hyperparams
from flowsift.models.gini import BootstrapBatch, TreeGrower, Tree, downcast_counts
from flowsift.models.mllib import FOREST_DEFAULTS
from flowsift.models.trees import gather
from flowsift.session import map_concurrently

FOREST_BINS = 32
BLOCK_ROWS = 2**16
PARTITION_ROWS = 2**20
SMALLEST_PARTITION_ROWS = 2**12
BOOTSTRAP_BATCH_ROWS = 2**14
WEIGHT_UNIT = 2.0**-20

# A node takes about ten bytes, and every task holds the whole forest in memory.
MAX_FOREST_NODES = 40_000_000

# Inverse CDF of Poisson(1): maps a 16-bit random number to a flow's bootstrap count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Delta-encoded indices of the nonzero cells, and their values per channel.
SparseCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Forest:
    """Fitted trees and the lower bin edges of each feature."""

    trees: list[Tree]
    edges: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return mean class probabilities (flows x classes), ignoring trees with an empty bootstrap sample."""
        bins = to_bins(values, self.edges)
        votes = np.zeros((len(bins), self.trees[0].classes.shape[1]))
        for tree in self.trees:
            votes += tree.shares(bins)
        votes[~votes.any(axis=1)] = 1
        return votes / votes.sum(axis=1, keepdims=True)

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over the trees with at least one split."""
        per_tree = [
            tree.decrease / tree.decrease.sum()
            for tree in self.trees
            if tree.decrease.any()
        ]
        return np.mean(per_tree, axis=0) if per_tree else np.zeros(len(self.edges))


class _BinnedFold(NamedTuple):
    """A fold's binned data. ``blocks`` holds ``n_teams`` replicas of its partitions, each for a subset of the trees."""

    blocks: RDD[BinnedBlock]
    n_teams: int
    edges: np.ndarray
    is_weighted: bool
    has_weightless: bool


def compute_bootstrap_counts(draws: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return each flow's bootstrap count for a tree, derived from its own random draw and independent of its block."""
    multiplier = np.random.default_rng([seed, tree_no]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return gather(_POISSON_LOOKUP, (draws * multiplier >> np.uint64(48)).view(np.int64))


def fit_forests(
    experiment: Experiment,
    candidates: Sequence[Hyperparams] = ({},),
    partition_rows: int = PARTITION_ROWS,
) -> Iterator[list[Forest]]:
    """Yield one forest per fold for each hyperparameter candidate. ``partition_rows`` does not affect the results."""
    spark = experiment.spark
    cores_per_fold = max(
        2, math.ceil(spark.sparkContext.defaultParallelism / len(experiment.folds))
    )
    all_edges = compute_bin_edges(experiment, FOREST_BINS)

    def prepare_fold(fold_no: int) -> _BinnedFold:
        fold = experiment.folds[fold_no]
        edges = all_edges[[fold_no]]
        fold_experiment = replace(experiment, folds=[fold])
        n_rows = max(1, fold.train_rows)
        n_cores = min(cores_per_fold, math.ceil(n_rows / SMALLEST_PARTITION_ROWS))
        n_replicas = max(1, n_cores // max(2, math.ceil(n_rows / partition_rows)))
        cores_per_replica = n_cores // n_replicas
        n_partitions = cores_per_replica * math.ceil(
            n_rows / (cores_per_replica * partition_rows)
        )
        n_blocks = n_partitions * math.ceil(n_rows / (n_partitions * BLOCK_ROWS))
        blocks = partition_blocks_by_fold(
            build_binned_blocks(fold_experiment, edges, n_blocks, "bootstrap"),
            n_partitions,
        ).values()
        blocks = spark.sparkContext.union([blocks] * n_replicas)
        cleanup.callback(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist)
        weight_ranges = np.array(
            blocks.map(
                lambda block: (block.weights.min(), block.weights.max())
            ).collect()
        )
        return _BinnedFold(
            blocks,
            n_replicas,
            edges[0],
            bool((weight_ranges != 1).any()),
            bool((weight_ranges < WEIGHT_UNIT).any()),
        )

    with ExitStack() as cleanup:
        folds = map_concurrently(spark, prepare_fold, range(len(experiment.folds)))
        for settings in candidates:
            fit_args = [
                (experiment, fold, {**FOREST_DEFAULTS, **settings}) for fold in folds
            ]
            yield map_concurrently(spark, lambda args: _fit(*args), fit_args)


def _resolve_max_features(max_features: str | float, width: int) -> int:
    """Convert ``max_features`` (a strategy name, an integer count or a fraction) to a number of features."""
    strategies = {
        "sqrt": math.sqrt(width),
        "log2": math.log2(width),
        "onethird": width / 3,
        "all": width,
    }
    if isinstance(max_features, str):
        requested = strategies[max_features]
    else:
        requested = (
            max_features if isinstance(max_features, int) else max_features * width
        )
    return min(width, max(1, math.ceil(requested)))


def _needs_flow_counts(fold: _BinnedFold, settings: Hyperparams) -> bool:
    """Return whether flow counts must be tracked separately from weights.

    The loosest size limits only require non-empty children, which nonzero weights are enough to detect.
    """
    has_limits = settings["min_samples_split"] > 2 or settings["min_samples_leaf"] > 1
    return fold.has_weightless or (fold.is_weighted and has_limits)


def _fit(experiment: Experiment, fold: _BinnedFold, settings: Hyperparams) -> Forest:
    grower = TreeGrower(
        width=len(experiment.features),
        n_classes=len(experiment.classes),
        n_bins=fold.edges.shape[1],
        n_channels=1 + _needs_flow_counts(fold, settings),
        n_tried=_resolve_max_features(
            settings["max_features"], len(experiment.features)
        ),
        max_depth=settings["max_depth"],
        min_samples_split=settings["min_samples_split"],
        min_samples_leaf=settings["min_samples_leaf"],
        seed=experiment.seed,
    )
    trees = {
        tree_no: grower.root(tree_no) for tree_no in range(settings["n_estimators"])
    }
    while growing := {
        tree_no: tree for tree_no, tree in trees.items() if tree.is_growing
    }:
        trees |= _next_level(fold, grower, growing)
        if sum(len(tree.feature) for tree in trees.values()) > MAX_FOREST_NODES:
            raise SizeLimitError(
                f"The trees have over {MAX_FOREST_NODES:,} nodes; use fewer or shallower ones"
            )
    return Forest(list(trees.values()), fold.edges)


def _iter_bootstrap_batches(
    blocks: Iterable[BinnedBlock], grower: TreeGrower, tree_no: int, is_weighted: bool
) -> Iterator[BootstrapBatch]:
    """Yield a tree's bootstrap sample in batches small enough to stay in CPU cache during traversal."""
    for block in blocks:
        bootstrap_counts = compute_bootstrap_counts(block.draws, grower.seed, tree_no)
        for start in range(0, len(bootstrap_counts), BOOTSTRAP_BATCH_ROWS):
            rows = start + np.flatnonzero(
                bootstrap_counts[start : start + BOOTSTRAP_BATCH_ROWS] > 0
            )
            channels = [gather(bootstrap_counts, rows).astype(np.int64)]
            if is_weighted:
                channels.append(
                    channels[0]
                    * np.rint(gather(block.weights, rows) / WEIGHT_UNIT).astype(
                        np.int64
                    )
                )
            yield BootstrapBatch(
                block.bins,
                rows,
                gather(block.class_nos, rows),
                channels[-grower.n_channels :],
            )


def _next_level(
    fold: _BinnedFold, grower: TreeGrower, growing: dict[int, Tree]
) -> dict[int, Tree]:
    """Grow each tree by one level, choosing each open node's best split from class counts summed over all blocks."""
    blocks = fold.blocks
    n_replicas = fold.n_teams
    n_tasks = fold.blocks.getNumPartitions()
    broadcast_trees = blocks.context.broadcast(list(growing.items()))
    is_weighted = fold.is_weighted

    def count_partition(
        partition_no: int, partition: Iterable[BinnedBlock]
    ) -> Iterator[tuple[int, SparseCounts]]:
        init_worker()
        local_blocks = list(partition)
        for position in range(
            partition_no * n_replicas // n_tasks, len(broadcast_trees.value), n_replicas
        ):
            tree_no, tree = broadcast_trees.value[position]
            counts = grower.count(
                tree,
                _iter_bootstrap_batches(local_blocks, grower, tree_no, is_weighted),
            ).reshape(grower.n_channels, -1)
            cells = np.flatnonzero(counts[0] > 0)
            yield position, (
                downcast_counts(np.diff(cells, prepend=0)),
                downcast_counts(counts.take(cells, axis=1)),
            )

    def grow_tree(group: tuple[int, Iterable[SparseCounts]]) -> tuple[int, tuple]:
        init_worker()
        tree_no, tree = broadcast_trees.value[group[0]]
        counts = grower.no_counts(tree)
        for index_deltas, partial_counts in group[1]:
            cells = index_deltas.cumsum(dtype=np.intp)
            for total, channel in zip(
                counts, partial_counts.astype(np.int64), strict=True
            ):
                np.add.at(total.ravel(), cells, channel)
        return tree_no, tuple(grower.grow(tree_no, tree, counts))

    grown_rdd = (
        blocks.mapPartitionsWithIndex(count_partition)
        .groupByKey(min(n_tasks, len(growing)), int)
        .map(grow_tree)
    )
    try:
        return {tree_no: Tree(*fields) for tree_no, fields in grown_rdd.collect()}
    finally:
        broadcast_trees.destroy()
