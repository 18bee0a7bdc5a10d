"""Second-order gradient-boosted trees for log loss, binary or softmax.

Each split is the best over all training flows, and gradients are recomputed every round. Flows are stored in
binned blocks of bounded size, which are cached with their gradients once per round. For each tree level, one Spark
job builds the histogram of the smaller child of every split; the sibling's is derived by subtracting it from the
parent's. Classes, folds and hyperparameter candidates share that job. The driver collects only histograms, whose size
depends on the trees rather than the number of flows. When there are many trees or models, they train in two
concurrent groups, so the executors build histograms for one while the driver selects splits for the other.

When a fold fits in a single block there is nothing to aggregate, so all its rounds run inside one task, which saves
a job per level. Histograms are integer-valued, so both paths produce bit-identical models.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.errors import SizeLimitError
from flowsift.functions.batches import Columns, map_batches, to_numpy_columns
from flowsift.functions.workers import init_worker
from flowsift.models.binning import (
    MAX_BINS,
    BinnedBlock,
    compute_bin_edges,
    build_binned_blocks,
    partition_blocks_by_fold,
    unpack_blocks,
)
from flowsift.models.bundle import ModelBundle, margin_classes, to_probabilities
from flowsift.models.experiment import Experiment, Fold, Hyperparams
from flowsift.models.histograms import (
    L2_REGULARIZATION,
    QUANTIZATION_UNIT,
    NodeRows,
    PackedHistogram,
    LevelSplits,
    accumulate_histograms,
    find_best_split,
    to_feature_major,
    split_nodes,
    build_histogram,
    make_leaf,
    packed,
    route_to_nodes,
    build_root_histograms,
    group_rows_by_node,
    sum_histograms,
)
from flowsift.models.trees import MAX_MODEL_NODES, TreeEnsemble, gather
from flowsift.schema import BINARY
from flowsift.session import map_concurrently, materialize, get_shared_dir
from flowsift.sources import files

DEFAULT_PARAMS = {
    "n_estimators": 200,
    "max_depth": 8,
    "learning_rate": 0.3,
    "subsample": 1.0,
    "colsample_bytree": 1.0,
    "min_child_weight": 1,
}
# Optional hyperparameter that clips each leaf's Newton step. It helps with extreme class imbalance.
MAX_DELTA_STEP_PARAM = "max_delta_step"

BLOCK_ROWS = 2**19
CACHED_BLOCK_ROWS = 3 * 2**16
PARTITION_ROWS = 2**20
ROUNDS_PER_CHECKPOINT = 10
# Above this many partitions, histograms are reduced on the executors before the driver collects them.
PARTS_PER_SUM = 16
# Models share jobs up to this many possible leaves per round in total, which bounds the histograms held in memory.
MAX_LEAVES_PER_JOB = 4_096
NUM_TREE_GROUPS = 2
LEAST_LANE_TREES = 3
PILOT_SAMPLE_ROWS = 8_192
GRADIENT_BATCH_ROWS = 4_096

_NODE_SCHEMA = (
    "tree_no int, node_no int, feature_no int, last_left_bin int, left_no int, right_no int, "
    "leaf_value double, gain double, cover bigint"
)
# Sentinel tree number under which covers are aggregated alongside the histograms.
_COVER_KEY = -1

NodeArrays = dict[str, np.ndarray]
# One tree's feature_no, last_left_bin and leaf_value, indexed by node.
TreeRouting = tuple[np.ndarray, np.ndarray, np.ndarray]
# (model number, tree index within a round)
TreeKey = tuple[int, int]
# (model number, block, covers), where covers count the block's flows that ended at each node of the previous round.
BlockState = tuple[int, BinnedBlock, np.ndarray]
# A tree group's view of a BlockState: (model number, feature-major bins, its trees' gradients, subsample mask, covers).
HistogramInputs = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _ModelSpec:
    """Training configuration for one hyperparameter candidate on one fold."""

    task: str
    n_margins: int
    width: int
    settings: Hyperparams
    base_margin: float
    seed: int

    @property
    def is_subsampled(self) -> bool:
        return self.settings["subsample"] < 1

    def margins(self, block: BinnedBlock) -> np.ndarray:
        return (
            block.margins
            if block.margins.size
            else np.full((self.n_margins, len(block.bins)), self.base_margin)
        )

    def gradients(self, block: BinnedBlock, trees: slice = slice(None)) -> np.ndarray:
        """Return residual + hessian * 1j (trees x flows), in units of ``QUANTIZATION_UNIT``.

        Softmax hessians are doubled because all classes are updated simultaneously.
        """
        margins = self.margins(block)
        scales = np.broadcast_to(block.weights / QUANTIZATION_UNIT, len(block.bins))
        gradients = np.empty(
            margins[trees].shape,
            np.complex64 if scales.max() <= 2**24 else np.complex128,
        )
        for start in range(0, len(scales), GRADIENT_BATCH_ROWS):
            batch = slice(start, start + GRADIENT_BATCH_ROWS)
            probs = to_probabilities(self.task, margins[:, batch])
            targets = block.class_nos[batch] == np.arange(len(probs))[:, None]
            targets = targets[-self.n_margins :][trees]
            probs = probs[-self.n_margins :][trees]
            hessian = probs * (1.0 - probs) * (1 if self.task == BINARY else 2)
            gradients.real[:, batch] = np.rint((targets - probs) * scales[batch])
            gradients.imag[:, batch] = np.rint(np.maximum(hessian * scales[batch], 1))
        return gradients

    def is_drawn(self, block: BinnedBlock, round_no: int) -> np.ndarray:
        """Return a round's row subsample mask. Selection depends on each flow's hash, not on its block."""
        if not self.is_subsampled:
            return np.ones(len(block.bins), bool)
        multiplier = np.random.default_rng([self.seed, round_no]).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        return (block.draws * multiplier >> np.uint64(11)) < self.settings[
            "subsample"
        ] * 2.0**53

    def roots(self, flows: np.ndarray) -> list[NodeRows]:
        return [NodeRows.of_mask(tree, flows) for tree in range(self.n_margins)]

    def allowed_features(self, round_no: int) -> np.ndarray:
        """Return a (trees x features) mask of the features each tree in a round may split on."""
        order = (
            np.random.default_rng([self.seed, round_no, 1])
            .random((self.n_margins, self.width))
            .argsort()
        )
        return order < max(1, int(self.settings["colsample_bytree"] * self.width))

    def nodes(self, levels: Sequence[LevelSplits], round_no: int) -> NodeArrays:
        """Build the node table for a round's finished trees, numbered breadth-first and sorted by tree."""
        splits = LevelSplits(
            *map(
                np.concatenate,
                zip(*levels, levels[-1].children_as_leaves(), strict=True),
            )
        )
        tree_nos = [np.arange(self.n_margins)]
        for level in levels:
            tree_nos.append(tree_nos[-1][level.is_split].repeat(2))
        left_no = self.n_margins + 2 * (np.cumsum(splits.is_split) - 1)
        max_step = self.settings.get(MAX_DELTA_STEP_PARAM) or np.inf
        step = np.clip(
            splits.residual / (splits.curvature + L2_REGULARIZATION),
            -max_step,
            max_step,
        )
        nodes = {
            "tree_no": round_no * self.n_margins + np.concatenate(tree_nos),
            "node_no": np.arange(len(step)),
            "feature_no": splits.feature_no,
            "last_left_bin": splits.last_left_bin,
            "left_no": np.where(splits.is_split, left_no, -1),
            "right_no": np.where(splits.is_split, left_no + 1, -1),
            "leaf_value": np.where(
                splits.is_split, 0.0, self.settings["learning_rate"] * step
            ),
            "gain": splits.gain,
        }
        order = nodes["tree_no"].argsort(kind="stable")
        return {name: column[order] for name, column in nodes.items()}

    def advance(
        self, block: BinnedBlock, columns: np.ndarray, routings: Sequence[TreeRouting]
    ) -> tuple[BinnedBlock, np.ndarray]:
        """Return the block with a round's leaf values added to its margins, and the flow count ending at each node."""
        margins, covers = self.margins(block).copy(), []
        for margin, (feature_nos, last_left_bins, leaf_values) in zip(
            margins, routings, strict=True
        ):
            leaves = route_to_nodes(columns, feature_nos, last_left_bins)
            margin += gather(leaf_values, leaves)
            covers.append(np.bincount(leaves, minlength=len(leaf_values)))
        return block._replace(margins=margins), np.concatenate(covers)


def _build_tree_routings(nodes: NodeArrays) -> list[TreeRouting]:
    starts = np.flatnonzero(np.diff(nodes["tree_no"])) + 1
    columns = (
        nodes["feature_no"].astype(np.int32),
        nodes["last_left_bin"].astype(np.uint8),
        nodes["leaf_value"],
    )
    return list(zip(*(np.split(column, starts) for column in columns), strict=True))


class _TreeBuilder:
    """Grows one tree level by level from aggregated histograms.

    ``wanted`` lists the next level's nodes that need a histogram and is empty once the tree is finished. ``scouts``
    holds the binned columns of a small pilot sample, used to estimate which sibling's histogram is cheaper to build.
    The sample does not affect the splits.
    """

    def __init__(
        self, settings: Hyperparams, feature_mask: np.ndarray, scouts: np.ndarray
    ):
        self.settings = settings
        self.is_allowed = feature_mask
        self.scouts = scouts
        self.nodes = [NodeRows.of_mask(0, np.ones(scouts.shape[1], bool))]
        self.wanted = [0]
        self.levels: list[LevelSplits] = []
        self.parents: list[np.ndarray] = []

    def order(self) -> tuple[np.ndarray, ...]:
        """Return the next histogram request: (feature_no, last_left_bin, wanted nodes), or ``()`` for the root."""
        if not self.levels:
            return ()
        return *map(
            np.concatenate, zip(*(level[:2] for level in self.levels), strict=True)
        ), np.array(self.wanted)

    def add_level(self, partials: Sequence[PackedHistogram]) -> None:
        min_child_weight = self.settings["min_child_weight"]
        summed = sum_histograms(partials, len(self.wanted) * len(self.is_allowed))
        histograms, best_splits = dict(
            zip(self.wanted, summed.reshape(len(self.wanted), -1), strict=True)
        ), [None]
        if self.levels:
            histograms |= {
                node_no ^ 1: self.parents[node_no // 2] - histogram
                for node_no, histogram in histograms.items()
            }
            best_splits = list(zip(*self.levels[-1].children_as_leaves(), strict=True))
        for node_no, histogram in histograms.items():
            best_splits[node_no] = find_best_split(
                histogram, self.is_allowed, min_child_weight
            )
        self.levels.append(
            splits := LevelSplits(*map(np.array, zip(*best_splits, strict=True)))
        )
        if len(self.levels) >= self.settings["max_depth"]:
            self.parents, self.wanted = [], []
            return

        self.parents = [
            histograms[node_no] for node_no in np.flatnonzero(splits.is_split)
        ]
        self.nodes = split_nodes(self.nodes, splits, self.scouts)
        hessians = splits.children_as_leaves().curvature.tolist()
        self.wanted = [
            min(
                left,
                left + 1,
                key=lambda node_no: (self.nodes[node_no].size, hessians[node_no]),
            )
            for left in range(0, len(hessians), 2)
            if max(hessians[left : left + 2]) >= 2 * min_child_weight
        ]


def _merge_tree_levels(trees: Sequence[_TreeBuilder]) -> list[LevelSplits]:
    """Concatenate the splits of a round's finished trees level by level."""
    levels_by_tree = [
        [*tree.levels, tree.levels[-1].children_as_leaves()] for tree in trees
    ]
    levels = (
        [
            tree_levels[depth]
            for tree_levels in levels_by_tree
            if depth < len(tree_levels)
        ]
        for depth in range(max(map(len, levels_by_tree)) - 1)
    )
    return [
        LevelSplits(*map(np.concatenate, zip(*level, strict=True))) for level in levels
    ]


class _TreeGroup:
    """A slice of a round's ``trees`` that share one Spark job per level, across all models still training."""

    def __init__(
        self,
        state: RDD[BlockState],
        models: Mapping[int, _ModelSpec],
        round_no: int,
        trees: slice,
        scouts: np.ndarray,
    ):
        def to_histogram_inputs(block_state: BlockState) -> HistogramInputs:
            init_worker()
            model_no, block, cover = block_state
            model = models[model_no]
            return (
                model_no,
                block.bins.T,
                model.gradients(block, trees),
                model.is_drawn(block, round_no),
                cover,
            )

        self.blocks = state.map(to_histogram_inputs).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self.first = trees.start
        self.trees = {
            (model_no, tree): _TreeBuilder(model.settings, feature_mask, scouts)
            for model_no, model in models.items()
            if round_no < model.settings["n_estimators"]
            for tree, feature_mask in enumerate(
                model.allowed_features(round_no)[trees], trees.start
            )
        }

    def next_level(self) -> dict[int, np.ndarray]:
        """Add a level to each unfinished tree from histograms summed over all blocks. Return the covers by model."""
        requests = {
            key: tree.order() for key, tree in self.trees.items() if tree.wanted
        }
        first_tree = self.first
        histograms_rdd = self.blocks.mapPartitions(
            lambda partition: _compute_partition_histograms(
                partition, requests, first_tree
            )
        )
        partials = defaultdict(list)
        if (n_partitions := self.blocks.getNumPartitions()) > PARTS_PER_SUM:
            histograms_rdd = histograms_rdd.reduceByKey(
                _merge_counts,
                min(n_partitions, self.blocks.context.defaultParallelism),
                hash,
            )
        for key, partial in histograms_rdd.collect():
            partials[key].append(partial)
        for key in requests:
            self.trees[key].add_level(partials.pop(key, ()))
        return {model_no: sum(covers) for (model_no, _), covers in partials.items()}

    def finish(self) -> None:
        while any(tree.wanted for tree in self.trees.values()):
            self.next_level()


def fit_boosted_trees(
    experiment: Experiment,
    candidates: Sequence[Hyperparams] = ({},),
    block_rows: int = BLOCK_ROWS,
    edges: np.ndarray | None = None,
) -> list[list[ModelBundle]]:
    """Fit one model per hyperparameter candidate and fold. ``block_rows`` sizes Spark tasks and never affects a model.

    Pass ``edges`` to reuse the result of ``compute_bin_edges``, which is the same for all tasks on the same flows.
    """
    task = experiment.task
    folds = experiment.folds
    n_features = len(experiment.features)
    n_margins = len(margin_classes(task, experiment.classes))
    models = [
        _ModelSpec(
            task,
            n_margins,
            n_features,
            {**DEFAULT_PARAMS, **settings},
            _compute_base_margin(task, fold),
            experiment.seed,
        )
        for settings in candidates
        for fold in folds
    ]
    edges = compute_bin_edges(experiment) if edges is None else edges
    n_blocks = math.ceil(max(fold.train_rows for fold in folds) / block_rows)
    if n_blocks == 1:
        model_nos = F.explode(
            F.sequence(F.col("fold"), F.lit(len(models) - 1), F.lit(len(folds)))
        )
        blocks = build_binned_blocks(experiment, edges, 1).withColumn(
            "model", model_nos
        )
        fitted = _fit_single_block_models(
            blocks.repartitionById(len(models), "model"), models
        )
    else:
        fitted = _fit_distributed(
            experiment, edges, models, min(block_rows, CACHED_BLOCK_ROWS)
        )
    bundles = [
        _build_bundle(
            experiment,
            folds[model_no % len(folds)],
            model,
            fitted[model_no],
            edges[model_no % len(folds)],
        )
        for model_no, model in enumerate(models)
    ]
    return [
        bundles[start : start + len(folds)]
        for start in range(0, len(bundles), len(folds))
    ]


def _compute_base_margin(task: str, fold: Fold) -> float:
    """Return the initial margin: the prior log-odds of an attack for the binary task, otherwise zero."""
    n_benign, n_attacks = (
        max(fold.class_sizes.get(class_no, 0), 0.5) for class_no in (0, 1)
    )
    return math.log(n_attacks / n_benign) if task == BINARY else 0.0


def _fit_distributed(
    experiment: Experiment,
    edges: np.ndarray,
    models: Sequence[_ModelSpec],
    block_rows: int,
) -> dict[int, NodeArrays]:
    """Fit models in groups that share jobs and cores, so each model has few partitions and few histograms to send."""
    spark = experiment.spark
    n_margins = models[0].n_margins
    indexed_models = list(enumerate(models))
    max_leaves = max(n_margins * 2 ** model.settings["max_depth"] for model in models)
    models_per_job = max(
        1,
        min(MAX_LEAVES_PER_JOB // max_leaves, math.ceil(len(models) / NUM_TREE_GROUPS)),
    )
    model_groups = [
        dict(indexed_models[start : start + models_per_job])
        for start in range(0, len(models), models_per_job)
    ]
    n_tree_groups = max(
        1, min(NUM_TREE_GROUPS // len(model_groups), n_margins // LEAST_LANE_TREES)
    )
    tree_slices = [
        slice(int(indices[0]), int(indices[-1]) + 1)
        for indices in np.array_split(range(n_margins), n_tree_groups)
    ]

    n_rows = max(1, *(fold.train_rows for fold in experiment.folds))
    # Below two blocks' worth of histogram work for one tree, a task's launch overhead outweighs its work.
    max_useful_tasks = math.ceil(n_rows * n_margins / (2 * block_rows))
    n_cores = min(
        max(2, spark.sparkContext.defaultParallelism // models_per_job),
        max_useful_tasks,
    )
    n_partitions = n_cores * math.ceil(n_rows / (n_cores * PARTITION_ROWS))
    binned_df = build_binned_blocks(
        experiment,
        edges,
        n_partitions * math.ceil(n_rows / (n_partitions * block_rows)),
    )
    if len(experiment.folds) > 1:
        binned_df = materialize(binned_df)
    needs_draws = any(model.is_subsampled for model in models)

    def get_fold_blocks(fold_no: int) -> RDD[BinnedBlock]:
        return partition_blocks_by_fold(
            binned_df.where(F.col("fold") == fold_no), n_partitions
        ).values()

    get_shared_dir(spark)
    blocks = map_concurrently(spark, get_fold_blocks, range(len(experiment.folds)))
    pilot_sample = (
        blocks[0]
        .map(
            lambda block: block.bins[block.draws.argsort()[:PILOT_SAMPLE_ROWS]].T.copy()
        )
        .first()
    )
    blocks = [
        rdd.map(lambda block: _compact_block(block, needs_draws)) for rdd in blocks
    ]
    fitted = map_concurrently(
        spark,
        lambda group: _fit_model_group(spark, blocks, group, tree_slices, pilot_sample),
        model_groups,
        NUM_TREE_GROUPS,
    )
    return {model_no: nodes for group in fitted for model_no, nodes in group.items()}


def _compact_block(block: BinnedBlock, needs_draws: bool) -> BinnedBlock:
    """Compact a block, as every round copies it: feature-major bins, downcast labels, uniform weights stored once."""
    return block._replace(
        bins=to_feature_major(block.bins).T,
        class_nos=block.class_nos.astype(
            np.min_scalar_type(-1 - np.abs(block.class_nos).max())
        ),
        weights=block.weights if np.ptp(block.weights) else block.weights[:1],
        draws=block.draws if needs_draws else block.draws[:0],
    )


def _fit_model_group(
    spark: SparkSession,
    blocks: Sequence[RDD[BinnedBlock]],
    models: Mapping[int, _ModelSpec],
    lane_trees: Sequence[slice],
    scouts: np.ndarray,
) -> dict[int, NodeArrays]:
    """Fit a group of models that share Spark jobs.

    Each round's first job also adds the previous round to the margins and computes its covers. One extra job does
    the same for the final round.
    """
    initial_states = [
        blocks[model_no % len(blocks)].map(
            lambda block, model_no=model_no: (model_no, block, np.zeros(0, int))
        )
        for model_no in models
    ]
    state = spark.sparkContext.union(initial_states)
    rounds = {model_no: [] for model_no in models}
    finished = {}
    cached_rdds = []
    checkpoint_path = None
    try:
        for round_no in range(
            1 + max(model.settings["n_estimators"] for model in models.values())
        ):
            cached_rdds.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if (
                is_checkpointed := round_no > 0
                and round_no % ROUNDS_PER_CHECKPOINT == 0
            ):
                state.checkpoint()
            tree_groups = [
                _TreeGroup(state, models, round_no, trees, scouts)
                for trees in lane_trees
            ]
            cached_rdds += [group.blocks for group in tree_groups]

            covers = tree_groups[0].next_level()
            for model_no, nodes in finished.items():
                _append_round(rounds[model_no], nodes, covers[model_no])
            while len(cached_rdds) > 1 + len(tree_groups):
                cached_rdds.pop(0).unpersist()
            if is_checkpointed:
                if checkpoint_path:
                    files.delete_scratch_dir(spark, checkpoint_path)
                checkpoint_path = state.getCheckpointFile()

            map_concurrently(spark, _TreeGroup.finish, tree_groups)
            trees_by_model = defaultdict(list)
            for (model_no, _), tree in (
                entry for group in tree_groups for entry in group.trees.items()
            ):
                trees_by_model[model_no].append(tree)
            finished = {
                model_no: models[model_no].nodes(_merge_tree_levels(builders), round_no)
                for model_no, builders in trees_by_model.items()
            }
            state = _advanced(state, models, finished)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        if checkpoint_path:
            files.delete_scratch_dir(spark, checkpoint_path)
    return {model_no: _concat_rounds(nodes) for model_no, nodes in rounds.items()}


def _compute_partition_histograms(
    blocks: Iterable[HistogramInputs],
    requests: Mapping[TreeKey, tuple[np.ndarray, ...]],
    first_tree: int,
) -> Iterator[tuple[TreeKey, PackedHistogram | np.ndarray]]:
    """Compute a partition's covers and, for each tree, the concatenated histograms of its requested nodes.

    The gradients belong to the trees from ``first_tree`` onward, which all request their roots in the same job.
    """
    init_worker()
    totals = {}
    for model_no, columns, gradients, sample_mask, cover in blocks:
        totals[model_no, _COVER_KEY] = totals.get((model_no, _COVER_KEY), 0) + cover
        if requests.get((model_no, first_tree)) == ():
            roots = [
                NodeRows.of_mask(tree, sample_mask) for tree in range(len(gradients))
            ]
            for tree, histogram in enumerate(
                build_root_histograms(roots, columns.T, gradients), first_tree
            ):
                totals[model_no, tree] = totals.get((model_no, tree), 0) + histogram
        for tree, tree_gradients in enumerate(gradients, first_tree):
            if not requests.get(key := (model_no, tree)):
                continue
            rows, bounds = group_rows_by_node(columns, *requests[key], sample_mask)
            if key not in totals:
                totals[key] = np.zeros(
                    (len(bounds) - 1) * len(columns) * MAX_BINS, np.complex128
                )
            accumulate_histograms(
                totals[key],
                columns.take(rows, axis=1, mode="wrap"),
                gather(tree_gradients, rows),
                bounds,
            )
    return (
        (key, sums if key[1] == _COVER_KEY else packed(sums))
        for key, sums in totals.items()
    )


def _merge_counts(
    one: PackedHistogram | np.ndarray, other: PackedHistogram | np.ndarray
) -> PackedHistogram | np.ndarray:
    return (
        one + other
        if isinstance(one, np.ndarray)
        else packed(sum_histograms([one, other], 8 * len(one[0]) // MAX_BINS))
    )


def _advanced(
    state: RDD[BlockState],
    models: Mapping[int, _ModelSpec],
    finished: Mapping[int, NodeArrays],
) -> RDD[BlockState]:
    routings = {
        model_no: _build_tree_routings(nodes) for model_no, nodes in finished.items()
    }

    def update_margins(block_state: BlockState) -> BlockState:
        init_worker()
        model_no, block, _ = block_state
        return model_no, *models[model_no].advance(
            block, block.bins.T, routings[model_no]
        )

    return state.filter(lambda block_state: block_state[0] in routings).map(
        update_margins
    )


def _fit_single_block_models(
    blocks: DataFrame, models: Sequence[_ModelSpec]
) -> dict[int, NodeArrays]:
    def fit_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        init_worker()
        for model_no, block in zip(
            batch["model"].to_pylist(), unpack_blocks(batch), strict=True
        ):
            model = models[model_no]
            rounds = []
            columns = to_feature_major(block.bins)
            for round_no in range(model.settings["n_estimators"]):
                nodes = model.nodes(
                    _grow_levels_locally(model, block, columns, round_no), round_no
                )
                block, cover = model.advance(
                    block, columns, _build_tree_routings(nodes)
                )
                _append_round(rounds, nodes, cover)
            yield {"model": model_no, **_concat_rounds(rounds)}

    return _collect_nodes_by_model(
        map_batches(blocks, fit_batch, f"model int, {_NODE_SCHEMA}")
    )


def _grow_levels_locally(
    model: _ModelSpec, block: BinnedBlock, columns: np.ndarray, round_no: int
) -> list[LevelSplits]:
    """Find a round's splits when one block holds all flows, using histogram subtraction for the larger child.

    Each tree's histograms include only the features it may split on.
    """
    gradients = model.gradients(block)
    feature_masks = model.allowed_features(round_no)
    min_child_weight = model.settings["min_child_weight"]
    uses_all_features = feature_masks.all()
    tree_features = [np.flatnonzero(mask) for mask in feature_masks]
    full_mask = np.ones(len(tree_features[0]), bool)
    levels: list[list[tuple]] = [[] for _ in range(model.settings["max_depth"])]

    def grow_subtree(node: NodeRows, histogram: np.ndarray, depth: int) -> None:
        features, (feature_index, *split_fields) = tree_features[
            node.tree
        ], find_best_split(histogram, full_mask, min_child_weight)
        levels[depth].append(
            best := LevelSplits(
                features[feature_index] if feature_index >= 0 else feature_index,
                *split_fields,
            )
        )
        if not best.is_split or depth + 1 == len(levels):
            return
        right_sums = (
            best.residual - best.left_residual,
            best.curvature - best.left_curvature,
        )
        if max(best.left_curvature, right_sums[1]) < 2 * min_child_weight:
            levels[depth + 1] += make_leaf(
                best.left_residual, best.left_curvature
            ), make_leaf(*right_sums)
            return
        children = node.children(columns, best.feature_no, best.last_left_bin)
        smaller = min(children, key=lambda child: child.size)
        smaller_histogram = build_histogram(
            smaller,
            block.bins,
            gradients,
            slice(None) if uses_all_features else features,
        )
        histogram -= smaller_histogram
        for child in children:
            grow_subtree(
                child, smaller_histogram if child is smaller else histogram, depth + 1
            )

    roots = model.roots(sample_mask := model.is_drawn(block, round_no))
    root_sums = (gradients * sample_mask).sum(
        axis=1, dtype=np.complex128
    ) * QUANTIZATION_UNIT
    splittable_roots = [
        root for root in roots if root_sums[root.tree].imag >= 2 * min_child_weight
    ]
    if uses_all_features:
        root_histograms = iter(
            build_root_histograms(splittable_roots, columns.T, gradients)
        )
    else:
        root_histograms = (
            build_root_histograms(
                [root], columns[tree_features[root.tree]].T, gradients
            )[0]
            for root in splittable_roots
        )
    for root, total in zip(roots, root_sums, strict=True):
        if total.imag < 2 * min_child_weight:
            levels[0].append(make_leaf(total.real, total.imag))
        else:
            grow_subtree(root, next(root_histograms), 0)
    return [
        LevelSplits(*map(np.array, zip(*level, strict=True)))
        for level in levels
        if level
    ]


def _append_round(
    rounds: list[NodeArrays], nodes: NodeArrays, cover: np.ndarray
) -> None:
    rounds.append(nodes | {"cover": cover})
    if sum(len(round_nodes["cover"]) for round_nodes in rounds) > MAX_MODEL_NODES:
        raise SizeLimitError(
            f"The trees have over {MAX_MODEL_NODES:,} nodes; use fewer or shallower ones"
        )


def _concat_rounds(rounds: Sequence[NodeArrays]) -> NodeArrays:
    return {
        name: np.concatenate([nodes[name] for nodes in rounds]) for name in rounds[0]
    }


def _collect_nodes_by_model(nodes_df: DataFrame) -> dict[int, NodeArrays]:
    """Collect one row per tree node to the driver, grouped by model and ordered by node_no."""
    columns = to_numpy_columns(
        nodes_df.toArrow().sort_by([("model", "ascending"), ("node_no", "ascending")])
    )
    model_nos, starts = np.unique(columns.pop("model"), return_index=True)
    arrays_by_model = zip(
        *(np.split(column, starts[1:]) for column in columns.values()), strict=True
    )
    return {
        model_no: dict(zip(columns, arrays, strict=True))
        for model_no, arrays in zip(model_nos.tolist(), arrays_by_model, strict=True)
    }


def _build_bundle(
    experiment: Experiment,
    fold: Fold,
    model: _ModelSpec,
    nodes: NodeArrays,
    edges: np.ndarray,
) -> ModelBundle:
    order = np.lexsort((nodes["node_no"], nodes["tree_no"]))
    nodes = {name: column[order] for name, column in nodes.items()}
    threshold = np.where(
        nodes["feature_no"] >= 0,
        edges[nodes["feature_no"], nodes["last_left_bin"] + 1],
        0.0,
    )
    trees = TreeEnsemble.from_nodes(
        nodes | {"threshold": threshold, "missing_left": np.zeros(len(order), bool)}
    )
    return ModelBundle(
        task=experiment.task,
        features=experiment.features,
        classes=experiment.classes,
        base_margin=model.base_margin,
        params=dict(model.settings),
        train_rows=fold.train_rows,
        created=datetime.now(timezone.utc).replace(microsecond=0),
        trees=trees,
        tree_class=np.arange(len(trees.roots)) % model.n_margins,
        leaf_value=nodes["leaf_value"],
        gain=nodes["gain"],
        cover=trees.roll_up(nodes["cover"]),
    )
