"""Tests that multi-block boosting keeps per-round cost low and produces the same model as single-block training."""

from dataclasses import replace

import numpy as np
import pytest

from flowsift.models import binning, boosting, histograms
from flowsift.models.experiment import Experiment
from flowsift.plans import release
from flowsift.session import get_shared_dir
from flowsift.sources import files
from tests.building import INF, NAN, make_learnable_flows, study

FEATURES = ["x0", "x1", "x2", "x3"]


@pytest.fixture(scope="module")
def fitted_on(spark):
    return Experiment.holdout(study(spark, *make_learnable_flows()), "multi", FEATURES)


def test_each_round_runs_one_spark_job_per_tree_level(spark, fitted_on):
    sc = spark.sparkContext

    def count_jobs(n_rounds):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"{n_rounds} rounds")
        boosting.fit_boosted_trees(
            fitted_on, [{"n_estimators": n_rounds, "max_depth": 3}], block_rows=300
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(3) - count_jobs(1) == 2 * 3


def test_executor_side_aggregation_gives_same_model_and_cleans_up_checkpoints(
    spark, fitted_on, monkeypatch
):
    monkeypatch.setattr(boosting, "PARTS_PER_SUM", 1)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 1)
    files_before = set(files.list_names(spark, get_shared_dir(spark)))
    params = {"n_estimators": 2, "max_depth": 4}
    single_block, multi_block = (
        boosting.fit_boosted_trees(fitted_on, [params], block_rows)[0][0]
        for block_rows in (10**6, 300)
    )
    np.testing.assert_equal(
        *(
            (model.trees.to_nodes(), model.leaf_value, model.cover)
            for model in (single_block, multi_block)
        )
    )
    assert set(files.list_names(spark, get_shared_dir(spark))) <= files_before


@pytest.mark.parametrize("largest", [2**20, 2**40])
def test_histograms_are_exact_with_sparse_gradients_and_after_serialization(largest):
    rng = np.random.default_rng(0)
    bins = rng.integers(256, size=(20_000, 3), dtype=np.uint8)
    is_sampled = rng.random(20_000) < 0.9
    gradients = rng.integers(-largest, largest, (4, 20_000)) + 1j * rng.integers(
        1, largest, (4, 20_000)
    )
    gradients[rng.random(gradients.shape) < 0.9] = 1j
    roots = [histograms.NodeRows.of_mask(tree, is_sampled) for tree in range(4)]
    for actual, tree_gradients in zip(
        histograms.build_root_histograms(roots, bins, gradients), gradients, strict=True
    ):
        expected = [
            tree_gradients[is_sampled & (column == bin_index)].sum()
            for column in bins.T
            for bin_index in range(256)
        ]
        np.testing.assert_array_equal(
            histograms.sum_histograms([histograms.packed(actual)], 3), expected
        )


def test_bin_edges_do_not_depend_on_range_partitioning(spark, monkeypatch):
    values, families = make_learnable_flows()
    values[::3, 0], values[:, 1], values[:, 3] = 0.0, np.rint(3 * values[:, 1]), NAN
    values[:40, 2] = [NAN, INF, -INF, -0.0] * 10
    experiment = Experiment.holdout(
        study(spark, values, families).repartition(3), "binary", FEATURES
    )
    expected = binning.compute_bin_edges(experiment)
    monkeypatch.setattr(binning, "RANGE_VALUES", 100)
    np.testing.assert_array_equal(binning.compute_bin_edges(experiment), expected)
    assert (expected[0, 3] == INF).all() and expected[0, 2, 0] == -INF


@pytest.mark.parametrize(
    ("depth", "split_share"), [(0, 1.0), (3, 1.0), (11, 0.9), (150, 0.0)]
)
def test_route_to_nodes_matches_reference_traversal(depth, split_share):
    rng = np.random.default_rng(0)
    levels = [np.array([-1])]
    for _ in range(depth):
        is_split = np.append(True, rng.random(len(levels[-1]) - 1) < split_share)
        levels[-1][is_split] = rng.integers(5, size=is_split.sum())
        levels.append(np.full(2 * is_split.sum(), -1))
    features = np.concatenate(levels)
    columns = rng.integers(256, size=(5, 20_000), dtype=np.uint8)
    split_bins = rng.integers(100, 256, len(features), np.uint8)
    left_children = 2 * np.cumsum(features >= 0) - 1
    expected, columns[:, 0] = np.zeros(20_000, int), 0
    for _ in range(depth):
        goes_right = (
            columns[features[expected], np.arange(20_000)] > split_bins[expected]
        )
        expected = np.where(
            features[expected] < 0, expected, left_children[expected] + goes_right
        )
    np.testing.assert_array_equal(
        histograms.route_to_nodes(columns, features, split_bins), expected
    )


@pytest.mark.parametrize(
    ("n_folds", "lanes"),
    [(1, [[(0, 0), (0, 1)], [(0, 2)]]), (3, [[(0, 0), (1, 0)], [(2, 0)]])],
)
def test_splitting_classes_or_folds_into_two_tree_groups_gives_same_models(
    spark, fitted_on, monkeypatch, n_folds, lanes
):
    if n_folds > 1:
        fitted_on = Experiment.cross_validation(
            study(spark, *make_learnable_flows()), "binary", FEATURES, n_folds
        )
    finished_groups = []
    original_finish = boosting._TreeGroup.finish
    monkeypatch.setattr(boosting, "LEAST_LANE_TREES", 1)
    monkeypatch.setattr(
        boosting._TreeGroup,
        "finish",
        lambda group: finished_groups.append(list(group.trees))
        or original_finish(group),
    )
    params = {
        "n_estimators": 2,
        "max_depth": 6,
        "subsample": 0.8,
        "colsample_bytree": 0.75,
    }
    single_block, multi_block = (
        boosting.fit_boosted_trees(fitted_on, [params], block_rows)[0]
        for block_rows in (10**6, 300)
    )
    assert sorted(filter(None, finished_groups)) == sorted(2 * lanes)
    for pair in zip(single_block, multi_block, strict=True):
        np.testing.assert_equal(
            *(
                (model.trees.to_nodes(), model.leaf_value, model.gain, model.cover)
                for model in pair
            )
        )


def reference_histogram(bins, gradients):
    return np.concatenate(
        [
            np.bincount(c, gradients.real, 256)
            + 1j * np.bincount(c, gradients.imag, 256)
            for c in bins.T
        ]
    )


@pytest.fixture
def additions(monkeypatch):
    """Record the length of each column that ``_add_at`` accumulates into a large node's histogram."""
    lengths, original_add_at = [], histograms._add_at
    monkeypatch.setattr(
        histograms,
        "_add_at",
        lambda *args: lengths.append(len(args[1])) or original_add_at(*args),
    )
    return lengths


@pytest.mark.parametrize("share", [1.0, 0.4])
def test_large_nodes_accumulate_two_features_per_scatter_add(additions, share):
    rng = np.random.default_rng(0)
    bins = rng.integers([1, 2, 7, 256, 256, 256, 256], size=(50_000, 7)).astype(
        np.uint8
    )
    gradients = np.complex64(
        rng.integers(-(2**20), 2**20, (1, 50_000)) + 1j * rng.integers(1, 2**19, 50_000)
    )
    node = histograms.NodeRows.of_mask(0, rng.random(50_000) < share)
    actual = [
        *histograms.build_root_histograms([node], bins, gradients),
        histograms.build_histogram(node, bins, gradients),
    ]
    np.testing.assert_array_equal(
        actual, 2 * [reference_histogram(bins[node.flows], gradients[0, node.flows])]
    )
    assert additions == 4 * [50_000] + 4 * [node.size]


@pytest.mark.parametrize(("depth", "step"), [(1, 2), (3, 3), (7, 40), (8, 2), (10, 2)])
def test_groups_rows_of_target_nodes_and_accumulates_histograms_in_one_call(
    depth, step
):
    rng = np.random.default_rng(0)
    n_splits = 2**depth - 1
    features = rng.integers(5, size=n_splits)
    split_bins = rng.integers(64, 192, n_splits)
    columns, nodes = rng.integers(256, size=(5, 20_000), dtype=np.uint8), np.zeros(
        20_000, int
    )
    gradients = (
        rng.integers(-(2**20), 2**20, 20_000) + 1j * rng.integers(1, 2**19, 20_000)
    ).astype(np.complex64)
    for _ in range(depth):
        nodes = (
            2 * nodes
            + 1
            + (columns[features[nodes], np.arange(20_000)] > split_bins[nodes])
        )
    target_nodes = np.arange(0, 2**depth, step)
    is_sampled = rng.random(20_000) < 0.8
    rows, offsets = histograms.group_rows_by_node(
        columns, features, split_bins, target_nodes, is_sampled
    )
    expected = [
        np.flatnonzero((nodes == n_splits + node) & is_sampled) for node in target_nodes
    ]
    np.testing.assert_equal(np.split(rows, offsets[1:-1]), expected)

    totals = np.zeros((len(target_nodes), 5 * 256), np.complex128)
    histograms.accumulate_histograms(
        totals.ravel(), columns[:, rows], gradients[rows], offsets
    )
    np.testing.assert_array_equal(
        totals,
        [
            reference_histogram(columns.T[node_rows], gradients[node_rows])
            for node_rows in expected
        ],
    )


@pytest.fixture
def flows_read(monkeypatch):
    """Record the number of flows read by each ranking or binning pass."""
    row_counts = []
    original_map_batches = binning.map_batches
    monkeypatch.setattr(
        binning,
        "map_batches",
        lambda *args: row_counts.append(args[0].count()) or original_map_batches(*args),
    )
    return row_counts


def test_single_pass_ranking_and_binning_of_overlapping_folds_matches_per_fold_results(
    spark, monkeypatch, flows_read
):
    values, families = make_learnable_flows()
    values[::3, 0], values[:, 1], values[:, 3] = 0.0, np.rint(20 * values[:, 1]), NAN
    values[:40, 2] = [NAN, INF, -INF, -0.0] * 10
    experiment = Experiment.cross_validation(
        study(spark, values, families), "binary", FEATURES, 3
    )
    monkeypatch.setattr(binning, "RANGE_VALUES", 200)
    edges = binning.compute_bin_edges(experiment)
    blocks = (
        binning.build_binned_blocks(experiment, edges, 1)
        .orderBy("fold")
        .select(*binning.BinnedBlock._fields)
        .collect()
    )
    assert flows_read == 2 * [len(values)]
    for fold, fold_edges, block in zip(experiment.folds, edges, blocks, strict=True):
        np.testing.assert_array_equal(
            fold_edges, binning.compute_bin_edges(replace(experiment, folds=[fold]))[0]
        )
        expected = binning.to_bins(
            np.array([row.vector for row in fold.train.collect()], float), fold_edges
        )
        assert sorted(binning.BinnedBlock.unpacked(*block).bins.tolist()) == sorted(
            expected.tolist()
        )


def test_final_models_share_one_ranking_pass(spark, monkeypatch):
    split_df = study(spark, *make_learnable_flows())
    ranked_tasks = []
    original_range_bounds = binning._range_bounds
    monkeypatch.setitem(boosting.DEFAULT_PARAMS, "n_estimators", 3)
    monkeypatch.setattr(
        binning,
        "_range_bounds",
        lambda experiment: ranked_tasks.append(experiment.task)
        or original_range_bounds(experiment),
    )
    final_models = release.fit_final_models(
        split_df, FEATURES, {"binary": {"boosted_trees": {"max_depth": 2}}}
    )
    assert (len(final_models), len(ranked_tasks)) == (3, 1)
    for model, _, _ in final_models:
        ((standalone_model,),) = boosting.fit_boosted_trees(
            Experiment.holdout(split_df, model.task, FEATURES), [model.params]
        )
        np.testing.assert_equal(
            *((m.trees.to_nodes(), m.leaf_value) for m in (model, standalone_model))
        )


def make_random_block(n_margins, weights):
    rng = np.random.default_rng(0)
    n_rows = len(weights)
    margins = rng.standard_normal((n_margins, n_rows)) * rng.choice(
        [0, 0.1, 3, 40], n_rows
    )
    bins = rng.integers(256, size=(n_rows, 4), dtype=np.uint8)
    labels = rng.integers(max(2, n_margins), size=n_rows)
    return binning.BinnedBlock(
        bins,
        np.int32(labels),
        weights,
        rng.integers(2**64, size=n_rows, dtype=np.uint64),
        margins,
    )


def test_tree_builds_histograms_only_for_sampled_features(additions):
    spec = boosting._ModelSpec(
        "multi",
        3,
        4,
        boosting.DEFAULT_PARAMS | {"colsample_bytree": 0.5, "max_depth": 1},
        0.0,
        42,
    )
    block = make_random_block(3, np.ones(10_000))
    (level,) = boosting._grow_levels_locally(
        spec, block, histograms.to_feature_major(block.bins), 0
    )
    tree_inputs = zip(spec.gradients(block), spec.allowed_features(0), strict=True)
    expected = [
        histograms.find_best_split(
            reference_histogram(block.bins, gradients), allowed_features, 1
        )
        for gradients, allowed_features in tree_inputs
    ]
    assert list(zip(*level, strict=True)) == expected
    assert sum(additions) == 3 * 2 * 10_000


@pytest.mark.parametrize(
    ("subsample", "weights", "bytes_per_flow"),
    [(1.0, [2.0], 13), (0.7, [1.0, 2.0], 29)],
)
def test_cached_blocks_store_only_required_data(subsample, weights, bytes_per_flow):
    spec = boosting._ModelSpec(
        "binary", 1, 4, boosting.DEFAULT_PARAMS | {"subsample": subsample}, 0.0, 42
    )
    block = make_random_block(1, np.resize(weights, 1_000))
    compacted = boosting._compact_block(block, spec.is_subsampled)
    assert sum(array.nbytes for array in compacted) // 1_000 == bytes_per_flow
    np.testing.assert_equal(
        *((b.bins, spec.gradients(b), spec.is_drawn(b, 3)) for b in (compacted, block))
    )
