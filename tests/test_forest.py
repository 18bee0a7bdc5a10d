"""Test random forests against a brute-force search over each tree's bootstrap sample."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from flowsift.models import forest
from flowsift.models.binning import to_bins
from flowsift.models.experiment import Experiment
from flowsift.operators import ordering
from tests.building import make_learnable_flows, study, to_pandas

FEATURES = ["x0", "x1", "x2", "x3"]


@pytest.fixture(scope="module")
def fitted_on(spark):
    return Experiment.holdout(study(spark, *make_learnable_flows()), "multi", FEATURES)


def verify_splits_and_sum_decreases(tree, node, bins, bootstrap_counts, weights, depth):
    """Assert that every split in the subtree at ``node`` is the best valid split, and return the impurity decrease per feature."""

    def impurity_decrease(left_mask):
        if (
            min(bootstrap_counts[left_mask].sum(), bootstrap_counts[~left_mask].sum())
            < 2
            or bootstrap_counts.sum() < 9
        ):
            return 0
        scores = [
            (weights[mask].sum(axis=0) ** 2).sum() / weights[mask].sum()
            for mask in (left_mask, ~left_mask, ...)
        ]
        return scores[0] + scores[1] - scores[2]

    best_decrease = (
        max(
            impurity_decrease(column <= threshold)
            for column in bins.T
            for threshold in np.unique(column)
        )
        if depth
        else 0
    )
    children = (int(tree.jump[node]) + bins[:, tree.feature[node]].astype(int)) >> 8
    if (children == node).all():
        assert best_decrease < 1e-9
        np.testing.assert_allclose(
            tree.shares(bins)[0], weights.sum(axis=0) / weights.sum(), rtol=1e-6
        )
        return np.zeros(len(FEATURES))
    assert impurity_decrease(children == children.min()) == pytest.approx(best_decrease)
    child_masks = ((child, children == child) for child in np.unique(children))
    child_decreases = (
        verify_splits_and_sum_decreases(
            tree, child, bins[mask], bootstrap_counts[mask], weights[mask], depth - 1
        )
        for child, mask in child_masks
    )
    return best_decrease * np.eye(len(FEATURES))[tree.feature[node]] + sum(
        child_decreases
    )


@pytest.mark.parametrize("weight", ["1d", "0.25d + class_no"])
def test_splits_leaves_and_importances_match_brute_force(fitted_on, weight):
    weighted_experiment = fitted_on.resampled(
        lambda train_df: train_df.withColumn("weight", F.expr(weight))
    )
    params = {
        "n_estimators": 3,
        "max_depth": 13,
        "min_samples_split": 9,
        "min_samples_leaf": 2,
        "max_features": 1.0,
    }
    ((model,),) = forest.fit_forests(weighted_experiment, [params], partition_rows=400)
    train_pdf = to_pandas(
        weighted_experiment.folds[0].train.withColumn(
            "draw", ordering.seeded_hash("bootstrap")
        )
    )
    bins = to_bins(np.stack(train_pdf["vector"]), model.edges)
    tree_importances = []
    for tree_index, tree in enumerate(model.trees):
        bootstrap_counts = forest.compute_bootstrap_counts(
            train_pdf["draw"].to_numpy().view(np.uint64),
            weighted_experiment.seed,
            tree_index,
        )
        weights = (
            np.eye(3)[train_pdf["class_no"]]
            * (bootstrap_counts * train_pdf["weight"].to_numpy())[:, None]
        )
        in_bag = bootstrap_counts > 0
        decreases = verify_splits_and_sum_decreases(
            tree, 0, bins[in_bag], bootstrap_counts[in_bag], weights[in_bag], 13
        )
        tree_importances.append(decreases / decreases.sum())
    np.testing.assert_allclose(model.importances(), np.mean(tree_importances, axis=0))


def test_bootstrap_samples_are_independent_and_match_training_set_size():
    row_hashes = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    bootstrap_counts = np.array(
        [
            forest.compute_bootstrap_counts(row_hashes, 42, tree_index)
            for tree_index in range(10)
        ]
    )
    np.testing.assert_allclose(bootstrap_counts.mean(axis=1), 1, atol=0.01)
    np.testing.assert_allclose(np.cov(bootstrap_counts), np.eye(10), atol=0.02)


def test_forest_uses_one_pass_per_level_and_is_independent_of_partitioning(
    fitted_on, monkeypatch
):
    passes = []
    original_next_level = forest._next_level
    monkeypatch.setattr(
        forest,
        "_next_level",
        lambda *args: passes.append(1) or original_next_level(*args),
    )
    candidates = [{"n_estimators": 60, "max_depth": 4}]
    ((expected,),), ((actual,),) = (
        forest.fit_forests(fitted_on, candidates, partition_rows)
        for partition_rows in (10**6, 200)
    )
    np.testing.assert_equal(actual.trees, expected.trees)
    assert (
        len(passes) == 2 * 4
        and len(expected.trees) == 60
        and expected.trees[0].tried.shape[1] == 2
    )


def test_probabilities_sum_to_one_when_some_bootstrap_samples_are_empty(fitted_on):
    ((model,),) = forest.fit_forests(
        fitted_on.resampled(lambda train_df: train_df.orderBy("flow_id").limit(2))
    )
    np.testing.assert_allclose(
        model.probabilities(np.array([[0.0] * 4, [np.nan] * 4])).sum(axis=1), 1
    )


def test_spare_cores_parallelize_over_trees_instead_of_smaller_partitions(
    fitted_on, monkeypatch
):
    candidates = [{"n_estimators": 7, "max_depth": 4}]
    folds = []
    original_next_level = forest._next_level
    ((expected,),) = forest.fit_forests(fitted_on, candidates)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    monkeypatch.setattr(forest, "SMALLEST_PARTITION_ROWS", 100)
    monkeypatch.setattr(
        forest,
        "_next_level",
        lambda fold, *args: folds.append(fold) or original_next_level(fold, *args),
    )
    ((actual,),) = forest.fit_forests(fitted_on, candidates)
    assert (folds[0].n_teams, folds[0].blocks.getNumPartitions()) == (3, 6)
    np.testing.assert_equal(actual.trees, expected.trees)


def test_weighted_forest_skips_row_counts_without_min_sample_limits(
    fitted_on, monkeypatch
):
    weighted_experiment = fitted_on.resampled(
        lambda train_df: train_df.withColumn("weight", F.expr("0.25d + class_no"))
    )
    candidates = [{"n_estimators": 5, "max_depth": 5}]
    growers = []
    original_next_level = forest._next_level
    monkeypatch.setattr(
        forest,
        "_next_level",
        lambda *args: growers.append(args[1]) or original_next_level(*args),
    )
    ((actual,),) = forest.fit_forests(weighted_experiment, candidates)
    monkeypatch.setattr(forest, "_needs_flow_counts", lambda *_: True)
    ((expected,),) = forest.fit_forests(weighted_experiment, candidates)
    assert (growers[0].n_channels, growers[-1].n_channels) == (1, 2)
    np.testing.assert_equal(actual.trees, expected.trees)
