import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowsift.errors import MissingFeatureError, InsufficientFlowsError
from flowsift.models import binning, boosting
from flowsift.models.experiment import Experiment
from flowsift.models.trees import TreeEnsemble
from flowsift.operators.scaling import Scaler
from flowsift.queries import training
from tests.building import INF, NAN, f1_score, make_learnable_flows, study, to_pandas

FEATURES = ["x0", "x1", "x2", "x3"]


@pytest.fixture(scope="module")
def flows(spark):
    return study(spark, *make_learnable_flows())


def collect_training_arrays(experiment):
    train_pdf = to_pandas(experiment.folds[0].train)
    return (
        np.stack(train_pdf["vector"]).astype(np.float32),
        train_pdf["class_no"].to_numpy(),
    )


@pytest.mark.parametrize(
    ("query", "least_f1"),
    [
        (training.logistic_regression, 0.5),
        (training.decision_tree, 0.6),
        (training.rbf_svm, 0.6),
        (training.random_forest, 0.7),
        (training.boosted_trees, 0.7),
    ],
)
def test_classifier_meets_minimum_scores_with_full_hyperparameters(
    spark, tables, query, least_f1
):
    binary_pdf, multi_pdf = (
        task_pdf for _, task_pdf in to_pandas(query(spark, tables)).groupby("task")
    )
    test_count = (
        spark.read.parquet(f"{tables}/study_flows.parquet")
        .where("side = 'test'")
        .count()
    )
    assert (
        binary_pdf["flow_id"].nunique()
        == len(binary_pdf)
        == len(multi_pdf)
        == test_count
    )
    assert f1_score(binary_pdf["actual"], binary_pdf["predicted"]) >= least_f1
    assert (multi_pdf["actual"] == multi_pdf["predicted"]).mean() > multi_pdf[
        "actual"
    ].value_counts(normalize=True).max()
    if "confidence" in binary_pdf:
        assert (
            binary_pdf["confidence"].between(1 / 2, 1).all()
            and multi_pdf["confidence"].between(1 / 9, 1).all()
        )


def test_holdout_rejects_missing_features_and_single_class_input(flows):
    with pytest.raises(MissingFeatureError, match="x9"):
        Experiment.holdout(flows, "binary", ["x0", "x9"])
    with pytest.raises(InsufficientFlowsError):
        Experiment.holdout(flows.where("label_binary = 0"), "multi", FEATURES)


def test_folds_are_disjoint_cover_all_flows_and_record_class_sizes(flows):
    cv_experiment = Experiment.cross_validation(flows, "binary", FEATURES, 3)
    held_out_ids = [
        set(to_pandas(fold.held_out)["flow_id"]) for fold in cv_experiment.folds
    ]
    assert sum(map(len, held_out_ids)) == len(set.union(*held_out_ids)) == flows.count()
    for fold, fold_held_out_ids in zip(cv_experiment.folds, held_out_ids, strict=True):
        train_pdf = to_pandas(fold.train)
        assert set(train_pdf["flow_id"]) == set.union(*held_out_ids) - fold_held_out_ids
        assert train_pdf["class_no"].value_counts().to_dict() == fold.class_sizes


def test_scaler_uses_population_stddev_and_handles_constant_features(flows):
    (fold,) = Experiment.holdout(flows, "binary", FEATURES).folds
    scaled = np.stack(
        to_pandas(Scaler.fit(fold.train, 4).transform(fold.train))["vector"]
    )
    np.testing.assert_allclose(
        [scaled.mean(axis=0), scaled.std(axis=0)],
        [[0, 0, 0, 0], [1, 1, 1, 0]],
        atol=1e-9,
    )


def test_batch_and_single_row_traversal_reach_same_leaves(models):
    trees: TreeEnsemble = models["binary"].trees
    values = np.random.default_rng(0).choice(
        [-INF, -1, 0, 1, 2, 3, 5, 5 - 1e-12, INF, NAN], (2000, 4)
    )
    single_row_leaves = np.hstack([list(trees.leaves(row[None])) for row in values])
    np.testing.assert_array_equal(list(trees.leaves(values)), single_row_leaves)


def test_forest_importances_correlate_with_differently_seeded_mllib_forest(
    spark, tables
):
    importance_pdf = to_pandas(training.forest_importance(spark, tables)).set_index(
        "feature"
    )
    train_df = spark.read.parquet(f"{tables}/study_flows.parquet").where(
        "side = 'train'"
    )
    vectors_df = train_df.select(
        array_to_vector(F.array(*importance_pdf.index)), "label_binary"
    ).toDF("features", "label")
    mllib_importances = (
        RandomForestClassifier(numTrees=20, maxDepth=14, seed=1)
        .fit(vectors_df)
        .featureImportances.toArray()
    )
    assert importance_pdf["importance"].sum() == pytest.approx(1) and list(
        importance_pdf["place"]
    ) == list(range(1, 71))
    assert (
        importance_pdf["importance"]
        .rank()
        .corr(pd.Series(mllib_importances, importance_pdf.index).rank())
        >= 0.8
    )


def test_bin_edges_are_exact_quantiles_or_distinct_values_for_low_cardinality(flows):
    experiment = Experiment.holdout(flows.repartition(3), "binary", FEATURES)
    values = np.stack(to_pandas(experiment.folds[0].train)["vector"])
    for column, edges in zip(
        values.T, binning.compute_bin_edges(experiment)[0], strict=True
    ):
        distinct_values, ranks = np.unique(np.sort(column), return_index=True)
        bin_starts = np.unique(
            ranks * binning.MAX_BINS // len(column), return_index=True
        )[1]
        expected = (
            distinct_values[bin_starts]
            if len(distinct_values) > binning.MAX_BINS
            else distinct_values
        )
        np.testing.assert_array_equal(edges[edges < INF], expected)


def assert_optimal_tree(model, node, values, residuals, hessians, depth):
    """Assert that every split in the subtree at ``node`` maximizes gain over all thresholds and flows, and every leaf is a Newton step."""

    def gain(left_mask):
        scores = [
            residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)
            for mask in (left_mask, ~left_mask, ...)
        ]
        return (
            scores[0] + scores[1] - scores[2]
            if min(hessians[left_mask].sum(), hessians[~left_mask].sum()) >= 1
            else 0
        )

    best_gain = (
        max(
            gain(column < threshold)
            for column in values.T
            for threshold in np.unique(column)
        )
        if depth
        else 0
    )
    assert model.cover[node] == len(values) and model.gain[node] == pytest.approx(
        best_gain, rel=1e-4, abs=1e-3
    )
    if (feature := model.trees.feature[node]) < 0:
        assert model.leaf_value[node] == pytest.approx(
            0.3 * residuals.sum() / (hessians.sum() + 1), abs=1e-4
        )
        return
    left_mask = values[:, feature] < model.trees.threshold[node]
    assert gain(left_mask) == pytest.approx(best_gain, rel=1e-4, abs=1e-3)
    for child, mask in zip(
        model.trees.children[node], (left_mask, ~left_mask), strict=True
    ):
        assert_optimal_tree(
            model, child, values[mask], residuals[mask], hessians[mask], depth - 1
        )


@pytest.mark.parametrize("task", ["binary", "multi"])
def test_boosted_splits_and_leaves_match_brute_force_on_full_training_set(spark, task):
    values, families = make_learnable_flows()
    experiment = Experiment.holdout(
        study(spark, np.rint(3 * values), families).repartition(4), task, FEATURES
    )
    ((model,),) = boosting.fit_boosted_trees(experiment, [{"n_estimators": 4}])
    values, labels = collect_training_arrays(experiment)
    margins = np.full((len(model.margin_classes), len(values)), model.base_margin)
    leaves_per_tree = model.trees.leaves(values)
    for roots in model.trees.roots.reshape(4, -1):
        odds = np.exp(margins)
        probabilities = (
            odds / (1 + odds) if task == "binary" else odds / odds.sum(axis=0)
        )
        for margin, class_name, root, p in zip(
            margins, model.margin_classes, roots, probabilities, strict=True
        ):
            residuals = (labels == model.classes.index(class_name)) - p
            assert_optimal_tree(
                model,
                root,
                values,
                residuals,
                p * (1 - p) * (1 if task == "binary" else 2),
                depth=8,
            )
            margin += model.leaf_value[next(leaves_per_tree)]


def test_partitioned_boosting_produces_identical_models_after_cache_eviction(
    spark, flows, monkeypatch
):
    cv_experiment = Experiment.cross_validation(flows, "multi", FEATURES, 2)
    original_advanced = boosting._advanced
    candidates = [
        {"n_estimators": 4, "max_depth": 3},
        {"n_estimators": 1, "subsample": 0.7, "colsample_bytree": 0.5},
    ]

    def clear_cache_and_advance(*args):
        spark.catalog.clearCache()
        return original_advanced(*args)

    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(boosting, "_advanced", clear_cache_and_advance)
    unpartitioned_models, partitioned_models = (
        sum(boosting.fit_boosted_trees(cv_experiment, candidates, partition_rows), [])
        for partition_rows in (10**6, 300)
    )
    for expected, actual in zip(unpartitioned_models, partitioned_models, strict=True):
        np.testing.assert_equal(actual.trees.to_nodes(), expected.trees.to_nodes())
        np.testing.assert_equal(
            *(
                (model.leaf_value, model.gain, model.cover)
                for model in (actual, expected)
            )
        )


def test_batched_candidates_match_individually_fitted_candidates(flows):
    cv_experiment = Experiment.cross_validation(flows, "multi", FEATURES, 2)
    candidates = [
        {"n_estimators": 18},
        {"n_estimators": 5, "max_depth": 2, "subsample": 0.7, "colsample_bytree": 0.5},
    ]
    batched_models = boosting.fit_boosted_trees(cv_experiment, candidates)
    (individual_models,) = boosting.fit_boosted_trees(cv_experiment, candidates[1:])
    assert [len(models[0].trees.roots) for models in batched_models] == [18 * 3, 5 * 3]
    for actual, expected in zip(batched_models[1], individual_models, strict=True):
        np.testing.assert_array_equal(actual.leaf_value, expected.leaf_value)
        assert len(actual.trees.split_levels()) == 2
