"""Queries that rank features and fit, compare and save models. Every fit uses the full training set.

Fit and predict times are written to the jobs' reports but dropped here, so that results are
reproducible across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import MissingInputError
from flowsift.functions.cells import as_vector
from flowsift.models import knn
from flowsift.models.experiment import Experiment
from flowsift.models.learners import fit_and_predict
from flowsift.operators import information
from flowsift.operators import selection as rankings
from flowsift.operators.scaling import Scaler
from flowsift.plans import (
    comparison,
    release,
    retraining,
    robustness,
    selection,
    tuning,
)
from flowsift.schema import BINARY, TASKS, feature_columns, train_side
from flowsift.session import map_concurrently, union_all
from flowsift.sources.bundles import read_model_features, read_models
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace


def _read_study_and_features(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, list[str]]:
    """Read the study table with its train/test split, and the feature list of the current models."""
    return read_table(spark, folder, "study_flows"), read_model_features(spark, folder)


def _drop_timing_columns(results_df: DataFrame) -> DataFrame:
    return results_df.drop(
        *(column for column in results_df.columns if column.endswith("seconds"))
    )


def _build_all_features_experiment(spark: SparkSession, folder: str) -> Experiment:
    study_df = read_table(spark, folder, "study_flows")
    return Experiment.holdout(study_df, BINARY, feature_columns(study_df))


def _classify_test_flows(
    spark: SparkSession, folder: str, model_name: str
) -> DataFrame:
    study_df, features = _read_study_and_features(spark, folder)

    def classify(task: str) -> DataFrame:
        predictions_df = fit_and_predict(
            Experiment.holdout(study_df, task, features), model_name
        )
        return predictions_df.selectExpr(
            "task",
            "flow_id",
            "actual",
            "predicted",
            "array_max(scores.probability) AS confidence",
        )

    return union_all(map_concurrently(spark, classify, TASKS))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize all flows' model features with training set statistics, as for distance-based and linear models."""
    study_df, features = _read_study_and_features(spark, folder)
    vectors_df = study_df.select("flow_id", "side", as_vector(features).alias("vector"))
    return (
        Scaler.fit(train_side(vectors_df), len(features))
        .transform(vectors_df)
        .withColumnRenamed("vector", "features")
    )


def mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mutual information with the attack label, which captures non-linear dependence too."""
    study_df = read_table(spark, folder, "study_flows")
    return information.mutual_information(
        train_side(study_df), feature_columns(study_df)
    )


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute random forest feature importances for the binary task."""
    return rankings.forest_importance(_build_all_features_experiment(spark, folder))


def recursive_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by recursive feature elimination (RFE) with a decision tree."""
    return rankings.recursive_elimination(_build_all_features_experiment(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature selection job and return three rankings, their consensus, and the 25 selected features."""
    return selection.select_features(
        Workspace.scratch(spark), read_table(spark, folder, "study_flows")
    )


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether using only the model features reduces detection quality."""
    return _drop_timing_columns(
        selection.compare_feature_sets(
            Workspace.scratch(spark), *_read_study_and_features(spark, folder)
        )
    )


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test flows with regularized logistic regression, the baseline for both tasks."""
    return _classify_test_flows(spark, folder, "logistic_regression")


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test flows by majority vote of their five nearest neighbours in the training set."""
    return knn.vote_in_both_tasks(*_read_study_and_features(spark, folder))


def approx_nearest_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest training flows per test flow, probing fewer cells than the exact search."""
    neighbours_df = knn.nearest_training_flows(
        *_read_study_and_features(spark, folder), reach=knn.APPROXIMATE_REACH
    )
    return neighbours_df.selectExpr(
        "flow_id",
        "place",
        "neighbour_id AS neighbour_flow_id",
        "label_grouped AS neighbour_family",
        "distance",
    )


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test flows with one deep decision tree per task."""
    return _classify_test_flows(spark, folder, "decision_tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test flows with a 100-tree random forest per task."""
    return _classify_test_flows(spark, folder, "random_forest")


def rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test flows with an RBF-kernel SVM, which provides no confidence score."""
    return _classify_test_flows(spark, folder, "rbf_svm").drop("confidence")


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test flows with gradient-boosted trees, the model type used in production."""
    return _classify_test_flows(spark, folder, "boosted_trees")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all six classifier types per task on the same test set."""
    return _drop_timing_columns(
        comparison.compare_models(
            Workspace.scratch(spark), *_read_study_and_features(spark, folder)
        )
    )


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate the tree models on the same five folds and check whether the best one's lead is significant."""
    return _drop_timing_columns(
        comparison.cross_validate(
            Workspace.scratch(spark), *_read_study_and_features(spark, folder)
        )
    )


def compare_imbalance_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare class weighting, undersampling and oversampling against training on the imbalanced data."""
    return _drop_timing_columns(
        comparison.compare_imbalance_strategies(
            Workspace.scratch(spark), *_read_study_and_features(spark, folder)
        )
    )


def tune_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 15 random hyperparameter sets each for the random forest and boosted trees against the defaults."""
    return _drop_timing_columns(
        tuning.tune(Workspace.scratch(spark), *_read_study_and_features(spark, folder))
    )


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the final boosted trees on the test set, with default and any tuned model_settings hyperparameters."""
    try:
        tuned_params = release.load_tuned_hyperparams(
            read_table(spark, folder, "model_settings")
        )
    except MissingInputError:
        tuned_params = {}
    return _drop_timing_columns(
        release.evaluate_holdout(
            Workspace.scratch(spark),
            *_read_study_and_features(spark, folder),
            tuned_params,
        )
    )


def save_model_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the final models, and return a summary of the reloaded bundles."""
    return release.save_models(
        Workspace.scratch(spark), *_read_study_and_features(spark, folder)
    )


def confirm_study(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat feature selection and training on a new split to check that cross-validation predicts the test score."""
    return robustness.confirm_study(
        Workspace.scratch(spark), read_table(spark, folder, "study_flows")
    )


def detect_unseen_families(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the detection rate for each attack family when it is excluded from training."""
    return robustness.detect_unseen_families(
        Workspace.scratch(spark), *_read_study_and_features(spark, folder)
    )


def retrain_with_live_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain both models with the labelled live flows added, and compare them with the saved models."""
    study_df, live_flows_df = (
        read_table(spark, folder, name) for name in ("study_flows", "live_flows")
    )
    return retraining.retrain(
        Workspace.scratch(spark), study_df, live_flows_df, read_models(spark, folder)
    )
