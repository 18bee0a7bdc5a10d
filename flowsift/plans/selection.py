"""Jobs that select model features and measure the effect on model performance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.models.experiment import Experiment
from flowsift.models.learners import run_trial
from flowsift.operators import correlation, information, metrics, selection
from flowsift.plans import outputs
from flowsift.schema import BINARY, SEED, TASKS, feature_columns, train_side
from flowsift.session import create_local_df, run_concurrently, materialize_locally
from flowsift.sources.workspace import Workspace


def select_features(
    workspace: Workspace,
    split: DataFrame,
    compare: bool = True,
    threshold: float = correlation.REDUNDANCY_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Rank features on the training set and write the ordered list of selected features.

    A feature whose correlation with an earlier one exceeds ``threshold`` is excluded as redundant.
    If ``compare`` is set, the selection is then evaluated on the test set, which is never used for selection.
    """
    train_df = train_side(split)
    features = feature_columns(split)
    experiment = Experiment.holdout(split, BINARY, features, seed)
    rfe_df, importance_df, mutual_info_df, redundant_df = run_concurrently(
        workspace.spark,
        partial(selection.recursive_elimination, experiment),
        partial(selection.forest_importance, experiment),
        partial(information.mutual_information, train_df, features, seed=seed),
        partial(correlation.redundant_features, train_df, features, threshold),
    )
    scores = (
        mutual_info_df.join(
            importance_df.selectExpr("feature", "importance AS forest_importance"),
            "feature",
        )
        .join(rfe_df, "feature")
        .withColumn(
            "redundant",
            F.col("feature").isin([row.dropped for row in redundant_df.collect()]),
        )
    )
    ranking = materialize_locally(
        selection.select_by_consensus_rank(scores, features).orderBy(
            "mean_rank", "feature"
        ),
        "features",
    )
    features_by_rank = {
        row.selected_place: row.feature
        for row in ranking.collect()
        if row.selected_place
    }
    selected = [features_by_rank[rank] for rank in sorted(features_by_rank)]
    workspace.write_reports(
        {"redundant_features": redundant_df, "feature_consensus": ranking}
    )
    workspace.write_document(outputs.SELECTED_FEATURES, selected)
    if compare:
        compare_feature_sets(workspace, split, selected)
    return ranking


def compare_feature_sets(
    workspace: Workspace, split: DataFrame, selected: Sequence[str]
) -> DataFrame:
    """Fit the same random forest on all features and on the selected ones, and report test F1 and fit time."""
    feature_sets = {"all": feature_columns(split), "selected": selected}

    def evaluate_feature_set(task: str, name: str) -> tuple:
        experiment = Experiment.holdout(split, task, feature_sets[name])
        trial = run_trial(experiment, "random_forest")
        scores = metrics.compute_classification_metrics(trial.log).first()
        sizes = len(feature_sets[name]), experiment.folds[0].train_rows, scores.n_rows
        return task, name, *sizes, round(scores.f1, 5), trial.fit_seconds

    comparison = create_local_df(
        workspace.spark,
        [evaluate_feature_set(task, name) for task in TASKS for name in feature_sets],
        "task string, feature_set string, n_features int, train_rows bigint, test_rows bigint, "
        "f1 double, fit_seconds double",
    )
    workspace.write_report("reports/feature_set_comparison", comparison)
    return comparison
