import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsift.errors import MissingInputError
from flowsift.models.experiment import Experiment
from flowsift.operators import selection as rankings
from flowsift.plans import comparison, outputs, selection
from flowsift.session import create_local_df
from tests.building import make_learnable_flows, study, to_pandas, collect_sorted_tuples

FEATURES = ["x0", "x1", "x2", "x3"]
TRAIN_ROWS, TEST_ROWS = 1200, 300


@pytest.fixture(scope="module")
def split(spark):
    return study(spark, *make_learnable_flows())


def test_recursive_elimination_drops_least_important_first_and_breaks_ties_by_column_order(
    spark,
):
    values, families = make_learnable_flows()
    padded_df = study(
        spark, np.column_stack([np.ones((len(values), 3)), values[:, :2]]), families
    )
    experiment = Experiment.holdout(padded_df, "binary", [*FEATURES, "x4"])
    ranking = to_pandas(
        rankings.recursive_elimination(experiment, keep=1, step=2)
    ).sort_values("feature")
    assert list(ranking["elimination_round"]) == [3, 3, 2, 1, 2]
    assert (
        list(ranking["importance"][:4]) == [0, 0, 0, 1]
        and 0 < ranking["importance"].iloc[4] < 0.5
    )


def test_consensus_ranks_all_features_before_excluding_redundant_ones(spark):
    rows = [
        ("d", 0.5, 0.1, 1, False),
        ("c", 0.1, 0.3, 1, False),
        ("b", 0.9, 0.6, 1, True),
        ("a", 0.0, 0.0, 2, False),
    ]
    schema = "feature string, mutual_info double, forest_importance double, elimination_round int, redundant boolean"
    ranked_df = rankings.select_by_consensus_rank(
        create_local_df(spark, rows, schema), ["d", "c", "b", "a"], keep=2
    )
    assert collect_sorted_tuples(
        ranked_df.select("feature", "elimination_rank", "mean_rank", "selected_place")
    ) == [
        ("a", 4, 4.0, None),
        ("b", 1, 1.0, None),
        ("c", 1, 2.0, 2),
        ("d", 1, 2.0, 1),
    ]


def test_select_features_excludes_collinear_feature_and_saves_selection(
    workspace, split
):
    selection.select_features(workspace, split.selectExpr("*", "-2 * x0 AS copy"))
    selected = workspace.read_document(outputs.SELECTED_FEATURES)
    assert set(selected[:2]) == {"x0", "x1"} and "copy" not in selected
    assert collect_sorted_tuples(
        workspace.read_report("reports/redundant_features")
    ) == [("copy", "x0", 1.0)]
    metrics = to_pandas(workspace.read_report("reports/feature_set_comparison"))
    assert list(metrics["n_features"]) == [5, 4, 5, 4] and (metrics["f1"] > 0.9).all()


def test_compare_models_ranks_six_models_on_same_split(workspace, split):
    metrics = to_pandas(comparison.compare_models(workspace, split, FEATURES))
    assert set(metrics["train_rows"]) == {TRAIN_ROWS} and set(metrics["test_rows"]) == {
        TEST_ROWS
    }
    assert (
        list(metrics["place"]) == [1, 2, 3, 4, 5, 6] * 2 and (metrics["f1"] > 0.7).all()
    )
    assert all(
        rows["f1"].is_monotonic_decreasing for _, rows in metrics.groupby("task")
    )
    assert metrics["roc_auc"].isna().equals(metrics["model"] == "rbf_svm")
    assert (
        workspace.read_report("reports/model_comparison_multi")
        .where("fit_seconds >= 0")
        .count()
        == 6
    )

    predictions_df = workspace.read_table(outputs.HELD_OUT_PREDICTIONS)
    assert (
        comparison.report_accuracy_gaps(workspace, predictions_df)
        .where("largest")
        .count()
        == 1
    )
    with pytest.raises(MissingInputError):
        comparison.report_accuracy_gaps(workspace, predictions_df.limit(0))


def test_cross_validation_predicts_each_train_flow_once_with_singleton_class(
    workspace, split
):
    singleton_class_df = split.withColumn(
        "label_grouped", F.expr("if(flow_id = -93, 'Heartbleed', label_grouped)")
    )
    metrics = to_pandas(
        comparison.cross_validate(workspace, singleton_class_df, FEATURES)
    )
    predictions = to_pandas(workspace.read_table(outputs.OUT_OF_FOLD_PREDICTIONS))
    assert (
        set(predictions.groupby(["task", "model"])["flow_id"].nunique()) == {TRAIN_ROWS}
        and len(predictions) == 6 * TRAIN_ROWS
    )
    assert set(predictions.groupby(["task", "flow_id"])["fold"].nunique()) == {1}
    fold_scores = np.stack(metrics["f1_folds"])
    np.testing.assert_allclose(metrics["f1_mean"], fold_scores.mean(axis=1), atol=1e-5)
    np.testing.assert_allclose(metrics["f1_std"], fold_scores.std(axis=1), atol=1e-5)
    assert fold_scores.shape == (6, 5) and metrics["lead_is_real"].notna().equals(
        metrics["place"] == 1
    )


def test_cross_validation_propagates_fold_failure(workspace, split):
    def failing_learner(experiment, candidates):
        raise ArithmeticError("made-up failure")

    with pytest.raises(ArithmeticError):
        comparison.cross_validate(
            workspace, split, FEATURES, {"broken": failing_learner}
        )
    assert not workspace.has("reports/cross_validation_binary")


def test_resampling_changes_training_rows_but_not_validation_rows(workspace, split):
    metrics = to_pandas(
        comparison.compare_imbalance_strategies(workspace, split, FEATURES)
    )
    assert len(metrics) == 9 and set(metrics["validated_rows"]) == {TRAIN_ROWS}

    binary_metrics = metrics.query("task == 'binary'").set_index("strategy")
    num_attacks = split.where("side = 'train' AND label_binary = 1").count()
    assert (binary_metrics["fitted_rows"].map(sum) / 2).to_dict() == {
        "baseline": TRAIN_ROWS,
        "class_weights": TRAIN_ROWS,
        "undersample_to_minority": 2 * num_attacks,
        "undersample_majority": 4 * num_attacks,
        "smote": 2 * (TRAIN_ROWS - num_attacks),
    }
    np.testing.assert_allclose(
        binary_metrics["gain"],
        binary_metrics["f1_mean"] - binary_metrics.at["baseline", "f1_mean"],
    )
    assert (
        workspace.read_document("reports/imbalance_winners")["binary"]["gain"]
        == binary_metrics["gain"].max()
    )
