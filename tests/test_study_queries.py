"""Test the training queries with their full configuration on the stored study dataset."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowsift.queries import training
from tests.building import to_pandas


@pytest.fixture(scope="module")
def study(spark, tables):
    return spark.read.parquet(f"{tables}/study_flows.parquet")


@pytest.fixture(scope="module")
def sides(study):
    return dict(study.groupBy("side").count().collect())


@pytest.fixture(scope="module")
def running(request, spark, tables, small_tables):
    """Yield futures for the selected tests' queries, run concurrently because each is a long chain of small Spark jobs."""
    marks = [
        mark
        for item in request.session.items
        for mark in item.iter_markers("study_query")
    ]
    path_overrides = {training.tune_models: small_tables}
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(query, spark, path_overrides.get(query, tables))
            for mark in marks
            for query in mark.args
        }


@pytest.fixture
def results(request, running):
    return [
        running[query].result()
        for query in request.node.get_closest_marker("study_query").args
    ]


for_query = pytest.mark.study_query.with_args


def index_by_key(df, *key_columns):
    pdf = to_pandas(df).set_index(list(key_columns)).sort_index()
    assert pdf.index.is_unique and not any(column.endswith("seconds") for column in pdf)
    return pdf


@for_query(training.select_features)
def test_selects_25_non_redundant_features(results):
    ranking = index_by_key(results[0], "feature")
    selected = ranking.dropna(subset="selected_place")
    assert len(ranking) == 70 and sorted(selected["selected_place"]) == list(
        range(1, 26)
    )
    assert not selected["redundant"].any() and ranking[
        "forest_importance"
    ].sum() == pytest.approx(1)


@for_query(training.tune_models)
def test_hyperparameter_search_scores_default_and_15_candidates(results):
    metrics = index_by_key(results[0], "task", "model", "candidate")
    assert len(metrics) == 4 * 16 and list(
        metrics.groupby(["task", "model"])["best"].sum()
    ) == [1, 1, 1, 1]
    assert (
        json.loads(metrics.at[("multi", "boosted_trees", 0), "params"])["n_estimators"]
        == 200
    )
    assert metrics.query("best").loc["binary", "f1_mean"].min() >= 0.7


@for_query(training.compare_feature_sets)
def test_both_feature_sets_are_fitted_on_all_train_flows(results, sides):
    metrics = index_by_key(results[0], "task", "feature_set")
    assert (
        list(metrics["n_features"]) == [70, 25, 70, 25]
        and metrics.loc["binary", "f1"].min() >= 0.7
    )
    assert (set(metrics["train_rows"]), set(metrics["test_rows"])) == (
        {sides["train"]},
        {sides["test"]},
    )


@for_query(training.compare_models)
def test_six_models_are_ranked_per_task(results, sides):
    metrics = index_by_key(results[0], "task", "model")
    assert sorted(metrics["place"]) == sorted(2 * [1, 2, 3, 4, 5, 6])
    assert (set(metrics["train_rows"]), set(metrics["test_rows"])) == (
        {sides["train"]},
        {sides["test"]},
    )
    assert (
        metrics.loc["binary"].loc[["boosted_trees", "random_forest"], "f1"].min() >= 0.7
    )


@for_query(training.cross_validate_models)
def test_three_tree_models_are_cross_validated_on_five_folds(results, sides):
    metrics = index_by_key(results[0], "task", "model")
    assert np.stack(metrics["f1_folds"]).shape == (6, 5) and set(
        metrics["train_rows"]
    ) == {sides["train"]}
    assert metrics.loc["binary", "f1_mean"].min() >= 0.65


@for_query(training.compare_imbalance_strategies)
def test_every_imbalance_strategy_is_validated_on_all_train_flows(results, sides):
    metrics = index_by_key(results[0], "task", "strategy")
    assert len(metrics) == 9 and set(metrics["validated_rows"]) == {sides["train"]}
    assert metrics.loc["binary", "f1_mean"].min() >= 0.65


@for_query(training.evaluate_holdout, training.save_model_bundles)
def test_final_models_are_evaluated_on_all_test_flows(results, sides):
    metrics = index_by_key(results[0], "task", "settings")
    assert (set(metrics["train_rows"]), set(metrics["test_rows"])) == (
        {sides["train"]},
        {sides["test"]},
    )
    assert metrics.loc["binary", "f1"].min() >= 0.7

    bundle_metrics = index_by_key(results[1], "task")
    assert list(bundle_metrics["reload_mismatches"]) == [0, 0]
    np.testing.assert_allclose(
        bundle_metrics["f1"], metrics.xs("default", level="settings")["f1"]
    )


@for_query(training.confirm_study)
def test_study_results_hold_on_new_split(results, sides):
    (row,), total = results[0].collect(), sum(sides.values())
    assert (row.train_rows, row.test_rows) == (total * 4 // 5, -(-total // 5))
    assert (
        len(set(row.features)) == 25
        and len(row.fold_f1) == 5
        and min(row.cv_f1, row.test_f1) >= 0.7
    )
    assert (row.cv_std, row.gap) == pytest.approx(
        (np.std(row.fold_f1), row.test_f1 - np.mean(row.fold_f1))
    )


@for_query(training.detect_unseen_families)
def test_leave_one_family_out_covers_every_attack_family(results, study, sides):
    metrics = index_by_key(results[0], "label_grouped")
    sizes = index_by_key(
        study.groupBy("label_grouped").pivot("side").agg(F.count("flow_id")).fillna(0),
        "label_grouped",
    )
    attack_sizes = sizes.drop("BENIGN")
    assert (
        metrics["train_rows"].to_dict()
        == (sides["train"] - attack_sizes["train"]).to_dict()
    )
    assert metrics["unseen_rows"].to_dict() == attack_sizes.sum(axis=1).to_dict()
    assert (
        metrics["known_rows"].to_dict()
        == (attack_sizes["test"].sum() - attack_sizes["test"]).to_dict()
    )
    assert (
        set(metrics["benign_rows"]) == {sizes.at["BENIGN", "test"]}
        and metrics["known_f1"].min() >= 0.65
    )
