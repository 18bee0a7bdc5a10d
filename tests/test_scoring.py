"""Test predictions, Shapley values and feature importances of small synthetic models against brute-force results."""

import math
from itertools import permutations, product

import numpy as np
import pytest

from flowsift.errors import MissingFeatureError, MissingInputError
from flowsift.models import shapley
from flowsift.models.boosting import fit_boosted_trees
from flowsift.models.experiment import Experiment
from flowsift.operators import explanation, importance, scoring
from flowsift.plans import detection
from flowsift.sources.bundles import load_models, save_bundle
from tests.building import (
    DETECTOR_FEATURES,
    DETECTOR_TREES,
    INF,
    NAN,
    f1_score,
    make_df,
    study,
    to_pandas,
    collect_sorted_tuples,
)


def make_flows_df(spark, values, **columns):
    features = dict(zip(DETECTOR_FEATURES, np.asarray(values, float).T, strict=True))
    return make_df(spark, flow_id=np.arange(len(values)), **features, **columns)


def cover(node):
    return node[1] if isinstance(node, tuple) else sum(map(cover, node["children"]))


def expected_leaf_value(node, flow, coalition):
    if isinstance(node, tuple):
        return node[0]
    feature, threshold, missing_left, _ = node["split"]
    if feature not in coalition:
        return sum(
            cover(child) * expected_leaf_value(child, flow, coalition)
            for child in node["children"]
        ) / cover(node)
    goes_left = missing_left if math.isnan(flow[feature]) else flow[feature] < threshold
    return expected_leaf_value(node["children"][not goes_left], flow, coalition)


def coalition_value(flow, coalition):
    return -1.0 + sum(
        expected_leaf_value(tree, flow, coalition) for tree in DETECTOR_TREES
    )


def test_contributions_match_brute_force_shapley_values(spark, models):
    values = list(product([-INF, 2, 5, NAN], [0, 1, INF, NAN], [NAN], [-1, 0, NAN]))
    feature_orders = list(permutations(range(4)))
    actual = explanation.compute_feature_contributions(
        make_flows_df(spark, values), models["binary"]
    ).collect()
    assert len(actual) == 4 * len(values)
    for row in actual:
        flow, feature = values[row.flow_id], DETECTOR_FEATURES.index(row.feature)
        coalitions = [order[: order.index(feature)] for order in feature_orders]
        expected = np.mean(
            [
                coalition_value(flow, (*subset, feature))
                - coalition_value(flow, subset)
                for subset in coalitions
            ]
        )
        assert row.contribution == pytest.approx(expected)
        assert (row.base_value, row.margin) == pytest.approx(
            (coalition_value(flow, ()), coalition_value(flow, range(4)))
        )
        assert row.feature != "unused" or row.contribution == 0


def test_base_values_and_contributions_sum_to_margins_for_deep_trees(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(6000, 12))
    noise_df = study(spark, values, rng.choice(["BENIGN", "Bot", "DoS"], len(values)))
    experiment = Experiment.holdout(noise_df, "multi", [f"x{i}" for i in range(12)])
    ((model,),) = fit_boosted_trees(experiment, [{"n_estimators": 2, "max_depth": 11}])
    assert len(model.trees.split_levels()) == 11
    explainer = shapley.ShapleyExplainer(model)
    head_before, contributions, head_after = (
        explainer.contributions(batch) for batch in (values[:3], values, values[:3])
    )
    totals = shapley.compute_base_values(model) + contributions.reshape(-1, 3, 12).sum(
        axis=2
    )
    np.testing.assert_allclose(totals, model.margins(values), atol=1e-10)
    np.testing.assert_allclose(
        [head_before, head_after], [contributions[:3]] * 2, atol=1e-14
    )


def test_triage_flags_attack_at_threshold_and_breaks_ties_by_bundle_order(
    spark, models
):
    flows_df = make_flows_df(
        spark,
        [[3, 2, 0, 1], [9, 0, 0, 1], [0, 0, 0, 0]],
        label_grouped=["BENIGN", "Bot", None],
    )
    borderline, attack, benign = sorted(explanation.triage(flows_df, models).collect())
    assert borderline[1:5] == ("ATTACK", 0.5, False, ["BENIGN", "Bot", "DoS"])
    assert (attack.correct, attack.attack_types) == (True, ["DoS", "Bot", "PortScan"])
    assert attack.reasons == ["a", "b", "c", "unused"]
    assert (benign.verdict, benign.correct, benign.attack_types) == ("BENIGN", None, [])


def test_triage_ignores_column_order_and_treats_null_as_nan(spark, models):
    flows_df = make_flows_df(spark, [[NAN, 2, 0, NAN], [1, NAN, NAN, 1]])
    reordered_df = flows_df.select(*reversed(flows_df.columns)).replace(NAN, None)
    assert collect_sorted_tuples(
        explanation.triage(reordered_df, models)
    ) == collect_sorted_tuples(explanation.triage(flows_df, models))


def test_triage_error_names_missing_feature_or_model(spark, workspace, models):
    flows_df = make_flows_df(spark, [[0, 0, 0, 0]])
    with pytest.raises(MissingFeatureError, match="unused"):
        detection.triage(workspace, flows_df.drop("unused"), models)
    with pytest.raises(MissingInputError, match="no saved binary model"):
        detection.triage(workspace, flows_df, load_models(workspace))


def test_imputation_defaults_are_medians_or_zero_for_empty_input(spark, models):
    flows_df = make_flows_df(spark, [[1, 0, 0, 0], [2, 0, 0, 0], [NAN, 0, 0, INF]])
    assert scoring.compute_default_values(flows_df.limit(0), ["a"]) == {"a": 0.0}
    defaults = scoring.compute_default_values(flows_df, DETECTOR_FEATURES)
    assert defaults == {"a": 1.5, "b": 0, "unused": 0, "c": 0}
    scored_df = scoring.with_imputed_verdict(
        flows_df, models["binary"], defaults
    ).where("flow_id = 2")
    assert collect_sorted_tuples(
        scored_df.select("n_defaults", "verdict", "verdict_changed")
    ) == [(1, "BENIGN", True)]


def test_model_bundle_round_trip(workspace, models):
    save_bundle(workspace, models["multi"])
    original, reloaded = vars(models["multi"]), vars(load_models(workspace)["multi"])
    np.testing.assert_equal(
        *({**fields, "trees": vars(fields["trees"])} for fields in (reloaded, original))
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return flows sorted by class, so that permuting only within partitions would have almost no effect."""
    values = np.random.default_rng(0).uniform(-1, 7, (600, 4))
    values = values[values[:, 0].argsort()]
    is_attack = values[:, 0] > 4.5
    families = np.where(is_attack, "DoS", "BENIGN")
    return make_flows_df(
        spark,
        values,
        label_grouped=families,
        label_binary=is_attack * 1,
        side=["test"] * len(values),
    )


def test_permutation_importance_matches_brute_force_rescoring(labelled, models):
    detector = models["binary"]
    vectors_df = labelled.selectExpr(
        "flow_id", "array(a, b, unused, c) AS vector", "label_binary"
    )
    f1_drops = []
    for _, pairs in to_pandas(
        importance.with_permuted_vectors(vectors_df, 5, 42)
    ).groupby("repeat"):
        original, permuted = np.stack(pairs["vector"]), np.stack(pairs["donor"])
        assert (
            sorted(original[:, 0]) == sorted(permuted[:, 0])
            and abs(np.corrcoef(original[:, 0], permuted[:, 0])[0, 1]) < 0.2
        )
        variants = [
            original,
            *(
                np.where(np.arange(4) == feature, permuted, original)
                for feature in range(4)
            ),
        ]
        predictions = [
            np.array([coalition_value(flow, range(4)) >= 0 for flow in variant])
            for variant in variants
        ]
        scores = np.array(
            [f1_score(pairs["label_binary"], y_pred, 1) for y_pred in predictions]
        )
        f1_drops.append(scores[0] - scores[1:])

    actual = (
        to_pandas(importance.compare_importance_ranks(labelled, detector))
        .set_index("feature")
        .loc[DETECTOR_FEATURES]
    )
    np.testing.assert_allclose(
        actual["permutation"], np.mean(f1_drops, axis=0), atol=1e-12
    )
    np.testing.assert_allclose(
        actual["permutation_std"], np.std(f1_drops, axis=0), atol=1e-12
    )
    np.testing.assert_allclose(actual["gain"], np.array([5, 2, 0, 2]) / 9)
    assert (
        list(actual["gain_rank"]) == [1, 2.5, 4, 2.5]
        and actual.at["unused", "permutation"] == 0
    )


def test_explain_models_writes_reports(workspace, labelled, models):
    assert detection.explain_models(workspace, labelled, models).count() == 8
    for name in (
        "feature_importance_binary",
        "feature_importance_multi",
        "shapley_summary",
        "top_alert",
    ):
        assert workspace.read_report(f"reports/{name}").first().feature == "a"


def test_triage_evaluates_single_python_udf_and_handles_no_attacks(spark, models):
    benign_df = make_df(spark, flow_id=[1], a=[0.0], b=[0.0], unused=[0.0], c=[-1.0])
    triaged_df = explanation.triage(benign_df, models)
    assert (
        triaged_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [(row.verdict, row.attack_types) for row in triaged_df.collect()] == [
        ("BENIGN", [])
    ]
