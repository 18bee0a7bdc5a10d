"""Queries that score and explain flows with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import cleaning, curves, explanation, scoring
from flowsift.plans import detection
from flowsift.queries.preparation import read_flows_and_label_groups
from flowsift.schema import BINARY, MULTI, TASKS, held_out_side
from flowsift.session import materialize, spread, union_all
from flowsift.sources.bundles import read_model_features, read_models
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace


def _read_test_flows(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_side(read_table(spark, folder, "study_flows"))


def _read_live_flows(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.deduplicate_live_flows(read_table(spark, folder, "live_flows"))


def score_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Score every raw flow with the binary detector, without cleaning it first."""
    scored_df = scoring.with_verdict(
        read_table(spark, folder, "flows"), read_models(spark, folder)[BINARY]
    )
    return scored_df.select("flow_id", "attack_probability", "verdict", "confidence")


def rank_attack_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most probable families for each live flow classified as an attack."""
    return scoring.ranked_attack_types(
        read_table(spark, folder, "live_flows"), read_models(spark, folder)
    )


def score_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Score live flows, imputing missing features with test set medians, and flag verdicts changed by imputation."""
    detector = read_models(spark, folder)[BINARY]
    defaults = scoring.compute_default_values(
        _read_test_flows(spark, folder), detector.features
    )
    scored_df = scoring.with_imputed_verdict(
        read_table(spark, folder, "live_flows"), detector, defaults
    )
    return scored_df.select(
        "flow_id", "n_defaults", "attack_probability", "verdict", "verdict_changed"
    ).distinct()


def triage_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the triage job and return each live flow's verdict, confidence, likely attack types and reason codes."""
    live_flows = read_table(spark, folder, "live_flows")
    return detection.triage(
        Workspace.scratch(spark), live_flows, read_models(spark, folder)
    )


def full_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live flow's verdict after imputation, with family probabilities and signed feature contributions."""
    live_flows, study_flows = (
        read_table(spark, folder, name) for name in ("live_flows", "study_flows")
    )
    return detection.store_full_verdicts(
        Workspace.scratch(spark), live_flows, study_flows, read_models(spark, folder)
    )


def live_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily drift of each model feature between live traffic and the training data."""
    live_flows, study_flows = (
        read_table(spark, folder, name) for name in ("live_flows", "study_flows")
    )
    return detection.report_drift(
        Workspace.scratch(spark),
        live_flows,
        study_flows,
        read_model_features(spark, folder),
    )


def class_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three test flows of each family with the detector's predictions."""
    return scoring.select_class_examples(
        _read_test_flows(spark, folder), read_models(spark, folder)[BINARY]
    )


def saved_model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate both saved models on the test set without refitting."""
    test_df = _read_test_flows(spark, folder)
    models = read_models(spark, folder)
    predictions = materialize(
        union_all(scoring.build_prediction_log(test_df, models[task]) for task in TASKS)
    )
    return curves.scorecard(predictions, ["task"])


def detection_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize detection by label on the cleaned captures, showing which attack variants the saved models miss."""
    flows, label_groups = read_flows_and_label_groups(spark, folder)
    return scoring.summarize_detection_by_label(
        cleaning.clean(flows, label_groups), read_models(spark, folder)
    )


def explain_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run the explanation job and return gain and permutation importance for both models."""
    study_flows = read_table(spark, folder, "study_flows")
    return detection.explain_models(
        Workspace.scratch(spark), study_flows, read_models(spark, folder)
    )


def shapley_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the detector's margin for each test flow into exact per-feature Shapley values."""
    return explanation.compute_feature_contributions(
        spread(_read_test_flows(spark, folder)), read_models(spark, folder)[BINARY]
    )


def shapley_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detector's top 15 features by Shapley contribution, with the direction of their effect."""
    return explanation.summarize_contributions(
        spread(_read_test_flows(spark, folder)), read_models(spark, folder)[BINARY]
    )


def explain_top_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top six feature contributions for the test set attack detected with the highest confidence."""
    return explanation.top_alert(
        _read_test_flows(spark, folder), read_models(spark, folder)[BINARY]
    )


def reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top nine reason codes for each live flow's verdict."""
    return explanation.build_reason_codes(
        _read_live_flows(spark, folder), read_models(spark, folder)[BINARY]
    )


def multiclass_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the multiclass model's per-feature attribution for each test flow."""
    return explanation.compute_family_attribution(
        spread(_read_test_flows(spark, folder)), read_models(spark, folder)[MULTI]
    )


def decisive_features_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features that contribute most toward and against an attack verdict for each family."""
    return explanation.rank_features_by_group(
        spread(_read_test_flows(spark, folder)), read_models(spark, folder)[BINARY]
    )
