"""Inference, drift monitoring and explanation jobs for the saved models. None of them retrains a model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.models.bundle import ModelBundle
from flowsift.operators import drift, explanation, importance, scoring
from flowsift.plans import outputs
from flowsift.schema import BINARY, MULTI, held_out_side, train_side
from flowsift.session import run_concurrently, materialize_locally, spread, union_all
from flowsift.sources.captures import CaptureParser, read_capture_lines
from flowsift.sources.workspace import Workspace

REJECTED = "REJECTED"


def triage(
    workspace: Workspace, live_flows: DataFrame, models: scoring.Models
) -> DataFrame:
    """Write one verdict per flow, with its confidence, most probable attack types and reasons."""
    return workspace.write_table(
        outputs.VERDICTS,
        explanation.triage(scoring.deduplicate_live_flows(live_flows), models),
    )


def store_full_verdicts(
    workspace: Workspace,
    live_flows: DataFrame,
    split_df: DataFrame,
    models: scoring.Models,
) -> DataFrame:
    """Write each flow's full prediction and explanation, after imputing missing features with test set medians."""
    defaults = scoring.compute_default_values(
        held_out_side(split_df), scoring.Cascade(models).features
    )
    imputed_df = scoring.impute_missing_features(
        scoring.deduplicate_live_flows(live_flows), defaults
    )
    verdicts_df = explanation.with_full_verdict(imputed_df, models).select(
        "flow_id",
        "defaulted",
        "verdict",
        "confidence",
        "attack_types",
        "type_probabilities",
        "reasons",
        "reason_values",
        "contributions",
    )
    return workspace.write_table(outputs.FULL_VERDICTS, verdicts_df)


def report_drift(
    workspace: Workspace,
    live_flows: DataFrame,
    split_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Write the daily per-feature drift of live flows relative to the training set."""
    return workspace.write_table(
        outputs.FEATURE_DRIFT,
        drift.compute_daily_drift(live_flows, train_side(split_df), features),
    )


def score_captures(
    workspace: Workspace, capture_folder: str, detector: ModelBundle
) -> DataFrame:
    """Write a verdict for every line of the capture files in a folder, regardless of their column order.

    Overlong lines are rejected, as are all lines of a file that is missing a model feature.
    """
    parser = CaptureParser(
        read_capture_lines(workspace.spark, capture_folder), detector.features
    )
    is_rejected = F.expr("overlong OR incomplete_header")
    verdicts_df = scoring.with_verdict(parser.parsed(), detector).select(
        "source_file",
        "line_no",
        F.when(~is_rejected, F.col("attack_probability")).alias("attack_probability"),
        F.when(is_rejected, REJECTED).otherwise(F.col("verdict")).alias("verdict"),
    )
    written_df, _ = run_concurrently(
        workspace.spark,
        partial(workspace.write_table, outputs.CAPTURE_VERDICTS, verdicts_df),
        partial(
            workspace.write_report,
            "reports/refused_files",
            parser.incomplete_files(),
            single_file=False,
        ),
    )
    return written_df


def explain_models(
    workspace: Workspace, split_df: DataFrame, models: scoring.Models
) -> DataFrame:
    """Compare gain and permutation importance on the test set, and write the detector's Shapley reports."""
    test_df = held_out_side(split_df)
    detector = models[BINARY]
    family_classifier = models[MULTI]

    def report_importance(model: ModelBundle) -> DataFrame:
        comparison_df = importance.compare_importance_ranks(test_df, model).orderBy(
            "permutation_rank", "feature"
        )
        workspace.write_report(
            f"reports/feature_importance_{model.task}",
            comparison_df := materialize_locally(comparison_df, "features"),
        )
        return comparison_df

    shapley_reports = {
        "shapley_summary": explanation.summarize_contributions(
            spread(test_df), detector
        ),
        "top_alert": explanation.top_alert(test_df, detector),
    }
    *comparison_dfs, _ = run_concurrently(
        workspace.spark,
        partial(report_importance, detector),
        partial(report_importance, family_classifier),
        partial(workspace.write_reports, shapley_reports),
    )
    return union_all(comparison_dfs)
