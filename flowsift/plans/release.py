"""Jobs that fit the final boosted tree models, evaluate them once on the test set and publish them."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.errors import FlowsiftError
from flowsift.functions.cells import quoted
from flowsift.models.binning import compute_bin_edges
from flowsift.models.boosting import fit_boosted_trees
from flowsift.models.bundle import ModelBundle
from flowsift.models.experiment import Experiment, Hyperparams
from flowsift.operators import curves, metrics, scoring
from flowsift.plans import outputs
from flowsift.plans.comparison import split_reports_by_task
from flowsift.schema import MULTI, TASKS, held_out_side
from flowsift.session import (
    collect_small,
    create_local_df,
    map_concurrently,
    materialize,
    materialize_locally,
    union_all,
)
from flowsift.sources.bundles import load_bundle, save_bundle
from flowsift.sources.workspace import Workspace

DEFAULT, TUNED = "default", "tuned"
RELEASE_MODEL = "boosted_trees"
SCORES = (*metrics.METRICS, "roc_auc", "pr_auc")

_MAIN_PARAMS = ("n_estimators", "max_depth", "learning_rate")
_MAIN_PARAMS_SCHEMA = "n_estimators int, max_depth int, learning_rate double"

# Hyperparameters keyed by task, then by model.
TunedHyperparams = Mapping[str, Mapping[str, Hyperparams]]


class ReleaseCandidate(NamedTuple):
    """A model fitted on the full training set; ``settings`` names its hyperparameter set (DEFAULT or TUNED)."""

    model: ModelBundle
    settings: str = DEFAULT
    fit_seconds: float | None = None


def load_tuned_hyperparams(model_settings: DataFrame) -> TunedHyperparams:
    """Load the latest hyperparameters per task and model from a table of settings_id, task, model and JSON params."""
    tuned_params: dict[str, dict[str, Hyperparams]] = {}
    for row in sorted(
        collect_small(model_settings, "settings"), key=lambda row: row.settings_id
    ):
        tuned_params.setdefault(row.task, {})[row.model] = json.loads(row.params)
    return tuned_params


def load_tuned_settings(workspace: Workspace) -> TunedHyperparams:
    """Return the best hyperparameters from the workspace's latest search, or an empty mapping if none has run."""
    return (
        workspace.read_document(outputs.BEST_SETTINGS)
        if workspace.has(outputs.BEST_SETTINGS)
        else {}
    )


def fit_final_models(
    split: DataFrame,
    features: Sequence[str],
    tuned_params: TunedHyperparams | None = None,
) -> list[ReleaseCandidate]:
    """Fit boosted trees for each task with default hyperparameters and, where available, with tuned ones.

    Bin edges are computed once and shared; this setup time is included in every model's fit time.
    """
    configs = [(task, DEFAULT, {}) for task in TASKS]
    configs += [
        (task, TUNED, by_model[RELEASE_MODEL])
        for task, by_model in (tuned_params or {}).items()
        if RELEASE_MODEL in by_model
    ]
    spark = split.sparkSession
    tasks = dict.fromkeys(task for task, _, _ in configs)
    setup_start = time.perf_counter()
    experiments = dict(
        map_concurrently(
            spark, lambda task: (task, Experiment.holdout(split, task, features)), tasks
        )
    )
    bin_edges = compute_bin_edges(experiments[MULTI])
    setup_seconds = time.perf_counter() - setup_start

    def fit_candidate(config: tuple[str, str, Hyperparams]) -> ReleaseCandidate:
        task, settings_name, hyperparams = config
        fit_start = time.perf_counter()
        ((model,),) = fit_boosted_trees(
            experiments[task], [hyperparams], edges=bin_edges
        )
        return ReleaseCandidate(
            model,
            settings_name,
            round(setup_seconds + time.perf_counter() - fit_start, 2),
        )

    return map_concurrently(spark, fit_candidate, configs)


def evaluate_final_models(
    workspace: Workspace, split: DataFrame, candidates: Sequence[ReleaseCandidate]
) -> DataFrame:
    """Evaluate candidates on the test set and write the metrics, confusion matrices, curves and per-class report."""
    spark = workspace.spark
    keys = ["task", "settings"]

    def predict(candidate: ReleaseCandidate) -> tuple[DataFrame, tuple]:
        model = candidate.model
        predict_start = time.perf_counter()
        predictions = scoring.build_prediction_log(
            held_out_side(split), model
        ).withColumn("settings", F.lit(candidate.settings))
        predictions = materialize(predictions)
        param_values = [model.params[name] for name in _MAIN_PARAMS]
        timings = candidate.fit_seconds, round(time.perf_counter() - predict_start, 2)
        return predictions, (
            model.task,
            candidate.settings,
            *param_values,
            model.train_rows,
            *timings,
        )

    prediction_dfs, run_metadata = zip(
        *map_concurrently(spark, predict, candidates), strict=True
    )
    all_predictions = union_all(prediction_dfs)
    run_metadata = create_local_df(
        spark,
        run_metadata,
        f"task string, settings string, {_MAIN_PARAMS_SCHEMA}, train_rows bigint, "
        "fit_seconds double, predict_seconds double",
    )
    results = materialize_locally(
        run_metadata.join(curves.scorecard(all_predictions, keys), keys).orderBy(*keys),
        "models",
    )
    curve_points = curves.detector_points(all_predictions, keys)
    threshold_curves = {
        "roc_curve": curves.roc_curve(curve_points, ["settings"]),
        "precision_recall_curve": curves.precision_recall_curve(
            curve_points, ["settings"]
        ),
    }
    class_reports = {
        **split_reports_by_task(
            "confusion_matrix", metrics.build_confusion_matrix(all_predictions, keys)
        ),
        "per_class_report": metrics.build_per_class_report(
            all_predictions.where(F.col("task") == MULTI), keys
        ),
    }
    workspace.write_reports(
        {**threshold_curves, **class_reports}, unbounded=threshold_curves
    )
    workspace.write_report(outputs.EVALUATION, results)
    return results


def publish_models(
    workspace: Workspace, split: DataFrame, models: Sequence[ModelBundle]
) -> DataFrame:
    """Save each model with its default-hyperparameter test metrics, verify that it reloads, and write the manifest.

    The round-trip check compares predictions on the full test set before and after reloading, with
    the column order reversed for the reloaded model. The returned rows describe the reloaded bundles.
    """
    spark = workspace.spark
    test_df = held_out_side(split)
    evaluation_rows = (
        workspace.read_report(outputs.EVALUATION).collect()
        if workspace.has(outputs.EVALUATION)
        else []
    )
    metrics_by_task = {
        row.task: {name: row[name] for name in SCORES}
        for row in evaluation_rows
        if row.settings == DEFAULT
    }

    def save_and_verify(model: ModelBundle) -> tuple[tuple, tuple]:
        folder = save_bundle(
            workspace, replace(model, metrics=metrics_by_task.get(model.task, {}))
        )
        reloaded = load_bundle(spark, folder)
        baseline_df = scoring.with_prediction(test_df, model).withColumnRenamed(
            "predicted", "before"
        )
        reordered_df = baseline_df.select(
            "before", *map(quoted, reversed(test_df.columns))
        )
        predictions = materialize(
            scoring.with_prediction(reordered_df, reloaded).select(
                "task", "actual", "predicted", "before"
            )
        )
        if mismatches := predictions.where("predicted != before").count():
            raise FlowsiftError(
                f"The bundle at {folder} changes {mismatches} predictions when it is reloaded"
            )
        scores = metrics.compute_classification_metrics(predictions, ["task"]).first()
        model_metadata = (
            reloaded.task,
            reloaded.features,
            reloaded.classes,
            *(reloaded.params[name] for name in _MAIN_PARAMS),
        )
        manifest_entry = reloaded.task, {
            "location": folder,
            "metrics": reloaded.metrics,
        }
        return manifest_entry, (
            *model_metadata,
            reloaded.train_rows,
            scores.n_rows,
            mismatches,
            scores.f1,
        )

    manifest_entries, rows = zip(
        *map_concurrently(spark, save_and_verify, models), strict=True
    )
    workspace.write_document(outputs.MANIFEST, dict(manifest_entries))
    return create_local_df(
        spark,
        rows,
        f"task string, features array<string>, classes array<string>, {_MAIN_PARAMS_SCHEMA}, "
        "train_rows bigint, test_rows bigint, reload_mismatches bigint, f1 double",
    )


def evaluate_holdout(
    workspace: Workspace,
    split: DataFrame,
    features: Sequence[str],
    tuned_params: TunedHyperparams | None = None,
) -> DataFrame:
    """Refit with default and tuned hyperparameters, and evaluate each model once on the test set."""
    return evaluate_final_models(
        workspace, split, fit_final_models(split, features, tuned_params)
    )


def save_models(
    workspace: Workspace, split: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit the default models on the training set and publish them."""
    return publish_models(
        workspace,
        split,
        [candidate.model for candidate in fit_final_models(split, features)],
    )
