"""Jobs that compare model types and class imbalance strategies.

Timed fits run sequentially, so each reported duration covers a single model.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.errors import MissingInputError
from flowsift.models.experiment import Experiment, Resampler
from flowsift.models.learners import LEARNERS, Learner, fit_and_predict, run_trial
from flowsift.operators import curves, metrics, resampling
from flowsift.operators.metrics import FOLD_STATISTICS, METRICS, MODEL_KEYS
from flowsift.plans import outputs
from flowsift.schema import BINARY, TASKS, train_side
from flowsift.session import (
    create_local_df,
    map_concurrently,
    materialize,
    materialize_locally,
    union_all,
)
from flowsift.sources.workspace import Workspace

TREE_LEARNERS = {
    model: LEARNERS[model]
    for model in ("boosted_trees", "random_forest", "decision_tree")
}
VALIDATION_FOLDS = 5
IMBALANCE_FOLDS = 3
IMBALANCE_FOREST_PARAMS = {"n_estimators": 60, "max_depth": 20}
BASELINE = "baseline"


def split_reports_by_task(
    report_name: str, results_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        f"{report_name}_{task}": results_df.where(F.col("task") == task)
        for task in TASKS
    }


def build_cv_experiments(
    split_df: DataFrame, features: Sequence[str], folds: int
) -> list[Experiment]:
    """Build one cross-validation experiment per task from the training set, so all models use the same folds."""
    train_df = train_side(split_df)
    return map_concurrently(
        split_df.sparkSession,
        lambda task: Experiment.cross_validation(train_df, task, features, folds),
        TASKS,
    )


def _run_trials(
    workspace: Workspace,
    experiments: Sequence[Experiment],
    learners: Mapping[str, Learner],
    log_table_name: str,
) -> tuple[DataFrame, DataFrame]:
    """Fit every model on every experiment; return the persisted prediction log and the training sizes and timings."""
    trial_configs = [
        (experiment, model) for model in learners for experiment in experiments
    ]
    trials = [run_trial(*config, learners) for config in trial_configs]
    run_stats_df = create_local_df(
        workspace.spark,
        [
            (
                experiment.task,
                model,
                experiment.train_rows,
                trial.fit_seconds,
                trial.predict_seconds,
            )
            for (experiment, model), trial in zip(trial_configs, trials, strict=True)
        ],
        "task string, model string, train_rows bigint, fit_seconds double, predict_seconds double",
    )
    return (
        workspace.write_table(log_table_name, union_all(trial.log for trial in trials)),
        run_stats_df,
    )


def compare_models(
    workspace: Workspace,
    split_df: DataFrame,
    features: Sequence[str],
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Fit each classifier for both tasks on the training set, and rank them by F1 on the test set."""
    experiments = map_concurrently(
        workspace.spark,
        lambda task: Experiment.holdout(split_df, task, features),
        TASKS,
    )
    predictions_df, run_stats_df = _run_trials(
        workspace, experiments, learners, outputs.HELD_OUT_PREDICTIONS
    )
    rank = F.row_number().over(
        Window.partitionBy("task").orderBy(F.desc("f1"), "model")
    )
    ranked_df = (
        curves.scorecard(predictions_df)
        .join(run_stats_df, list(MODEL_KEYS))
        .withColumn("place", rank)
    )
    columns = [
        *MODEL_KEYS,
        "train_rows",
        "test_rows",
        *METRICS,
        "roc_auc",
        "pr_auc",
        "place",
    ]
    results_df = materialize_locally(
        ranked_df.select(*columns, "fit_seconds", "predict_seconds").orderBy(
            "task", "place"
        ),
        "models",
    )
    workspace.write_reports(
        {
            "model_comparison": results_df,
            **split_reports_by_task("model_comparison", results_df),
        }
    )
    return results_df


def report_accuracy_gaps(workspace: Workspace, predictions_df: DataFrame) -> DataFrame:
    """Report where high accuracy masks poor detection performance."""
    gaps_df = materialize_locally(
        metrics.compute_accuracy_gaps(
            metrics.compute_classification_metrics(predictions_df)
        ),
        "models",
    )
    if gaps_df.isEmpty():
        raise MissingInputError(
            "There are no predictions to compare; compare or cross-validate the models first"
        )
    workspace.write_report("reports/accuracy_gaps", gaps_df)
    return gaps_df


def cross_validate(
    workspace: Workspace,
    split_df: DataFrame,
    features: Sequence[str],
    learners: Mapping[str, Learner] = TREE_LEARNERS,
    folds: int = VALIDATION_FOLDS,
) -> DataFrame:
    """Cross-validate models on the training set, and report whether the best model's lead exceeds fold variation."""
    experiments = build_cv_experiments(split_df, features, folds)
    predictions_df, run_stats_df = _run_trials(
        workspace, experiments, learners, outputs.OUT_OF_FOLD_PREDICTIONS
    )
    ranked_df = metrics.with_rank_and_lead(
        metrics.summarize_folds(predictions_df)
    ).join(run_stats_df, list(MODEL_KEYS))
    columns = [
        *MODEL_KEYS,
        "train_rows",
        *FOLD_STATISTICS,
        "f1_folds",
        "place",
        "lead_is_real",
    ]
    results_df = materialize_locally(
        ranked_df.select(*columns, "fit_seconds", "predict_seconds").orderBy(
            "task", "place"
        ),
        "models",
    )
    stability_df = metrics.compute_class_stability(predictions_df, folds).orderBy(
        "model", F.desc("n_rows")
    )
    workspace.write_reports(
        {
            **split_reports_by_task("cross_validation", results_df),
            "class_stability": stability_df,
        }
    )
    return results_df


def get_imbalance_strategies(task: str, width: int) -> Mapping[str, Resampler | None]:
    """Return the resamplers to evaluate. SMOTE is binary only, as the rarest families have too few flows for it."""
    strategies = {
        BASELINE: None,
        "class_weights": resampling.with_class_weights,
        "undersample_to_minority": resampling.undersample_to_minority,
        "undersample_majority": resampling.undersample_majority,
    }
    smote = partial(resampling.oversample_minority, width=width)
    return {"smote": smote, **strategies} if task == BINARY else strategies


def compare_imbalance_strategies(
    workspace: Workspace,
    split_df: DataFrame,
    features: Sequence[str],
    folds: int = IMBALANCE_FOLDS,
) -> DataFrame:
    """Cross-validate a random forest with each imbalance strategy, and report the F1 gain over no rebalancing."""
    spark = workspace.spark
    keys = ["task", "strategy"]

    def evaluate_strategy(
        config: tuple[Experiment, str, Resampler | None],
    ) -> tuple[DataFrame, tuple]:
        experiment, strategy, resampler = config
        start_time = time.perf_counter()
        experiment = experiment.resampled(resampler) if resampler else experiment
        predictions_df = fit_and_predict(
            experiment, "random_forest", IMBALANCE_FOREST_PARAMS
        ).withColumn("strategy", F.lit(strategy))
        predictions_df = materialize(
            predictions_df.select(*keys, "fold", "actual", "predicted")
        )
        fitted_rows = [fold.train_rows for fold in experiment.folds]
        return predictions_df, (
            experiment.task,
            strategy,
            fitted_rows,
            round(time.perf_counter() - start_time, 2),
        )

    trial_configs = [
        (experiment, *strategy)
        for experiment in build_cv_experiments(split_df, features, folds)
        for strategy in get_imbalance_strategies(experiment.task, len(features)).items()
    ]
    prediction_dfs, run_stats = zip(*map(evaluate_strategy, trial_configs), strict=True)
    run_stats = create_local_df(
        spark,
        run_stats,
        "task string, strategy string, fitted_rows array<bigint>, seconds double",
    )
    baseline_f1 = F.max(F.when(F.col("strategy") == BASELINE, F.col("f1_mean"))).over(
        Window.partitionBy("task")
    )
    summary_df = metrics.summarize_folds(union_all(prediction_dfs), keys).join(
        run_stats, keys
    )
    gain = (F.col("f1_mean") - baseline_f1).alias("gain")
    columns = [
        *keys,
        F.col("n_rows").alias("validated_rows"),
        "fitted_rows",
        *FOLD_STATISTICS,
        gain,
        "seconds",
    ]
    results_df = materialize_locally(
        summary_df.select(*columns).orderBy("task", F.desc("f1_mean"), "strategy"),
        "strategies",
    )

    best_by_task = {
        row.task: {"strategy": row.strategy, "gain": row.gain}
        for row in reversed(results_df.collect())
    }
    workspace.write_reports(split_reports_by_task("imbalance", results_df))
    workspace.write_document("reports/imbalance_winners", best_by_task)
    return results_df
