"""Queries that evaluate multiple models at once from an out-of-fold prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import curves, metrics
from flowsift.plans import comparison
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace


def _read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per task and model, pooled across folds."""
    return metrics.compute_classification_metrics(_read_predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the confusion matrix for each task and model."""
    return metrics.build_confusion_matrix(_read_predictions(spark, folder))


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report precision, recall and F1 per class to expose poor performance on rare families."""
    return metrics.build_per_class_report(_read_predictions(spark, folder))


def accuracy_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the gap between accuracy and F1, flagging models whose accuracy masks poor detection."""
    return comparison.report_accuracy_gaps(
        Workspace.scratch(spark), _read_predictions(spark, folder)
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC curve (true vs. false positive rate) for each binary classifier."""
    return curves.roc_curve(curves.detector_points(_read_predictions(spark, folder)))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact precision and recall at every threshold for each binary classifier."""
    return curves.precision_recall_curve(
        curves.detector_points(_read_predictions(spark, folder))
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per class and its macro average per model."""
    return curves.class_areas(_read_predictions(spark, folder)).selectExpr(
        "task",
        "model",
        "class_name",
        "positives",
        "negatives",
        "roc_auc AS auc",
        "macro_roc_auc AS macro_auc",
    )


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact average precision (stepwise PR AUC) per class and its macro average per model."""
    return curves.class_areas(_read_predictions(spark, folder)).selectExpr(
        "task",
        "model",
        "class_name",
        "positives",
        "pr_auc AS average_precision",
        "macro_pr_auc AS macro_average_precision",
    )


def approx_ranking_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ROC AUC and PR AUC for each binary classifier without sorting the predictions."""
    return curves.approximate_areas(_read_predictions(spark, folder))


def fold_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's metric means and standard deviations across folds, and its worst fold."""
    return metrics.summarize_folds(_read_predictions(spark, folder)).drop(
        "n_rows", "f1_folds"
    )


def class_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each family's F1 range across folds to find the classes that make the overall score unstable."""
    return metrics.compute_class_stability(_read_predictions(spark, folder))


def lead_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Check, per task, whether the best model's F1 lead over the runner-up exceeds the variation across folds."""
    return metrics.assess_best_model_lead(_read_predictions(spark, folder))
