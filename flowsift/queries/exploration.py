"""Exploratory analysis queries on the cleaned study table and its train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import correlation, distributions, sampling
from flowsift.plans import preparation
from flowsift.schema import feature_columns, train_side
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace


def explore_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration job and return the features ranked by absolute correlation with the attack label."""
    return preparation.explore(
        Workspace.scratch(spark), read_table(spark, folder, "study_flows")
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signed correlations among the features most correlated with the attack label, to reveal redundancy."""
    study_df = read_table(spark, folder, "study_flows")
    corr_matrix = correlation.compute_correlation_matrix(
        study_df, [*feature_columns(study_df), "label_binary"]
    )
    top_features = correlation.rank_by_target_correlation(
        corr_matrix, "label_binary"
    ).index[: preparation.NUM_MATRIX_FEATURES]
    return correlation.to_correlation_pairs(spark, corr_matrix, top_features)


def class_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log-scale density histograms of six features to show where benign and attack traffic separate."""
    return distributions.class_histograms(
        read_table(spark, folder, "study_flows"), preparation.HISTOGRAM_FEATURES
    )


def class_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median of every feature for benign flows, attacks and each family."""
    study_df = read_table(spark, folder, "study_flows")
    return distributions.compute_class_medians(study_df, feature_columns(study_df))


def redundant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Find features that are highly correlated with an earlier feature in the training set."""
    study_df = read_table(spark, folder, "study_flows")
    return correlation.redundant_features(
        train_side(study_df), feature_columns(study_df)
    )


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find feature vectors in both the train and test sets, and classify each as leakage or a label conflict."""
    return preparation.audit_leakage(
        Workspace.scratch(spark), read_table(spark, folder, "study_flows")
    )


def leakage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count leaked and label-conflicting feature vectors across the split; neither raises an error."""
    return sampling.summarize_leakage(
        sampling.find_shared_vectors(read_table(spark, folder, "study_flows"))
    )


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each family's share of the train and test sets to check stratification."""
    return sampling.summarize_split_balance(read_table(spark, folder, "study_flows"))
