"""Queries for sampling, splitting, fold assignment and class rebalancing. Counts are exact and sampling is seeded."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.models.experiment import Experiment
from flowsift.operators import cleaning, resampling, sampling
from flowsift.plans import outputs, preparation
from flowsift.queries.preparation import read_flows_and_label_groups
from flowsift.schema import TASKS, train_side
from flowsift.session import map_concurrently, union_all
from flowsift.sources.bundles import read_model_features
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace

SEARCH_SAMPLE = sampling.make_capped_sample_size(Fraction(1, 2), 150_000)
SEARCH_FOLDS = 3
FLOWS_PER_CLASS = sampling.make_capped_sample_size(Fraction(1, 4), 100_000)


def _clean_and_store_flows(workspace: Workspace, folder: str) -> DataFrame:
    cleaned_df = cleaning.clean(*read_flows_and_label_groups(workspace.spark, folder))
    return workspace.write_table(outputs.CLEANED, cleaned_df.drop("copies"))


def _apply_per_task(
    spark: SparkSession, folder: str, operator: Callable[..., DataFrame]
) -> DataFrame:
    """Apply an operator to the training set once per task, stratified by that task's class_name."""
    train_df = train_side(read_table(spark, folder, "study_flows"))

    def apply_to_task(task: str) -> DataFrame:
        labeled_df = train_df.select(
            F.lit(task).alias("task"),
            "flow_id",
            labels.class_name(task).alias("class_name"),
        )
        return operator(labeled_df, classes="class_name")

    return union_all(map_concurrently(spark, apply_to_task, TASKS))


def sampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each family's row count and percentage before and after sampling."""
    return sampling.build_sampling_report(
        spark,
        sampling.class_sizes(
            cleaning.clean(*read_flows_and_label_groups(spark, folder))
        ),
    )


def sample_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the flows, run the sample-and-split job, and return each sampled flow's train/test assignment."""
    workspace = Workspace.scratch(spark)
    split_df = preparation.sample_and_split(
        workspace, _clean_and_store_flows(workspace, folder)
    )
    return split_df.select("flow_id", "label_grouped", "side")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an 80/20 split of all cleaned flows, stratified by family, for training without sampling."""
    workspace = Workspace.scratch(spark)
    split_df = preparation.split(workspace, _clean_and_store_flows(workspace, folder))
    return split_df.select("flow_id", "label_grouped", "train_quota", "side")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training flows to five stratified folds for each task."""
    return _apply_per_task(spark, folder, sampling.stratified_folds)


def sample_with_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the training flows proportionally, keeping enough rows per family for three folds."""
    train_df = train_side(read_table(spark, folder, "study_flows"))
    return sampling.sample_with_floor(
        train_df.select("flow_id", "label_grouped"), SEARCH_SAMPLE, floor=SEARCH_FOLDS
    )


def sample_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Sample benign and attack flows with the same size cap, for comparing their distributions."""
    study_df = read_table(spark, folder, "study_flows")
    return sampling.sample_per_class(
        study_df.select("flow_id", "label_binary"), FLOWS_PER_CLASS
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training flow's class index and balanced class weight for each task."""
    study_df = read_table(spark, folder, "study_flows")

    def compute_weights(task: str) -> DataFrame:
        (fold,) = Experiment.holdout(study_df, task, features=[]).folds
        weighted_df = resampling.with_class_weights(fold.train, sizes=fold.class_sizes)
        return weighted_df.selectExpr(
            f"'{task}' AS task", "flow_id", "actual AS class_name", "class_no", "weight"
        )

    return union_all(map_concurrently(spark, compute_weights, TASKS))


def undersample_to_minority(spark: SparkSession, folder: str) -> DataFrame:
    """For each task, undersample every training class to the size of the smallest."""
    return _apply_per_task(spark, folder, resampling.undersample_to_minority)


def undersample_majority(spark: SparkSession, folder: str) -> DataFrame:
    """For each task, undersample only the largest training class, to three times the size of the second largest."""
    return _apply_per_task(spark, folder, resampling.undersample_majority)


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the synthetic SMOTE samples needed to balance the benign and attack classes."""
    features = read_model_features(spark, folder)
    train_df = train_side(read_table(spark, folder, "study_flows"))
    vectors_df = train_df.select(
        "flow_id", cells.as_vector(features).alias("vector"), "label_binary"
    )
    return resampling.generate_smote_samples(
        vectors_df, len(features), "label_binary"
    ).withColumnRenamed("vector", "features")
