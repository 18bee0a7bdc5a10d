"""Queries that ingest, profile and clean raw captures, and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.functions.cells import as_vector
from flowsift.operators import cleaning, distributions, profiling, quality, ranges
from flowsift.plans import preparation
from flowsift.schema import CAPTURE_FEATURES, feature_columns
from flowsift.session import spread
from flowsift.sources import captures
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace


def read_flows_and_label_groups(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw flows and the label group lookup table from a folder."""
    label_groups_df = read_table(
        spark, folder, "label_groups", "label string, label_grouped string"
    )
    return read_table(spark, folder, "flows"), label_groups_df


def audit_capture_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each capture file's header to the flow schema to catch schema drift in the exporter early."""
    return captures.audit_headers(read_table(spark, folder, "capture_lines"))


def ingest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Parse capture lines into flows, merged by column name, with the raw label and the features in column order."""
    flows_df = captures.CaptureParser(
        spread(read_table(spark, folder, "capture_lines"))
    ).flows()
    return flows_df.select(
        "source_file", "line_no", "label", as_vector(CAPTURE_FEATURES).alias("features")
    )


def profile_raw_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the flows before cleaning: row counts, missing and infinite values, duplicates and labels."""
    return preparation.profile(
        Workspace.scratch(spark), read_table(spark, folder, "flows")
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-feature cardinality and the distinct flow count, to size deduplication before running it."""
    return profiling.estimate_distinct_counts(read_table(spark, folder, "flows"))


def approx_class_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of every raw feature per family in a single scan."""
    return profiling.estimate_quantiles(*read_flows_and_label_groups(spark, folder))


def narrow_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Downcast each feature to its smallest safe type, write the flows and return the chosen types."""
    return preparation.narrow(
        Workspace.scratch(spark), read_table(spark, folder, "flows")
    )


def repair_labels(spark: SparkSession, folder: str) -> DataFrame:
    """List raw labels containing corrupt bytes or extra whitespace, along with their repaired values."""
    return cleaning.summarize_label_repairs(read_table(spark, folder, "flows"))


def validate_labels(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find unknown labels that would silently become extra classes. With ``strict``, raise if any are found."""
    flows_df, label_groups_df = read_flows_and_label_groups(spark, folder)
    if strict:
        cleaning.require_known_labels(flows_df, label_groups_df)
    return cleaning.find_unknown_labels(flows_df, label_groups_df)


def nonfinite_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Count flows dropped for missing or infinite values per label, to surface data loss in rare classes."""
    return quality.count_nonfinite_by_label(read_table(spark, folder, "flows"))


def duplicates_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate flows per label, both within and across capture files."""
    return quality.count_duplicates_by_label(read_table(spark, folder, "flows"))


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Flag features that are constant before or after cleaning, and number the remaining ones in column order."""
    return ranges.find_constant_columns(*read_flows_and_label_groups(spark, folder))


def cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the affected and removed counts for each cleaning step, read back from the stored log."""
    return preparation.audit_cleaning(
        Workspace.scratch(spark), *read_flows_and_label_groups(spark, folder)
    )


def capture_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows retained by cleaning and the rows dropped for each reason, per capture file."""
    return quality.summarize_file_quality(*read_flows_and_label_groups(spark, folder))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find flows with identical features but different labels, which limit any model's achievable accuracy."""
    return quality.find_label_conflicts(*read_flows_and_label_groups(spark, folder))


def clean_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return its output, with the non-constant features packed into one array column."""
    cleaned_df = preparation.clean(
        Workspace.scratch(spark), *read_flows_and_label_groups(spark, folder)
    )
    features_col = as_vector(feature_columns(cleaned_df)).alias("features")
    return cleaned_df.select(
        "flow_id", "source_file", "label", "label_grouped", "label_binary", features_col
    )


def clean_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flows in each family after dropping invalid and duplicate rows."""
    return distributions.compute_family_distribution(
        cleaning.clean(*read_flows_and_label_groups(spark, folder))
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize class imbalance in the cleaned flows, including the accuracy of an always-benign baseline."""
    return distributions.summarize_class_balance(
        cleaning.clean(*read_flows_and_label_groups(spark, folder))
    )
