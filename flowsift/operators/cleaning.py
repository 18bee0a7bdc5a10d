"""Cleaning steps that turn raw flows into the input table for all models.

Order matters: features are rounded and labels repaired first, so that deduplication
compares values at the precision the models use and labels in their canonical spelling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.functions.cells import quoted
from flowsift.schema import BENIGN, CAPTURE_FEATURES, feature_columns, feature_types


def drop_duplicate_columns(flows: DataFrame) -> DataFrame:
    """Trim the column names and keep the first column of each name; values are not compared."""
    names = [name.strip() for name in flows.columns]
    if list(dict.fromkeys(names)) == flows.columns:
        return flows
    positional_df = flows.toDF(
        *(f"column_{position}" for position in range(len(names)))
    )
    return positional_df.selectExpr(
        *(
            f"column_{names.index(name)} AS {quoted(name)}"
            for name in dict.fromkeys(names)
        )
    )


def cast_columns(flows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return flows.selectExpr(
        *(
            (
                f"cast({quoted(c)} AS {types[c]}) AS {quoted(c)}"
                if c in types
                else quoted(c)
            )
            for c in flows.columns
        )
    )


def is_measurement(name: str, dtype: str) -> bool:
    """Return whether a feature can be rounded. Counts and times cannot, even when parsed as doubles."""
    return dtype == "double" and CAPTURE_FEATURES.get(name) != "bigint"


def to_single_precision(flows: DataFrame) -> DataFrame:
    return cast_columns(
        flows,
        {
            c: "float"
            for c, dtype in feature_types(flows).items()
            if is_measurement(c, dtype)
        },
    )


def normalize(flows: DataFrame) -> DataFrame:
    """Drop duplicate columns, cast measurements to single precision and repair labels."""
    return to_single_precision(drop_duplicate_columns(flows)).withColumn(
        "label", labels.repair_label("label")
    )


def is_complete(flows: DataFrame) -> Column:
    """Return a predicate that is true for flows with no null, NaN or infinite features."""
    return F.expr(cells.all_finite(feature_types(flows)))


def filter_finite_flows(flows: DataFrame) -> DataFrame:
    """Normalize flows and keep those whose features are all finite. No values are imputed."""
    normalized_df = normalize(flows)
    return normalized_df.where(is_complete(normalized_df))


def get_dedup_key(flows: DataFrame) -> list[str]:
    """Return the columns that identify duplicate flows, regardless of source file."""
    return [*feature_columns(flows), "label"]


def deduplicate_flows(flows: DataFrame) -> DataFrame:
    """Deduplicate flows, keeping the lowest flow_id per group and the group size as ``copies``.

    Partial aggregation collapses duplicates before the shuffle, however often one flow repeats.
    This also works on streaming DataFrames.
    """
    dedup_key = [quoted(name) for name in get_dedup_key(flows)]
    deduplicated_df = flows.groupBy(*dedup_key).agg(
        F.min("flow_id").alias("flow_id"),
        F.min_by("source_file", "flow_id").alias("source_file"),
        F.count("*").alias("copies"),
    )
    return deduplicated_df.selectExpr("flow_id", *dedup_key, "source_file", "copies")


def with_family(
    flows: DataFrame, label_groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add label_grouped. An inner join drops unknown labels; a left join maps them to null."""
    joined_df = flows.join(label_groups.select("label", "label_grouped"), "label", how)
    return joined_df.selectExpr(*map(quoted, flows.columns), "label_grouped")


def with_targets(
    flows: DataFrame, label_groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add both target columns: label_grouped (see ``with_family``) and label_binary."""
    is_attack = (F.col("label") != BENIGN).cast("tinyint")
    return with_family(flows, label_groups, how).withColumn("label_binary", is_attack)


def ungrouped(label_groups: DataFrame) -> DataFrame:
    """Return label groups that map every known label to itself."""
    return label_groups.withColumn("label_grouped", F.col("label"))


def clean_keeping_unknown_labels(
    flows: DataFrame, label_groups: DataFrame
) -> DataFrame:
    """Like ``clean``, but keep flows with unknown labels and leave their label_grouped null."""
    return with_targets(
        deduplicate_flows(filter_finite_flows(flows)), label_groups, "left"
    )


def clean(flows: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Return finite, deduplicated flows with known labels and both targets, using one scan and one shuffle."""
    return with_targets(deduplicate_flows(filter_finite_flows(flows)), label_groups)


def find_unknown_labels(flows: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Report repaired labels missing from ``label_groups`` and where they occur. Nulls become empty strings."""
    label_counts_df = flows.groupBy("label", "source_file").agg(
        F.count("*").alias("n"), F.min("flow_id").alias("first")
    )
    return (
        label_counts_df.withColumn(
            "label", F.coalesce(labels.repair_label("label"), F.lit(""))
        )
        .join(label_groups, "label", "left_anti")
        .groupBy("label")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("first").alias("first_flow_id"),
        )
    )


def summarize_label_repairs(flows: DataFrame) -> DataFrame:
    """Return each raw label changed by the repair, with its repaired value and row count."""
    repairs_df = (
        flows.groupBy(F.col("label").alias("raw_label"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("repaired", labels.repair_label("raw_label"))
        .where("raw_label != repaired")
    )
    corrupt_label_error = F.raise_error(
        F.concat(F.lit("A repaired label is still corrupt: "), "repaired")
    )
    validated_label = F.when(
        labels.is_corrupt("repaired"), corrupt_label_error
    ).otherwise(F.col("repaired"))
    return repairs_df.select(
        "raw_label",
        validated_label.alias("repaired_label"),
        labels.is_corrupt("raw_label").alias("corrupt"),
        "n_rows",
    )
