"""Data profiling for raw flows: exact counts, and sketches where exact results are too expensive."""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.functions.cells import quoted, text
from flowsift.operators import cleaning, sketches
from flowsift.schema import ATTACK, BENIGN, feature_types
from flowsift.session import create_local_df, materialize, union_all

BENIGN_LABEL_PATTERN = rf"(?i)\A{BENIGN}\z"


def count_columns_by_type(flows: DataFrame) -> DataFrame:
    counts = Counter(dtype for _, dtype in flows.dtypes)
    return create_local_df(
        flows.sparkSession, counts.most_common(), "column_type string, n_columns int"
    )


def profile(flows: DataFrame) -> DataFrame:
    """Return counts and percentages by section: shape, file, missing, infinite, label, verdict and duplicates.

    If there is no label column, warn and omit the label-based sections.
    """
    has_label = "label" in flows.columns
    if not has_label:
        warnings.warn(
            f"No label column among {flows.columns}; labels are not profiled",
            stacklevel=2,
        )
    required_items = [("shape", "rows"), ("duplicates", "surplus")]
    required_items += [("verdict", BENIGN), ("verdict", ATTACK)] if has_label else []
    zero_counts = create_local_df(
        flows.sparkSession,
        [(*item, 0) for item in required_items],
        "section string, item string, n bigint",
    )
    partial_counts = union_all(
        [
            zero_counts,
            _count_by_file_and_label(flows, has_label),
            _count_nonfinite_values(flows),
            _count_duplicate_rows(flows, has_label),
        ]
    )
    counts = materialize(
        partial_counts.groupBy("section", "item").agg(F.sum("n").alias("n"))
    )
    return counts.withColumn(
        "percent", cells.percent("n", counts.where("section = 'shape'").first().n)
    )


def _with_trimmed_label(flows: DataFrame) -> DataFrame:
    return flows.withColumn(
        "label", F.coalesce(labels.trim_whitespace("label"), F.lit("nan"))
    )


def _count_by_file_and_label(flows: DataFrame, has_label: bool) -> DataFrame:
    """Compute the counts that depend only on the source file and label."""
    groups = flows.groupBy("source_file", *["label"] * has_label).agg(
        F.count("*").alias("n")
    )
    items = ["'shape', 'rows'", "'file', source_file"]
    if has_label:
        groups = _with_trimmed_label(
            groups.withColumn("is_unlabelled", F.isnull("label"))
        )
        items += [
            "'label', label",
            f"'verdict', if(label RLIKE {text(BENIGN_LABEL_PATTERN)}, '{BENIGN}', '{ATTACK}')",
            "if(is_unlabelled, 'missing', NULL), 'label'",
        ]
    counts = groups.selectExpr(
        f"stack({len(items)}, {', '.join(items)}) AS (section, item)", "n"
    )
    return counts.where("section IS NOT NULL")


def _count_nonfinite_values(flows: DataFrame) -> DataFrame:
    """Count missing and infinite values per feature. Only the few flows that contain any are unpivoted."""
    types = feature_types(flows)
    unpivoted = cells.unpivot_features(flows.where(~cleaning.is_complete(flows)), types)
    return unpivoted.where(f"NOT {cells.is_finite('value', 'double')}").selectExpr(
        f"if({cells.is_missing('value', 'double')}, 'missing', 'infinite') AS section",
        f"{cells.name_at(types, 'feature_no')} AS item",
        "1L AS n",
    )


def _count_duplicate_rows(flows: DataFrame, has_label: bool) -> DataFrame:
    """Count duplicates by file, label and single-precision features, excluding the first occurrence."""
    rounded = cleaning.to_single_precision(
        _with_trimmed_label(flows) if has_label else flows
    )
    feature_exprs = [
        f"{cells.nan_as_null(name, dtype)} AS {quoted(name)}"
        for name, dtype in feature_types(rounded).items()
    ]
    dedup_keys = rounded.selectExpr(
        *feature_exprs, "source_file", *["label"] * has_label
    )
    key_counts = dedup_keys.groupBy(*map(quoted, dedup_keys.columns)).agg(
        F.count("*").alias("copies")
    )
    return key_counts.selectExpr(
        "'duplicates' AS section", "'surplus' AS item", "sum(copies - 1) AS n"
    )


def estimate_distinct_counts(flows: DataFrame) -> DataFrame:
    """Estimate distinct counts with HyperLogLog for each feature and for entire flows (reported as whole_flow)."""
    feature_exprs = {
        name: cells.nan_as_null(name, dtype)
        for name, dtype in feature_types(flows).items()
    }
    # xxhash64 skips null arguments, so precede each value with a null flag to preserve its column position.
    row_hash = f"xxhash64({', '.join(f'isnull({value}), {value}' for value in [*feature_exprs.values(), 'label'])})"
    hashes = {
        name: f"if(isnull({value}), NULL, xxhash64({value}))"
        for name, value in feature_exprs.items()
    }
    hashes["whole_flow"] = row_hash
    estimates = sketches.sketch_distinct_counts(
        flows.selectExpr(*(f"{sql} AS {quoted(c)}" for c, sql in hashes.items()))
    )
    items = create_local_df(
        flows.sparkSession, ([item] for item in hashes), "item string"
    )
    return items.join(estimates, "item", "left").fillna(0)


def estimate_quantiles(
    flows: DataFrame,
    label_groups: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of each feature's finite values per family, using mergeable quantile sketches."""
    finite_exprs = (
        f"double({cells.finite_or_null(c, dtype)}) AS {quoted(c)}"
        for c, dtype in feature_types(flows).items()
    )
    labelled_flows = cleaning.with_family(
        flows.withColumn("label", labels.repair_label("label")), label_groups
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        sketches.sketch_quantiles(
            labelled_flows.selectExpr("label_grouped", *finite_exprs),
            ["label_grouped"],
            probabilities,
        )
        .selectExpr(
            "*",
            "item AS feature",
            "posexplode_outer(quantiles) AS (position, estimate)",
        )
        .withColumn("percentile", F.lit(list(percentiles))[F.col("position")])
        .select("label_grouped", "feature", "percentile", "n_values", "estimate")
    )
