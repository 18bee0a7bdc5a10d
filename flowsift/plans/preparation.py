"""Data preparation jobs: ingestion, profiling, cleaning, exploratory analysis and train/test splitting."""

from __future__ import annotations

import logging
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.errors import FlowsiftError, LabelError
from flowsift.functions.cells import quoted
from flowsift.operators import (
    cleaning,
    correlation,
    distributions,
    profiling,
    quality,
    ranges,
    sampling,
)
from flowsift.plans import outputs
from flowsift.schema import SEED, feature_columns, feature_types
from flowsift.session import (
    BROADCAST_BYTES,
    create_local_df,
    materialize,
    run_concurrently,
    materialize_locally,
)
from flowsift.sources.captures import (
    CaptureParser,
    list_captures,
    assign_file_numbers,
    read_capture_lines,
)
from flowsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)

NUM_MATRIX_FEATURES = 25
MAX_LABELS_IN_ERROR = 50

# Preferred features for histograms, since analysts check these first.
HISTOGRAM_FEATURES = (
    "flow_duration",
    "total_fwd_packets",
    "flow_bytes_s",
    "fwd_packet_length_mean",
    "flow_iat_mean",
    "average_packet_size",
)


def ingest(workspace: Workspace, capture_folder: str) -> DataFrame:
    """Load a folder of capture files into one table of raw flows, quarantining overlong lines.

    The workspace keeps a registry of all ingested files. An unchanged file keeps its flow ids, and a new or
    changed file gets ids that no previous batch has used.
    """
    lines = read_capture_lines(workspace.spark, capture_folder)
    listing = list_captures(workspace.spark, capture_folder)
    registry = (
        workspace.read_table(outputs.FILE_NUMBERS)
        if workspace.has(outputs.FILE_NUMBERS)
        else None
    )
    registry = workspace.write_table(
        outputs.FILE_NUMBERS, assign_file_numbers(listing, registry)
    )
    parser = CaptureParser(
        lines,
        file_nos=listing.join(registry, listing.columns).select(
            "source_file", "file_no"
        ),
    )
    raw_flows, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.write_table(outputs.RAW_FLOWS, parser.flows()),
        lambda: workspace.write_table(outputs.OVERLONG_LINES, parser.overlong_lines()),
        lambda: workspace.write_report(
            "reports/incomplete_files", parser.incomplete_files(), single_file=False
        ),
    )
    return raw_flows


def profile(workspace: Workspace, flows: DataFrame) -> DataFrame:
    """Profile raw flows and write the profile, column type and label distribution reports."""
    profile_df = profiling.profile(flows)
    sorted_profile = profile_df.orderBy("section", F.desc("n"), "item")
    reports = {
        "profile": sorted_profile,
        "column_types": profiling.count_columns_by_type(flows),
    }
    if "label" in flows.columns:
        label_counts = profile_df.where("section = 'label'").selectExpr(
            "item AS label", "n", "percent"
        )
        reports["label_distribution"] = label_counts.orderBy(F.desc("n"), "label")
    workspace.write_reports(reports, unbounded=["profile", "label_distribution"])
    return profile_df


def narrow(workspace: Workspace, flows: DataFrame) -> DataFrame:
    """Downcast each feature to its narrowest safe type, write the flows and return the inferred types."""
    report = ranges.infer_narrow_types(flows)
    types = {row.feature: row.narrow_type for row in report.collect()}
    workspace.write_table(outputs.NARROWED_FLOWS, cleaning.cast_columns(flows, types))
    return report


def audit_cleaning(
    workspace: Workspace, flows: DataFrame, label_groups: DataFrame
) -> DataFrame:
    """Dry-run ``clean``: write and return its cleaning log without writing any flows."""
    defect_stats, dedup_stats = run_concurrently(
        workspace.spark,
        partial(quality.count_defects, flows),
        partial(
            quality.count_survivors,
            cleaning.clean_keeping_unknown_labels(flows, label_groups),
        ),
    )
    workspace.write_report(
        outputs.CLEANING_LOG,
        quality.build_cleaning_log(workspace.spark, defect_stats, dedup_stats),
    )
    return workspace.read_report(outputs.CLEANING_LOG)


def require_known_labels(
    workspace: Workspace, flows: DataFrame, label_groups: DataFrame
) -> None:
    """If any labels are unknown, write them all to a report and raise ``LabelError`` listing the most frequent."""
    unknown_df = materialize(cleaning.find_unknown_labels(flows, label_groups)).orderBy(
        F.desc("n_rows"), "label"
    )
    if top_labels := [row.label for row in unknown_df.take(MAX_LABELS_IN_ERROR)]:
        workspace.write_report(
            outputs.UNKNOWN_LABEL_LIST, unknown_df, single_file=False
        )
        location = workspace.location(outputs.UNKNOWN_LABEL_LIST)
        raise LabelError(
            f"All {unknown_df.count():,} unexpected labels are listed in {location}. First come {top_labels}"
        )


def clean(
    workspace: Workspace,
    flows: DataFrame,
    label_groups: DataFrame,
    strict: bool = False,
    group_labels: bool = True,
) -> DataFrame:
    """Write and return the cleaned table, with types downcast, constant features dropped and both targets added.

    Flows with unknown labels are quarantined, or raise an error if ``strict`` is set. If
    ``group_labels`` is false, each known label is treated as a separate class.
    """
    spark = workspace.spark
    label_groups = label_groups if group_labels else cleaning.ungrouped(label_groups)
    if strict:
        require_known_labels(workspace, flows, label_groups)

    def clean_and_write() -> tuple[quality.DeduplicatedFlowStats, DataFrame]:
        deduped_df = materialize(
            cleaning.clean_keeping_unknown_labels(flows, label_groups)
        )
        stats = quality.count_survivors(deduped_df)
        has_known_label = F.col("label_grouped").isNotNull()
        types = {
            c: ranges.get_narrowest_type(c, dtype, stats.clean_ranges[c])
            for c, dtype in feature_types(deduped_df).items()
        }
        downcast_df = cleaning.cast_columns(
            deduped_df.where(has_known_label).drop("copies", *stats.constant_features),
            types,
        )
        quarantined_df = deduped_df.where(~has_known_label).drop(
            "label_grouped", "label_binary"
        )
        written_df, _ = run_concurrently(
            spark,
            partial(workspace.write_table, outputs.CLEANED, downcast_df),
            partial(workspace.write_table, outputs.UNKNOWN_LABELS, quarantined_df),
        )
        return stats, written_df

    (dedup_stats, cleaned), defect_stats = run_concurrently(
        spark, clean_and_write, partial(quality.count_defects, flows)
    )
    reports = {
        "cleaning_log": quality.build_cleaning_log(spark, defect_stats, dedup_stats),
        "clean_class_distribution": distributions.compute_family_distribution(cleaned),
        "nonfinite_by_label": defect_stats.losses_by_label.orderBy(
            F.desc("lost_rows"), "label"
        ),
    }
    workspace.write_reports(reports, unbounded=["nonfinite_by_label"])
    return cleaned


def merge(
    workspace: Workspace, new_flows: DataFrame, label_groups: DataFrame
) -> DataFrame:
    """Clean a batch, append its new flows to the merged table and return each flow's action and duplicate_of.

    The merged table keeps every feature, because a constant feature may vary in a later batch.
    The merge is insert-only and idempotent: flows written by an interrupted or previous run are
    skipped as duplicates. The whole batch is rejected if a new flow reuses the flow_id
    of an existing one.
    """
    batch_df = cleaning.clean(new_flows, label_groups).drop("copies")
    result_exprs = [
        "flow_id",
        "source_file",
        "label",
        "if(isnull(duplicate_of), 'inserted', 'skipped') AS action",
    ]
    if not workspace.has(outputs.MERGED_FLOWS):
        initial_df = workspace.write_table(outputs.MERGED_FLOWS, batch_df)
        return initial_df.withColumn(
            "duplicate_of", F.lit(None).cast("bigint")
        ).selectExpr(*result_exprs, "duplicate_of")

    existing_df = workspace.read_table(outputs.MERGED_FLOWS)
    batch_df = materialize(batch_df.to(existing_df.schema))
    dedup_key_sql = ", ".join(map(quoted, cleaning.get_dedup_key(existing_df)))
    key_exprs = [
        f"xxhash64({dedup_key_sql}) AS fingerprint",
        f"struct({dedup_key_sql}) AS identity",
    ]
    existing_keys = existing_df.selectExpr("flow_id AS duplicate_of", *key_exprs)
    if batch_df.count() * 16 <= BROADCAST_BYTES:
        # Prefilter with a broadcast semi join on a small batch's key hashes, so few existing flows are shuffled.
        existing_keys = existing_keys.join(
            F.broadcast(batch_df.selectExpr(key_exprs[0])), "fingerprint", "left_semi"
        )
    joined_df = batch_df.selectExpr("*", *key_exprs).join(
        existing_keys, ["fingerprint", "identity"], "left"
    )
    decisions = workspace.write_table(
        outputs.MERGE_DECISIONS, joined_df.drop("fingerprint", "identity")
    )
    inserts_df = decisions.where("duplicate_of IS NULL")
    if (
        collision := existing_df.select("flow_id")
        .join(inserts_df.select("flow_id"), "flow_id", "left_semi")
        .first()
    ):
        raise FlowsiftError(
            f"Nothing was merged: the flow_id {collision.flow_id} already belongs to another flow"
        )
    workspace.append_table(outputs.MERGED_FLOWS, inserts_df)
    return decisions.selectExpr(*result_exprs, "duplicate_of")


def explore(workspace: Workspace, cleaned: DataFrame) -> DataFrame:
    """Rank features by correlation with the binary target, and write class shares, correlations and histograms."""
    spark = workspace.spark
    matrix = correlation.compute_correlation_matrix(
        cleaned, [*feature_columns(cleaned), "label_binary"]
    )
    target_corr = correlation.rank_by_target_correlation(matrix, "label_binary")
    preferred_first = sorted(
        target_corr.index, key=lambda feature: feature not in HISTOGRAM_FEATURES
    )
    histogram_cols = preferred_first[: len(HISTOGRAM_FEATURES)]
    ranking = create_local_df(
        spark,
        [
            (name, r, rank, rank <= NUM_MATRIX_FEATURES, name in histogram_cols)
            for rank, (name, r) in enumerate(target_corr.items(), 1)
        ],
        "feature string, abs_correlation double, place int, in_matrix boolean, in_histograms boolean",
    )
    workspace.write_reports(
        {
            "feature_target_correlation": ranking,
            "class_shares": distributions.class_shares(cleaned),
            "correlation_matrix": correlation.to_correlation_pairs(
                spark, matrix, target_corr.index[:NUM_MATRIX_FEATURES]
            ),
            "class_histograms": distributions.class_histograms(cleaned, histogram_cols),
        }
    )
    return ranking


def split(
    workspace: Workspace,
    flows: DataFrame,
    test_share: Fraction = sampling.TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write a train/test split of persisted flows, stratified by family and partitioned so each set can be read alone."""
    if not 0 < test_share < 1:
        raise FlowsiftError("The test share must lie between 0 and 1")
    split_df = sampling.stratified_split(flows, test_share, seed=seed)
    return workspace.write_table(outputs.SPLIT, split_df, partition_by=["side"])


def audit_leakage(workspace: Workspace, stored_split: DataFrame) -> DataFrame:
    """Write the feature vectors found in both train and test, and report their counts. Leakage is not an error."""
    shared_vectors = workspace.write_table(
        outputs.SHARED_VECTORS, sampling.find_shared_vectors(stored_split)
    )
    leakage_counts = materialize_locally(
        sampling.summarize_leakage(shared_vectors), "summaries"
    )
    logger.info(
        "Feature vectors on both sides of the split: %s",
        leakage_counts.first().asDict(),
    )
    workspace.write_report("reports/leakage", leakage_counts)
    return shared_vectors


def audit_split(workspace: Workspace, stored_split: DataFrame) -> None:
    """Write the leakage and class balance reports for a train/test split."""
    run_concurrently(
        workspace.spark,
        partial(audit_leakage, workspace, stored_split),
        partial(
            workspace.write_report,
            outputs.SPLIT_BALANCE,
            sampling.summarize_split_balance(stored_split),
        ),
    )


def sample_and_split(
    workspace: Workspace,
    cleaned: DataFrame,
    size: sampling.SampleSize = sampling.MODELLING_SAMPLE_SIZE,
    test_share: Fraction = sampling.TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Draw and write the modelling sample, keeping all rows of rare families, then split and audit it."""
    spark = workspace.spark
    sample, _ = run_concurrently(
        spark,
        lambda: workspace.write_table(
            outputs.SAMPLE, sampling.sample_keeping_rare(cleaned, size, seed=seed)
        ),
        lambda: workspace.write_report(
            "reports/sampling",
            sampling.build_sampling_report(spark, sampling.class_sizes(cleaned), size),
        ),
    )
    stored_split = split(workspace, sample, test_share, seed)
    audit_split(workspace, stored_split)
    return stored_split
