"""Data quality reports on what cleaning drops and why, by step, label and file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.functions.cells import quoted
from flowsift.operators import cleaning, ranges
from flowsift.schema import BENIGN, feature_columns
from flowsift.session import collect_small, create_local_df, materialize


@dataclass(frozen=True)
class RawFlowStats:
    """Statistics from a single scan of the raw flows, before deduplication."""

    rows: int
    complete_rows: int
    corrupt_labels: int
    infinite_cells: int
    repeated_columns: int
    losses_by_label: DataFrame


@dataclass(frozen=True)
class DeduplicatedFlowStats:
    """Statistics of the finite flows after deduplication. The value ranges exclude quarantined rows."""

    clean_rows: int
    quarantined_rows: int
    families: int
    clean_ranges: dict[str, ranges.ValueRange]

    @property
    def constant_features(self) -> list[str]:
        return [
            name
            for name, value_range in self.clean_ranges.items()
            if value_range.is_constant
        ]


def _count_defects_by_label(flows: DataFrame) -> DataFrame:
    """Count rows, corrupt labels and non-finite values by label and completeness. Only incomplete rows are checked per value."""
    unique_columns_df = cleaning.drop_duplicate_columns(flows)
    normalized = cleaning.normalize(
        unique_columns_df.withColumn("corrupt", labels.is_corrupt("label"))
    )
    incomplete_vector = F.when(
        ~cleaning.is_complete(normalized), cells.as_vector(feature_columns(normalized))
    ).alias("suspects")
    nonfinite_counts = (
        F.expr(
            f"sum(coalesce(array_size(filter(suspects, cell -> {predicate('cell', 'double')})), 0)) AS {name}"
        )
        for name, predicate in (
            ("infinite", cells.is_infinite),
            ("missing", cells.is_missing),
        )
    )
    groups = normalized.select("label", "corrupt", incomplete_vector).groupBy(
        "label", F.isnull("suspects").alias("complete")
    )
    return groups.agg(
        F.count("*").alias("n_rows"),
        F.count_if("corrupt").alias("corrupt"),
        *nonfinite_counts,
    )


def count_defects(flows: DataFrame) -> RawFlowStats:
    label_counts = materialize(_count_defects_by_label(flows))
    totals = label_counts.selectExpr(
        "sum(n_rows)", "sum(if(complete, n_rows, 0))", "sum(corrupt)", "sum(infinite)"
    )
    n_duplicate_columns = len(flows.columns) - len(
        cleaning.drop_duplicate_columns(flows).columns
    )
    return RawFlowStats(
        *(total or 0 for total in totals.first()),
        n_duplicate_columns,
        _summarize_dropped_rows(label_counts),
    )


def count_survivors(distinct: DataFrame) -> DeduplicatedFlowStats:
    """Summarize the result of ``cleaning.clean_keeping_unknown_labels`` in a single aggregation."""
    features = feature_columns(distinct)
    min_max_sql = ", ".join(
        f"array(min({quoted(name)}), max({quoted(name)}))" for name in features
    )
    summaries = distinct.groupBy("label_grouped").agg(
        F.count("*").alias("n"), F.expr(f"struct({min_max_sql}) AS ends")
    )
    groups = collect_small(summaries, "family summaries")
    clean_groups = [group for group in groups if group.label_grouped is not None]
    bounds_by_feature = {
        name: [bound for group in clean_groups for bound in group.ends[i]]
        for i, name in enumerate(features)
    }
    return DeduplicatedFlowStats(
        clean_rows=sum(group.n for group in clean_groups),
        quarantined_rows=sum(
            group.n for group in groups if group.label_grouped is None
        ),
        families=len(clean_groups),
        clean_ranges={
            name: ranges.ValueRange.covering(bounds)
            for name, bounds in bounds_by_feature.items()
        },
    )


def build_cleaning_log(
    spark: SparkSession, raw_stats: RawFlowStats, dedup_stats: DeduplicatedFlowStats
) -> DataFrame:
    """Return one row per cleaning step, with the number of items affected and the row counts before and after."""
    distinct_rows = dedup_stats.clean_rows + dedup_stats.quarantined_rows
    steps = [
        ("fix_labels", raw_stats.corrupt_labels, raw_stats.rows, raw_stats.rows),
        (
            "drop_duplicate_columns",
            raw_stats.repeated_columns,
            raw_stats.rows,
            raw_stats.rows,
        ),
        (
            "handle_infinities",
            raw_stats.infinite_cells,
            raw_stats.rows,
            raw_stats.complete_rows,
        ),
        (
            "drop_duplicate_rows",
            raw_stats.complete_rows - distinct_rows,
            raw_stats.complete_rows,
            distinct_rows,
        ),
        (
            "quarantine_labels",
            dedup_stats.quarantined_rows,
            distinct_rows,
            dedup_stats.clean_rows,
        ),
        (
            "drop_constant_columns",
            len(dedup_stats.constant_features),
            dedup_stats.clean_rows,
            dedup_stats.clean_rows,
        ),
        (
            "add_targets",
            dedup_stats.families,
            dedup_stats.clean_rows,
            dedup_stats.clean_rows,
        ),
    ]
    log = create_local_df(
        spark,
        [(step_no, *step) for step_no, step in enumerate(steps, 1)],
        "step_no int, step string, touched bigint, rows_before bigint, rows_after bigint",
    ).withColumn("rows_removed", F.expr("rows_before - rows_after"))
    return log.withColumn(
        "percent_removed", cells.percent("rows_removed", F.col("rows_before"))
    )


def count_nonfinite_by_label(flows: DataFrame) -> DataFrame:
    """Count the flows dropped for missing or infinite values per affected label. Null labels become empty strings."""
    return _summarize_dropped_rows(_count_defects_by_label(flows))


def _summarize_dropped_rows(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy(F.coalesce("label", F.lit("")).alias("label"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(if(complete, 0, n_rows)) AS lost_rows"),
            F.sum("infinite").alias("infinite_cells"),
            F.sum("missing").alias("missing_cells"),
        )
        .where("lost_rows > 0")
        .withColumn("lost_share", F.expr("lost_rows / n_rows"))
    )


def count_duplicates_by_label(flows: DataFrame) -> DataFrame:
    """Count duplicate finite flows per label, both within a capture file and across files."""
    finite_flows = cleaning.filter_finite_flows(flows).fillna("", ["label"])
    dedup_key = [quoted(name) for name in cleaning.get_dedup_key(finite_flows)]
    key_counts = (
        finite_flows.groupBy(*dedup_key, "source_file")
        .agg(F.count("*").alias("in_file"))
        .groupBy(*dedup_key)
        .agg(F.sum("in_file").alias("size"), F.count("*").alias("files"))
    )
    return key_counts.groupBy("label").agg(
        F.sum("size").alias("n_rows"),
        F.count("*").alias("distinct_rows"),
        F.expr("sum(size - files) AS within_file"),
        F.expr("sum(files - 1) AS across_files"),
        F.max("size").alias("largest_set"),
    )


def summarize_file_quality(flows: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Count retained and dropped flows per capture file, attributing each dropped flow to the first check it fails."""
    normalized = cleaning.normalize(flows)
    raw_counts = (
        cleaning.with_family(normalized, label_groups, "left")
        .select(
            "source_file",
            "label_grouped",
            cleaning.is_complete(normalized).alias("complete"),
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(NOT complete) AS nonfinite_rows"),
            F.expr(
                "count_if(complete AND label_grouped IS NULL) AS unknown_label_rows"
            ),
        )
    )
    is_attack = F.col("label") != BENIGN
    clean_counts = (
        cleaning.clean(flows, label_groups)
        .groupBy("source_file")
        .agg(
            F.count_if(~is_attack).alias("benign_rows"),
            F.count_if(is_attack).alias("attack_rows"),
            F.sort_array(
                F.collect_set(F.when(is_attack, F.col("label_grouped")))
            ).alias("families"),
        )
    )
    return (
        raw_counts.join(clean_counts, "source_file", "left")
        .fillna(0, ["benign_rows", "attack_rows"])
        .selectExpr(
            *raw_counts.columns,
            "n_rows - nonfinite_rows - unknown_label_rows - benign_rows - attack_rows AS duplicate_rows",
            "benign_rows",
            "attack_rows",
            "coalesce(families, array()) AS families",
        )
    )


def find_label_conflicts(flows: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Find feature vectors with more than one known label, which no model can always classify correctly.

    Each collected label set is bounded by the size of ``label_groups``, however many flows share the vector.
    """
    labelled_flows = cleaning.with_family(
        cleaning.filter_finite_flows(flows), label_groups
    )
    labels_by_vector = labelled_flows.groupBy(
        *map(quoted, feature_columns(labelled_flows))
    ).agg(
        F.min("flow_id").alias("first_flow_id"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.sort_array(F.collect_set("label_grouped")).alias("families"),
    )
    conflict_type = (
        F.when(F.array_contains("labels", BENIGN), "benign_and_attack")
        .when(F.size("families") > 1, "between_families")
        .otherwise("within_family")
    )
    return labels_by_vector.where(F.size("labels") > 1).select(
        "first_flow_id", "labels", "families", conflict_type.alias("kind")
    )
