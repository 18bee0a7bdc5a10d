"""Class distributions and per-class feature distributions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.functions.cells import quoted
from flowsift.operators import ordering
from flowsift.schema import BENIGN, TASKS
from flowsift.session import materialize_locally

HISTOGRAM_BINS = 59
BUCKETS_PER_LOG_UNIT = 16

# Upper bound on the absolute natural logarithm of any positive finite double.
MAX_ABS_LOG = 750


def in_both_tasks(flows: DataFrame) -> DataFrame:
    """Explode each row into one row per classification task, adding ``task`` and ``class_name``."""
    task_structs = [
        F.struct(F.lit(task).alias("task"), labels.class_name(task).alias("class_name"))
        for task in TASKS
    ]
    return flows.select("*", F.inline(F.array(*task_structs)))


def compute_family_distribution(clean_flows: DataFrame) -> DataFrame:
    """Return the flow count, distinct label count and percentage per family, largest first."""
    label_counts_df = clean_flows.groupBy("label_grouped", "label").agg(
        F.count("*").alias("n")
    )
    family_counts_df = label_counts_df.groupBy("label_grouped").agg(
        F.sum("n").alias("n_flows"), F.count("*").alias("n_labels")
    )
    total = F.sum("n_flows").over(Window.partitionBy())
    return family_counts_df.withColumn(
        "percent", cells.percent("n_flows", total)
    ).orderBy(F.desc("n_flows"), "label_grouped")


def summarize_class_balance(clean_flows: DataFrame) -> DataFrame:
    """Summarize class imbalance in one row; benign_share is the accuracy of an always-benign baseline."""
    n_flows = F.col("n_flows")
    family = F.col("label_grouped")
    n_benign = F.coalesce(F.sum(F.when(family == BENIGN, n_flows)), F.lit(0))
    family_counts_df = clean_flows.groupBy(family).agg(F.count("*").alias("n_flows"))
    return family_counts_df.agg(
        n_benign.alias("benign_flows"),
        (F.coalesce(F.sum(n_flows), F.lit(0)) - n_benign).alias("attack_flows"),
        (n_benign / F.sum(n_flows)).alias("benign_share"),
        F.min_by(family, F.struct(-n_flows, family)).alias("largest_family"),
        F.min_by(family, F.struct(n_flows, family)).alias("smallest_family"),
        (F.max(n_flows) / F.min(n_flows)).alias("imbalance_ratio"),
    )


def class_shares(flows: DataFrame) -> DataFrame:
    """Return the flow count and percentage per class for both tasks, largest first."""
    counts_df = (
        in_both_tasks(flows)
        .groupBy("task", "class_name")
        .agg(F.count("*").alias("n_flows"))
    )
    percent = cells.percent(
        "n_flows", F.sum("n_flows").over(Window.partitionBy("task"))
    )
    return counts_df.withColumn("percent", percent).orderBy(
        "task", F.desc("n_flows"), "class_name"
    )


def class_histograms(
    flows: DataFrame, features: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return benign and attack density histograms of ln(1 + x) on shared bins, including empty bins."""
    log_exprs = [f"ln(1 + greatest(double({quoted(name)}), 0))" for name in features]
    upper_bounds = flows.agg(
        F.expr(
            cells.array_expr(f"greatest(max({log_expr}), 1)" for log_expr in log_exprs)
        ).cast("array<double>")
    ).first()[0]
    upper_bound = F.lit(upper_bounds).cast("array<double>")[F.col("feature_no")]
    bin_width = upper_bound / bins
    value = F.col("value")
    bin_no = F.col("bin_no")

    # Floating-point division can be off by one bin for values on an edge, so correct against the edges.
    approx_idx = F.floor(value / bin_width)
    bin_idx = (
        approx_idx
        - (value < approx_idx * bin_width).cast("int")
        + (value >= (approx_idx + 1) * bin_width).cast("int")
    )
    exploded_values = F.posexplode(
        F.expr(cells.array_expr(log_exprs)).cast("array<double>")
    ).alias("feature_no", "value")
    counts_df = (
        flows.select("label_binary", exploded_values)
        .groupBy(
            "feature_no",
            "label_binary",
            F.least(bin_idx + 1, F.lit(bins)).cast("int").alias("bin_no"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("feature_no", "label_binary")
        .agg(
            F.sum("n").alias("class_flows"),
            F.expr("map_from_entries(collect_list(struct(bin_no, n))) AS filled"),
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .withColumn("n_flows", F.expr("coalesce(filled[bin_no], 0)"))
    )
    return counts_df.select(
        F.expr(cells.name_at(features, "feature_no")).cast("string").alias("feature"),
        "label_binary",
        "bin_no",
        ((bin_no - 1) * bin_width).alias("lower_edge"),
        F.when(bin_no == bins, upper_bound)
        .otherwise(bin_no * bin_width)
        .alias("upper_edge"),
        "n_flows",
        (F.col("n_flows") / F.col("class_flows") / bin_width).alias("density"),
    )


def compute_exact_medians(
    flows: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    regroup: Callable[[DataFrame], DataFrame] = lambda df: df,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return each feature's exact median per group, as the group keys, feature, n_flows and median_value.

    The first scan counts values in narrow log-scale buckets to locate each median. The second
    scan shuffles and sorts only the values in those buckets. Rows are grouped on ``by``, unless
    ``regroup`` maps each such group to one or more groups identified by ``keys``.
    """
    group_cols = [*(by if keys is None else keys), "feature_no"]
    bucket_key = [*by, "feature_no", "band"]
    non_missing_df = cells.unpivot_features(flows, features, *by).where(
        f"NOT {cells.is_missing('value', 'double')}"
    )
    bucketed_df = non_missing_df.withColumn("band", _magnitude_bucket(F.col("value")))
    median_buckets_df = materialize_locally(
        _find_median_buckets(
            regroup(bucketed_df.groupBy(bucket_key).count()), group_cols
        ),
        "median bands",
    )
    # Prefilter on a hash, which is much cheaper than a three-column join key. The exact join runs after aggregation.
    key_hash = F.xxhash64(*bucket_key).alias("digest")
    candidates_df = bucketed_df.select("*", key_hash).join(
        F.broadcast(median_buckets_df.select(key_hash)), "digest", "left_semi"
    )
    counts_df = (
        candidates_df.groupBy(*bucket_key, "value")
        .count()
        .join(F.broadcast(median_buckets_df), bucket_key)
    )
    return (
        ordering.with_running_totals(
            ordering.split_into_even_ranges(counts_df, "value"),
            group_cols,
            "value",
            ["count"],
        )
        .where(
            _contains_median("before + count_running - count", "before + count_running")
        )
        .groupBy(*group_cols, "n_flows")
        .agg(F.expr("min(value) / 2 + max(value) / 2 AS median_value"))
        .selectExpr(
            *group_cols[:-1],
            f"{cells.name_at(features, 'feature_no')} AS feature",
            "n_flows",
            "median_value",
        )
    )


def _magnitude_bucket(value: Column) -> Column:
    """Return a monotonically non-decreasing bucket ID, with each bucket spanning about 6% in magnitude."""
    shifted_log = MAX_ABS_LOG + F.least(F.ln(F.abs(value)), F.lit(MAX_ABS_LOG))
    return (
        F.when(value == 0, 0)
        .otherwise(F.sign(value) * F.floor(BUCKETS_PER_LOG_UNIT * shifted_log))
        .cast("int")
    )


def _contains_median(start_rank: str, end_rank: str) -> str:
    """Return a SQL predicate for whether the range ``(start_rank, end_rank]`` includes either middle rank."""
    return f"{start_rank} < n_flows DIV 2 + 1 AND {end_rank} >= (n_flows + 1) DIV 2"


def _find_median_buckets(
    bucket_counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's one or two median buckets, with n_flows and the count of values ``before`` the first."""
    running_window = Window.partitionBy(*group_cols).orderBy("band")
    preceding_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    group_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "n_flows": F.sum("count").over(group_window),
        "through": F.sum("count").over(running_window),
        "before": F.coalesce(F.sum("count").over(preceding_window), F.lit(0)),
    }
    median_buckets_df = bucket_counts_df.withColumns(rank_cols).where(
        _contains_median("before", "through")
    )
    return median_buckets_df.withColumn(
        "before", F.min("before").over(group_window)
    ).drop("count", "through")


def compute_class_medians(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the exact median of every feature for benign flows, attacks and each family."""
    return compute_exact_medians(
        flows,
        features,
        by=["label_grouped"],
        regroup=in_both_tasks,
        keys=["task", "class_name"],
    )
