"""Feature drift between live traffic and the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import cells
from flowsift.operators import ordering
from flowsift.schema import require_features
from flowsift.session import materialize

SECONDS_PER_DAY = 86_400


def _count_feature_values(
    flows: DataFrame, features: Sequence[str], *keys: str
) -> DataFrame:
    """Count the occurrences of each feature value after rounding to single precision."""
    require_features(flows, features)
    rounded_df = cells.unpivot_features(flows, features, *keys).withColumn(
        "value", F.expr("double(float(value))")
    )
    return rounded_df.groupBy(*keys, "feature_no", "value").agg(F.count("*").alias("n"))


def compute_daily_drift(
    live_flows: DataFrame, train_flows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return flow, missing and infinite counts and the exact Kolmogorov-Smirnov ``distance`` per UTC day and feature.

    The distance is the maximum difference between the empirical CDFs of the day's and the training set's finite values,
    or null if either has none. Redelivered flows are deduplicated, and a null ended_at falls back to received_at.
    The maximum occurs at or just below one of the day's values, so the training values are sorted only once.
    """
    epoch_day = F.floor(
        F.unix_seconds(F.coalesce("ended_at", "received_at")) / SECONDS_PER_DAY
    ).cast("int")
    dated_df = live_flows.distinct().withColumn(
        "flow_date", F.date_from_unix_date(epoch_day)
    )
    keys = ["flow_date", "feature_no"]
    live_counts_df = materialize(_count_feature_values(dated_df, features, "flow_date"))
    is_finite = cells.is_finite("value", "double")

    combined_df = _count_feature_values(train_flows, features).unionByName(
        live_counts_df.selectExpr("feature_no", "value", "0 AS n")
    )
    train_counts_df = (
        combined_df.where(is_finite)
        .groupBy("feature_no", "value")
        .agg(F.sum("n").alias("train"))
    )
    ranged_df = ordering.split_into_even_ranges(train_counts_df, "value").withColumn(
        "same_range", F.col("range_no")
    )
    train_cumulative_df = ordering.with_running_totals(
        ranged_df, ["feature_no"], "value", ["train"]
    )
    joined_df = materialize(
        live_counts_df.join(
            train_cumulative_df.withColumnRenamed("same_range", "range_no"),
            ["feature_no", "value"],
        )
    )

    cdf_diff_at = "n_running / n_total - try_divide(train_running, train_total)"
    cdf_diff_below = (
        "(n_running - n) / n_total - try_divide(train_running - train, train_total)"
    )
    cumulative_df = ordering.with_running_totals(joined_df, keys, "value", ["n"])
    distances_df = cumulative_df.groupBy(keys).agg(
        F.expr(f"max(greatest(abs({cdf_diff_at}), abs({cdf_diff_below}))) AS distance")
    )
    daily_counts_df = live_counts_df.groupBy(keys).agg(
        F.sum("n").alias("n_flows"),
        F.expr(f"sum(if({cells.is_missing('value', 'double')}, n, 0)) AS n_missing"),
        F.expr(f"sum(if({cells.is_infinite('value', 'double')}, n, 0)) AS n_infinite"),
    )
    feature_expr = f"{cells.name_at(features, 'feature_no')} AS feature"
    report_df = daily_counts_df.join(distances_df, keys, "left")
    return report_df.selectExpr(
        "flow_date", feature_expr, "n_flows", "n_missing", "n_infinite", "distance"
    )
