"""Mergeable sketches of many columns, computed in a single scan.

A plain aggregation would be skewed, sending every task's sketches of the benign flows to the same
reducer. Here they are merged in two stages: first by a salt key (``lane``), then by column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import cells
from flowsift.session import get_shuffle_partitions

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size keeps the rank error within 0.04% in about 200 KB.
QUANTILE_SKETCH_SIZE = 8_192


def _sketch_by_column_group(
    df: DataFrame, group_keys: Sequence[str], agg_function: str, sketch_size: int
) -> DataFrame:
    """Return item (the column name), n_values and a partial sketch per group, salt value and non-key column."""
    entries_expr = cells.array_expr(
        f"named_struct('item', {cells.text(name)}, 'n_values', count({cells.quoted(name)}), "
        f"'sketch', {agg_function}({cells.quoted(name)}, {sketch_size}))"
        for name in df.columns
        if name not in group_keys
    )
    salted_df = df.withColumn(
        "lane", F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    )
    return (
        salted_df.groupBy(*group_keys, "lane")
        .agg(F.expr(entries_expr).alias("entries"))
        .select(*group_keys, F.inline_outer("entries"))
    )


def sketch_distinct_counts(hashes_df: DataFrame) -> DataFrame:
    """Return item, n_values and distinct_estimate for each column of 64-bit hashes, ignoring nulls."""
    sketches_by_column = _sketch_by_column_group(
        hashes_df, [], "hll_sketch_agg", DISTINCT_SKETCH_BITS
    ).groupBy("item")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_by_column.agg(
        F.sum("n_values").alias("n_values"), estimate.alias("distinct_estimate")
    )


def sketch_quantiles(
    df: DataFrame, group_keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Return the group keys, item, n_values and ``quantiles`` (an observed value per probability) per double column."""
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    merged_df = (
        _sketch_by_column_group(
            df, group_keys, "kll_sketch_agg_double", QUANTILE_SKETCH_SIZE
        )
        .where("n_values > 0")
        .groupBy(*group_keys, "item")
        .agg(F.sum("n_values").alias("n_values"), merged_sketch.alias("sketch"))
    )
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, {cells.array_expr(f'{probability!r}D' for probability in probabilities)}) AS quantiles"
    return merged_df.selectExpr(*group_keys, "item", "n_values", quantiles_expr)
