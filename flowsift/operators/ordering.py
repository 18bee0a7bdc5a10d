"""Distributed running totals and row numbers for skewed groups.

A plain window processes a whole group in one task, and one class makes up most of the traffic.
Here each group is range-partitioned on its ordering column. Windows run within each range, and
the totals of the preceding ranges are added as an offset.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.schema import SEED
from flowsift.session import materialize, get_shuffle_partitions

RANGES_PER_PARTITION = 4
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16


def get_range_count(spark: SparkSession) -> int:
    return min(RANGES_PER_PARTITION * get_shuffle_partitions(spark), MAX_RANGES)


def seeded_hash(
    namespace: str, seed: int = SEED, key: Column | str = "flow_id"
) -> Column:
    """Return a pseudorandom 64-bit hash per row that is stable across row order, partitioning and task retries.

    The hash is one-to-one on 64-bit keys, so distinct keys never collide. Each namespace gives
    an independent random stream.
    """
    return F.xxhash64(
        F.lit(f"{namespace}:{seed}"),
        (F.col(key) if isinstance(key, str) else key).cast("bigint"),
    )


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(2**53)


def with_range_no(df: DataFrame, column: str, boundaries: Iterable[float]) -> DataFrame:
    """Add range_no, the number of boundaries at or below the column's value."""
    inner_splits = sorted(
        {boundary + 0.0 for boundary in boundaries if math.isfinite(boundary)}
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_splits, math.inf],
        inputCol=column,
        outputCol="range_no",
    )
    return bucketizer.transform(df).withColumn(
        "range_no", F.col("range_no").cast("int")
    )


def split_into_even_ranges(distinct_values: DataFrame, column: str) -> DataFrame:
    """Materialize the input and add a range_no with roughly equal-sized ranges. Values must be unique per group."""
    materialized = materialize(distinct_values)
    fraction = min(
        1.0,
        SAMPLES_PER_RANGE
        * get_range_count(materialized.sparkSession)
        / max(1, materialized.count()),
    )
    sample = sorted(
        materialized.select(column).sample(fraction, SEED).toArrow()[column].to_pylist()
    )
    return with_range_no(materialized, column, sample[::SAMPLES_PER_RANGE])


def with_running_totals(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_columns: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the running total, group total and next value of each value column, grouped by ``keys``.

    The new columns are ``<column>_running`` (including the current row), ``<column>_total`` and
    ``<column>_next``. ``bucketed_df`` needs a range_no that increases with ``order_by``.
    """
    direction, first_by = (F.desc, F.max_by) if descending else (F.asc, F.min_by)
    across_ranges = Window.partitionBy(*keys).orderBy(direction("range_no"))
    within_range = Window.partitionBy(*keys, "range_no").orderBy(direction(order_by))
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    aggregates, offsets, results = [], {}, {}
    for column in value_columns:
        subtotal_column = f"{column}_within"
        aggregates += [
            F.sum(column).alias(subtotal_column),
            first_by(column, order_by).alias(f"{column}_first"),
        ]
        offsets[f"{column}_before"] = F.sum(subtotal_column).over(
            across_ranges.rowsBetween(*cumulative_frame)
        ) - F.col(subtotal_column)
        offsets[f"{column}_total"] = F.sum(subtotal_column).over(
            across_ranges.rowsBetween(*full_frame)
        )
        offsets[f"{column}_beyond"] = F.lead(f"{column}_first").over(across_ranges)
        results[f"{column}_running"] = F.col(f"{column}_before") + F.sum(column).over(
            within_range.rowsBetween(*cumulative_frame)
        )
        results[f"{column}_next"] = F.coalesce(
            F.lead(column).over(within_range), f"{column}_beyond"
        )

    range_offsets = (
        bucketed_df.groupBy(*keys, "range_no").agg(*aggregates).withColumns(offsets)
    )
    temp_columns = [
        f"{column}_{suffix}"
        for column in value_columns
        for suffix in ("within", "first", "before", "beyond")
    ]
    return (
        bucketed_df.join(range_offsets, [*keys, "range_no"])
        .withColumns(results)
        .drop("range_no", *temp_columns)
    )


def with_random_positions(
    df: DataFrame, hash_col: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a zero-based row number within each group, ordered by ``hash_col``."""
    bits = math.ceil(math.log2(get_range_count(df.sparkSession)))
    bucketed_df = df.withColumns(
        {
            "drawn": hash_col,
            "range_no": F.shiftright(hash_col, 64 - bits),
            "one": F.lit(1),
        }
    )
    numbered_df = with_running_totals(bucketed_df, keys, "drawn", ["one"])
    return numbered_df.select(*df.columns, (F.col("one_running") - 1).alias("position"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
