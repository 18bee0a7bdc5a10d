"""Stratified samples, splits and folds with exact counts per class.

Spark's ``sampleBy`` and ``randomSplit`` only match the requested sizes in expectation and can drop
a class of a dozen flows entirely. Quotas here are computed from class sizes with exact integer arithmetic.
The input is scanned more than once, so pass a materialized table rather than an expensive plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.functions import cells
from flowsift.operators.lottery import StratifiedSampler
from flowsift.schema import (
    SEED,
    TEST,
    TRAIN,
    feature_columns,
    held_out_side,
    train_side,
)
from flowsift.session import collect_small, create_local_df

ClassSizes = Mapping[Hashable, int]
SampleSize = int | Callable[[int], int]

RARE_CLASS_THRESHOLD = 50
TEST_SHARE = Fraction(1, 5)


def make_capped_sample_size(fraction: Fraction, max_rows: int) -> Callable[[int], int]:
    """Return a function that takes ``fraction`` of a flow count, rounded down and capped at ``max_rows``."""
    return lambda flows: min(max_rows, math.floor(flows * fraction))


MODELLING_SAMPLE_SIZE = make_capped_sample_size(Fraction(16, 100), 400_000)


def class_sizes(
    flows: DataFrame, classes: Column | str = "label_grouped"
) -> dict[Hashable, int]:
    return dict(collect_small(flows.groupBy(classes).count(), "classes"))


def _resolve_sample_size(sample_size: SampleSize, class_counts: ClassSizes) -> int:
    return (
        sample_size(sum(class_counts.values()))
        if callable(sample_size)
        else sample_size
    )


def compute_proportional_quotas(
    class_counts: ClassSizes, sample_size: SampleSize
) -> dict[Hashable, int]:
    """Allocate the sample size to classes proportionally, rounding half to even."""
    total_rows = sum(class_counts.values())
    target_rows = _resolve_sample_size(sample_size, class_counts)
    return {
        label: round(Fraction(n * target_rows, total_rows))
        for label, n in class_counts.items()
    }


def compute_quotas_keeping_rare(
    class_counts: ClassSizes, sample_size: SampleSize
) -> dict[Hashable, int]:
    """Compute proportional quotas, keeping all rows of any class whose quota is too small to train on."""
    quotas = compute_proportional_quotas(class_counts, sample_size)
    return {
        label: n if quotas[label] < RARE_CLASS_THRESHOLD else min(n, quotas[label])
        for label, n in class_counts.items()
    }


def compute_quotas_with_floor(
    class_counts: ClassSizes, sample_size: SampleSize, floor: int
) -> dict[Hashable, int]:
    return {
        label: min(class_counts[label], max(floor, quota))
        for label, quota in compute_proportional_quotas(
            class_counts, sample_size
        ).items()
    }


def compute_train_quotas(
    class_counts: ClassSizes, test_fraction: Fraction = TEST_SHARE
) -> dict[Hashable, int]:
    """Allocate training rows to classes with the largest remainder method, breaking ties by label."""
    total_rows = sum(class_counts.values())
    train_rows = total_rows - math.ceil(total_rows * test_fraction)
    quotas = {label: n * train_rows // total_rows for label, n in class_counts.items()}
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(class_counts[label] * train_rows % total_rows), label),
    )
    for label in by_remainder[: train_rows - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def compute_fold_sizes(
    class_counts: ClassSizes, folds: int
) -> dict[Hashable, list[int]]:
    """Compute balanced fold sizes per class. Remainders are assigned round-robin, so totals are balanced too."""
    assigned_rows, fold_sizes = 0, {}
    for label, n in sorted(class_counts.items()):
        fold_sizes[label] = [
            n // folds + ((fold - assigned_rows) % folds < n % folds)
            for fold in range(folds)
        ]
        assigned_rows += n
    return fold_sizes


def lookup_by_class(
    values_by_class: Mapping[Hashable, object], classes: Column | str
) -> Column:
    """Look up each flow's class in a driver-side mapping."""
    lookup = F.create_map(
        *(F.lit(item) for entry in values_by_class.items() for item in entry)
    )
    return F.try_element_at(lookup, classes) if values_by_class else F.lit(None)


def sample_keeping_rare(
    flows: DataFrame,
    sample_size: SampleSize = MODELLING_SAMPLE_SIZE,
    classes: Column | str = "label_grouped",
    seed: int = SEED,
) -> DataFrame:
    """Draw a proportional sample that keeps all rows of rare classes, so it can exceed ``sample_size``."""
    sampler = StratifiedSampler(flows, classes, "sample", seed)
    return flows.where(
        sampler.drawn(compute_quotas_keeping_rare(sampler.sizes, sample_size))
    )


def sample_with_floor(
    flows: DataFrame,
    sample_size: SampleSize,
    floor: int = 1,
    classes: Column | str = "label_grouped",
    seed: int = SEED,
) -> DataFrame:
    """Draw a proportional sample with at least ``floor`` flows per class, or all flows of a smaller class."""
    sampler = StratifiedSampler(flows, classes, "floored sample", seed)
    return flows.where(
        sampler.drawn(compute_quotas_with_floor(sampler.sizes, sample_size, floor))
    )


def cap_train_rows(
    split_df: DataFrame, max_train_rows: int | None, floor: int = 5, seed: int = SEED
) -> DataFrame:
    """Downsample the training set proportionally to ``max_train_rows`` flows; None disables the cap.

    Rounding and the per-family minimum ``floor`` can add a few rows. The test set is never downsampled.
    """
    if max_train_rows is None:
        return split_df
    return sample_with_floor(
        train_side(split_df), max_train_rows, floor, seed=seed
    ).unionByName(held_out_side(split_df))


def sample_per_class(
    flows: DataFrame,
    max_per_class: SampleSize,
    classes: Column | str = "label_binary",
    seed: int = SEED,
) -> DataFrame:
    """Sample ``max_per_class`` flows from every class, or all flows of a smaller class."""
    sampler = StratifiedSampler(flows, classes, "capped sample", seed)
    return flows.where(
        sampler.drawn(
            dict.fromkeys(
                sampler.sizes, _resolve_sample_size(max_per_class, sampler.sizes)
            )
        )
    )


def stratified_split(
    flows: DataFrame,
    test_fraction: Fraction = TEST_SHARE,
    classes: Column | str = "label_grouped",
    seed: int = SEED,
) -> DataFrame:
    """Add each flow's train/test assignment as ``side``, and its class's ``train_quota``."""
    sampler = StratifiedSampler(flows, classes, "split", seed)
    quotas = compute_train_quotas(sampler.sizes, test_fraction)
    return flows.withColumns(
        {
            "train_quota": lookup_by_class(quotas, classes).cast("bigint"),
            "side": F.when(sampler.drawn(quotas), TRAIN).otherwise(TEST),
        }
    )


def stratified_folds(
    flows: DataFrame,
    folds: int = 5,
    classes: Column | str = "label_grouped",
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one, both per class and in total."""
    sampler = StratifiedSampler(flows, classes, "folds", seed)
    return flows.withColumn(
        "fold", sampler.part(compute_fold_sizes(sampler.sizes, folds)) + 1
    )


def build_sampling_report(
    spark: SparkSession,
    class_counts: ClassSizes,
    sample_size: SampleSize = MODELLING_SAMPLE_SIZE,
) -> DataFrame:
    """Report each family's row count and percentage before and after ``sample_keeping_rare``, largest first."""
    proportional_quotas = compute_proportional_quotas(class_counts, sample_size)
    sampled_counts = compute_quotas_keeping_rare(class_counts, sample_size)
    rows = [
        (
            label,
            class_counts[label],
            sampled_counts[label],
            (
                "kept in full"
                if proportional_quotas[label] < RARE_CLASS_THRESHOLD
                else "proportional"
            ),
        )
        for label in sorted(
            class_counts, key=lambda label: (-class_counts[label], label)
        )
    ]
    report_df = create_local_df(
        spark,
        rows,
        "label_grouped string, rows_full bigint, rows_sampled bigint, rule string",
    )
    return report_df.withColumns(
        {
            "percent_full": cells.percent("rows_full", sum(class_counts.values())),
            "percent_sampled": cells.percent(
                "rows_sampled", sum(sampled_counts.values())
            ),
        }
    )


def summarize_split_balance(split_df: DataFrame) -> DataFrame:
    """Return each family's row count and percentage in the training and test sets."""
    counts_df = split_df.groupBy("label_grouped").agg(
        *(
            F.count_if(F.col("side") == side).alias(f"{side}_rows")
            for side in (TRAIN, TEST)
        )
    )
    percent_cols = {
        f"{side}_percent": cells.percent(
            f"{side}_rows", F.sum(f"{side}_rows").over(Window.partitionBy()), 3
        )
        for side in (TRAIN, TEST)
    }
    rank = F.row_number().over(Window.orderBy(F.desc("train_rows"), "label_grouped"))
    return counts_df.withColumns({**percent_cols, "place": rank})


def find_shared_vectors(split_df: DataFrame) -> DataFrame:
    """Find feature vectors in both the training and test sets: leaked if they share a family, else conflicting."""
    agg_exprs = []
    for side in (TRAIN, TEST):
        is_on_side = F.col("side") == side
        agg_exprs += [
            F.min(F.when(is_on_side, F.col("flow_id"))).alias(f"{side}_flow_id"),
            F.count_if(is_on_side).alias(f"{side}_rows"),
            F.collect_set(F.when(is_on_side, F.col("label_grouped"))).alias(
                f"{side}_families"
            ),
        ]
    vectors_df = split_df.groupBy(*map(cells.quoted, feature_columns(split_df))).agg(
        *agg_exprs
    )
    return vectors_df.where("train_rows > 0 AND test_rows > 0").selectExpr(
        "train_flow_id",
        "test_flow_id",
        "train_rows",
        "test_rows",
        "if(arrays_overlap(train_families, test_families), 'leaked', 'conflicting') AS kind",
    )


def summarize_leakage(shared_vectors_df: DataFrame) -> DataFrame:
    """Return a single row with the counts of leaked and conflicting vectors."""
    return shared_vectors_df.agg(
        *(
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in ("leaked", "conflicting")
        )
    )
