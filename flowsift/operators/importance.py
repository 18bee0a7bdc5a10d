"""Feature importance of a saved model: gain from training versus permutation importance on held-out flows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.functions import labels
from flowsift.functions.batches import Columns, map_batches, to_matrix
from flowsift.functions.cells import name_at
from flowsift.models.bundle import ModelBundle
from flowsift.operators import metrics, ordering, scoring
from flowsift.operators.scoring import ALERT_THRESHOLD
from flowsift.schema import BINARY, SEED
from flowsift.session import create_local_df, get_shuffle_partitions

PERMUTATION_REPEATS = 5
RANK_SHIFT_THRESHOLD = 5

_UNSHUFFLED = -1


def compute_gain_importance(spark: SparkSession, model: ModelBundle) -> DataFrame:
    """Return each feature's mean gain per split, normalized to sum to 1. Features without splits score 0."""
    is_split = model.trees.feature >= 0
    n_features = len(model.features)
    split_features = model.trees.feature[is_split]
    mean_gains = np.bincount(
        split_features, model.gain[is_split], n_features
    ) / np.maximum(np.bincount(split_features, minlength=n_features), 1)
    rows = [
        (model.task, name, gain / (mean_gains.sum() or 1.0))
        for name, gain in zip(model.features, mean_gains, strict=True)
    ]
    return create_local_df(spark, rows, "task string, feature string, gain double")


def with_permuted_vectors(flows: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Return one row per flow and repeat, with ``donor`` holding a uniform random permutation of ``vector``.

    Two independent random orderings are joined on position. Permuting within partitions would be
    cheaper, but attacks cluster in a few files and would mostly swap values with other attacks.
    """
    original_df = ordering.with_random_positions(
        flows, ordering.seeded_hash("receivers", seed)
    )
    replicated_df = flows.selectExpr(
        "flow_id", "vector AS donor", f"explode(sequence(1, {repeats})) AS repeat"
    )
    permuted_df = ordering.with_random_positions(
        replicated_df,
        F.xxhash64("repeat", ordering.seeded_hash("donors", seed)),
        ["repeat"],
    )
    # Scoring runs in the same stage, so set the partition count explicitly to keep AQE from coalescing it.
    n_partitions = get_shuffle_partitions(flows.sparkSession)
    left_df, right_df = (
        df.drop("flow_id").repartition(n_partitions, "position")
        for df in (original_df, permuted_df)
    )
    return left_df.hint("merge").join(right_df, "position").drop("position")


def compute_permutation_importance(
    flows: DataFrame,
    model: ModelBundle,
    repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean and standard deviation of the drop in F1 when each feature is permuted across all flows."""
    n_features = len(model.features)

    def predict(values: np.ndarray) -> np.ndarray:
        probabilities = model.probabilities(values)
        return (
            (probabilities[:, 1] >= ALERT_THRESHOLD) * 1
            if model.task == BINARY
            else probabilities.argmax(axis=1)
        )

    def score_permutations(batch: pa.RecordBatch) -> Iterator[Columns]:
        original = to_matrix(batch["vector"], n_features)
        permuted = to_matrix(batch["donor"], n_features)
        passthrough_cols = {"repeat": batch["repeat"], "actual": batch["actual"]}
        baseline = predict(original)
        yield {**passthrough_cols, "feature_no": _UNSHUFFLED, "predicted_no": baseline}
        for feature_no in range(n_features):
            # Rescore only rows whose value crosses a split threshold or is missing; other predictions cannot change.
            thresholds = np.unique(
                model.trees.threshold[model.trees.feature == feature_no]
            )
            original_bins, permuted_bins = (
                np.searchsorted(thresholds, matrix[:, feature_no], "right")
                for matrix in (original, permuted)
            )
            affected_rows = np.flatnonzero(
                (original_bins != permuted_bins)
                | np.isnan(original[:, feature_no])
                | np.isnan(permuted[:, feature_no])
            )
            inputs = original[affected_rows]
            predicted = baseline.copy()
            inputs[:, feature_no] = permuted[affected_rows, feature_no]
            predicted[affected_rows] = predict(inputs)
            yield {
                **passthrough_cols,
                "feature_no": feature_no,
                "predicted_no": predicted,
            }

    vectors_df = flows.select(
        "flow_id",
        scoring.build_model_input(flows, model).alias("vector"),
        labels.class_name(model.task).alias("actual"),
    )
    scored_df = map_batches(
        with_permuted_vectors(vectors_df, repeats, seed),
        score_permutations,
        "repeat int, actual string, feature_no int, predicted_no int",
    )
    predictions_df = scored_df.withColumns(
        {
            "task": F.lit(model.task),
            "predicted": F.expr(name_at(model.classes, "predicted_no")),
        }
    )
    scores_df = metrics.compute_classification_metrics(
        predictions_df, ["task", "repeat", "feature_no"]
    )
    is_baseline = F.col("feature_no") == _UNSHUFFLED
    f1_drop = F.max(F.when(is_baseline, F.col("f1"))).over(
        Window.partitionBy("task", "repeat")
    ) - F.col("f1")
    return (
        scores_df.withColumn("drop", F.round(f1_drop, 14))
        .where(~is_baseline)
        .groupBy("task", F.expr(name_at(model.features, "feature_no")).alias("feature"))
        .agg(
            F.round(F.avg("drop"), 13).alias("permutation"),
            F.stddev_pop("drop").alias("permutation_std"),
        )
    )


def _average_rank(column: str) -> Column:
    tie_count = F.count("*").over(Window.partitionBy("task", column))
    return (
        F.rank().over(Window.partitionBy("task").orderBy(F.desc(column)))
        + (tie_count - 1) / 2
    )


def compare_importance_ranks(
    flows: DataFrame,
    model: ModelBundle,
    repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Rank features by gain and permutation importance; ``mover`` flags a gap of at least ``RANK_SHIFT_THRESHOLD`` ranks."""
    gain_df = compute_gain_importance(flows.sparkSession, model)
    importance_df = gain_df.join(
        compute_permutation_importance(flows, model, repeats, seed),
        ["task", "feature"],
        "left",
    ).fillna(0.0)
    return (
        importance_df.withColumns(
            {f"{name}_rank": _average_rank(name) for name in ("gain", "permutation")}
        )
        .withColumn("rank_shift", F.expr("gain_rank - permutation_rank"))
        .withColumn("mover", F.abs("rank_shift") >= RANK_SHIFT_THRESHOLD)
    )
