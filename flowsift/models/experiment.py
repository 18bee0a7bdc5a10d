"""Training and evaluation setup for a classifier: one task, its features, and one or more folds."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.errors import LabelError, InsufficientFlowsError
from flowsift.functions import cells, labels
from flowsift.functions.batches import map_vectors
from flowsift.operators import sampling
from flowsift.schema import (
    ATTACK,
    BENIGN,
    BINARY,
    SEED,
    held_out_side,
    require_features,
    train_side,
)
from flowsift.session import map_concurrently, materialize, spread, union_all

PARTITION_ROWS = 500_000

_FIT_COUNTER = itertools.count()

Hyperparams = Mapping[str, Any]

# A fitted classifier adds predicted_no and probabilities (null if unsupported) columns to vectorized flows.
Classifier = Callable[[DataFrame], DataFrame]
Resampler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Fold:
    """Training and held-out flows, both with columns flow_id, vector, actual, class_no and weight.

    When folds overlap, ``train`` is the shared ``pool`` excluding the flows whose ``fold`` equals ``left_out``.
    """

    train: DataFrame
    held_out: DataFrame
    class_sizes: Mapping[int, int]
    pool: DataFrame | None = None
    left_out: int | None = None

    @classmethod
    def of_pool(
        cls, pool: DataFrame, held_out_fold: int, class_sizes: Mapping[int, int]
    ) -> Fold:
        is_held_out = F.col("fold") == held_out_fold
        train, held_out = (
            pool.where(condition).drop("fold")
            for condition in (~is_held_out, is_held_out)
        )
        return cls(train, held_out, class_sizes, pool, held_out_fold)

    @property
    def train_rows(self) -> int:
        return sum(self.class_sizes.values())


@dataclass(frozen=True)
class Experiment:
    """A task and its folds. ``classes`` are ordered by class_no; ``train_rows`` is the count before the fold split."""

    task: str
    features: list[str]
    classes: list[str]
    train_rows: int
    folds: list[Fold]
    seed: int = SEED

    @property
    def spark(self) -> SparkSession:
        return self.folds[0].train.sparkSession

    @classmethod
    def holdout(
        cls, split_df: DataFrame, task: str, features: Sequence[str], seed: int = SEED
    ) -> Experiment:
        """Create a single-fold experiment from a train/test split."""
        class_sizes = _count_training_classes(train_side(split_df), task)
        train, held_out = (
            vectorize(select_side(split_df), task, features, list(class_sizes))
            for select_side in (train_side, held_out_side)
        )
        fold = Fold(train, spread(held_out), dict(enumerate(class_sizes.values())))
        return cls(
            task, list(features), list(class_sizes), fold.train_rows, [fold], seed
        )

    @classmethod
    def cross_validation(
        cls,
        flows: DataFrame,
        task: str,
        features: Sequence[str],
        n_folds: int,
        seed: int = SEED,
    ) -> Experiment:
        """Create a cross-validation experiment with ``n_folds`` class-stratified folds."""
        class_sizes = _count_training_classes(flows, task)
        vectors_df = vectorize(flows, task, features, list(class_sizes))
        pool = materialize(
            sampling.stratified_folds(vectors_df, n_folds, "actual", seed)
        )
        held_out_sizes = sampling.compute_fold_sizes(class_sizes, n_folds)
        folds = [
            Fold.of_pool(
                pool,
                fold + 1,
                {
                    class_no: n - held_out_sizes[name][fold]
                    for class_no, (name, n) in enumerate(class_sizes.items())
                },
            )
            for fold in range(n_folds)
        ]
        return cls(
            task,
            list(features),
            list(class_sizes),
            sum(class_sizes.values()),
            folds,
            seed,
        )

    def resampled(self, resampler: Resampler) -> Experiment:
        """Resample each fold's training flows independently, leaving the held-out flows unchanged."""

        def resample_fold(fold: Fold) -> Fold:
            train = materialize(resampler(fold.train))
            return Fold(train, fold.held_out, sampling.class_sizes(train, "class_no"))

        return replace(
            self, folds=map_concurrently(self.spark, resample_fold, self.folds)
        )

    def predict(self, classifiers: Iterable[Classifier]) -> DataFrame:
        """Apply one classifier per fold and return the prediction log: flow_id, task, fold, actual, predicted, scores."""
        predictions = union_all(
            classify(fold.held_out).selectExpr(
                "flow_id",
                f"{fold_no} AS fold",
                "actual",
                "predicted_no",
                "probabilities",
            )
            for fold_no, (fold, classify) in enumerate(
                zip(self.folds, classifiers, strict=True), 1
            )
        )
        return to_prediction_log(predictions, self.task, self.classes)


def get_task_classes(task: str, observed_classes: Iterable[str]) -> list[str]:
    """Return a task's classes in class_no order: BENIGN and ATTACK, or the families sorted by code point."""
    return [BENIGN, ATTACK] if task == BINARY else sorted(observed_classes)


def _count_training_classes(flows: DataFrame, task: str) -> dict[str, int]:
    class_sizes = sampling.class_sizes(flows, labels.class_name(task))
    if None in class_sizes:
        raise LabelError("Every training flow needs a label_grouped")
    if len(class_sizes) < 2:
        raise InsufficientFlowsError(
            f"The {task} task needs training flows of two or more classes, but has {list(class_sizes)}"
        )
    return {name: class_sizes[name] for name in get_task_classes(task, class_sizes)}


def vectorize(
    flows: DataFrame,
    task: str,
    features: Sequence[str],
    classes: Sequence[str],
    *extra_cols: Column,
) -> DataFrame:
    """Convert labelled flows to the classifier input schema. A class not in ``classes`` gets class_no -1."""
    require_features(flows, features)
    actual = labels.class_name(task)
    return flows.select(
        "flow_id",
        cells.as_vector(features).alias("vector"),
        actual.alias("actual"),
        (F.array_position(F.lit(list(classes)), actual) - 1)
        .cast("int")
        .alias("class_no"),
        F.lit(1.0).alias("weight"),
        *extra_cols,
    )


@contextmanager
def cached(train: DataFrame, rows: int) -> Iterator[DataFrame]:
    """Persist flows for an iterative fit, with partitioning and sort order that depend only on the data."""
    n_partitions = max(1, math.isqrt(rows) // 35, math.ceil(rows / PARTITION_ROWS))
    # Spark caches by logical plan. A unique fit_no stops one fit from unpersisting flows that another is using.
    df = train.repartition(n_partitions, "flow_id").sortWithinPartitions("flow_id")
    df = df.withColumn("fit_no", F.lit(next(_FIT_COUNTER)))
    try:
        yield df.persist()
    finally:
        df.unpersist()


def to_prediction_log(
    predictions: DataFrame, task: str, classes: Sequence[str]
) -> DataFrame:
    """Replace predicted_no and probabilities with the task, the predicted class name and per-class scores."""
    scores = cells.array_expr(
        f"named_struct('class_name', {cells.text(name)}, 'probability', probabilities[{class_no}])"
        for class_no, name in enumerate(classes)
    )
    return predictions.selectExpr(
        "*",
        f"{cells.text(task)} AS task",
        f"{cells.name_at(classes, 'predicted_no')} AS predicted",
        f"if(isnull(probabilities), NULL, {scores}) AS scores",
    ).drop("predicted_no", "probabilities")


def with_predicted_class(
    flows: DataFrame, scores_col: str = "probabilities"
) -> DataFrame:
    """Add predicted_no as the argmax of ``scores_col``, breaking ties by lowest index."""
    return flows.withColumn(
        "predicted_no",
        F.expr(f"int(array_position({scores_col}, array_max({scores_col})) - 1)"),
    )


def make_classifier(
    predict_proba: Callable[[np.ndarray], np.ndarray], n_features: int
) -> Classifier:
    """Create a classifier from a function that maps a batch of feature vectors to class probabilities."""
    return lambda flows: with_predicted_class(
        flows.withColumn(
            "probabilities", map_vectors("vector", n_features, predict_proba)
        )
    )
