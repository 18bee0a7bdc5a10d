"""Classification metrics over a DataFrame of predictions.

The input has one row per flow and model, with ``task``, ``actual`` and ``predicted`` columns.
Operators group by the key columns that identify a model, so one job evaluates any number of models
and folds. The keys must include ``task``: binary scores are those of the attack class, and
multiclass scores are macro averages over the observed classes. 0/0 is treated as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.schema import ATTACK, BINARY, MULTI

MODEL_KEYS = ("task", "model")
METRICS = ("accuracy", "precision", "recall", "f1")
FOLD_STATISTICS = tuple(
    f"{metric}_{stat}" for metric in METRICS for stat in ("mean", "std")
)
ACCURACY_GAP_THRESHOLD = 0.05


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_scored_class() -> Column:
    """Return whether a row's ``class_name`` counts towards its task's scores."""
    return (F.col("task") != BINARY) | (F.col("class_name") == ATTACK)


def compute_confusion_counts(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Count rows per actual and predicted class. This is the only scan of the predictions that any metric needs.

    The result has at most classes x classes rows per model. Repartitioning it by task lets
    all later steps run without another shuffle.
    """
    return (
        predictions_df.groupBy(*keys, "actual", "predicted")
        .agg(F.count("*").alias("n_rows"))
        .repartition("task")
    )


def build_confusion_matrix(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return each model's dense confusion matrix, including zero counts, with each cell's share of its actual class."""
    sparse_df = (
        compute_confusion_counts(predictions_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr(
                "array_union(collect_set(actual), collect_set(predicted)) AS classes"
            ),
            F.expr(
                "map_from_entries(collect_list(struct(struct(actual, predicted), n_rows))) AS cells"
            ),
        )
    )
    dense_df = (
        sparse_df.withColumn("actual", F.explode(F.sort_array("classes")))
        .withColumn("predicted", F.explode(F.sort_array("classes")))
        .selectExpr(
            *keys,
            "actual",
            "predicted",
            "coalesce(cells[struct(actual, predicted)], 0) AS n_rows",
        )
    )
    return dense_df.withColumn(
        "row_share",
        _safe_divide(
            "n_rows", F.sum("n_rows").over(Window.partitionBy(*keys, "actual"))
        ),
    )


def _compute_class_scores(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    unpivot_sql = (
        "stack(2, actual, n_rows, 0L, if(actual = predicted, n_rows, 0L), predicted, 0L, n_rows, 0L) "
        "AS (class_name, support, predicted_rows, right_rows)"
    )
    counts_df = (
        compute_confusion_counts(predictions_df, keys)
        .selectExpr(*keys, unpivot_sql)
        .groupBy(*keys, "class_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", "predicted_rows", "right_rows")
            )
        )
    )
    return counts_df.withColumns(
        {
            "precision": _safe_divide("right_rows", "predicted_rows"),
            "recall": _safe_divide("right_rows", "support"),
            "f1": _safe_divide(
                F.expr("2 * right_rows"), F.expr("support + predicted_rows")
            ),
        }
    )


def build_per_class_report(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the support, prediction count, precision, recall and F1 of each class."""
    return _compute_class_scores(predictions_df, keys).drop("right_rows")


def compute_classification_metrics(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the row count, accuracy, precision, recall and F1 of each model."""
    macro_averages = [
        F.coalesce(F.avg(F.when(is_scored_class(), F.col(m))), F.lit(0.0)).alias(m)
        for m in METRICS[1:]
    ]
    return (
        _compute_class_scores(predictions_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("support").alias("n_rows"),
            F.expr("sum(right_rows) / sum(support) AS accuracy"),
            *macro_averages,
        )
    )


def compute_accuracy_gaps(scores_df: DataFrame) -> DataFrame:
    """Return accuracy minus F1 per model. A large gap means accuracy overstates how well the model detects attacks."""
    gap_window = Window.orderBy(F.desc("gap"), *MODEL_KEYS)
    gaps_df = scores_df.selectExpr(
        *MODEL_KEYS, "accuracy", "f1", "bround(accuracy - f1, 4) AS gap"
    )
    return gaps_df.withColumns(
        {
            "misleading": F.col("gap") > ACCURACY_GAP_THRESHOLD,
            "largest": F.row_number().over(gap_window) == 1,
        }
    )


def summarize_folds(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """For each model, return each metric's mean and population standard deviation across folds, and the per-fold F1."""
    fold_stats = [
        agg.alias(f"{m}_{stat}")
        for m in METRICS
        for stat, agg in (("mean", F.avg(m)), ("std", F.stddev_pop(m)))
    ]
    return (
        compute_classification_metrics(predictions_df, [*keys, "fold"])
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").cast("int").alias("n_folds"),
            *fold_stats,
            F.expr("min_by(fold, struct(round(f1, 9), fold)) AS worst_fold"),
            F.expr(
                "sort_array(collect_list(struct(fold, bround(f1, 5) AS f1))).f1 AS f1_folds"
            ),
        )
    )


def exceeds_fold_noise(margin: Column, stddev: Column, other_stddev: Column) -> Column:
    """Return whether a difference in mean F1 exceeds the sum of both models' standard deviations across folds."""
    return margin > stddev + other_stddev


def with_rank_and_lead(summary_df: DataFrame) -> DataFrame:
    """Rank the output of ``summarize_folds`` by mean F1 within each task, and compare each model with the next best."""
    rank_window = Window.partitionBy("task").orderBy(
        F.round("f1_mean", 9).desc(), "model"
    )
    ranked_df = summary_df.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "runner_up": F.lead("model").over(rank_window),
            "runner_up_f1": F.lead("f1_mean").over(rank_window),
            "runner_up_std": F.lead("f1_std").over(rank_window),
        }
    ).withColumn("margin", F.expr("f1_mean - runner_up_f1"))
    lead_exceeds_noise = exceeds_fold_noise(
        F.col("margin"), F.col("f1_std"), F.col("runner_up_std")
    )
    return ranked_df.withColumn(
        "lead_is_real", F.when(F.col("place") == 1, lead_exceeds_noise)
    )


def assess_best_model_lead(predictions_df: DataFrame) -> DataFrame:
    """For each task with at least two models, report whether the best model's lead exceeds fold-to-fold variation."""
    best_models_df = with_rank_and_lead(summarize_folds(predictions_df)).where(
        "place = 1 AND runner_up IS NOT NULL"
    )
    return best_models_df.selectExpr(
        "task",
        "model AS best_model",
        "runner_up",
        "f1_mean AS best_f1",
        "runner_up_f1",
        "margin",
        "f1_std + runner_up_std AS combined_spread",
        "lead_is_real",
    )


def compute_class_stability(predictions_df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each family's per-fold F1 with its mean and range. A family scores 0 in folds where it is absent."""
    scores_df = _compute_class_scores(
        predictions_df.where(F.col("task") == MULTI), [*MODEL_KEYS, "fold"]
    )
    fold_cols = [f"fold{fold}" for fold in range(1, n_folds + 1)]
    pivoted_df = scores_df.groupBy(*MODEL_KEYS, "class_name").agg(
        F.sum("support").alias("n_rows"),
        *(
            F.expr(f"max(if(fold = {fold}, f1, 0D)) AS {name}")
            for fold, name in enumerate(fold_cols, 1)
        ),
    )
    return pivoted_df.where("n_rows > 0").selectExpr(
        "model",
        "class_name",
        "n_rows",
        *fold_cols,
        f"({' + '.join(fold_cols)}) / {n_folds} AS f1_mean",
        f"greatest({', '.join(fold_cols)}) - least({', '.join(fold_cols)}) AS spread",
    )
