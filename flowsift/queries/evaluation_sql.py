"""DuckDB SQL reference implementations of the evaluation queries, used as test oracles."""

from __future__ import annotations


def build_metric_ctes(table: str, group_keys: str) -> str:
    """Build the CTEs ``per_class`` and ``overall`` with classification metrics per group of a predictions table."""
    mean_exprs = ", ".join(
        f"coalesce(avg({metric}) FILTER (task = 'multi' OR class_name = 'ATTACK'), 0) AS {metric}"
        for metric in ("precision", "recall", "f1")
    )
    return f"""
classes AS (SELECT {group_keys}, actual AS class_name FROM {table} UNION SELECT {group_keys}, predicted FROM {table}),
per_class AS (
    SELECT {group_keys}, class_name, count(*) FILTER (actual = class_name) AS support,
           count(*) FILTER (predicted = class_name) AS predicted_rows,
           count(*) FILTER (actual = class_name AND predicted = class_name) AS hits,
           hits / greatest(predicted_rows, 1) AS precision, hits / greatest(support, 1) AS recall,
           2 * hits / (support + predicted_rows) AS f1
    FROM classes JOIN {table} USING ({group_keys}) GROUP BY {group_keys}, class_name
),
overall AS (
    SELECT {group_keys}, sum(support)::bigint AS n_rows, sum(hits) / sum(support) AS accuracy, {mean_exprs}
    FROM per_class GROUP BY {group_keys}
)
"""


def build_ranking_ctes(table: str, group_keys: str) -> str:
    """Build the CTEs ``points`` (one per distinct score) and ``areas`` (rank-sum AUC and average precision per class)."""
    return f"""
ranked AS (
    SELECT {group_keys}, class_name, probability AS score, actual = class_name AS is_positive,
           count(*) OVER from_top AS flagged, count(*) FILTER (actual = class_name) OVER from_top AS caught,
           count(*) OVER whole AS n, count(*) FILTER (actual = class_name) OVER whole AS all_positives,
           (rank() OVER from_bottom + count(*) OVER from_bottom) / 2 AS mid_rank
    FROM (SELECT {group_keys}, actual, unnest(scores, recursive := true) FROM {table})
    WHERE task = 'multi' OR class_name = 'ATTACK'
    WINDOW whole AS (PARTITION BY {group_keys}, class_name),
           from_top AS (PARTITION BY {group_keys}, class_name ORDER BY probability DESC),
           from_bottom AS (PARTITION BY {group_keys}, class_name ORDER BY probability)
),
points AS (
    SELECT {group_keys}, score, flagged, caught, n, all_positives, [count(*), count(*) FILTER (is_positive)] AS step
    FROM ranked WHERE task = 'binary' GROUP BY ALL
),
areas AS (
    SELECT {group_keys}, class_name, count(*) FILTER (is_positive) AS positives, count(*) - positives AS negatives,
           (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc,
           avg(caught / flagged) FILTER (is_positive) AS average_precision
    FROM ranked GROUP BY {group_keys}, class_name
)
"""


def _macro_average_expr(metric: str) -> str:
    model_window = "OVER (PARTITION BY task, model)"
    return f"if(count({metric}) {model_window} = count(*) {model_window}, avg({metric}) {model_window}, NULL) AS macro_{metric}"


_POOLED_METRIC_CTES = build_metric_ctes("predictions", "task, model")
_FOLD_METRIC_CTES = build_metric_ctes("predictions", "task, model, fold")
_RANKING_CTES = build_ranking_ctes("predictions", "task, model")

CLASSIFICATION_METRICS = f"WITH {_POOLED_METRIC_CTES} SELECT * FROM overall"

PER_CLASS_REPORT = f"WITH {_POOLED_METRIC_CTES} SELECT * EXCLUDE (hits) FROM per_class"

CONFUSION_MATRIX = f"""
WITH {_POOLED_METRIC_CTES},
pairs AS (
    SELECT task, model, a.class_name AS actual, b.class_name AS predicted, a.support
    FROM per_class a JOIN classes b USING (task, model)
)
SELECT task, model, actual, predicted, count(flow_id) AS n_rows, n_rows / greatest(support, 1) AS row_share
FROM pairs LEFT JOIN predictions USING (task, model, actual, predicted) GROUP BY task, model, actual, predicted, support
"""

ACCURACY_GAPS = f"""
WITH {_POOLED_METRIC_CTES}, gaps AS (SELECT task, model, accuracy, f1, round_even(accuracy - f1, 4) AS gap FROM overall)
SELECT *, gap > 0.05 AS misleading, row_number() OVER (ORDER BY gap DESC, task, model) = 1 AS largest FROM gaps
"""

ROC_CURVE = f"""
WITH {_RANKING_CTES},
kept AS (
    SELECT model, caught, flagged, score, n, all_positives FROM points
    WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR step IS DISTINCT FROM lead(step) OVER falling
    UNION ALL SELECT DISTINCT model, 0, 0, NULL, n, all_positives FROM points
)
SELECT model, caught AS true_positives, flagged - caught AS false_positives, score AS threshold,
       caught / nullif(all_positives, 0) AS tpr, (flagged - caught) / nullif(n - all_positives, 0) AS fpr
FROM kept
"""

PRECISION_RECALL_CURVE = f"""
WITH {_RANKING_CTES}
SELECT model, flagged, score AS threshold, caught / flagged AS precision, caught / nullif(all_positives, 0) AS recall,
       all_positives / n AS baseline
FROM points
UNION ALL SELECT DISTINCT model, 0, NULL, 1, 0, all_positives / n FROM points
"""

ROC_AREAS = f"WITH {_RANKING_CTES} SELECT task, model, class_name, positives, negatives, auc, {_macro_average_expr('auc')} FROM areas"

AVERAGE_PRECISION = f"""
WITH {_RANKING_CTES} SELECT task, model, class_name, positives, average_precision, {_macro_average_expr("average_precision")} FROM areas
"""

FOLD_SUMMARY = f"""
WITH {_FOLD_METRIC_CTES}
SELECT task, model, count(*)::int AS n_folds,
       avg(accuracy) AS accuracy_mean, stddev_pop(accuracy) AS accuracy_std,
       avg(precision) AS precision_mean, stddev_pop(precision) AS precision_std,
       avg(recall) AS recall_mean, stddev_pop(recall) AS recall_std,
       avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std, first(fold ORDER BY round(f1, 9), fold) AS worst_fold
FROM overall GROUP BY task, model
"""

CLASS_STABILITY = f"""
WITH {_FOLD_METRIC_CTES}
SELECT model, class_name, sum(support)::bigint AS n_rows,
       {", ".join(f"coalesce(max(f1) FILTER (fold = {fold}), 0) AS fold{fold}" for fold in range(1, 6))},
       sum(f1) / 5 AS f1_mean, max(f1) - if(count(*) = 5, min(f1), 0) AS spread
FROM per_class WHERE task = 'multi' GROUP BY model, class_name HAVING n_rows > 0
"""

BEST_MODEL_COMPARISON = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY task ORDER BY round(f1_mean, 9) DESC, model) AS place
    FROM ({FOLD_SUMMARY})
)
SELECT task, a.model AS best_model, b.model AS runner_up, a.f1_mean AS best_f1, b.f1_mean AS runner_up_f1,
       a.f1_mean - b.f1_mean AS margin, a.f1_std + b.f1_std AS combined_spread, margin > combined_spread AS lead_is_real
FROM placed a JOIN placed b USING (task) WHERE a.place = 1 AND b.place = 2
"""
