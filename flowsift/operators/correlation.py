"""Single-scan Pearson correlation, with feature ranking and redundancy detection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.functions.batches import to_matrix
from flowsift.functions.cells import as_vector
from flowsift.session import create_local_df

REDUNDANCY_THRESHOLD = 0.95

_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, product double"


def compute_correlation_matrix(
    flows: DataFrame, columns: Sequence[str]
) -> pd.DataFrame:
    """Return the correlation matrix of finite-valued columns, with NaN where either column is constant.

    Each task reduces its partition to means and co-moments, which Spark merges per column pair.
    Centring preserves precision for columns that are very large, very small or far from zero.
    """
    vectors_df = flows.select(as_vector(columns).alias("vector"))
    pair_window = Window.partitionBy("a", "b")
    # Subtract the minimum partition mean so that a constant column has exactly zero variance.
    partial_moments_df = vectors_df.mapInArrow(
        _accumulate_moments, _MOMENTS_SCHEMA
    ).withColumns(
        {
            mean_col: F.col(mean_col) - F.min(mean_col).over(pair_window)
            for mean_col in ("mean_a", "mean_b")
        }
    )
    comoments_df = partial_moments_df.groupBy("a", "b").agg(
        F.expr(
            "sum(product + n * mean_a * mean_b) - sum(n * mean_a) * sum(n * mean_b) / sum(n)"
        )
    )
    comoments = np.zeros((len(columns), len(columns)))
    for a, b, comoment in comoments_df.collect():
        comoments[a, b] = comoments[b, a] = comoment
    norms = np.sqrt(np.where(comoments.diagonal() > 0, comoments.diagonal(), np.nan))
    corr_matrix = np.clip(comoments / np.outer(norms, norms), -1.0, 1.0)
    np.fill_diagonal(corr_matrix, norms / norms)
    return pd.DataFrame(corr_matrix, index=list(columns), columns=list(columns))


def _accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's means and co-moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n, shift, mean, comoments = 0, None, 0.0, 0.0
    for batch in filter(len, batches):
        values = to_matrix(batch["vector"], -1).T.copy()
        shift = values[:, 0].copy() if shift is None else shift
        values -= shift[:, None]
        batch_mean = values.mean(axis=1)
        values -= batch_mean[:, None]
        delta = batch_mean - mean
        batch_fraction = len(batch) / (n + len(batch))
        comoments = (
            comoments + values @ values.T + np.outer(delta, delta) * n * batch_fraction
        )
        mean = mean + delta * batch_fraction
        n = n + len(batch)
    if n:
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(shift)))
        mean = shift + mean
        counts = np.full(len(a), float(n))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": counts,
                "mean_a": mean[a],
                "mean_b": mean[b],
                "product": comoments[a, b],
            }
        )


def rank_by_target_correlation(corr_matrix: pd.DataFrame, target: str) -> pd.Series:
    """Return absolute correlations with the target in descending order, breaking ties by column order."""
    abs_corr = corr_matrix[target].drop(target).dropna().abs()
    return abs_corr.iloc[np.argsort(-abs_corr.round(9).to_numpy(), kind="stable")]


def to_correlation_pairs(
    spark: SparkSession, corr_matrix: pd.DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the signed correlation of every ordered pair of ``features``."""
    rows = [(a, b, corr_matrix.at[a, b]) for a in features for b in features]
    return create_local_df(spark, rows, "feature_a string, feature_b string, r double")


def redundant_features(
    flows: DataFrame, features: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return features highly correlated with an earlier retained feature, each with its first such match."""
    abs_corr = compute_correlation_matrix(flows, features).abs()
    retained_features, dropped_rows = [], []
    for feature in features:
        duplicate_of = next(
            (
                candidate
                for candidate in retained_features
                if abs_corr.at[feature, candidate] > threshold
            ),
            None,
        )
        if duplicate_of is None:
            retained_features.append(feature)
        else:
            dropped_rows.append(
                (
                    feature,
                    duplicate_of,
                    round(float(abs_corr.at[feature, duplicate_of]), 4),
                )
            )
    return create_local_df(
        flows.sparkSession,
        dropped_rows,
        "dropped string, duplicate_of string, correlation double",
    )
