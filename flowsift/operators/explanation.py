"""Model explanations: per-flow Shapley values and the reports derived from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.functions.batches import (
    Columns,
    top_n_by_magnitude,
    map_vectors_top_n,
    map_to_struct,
    map_vectors,
    to_vectors,
)
from flowsift.models.bundle import ModelBundle
from flowsift.models.experiment import with_predicted_class
from flowsift.models.shapley import ShapleyExplainer, compute_base_values
from flowsift.operators import ordering, scoring
from flowsift.schema import ATTACK, BENIGN, BINARY

NUM_REASONS = 9
NUM_ALERT_REASONS = 6
NUM_SUMMARY_FEATURES = 15
NUM_GROUP_FEATURES = 5

# Magnitudes are rounded to this precision before ranking, so features that tie by symmetry keep their bundle order.
TIE_DECIMALS = 12


def compute_shapley_values(flows: DataFrame, model: ModelBundle) -> Column:
    """Return an array column with one Shapley value per model feature, concatenated by class for multiclass models."""
    return map_vectors(
        scoring.build_model_input(flows, model),
        len(model.features),
        ShapleyExplainer(model).contributions,
    )


def _with_contributions(flows: DataFrame, detector: ModelBundle) -> DataFrame:
    return flows.withColumns(
        {
            "feature_values": scoring.build_model_input(flows, detector),
            "contributions": compute_shapley_values(flows, detector),
        }
    )


def _explode_contributions(
    explained_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode to one row per flow and feature, with ``feature_no``, ``feature_value`` and ``contribution``."""
    pairs = F.posexplode(F.arrays_zip("feature_values", "contributions")).alias(
        "feature_no", "pair"
    )
    exploded_df = explained_df.select(*passthrough_cols, pairs)
    return exploded_df.withColumns(
        {
            "feature_value": F.col("pair.feature_values"),
            "contribution": F.col("pair.contributions"),
        }
    ).drop("pair")


def _feature_name_column(model: ModelBundle) -> Column:
    return F.expr(cells.name_at(model.features, "feature_no")).alias("feature")


def _with_top_contributions(
    flows: DataFrame, detector: ModelBundle, n: int
) -> DataFrame:
    """Add a ``largest`` struct with the feature indices and values of the top ``n`` contributions by magnitude."""
    vectors = scoring.build_model_input(flows, detector)
    explain_fn = ShapleyExplainer(detector).contributions
    return flows.withColumn(
        "largest",
        map_vectors_top_n(vectors, len(detector.features), explain_fn, n, TIE_DECIMALS),
    )


def compute_feature_contributions(flows: DataFrame, detector: ModelBundle) -> DataFrame:
    """Decompose each flow's margin into the base value and one contribution per feature, in log-odds."""
    explained_df = _with_contributions(
        flows.withColumn("margin", scoring.margins(flows, detector)[0]), detector
    )
    base_value = F.lit(float(compute_base_values(detector)[0])).alias("base_value")
    exploded_df = _explode_contributions(explained_df, "flow_id", "margin")
    return exploded_df.select(
        "flow_id",
        _feature_name_column(detector),
        "feature_value",
        "contribution",
        base_value,
        "margin",
    )


def with_reasons(
    flows: DataFrame, detector: ModelBundle, n: int = NUM_REASONS
) -> DataFrame:
    """Add ``reasons``, the top ``n`` features by absolute contribution, and the first one's ``top_contribution``."""
    reason_cols = {
        "reasons": cells.names_at(detector.features, "largest.places", n),
        "top_contribution": F.col("largest.values")[0],
    }
    return (
        _with_top_contributions(flows, detector, n)
        .withColumns(reason_cols)
        .drop("largest")
    )


def build_reason_codes(
    flows: DataFrame,
    detector: ModelBundle,
    n: int = NUM_REASONS,
    passthrough_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per flow and reason, with its feature value, direction and magnitude relative to the top reason."""
    reasons_df = (
        _with_top_contributions(flows, detector, n)
        .withColumn("feature_values", scoring.build_model_input(flows, detector))
        .select("*", F.posexplode("largest.places").alias("position", "feature_no"))
        .selectExpr(
            "*",
            "largest.values[position] AS contribution",
            "abs(largest.values[0]) AS top_size",
        )
    )
    return reasons_df.select(
        "flow_id",
        *passthrough_cols,
        F.expr("position + 1 AS place"),
        _feature_name_column(detector),
        F.expr("nanvl(feature_values[feature_no], NULL) AS feature_value"),
        "contribution",
        F.expr("contribution > 0 AS toward_attack"),
        F.expr("abs(contribution) / if(top_size = 0, 1, top_size) AS relative_size"),
    )


def with_full_verdict(flows: DataFrame, models: scoring.Models) -> DataFrame:
    """Add the verdict, confidence, most likely attack families (for alerts) and signed reasons in a single pass."""
    cascade = scoring.Cascade(models)
    detector = cascade.detector
    explainer = ShapleyExplainer(cascade.detector)

    def score_and_explain(values: np.ndarray) -> Columns:
        inputs = cascade.input_of(detector, values)
        top_indices, contributions = top_n_by_magnitude(
            explainer.contributions(inputs), NUM_REASONS, TIE_DECIMALS
        )
        return {
            **cascade.judge(values),
            "reasons": to_vectors(top_indices),
            "reason_values": to_vectors(
                np.take_along_axis(inputs, top_indices, axis=1)
            ),
            "contributions": to_vectors(contributions),
        }

    schema = f"{cascade.COLUMNS}, reasons array<int>, reason_values array<double>, contributions array<double>"
    scored_df = flows.withColumn(
        "judged",
        map_to_struct(
            cascade.vectors(flows), len(cascade.features), score_and_explain, schema
        ),
    )
    flattened_df = scoring.with_verdict_from_probability(
        scored_df.select("*", "judged.*").drop("judged")
    )
    return flattened_df.withColumn(
        "reasons", cells.names_at(detector.features, "reasons", NUM_REASONS)
    )


def triage(flows: DataFrame, models: scoring.Models) -> DataFrame:
    """Return each flow's verdict, confidence, correctness, likely attack types and reasons."""
    if "label_grouped" not in flows.columns:
        flows = flows.withColumn("label_grouped", F.lit(None).cast("string"))
    is_correct = (F.col("verdict") == labels.class_name(BINARY)).alias("correct")
    scored_df = with_full_verdict(flows, models)
    return scored_df.select(
        "flow_id", "verdict", "confidence", is_correct, "attack_types", "reasons"
    )


def top_alert(
    flows: DataFrame, detector: ModelBundle, n: int = NUM_ALERT_REASONS
) -> DataFrame:
    """Return the top ``n`` reasons for the labelled attack with the highest detector score."""
    attacks_df = flows.where("label_binary = 1")
    sorted_df = attacks_df.withColumn(
        "margin", scoring.margins(attacks_df, detector)[0]
    ).orderBy(F.desc("margin"), "flow_id")
    top_attack_df = sorted_df.limit(1).withColumn(
        "attack_probability", F.expr("1 / (1 + exp(-margin))")
    )
    return build_reason_codes(
        top_attack_df, detector, n, ("attack_probability",)
    ).selectExpr(
        "place",
        "flow_id",
        "attack_probability",
        "feature",
        "feature_value",
        "contribution",
        f"if(toward_attack, 'toward {ATTACK}', 'toward {BENIGN}') AS direction",
    )


def summarize_contributions(
    flows: DataFrame, detector: ModelBundle, n: int = NUM_SUMMARY_FEATURES
) -> DataFrame:
    """Return the top ``n`` features by mean absolute contribution, with each one's value-contribution correlation."""
    stddev_product = F.stddev_pop("feature_value") * F.stddev_pop("contribution")
    feature_stats_df = (
        _explode_contributions(_with_contributions(flows, detector))
        .groupBy("feature_no")
        .agg(
            F.avg(F.abs("contribution")).alias("mean_abs"),
            F.avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("lowest"),
            F.max("contribution").alias("highest"),
            F.try_divide(
                F.covar_pop("feature_value", "contribution"), stddev_product
            ).alias("correlation"),
        )
    )
    rank = F.row_number().over(
        Window.orderBy(F.round("mean_abs", TIE_DECIMALS).desc(), "feature_no")
    )
    return feature_stats_df.select(
        rank.alias("place"),
        _feature_name_column(detector),
        "mean_abs",
        "mean_contribution",
        "lowest",
        "highest",
        F.expr("if(highest - lowest < 1e-9, NULL, correlation) AS value_correlation"),
    ).where(F.col("place") <= n)


def rank_features_by_group(
    flows: DataFrame, detector: ModelBundle, n: int = NUM_GROUP_FEATURES
) -> DataFrame:
    """Rank features by absolute mean contribution per family and verdict, so misclassified flows are grouped separately."""
    group_cols = ["label_grouped", "verdict"]
    means_df = (
        _explode_contributions(
            _with_contributions(scoring.with_verdict(flows, detector), detector),
            *group_cols,
        )
        .groupBy(*group_cols, "feature_no")
        .agg(
            F.count("*").alias("n_flows"),
            F.avg("contribution").alias("mean_contribution"),
        )
    )
    order_cols = [
        F.round(F.abs("mean_contribution"), TIE_DECIMALS).desc(),
        "feature_no",
    ]
    top_features_df = ordering.top_n_per_group(means_df, group_cols, order_cols, n)
    return top_features_df.select(
        *group_cols,
        "place",
        _feature_name_column(detector),
        "n_flows",
        "mean_contribution",
    )


def compute_family_attribution(flows: DataFrame, classifier: ModelBundle) -> DataFrame:
    """Per flow and feature, return the absolute contribution summed over families and the signed one for the predicted family."""
    n_features = len(classifier.features)
    explained_df = flows.select(
        "flow_id",
        scoring.margins(flows, classifier).alias("margins"),
        compute_shapley_values(flows, classifier).alias("contributions"),
    )
    exploded_df = with_predicted_class(explained_df, "margins").withColumn(
        "feature_no", F.expr(f"explode(sequence(0, {n_features - 1}))")
    )
    attribution_sql = " + ".join(
        f"abs(contributions[{class_no * n_features} + feature_no])"
        for class_no in range(len(classifier.classes))
    )
    return exploded_df.select(
        "flow_id",
        _feature_name_column(classifier),
        F.expr(attribution_sql).alias("attribution"),
        F.expr(cells.name_at(classifier.classes, "predicted_no")).alias("predicted"),
        F.expr(
            f"contributions[predicted_no * {n_features} + feature_no] AS predicted_contribution"
        ),
    )
