"""Inference with the saved models. Scoring is row-wise, so it works on both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.functions.batches import (
    Columns,
    top_n_by_magnitude,
    map_vectors_top_n,
    map_to_struct,
    map_vectors,
)
from flowsift.functions.cells import quoted
from flowsift.models.bundle import ModelBundle
from flowsift.models.experiment import to_prediction_log, with_predicted_class
from flowsift.operators import distributions, ordering
from flowsift.schema import ATTACK, BENIGN, BINARY, MULTI, require_features
from flowsift.session import collect_small, spread

ALERT_THRESHOLD = 0.5
NUM_TOP_ATTACK_TYPES = 3

Models = Mapping[str, ModelBundle]


class Cascade:
    """Two-stage classifier over a shared feature vector. The family classifier only scores flows the detector flags."""

    COLUMNS = "attack_probability double, attack_types array<string>, type_probabilities array<double>"

    def __init__(self, models: Models, n_types: int = NUM_TOP_ATTACK_TYPES):
        self.detector = models[BINARY]
        self.namer = models[MULTI]
        self.n_types = n_types
        self.features = list(
            dict.fromkeys([*self.detector.features, *self.namer.features])
        )

    def vectors(self, flows: DataFrame) -> Column:
        require_features(flows, self.features)
        return cells.as_vector(self.features)

    def input_of(self, model: ModelBundle, feature_matrix: np.ndarray) -> np.ndarray:
        return feature_matrix[:, [self.features.index(name) for name in model.features]]

    def judge(self, feature_matrix: np.ndarray) -> Columns:
        """Return the attack probability and the top families with their probabilities (empty lists for non-alerts)."""
        attack_probs = self.detector.probabilities(
            self.input_of(self.detector, feature_matrix)
        )[:, 1]
        is_flagged = attack_probs >= ALERT_THRESHOLD
        top_indices, top_probs = top_n_by_magnitude(
            self.namer.probabilities(
                self.input_of(self.namer, feature_matrix[is_flagged])
            ),
            self.n_types,
        )
        offsets = np.append(0, np.cumsum(is_flagged) * top_indices.shape[1]).astype(
            np.int32
        )
        return {
            "attack_probability": attack_probs,
            "attack_types": pa.ListArray.from_arrays(
                offsets, pa.array(self.namer.classes).take(top_indices.ravel())
            ),
            "type_probabilities": pa.ListArray.from_arrays(offsets, top_probs.ravel()),
        }


def build_model_input(flows: DataFrame, model: ModelBundle) -> Column:
    """Assemble the feature vector by column name, in the order the model expects. Raises if a feature is missing."""
    require_features(flows, model.features)
    return cells.as_vector(model.features)


def margins(flows: DataFrame, model: ModelBundle) -> Column:
    return map_vectors(
        build_model_input(flows, model), len(model.features), model.margins
    )


def probabilities(flows: DataFrame, model: ModelBundle) -> Column:
    """Return an array column with the predicted probability of each class."""
    return map_vectors(
        build_model_input(flows, model), len(model.features), model.probabilities
    )


def is_alert(probability_expr: str = "attack_probability") -> Column:
    return F.expr(probability_expr) >= ALERT_THRESHOLD


def with_verdict_from_probability(scored_df: DataFrame) -> DataFrame:
    """Add verdict by thresholding attack_probability, and confidence as the probability of that verdict."""
    attack_prob = F.col("attack_probability")
    return scored_df.withColumns(
        {
            "verdict": F.when(is_alert(), ATTACK).otherwise(BENIGN),
            "confidence": F.when(is_alert(), attack_prob).otherwise(1 - attack_prob),
        }
    )


def deduplicate_live_flows(live_flows: DataFrame) -> DataFrame:
    """Return one row per flow. Redeliveries are exact duplicates, so a plain distinct drops them before the shuffle."""
    return spread(live_flows.distinct(), like=live_flows)


def with_verdict(flows: DataFrame, detector: ModelBundle) -> DataFrame:
    """Add attack_probability, verdict and confidence."""
    return with_verdict_from_probability(
        flows.withColumn("attack_probability", probabilities(flows, detector)[1])
    )


def filter_alerts(flows: DataFrame, detector: ModelBundle) -> DataFrame:
    return with_verdict(flows, detector).where(is_alert())


def with_attack_types(
    flows: DataFrame, family_classifier: ModelBundle, n: int = NUM_TOP_ATTACK_TYPES
) -> DataFrame:
    """Add attack_types and type_probabilities for the ``n`` most probable families, which may include BENIGN."""
    top_classes = map_vectors_top_n(
        build_model_input(flows, family_classifier),
        len(family_classifier.features),
        family_classifier.probabilities,
        n,
    )
    type_cols = {
        "attack_types": cells.names_at(
            family_classifier.classes, "likeliest.places", n
        ),
        "type_probabilities": F.col("likeliest.values"),
    }
    return (
        flows.withColumn("likeliest", top_classes)
        .withColumns(type_cols)
        .drop("likeliest")
    )


def with_attack_type(flows: DataFrame, family_classifier: ModelBundle) -> DataFrame:
    """Add the most probable family as attack_type, along with its type_probability."""
    top_type_exprs = [
        "attack_types[0] AS attack_type",
        "type_probabilities[0] AS type_probability",
    ]
    return (
        with_attack_types(flows, family_classifier, 1)
        .selectExpr("*", *top_type_exprs)
        .drop("attack_types", "type_probabilities")
    )


def ranked_attack_types(flows: DataFrame, models: Models) -> DataFrame:
    """Return one row per alert and top-ranked family. Deduplication runs after filtering to alerts."""
    classified_df = with_attack_types(
        filter_alerts(flows, models[BINARY]).distinct(), models[MULTI]
    )
    exploded_df = classified_df.select(
        "flow_id",
        "type_probabilities",
        F.posexplode("attack_types").alias("index", "class_name"),
    )
    return exploded_df.selectExpr(
        "flow_id",
        "index + 1 AS place",
        "class_name",
        "type_probabilities[index] AS probability",
    )


def with_prediction(flows: DataFrame, model: ModelBundle) -> DataFrame:
    """Add task, actual, predicted and scores to labelled flows."""
    scored_df = flows.withColumns(
        {
            "actual": labels.class_name(model.task),
            "probabilities": probabilities(flows, model),
        }
    )
    if model.task == BINARY:
        predicted_df = scored_df.withColumn(
            "predicted_no", is_alert("probabilities[1]").cast("int")
        )
    else:
        predicted_df = with_predicted_class(scored_df)
    return to_prediction_log(predicted_df, model.task, model.classes)


def build_prediction_log(flows: DataFrame, model: ModelBundle) -> DataFrame:
    """Score labelled flows with a saved model and return predictions in the schema the metrics expect."""
    return with_prediction(flows, model).select(
        "flow_id", "task", "actual", "predicted", "scores"
    )


def compute_default_values(
    flows: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's exact median, or 0 if there are no flows."""
    require_features(flows, features)
    median_rows = collect_small(
        distributions.compute_exact_medians(flows, features), "features"
    )
    return {
        **dict.fromkeys(features, 0.0),
        **{row.feature: row.median_value for row in median_rows},
    }


def impute_missing_features(
    flows: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Impute null and NaN features and list them in ``defaulted``, in ``defaults`` order. Infinities are unchanged."""
    require_features(flows, defaults)
    dtypes = dict(flows.dtypes)
    missing_exprs = {name: cells.is_missing(name, dtypes[name]) for name in defaults}
    imputed_cols = {
        c: F.expr(f"if({is_missing}, {cells.double_literal(defaults[c])}, {quoted(c)})")
        for c, is_missing in missing_exprs.items()
    }
    imputed_names_expr = cells.array_expr(
        f"if({is_missing}, {cells.text(name)}, NULL)"
        for name, is_missing in missing_exprs.items()
    )
    return flows.withColumn(
        "defaulted", F.array_compact(F.expr(imputed_names_expr))
    ).withColumns(imputed_cols)


def with_imputed_verdict(
    flows: DataFrame, detector: ModelBundle, defaults: Mapping[str, float]
) -> DataFrame:
    """Score flows after imputing missing features; add n_defaults and whether imputation changed the verdict."""
    fill_values = np.array([defaults[name] for name in detector.features])

    def score_batch(feature_matrix: np.ndarray) -> Columns:
        is_missing = np.isnan(feature_matrix)
        attack_probs = detector.probabilities(
            np.where(is_missing, fill_values, feature_matrix)
        )[:, 1]
        unimputed_probs = attack_probs.copy()
        has_missing = is_missing.any(axis=1)
        unimputed_probs[has_missing] = detector.probabilities(
            feature_matrix[has_missing]
        )[:, 1]
        verdict_changed = (attack_probs >= ALERT_THRESHOLD) != (
            unimputed_probs >= ALERT_THRESHOLD
        )
        return {
            "n_defaults": is_missing.sum(axis=1),
            "attack_probability": attack_probs,
            "verdict_changed": verdict_changed,
        }

    output_schema = "n_defaults int, attack_probability double, verdict_changed boolean"
    scored_df = flows.withColumn(
        "scored",
        map_to_struct(
            build_model_input(flows, detector),
            len(fill_values),
            score_batch,
            output_schema,
        ),
    )
    return with_verdict_from_probability(scored_df.select("*", "scored.*")).drop(
        "scored", "confidence"
    )


def select_class_examples(
    flows: DataFrame, detector: ModelBundle, per_family: int = 3
) -> DataFrame:
    """Return each family's first flows by flow_id, with a 0-based index and whether the detector is correct."""
    examples_df = with_verdict(
        ordering.top_n_per_group(flows, ["label_grouped"], ["flow_id"], per_family),
        detector,
    )
    return examples_df.select(
        (F.row_number().over(Window.orderBy("label_grouped", "flow_id")) - 1).alias(
            "example_no"
        ),
        "flow_id",
        "label_grouped",
        "attack_probability",
        (F.col("verdict") == labels.class_name(BINARY)).alias("correct"),
    )


def summarize_detection_by_label(flows: DataFrame, models: Models) -> DataFrame:
    """Count, per label, the flows that raise an alert and the alerts classified into the correct family."""
    cascade = Cascade(models, n_types=1)
    prediction_col = map_to_struct(
        cascade.vectors(flows), len(cascade.features), cascade.judge, Cascade.COLUMNS
    )
    scored_df = flows.withColumn("judged", prediction_col).select(
        "label", "label_grouped", "judged.*"
    )
    return scored_df.groupBy("label", "label_grouped").agg(
        F.count("*").alias("n_flows"),
        F.count_if(is_alert()).alias("alerts"),
        (F.count_if(is_alert()) / F.count("*")).alias("alert_rate"),
        F.count_if(F.get("attack_types", 0) == F.col("label_grouped")).alias(
            "named_right"
        ),
    )
