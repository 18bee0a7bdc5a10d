"""Streaming inference on live traffic.

Flows can be redelivered at any time and can arrive arbitrarily late, so no watermark could
evict state without changing results. Instead, the queries keep one flow_id per flow in the
RocksDB state store, and filter before deduplicating where possible to reduce state size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsift.operators import explanation, scoring
from flowsift.operators.distributions import in_both_tasks
from flowsift.schema import BINARY, MULTI
from flowsift.sources.workspace import Workspace
from flowsift.streaming.arrivals import FileStreamSource, read_stream_output
from flowsift.streaming.upserts import UpsertTable


def _deduplicate_flows(flows_df: DataFrame) -> DataFrame:
    """Deduplicate by flow_id, first within each Arrow batch because streaming dropDuplicates shuffles every row."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["flow_id"].to_numpy(), return_index=True)[1]
            )

    return flows_df.mapInArrow(
        deduplicate_within_batches, flows_df.schema
    ).dropDuplicates(["flow_id"])


def start_verdicts(
    arrivals: FileStreamSource, models: scoring.Models
) -> StreamingQuery:
    """Append exactly one verdict per flow. Scoring before deduplication avoids shuffling the feature columns."""
    scored_df = scoring.with_verdict(arrivals.read(), models[BINARY])
    verdicts_df = scored_df.select(
        "flow_id", "ended_at", "attack_probability", "verdict", "confidence"
    )
    return arrivals.append_to("verdicts", _deduplicate_flows(verdicts_df))


def read_verdicts(workspace: Workspace) -> DataFrame:
    return read_stream_output(workspace, "verdicts")


def _build_classified_alerts(
    source: FileStreamSource, models: scoring.Models
) -> DataFrame:
    return scoring.with_attack_type(
        _deduplicate_flows(scoring.filter_alerts(source.read(), models[BINARY])),
        models[MULTI],
    )


def start_alerts(arrivals: FileStreamSource, models: scoring.Models) -> StreamingQuery:
    """Append an alert for each detected attack, with its predicted attack type and top contributing features."""
    explained_df = explanation.with_reasons(
        _build_classified_alerts(arrivals, models), models[BINARY]
    )
    columns = [
        "flow_id",
        "attack_probability",
        "attack_type",
        "type_probability",
        "reasons",
        "top_contribution",
    ]
    return arrivals.append_to("alerts", explained_df.select(*columns))


def read_alerts(workspace: Workspace) -> DataFrame:
    return read_stream_output(workspace, "alerts")


def _get_hourly_alerts_table(workspace: Workspace) -> UpsertTable:
    return UpsertTable(
        workspace, "streams/hourly_alerts/table", ["n_alerts", "max_probability"]
    )


def start_hourly_alerts(
    arrivals: FileStreamSource, models: scoring.Models
) -> StreamingQuery:
    """Upsert alert counts per UTC hour and attack type; a late flow updates the hour of its event time."""
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.coalesce("ended_at", "received_at")) / 3600) * 3600
    )
    hourly_df = (
        _build_classified_alerts(arrivals, models)
        .groupBy(hour_start.alias("hour_start"), "attack_type")
        .agg(
            F.count("*").alias("n_alerts"),
            F.max("attack_probability").alias("max_probability"),
        )
    )
    return arrivals.for_each_update(
        "hourly_alerts", hourly_df, _get_hourly_alerts_table(arrivals.workspace).upsert
    )


def read_hourly_alerts(workspace: Workspace) -> DataFrame:
    return _get_hourly_alerts_table(workspace).read()


def _get_confusion_table(workspace: Workspace) -> UpsertTable:
    return UpsertTable(workspace, "streams/confusion/table", ["n_flows"])


def start_confusion(
    arrivals: FileStreamSource, models: scoring.Models
) -> StreamingQuery:
    """Upsert confusion matrix counts for both models, using only flows with a ground-truth label."""
    labelled_df = _deduplicate_flows(arrivals.read().where("label_grouped IS NOT NULL"))
    scored_df = scoring.with_attack_type(
        scoring.with_verdict(labelled_df, models[BINARY]), models[MULTI]
    )
    predicted = F.when(F.col("task") == BINARY, F.col("verdict")).otherwise(
        F.col("attack_type")
    )
    counts_df = (
        in_both_tasks(scored_df)
        .groupBy(
            "task", F.col("class_name").alias("actual"), predicted.alias("predicted")
        )
        .agg(F.count("*").alias("n_flows"))
    )
    return arrivals.for_each_update(
        "confusion", counts_df, _get_confusion_table(arrivals.workspace).upsert
    )


def read_confusion(workspace: Workspace) -> DataFrame:
    actual_class_total = F.sum("n_flows").over(Window.partitionBy("task", "actual"))
    return (
        _get_confusion_table(workspace)
        .read()
        .withColumn("row_share", F.col("n_flows") / actual_class_total)
    )
