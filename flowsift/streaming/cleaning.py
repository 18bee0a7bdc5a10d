"""Streaming cleaning and deduplication of incoming captures, reusing the batch job's operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsift.operators import cleaning
from flowsift.sources.workspace import Workspace
from flowsift.streaming.arrivals import FileStreamSource
from flowsift.streaming.upserts import UpsertTable

CLEAN, QUARANTINED = "clean", "quarantined"


def _get_cleaning_table(workspace: Workspace) -> UpsertTable:
    value_columns = [
        "flow_id",
        "source_file",
        "copies",
        "label_grouped",
        "label_binary",
    ]
    return UpsertTable(
        workspace, "streams/cleaning/table", value_columns, partition_by=["status"]
    )


def start_cleaning(
    arrivals: FileStreamSource, label_groups: DataFrame
) -> StreamingQuery:
    """Start a query that upserts clean flows and routes those with unknown labels to a quarantine partition.

    Duplicates are detected however far apart they arrive, and a late duplicate with a lower flow_id
    replaces the stored row. This requires one state row per distinct flow.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("label_grouped").isNull(), QUARANTINED).otherwise(CLEAN)
        labelled_df = cleaning.with_targets(
            updates_df, label_groups, "left"
        ).withColumn("status", status)
        _get_cleaning_table(arrivals.workspace).upsert(labelled_df, batch_id)

    return arrivals.for_each_update(
        "cleaning",
        cleaning.deduplicate_flows(cleaning.filter_finite_flows(arrivals.read())),
        upsert_batch,
    )


def read_clean_flows(workspace: Workspace) -> DataFrame:
    return (
        _get_cleaning_table(workspace)
        .read()
        .where(F.col("status") == CLEAN)
        .drop("status")
    )


def read_quarantine(workspace: Workspace) -> DataFrame:
    quarantined_df = (
        _get_cleaning_table(workspace).read().where(F.col("status") == QUARANTINED)
    )
    return quarantined_df.drop("status", "label_grouped", "label_binary")
