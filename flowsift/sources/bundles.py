"""Save and load model bundles, each stored as metadata and a Parquet table with one row per tree node."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.errors import MissingInputError
from flowsift.functions.batches import (
    ddl_to_arrow_schema,
    to_record_batch,
    to_numpy_columns,
)
from flowsift.models.bundle import ModelBundle, margin_classes
from flowsift.models.trees import MAX_MODEL_NODES, NODE_SCHEMA, TreeEnsemble
from flowsift.schema import BINARY, TASKS
from flowsift.session import collect_arrow, collect_small, run_concurrently
from flowsift.sources import files
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace

_NODE_SCHEMA = (
    f"{NODE_SCHEMA}, class_name string, leaf_value double, gain double, cover bigint"
)
_DESCRIPTION_SCHEMA = (
    "task string, features array<string>, classes array<string>, base_margin double, "
    "params string, train_rows bigint, created timestamp"
)


class SavedModels(dict[str, ModelBundle]):
    """Model bundles keyed by task."""

    def __missing__(self, task: str) -> ModelBundle:
        raise MissingInputError(
            f"There is no saved {task} model; fit and save the models first"
        )


def models_from_tables(metadata_df: DataFrame, nodes_df: DataFrame) -> SavedModels:
    """Build model bundles from a metadata table with one row per task and a table of all tree nodes."""
    metadata_rows, nodes = run_concurrently(
        metadata_df.sparkSession,
        lambda: collect_small(
            metadata_df.withColumn("created", F.unix_seconds("created")), "models"
        ),
        lambda: collect_arrow(nodes_df, "tree nodes", MAX_MODEL_NODES),
    )
    models = SavedModels()
    for row in metadata_rows:
        parsed_fields = {
            "params": json.loads(row.params),
            "created": datetime.fromtimestamp(row.created, timezone.utc),
        }
        models[row.task] = _build_bundle(
            {**row.asDict(), **parsed_fields},
            nodes.filter(pc.field("task") == row.task),
        )
    return models


def read_models(spark: SparkSession, folder: str) -> SavedModels:
    """Read the models from a folder's model_bundles and tree_nodes tables."""
    return models_from_tables(
        read_table(spark, folder, "model_bundles", _DESCRIPTION_SCHEMA),
        read_table(spark, folder, "tree_nodes", f"task string, {_NODE_SCHEMA}"),
    )


def read_model_features(spark: SparkSession, folder: str) -> list[str]:
    """Read the binary model's ordered feature list from a folder's model_bundles table."""
    binary_model_row = (
        read_table(spark, folder, "model_bundles", _DESCRIPTION_SCHEMA)
        .where(F.col("task") == BINARY)
        .first()
    )
    if binary_model_row is None:
        raise MissingInputError(
            f"The models in {folder} include no {BINARY} model to take the feature list from"
        )
    return binary_model_row.features


def save_bundle(
    workspace: Workspace, model: ModelBundle, prefix: str = "bundles"
) -> str:
    """Save a model as the current version for its task, and return its folder."""
    spark = workspace.spark
    columns = {
        **model.trees.to_nodes(),
        "class_name": np.array(model.margin_classes)[
            model.tree_class[model.trees.tree_of_node()]
        ],
        "leaf_value": model.leaf_value,
        "gain": model.gain,
        "cover": model.cover,
    }
    nodes_df = spark.createDataFrame(
        pa.table(to_record_batch(columns, ddl_to_arrow_schema(_NODE_SCHEMA)))
    )
    metadata_fields = (
        "task",
        "features",
        "classes",
        "base_margin",
        "params",
        "train_rows",
        "metrics",
    )
    metadata = {
        **{name: getattr(model, name) for name in metadata_fields},
        "created": model.created.isoformat(),
    }
    with workspace.new_version(f"{prefix}/{model.task}") as folder:
        nodes_df.coalesce(1).write.parquet(f"{folder}/tree_nodes")
        files.write_json(spark, f"{folder}/bundle.json", metadata)
    return folder


def load_bundle(spark: SparkSession, folder: str) -> ModelBundle:
    """Load a model from a folder written by ``save_bundle``."""
    if not files.exists(spark, f"{folder}/bundle.json"):
        raise MissingInputError(f"There is no model bundle at {folder}")
    metadata = files.read_json(spark, f"{folder}/bundle.json")
    nodes_df = spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/tree_nodes")
    return _build_bundle(
        {**metadata, "created": datetime.fromisoformat(metadata["created"])},
        collect_arrow(nodes_df, "tree nodes", MAX_MODEL_NODES),
    )


def load_models(workspace: Workspace, prefix: str = "bundles") -> SavedModels:
    """Load the current version of each model saved in a workspace."""
    saved_tasks = [task for task in TASKS if workspace.has(f"{prefix}/{task}")]
    return SavedModels(
        {
            task: load_bundle(workspace.spark, workspace.location(f"{prefix}/{task}"))
            for task in saved_tasks
        }
    )


def _build_bundle(metadata: dict[str, Any], nodes: pa.Table) -> ModelBundle:
    if not len(nodes):
        raise MissingInputError(f"The saved {metadata['task']} model has no trees")
    columns = to_numpy_columns(
        nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    )
    trees = TreeEnsemble.from_nodes(columns)
    classes = margin_classes(metadata["task"], metadata["classes"])
    return ModelBundle(
        **metadata,
        trees=trees,
        tree_class=np.array(
            [classes.index(name) for name in columns["class_name"][trees.roots]]
        ),
        leaf_value=columns["leaf_value"],
        gain=columns["gain"],
        cover=columns["cover"],
    )
