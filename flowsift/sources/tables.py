"""Readers for Parquet tables produced by upstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import MissingInputError
from flowsift.schema import LABEL_FAMILIES
from flowsift.session import apply_runtime_defaults, create_local_df
from flowsift.sources import files


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no table at {path}")
    return apply_runtime_defaults(spark).read.load(path, "parquet", schema)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return read_parquet(spark, f"{folder}/{name}.parquet", schema)


def default_label_groups(spark: SparkSession) -> DataFrame:
    """Return the built-in label-to-family lookup table, for deployments that do not provide their own."""
    return create_local_df(
        spark, LABEL_FAMILIES.items(), "label string, label_grouped string"
    )
