"""Versioned storage for job outputs, read by downstream jobs and by users."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from flowsift.errors import MissingInputError
from flowsift.session import apply_runtime_defaults, map_concurrently, new_scratch_path
from flowsift.sources import files

COMMIT_FILE = "_committed.json"

# These options let whitespace-padded, empty, null and multi-line labels round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Workspace:
    """Named outputs under one root directory: Parquet tables, CSV reports and JSON documents.

    Each write goes to a new ``<name>/v<number>`` directory and becomes visible only once its commit
    file exists. A rerun therefore replaces an output atomically, an interrupted job leaves the previous
    version current, and nothing is ever deleted. Concurrent writes to the same name are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_runtime_defaults(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def version(self, name: str) -> str | None:
        """Return the latest committed version of an output, or None if there is none."""
        committed_versions = (
            version
            for version in self._versions(name)
            if files.exists(self.spark, f"{self.root}/{name}/{version}/{COMMIT_FILE}")
        )
        return next(committed_versions, None)

    def has(self, name: str) -> bool:
        return self.version(name) is not None

    def location(self, name: str) -> str:
        """Return the path of the output's current version."""
        if (version := self.version(name)) is None:
            raise MissingInputError(
                f"{self.root} has no '{name}' yet; run the stage that writes it first"
            )
        return f"{self.root}/{name}/{version}"

    @contextmanager
    def new_version(self, name: str, schema: StructType | None = None) -> Iterator[str]:
        """Yield the path for a new version, and commit that version if the block succeeds."""
        latest_version = next(iter(self._versions(name)), "v0")
        path = f"{self.root}/{name}/v{int(latest_version[1:]) + 1:06d}"
        yield path
        files.write_json(
            self.spark,
            f"{path}/{COMMIT_FILE}",
            {"schema": schema.jsonValue()} if schema else {},
        )

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads the written files."""
        with self.new_version(name, df.schema) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to the current version of a table, creating the table if it does not exist."""
        if self.has(name):
            path = self.location(name)
            df.to(self._schema(path).toNullable()).write.mode("append").partitionBy(
                *partition_by
            ).parquet(path)
        else:
            self.write_table(name, df, partition_by)

    def read_table(self, name: str) -> DataFrame:
        path = self.location(name)
        return self.spark.read.schema(self._schema(path)).parquet(path)

    def write_report(
        self, name: str, report_df: DataFrame, single_file: bool = True
    ) -> None:
        """Write a report as CSV, preserving row order and serializing array columns as JSON.

        Disable ``single_file`` for reports that grow with the number of flows, such as curves.
        """
        csv_df = report_df.withColumns(
            {
                field.name: F.to_json(field.name)
                for field in _get_array_fields(report_df.schema)
            }
        )
        with self.new_version(name, report_df.schema) as path:
            (csv_df.coalesce(1) if single_file else csv_df).write.options(
                **CSV_OPTIONS
            ).csv(path)

    def write_reports(
        self, reports: Mapping[str, DataFrame], unbounded: Container[str] = ()
    ) -> None:
        """Write reports concurrently to ``reports/<name>``; those in ``unbounded`` are not coalesced to one file."""
        map_concurrently(
            self.spark,
            lambda name: self.write_report(
                f"reports/{name}", reports[name], name not in unbounded
            ),
            reports,
        )

    def read_report(self, name: str) -> DataFrame:
        """Read a report and restore its original column types."""
        path = self.location(name)
        schema = self._schema(path)
        array_fields = _get_array_fields(schema)
        csv_schema = StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field in array_fields
                    else field
                )
                for field in schema
            ]
        )
        # With the default nullValue, a quoted empty string would be read as null.
        csv_df = (
            self.spark.read.schema(csv_schema)
            .options(**CSV_OPTIONS, multiLine=True, nullValue="\0")
            .csv(path)
        )
        return csv_df.withColumns(
            {
                field.name: F.from_json(field.name, field.dataType)
                for field in array_fields
            }
        )

    def write_document(self, name: str, value: Any) -> None:
        with self.new_version(name) as path:
            files.write_json(self.spark, f"{path}/document.json", value)

    def read_document(self, name: str) -> Any:
        return files.read_json(self.spark, f"{self.location(name)}/document.json")

    def _versions(self, name: str) -> list[str]:
        entries = files.list_names(self.spark, f"{self.root}/{name}")
        return sorted(
            (entry for entry in entries if re.fullmatch(r"v\d+", entry)),
            key=lambda entry: -int(entry[1:]),
        )

    def _schema(self, path: str) -> StructType:
        return StructType.fromJson(
            files.read_json(self.spark, f"{path}/{COMMIT_FILE}")["schema"]
        )


def _get_array_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, ArrayType)]
