"""Parquet file stream source, and helpers for writing streaming queries to a workspace."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flowsift.errors import MissingInputError
from flowsift.functions.cells import quoted
from flowsift.schema import CAPTURE_FEATURES
from flowsift.session import SHUFFLE_PARTITIONS_KEY, configured
from flowsift.sources import files
from flowsift.sources.tables import read_parquet
from flowsift.sources.workspace import Workspace


def raw_flow_schema() -> StructType:
    feature_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in CAPTURE_FEATURES.items()
    )
    return StructType.fromDDL(
        f"flow_id bigint, {feature_ddl}, label string, source_file string"
    )


def live_flow_schema(features: Iterable[str]) -> StructType:
    feature_ddl = ", ".join(
        f"{quoted(name)} double" for name in dict.fromkeys(features)
    )
    timestamp_ddl = "ended_at timestamp, received_at timestamp"
    return StructType.fromDDL(
        f"flow_id bigint, {timestamp_ddl}, {feature_ddl}, label_grouped string"
    )


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory of flow files with a declared schema, and the workspace that receives the output.

    A query processes the available files and stops, unless ``keep_running`` is set. Its progress and
    state are checkpointed in the workspace, so a restart resumes where it stopped. ``state_partitions``
    defaults to the session's shuffle partition count and cannot be changed after the first run.
    """

    workspace: Workspace
    folder: str
    schema: StructType
    files_per_batch: int | None = None
    keep_running: bool = False
    state_partitions: int | None = None

    def read(self) -> DataFrame:
        spark = self.workspace.spark
        if not files.exists(spark, self.folder):
            raise MissingInputError(
                f"There is no folder of arriving files at {self.folder}"
            )
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores files over a week older than the newest, but late data must never be dropped.
        return reader.option("maxFileAge", "36500d").parquet(self.folder)

    def append_to(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet table; the file sink's metadata log guarantees exactly-once output."""
        table_path = _get_stream_path(self.workspace, name, "table")
        return self._start(
            name, stream_df.writeStream.format("parquet").option("path", table_path)
        )

    def for_each_update(
        self,
        name: str,
        aggregated_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch's updated aggregate rows to ``write_batch``, which must be idempotent."""
        return self._start(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", _get_stream_path(self.workspace, name, "checkpoint")
        )
        spark = self.workspace.spark
        with configured(
            spark,
            SHUFFLE_PARTITIONS_KEY,
            self.state_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        ):
            return (
                writer if self.keep_running else writer.trigger(availableNow=True)
            ).start()


def read_stream_output(workspace: Workspace, name: str) -> DataFrame:
    """Read the rows of all committed micro-batches written by ``FileStreamSource.append_to``."""
    return read_parquet(workspace.spark, _get_stream_path(workspace, name, "table"))


def _get_stream_path(workspace: Workspace, name: str, subdir: str) -> str:
    return f"{workspace.root}/streams/{name}/{subdir}"
