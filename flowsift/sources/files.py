"""Hadoop FileSystem helpers for small control files on any storage that Spark can access."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def delete_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(value, indent=2).encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
