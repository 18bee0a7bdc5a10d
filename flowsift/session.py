"""Spark session setup, shared scratch storage, and size-checked transfers between driver and executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsift.errors import FlowsiftError, SizeLimitError
from flowsift.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_SUMMARY_ROWS = 100_000
BROADCAST_BYTES = 64 * 2**20
MAX_CONCURRENT_JOBS = 8

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
RUNTIME_DEFAULTS = {
    # Whole-stage codegen for 78 features exceeds the JVM's JIT method size limit and runs
    # several times slower. Beyond these limits Spark generates small methods per operator instead.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries keep state for every flow seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it comes from spark-submit or the Spark defaults."""
    builder = SparkSession.builder.appName("flowsift").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return apply_runtime_defaults(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to an existing session without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value within a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not _is_local(spark):
                raise FlowsiftError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = Path(tempfile.mkdtemp(prefix="flowsift-")).as_uri()
            files.delete_on_exit(spark, checkpoint_dir)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/flowsift-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with few partitions across all cores before costly per-row work; leave others unchanged.

    For a DataFrame that is already shuffled, pass its source scan as ``like``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 2 * (like or df).select().rdd.getNumPartitions() <= num_cores
        else df
    )


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small DataFrame (e.g. one row per feature, class or model); raise if it exceeds ``limit`` rows."""
    return _check_row_limit(df.limit(limit + 1).collect(), description, limit)


def collect_arrow(df: DataFrame, description: str, limit: int) -> pa.Table:
    """Collect a DataFrame as an Arrow table; raise if it exceeds ``limit`` rows."""
    return _check_row_limit(df.limit(limit + 1).toArrow(), description, limit)


def _check_row_limit(rows: Any, description: str, limit: int) -> Any:
    if len(rows) > limit:
        raise SizeLimitError(
            f"Expected at most {limit:,} {description}, but found more"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, with exact size statistics available to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_locally(df: DataFrame, description: str) -> DataFrame:
    """Collect a small DataFrame once and recreate it on the driver for reuse, preserving row order."""
    return create_local_df(df.sparkSession, collect_small(df, description), df.schema)


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size is within ``BROADCAST_BYTES``; otherwise the join shuffles."""
    return F.broadcast(df) if size_in_bytes <= BROADCAST_BYTES else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently. Results are returned in input order and exceptions propagate."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    return map_concurrently(spark, lambda action: action(), actions)
