"""Helpers to read corpus tables, materialize intermediate results, and filter and sample documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.operators.ordering import uniform
from flowsift.operators.sampling import lookup_by_class
from flowsift.session import (
    broadcast_if_small,
    collect_small,
    configured,
    new_scratch_path,
)
from flowsift.sources import files
from flowsift.sources.tables import read_table

BATCH_BYTES = 2 * 2**20
LARGE_BATCH_BYTES = 8 * 2**20
BYTES_PER_CORE = 4 * 2**20
BYTES_PER_ID = 32
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table from a corpus folder, repartitioning it if it is too small to give every core an input split."""
    df = read_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size_in_bytes(spark, f"{folder}/{name}.parquet")
        < n_cores * BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small else df


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def sanitize_text(name: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def document_id() -> Column:
    """Return ``doc_id``, falling back to a text hash of at least 2**62 so that real ids win tie-breaks."""
    fallback_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62
    return F.coalesce(F.col("doc_id").cast("long"), fallback_id)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_id().alias("doc_id"), sanitize_text().alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, to truncate lineage and survive executor loss.

    Upstream shuffle files are cleaned up immediately; the Parquet files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with configured(spark, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_large_batches(df: DataFrame) -> DataFrame:
    """Run ``materialize`` with larger Arrow batches, trading Python memory for speed when work is amortized per batch."""
    limit_arrow_batches(df.sparkSession)
    with configured(df.sparkSession, ARROW_BATCH_BYTES_CONF, LARGE_BATCH_BYTES):
        return materialize(df)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before a join with hot keys. Spark only splits skewed joins directly above exchanges."""
    return df.hint("rebalance")


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, which should be materialized."""
    return _join_ids(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, which should be materialized."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on document id, broadcasting ``ids`` if its row count is small enough, to avoid shuffling the texts."""
    id_column = unused_column_name(docs)
    lookup_df = broadcast_if_small(
        ids.select(F.col("doc_id").alias(id_column)), ids.count() * BYTES_PER_ID
    )
    join_key = document_id() if "text" in docs.columns else F.col("doc_id")
    return docs.join(lookup_df, join_key == F.col(id_column), how)


def unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def take_lowest_ranked(df: DataFrame, rank: Column, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``rank``, a random value scaled so that about k rows fall below k.

    Rows far above the cutoff are filtered out first, so the final task does not receive ``n`` rows per partition.
    """
    return df.where(rank < 2 * n + 100).orderBy(rank).limit(n)


def sample_by_hash(df: DataFrame, row_hash: Column, n: int) -> DataFrame:
    """Sample ``n`` rows by a 64-bit hash, or return all rows if there are fewer."""
    return take_lowest_ranked(df, uniform(row_hash) * df.count(), n)


def collect_labelled_sample(
    examples: DataFrame,
    max_rows: int,
    max_bytes: int,
    seed: int,
    balanced: bool = False,
) -> pa.Table:
    """Collect a random sample of untruncated ``text`` and ``label`` within both limits, in deterministic order.

    Rows with a null label or a text larger than a quarter of ``max_bytes`` are excluded.
    With ``balanced``, labels are sampled in roughly equal numbers, so rare labels are included in full.
    """
    examples = examples.where(F.col("label").isNotNull())
    label_counts = dict(collect_small(examples.groupBy("label").count(), "labels"))
    population_size = (
        lookup_by_class(label_counts, "label")
        if balanced and label_counts
        else sum(label_counts.values())
    )
    rank = uniform(F.xxhash64(F.lit(seed), document_id())) * population_size
    ranked = examples.select(rank.alias("turn"), sanitize_text().alias("text"), "label")
    ranked = ranked.where(F.octet_length("text") <= max_bytes // 4)

    lengths = ranked.select("turn", F.octet_length("text").alias("bytes"))
    candidates = take_lowest_ranked(lengths, F.col("turn"), max_rows + 1).toArrow()
    sample_size = min(
        max_rows, int((np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes).sum())
    )
    if sample_size < len(candidates):
        ranked = ranked.where(F.col("turn") < candidates["turn"][sample_size].as_py())
    return (
        ranked.toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
        .drop_columns("turn")
    )
