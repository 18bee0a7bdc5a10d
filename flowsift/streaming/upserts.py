"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.cells import quoted
from flowsift.operators.ordering import top_n_per_group
from flowsift.session import broadcast_if_small, materialize
from flowsift.sources.workspace import Workspace

BATCHES_PER_COMPACTION = 64
MAX_STALE_FRACTION = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose ``values`` columns are upserted by key; all other columns form the key.

    Each batch appends its changed rows with a hash of their key, so write cost is proportional to the
    changes and replaying a batch after a restart is idempotent. Readers scan only the hash column to find
    duplicate hashes, then select the latest record per key among just those rows. The table is compacted
    only when over a quarter of its rows are stale, which bounds write amplification.
    """

    workspace: Workspace
    name: str
    values: Sequence[str]
    partition_by: Sequence[str] = ()
    batches_per_compaction: int = BATCHES_PER_COMPACTION

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "key_hash": F.xxhash64(*self._key(updates_df)),
            "batch_no": F.lit(batch_id).cast("bigint"),
        }
        self.workspace.append_table(
            self.name, updates_df.withColumns(metadata_columns), self.partition_by
        )
        if (batch_id + 1) % self.batches_per_compaction == 0:
            n_rows, n_keys = (
                self.workspace.read_table(self.name)
                .selectExpr("count(*)", "count(DISTINCT key_hash)")
                .first()
            )
            if n_rows - n_keys > MAX_STALE_FRACTION * n_rows:
                self.workspace.write_table(self.name, self._latest(), self.partition_by)

    def read(self) -> DataFrame:
        return self._latest().drop("key_hash", "batch_no")

    def _key(self, df: DataFrame) -> list[str]:
        return [
            quoted(column)
            for column in df.columns
            if column not in (*self.values, "key_hash", "batch_no")
        ]

    def _latest(self) -> DataFrame:
        df = self.workspace.read_table(self.name)
        duplicate_hashes_df = materialize(
            df.groupBy("key_hash").count().where("count > 1").select("key_hash")
        )
        duplicate_hashes_df = broadcast_if_small(
            duplicate_hashes_df, 32 * duplicate_hashes_df.count()
        )
        unique_df, duplicates_df = (
            df.join(duplicate_hashes_df, "key_hash", how)
            for how in ("left_anti", "left_semi")
        )
        latest_df = top_n_per_group(
            duplicates_df, ["key_hash", *self._key(df)], [F.desc("batch_no")], 1
        )
        return unique_df.unionByName(latest_df.drop("place"))
