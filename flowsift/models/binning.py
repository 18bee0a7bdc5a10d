"""Quantile-bin the features of training flows and pack the flows into blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.batches import (
    Columns,
    map_batches,
    apply_in_groups,
    to_numpy_columns,
    to_matrix,
)
from flowsift.models.experiment import Experiment
from flowsift.operators import ordering
from flowsift.session import collect_arrow, union_all

MAX_BINS = 256
BLOCK_SCHEMA = (
    "bins binary, class_nos binary, weights binary, draws binary, margins binary"
)
RANGE_VALUES = 2**19


class BinnedBlock(NamedTuple):
    """A block of one fold's flows. ``draws`` are per-flow random hashes; ``margins`` are empty until boosting."""

    bins: np.ndarray
    class_nos: np.ndarray
    weights: np.ndarray
    draws: np.ndarray
    margins: np.ndarray

    def packed(self) -> Columns:
        return {name: [values.tobytes()] for name, values in self._asdict().items()}

    @classmethod
    def unpacked(cls, *buffers: bytes | pa.Buffer) -> BinnedBlock:
        dtypes = (np.uint8, np.int32, np.float64, np.uint64, np.float64)
        block = cls(
            *(
                np.frombuffer(buffer, dtype)
                for buffer, dtype in zip(buffers, dtypes, strict=True)
            )
        )
        n_rows = len(block.draws)
        return block._replace(
            bins=block.bins.reshape(n_rows, -1),
            margins=block.margins.reshape(-1, n_rows),
        )


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[BinnedBlock]:
    for row in zip(*batch.select(BinnedBlock._fields).columns, strict=True):
        yield BinnedBlock.unpacked(*(scalar.as_buffer() for scalar in row))


class _FoldParts(NamedTuple):
    """One ``part`` ID per fold: its held-out part if the folds share a pool, otherwise its training part."""

    numbers: np.ndarray
    is_pooled: bool

    def by_fold(self, part_ids: np.ndarray) -> np.ndarray:
        """Return a (folds x parts) mask that is true where the fold trains on the part."""
        return (part_ids == self.numbers[:, None]) != self.is_pooled


def _get_training_flows(experiment: Experiment) -> tuple[DataFrame, _FoldParts]:
    """Return all folds' training flows with a ``part`` column. Pooled flows appear once, not once per fold."""
    folds = experiment.folds
    pool = experiment.folds[0].pool
    if len(folds) > 1 and pool is not None and all(fold.pool is pool for fold in folds):
        flows = pool.where("fold IS NOT NULL").withColumnRenamed("fold", "part")
        return flows, _FoldParts(np.array([fold.left_out for fold in folds]), True)
    flows = union_all(
        fold.train.withColumn("part", F.lit(fold_no))
        for fold_no, fold in enumerate(folds)
    )
    return flows, _FoldParts(np.arange(len(folds)), False)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts)[1:], strict=True)


def _range_bounds(experiment: Experiment) -> list[np.ndarray]:
    """Sample per-feature bounds for ranges of about ``RANGE_VALUES`` values. They only affect partitioning."""
    largest_fold = max(experiment.folds, key=lambda fold: fold.train_rows)
    n_features = len(experiment.features)
    n_ranges = min(
        math.ceil(largest_fold.train_rows / RANGE_VALUES), ordering.MAX_RANGES
    )
    step = ordering.SAMPLES_PER_RANGE
    if n_ranges <= 1:
        return [np.empty(0)] * n_features
    sample = largest_fold.train.select("vector").sample(
        min(1.0, step * n_ranges / largest_fold.train_rows), experiment.seed
    )
    columns = np.sort(to_matrix(sample.toArrow()["vector"], n_features).T)
    return [np.unique(column[~np.isnan(column)][step::step]) for column in columns]


def compute_bin_edges(experiment: Experiment, n_bins: int = MAX_BINS) -> np.ndarray:
    """Compute lower bin edges (folds x features x bins) from exact quantiles of each fold's training flows.

    A low-cardinality feature gets one bin per distinct value. Unused trailing bins are padded with infinity.
    Values are shuffled as sorted runs, one per batch and range. Each run carries the count of smaller values in
    its batch, so each range can compute global ranks independently of the other ranges.
    """
    n_features = len(experiment.features)
    bounds = _range_bounds(experiment)
    flows, fold_parts = _get_training_flows(experiment)

    def build_sorted_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = to_matrix(batch["vector"], n_features)
        for part, rows in group_indices_by_key(batch["part"].to_numpy()):
            runs = []
            for feature_no, column in enumerate(vectors[rows].T):
                values, counts = np.unique(
                    column[~np.isnan(column)] + np.float64(0), return_counts=True
                )
                n_below = np.append(0, counts.cumsum())
                spans = pairwise(
                    [0, *np.searchsorted(values, bounds[feature_no]), len(values)]
                )
                runs += [
                    (
                        feature_no,
                        range_no,
                        values[start:end],
                        counts[start:end],
                        n_below[start],
                        n_below[-1],
                    )
                    for range_no, (start, end) in enumerate(spans)
                ]
            names = "feature_no", "range_no", "values", "counts", "below", "total"
            yield {
                "part": part,
                **dict(zip(names, map(list, zip(*runs, strict=True)), strict=True)),
            }

    def compute_quantiles(runs: pa.Table) -> Columns:
        values, counts = (
            runs[name].combine_chunks().flatten().to_numpy()
            for name in ("values", "counts")
        )
        values, inverse = np.unique(values, return_inverse=True)
        n_below, n_total = (runs[name].to_numpy() for name in ("below", "total"))
        lengths = runs["values"].combine_chunks().value_lengths().to_numpy()
        results = []
        for fold_no, run_mask in enumerate(fold_parts.by_fold(runs["part"].to_numpy())):
            value_mask = run_mask.repeat(lengths)
            fold_counts = np.bincount(inverse[value_mask], counts[value_mask]).astype(
                np.int64
            )
            present = np.flatnonzero(fold_counts)
            quantiles = (
                (n_below[run_mask].sum() + fold_counts.cumsum() - fold_counts)[present]
                * n_bins
                // max(n_total[run_mask].sum(), 1)
            )
            edge_indices = np.flatnonzero(
                (np.diff(quantiles, prepend=-1) > 0) | (len(present) <= n_bins)
            )
            n_distinct = np.diff(edge_indices, append=len(present))
            results.append(
                (
                    np.full(len(edge_indices), fold_no),
                    values[present[edge_indices]],
                    quantiles[edge_indices],
                    n_distinct,
                )
            )
        names = "fold", "value", "quantile", "n_distinct"
        return dict(
            zip(names, map(np.concatenate, zip(*results, strict=True)), strict=True)
        )

    keys = ["fold", "feature_no"]
    pool_id = F.lit(0) if fold_parts.is_pooled else F.col("part")
    run_schema = "part int, feature_no int, range_no int, values array<double>, counts array<long>, below long, total long"
    quantiles_df = apply_in_groups(
        map_batches(
            flows.select("part", "vector"), build_sorted_runs, run_schema
        ).withColumn("pool", pool_id),
        ["pool", "feature_no", "range_no"],
        compute_quantiles,
        "fold int, feature_no int, value double, quantile int, n_distinct long",
    )
    quantiles_df = quantiles_df.withColumn(
        "has_few", F.sum("n_distinct").over(Window.partitionBy(*keys)) <= n_bins
    )
    edges_df = quantiles_df.groupBy(*keys, F.expr("if(has_few, value, quantile)")).agg(
        F.min("value").alias("value")
    )
    bin_no = F.row_number().over(Window.partitionBy(*keys).orderBy("value")) - 1
    edges = np.full((len(experiment.folds), n_features, n_bins), np.inf)
    edges_table = collect_arrow(
        edges_df.select(*keys, bin_no.alias("bin_no"), "value"), "bin edges", edges.size
    )
    *indices, values = to_numpy_columns(edges_table).values()
    edges[tuple(indices)] = values
    return edges


def to_bins(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices (flows x features). Missing values fall into the last bin, so they go right at every split."""
    bins = np.empty(vectors.shape, np.uint8)
    for feature_no, lower_edges in enumerate(edges):
        bins[:, feature_no] = np.searchsorted(
            lower_edges[1:], vectors[:, feature_no], side="right"
        )
    return bins


def _merge_fold_bins(edges: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each feature, return the union of all folds' cut points and a per-fold lookup from interval to bin."""
    merged_bins = []
    for feature_cuts in edges[:, :, 1:].swapaxes(0, 1):
        cuts = np.unique(feature_cuts)
        merged_bins.append(
            (
                cuts,
                np.array(
                    [
                        np.append(0, fold_cuts.searchsorted(cuts, "right"))
                        for fold_cuts in feature_cuts
                    ],
                    np.uint8,
                ),
            )
        )
    return merged_bins


def build_binned_blocks(
    experiment: Experiment, edges: np.ndarray, n_blocks: int, purpose: str = "boosting"
) -> DataFrame:
    """Return one row per ``fold`` and ``block``. A seeded hash assigns blocks, avoiding skew from hot classes or flows.

    Flows are binned map-side, so the shuffle moves only one byte per feature.
    """
    n_features, merged_bins, (flows, fold_parts) = (
        len(experiment.features),
        _merge_fold_bins(edges),
        _get_training_flows(experiment),
    )

    def bin_and_pack(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = to_matrix(batch["vector"], n_features)
        block_ids = batch["block"].to_numpy()
        scalar_columns = [
            batch[name].to_numpy() for name in ("class_no", "weight", "draw")
        ]
        bins_by_fold = np.empty((len(fold_parts.numbers), *vectors.shape), np.uint8)
        for feature_no, (cuts, bin_lookup) in enumerate(merged_bins):
            bins_by_fold[:, :, feature_no] = bin_lookup.take(
                cuts.searchsorted(vectors[:, feature_no], "right"), axis=1
            )
        for fold_no, rows in enumerate(
            map(np.flatnonzero, fold_parts.by_fold(batch["part"].to_numpy()))
        ):
            bins = bins_by_fold[fold_no].take(rows, axis=0)
            for block_id, indices in group_indices_by_key(block_ids[rows]):
                chunk = BinnedBlock(
                    bins[indices],
                    *(values[rows[indices]] for values in scalar_columns),
                    np.empty(0),
                )
                yield {"fold": fold_no, "block": block_id, **chunk.packed()}

    def concat_chunks(chunks: pa.Table) -> Columns:
        return {
            name: [b"".join(chunks[name].to_pylist())] for name in BinnedBlock._fields
        }

    row_hash = ordering.seeded_hash(purpose, experiment.seed)
    schema = f"fold int, block bigint, {BLOCK_SCHEMA}"
    assigned_df = flows.select(
        "part",
        F.pmod(row_hash, F.lit(n_blocks)).alias("block"),
        "vector",
        "class_no",
        "weight",
        row_hash.alias("draw"),
    )
    return apply_in_groups(
        map_batches(assigned_df, bin_and_pack, schema),
        ["fold", "block"],
        concat_chunks,
        schema,
    )


def partition_blocks_by_fold(
    blocks: DataFrame, n_partitions: int
) -> RDD[tuple[int, BinnedBlock]]:
    """Return a (fold, block) RDD for iterative fits, where query planning would take longer than each short pass."""
    partitioned_df = blocks.repartitionById(
        n_partitions, F.expr(f"int(block % {n_partitions})")
    )
    return partitioned_df.select("fold", *BinnedBlock._fields).rdd.map(
        lambda row: (row[0], BinnedBlock.unpacked(*row[1:]))
    )
