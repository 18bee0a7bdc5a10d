"""Build a cosine neighbour graph with NN-descent (Dong, Charikar and Li, 2011), iterating until it has the close pairs.

A pair is close if its cosine similarity reaches the threshold. Neighbour lists are initialized from random-hyperplane
LSH buckets. Each round compares the forward and reverse neighbours of every node with each other, since a
neighbour's neighbour is likely a neighbour. A list whose entries are all close is saturated and doubles in capacity.
A component with a list that is still saturated at maximum capacity is dense. The lists cannot hold all its edges,
so its members are flagged ``in_crowd`` for exact comparison.

A large bucket is first compared within random tiles, which detects dense components cheaply, and then all its
unsaturated nodes are compared pairwise. Finally, recall outside dense components is estimated by exact search on a
sample of those nodes. While it is below the target, the search continues with new buckets and further rounds.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns, map_batches
from flowsift.llm.components import connected_components, add_component_ids
from flowsift.llm.learning import SEED
from flowsift.llm.tables import (
    limit_arrow_batches,
    sample_by_hash,
    prepare_for_skew_join,
    materialize,
)
from flowsift.llm.vectors import (
    TileArrays,
    group_by_dimension,
    iter_tiles,
    find_component_roots,
    assign_tile_pairs,
    assign_tiles,
)
from flowsift.session import create_local_df

EDGE_SCHEMA = "node long, other long, cosine double"
AUDIT_ROWS_PER_PASS = 2048


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for an NN-descent search.

    Neighbour lists hold ``neighbours`` entries and can grow to ``max_neighbours``. Recall is estimated by exact search
    on ``audit_size`` nodes. The search has converged once the fraction of close pairs that are new is at most ``settled``.
    """

    threshold: float
    neighbours: int = 8
    max_neighbours: int = 32
    tile_size: int = 192
    min_recall: float = 0.99
    audit_size: int = 1024
    settled: float = 0.001
    max_attempts: int = 4
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or not 0 < self.min_recall < 1:
            raise ValueError("The threshold and the recall must lie between 0 and 1")


@dataclass(frozen=True)
class NeighbourGraph:
    """The final neighbour ``lists``, and the ``nodes`` with ``component_id`` and ``in_crowd``.

    Components reflect every close pair found, including pairs not kept in the lists. ``recall`` is the estimated
    edge recall outside dense components.
    """

    lists: DataFrame
    nodes: DataFrame
    recall: float


def _assign_lsh_buckets(
    nodes: DataFrame, max_block_size: int, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Assign each node to one bucket per hash table, with enough tables that a pair at the threshold likely collides."""
    n_bits = max(1, math.ceil(math.log2(max(1, max_block_size) / config.tile_size)))
    collision_prob = (1 - math.acos(config.threshold) / math.pi) ** n_bits
    n_tables = math.ceil(math.log1p(-config.min_recall) / math.log1p(-collision_prob))

    def hash_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, vectors in group_by_dimension(batch["vector"]):
            rng = np.random.default_rng([config.seed, attempt])
            for table in range(n_tables):
                codes = (
                    vectors @ rng.standard_normal((vectors.shape[1], n_bits)) > 0
                ) @ 2 ** np.arange(n_bits)
                yield {name: batch[name].take(rows) for name in ("node", "block")} | {
                    "table": table,
                    "code": codes,
                }

    signatures = map_batches(
        nodes.select("node", "block", "vector"),
        hash_batch,
        "node long, block long, table long, code long",
    )
    bucket_id = F.xxhash64("block", "table", "code", F.lit(attempt)).alias("meeting")
    return materialize(
        signatures.select(bucket_id, "node", F.lit(True).alias("is_new"))
    )


def _assign_neighbour_groups(neighbour_lists: DataFrame) -> DataFrame:
    """Group the forward and reverse neighbours of each node, skipping groups with no new entries."""
    symmetric_edges = neighbour_lists.selectExpr(
        "stack(2, node, other, other, node) AS (meeting, node)", "is_new"
    )
    assignments = symmetric_edges.groupBy("meeting", "node").agg(
        F.max("is_new").alias("is_new")
    )
    return assignments.join(
        assignments.where("is_new").select("meeting").distinct(), "meeting", "left_semi"
    )


def _find_saturated_nodes(
    neighbour_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return each ``node`` whose list is at maximum capacity and holds only close neighbours."""
    close_counts = (
        neighbour_lists.where(F.col("cosine") >= config.threshold)
        .groupBy("node")
        .count()
    )
    return close_counts.where(F.col("count") >= config.max_neighbours).select("node")


def _get_split_bucket_assignments(
    buckets: DataFrame, neighbour_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return the assignments of unsaturated nodes to buckets that were too large for one tile."""
    large_buckets = (
        buckets.groupBy("meeting").count().where(F.col("count") > config.tile_size)
    )
    unsaturated = buckets.join(
        _find_saturated_nodes(neighbour_lists, config), "node", "left_anti"
    )
    return unsaturated.join(
        prepare_for_skew_join(large_buckets), "meeting", "left_semi"
    )


def _propose_candidates(
    tile: TileArrays, config: NNDescentConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's candidate neighbours, followed by edges to its component roots, marked by a NaN cosine."""
    nodes = tile["node"]
    cosines = tile["vector"] @ tile["vector"].T
    np.fill_diagonal(cosines, -np.inf)
    is_close = cosines >= config.threshold
    # All close neighbours are equally good. Breaking ties by lowest id makes saturated lists converge immediately.
    priority = np.where(is_close, 2 + np.argsort(np.argsort(-nodes)), cosines)
    top_indices = np.argsort(-priority, axis=1)[:, : config.max_neighbours]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    is_improvement = (top_cosines > tile["floor"][:, None]) & (
        np.arange(top_indices.shape[1]) < config.neighbours
    )
    is_new = tile["is_new"][:, None] | tile["is_new"][top_indices]
    rows, ranks = np.nonzero(
        (is_improvement | (top_cosines >= config.threshold)) & is_new
    )
    neighbours = top_indices[rows, ranks]
    edge_cosines = top_cosines[rows, ranks]
    if is_close.any():
        roots = find_component_roots(is_close)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        rows = np.append(rows, non_roots)
        neighbours = np.append(neighbours, roots[non_roots])
        edge_cosines = np.append(edge_cosines, np.full(len(non_roots), np.nan))
    return nodes[rows], nodes[neighbours], edge_cosines


def _run_local_join(
    assignments: DataFrame,
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Compare the nodes within each tile of each group. A node's ``floor`` is the cosine a candidate must exceed."""
    floor = F.when(F.count("*") >= config.neighbours, F.min("cosine")).alias("floor")
    with_floor = (
        nodes.select("node", "vector")
        .join(neighbour_lists.groupBy("node").agg(floor), "node", "left")
        .fillna({"floor": -2})
    )
    members = F.collect_list(F.struct("node", "is_new", "floor", "vector")).alias(
        "members"
    )
    tiles = assignments.join(with_floor, "node").groupBy("meeting", "tile").agg(members)

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        candidates = zip(
            *(
                _propose_candidates(tile, config)
                for tile in iter_tiles(batch["members"])
            ),
            strict=True,
        )
        yield dict(
            zip(
                ("node", "other", "cosine"),
                map(np.concatenate, candidates),
                strict=True,
            )
        )

    return materialize(map_batches(tiles.select("members"), compare_tiles, EDGE_SCHEMA))


def _merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Keep each node's top neighbours, doubling its list capacity while close neighbours would fill it."""
    edges = neighbour_lists.withColumn("is_new", F.lit(False)).union(
        candidates.withColumn("is_new", F.lit(True))
    )
    deduplicated = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    node_window = Window.partitionBy("node")
    rank = F.row_number().over(
        node_window.orderBy(F.least("cosine", F.lit(config.threshold)).desc(), "other")
    )
    ranked = deduplicated.withColumn("rank", rank).where(
        F.col("rank") <= config.max_neighbours
    )
    n_close = F.count_if(F.col("cosine") >= config.threshold).over(node_window)
    doublings = F.ceil(F.log2(F.greatest((n_close + 1) / config.neighbours, F.lit(1))))
    with_capacity = ranked.withColumn(
        "capacity", config.neighbours * F.pow(2, doublings)
    )
    return materialize(with_capacity.where("rank <= capacity").drop("rank", "capacity"))


def _assign_components(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    component_edges: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Add ``component_id`` and ``in_crowd`` (whether the component is dense) to the nodes."""
    components = connected_components(component_edges.toDF("a", "b"))
    dense_components = (
        add_component_ids(
            _find_saturated_nodes(neighbour_lists, config), "node", components
        )
        .select("component_id")
        .distinct()
    )
    dense_flags = prepare_for_skew_join(
        dense_components.withColumn("in_crowd", F.lit(True))
    )
    clustered = add_component_ids(nodes, "node", components).join(
        dense_flags, "component_id", "left"
    )
    return materialize(clustered.fillna({"in_crowd": False}))


def _compute_exact_degrees(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Count the close neighbours of sampled nodes exactly, in one pass over all nodes. Nodes with none are omitted."""
    sample = sample_by_hash(
        nodes, F.xxhash64(F.lit(config.seed), "node"), config.audit_size
    ).toArrow()
    ids = sample["node"].to_numpy()
    blocks = sample["block"].to_numpy()
    queries_by_dim = {
        vectors.shape[1]: (rows, vectors)
        for rows, vectors in group_by_dimension(sample["vector"].combine_chunks())
    }

    def count_neighbours(batch: pa.RecordBatch) -> Iterator[Columns]:
        degrees = np.zeros(len(ids), np.int64)
        for start in range(0, len(batch), AUDIT_ROWS_PER_PASS):
            chunk = batch.slice(start, AUDIT_ROWS_PER_PASS)
            for rows, vectors in group_by_dimension(chunk["vector"]):
                query_rows, queries = queries_by_dim.get(
                    vectors.shape[1], (rows[:0], vectors[:0])
                )
                is_candidate = (
                    blocks[query_rows, None] == chunk["block"].to_numpy()[rows]
                )
                is_candidate &= ids[query_rows, None] != chunk["node"].to_numpy()[rows]
                degrees[query_rows] += (
                    is_candidate & (queries @ vectors.T >= config.threshold)
                ).sum(axis=1)
        yield {"node": ids[degrees > 0], "degree": degrees[degrees > 0]}

    partial_degrees = map_batches(
        nodes.select("node", "block", "vector"),
        count_neighbours,
        "node long, degree long",
    )
    return materialize(
        partial_degrees.groupBy("node").agg(F.sum("degree").alias("degree"))
    )


def _estimate_recall(
    neighbour_lists: DataFrame, degrees: DataFrame, config: NNDescentConfig
) -> float:
    """Return the fraction of true close neighbours found, averaged over the sampled nodes."""
    close_counts = (
        neighbour_lists.where(F.col("cosine") >= config.threshold)
        .groupBy("node")
        .count()
    )
    node_recall = F.coalesce("count", F.lit(0)) / F.col("degree")
    return (
        degrees.join(close_counts, "node", "left")
        .agg(F.coalesce(F.avg(node_recall), F.lit(1.0)))
        .first()[0]
    )


def _has_converged(neighbour_lists: DataFrame, config: NNDescentConfig) -> bool:
    n_new, n_close = (
        neighbour_lists.where(F.col("cosine") >= config.threshold)
        .agg(F.count_if("is_new"), F.count("*"))
        .first()
    )
    return n_new <= config.settled * n_close


def build_neighbour_graph(nodes: DataFrame, config: NNDescentConfig) -> NeighbourGraph:
    """Build the neighbour graph from a materialized DataFrame of ``node``, ``block`` and ``vector``.

    Only nodes in the same block are compared.
    """
    spark = nodes.sparkSession
    limit_arrow_batches(spark)
    neighbour_lists, component_edges = create_local_df(
        spark, [], f"{EDGE_SCHEMA}, is_new boolean"
    ), create_local_df(spark, [], "node long, other long")

    def run_round(assignments: DataFrame) -> None:
        nonlocal neighbour_lists, component_edges
        candidates = _run_local_join(assignments, nodes, neighbour_lists, config)
        component_edges = component_edges.union(
            candidates.where(F.isnan("cosine")).drop("cosine")
        )
        neighbour_lists = _merge_candidates(
            neighbour_lists, candidates.where(~F.isnan("cosine")), config
        )

    sparse_nodes = nodes
    for attempt in range(config.max_attempts):
        max_block_size = (
            sparse_nodes.groupBy("block").count().agg(F.max("count")).first()[0] or 0
        )
        buckets = _assign_lsh_buckets(sparse_nodes, max_block_size, config, attempt)
        run_round(assign_tiles(buckets, config.tile_size))
        tile_pairs = assign_tile_pairs(
            materialize(
                _get_split_bucket_assignments(buckets, neighbour_lists, config)
            ),
            config.tile_size,
        )
        run_round(
            assign_tiles(
                _assign_neighbour_groups(neighbour_lists), config.tile_size
            ).unionByName(tile_pairs)
        )
        while not _has_converged(neighbour_lists, config):
            run_round(
                assign_tiles(
                    _assign_neighbour_groups(neighbour_lists), config.tile_size
                )
            )
        clustered = _assign_components(nodes, neighbour_lists, component_edges, config)
        sparse_nodes = clustered.where("NOT in_crowd")
        if (
            recall := _estimate_recall(
                neighbour_lists, _compute_exact_degrees(sparse_nodes, config), config
            )
        ) >= config.min_recall:
            break
    else:
        warnings.warn(
            f"The neighbour graph reached a recall of only {recall:.3f}", stacklevel=2
        )
    return NeighbourGraph(neighbour_lists, clustered, recall)
