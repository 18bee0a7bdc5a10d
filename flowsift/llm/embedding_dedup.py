"""Cluster near-duplicate embeddings.

Identical vectors are deduplicated into weighted nodes, NN-descent finds the similar pairs, and the connected
components form the clusters. A cluster is dense (``in_crowd``) if one of its neighbour lists is still saturated at
the maximum size. Its links are counted exactly without being materialized: members within half the threshold angle
of the centroid are all similar to each other, so only members outside that core are compared with the rest, tile by
tile. External candidates are compared the same way. These are all other nodes within the cluster's radius plus the
threshold angle of its centroid, since no node farther away can be similar to a member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns, map_batches, to_vectors
from flowsift.llm.components import connected_components, add_component_ids
from flowsift.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from flowsift.llm.tables import prepare_for_skew_join, materialize
from flowsift.llm.vectors import group_by_dimension, iter_tiles, compute_tile_id

CROWD_TILE = 1024
ROUNDING_MARGIN = 1e-9
ANGLE_MARGIN = 1e-6


def _add_block_and_digest(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Select ``vec_id`` and ``vector`` with the blocking key ``block`` and a vector ``digest`` (null if invalid)."""
    vector = F.col("embedding")
    group = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = group.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    block = F.xxhash64(group, F.size(vector))
    digest = F.struct(
        F.xxhash64(block, vector).alias("high"), F.xxhash64(vector, block).alias("low")
    )
    return embeddings.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        block.alias("block"),
        F.when(is_valid, digest).alias("digest"),
        vector.alias("vector"),
    )


def _join_tile_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pair every tile of ``left`` nodes with every tile of ``right`` nodes that has the same join key."""
    left_counts = left.groupBy(key).agg(F.count("*").alias("n_left"))
    counts = materialize(
        left_counts.join(right.groupBy(key).agg(F.count("*").alias("n_right")), key)
    )

    def build_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Group one side into tiles and replicate each once per tile of the other side."""
        tile_id = compute_tile_id(key, F.col(f"n_{side}"), CROWD_TILE).alias(
            f"{side}_tile"
        )
        tile_rows = F.collect_list(F.struct(*df.columns)).alias(side)
        other_tile_ids = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(f"n_{other_side}") / CROWD_TILE) - 1)
        )
        grouped = df.join(counts, key).groupBy(key, f"n_{other_side}", tile_id)
        return grouped.agg(tile_rows).withColumn(f"{other_side}_tile", other_tile_ids)

    tile_pairs = build_tiles(left, "left", "right").join(
        build_tiles(right, "right", "left"), [key, "left_tile", "right_tile"]
    )
    return tile_pairs.select("left", "right")


def _compute_cluster_bounds(
    members: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the members with an ``in_core`` flag, and each dense cluster's centroid as a node.

    A centroid's ``least`` column is the minimum cosine similarity a node needs to be a candidate for that cluster.
    """

    def normalize(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, vectors in group_by_dimension(batch["vector"]):
            yield {name: batch[name].take(rows) for name in batch.column_names} | {
                "vector": to_vectors(vectors)
            }

    def dot(a: str, b: str) -> Column:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
        )

    schema = (
        "node long, block long, component_id long, weight long, vector array<double>"
    )
    normalized = materialize(
        map_batches(
            members.select("node", "block", "component_id", "weight", "vector"),
            normalize,
            schema,
        )
    )
    by_dimension = normalized.select("component_id", F.posexplode("vector")).groupBy(
        "component_id", "pos"
    )
    sorted_means = F.sort_array(F.collect_list(F.struct("pos", "mean")))
    centroids = materialize(
        by_dimension.agg(F.avg("col").alias("mean"))
        .groupBy("component_id")
        .agg(sorted_means["mean"].alias("centre"))
    )
    cosine = F.coalesce(
        F.try_divide(dot("vector", "centre"), F.sqrt(dot("centre", "centre"))),
        F.lit(-1.0),
    )
    with_cosine = materialize(
        normalized.join(centroids, "component_id")
        .withColumn("cosine", cosine)
        .drop("centre")
    )

    angle = math.acos(threshold)
    radius = F.acos(F.greatest(F.least(F.min("cosine"), F.lit(1.0)), F.lit(-1.0)))
    min_cosine = (
        F.cos(F.least(radius + angle + ANGLE_MARGIN, F.lit(math.pi))) - ROUNDING_MARGIN
    )
    bounds = (
        with_cosine.groupBy("block", "component_id")
        .agg(min_cosine.alias("least"))
        .join(centroids, "component_id")
    )
    in_core = (F.col("cosine") > math.cos(angle / 2) + ROUNDING_MARGIN).alias("in_core")
    return (
        with_cosine.select("node", "component_id", "weight", "vector", in_core),
        materialize(
            bounds.selectExpr(
                "block", "component_id AS node", "least", "centre AS vector"
            )
        ),
    )


def _count_cluster_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial link counts: per ``node``, ``reach`` sums to the weight of the other members similar to it."""
    core = members.where("in_core")
    core_weights = core.groupBy("component_id").agg(
        F.sum("weight").alias("core_weight")
    )
    core_counts = core.join(
        prepare_for_skew_join(core_weights), "component_id"
    ).selectExpr("node", "core_weight - weight AS reach")

    def count_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        for non_core, tile in zip(
            iter_tiles(batch["left"]), iter_tiles(batch["right"]), strict=True
        ):
            is_similar = (non_core["vector"] @ tile["vector"].T >= threshold) & (
                non_core["node"][:, None] != tile["node"]
            )
            yield {"node": non_core["node"], "reach": is_similar @ tile["weight"]}
            yield {
                "node": tile["node"][tile["in_core"]],
                "reach": non_core["weight"] @ is_similar[:, tile["in_core"]],
            }

    tile_pairs = _join_tile_pairs(members.where("NOT in_core"), members, "component_id")
    return core_counts.union(
        map_batches(tile_pairs, count_links, "node long, reach long")
    )


def _find_cluster_candidates(nodes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Pair each node with every other dense cluster it may link to (``component_id``); ``home`` is its own cluster."""

    def find_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
        for tile, clusters in zip(
            iter_tiles(batch["left"]), iter_tiles(batch["right"]), strict=True
        ):
            # A zero-norm centroid gives NaN, which compares false, so no node is pruned.
            is_far = tile["vector"] @ clusters["vector"].T < clusters["least"]
            node_rows, cluster_rows = np.nonzero(
                ~is_far & (tile["home"][:, None] != clusters["node"])
            )
            yield {
                "node": tile["node"][node_rows],
                "component_id": clusters["node"][cluster_rows],
            }

    nodes = nodes.selectExpr(
        "node", "block", "component_id AS home", "in_crowd", "weight", "vector"
    )
    candidates = map_batches(
        _join_tile_pairs(nodes, centroids, "block"),
        find_candidates,
        "node long, component_id long",
    )
    return materialize(candidates.join(nodes.drop("block"), "node"))


def _count_candidate_links(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Count links between candidates and members, in the same format as ``_count_cluster_links``.

    Each candidate row also records an edge between clusters ``a`` and ``b``.
    """

    def count_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        for candidate_tile, tile in zip(
            iter_tiles(batch["left"]), iter_tiles(batch["right"]), strict=True
        ):
            is_similar = candidate_tile["vector"] @ tile["vector"].T >= threshold
            cluster_id = tile["component_id"][0]
            rows = np.flatnonzero(counts := is_similar @ tile["weight"])
            yield {
                "node": candidate_tile["node"][rows],
                "reach": counts[rows],
                "a": candidate_tile["home"][rows],
                "b": cluster_id,
            }
            # Avoid double counting: a member's links to another dense cluster are counted when it is a candidate there.
            rows = np.flatnonzero(
                counts := (candidate_tile["weight"] * ~candidate_tile["in_crowd"])
                @ is_similar
            )
            yield {
                "node": tile["node"][rows],
                "reach": counts[rows],
                "a": cluster_id,
                "b": cluster_id,
            }

    tile_pairs = _join_tile_pairs(candidates, members, "component_id")
    return materialize(
        map_batches(tile_pairs, count_links, "node long, reach long, a long, b long")
    )


def _count_neighbour_list_links(
    members: DataFrame, similar_pairs: DataFrame
) -> DataFrame:
    """Count links like ``_count_cluster_links``, for nodes whose links all fit in their neighbour lists."""
    links = similar_pairs.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    ).distinct()
    return links.join(
        members.selectExpr("node AS other", "weight AS reach"), "other"
    ).select("node", "reach")


def cluster_embeddings(
    embeddings: DataFrame, config: NNDescentConfig, within: str | None = None
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest reachable id), ``kept`` and ``audited_recall`` per ``vec_id``.

    Two rows are linked if their ``embedding`` vectors have the same dimension and a cosine similarity at or above
    the threshold, and they share the same value in the optional ``within`` column. Rows where that column is null
    have no links, nor do vectors that are null, empty, all zero, or contain a null or non-finite element. Rows with
    a null id are dropped.
    """
    keyed = _add_block_and_digest(embeddings, within).dropDuplicates(["vec_id"])
    by_digest = keyed.where(F.col("digest").isNotNull()).groupBy("block", "digest")
    nodes = materialize(
        by_digest.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            F.first("vector").alias("vector"),
        )
    )

    graph = build_neighbour_graph(nodes, config)
    similar_pairs = graph.lists.where(F.col("cosine") >= config.threshold)
    clustered = graph.nodes
    dense_nodes = graph.nodes.where("in_crowd")
    link_counts = _count_neighbour_list_links(
        clustered.where("NOT in_crowd"), similar_pairs
    )
    if not dense_nodes.isEmpty():
        members, centroids = _compute_cluster_bounds(dense_nodes, config.threshold)
        cross_links = _count_candidate_links(
            _find_cluster_candidates(clustered, centroids), members, config.threshold
        )
        link_counts = link_counts.union(
            _count_cluster_links(members, config.threshold)
        ).union(cross_links.select("node", "reach"))
        initial_clusters = clustered.withColumnRenamed("component_id", "home")
        clustered = add_component_ids(
            initial_clusters, "home", connected_components(cross_links)
        )

    totals = clustered.join(
        link_counts.groupBy("node").agg(F.sum("reach").alias("reach")), "node", "left"
    ).fillna({"reach": 0})
    node_stats = totals.select(
        "digest",
        "component_id",
        (F.col("reach") + F.col("weight") - 1).alias("n_links"),
    )
    joined = keyed.join(node_stats, "digest", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
        F.lit(graph.recall).alias("audited_recall"),
    )
