"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014).

The number of iterations is polylogarithmic even for long chains. Each step is an aggregation and a join, so the
neighbours of a node with millions of edges are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.tables import prepare_for_skew_join, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, return each ``node`` and its ``component_id``, the smallest reachable node.

    The smallest node of each component is omitted; ``add_component_ids`` fills it in.
    """
    oriented = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = materialize(oriented.where("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component_id")


def add_component_ids(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each node in ``node_col``. An isolated node is its own component."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", node_col))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1").alias("open"))
        .where("open")
        .isEmpty()
    )


def _add_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return edges.join(prepare_for_skew_join(min_parents), join_key, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    return _add_min_parent(edges, "parent").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _add_min_parent(edges, "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )
