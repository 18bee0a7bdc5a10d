"""Helpers to convert Spark rows to NumPy unit vectors and split them into bounded tiles for pairwise comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.batches import RaggedArray
from flowsift.llm.tables import prepare_for_skew_join

TileArrays = dict[str, np.ndarray]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision. Dividing by the largest magnitude first prevents overflow when squaring."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct dimension in a vector column."""
    ragged = RaggedArray.of_lists(vectors)
    for dimension in np.unique(ragged.lengths):
        rows = np.flatnonzero(ragged.lengths == dimension)
        yield rows, normalize_rows(
            ragged.take(rows).values.reshape(len(rows), dimension)
        )


def iter_tiles(tiles: pa.Array) -> Iterator[TileArrays]:
    """Yield each list of structs as a dict of arrays, with ``vector`` as a matrix of L2-normalized rows."""
    members = tiles.flatten()
    vectors = RaggedArray.of_lists(members.field("vector"))
    names = [field.name for field in members.type if field.name != "vector"]
    columns = {
        name: members.field(name).to_numpy(zero_copy_only=False) for name in names
    }
    start = 0
    for end in np.cumsum(tiles.value_lengths().to_numpy()).tolist():
        matrix = vectors.values[vectors.offsets[start] : vectors.offsets[end]].reshape(
            end - start, -1
        )
        yield {name: column[start:end] for name, column in columns.items()} | {
            "vector": normalize_rows(matrix)
        }
        start = end


def compute_tile_id(key: str, count: Column, tile_size: int) -> Column:
    """Hash-partition the ``count`` nodes of a key into tiles with an average size of at most ``tile_size``."""
    return F.pmod(F.xxhash64(key, "node"), F.ceil(count / tile_size))


def assign_tiles(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Add a ``tile`` column that partitions the ``node`` rows of each ``meeting`` group. Singleton groups are dropped."""
    group_sizes = memberships.groupBy("meeting").count().where("count > 1")
    with_counts = memberships.join(prepare_for_skew_join(group_sizes), "meeting")
    return with_counts.withColumn(
        "tile", compute_tile_id("meeting", F.col("count"), tile_size)
    ).drop("count")


def assign_tile_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Like ``assign_tiles``, but merge every pair of tiles into a ``tile``, so all nodes in a group are compared."""
    group_sizes = memberships.groupBy("meeting").count().where("count > 1")
    partner_tile = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("count") / tile_size) - 1)
    )
    with_counts = memberships.join(prepare_for_skew_join(group_sizes), "meeting")
    exploded = with_counts.withColumn(
        "own", compute_tile_id("meeting", F.col("count"), tile_size)
    ).withColumn("partner", partner_tile)
    paired = exploded.where(
        (F.col("own") != F.col("partner")) | (F.col("count") <= tile_size)
    )
    return paired.select(
        *memberships.columns,
        F.xxhash64(F.sort_array(F.array("own", "partner"))).alias("tile"),
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
