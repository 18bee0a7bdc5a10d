"""An exact k-nearest-neighbour join that avoids a cross join.

Candidates are partitioned into blocks by cell of feature space. The first pass searches each
query flow's home block, which gives an upper bound on the distance to its k nearest neighbours.
The second pass probes only the other cells whose bounding box lies within that radius (after
Lu, Shen, Chen and Ooi, 2012). Both passes are equi-joins on the block id, with group sizes
bounded on both sides.

The top-level spatial index is sent to every task. Oversized cells are split recursively with
sub-indexes, which stay in DataFrames and are joined to the flows on the block id as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import (
    Columns,
    ddl_to_arrow_schema,
    map_batches,
    to_record_batch,
    to_matrix,
    to_vectors,
)
from flowsift.operators.ordering import seeded_hash, top_n_per_group, uniform
from flowsift.operators.space import (
    SpatialIndex,
    find_oversized_blocks,
    build_sub_indexes,
)
from flowsift.session import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    get_shuffle_partitions,
)

VISITORS_PER_GROUP = 16_384
DISTANCE_BATCH_SIZE = 2**18
BOX_BATCH_SIZE = 2**20
BLOCK_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# A conservative bound on the relative rounding error of a dot product.
DOT_PRODUCT_TOLERANCE = 1e-13

_CANDIDATE_RENAMES = {"flow_id": "neighbour_id", "vector": "point"}
_PROBE_SCHEMA = (
    "block bigint, home bigint, flow_id bigint, vector array<double>, radius double"
)


class SearchScope(NamedTuple):
    """Limits on the second pass: ``share`` scales the search radius and ``probes`` caps the blocks probed per index."""

    share: float
    probes: int | None


EXACT_SEARCH = SearchScope(1.0, None)


def find_nearest_neighbours(
    flows: DataFrame,
    candidates: DataFrame,
    width: int,
    k: int = 5,
    decimals: int | None = None,
    reach: SearchScope = EXACT_SEARCH,
) -> DataFrame:
    """Return the ``k`` nearest candidates for each flow.

    The result has flow_id, distance, neighbour_id, the candidates' other columns and the rank in ``place``.

    Both inputs need a unique flow_id and a finite ``vector`` of ``width`` values. Euclidean
    distances are compared after rounding to ``decimals``, if given; ties go to the lowest id.
    A narrower ``reach`` makes the search approximate, and setting ``probes`` bounds the work per flow.

    The candidates' other columns are carried through the search, because joining them back
    afterwards would be skewed on the neighbours of a hot flow.
    """
    # Among candidates with identical vectors only the k lowest ids can be selected. Drop the rest to avoid skewed cells.
    hashed = candidates.withColumn("sort_prefix", F.xxhash64("vector"))
    pruned = materialize(
        top_n_per_group(hashed, ["sort_prefix", "vector"], ["flow_id"], k).select(
            candidates.columns
        )
    )
    index = SpatialIndex.fit(pruned, width, k)
    search = _NeighbourSearch(
        index.undealt() if index.is_coarse else index, width, k, decimals, reach
    )
    indexed_candidates, queries = run_concurrently(
        flows.sparkSession,
        lambda: materialize(search.with_home_block(pruned)),
        lambda: materialize(
            search.with_home_block(
                flows.select("flow_id", "vector", F.lit(np.inf).alias("radius"))
            )
        ),
    )
    levels = []
    while (
        index.is_coarse
        and not (
            oversized_blocks := materialize(find_oversized_blocks(indexed_candidates))
        ).isEmpty()
    ):
        levels.append(
            sub_indexes := materialize(
                build_sub_indexes(
                    indexed_candidates, oversized_blocks, width, k, len(levels)
                )
            )
        )
        indexed_candidates, queries = (
            materialize(search.moved_in(df, sub_indexes, len(levels)))
            for df in (indexed_candidates, queries)
        )
    indexed_candidates = indexed_candidates.withColumnsRenamed(_CANDIDATE_RENAMES)

    first_pass = materialize(
        search.meet(queries, indexed_candidates, ["block", "flow_id", "vector"])
    )
    radius = F.coalesce(F.get("neighbours.distance", k - 1), F.lit(np.inf)).alias(
        "radius"
    )
    bounded_queries = first_pass.select(
        F.col("block").alias("home"), "flow_id", "vector", radius
    )
    probes = map_batches(
        bounded_queries, lambda batch: search.visits(search.space, batch), _PROBE_SCHEMA
    )
    for sub_indexes in levels:
        probes = search.finer_visits(probes, sub_indexes)
    second_pass = search.meet(
        probes.where("block != home").drop("home"), indexed_candidates, ["flow_id"]
    )

    matches = (
        first_pass.select(second_pass.columns)
        .unionByName(second_pass)
        .select("flow_id", F.inline("neighbours"))
    )
    return top_n_per_group(matches, ["flow_id"], ["distance", "neighbour_id"], k)


def _by_block(
    flows: DataFrame,
    contents: DataFrame,
    work: Callable[[pa.Table, pa.Table], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Cogroup ``flows`` and ``contents`` by block and apply ``work``. Skewed blocks are salted to bound the flows per group."""
    schema = ddl_to_arrow_schema(ddl)

    def process_group(left: pa.Table, right: pa.Table) -> pa.Table:
        results = (
            work(left.drop_columns("salt"), right.drop_columns("salt"))
            if len(left)
            else ()
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, schema) for columns in results], schema
        )

    salt_counts = materialize(
        flows.groupBy("block").agg(
            F.ceil(F.count("*") / VISITORS_PER_GROUP).alias("salts")
        )
    )
    salt_counts = broadcast_if_small(salt_counts, 64 * salt_counts.count())
    salted_dfs = (
        flows.join(salt_counts, "block").withColumn(
            "salt", F.pmod(seeded_hash("salt"), "salts")
        ),
        contents.join(salt_counts, "block").withColumn(
            "salt", F.expr("explode(sequence(0, salts - 1))")
        ),
    )
    # This stage is CPU-heavy for its data size, so fix the partition count to stop AQE from coalescing it.
    num_partitions = get_shuffle_partitions(flows.sparkSession)
    keys = ["block", "salt"]
    left, right = (
        df.drop("salts").repartition(num_partitions, *keys).groupBy(*keys)
        for df in salted_dfs
    )
    return left.cogroup(right).applyInArrow(process_group, ddl)


def _to_arrow_arrays(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].combine_chunks() for name in table.column_names}


def _make_sub_block_ids(flows: pa.Table, numbers: np.ndarray) -> np.ndarray:
    """Hash local sub-block numbers with the flows' shared parent block id to get global block ids."""
    return (
        (flows["block"].to_numpy()[:1] + 1) * BLOCK_HASH_MULTIPLIER + numbers + 1
    ) * BLOCK_HASH_MULTIPLIER


@dataclass(frozen=True)
class _NeighbourSearch:
    space: SpatialIndex
    width: int
    k: int
    decimals: int | None
    reach: SearchScope

    def with_home_block(self, flows: DataFrame) -> DataFrame:
        def assign_home_blocks(vectors: pa.Array, random_values: pa.Array) -> pa.Array:
            return pa.array(
                self.space.home_blocks(
                    to_matrix(vectors, self.width), random_values.to_numpy()
                )
            )

        return flows.withColumn(
            "block",
            F.arrow_udf(assign_home_blocks, "bigint")(
                "vector", uniform(seeded_hash("block"))
            ),
        )

    def moved_in(
        self, flows: DataFrame, sub_indexes: DataFrame, level: int
    ) -> DataFrame:
        """Reassign each flow to a sub-block if its current block has a sub-index."""

        def assign_sub_blocks(
            block_flows: pa.Table, nodes: pa.Table
        ) -> Iterator[Columns]:
            columns = _to_arrow_arrays(block_flows)
            if len(nodes):
                sub_index = SpatialIndex.from_map(nodes, self.width)
                vectors = to_matrix(block_flows["vector"], self.width)
                columns["block"] = _make_sub_block_ids(
                    block_flows,
                    sub_index.home_blocks(vectors, block_flows["chance"].to_numpy()),
                )
            yield columns

        with_random_value = flows.withColumn(
            "chance", uniform(seeded_hash(f"block {level}"))
        )
        return _by_block(
            with_random_value,
            sub_indexes,
            assign_sub_blocks,
            flows.schema.toNullable().toDDL(),
        )

    def meet(
        self, queries: DataFrame, candidates: DataFrame, passthrough_columns: list[str]
    ) -> DataFrame:
        """Return each query's ``passthrough_columns`` and its nearest ``neighbours`` within the block."""
        neighbour_ddl = f"distance double, {candidates.drop('block', 'point').schema.toNullable().toDDL()}"
        ddl = f"{queries.select(passthrough_columns).schema.toNullable().toDDL()}, neighbours array<struct<{neighbour_ddl}>>"

        def search_block(left: pa.Table, right: pa.Table) -> Iterator[Columns]:
            yield _to_arrow_arrays(left) | {"neighbours": self._nearest(left, right)}

        return _by_block(queries, candidates, search_block, ddl)

    def visits(
        self, index: SpatialIndex, flows: pa.RecordBatch | pa.Table
    ) -> Iterator[Columns]:
        """Yield a probe for each block of the index that could hold a closer neighbour than the home block did."""
        batch_size = max(1, BOX_BATCH_SIZE // index.cuts.size)
        for start in range(0, len(flows), batch_size):
            batch = flows.slice(start, batch_size)
            vectors = to_matrix(batch["vector"], self.width)
            radii = self.reach.share * self._widened(batch["radius"].to_numpy())
            query_idx, block_ids = index.blocks_within(
                vectors, radii, self.reach.probes
            )
            passthrough = {
                name: batch[name].to_numpy()[query_idx]
                for name in ("home", "flow_id", "radius")
            }
            yield {
                "block": block_ids,
                "vector": to_vectors(vectors[query_idx]),
                **passthrough,
            }

    def finer_visits(self, probes: DataFrame, sub_indexes: DataFrame) -> DataFrame:
        """Replace each probe of a block that has a sub-index with probes of its sub-blocks."""

        def refine_probes(block_probes: pa.Table, nodes: pa.Table) -> Iterator[Columns]:
            if not len(nodes):
                yield _to_arrow_arrays(block_probes)
                return
            for sub_probes in self.visits(
                SpatialIndex.from_map(nodes, self.width), block_probes
            ):
                yield {
                    **sub_probes,
                    "block": _make_sub_block_ids(block_probes, sub_probes["block"]),
                }

        return materialize(_by_block(probes, sub_indexes, refine_probes, _PROBE_SCHEMA))

    def _widened(self, radii: np.ndarray) -> np.ndarray:
        """Pad the radii to include distances that tie only after rounding."""
        return radii * (1 + 10 * DOT_PRODUCT_TOLERANCE) + (
            0.0 if self.decimals is None else 2 * 10.0**-self.decimals
        )

    def _nearest(self, queries: pa.Table, candidates: pa.Table) -> pa.ListArray:
        """Return each query's nearest candidates within its radius, sorted by distance."""
        vectors = to_matrix(queries["vector"], self.width)
        points = to_matrix(candidates["point"], self.width)
        ids = candidates["neighbour_id"].to_numpy()
        matches = []
        for query_idx, point_idx in self._shortlists(
            vectors, points, queries["radius"].to_numpy()
        ):
            distance = np.sqrt(
                ((vectors[query_idx] - points[point_idx]) ** 2).sum(axis=1)
            )
            distance = (
                distance if self.decimals is None else distance.round(self.decimals)
            )
            order = np.lexsort((ids[point_idx], distance, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                < self.k
            ]
            matches.append((query_idx[top_k], point_idx[top_k], distance[top_k]))
        query_idx, point_idx, distance = map(np.concatenate, zip(*matches, strict=True))
        neighbours = (
            candidates.drop_columns(["block", "point"])
            .take(point_idx)
            .add_column(0, "distance", [distance])
        )
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in neighbours], neighbours.column_names
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(vectors) + 1)).astype(np.int32),
            structs,
        )

    def _shortlists(
        self, vectors: np.ndarray, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the index pairs that need an exact distance, prefiltered by a matrix product with a rounding tolerance."""
        if not len(points):
            yield np.zeros((2, 0), np.intp)
            return
        centre = np.median(points, axis=0)
        k = min(self.k, len(points))
        vectors, points = vectors - centre, points - centre
        vector_sq_norms, point_sq_norms = (
            np.einsum("ij,ij->i", matrix, matrix) for matrix in (vectors, points)
        )
        batch_size = max(1, DISTANCE_BATCH_SIZE // len(points))
        for start in range(0, len(vectors), batch_size):
            rows = slice(start, start + batch_size)
            partial_sq_dist = (-2 * vectors[rows]) @ points.T
            partial_sq_dist += point_sq_norms * (1 + DOT_PRODUCT_TOLERANCE)
            kth_sq_dist = np.partition(partial_sq_dist, k - 1, axis=1)[
                :, k - 1
            ] + vector_sq_norms[rows] * (1 + DOT_PRODUCT_TOLERANCE)
            threshold = (
                self._widened(
                    np.minimum(np.sqrt(np.maximum(kth_sq_dist, 0.0)), radii[rows])
                )
                ** 2
            )
            partial_sq_dist -= 2 * DOT_PRODUCT_TOLERANCE * point_sq_norms
            hits = np.flatnonzero(
                partial_sq_dist
                <= (threshold - vector_sq_norms[rows] * (1 - DOT_PRODUCT_TOLERANCE))[
                    :, None
                ]
            )
            yield np.stack([start + hits // len(points), hits % len(points)])
