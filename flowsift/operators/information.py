"""Mutual information between each feature and the class label, using the k-NN estimator of Ross (2014).

For each flow and feature, the estimator needs the distance to the k-th nearest flow of the same
class and the number of flows of any class within that radius. Each feature's values are
range-partitioned into sorted runs of bounded length. A point with k same-class neighbours on both
sides within its run is resolved locally. The few remaining ("open") points at the ends of a run
get their radius from the endpoints of the other runs, and their neighbour count by looking up
both bounds of their interval in the runs that contain them.

Ties are broken with seeded noise, which also salts hot values across many runs. The noise is a
secondary sort key: if added to the value, it would be lost to rounding once millions of flows
tie. NumPy sorts complex numbers lexicographically, so a position is encoded as a complex number
with the value as its real part and the noise as its imaginary part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import cells
from flowsift.functions.batches import (
    Columns,
    map_batches,
    apply_in_groups,
    to_numpy_columns,
    to_matrix,
)
from flowsift.operators.ordering import seeded_hash, uniform
from flowsift.operators.sampling import class_sizes
from flowsift.schema import SEED
from flowsift.session import create_local_df, materialize, run_concurrently

NUM_NEIGHBOURS = 3
NOISE_SCALE = 1e-10

POINTS_PER_RUN = 1_000_000
MIN_RUNS = 4
# Limits the run boundaries sent to tasks at once; more runs mean more passes, each over fewer features.
RUNS_PER_PASS = 2**18
SAMPLES_PER_RUN = 16
RUNS_PER_TASK = 8

_ENDPOINT_SCHEMA = "class_no int, value double, noise double, is_open boolean"
_CHUNK_SCHEMA = "feature_no int, run int, positions binary, class_nos binary"
_RUN_SCHEMA = f"feature_no int, run int, size bigint, settled double, positions binary, ends array<struct<{_ENDPOINT_SCHEMA}>>"
_PROBE_SCHEMA = "feature_no int, run int, point bigint, is_upper boolean, value double, noise double, before bigint"


def digamma(n: np.ndarray | float) -> np.ndarray:
    """Compute the digamma function of positive numbers using its recurrence relation and asymptotic series."""
    n = np.asarray(n, np.float64)
    x = n + 8
    series = (
        np.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6)
    )
    return series - sum(1 / (n + step) for step in range(8))


def mutual_information(
    flows: DataFrame,
    features: Sequence[str],
    target: str = "label_binary",
    seed: int = SEED,
    run_points: int = POINTS_PER_RUN,
) -> DataFrame:
    """Estimate each feature's mutual information, in nats, with the integer ``target`` column.

    Returns ``feature``, ``n_flows`` and ``mutual_info``. Single-flow classes are excluded from the estimate.
    """
    spark = flows.sparkSession
    all_sizes, steps = run_concurrently(
        spark,
        lambda: class_sizes(flows, target),
        lambda: _compute_grid_steps(flows, features),
    )
    sizes = {class_no: n for class_no, n in all_sizes.items() if n > 1}
    n_points = sum(sizes.values())
    neighbours = {class_no: min(NUM_NEIGHBOURS, n - 1) for class_no, n in sizes.items()}
    scores = [0.0] * len(features)
    if n_points:
        points_df = with_noise(
            flows.where(F.col(target).isin(list(sizes))), features, target, seed
        )
        class_term = sum(
            n * (digamma(neighbours[class_no]) - digamma(n))
            for class_no, n in sorted(sizes.items())
        )
        for feature_no, neighbour_term in _compute_neighbour_terms(
            points_df,
            steps,
            n_points,
            max(MIN_RUNS, n_points // run_points),
            neighbours,
        ):
            scores[feature_no] = max(
                0.0,
                round(
                    float(digamma(n_points) + (class_term - neighbour_term) / n_points),
                    12,
                ),
            )
    rows = [
        (name, sum(all_sizes.values()), score)
        for name, score in zip(features, scores, strict=True)
    ]
    return create_local_df(
        spark, rows, "feature string, n_flows bigint, mutual_info double"
    )


def with_noise(
    flows: DataFrame, features: Sequence[str], target: str, seed: int
) -> DataFrame:
    """Return ``flow_id``, ``class_no``, ``vector`` and per-feature integer ``noise`` that fits exactly in a double."""
    noise_sql = cells.array_expr(
        f"shiftright(xxhash64({feature_no}, drawn), 13)"
        for feature_no in range(len(features))
    )
    return flows.withColumn("drawn", seeded_hash("noise", seed)).select(
        "flow_id",
        F.col(target).cast("short").alias("class_no"),
        cells.as_vector(features).alias("vector"),
        F.expr(noise_sql).alias("noise"),
    )


def _compute_grid_steps(flows: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return each feature's quantization step, a power of two so that distances stay exact."""
    steps = np.ones(len(features))
    stddev_df = (
        cells.unpivot_features(flows, features)
        .groupBy("feature_no")
        .agg(F.stddev_pop("value"))
    )
    for feature_no, stddev in stddev_df.collect():
        steps[feature_no] = (
            2.0 ** math.floor(math.log2(NOISE_SCALE * stddev)) if stddev else 1.0
        )
    return steps


def _compute_grid_positions(
    points: pa.RecordBatch | pa.Table, steps: np.ndarray
) -> np.ndarray:
    """Return complex positions (quantized value + noise * 1j) with shape (n_features, n_flows)."""
    return (
        np.rint(to_matrix(points["vector"], len(steps)) / steps)
        + 1j * to_matrix(points["noise"], len(steps))
    ).T


def _compute_neighbour_terms(
    points_df: DataFrame,
    steps: np.ndarray,
    n_points: int,
    n_runs: int,
    neighbours: Mapping[int, int],
) -> Iterator[tuple[int, float]]:
    features_per_pass = max(1, RUNS_PER_PASS // n_runs)
    for start in range(0, len(steps), features_per_pass):
        sliced_df = points_df.withColumns(
            {
                name: F.slice(name, start + 1, features_per_pass)
                for name in ("vector", "noise")
            }
        )
        runs_df = _build_sorted_runs(
            sliced_df,
            steps[start : start + features_per_pass],
            n_points,
            n_runs,
            neighbours,
        )
        yield from (
            (start + offset, digamma_sum)
            for offset, digamma_sum in _sum_digammas(runs_df, neighbours).collect()
        )


def _build_sorted_runs(
    points_df: DataFrame,
    steps: np.ndarray,
    n_points: int,
    n_runs: int,
    neighbours: Mapping[int, int],
) -> DataFrame:
    """Range-partition each feature into sorted runs at sampled quantiles, shuffling positions as packed binary chunks."""
    sample = points_df.where(
        uniform(seeded_hash("run boundaries")) < SAMPLES_PER_RUN * n_runs / n_points
    ).toArrow()
    boundaries = np.sort(_compute_grid_positions(sample, steps))[
        :, SAMPLES_PER_RUN::SAMPLES_PER_RUN
    ]

    def partition_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        class_nos = batch["class_no"].to_numpy()
        for feature_no, positions in enumerate(_compute_grid_positions(batch, steps)):
            run_ids = np.searchsorted(boundaries[feature_no], positions).astype(
                np.min_scalar_type(boundaries.shape[1])
            )
            order = np.argsort(run_ids, kind="stable")
            unique_run_ids, starts = np.unique(run_ids[order], return_index=True)
            packed = {
                "positions": _pack_chunks(positions[order], starts),
                "class_nos": _pack_chunks(class_nos[order], starts),
            }
            yield {"feature_no": feature_no, "run": unique_run_ids, **packed}

    def merge_chunks(chunks: pa.Table) -> Columns:
        positions, class_nos = (
            b"".join(chunks[name].to_pylist()) for name in ("positions", "class_nos")
        )
        return _process_run(
            np.frombuffer(positions, np.complex128),
            np.frombuffer(class_nos, np.int16),
            neighbours,
        )

    n_partitions = max(
        points_df.sparkSession.sparkContext.defaultParallelism,
        n_runs * len(steps) // RUNS_PER_TASK,
    )
    chunks_df = map_batches(points_df, partition_batch, _CHUNK_SCHEMA).repartition(
        n_partitions, "feature_no", "run"
    )
    return materialize(
        apply_in_groups(chunks_df, ["feature_no", "run"], merge_chunks, _RUN_SCHEMA)
    )


def _pack_chunks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _sum_digammas(runs_df: DataFrame, neighbours: Mapping[int, int]) -> DataFrame:
    """For each feature, sum digamma(m) over all points, where m is the number of points within a point's radius."""
    endpoints_df = runs_df.select("feature_no", "run", "size", F.inline("ends"))
    probes_df = (
        apply_in_groups(
            endpoints_df,
            ["feature_no"],
            lambda table: _build_probes(to_numpy_columns(table), neighbours),
            _PROBE_SCHEMA,
        )
        .groupBy("feature_no", "run")
        .agg(
            F.expr(
                "collect_list(struct(point, is_upper, value, noise, before)) AS probes"
            )
        )
    )
    joined_df = runs_df.join(probes_df, ["feature_no", "run"]).select(
        "feature_no", "positions", "probes"
    )
    ranks_df = map_batches(
        joined_df, _rank_probes, "feature_no int, point bigint, rank bigint"
    )
    digamma_udf = F.arrow_udf(
        lambda counts: pa.array(digamma(np.maximum(counts, 1))), "double"
    )
    counts_df = ranks_df.groupBy("feature_no", "point").agg(
        F.sum("rank").alias("within")
    )
    endpoint_terms_df = counts_df.select(
        "feature_no", digamma_udf("within").alias("settled")
    )
    return (
        runs_df.select("feature_no", "settled")
        .unionByName(endpoint_terms_df)
        .groupBy("feature_no")
        .sum("settled")
    )


def _compute_kth_distances(sorted_positions: np.ndarray, k: int) -> np.ndarray:
    """Return each point's distance to its k-th nearest neighbour.

    In one dimension, the k nearest are j points to the left and k - j to the right, so minimize over j.
    """
    padded = np.concatenate([np.full(k, -np.inf), sorted_positions, np.full(k, np.inf)])
    n = len(sorted_positions)
    candidates = [
        np.maximum(
            sorted_positions - padded[k - j :][:n],
            padded[2 * k - j :][:n] - sorted_positions,
        )
        for j in range(k + 1)
    ]
    return np.minimum.reduce(candidates)


def _process_run(
    positions: np.ndarray, class_nos: np.ndarray, neighbours: Mapping[int, int]
) -> Columns:
    """Sort a run, sum its interior points' digamma terms, and emit each class's open points with their interior neighbours."""
    order = np.argsort(positions)
    positions = positions[order]
    class_nos = class_nos[order]
    digamma_sum = 0.0
    endpoints = []
    for class_no, k in neighbours.items():
        class_positions = positions[class_nos == class_no]
        interior = class_positions[k:-k]
        radii = _compute_kth_distances(class_positions, k)[k:-k]
        neighbour_counts = np.searchsorted(
            positions, interior + radii
        ) - np.searchsorted(positions, interior - radii, side="right")
        unique_counts, frequencies = np.unique(
            np.maximum(neighbour_counts, 1), return_counts=True
        )
        digamma_sum += float(digamma(unique_counts) @ frequencies)
        edge_offset = np.minimum(
            np.arange(len(class_positions)), np.arange(len(class_positions))[::-1]
        )
        endpoints += [
            (
                class_no,
                class_positions[i].real,
                class_positions[i].imag,
                bool(edge_offset[i] < k),
            )
            for i in np.flatnonzero(edge_offset < 2 * k)
        ]
    return {
        "size": len(positions),
        "settled": [digamma_sum],
        "positions": [positions.tobytes()],
        "ends": [endpoints],
    }


def _build_probes(
    ends: Mapping[str, np.ndarray], neighbours: Mapping[int, int]
) -> Columns:
    """Given one feature's run endpoints, return both bounds of each open point's interval and the runs that contain them."""
    order = np.lexsort((ends["noise"], ends["value"]))
    ends = {name: column[order] for name, column in ends.items()}
    positions = ends["value"] + 1j * ends["noise"]
    radii = np.empty_like(positions)
    for class_no, k in neighbours.items():
        class_mask = ends["class_no"] == class_no
        radii[class_mask] = _compute_kth_distances(positions[class_mask], k)
    open_indices = np.flatnonzero(ends["is_open"])
    bounds = np.concatenate(
        [
            positions[open_indices] - radii[open_indices],
            positions[open_indices] + radii[open_indices],
        ]
    )
    run_ids, run_starts = np.unique(ends["run"], return_index=True)
    run_indices = np.maximum(
        np.searchsorted(positions[run_starts], bounds, side="right") - 1, 0
    )
    return {
        "run": run_ids[run_indices],
        "point": np.tile(open_indices, 2),
        "is_upper": np.repeat([False, True], len(open_indices)),
        "value": bounds.real,
        "noise": bounds.imag,
        "before": (np.cumsum(ends["size"][run_starts]) - ends["size"][run_starts])[
            run_indices
        ],
    }


def _rank_probes(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Rank each bound among all of the feature's points, signed so that a point's two ranks sum to its neighbour count."""
    for feature_no, packed_positions, probes in zip(*batch.columns, strict=True):
        positions = np.frombuffer(packed_positions.as_buffer(), np.complex128)
        probe_cols = to_numpy_columns(pa.RecordBatch.from_struct_array(probes.values))
        bounds = probe_cols["value"] + 1j * probe_cols["noise"]
        left_rank, right_rank = (
            probe_cols["before"] + np.searchsorted(positions, bounds, side)
            for side in ("left", "right")
        )
        rank = np.where(probe_cols["is_upper"], left_rank, -right_rank)
        yield {
            "feature_no": feature_no.as_py(),
            "point": probe_cols["point"],
            "rank": rank,
        }
