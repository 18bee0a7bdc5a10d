"""Class weighting and resampling for imbalanced data. Apply these to training flows only, never to held-out ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.errors import InsufficientFlowsError
from flowsift.functions import cells
from flowsift.operators import ordering
from flowsift.operators.lottery import StratifiedSampler
from flowsift.operators.neighbours import find_nearest_neighbours
from flowsift.operators.sampling import ClassSizes, class_sizes, lookup_by_class
from flowsift.schema import SEED
from flowsift.session import broadcast_if_small, get_shuffle_partitions

MAJORITY_RATIO = 3
SYNTHETIC_ROWS_PER_TASK = 2_000_000


def with_class_weights(
    flows: DataFrame,
    classes: Column | str = "class_no",
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Set ``weight`` so that every class has the same total weight. Pass ``sizes`` if already known to avoid a recount."""
    sizes = sizes or class_sizes(flows, classes)
    weights = {
        name: sum(sizes.values()) / (len(sizes) * n) for name, n in sizes.items()
    }
    return flows.withColumn("weight", lookup_by_class(weights, classes).cast("double"))


def undersample_to_minority(
    flows: DataFrame, classes: Column | str = "class_no", seed: int = SEED
) -> DataFrame:
    """Undersample every class to the size of the smallest."""
    sampler = StratifiedSampler(flows, classes, "undersample", seed)
    return flows.where(
        sampler.drawn(
            dict.fromkeys(sampler.sizes, min(sampler.sizes.values(), default=0))
        )
    )


def undersample_majority(
    flows: DataFrame,
    classes: Column | str = "class_no",
    ratio: int = MAJORITY_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Undersample only the largest class, to at most ``ratio`` times the size of the second largest."""
    sampler = StratifiedSampler(flows, classes, "undersample", seed)
    if len(sampler.sizes) < 2:
        return flows
    return flows.where(
        sampler.drawn(
            dict.fromkeys(sampler.sizes, ratio * sorted(sampler.sizes.values())[-2])
        )
    )


def generate_smote_samples(
    flows: DataFrame,
    width: int,
    classes: str = "class_no",
    k: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic flows that bring the smallest class up to the size of the largest (SMOTE; Chawla et al., 2002).

    Each is interpolated between a random minority flow and one of its ``k`` nearest minority neighbours, measured
    on the unscaled ``vector``. Returns synthetic_no, the class, base_flow_id, neighbour_flow_id, blend and vector.
    """
    spark = flows.sparkSession
    sizes = class_sizes(flows, classes)
    minority_class = min(sizes, key=lambda name: (sizes[name], name), default=None)
    if len(sizes) < 2 or sizes[minority_class] <= k:
        raise InsufficientFlowsError(
            f"Oversampling needs a minority of more than {k} flows; the class sizes are {sizes}"
        )
    minority_flows = flows.where(F.col(classes) == minority_class).select(
        "flow_id", "vector"
    )

    candidates = minority_flows.withColumn("neighbour", F.col("vector"))
    neighbours = find_nearest_neighbours(
        minority_flows, candidates, width, k + 1
    ).where("flow_id != neighbour_id")
    pairs = ordering.top_n_per_group(
        neighbours, ["flow_id"], ["distance", "neighbour_id"], k
    )
    base_flows = ordering.with_random_positions(
        minority_flows, ordering.seeded_hash("oversampling order", seed)
    )
    segment_id = F.expr(f"position * {k} + place - 1 AS segment")
    segments = pairs.join(base_flows, "flow_id").select(
        segment_id, "flow_id", "neighbour_id", "vector", "neighbour"
    )

    n_segments = k * sizes[minority_class]
    n_synthetic = max(sizes.values()) - sizes[minority_class]
    num_partitions = max(
        get_shuffle_partitions(spark), n_synthetic // SYNTHETIC_ROWS_PER_TASK
    )
    samples = spark.range(1, n_synthetic + 1, numPartitions=num_partitions).select(
        F.col("id").alias("synthetic_no"),
        F.pmod(ordering.seeded_hash("segment", seed, "id"), F.lit(n_segments)).alias(
            "segment"
        ),
        ordering.uniform(ordering.seeded_hash("blend", seed, "id")).alias("blend"),
    )
    interpolation_sql = cells.array_expr(
        f"vector[{i}] + blend * (neighbour[{i}] - vector[{i}])" for i in range(width)
    )
    return samples.join(
        broadcast_if_small(segments, n_segments * (16 * width + 96)), "segment"
    ).select(
        "synthetic_no",
        F.lit(minority_class).cast(flows.schema[classes].dataType).alias(classes),
        F.col("flow_id").alias("base_flow_id"),
        F.col("neighbour_id").alias("neighbour_flow_id"),
        "blend",
        F.expr(interpolation_sql).alias("vector"),
    )


def oversample_minority(
    flows: DataFrame, width: int, classes: str = "class_no", seed: int = SEED
) -> DataFrame:
    """Append the rows from ``generate_smote_samples`` to the flows, with weight 1 and ids below all existing ones."""
    min_flow_id = flows.agg(F.min("flow_id")).first()[0]
    synthetic_flows = generate_smote_samples(flows, width, classes, seed=seed).select(
        (min_flow_id - F.col("synthetic_no")).alias("flow_id"),
        "vector",
        classes,
        F.lit(1.0).alias("weight"),
    )
    return flows.unionByName(synthetic_flows, allowMissingColumns=True)
