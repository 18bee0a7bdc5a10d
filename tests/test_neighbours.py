import numpy as np
import pytest

from flowsift.errors import InsufficientFlowsError
from flowsift.operators import neighbours, resampling, space
from flowsift.queries import training
from flowsift.sources.bundles import read_model_features
from tests.building import make_df, to_pandas
from tests.comparing import assert_same_rows


def make_edge_case_points(n_rows, seed):
    """Return IDs and points mixing a grid with many ties, a Gaussian cluster, extreme outliers, and one point repeated in a third of the rows."""
    rng = np.random.default_rng(seed)
    points = np.where(
        rng.random((n_rows, 1)) < 0.5,
        rng.integers(0, 5, (n_rows, 4)),
        rng.normal(2, 2, (n_rows, 4)),
    )
    points[rng.random(n_rows) < 1 / 3] = 1.0
    points[:3, 0] = rng.normal(size=3) * 1e9
    return rng.permutation(n_rows) - 10, points


def brute_force_knn(points, candidate_ids, candidates, k):
    distances = np.sqrt(((points[:, None] - candidates) ** 2).sum(axis=2))
    nearest_indices = np.array(
        [np.lexsort((candidate_ids, row))[:k] for row in distances]
    )
    return candidate_ids[nearest_indices], np.take_along_axis(
        distances, nearest_indices, axis=1
    )


def search(spark, points, candidate_ids, candidates, **kwargs):
    query_df = make_df(spark, flow_id=np.arange(len(points)), vector=points)
    result = neighbours.find_nearest_neighbours(
        query_df, make_df(spark, flow_id=candidate_ids, vector=candidates), 4, **kwargs
    )
    result = to_pandas(result).pivot(index="flow_id", columns="place")
    return result["neighbour_id"].to_numpy(), result["distance"].to_numpy()


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"BLOCK_ROWS": 4, "VISITORS_PER_GROUP": 50},
        {"SAMPLE_ROWS": 60},
        {"MAX_CELLS": 2, "BLOCK_ROWS": 300},
        {"MAX_CELLS": 16, "BLOCK_ROWS": 40, "SAMPLE_ROWS": 100},
    ],
    ids=[
        "defaults",
        "split and salted blocks",
        "refined several times",
        "finer maps",
        "several levels of maps",
    ],
)
def test_knn_search_matches_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(space if hasattr(space, name) else neighbours, name, value)
    candidates, (_, points) = make_edge_case_points(3000, 1), make_edge_case_points(
        300, 2
    )
    for actual, expected in zip(
        search(spark, points, *candidates),
        brute_force_knn(points, *candidates, 5),
        strict=True,
    ):
        np.testing.assert_array_equal(actual, expected)


@pytest.fixture
def measure_search(spark, monkeypatch):
    """Return a function that searches random points in small blocks and reports distance computations per flow and the maximum block size."""
    original_by_block = neighbours._by_block
    join_stats = []

    def record_stats_and_join(query_df, blocks_df, *args):
        if "point" in blocks_df.columns:
            block_sizes_df = blocks_df.groupBy("block").count()
            join_stats.append(
                query_df.join(block_sizes_df, "block")
                .selectExpr("sum(count)", "max(count)")
                .first()
            )
        return original_by_block(query_df, blocks_df, *args)

    def measure(n_candidates, n_features, **kwargs):
        join_stats.clear()
        rng = np.random.default_rng(0)
        query_df, candidates_df = (
            make_df(spark, flow_id=np.arange(n), vector=rng.random((n, n_features)))
            for n in (100, n_candidates)
        )
        neighbours.find_nearest_neighbours(
            query_df, candidates_df, n_features, **kwargs
        )
        distance_counts, max_block_sizes = zip(*join_stats, strict=True)
        return sum(distance_counts) / 100, max(max_block_sizes)

    monkeypatch.setattr(space, "BLOCK_ROWS", 64)
    monkeypatch.setattr(neighbours, "_by_block", record_stats_and_join)
    return measure


def test_knn_search_prunes_most_blocks_with_multilevel_index(
    measure_search, monkeypatch
):
    monkeypatch.setattr(space, "MAX_CELLS", 2)
    distances_per_flow, max_block_size = measure_search(20_000, 4)
    assert distances_per_flow < 600 and max_block_size <= 128


def test_knn_search_returns_all_candidates_when_fewer_than_k(spark):
    candidates, (_, points) = make_edge_case_points(3, 1), make_edge_case_points(10, 2)
    np.testing.assert_array_equal(
        search(spark, points, *candidates)[0],
        brute_force_knn(points, *candidates, 5)[0],
    )


def test_knn_search_breaks_rounded_distance_ties_by_lowest_id(spark):
    candidates = np.array([[1 + 1e-11, 0, 0, 0], [0, 1.0, 0, 0]])
    assert search(
        spark, np.zeros((1, 4)), np.array([1, 2]), candidates, k=1, decimals=9
    )[0].tolist() == [[1]]


def test_approximate_search_returns_exact_distances_with_high_recall(spark, tables):
    study_pdf = (
        to_pandas(spark.read.parquet(f"{tables}/study_flows.parquet"))
        .set_index("flow_id")
        .sort_index()
    )
    features_pdf = study_pdf[read_model_features(spark, tables)].astype(float)
    is_train = study_pdf["side"] == "train"
    scaled_pdf = (features_pdf - features_pdf[is_train].mean()) / features_pdf[
        is_train
    ].std(ddof=0)
    train_pdf = scaled_pdf[is_train]
    test_pdf = scaled_pdf[~is_train]
    _, true_distances = brute_force_knn(
        test_pdf.to_numpy(), train_pdf.index.to_numpy(), train_pdf.to_numpy(), 5
    )

    neighbours_pdf = to_pandas(
        training.approx_nearest_flows(spark, tables)
    ).sort_values(["flow_id", "place"])
    differences = (
        scaled_pdf.loc[neighbours_pdf["flow_id"]].to_numpy()
        - scaled_pdf.loc[neighbours_pdf["neighbour_flow_id"]].to_numpy()
    )
    np.testing.assert_allclose(
        neighbours_pdf["distance"], np.linalg.norm(differences, axis=1), atol=1e-6
    )
    assert not neighbours_pdf.duplicated(["flow_id", "neighbour_flow_id"]).any()
    assert list(neighbours_pdf["neighbour_family"]) == list(
        study_pdf[is_train].loc[neighbours_pdf["neighbour_flow_id"], "label_grouped"]
    )
    assert (
        neighbours_pdf["distance"].to_numpy().reshape(-1, 5)
        <= true_distances[:, -1:] + 1e-8
    ).mean() >= 0.95


@pytest.fixture(scope="module")
def lopsided(spark):
    ids, points = make_edge_case_points(3000, 3)
    return make_df(
        spark,
        flow_id=ids,
        vector=points,
        class_no=(np.arange(3000) < 90).astype(np.int32),
    )


def test_smote_interpolates_between_nearest_minority_neighbours(lopsided):
    minority_vectors = to_pandas(lopsided.where("class_no = 1")).set_index("flow_id")[
        "vector"
    ]
    synthetic_pdf = to_pandas(resampling.generate_smote_samples(lopsided, 4))

    assert sorted(synthetic_pdf["synthetic_no"]) == list(
        range(1, 2910 - 90 + 1)
    ) and set(synthetic_pdf["class_no"]) == {1}
    base, neighbour = (
        np.stack(minority_vectors[synthetic_pdf[id_column]])
        for id_column in ("base_flow_id", "neighbour_flow_id")
    )
    interpolated = base + synthetic_pdf[["blend"]].to_numpy() * (neighbour - base)
    np.testing.assert_allclose(np.stack(synthetic_pdf["vector"]), interpolated)
    assert synthetic_pdf["blend"].between(0, 1, "left").all() and synthetic_pdf[
        "blend"
    ].mean() == pytest.approx(0.5, abs=0.03)
    assert set(synthetic_pdf["base_flow_id"]) == set(minority_vectors.index)
    for flow_id, sampled_ids in synthetic_pdf.groupby("base_flow_id")[
        "neighbour_flow_id"
    ]:
        candidates = minority_vectors.drop(flow_id)
        nearest_ids, _ = brute_force_knn(
            minority_vectors[flow_id][None],
            candidates.index.to_numpy(),
            np.stack(candidates),
            5,
        )
        assert set(sampled_ids) <= set(nearest_ids[0])


def test_smote_is_independent_of_partitioning(lopsided):
    assert_same_rows(
        *(
            resampling.generate_smote_samples(lopsided.repartition(n_partitions), 4)
            for n_partitions in (2, 5)
        )
    )


def test_smote_requires_more_than_five_minority_flows(spark):
    flows = make_df(
        spark,
        flow_id=np.arange(20),
        vector=np.ones((20, 4)),
        class_no=(np.arange(20) < 5) * 1,
    )
    with pytest.raises(InsufficientFlowsError, match="more than 5"):
        resampling.generate_smote_samples(flows, 4)
