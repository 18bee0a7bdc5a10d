import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from flowsift.llm import jaccard, queries, queries_sql
from flowsift.llm.components import connected_components
from flowsift.llm.embedding_dedup import cluster_embeddings
from flowsift.llm.nn_descent import NNDescentConfig
from flowsift.llm.vectors import assign_tile_pairs
from flowsift.session import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    reference_connected_components,
    with_duplicates_and_extra_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [
        *itertools.pairwise(chain),
        *((99, leaf) for leaf in range(50)),
        (500, 500),
    ]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == {
        **dict.fromkeys(range(101, 300), 100),
        **dict.fromkeys([*range(1, 50), 99], 0),
    }


def get_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def make_near_duplicate_texts(seed):
    """Generate texts by accumulating small edits from a tiny vocabulary, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(text_seed, length).split()
        for text_seed, length in enumerate((3, 9, 25, 40, 60, 90))
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            ["x", "Y"], k=rng.randint(0, 2)
        )
        texts.append(words)
    return [
        rng.choice([" ", "\n "]).join(words) for words in rng.sample(texts, len(texts))
    ]


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.9"), (3, "0.5")]
)
def test_jaccard_clusters_match_brute_force(spark, width, threshold):
    texts = [
        *make_near_duplicate_texts(width),
        *EDGE_CASE_TEXTS,
        "",
        "X",
        LONG_TEXT + " tail",
    ]
    shingle_sets = [get_shingles(text, width) for text in texts]
    min_similarity = Fraction(threshold)
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and overlap >= min_similarity * (len(x) + len(y) - overlap)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, texts), width, float(threshold)
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (a, len(x), component_ids[a], 1) for a, x in enumerate(shingle_sets)
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    original_verify = jaccard._SimilarityJoin.verify
    pair_counts = []
    rng = random.Random(0)
    words = generate_text(5, 150).split()

    def count_and_verify(join, pairs_df, sets_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df, sets_df)

    def make_near_duplicate():
        edits = {rng.randrange(150): generate_text(rng.random(), 1) for _ in range(2)}
        return " ".join(
            edits.get(position, word) for position, word in enumerate(words)
        )

    monkeypatch.setattr(jaccard._SimilarityJoin, "verify", count_and_verify)
    texts = [*(make_near_duplicate() for _ in range(1_000)), *[" ".join(words)] * 500]
    clusters_df = jaccard.cluster_near_duplicates(make_documents_df(spark, texts))
    assert {row.component_id for row in clusters_df.collect()} == {0} and sum(
        pair_counts
    ) < 10_000


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, text + " more"),
        (None, text),
        (9, None),
        (8, None),
        (None, generate_text(2, 50)),
    ]
    docs_df = with_duplicates_and_extra_columns(
        create_local_df(spark, rows, "doc_id long, text string"),
        "size",
        "digest",
        "component_id",
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        8,
        9,
        None,
    ]
    assert jaccard.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_near_duplicate_report_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.near_duplicate_classes(spark, tables),
        run_sql(queries_sql.NEAR_DUPLICATE_CLASSES_SQL, tables),
    )


def brute_force_clusters(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return adjacency.sum(axis=1), reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )


def collect_embedding_clusters(spark, vectors, labels, config):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)
    return sorted(
        cluster_embeddings(
            create_local_df(spark, rows, EMBEDDING_SCHEMA).repartition(3),
            config,
            "label",
        ).collect()
    )


def test_finds_near_threshold_pairs_and_dense_clusters(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1_500, 32))
    noisy_copies = base_vectors[:300] + 0.38 * rng.standard_normal((300, 32))
    dense_clusters = [
        base_vectors[row] + noise * rng.standard_normal((n, 32))
        for row, noise, n in [(1, 0.05, 20), (2, 0.2, 300)]
    ]
    vectors = np.vstack(
        [
            base_vectors,
            noisy_copies,
            *dense_clusters,
            base_vectors[:3],
            base_vectors[:3],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    degrees, component_ids = brute_force_clusters(vectors, labels, 0.93)

    actual = collect_embedding_clusters(
        spark, vectors, labels, NNDescentConfig(0.93, tile_size=32)
    )
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= degrees).all() and (n_links == degrees)[
        degrees > 0
    ].mean() >= 0.99
    assert (n_links == degrees)[degrees > 8].all()
    assert (
        np.mean([row.component_id == component_ids[row.vec_id] for row in actual])
        >= 0.995
    )
    assert actual[0].audited_recall >= 0.99


def test_finds_bridge_edges_to_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr("flowsift.llm.embedding_dedup.CROWD_TILE", 256)
    rng, axes = np.random.default_rng(2), np.eye(32)

    def rotate_toward(axis, angle):
        return np.cos(angle) * axes[0] + np.sin(angle) * axes[axis]

    # The threshold angle is 0.376 rad. Each outlier links to one boundary point, and a single edge joins the clusters.
    dense_clusters = [
        rotate_toward(1, angle) + 0.001 * rng.standard_normal((n, 32))
        for angle, n in [(0, 2_000), (0.57, 500)]
    ]
    boundary_points = [
        rotate_toward(1, 0.47),
        *(rotate_toward(axis, 0.1) for axis in range(1, 12)),
    ]
    outliers = [rotate_toward(axis, 0.47) for axis in range(2, 12)]
    vectors = np.vstack(
        [*dense_clusters, boundary_points, outliers, boundary_points[:3], outliers[:2]]
    )
    labels = np.zeros(len(vectors), int)
    degrees, component_ids = brute_force_clusters(vectors, labels, 0.93)

    actual = collect_embedding_clusters(
        spark, vectors, labels, NNDescentConfig(0.93, tile_size=48)
    )
    assert {row.component_id for row in actual} == set(component_ids.values()) == {0}
    assert [row.n_links for row in actual] == degrees.tolist()


def test_tile_pairs_cover_all_node_pairs_in_large_group(spark):
    members_df = create_local_df(
        spark, [(int(node < 3), node) for node in range(60)], "meeting long, node long"
    )
    tiled_df = assign_tile_pairs(members_df, 8)
    pairs_df = tiled_df.join(
        tiled_df.withColumnRenamed("node", "other"), ["meeting", "tile"]
    )
    assert pairs_df.select("node", "other").distinct().count() == 3**2 + 57**2


def test_nn_descent_finds_pairs_missed_by_bucketing(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1_200, 6))
    labels = np.zeros(1_200, int)
    actual = collect_embedding_clusters(
        spark, vectors, labels, NNDescentConfig(0.93, tile_size=16, min_recall=0.5)
    )
    assert (
        sum(row.n_links for row in actual)
        >= 0.98 * brute_force_clusters(vectors, labels, 0.93)[0].sum()
    )


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        ([1.0, 1.0], 1),
        ([1e300, 1e300], 1),
        ([1.0, 1.0], 1),
        ([1.0, 1.0, 1.0], 1),
        ([1.0, 1.0], 2),
    ]
    rows += 2 * [([1.0, 1.0], None), *((vector, 1) for vector in invalid_vectors)]
    embeddings_df = create_local_df(
        spark,
        [(None, [1.0, 1.0], 1), *((vec_id, *row) for vec_id, row in enumerate(rows))],
        EMBEDDING_SCHEMA,
    )
    actual = collect_by_id(
        cluster_embeddings(
            with_duplicates_and_extra_columns(embeddings_df, "node", "block", "kept"),
            NNDescentConfig(0.93),
            "label",
        ),
        "vec_id",
    )
    assert [actual[vec_id][1:4] for vec_id in range(3)] == [
        (2, 0, True),
        (2, 0, False),
        (2, 0, False),
    ]
    assert len(actual) == len(rows) and all(
        actual[vec_id][1:4] == (0, vec_id, True) for vec_id in range(3, len(rows))
    )
    assert (
        cluster_embeddings(embeddings_df.limit(0), NNDescentConfig(0.93)).collect()
        == []
    )
