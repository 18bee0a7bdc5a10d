"""Builders for small synthetic test inputs."""

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa

from flowsift.session import create_local_df
from flowsift.sources.bundles import models_from_tables

INF, NAN = float("inf"), float("nan")


def make_df(spark, **columns):
    """Create a DataFrame from named sequences; a 2-D array becomes an array column."""
    data = {
        name: list(values) if getattr(values, "ndim", 1) == 2 else values
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(data))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def study(spark, features, labels, holdout_interval=5):
    """Create a labelled dataset with a train/test split and feature columns named x0, x1 and so on."""
    ids = np.arange(len(features))
    labels = np.asarray(labels)
    return make_df(
        spark,
        flow_id=ids * 7 - 100,
        **{
            f"x{index}": column
            for index, column in enumerate(np.asarray(features, float).T)
        },
        label_grouped=labels,
        label_binary=(labels != "BENIGN").astype(np.int8),
        side=np.where(ids % holdout_interval == 0, "test", "train"),
    )


def make_learnable_flows(n_rows=1500, seed=0):
    """Generate features and labels with two informative features, noise, a constant, an outlier and a heavily duplicated flow."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.normal(size=(n_rows, 2)), rng.integers(0, 3, n_rows), np.full(n_rows, 4.0)]
    )
    features[rng.random(n_rows) < 1 / 3] = [0.0, 0.0, 1.0, 4.0]
    features[1, 2] = 1e12
    labels = np.select(
        [features[:, 0] > 0.8, features[:, 1] < -1.2], ["DoS", "Bot"], "BENIGN"
    )
    return features, labels


def f1_score(actual, predicted, positive_label="ATTACK"):
    actual_positive = actual == positive_label
    predicted_positive = predicted == positive_label
    return (
        2
        * (actual_positive & predicted_positive).sum()
        / (actual_positive.sum() + predicted_positive.sum())
    )


def make_split(feature_index, threshold, left, right, missing_left=False, gain=1.0):
    """Create a decision tree split node; a leaf child is a (value, cover) pair."""
    return {
        "split": (feature_index, threshold, missing_left, gain),
        "children": (left, right),
    }


def _flatten_tree(tree):
    rows = []

    def add_node(node):
        rows.append(None)
        node_index = len(rows) - 1
        if isinstance(node, tuple):
            rows[node_index] = (
                node_index,
                -1,
                0.0,
                -1,
                -1,
                False,
                node[0],
                0.0,
                node[1],
            )
        else:
            (feature_index, threshold, missing_left, gain), (left, right) = node[
                "split"
            ], map(add_node, node["children"])
            cover = rows[left][-1] + rows[right][-1]
            rows[node_index] = (
                node_index,
                feature_index,
                threshold,
                left,
                right,
                missing_left,
                0.0,
                gain,
                cover,
            )
        return node_index

    add_node(tree)
    return rows


# The detector splits on "a" twice along one path, never splits on "unused", and includes a single-leaf tree.
DETECTOR_FEATURES = ["a", "b", "unused", "c"]
_SECOND_SPLIT_ON_A = make_split(0, 2.0, (-1.0, 25), (0.5, 5), missing_left=True)
DETECTOR_TREES = [
    make_split(
        0,
        5.0,
        make_split(1, 1.0, (-2.0, 40), _SECOND_SPLIT_ON_A, gain=3.0),
        (2.0, 30),
        gain=9.0,
    ),
    make_split(
        3, 0.0, (-0.5, 10), make_split(1, 3.0, (0.25, 60), (1.0, 30), True), gain=2.0
    ),
    (0.25, 100),
]
MULTICLASS_TREES = {
    "BENIGN": make_split(2, 5.0, (1.0, 70), (-1.0, 30)),
    "Bot": (0.0, 100),
    "DoS": make_split(2, 5.0, (0.0, 70), make_split(0, 0.0, (0.0, 10), (2.0, 20))),
    "PortScan": (0.0, 100),
}


def make_fake_models(spark):
    created_at = datetime(2020, 1, 2, tzinfo=timezone.utc)
    metadata_df = create_local_df(
        spark,
        [
            (
                "binary",
                DETECTOR_FEATURES,
                ["BENIGN", "ATTACK"],
                -1.0,
                "{}",
                100,
                created_at,
            ),
            (
                "multi",
                ["c", "b", "a", "unused"],
                list(MULTICLASS_TREES),
                0.5,
                "{}",
                100,
                created_at,
            ),
        ],
        "task string, features array<string>, classes array<string>, base_margin double, params string, "
        "train_rows bigint, created timestamp",
    )
    trees_by_task = {
        "binary": [("ATTACK", tree) for tree in DETECTOR_TREES],
        "multi": MULTICLASS_TREES.items(),
    }
    nodes = [
        (task, tree_index, class_name, *row)
        for task, trees in trees_by_task.items()
        for tree_index, (class_name, tree) in enumerate(trees)
        for row in _flatten_tree(tree)
    ]
    schema = (
        "task string, tree_no int, class_name string, node_no int, feature_no int, threshold double, left_no int, "
        "right_no int, missing_left boolean, leaf_value double, gain double, cover bigint"
    )
    return models_from_tables(
        metadata_df, create_local_df(spark, reversed(nodes), schema)
    )
