"""Feature ranking against the attack label, and feature selection by rank aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import cells
from flowsift.models.experiment import Experiment
from flowsift.models.forest import fit_forests
from flowsift.models.single_tree import SingleTree, single_tree
from flowsift.session import create_local_df

NUM_SELECTED_FEATURES = 25
ELIMINATION_STEP = 3
ELIMINATION_TREE_PARAMS = {"max_depth": 15, "max_bins": 64}


def _column_order(features: Sequence[str]) -> Column:
    return F.expr(
        f"array_position({cells.array_expr(map(cells.text, features))}, feature)"
    )


def forest_importance(experiment: Experiment) -> DataFrame:
    """Return each feature's normalized impurity-based importance and rank in a default random forest."""
    ((forest,),) = fit_forests(experiment)
    importances = zip(experiment.features, forest.importances(), strict=True)
    rows = [
        (*entry, rank)
        for rank, entry in enumerate(
            sorted(importances, key=lambda entry: -entry[1]), 1
        )
    ]
    return create_local_df(
        experiment.spark, rows, "feature string, importance double, place int"
    )


def recursive_elimination(
    experiment: Experiment,
    keep: int = NUM_SELECTED_FEATURES,
    step: int = ELIMINATION_STEP,
) -> DataFrame:
    """Repeatedly fit a tree and drop its least important features until ``keep`` remain.

    Retained features get elimination_round 1, the features dropped last 2, and so on. The importance
    column holds a feature's normalized importance in the last tree for which it was a candidate.
    """
    (fold,) = experiment.folds

    def fit_importances(
        tree: SingleTree, feature_indices: list[int]
    ) -> dict[int, float]:
        tree.fit(feature_indices)
        return dict(
            zip(feature_indices, tree.importances()[feature_indices], strict=True)
        )

    eliminated_batches = []
    with single_tree(experiment, fold, **ELIMINATION_TREE_PARAMS) as tree:
        importances = fit_importances(tree, list(range(len(experiment.features))))
        while len(importances) > keep:
            least_important = sorted(importances, key=importances.get)[
                : min(step, len(importances) - keep)
            ]
            eliminated_batches.append(
                {feature: importances.pop(feature) for feature in least_important}
            )
            # Skip the refit if only unused features were dropped, as the tree would be identical.
            if any(eliminated_batches[-1].values()):
                importances = fit_importances(tree, list(importances))
    rows = [
        (experiment.features[feature], elimination_round, importance)
        for elimination_round, batch in enumerate(
            [importances, *reversed(eliminated_batches)], 1
        )
        for feature, importance in batch.items()
    ]
    return create_local_df(
        experiment.spark,
        rows,
        "feature string, elimination_round int, importance double",
    )


def select_by_consensus_rank(
    scores_df: DataFrame, features: Sequence[str], keep: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Average three feature rankings and assign selected_place to the top ``keep`` non-redundant features.

    ``scores_df`` has one row per feature: mutual_info, forest_importance, elimination_round and redundant.
    """
    sort_orders = {
        "mutual_info_rank": F.desc("mutual_info"),
        "forest_rank": F.desc("forest_importance"),
        "elimination_rank": F.asc("elimination_round"),
    }
    ranked_df = scores_df.withColumns(
        {
            name: F.rank().over(Window.orderBy(order))
            for name, order in sort_orders.items()
        }
    )
    ranked_df = ranked_df.withColumn(
        "mean_rank", F.expr(f"({' + '.join(sort_orders)}) / {len(sort_orders)}")
    )
    consensus_rank = F.row_number().over(
        Window.orderBy("redundant", "mean_rank", _column_order(features))
    )
    return ranked_df.select(
        "feature",
        "mutual_info",
        "forest_importance",
        "elimination_round",
        *sort_orders,
        "mean_rank",
        "redundant",
        F.when(~F.col("redundant") & (consensus_rank <= keep), consensus_rank).alias(
            "selected_place"
        ),
    )
