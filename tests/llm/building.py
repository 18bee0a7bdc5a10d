"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import random

import numpy as np

from flowsift.llm.learning import SparseGradient
from flowsift.session import create_local_df

SYLLABLES = {
    "aa": "ka lo mi ta ru ne so pi".split(),
    "bb": "sch ung ei ter ich st ver en".split(),
    "cc": "да не ло ви ка сто при ом".split(),
}


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!!",
    "\0 \U0001f600 İ ß    ",
    LONG_TEXT,
]


def make_documents_df(spark, texts):
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def with_duplicates_and_extra_columns(df, *column_names):
    """Duplicate every row and add a constant column for each of the given names."""
    return df.union(df).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in column_names)
    )


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.collect()}


def reference_connected_components(nodes, edges):
    component = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def randomize_weights(weights, scale=0.3):
    """Add Gaussian noise to the weights and promote them to double precision, so finite differences are accurate."""
    rng = np.random.default_rng(0)
    weights.update(
        {
            name: value + scale * rng.standard_normal(value.shape)
            for name, value in weights.items()
        }
    )


def assert_gradients(weights, gradients, loss_fn):
    """Check each gradient against a central finite difference of the loss along a random direction."""
    assert set(gradients) == set(weights)
    for name, gradient in gradients.items():
        direction = 1e-6 * np.random.default_rng(1).standard_normal(weights[name].shape)
        rows, values = (
            gradient if isinstance(gradient, SparseGradient) else (..., gradient)
        )
        weights[name] += direction
        loss_plus = loss_fn()
        weights[name] -= 2 * direction
        loss_minus = loss_fn()
        weights[name] += direction
        np.testing.assert_allclose(
            (direction[rows] * values).sum(),
            (loss_plus - loss_minus) / 2,
            rtol=1e-4,
            err_msg=name,
        )
