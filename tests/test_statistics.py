"""Test medians, correlations, histograms, sketches and mutual information against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from flowsift.operators import (
    correlation,
    distributions,
    information,
    ordering,
    profiling,
)
from flowsift.plans import preparation
from flowsift.sources.tables import default_label_groups
from tests.building import (
    INF,
    NAN,
    make_df,
    make_learnable_flows,
    study,
    to_pandas,
    collect_sorted_tuples,
)


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def test_running_totals_match_pandas_cumsum(spark, rng):
    groups = rng.choice(3, 900, p=[0.9, 0.09, 0.01])
    input_pdf = pd.DataFrame(
        {"group": groups, "x": rng.normal(size=900), "n": rng.integers(0, 9, 900)}
    )
    ranged_df = ordering.split_into_even_ranges(make_df(spark, **input_pdf), "x")
    actual = to_pandas(
        ordering.with_running_totals(ranged_df, ["group"], "x", ["n"], descending=True)
    )
    actual = actual.sort_values("x", ascending=False)
    assert len(actual) == len(input_pdf)
    assert actual["n_running"].equals(actual.groupby("group")["n"].cumsum())
    assert actual["n_total"].equals(actual.groupby("group")["n"].transform("sum"))
    assert actual["n_next"].equals(actual.groupby("group")["n"].shift(-1))


def test_random_positions_are_contiguous_within_each_group(spark):
    df = spark.range(1000).selectExpr("id AS flow_id", "id < 10 AS group")
    actual = to_pandas(
        ordering.with_random_positions(df, ordering.seeded_hash("test"), ["group"])
    )
    assert [sorted(group["position"]) for _, group in actual.groupby("group")] == [
        list(range(990)),
        list(range(10)),
    ]


def test_medians_are_exact_for_clustered_tied_and_extreme_values(spark, rng):
    n = 2000
    clustered = 1e6 + rng.random(n)
    tied = -rng.integers(0, 3, n)
    extreme = np.resize([-1e30, 1e-30], n)
    columns = [clustered, tied, extreme, rng.lognormal(0, 9, n), np.zeros(n)]
    families = ["Bot", "DoS", "DoS", *rng.choice(["BENIGN", "DDoS", "PortScan"], n - 3)]
    flows_df = study(spark, np.column_stack(columns), families)
    features = [f"x{i}" for i in range(len(columns))]
    flows_pdf = to_pandas(flows_df)
    labels_by_task = {
        "multi": flows_pdf["label_grouped"],
        "binary": flows_pdf["label_binary"].map({0: "BENIGN", 1: "ATTACK"}),
    }
    expected = [
        (task, name, feature, len(rows), float(rows[feature].median()))
        for task in labels_by_task
        for name, rows in flows_pdf.groupby(labels_by_task[task])
        for feature in features
    ]
    assert collect_sorted_tuples(
        distributions.compute_class_medians(flows_df, features)
    ) == sorted(expected, key=repr)


def test_correlation_matrix_handles_shifted_scaled_and_constant_columns(spark, rng):
    base = rng.normal(size=(30_000, 3)) @ rng.normal(size=(3, 3))
    x, y, z = base.T
    columns = {
        "far": x + 1e7,
        "tiny": y * 1e-20,
        "flat": np.full(len(base), 0.1),
        "huge": z * 1e25,
    }
    matrix = correlation.compute_correlation_matrix(
        make_df(spark, **columns).repartitionByRange(2, "far"), list(columns)
    )
    assert matrix["flat"].isna().all()
    np.testing.assert_allclose(
        matrix.drop(index="flat", columns="flat"), np.corrcoef(base.T), atol=1e-9
    )


def test_feature_correlated_only_with_dropped_features_is_kept(spark, rng):
    x, y = rng.normal(size=(2, 5000))
    angles = {"a": 0, "b": 0.25, "c": 0.5, "d": 0.28}
    rotated_features = {
        name: np.cos(angle) * x + np.sin(angle) * y for name, angle in angles.items()
    }
    flows_df = make_df(
        spark, flat=np.ones(5000), **rotated_features, flat_too=np.ones(5000)
    )
    redundant_df = correlation.redundant_features(flows_df, flows_df.columns)
    assert [row[:2] for row in redundant_df.collect()] == [("b", "a"), ("d", "a")]


def test_histograms_match_numpy_and_include_empty_bins(spark, rng):
    values = np.column_stack([rng.lognormal(2, 3, 500) - 5, np.zeros(500)])
    labels = rng.integers(0, 2, 500)
    flows_df = study(spark, values, np.where(labels, "Bot", "BENIGN"))
    actual = to_pandas(distributions.class_histograms(flows_df, ["x0", "x1"]))
    assert len(actual) == 2 * 2 * 59
    for (feature, label), bins in actual.sort_values("bin_no").groupby(
        ["feature", "label_binary"]
    ):
        log_values = np.log1p(np.maximum(values[:, int(feature[1])], 0))
        density, edges = np.histogram(
            log_values[labels == label],
            np.linspace(0, max(log_values.max(), 1), 60),
            density=True,
        )
        np.testing.assert_allclose(bins["density"], density)
        np.testing.assert_allclose(bins["upper_edge"], edges[1:])


def test_explore_skips_constant_features_and_writes_reports(spark, workspace):
    ranking_df = preparation.explore(workspace, study(spark, *make_learnable_flows()))
    assert [(row.feature, row.in_histograms) for row in ranking_df.collect()] == [
        ("x0", True),
        ("x1", True),
        ("x2", True),
    ]
    expected_counts = {
        "feature_target_correlation": 3,
        "class_shares": 5,
        "correlation_matrix": 9,
        "class_histograms": 6 * 59,
    }
    assert {
        name: workspace.read_report(f"reports/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_distinct_estimates_are_within_tolerance_and_exact_for_low_cardinality(
    spark, rng
):
    n = 60_000
    nullable_ints = pd.array([None, 1] * 30_000, "Int64")
    flows_df = make_df(
        spark,
        many=rng.integers(0, 40_000, n),
        ends=np.resize([INF, -INF, NAN], n),
        label=["Bot"] * n,
    )
    flows_df = flows_df.selectExpr(
        "*", "if(many < 9, -0D, 0D) AS zero", "double(NULL) AS never"
    )
    estimates = {
        row.item: row[1:]
        for row in profiling.estimate_distinct_counts(flows_df).collect()
    }
    assert (estimates["ends"], estimates["zero"], estimates["never"]) == (
        (40_000, 2),
        (n, 1),
        (0, 0),
    )
    assert estimates["many"] == (
        n,
        pytest.approx(flows_df.select("many").distinct().count(), rel=0.05),
    )
    assert estimates["whole_flow"] == (
        n,
        pytest.approx(flows_df.distinct().count(), rel=0.05),
    )

    swapped_nulls_df = make_df(
        spark, a=nullable_ints, b=nullable_ints[::-1], label=["Bot"] * n
    )
    assert (
        profiling.estimate_distinct_counts(swapped_nulls_df)
        .where("item = 'whole_flow'")
        .first()
        .distinct_estimate
        == 2
    )


def test_quantile_estimates_are_observed_values_within_rank_error_bound(spark, rng):
    rates = np.concatenate([np.sort(rng.lognormal(0, 5, 150_000)), [INF, NAN, 3.0]])
    flows_df = make_df(
        spark,
        rate=rates,
        never=np.full(len(rates), NAN),
        label=[" BENIGN"] * (len(rates) - 1) + ["Bot"],
    )
    quantiles = to_pandas(
        profiling.estimate_quantiles(flows_df, default_label_groups(spark))
    )
    assert set(quantiles["feature"]) == {"rate"} and len(quantiles) == 8
    assert set(quantiles.query("label_grouped == 'Bot'")["estimate"]) == {3.0}
    for row in quantiles.query("label_grouped == 'BENIGN'").itertuples():
        (rank,) = np.flatnonzero(rates == row.estimate) + 1
        assert row.n_values == 150_000 and abs(rank - 1500 * row.percentile) <= 151


def test_digamma_matches_harmonic_numbers():
    harmonic = np.concatenate([[0], np.cumsum(1 / np.arange(1, 1000))])
    np.testing.assert_allclose(
        information.digamma(np.arange(1, 1001)), harmonic - np.euler_gamma, atol=1e-9
    )


def brute_force_mutual_information(values, labels):
    distances = np.abs(values[:, None] - values)
    terms = []
    for row, label in zip(distances, labels, strict=True):
        class_size = (labels == label).sum()
        k = min(3, class_size - 1)
        num_within_radius = (row < np.sort(row[labels == label])[k]).sum()
        terms.append(
            information.digamma([len(values), k, class_size, num_within_radius])
            @ [1, 1, -1, -1]
        )
    return max(0.0, np.mean(terms))


@pytest.mark.parametrize("run_points", [9, 10**6], ids=["tiny runs", "few runs"])
def test_mutual_information_matches_brute_force_with_same_noise(
    spark, rng, monkeypatch, run_points
):
    monkeypatch.setattr(information, "RUNS_PER_PASS", 150)
    labels = np.array([*rng.choice(2, 400, p=[0.85, 0.15]), 2, 2, 3])
    n = len(labels)
    features = {
        "telling": np.rint(100 * rng.normal(labels * 2.0)),
        "tied": np.where(rng.random(n) < 0.7, 0, labels * 1.0),
        "ring": np.rint(rng.choice([-50, 50], n) * (labels + rng.random(n))),
        "flat": np.full(n, 7.0),
    }
    flows_df = make_df(
        spark, flow_id=np.arange(n), label_binary=labels, **features
    ).repartition(3)
    actual = information.mutual_information(
        flows_df, list(features), run_points=run_points
    ).collect()

    points = to_pandas(
        information.with_noise(
            flows_df.where("label_binary < 3"), list(features), "label_binary", 42
        )
    )
    # Use arbitrary-precision integers to keep the noise far smaller than the gaps between values without rounding error.
    jittered = np.stack(points["vector"]).astype(int).astype(
        object
    ) * 2**60 + np.stack(points["noise"]).astype(object)
    expected = [
        brute_force_mutual_information(column, points["class_no"].to_numpy())
        for column in jittered.T
    ]
    assert [row.mutual_info for row in actual] == pytest.approx(expected, abs=1e-9)
    assert min(expected[:3]) > 0.05 and {row.n_flows for row in actual} == {n}
