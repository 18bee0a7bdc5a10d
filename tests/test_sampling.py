import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsift.errors import LabelError
from flowsift.operators import resampling, sampling
from flowsift.operators.lottery import StratifiedSampler
from flowsift.operators.ordering import seeded_hash
from flowsift.queries import sampling as queries
from flowsift.session import create_local_df
from tests.building import make_df, to_pandas, collect_sorted_tuples

CLASS_SIZES = {
    "BENIGN": 30_000,
    "DoS": 2_501,
    "Bot": 60,
    "Heartbleed": 2,
    "Infiltration": 1,
}

class_sizes = st.dictionaries(
    st.text(max_size=3), st.integers(1, 10**12), min_size=1, max_size=12
)


@pytest.fixture(scope="module")
def flows(spark):
    families = np.repeat(list(CLASS_SIZES), list(CLASS_SIZES.values()))
    return make_df(
        spark, flow_id=np.arange(len(families)) * 3 - 50, label_grouped=families
    )


def counts(df, *columns):
    return Counter(map(tuple, to_pandas(df.select(*columns)).to_numpy()))


@given(class_sizes)
@settings(database=None)
def test_train_quotas_sum_to_train_size_and_are_within_one_of_exact_share(sizes):
    total = sum(sizes.values())
    quotas = sampling.compute_train_quotas(sizes)
    train_rows = total - -(-total // 5)
    assert sum(quotas.values()) == train_rows
    assert all(
        abs(quotas[name] * total - n * train_rows) < total for name, n in sizes.items()
    )


@given(class_sizes, st.integers(2, 7))
@settings(database=None)
def test_fold_sizes_are_balanced_per_class_and_overall(sizes, num_folds):
    fold_sizes = sampling.compute_fold_sizes(sizes, num_folds)
    assert {name: sum(per_fold) for name, per_fold in fold_sizes.items()} == sizes
    assert all(
        np.ptp(per_fold) <= 1
        for per_fold in [
            *fold_sizes.values(),
            np.sum(list(fold_sizes.values()), axis=0),
        ]
    )


def test_quotas_round_half_to_even_and_preserve_rare_classes():
    assert sampling.compute_proportional_quotas({"a": 5, "b": 7}, 6) == {"a": 2, "b": 4}
    assert sampling.compute_quotas_keeping_rare(
        {"a": 9_010, "b": 500, "c": 490}, 1_000
    ) == {"a": 901, "b": 50, "c": 490}
    assert sampling.compute_quotas_keeping_rare({"a": 100}, 1_000) == {"a": 100}
    assert sampling.compute_quotas_with_floor(
        {"a": 994, "b": 4, "c": 2}, 100, floor=3
    ) == {"a": 99, "b": 3, "c": 2}


def test_stratified_sampler_matches_full_sort(flows):
    quotas = {"BENIGN": [1, 12_345, 0], "DoS": [0, 2_500, 1], "Bot": [60, 5, 5]}
    quotas |= {"Heartbleed": [1, 1, 1], "Infiltration": [0, 0, 0]}
    rank = F.row_number().over(
        Window.partitionBy("label_grouped").orderBy(seeded_hash("test"))
    )
    assigned = to_pandas(
        flows.withColumns(
            {
                "part": StratifiedSampler(flows, "label_grouped", "test").part(quotas),
                "rank": rank,
            }
        )
    )
    for name, rows in assigned.groupby("label_grouped"):
        assert (
            rows["part"] == np.searchsorted(np.cumsum(quotas[name]), rows["rank"])
        ).all()


def test_stratified_sampler_rejects_null_labels_and_duplicate_keys(spark):
    with pytest.raises(LabelError):
        StratifiedSampler(
            make_df(spark, flow_id=[1, 2], family=["a", None]), "family", "test"
        )
    with pytest.raises(ValueError, match="share a flow_id"):
        StratifiedSampler(
            make_df(spark, flow_id=[1, 1], family=["a", "a"]), "family", "test"
        ).drawn({"a": 1})


def test_split_has_exact_counts_and_depends_on_seed_not_row_order(flows):
    split_df = sampling.stratified_split(flows)
    train_counts = counts(
        split_df.where("side = 'train'"), "label_grouped", "train_quota"
    )
    assert train_counts == {
        (name, quota): quota
        for name, quota in sampling.compute_train_quotas(CLASS_SIZES).items()
    }

    assignments = counts(split_df, "flow_id", "side")
    assert (
        counts(sampling.stratified_split(flows.repartition(7)), "flow_id", "side")
        == assignments
    )
    assert (
        counts(sampling.stratified_split(flows, seed=1), "flow_id", "side")
        != assignments
    )


def test_split_after_sampling_is_uniform_over_keys(flows):
    benign_df = flows.where("label_grouped = 'BENIGN'")
    holdout_df = sampling.stratified_split(
        sampling.sample_keeping_rare(benign_df, 15_000)
    ).where("side = 'test'")
    decile_counts = np.histogram(to_pandas(holdout_df)["flow_id"], 10)[0]
    assert decile_counts.sum() == 3_000
    assert np.abs(decile_counts - 300).max() < 4 * math.sqrt(300)


def test_stratified_folds_plan_has_no_shuffle(flows, capsys):
    sampling.stratified_folds(flows).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_undersampling_produces_expected_class_sizes(flows):
    def get_undersampled_sizes(undersample, df):
        return sampling.class_sizes(undersample(df, "label_grouped"))

    assert get_undersampled_sizes(
        resampling.undersample_to_minority, flows
    ) == dict.fromkeys(CLASS_SIZES, 1)
    assert get_undersampled_sizes(resampling.undersample_majority, flows) == {
        **CLASS_SIZES,
        "BENIGN": 3 * CLASS_SIZES["DoS"],
    }
    assert get_undersampled_sizes(
        resampling.undersample_majority, flows.where("label_grouped = 'Bot'")
    ) == {"Bot": 60}


def test_empty_input_returns_empty_split(flows):
    assert (
        sampling.stratified_split(sampling.sample_keeping_rare(flows.limit(0))).count()
        == 0
    )


def test_shared_vectors_distinguish_leakage_from_label_conflicts(spark):
    rows = [
        (1, 0.0, "DoS", "train"),
        (2, -0.0, "Bot", "train"),
        (3, 0.0, "Bot", "test"),
        (4, 1.0, "DoS", "train"),
        (5, 1.0, "Bot", "test"),
        (6, 2.0, "DoS", "test"),
        (7, 2.0, "DoS", "test"),
    ]
    split_df = create_local_df(
        spark, rows, "flow_id bigint, rate float, label_grouped string, side string"
    )
    assert collect_sorted_tuples(sampling.find_shared_vectors(split_df)) == [
        (1, 3, 2, 1, "leaked"),
        (4, 5, 1, 1, "conflicting"),
    ]


def test_stored_sample_matches_reported_sizes_and_train_quotas(spark, tables):
    reported_sizes = {
        row.label_grouped: row.rows_sampled
        for row in queries.sampling_report(spark, tables).collect()
    }
    split_pdf = to_pandas(queries.sample_and_split(spark, tables))
    assert split_pdf["flow_id"].is_unique
    assert split_pdf["label_grouped"].value_counts().to_dict() == reported_sizes
    assert Counter(split_pdf.query("side == 'train'")["label_grouped"]) == Counter(
        sampling.compute_train_quotas(reported_sizes)
    )


def test_filtering_stored_split_by_side_uses_partition_pruning(
    spark, small_tables, capsys
):
    split_df = queries.stratified_split(spark, small_tables)
    assert split_df.where("side = 'test'").count() == math.ceil(split_df.count() / 5)
    split_df.where("side = 'test'").explain("formatted")
    assert "PartitionFilters: [isnotnull(side" in capsys.readouterr().out


def test_sampling_queries_return_expected_counts(spark, tables):
    study_pdf = to_pandas(spark.read.parquet(f"{tables}/study_flows.parquet"))
    train_pdf = study_pdf.query("side == 'train'")
    family_sizes = train_pdf["label_grouped"].value_counts()
    sizes = {
        "multi": family_sizes,
        "binary": train_pdf["label_binary"]
        .map({0: "BENIGN", 1: "ATTACK"})
        .value_counts(),
    }

    for task, folds_pdf in to_pandas(queries.stratified_folds(spark, tables)).groupby(
        "task"
    ):
        fold_sizes = folds_pdf.pivot_table(
            "flow_id", "class_name", "fold", "count", fill_value=0
        )
        assert sorted(folds_pdf["flow_id"]) == sorted(train_pdf["flow_id"]) and list(
            fold_sizes
        ) == [1, 2, 3, 4, 5]
        assert (
            np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
            and np.ptp(fold_sizes.sum().to_numpy()) <= 1
        )

    for query, get_cap in (
        (queries.undersample_to_minority, min),
        (queries.undersample_majority, lambda n: 3 * n.iloc[1]),
    ):
        expected = {
            (task, name): min(n, get_cap(sizes[task]))
            for task in sizes
            for name, n in sizes[task].items()
        }
        assert counts(query(spark, tables).distinct(), "task", "class_name") == expected

    floored_sizes = {
        (name,): min(n, max(3, round(n * (len(train_pdf) // 2) / len(train_pdf))))
        for name, n in family_sizes.items()
    }
    assert (
        counts(queries.sample_with_floor(spark, tables), "label_grouped")
        == floored_sizes
    )
    capped_sizes = {
        (label,): min(n, len(study_pdf) // 4)
        for label, n in study_pdf["label_binary"].value_counts().items()
    }
    assert (
        counts(queries.sample_per_class(spark, tables), "label_binary") == capped_sizes
    )
