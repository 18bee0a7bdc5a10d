import pytest
from pyspark.sql import functions as F

from flowsift.errors import FlowsiftError, LabelError
from flowsift.operators import cleaning, distributions, profiling, ranges
from flowsift.plans import outputs, preparation
from flowsift.session import create_local_df
from flowsift.sources.tables import default_label_groups
from tests.building import INF, NAN, collect_sorted_tuples
from tests.comparing import assert_same_rows

SCHEMA = "flow_id bigint, `Header Length.1` bigint, `Bytes/s` double, idle bigint, label string, source_file string"

# The corrupt and misspelled labels are synthetic test data.
FLOWS = [
    (9, 20, 0.1, 0, "BENIGN", "a.csv"),
    (2, 20, 0.1 + 1e-12, 0, " BENIGN\t", "b.csv"),
    (3, 20, 0.1, 0, "DoS  Hulk", "b.csv"),
    (4, 128, 1.0, 0, "Web Attack ï¿½ XSS", "a.csv"),
    (5, 128, 1.0, 0, "Web Attack � XSS", "a.csv"),
    (6, 20, -INF, 7, "Bot", "a.csv"),
    (7, None, NAN, 0, "Bot", "b.csv"),
    (8, 2**40, 2.0, 5, "benign", "b.csv"),
    (1, 20, 3.0, 0, None, "b.csv"),
]


@pytest.fixture
def flows(spark):
    return create_local_df(spark, FLOWS, SCHEMA)


@pytest.fixture
def groups(spark):
    return default_label_groups(spark)


def test_clean_downcasts_features_drops_constant_columns_and_logs_row_counts(
    workspace, flows, groups
):
    cleaned_df = preparation.clean(workspace, flows, groups)

    assert cleaned_df.dtypes[:4] == [
        ("flow_id", "bigint"),
        ("Header Length.1", "smallint"),
        ("Bytes/s", "float"),
        ("label", "string"),
    ]
    assert collect_sorted_tuples(
        cleaned_df.select("flow_id", "source_file", "label_grouped", "label_binary")
    ) == [
        (2, "b.csv", "BENIGN", 0),
        (3, "b.csv", "DoS", 1),
        (4, "a.csv", "Web Attack", 1),
    ]
    assert collect_sorted_tuples(
        workspace.read_table(outputs.UNKNOWN_LABELS).select("flow_id")
    ) == [(1,), (8,)]
    log = workspace.read_report(outputs.CLEANING_LOG).collect()
    assert [(step.touched, step.rows_after) for step in log] == [
        (2, 9),
        (0, 9),
        (1, 7),
        (2, 5),
        (2, 3),
        (1, 3),
        (3, 3),
    ]
    assert collect_sorted_tuples(
        workspace.read_report("reports/nonfinite_by_label")
    ) == [("Bot", 2, 2, 1, 2, 1.0)]
    assert workspace.read_report("reports/clean_class_distribution").count() == 3


def test_label_grouping_can_be_disabled(workspace, flows, groups):
    cleaned_df = preparation.clean(workspace, flows, groups, group_labels=False)
    assert {row.label_grouped for row in cleaned_df.collect()} == {
        "BENIGN",
        "DoS Hulk",
        "Web Attack - XSS",
    }


def test_strict_clean_reports_all_unknown_labels_and_writes_no_flows(
    workspace, flows, groups
):
    with pytest.raises(LabelError, match="'benign'"):
        preparation.clean(workspace, flows, groups, strict=True)
    assert not workspace.has(outputs.CLEANED)
    assert collect_sorted_tuples(
        workspace.read_report(outputs.UNKNOWN_LABEL_LIST).select("label")
    ) == [("",), ("benign",)]


def test_clean_scans_raw_flows_twice(spark, workspace, flows, groups):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    flows = flows.withColumnRenamed("Header Length.1", "header")
    preparation.clean(workspace, flows.mapInArrow(count_rows, flows.schema), groups)
    assert rows_read.value == 2 * len(FLOWS)


def test_clean_is_idempotent(flows, groups):
    cleaned_df = cleaning.clean(flows, groups).drop("copies")
    assert_same_rows(cleaning.clean(cleaned_df, groups).drop("copies"), cleaned_df)


def test_drop_duplicate_columns_keeps_first_when_trimmed_names_collide(spark):
    df = create_local_df(spark, [(1, 2, 3)], "a int, b int, c int").toDF(
        " size", "port", "size "
    )
    assert cleaning.drop_duplicate_columns(df).first().asDict() == {
        "size": 1,
        "port": 2,
    }


def test_empty_input_produces_empty_outputs_without_errors(workspace, flows, groups):
    empty_df = flows.limit(0)
    assert preparation.clean(workspace, empty_df, groups).count() == 0
    assert {
        step.percent_removed
        for step in workspace.read_report(outputs.CLEANING_LOG).collect()
    } == {0.0}
    assert collect_sorted_tuples(
        distributions.summarize_class_balance(cleaning.clean(empty_df, groups))
    ) == [(0, 0, None, None, None, None)]
    assert {
        row[1:] for row in ranges.find_constant_columns(empty_df, groups).collect()
    } == {(True, True, None, None)}
    assert {(row.n, row.percent) for row in profiling.profile(empty_df).collect()} == {
        (0, 0.0)
    }


def test_bigints_differing_beyond_double_precision_are_not_constant(spark, groups):
    flows = create_local_df(
        spark, [(n, 2**62 + n, 0.0, 0, "Bot", "a.csv") for n in (1, 2)], SCHEMA
    )
    assert [
        row.input_no for row in ranges.find_constant_columns(flows, groups).collect()
    ] == [1, None, None]


def test_downcasting_preserves_nulls_nan_and_infinities(workspace, flows):
    flows = flows.where("flow_id IN (6, 7)").selectExpr("*", "bigint(NULL) AS never")
    report_df = preparation.narrow(workspace, flows)
    assert [row.narrow_type for row in report_df.collect()] == [
        "tinyint",
        "float",
        "tinyint",
        "tinyint",
    ]
    downcast_df = workspace.read_table(outputs.NARROWED_FLOWS)
    assert dict(downcast_df.dtypes)["Bytes/s"] == "float"
    assert_same_rows(cleaning.cast_columns(downcast_df, dict(flows.dtypes)), flows)


def test_profile_writes_labels_in_descending_count_order(workspace, flows):
    preparation.profile(workspace, flows)
    assert [
        row.label for row in workspace.read_report("reports/label_distribution").take(2)
    ] == ["BENIGN", "Bot"]
    assert collect_sorted_tuples(workspace.read_report("reports/column_types")) == [
        ("bigint", 3),
        ("double", 1),
        ("string", 2),
    ]


def test_profile_warns_when_label_column_is_missing(workspace, flows):
    with pytest.warns(UserWarning, match="No label column"):
        profile_df = preparation.profile(workspace, flows.drop("label"))
    assert {row.section for row in profile_df.collect()} == {
        "shape",
        "file",
        "missing",
        "infinite",
        "duplicates",
    }


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2**20], ids=["large delivery", "small delivery"]
)
def test_merge_never_overwrites_or_duplicates_flows(
    workspace, flows, groups, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(preparation, "BROADCAST_BYTES", broadcast_bytes)
    old_df, new_df = (
        flows.where(f"source_file = '{name}'") for name in ("a.csv", "b.csv")
    )

    def merge(batch_df):
        return collect_sorted_tuples(
            preparation.merge(workspace, batch_df, groups).select(
                "flow_id", "action", "duplicate_of"
            )
        )

    assert merge(old_df) == [(4, "inserted", None), (9, "inserted", None)]
    assert merge(new_df) == [(2, "skipped", 9), (3, "inserted", None)]
    assert merge(cleaning.cast_columns(new_df, {"idle": "double"})) == [
        (2, "skipped", 9),
        (3, "skipped", 3),
    ]
    assert collect_sorted_tuples(
        workspace.read_table(outputs.MERGED_FLOWS).select("flow_id")
    ) == [(3,), (4,), (9,)]


def test_merge_rejects_batch_with_conflicting_flow_id(workspace, flows, groups):
    preparation.merge(workspace, flows, groups)
    with pytest.raises(FlowsiftError, match="belongs to another flow"):
        preparation.merge(
            workspace, flows.withColumn("idle", F.col("idle") + 1), groups
        )
    assert workspace.read_table(outputs.MERGED_FLOWS).count() == 3


def test_merge_recovers_from_partial_write_on_retry(
    spark, workspace, groups, monkeypatch
):
    flows = create_local_df(
        spark, [(n, n, 0.0, 0, "Bot", "a.csv") for n in range(6)], SCHEMA
    )
    preparation.merge(workspace, flows.where("flow_id < 2"), groups)
    original_append = workspace.append_table

    def append_partially_and_interrupt(name, df):
        original_append(name, df.limit(2))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(workspace, "append_table", append_partially_and_interrupt)
        preparation.merge(workspace, flows, groups)
    preparation.merge(workspace, flows, groups)
    assert collect_sorted_tuples(
        workspace.read_table(outputs.MERGED_FLOWS).select("flow_id")
    ) == [(n,) for n in range(6)]
