from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from flowsift.errors import MissingFeatureError
from flowsift.operators import cleaning as batch_cleaning
from flowsift.operators import explanation, scoring
from flowsift.session import configured, create_local_df
from flowsift.sources.tables import default_label_groups
from flowsift.streaming import cleaning, live
from flowsift.streaming.arrivals import FileStreamSource, live_flow_schema
from flowsift.streaming.upserts import UpsertTable
from tests.building import DETECTOR_FEATURES, INF, NAN, collect_sorted_tuples
from tests.comparing import assert_same_rows


def at(day, hour, minute=0):
    return datetime(2020, 1, day, hour, minute, tzinfo=timezone.utc)


EARLY_FLOWS = [
    (1, at(1, 8, 59), at(1, 9), 9.0, 0.0, 0.0, 1.0, "DoS"),
    (2, at(1, 8), at(1, 8), 0.0, 0.0, NAN, -INF, "BENIGN"),
    (2, at(1, 8), at(1, 8), 0.0, 0.0, NAN, -INF, "BENIGN"),
    (3, None, at(20, 23, 30), None, None, None, None, None),
]
LATE_FLOWS = [EARLY_FLOWS[0], (4, at(1, 8, 1), at(25, 0), 9.0, 4.0, 0.0, 1.0, "BENIGN")]


@pytest.fixture
def arrivals(workspace, tmp_path):
    return FileStreamSource(
        workspace,
        str(tmp_path / "arrivals"),
        live_flow_schema(DETECTOR_FEATURES),
        state_partitions=2,
    )


def write_input_batch(source, rows):
    batch_df = create_local_df(source.workspace.spark, rows, source.schema)
    batch_df.coalesce(1).write.mode("append").parquet(source.folder)


def run_stream_with_restarts(
    source, start_query, query_arg, batches=(EARLY_FLOWS, LATE_FLOWS)
):
    for rows in batches:
        write_input_batch(source, rows)
        start_query(source, query_arg).awaitTermination()
    return source.workspace.spark.read.parquet(source.folder)


def test_streaming_verdicts_match_batch_scoring(arrivals, models):
    input_df = run_stream_with_restarts(arrivals, live.start_verdicts, models)
    streamed_df = live.read_verdicts(arrivals.workspace)
    assert_same_rows(
        streamed_df,
        scoring.with_verdict(input_df.distinct(), models["binary"]).select(
            streamed_df.columns
        ),
    )


def test_streaming_alerts_match_batch_triage(arrivals, models):
    triaged_df = explanation.triage(
        run_stream_with_restarts(arrivals, live.start_alerts, models).distinct(), models
    )
    expected_df = triaged_df.where("verdict = 'ATTACK'").selectExpr(
        "flow_id", "attack_types[0] AS attack_type", "reasons"
    )
    assert_same_rows(
        live.read_alerts(arrivals.workspace).select(expected_df.columns), expected_df
    )


def test_late_flow_updates_utc_hourly_window_regardless_of_session_time_zone(
    spark, arrivals, models
):
    with configured(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        run_stream_with_restarts(arrivals, live.start_hourly_alerts, models)
    hourly_alerts_df = live.read_hourly_alerts(arrivals.workspace)
    actual_df = hourly_alerts_df.selectExpr(
        "unix_seconds(hour_start)", "attack_type", "n_alerts"
    )
    assert collect_sorted_tuples(actual_df) == [
        (at(1, 8).timestamp(), "DoS", 2),
        (at(20, 23).timestamp(), "DoS", 1),
    ]


def test_batch_replay_after_upsert_is_idempotent(arrivals, models, monkeypatch):
    original_upsert = UpsertTable.upsert

    def upsert_and_fail(table, updates_df, batch_id):
        original_upsert(table, updates_df, batch_id)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_and_fail)
        run_stream_with_restarts(arrivals, live.start_confusion, models, [EARLY_FLOWS])
    run_stream_with_restarts(arrivals, live.start_confusion, models, [LATE_FLOWS])
    assert collect_sorted_tuples(live.read_confusion(arrivals.workspace)) == [
        ("binary", "ATTACK", "ATTACK", 1, 1.0),
        ("binary", "BENIGN", "ATTACK", 1, 0.5),
        ("binary", "BENIGN", "BENIGN", 1, 0.5),
        ("multi", "BENIGN", "BENIGN", 1, 0.5),
        ("multi", "BENIGN", "DoS", 1, 0.5),
        ("multi", "DoS", "DoS", 1, 1.0),
    ]


def test_stream_fails_fast_when_schema_lacks_model_features(
    workspace, tmp_path, models
):
    with pytest.raises(MissingFeatureError, match="unused, c"):
        live.start_verdicts(
            FileStreamSource(workspace, str(tmp_path), live_flow_schema(["a", "b"])),
            models,
        )


def test_streaming_cleaning_matches_batch_cleaning(spark, workspace, tmp_path):
    schema = StructType.fromDDL(
        "flow_id bigint, port bigint, rate double, label string, source_file string"
    )
    first_batch = [
        (5, 80, 0.0, "Bot", "a"),
        (6, 80, 0.0, "DDoS", "a"),
        (7, 80, INF, "Bot", "a"),
        (8, 22, 1.0, None, "a"),
    ]
    second_batch = [
        (2, 80, -0.0, " Bot", "b"),
        (9, 22, 1.0, None, "b"),
        (3, 22, 1.0, "bot", "b"),
    ]
    source = FileStreamSource(workspace, str(tmp_path / "arrivals"), schema)
    label_groups = default_label_groups(spark)

    input_df = run_stream_with_restarts(
        source, cleaning.start_cleaning, label_groups, [first_batch, second_batch]
    )
    streamed_df = cleaning.read_clean_flows(workspace)
    assert_same_rows(streamed_df, batch_cleaning.clean(input_df, label_groups))
    assert collect_sorted_tuples(
        streamed_df.select("flow_id", "source_file", "copies")
    ) == [(2, "b", 2), (6, "a", 1)]
    assert collect_sorted_tuples(
        cleaning.read_quarantine(workspace).select("flow_id", "copies")
    ) == [(3, 1), (8, 2)]


def test_compaction_keeps_latest_row_per_key(spark, workspace):
    table = UpsertTable(workspace, "counts", ["n"], batches_per_compaction=2)
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("a", 2)], [(None, 3)]]):
        table.upsert(create_local_df(spark, rows, "name string, n int"), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 2), (None, 3)]
    assert workspace.read_table("counts").count() == 3
