"""End-to-end CLI tests, from capture files to verdicts, including resuming an interrupted run."""

import numpy as np
import pandas as pd
import pytest

from flowsift import cli
from flowsift.plans import outputs, preparation, selection
from flowsift.plans.end_to_end import STAGES, EndToEndPipeline
from flowsift.schema import CAPTURE_FEATURES
from tests.building import make_learnable_flows, study


def run(workspace, job, *args):
    return cli.main([job, *map(str, args), "--workspace", workspace.root])


@pytest.fixture
def captures(tmp_path):
    values, families = make_learnable_flows(900)
    flows = pd.DataFrame(0, range(len(values)), list(CAPTURE_FEATURES))
    flows["flow_bytes_s"], flows["idle_mean"] = values[:, 0], values[:, 1]
    # These durations are equal in single precision, but the flows must not be treated as duplicates.
    flows["flow_duration"] = 2**30 + np.arange(len(values)) % 2
    flows["label"] = pd.Series(families).replace("DoS", "DoS Hulk")
    (capture_dir := tmp_path / "captures").mkdir()
    flows[:500].to_csv(capture_dir / "monday.csv", index=False)
    flows[500:].iloc[:, ::-1].to_csv(capture_dir / "tuesday.csv", index=False)
    return capture_dir, len(flows), len(flows.drop_duplicates())


@pytest.mark.parametrize(
    "job",
    [
        "profile",
        "clean",
        "explore",
        "sample",
        "select",
        "compare",
        "accuracy-gaps",
        "save",
    ],
)
def test_job_reports_missing_input(workspace, capsys, job):
    assert run(workspace, job) == 1
    assert "run the stage that writes it first" in capsys.readouterr().err


@pytest.mark.parametrize("stage", STAGES)
def test_stage_fails_without_upstream_outputs(workspace, stage):
    assert run(workspace, "run", "--stage", stage) == 1


def test_preparation_jobs_read_upstream_outputs_from_workspace(workspace, small_tables):
    assert (
        run(workspace, "clean", "--input", f"{small_tables}/flows.parquet", "--strict")
        == 1
    )
    assert run(workspace, "clean", "--input", f"{small_tables}/flows.parquet") == 0
    assert run(workspace, "sample", "--size", 200) == 0
    sample_df = workspace.read_table(outputs.SAMPLE)
    split_df = workspace.read_table(outputs.SPLIT)
    assert split_df.columns[: len(sample_df.columns)] == sample_df.columns
    assert (
        split_df.select(sample_df.columns).exceptAll(sample_df).isEmpty()
        and split_df.count() == sample_df.count() >= 200
    )
    assert workspace.read_report("reports/leakage").columns == ["leaked", "conflicting"]


def test_stream_runs_with_models_loaded_from_tables(
    spark, workspace, small_tables, tmp_path, capsys
):
    spark.read.parquet(f"{small_tables}/live_flows.parquet").write.parquet(
        str(tmp_path / "arrivals")
    )
    assert (
        run(
            workspace,
            "stream",
            "alerts",
            tmp_path / "arrivals",
            "--models",
            small_tables,
        )
        == 0
    )
    assert "DoS" in capsys.readouterr().out


def test_incremental_ingest_and_merge_keeps_flow_ids_unique(
    workspace, captures, tmp_path
):
    capture_dir, _, clean_count = captures
    for day in ("monday", "tuesday"):
        (batch_dir := tmp_path / day).mkdir()
        (batch_dir / "today.csv").write_bytes((capture_dir / f"{day}.csv").read_bytes())
        assert run(workspace, "ingest", batch_dir) == 0
        assert run(workspace, "merge", workspace.location(outputs.RAW_FLOWS)) == 0
    merged_df = workspace.read_table(outputs.MERGED_FLOWS)
    assert (
        merged_df.count()
        == merged_df.select("flow_id").distinct().count()
        == clean_count
    )
    assert (
        preparation.ingest(workspace, tmp_path / "monday")
        .agg({"flow_id": "max"})
        .first()[0]
        == 500
    )


def test_max_train_rows_does_not_limit_test_set(spark, workspace, tmp_path):
    study(spark, *make_learnable_flows()).drop("side").write.parquet(
        cleaned_path := str(tmp_path / "cleaned")
    )
    assert (
        run(
            workspace,
            "split",
            "--input",
            cleaned_path,
            "--test-share",
            "0.3",
            "--seed",
            7,
        )
        == 0
    )
    assert (
        run(workspace, "evaluate", "--features", "x0", "x1", "--max-train-rows", 200)
        == 0
    )
    scores = workspace.read_report(outputs.EVALUATION).collect()
    assert [(row.train_rows, row.test_rows) for row in scores] == 2 * [
        (pytest.approx(200, abs=1), 450)
    ]


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    workspace, captures, monkeypatch
):
    capture_dir, raw_count, clean_count = captures

    def interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(selection, "select_features", interrupt)
        run(workspace, "run", "--captures", capture_dir)
    with monkeypatch.context() as patch:
        for completed_stage in ("ingest", "clean", "split"):
            patch.setattr(preparation, completed_stage, interrupt)
        assert run(workspace, "run") == 0

    pipeline = EndToEndPipeline(workspace, None, None)
    summary = pipeline.summary().collect()
    test_count = -(-clean_count // 5)
    expected_counts = raw_count, clean_count, clean_count - test_count, test_count
    assert [row[:5] for row in summary] == [
        ("binary", *expected_counts),
        ("multi", *expected_counts),
    ]
    assert all(
        row.f1 > 0.9 and row.features == ["flow_bytes_s", "idle_mean", "flow_duration"]
        for row in summary
    )

    assert run(workspace, "score-captures", capture_dir) == 0
    assert (
        workspace.read_table(outputs.CAPTURE_VERDICTS)
        .where("verdict != 'REJECTED'")
        .count()
        == raw_count
    )

    assert run(workspace, "run", "--stage", "split") == 0
    assert pipeline.is_finished("split") and not pipeline.is_finished("select")
    assert pipeline.is_finished("ingest") and not EndToEndPipeline(
        workspace, "other captures", None
    ).is_finished("ingest")

    capture_pipeline = EndToEndPipeline(workspace, str(capture_dir), None)
    assert capture_pipeline.is_finished("ingest")
    (capture_dir / "wednesday.csv").write_bytes(
        (capture_dir / "monday.csv").read_bytes()
    )
    assert not capture_pipeline.is_finished("ingest")
    capture_pipeline.run_stage("ingest")
    assert capture_pipeline.is_finished("ingest") and not capture_pipeline.is_finished(
        "clean"
    )
