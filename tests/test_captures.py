import pytest

from flowsift.errors import MissingInputError
from flowsift.plans import detection, outputs, preparation
from flowsift.session import configured
from flowsift.sources.captures import read_capture_lines
from tests.building import INF, collect_sorted_tuples


def write_captures(capture_dir, files):
    capture_dir.mkdir()
    for name, content in files.items():
        (capture_dir / name).write_bytes(content.encode("latin-1"))
    return str(capture_dir)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "day 1+é%.csv": [f"débit {n}\xff" * (n % 4) for n in range(400)],
        "b.csv": ["only"],
    }
    line_endings = dict(zip(lines_by_file, ["\r\n", "\n"], strict=True))
    contents = {
        name: line_endings[name].join(lines) for name, lines in lines_by_file.items()
    }
    capture_dir = write_captures(
        tmp_path / "captures", {**contents, "notes.txt": "not a capture"}
    )
    with configured(spark, "spark.sql.files.maxPartitionBytes", "500"):
        actual = collect_sorted_tuples(read_capture_lines(spark, capture_dir))
    assert actual == sorted(
        (
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines)
        ),
        key=repr,
    )


@pytest.mark.parametrize("name", ["absent", "."])
def test_missing_or_empty_capture_directory_raises(spark, tmp_path, name):
    with pytest.raises(MissingInputError):
        read_capture_lines(spark, str(tmp_path / name))


def test_ingest_aligns_files_by_column_name(workspace, tmp_path):
    # The corrupt label is synthetic test data.
    files = {
        "b.csv": "Flow Bytes/s, Label\nInfinity,Web Attack ï¿½ XSS\n\n7\n1,Bot,2,Bot\n",
        "a.csv": " Label, Fwd Header Length,Other, Fwd Header Length, Flow Bytes/s\nBot,20,x, 32 ,n/a\n",
    }
    flows_df = preparation.ingest(
        workspace, write_captures(tmp_path / "captures", files)
    ).orderBy("flow_id")

    columns = [
        "source_file",
        "line_no",
        "flow_bytes_s",
        "fwd_header_length",
        "fwd_header_length_1",
        "label",
    ]
    assert list(map(tuple, flows_df.select(columns).collect())) == [
        ("a.csv", 1, None, 20.0, 32.0, "Bot"),
        ("b.csv", 1, INF, None, None, "Web Attack ï¿½ XSS"),
        ("b.csv", 3, 7.0, None, None, None),
    ]
    assert collect_sorted_tuples(workspace.read_table(outputs.OVERLONG_LINES)) == [
        ("b.csv", 4, "1,Bot,2,Bot")
    ]


def test_scoring_rejects_lines_with_extra_fields_and_files_with_missing_features(
    workspace, tmp_path, models
):
    files = {
        "full.csv": " C,B,Unused,A\n1,4,0,9\n1,0\n1,4,0,9,9\n1,0,0,-inf\n",
        "partial.csv": "A,C\n9,1\n",
    }
    predictions_df = detection.score_captures(
        workspace, write_captures(tmp_path / "captures", files), models["binary"]
    )

    assert collect_sorted_tuples(
        predictions_df.selectExpr(
            "source_file", "line_no", "verdict", "isnull(attack_probability)"
        )
    ) == [
        ("full.csv", 1, "ATTACK", False),
        ("full.csv", 2, "ATTACK", False),
        ("full.csv", 3, "REJECTED", True),
        ("full.csv", 4, "BENIGN", False),
        ("partial.csv", 1, "REJECTED", True),
    ]
    assert collect_sorted_tuples(workspace.read_report("reports/refused_files")) == [
        ("partial.csv", ["b", "unused"])
    ]
