from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowsift import session
from flowsift.errors import MissingInputError, SizeLimitError
from flowsift.functions import cells
from flowsift.session import create_local_df
from tests.building import INF, collect_sorted_tuples


def test_overwrite_creates_new_version_and_retains_previous(spark, workspace):
    workspace.write_table("flows", spark.range(5))
    previous_path = workspace.location("flows")
    workspace.write_table("flows", spark.range(2))
    assert workspace.read_table("flows").count() == 2
    assert spark.read.parquet(previous_path).count() == 5


def test_uncommitted_version_is_not_visible_to_readers(spark, workspace):
    workspace.write_table("flows", spark.range(5))
    with pytest.raises(KeyboardInterrupt), workspace.new_version(
        "flows"
    ) as version_path:
        spark.range(1).write.parquet(version_path)
        raise KeyboardInterrupt
    assert workspace.read_table("flows").count() == 5
    assert workspace.write_table("flows", spark.range(3)).count() == 3


def test_read_table_error_names_missing_table(workspace):
    with pytest.raises(MissingInputError, match="'cleaned'"):
        workspace.read_table("cleaned")


def test_report_round_trip_preserves_types_and_special_characters(spark, workspace):
    texts = [None, "", " padded\t", 'a "quote", a comma \\', "two\nlines", "débit"]
    rows = [
        (text, n, [text or "x"], INF if n else None, n > 2)
        for n, text in enumerate(texts)
    ]
    report_df = create_local_df(
        spark,
        rows,
        "label string, n int, names array<string>, rate double, flag boolean",
    )
    workspace.write_report("report", report_df)
    assert workspace.read_report("report").dtypes == report_df.dtypes
    assert collect_sorted_tuples(
        workspace.read_report("report")
    ) == collect_sorted_tuples(report_df)
    assert len(list(Path(workspace.location("report")).glob("*.csv"))) == 1


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    empty_df = spark.range(0).withColumn("side", F.lit("train"))
    workspace.write_table("split", empty_df, partition_by=["side"])
    assert workspace.read_table("split").dtypes == empty_df.dtypes


def test_sql_string_literal_escapes_special_characters(spark):
    raw_text = "it's \\' ${spark.app.name} é"
    assert spark.range(1).selectExpr(cells.text(raw_text)).first()[0] == raw_text


def test_documents_round_trip(workspace):
    workspace.write_document("settings", {"depth": None, "names": ["é"]})
    assert workspace.read_document("settings") == {"depth": None, "names": ["é"]}


def test_collect_small_enforces_row_limit(spark):
    assert len(session.collect_small(spark.range(3), "classes", 3)) == 3
    with pytest.raises(SizeLimitError, match="classes"):
        session.collect_small(spark.range(4), "classes", 3)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert session.new_scratch_path(spark).startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert session.new_scratch_path(spark) != session.new_scratch_path(spark)


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        session.map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
