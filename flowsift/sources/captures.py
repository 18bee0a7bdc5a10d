"""Read capture CSV files as numbered lines and parse them into flows.

Headers vary between files (padded, reordered or incomplete), so Spark's CSV reader cannot
merge them. Instead, lines are split here and joined to their file's header, which lets
multiple tasks process one large file in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.errors import MissingInputError
from flowsift.functions import cells, labels
from flowsift.functions.cells import quoted, text
from flowsift.schema import CAPTURE_FEATURES
from flowsift.session import broadcast_if_small, apply_runtime_defaults, materialize

CAPTURE_COLUMNS = (*CAPTURE_FEATURES, "label")

# Matches a decimal with an optional exponent, or infinity, allowing surrounding whitespace.
NUMBER_PATTERN = r"(?i)\A\s*+[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf(inity)?)\s*+\z"

# Number of low bits in a flow_id that hold the line number; the high bits hold the file number.
LINE_NO_BITS = 38

_SOURCE_FILE_EXPR = "url_decode(replace(file_name, '+', '%2B')) AS source_file"


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """List the name, size and modification time of a folder's ``*.csv`` files without reading their contents."""
    try:
        metadata_df = spark.read.load(
            str(folder), "binaryFile", pathGlobFilter="*.csv"
        ).select("_metadata.*")
    except AnalysisException as error:
        raise MissingInputError(f"Cannot read captures from {folder}") from error
    return metadata_df.selectExpr(
        _SOURCE_FILE_EXPR, "file_size AS bytes", "file_modification_time AS modified"
    )


def assign_file_numbers(
    files_df: DataFrame, known_files_df: DataFrame | None = None
) -> DataFrame:
    """Return the known files with their existing file_no, plus new files numbered after them in name order."""
    new_files_df = (
        files_df
        if known_files_df is None
        else files_df.join(known_files_df, files_df.columns, "left_anti")
    )
    # An unpartitioned window is safe here: there is one row per file, no more than Spark's own file listing.
    file_index = F.row_number().over(Window.orderBy("source_file")).cast("bigint") - 1
    if known_files_df is None:
        return new_files_df.withColumn("file_no", file_index)
    return known_files_df.unionByName(
        new_files_df.withColumn("file_no", file_index + known_files_df.count())
    )


def read_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's Latin-1 ``*.csv`` files as rows of source_file, line_no (zero-based) and line_text."""
    try:
        raw_df = apply_runtime_defaults(spark).read.text(
            str(folder), lineSep="\n", pathGlobFilter="*.csv"
        )
    except AnalysisException as error:
        raise MissingInputError(f"Cannot read captures from {folder}") from error
    # Generated IDs are consecutive within a file split. Cumulative line counts give each split's offset.
    lines_df = raw_df.select(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("file_block_start")
    split_offsets_df = materialize(
        lines_df.groupBy("file_name", "file_block_start")
        .agg(F.count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select(
            "file_name",
            "file_block_start",
            F.expr(_SOURCE_FILE_EXPR),
            (
                F.sum("n_lines").over(cumulative_window)
                - F.col("n_lines")
                - F.col("first_position")
            ).alias("shift"),
        )
    )
    if not (num_splits := split_offsets_df.count()):
        raise MissingInputError(f"There are no CSV captures in {folder}")
    decoded_line = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return lines_df.join(
        broadcast_if_small(split_offsets_df, num_splits * 512),
        ["file_name", "file_block_start"],
    ).select(
        "source_file",
        F.expr("position + shift AS line_no"),
        F.when(
            F.col("value").endswith("\r"),
            F.left(decoded_line, F.octet_length("value") - 1),
        )
        .otherwise(decoded_line)
        .alias("line_text"),
    )


def parse_header_cells(lines_df: DataFrame) -> DataFrame:
    """Return one row per header cell, with its normalized column name and status (used, shadowed or unknown).

    An exact duplicate of an earlier cell becomes a separate column with the suffix ``_1``. Cells that
    differ only in padding or case map to the same column; the first takes precedence and the rest are shadowed.
    """
    header_cell = F.posexplode(F.split("line_text", ",")).alias("position", "raw_name")
    headers_df = (
        lines_df.where("line_no = 0")
        .repartition("source_file")
        .select("source_file", header_cell)
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("source_file", "raw_name").orderBy("position")
        )
        > 1
    )
    trimmed_name = labels.trim_whitespace(
        F.concat("raw_name", F.when(is_duplicate, ".1").otherwise(""))
    )
    normalized_df = headers_df.withColumn(
        "column_name",
        F.regexp_replace(labels.lower_ascii(trimmed_name), "[^a-z0-9]+", "_"),
    )
    is_shadowed = (
        F.row_number().over(
            Window.partitionBy("source_file", "column_name").orderBy("position")
        )
        > 1
    )
    is_known = F.expr(f"column_name IN ({', '.join(map(text, CAPTURE_COLUMNS))})")
    return normalized_df.select(
        "source_file",
        (F.col("position") + 1).alias("cell_no"),
        "column_name",
        "raw_name",
        F.when(is_shadowed, "shadowed")
        .when(is_known, "used")
        .otherwise("unknown")
        .alias("status"),
    )


def build_file_layouts(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header cell count, the cell_no of each of ``columns``, and its missing columns."""
    columns_expr = cells.array_expr(map(text, columns))
    map_entries_expr = "collect_list(struct(column_name, cell_no)) FILTER (WHERE status != 'shadowed' AND is_wanted)"
    return (
        headers_df.withColumn(
            "is_wanted", F.expr(f"array_contains({columns_expr}, column_name)")
        )
        .groupBy("source_file")
        .agg(
            F.max("cell_no").alias("width"),
            F.expr(f"map_from_entries({map_entries_expr}) AS cell_of"),
        )
        .selectExpr(
            "source_file",
            "width",
            f"transform({columns_expr}, name -> cell_of[name]) AS cell_nos",
            f"array_except({columns_expr}, map_keys(cell_of)) AS absent",
        )
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where("line_no > 0 AND line_text != ''")


def audit_headers(lines_df: DataFrame) -> DataFrame:
    """Report each file's header cells, missing columns and data line count."""
    headers_df = parse_header_cells(lines_df)
    missing_columns_df = (
        build_file_layouts(headers_df, CAPTURE_COLUMNS)
        .select("source_file", F.explode("absent").alias("column_name"))
        .selectExpr(
            "*", "0 AS cell_no", "string(NULL) AS raw_name", "'absent' AS status"
        )
    )
    line_counts_df = (
        filter_data_lines(lines_df)
        .groupBy("source_file")
        .agg(F.count("*").alias("data_lines"))
    )
    return (
        headers_df.unionByName(missing_columns_df)
        .join(line_counts_df, "source_file", "left")
        .fillna(0, ["data_lines"])
    )


class CaptureParser:
    """Parse capture lines into the given columns using each file's header.

    ``file_nos`` maps each source_file to the file_no used in its flow IDs; by default files are numbered from 0.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        columns: Sequence[str] = CAPTURE_COLUMNS,
        file_nos: DataFrame | None = None,
    ):
        self.lines = lines_df
        self.columns = list(columns)
        layouts_df = build_file_layouts(parse_header_cells(lines_df), columns)
        self.layouts = materialize(
            assign_file_numbers(layouts_df)
            if file_nos is None
            else layouts_df.join(file_nos, "source_file")
        )

    def incomplete_files(self) -> DataFrame:
        """Return the files with incomplete headers and the columns each is missing."""
        return self.layouts.where(F.size("absent") > 0).select("source_file", "absent")

    def parsed(self) -> DataFrame:
        """Parse each data line into a flow_id, column values, and the overlong and incomplete_header flags.

        Features are cast to double. Non-numeric feature values and cells missing from the line or file become null.
        """
        layouts_df = self.layouts.withColumn(
            "incomplete_header", F.size("absent") > 0
        ).drop("absent")
        layouts_df = broadcast_if_small(
            layouts_df, layouts_df.count() * (512 + 4 * len(self.columns))
        )
        tokenized_df = (
            filter_data_lines(self.lines)
            .join(layouts_df, "source_file")
            .withColumn("cells", F.split("line_text", ","))
        )
        aligned_df = tokenized_df.selectExpr(
            f"shiftleft(file_no, {LINE_NO_BITS}) + line_no AS flow_id",
            cells.array_expr(
                f"get(cells, cell_nos[{index}] - 1)"
                for index in range(len(self.columns))
            )
            + " AS cells",
            "source_file",
            "line_no",
            "line_text",
            "size(cells) > width AS overlong",
            "incomplete_header",
        )
        to_double_expr = f"cell -> if(cell RLIKE {text(NUMBER_PATTERN)}, try_cast(cell AS double), NULL)"
        value_exprs = (
            f"{'cells' if name == 'label' else 'numbers'}[{index}] AS {quoted(name)}"
            for index, name in enumerate(self.columns)
        )
        parsed_df = aligned_df.withColumn(
            "numbers", F.expr(f"transform(cells, {to_double_expr})")
        )
        return parsed_df.selectExpr("flow_id", *value_exprs, *aligned_df.columns[2:])

    def flows(self) -> DataFrame:
        """Return all files' flows merged by column name, dropping overlong lines as their cells may be misaligned."""
        return (
            self.parsed()
            .where("NOT overlong")
            .drop("line_text", "overlong", "incomplete_header")
        )

    def overlong_lines(self) -> DataFrame:
        return (
            self.parsed()
            .where("overlong")
            .select("source_file", "line_no", "line_text")
        )
