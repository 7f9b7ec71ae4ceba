"""Read directories of CSV files in which each file has its own header and any file may be malformed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import csv_text
from ledgerloom.functions.columns import (
    compute_once,
    first_matching_label,
    null_if_empty,
)
from ledgerloom.sources.csv_blocks import BLOCK_TYPE, list_files, read_blocks
from ledgerloom.sources.tables import UNLIMITED_FILE_AGE

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read the `file_name` and `content` of every top-level file in the directory, split as in `csv_blocks`."""
    return read_blocks(list_files(spark, directory), directory)


def read_file(spark: SparkSession, directory: str, file_name: str) -> DataFrame:
    """Like `read_folder`, for a single file."""
    return read_blocks(
        list_files(spark, directory).filter(F.col("file_name") == file_name), directory
    )


def read_files_recursively(
    spark: SparkSession, directory: str, file_name: str
) -> DataFrame:
    """Read all files named `file_name` at any depth, with their `file_path` relative to the directory."""
    files_df = list_files(spark, directory, recursive=True).filter(
        F.substring_index("file_name", "/", -1) == file_name
    )
    return read_blocks(files_df, directory).withColumnRenamed("file_name", "file_path")


def stream_folder(
    spark: SparkSession, directory: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Streaming version of `read_folder` that picks up each new file once, regardless of its age.

    As in any Spark file stream, files whose names start with `.` or `_` are treated as in progress and skipped.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    stream_df = reader.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).load(directory)
    return read_blocks(
        stream_df.select(
            F.substring_index("path", "/", -1).alias("file_name"), "length"
        ),
        directory,
    )


def inspect_files(
    files_df: DataFrame, required: Sequence[str] = (), suffix_of: str | None = None
) -> DataFrame:
    """Validate each file, adding its `header`, its `status` and the `missing` required columns.

    The status is the first match among `ignored` (the column `suffix_of` does not end in .csv), `empty`,
    `malformed` (an unclosed quote, or a record with more cells than the header), `missing_columns` and `ok`.
    """
    content = F.col("content")
    header = F.col("header")
    if "block" not in files_df.columns:
        files_df = files_df.withColumn("block", F.lit(None).cast(BLOCK_TYPE))
    with_header_df = compute_once(
        files_df.withColumn("content", csv_text.strip_bom(content)),
        header=F.transform(
            csv_text.cells(csv_text.first_record(content)), csv_text.unquote
        ),
    )
    missing_columns = F.array_except(
        F.lit(list(required)).cast("array<string>"), header
    )
    status = first_matching_label(
        {
            "ignored": (
                ~F.col(suffix_of).endswith(".csv") if suffix_of else F.lit(False)
            ),
            "empty": header.isNull() & ~F.col("block.malformed").eqNullSafe(True),
            "malformed": F.coalesce(
                "block.malformed", ~csv_text.is_well_formed(content, F.size(header))
            ),
            "missing_columns": F.size(missing_columns) > 0,
        },
        default="ok",
    )
    missing_text = F.when(
        F.col("status") == "missing_columns", F.array_join(missing_columns, ",")
    )
    return compute_once(with_header_df, status=status).withColumn(
        "missing", missing_text
    )


def first_block_per_file(inspected_df: DataFrame) -> DataFrame:
    """Return the first block of each file. All blocks of a file have the same status."""
    return inspected_df.filter(F.coalesce("block.number", F.lit(0)) == 0)


def build_file_report(inspected_df: DataFrame, file_col: str) -> DataFrame:
    """Return each file's status, with a record count for valid files."""
    record_count = F.coalesce(
        "block.file_records", F.size(csv_text.records(F.col("content"))) - 1
    )
    count_if_valid = F.when(F.col("status") == "ok", record_count).alias("records")
    return first_block_per_file(inspected_df).select(
        file_col, "status", "missing", count_if_valid
    )


def skipped_files(inspected_df: DataFrame, file_col: str) -> DataFrame:
    return (
        first_block_per_file(inspected_df)
        .filter(F.col("status") != "ok")
        .select(file_col, "status", "missing")
    )


def read_records(
    inspected_df: DataFrame,
    file_col: str,
    columns: Sequence[str],
    *,
    keep_empty_text: bool = False,
    keep_bare_files: bool = False,
) -> DataFrame:
    """Parse the valid files into rows of `file_col`, a 1-based `record_no` and the requested columns as strings.

    A cell is null if it is empty or missing from the record or the file.

    Args:
        keep_empty_text: read a quoted empty cell as the empty string, which is how this library writes one.
        keep_bare_files: emit one row with a null `record_no` for each header-only file.
    """
    positions = F.transform(
        F.lit(list(columns)),
        lambda column: F.array_position("header", column).cast("int") - 1,
    )
    data_records = F.slice(
        csv_text.records(F.col("content")), 2, F.octet_length("content")
    )
    explode_fn = F.posexplode_outer if keep_bare_files else F.posexplode
    cells_df = (
        inspected_df.filter(F.col("status") == "ok")
        .select(
            file_col, positions.alias("_positions"), "block.records_before", "content"
        )
        .select(
            file_col,
            "_positions",
            "records_before",
            explode_fn(data_records).alias("_index", "_record"),
        )
        .withColumn("_cells", csv_text.cells(F.col("_record")))
    )
    projected_df = cells_df.select(
        file_col,
        (F.coalesce("records_before", F.lit(0)) + F.col("_index") + 1).alias(
            "record_no"
        ),
        *(
            F.get("_cells", F.get("_positions", index)).alias(column)
            for index, column in enumerate(columns)
        ),
    )
    unquoted_df = projected_df.withColumns(
        {column: csv_text.unquote(F.col(column)) for column in columns}
    )
    return (
        unquoted_df
        if keep_empty_text
        else unquoted_df.withColumns(
            {column: null_if_empty(column) for column in columns}
        )
    )
