"""Statement stage: write unlabelled copies of ledgers and personas, as a lender would receive them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import ACCOUNT_HOLDER_COLUMNS, STATEMENT_COLUMNS
from ledgerloom.session import cached, materialize
from ledgerloom.sources import csv_reader
from ledgerloom.sources.csv_writer import is_valid_output_path, write_csv_files
from ledgerloom.sources.ledger_csv import (
    LEDGER_COLUMNS,
    inspect_ledger_files,
    read_statement_records,
    user_file_name,
)
from ledgerloom.sources.versioned import report
from ledgerloom.stages.output import ACCOUNT_HOLDER_FILE, OutputLayout


def extract_statements(
    ledger_files: DataFrame, output: OutputLayout, *, direct: bool = False
) -> DataFrame:
    """Copy the statement columns of each readable ledger file to a file of the same name, and return the records.

    Set `direct` when only the output files are needed and file names are unique, as in a single directory. The
    records are not materialized, so evaluating the result re-parses the files.
    """
    inspected = inspect_ledger_files(ledger_files)
    report_path = output.report("skipped_ledger_files")
    return _copy_csv_columns(
        inspected,
        "file_name",
        STATEMENT_COLUMNS,
        output.statements,
        report_path,
        direct=direct,
    )


def extract_account_holders(
    persona_files: DataFrame, output: OutputLayout
) -> DataFrame:
    """Copy the account holder columns from each readable persona file. Values are not anonymised."""
    inspected = csv_reader.inspect_files(persona_files, required=ACCOUNT_HOLDER_COLUMNS)
    return _copy_csv_columns(
        inspected,
        "file_path",
        ACCOUNT_HOLDER_COLUMNS,
        output.holders,
        output.report("skipped_persona_files"),
    )


def write_account_holders(personas: DataFrame, output: OutputLayout) -> None:
    """Write the account holder CSV from a persona table."""
    write_csv_files(
        personas,
        F.lit(ACCOUNT_HOLDER_FILE),
        ["persona_no"],
        {output.folder: ACCOUNT_HOLDER_COLUMNS},
    )


def export_ledger(ledger: DataFrame, output: OutputLayout) -> None:
    """Write a labelled ledger file with all columns and a statement file for each user, sorted by timestamp."""
    standard_cols = [column for column in LEDGER_COLUMNS if column in ledger.columns]
    layouts = {
        output.ledgers: standard_cols
        + [column for column in ledger.columns if column not in standard_cols],
        output.statements: STATEMENT_COLUMNS,
    }
    sort_order = (F.asc_nulls_last("timestamp"), "txn_id")
    write_csv_files(ledger, user_file_name(), sort_order, layouts)


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed statement columns from a directory of per-user files, with each row's `record_no` in its file."""
    return read_statement_records(csv_reader.read_folder(spark, folder)).drop(
        "file_name"
    )


def _copy_csv_columns(
    inspected: DataFrame,
    file_col: str,
    columns: Sequence[str],
    output_dir: str,
    report_path: str,
    *,
    direct: bool = False,
) -> DataFrame:
    is_header_only = F.col("record_no").isNull()
    is_unsplit = F.col("block").isNull()

    def parse_records(files: DataFrame) -> DataFrame:
        return csv_reader.read_records(files, file_col, columns, keep_bare_files=True)

    def write_records(records: DataFrame, *, arranged: bool = False) -> None:
        write_csv_files(
            records,
            F.col(file_col),
            ["record_no"],
            {output_dir: columns},
            header_only=is_header_only,
            arranged=arranged,
        )

    has_invalid_path = (F.col("status") == "ok") & ~is_valid_output_path(
        F.col(file_col)
    )
    inspected = inspected.withColumn(
        "status", F.when(has_invalid_path, "unwritable_name").otherwise(F.col("status"))
    )
    with cached(inspected):
        report(
            csv_reader.skipped_files(inspected, file_col),
            report_path,
            "files were skipped",
        )
        if direct:
            write_records(parse_records(inspected.filter(is_unsplit)), arranged=True)
            # A large file's blocks are spread across tasks, so its records still need a shuffle.
            if (blocks := inspected.filter(~is_unsplit)).count():
                write_records(materialize(parse_records(blocks), "records"))
            return parse_records(inspected).filter(~is_header_only)
        records = materialize(parse_records(inspected), "records")
    write_records(records)
    return records.filter(~is_header_only)
