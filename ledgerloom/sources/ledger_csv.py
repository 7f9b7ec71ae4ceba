"""Per-user ledger and statement CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_iso_timestamp
from ledgerloom.functions.money import parse_amount
from ledgerloom.schemas import STATEMENT_COLUMNS, TRANSACTION_FIELDS
from ledgerloom.sources.csv_reader import inspect_files, read_records

LEDGER_COLUMNS = (*TRANSACTION_FIELDS, "user_id")


def user_file_name() -> Column:
    """Build `<user_id>.csv`. Slash and NUL are invalid in file names, so they and `%` are percent-encoded."""
    name = F.col("user_id")
    for char in "%/\0":
        name = F.replace(name, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.concat(name, F.lit(".csv"))


def inspect_ledger_files(files_df: DataFrame) -> DataFrame:
    """Validate that each ledger file is named *.csv, is well formed and has at least the statement columns."""
    return inspect_files(files_df, required=STATEMENT_COLUMNS, suffix_of="file_name")


def read_statement_records(files_df: DataFrame) -> DataFrame:
    """Return `file_name`, `record_no` and the typed statement columns from every valid file."""
    return cast_ledger_columns(
        read_records(inspect_ledger_files(files_df), "file_name", STATEMENT_COLUMNS)
    )


def cast_ledger_columns(df: DataFrame) -> DataFrame:
    """Cast the timestamp, amount and income flag columns, where present. Unparseable values become null."""
    flag = F.lower("is_income")
    conversions = {
        "timestamp": parse_iso_timestamp(F.col("timestamp")),
        "amount": parse_amount(F.col("amount")),
        "is_income": F.when(flag.isin("true", "false"), flag == "true"),
    }
    return df.withColumns(
        {name: expr for name, expr in conversions.items() if name in df.columns}
    )
