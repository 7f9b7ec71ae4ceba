"""Jobs that read and write directories of CSV files.

By default, input comes from the `ledger_files` and `persona_files` tables, which have one row per file. Pass
`files_dir` to read from a directory instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name
from ledgerloom.operators import labels, reconcile
from ledgerloom.operators.ids import assign_unique_ids
from ledgerloom.schemas import STATEMENT_COLUMNS
from ledgerloom.session import materialize
from ledgerloom.sources import csv_reader
from ledgerloom.sources.ledger_csv import inspect_ledger_files, read_statement_records
from ledgerloom.sources.tables import Tables
from ledgerloom.stages import statements
from ledgerloom.stages.loading import LedgerLoader, import_ledger, import_personas
from ledgerloom.stages.output import PERSONA_FILE, OutputLayout
from ledgerloom.stages.personas import load_persona_files


def ledger_file_report(
    spark: SparkSession, tables_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Report whether each ledger file is readable, with the reason for any failure.

    The other file jobs skip exactly the files that are not reported as `ok`.
    """
    return csv_reader.build_file_report(
        inspect_ledger_files(_read_raw_ledger_files(spark, tables_dir, files_dir)),
        "file_name",
    )


def read_persona_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse the persona files and summarise each record, including the number of key cells that failed to parse.

    Nested cells may be JSON or Python literals. The job fails if there are no records.
    """
    files = _read_raw_persona_files(spark, tables_dir, files_dir)
    return load_persona_files(
        files, "file_path", OutputLayout.at(spark, out_dir)
    ).select(
        "file_path",
        "record_no",
        "user_id",
        "full_name",
        "age",
        F.array_join("occupations", "|").alias("occupations"),
        "average_income",
        F.array_size("income_streams.income_events_last_6_months").alias(
            "income_events"
        ),
        F.size(
            F.array_intersect("undecodable", F.lit(["occupations", "income_streams"]))
        ).alias("bad_cells"),
    )


def load_ledger_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the ledger files into a table partitioned by month and return each record's outcome.

    A single table is faster to query than many small files. Records missing a user, timestamp or amount are
    quarantined. The load is idempotent: previously loaded files add no rows.
    """
    loader = LedgerLoader(spark, OutputLayout.at(spark, out_dir))
    loader.load(_read_raw_ledger_files(spark, tables_dir, files_dir))
    records = union_by_name(
        [loader.ledger().withColumn("outcome", F.lit("loaded")), loader.quarantine()]
    )
    columns = (
        "user_id",
        "timestamp",
        "amount",
        "currency",
        "is_income",
        "risk_flag",
        "source_type",
    )
    return records.select("file_name", "record_no", *columns, "outcome", "month")


def export_statements(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Write an unlabelled copy of each readable ledger file.

    Statements are what a lender's system would see, so they serve as test input and the ledgers as ground truth.
    """
    return statements.extract_statements(
        _read_raw_ledger_files(spark, tables_dir, files_dir),
        OutputLayout.at(spark, out_dir),
    )


def export_statement_holders(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Write a copy of each readable persona file containing only basic account holder details.

    All income fields are dropped to prevent label leakage when testing on the statements.
    """
    return statements.extract_account_holders(
        _read_raw_persona_files(spark, tables_dir, files_dir),
        OutputLayout.at(spark, out_dir),
    )


def export_user_ledgers(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a labelled ledger and a statement for each user, then read the statements back.

    The round trip shows what downstream consumers get: ledger values are preserved, but empty strings become null.
    """
    output = OutputLayout.at(spark, out_dir)
    statements.export_ledger(Tables(spark, tables_dir).read("ledger"), output)
    return statements.read_statements(spark, output.statements).select(
        "user_id",
        "record_no",
        "timestamp",
        "amount",
        "transaction_type",
        "currency",
        "description_raw",
    )


def import_dataset(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Import a dataset's CSV files into `personas` and `ledger` tables and return per-user row counts.

    `files_dir` is the dataset's root directory. Other jobs can then run on `<out_dir>/tables`. Unlike
    `load_ledger_files`, this keeps invalid records and sets their bad values to null, so the audits can detect them.
    """
    output = OutputLayout.at(spark, out_dir)
    personas = import_personas(
        _read_raw_persona_files(spark, tables_dir, files_dir), output
    )
    ledger = import_ledger(
        _read_raw_ledger_files(
            spark, tables_dir, files_dir and OutputLayout(files_dir).ledgers
        ),
        output,
    )
    return reconcile.count_rows_per_user(personas, ledger)


def label_statement_files(
    spark: SparkSession, tables_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Apply rule-based labels to the records in statement files, as a lender would at ingestion.

    See `label_statements` for the rules.
    """
    tables = Tables(spark, tables_dir)
    key_columns = ("file_name", "record_no")
    statement_records = read_statement_records(
        _read_raw_ledger_files(spark, tables_dir, files_dir)
    )
    records_with_ids = materialize(
        assign_unique_ids(statement_records, key_columns), "records"
    )
    labelled = labels.label_statements(
        records_with_ids, tables.read("personas"), tables.read("counterparties")
    )
    return labelled.select(
        *key_columns, *STATEMENT_COLUMNS, "counterparty", *labels.LABEL_COLUMNS
    )


def _read_raw_ledger_files(
    spark: SparkSession, tables_dir: str, files_dir: str | None
) -> DataFrame:
    if files_dir:
        return csv_reader.read_folder(spark, files_dir)
    return Tables(spark, tables_dir).spread("ledger_files")


def _read_raw_persona_files(
    spark: SparkSession, tables_dir: str, files_dir: str | None
) -> DataFrame:
    if files_dir:
        return csv_reader.read_files_recursively(spark, files_dir, PERSONA_FILE)
    return Tables(spark, tables_dir).spread("persona_files")
