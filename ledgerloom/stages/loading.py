"""Compact directories of small CSV files into typed tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import first_matching_label
from ledgerloom.functions.dates import utc_month_start
from ledgerloom.operators.ids import assign_unique_ids
from ledgerloom.schemas import TRANSACTION_FIELDS, to_schema_ddl
from ledgerloom.session import cached, materialize
from ledgerloom.sources import csv_reader
from ledgerloom.sources.ledger_csv import (
    LEDGER_COLUMNS,
    inspect_ledger_files,
    cast_ledger_columns,
)
from ledgerloom.sources.versioned import VersionedTable, report, save
from ledgerloom.stages.output import OutputLayout
from ledgerloom.stages.personas import load_persona_files

_RECORD_SCHEMA = {
    "load_id": "string",
    "file_name": "string",
    "record_no": "bigint",
    "user_id": "string",
    **TRANSACTION_FIELDS,
}
_TABLE_SCHEMAS = {
    "loaded_ledger": {**_RECORD_SCHEMA, "month": "date"},
    "quarantine": {
        **_RECORD_SCHEMA,
        "outcome": "string",
        "cells": dict.fromkeys(LEDGER_COLUMNS, "string"),
    },
    "loaded_files": dict.fromkeys(
        ("file_name", "digest", "status", "load_id"), "string"
    ),
}


@dataclass(frozen=True)
class LedgerLoader:
    """Incrementally load ledger files, ingesting each version of a file once.

    A manifest of loaded files and their digests is written last. Rows are visible only once the manifest references
    their load ID, so an interrupted load adds nothing and a modified file replaces its previous rows.
    """

    spark: SparkSession
    output: OutputLayout

    def load(self, files: DataFrame) -> None:
        """Load new and modified files."""
        manifest = self._table("loaded_files")
        digest_cols = ["block.digest"] if "block" in files.columns else []
        pending_files = files.withColumn(
            "digest", F.coalesce(*digest_cols, F.sha2("content", 256))
        )
        if manifest.exists():
            pending_files = pending_files.join(
                manifest.current("file_name"), ["file_name", "digest"], "left_anti"
            )
            if pending_files.isEmpty():
                return

        load_id = F.lit(uuid.uuid4().hex)
        null_checks = {
            "no_user": "user_id",
            "bad_timestamp": "timestamp",
            "bad_amount": "amount",
        }
        outcome = first_matching_label(
            {reason: F.isnull(column) for reason, column in null_checks.items()},
            default="loaded",
        )
        with cached(inspect_ledger_files(pending_files)) as inspected:
            _report_skipped_files(inspected, self.output)
            raw_records = csv_reader.read_records(
                inspected, "file_name", LEDGER_COLUMNS
            )
            typed_records = cast_ledger_columns(
                raw_records.withColumn("cells", F.struct(*LEDGER_COLUMNS))
            )
            with cached(
                typed_records.withColumns({"outcome": outcome, "load_id": load_id})
            ) as records:
                valid_records = records.filter(F.col("outcome") == "loaded").withColumn(
                    "month", utc_month_start()
                )
                self._append("loaded_ledger", valid_records.hint("rebalance", "month"))
                self._append("quarantine", records.filter(F.col("outcome") != "loaded"))
            self._append(
                "loaded_files",
                csv_reader.first_block_per_file(inspected).withColumn(
                    "load_id", load_id
                ),
            )

    def ledger(self) -> DataFrame:
        """Return the loaded records with all transaction fields. Filtering on `month` enables partition pruning."""
        return self._committed("loaded_ledger")

    def quarantine(self) -> DataFrame:
        """Return records lacking a valid user ID, timestamp or amount, with their `outcome` and raw `cells`."""
        return self._committed("quarantine")

    def _table(self, table_name: str) -> VersionedTable:
        partition_cols = [
            column for column in _TABLE_SCHEMAS[table_name] if column == "month"
        ]
        return VersionedTable(
            self.spark,
            self.output.table(table_name),
            to_schema_ddl(_TABLE_SCHEMAS[table_name]),
            partition_cols,
        )

    def _append(self, table_name: str, df: DataFrame) -> None:
        self._table(table_name).append(df.select(*_TABLE_SCHEMAS[table_name]))

    def _committed(self, table_name: str) -> DataFrame:
        committed_loads = (
            self._table("loaded_files")
            .current("file_name")
            .select("file_name", "load_id")
        )
        return (
            self._table(table_name)
            .read()
            .join(committed_loads, committed_loads.columns, "left_semi")
            .drop("load_id")
        )


def import_ledger(files: DataFrame, output: OutputLayout) -> DataFrame:
    """Save all records that have a user ID to the `ledger` table, and report skipped files and records."""
    with cached(inspect_ledger_files(files)) as inspected:
        _report_skipped_files(inspected, output)
        records = materialize(
            cast_ledger_columns(
                csv_reader.read_records(inspected, "file_name", LEDGER_COLUMNS)
            ),
            "records",
        )
    valid_records = _filter_records_with_user_id(
        records, output.report("ownerless_transactions")
    )
    return save(
        assign_unique_ids(valid_records, ("file_name", "record_no")),
        output.table("ledger"),
    )


def import_personas(files: DataFrame, output: OutputLayout) -> DataFrame:
    """Save all records that have a user ID to the `personas` table, numbered in file path and record order."""
    records = materialize(load_persona_files(files, "file_path", output), "personas")
    valid_records = _filter_records_with_user_id(
        records, output.report("ownerless_personas")
    )
    numbered = valid_records.orderBy("file_path", "record_no").withColumn(
        "persona_no", F.monotonically_increasing_id()
    )
    return save(numbered, output.table("personas"))


def _filter_records_with_user_id(records: DataFrame, report_path: str) -> DataFrame:
    report(records.filter(F.isnull("user_id")), report_path, "records name no user")
    return records.filter(F.isnotnull("user_id"))


def _report_skipped_files(inspected: DataFrame, output: OutputLayout) -> None:
    skipped = csv_reader.skipped_files(inspected, "file_name")
    report(skipped, output.report("skipped_ledger_files"), "files were skipped")
