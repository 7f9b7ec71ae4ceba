"""Streaming job that publishes statements from ledger files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.schemas import STATEMENT_COLUMNS
from ledgerloom.session import cached
from ledgerloom.sources.csv_reader import read_records, skipped_files
from ledgerloom.sources.ledger_csv import inspect_ledger_files
from ledgerloom.stages.output import OutputLayout
from ledgerloom.streaming.job import StreamingJob


class StatementPublisher(StreamingJob):
    """Append the statement columns of each new file exactly once. Expects the schema of `csv_reader.stream_folder`."""

    name = "statement_rows"

    def __init__(self, spark: SparkSession, output: OutputLayout) -> None:
        super().__init__(spark, output)
        statement_schema = {
            "file_name": "string",
            "record_no": "bigint",
        } | dict.fromkeys(STATEMENT_COLUMNS, "string")
        self.statements = self.table(self.name, statement_schema)
        self.skipped = self.table(
            "skipped_files", dict.fromkeys(("file_name", "status", "missing"), "string")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return inspect_ledger_files(stream_df).writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.statements.read()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.skipped.append_batch(skipped_files(batch_df, "file_name"), batch_id)
            self.statements.append_batch(
                read_records(batch_df, "file_name", STATEMENT_COLUMNS), batch_id
            )
