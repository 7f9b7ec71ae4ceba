"""Persona stage: extract personas from model replies, and read and write persona files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.errors import MissingInputError
from ledgerloom.functions.columns import union_by_name
from ledgerloom.operators import replies
from ledgerloom.schemas import ACCOUNT_HOLDER_COLUMNS, PERSONA_FIELDS
from ledgerloom.session import cached, materialize
from ledgerloom.skew import SortOrder
from ledgerloom.sources import csv_reader
from ledgerloom.sources.csv_writer import write_csv_files
from ledgerloom.sources.persona_csv import PERSONA_COLUMNS, decode_personas
from ledgerloom.sources.versioned import report
from ledgerloom.stages.output import PERSONA_FILE, OutputLayout


def extract_valid_personas(batch_replies: DataFrame, output: OutputLayout) -> DataFrame:
    """Return the numbered personas from each batch's latest usable reply.

    Unusable replies, batches with no usable reply, and rejected elements are reported.
    """
    with cached(replies.classify_replies(batch_replies).drop("text")) as classified:
        latest_replies = replies.get_latest_usable_replies(classified, "batch_start")
        # Materialize first to warm the cache. The report's three branches run concurrently and would each populate it.
        valid_personas = materialize(replies.parse_personas(latest_replies), "personas")
        batch_status = classified.groupBy("batch_start").agg(
            F.bool_or(replies.is_usable()).alias("answered")
        )
        problems = [
            replies.get_failed_replies(classified, "batch_start"),
            batch_status.filter(~F.col("answered")).select(
                "batch_start", F.lit("failed_batch").alias("status")
            ),
            replies.explode_persona_batches(latest_replies)
            .filter(F.col("rejection").isNotNull())
            .select(
                "batch_start",
                "reply_id",
                "position",
                F.col("rejection").alias("status"),
            ),
        ]
        report(
            union_by_name(problems),
            output.report("persona_problems"),
            "problems in persona replies",
        )
        return valid_personas


def deduplicate_personas(personas: DataFrame) -> DataFrame:
    """Deduplicate personas by `user_id`, keeping the one with the highest `batch_start` when batches overlap."""
    user_window = Window.partitionBy("user_id").orderBy(F.desc("batch_start"))
    return (
        personas.withColumn("_rank", F.row_number().over(user_window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def write_personas(
    personas: DataFrame,
    output: OutputLayout,
    order_by: SortOrder = ("batch_start", "user_index"),
) -> None:
    """Overwrite the persona CSV, serializing nested fields as JSON. Empty input leaves an existing file unchanged."""
    write_csv_files(
        personas, F.lit(PERSONA_FILE), order_by, {output.folder: PERSONA_COLUMNS}
    )


def load_persona_files(
    files: DataFrame,
    file_col: str,
    output: OutputLayout,
    *,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Decode persona files and report skipped or empty ones. Raise `MissingInputError` if there are no records."""
    inspected = csv_reader.inspect_files(files)
    with cached(csv_reader.build_file_report(inspected, file_col)) as file_report:
        has_records = (F.col("records") > 0).eqNullSafe(True)
        report(
            file_report.filter(~has_records),
            output.report("unread_persona_files"),
            "persona files gave no records",
        )
        if file_report.filter(has_records).isEmpty():
            reason = (
                "there is no persona file"
                if file_report.isEmpty()
                else "no persona file has a readable record"
            )
            raise MissingInputError(
                f"No personas: {reason}. Run the persona stage first."
            )
    return decode_personas(inspected, file_col, keep_empty_text=keep_empty_text)


def read_personas(spark: SparkSession, output: OutputLayout) -> DataFrame:
    """Read the persona CSV with the `personas` table schema. Raise `MissingInputError` if it is missing or empty."""
    files = csv_reader.read_file(spark, output.folder, PERSONA_FILE)
    personas = load_persona_files(files, "file_name", output, keep_empty_text=True)
    return personas.select(
        F.col("record_no").alias("persona_no"), "user_id", *PERSONA_FIELDS
    )


def read_account_holders(spark: SparkSession, output: OutputLayout) -> DataFrame:
    """Read the account holder columns from the persona CSV as raw strings, along with `persona_no`."""
    inspected = csv_reader.inspect_files(
        csv_reader.read_file(spark, output.folder, PERSONA_FILE)
    )
    records = csv_reader.read_records(
        inspected, "file_name", ACCOUNT_HOLDER_COLUMNS, keep_empty_text=True
    )
    return records.select(
        F.col("record_no").alias("persona_no"), *ACCOUNT_HOLDER_COLUMNS
    )
