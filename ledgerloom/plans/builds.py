"""Jobs that build a dataset from stored model replies."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import first_matching_label
from ledgerloom.functions.money import total
from ledgerloom.schemas import TABLE_SCHEMAS, to_schema_ddl
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.stages import dataset, ledgers, personas
from ledgerloom.stages.models import RecordedModel, replay_until_usable
from ledgerloom.stages.output import OutputLayout
from ledgerloom.stages.settings import RunSettings

DEFAULT_STOP_TIME = datetime(2025, 7, 23, 12, tzinfo=UTC)


def build_personas(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign user IDs to the personas in the batch replies and write the persona CSV.

    IDs are derived from each persona's position in its batch, so a failed batch leaves a gap without shifting other IDs.
    """
    output = OutputLayout.at(spark, out_dir)
    valid_personas = personas.extract_valid_personas(
        Tables(spark, tables_dir).spread("persona_replies"), output
    )
    personas.write_personas(valid_personas, output)
    return valid_personas.select(
        "batch_start",
        "user_id",
        "reply_id",
        "full_name",
        "age",
        "gender",
        "location",
        "ethnicity",
        "average_income",
    )


def build_ledgers(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each persona's reply into typed transactions and write one ledger CSV per user.

    Values that cannot be cast become null and failed replies are reported, so a bad reply does not fail the run.
    """
    tables = Tables(spark, tables_dir)
    return ledgers.build_ledgers(
        tables.read("personas"),
        tables.spread("ledger_replies"),
        OutputLayout.at(spark, out_dir),
    )


def build_dataset(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, stage: str = "all"
) -> DataFrame:
    """Write personas, ledgers and statements, or a single `stage`, and return a per-user summary of the files.

    The run is replayed from the reply log, so the dataset is rebuilt without the cost of new model calls.
    """
    tables = Tables(spark, tables_dir)
    output = OutputLayout.at(spark, out_dir)
    settings_aggs = F.max(F.col("batch_start") + F.col("batch_n")).alias(
        "num_users"
    ), F.max("batch_n").alias("batch_size")
    settings = RunSettings(
        **tables.read("persona_replies").agg(*settings_aggs).first().asDict()
    )
    model = RecordedModel(
        tables.spread("persona_replies"), tables.spread("ledger_replies")
    )
    dataset.build_dataset(settings, model, tables.read("model_prices"), output, stage)
    return dataset.describe_dataset(spark, output)


def resume_ledger_build(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    stopped_at: datetime = DEFAULT_STOP_TIME,
) -> DataFrame:
    """Simulate resuming the transaction stage after a stop at `stopped_at`, replaying later replies as model responses.

    The result shows which users were already complete, which the restart recovers, and how many calls it needs.
    """
    tables = Tables(spark, tables_dir)
    output = OutputLayout.at(spark, out_dir)
    reply_log = tables.spread("ledger_replies")
    is_before_stop = F.col("completed_at") < F.lit(stopped_at)
    reply_table = VersionedTable(
        spark,
        output.table("ledger_replies"),
        to_schema_ddl(TABLE_SCHEMAS["ledger_replies"]),
    )
    if not reply_table.exists():
        reply_table.save(reply_log.filter(is_before_stop))
    fetch_replies = partial(replay_until_usable, reply_log.filter(~is_before_stop))
    return ledgers.resume_ledgers(
        tables.read("personas"), reply_table, fetch_replies, output
    )


def replace_user_ledgers(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert regenerated ledgers into a stored copy of the ledger and return the action taken for each user.

    A partial ledger would be inconsistent, so a user's rows are either all replaced or all kept.
    """
    tables = Tables(spark, tables_dir)
    ledger_table = VersionedTable(
        spark,
        OutputLayout.at(spark, out_dir).table("ledger"),
        to_schema_ddl(TABLE_SCHEMAS["ledger"]),
    )
    previous_ledger = (
        ledger_table.current("user_id")
        if ledger_table.exists()
        else ledger_table.save(tables.read("ledger"))
    )
    replacements = ledgers.upsert_ledgers(ledger_table, tables.spread("ledger_replies"))

    summary = (
        ledger_table.current("user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rows_after"),
            total("amount", terms.is_home_currency()).alias("net_after"),
        )
    )
    for df, count_column in (
        (previous_ledger, "rows_before"),
        (replacements, "rows_added"),
    ):
        summary = summary.join(
            df.groupBy("user_id").agg(F.count("*").alias(count_column)),
            "user_id",
            "left",
        ).fillna(0, count_column)
    action = first_matching_label(
        {"kept": F.col("rows_added") == 0, "inserted": F.col("rows_before") == 0},
        "replaced",
    )
    return summary.select(
        "user_id", action.alias("action"), "rows_before", "rows_after", "net_after"
    )
