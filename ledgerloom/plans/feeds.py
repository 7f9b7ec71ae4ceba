"""Streaming jobs that process all available input and then stop. Rerun with the same `out_dir` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.replies import union_stage_replies
from ledgerloom.sources.csv_reader import stream_folder
from ledgerloom.sources.tables import Tables
from ledgerloom.stages.output import OutputLayout
from ledgerloom.streaming.account_state import AccountBalances, SpendingBursts
from ledgerloom.streaming.file_feed import StatementPublisher
from ledgerloom.streaming.ledger_feed import (
    BOOKING_KEY_COLUMNS,
    RapidOutflowAlerts,
    BookingDeduplicator,
    WeeklyCashflow,
)
from ledgerloom.streaming.reply_feed import CallHealthMonitor, LedgerUpserter


def stream_ledger_replies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each user's ledger from their latest usable reply.

    Ledgers become available while a long run is still in progress, and unusable replies are quarantined.
    """
    reply_stream = Tables(spark, tables_dir).spread("ledger_replies", as_stream=True)
    return LedgerUpserter(spark, OutputLayout.at(spark, out_dir)).catch_up(reply_stream)


def stream_call_health(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track failed calls and token usage over a one-hour window that slides every 15 minutes.

    This allows a failing run to be stopped before it exhausts its budget.
    """
    tables = Tables(spark, tables_dir)
    reply_stream = union_stage_replies(
        *(
            tables.spread(name, as_stream=True)
            for name in ("persona_replies", "ledger_replies")
        )
    )
    return CallHealthMonitor(spark, OutputLayout.at(spark, out_dir)).catch_up(
        reply_stream
    )


def stream_statement_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Publish the statement rows of each incoming ledger file exactly once.

    Unreadable files are recorded in a separate table.
    """
    tables = Tables(spark, tables_dir)
    file_stream = (
        stream_folder(spark, files_dir)
        if files_dir
        else tables.spread("ledger_files", as_stream=True)
    )
    return StatementPublisher(spark, OutputLayout.at(spark, out_dir)).catch_up(
        file_stream
    )


def stream_drop_repeats(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger stream by booking key.

    Bank feeds redeliver rows with new IDs, which would otherwise be double-counted downstream.
    """
    bookings = BookingDeduplicator(spark, OutputLayout.at(spark, out_dir)).catch_up(
        Tables(spark, tables_dir).stream("ledger")
    )
    return bookings.select(*BOOKING_KEY_COLUMNS, "txn_id")


def stream_weekly_cashflow(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each user's weekly inflows and outflows, counting late-arriving rows separately.

    A week's totals are finalised ten days after it starts, and are then safe to report.
    """
    ledger_stream = Tables(spark, tables_dir).stream("ledger")
    return WeeklyCashflow(spark, OutputLayout.at(spark, out_dir)).catch_up(
        ledger_stream
    )


def stream_rapid_outflow_alerts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when half of a suspicious credit has left the account within five days.

    A later alert would leave little of the money to freeze.
    """
    ledger_stream = Tables(spark, tables_dir).stream("ledger")
    return RapidOutflowAlerts(spark, OutputLayout.at(spark, out_dir)).catch_up(
        ledger_stream
    )


def stream_spending_bursts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of card and cash payments, such as gambling sessions.

    A burst is three or more payments with a gap of at most 30 minutes between consecutive payments.
    """
    ledger_stream = Tables(spark, tables_dir).stream("ledger")
    return SpendingBursts(spark, OutputLayout.at(spark, out_dir)).catch_up(
        ledger_stream
    )


def stream_account_balances(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each account's current and minimum balance, handling out-of-order rows.

    A late row changes all subsequent daily closing balances, and so may also change the minimum.
    """
    tables = Tables(spark, tables_dir)
    job = AccountBalances(
        spark, OutputLayout.at(spark, out_dir), tables.read("opening_balances")
    )
    return job.catch_up(tables.stream("ledger"))
