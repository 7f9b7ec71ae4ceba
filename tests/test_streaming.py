"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plans import feeds
from ledgerloom.schemas import STATEMENT_COLUMNS
from ledgerloom.sources.csv_reader import stream_folder
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.account_state import SpendingBursts
from ledgerloom.streaming.file_feed import StatementPublisher
from ledgerloom.streaming.ledger_feed import BOOKING_KEY_COLUMNS, BookingDeduplicator
from ledgerloom.streaming.reply_feed import LedgerUpserter
from tests.support import (
    assert_matches_sql,
    at,
    read_table,
    collect_tuples,
    make_txn,
    write_table,
)

SOURCE_TABLES = ("ledger", "ledger_replies", "persona_replies", "ledger_files")


def deliver_in_batches(source_dir, target_dir, num_batches=3):
    """Write the source rows to `target_dir` in random order, yielding the batch index after each batch."""
    write_table(
        target_dir, "opening_balances", read_table(source_dir, "opening_balances")
    )
    tables = {name: read_table(source_dir, name) for name in SOURCE_TABLES}
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    for batch_index in range(num_batches):
        for name, rows in tables.items():
            write_table(
                target_dir, name, rows[batch_index::num_batches], part=str(batch_index)
            )
        yield batch_index


@pytest.mark.parametrize(
    "job",
    [
        feeds.stream_account_balances,
        feeds.stream_call_health,
        feeds.stream_ledger_replies,
        feeds.stream_rapid_outflow_alerts,
        feeds.stream_spending_bursts,
        feeds.stream_statement_files,
        feeds.stream_weekly_cashflow,
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward_dir, output, tmp_path, monkeypatch, job
):
    input_dir = str(tmp_path / "feed")
    original_append_batch = VersionedTable.append_batch

    def write_and_crash(table, df, batch_id):
        original_append_batch(table, df, batch_id)
        raise OSError("power cut")

    for batch_index in deliver_in_batches(awkward_dir, input_dir):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(VersionedTable, "append_batch", write_and_crash)
                job(spark, input_dir, output.folder)
        else:
            job(spark, input_dir, output.folder)
    assert_matches_sql(job(spark, input_dir, output.folder), job.__name__, input_dir)


def test_bookings_are_deduplicated_across_restarts(spark, tables_dir, output, tmp_path):
    input_dir = str(tmp_path / "feed")
    for _ in deliver_in_batches(tables_dir, input_dir):
        emitted_rows = collect_tuples(
            feeds.stream_drop_repeats(spark, input_dir, output.folder)
        )
    ledger = read_table(tables_dir, "ledger")
    valid_rows = [
        row for row in ledger if row["timestamp"] and row["amount"] is not None
    ]
    booking_keys = {
        row["txn_id"]: tuple(row[name] for name in BOOKING_KEY_COLUMNS)
        for row in valid_rows
    }
    assert all(booking_keys[row[-1]] == row[:-1] for row in emitted_rows)
    assert (
        len(emitted_rows)
        == len({row[:-1] for row in emitted_rows})
        == len(set(booking_keys.values()))
        < len(booking_keys)
    )
    assert BookingDeduplicator(spark, output).quarantine().count() == len(ledger) - len(
        booking_keys
    )


def test_late_row_merges_two_bursts(spark, output, tmp_path):
    def process_batch(*times):
        rows = [make_txn(0, f"01-01 {time}", -1, source_type="pos") for time in times]
        write_table(tmp_path, "ledger", rows, part=times[0][:2])
        bursts_df = SpendingBursts(spark, output).catch_up(
            Tables(spark, str(tmp_path)).stream("ledger")
        )
        return collect_tuples(bursts_df, "started_at", "txns")

    initial_bursts = process_batch("10:00", "10:10", "10:40", "11:40", "11:41", "11:42")
    assert initial_bursts == [(at("01-01 10:00"), 3), (at("01-01 11:40"), 3)]
    assert process_batch("11:10") == [(at("01-01 10:00"), 7)]


def test_alert_batch_prunes_partitions_and_cleans_up_checkpoints(
    spark, output, tmp_path
):
    def process_batch(txn_id, day):
        credit = make_txn(txn_id, f"{day} 10:00", 100, risk_flag="fraud_like")
        write_table(
            tmp_path,
            "ledger",
            [credit, make_txn(-txn_id, f"{day} 11:00", -60, source_type="atm")],
            part=day,
        )
        return feeds.stream_rapid_outflow_alerts(spark, str(tmp_path), output.folder)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    process_batch(1, "01-10")
    # Corrupt the existing partitions so that any batch that reads them fails.
    for path in Path(output.table("movements")).glob("era=*/*.parquet"):
        path.write_text("not Parquet")
    assert collect_tuples(process_batch(2, "06-10"), "txn_id", "outflow") == [
        (1, 60),
        (2, 60),
    ]
    write_table(tmp_path, "ledger", [make_txn(3, None, 1)], part="irrelevant")
    assert (
        feeds.stream_rapid_outflow_alerts(spark, str(tmp_path), output.folder).count()
        == 2
    )
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_upsert_keeps_latest_valid_reply_even_if_empty(spark, output, tmp_path):
    job = LedgerUpserter(spark, output)

    def process_reply(reply_id, completed_at, content):
        row = {
            "reply_id": reply_id,
            "user_id": "u1",
            "completed_at": at(completed_at),
            "content": content,
        }
        write_table(tmp_path, "ledger_replies", [row, row], part=str(reply_id))
        job.catch_up(Tables(spark, str(tmp_path)).stream("ledger_replies"))
        return collect_tuples(job.transactions(), "amount")

    # These model replies are synthetic.
    assert process_reply(1, "07-02", '[{"amount": 2}]') == [(2,)]
    assert process_reply(2, "07-01", '[{"amount": 1}]') == [(2,)]
    assert process_reply(3, "07-03", "no") == [(2,)]
    assert process_reply(4, "07-04", "[]") == []
    assert collect_tuples(job.quarantine(), "reply_id", "status") == [(3, "bad_json")]


def test_file_stream_publishes_each_file_once_regardless_of_age(
    spark, output, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = StatementPublisher(spark, output)
    input_dir.mkdir()
    content = ",".join(STATEMENT_COLUMNS) + "\n,1\n"
    (input_dir / "new.csv").write_text(content)
    job.catch_up(stream_folder(spark, str(input_dir)))
    (input_dir / "old.csv").write_text(content)
    (input_dir / "narrow.csv").write_text("amount\n1\n")
    os.utime(input_dir / "old.csv", (86_400, 86_400))
    published_df = job.catch_up(stream_folder(spark, str(input_dir)))
    assert collect_tuples(published_df, "file_name", "amount") == [
        ("new.csv", "1"),
        ("old.csv", "1"),
    ]
    assert collect_tuples(job.skipped.read(), "file_name", "status") == [
        ("narrow.csv", "missing_columns")
    ]
