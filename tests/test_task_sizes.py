"""Tests that per-task data volume stays bounded as input grows. All prompts, replies and clients here are synthetic."""

import json
import random

from ledgerloom.learning.unusual import score_anomalies
from ledgerloom.operators.completion import OfflineHashClient
from ledgerloom.operators.networks import cluster_spellings
from ledgerloom.operators.replies import classify_replies
from ledgerloom.operators.salvage import recover_malformed_replies
from ledgerloom.session import TEXT_BYTES_PER_TASK_SETTING
from ledgerloom.skew import MAX_GROUP_ROWS_SETTING, ROWS_PER_TASK_SETTING
from ledgerloom.sources.tables import Tables
from ledgerloom.stages.ledgers import request_ledgers
from ledgerloom.streaming.account_state import AccountBalances
from ledgerloom.streaming.combine import aggregate_within_partitions
from ledgerloom.streaming.reply_feed import LedgerUpserter
from tests.support import (
    finished_tasks,
    make_df,
    max_bytes_read,
    max_shuffle_records_read,
    collect_tuples,
    make_txn,
    with_settings,
    write_table,
)

SMALL_TASKS_CONF = {MAX_GROUP_ROWS_SETTING: "1000", ROWS_PER_TASK_SETTING: "400"}


def generate_incompressible_text(seed):
    """Return 20 kB of random hex text that compresses poorly."""
    return random.Random(seed).randbytes(10_000).hex()


def test_prompts_are_distributed_across_tasks(spark, output, tmp_path):
    requests = [
        {
            "request_id": i,
            "messages": [{"role": "user", "content": generate_incompressible_text(i)}],
        }
        for i in range(200)
    ]
    write_table(
        tmp_path,
        "model_requests",
        [request | {"user_id": f"u{request['request_id']}"} for request in requests],
    )
    requests_df = Tables(spark, str(tmp_path)).read("model_requests")
    with with_settings(spark, {TEXT_BYTES_PER_TASK_SETTING: "400000"}), finished_tasks(
        spark
    ) as tasks:
        assert (
            request_ledgers(
                requests_df, OfflineHashClient, output, max_unsaved=100
            ).count()
            == 200
        )
    assert max(task.shuffleReadMetrics().localBytesRead() for task in tasks) < 900_000


def test_large_partition_is_aggregated_in_bounded_chunks(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "repeat('u', 100) AS user_id", "1L AS txns"
    )
    counts = [
        row.txns
        for row in aggregate_within_partitions(
            df, ["user_id"], {"txns": "sum"}
        ).collect()
    ]
    assert sum(counts) == 300_000 and max(counts) <= 50_000


def test_balances_use_small_arrow_batches_without_changing_session_conf(
    spark, output, tmp_path
):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.num_rows > 1_000:
                raise ValueError(f"{batch.num_rows} rows at once")
            yield batch

    write_table(tmp_path, "ledger", [make_txn(i, "01-01", 1) for i in range(3_000)])
    stream_df = Tables(spark, str(tmp_path)).stream("ledger")
    job = AccountBalances(
        spark, output, make_df(spark, "opening_balances", [{"user_id": "u1"}])
    )
    assert collect_tuples(
        job.catch_up(stream_df.mapInArrow(check_batch_sizes, stream_df.schema)),
        "txns",
        "balance",
    ) == [(3_000, 3_000)]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) is None


def test_malformed_replies_are_partitioned_by_size(spark, tmp_path):
    truncated_replies = [
        {
            "reply_id": i,
            "content": f'[{{"amount": {i}}}, {{"note": "{generate_incompressible_text(i)}',
        }
        for i in range(600)
    ]
    write_table(tmp_path, "ledger_replies", truncated_replies)
    with with_settings(spark, {TEXT_BYTES_PER_TASK_SETTING: "1200000"}), finished_tasks(
        spark
    ) as tasks:
        recovered_df = recover_malformed_replies(
            Tables(spark, str(tmp_path)).read("ledger_replies")
        )
        recovered_rows = collect_tuples(
            recovered_df.selectExpr("reply_id", "to_json(elements)", "unfinished")
        )
    assert recovered_rows == [(i, f'[{{"amount":{i}}}]', True) for i in range(600)]
    assert max_shuffle_records_read(tasks) < 100


def test_scoring_task_count_scales_with_row_count(spark):
    rows = [
        make_txn(i, f"01-01 {i % 24:02}:00", i % 7 + 1, user_id=f"u{i % 500}")
        for i in range(4_000)
    ]
    ledger_df = make_df(spark, "ledger", rows)
    with with_settings(spark, SMALL_TASKS_CONF), finished_tasks(spark) as tasks:
        scores = collect_tuples(score_anomalies(ledger_df))
    assert scores == collect_tuples(score_anomalies(ledger_df))
    assert max_shuffle_records_read(tasks) < 1_000


def test_spellings_are_expanded_and_linked_in_small_partitions(spark):
    names = ("CORNERSHOP", "CORNERSHIP")
    rows = [
        make_txn(i, "01-01", -1, user_id=f"u{i // 2}", description_raw=names[i % 2])
        for i in range(900)
    ]
    with with_settings(spark, SMALL_TASKS_CONF), finished_tasks(spark) as tasks:
        clusters_df = cluster_spellings(make_df(spark, "ledger", rows))
    assert (
        collect_tuples(clusters_df, "canonical", "cluster_size")
        == [("CORNERSHIP", 2)] * 900
    )
    # Counting the spellings fits in one task, but linking their 1,800 prefixes and suffixes must be split across tasks.
    assert max_shuffle_records_read(tasks) <= 900


def test_no_task_reads_all_spellings_even_when_highly_compressed(spark):
    names_by_user = {
        f"u{i:03}": ("CORNERSHOP", "HARBOURCAFE" if i % 10 else "CORNERSHIP")
        for i in range(1_000)
    }
    pairs = [(user, name) for user, names in names_by_user.items() for name in names]
    rows = [
        make_txn(i, "01-01", -1, user_id=user, description_raw=name)
        for i, (user, name) in enumerate(pairs)
    ]
    large_splits_conf = {"spark.sql.files.minPartitionNum": "1"}
    with with_settings(spark, SMALL_TASKS_CONF | large_splits_conf), finished_tasks(
        spark
    ) as tasks:
        clusters = collect_tuples(cluster_spellings(make_df(spark, "ledger", rows)))
    expected = [
        (user, name, 1, *(("CORNERSHIP", 2) if user.endswith("0") else (name, 1)))
        for user, name in pairs
    ]
    assert clusters == sorted(expected)
    assert max(task.inputMetrics().recordsRead() for task in tasks) <= 800


def test_no_task_rereads_reply_batch_uncompressed(spark, output, tmp_path):
    content = json.dumps(
        [{"amount": 1, "currency": "GBP", "description_raw": "POS CORNER SHOP " * 20}]
        * 50
    )
    replies = [
        {"reply_id": i, "user_id": f"u{i % 100:02}", "content": content}
        for i in range(200)
    ]
    write_table(tmp_path, "ledger_replies", replies * 2)
    job = LedgerUpserter(spark, output)
    with finished_tasks(spark) as tasks:
        job._store(
            classify_replies(Tables(spark, str(tmp_path)).read("ledger_replies")), 0
        )
    assert collect_tuples(job.result()) == [
        (f"u{i:02}", 100 + i, 50, 50) for i in range(100)
    ]
    assert max_bytes_read(tasks) < 100 * len(content)
