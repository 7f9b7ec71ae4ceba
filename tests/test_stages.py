"""End-to-end, restart and upsert tests. All personas, replies and clients here are synthetic."""

import json
import logging
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.errors import MissingInputError
from ledgerloom.plans import builds
from ledgerloom.schemas import STATEMENT_COLUMNS
from ledgerloom.sources.csv_blocks import BLOCK_BYTES_SETTING
from ledgerloom.sources.csv_reader import read_folder
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.stages import ledgers, personas, statements
from ledgerloom.stages.dataset import RUN_STAGES, build_dataset, describe_dataset
from ledgerloom.stages.models import LiveModel, RecordedModel
from ledgerloom.stages.output import OutputLayout
from ledgerloom.stages.settings import RunSettings
from tests.support import (
    at,
    finished_tasks,
    make_df,
    to_money,
    read_csv,
    collect_tuples,
    with_settings,
)

# Small enough that a single file's records reach the writer in multiple Arrow batches.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}


def snapshot_csv_files(output):
    return {
        path.relative_to(output.folder): path.read_bytes()
        for path in Path(output.folder).rglob("*.csv")
    }


def reply(reply_id, content, **fields):
    return {
        "reply_id": reply_id,
        "completed_at": at("07-01"),
        "content": content,
    } | fields


@pytest.fixture
def prices(spark):
    return make_df(
        spark, "model_prices", [{"model": "quillon-2", "usd_per_1k": to_money(1)}]
    )


def test_separate_stages_and_reruns_write_identical_files(
    spark, awkward_dir, prices, output, tmp_path
):
    reader = Tables(spark, awkward_dir)
    staged_output = OutputLayout(str(tmp_path / "apart"))
    model = RecordedModel(reader.read("persona_replies"), reader.read("ledger_replies"))
    build_args = (RunSettings(num_users=45), model, prices)
    build_dataset(*build_args, output)
    for stage in (*RUN_STAGES, "all"):
        build_dataset(*build_args, staged_output, stage)
    assert snapshot_csv_files(output) == snapshot_csv_files(staged_output)
    entries = {path.parts[0] for path in snapshot_csv_files(output)}
    assert entries == {
        "personas.csv",
        "personas_stmt.csv",
        "transactions",
        "transactions_stmt",
    }


def test_settings_and_stage_are_validated_before_running(prices, output):
    with pytest.raises(
        ValueError,
        match="num_users must be a positive integer, not 0; months .* not '6'",
    ):
        build_dataset(RunSettings(num_users=0, months="6"), None, prices, output)
    with pytest.raises(ValueError, match="Unknown stage"):
        build_dataset(RunSettings(num_users=1), None, prices, output, "ledgers")
    assert not Path(output.folder).exists()


def test_transaction_stage_requires_personas(spark, prices, output):
    with pytest.raises(MissingInputError, match="no persona file"):
        build_dataset(RunSettings(num_users=1), None, prices, output, "transactions")
    with pytest.raises(MissingInputError, match="no personas table"):
        builds.build_ledgers(spark, output.folder)
    with pytest.raises(MissingInputError, match="no rows"):
        ledgers.build_ledgers(
            make_df(spark, "personas", []), make_df(spark, "ledger_replies", []), output
        )


def test_failed_batches_are_reported_and_write_no_persona_file(spark, output):
    replies = [
        reply(1, "sorry", batch_start=0, batch_n=1),
        reply(2, "[1, {}]", batch_start=1, batch_n=1),
    ]
    personas.write_personas(
        personas.extract_valid_personas(
            make_df(spark, "persona_replies", replies), output
        ),
        output,
    )
    assert snapshot_csv_files(output) == {}
    problems_df = VersionedTable(spark, output.report("persona_problems")).read()
    assert collect_tuples(problems_df, "batch_start", "status") == [
        (0, "bad_json"),
        (0, "failed_batch"),
        (1, "beyond_batch"),
        (1, "not_object"),
    ]


def test_ledger_files_preserve_reply_order(spark, output):
    replies = [
        reply(1, '[{"amount": 3}, {"amount": 1}, {"amount": 2}]', user_id="u1"),
        reply(2, "[", user_id="u2"),
    ]
    personas_df = make_df(
        spark, "personas", [{"user_id": "u1"}, {"user_id": "u1"}, {"user_id": "u2"}]
    )
    ledgers.build_ledgers(
        personas_df, make_df(spark, "ledger_replies", replies), output
    )
    assert [record[1] for record in read_csv(f"{output.ledgers}/u1.csv")] == [
        "amount",
        "3.00",
        "1.00",
        "2.00",
    ]
    assert len(snapshot_csv_files(output)) == 1
    failures_df = VersionedTable(spark, output.report("failed_replies")).read()
    assert collect_tuples(failures_df, "user_id", "status") == [("u2", "bad_json")]


def test_newer_reply_without_transactions_empties_ledger_file(spark, output):
    personas_df = make_df(spark, "personas", [{"user_id": "u1"}])
    for content, expected_count in (("[{}]", 1), ("[7]", 0)):
        ledger_df = ledgers.build_ledgers(
            personas_df,
            make_df(spark, "ledger_replies", [reply(1, content, user_id="u1")]),
            output,
        )
        assert (
            ledger_df.count()
            == len(read_csv(f"{output.ledgers}/u1.csv")) - 1
            == expected_count
        )


def test_build_does_not_materialize_or_shuffle_individual_transactions(
    spark, prices, output
):
    users = ["user_00000", "user_00001"]
    txns_per_user = 500
    persona_replies_df = make_df(
        spark, "persona_replies", [reply(1, "[{}, {}]", batch_start=0, batch_n=2)]
    )
    content = json.dumps([{"amount": amount} for amount in range(txns_per_user)])
    ledger_replies_df = make_df(
        spark,
        "ledger_replies",
        [reply(index, content, user_id=user) for index, user in enumerate(users)],
    )
    with finished_tasks(spark) as tasks:
        build_dataset(
            RunSettings(num_users=2),
            RecordedModel(persona_replies_df, ledger_replies_df),
            prices,
            output,
        )
    assert sum(task.inputMetrics().recordsRead() for task in tasks) < txns_per_user
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < txns_per_user
    )
    for path in (
        f"{folder}/{user}.csv"
        for folder in (output.ledgers, output.statements)
        for user in users
    ):
        assert [record[1] for record in read_csv(path)[1:]] == [
            f"{amount}.00" for amount in range(txns_per_user)
        ]


def test_direct_ledger_write_matches_default_for_edge_case_replies(
    spark, output, tmp_path
):
    mixed_content = json.dumps(
        [
            {"amount": 3},
            7,
            {"description_raw": 'a,"b"\nc'},
            None,
            {},
            {"currency": ""},
            {"amount": 1},
        ]
    )
    user_contents = [
        ("u1", mixed_content),
        ("u2", "[{}]"),
        ("u2", "[]"),
        ("u3", None),
        (None, "[{}]"),
        ("a/b", "[7]"),
        ("x", "[{}]"),
    ]
    replies = [
        reply(index, content, user_id=user)
        for index, (user, content) in enumerate(user_contents)
    ]
    persona_rows = [
        {"user_id": user} for user in ("u1", "u1", "u2", "u3", "u4", "a/b", None)
    ]
    input_dfs = make_df(spark, "personas", persona_rows), make_df(
        spark, "ledger_replies", replies * 2
    )
    expected_df = ledgers.build_ledgers(
        *input_dfs, expected_output := OutputLayout(str(tmp_path / "other"))
    )
    with with_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert collect_tuples(
            ledgers.build_ledgers(*input_dfs, output, direct=True)
        ) == collect_tuples(expected_df)
    assert snapshot_csv_files(output) == snapshot_csv_files(expected_output)
    record_counts = {
        path.name: len(read_csv(path)) - 1 for path in Path(output.ledgers).iterdir()
    }
    assert record_counts == {"u1.csv": 5, "u2.csv": 0, "a%2Fb.csv": 0}


def test_direct_statement_write_matches_default_for_edge_case_and_large_files(
    spark, output, tmp_path, either_route
):
    header = ",".join(STATEMENT_COLUMNS) + "\n"
    contents = {
        "small.csv": header + ',3,,,"a\nb",u1\n\n,,,,,\n,1\n,1\n,2,,,"",u1',
        "large.csv": header
        + "".join(f",{amount},,GBP,SHOP,u2\n" for amount in range(60)),
        "bare.csv": header,
        "empty.csv": "",
        "broken.csv": header + '"never closed',
    }
    (input_dir := tmp_path / "inbox").mkdir()
    for name, content in contents.items():
        (input_dir / name).write_text(content)
    with with_settings(spark, SMALL_ARROW_BATCH_CONF | {BLOCK_BYTES_SETTING: "200"}):
        files = read_folder(spark, str(input_dir))
        expected_df = statements.extract_statements(
            files, expected_output := OutputLayout(str(tmp_path / "other"))
        )
        assert collect_tuples(
            statements.extract_statements(files, output, direct=True)
        ) == collect_tuples(expected_df)
    assert snapshot_csv_files(output) == snapshot_csv_files(expected_output)
    record_counts = {
        path.name: len(read_csv(path)) - 1 for path in Path(output.statements).iterdir()
    }
    assert record_counts == {"small.csv": 5, "large.csv": 60, "bare.csv": 0}


def test_describe_dataset_lists_every_persona_and_ignores_records_without_user_id(
    spark, output
):
    Path(output.folder).mkdir()
    Path(output.folder, "personas.csv").write_text(
        'user_id,full_name\nu1,Ada\nu1,Bo\n,Cy\n"",Di\nu2,\n'
    )
    ledger = [
        ",2.50,,GBP,,u1",
        ",2.50,,GBP,,u1",
        ",9,,EUR,,u1",
        ",4,,GBP,,",
        ',4,,GBP,,""',
        ",4,,GBP,,u3",
    ]
    for folder, records in ((output.ledgers, ledger), (output.statements, ledger[1:])):
        Path(folder).mkdir()
        Path(folder, "u1.csv").write_text(
            "\n".join([",".join(STATEMENT_COLUMNS), *records])
        )
    summary_df = describe_dataset(spark, output)
    assert [dtype for _, dtype in summary_df.dtypes] == [
        "string",
        "string",
        "bigint",
        "bigint",
        "decimal(28,2)",
    ]
    assert collect_tuples(summary_df) == [
        (None, "Cy", 0, 0, 0),
        ("", "Di", 0, 0, 0),
        ("u1", "Ada", 3, 2, 5),
        ("u1", "Bo", 3, 2, 5),
        ("u2", None, 0, 0, 0),
    ]


def test_live_run_retries_invalid_replies_and_rerun_makes_no_calls(
    spark, prices, output, tmp_path, caplog
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_client(messages, **settings):
        prompt = messages[0]["content"]
        (calls_dir / uuid.uuid4().hex).touch()
        if count_match := re.match(r"Invent (\d+) distinct", prompt):
            return json.dumps([{"full_name": "Ada Quill"}] * int(count_match[1]))
        if "user_00003" in prompt and not (tmp_path / "stumbled").exists():
            (tmp_path / "stumbled").touch()
            return "I would rather not."
        return '```json\n[{"amount": 2.5, "currency": "GBP"}]\n```'

    model = LiveModel(lambda: fake_client, output.table("replies"))
    for _ in range(2):
        with caplog.at_level(logging.INFO, "ledgerloom"):
            build_dataset(RunSettings(num_users=5, batch_size=2), model, prices, output)
        assert collect_tuples(describe_dataset(spark, output)) == [
            (f"user_0000{i}", "Ada Quill", 1, 1, 2.5) for i in range(5)
        ]
        assert len(list(calls_dir.iterdir())) == 3 + 5 + 1
    assert "personas: about 10240 tokens in 3 calls to quillon-2, $10.24" in caplog.text


def test_second_resume_makes_no_calls_and_modifies_no_files(spark, awkward_dir, output):
    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(output.ledgers).iterdir()
        }

    first_run = collect_tuples(
        builds.resume_ledger_build(spark, awkward_dir, output.folder)
    )
    mtimes_before = get_mtimes()
    second_run = collect_tuples(
        builds.resume_ledger_build(spark, awkward_dir, output.folder)
    )
    assert get_mtimes() == mtimes_before
    row_counts = {path.stem: len(read_csv(path)) - 1 for path in mtimes_before}
    assert row_counts == {
        user: row_count
        for user, _, chosen_reply, row_count, _ in first_run
        if chosen_reply is not None
    }
    expected = [
        (user, state.replace("recovered", "kept"), chosen_reply, row_count, 0)
        for user, state, chosen_reply, row_count, _ in first_run
    ]
    assert second_run == expected


def test_replace_user_ledgers_is_idempotent(spark, awkward_dir, output):
    table = VersionedTable(spark, output.table("ledger"))
    snapshots = []
    for _ in range(2):
        summary_df = builds.replace_user_ledgers(spark, awkward_dir, output.folder)
        snapshots.append(collect_tuples(table.current("user_id")))
    assert snapshots[0] == snapshots[1]
    assert len({row[0] for row in snapshots[0]}) == len(snapshots[0])
    unchanged_users = {
        user
        for user, action in collect_tuples(summary_df, "user_id", "action")
        if action == "kept"
    }
    original_rows = collect_tuples(Tables(spark, awkward_dir).read("ledger"))
    assert unchanged_users and [
        row for row in snapshots[0] if row[1] in unchanged_users
    ] == [row for row in original_rows if row[1] in unchanged_users]


def test_versioned_table_ignores_failed_and_replayed_writes(spark, tmp_path):
    def make_batch(value, *keys):
        keys_df = spark.range(1).select(F.explode(F.lit(list(keys))).alias("key"))
        return keys_df.withColumn("value", F.lit(value).cast("string"))

    table = VersionedTable(spark, str(tmp_path / "table"), "key int, value string")
    assert not table.exists() and table.current("key").count() == 0
    table.append_batch(make_batch("old", 1, 1, 2), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append_batch(make_batch(F.raise_error("disk full"), 2), 1)
    for _ in range(2):
        table.append_batch(make_batch("new", 1, 3), 1)
    upserted = [(1, "new"), (2, "old"), (3, "new")]
    assert collect_tuples(table.current("key")) == upserted

    table.compact(table.current("key"))
    table.append_batch(make_batch("new", 1, 3), 1)
    assert collect_tuples(table.read()) == upserted
    table.save(make_batch("only", 9))
    assert collect_tuples(table.read()) == [(9, "only")]
