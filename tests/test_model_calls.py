"""Tests for planning and executing model calls, using synthetic prompts and replies and fake clients."""

import json
import time
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerloom.errors import RunAbortedError
from ledgerloom.operators import costs, requests
from ledgerloom.operators.completion import Completion
from ledgerloom.plans import model_calls, quality
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.stages.ledgers import request_ledgers
from ledgerloom.stages.models import complete_requests
from tests.support import at, make_df, read_table, collect_dicts, collect_tuples


def make_chat_request(request_id, prompt, requested_at="07-01", **settings):
    messages = [{"role": "user", "content": prompt}]
    return {
        "request_id": request_id,
        "messages": messages,
        "requested_at": at(requested_at),
    } | settings


def test_last_persona_batch_contains_remainder(spark):
    runs_df = make_df(
        spark, "run_settings", [{"run_id": 1, "num_users": 25, "batch_size": 10}]
    )
    requests_df = requests.build_persona_requests(
        requests.plan_persona_batches(runs_df), 'Give {n} like {"a": 1}, part {batch}'
    )
    assert collect_tuples(
        requests_df, "batch_start", "batch_n", "messages.content"
    ) == [
        (0, 10, ['Give 10 like {"a": 1}, part 0']),
        (10, 10, ['Give 10 like {"a": 1}, part 1']),
        (20, 5, ['Give 5 like {"a": 1}, part 2']),
    ]


def test_rejected_runs_report_each_invalid_setting(spark):
    runs = [
        {"run_id": 1, "num_users": 0},
        {"run_id": 2, "num_users": 1, "batch_size": 1},
    ]
    rejected_df = requests.rejected_runs(make_df(spark, "run_settings", runs))
    assert collect_tuples(rejected_df) == [(1, "batch_size", None), (1, "num_users", 0)]


def test_ledger_prompts_serialize_persona_losslessly(spark, tables_dir):
    def to_json_value(value):
        return str(value) if isinstance(value, date) else float(value)

    prompts = dict(
        collect_tuples(
            model_calls.render_ledger_requests(spark, tables_dir),
            "persona_no",
            "prompt",
        )
    )
    personas = read_table(tables_dir, "personas")
    assert len(prompts) == len(personas)
    for persona in personas:
        heading, body = prompts[persona.pop("persona_no")].split("\n", 1)
        assert heading == "Invent 6 months of bank activity for:" and body.startswith(
            "{\n "
        )
        assert list(json.loads(body).items()) == list(
            json.loads(json.dumps(persona, default=to_json_value)).items()
        )


def test_cost_estimates_prorate_tokens_and_round_up_call_counts(spark):
    runs = [
        {"run_id": num_users, "num_users": num_users, "months": 6, "batch_size": 10}
        for num_users in (1, 25)
    ]
    prices_df = make_df(
        spark, "model_prices", [{"model": "gpt-4", "usd_per_1k": Decimal("0.5")}]
    )
    estimates_df = costs.estimate_costs(make_df(spark, "run_settings", runs), prices_df)
    assert collect_tuples(
        estimates_df, "run_id", "stage", "tokens", "actual_calls", "cost_usd"
    ) == [
        (1, "personas", 409, 1, 0.2045),
        (1, "transactions", 24_576, 1, 12.288),
        (25, "personas", 10_240, 3, 5.12),
        (25, "transactions", 614_400, 25, 307.2),
    ]
    with pytest.raises(ValueError, match="Unknown stage 'statements'"):
        costs.estimate_costs(estimates_df, prices_df, ["statements"])


def test_cached_reply_expires_after_one_hour_and_never_matches_own_request(
    spark, either_route
):
    request_times = {
        1: "09:00",
        2: "10:30",
        3: "11:00",
        4: "11:10",
        5: "11:10:01",
        6: "09:59:59",
    }
    requests_df = make_df(
        spark,
        "model_requests",
        [
            make_chat_request(i, "same", f"07-01 {ts}")
            for i, ts in request_times.items()
        ],
    )
    reply_rows = [
        {"reply_id": 10, "request_id": 1, "completed_at": at("07-01 10:00")},
        {"reply_id": 20, "request_id": 2, "completed_at": at("07-01 10:05")},
        {"reply_id": 21, "request_id": 2, "completed_at": at("07-01 10:10")},
        {
            "reply_id": 30,
            "request_id": 3,
            "completed_at": at("07-01 11:05"),
            "error": "timed out",
        },
    ]
    matched_df = requests.match_cached_replies(
        requests_df, make_df(spark, "ledger_replies", reply_rows)
    )
    assert dict(collect_tuples(matched_df, "request_id", "reply_id")) == {
        1: None,
        2: 10,
        3: 21,
        4: 21,
        5: None,
        6: None,
    }


def test_complete_requests_limits_concurrency_isolates_errors_and_retries_only_failures(
    spark, tmp_path
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def client(messages, *, model, temperature, max_tokens):
        start_time = time.time()
        time.sleep(0.05)
        (calls_dir / uuid.uuid4().hex).write_text(json.dumps([start_time, time.time()]))
        if messages[0]["content"] == "7":
            raise TimeoutError
        return Completion(f"{model} {temperature} {max_tokens}", completion_tokens=3)

    requests_df = make_df(
        spark,
        "model_requests",
        [
            make_chat_request(i, str(i), max_tokens=9 if i == 0 else None)
            for i in range(30)
        ],
    )
    store = VersionedTable(spark, str(tmp_path / "replies"))
    replies_df = complete_requests(requests_df, lambda: client, store, max_in_flight=3)

    outcomes = collect_tuples(
        replies_df, "request_id", "content", "error", "completion_tokens"
    )
    assert outcomes[:2] == [
        (0, "quillon-2 0.2 9", None, 3),
        (1, "quillon-2 0.2 4096", None, 3),
    ]
    assert outcomes[7] == (7, None, "TimeoutError", None)
    intervals = [json.loads(path.read_text()) for path in calls_dir.iterdir()]
    assert len(intervals) == len(collect_dicts(replies_df)) == 30
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 3
    )

    assert complete_requests(requests_df, lambda: client, store).count() == 30
    assert len(list(calls_dir.iterdir())) == 31


def test_resuming_aborted_run_repeats_at_most_one_batch(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def make_client_factory(abort_after):
        def client(messages, **settings):
            if int(messages[0]["content"]) > abort_after:
                raise RunAbortedError("out of credit")
            (calls_dir / uuid.uuid4().hex).touch()
            return messages[0]["content"]

        return lambda: client

    requests_df = make_df(
        spark, "model_requests", [make_chat_request(i, str(i)) for i in range(400)]
    )
    store = VersionedTable(spark, str(tmp_path / "replies"))
    with pytest.raises(Exception, match="out of credit"):
        complete_requests(requests_df, make_client_factory(380), store, max_unsaved=50)
    assert store.read().count() == 350
    calls_before_resume = len(list(calls_dir.iterdir()))
    replies_df = complete_requests(
        requests_df, make_client_factory(400), store, max_unsaved=50
    )
    assert collect_tuples(replies_df, "request_id", "content") == [
        (i, str(i)) for i in range(400)
    ]
    assert 50 <= len(list(calls_dir.iterdir())) - calls_before_resume < 100


def test_small_batches_run_in_one_job_and_leave_no_small_files(spark, tmp_path):
    requests_df = make_df(
        spark, "model_requests", [make_chat_request(i, str(i)) for i in range(120)]
    )
    store = VersionedTable(spark, str(tmp_path))
    replies_df = complete_requests(
        requests_df,
        lambda: lambda messages, **_: messages[0]["content"],
        store,
        max_unsaved=6,
    )
    assert collect_tuples(replies_df, "request_id", "content") == [
        (i, str(i)) for i in range(120)
    ]
    assert (
        len(list(tmp_path.iterdir())) == 1
        and len(list(tmp_path.glob("*/*.parquet"))) <= 4
    )


def test_checkpointed_replies_survive_job_crash_and_are_not_requested_again(
    spark, tmp_path
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def client(messages, **settings):
        prompt = messages[0]["content"]
        if prompt == "33" and not (tmp_path / "mended").exists():
            raise SystemExit("power cut")
        (calls_dir / f"{prompt}.{uuid.uuid4().hex}").touch()
        return prompt

    requests_df = make_df(
        spark, "model_requests", [make_chat_request(i, str(i)) for i in range(40)]
    )
    store = VersionedTable(spark, str(tmp_path / "re plies"))
    with pytest.raises(Exception, match="power cut"):
        complete_requests(
            requests_df, lambda: client, store, max_in_flight=1, max_unsaved=5
        )
    assert collect_tuples(store.read(), "request_id", "content") == [
        (i, str(i)) for i in range(30)
    ]

    (tmp_path / "mended").touch()
    replies_df = complete_requests(requests_df, lambda: client, store, max_unsaved=5)
    assert collect_tuples(replies_df, "request_id", "content", "requested_at") == [
        (i, str(i), at("07-01")) for i in range(40)
    ]
    assert sorted(
        int(path.stem) for path in calls_dir.iterdir() if int(path.stem) < 30
    ) == list(range(30))


def test_retried_task_resumes_from_checkpointed_replies(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def client(messages, **settings):
        prompt = messages[0]["content"]
        if prompt == "33" and not (tmp_path / "lost once").exists():
            (tmp_path / "lost once").touch()
            raise SystemExit("worker lost")
        (calls_dir / uuid.uuid4().hex).touch()
        return prompt

    requests_df = make_df(
        spark, "model_requests", [make_chat_request(i, str(i)) for i in range(60)]
    )
    replies_df = complete_requests(
        requests_df,
        lambda: client,
        VersionedTable(spark, str(tmp_path / "replies")),
        max_unsaved=8,
    )
    assert collect_tuples(replies_df, "request_id", "content") == [
        (i, str(i)) for i in range(60)
    ]
    assert len(list(calls_dir.iterdir())) <= 61


def test_request_ledgers_publishes_incrementally_and_retries_failed_calls(
    spark, output, tmp_path
):
    def client(messages, **settings):
        user_id = messages[0]["content"]
        if user_id == "u5" and not (tmp_path / "topped up").exists():
            raise RunAbortedError("out of credit")
        if user_id == "u1" or (user_id == "u2" and not (tmp_path / user_id).exists()):
            (tmp_path / user_id).touch()
            raise TimeoutError
        return (
            "no"
            if user_id == "u3"
            else Completion('[{"amount": 1}, 7, {}]', reply_id=int(user_id[1]))
        )

    requests_df = make_df(
        spark,
        "model_requests",
        [make_chat_request(i, f"u{i}") | {"user_id": f"u{i}"} for i in range(6)],
    )
    with pytest.raises(Exception, match="out of credit"):
        request_ledgers(requests_df, lambda: client, output, max_unsaved=4)
    assert {path.name for path in Path(output.ledgers).iterdir()} == {
        "u0.csv",
        "u2.csv",
    }

    (tmp_path / "topped up").touch()
    outcomes_df = request_ledgers(requests_df, lambda: client, output, max_unsaved=4)
    assert collect_tuples(
        outcomes_df, "user_id", "attempts", "status", "ledger_rows"
    ) == [
        ("u0", 1, "ok", 2),
        ("u1", 3, "call_error", 0),
        ("u2", 2, "ok", 2),
        ("u3", 1, "bad_json", 0),
        ("u4", 1, "ok", 2),
        ("u5", 1, "ok", 2),
    ]
    assert collect_tuples(
        VersionedTable(spark, output.report("failed_users")).read(), "user_id"
    ) == [("u1",), ("u3",)]
    assert len(list(Path(output.ledgers).iterdir())) == 4


def test_regeneration_targets_only_users_with_missing_or_invalid_ledgers(
    spark, tables_dir
):
    scorecards = {
        scorecard["user_id"]: scorecard
        for scorecard in collect_dicts(quality.ledger_rule_scorecard(spark, tables_dir))
    }
    expected = {}
    for user_id in {
        persona["user_id"] for persona in read_table(tables_dir, "personas")
    }:
        scorecard = scorecards.get(user_id, {"no_ledger": False})
        if failed_checks := [
            check.removesuffix("_ok")
            for check, passed in scorecard.items()
            if passed is False
        ]:
            expected[user_id] = ", ".join(failed_checks)
    planned_requests = collect_dicts(
        model_calls.plan_regeneration_requests(spark, tables_dir)
    )
    assert sorted(
        (row["user_id"], row["problems"]) for row in planned_requests
    ) == sorted(expected.items())
    assert all(
        row["user_id"] in row["prompt"]
        and row["prompt"].endswith(f"{row['problems']}.")
        for row in planned_requests
    )
