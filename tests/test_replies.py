"""Tests for parsing model replies. All replies and prompts are synthetic."""

import json

from pyspark.sql import functions as F

from ledgerloom.operators import replies, reply_audits
from ledgerloom.plans import model_calls
from ledgerloom.sources.versioned import VersionedTable
from tests.support import at, make_df, to_money, collect_dicts, collect_tuples


def triage_contents(spark, contents, table="ledger_replies", **fields):
    base_row = {"user_id": "u1", "completed_at": at("07-01")} | fields
    return replies.classify_replies(
        make_df(
            spark,
            table,
            [base_row | {"reply_id": i, "content": c} for i, c in enumerate(contents)],
        )
    )


def test_strips_one_leading_code_fence_and_all_trailing_backticks(spark):
    cases = {
        "```json\n[1]\n```": "[1]",
        "```\n[1]\n```": "[1]",
        " \n[1]\t": "[1]",
        "\xa0[1]\N{IDEOGRAPHIC SPACE}": "[1]",
        "[1]`````": "[1]",
        "[1]` `": "[1]`",
        "```JSON\n[1]\n```": "JSON\n[1]",
        "Here:\n```json\n[1]\n```": "Here:\n```json\n[1]",
        "```json\n[1]\n```\nDone": "[1]\n```\nDone",
        "```json\n[1": "[1",
        "```": "",
        None: "",
    }
    assert [
        text
        for _, text in collect_tuples(triage_contents(spark, cases), "reply_id", "text")
    ] == list(cases.values())


def test_only_a_single_valid_json_array_is_usable(spark):
    cases = {
        "[]": "ok",
        '[{"a": 1, "a": 2}]': "ok",
        "[1] and more": "bad_json",
        "[1],[2]": "bad_json",
        "[1]]": "bad_json",
        "[1],0]": "bad_json",
        "[1,]": "bad_json",
        "[NaN]": "bad_json",
        "['a']": "bad_json",
        '["line\nbreak"]': "bad_json",
        '{"rows": []}': "not_array",
        '"[1]"': "not_array",
        "null": "not_array",
        "``` ```": "empty",
    }
    assert [
        status
        for _, status in collect_tuples(
            triage_contents(spark, cases), "reply_id", "status"
        )
    ] == list(cases.values())


def test_failed_call_is_unusable_regardless_of_content(spark):
    failed_df = triage_contents(spark, ["[{}]"], error="timed out")
    assert collect_tuples(failed_df, "status", replies.object_count()) == [
        ("call_error", None)
    ]


def test_transactions_keep_array_position_and_inherit_reply_user_id(spark):
    items = [
        7,
        {"user_id": "other", "amount": 2.675, "mcc": 5411},
        {"amount": "-0.005", "mcc": 54.5},
        {"Amount": 1},
    ]
    parsed_df = replies.parse_transactions(triage_contents(spark, [json.dumps(items)]))
    assert collect_tuples(parsed_df, "position", "user_id", "amount", "mcc") == [
        (1, "u1", to_money(2.68), "5411"),
        (2, "u1", to_money(-0.01), None),
        (3, "u1", None, None),
    ]


def test_timestamps_require_seconds_utc_offset_and_valid_date(spark):
    cases = {
        "2025-04-01T00:30:00+01:00": at("03-31 23:30"),
        "2025-04-01T00:30:00.25Z": at("04-01 00:30:00.25"),
        "2025-04-01T00:30:00": None,
        "2025-04-01T00:30Z": None,
        "2025-02-30T00:30:00Z": None,
        "2025-04-01T25:00:00Z": None,
        "2025-04-01T00:30:00Z\n": None,
    }
    parsed_df = replies.parse_transactions(
        triage_contents(spark, [json.dumps([{"timestamp": text} for text in cases])])
    )
    assert [ts for _, ts in collect_tuples(parsed_df, "position", "timestamp")] == list(
        cases.values()
    )


def test_personas_are_numbered_from_batch_start_and_capped_at_batch_size(spark):
    batch_df = triage_contents(
        spark,
        ['[{}, "skipped", {}, {}]'],
        "persona_replies",
        batch_start=99_999,
        batch_n=3,
    )
    assert collect_tuples(replies.parse_personas(batch_df), "user_id") == [
        ("user_100001",),
        ("user_99999",),
    ]
    rejected_df = replies.explode_persona_batches(batch_df).dropna(subset="rejection")
    assert collect_tuples(rejected_df, "position", "rejection") == [
        (1, "not_object"),
        (3, "beyond_batch"),
    ]


def test_invalid_nested_value_is_nulled_without_affecting_other_fields(spark):
    income_streams = {
        "formal_sources": "not a list",
        "average_monthly_income_in_gbp": "about 3k",
        "average_monthly_income_gbp": "3000.505",
        "income_events_last_6_months": [
            {"date": "2025-02-30", "amount": 5, "type": "FPS"},
            "and so on",
        ],
    }
    content = json.dumps(
        [
            {
                "age": "41",
                "occupations": ["Tutor", None],
                "income_streams": income_streams,
            }
        ]
    )
    (persona,) = collect_dicts(
        replies.parse_personas(
            triage_contents(
                spark, [content], "persona_replies", batch_start=0, batch_n=1
            )
        )
    )
    assert (persona["age"], persona["occupations"], persona["average_income"]) == (
        41,
        ["Tutor", None],
        3000.505,
    )
    assert persona["income_streams"]["formal_sources"] is None
    assert persona["income_streams"]["average_monthly_income_in_gbp"] == to_money(
        3000.51
    )
    expected_event = {
        "date": None,
        "amount": to_money(5),
        "type": "FPS",
        "source": None,
    }
    assert persona["income_streams"]["income_events_last_6_months"] == [
        expected_event,
        None,
    ]


def test_fill_missing_fields_adds_every_observed_field(spark):
    batch_df = triage_contents(
        spark, ['[{"a": 1, "A": null}]', '[{"b": "x"}, {}]']
    ).withColumn("stage", F.lit("personas"))
    objects_df = reply_audits.extract_object_fields(batch_df)
    filled_df = reply_audits.fill_missing_fields(
        objects_df, reply_audits.compute_field_coverage(objects_df)
    )
    assert [
        dict(fields)
        for *_, fields in collect_tuples(filled_df, "reply_id", "position", "fields")
    ] == [
        {"A": "null", "a": "1", "b": None},
        {"A": None, "a": None, "b": '"x"'},
        {"A": None, "a": None, "b": None},
    ]


def test_field_coverage_counts_empty_objects_and_ignores_non_objects(spark):
    def collect_coverage(*contents, stage="personas", copies=1):
        batch_df = triage_contents(spark, contents).withColumn(
            "stage", F.explode(F.lit([stage] * copies).cast("array<string>"))
        )
        return collect_tuples(
            reply_audits.compute_field_coverage(
                reply_audits.extract_object_fields(batch_df)
            )
        )

    edge_cases = (
        '[{}, {"a": null, "": 1}, 7, null, {"a": "null"}]',
        '[{"a": 1, "a": 2}, {}]',
        "[]",
        "[",
        None,
    )
    assert collect_coverage(*edge_cases) == [
        ("personas", "", 5, 1, 1),
        ("personas", "a", 5, 2, 2),
    ]
    assert collect_coverage(*edge_cases, copies=2) == [
        ("personas", "", 10, 2, 1),
        ("personas", "a", 10, 4, 2),
    ]
    assert (
        collect_coverage(*edge_cases, stage=None)
        == collect_coverage("[{}]")
        == collect_coverage()
        == []
    )


def test_fill_missing_fields_handles_wide_objects(spark):
    batch_df = triage_contents(
        spark, [json.dumps([dict.fromkeys(range(1_000), 1), {"other": 1}])]
    )
    objects_df = reply_audits.extract_object_fields(
        batch_df.withColumn("stage", F.lit("personas"))
    )
    filled_df = reply_audits.fill_missing_fields(
        objects_df, reply_audits.compute_field_coverage(objects_df)
    )
    assert collect_tuples(filled_df, F.size("fields")) == [(1_001,)] * 2


def test_triage_stores_valid_json_for_usable_replies(spark, awkward_dir, output):
    summary_df = model_calls.triage_replies(spark, awkward_dir, output.folder)
    stored_rows = collect_dicts(
        VersionedTable(spark, output.table("triaged_replies")).read()
    )
    assert len(stored_rows) == summary_df.count()
    assert all(
        len(json.loads(row["text"])) == row["elements"]
        for row in stored_rows
        if row["status"] == "ok"
    )
    assert {row["status"] for row in stored_rows} == {
        "ok",
        "call_error",
        "empty",
        "bad_json",
        "not_array",
    }
