"""Tests for quote-based thread reconstruction. All messages are synthetic."""

import random
import re
import textwrap

from ledgerloom.llm import jobs
from ledgerloom.llm.quotations import build_chat_samples, reconstruct_threads
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_table, collect_dicts, collect_tuples


def messages(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversation(spark, *texts):
    return messages(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])


def quoted(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_links_replies_by_quotes_regardless_of_formatting(spark):
    conversation = make_conversation(
        spark,
        "How do I bake bread? I have rye flour.\nAnd no yeast",
        "Does anybody sell a bicycle?",
        "On Monday, Kim wrote:\r\n\r\n> how do I bake\r\n> BREAD?  I have\r\n> rye flour.\r\n\r\nUse sourdough.",
        "Mine is for sale.\n\n  >Does anybody sell a bicycle?",
        "> Kim wrote:\n> > And no yeast\n>\n> Use sourdough.\nHow long does that take?",
        ">> And no yeast\n> Something nobody wrote.\nThen try soda.",
        "Try this:\n```\n>>> Use sourdough.\n```\nwhere 2 > 1, as I said:",
    )
    assert collect_tuples(
        reconstruct_threads(conversation),
        "turn",
        "parent_turn",
        "link",
        "quote_depth",
        "position",
        "text",
    ) == [
        (0, None, None, 0, 0, "How do I bake bread? I have rye flour.\nAnd no yeast"),
        (1, 0, "sequence", 0, 1, "Does anybody sell a bicycle?"),
        (2, 0, "quoted", 1, 0, "Use sourdough."),
        (3, 1, "quoted", 1, 2, "Mine is for sale."),
        (4, 2, "quoted", 2, 1, "How long does that take?"),
        (5, 0, "quoted", 2, 0, "Then try soda."),
        (
            6,
            5,
            "sequence",
            0,
            1,
            "Try this:\n```\n>>> Use sourdough.\n```\nwhere 2 > 1, as I said:",
        ),
    ]


def test_selects_parent_by_nesting_match_weight_and_turn_order(spark):
    conversation = make_conversation(
        spark,
        "First remark.",
        "Other remark.",
        "An answer without any quote.",
        "> > First remark.\n> An answer without any quote.\nAgreed.",
        "> First remark.\nYes.\n> Other remark.\nNo.",
        "> Agreed.\n> An answer without any quote.\nFirst remark.",
        "> First remark.\n> Written only afterwards, and at some length.",
        "Written only afterwards, and at some length.",
    )
    assert collect_tuples(
        reconstruct_threads(conversation).where("turn BETWEEN 2 AND 6"),
        "turn",
        "parent_turn",
        "link",
    ) == [
        (2, 0, "nested"),
        (3, 2, "quoted"),
        (4, 1, "quoted"),
        (5, 2, "quoted"),
        (6, 0, "quoted"),
    ]


def test_reconstructs_random_reply_trees_and_threads(spark, either_route):
    rng, rows, expected = random.Random(3), [], []
    for conv_id, size in enumerate([150, 12, 5, 1]):
        bodies, parents, thread_positions = [], [], []
        for turn in range(size):
            parent = (
                None
                if turn == 0
                else turn - 1 if rng.random() < 0.9 else rng.randrange(turn)
            )
            # Every conversation reuses the same texts to check that links never cross conversations.
            bodies.append(f"Message {turn} says {generate_text(turn, 30)}.")
            text = bodies[turn]
            if parent is not None:
                nested_quote = (
                    ""
                    if parents[parent] is None
                    else quoted(bodies[parents[parent]]) + "\n"
                )
                text = f"{quoted(nested_quote + textwrap.fill(bodies[parent], 50))}\n\n{text}"
            is_first_reply = parent is not None and parent not in parents
            thread_positions.append(
                (thread_positions[parent][0], thread_positions[parent][1] + 1)
                if is_first_reply
                else (turn, 0)
            )
            parents.append(parent)
            rows.append((conv_id, turn, "user", text))
            expected.append(
                (conv_id, turn, parent, *thread_positions[turn], bodies[turn])
            )

    linked_rows = collect_dicts(
        reconstruct_threads(messages(spark, rng.sample(rows, len(rows))))
    )
    turn_by_id = {row["message_id"]: row["turn"] for row in linked_rows}
    actual = [
        (
            r["conv_id"],
            r["turn"],
            turn_by_id.get(r["parent_id"]),
            turn_by_id[r["thread_id"]],
            r["position"],
            r["text"],
        )
        for r in linked_rows
    ]
    assert_same_rows(actual, expected)


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "\n".join(f"line number {number}" for number in range(20_000))
    rows = [
        (1, 0, None, long_text),
        (1, 1, "a", None),
        (1, 1, "a", None),
        (1, 2, "b", ""),
        (1, 2, "c", "Same turn."),
        (1, None, "d", quoted(long_text)),
        (None, 5, "e", ">" * 3_000),
        (None, None, "f", "No ids."),
    ]
    by_role = {
        row["role"]: row
        for row in collect_dicts(
            reconstruct_threads(with_conflicting_columns(messages(spark, rows)))
        )
    }
    assert {role: row["text"] for role, row in by_role.items() if row["text"]} == {
        None: long_text,
        "c": "Same turn.",
        "f": "No ids.",
    }
    assert sorted(by_role[role]["position"] for role in (None, "a", "b", "c")) == [
        0,
        1,
        2,
        3,
    ]
    assert (
        by_role["d"]["parent_turn"],
        by_role["f"]["parent_turn"],
        by_role["e"]["quote_depth"],
    ) == (0, 5, 3_000)
    assert reconstruct_threads(messages(spark, [])).count() == 0


def test_conversations_without_quotes_are_unchanged(spark, data_dir):
    threads = jobs.chat_threads(spark, str(data_dir / "sf0.001"))
    assert not re.search(
        "Python|Arrow|Pandas", threads._jdf.queryExecution().executedPlan().toString()
    )
    expected = {}
    for row in sorted(
        read_table(data_dir / "sf0.001", "conversations"), key=lambda row: row["turn"]
    ):
        message = {"role": row["role"], "content": row["text"]}
        expected.setdefault(row["conv_id"], []).append(message)
    assert {
        row["conv_id"]: row["messages"]
        for row in collect_dicts(build_chat_samples(threads))
    } == expected
