"""Tests for counting distinct descriptors per counterparty. All businesses and descriptors are synthetic."""

import pytest

from ledgerloom.operators.audits import descriptor_variety
from ledgerloom.skew import MAX_GROUP_ROWS_SETTING, ROWS_PER_TASK_SETTING
from tests.support import (
    finished_tasks,
    make_df,
    max_shuffle_records_read,
    collect_tuples,
    make_txn,
    with_settings,
)


@pytest.fixture
def variety_of(spark):
    aliases = enumerate({"QUILLMART": "Quill", "QM": "Quill", "NAMELESS": None}.items())
    counterparties = [
        {"alias_id": index, "alias": alias, "name": name, "priority": 1}
        for index, (alias, name) in aliases
    ]

    def compute_variety(descriptors):
        rows = [
            make_txn(1, None, None, user_id=user_id, description_raw=text)
            for user_id, text in descriptors
        ]
        return collect_tuples(
            descriptor_variety(
                make_df(spark, "ledger", rows),
                make_df(spark, "counterparties", counterparties),
            )
        )

    return compute_variety


def test_handles_null_duplicate_and_unmatched_descriptors(variety_of, either_route):
    descriptors_by_user = {
        "u1": [
            "QM 1 A",
            "QM 2 B",
            "QM 3 A",
            "QM 3 A",
            "qm 3 a",
            "QM 3 A ",
            "QM1X",
            "QMX",
            "NAMELESS",
            "",
            None,
        ],
        "u2": ["QUILLMART 1", "QUILLMART 22", "QUILLMART 1"],
        "u3": [None, "OTHER"],
        None: ["QM", "QM", "QM7", "7QM"],
    }
    assert variety_of(
        (user_id, text)
        for user_id, texts in descriptors_by_user.items()
        for text in texts
    ) == [
        (None, "Quill", 4, 3, 1, True),
        ("u1", None, 1, 1, 1, False),
        ("u1", "Quill", 7, 6, 5, False),
        ("u2", "Quill", 3, 2, 1, True),
    ]
    assert variety_of([]) == []


@pytest.mark.parametrize("spellings", [1, 2_000])
def test_skewed_account_is_split_across_tasks(spark, variety_of, spellings):
    descriptors = [("u1", f"QM {index % spellings}") for index in range(2_000)] + [
        ("u2", "QM")
    ]
    with with_settings(
        spark, {MAX_GROUP_ROWS_SETTING: "100", "spark.sql.adaptive.enabled": "false"}
    ):
        with finished_tasks(spark) as task_metrics:
            assert variety_of(descriptors) == [
                ("u1", "Quill", 2_000, spellings, 1, True),
                ("u2", "Quill", 1, 1, 1, False),
            ]
    assert max_shuffle_records_read(task_metrics) < 1_000


def test_sort_parallelism_scales_with_row_count(spark, variety_of):
    descriptors = [
        (f"u{index % 20}", f"{alias} {index}")
        for index in range(1_000)
        for alias in ("QM", "NAMELESS")
    ]
    with with_settings(
        spark, {MAX_GROUP_ROWS_SETTING: "100", ROWS_PER_TASK_SETTING: "50"}
    ):
        with finished_tasks(spark) as task_metrics:
            assert {row[2:] for row in variety_of(descriptors)} == {(50, 50, 1, True)}
    assert max_shuffle_records_read(task_metrics) < 400
