"""Tests for rule-based labelling on hand-written rows. The bank feed descriptions are fictitious."""

import pytest

from ledgerloom.operators import labels
from ledgerloom.operators.counterparties import match_counterparties
from ledgerloom.operators.descriptions import split_descriptions
from ledgerloom.plans import files, labelling
from ledgerloom.schemas import STATEMENT_COLUMNS
from ledgerloom.sources.tables import Tables
from tests.support import make_df, collect_tuples, make_txn


def texts(spark, descriptions):
    return make_df(
        spark,
        "ledger",
        [
            make_txn(i, "01-01", 1, description_raw=text)
            for i, text in enumerate(descriptions)
        ],
    )


def test_descriptions_are_parsed_into_fields(spark):
    cases = {
        "FPS CREDIT BRAMBLE WK12 REF:TS932": (
            "FPS",
            "BRAMBLE",
            "TS932",
            12,
            "Faster payment: Bramble",
        ),
        "poscorner1023lds": (
            "POS",
            "CORNER LDS",
            None,
            None,
            "Card payment: Corner Lds",
        ),
        "REFUND SHOP REF/A REF9": (None, "REFUND SHOP", "A", None, "Refund Shop"),
        "CASH DEP 77": ("CASH", None, None, None, "Cash"),
        "123": (None,) * 5,
        None: (None,) * 5,
    }
    columns = (
        "txn_id",
        "channel",
        "payer_text",
        "reference",
        "week",
        "description_cleaned",
    )
    assert [
        row[1:]
        for row in collect_tuples(split_descriptions(texts(spark, cases)), *columns)
    ] == list(cases.values())


@pytest.mark.parametrize("max_compiled", [1, 100])
def test_short_aliases_match_whole_words_and_long_aliases_ignore_spacing(
    spark, awkward_dir, max_compiled
):
    cases = {
        "DD EE LTD": "Double E",
        "LEEDS FEE": None,
        "posCOR-NER shop1": "Corner Shop",
        "CORNERSHOPPER": "Corner Shop",
        "LUCKYDIP": "Lucky Dip",
        "UNLUCKYDI": "Lucky Café",
        "9" * 50_000 + "zip ride": "Zipride",
        None: None,
    }
    counterparties_df = Tables(spark, awkward_dir).read("counterparties")
    matched_df = match_counterparties(
        texts(spark, cases), counterparties_df, max_compiled=max_compiled
    )
    assert [
        name for _, name in collect_tuples(matched_df, "txn_id", "party.name")
    ] == list(cases.values())


def test_join_fallback_and_compiled_matching_return_same_results(spark, tables_dir):
    input_dfs = [
        Tables(spark, tables_dir).read(name) for name in ("ledger", "counterparties")
    ]
    joined_df = match_counterparties(*input_dfs, max_compiled=1)
    compiled_df = match_counterparties(*input_dfs)
    assert collect_tuples(joined_df, "txn_id", "party.*") == collect_tuples(
        compiled_df, "txn_id", "party.*"
    )


def test_empty_counterparties_table_returns_no_matches(spark):
    matched_df = match_counterparties(
        texts(spark, ["POS TEA"]), make_df(spark, "counterparties", [])
    )
    assert collect_tuples(matched_df, "party") == [(None,)]


def test_labels_distinguish_income_from_non_income_transactions(spark, awkward_dir):
    cases = [
        ("01-01", 900, "BACS BRAMBLE PAYROLL", ("agency", None, True)),
        ("01-05", 900, "BACS ZIPRIDE PAYROLL", ("fraud_like", "fraud_like", False)),
        ("01-10", 30, "REFUND ZIPRIDE", ("refund", None, False)),
        ("01-15", 1000, "FPS FROM A FRIEND", ("p2p", "unexplained inflow", False)),
        ("01-20", 1000, "FPS FROM A FRIEND REF:RENT", ("p2p", None, False)),
        ("02-01", 2000, "FPS FROM A FRIEND", ("p2p", "synthetic_loop", False)),
        ("02-02", -1900, "FPS TO A FRIEND", ("p2p", "synthetic_loop", False)),
        ("02-10", -12, "UNPAID DD", ("dd", "bounced_dd", False)),
        ("02-11", -6, "overdraft fee", ("dd", "overdraft_fee", False)),
        ("02-12", -20, "POSLUCKYDIP", ("pos", "gambling", False)),
        ("02-13", 200, "ATM CASH DEP", ("cash_deposit", None, True)),
        (None, None, None, ("p2p", None, False)),
    ]
    rows = [
        make_txn(i, txn_date, amount, description_raw=text)
        for i, (txn_date, amount, text, _) in enumerate(cases)
    ]
    persona = {
        "persona_no": 1,
        "user_id": "u1",
        "income_streams": {"formal_sources": ["Bramble Temps"]},
    }
    labelled_df = labels.label_statements(
        make_df(spark, "ledger", rows).select("txn_id", *STATEMENT_COLUMNS),
        make_df(spark, "personas", [persona]),
        Tables(spark, awkward_dir).read("counterparties"),
    )
    assert [
        row[1:] for row in collect_tuples(labelled_df, "txn_id", *labels.LABEL_COLUMNS)
    ] == [case[-1] for case in cases]


def test_exported_statement_labels_match_source_table_labels(spark, data_dir, output):
    input_dir = str(data_dir / "sf0.01")
    files.export_user_ledgers(spark, input_dir, output.folder)
    file_labels_df = files.label_statement_files(
        spark, input_dir, files_dir=output.statements
    )
    table_labels_df = labelling.label_statements(spark, input_dir).drop("txn_id")
    assert collect_tuples(file_labels_df, *table_labels_df.columns) == collect_tuples(
        table_labels_df
    )
