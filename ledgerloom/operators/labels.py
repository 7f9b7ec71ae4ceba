"""Rule-based labelling of unlabelled statements with a source type, a risk flag and an income indicator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import (
    compute_once,
    first_matching_label,
    union_by_name,
)
from ledgerloom.functions.feed_text import SALARY_WORDS, contains_any, contains_word
from ledgerloom.operators.counterparties import match_counterparties
from ledgerloom.operators.flows import round_trips
from ledgerloom.operators.personas import employer_words
from ledgerloom.schemas import GAMBLING_MCC, STATEMENT_COLUMNS
from ledgerloom.session import materialize
from ledgerloom.skew import skew_safe_join

LABEL_COLUMNS = ("source_type", "risk_flag", "is_income")

# Incoming peer transfers of at least this many pounds are flagged as unexplained unless they have a payment reference.
LARGE_TRANSFER_THRESHOLD = 1000


def non_employer_salaries(statements: DataFrame, personas: DataFrame) -> DataFrame:
    """Return salary-like credits that match none of the user's declared employers, with a `has_persona` column."""
    return (
        _check_salaries(statements, personas)
        .filter("false_salary")
        .drop("false_salary")
    )


def classify_sources(
    statements: DataFrame, personas: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Add the matched `party`, the `source_type` and the name of the rule that assigned it (`decided_by`)."""
    return _classify(_flag_false_salaries(statements, personas), counterparties).drop(
        "_text"
    )


def _flag_false_salaries(statements: DataFrame, personas: DataFrame) -> DataFrame:
    """Add the upper-cased `_text` and `false_salary`. Only the few salary-like rows are shuffled to join personas."""
    with_text = compute_once(statements, _text=_upper_description())
    salaries = (
        _check_salaries(statements, personas)
        .withColumn("_text", _upper_description())
        .drop("has_persona")
    )
    return union_by_name([with_text.filter(~_is_salary_like(F.col("_text"))), salaries])


def _classify(salary_checked: DataFrame, counterparties: DataFrame) -> DataFrame:
    text = F.col("_text")
    rules = (
        ("salary", "fraud_like", F.col("false_salary")),
        ("refund", "refund", terms.is_credit() & text.contains("REFUND")),
        ("counterparty", F.col("party.source_type"), F.col("party").isNotNull()),
        ("channel", "pos", text.startswith("POS") | contains_word(text, "POS")),
        (
            "channel",
            "dd",
            text.startswith("DD")
            | contains_word(text, "DD", "SO")
            | text.contains("OVERDRAFT"),
        ),
        (
            "channel",
            "cash_deposit",
            contains_word(text, "CASH") & contains_word(text, "DEP"),
        ),
        ("channel", "atm", contains_word(text, "ATM")),
        ("channel", "cheque", contains_word(text, "CHQ")),
        ("default", "p2p", F.lit(True)),
    )
    rule_results = (
        F.when(
            condition,
            F.struct(
                F.lit(source_type).alias("source_type"),
                F.lit(rule_name).alias("decided_by"),
            ),
        )
        for rule_name, source_type, condition in rules
    )
    return (
        match_counterparties(salary_checked, counterparties, upper_text="_text")
        .transform(compute_once, _verdict=F.coalesce(*rule_results))
        .withColumns(
            {name: F.col("_verdict")[name] for name in ("source_type", "decided_by")}
        )
        .drop("_verdict", "false_salary")
    )


def flag_risks(
    statements: DataFrame, personas: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Add `source_type`, `counterparty` and `risk_flag`.

    Round-trip detection makes several passes over the transfers, so only those are materialized after
    classification. All other rows are classified lazily.
    """
    salary_checked = _flag_false_salaries(statements, personas)
    is_transfer = terms.has_source(*terms.PEER_SOURCES)
    candidates = salary_checked
    if counterparties.filter(is_transfer).isEmpty():
        # Without peer counterparties, card payments and direct debits cannot be transfers. Filtering them out
        # avoids matching most rows twice.
        is_pos_or_dd = F.col("_text").startswith("POS") | F.col("_text").startswith(
            "DD"
        )
        candidates = salary_checked.filter(F.col("false_salary") | ~is_pos_or_dd)
    transfers = materialize(
        _add_row_level_flags(_classify(candidates, counterparties)).filter(is_transfer),
        "transfers",
    )
    loop_flags = round_trips(transfers).select(
        F.explode(F.array("credit_txn_id", "debit_txn_id")).alias("txn_id"),
        F.lit("synthetic_loop").alias("_loop"),
    )
    flagged = transfers.join(loop_flags, "txn_id", "left").withColumn(
        "risk_flag", F.coalesce("_loop", "risk_flag")
    )
    return (
        _add_row_level_flags(_classify(salary_checked, counterparties))
        .filter(~is_transfer)
        .unionByName(flagged.drop("_loop"))
    )


def _add_row_level_flags(classified: DataFrame) -> DataFrame:
    """Add `counterparty` and `risk_flag`, applying only the rules that depend on a single row."""
    text = F.col("_text")
    is_large_transfer = (
        terms.has_source("p2p")
        & terms.is_home_currency()
        & (F.col("amount") >= LARGE_TRANSFER_THRESHOLD)
    )
    risk_flag = first_matching_label(
        {
            "fraud_like": terms.has_source("fraud_like"),
            "unexplained inflow": is_large_transfer & ~text.rlike("REF[:/0-9]"),
            "bounced_dd": text.contains("DD")
            & contains_any(text, "RETURNED", "UNPAID", "BOUNCED"),
            "overdraft_fee": text.contains("OVERDRAFT"),
            "gambling": F.col("party.mcc") == GAMBLING_MCC,
        }
    )
    flagged = classified.withColumns(
        {"counterparty": F.col("party.name"), "risk_flag": risk_flag}
    )
    return flagged.drop("_text", "party", "decided_by")


def label_income(flagged: DataFrame) -> DataFrame:
    """Add `is_income`, which is true for unflagged credits from a source of earnings or support payments."""
    is_income = (
        terms.is_credit()
        & F.col("risk_flag").isNull()
        & terms.has_source(*terms.EARNED_INCOME_SOURCES)
    )
    return flagged.withColumn("is_income", is_income.eqNullSafe(True))


def label_statements(
    statements: DataFrame, personas: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Add `counterparty` and all three labels to rows that have a `txn_id` and the statement columns."""
    return label_income(flag_risks(statements, personas, counterparties))


def label_agreement(
    ledger: DataFrame, personas: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Compute confusion matrix counts between the ledger's existing labels and the rule-derived labels."""
    statements = ledger.select(
        "txn_id", *STATEMENT_COLUMNS, F.struct(*LABEL_COLUMNS).alias("given")
    )

    def format_label(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit("(none)"))

    label_pairs = (
        F.struct(
            F.lit(label).alias("label"),
            format_label(F.col("given")[label]).alias("given_value"),
            format_label(F.col(label)).alias("derived_value"),
        )
        for label in LABEL_COLUMNS
    )
    counts = materialize(
        label_income(flag_risks(statements, personas, counterparties))
        .select(F.inline(F.array(*label_pairs)))
        .groupBy("label", "given_value", "derived_value")
        .agg(F.count("*").alias("txns")),
        "confusion",
    )
    # The rules produce at most 21 distinct values, which bounds both the broadcast and each window partition.
    derived_totals = counts.groupBy("label", "derived_value").agg(
        F.sum("txns").alias("derived_txns")
    )
    given_txns = F.sum("txns").over(Window.partitionBy("label", "given_value"))
    return counts.join(F.broadcast(derived_totals), ["label", "derived_value"]).select(
        *counts.columns,
        (F.col("txns") / given_txns).alias("share_of_given"),
        (F.col("txns") / F.col("derived_txns")).alias("share_of_derived"),
    )


def _upper_description() -> Column:
    return F.coalesce(F.upper("description_raw"), F.lit(""))


def _is_salary_like(text: Column) -> Column:
    return (
        F.col("amount").isNotNull()
        & terms.is_credit()
        & text.rlike("|".join(SALARY_WORDS))
    )


def _check_salaries(statements: DataFrame, personas: DataFrame) -> DataFrame:
    """Return the salary-like rows with `has_persona` and `false_salary` (true if no declared employer matches)."""
    salaries = materialize(
        statements.filter(_is_salary_like(_upper_description())), "salaries"
    )
    matches_employer = F.exists(
        "employer_words", lambda word: _upper_description().contains(word)
    )
    return skew_safe_join(salaries, employer_words(personas), "user_id").select(
        *statements.columns,
        F.col("employer_words").isNotNull().alias("has_persona"),
        (~matches_employer.eqNullSafe(True)).alias("false_salary"),
    )
