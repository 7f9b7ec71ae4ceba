"""Jobs for parsing transaction descriptions and rule-based labelling of bank statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import labels
from ledgerloom.operators.counterparties import fill_merchants
from ledgerloom.operators.descriptions import split_descriptions
from ledgerloom.schemas import STATEMENT_COLUMNS
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import save
from ledgerloom.stages.output import OutputLayout


def parse_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each raw description into channel, payer, payment reference, week and a cleaned description.

    Banks pack these values into one field, in any order and often without spaces.
    """
    parsed = split_descriptions(Tables(spark, tables_dir).spread("ledger"))
    return parsed.select(
        "txn_id", "channel", "payer_text", "reference", "week", "description_cleaned"
    )


def enrich_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each transaction's counterparty and fill in missing merchant names and category codes (MCCs).

    Existing ledger values are preserved.
    """
    tables = Tables(spark, tables_dir)
    enriched = fill_merchants(tables.spread("ledger"), tables.read("counterparties"))
    return enriched.select("txn_id", "counterparty", "category", "merchant_name", "mcc")


def non_employer_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find salary-like credits whose description matches none of the user's employers.

    Disguising a transfer as payroll is a common way to fake income.
    """
    tables = Tables(spark, tables_dir)
    statements = tables.read("ledger").select(
        "txn_id", "user_id", "amount", "description_raw"
    )
    return labels.non_employer_salaries(statements, tables.read("personas"))


def classify_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each transaction by source type and record the rule that matched.

    Uses only the description and the sign of the amount, so it works on unlabelled statements.
    """
    return labels.classify_sources(*_load_labelling_inputs(spark, tables_dir)).select(
        "txn_id", "source_type", "decided_by"
    )


def flag_risks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign at most one risk flag to each transaction.

    When several apply, the order of precedence is: round trip, fake payroll, large unexplained transfer,
    bounced direct debit, overdraft fee, gambling.
    """
    return labels.flag_risks(*_load_labelling_inputs(spark, tables_dir)).select(
        "txn_id", "user_id", "risk_flag"
    )


def label_statements(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive all labels from the statement columns and write the labelled ledger.

    Only unflagged earnings, benefits, cash and cheques count as income; refunds and peer transfers do not.
    """
    labelled = labels.label_statements(*_load_labelling_inputs(spark, tables_dir))
    saved = save(labelled, OutputLayout.at(spark, out_dir).table("labelled_ledger"))
    return saved.select(
        "txn_id", "user_id", "amount", "counterparty", *labels.LABEL_COLUMNS
    )


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a confusion matrix of the ledger's existing labels against the rule-derived labels.

    Neither is ground truth. Large off-diagonal counts indicate a gap in the rules or poor-quality labels.
    """
    tables = Tables(spark, tables_dir)
    return labels.label_agreement(
        tables.spread("ledger"), tables.read("personas"), tables.read("counterparties")
    )


def _load_labelling_inputs(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ledger without its label columns, the personas and the counterparty lookup table."""
    tables = Tables(spark, tables_dir)
    statements = tables.spread("ledger").select("txn_id", *STATEMENT_COLUMNS)
    return statements, tables.read("personas"), tables.read("counterparties")
