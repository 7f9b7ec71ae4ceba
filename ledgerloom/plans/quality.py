"""Data quality checks for a generated ledger: rule compliance, consistency with personas, and diversity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import DEFAULT_PERIOD, Period
from ledgerloom.operators import (
    audits,
    balances,
    distributions,
    obligations,
    profiles,
    reconcile,
    repair,
)
from ledgerloom.operators.descriptions import split_descriptions
from ledgerloom.schemas import TRANSACTION_FIELDS
from ledgerloom.session import materialize
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import save
from ledgerloom.stages.output import OutputLayout


def volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each ledger has 60 to 150 transactions and summarise their distribution across days.

    Too few transactions cannot show a pattern, and transactions concentrated on one day are unrealistic.
    """
    return audits.volume_check(Tables(spark, tables_dir).read("ledger"))


def same_day_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate transactions for the same user on the same day.

    `same_instant` distinguishes a record stored twice from what may be a genuine repeat purchase.
    """
    return audits.same_day_duplicates(Tables(spark, tables_dir).read("ledger"))


def tuition_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag a user's third and subsequent tuition payments in a week.

    The generation rules allow two per week so that tutoring remains a side income.
    """
    return audits.tuition_cap(Tables(spark, tables_dir).read("ledger"))


def scenario_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count transactions and users for every source type and risk flag, including those that never occur.

    The dataset cannot be used to test a scenario that it does not contain.
    """
    return audits.scenario_coverage(Tables(spark, tables_dir).read("ledger"))


def descriptor_variety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that a counterparty's raw description varies across transactions, as it does in real statements.

    Identical descriptions would overstate a parser's accuracy.
    """
    tables = Tables(spark, tables_dir)
    return audits.descriptor_variety(
        tables.spread("ledger"), tables.read("counterparties")
    )


def merchant_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find transactions whose category code (MCC) differs from their merchant's usual code.

    Spending categories and gambling checks depend on these codes.
    """
    return audits.merchant_code_conflicts(Tables(spark, tables_dir).read("ledger"))


def validate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every field-level rule violation in the stored transactions.

    Loaded and generated ledgers are validated against the same rules as raw model replies.
    """
    return audits.find_ledger_violations(Tables(spark, tables_dir).read("ledger"))


def ledger_rule_scorecard(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Evaluate each ledger against all generation rules.

    `failed_rules` determines which ledgers should be regenerated.
    """
    tables = Tables(spark, tables_dir)
    return audits.build_rule_scorecard(
        tables.read("ledger"), tables.read("personas"), period
    )


def missing_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personas without a ledger and ledgers without a persona.

    The former are failed generations; the latter are orphaned records from another run.
    """
    tables = Tables(spark, tables_dir)
    return reconcile.find_unmatched_users(
        tables.read("personas"), tables.read("ledger")
    )


def income_alignment(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check that each ledger's income is within 15% of its persona's declared income.

    The persona is the ground truth for evaluating income estimates, which is valid only if the ledger agrees with it.
    """
    tables = Tables(spark, tables_dir)
    return reconcile.income_alignment(
        tables.read("ledger"), tables.read("personas"), period
    )


def reconcile_declared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each persona's declared income events to transactions in that user's ledger.

    A match has the same amount and falls within three days of the declared date.
    """
    tables = Tables(spark, tables_dir)
    return reconcile.match_declared_events(
        tables.read("personas"), tables.read("ledger")
    )


def verify_employers(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the share of each user's income that matches a declared employer.

    A statement can look healthy and still have no income that a lender could verify.
    """
    tables = Tables(spark, tables_dir)
    return reconcile.verify_employers(
        tables.read("ledger"), tables.read("personas"), period
    )


def spending_habit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each user's observed spending categories with those declared by their persona.

    A ledger should reflect its persona's habits rather than generic spending.
    """
    tables = Tables(spark, tables_dir)
    return reconcile.reconcile_spending_categories(
        tables.spread("ledger"), tables.read("personas"), tables.read("counterparties")
    )


def payment_frequency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each user's observed payment frequencies with the frequency declared by their persona.

    A declared frequency with no payers, or payers on an undeclared one, means the ledger does not follow its persona.
    """
    tables = Tables(spark, tables_dir)
    return reconcile.reconcile_payment_frequencies(
        tables.read("ledger"), tables.read("personas")
    )


def declared_obligation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each persona's declared recurring obligations and financial stress signals with those in their ledger.

    An obligation counts as observed if it is paid in at least three months, and a stress signal if it occurs at all.
    """
    tables = Tables(spark, tables_dir)
    ledger = tables.spread("ledger")
    personas = tables.read("personas")
    return obligations.check_obligations(
        ledger, personas, tables.read("counterparties")
    )


def unbacked_overdraft_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find overdraft fees on accounts that had never been below zero.

    No bank charges such a fee, so it shows that the ledger was written without keeping a balance.
    """
    tables = Tables(spark, tables_dir)
    return balances.find_unjustified_overdraft_fees(
        tables.read("ledger"), tables.read("opening_balances")
    )


def compare_ledger_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distance between the seeded and model-generated ledger distributions, by source type.

    Distance ranges from 0 (identical) to 1 (no overlap) and shows where seeded data cannot substitute for model output.
    """
    tables = Tables(spark, tables_dir)
    comparison = distributions.compare_distributions(
        tables.read("ledger"), tables.read("seeded_ledger")
    )
    return comparison.withColumnsRenamed(
        {"first_txns": "model_txns", "second_txns": "seeded_txns"}
    )


def repair_ledger(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated ledger with corrected labels and return the outcome for each row.

    Rows that cannot be repaired are written unchanged to a quarantine table, so no data is lost.
    """
    ledger = Tables(spark, tables_dir).read("ledger")
    output = OutputLayout.at(spark, out_dir)
    repair_results = materialize(repair.repair(ledger), "repaired")
    is_kept = F.col("outcome") == repair.OUTCOME_KEPT
    relabelled = repair.apply_repaired_labels(repair_results)
    clean_ledger = split_descriptions(relabelled.filter(is_kept)).select(
        "txn_id", "user_id", *TRANSACTION_FIELDS, "received_at"
    )
    save(clean_ledger, output.table("ledger"))
    save(
        repair_results.filter(~is_kept).select(*ledger.columns, "outcome"),
        output.table("quarantined_rows"),
    )
    save(repair.summarise_repairs(repair_results), output.report("repairs"))
    return relabelled.select(
        "txn_id",
        *repair.REPAIRABLE_COLUMNS,
        F.size("changed").alias("changes"),
        "outcome",
    )


def approx_merchant_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct users and raw descriptions for each merchant, per month and overall.

    This identifies merchants that are overrepresented or whose descriptions never vary.
    """
    return profiles.estimate_merchant_reach(Tables(spark, tables_dir).read("ledger"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of transaction amounts for each source type.

    These provide a quick sanity check against real-world payment statistics.
    """
    return profiles.estimate_amount_quantiles(Tables(spark, tables_dir).read("ledger"))


def approx_frequent_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find payers that account for at least 0.5% of credit transactions.

    If a few payers account for most credits, the dataset lacks diversity.
    """
    return profiles.find_frequent_payers(Tables(spark, tables_dir).read("ledger"))
