"""Lender reports on income, spending and balances. The default reporting period is January to June 2025."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import DEFAULT_PERIOD, Period
from ledgerloom.operators import balances, income, spending
from ledgerloom.schemas import EXPENSE_BEHAVIOR_FIELDS
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import save
from ledgerloom.stages.output import OutputLayout


def monthly_cashflow(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate income, other credits, spending and flagged outflows by user and month.

    Months with no activity are zero-filled, since omitting them would inflate averages.
    """
    return income.monthly_cashflow(Tables(spark, tables_dir).read("ledger"), period)


def income_profile(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the average and volatility of each user's monthly income.

    Users with the same average can have very different risk profiles. Months with no income count as zero.
    """
    return income.compute_income_profile(
        income.compute_monthly_income(Tables(spark, tables_dir).read("ledger"), period)
    ).select(
        "user_id",
        "average_income",
        "deviation",
        "variance_percent",
        "lowest_total",
        "highest_total",
        "silent_months",
    )


def trailing_income(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each user's trailing income, regularity and stability as of each month.

    Metrics are point-in-time: each month uses only the data available to a lending decision on that date.
    """
    return income.compute_trailing_income(
        income.compute_monthly_income(Tables(spark, tables_dir).read("ledger"), period)
    )


def pay_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the pay frequency of each user's payers as weekly, fortnightly, monthly or irregular.

    Regular income is more likely to continue.
    """
    return income.infer_pay_cadence(Tables(spark, tables_dir).read("ledger"))


def income_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each user's three largest income spikes.

    A spike is a credit of at least three times the user's median credit. These outliers inflate average income.
    """
    return income.income_spikes(Tables(spark, tables_dir).read("ledger"))


def income_silences(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find income gaps of five weeks or more.

    Gaps indicate seasonal or short-term work, which monthly totals can hide.
    """
    return income.income_silences(Tables(spark, tables_dir).read("ledger"), period)


def income_sources(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Aggregate each user's income by payer, and save the result along with the income events and source lists.

    The result shows how dependent a user is on a single payer and how much of their income is informal.
    """
    output = OutputLayout.at(spark, out_dir)
    events = save(
        income.income_events(Tables(spark, tables_dir).read("ledger"), period),
        output.table("income_events"),
    )
    sources = save(income.income_sources(events), output.table("income_sources"))
    save(income.source_lists(sources), output.table("source_lists"))
    return sources


def spend_ratio(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each user's spending with the expected range of 70 to 90% of income.

    A generated ledger outside this range is unrealistic for a household.
    """
    return spending.compute_spend_ratio(
        Tables(spark, tables_dir).read("ledger"), period
    )


def expense_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each user's spend categories, regular obligations and financial stress signals.

    These are the persona's three expense behaviour fields, derived from the ledger.
    """
    tables = Tables(spark, tables_dir)
    profile = spending.expense_profile(
        tables.spread("ledger"), tables.read("counterparties")
    )
    return profile.withColumns(
        {name: F.array_join(name, "|") for name in EXPENSE_BEHAVIOR_FIELDS}
    )


def affordability_report(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each user's assessed income with their expenses and report the main risk indicators.

    `disposable` is the monthly amount available for a new commitment.
    """
    return spending.assess_affordability(
        Tables(spark, tables_dir).read("ledger"), period
    )


def overdraft_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the running balance after each transaction and flag those that take the account into overdraft.

    Ledgers have no balance column, so it is reconstructed from the opening balance in booking order.
    """
    tables = Tables(spark, tables_dir)
    return balances.compute_running_balances(
        tables.read("ledger"), tables.read("opening_balances")
    )


def overdraft_spells(
    spark: SparkSession, tables_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List each period of consecutive days with a negative closing balance, with its peak overdraft and fees.

    Long or large overdrafts indicate financial stress, whereas an intraday dip does not.
    """
    tables = Tables(spark, tables_dir)
    closing_balances = balances.compute_daily_closing_balances(
        tables.read("ledger"), tables.read("opening_balances"), period
    )
    return balances.overdraft_spells(closing_balances)
