"""Reconstruct account balances from opening balances and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import union_by_name
from ledgerloom.functions.dates import (
    DEFAULT_PERIOD,
    Period,
    is_before_date,
    to_utc_date,
)
from ledgerloom.functions.money import total
from ledgerloom.schemas import MONEY_TOTAL_TYPE
from ledgerloom.skew import SkewAwareGroups


def compute_running_balances(
    ledger: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Compute the balance after each transaction, and flag the transactions that take it below zero."""
    balance = F.col("balance")
    return (
        _group_with_running_balance(
            ledger.select("txn_id", "user_id", "timestamp", "amount", "currency"),
            opening_balances,
        )
        .rows.filter(terms.has_timestamp())
        .select(
            "txn_id",
            "user_id",
            balance.cast(MONEY_TOTAL_TYPE),
            (balance < 0).alias("overdrawn"),
            ((balance < 0) & (balance - F.col("amount") >= 0)).alias("breach"),
        )
    )


def find_unjustified_overdraft_fees(
    ledger: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """The overdraft fees before which the account had never been below zero, with its balance and lowest balance."""
    is_fee = terms.is_debit() & terms.has_flag("overdraft_fee")
    txns = ledger.select(
        "txn_id", "user_id", "timestamp", "amount", "currency", is_fee.alias("is_fee")
    )
    balance_before = F.when(
        terms.has_timestamp(), F.col("balance") - F.col("amount")
    ).cast(MONEY_TOTAL_TYPE)
    with_max_overdraft = (
        _group_with_running_balance(txns, opening_balances)
        .running(terms.TRANSACTION_SORT_KEYS, maxima={"deepest": -balance_before})
        .rows
    )
    return with_max_overdraft.filter("is_fee AND deepest <= 0").select(
        *txns.columns[:4],
        balance_before.alias("balance_before"),
        (-F.col("deepest")).alias("lowest_before"),
    )


def _group_with_running_balance(
    ledger: DataFrame, opening_balances: DataFrame
) -> SkewAwareGroups:
    """Group balance-affecting rows by user and add the running `balance` after each row."""
    # Union the opening balance as a row with a null timestamp, which sorts first and avoids a join.
    opening_entries = opening_balances.select(
        "user_id", F.col("balance").alias("amount")
    )
    entries = union_by_name(
        [ledger.filter(terms.affects_balance()).drop("currency"), opening_entries]
    )
    return SkewAwareGroups.of(entries, "user_id").running(
        terms.TRANSACTION_SORT_KEYS, sums={"balance": F.col("amount")}
    )


def compute_daily_closing_balances(
    ledger: DataFrame, opening_balances: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each user's `close` and bank `fees` for every `day` in the period on which the balance is set or changes.

    A closing balance is valid through `held_until`, inclusive. The opening balance and all transactions before the
    period are assigned to its first day.
    """
    first_day = F.lit(period.first_day)
    is_included = terms.affects_balance() & is_before_date(period.end)
    is_fee = (
        is_included
        & period.contains()
        & terms.is_debit()
        & terms.has_flag(*terms.DISTRESS_FLAGS)
    )
    entries = ledger.select(
        "user_id",
        F.greatest(F.when(is_included, to_utc_date()), first_day).alias("day"),
        F.when(is_included, F.col("amount")).alias("amount"),
        F.when(is_fee, terms.size()).alias("fee"),
        F.lit(True).alias("in_ledger"),
    )
    opening_entries = opening_balances.select(
        "user_id", first_day.alias("day"), F.col("balance").alias("amount")
    )
    day_window = Window.partitionBy("user_id").orderBy("day")
    return (
        union_by_name([entries, opening_entries])
        .groupBy("user_id", "day")
        .agg(
            total("amount").alias("net"),
            total("fee").alias("fees"),
            F.max("in_ledger").alias("in_ledger"),
        )
        .select(
            "user_id",
            "day",
            F.date_sub(
                F.coalesce(F.lead("day").over(day_window), F.lit(period.end)), 1
            ).alias("held_until"),
            F.sum("net").over(day_window).cast(MONEY_TOTAL_TYPE).alias("close"),
            "fees",
            F.max("in_ledger").over(Window.partitionBy("user_id")).alias("has_ledger"),
        )
        .filter("has_ledger")
        .drop("has_ledger")
    )


def overdraft_spells(closing_balances: DataFrame) -> DataFrame:
    """Return each run of consecutive overdrawn days, with its lowest closing balance and total fees.

    `closing_balances` is the output of `compute_daily_closing_balances`.
    """
    day_window = Window.partitionBy("user_id").orderBy("day")
    return (
        closing_balances.withColumn(
            "recoveries", F.count_if(F.col("close") >= 0).over(day_window)
        )
        .filter(F.col("close") < 0)
        .groupBy("user_id", "recoveries")
        .agg(
            F.min("day").alias("first_day"),
            F.max("held_until").alias("last_day"),
            (F.datediff(F.max("held_until"), F.min("day")) + 1).alias("days"),
            F.min("close").alias("lowest_close"),
            total("fees").alias("fees"),
        )
        .drop("recoveries")
    )
