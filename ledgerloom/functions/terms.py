"""Ledger row predicates that define income, spending and suspicious activity for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.dates import Period

HOME_CURRENCY = "GBP"

EARNED_INCOME_SOURCES = (
    "platform",
    "agency",
    "tuition",
    "govt",
    "cash_deposit",
    "cheque",
)
PEER_SOURCES = ("p2p", "fraud_like")
CASH_OUT_SOURCES = ("atm", "pos", "p2p")

SUSPICIOUS_INFLOW_FLAGS = ("unexplained inflow", "fraud_like")
SUSPICIOUS_FLAGS = (*SUSPICIOUS_INFLOW_FLAGS, "synthetic_loop")
DISTRESS_FLAGS = ("bounced_dd", "overdraft_fee")
STRESS_FLAGS = (*DISTRESS_FLAGS, "gambling")

TRANSACTION_SORT_KEYS = ("timestamp", "txn_id")


def is_credit() -> Column:
    return F.col("amount") > 0


def is_debit() -> Column:
    return F.col("amount") < 0


def size() -> Column:
    """Return the absolute transaction amount."""
    return F.abs("amount")


def has_timestamp() -> Column:
    return F.col("timestamp").isNotNull()


def is_home_currency() -> Column:
    """Match home-currency rows. Only these count toward monetary totals; other currencies are never converted."""
    return F.col("currency") == HOME_CURRENCY


def has_source(*source_types: str) -> Column:
    return F.col("source_type").isin(*source_types)


def has_flag(*flags: str) -> Column:
    """Match any of the given risk flags. A null flag gives false rather than null, so the result is safe to negate."""
    return F.col("risk_flag").isNotNull() & F.col("risk_flag").isin(*flags)


def affects_balance() -> Column:
    return is_home_currency() & has_timestamp() & F.col("amount").isNotNull()


def is_income(period: Period) -> Column:
    return is_credit() & F.col("is_income") & is_home_currency() & period.contains()


def is_spending(period: Period) -> Column:
    """Match home-currency debits in the period, excluding suspicious pass-through transactions."""
    return (
        is_debit()
        & ~has_flag(*SUSPICIOUS_FLAGS)
        & is_home_currency()
        & period.contains()
    )


def is_suspicious_credit() -> Column:
    return is_credit() & has_timestamp() & has_flag(*SUSPICIOUS_INFLOW_FLAGS)


def is_cash_out() -> Column:
    """Match debits initiated by the account holder: withdrawals, purchases and transfers."""
    return is_debit() & has_timestamp() & has_source(*CASH_OUT_SOURCES)
