"""Jobs for detecting suspicious fund flows within and across accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import flows, income, networks
from ledgerloom.sources.tables import Tables


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match inbound transfers to outbound transfers of nearly the same amount within two days.

    Round-tripping inflates an account's apparent activity and wealth.
    """
    return flows.round_trips(Tables(spark, tables_dir).read("ledger"))


def inflow_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum the outflows one to five days after each suspicious credit.

    Suspicious funds tend to leave an account quickly, and a generated ledger should show two or three such outflows.
    """
    return flows.inflow_followups(Tables(spark, tables_dir).read("ledger"))


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each refund to its original purchase, retaining unmatched refunds.

    A refund with no purchase in the preceding 30 days is either a generation error or disguised income.
    """
    return flows.match_refunds(Tables(spark, tables_dir).read("ledger"))


def trace_suspicious_funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each suspicious credit to the debits it funds, using first-in, first-out (FIFO) allocation.

    This shows an investigator whether the funds went to rent, cash withdrawals or another account.
    """
    return flows.trace_funds(Tables(spark, tables_dir).read("ledger"))


def disguised_peer_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find peers whose monthly transfers are stable enough to resemble a salary.

    Transfers are stable if they cover at least three months and the monthly totals differ by at most 25%.
    """
    return income.disguised_peer_income(Tables(spark, tables_dir).read("ledger"))


def payer_spelling_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster spelling variants of each counterparty within a ledger and pick the most frequent as the canonical name.

    No lookup table is required, so this also works for small merchants and individuals.
    """
    return networks.cluster_spellings(Tables(spark, tables_dir).spread("ledger"))


def suspicious_payer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of accounts that receive suspicious credits from shared payers.

    One flagged credit may be a coincidence; many accounts funded by the same few payers suggest organised fraud.
    """
    return networks.find_payer_rings(Tables(spark, tables_dir).read("ledger"))


def peer_risk_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the number of hops, via shared peers, from each account to an account with fake payroll.

    Accounts close to known fraud should be prioritised for review.
    """
    return networks.peer_risk_distance(Tables(spark, tables_dir).read("ledger"))
