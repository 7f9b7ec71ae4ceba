"""Normalize the labels of a stored ledger and flag invalid or duplicate rows that a lender could not use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import all_matching_labels, first_matching_label
from ledgerloom.schemas import CURRENCIES, RISK_FLAGS, SOURCE_TYPES
from ledgerloom.skew import SkewAwareGroups

REPAIRABLE_COLUMNS = (
    "transaction_type",
    "currency",
    "source_type",
    "risk_flag",
    "is_income",
)
OUTCOME_KEPT = "kept"


def repair(ledger: DataFrame) -> DataFrame:
    """Add each row's repaired labels (`mended`), the names of the columns that `changed`, and its `outcome`.

    A row's outcome is `kept` unless it lacks a timestamp, a non-zero amount or a known currency, or duplicates a
    transaction with a lower `txn_id`.
    """
    repaired_labels = F.struct(
        first_matching_label(
            {"CREDIT": terms.is_credit(), "DEBIT": terms.is_debit()}
        ).alias("transaction_type"),
        _normalize_enum_value(
            F.upper("currency"), CURRENCIES, {"£": terms.HOME_CURRENCY}
        ).alias("currency"),
        _normalize_enum_value(F.lower("source_type"), SOURCE_TYPES, {}).alias(
            "source_type"
        ),
        _normalize_enum_value(
            F.lower("risk_flag"),
            RISK_FLAGS,
            {"unexplained_inflow": "unexplained inflow"},
        ).alias("risk_flag"),
        F.when(terms.is_debit(), False)
        .otherwise(F.col("is_income"))
        .alias("is_income"),
    )
    with_repairs = ledger.withColumns(
        {"mended": repaired_labels, "_currency": repaired_labels["currency"]}
    )
    dedup_groups = SkewAwareGroups.of(
        with_repairs, "user_id", "timestamp", "amount", "_currency", "description_raw"
    )
    rejection_rules = {
        "bad_timestamp": ~terms.has_timestamp(),
        "bad_amount": F.col("mended.transaction_type").isNull(),
        "bad_currency": F.col("_currency").isNull(),
        "repeat": F.col("txn_id") > F.col("_first"),
    }
    changed = all_matching_labels(
        {
            name: ~F.col(name).eqNullSafe(F.col("mended")[name])
            for name in REPAIRABLE_COLUMNS
        }
    )
    return dedup_groups.overall(_first=F.min("txn_id")).rows.select(
        *ledger.columns,
        "mended",
        changed.alias("changed"),
        first_matching_label(rejection_rules, default=OUTCOME_KEPT).alias("outcome"),
    )


def apply_repaired_labels(repaired: DataFrame) -> DataFrame:
    return repaired.withColumns(
        {name: F.col("mended")[name] for name in REPAIRABLE_COLUMNS}
    ).drop("mended")


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Count the `rows` per outcome and per changed column."""
    outcome = F.struct(
        F.lit("outcome").alias("measure"), F.col("outcome").alias("name")
    )
    changes = F.transform(
        "changed",
        lambda name: F.struct(F.lit("changed").alias("measure"), name.alias("name")),
    )
    return (
        repaired.select(F.inline(F.array_append(changes, outcome)))
        .groupBy("measure", "name")
        .agg(F.count("*").alias("rows"))
    )


def _normalize_enum_value(
    text: Column, allowed_values: tuple[str, ...], aliases: dict[str, str]
) -> Column:
    text = F.trim(text)
    alias_cases = (
        F.when(text == alias, canonical) for alias, canonical in aliases.items()
    )
    return F.coalesce(F.when(text.isin(*allowed_values), text), *alias_cases)
