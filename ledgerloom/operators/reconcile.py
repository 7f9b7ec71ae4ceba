"""Reconcile declared persona attributes with ledger transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import first_matching_label, union_by_name
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period, to_utc_date
from ledgerloom.functions.money import ratio, total
from ledgerloom.operators.counterparties import match_counterparties
from ledgerloom.operators.income import (
    MIN_PAY_DAYS,
    compute_income_profile,
    compute_monthly_income,
    infer_pay_cadence,
)
from ledgerloom.operators.personas import (
    UNKNOWN,
    normalize_text,
    get_latest_personas,
    parse_declared_cadences,
    get_declared_income,
    employer_words,
)
from ledgerloom.schemas import MONEY_TOTAL_TYPE
from ledgerloom.skew import skew_safe_join

# Maximum allowed deviation, in percent, of ledger income from the persona's declared income.
INCOME_TOLERANCE_PERCENT = 15


def is_within_tolerance(
    income: Column, expected: Column, tolerance_percent: int = INCOME_TOLERANCE_PERCENT
) -> Column:
    """Check whether `income` is within the tolerance of `expected` (inclusive), using exact decimal arithmetic."""
    return F.abs(income - expected) * 100 <= expected * tolerance_percent


def income_alignment(
    ledger: DataFrame,
    personas: DataFrame,
    period: Period = DEFAULT_PERIOD,
    tolerance_percent: int = INCOME_TOLERANCE_PERCENT,
) -> DataFrame:
    """Compare the level and volatility of observed and declared income for users who have both."""
    expected = (F.col("declared_average") * period.months).cast(MONEY_TOTAL_TYPE)
    return (
        compute_income_profile(compute_monthly_income(ledger, period))
        .join(get_declared_income(personas), "user_id")
        .select(
            "user_id",
            "total_income",
            expected.alias("expected_income"),
            is_within_tolerance(
                F.col("total_income"), expected, tolerance_percent
            ).alias("aligned"),
            F.col("variance_percent").alias("observed_variance_percent"),
            "declared_variance_percent",
        )
    )


def count_rows_per_user(personas: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count `persona_rows` and `ledger_rows` for every user in either table."""
    return (
        personas.select("user_id", F.lit(True).alias("is_persona"))
        .unionByName(ledger.select("user_id", F.lit(False).alias("is_persona")))
        .groupBy("user_id")
        .agg(
            F.count_if("is_persona").alias("persona_rows"),
            F.count_if(~F.col("is_persona")).alias("ledger_rows"),
        )
    )


def find_unmatched_users(personas: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the users who have a persona or a ledger, but not both."""
    problem = first_matching_label(
        {
            "no_ledger": F.col("ledger_rows") == 0,
            "no_persona": F.col("persona_rows") == 0,
        }
    )
    users = count_rows_per_user(personas, ledger).select(
        "user_id", problem.alias("problem"), "persona_rows", "ledger_rows"
    )
    return users.filter(F.col("problem").isNotNull())


def match_declared_events(
    personas: DataFrame, ledger: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match each declared income event to the nearest transaction of the same amount within `max_days` days."""
    declared = get_latest_personas(
        personas, F.col("income_streams.income_events_last_6_months").alias("events")
    )
    events = (
        declared.join(
            _distinct_ledger_users(ledger).withColumn("has_ledger", F.lit(True)),
            "user_id",
            "left",
        )
        .select(
            "user_id", "has_ledger", F.posexplode("events").alias("position", "event")
        )
        .filter(F.col("event").isNotNull())
    )
    # Deduplicate transactions by user, amount and day, and explode events over their date range to allow an equi-join.
    transactions = (
        ledger.filter(terms.affects_balance())
        .groupBy("user_id", "amount", to_utc_date().alias("day"))
        .agg(F.min("txn_id").alias("txn_id"))
    )
    unmatchable_reason = first_matching_label(
        {
            "incomplete": F.col("event.date").isNull() | F.col("event.amount").isNull(),
            "no_ledger": F.col("has_ledger").isNull(),
        }
    )
    candidate = F.when(
        F.col("txn_id").isNotNull(),
        F.struct(F.abs("day_offset"), "txn_id", "day_offset"),
    )
    match_status = F.when(F.col("best").isNull(), "not_found").otherwise("found")
    return (
        events.withColumn(
            "day_offset", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
        )
        .withColumns(
            {
                "amount": F.col("event.amount"),
                "day": F.date_add("event.date", "day_offset"),
            }
        )
        .join(transactions, ["user_id", "amount", "day"], "left")
        .groupBy("user_id", "position", unmatchable_reason.alias("obstacle"))
        .agg(F.min(candidate).alias("best"))
        .withColumn("status", F.coalesce("obstacle", match_status))
        .select("user_id", "position", "status", "best.txn_id", "best.day_offset")
    )


def verify_employers(
    ledger: DataFrame, personas: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the amount and share of each user's income whose description mentions a declared employer."""
    employers = employer_words(personas)
    income_txns = ledger.filter(terms.is_income(period)).withColumn(
        "text", F.upper("description_raw")
    )
    matched_words = F.filter(
        "employer_words", lambda word: F.col("text").contains(word)
    )
    mention_index = F.col("mention")
    totals = (
        skew_safe_join(income_txns, employers, "user_id", how="inner")
        .select(
            "user_id",
            "amount",
            F.posexplode_outer(matched_words).alias("mention", "word"),
        )
        .groupBy("user_id")
        .agg(
            F.size(F.collect_set("word")).alias("employers_seen"),
            total("amount", mention_index.isNull() | (mention_index == 0)).alias(
                "income"
            ),
            total("amount", mention_index == 0).alias("verified_income"),
        )
    )
    return (
        employers.join(_distinct_ledger_users(ledger), "user_id")
        .join(totals, "user_id", "left")
        .select(
            "user_id",
            F.size("employer_words").alias("employers"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("employers_seen", "income", "verified_income")
            ),
            ratio("verified_income", "income").alias("verified_share"),
        )
    )


def reconcile_spending_categories(
    ledger: DataFrame, personas: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Return each user's declared or observed spending categories, with the amount and share of total spending."""
    is_spend = terms.is_debit() & terms.is_home_currency()
    category = F.when(
        is_spend, F.coalesce(normalize_text("party.category"), F.lit(UNKNOWN))
    )
    observed = match_counterparties(
        ledger, counterparties, text=F.when(is_spend, F.col("description_raw"))
    ).select(
        "user_id",
        category.alias("category"),
        F.when(is_spend, terms.size()).alias("size"),
        F.lit(False).alias("declared"),
    )
    declared = (
        get_latest_personas(personas, "expense_behavior.spend_categories")
        .select("user_id", F.explode_outer("spend_categories").alias("category"))
        .withColumns({"category": normalize_text("category"), "declared": F.lit(True)})
    )
    # Rows with a null category only record that the user exists in that table. Window partition size is bounded by
    # the categories in the counterparty directory and the persona's own list.
    user_window = Window.partitionBy("user_id")
    return (
        union_by_name([observed, declared])
        .groupBy("user_id", "category")
        .agg(
            F.max("declared").alias("declared"),
            (~F.min("declared")).alias("observed"),
            total("size").alias("spent"),
        )
        .withColumns(
            {
                "share": ratio("spent", F.sum("spent").over(user_window)),
                "in_both": F.max("declared").over(user_window)
                & F.max("observed").over(user_window),
            }
        )
        .filter(F.col("in_both") & F.col("category").isNotNull())
        .select("user_id", "category", "declared", "spent", "share")
    )


def reconcile_payment_frequencies(ledger: DataFrame, personas: DataFrame) -> DataFrame:
    """Return each user's declared or observed pay cadences, with the number of payers that follow each one.

    Only payers with three or more pay days are counted, since a cadence cannot be inferred from fewer.
    """
    profiles = get_latest_personas(
        personas, F.array_distinct(parse_declared_cadences()).alias("cadences")
    )
    declared = profiles.select(
        "user_id", F.explode("cadences").alias("cadence"), F.lit(True).alias("declared")
    )
    observed = infer_pay_cadence(ledger).filter(F.col("pay_days") >= MIN_PAY_DAYS)
    return (
        union_by_name([declared, observed])
        .groupBy("user_id", "cadence")
        .agg(
            (F.count("declared") > 0).alias("declared"),
            F.count("payer").alias("payers"),
        )
        .join(
            profiles.join(_distinct_ledger_users(ledger), "user_id"),
            "user_id",
            "left_semi",
        )
    )


def _distinct_ledger_users(ledger: DataFrame) -> DataFrame:
    return ledger.select("user_id").distinct()
