"""Per-user spend ratios, expense profiles and affordability metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import first_matching_label
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period, utc_month_start
from ledgerloom.functions.money import ratio, total
from ledgerloom.operators.counterparties import match_counterparties

# Expected range of spending in a realistic ledger, as a percentage of income.
SPENDING_PERCENT_RANGE = (70, 90)


def classify_spending(
    income: Column,
    spending: Column,
    percent_range: tuple[int, int] = SPENDING_PERCENT_RANGE,
) -> Column:
    """Classify spending against an inclusive percentage range of income, using exact decimal comparisons."""
    min_percent, max_percent = percent_range
    rules = {
        "no_income": income == 0,
        "below": spending * 100 < income * min_percent,
        "above": spending * 100 > income * max_percent,
    }
    return first_matching_label(rules, default="within")


def compute_spend_ratio(
    ledger: DataFrame,
    period: Period = DEFAULT_PERIOD,
    percent_range: tuple[int, int] = SPENDING_PERCENT_RANGE,
) -> DataFrame:
    """Compute each user's spending-to-income ratio and classify it against `percent_range`."""
    totals = ledger.groupBy("user_id").agg(
        total("amount", terms.is_income(period)).alias("income"),
        total(terms.size(), terms.is_spending(period)).alias("spending"),
    )
    income = F.col("income")
    spending = F.col("spending")
    return totals.withColumns(
        {
            "ratio": ratio(spending, income),
            "band": classify_spending(income, spending, percent_range),
        }
    )


def expense_profile(
    ledger: DataFrame, counterparties: DataFrame, min_months: int = 3
) -> DataFrame:
    """Return each user's `spend_categories`, `regular_obligations` and `financial_stress_signals` as sorted arrays.

    An obligation is a direct debit counterparty paid in at least `min_months` distinct months. Array sizes are
    bounded by the counterparty directory.
    """

    def merge_arrays(column_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column_name))))

    regular_biller = F.when(F.col("paid_months") >= min_months, F.col("biller"))
    return (
        match_counterparties(
            ledger,
            counterparties,
            text=F.when(terms.is_debit(), F.col("description_raw")),
        )
        .groupBy(
            "user_id",
            F.when(F.col("party.source_type") == "dd", F.col("party.name")).alias(
                "biller"
            ),
        )
        .agg(
            F.size(F.collect_set(utc_month_start())).alias("paid_months"),
            F.collect_set("party.category").alias("categories"),
            F.collect_set(
                F.when(terms.has_flag(*terms.STRESS_FLAGS), F.col("risk_flag"))
            ).alias("signals"),
        )
        .groupBy("user_id")
        .agg(
            merge_arrays("categories").alias("spend_categories"),
            F.sort_array(F.collect_list(regular_biller)).alias("regular_obligations"),
            merge_arrays("signals").alias("financial_stress_signals"),
        )
    )


def assess_affordability(
    ledger: DataFrame, period: Period = DEFAULT_PERIOD, recent_months: int = 3
) -> DataFrame:
    """Compute each user's monthly income, expenses and disposable income, along with credit risk indicators.

    Assessed income is the lower of the recent and full-period monthly averages.
    """
    recent_period = period.last(recent_months)
    is_spending = terms.is_spending(period)
    is_suspicious_credit = (
        terms.is_credit()
        & terms.is_home_currency()
        & terms.has_flag(*terms.SUSPICIOUS_FLAGS)
    )
    has_distress_flag = terms.has_flag(*terms.DISTRESS_FLAGS)
    distress_by_month = (
        F.count_if(has_distress_flag & Period(month, 1).contains()) > 0
        for month in period.month_starts
    )
    totals = ledger.groupBy("user_id").agg(
        total("amount", terms.is_income(period)).alias("income"),
        total("amount", terms.is_income(recent_period)).alias("recent_income"),
        total(terms.size(), is_spending).alias("spending"),
        total(terms.size(), is_spending & terms.has_source("dd")).alias("bills"),
        total(terms.size(), is_spending & terms.has_flag("gambling")).alias("gambled"),
        total("amount", is_suspicious_credit & period.contains()).alias(
            "suspicious_inflow"
        ),
        sum(has_distress.cast("int") for has_distress in distress_by_month).alias(
            "distress_months"
        ),
    )
    num_months = F.lit(period.months)
    assessed_income = F.least(
        ratio("income", num_months), ratio("recent_income", F.lit(recent_period.months))
    )
    commitments = ratio("bills", num_months)
    other_spending = ratio(F.col("spending") - F.col("bills"), num_months)
    return totals.select(
        "user_id",
        assessed_income.alias("assessed_income"),
        commitments.alias("commitments"),
        other_spending.alias("other_spending"),
        (assessed_income - commitments - other_spending).alias("disposable"),
        ratio("gambled", "spending").alias("gambling_share"),
        "suspicious_inflow",
        "distress_months",
    )
