"""Per-user income metrics: amount, stability and sources.

Ledger rows are aggregated by day or month before any per-user window is applied, so window partition size is bounded
by the date range rather than by the number of rows in an account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import compute_once, first_matching_label
from ledgerloom.functions.dates import (
    DEFAULT_PERIOD,
    Period,
    to_utc_date,
    utc_month_start,
)
from ledgerloom.functions.feed_text import payer
from ledgerloom.functions.money import ratio, sample_stddev, squared_pence, total
from ledgerloom.skew import SkewAwareGroups

# Range of the median gap between pay days for each cadence, and the minimum number of pay days needed to infer one.
CADENCE_DAY_RANGES = {"weekly": (6, 8), "fortnightly": (13, 15), "monthly": (27, 33)}
MIN_PAY_DAYS = 3

# Exclusive upper bound on the coefficient of variation (standard deviation / mean) for each stability level.
STABILITY_THRESHOLDS = {"high": 0.15, "medium": 0.35}


def aggregate_monthly_totals(
    ledger: DataFrame, period: Period, **measures: Column
) -> DataFrame:
    """Aggregate `measures` for every user in the ledger and every `month` of the period, zero-filling empty months."""
    sparse_totals = ledger.groupBy(
        "user_id", F.when(period.contains(), utc_month_start()).alias("month")
    ).agg(
        F.struct(*(expr.alias(name) for name, expr in measures.items())).alias("totals")
    )
    map_entry = F.when(F.col("month").isNotNull(), F.struct("month", "totals"))
    return (
        sparse_totals.groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_month"))
        .withColumn("month", F.explode(F.lit(period.month_starts)))
        .withColumn("totals", F.try_element_at("by_month", "month"))
        .select(
            "user_id",
            "month",
            *(F.coalesce(f"totals.{name}", F.lit(0)).alias(name) for name in measures),
        )
    )


def monthly_cashflow(ledger: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return inflows and outflows per user and month. Foreign-currency rows are counted, not converted."""
    is_credit, is_debit = (
        side & terms.is_home_currency()
        for side in (terms.is_credit(), terms.is_debit())
    )
    is_income = F.col("is_income").eqNullSafe(True)
    is_flagged = terms.has_flag(*terms.SUSPICIOUS_FLAGS)
    return aggregate_monthly_totals(
        ledger,
        period,
        income=total("amount", is_credit & is_income),
        other_credits=total("amount", is_credit & ~is_income),
        spending=total(terms.size(), is_debit & ~is_flagged),
        flagged_outflow=total(terms.size(), is_debit & is_flagged),
        foreign_rows=F.count_if(
            F.col("amount").isNotNull() & ~terms.is_home_currency().eqNullSafe(True)
        ),
    )


def compute_monthly_income(
    ledger: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    return aggregate_monthly_totals(
        ledger, period, income=total("amount", terms.is_income(period))
    )


def compute_income_profile(monthly_income: DataFrame) -> DataFrame:
    """Compute summary statistics of each user's monthly income. `variance_percent` is the coefficient of variation."""
    month_count = F.count("*")
    total_income = total("income")
    stddev = sample_stddev(month_count, total_income, F.sum(squared_pence("income")))
    return (
        monthly_income.groupBy("user_id")
        .agg(
            total_income.alias("total_income"),
            ratio(total_income, month_count).alias("average_income"),
            F.when(F.min("income") == F.max("income"), 0.0)
            .otherwise(stddev)
            .alias("deviation"),
            F.min("income").alias("lowest_total"),
            F.max("income").alias("highest_total"),
            F.count_if(F.col("income") == 0).cast("int").alias("silent_months"),
        )
        .withColumn(
            "variance_percent", ratio(100 * F.col("deviation"), "average_income")
        )
    )


def compute_trailing_income(monthly_income: DataFrame) -> DataFrame:
    """Compute rolling income and stability metrics as of each month end.

    The lender assessment is the lower of the 3-month and 6-month averages, so it reflects a fall in income sooner
    than a rise.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    window_3m = user_window.rowsBetween(-2, 0)
    window_6m = user_window.rowsBetween(-5, 0)
    avg_3m, avg_6m = (
        ratio(F.sum("income").over(w), F.count("*").over(w))
        for w in (window_3m, window_6m)
    )
    stddev = sample_stddev(
        F.count("*").over(window_6m),
        F.sum("income").over(window_6m),
        F.sum(squared_pence("income")).over(window_6m),
    )
    # Round off floating-point error so that a value exactly at a threshold compares as equal to it.
    variation = F.round(ratio(stddev, avg_6m), 12)
    stability_rules = {
        name: F.col("variation") < threshold
        for name, threshold in STABILITY_THRESHOLDS.items()
    }
    return (
        monthly_income.select(
            "user_id",
            "month",
            "income",
            avg_3m.alias("income_true_last_3mo"),
            F.least(avg_3m, avg_6m).alias("income_lender_assess_6mo"),
            (F.min("income").over(window_6m) > 0).alias("income_regular"),
            variation.alias("variation"),
        )
        .withColumn(
            "income_stability",
            first_matching_label(
                stability_rules | {"low": F.col("variation").isNotNull()}
            ),
        )
        .drop("variation")
    )


def income_silences(
    ledger: DataFrame, period: Period = DEFAULT_PERIOD, min_days: int = 35
) -> DataFrame:
    """Find income gaps of at least `min_days`, with the income received on the day that ended each gap."""
    pay_day = F.when(F.col("day").isNotNull(), F.struct("day", "next_income"))
    end_sentinel = F.struct(
        F.lit(period.end).alias("day"), F.lit(None).alias("next_income")
    )
    gap_start = F.date_add(
        F.lag("day").over(Window.partitionBy("user_id").orderBy("day")), 1
    )
    return (
        ledger.groupBy(
            "user_id", F.when(terms.is_income(period), to_utc_date()).alias("day")
        )
        .agg(total("amount").alias("next_income"))
        .groupBy("user_id")
        .agg(F.collect_list(pay_day).alias("pay_days"))
        .select("user_id", F.inline(F.concat("pay_days", F.array(end_sentinel))))
        .withColumn("first_day", F.coalesce(gap_start, F.lit(period.first_day)))
        .withColumns(
            {"last_day": F.date_sub("day", 1), "days": F.datediff("day", "first_day")}
        )
        .filter(F.col("days") >= min_days)
        .select("user_id", "first_day", "last_day", "days", "next_income")
    )


def with_payer(ledger: DataFrame) -> DataFrame:
    """Add the `payer` key extracted from the transaction text, dropping rows that have none."""
    return compute_once(ledger, payer=payer()).filter(F.col("payer").isNotNull())


def infer_pay_cadence(ledger: DataFrame, min_pay_days: int = MIN_PAY_DAYS) -> DataFrame:
    """Infer the pay cadence for each user and payer from the median gap between pay days."""
    earnings = with_payer(
        ledger.filter(terms.is_credit() & F.col("is_income") & terms.has_timestamp())
    )
    previous_day = F.lag("day").over(
        Window.partitionBy("user_id", "payer").orderBy("day")
    )
    cadence_rules = {
        name: F.col("median_gap").between(*bounds)
        for name, bounds in CADENCE_DAY_RANGES.items()
    }
    return (
        earnings.select("user_id", "payer", to_utc_date().alias("day"))
        .distinct()
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("user_id", "payer")
        .agg(F.count("*").alias("pay_days"), F.median("gap").alias("median_gap"))
        .withColumn(
            "cadence",
            first_matching_label(
                {"irregular": F.col("pay_days") < min_pay_days} | cadence_rules,
                "irregular",
            ),
        )
    )


def income_spikes(
    ledger: DataFrame, min_multiple: int = 3, top_n: int = 3
) -> DataFrame:
    """Return each user's `top_n` largest credits that are at least `min_multiple` times their exact median credit."""
    credits = ledger.filter(terms.is_credit() & terms.is_home_currency()).select(
        "user_id", "txn_id", "amount"
    )
    rank = F.col("spike_rank")
    is_median_row = F.abs(2 * rank - F.col("credits") - 1) <= 1

    # A single ranking yields both the top credits and the median rows, leaving at most `top_n` + 2 rows per user.
    return (
        SkewAwareGroups.of(credits, "user_id")
        .numbered((F.desc("amount"), "txn_id"), "spike_rank")
        .overall(credits=F.count("*"))
        .rows.filter((rank <= top_n) | is_median_row)
        .withColumn(
            "median",
            F.avg(F.when(is_median_row, F.col("amount"))).over(
                Window.partitionBy("user_id")
            ),
        )
        .filter((rank <= top_n) & (F.col("amount") >= min_multiple * F.col("median")))
        .select(
            "user_id",
            rank.cast("int"),
            "txn_id",
            "amount",
            F.col("median").cast("double").alias("median_credit"),
            ratio("amount", "median").alias("multiple"),
        )
    )


def income_events(ledger: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return each income payment with its day, payer and source group (formal, informal or government)."""
    group_rules = {
        "formal": terms.has_source("platform", "agency"),
        "government": terms.has_source("govt"),
    }
    return ledger.filter(terms.is_income(period)).select(
        "user_id",
        "txn_id",
        "timestamp",
        to_utc_date().alias("day"),
        "amount",
        first_matching_label(group_rules, default="informal").alias("source_group"),
        F.coalesce(payer(), F.lit("(unnamed)")).alias("payer"),
    )


def income_sources(events: DataFrame) -> DataFrame:
    """Aggregate `income_events` by user, source group and payer, with each row's share of the user's income."""
    agg_exprs = (
        F.count("*").alias("payments"),
        total("amount").alias("total"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max_by("amount", F.struct(*terms.TRANSACTION_SORT_KEYS)).alias("last_amount"),
    )
    return (
        SkewAwareGroups.of(events, "user_id")
        .apply(
            lambda df: df.groupBy("user_id", "source_group", "payer").agg(*agg_exprs)
        )
        .overall(income=F.sum("total"))
        .rows.withColumn("share", ratio("total", "income"))
        .select(
            "user_id",
            "source_group",
            "payer",
            "payments",
            "total",
            "share",
            "first_day",
            "last_day",
            "last_amount",
        )
    )


def source_lists(sources: DataFrame) -> DataFrame:
    """Rank payers by name within each user and source group, returning one row per payer with a 1-based `rank`."""
    groups = SkewAwareGroups.of(
        sources.select("user_id", "source_group", "payer"), "user_id", "source_group"
    )
    return groups.numbered(["payer"], "rank").rows.select(
        "user_id", "source_group", "rank", "payer"
    )


def disguised_peer_income(
    ledger: DataFrame, min_months: int = 3, max_spread_percent: int = 25
) -> DataFrame:
    """Find peers whose transfers to a user resemble a salary, with similar totals in at least `min_months` months."""
    transfers = ledger.filter(
        terms.affects_balance()
        & terms.is_credit()
        & terms.has_source(*terms.PEER_SOURCES)
    )
    return (
        with_payer(transfers)
        .groupBy("user_id", "payer", utc_month_start())
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("total"),
            F.count("risk_flag").alias("flagged"),
        )
        .groupBy("user_id", "payer")
        .agg(
            F.count("*").alias("paid_months"),
            F.sum("payments").alias("payments"),
            total("total").alias("total"),
            F.sum("flagged").alias("flagged"),
            (F.max("total") * 100 <= F.min("total") * (100 + max_spread_percent)).alias(
                "steady"
            ),
        )
        .filter(F.col("steady") & (F.col("paid_months") >= min_months))
        .drop("steady")
    )
