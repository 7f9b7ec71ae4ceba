"""Rescale ledger amounts so that totals match the values declared by each persona.

Each user's transactions are grouped into pools: one per month of income, and one for all spending. Each pool is
assigned a target total, and its rows are scaled by a common factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period, utc_month_start
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.functions.money import from_pence, to_pence
from ledgerloom.operators.personas import get_declared_income
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups

# Target spending well inside the allowed range of 70-90% of income, to leave a margin for rounding.
SPENDING_SHARE_RANGE = (0.75, 0.85)

# Maximum fraction by which an active month (one with income) may be scaled below the mean of active months.
_MAX_INCOME_DROP = 0.9

# Sentinel ID. Income pool IDs are the offset in days from the start of the period to the start of their month.
_SPENDING_POOL_ID = -1


def calibrate(
    ledger: DataFrame, personas: DataFrame, seed: int, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Add `new_amount`, scaled so that income matches the declared mean and standard deviation.

    Spending is scaled to a plausible share of income. Amounts are unchanged for users with no income or no declared
    average, and for rows outside any pool.
    """
    month_offset_days = F.datediff(utc_month_start(), F.lit(period.first_day))
    pool_id = F.when(terms.is_income(period), month_offset_days).when(
        terms.is_spending(period), _SPENDING_POOL_ID
    )
    pooled_df = ledger.withColumns(
        {"pool": pool_id, "pence": to_pence(terms.size()).cast("double")}
    )
    targets_df = materialize(
        _compute_pool_targets(pooled_df, personas, seed, period), "calibration"
    )
    pools = SkewAwareGroups.of(
        pooled_df.filter(F.col("pool").isNotNull()), "user_id", "pool"
    ).attach(targets_df)
    scaled_amount = from_pence((F.col("new_pence") * F.signum("amount")).cast("bigint"))
    new_amount = F.when(F.col("target").isNull(), F.col("amount")).otherwise(
        scaled_amount
    )
    unpooled_df = ledger.filter(pool_id.isNull()).withColumn(
        "new_amount", F.col("amount")
    )
    return unpooled_df.unionByName(
        _allocate_amounts(pools).select(*ledger.columns, new_amount.alias("new_amount"))
    )


def _compute_pool_targets(
    pooled_df: DataFrame, personas: DataFrame, seed: int, period: Period
) -> DataFrame:
    """Compute the target total in pence (`target`) and row count (`rows`) for each pool to be scaled."""
    average, stddev = (
        F.col(name).cast("double") * 100
        for name in ("declared_average", "declared_deviation")
    )
    pool_totals_df = (
        pooled_df.filter(F.col("pool").isNotNull())
        .groupBy("user_id", "pool")
        .agg(F.sum("pence").alias("pence"), F.count("*").alias("rows"))
        .repartition("user_id")
        .join(
            get_declared_income(personas).filter(F.col("declared_average") > 0),
            "user_id",
        )
        .withColumns(
            {
                "average": average,
                "deviation": stddev,
                "earned": F.col("pool") != _SPENDING_POOL_ID,
            }
        )
    )
    is_income_pool = F.col("earned")
    spending = (
        F.col("average")
        * period.months
        * SeededRandom(seed, "user_id").uniform("spending", *SPENDING_SHARE_RANGE)
    )
    return (
        _add_monthly_targets(pool_totals_df, period.months)
        .withColumn(
            "target", F.rint(F.when(is_income_pool, F.col("aim")).otherwise(spending))
        )
        .withColumn("earns", F.max(is_income_pool).over(Window.partitionBy("user_id")))
        .filter("earns")
        .select("user_id", "pool", "target", "rows")
    )


def _add_monthly_targets(pool_totals_df: DataFrame, months: int) -> DataFrame:
    """Add the unrounded target total (`aim`) for each income pool.

    Each month's residual (its difference from the mean) is scaled so that the standard deviation matches the declared
    one. If all months are equal, an upward trend is used instead. Months with no income stay at zero and account for
    part of the variance.
    """
    ordered_window = Window.partitionBy("user_id", "earned").orderBy("pool")
    window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    average = F.col("average")
    stddev = F.col("deviation")
    pence = F.col("pence")
    residual = F.col("swing")
    active_months = F.count("*").over(window)
    mean = average * months / active_months

    observed, trend = (
        value - F.avg(value).over(window) for value in (pence, F.col("pool"))
    )
    residual_expr = F.when(
        F.min(pence).over(window) == F.max(pence).over(window), trend
    ).otherwise(observed)
    baseline_sum_squares = (
        active_months * (mean - average) ** 2 + (months - active_months) * average**2
    )
    target_sum_squares = F.greatest(
        (months - 1) * stddev**2 - baseline_sum_squares, F.lit(0.0)
    )
    scale = F.least(
        F.sqrt(
            F.try_divide(target_sum_squares, F.sum(residual * residual).over(window))
        ),
        F.try_divide(_MAX_INCOME_DROP * mean, -F.min(residual).over(window)),
    )
    rescaled = mean + residual * F.coalesce(scale, F.lit(0))
    proportional = mean * pence / F.avg(pence).over(window)
    monthly_target = F.when(stddev >= 0, rescaled).otherwise(proportional)
    return pool_totals_df.withColumn("swing", residual_expr).withColumn(
        "aim", monthly_target
    )


def _allocate_amounts(pools: SkewAwareGroups) -> DataFrame:
    """Add `new_pence`, rounding the cumulative sum rather than each row so that a pool of any size meets its target.

    Each row gets at least one penny if the target is large enough. The scale factor is therefore the minimum, over
    all k, of the factor that fits the k largest rows into the target after reserving that minimum for the other rows.
    """
    target = F.col("target")
    pence = F.col("pence")
    row_count = F.col("rows")
    cumsum = F.col("so_far")
    min_pence = (target >= row_count).cast("int")
    ranked = pools.running(
        (F.desc("pence"), "txn_id"), sums={"so_far": pence, "place": F.lit(1)}
    )
    with_scale = ranked.overall(
        fit=F.min((target - min_pence * (row_count - F.col("place"))) / cumsum)
    )
    scaled_cumsum, prev_scaled_cumsum = (
        F.floor(F.col("fit") * total + 0.5) for total in (cumsum, cumsum - pence)
    )
    return with_scale.rows.withColumn(
        "new_pence", F.greatest(scaled_cumsum - prev_scaled_cumsum, min_pence)
    )
