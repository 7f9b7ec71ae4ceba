"""Single-pass data profiling to assess the diversity and realism of a data set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import utc_month_start
from ledgerloom.operators.income import with_payer

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_merchant_reach(ledger: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct users and raw descriptions per merchant, for each month and overall (period `all`).

    Monthly HyperLogLog sketches are merged for the overall estimate, so only sketches are shuffled. The default
    precision has a standard error of 0.8%.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), precision
        )

    year_month = F.substring_index(F.col("month").cast("string"), "-", 2)
    return (
        ledger.filter(F.col("merchant_name").isNotNull() & terms.has_timestamp())
        .groupBy("merchant_name", utc_month_start().alias("month"))
        .agg(
            F.count("*").alias("txns"),
            build_sketch("user_id").alias("users"),
            build_sketch("description_raw").alias("spellings"),
        )
        .withColumn("period", F.explode(F.array(year_month, F.lit("all"))))
        .groupBy("merchant_name", "period")
        .agg(
            F.sum("txns").alias("txns"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("users", "spellings")
            ),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate absolute amount quantiles per source type and direction, with a rank error of at most 1 / `accuracy`."""
    estimates = F.percentile_approx(terms.size(), list(QUANTILES.values()), accuracy)
    return (
        ledger.filter(terms.is_home_currency() & (F.col("amount") != 0))
        .groupBy(
            F.coalesce("source_type", F.lit("(none)")).alias("source_type"),
            F.when(terms.is_credit(), "in").otherwise("out").alias("direction"),
        )
        .agg(
            F.count("*").alias("txns"),
            F.max(terms.size()).alias("largest"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_payers(ledger: DataFrame, min_per_thousand: int = 5) -> DataFrame:
    """Return the payers that account for at least `min_per_thousand` per thousand credits with a named payer.

    Partial aggregation before the shuffle makes exact counting as cheap as a sketch.
    """
    counts = (
        with_payer(ledger.filter(terms.is_credit()))
        .groupBy("payer")
        .agg(F.count("*").alias("credits"))
    )
    with_total = counts.withColumn(
        "total_credits", counts.select(F.sum("credits")).scalar()
    )
    return with_total.filter(
        F.col("credits") * 1000 >= F.col("total_credits") * min_per_thousand
    )
