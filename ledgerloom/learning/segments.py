"""Cluster users into segments by their mix of income sources."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period
from ledgerloom.functions.money import ratio, total

SHARE_COLUMNS = tuple(f"{source}_share" for source in terms.EARNED_INCOME_SOURCES)


def income_mix(ledger: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return each user's share of earned income by source type."""
    shares = (
        ratio(total("amount", terms.has_source(source)), total("amount")).alias(name)
        for source, name in zip(terms.EARNED_INCOME_SOURCES, SHARE_COLUMNS, strict=True)
    )
    earnings = ledger.filter(
        terms.is_income(period) & terms.has_source(*terms.EARNED_INCOME_SOURCES)
    )
    return earnings.groupBy("user_id").agg(*shares)


def assign_segments(
    income_shares: DataFrame, seed: int, num_segments: int = 8
) -> DataFrame:
    """Add each user's `segment` using k-means clustering on the income shares."""
    if income_shares.isEmpty():
        return income_shares.withColumn("segment", F.lit(0))
    features = income_shares.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    return (
        KMeans(k=num_segments, seed=seed, predictionCol="segment")
        .fit(features)
        .transform(features)
        .drop("features")
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return the user count and mean income shares for each segment."""
    return assignments.groupBy("segment").agg(
        F.count("*").alias("users"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )
