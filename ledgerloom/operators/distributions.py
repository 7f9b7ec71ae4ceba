"""Compare the source type, amount and timing distributions of two ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import second_of_day, to_utc_date
from ledgerloom.functions.money import to_pence
from ledgerloom.operators.audits import EVERY, bucket_unknown_values
from ledgerloom.schemas import SOURCE_TYPES
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups

_MEASURES = ("amount", "date", "time", "gap")


def compare_distributions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compute row counts, the difference in row share, and Kolmogorov-Smirnov distances per source type and overall.

    The distances are exact. Rows are pre-aggregated to a count per distinct value, so only those counts are sorted.
    """
    combined = _select_comparison_columns(first, True).unionByName(
        _select_comparison_columns(second, False)
    )
    value_counts = materialize(_count_measure_values(combined), "value-counts")
    cumulative_counts = (
        SkewAwareGroups.of(value_counts, "source_type", "measure")
        .overall(first_total=F.sum("first"), second_total=F.sum("second"))
        .running(
            ["value"],
            sums={"first_so_far": F.col("first"), "second_so_far": F.col("second")},
        )
        .rows
    )
    cdf_diff = F.abs(
        F.try_divide("first_so_far", "first_total")
        - F.try_divide("second_so_far", "second_total")
    )

    def max_for_measure(measure: str, value: Column) -> Column:
        return F.max(F.when(F.col("measure") == measure, value))

    by_source = cumulative_counts.groupBy("source_type").agg(
        *(
            max_for_measure("rows", F.col(side)).alias(f"{side}_txns")
            for side in ("first", "second")
        ),
        *(
            max_for_measure(measure, cdf_diff).alias(f"{measure}_distance")
            for measure in _MEASURES
        ),
    )
    # At most 15 rows remain. Include the overall row even if both ledgers are empty.
    overall_row = first.sparkSession.range(1, numPartitions=1).select(
        F.lit(EVERY).alias("source_type")
    )
    by_source = by_source.join(overall_row, "source_type", "full").fillna(
        0, ["first_txns", "second_txns"]
    )
    global_window = Window.partitionBy()
    shares = [
        F.try_divide(name, F.max(name).over(global_window))
        for name in ("first_txns", "second_txns")
    ]
    mix_distance = F.when(
        F.col("source_type") == EVERY, F.sum("gap").over(global_window) / 2
    ).otherwise(F.col("gap"))
    return by_source.withColumn("gap", F.abs(shares[0] - shares[1])).select(
        *by_source.columns[:3],
        mix_distance.alias("mix_distance"),
        *by_source.columns[3:],
    )


def _select_comparison_columns(ledger: DataFrame, is_first: bool) -> DataFrame:
    return ledger.select(
        F.lit(is_first).alias("is_first"),
        "user_id",
        bucket_unknown_values("source_type", SOURCE_TYPES),
        F.when(terms.is_home_currency(), to_pence("amount")).alias("amount"),
        F.unix_date(to_utc_date()).cast("bigint").alias("date"),
        second_of_day().alias("time"),
        F.lit(0).cast("bigint").alias("rows"),
    )


def _count_measure_values(combined: DataFrame) -> DataFrame:
    """Count occurrences of each `value` per `measure` and source type in the `first` and `second` ledgers."""
    group_keys = ("source_type", "measure", "value")
    count_exprs = F.count_if("is_first").alias("first"), F.count_if(
        ~F.col("is_first")
    ).alias("second")
    source_rollup = F.explode(F.array("source_type", F.lit(EVERY)))
    unpivoted = combined.unpivot(
        ["is_first", "source_type"],
        ["amount", "date", "time", "rows"],
        "measure",
        "value",
    )
    value_counts = (
        unpivoted.dropna(subset="value")
        .groupBy(*group_keys)
        .agg(*count_exprs)
        .withColumn("source_type", source_rollup)
    )

    txn_dates = combined.select("is_first", "user_id", "source_type", "date").dropna(
        subset="date"
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("is_first", "user_id", "source_type").orderBy("date")
    )
    gaps = (
        txn_dates.withColumn("source_type", source_rollup)
        .distinct()
        .withColumn("value", F.col("date") - previous_date)
    )
    gap_counts = (
        gaps.withColumn("measure", F.lit("gap"))
        .dropna(subset="value")
        .groupBy(*group_keys)
        .agg(*count_exprs)
    )
    return (
        value_counts.groupBy(*group_keys)
        .agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
        .union(gap_counts)
    )
