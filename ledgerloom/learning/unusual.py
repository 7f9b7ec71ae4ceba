"""Unsupervised anomaly detection that ranks transactions by deviation from their account's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import first_matching_label
from ledgerloom.functions.dates import SECONDS_PER_DAY, second_of_day
from ledgerloom.functions.feed_text import payer
from ledgerloom.skew import SkewAwareGroups

_NUM_TIME_BUCKETS = 6

# Amounts are compared on a log scale, rounded to whole thousandths so that their sums are exact.
_LOG_SCALE = 1_000

# Minimum standard deviation of a counterparty's log amounts, which allows some variation even if none was observed.
_MIN_STDDEV = 0.15 * _LOG_SCALE

# Degrees of freedom of the heavy-tailed Student's t-distribution used to score amounts.
_DEGREES_OF_FREEDOM = 4


def score_anomalies(statements: DataFrame) -> DataFrame:
    """Return each row's amount, counterparty and time-of-day surprisal, their sum as `score`, and its rank per account.

    Surprisal is the negative log-likelihood of a value relative to the account's most likely value. Baselines are
    leave-one-out, so an outlier cannot mask itself. Counterparties with few rows fall back on the account-level mean
    and variance.
    """
    log_amount = F.col("log_size")
    time_bucket = F.col("part_of_day")
    features = statements.select(
        "txn_id",
        "user_id",
        "amount",
        F.concat_ws(" ", F.signum("amount").cast("string"), "currency", payer()).alias(
            "party"
        ),
        F.round(F.log(terms.size()) * _LOG_SCALE).alias("log_size"),
        (second_of_day() * _NUM_TIME_BUCKETS / SECONDS_PER_DAY)
        .cast("int")
        .alias("part_of_day"),
    )

    def build_moment_aggs(level: str) -> dict[str, Column]:
        return {
            f"{level}_rows": F.count("*"),
            f"{level}_sized": F.count(log_amount),
            f"{level}_sum": F.sum(log_amount),
            f"{level}_squares": F.sum(log_amount * log_amount),
        }

    bucket_counts = {
        f"part_{index}": F.count_if(time_bucket == index)
        for index in range(_NUM_TIME_BUCKETS)
    }
    accounts = (
        SkewAwareGroups.of(features, "user_id")
        .overall(**build_moment_aggs("user"), **bucket_counts)
        .overall("party", **build_moment_aggs("party"))
        .overall(top_party=F.max("party_rows"))
    )

    surprisal_exprs = {
        "amount": _amount_surprisal(log_amount),
        "party": F.log(F.col("top_party") / F.col("party_rows")),
        "timing": F.log(
            F.greatest(*bucket_counts) / F.get(F.array(*bucket_counts), time_bucket)
        ),
    }
    surprisal_cols = {kind: F.col(f"{kind}_surprise") for kind in surprisal_exprs}
    max_surprisal = F.greatest(*surprisal_cols.values())
    reason = first_matching_label(
        {
            kind: (value == max_surprisal) & (value > 0)
            for kind, value in surprisal_cols.items()
        }
    )

    def add_score(df: DataFrame) -> DataFrame:
        components = (
            F.round(F.coalesce(value, F.lit(0)), 4).alias(f"{kind}_surprise")
            for kind, value in surprisal_exprs.items()
        )
        return df.select("txn_id", "user_id", "amount", *components).withColumns(
            {"score": F.round(sum(surprisal_cols.values()), 4), "reason": reason}
        )

    return (
        accounts.apply(add_score)
        .numbered((F.desc("score"), "txn_id"), "user_rank")
        .rows
    )


def _amount_surprisal(log_amount: Column) -> Column:
    def leave_one_out_moments(level: str) -> tuple[Column, Column, Column]:
        return (
            F.col(f"{level}_sized") - 1,
            F.col(f"{level}_sum") - log_amount,
            F.col(f"{level}_squares") - log_amount * log_amount,
        )

    (party_count, party_sum, party_sum_sq), (user_count, user_sum, user_sum_sq) = (
        leave_one_out_moments("party"),
        leave_one_out_moments("user"),
    )
    user_mean = F.try_divide(user_sum, user_count)
    user_variance = F.try_divide(user_sum_sq, user_count) - user_mean**2
    mean = F.coalesce(F.try_divide(party_sum, party_count), user_mean)
    variance = (party_sum_sq - party_sum * mean + user_variance) / (
        party_count + 1
    ) + _MIN_STDDEV**2
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p((log_amount - mean) ** 2 / variance / _DEGREES_OF_FREEDOM)
    )
