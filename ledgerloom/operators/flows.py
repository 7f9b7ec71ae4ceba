"""Operators that match related transactions and trace funds within an account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import first_matching_label, integer_divide
from ledgerloom.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, to_utc_date
from ledgerloom.functions.money import to_pence, total
from ledgerloom.operators.nearest import find_latest_in_range
from ledgerloom.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups

# A suspicious credit is expected to be followed by two or three outflows, one to five days later.
FOLLOWUP_DAY_RANGE = (1, 5)
FOLLOWUP_COUNT_RANGE = (2, 3)

# A round trip is an incoming transfer followed by an outgoing one of nearly the same amount within two days.
ROUND_TRIP_HOURS = 48
ROUND_TRIP_TOLERANCE_PERCENT = 5

_MAX_PENCE = 10**18


def round_trips(
    ledger: DataFrame,
    max_hours: int = ROUND_TRIP_HOURS,
    tolerance_percent: int = ROUND_TRIP_TOLERANCE_PERCENT,
) -> DataFrame:
    """Pair incoming transfers with later outgoing ones of a similar amount, keeping only mutual nearest matches."""
    if max_hours < 1 or not 0 <= tolerance_percent < 100:
        raise ValueError(
            "max_hours must be positive and tolerance_percent from 0 to 99."
        )
    is_incoming = terms.is_credit() & terms.has_source(*terms.PEER_SOURCES)
    is_outgoing = terms.is_debit() & terms.has_source("p2p")

    # Deduplicate identical transfers: ties resolve to the lowest id, so the others can never be paired.
    legs = materialize(
        ledger.filter(terms.has_timestamp() & (is_incoming | is_outgoing))
        .groupBy(
            "user_id", "currency", "amount", F.unix_micros("timestamp").alias("micros")
        )
        .agg(F.min("txn_id").alias("txn_id")),
        "transfers",
    )
    probe, target = F.col("probe"), F.col("target")
    return (
        _match_nearest_opposite_legs(legs, max_hours, tolerance_percent)
        .groupBy(
            "user_id",
            F.when(probe["amount"] > 0, probe).otherwise(target).alias("credit"),
            F.when(probe["amount"] > 0, target).otherwise(probe).alias("debit"),
        )
        .agg(F.count("*").alias("directions"))
        .filter(F.col("directions") == 2)
        .select(
            F.bitwise_not("credit.inverted_id").alias("credit_txn_id"),
            F.bitwise_not("debit.inverted_id").alias("debit_txn_id"),
            "user_id",
            F.col("credit.amount").alias("amount_in"),
            F.abs("debit.amount").alias("amount_out"),
            integer_divide(
                F.col("debit.micros") - F.col("credit.micros"), MICROS_PER_SECOND
            ).alias("gap_seconds"),
        )
    )


def _match_nearest_opposite_legs(
    legs: DataFrame, max_hours: int, tolerance_percent: int
) -> DataFrame:
    """Match each debit to the nearest earlier credit, and each credit to the nearest later debit, within tolerance.

    The as-of join only searches backward, so the forward search uses negated timestamps. It also breaks ties by the
    greatest target, so ids are bitwise inverted to make the lowest id win.
    """
    leg = F.struct(F.bitwise_not("txn_id").alias("inverted_id"), "amount", "micros")
    is_credit = terms.is_credit()
    micros = F.col("micros")
    pence = to_pence(terms.size())
    min_pct = 100 - tolerance_percent
    max_pct = 100 + tolerance_percent
    probes = legs.withColumns(
        {
            "probe": leg,
            "finds_credit": ~is_credit,
            "at": F.when(is_credit, -micros).otherwise(micros) - 1,
            "low": F.when(is_credit, _scale_ceil(pence, min_pct, 100)).otherwise(
                _scale_ceil(pence, 100, max_pct)
            ),
            "high": F.when(is_credit, _scale_floor(pence, max_pct, 100)).otherwise(
                _scale_floor(pence, 100, min_pct)
            ),
        }
    )
    targets = legs.withColumns(
        {
            "target": leg,
            "finds_credit": is_credit,
            "at": F.when(is_credit, micros).otherwise(-micros),
            "size": pence,
        }
    )
    join_keys = ["user_id", "currency", "finds_credit"]
    return find_latest_in_range(
        probes,
        targets,
        join_keys,
        max_hours * MICROS_PER_HOUR - 1,
        classes_per_octave=2,
    )


def _scale_floor(pence: Column, numerator: int, denominator: int) -> Column:
    return integer_divide(pence.cast("decimal(20,0)") * numerator, denominator)


def _scale_ceil(pence: Column, numerator: int, denominator: int) -> Column:
    return integer_divide(
        pence.cast("decimal(20,0)") * numerator + (denominator - 1), denominator
    )


def match_refunds(ledger: DataFrame, max_hours: int = 720) -> DataFrame:
    """Match each refund to the latest prior purchase of the same amount at the same merchant.

    If there is no exact match, fall back to the latest larger purchase and treat the refund as partial.
    """
    join_keys = ["user_id", "merchant_name", "currency"]
    is_refund = terms.is_credit() & terms.has_source("refund")
    refunds = materialize(
        ledger.filter(is_refund).select("txn_id", "timestamp", "amount", *join_keys),
        "refunds",
    )
    purchases = ledger.filter(
        terms.is_debit() & terms.has_source("pos") & terms.has_timestamp()
    )
    micros = F.unix_micros("timestamp")
    pence = to_pence(terms.size())
    is_exact = F.col("exact")

    probes = (
        refunds.filter(terms.has_timestamp())
        .withColumn("exact", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "at": micros,
                "low": pence,
                "high": F.when(is_exact, pence).otherwise(_MAX_PENCE),
            }
        )
        .withColumn("probe", F.struct("txn_id", "exact"))
    )
    targets = purchases.withColumns(
        {"at": micros, "size": pence, "target": F.col("txn_id")}
    )
    matches = (
        find_latest_in_range(probes, targets, join_keys, max_hours * MICROS_PER_HOUR)
        .select("probe.*", "target")
        .groupBy("txn_id")
        .agg(
            F.max_by("target", is_exact).alias("purchase_txn_id"),
            F.max(is_exact).alias("exact"),
        )
    )
    match_kind = first_matching_label(
        {"full": is_exact, "partial": ~is_exact}, default="none"
    )
    return refunds.join(matches, "txn_id", "left").select(
        "txn_id", "user_id", "amount", "purchase_txn_id", match_kind.alias("match_kind")
    )


def followup_window(day_range: tuple[int, int] = FOLLOWUP_DAY_RANGE) -> WindowSpec:
    """Return a range window over the follow-up days of each `day`, for a table with one row per user and day."""
    return (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(*day_range)
    )


def inflow_followups(
    ledger: DataFrame, day_range: tuple[int, int] = FOLLOWUP_DAY_RANGE
) -> DataFrame:
    """Return the count and total amount of outflows in the follow-up window of each suspicious credit."""
    daily_totals = (
        ledger.filter(terms.is_cash_out() | terms.is_suspicious_credit())
        .groupBy("user_id", to_utc_date().alias("day"))
        .agg(
            F.bool_or(terms.is_credit()).alias("has_credit"),
            F.count_if(terms.is_debit()).alias("debits"),
            total(terms.size(), terms.is_debit() & terms.is_home_currency()).alias(
                "spent"
            ),
        )
    )
    followup_totals = daily_totals.withColumns(
        {
            "followups": F.coalesce(
                F.sum("debits").over(followup_window(day_range)), F.lit(0)
            ),
            "outflow": F.coalesce(
                F.sum("spent").over(followup_window(day_range)), F.lit(0)
            ).cast(MONEY_TOTAL_TYPE),
        }
    ).filter("has_credit")
    suspicious_credits = ledger.filter(terms.is_suspicious_credit()).withColumn(
        "day", to_utc_date()
    )
    return (
        SkewAwareGroups.of(suspicious_credits, "user_id", "day")
        .attach(followup_totals.select("user_id", "day", "followups", "outflow"))
        .rows.select("txn_id", "user_id", "amount", "followups", "outflow")
        .withColumn("as_required", F.col("followups").between(*FOLLOWUP_COUNT_RANGE))
    )


def trace_funds(ledger: DataFrame) -> DataFrame:
    """Allocate each suspicious credit to the debits it funds, first in, first out (FIFO).

    Each credit and debit is an interval on its side's cumulative total, and an overlap is the amount funded. Every
    overlap begins at the start of an interval, so a single sweep that forward-fills the latest credit and debit
    finds all overlaps without a range join.
    """
    txns = ledger.filter(terms.affects_balance() & (F.col("amount") != 0)).select(
        "user_id",
        "txn_id",
        "timestamp",
        "amount",
        "source_type",
        terms.is_suspicious_credit().alias("suspicious"),
    )
    is_credit = terms.is_credit()
    abs_amount = terms.size()
    start = F.col("start")
    end = F.when(is_credit, F.col("came_in")).otherwise(F.col("went_out"))
    intervals_by_side = {
        "credit": F.when(is_credit, F.struct("end", "txn_id", "suspicious")),
        "debit": F.when(~is_credit, F.struct("end", "txn_id", "source_type")),
    }
    return (
        SkewAwareGroups.of(txns, "user_id")
        .attach(txns.filter("suspicious").select("user_id").distinct(), "left_semi")
        .running(
            terms.TRANSACTION_SORT_KEYS,
            sums={
                "came_in": F.when(is_credit, abs_amount),
                "went_out": F.when(~is_credit, abs_amount),
            },
        )
        .apply(lambda df: df.withColumns({"start": end - abs_amount, "end": end}))
        .running((start, "txn_id"), maxima=intervals_by_side)
        .rows.filter(
            F.col("credit.suspicious")
            & (F.col("credit.end") > start)
            & (F.col("debit.end") > start)
        )
        .select(
            F.col("credit.txn_id").alias("credit_txn_id"),
            F.col("debit.txn_id").alias("debit_txn_id"),
            "user_id",
            (F.least("credit.end", "debit.end") - start)
            .cast(MONEY_TYPE)
            .alias("funded"),
            F.col("debit.source_type").alias("debit_source_type"),
        )
    )


def is_rapid_outflow_input() -> Column:
    """Return a predicate for the rows that `find_rapid_outflows` depends on."""
    return terms.is_home_currency() & (
        terms.is_suspicious_credit() | terms.is_cash_out()
    )


def find_rapid_outflows(ledger: DataFrame, max_hours: int = 120) -> DataFrame:
    """Find suspicious credits followed by outflows of at least half their amount within `max_hours`.

    Each credit defines a threshold (`mark`): the account's cumulative outflow (`level`) at the time of the credit
    plus half its amount. A sweep in descending order of cumulative outflow then finds the first timestamp at which
    the threshold is reached, which is returned as `alert_at`.
    """
    is_credit = F.col("txn_id").isNotNull()
    cum_outflow = F.col("level")

    def sum_outflows_by_timestamp(df: DataFrame) -> DataFrame:
        credit_id = F.when(terms.is_credit(), F.col("txn_id")).alias("txn_id")
        return df.groupBy("user_id", "timestamp", credit_id).agg(
            total(terms.size()).alias("amount")
        )

    # Thresholds are doubled to avoid fractional pence. Outflows have a null id, so they sort before credits on ties.
    doubled_threshold = cum_outflow * 2 + F.when(is_credit, F.col("amount")).otherwise(
        0
    )
    outflow = F.when(
        ~is_credit, F.struct((-cum_outflow).alias("lowest_first"), "level", "timestamp")
    )
    elapsed_micros = F.unix_micros("reached.timestamp") - F.unix_micros("timestamp")
    return (
        SkewAwareGroups.of(ledger.filter(is_rapid_outflow_input()), "user_id")
        .apply(sum_outflows_by_timestamp)
        .running(
            terms.TRANSACTION_SORT_KEYS,
            sums={"level": F.when(is_credit, 0).otherwise(F.col("amount"))},
        )
        .apply(
            lambda df: df.withColumn(
                "level", cum_outflow.cast(MONEY_TOTAL_TYPE)
            ).withColumn("mark", doubled_threshold)
        )
        .running((F.desc("mark"), "txn_id"), maxima={"reached": outflow})
        .rows.filter(is_credit & (elapsed_micros <= max_hours * MICROS_PER_HOUR))
        .select(
            "txn_id",
            "user_id",
            F.col("amount").cast(MONEY_TYPE),
            F.col("reached.timestamp").alias("alert_at"),
            (F.col("reached.level") - cum_outflow)
            .cast(MONEY_TOTAL_TYPE)
            .alias("outflow"),
        )
    )
