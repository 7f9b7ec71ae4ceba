"""Generate baseline bank transactions for personas.

Each payment series is exploded into payments within its persona's partition, so the generated rows are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import literal_map
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period, timestamp_from_date
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.functions.feed_text import normalize_words
from ledgerloom.functions.money import from_pence
from ledgerloom.generation.series import build_payment_series
from ledgerloom.schemas import GAMBLING_MCC, GENERAL_RETAIL_MCC, TRANSACTION_FIELDS

# Each persona gets its own ID range, several times larger than the maximum ledger size.
_IDS_PER_MONTH = 100

# Bank-feed description prefix for each source type.
FEED_CHANNELS = {
    "platform": "FPS",
    "agency": "BACS",
    "tuition": "FPS",
    "govt": "BACS",
    "dd": "DD",
    "pos": "POS",
    "atm": "ATM WDL",
    "cash_deposit": "CASH DEP",
    "cheque": "CHQ DEP",
}


def generate_ledgers(
    personas: DataFrame,
    counterparties: DataFrame,
    seed: int,
    period: Period = DEFAULT_PERIOD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate a ledger per user with all transaction fields, `txn_id`, a chronological `seq` and the `party`.

    Income approximates the declared average and spending is about 80% of it; `calibrate` makes both exact.
    The persona columns named in `keep` are copied to every row.
    """
    payments = _generate_payments(
        build_payment_series(personas, counterparties, seed, period, keep), seed, period
    )
    return _to_transactions(payments, seed, period).select(
        "txn_id", "user_id", "seq", *TRANSACTION_FIELDS, "party", *keep
    )


def _generate_payments(series: DataFrame, seed: int, period: Period) -> DataFrame:
    """Explode each series into one row per payment, with `day`, `timestamp`, `pence` and normalized `party_words`."""
    series_rng = SeededRandom(seed, "user_id", "series_no")
    payment_rng = SeededRandom(seed, "user_id", "series_no", "turn")
    is_income = terms.has_source(*terms.EARNED_INCOME_SOURCES)
    cadence = F.col("cadence")
    slot = F.col("turn")

    budget = F.col("average") * (100 * period.months)
    budget_ratio = F.when(is_income, 1.0).otherwise(
        SeededRandom(seed, "user_id").uniform("thrift", 0.75, 0.85)
    )
    share = F.col("weight") / F.sum(F.col("weight").cast("decimal(9,4)")).over(
        Window.partitionBy("persona_no", is_income)
    )
    jitter = (
        F.when(terms.has_source("dd", "govt"), 0.0).when(is_income, 0.3).otherwise(0.8)
    )

    first_slot = series_rng.integer("first turn", 0, F.col("turns") - F.col("payments"))
    first_day = F.lit(period.first_day)
    interval_days = F.when(cadence == "weekly", 7).otherwise(14)
    irregular_offset = (
        (slot + payment_rng.uniform("day")) * period.days / F.col("turns")
    )
    day = (
        F.when(
            cadence == "monthly",
            F.date_add(F.add_months(first_day, slot), series_rng.below("due", 28)),
        )
        .when(
            cadence == "irregular",
            F.date_add(
                first_day, F.least(irregular_offset.cast("int"), F.lit(period.days - 1))
            ),
        )
        .otherwise(
            F.date_add(
                first_day, slot * interval_days + series_rng.below("due", interval_days)
            )
        )
    )
    # Banks run batch payments early in the morning; all other payments fall between 07:00 and 23:00.
    is_batch = terms.has_source("dd", "govt", "agency")
    minute = F.when(is_batch, 6 * 60).otherwise(
        payment_rng.integer("minute", 7 * 60, 23 * 60)
    )

    # Add the row number in pence so that same-day payments to one party never have duplicate amounts.
    same_day_window = Window.partitionBy("persona_no", "day", "party").orderBy(
        "pence", "series_no", "turn"
    )
    return (
        series.withColumn("usual", budget * budget_ratio * share / F.col("payments"))
        .withColumn("party_words", normalize_words(F.upper("party")))
        .withColumn(
            "turn",
            F.explode(F.sequence(first_slot, first_slot + F.col("payments") - 1)),
        )
        .withColumns(
            {
                "day": day,
                "pence": F.floor(
                    F.col("usual") * payment_rng.uniform("size", 1 - jitter, 1 + jitter)
                ),
            }
        )
        .withColumn("timestamp", timestamp_from_date("day", minute * 60))
        .withColumn("pence", F.col("pence") + F.row_number().over(same_day_window))
    )


def _to_transactions(payments: DataFrame, seed: int, period: Period) -> DataFrame:
    is_income = terms.has_source(*terms.EARNED_INCOME_SOURCES)
    is_card = terms.has_source("pos")
    base_reference = SeededRandom(seed, "user_id", "series_no").integer(
        "code", 1000, 9000
    )
    reference = F.concat(F.lit("REF:"), (base_reference + F.col("turn")).cast("string"))
    fields = {
        "amount": from_pence(
            F.when(is_income, F.col("pence")).otherwise(-F.col("pence"))
        ),
        "transaction_type": F.when(is_income, "CREDIT").otherwise("DEBIT"),
        "currency": F.lit(terms.HOME_CURRENCY),
        "description_raw": F.concat_ws(
            " ", feed_channel(), "party_words", F.when(~is_card, reference)
        ),
        "description_cleaned": F.coalesce(
            F.concat(
                F.when(is_income, "Payment from ").otherwise("Payment to "), "party"
            ),
            F.lit("Cash withdrawal"),
        ),
        "merchant_name": F.when(is_card, F.col("party")),
        "mcc": F.when(is_card, F.coalesce("mcc", F.lit(GENERAL_RETAIL_MCC))),
        "is_income": is_income,
        "risk_flag": F.when(is_card & (F.col("mcc") == GAMBLING_MCC), "gambling"),
    }
    seq = F.row_number().over(
        Window.partitionBy("persona_no").orderBy("timestamp", "series_no", "turn")
    )
    id_offset = F.col("persona_no") * (_IDS_PER_MONTH * period.months)
    # Number the rows first to keep the description columns out of the sort.
    return (
        payments.withColumn("seq", seq)
        .withColumns(fields)
        .withColumn("txn_id", id_offset + F.col("seq"))
    )


def feed_channel() -> Column:
    return F.try_element_at(literal_map(FEED_CHANNELS), "source_type")
