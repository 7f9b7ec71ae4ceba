"""Add variation to a ledger: payer aliases, seasonal income gaps and occasional big purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import compute_once, null_if_empty, integer_divide
from ledgerloom.functions.dates import (
    DEFAULT_PERIOD,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    Period,
    timestamp_from_date,
    to_utc_date,
    utc_month_start,
)
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.functions.feed_text import normalize_words
from ledgerloom.functions.money import from_pence, total
from ledgerloom.operators.counterparties import match_counterparties
from ledgerloom.operators.personas import get_latest_personas
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups, skew_safe_join

PAYER_SOURCES = ("platform", "agency", "govt")

SEASONAL_PROBABILITY = 1 / 8
OFF_SEASON_DAYS_RANGE = (35, 84)

BIG_PURCHASE_CATEGORIES = ("electronics", "travel", "dining")
MAX_BIG_PURCHASES = 3


def alias_texts(
    ledger: DataFrame, counterparties: DataFrame, personas: DataFrame, seed: int
) -> DataFrame:
    """Return the `counterparty`, an `alias`, a `locale` and a new `description` for each credit from a known payer.

    A user's payments from one payer cycle through that payer's aliases and three description formats.
    """
    credits = compute_once(
        ledger.filter(terms.is_credit()),
        words=normalize_words(F.upper("description_raw")),
    )
    # Matching depends only on the words, so deduplicate descriptions that differ only in their reference codes.
    matched = match_counterparties(
        credits.select("words").distinct(), counterparties, upper_text="words"
    )
    payers = compute_once(
        matched,
        counterparty=F.col("party.name"),
        source_type=F.col("party.source_type"),
    )
    known_payers = materialize(
        payers.filter(terms.has_source(*PAYER_SOURCES)).drop("party"), "listed-payers"
    )
    payments = (
        credits.select("user_id", *terms.TRANSACTION_SORT_KEYS, "words")
        .join(known_payers, "words")
        .drop("words")
    )
    aliases = counterparties.select(
        F.col("name").alias("counterparty"), "alias"
    ).distinct()
    numbered_aliases = materialize(
        SkewAwareGroups.of(aliases, "counterparty").numbered(["alias"], "choice").rows,
        "aliases",
    )
    town_code = F.left(F.regexp_replace(F.upper("location"), "[^A-Z]+", ""), F.lit(3))
    user_towns = get_latest_personas(personas, null_if_empty(town_code).alias("town"))

    numbered_payments = (
        SkewAwareGroups.of(materialize(payments, "pay"), "user_id", "counterparty")
        .numbered(terms.TRANSACTION_SORT_KEYS, "turn")
        .rows
    )
    rotation_index = F.col("turn") + SeededRandom(
        seed, "user_id", "counterparty"
    ).below("first alias", 1 << 30)
    aliased_payments = (
        numbered_payments.join(user_towns, "user_id", "left")
        .join(
            numbered_aliases.groupBy("counterparty").agg(F.count("*").alias("choices")),
            "counterparty",
        )
        .withColumn("choice", rotation_index % F.col("choices") + 1)
        .withColumn("locale", F.when(terms.has_source("agency"), F.col("town")))
        .join(numbered_aliases, ["counterparty", "choice"])
    )

    channel = F.when(terms.has_source("platform"), "FPS").otherwise("BACS")
    reference = F.format_string(
        "REF:%d", SeededRandom(seed, "txn_id").integer("code", 1_000, 999_999)
    )
    week = F.format_string("WK%02d", F.coalesce(F.weekofyear(to_utc_date()), F.lit(1)))
    formats = (
        (channel, "alias", "locale", reference),
        (channel, F.lit("CREDIT"), "alias", "locale", week),
    )
    candidates = F.array(
        *(
            F.concat_ws(" ", *parts)
            for parts in (*formats, ("alias", "locale", reference, channel))
        )
    )
    description = F.get(candidates, (rotation_index % 3).cast("int")).alias(
        "description"
    )
    return aliased_payments.select(
        "txn_id", "user_id", "counterparty", "locale", "alias", description
    )


def apply_alias_descriptions(ledger: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Update the ledger with the descriptions from `alias_texts`. Only credits are shuffled."""
    is_credit = terms.is_credit().eqNullSafe(True)
    credits = ledger.filter(is_credit).join(
        descriptions.selectExpr("txn_id", "description AS _text"), "txn_id", "left"
    )
    updated_credits = credits.withColumn(
        "description_raw", F.coalesce("_text", "description_raw")
    ).drop("_text")
    return ledger.filter(~is_credit).unionByName(updated_credits)


def add_off_seasons(
    ledger: DataFrame,
    seed: int,
    period: Period = DEFAULT_PERIOD,
    seasonal_users: DataFrame | None = None,
) -> DataFrame:
    """Add each seasonal user's `off_start` and `off_end`, and a `new_timestamp` that moves income out of that range.

    If `seasonal_users` is not given, one in eight users is sampled. Income is shifted forward by the off-season length
    rounded up to whole weeks, wrapping at the end of the period, so weekdays are preserved and distinct days stay distinct.
    """
    min_days = OFF_SEASON_DAYS_RANGE[0]
    max_days = min(OFF_SEASON_DAYS_RANGE[1], period.days // 14 * 7)
    if max_days < min_days:
        raise ValueError("An off-season needs a period of at least three months.")
    rng = SeededRandom(seed, "user_id")
    first_day = F.lit(period.first_day)
    if seasonal_users is None:
        flagged = ledger.withColumn(
            "_seasonal", rng.chance("seasonal", SEASONAL_PROBABILITY)
        )
    else:
        flagged = skew_safe_join(
            ledger,
            seasonal_users.select("user_id", F.lit(True).alias("_seasonal")).distinct(),
            "user_id",
        )

    off_days = rng.integer("off days", min_days, max_days)
    month_index = rng.below("off month", period.months)
    month_start, month_end = (
        F.datediff(F.add_months(first_day, month_index + offset), first_day)
        for offset in (0, 1)
    )
    earliest_start = F.greatest(month_end - off_days, F.lit(0))
    latest_start = F.least(month_start, period.days - off_days)
    off_start = F.when(
        F.col("_seasonal"),
        F.date_add(first_day, rng.integer("off start", earliest_start, latest_start)),
    )

    day_index = F.datediff(to_utc_date(), first_day)
    # Wraparound length: seven times the number of occurrences of this weekday in the period.
    cycle_days = _round_up_to_weeks(period.days - day_index % 7)
    shift_micros = (
        (day_index + _round_up_to_weeks(off_days)) % cycle_days - day_index
    ) * (SECONDS_PER_DAY * MICROS_PER_SECOND)
    should_shift = terms.is_income(period) & to_utc_date().between(
        F.col("off_start"), F.col("off_end")
    )
    new_timestamp = F.when(
        should_shift, F.timestamp_micros(F.unix_micros("timestamp") + shift_micros)
    ).otherwise(F.col("timestamp"))
    with_off_seasons = flagged.withColumns(
        {"off_start": off_start, "off_end": F.date_add(off_start, off_days - 1)}
    )
    return with_off_seasons.select(
        *ledger.columns, "off_start", "off_end", new_timestamp.alias("new_timestamp")
    )


def generate_big_purchase_rows(
    ledger: DataFrame,
    counterparties: DataFrame,
    seed: int,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Generate one to three card purchases per spender, raising one month's spending to 1.25 times the new monthly mean.

    Each purchase is at least 1/30 of the user's `spending_before`, and their total is capped at 1/3 of it.
    """
    user_rng = SeededRandom(seed, "user_id")
    purchase_rng = SeededRandom(seed, "user_id", "seq")
    month = F.add_months(
        F.lit(period.first_day), user_rng.below("big month", period.months)
    )
    spenders = (
        ledger.filter(terms.is_spending(period))
        .groupBy("user_id")
        .agg(
            total(terms.size()).alias("spending_before"),
            total(terms.size(), utc_month_start() == month).alias("in_month"),
        )
    )

    total_spend, month_spend = (
        (F.col(name) * 100).cast("decimal(28,0)")
        for name in ("spending_before", "in_month")
    )
    min_amount = _ceil_div(total_spend, 30)
    max_total = _ceil_div(total_spend, 3)
    num_purchases = F.least(
        user_rng.integer("big purchases", 1, MAX_BIG_PURCHASES),
        integer_divide(max_total, min_amount),
    ).cast("int")
    # Solve month_spend + added_spend >= 1.25 * (total_spend + added_spend) / months for added_spend.
    required_increase = _ceil_div(
        F.greatest(5 * total_spend - 4 * period.months * month_spend, F.lit(0)),
        max(4 * period.months - 5, 1),
    )
    min_total = F.least(
        F.greatest(required_increase, num_purchases * min_amount), max_total
    )
    added_spend = min_total + F.floor(
        (max_total - min_total) * user_rng.uniform("big total") ** 2
    )
    purchase_plans = spenders.withColumns(
        {
            "least": min_amount,
            "count": num_purchases,
            "spare": added_spend - num_purchases * min_amount,
        }
    )

    def cumulative_surplus(seq: Column) -> Column:
        share = (
            seq + SeededRandom(seed, "user_id", seq).uniform("big share", -0.4, 0.4)
        ) / F.col("count")
        surplus = F.col("spare")
        return (
            F.when(seq == 0, 0)
            .when(seq == F.col("count"), surplus)
            .otherwise(F.floor(surplus * share))
        )

    seq = F.col("seq")
    interval_days = integer_divide(
        F.dayofmonth(F.last_day(month)), F.col("count")
    ).cast("int")
    purchase_date = F.date_add(
        month, (seq - 1) * interval_days + purchase_rng.below("big day", interval_days)
    )
    merchants = _get_big_purchase_merchants(counterparties)
    return (
        purchase_plans.withColumn("seq", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn(
            "choice", purchase_rng.below("big shop", max(merchants.count(), 1)) + 1
        )
        .join(merchants, "choice", "left")
        .select(
            *("user_id", "seq", "spending_before"),
            timestamp_from_date(
                purchase_date, purchase_rng.integer("big time", 9 * 3_600, 21 * 3_600)
            ).alias("timestamp"),
            from_pence(
                cumulative_surplus(seq - 1) - cumulative_surplus(seq) - F.col("least")
            ).alias("amount"),
            *("merchant_name", "mcc"),
            F.lit(terms.HOME_CURRENCY).alias("currency"),
            F.concat_ws(
                " ", F.lit("POS"), normalize_words(F.upper("merchant_name"))
            ).alias("description_raw"),
            F.lit("pos").alias("source_type"),
            F.lit(False).alias("is_income"),
        )
    )


def _get_big_purchase_merchants(counterparties: DataFrame) -> DataFrame:
    merchants = counterparties.filter(
        terms.has_source("pos") & F.col("category").isin(*BIG_PURCHASE_CATEGORIES)
    )
    deduplicated = merchants.select(
        "source_type", F.col("name").alias("merchant_name"), "mcc"
    ).distinct()
    numbered = (
        SkewAwareGroups.of(deduplicated, "source_type")
        .numbered(["merchant_name", "mcc"], "choice")
        .rows
    )
    return materialize(numbered.drop("source_type"), "shops")


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return integer_divide(dividend + (divisor - 1), divisor)


def _round_up_to_weeks(days: Column) -> Column:
    return _ceil_div(days, 7) * 7
