"""End-to-end synthetic ledger generation: baseline activity, edge cases, calibration, text noise and settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import first_matching_label, union_by_name
from ledgerloom.functions.dates import (
    DEFAULT_PERIOD,
    Period,
    timestamp_from_date,
    second_of_day,
    to_utc_date,
)
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.functions.money import total
from ledgerloom.generation import injections, variety
from ledgerloom.generation.calibration import calibrate
from ledgerloom.generation.ledgers import feed_channel, generate_ledgers
from ledgerloom.generation.noise import add_noise
from ledgerloom.generation.personas import NUM_SAMPLE_EVENTS
from ledgerloom.generation.settlement import (
    OverdraftPolicy,
    settle_transactions,
    apply_settlement,
)
from ledgerloom.operators.audits import TRANSACTION_COUNT_RANGE
from ledgerloom.operators.flows import FOLLOWUP_DAY_RANGE
from ledgerloom.operators.ids import assign_unique_ids
from ledgerloom.schemas import MONEY_TYPE, TRANSACTION_FIELDS
from ledgerloom.session import materialize

# Placeholder that replaces the payer name in the income descriptions of `unverifiable` personas.
_ANONYMOUS_PAYER = "Settlement"

_PAYMENT_METHODS = {
    "BACS": ("agency", "govt"),
    "CHQ": ("cheque",),
    "CASH": ("cash_deposit",),
}

# Fees are not injected, since settlement charges them where they are due.
_NON_DISTRESS_SCENARIOS = tuple(
    s for s in injections.SCENARIOS if s.risk_flag not in terms.DISTRESS_FLAGS
)

BIG_SPENDER_PROBABILITY = 0.4
FINANCIAL_DISTRESS_PROBABILITY = 0.35

# Maximum share of spending that can fail without pushing a calibrated account out of its target range.
_MAX_FAILED_PAYMENT_RATIO = 0.05


def generate_accounts(
    personas: DataFrame,
    counterparties: DataFrame,
    seed: int,
    period: Period = DEFAULT_PERIOD,
) -> tuple[DataFrame, DataFrame]:
    """Return the settled ledger and the opening balances for generated personas.

    A generated account has at most about 150 rows, so windows partitioned by user carry no skew risk. Income, spending
    and injected events stay separate until calibration, so each step shuffles and stores only the rows it can change.
    """
    baseline, named_income = _generate_baseline_transactions(
        personas, counterparties, seed, period
    )
    big_spenders = baseline.filter(
        SeededRandom(seed, "user_id").chance("big spender", BIG_SPENDER_PROBABILITY)
    )
    event_dfs = [
        injections.generate_event_rows(
            personas, seed, period, scenarios=_NON_DISTRESS_SCENARIOS
        ),
        injections.generate_loop_rows(personas, seed, period),
        injections.generate_edge_case_rows(personas, seed, period).withColumn(
            "essential", F.lit(True)
        ),
        variety.generate_big_purchase_rows(big_spenders, counterparties, seed, period),
    ]
    new_rows = assign_unique_ids(
        union_by_name(event_dfs),
        ("user_id", "timestamp", "amount", "description_raw"),
        baseline,
    )
    injected = injections.extend(
        baseline.withColumn("essential", F.lit(True)).limit(0),
        materialize(new_rows, "planted"),
    )
    events = _drop_conflicting_events(
        _apply_seasonality(injected, personas, seed, period)
    ).select(baseline.columns)
    events = materialize(events, "spaced")

    is_credit = terms.is_credit().eqNullSafe(True)
    aliases = variety.alias_texts(named_income, counterparties, personas, seed)
    income = variety.apply_alias_descriptions(
        _apply_seasonality(baseline.filter(is_credit), personas, seed, period), aliases
    )
    combined = union_by_name(
        [baseline.filter(~is_credit), materialize(income, "earnings"), events]
    )

    followups = assign_unique_ids(
        injections.generate_followup_rows(events, seed),
        ("credit_txn_id", "seq"),
        taken=combined,
    )
    atm_amount = F.least(F.round("new_amount", -1), F.lit(-10)).cast(MONEY_TYPE)
    amount = F.when(
        terms.has_source("atm") & F.isnull("risk_flag"), atm_amount
    ).otherwise(F.col("new_amount"))
    # Calibrate after every step that changes the totals, and before settlement, which needs the final amounts.
    calibrated = calibrate(
        injections.extend(combined, materialize(followups, "followups")),
        personas,
        seed,
        period,
    )
    rescheduled = _reschedule_around_followups(calibrated, events, period)
    unsettled = materialize(
        rescheduled.withColumn("amount", amount).select(baseline.columns), "intended"
    )

    balances = materialize(
        _compute_opening_balances(unsettled, seed, period), "opening"
    )
    return (
        apply_settlement(unsettled, settle_transactions(unsettled, balances)).select(
            unsettled.columns
        ),
        balances,
    )


def _generate_baseline_transactions(
    personas: DataFrame, counterparties: DataFrame, seed: int, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return all baseline rows with noisy descriptions, and the income from named payers with clean descriptions."""
    transactions = generate_ledgers(
        personas, counterparties, seed, period, keep=["edge_case"]
    )
    is_anonymous = F.col("is_income") & F.col("edge_case").eqNullSafe("unverifiable")
    noisy = add_noise(
        transactions,
        seed,
        F.when(is_anonymous, _ANONYMOUS_PAYER).otherwise(F.col("party")),
        feed_channel(),
    )
    description_cols = {
        "description_raw": F.coalesce("description", "description_raw"),
        "tidy": F.when(
            terms.has_source(*variety.PAYER_SOURCES) & ~is_anonymous,
            F.col("description_raw"),
        ),
    }
    projected = noisy.withColumns(description_cols).select(
        "txn_id", "user_id", *TRANSACTION_FIELDS, "party", "tidy"
    )
    baseline = materialize(projected, "ordinary")
    return baseline.drop("tidy"), baseline.filter(F.isnotnull("tidy")).withColumn(
        "description_raw", F.col("tidy")
    )


def _apply_seasonality(
    df: DataFrame, personas: DataFrame, seed: int, period: Period
) -> DataFrame:
    """Move the income of seasonal earners out of their off-season, if the period is long enough to have one."""
    if period.months < 3:
        return df
    adjusted = variety.add_off_seasons(
        df, seed, period, personas.filter(F.col("archetype") == "seasonal")
    )
    return adjusted.withColumn("timestamp", F.col("new_timestamp")).select(df.columns)


def _drop_conflicting_events(events: DataFrame) -> DataFrame:
    """Drop non-essential suspicious credits too close to another, and loops that end in a follow-up window."""
    max_gap = max(FOLLOWUP_DAY_RANGE)
    day = F.col("day")
    is_suspicious = terms.is_suspicious_credit()
    day_window = Window.partitionBy("user_id").orderBy("day")
    nearby_credit_count = (
        F.count_if(is_suspicious).over(day_window.rangeBetween(-max_gap, max_gap)) - 1
    )
    prior_credit_day = F.max(F.when(is_suspicious, day)).over(
        day_window.rangeBetween(-max_gap, -1)
    )
    is_loop = terms.has_flag("synthetic_loop")
    credit_day = F.col("credit_day")
    return (
        events.withColumn("day", F.unix_date(to_utc_date()))
        .withColumn(
            "clashes", is_suspicious & F.isnull("essential") & (nearby_credit_count > 0)
        )
        .filter("NOT clashes")
        .withColumn("credit_day", F.when(terms.is_cash_out(), prior_credit_day))
        .withColumn(
            "clashes",
            is_loop
            & F.bool_or(is_loop & credit_day.isNotNull()).over(
                Window.partitionBy("user_id")
            ),
        )
        .filter("NOT clashes")
    )


def _reschedule_around_followups(
    ledger: DataFrame, events: DataFrame, period: Period
) -> DataFrame:
    """Move regular spending out of the follow-up window of each suspicious credit in `events`.

    Spending moves to the day of the credit or to the first day after the window, whichever is nearer. It stays
    within the period, so its calibrated total is preserved.
    """
    max_gap = max(FOLLOWUP_DAY_RANGE)
    day = F.col("day")
    credits_by_user = events.filter(terms.is_suspicious_credit()).groupBy("user_id")
    credit_days = materialize(
        credits_by_user.agg(
            F.collect_set(F.unix_date(to_utc_date())).alias("credit_days")
        ),
        "credit-days",
    )
    prior_credit_day = F.coalesce(
        *(
            F.when(F.array_contains("credit_days", day - gap), day - gap)
            for gap in range(1, max_gap + 1)
        )
    )
    is_regular_spending = terms.is_cash_out() & ~terms.has_flag(*terms.SUSPICIOUS_FLAGS)
    day_before = F.col("credit_day")
    day_after = F.col("credit_day") + max_gap + 1
    move_later = (day_after - day < day - day_before) & (
        day_after < F.unix_date(F.lit(period.end))
    )
    new_timestamp = timestamp_from_date(
        F.date_from_unix_date(F.when(move_later, day_after).otherwise(day_before)),
        second_of_day(),
    )
    return (
        ledger.join(credit_days, "user_id", "left")
        .withColumn("day", F.unix_date(to_utc_date()))
        .withColumn(
            "credit_day",
            F.when(F.isnotnull("credit_days") & is_regular_spending, prior_credit_day),
        )
        .withColumn("timestamp", F.coalesce(new_timestamp, "timestamp"))
    )


def _compute_opening_balances(
    unsettled: DataFrame, seed: int, period: Period
) -> DataFrame:
    """Return each user's opening balance, which for most accounts is high enough to avoid an overdraft.

    Financially distressed accounts start lower, so their lowest balance is near the overdraft limit. They fall back to
    the safe balance if a trial settlement loses too much spending, fails a risk-flagged row or exceeds the row limit.
    """
    rng = SeededRandom(seed, "user_id")
    running_total = F.sum("amount").over(
        Window.partitionBy("user_id").orderBy(*terms.TRANSACTION_SORT_KEYS)
    )
    required_balance = -F.least(F.min("net"), F.lit(0))
    shortfall = F.lit(OverdraftPolicy.limit) * rng.uniform("shortfall", 0.6, 1.3)
    candidates = (
        unsettled.withColumn("net", running_total)
        .groupBy("user_id")
        .agg(
            (required_balance + rng.skewed("cushion", 20, 3_000))
            .cast(MONEY_TYPE)
            .alias("safe"),
            F.when(
                rng.chance("hard up", FINANCIAL_DISTRESS_PROBABILITY),
                required_balance - shortfall,
            )
            .cast(MONEY_TYPE)
            .alias("balance"),
        )
    )
    candidates = materialize(candidates, "choices")

    distressed = unsettled.filter(rng.chance("hard up", FINANCIAL_DISTRESS_PROBABILITY))
    is_failed = F.col("outcome") != "booked"
    is_spending = terms.is_spending(period)
    is_acceptable = (
        (
            total(terms.size(), is_failed)
            <= total(terms.size(), is_spending) * _MAX_FAILED_PAYMENT_RATIO
        )
        & (F.count_if(is_failed & F.isnotnull("risk_flag")) == 0)
        & (
            F.count("*") + F.count("fee_flag")
            <= max(TRANSACTION_COUNT_RANGE) * period.months / 6
        )
    )
    trial = distressed.join(
        settle_transactions(distressed, candidates).drop("user_id"), "txn_id"
    ).groupBy("user_id")
    balance = (
        F.when(F.col("bearable"), F.col("balance"))
        .otherwise(F.col("safe"))
        .alias("balance")
    )
    return candidates.join(
        trial.agg(is_acceptable.alias("bearable")), "user_id", "left"
    ).select("user_id", balance)


def align_personas_with_ledger(
    personas: DataFrame, ledger: DataFrame, seed: int
) -> DataFrame:
    """Replace each persona's sample income events and stress signals with ones from its synthetic ledger.

    A synthetic ledger has at most about 150 rows per user, so collecting a user's income into an array is safe here.
    """
    method = first_matching_label(
        {
            name: terms.has_source(*sources)
            for name, sources in _PAYMENT_METHODS.items()
        },
        "FPS",
    )
    event = F.struct(
        to_utc_date().alias("date"),
        "amount",
        method.alias("type"),
        F.col("party").alias("source"),
    )
    keyed_event = F.struct(
        SeededRandom(seed, "txn_id").bits("cited"), event.alias("event")
    )
    is_earning = F.col("is_income") & F.isnotnull("party")
    is_signal = terms.has_flag(*terms.STRESS_FLAGS)
    relevant_rows = ledger.filter(is_earning | is_signal).select(
        "user_id",
        F.when(is_earning, keyed_event).alias("earning"),
        F.when(is_signal, F.col("risk_flag")).alias("signal"),
    )
    # Collecting lists sorts the input, so replace each user's remaining rows with a single null placeholder row.
    user_aggregates = (
        union_by_name([relevant_rows, ledger.select("user_id").distinct()])
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list("earning")).alias("earnings"),
            F.sort_array(F.collect_set("signal")).alias("signals"),
        )
    )
    sample_events = F.sort_array(F.slice("earnings.event", 1, NUM_SAMPLE_EVENTS))
    updates = {
        "income_streams": F.col("income_streams").withField(
            "income_events_last_6_months", sample_events
        ),
        "expense_behavior": F.col("expense_behavior").withField(
            "financial_stress_signals", F.col("signals")
        ),
    }
    return (
        personas.join(user_aggregates, "user_id")
        .withColumns(updates)
        .select(personas.columns)
    )
