"""Edge-case injection for any ledger. Each generator returns only the new rows; `extend` appends them to the ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import (
    typed_literal,
    literal_map,
    union_by_name,
    integer_divide,
)
from ledgerloom.functions.dates import (
    DEFAULT_PERIOD,
    SECONDS_PER_DAY,
    Period,
    timestamp_from_date,
    to_utc_date,
)
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.functions.money import from_pence, to_pence
from ledgerloom.generation.vocabulary import SURNAMES
from ledgerloom.operators.flows import (
    FOLLOWUP_COUNT_RANGE,
    FOLLOWUP_DAY_RANGE,
    ROUND_TRIP_HOURS,
    ROUND_TRIP_TOLERANCE_PERCENT,
)
from ledgerloom.schemas import GAMBLING_MCC, GENERAL_RETAIL_MCC


@dataclass(frozen=True)
class Scenario:
    """An injectable event type.

    `pounds` is the amount range, negative for debits. `{name}` in `text` is a placeholder for a surname.
    """

    scenario: str
    pounds: tuple[int, int]
    text: str
    source_type: str
    risk_flag: str | None = None
    is_income: bool = False
    merchant_name: str | None = None
    mcc: str | None = None


SCENARIOS = (
    Scenario("cash_in", (20, 600), "CASH DEP BRANCH", "cash_deposit"),
    Scenario("cash_out", (-10, -300), "ATM WDL", "atm"),
    Scenario(
        "refund",
        (5, 150),
        "REFUND MARROWGATE STORES",
        "refund",
        None,
        False,
        "Marrowgate Stores",
        "5311",
    ),
    Scenario("returned_debit", (-5, -25), "RETURNED DD FEE", "dd", "bounced_dd"),
    Scenario("overdraft", (-5, -40), "OVERDRAFT FEE", "dd", "overdraft_fee"),
    Scenario(
        "gambling",
        (-5, -250),
        "POS LONGSHOT LOUNGE",
        "pos",
        "gambling",
        False,
        "Longshot Lounge",
        GAMBLING_MCC,
    ),
    Scenario(
        "unexplained", (1000, 9000), "FPS FROM {name}", "p2p", "unexplained inflow"
    ),
    Scenario(
        "false_payroll",
        (800, 3500),
        "BACS {name} HOLDINGS PAYROLL",
        "fraud_like",
        "fraud_like",
    ),
    Scenario(
        "false_positive",
        (300, 1800),
        "BACS {name} STAFFING WAGES",
        "agency",
        "fraud_like",
        True,
    ),
)

_SCENARIO_SCHEMA = """array<struct<
    scenario: string, pounds: array<int>, text: string, source_type: string, risk_flag: string,
    is_income: boolean, merchant_name: string, mcc: string, rate: double>>"""

DEFAULT_EVENT_RATE = 0.2

_FOLLOWUP_TEMPLATES = {
    "atm": "ATM WDL",
    "pos": "POS {name} TRADING",
    "p2p": "FPS TO {name}",
}


def generate_event_rows(
    ledger: DataFrame,
    seed: int,
    period: Period = DEFAULT_PERIOD,
    rates: Mapping[str, float] | None = None,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Generate one row per sampled (user, scenario) pair, early enough for its follow-ups to fit in the period."""
    scenario_rows = [
        asdict(s) | {"rate": (rates or {}).get(s.scenario, DEFAULT_EVENT_RATE)}
        for s in scenarios
    ]
    rng = SeededRandom(seed, "user_id", "scenario")
    amount_range = F.col("pounds")
    max_offset_seconds = (period.days - max(FOLLOWUP_DAY_RANGE)) * SECONDS_PER_DAY
    return (
        _distinct_users(ledger)
        .select("user_id", F.inline(typed_literal(scenario_rows, _SCENARIO_SCHEMA)))
        .filter(rng.chance("happens", F.col("rate")))
        .withColumns(
            {
                "timestamp": timestamp_from_date(
                    F.lit(period.first_day), rng.below("time", max_offset_seconds)
                ),
                "amount": from_pence(
                    F.round(rng.skewed("size", amount_range[0], amount_range[1]) * 100)
                ),
                "currency": F.lit(terms.HOME_CURRENCY),
                "description_raw": _fill_name_placeholder(F.col("text"), rng),
            }
        )
        .drop("pounds", "text", "rate")
    )


def generate_followup_rows(ledger: DataFrame, seed: int) -> DataFrame:
    """Generate two or three outflows per suspicious credit that inherit its flag and total at most its amount."""
    credits = ledger.filter(terms.is_suspicious_credit()).select(
        F.col("txn_id").alias("credit_txn_id"),
        "user_id",
        "currency",
        "risk_flag",
        to_utc_date().alias("day"),
        to_pence("amount").alias("pence"),
        SeededRandom(seed, "txn_id")
        .integer("outflows", *FOLLOWUP_COUNT_RANGE)
        .alias("outflows"),
    )
    rng = SeededRandom(seed, "credit_txn_id", "seq")
    even_share = integer_divide(F.col("pence"), F.col("outflows"))
    pence = F.least(even_share, F.ceil(even_share * rng.uniform("share", 0.4, 0.95)))
    day = F.date_add("day", rng.integer("gap", *FOLLOWUP_DAY_RANGE))
    is_card = terms.has_source("pos")
    return (
        credits.withColumn("seq", F.explode(F.sequence(F.lit(1), "outflows")))
        .withColumn("source_type", rng.choice("route", terms.CASH_OUT_SOURCES))
        .withColumns(
            {
                "timestamp": timestamp_from_date(
                    day, rng.below("time", SECONDS_PER_DAY)
                ),
                "amount": from_pence(-pence),
                "description_raw": _fill_name_placeholder(
                    literal_map(_FOLLOWUP_TEMPLATES)[F.col("source_type")], rng
                ),
                "merchant_name": F.when(
                    is_card, F.concat(rng.choice("name", SURNAMES), F.lit(" Trading"))
                ),
                "mcc": F.when(is_card, GENERAL_RETAIL_MCC),
                "is_income": F.lit(False),
            }
        )
        .drop("day", "pence", "outflows")
    )


def generate_loop_rows(
    ledger: DataFrame, seed: int, period: Period = DEFAULT_PERIOD, rate: float = 0.25
) -> DataFrame:
    """Generate a round trip per sampled user: an inbound `leg`, then a slightly smaller outbound one soon after."""
    rng = SeededRandom(seed, "user_id")
    max_delay_seconds = ROUND_TRIP_HOURS * 3_600
    start = rng.below("loop start", period.days * SECONDS_PER_DAY - max_delay_seconds)
    delay = F.floor(rng.skewed("loop wait", 300, max_delay_seconds))
    pence = F.round(rng.skewed("loop size", 200, 5000)) * 100
    retained_pence = F.floor(
        pence * rng.uniform("loop cut", 0, ROUND_TRIP_TOLERANCE_PERCENT / 100)
    )
    is_inbound = F.col("leg") == "in"
    return (
        _distinct_users(ledger)
        .filter(rng.chance("loops", rate))
        .withColumn("leg", F.explode(F.lit(["in", "out"])))
        .withColumns(
            {
                "timestamp": timestamp_from_date(
                    F.lit(period.first_day),
                    F.when(is_inbound, start).otherwise(start + delay),
                ),
                "amount": from_pence(
                    F.when(is_inbound, pence).otherwise(retained_pence - pence)
                ),
                "currency": F.lit(terms.HOME_CURRENCY),
                "description_raw": _fill_name_placeholder(
                    F.when(is_inbound, "FPS FROM {name}").otherwise("FPS TO {name}"),
                    rng,
                ),
                "source_type": F.lit("p2p"),
                "risk_flag": F.lit("synthetic_loop"),
                "is_income": F.lit(False),
            }
        )
    )


def generate_edge_case_rows(
    personas: DataFrame, seed: int, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Generate the credits for each persona's `edge_case`: a one-off transfer or a fake monthly salary."""
    rng = SeededRandom(seed, "user_id")
    is_one_off = F.col("edge_case") == "one_off_transfer"
    months = F.when(is_one_off, F.array(rng.below("windfall", period.months))).when(
        F.col("edge_case") == "fraudulent_peer_income",
        F.sequence(F.lit(0), F.lit(period.months - 1)),
    )
    day = F.date_add(
        F.add_months(F.lit(period.first_day), "month"), rng.below("sham day", 22)
    )
    amount_in_hundreds = F.when(is_one_off, rng.integer("gift", 60, 150)).otherwise(
        rng.integer("sham pay", 8, 20)
    )
    template = F.when(is_one_off, "FPS FROM {name}").otherwise("FPS {name}WORKS SALARY")
    return personas.withColumn("month", F.explode(months)).select(
        "user_id",
        timestamp_from_date(day, rng.below("sham time", SECONDS_PER_DAY)).alias(
            "timestamp"
        ),
        from_pence(amount_in_hundreds * 10_000).alias("amount"),
        F.lit(terms.HOME_CURRENCY).alias("currency"),
        _fill_name_placeholder(template, rng).alias("description_raw"),
        F.when(is_one_off, "p2p").otherwise("fraud_like").alias("source_type"),
        F.when(is_one_off, "unexplained inflow")
        .otherwise("fraud_like")
        .alias("risk_flag"),
        F.lit(False).alias("is_income"),
    )


def extend(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append `new_rows` to the ledger, conformed to its columns. Existing rows are unchanged."""
    derived_cols = {
        "transaction_type": F.when(terms.is_credit(), "CREDIT").otherwise("DEBIT"),
        "description_cleaned": F.initcap("description_raw"),
        "received_at": F.col("timestamp"),
    }
    return union_by_name([ledger, new_rows.withColumns(derived_cols)]).select(
        ledger.columns
    )


def _distinct_users(ledger: DataFrame) -> DataFrame:
    return ledger.select("user_id").distinct()


def _fill_name_placeholder(template: Column, rng: SeededRandom) -> Column:
    return F.replace(template, F.lit("{name}"), F.upper(rng.choice("name", SURNAMES)))
