"""Boundary tests for the income, flow and balance reports, using hand-written rows."""

from datetime import date

import pytest

from ledgerloom.functions.dates import Period, to_local_time
from ledgerloom.operators import balances, flows, income, reconcile, spending
from tests.support import at, make_df, to_money, collect_tuples, make_txn


def earnings(user_id, *monthly_amounts):
    return [
        make_txn(month, f"{month:02d}-15", amount, user_id=user_id, is_income=True)
        for month, amount in enumerate(monthly_amounts, 1)
    ]


def test_income_alignment_fifteen_percent_tolerance_is_inclusive(spark):
    totals = {"a": 15299.99, "b": 15300, "c": 20700, "d": 20700.01}
    ledger_df = make_df(
        spark,
        "ledger",
        [
            row
            for user_id, amount in totals.items()
            for row in earnings(user_id, amount)
        ],
    )
    base_persona = {
        "persona_no": 1,
        "income_streams": {"average_monthly_income_in_gbp": to_money(3000)},
    }
    personas_df = make_df(
        spark, "personas", [base_persona | {"user_id": user_id} for user_id in totals]
    )
    result_df = reconcile.income_alignment(ledger_df, personas_df)
    assert collect_tuples(result_df, "user_id", "aligned") == [
        ("a", False),
        ("b", True),
        ("c", True),
        ("d", False),
    ]


def test_spend_ratio_band_bounds_are_inclusive(spark):
    spend_by_user = {"a": 69.99, "b": 70, "c": 90, "d": 90.01}
    rows = [
        row
        for user_id, amount in spend_by_user.items()
        for row in (
            *earnings(user_id, 100),
            make_txn(0, "02-01", -amount, user_id=user_id),
        )
    ]
    rows.append(make_txn(0, "02-01", 5, user_id="e", currency="EUR", is_income=True))
    bands = collect_tuples(
        spending.compute_spend_ratio(make_df(spark, "ledger", rows)), "user_id", "band"
    )
    assert [band for _, band in bands] == [
        "below",
        "within",
        "within",
        "above",
        "no_income",
    ]


def test_constant_monthly_income_has_zero_deviation(spark):
    monthly_df = income.compute_monthly_income(
        make_df(spark, "ledger", earnings("u1", *[987654321.37] * 6))
    )
    assert collect_tuples(
        income.compute_income_profile(monthly_df), "deviation", "variance_percent"
    ) == [(0.0, 0.0)]


def test_income_variation_at_threshold_falls_into_next_stability_class(spark):
    trailing_df = income.compute_trailing_income(
        income.compute_monthly_income(
            make_df(spark, "ledger", earnings("u1", 0.85, 1.00, 1.15))
        )
    )
    classes = [
        label for _, label in collect_tuples(trailing_df, "month", "income_stability")
    ]
    assert classes == [None, "high", "medium", "low", "low", "low"]


def test_monthly_income_uses_utc_unless_converted_to_local_time(spark):
    ledger_df = make_df(
        spark, "ledger", [make_txn(1, "03-31 23:30", 5, is_income=True)]
    )
    period = Period(date(2025, 3, 1), 2)
    assert [
        amount
        for _, _, amount in collect_tuples(
            income.compute_monthly_income(ledger_df, period)
        )
    ] == [5, 0]
    local_time_df = to_local_time(ledger_df, "Europe/London")
    assert [
        amount
        for _, _, amount in collect_tuples(
            income.compute_monthly_income(local_time_df, period)
        )
    ] == [0, 5]


def test_period_can_cross_year_boundary_but_requires_whole_months():
    period = Period(date(2023, 11, 1), 4)
    assert (period.last_day, period.days, period.last(2).first_day) == (
        date(2024, 2, 29),
        121,
        date(2024, 1, 1),
    )
    with pytest.raises(ValueError):
        Period(date(2025, 1, 2), 6)


def test_source_lists_rank_every_payer(spark, either_route):
    rows = [
        make_txn(i, "01-01", 1, is_income=True, description_raw=f"FPS PAYER{suffix}")
        for i, suffix in enumerate("EDCBAA")
    ]
    sources_df = income.income_sources(
        income.income_events(make_df(spark, "ledger", rows))
    )
    ranked_payers = collect_tuples(income.source_lists(sources_df), "rank", "payer")
    assert ranked_payers == [
        (rank, f"PAYER{suffix}") for rank, suffix in enumerate("ABCDE", 1)
    ]


def test_inflow_followups_count_debits_one_to_five_days_later(spark):
    debits = [
        make_txn(day, f"01-{day:02d} 23:59", -day, source_type="atm")
        for day in (1, 2, 6, 7)
    ]
    ledger_df = make_df(
        spark, "ledger", [make_txn(0, "01-01", 500, risk_flag="fraud_like"), *debits]
    )
    assert collect_tuples(
        flows.inflow_followups(ledger_df), "followups", "outflow", "as_required"
    ) == [(2, 8, True)]


def test_round_trips_pair_only_mutual_nearest_matches(spark, either_route):
    legs = [
        ("01-01 10:00", 100),
        ("01-01 11:00", 100),
        ("01-01 12:00", -105),
        ("01-01 13:00", -100),
        ("02-01 10:00", 100),
        ("02-01 10:00", -100),
        ("02-02 10:00", -94.99),
        ("02-03 10:00", -95),
        ("03-01 10:00", 100),
        ("03-03 10:00:01", -100),
    ]
    ledger_df = make_df(
        spark,
        "ledger",
        [
            make_txn(i, ts, amount, source_type="p2p")
            for i, (ts, amount) in enumerate(legs)
        ],
    )
    pairs = collect_tuples(
        flows.round_trips(ledger_df), "credit_txn_id", "debit_txn_id", "gap_seconds"
    )
    assert pairs == [(1, 2, 3_600), (4, 7, 172_800)]


def test_match_refunds_prefers_exact_amount_over_later_larger_purchase(
    spark, either_route
):
    txns = [
        ("01-01", -20),
        ("01-02", -50),
        ("01-03", -10),
        ("01-04", 20),
        ("01-04", 30),
        ("01-04", 60),
        ("03-01", 20),
    ]
    rows = [
        make_txn(
            i,
            ts,
            amount,
            merchant_name="Shop",
            source_type="refund" if amount > 0 else "pos",
        )
        for i, (ts, amount) in enumerate(txns)
    ]
    matches = collect_tuples(
        flows.match_refunds(make_df(spark, "ledger", rows)),
        "txn_id",
        "purchase_txn_id",
        "match_kind",
    )
    assert matches == [
        (3, 0, "full"),
        (4, 1, "partial"),
        (5, None, "none"),
        (6, None, "none"),
    ]


def test_trace_funds_allocates_suspicious_credits_in_fifo_order(spark):
    rows = [make_txn(1, "01-01", 100), make_txn(2, "01-02", 50, risk_flag="fraud_like")]
    rows += [make_txn(3, "01-03", -120), make_txn(4, "01-04", -500)]
    assert collect_tuples(
        flows.trace_funds(make_df(spark, "ledger", rows)), "debit_txn_id", "funded"
    ) == [(3, 20), (4, 30)]


def test_rapid_outflow_alert_includes_all_debits_at_timestamp_reaching_half_of_inflow(
    spark,
):
    debits = [
        ("01-01", -90),
        ("01-02", -49.99),
        ("01-06", -0.01),
        ("01-06", -7),
        ("01-07", -500),
    ]
    rows = [
        make_txn(i, ts, amount, source_type="pos")
        for i, (ts, amount) in enumerate(debits, 1)
    ]
    ledger_df = make_df(
        spark,
        "ledger",
        [make_txn(0, "01-01", 100, risk_flag="unexplained inflow"), *rows],
    )
    assert collect_tuples(
        flows.find_rapid_outflows(ledger_df), "alert_at", "outflow"
    ) == [(at("01-06"), 57)]


def test_negative_opening_balance_starts_overdraft_spell_but_is_not_a_breach(spark):
    rows = [
        make_txn(1, "01-03", -5, risk_flag="overdraft_fee"),
        make_txn(2, "01-10", 15),
        make_txn(3, "06-29", -1),
    ]
    ledger_df = make_df(spark, "ledger", rows)
    opening_df = make_df(
        spark, "opening_balances", [{"user_id": "u1", "balance": to_money(-10)}]
    )
    assert collect_tuples(
        balances.compute_running_balances(ledger_df, opening_df), "txn_id", "breach"
    ) == [(1, False), (2, False), (3, True)]
    spells_df = balances.overdraft_spells(
        balances.compute_daily_closing_balances(ledger_df, opening_df)
    )
    assert collect_tuples(spells_df, "first_day", "days", "lowest_close", "fees") == [
        (date(2025, 1, 1), 9, -15, 5),
        (date(2025, 6, 29), 2, -1, 0),
    ]
