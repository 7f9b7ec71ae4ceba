"""Tests for the invariants of generated data, verified row by row in plain Python."""

import itertools
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import Period
from ledgerloom.generation import injections, variety, vocabulary
from ledgerloom.generation.calibration import calibrate
from ledgerloom.generation.dataset import generate_accounts
from ledgerloom.generation.ledgers import generate_ledgers
from ledgerloom.generation.noise import NOISE_PROBABILITIES, add_noise
from ledgerloom.generation.personas import generate_personas
from ledgerloom.generation.settlement import settle_transactions
from ledgerloom.operators import audits, flows, income, reconcile
from ledgerloom.operators.counterparties import match_counterparties
from ledgerloom.operators.personas import find_persona_violations
from ledgerloom.plans import generation, quality
from ledgerloom.plans.income import income_silences, overdraft_breaches
from ledgerloom.session import materialize
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.stages.personas import read_personas
from tests.support import (
    at,
    finished_tasks,
    make_df,
    to_money,
    read_table,
    collect_dicts,
    collect_tuples,
    make_txn,
    with_settings,
    write_table,
)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def in_period(row):
    return row["timestamp"] is not None and at("01-01") <= row["timestamp"] < at(
        "07-01"
    )


def get_income_streams_by_user(personas):
    return {
        p["user_id"]: p["income_streams"] or {}
        for p in sorted(personas, key=lambda p: p["persona_no"])
    }


def stored(spark, output, table_name):
    return VersionedTable(spark, output.table(table_name)).read()


def test_personas_are_distinct_varied_and_valid(spark, tables_dir, output):
    personas_by_run = group_rows(
        collect_dicts(generation.generate_personas(spark, tables_dir, output.folder)),
        "run_id",
    )
    run_sizes = {
        run["run_id"]: run["num_users"] or 0
        for run in read_table(tables_dir, "run_settings")
    }
    expected_sizes = {run_id: size for run_id, size in run_sizes.items() if size > 0}
    assert {
        run_id: len(personas) for run_id, personas in personas_by_run.items()
    } == expected_sizes
    assert max(expected_sizes.values()) >= 1000
    for personas in personas_by_run.values():
        assert {p["user_id"] for p in personas} == {
            f"user_{i:05d}" for i in range(len(personas))
        }
        assert len(group_rows(personas, "full_name", "age", "location")) == len(
            personas
        )
        for p in personas:
            assert (
                18 <= p["age"] <= 75
                and 2500 <= p["average_income"] <= 6000
                and p["variance_percent"] > 0
            )
            assert (
                abs(
                    float(p["deviation"])
                    - float(p["average_income"]) * p["variance_percent"] / 100
                )
                <= 0.005
            )
        if len(personas) >= 1000:
            archetype_counts, edge_case_counts = (
                Counter(p[column] for p in personas)
                for column in ("archetype", "edge_case")
            )
            assert len(archetype_counts) == 8 and min(
                archetype_counts.values()
            ) >= 0.04 * len(personas)
            assert len(edge_case_counts) == 4 and min(
                edge_case_counts.values()
            ) >= 0.01 * len(personas)
            assert len(group_rows(personas, "location")) >= 10
    # User IDs are unique only within a run, so duplicates across runs are the one expected violation.
    assert set(
        collect_tuples(
            find_persona_violations(stored(spark, output, "personas")), "rule"
        )
    ) == {("repeated_user_id",)}


def test_personas_stay_distinct_when_vocabulary_is_exhausted(spark, monkeypatch):
    for name in ("GIVEN_NAMES", "SURNAMES", "LOCATIONS", "AGES"):
        monkeypatch.setattr(vocabulary, name, getattr(vocabulary, name)[:2])
    personas_df = generate_personas(
        make_df(spark, "run_settings", [{"run_id": 1, "num_users": 20_000}]), seed=1
    )
    assert (
        personas_df.select("full_name", "age", "location").distinct().count() == 20_000
    )


def test_ledgers_are_consistent_with_personas(spark, tables_dir, output):
    txns_by_user = group_rows(
        collect_dicts(generation.generate_ledgers(spark, tables_dir, output.folder)),
        "user_id",
    )
    streams_by_user = get_income_streams_by_user(read_table(tables_dir, "personas"))
    counterparty_keys = {
        (entry["source_type"], entry["name"])
        for entry in read_table(tables_dir, "counterparties")
    }
    assert txns_by_user.keys() == streams_by_user.keys()
    for user_id, rows in txns_by_user.items():
        rows.sort(key=lambda row: (row["timestamp"], row["seq"]))
        assert 60 <= len(rows) <= 150 and [row["seq"] for row in rows] == list(
            range(1, len(rows) + 1)
        )
        source_lists = (
            streams_by_user[user_id].get(name) or []
            for name in ("formal_sources", "informal_sources", "government_support")
        )
        payers = set(itertools.chain(*source_lists)) - {None} or {"Unknown"}
        for row in rows:
            assert in_period(row) and row["currency"] == "GBP"
            if row["transaction_type"] == "CREDIT":
                assert (
                    row["amount"] > 0
                    and row["source_type"] in terms.EARNED_INCOME_SOURCES
                    and row["party"] in payers
                )
            else:
                assert row["amount"] < 0 and row["source_type"] in ("atm", "pos", "dd")
                assert (row["source_type"], row["party"]) in counterparty_keys | {
                    ("atm", None)
                }
        txns_by_source = group_rows(rows, "source_type")
        assert txns_by_source["pos"] and any(row["amount"] > 0 for row in rows)
        direct_debit_groups = group_rows(txns_by_source["dd"], "party").values()
        assert any(
            len({row["timestamp"].month for row in debits}) == 6
            for debits in direct_debit_groups
        )
        tuition_counts_by_week = Counter(
            row["timestamp"].isocalendar().week for row in txns_by_source["tuition"]
        )
        assert max(tuition_counts_by_week.values(), default=0) <= 2
        assert len(
            {(row["timestamp"].date(), row["amount"], row["party"]) for row in rows}
        ) == len(rows)
    assert audits.find_ledger_violations(stored(spark, output, "ledger")).count() == 0


@pytest.mark.parametrize(
    "period", [Period(date(2025, 1, 1), 6), Period(date(2023, 11, 1), 14)]
)
def test_credits_match_declared_payment_frequency(spark, awkward_dir, period):
    frequency_texts = {
        "weekly": "every week",
        "fortnightly": "Every other week, mostly",
        "monthly": "once a month",
    }
    income_streams = {"formal_sources": ["Zipride"]}
    personas = [
        {
            "persona_no": i,
            "user_id": cadence,
            "income_streams": income_streams | {"payment_frequency": text},
        }
        for i, (cadence, text) in enumerate(frequency_texts.items())
    ]
    counterparties_df = Tables(spark, awkward_dir).read("counterparties")
    ledger_df = generate_ledgers(
        make_df(spark, "personas", personas), counterparties_df, 5, period
    )
    assert collect_tuples(
        income.infer_pay_cadence(ledger_df), "user_id", "cadence"
    ) == [(name, name) for name in sorted(frequency_texts)]
    assert (
        ledger_df.filter(period.contains()).select("txn_id").distinct().count()
        == ledger_df.count()
    )


@pytest.mark.parametrize("extra_sources", [0, 70])
def test_ledger_covers_all_declared_sources_obligations_and_spend_categories(
    spark, data_dir, extra_sources
):
    income_streams = {
        "formal_sources": [f"Firm {i}" for i in range(3 + extra_sources)],
        "informal_sources": ["Piano lessons", "Maths tutoring", "Chess lessons"],
        "government_support": ["Child Benefit", "Housing Benefit"],
    }
    payers = set(itertools.chain(*income_streams.values()))
    bill_categories = list(vocabulary.BILL_WEIGHTS)
    spend_categories = list(vocabulary.SHOPPING_WEIGHTS)
    persona = {
        "persona_no": 1,
        "user_id": "u1",
        "income_streams": income_streams | {"payment_frequency": "weekly"},
        "expense_behavior": {
            "regular_obligations": bill_categories,
            "spend_categories": spend_categories,
        },
    }
    counterparties_df = Tables(spark, str(data_dir / "sf0.001")).read("counterparties")
    ledger_df = generate_ledgers(
        make_df(spark, "personas", [persona]), counterparties_df, seed=1
    )
    rows = collect_dicts(ledger_df)
    assert 60 <= len(rows) <= 150 and all(map(in_period, rows))
    assert {row["party"] for row in rows if row["amount"] > 0} == payers
    matched_df = counterparties_df.join(ledger_df, F.expr("party = name"), "left_semi")
    assert {*bill_categories, *spend_categories} <= {
        row["category"] for row in collect_dicts(matched_df)
    }
    assert audits.tuition_cap(ledger_df).filter("over_cap").count() == 0


def test_ledger_generation_requires_merchants_and_billers(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least one"):
        generate_ledgers(
            Tables(spark, awkward_dir).read("personas"),
            make_df(spark, "counterparties", []),
            seed=1,
        )


def test_injected_events_have_expected_scenarios_labels_and_rate(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    num_users = len(group_rows(read_table(input_dir, "ledger"), "user_id"))
    events_by_scenario = group_rows(
        collect_dicts(generation.inject_events(spark, input_dir)), "scenario"
    )
    expected = {
        "cash_in": (1, "cash_deposit", None),
        "cash_out": (-1, "atm", None),
        "refund": (1, "refund", None),
        "returned_debit": (-1, "dd", "bounced_dd"),
        "overdraft": (-1, "dd", "overdraft_fee"),
        "gambling": (-1, "pos", "gambling"),
        "unexplained": (1, "p2p", "unexplained inflow"),
        "false_payroll": (1, "fraud_like", "fraud_like"),
        "false_positive": (1, "agency", "fraud_like"),
    }
    assert events_by_scenario.keys() == expected.keys()
    for scenario, rows in events_by_scenario.items():
        assert abs(len(rows) - 0.2 * num_users) <= 2 * math.sqrt(num_users) and len(
            group_rows(rows, "user_id")
        ) == len(rows)
        labels = {
            (row["amount"].compare(0), row["source_type"], row["risk_flag"])
            for row in rows
        }
        assert labels == {expected[scenario]}
        assert all(
            row["description_raw"] and at("01-01") <= row["timestamp"] < at("06-26")
            for row in rows
        )
    assert min(row["amount"] for row in events_by_scenario["unexplained"]) >= 1000


def test_followup_debits_do_not_exceed_source_credit(spark, tables_dir):
    suspicious_credits = {
        row["txn_id"]: row
        for row in read_table(tables_dir, "ledger")
        if (row["amount"] or 0) > 0
        and row["timestamp"]
        and row["risk_flag"] in terms.SUSPICIOUS_INFLOW_FLAGS
    }
    followups_by_credit = group_rows(
        collect_dicts(generation.inject_followups(spark, tables_dir)), "credit_txn_id"
    )
    seen = set()
    assert followups_by_credit.keys() == suspicious_credits.keys()
    for txn_id, rows in followups_by_credit.items():
        credit = suspicious_credits[txn_id]
        assert sorted(row["seq"] for row in rows) in ([1, 2], [1, 2, 3])
        assert -sum(row["amount"] for row in rows) <= credit["amount"]
        for row in rows:
            assert all(
                row[column] == credit[column]
                for column in ("user_id", "currency", "risk_flag")
            )
            assert (
                row["amount"] < 0
                or row["amount"] == 0
                and credit["amount"] < to_money(0.03)
            )
            seen.add(
                (
                    len(rows),
                    (row["timestamp"].date() - credit["timestamp"].date()).days,
                    row["source_type"],
                )
            )
    assert [set(values) for values in zip(*seen, strict=True)] == [
        {2, 3},
        {1, 2, 3, 4, 5},
        {"atm", "pos", "p2p"},
    ]


def test_injected_loops_are_detected_as_round_trips(spark, data_dir, output):
    input_dir = str(data_dir / "sf0.01")
    num_users = len(group_rows(read_table(input_dir, "ledger"), "user_id"))
    legs = collect_dicts(generation.inject_loops(spark, input_dir, output.folder))
    assert abs(len(legs) / 2 - num_users / 4) <= 2.2 * math.sqrt(num_users)
    assert all(
        in_period(leg) and (leg["amount"] > 0) == (leg["leg"] == "in") for leg in legs
    )
    legs_by_labels = group_rows(
        legs, "currency", "source_type", "risk_flag", "is_income"
    )
    assert list(legs_by_labels) == [("GBP", "p2p", "synthetic_loop", False)]
    assert (
        flows.round_trips(stored(spark, output, "added_rows")).count() == len(legs) / 2
    )


@pytest.mark.parametrize(
    "job",
    [generation.inject_events, generation.inject_followups, generation.inject_loops],
)
def test_injection_preserves_original_rows_and_assigns_unique_ids(
    spark, awkward_dir, output, job
):
    added_count = job(spark, awkward_dir, output.folder).count()
    original = collect_tuples(Tables(spark, awkward_dir).read("ledger"))
    extended = collect_tuples(stored(spark, output, "ledger"))
    assert extended[: len(original)] == original
    assert (
        added_count
        and len({row[0] for row in extended})
        == len(extended)
        == len(original) + added_count
    )


def assert_calibrated(rows, income_streams):
    """Assert that one user's rows satisfy the calibration invariants."""
    eligible_rows = [
        row
        for row in rows
        if in_period(row) and row["currency"] == "GBP" and row["amount"]
    ]
    income_rows = [
        row | {"month": row["timestamp"].month}
        for row in eligible_rows
        if row["amount"] > 0 and row["is_income"]
    ]
    spending_rows = [
        row
        for row in eligible_rows
        if row["amount"] < 0 and row["risk_flag"] not in terms.SUSPICIOUS_FLAGS
    ]
    target_mean = income_streams.get("average_monthly_income_in_gbp") or 0
    scaled_ids = (
        {row["txn_id"] for row in income_rows + spending_rows}
        if income_rows and target_mean > 0
        else set()
    )
    assert all(
        row["new_amount"] == row["amount"]
        for row in rows
        if row["txn_id"] not in scaled_ids
    )
    if not scaled_ids:
        return

    monthly_groups = list(group_rows(income_rows, "month").values())
    monthly_totals = [
        sum(row["new_amount"] for row in month_rows) for month_rows in monthly_groups
    ]
    assert abs(sum(monthly_totals) / (6 * target_mean) - 1) <= 0.15
    assert (
        not spending_rows
        or 0.7
        <= -sum(row["new_amount"] for row in spending_rows) / sum(monthly_totals)
        <= 0.9
    )
    target_stddev = income_streams.get("monthly_income_standard_deviation_in_gbp") or 0
    if (
        len(monthly_totals) == 6
        and target_mean <= 100 * target_stddev <= 40 * target_mean
    ):
        assert abs(statistics.stdev(monthly_totals) / target_stddev - 1) <= 0.1
    for group in filter(None, [*monthly_groups, spending_rows]):
        assert all(row["new_amount"] * row["amount"] >= 0 for row in group)
        scale_lower_bounds = [
            (abs(row["new_amount"]) - Decimal("0.01")) / abs(row["amount"])
            for row in group
        ]
        scale_upper_bounds = [
            (abs(row["new_amount"]) + Decimal("0.01")) / abs(row["amount"])
            for row in group
        ]
        assert max(scale_lower_bounds) <= min(scale_upper_bounds)


def test_calibration_meets_every_declared_target(spark, tables_dir, either_route):
    new_amounts = dict(
        collect_tuples(
            generation.calibrate_amounts(spark, tables_dir), "txn_id", "new_amount"
        )
    )
    ledger = read_table(tables_dir, "ledger")
    streams_by_user = get_income_streams_by_user(read_table(tables_dir, "personas"))
    assert len(new_amounts) == len(ledger) and all(
        bool(new_amounts[row["txn_id"]]) == bool(row["amount"]) for row in ledger
    )
    for user_id, rows in group_rows(
        [row | {"new_amount": new_amounts[row["txn_id"]]} for row in ledger], "user_id"
    ).items():
        assert_calibrated(rows, streams_by_user.get(user_id, {}))


@pytest.mark.parametrize(("average", "keeps_a_penny"), [(20, True), (2, False)])
def test_calibration_handles_amounts_scaled_to_near_zero(
    spark, either_route, average, keeps_a_penny
):
    rows = [make_txn(i, f"0{i % 6 + 1}-10", 100, is_income=True) for i in range(1_200)]
    rows += [make_txn(-i, "03-03", -1 if i % 50 else -5_000) for i in range(1, 6_000)]
    income_streams = {
        "average_monthly_income_in_gbp": to_money(average),
        "monthly_income_standard_deviation_in_gbp": to_money(average / 5),
    }
    personas_df = make_df(
        spark,
        "personas",
        [{"persona_no": 1, "user_id": "u1", "income_streams": income_streams}],
    )
    calibrated = collect_dicts(
        calibrate(make_df(spark, "ledger", rows), personas_df, seed=3)
    )
    assert_calibrated(calibrated, income_streams)
    assert all(row["new_amount"] for row in calibrated) == keeps_a_penny


def test_noisy_descriptions_match_reported_noise_flags(spark, tables_dir):
    ledger = read_table(tables_dir, "ledger")
    tokens_by_txn = {
        row["txn_id"]: re.findall("[A-Z]+", (row["merchant_name"] or "").upper())
        for row in ledger
    }
    rows = collect_dicts(generation.noisy_descriptions(spark, tables_dir))
    expected_names = {
        txn_id: " ".join(tokens) for txn_id, tokens in tokens_by_txn.items() if tokens
    }
    assert {row["txn_id"]: row["name"] for row in rows} == expected_names
    for row in rows:
        parts = [row["name"].replace(" ", "")[:6] if row["truncated"] else row["name"]]
        parts += ["REF:[A-Z0-9]{3,8}"] * row["with_reference"]
        pattern = " ".join([*parts, "POS"] if row["reordered"] else ["POS", *parts])
        assert re.fullmatch(
            pattern.replace(" ", "") if row["glued"] else pattern, row["description"]
        )
    assert all(
        0.1 <= statistics.mean(row[flag] for row in rows) <= 0.6
        for flag in NOISE_PROBABILITIES
    )
    assert all(
        len(group_rows(group, *NOISE_PROBABILITIES)) >= 3
        for group in group_rows(rows, "name").values()
        if len(group) >= 50
    )


def test_payer_alias_variation_uses_all_aliases_and_only_changes_descriptions(
    spark, tables_dir, output
):
    reader = Tables(spark, tables_dir)
    alias_rows = collect_dicts(
        generation.vary_payer_aliases(spark, tables_dir, output.folder)
    )
    matched_df = match_counterparties(
        reader.read("ledger").filter("amount > 0"), reader.read("counterparties")
    )
    payer_by_txn = dict(
        collect_tuples(
            matched_df.filter(F.col("party.source_type").isin(*variety.PAYER_SOURCES)),
            "txn_id",
            "party",
        )
    )
    location_by_user = {
        p["user_id"]: p["location"] or ""
        for p in collect_dicts(reader.read("personas").orderBy("persona_no"))
    }
    counterparties_by_name = group_rows(
        read_table(tables_dir, "counterparties"), "name"
    )
    assert sorted(row["txn_id"] for row in alias_rows) == sorted(payer_by_txn)
    for (user_id, name), rows in group_rows(
        alias_rows, "user_id", "counterparty"
    ).items():
        aliases = {entry["alias"] for entry in counterparties_by_name[name]}
        used_aliases = {row["alias"] for row in rows}
        assert used_aliases <= aliases and len(used_aliases) == min(
            len(rows), len(aliases)
        )
        assert (
            len(rows) < 3
            or len({re.sub(r"\d", "", row["description"]) for row in rows}) > 1
        )
        for row in rows:
            is_agency = payer_by_txn[row["txn_id"]]["source_type"] == "agency"
            location_code = (
                re.sub("[^A-Z]", "", location_by_user.get(user_id, "").upper())[:3]
                if is_agency
                else ""
            )
            assert row["locale"] == (location_code or None) and re.search(
                "FPS|BACS", row["description"]
            )
            assert (
                row["alias"] in row["description"]
                and location_code in row["description"]
            )
    updates = {
        row["txn_id"]: {"description_raw": row["description"]} for row in alias_rows
    }
    expected = [
        row | updates.get(row["txn_id"], {})
        for row in collect_dicts(reader.read("ledger").orderBy("txn_id"))
    ]
    assert collect_dicts(stored(spark, output, "ledger").orderBy("txn_id")) == expected


def test_off_season_income_is_rescheduled_to_same_weekday(spark, tmp_path, output):
    days = [at("01-01 13:14:15.5") + timedelta(day) for day in range(181)]
    ledger = [
        make_txn(0, None, 1, is_income=True, user_id=f"u{n}", timestamp=day)
        for n in range(120)
        for day in days
    ]
    write_table(
        tmp_path,
        "ledger",
        [*ledger, *(make_txn(0, None, -1, timestamp=day) for day in days)],
    )
    sampled_df = generation.plant_off_seasons(spark, str(tmp_path)).filter(
        "off_start IS NOT NULL"
    )
    assert 5 <= sampled_df.select("user_id").distinct().count() <= 30

    seasonal_users_df = make_df(
        spark, "personas", [{"user_id": f"u{n}"} for n in range(110)] * 2
    )
    result_rows = collect_dicts(
        generation.plant_off_seasons(
            spark, str(tmp_path), output.folder, seasonal_users=seasonal_users_df
        )
    )
    months_without_income = set()
    for (user_id, start, end), rows in group_rows(
        result_rows, "user_id", "off_start", "off_end"
    ).items():
        moved_rows = [
            row for row in rows if row["new_timestamp"] != row["old_timestamp"]
        ]
        off_season_days = [
            day for day in days if int(user_id[1:]) < 110 and start <= day.date() <= end
        ]
        assert (
            len(rows) == 181
            and sorted(row["old_timestamp"] for row in moved_rows) == off_season_days
        )
        if off_season_days:
            full_months = {day.month for day in off_season_days} - {
                day.month for day in set(days) - set(off_season_days)
            }
            assert (
                full_months
                and 35 <= len(off_season_days) == (end - start).days + 1 <= 84
            )
            assert len(
                {row["new_timestamp"] for row in moved_rows}
                & set(days) - set(off_season_days)
            ) == len(moved_rows)
            assert all(
                (row["new_timestamp"] - row["old_timestamp"]).days % 7 == 0
                for row in moved_rows
            )
            months_without_income |= full_months
    assert len(months_without_income) == 6
    expected_timestamps = sorted(
        [*(row["new_timestamp"] for row in result_rows), *days]
    )
    assert [
        timestamp
        for (timestamp,) in collect_tuples(stored(spark, output, "ledger"), "timestamp")
    ] == expected_timestamps


def test_big_purchases_increase_spending_in_one_month_within_bounds(
    spark, tables_dir, tmp_path
):
    small_debits = [
        make_txn(-1_000 - n, "03-03", -n / 100, user_id=f"thrifty{n}", risk_flag=None)
        for n in range(1, 130)
    ]
    ledger = [*read_table(tables_dir, "ledger"), *small_debits]
    counterparties = read_table(tables_dir, "counterparties")
    write_table(tmp_path, "ledger", ledger)
    write_table(tmp_path, "counterparties", counterparties)
    debits = (
        row
        for row in ledger
        if in_period(row) and row["currency"] == "GBP" and (row["amount"] or 0) < 0
    )
    spending_by_user = group_rows(
        (row for row in debits if row["risk_flag"] not in terms.SUSPICIOUS_FLAGS),
        "user_id",
    )
    merchants = {
        (e["name"], e["mcc"])
        for e in counterparties
        if e["category"] in variety.BIG_PURCHASE_CATEGORIES
    }

    purchases_by_user = group_rows(
        collect_dicts(generation.inject_big_purchases(spark, str(tmp_path))), "user_id"
    )
    seen = set()
    assert purchases_by_user.keys() == spending_by_user.keys()
    for user_id, rows in purchases_by_user.items():
        baseline_spend, added_spend = (
            -sum(row["amount"] for row in txns)
            for txns in (spending_by_user[user_id], rows)
        )
        (month,) = {row["timestamp"].month for row in rows}
        month_spend = added_spend - sum(
            row["amount"]
            for row in spending_by_user[user_id]
            if row["timestamp"].month == month
        )
        assert added_spend * 100 <= math.ceil(
            baseline_spend * 100 / 3
        ) and 24 * month_spend >= 5 * (baseline_spend + added_spend)
        assert [
            row["seq"] for row in sorted(rows, key=lambda row: row["timestamp"])
        ] == [1, 2, 3][: len(rows)]
        for row in rows:
            assert (
                in_period(row)
                and row["spending_before"] == baseline_spend
                and -30 * row["amount"] >= baseline_spend
            )
            assert (row["merchant_name"], row["mcc"]) in (merchants or {(None, None)})
        seen.add((len(rows), month))
    assert [len(set(values)) for values in zip(*seen, strict=True)] == [3, 6]


def test_settlement_matches_sequential_replay(spark, awkward_dir, either_route):
    opening_balances = read_table(awkward_dir, "opening_balances")
    balances = defaultdict(
        int, {row["user_id"]: row["balance"] or 0 for row in opening_balances}
    )
    rows = [
        row
        for row in read_table(awkward_dir, "ledger")
        if row["timestamp"] and row["amount"] is not None
    ]
    expected = []
    for row in sorted(rows, key=lambda row: (row["timestamp"], row["txn_id"])):
        if row["currency"] != "GBP" or row["risk_flag"] in terms.DISTRESS_FLAGS:
            continue
        user_id, amount = row["user_id"], row["amount"]
        if amount < 0 and balances[user_id] + amount < -500:
            outcome, fee = (
                ("returned", "bounced_dd")
                if row["source_type"] == "dd"
                else ("declined", None)
            )
        else:
            outcome = "booked"
            fee = "overdraft_fee" if 0 <= balances[user_id] < -amount else None
            balances[user_id] += amount
        balances[user_id] -= 15 * bool(fee)
        expected.append((row["txn_id"], user_id, outcome, fee, balances[user_id]))
    assert collect_tuples(generation.settle_payments(spark, awkward_dir)) == sorted(
        expected
    )


GENERATORS = {
    "personas": lambda read, seed: generate_personas(
        read("run_settings").filter("num_users < 100"), seed
    ),
    "ledgers": lambda read, seed: generate_ledgers(
        read("personas"), read("counterparties"), seed
    ),
    "events": lambda read, seed: injections.generate_event_rows(read("ledger"), seed),
    "followups": lambda read, seed: injections.generate_followup_rows(
        read("ledger"), seed
    ),
    "loops": lambda read, seed: injections.generate_loop_rows(read("ledger"), seed),
    "calibration": lambda read, seed: calibrate(read("ledger"), read("personas"), seed),
    "aliases": lambda read, seed: variety.alias_texts(
        read("ledger"), read("counterparties"), read("personas"), seed
    ),
    "seasons": lambda read, seed: variety.add_off_seasons(read("ledger"), seed),
    "purchases": lambda read, seed: variety.generate_big_purchase_rows(
        read("ledger"), read("counterparties"), seed
    ),
    "noise": lambda read, seed: add_noise(read("ledger"), seed),
}


@pytest.mark.parametrize("name", GENERATORS)
def test_output_depends_on_seed_but_not_row_order_or_partitioning(
    spark, awkward_dir, name
):
    def generate_json_rows(read, seed):
        return collect_tuples(GENERATORS[name](read, seed), F.to_json(F.struct("*")))

    read_input = Tables(spark, awkward_dir).read
    baseline = generate_json_rows(read_input, 7)
    assert baseline == generate_json_rows(
        lambda table: read_input(table).orderBy(F.rand(1)).repartition(5), 7
    )
    assert baseline != generate_json_rows(read_input, 8)


def test_generated_dataset_passes_audits(spark, data_dir, output):
    summary = collect_dicts(
        generation.generate_dataset(spark, str(data_dir / "sf0.01"), output.folder)
    )
    ledger_df = stored(spark, output, "ledger")
    personas_df = read_personas(spark, output)
    assert len(summary) == len(
        group_rows(read_table(data_dir / "sf0.01", "personas"), "user_id")
    )
    for export_dir in (output.ledgers, output.statements):
        assert {path.stem for path in Path(export_dir).iterdir()} == {
            row["user_id"] for row in summary
        }
    assert (
        find_persona_violations(personas_df).count()
        == audits.find_ledger_violations(ledger_df).count()
        == 0
    )
    assert ledger_df.select("txn_id").distinct().count() == sum(
        row["txns"] for row in summary
    )
    assert set(
        collect_tuples(
            reconcile.match_declared_events(personas_df, ledger_df), "status"
        )
    ) == {("found",)}
    assert (
        overdraft_breaches(spark, f"{output.folder}/tables").count()
        == ledger_df.count()
    )

    assert collect_tuples(
        audits.build_rule_scorecard(ledger_df, personas_df).drop("user_id").distinct()
    ) == [(*[True] * 7, 0)]
    assert (
        quality.unbacked_overdraft_fees(spark, f"{output.folder}/tables").count() == 0
    )
    seasonal_users = {
        (row["user_id"],) for row in summary if row["archetype"] == "seasonal"
    }
    assert seasonal_users and seasonal_users <= set(
        collect_tuples(income_silences(spark, f"{output.folder}/tables"), "user_id")
    )
    assert (
        ledger_df.filter(
            "amount = 0 AND description_raw RLIKE '^(DECLINED|UNPAID) '"
        ).count()
        > 0
    )
    assert (
        ledger_df.filter(
            "source_type = 'pos' AND risk_flag IS NULL AND party IS NULL AND amount < -500"
        ).count()
        > 50
    )
    alias_col = F.regexp_replace("description_raw", "FPS|BACS|CREDIT|REF|WK|[^A-Z]", "")
    matched_df = ledger_df.withColumn("alias", alias_col).join(
        stored(spark, output, "counterparties"), "alias", "left_semi"
    )
    used_aliases_df = (
        matched_df.filter("source_type = 'platform'")
        .select("user_id", "party", "alias")
        .distinct()
    )
    assert (
        used_aliases_df.count() > 1.5 * used_aliases_df.drop("alias").distinct().count()
    )
    subtotals = [
        row
        for row in collect_tuples(audits.scenario_coverage(ledger_df))
        if "(all)" in row
    ]
    empty_subtotals = {row[:2] for row in subtotals if not row[2]}
    assert empty_subtotals == {
        ("(all)", "(other)"),
        ("(none)", "(all)"),
        ("(other)", "(all)"),
    }


def test_generated_ledger_is_not_materialized_after_every_step(spark, data_dir):
    counterparties_df = Tables(spark, str(data_dir / "sf0.001")).read("counterparties")
    run_settings_df = spark.sql("SELECT 0L AS run_id, 50 AS num_users")
    personas_df = materialize(
        generate_personas(run_settings_df, 1).drop("run_id"), "personas"
    )
    with finished_tasks(spark) as tasks:
        ledger_df, _ = generate_accounts(personas_df, counterparties_df, 1)
    assert (
        sum(task.outputMetrics().recordsWritten() for task in tasks)
        < 3.5 * ledger_df.count()
    )


def test_settlement_carries_balance_across_arrow_batches_into_overdraft(spark):
    amounts = [100, -40, -60, -1, -600, 700, -84, 1]
    ledger_df = make_df(
        spark,
        "ledger",
        [make_txn(i, f"01-{i + 1:02}", amount) for i, amount in enumerate(amounts)],
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "100"}):
        settled = collect_tuples(
            settle_transactions(
                ledger_df, make_df(spark, "opening_balances", [{"user_id": "u1"}])
            ).drop("user_id")
        )
    assert [row[3] for row in settled] == [100, 60, 0, -16, -16, 684, 600, 601]
    assert [row[:3] for row in settled if row[1:3] != ("booked", None)] == [
        (3, "booked", "overdraft_fee"),
        (4, "declined", None),
    ]
