"""Job tests on small inputs with hand-computed expected results. All personas and model replies are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    to_money,
    collect_dicts,
    collect_tuples,
    make_txn,
    write_table,
)

COUNTERPARTY_ROWS = [
    dict(
        zip(("alias", "name", "source_type", "category", "mcc", "priority"), entry),
        alias_id=alias_id,
    )
    for alias_id, entry in enumerate(
        [
            ("CORNERSHOP", "Corner Shop", "pos", "Groceries", "5411", 2),
            ("LUCKYDIP", "Lucky Dip", "pos", "gambling", "7995", 1),
            ("COINBARN", "Coin Barn", "pos", "crypto", "6051", 1),
            ("RENTWELL", "Homely Lets", "dd", "rent", None, 1),
            ("EE", "EE", "dd", "phone", None, 1),
            ("ZIPRIDE", "Zipride", "platform", None, None, 1),
        ]
    )
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its result.

    `counterparties` defaults to COUNTERPARTY_ROWS; all other tables default to empty.
    """

    def run_job(job_name, *job_args, **tables):
        for name in TABLE_SCHEMAS:
            write_table(
                tmp_path,
                name,
                ({"counterparties": COUNTERPARTY_ROWS} | tables).get(name, []),
            )
        return collect_tuples(jobs()[job_name](spark, str(tmp_path), *job_args))

    return run_job


def make_txn_with_description(txn_id, timestamp, amount, text, **fields):
    return make_txn(txn_id, timestamp, amount, description_raw=text, **fields)


def reply(reply_id, content, completed_at="07-01", **fields):
    content = content if isinstance(content, str) else json.dumps(content)
    return {
        "reply_id": reply_id,
        "request_id": reply_id,
        "completed_at": at(completed_at),
        "content": content,
    } | fields


def persona(persona_no, user_id="u1", **fields):
    return {"persona_no": persona_no, "user_id": user_id} | fields


def stored(spark, path, *columns):
    return collect_tuples(VersionedTable(spark, path).read(), *columns)


def test_spellings_cluster_transitively_but_not_when_short_or_across_users(run):
    descriptions = [
        "FPS BRAMBLEWOOD",
        "posbramble",
        "DD BRAMBLE 1",
        "BRUMBLE",
        "BRUMBLE",
        "BRAMBL",
        "CREDIT ABC",
        None,
    ]
    ledger = [
        *(
            make_txn_with_description(n, None, 1, text)
            for n, text in enumerate(descriptions)
        ),
        make_txn_with_description(9, None, 1, "BRAMBLES", user_id="u2"),
    ]
    assert run("payer_spelling_clusters", ledger=ledger) == [
        ("u1", "BRAMBL", 1, "BRAMBL", 1),
        ("u1", "BRAMBLE", 2, "BRAMBLE", 3),
        ("u1", "BRAMBLEWOOD", 1, "BRAMBLE", 3),
        ("u1", "BRUMBLE", 2, "BRAMBLE", 3),
        ("u2", "BRAMBLES", 1, "BRAMBLES", 1),
    ]


def test_rings_connect_users_with_shared_suspicious_payers(run):
    payments = [
        ("b", "ALDER", 10),
        ("c", "ALDER", 20),
        ("c", "BIRCH", 30),
        ("a", "BIRCH", 40),
        ("e", "ALDER", -5),
    ]
    suspicious_fields = {"source_type": "p2p", "risk_flag": "synthetic_loop"}
    ledger = [
        make_txn_with_description(
            n, None, amount, name, user_id=user, **suspicious_fields
        )
        for n, (user, name, amount) in enumerate(payments)
    ]
    ledger += [
        make_txn_with_description(
            7, None, 9, "CEDAR", user_id="d", currency="EUR", **suspicious_fields
        ),
        make_txn_with_description(8, None, 9, "ALDER", user_id="d", source_type="p2p"),
    ]
    expected_ring = ("a", 3, 2, 100)
    assert run("suspicious_payer_rings", ledger=ledger) == [
        *((user, *expected_ring) for user in "abc"),
        ("d", "d", 1, 1, 0),
    ]


def test_risk_distance_breaks_ties_by_lowest_origin_and_excludes_businesses(
    run, either_route
):
    users_by_peer = {
        "ALDER": "zm",
        "BIRCH": "ma",
        "CEDAR": "mn",
        "TENFOLD": "n012345678",
        "ELEVENFOLD": "a012345678x",
    }
    edges = [(peer, user) for peer, users in users_by_peer.items() for user in users]
    ledger = [
        make_txn_with_description(n, None, -1, peer, user_id=user, source_type="p2p")
        for n, (peer, user) in enumerate(edges)
    ]
    ledger += [
        make_txn(-n, None, 1, user_id=user, source_type="fraud_like")
        for n, user in enumerate("zay", 1)
    ]
    assert run("peer_risk_distance", ledger=ledger) == [
        *((digit, 3, "a") for digit in "012345678"),
        *[
            ("a", 0, "a"),
            ("m", 1, "a"),
            ("n", 2, "a"),
            ("x", None, None),
            ("y", 0, "y"),
            ("z", 0, "z"),
        ],
    ]


def test_chain_of_500_peers_uses_few_spark_jobs(spark, run):
    def make_peer_name(index):
        return "PEER" + str(index).translate(str.maketrans("0123456789", "ABCDEFGHIJ"))

    ledger = [
        make_txn_with_description(
            n,
            None,
            -1,
            make_peer_name(n // 2),
            user_id=f"u{(n + 1) // 2:03d}",
            source_type="p2p",
        )
        for n in range(1_000)
    ]
    spark.sparkContext.setJobGroup("chain", "a long chain")
    actual = run(
        "peer_risk_distance",
        ledger=[
            *ledger,
            make_txn(-1, None, 1, user_id="u000", source_type="fraud_like"),
        ],
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [(f"u{hops:03d}", hops, "u000") for hops in range(501)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 60


def test_validation_reports_each_violated_field_rule(run):
    valid_txn = {
        "timestamp": "2025-01-05T10:00:00+01:00",
        "amount": 0,
        "transaction_type": "CREDIT",
        "currency": "GBP",
        "description_raw": " ",
        "is_income": False,
        "source_type": "p2p",
    }
    violations = [
        ("timestamp", {"timestamp": "2025-01-05T10:00:00"}),
        ("timestamp", {"timestamp": "2025-02-30T10:00:00Z"}),
        ("amount", {"amount": "-5"}),
        ("sign", {"amount": -0.01}),
        ("transaction_type", {"transaction_type": "credit"}),
        ("currency", {"currency": None}),
        ("description_raw", {"description_raw": 7}),
        ("is_income", {"is_income": "true"}),
        ("risk_flag", {"risk_flag": "unexplained_inflow"}),
        ("source_type", {"source_type": "POS"}),
        ("merchant_name", {"source_type": "pos", "merchant_name": ""}),
    ]
    ledger_reply = reply(
        1,
        [
            *(valid_txn | overrides for _, overrides in violations),
            [],
            valid_txn | {"user_id": "x"},
        ],
        user_id="u1",
    )
    actual = run(
        "validate_reply_transactions",
        ledger_replies=[
            ledger_reply,
            ledger_reply,
            reply(2, [7], user_id="u2", error="x"),
        ],
    )
    assert actual == [
        (1, position, rule, "u1")
        for position, (rule, _) in enumerate([*violations, ("not_object", None)])
    ]


def test_long_statistic_key_takes_precedence_when_numeric(run):
    income_streams = [
        {"average_monthly_income_in_gbp": "3000.0", "average_monthly_income_gbp": 3000},
        {
            "average_monthly_income_in_gbp": "£9",
            "average_monthly_income_gbp": 8,
            "monthly_income_std_dev_gbp": "2.5",
        },
        {"monthly_income_variance_in_percent": 10, "monthly_income_variance_pct": 11},
        None,
    ]
    persona_reply = reply(
        1,
        [0, *({"income_streams": stats} for stats in income_streams)],
        batch_start=0,
        batch_n=1,
    )
    assert run(
        "normalize_persona_statistics", persona_replies=[persona_reply, persona_reply]
    ) == [
        (1, 1, 3000, None, None, 0, False),
        (1, 2, 8, None, 2.5, 2, False),
        (1, 3, None, 10, None, 0, True),
        (1, 4, None, None, None, 0, False),
    ]


def test_short_long_and_failed_batches_cause_user_id_gaps_and_collisions(run):
    batches = [
        reply(1, [{}], batch_start=0, batch_n=2),
        reply(2, [{}, 7, {}], batch_start=0, batch_n=2),
        reply(3, [{}, {}], batch_start=2, batch_n=1),
        reply(4, "[", "07-02", batch_start=2, batch_n=1),
        reply(5, "no", batch_start=100_000, batch_n=1),
    ]
    assert run("user_id_gaps_and_collisions", persona_replies=batches) == [
        ("user_00001", "gap", 0),
        ("user_00002", "collision", 2),
        ("user_00003", "unplanned", 1),
        ("user_100000", "gap", 0),
    ]


def test_usage_cost_is_aggregated_by_day_stage_and_model(run):
    invalid_reply = reply(
        2, "{}", "07-01 23:59:59", user_id="u1", completion_tokens=500
    )
    actual = run(
        "model_usage_report",
        ledger_replies=[
            reply(1, [], user_id="u1", prompt_tokens=7, completion_tokens=1_000),
            invalid_reply,
            invalid_reply,
        ],
        persona_replies=[
            reply(3, [], "07-02", completion_tokens=10),
            reply(4, [], "07-02"),
        ],
        model_requests=[
            {"request_id": request_id, "model": "m"} for request_id in (1, 2, 4)
        ],
        model_prices=[{"model": "m", "usd_per_1k": Decimal(2)}],
    )
    assert actual == [
        (date(2025, 7, 1), "transactions", "m", 2, 1, 7, 1_500, 3, 1),
        (date(2025, 7, 2), "personas", "(unknown)", 1, 0, 0, 10, None, None),
        (date(2025, 7, 2), "personas", "m", 1, 0, 0, 0, 0, 0),
    ]


def test_duplicate_persona_matching_is_case_insensitive_and_null_safe(run):
    personas = [
        persona(9, "a", full_name=" ÉVA"),
        persona(2, "b", full_name="éva "),
        persona(3, "c", full_name="éva", age=30),
        persona(4, "d", age=30),
        persona(5, "e", age=30),
    ]
    assert run("repeated_personas", personas=personas) == [
        (2, "b", 2, "b", 2),
        (9, "a", 2, "b", 2),
    ]


def test_diversity_at_age_band_boundaries(run):
    personas = [
        persona(1, age=24, location=" Hull", occupations=["Cook", "cook ", None]),
        persona(2, age=24, location="HULL", occupations=["Cook"]),
        persona(3, age=25, location="", occupations=[]),
        persona(4, age=55),
    ]
    assert run("persona_diversity", personas=personas) == [
        ("age_band", "25-34", 1, 1, 0.25),
        ("age_band", "55+", 1, 1, 0.25),
        ("age_band", "under 25", 2, 1, 0.5),
        ("all", "all", 4, 3, 1),
        ("location", "(unknown)", 2, 2, 0.5),
        ("location", "hull", 2, 1, 0.5),
        ("occupation", "(unknown)", 3, 3, 0.75),
        ("occupation", "cook", 2, 1, 0.5),
    ]


def test_declared_events_preserve_array_positions(run):
    event = {
        "date": date(2025, 2, 3),
        "amount": to_money(5),
        "type": "PIGEON",
        "source": None,
    }
    personas = [
        persona(
            1, income_streams={"income_events_last_6_months": [event, None, event]}
        ),
        persona(2),
    ]
    assert run("declared_income_events", personas=personas) == [
        (1, position, "u1", *event.values()) for position in (0, 2)
    ]


def test_label_agreement_cross_tabulates_given_and_derived_labels(run):
    ledger = [
        make_txn_with_description(
            1, "01-01", 50, "FPS ZIPRIDE", source_type="platform", is_income=True
        ),
        make_txn_with_description(
            2,
            "01-02",
            -5,
            "POS LUCKY DIP",
            source_type="POS",
            is_income=True,
            risk_flag="gambling",
        ),
        make_txn_with_description(3, "01-03", -5, "POS LUCKY DIP", source_type="pos"),
    ]
    assert run("label_agreement", ledger=ledger) == [
        ("is_income", "(none)", "false", 1, 1, 0.5),
        ("is_income", "true", "false", 1, 0.5, 0.5),
        ("is_income", "true", "true", 1, 0.5, 1),
        ("risk_flag", "(none)", "(none)", 1, 0.5, 1),
        ("risk_flag", "(none)", "gambling", 1, 0.5, 0.5),
        ("risk_flag", "gambling", "gambling", 1, 1, 0.5),
        ("source_type", "POS", "pos", 1, 1, 0.5),
        ("source_type", "platform", "platform", 1, 1, 1),
        ("source_type", "pos", "pos", 1, 1, 0.5),
    ]


def test_income_spike_threshold_is_three_times_median(run):
    ledger = [
        make_txn(n, None, amount)
        for n, amount in enumerate([1, 1, 1, 1, 9, 11, 29.99, 30, 30, 40, -99])
    ]
    assert run(
        "income_spikes", ledger=[*ledger, make_txn(20, None, 999, currency="USD")]
    ) == [
        ("u1", 1, 9, 40, 10, 4),
        ("u1", 2, 7, 30, 10, 3),
        ("u1", 3, 8, 30, 10, 3),
    ]


def test_income_gap_threshold_is_35_days(run):
    days = ["02-05", "02-05", "03-12", "04-10", "05-01", "05-26", "07-01"]
    ledger = [
        *(make_txn(n, day, 10, is_income=True) for n, day in enumerate(days)),
        make_txn(9, "03-01", 5, user_id="u2"),
    ]
    assert run("income_silences", ledger=ledger) == [
        ("u1", date(2025, 1, 1), date(2025, 2, 4), 35, 20),
        ("u1", date(2025, 5, 27), date(2025, 6, 30), 35, None),
        ("u2", date(2025, 1, 1), date(2025, 6, 30), 181, None),
    ]


def test_obligation_requires_three_distinct_months(run):
    ledger = [
        make_txn_with_description(n, day, -1, "DD RENT WELL")
        for n, day in enumerate(["2024-01-05", "01-05", "02-05"])
    ]
    ledger += [
        make_txn_with_description(n, day, -1, "DD EE")
        for n, day in enumerate(["01-01", "01-31", "02-01", None], 10)
    ]
    ledger += [
        make_txn_with_description(20, None, 5, "CORNERSHOP", risk_flag="gambling"),
        make_txn_with_description(21, None, -1, "FEE", user_id="u2"),
    ]
    expected = [("u1", "phone|rent", "Homely Lets", "gambling"), ("u2", "", "", "")]
    assert run("expense_profile", ledger=ledger) == expected


def test_affordability_uses_lower_income_estimate(run):
    ledger = [
        make_txn(1, "03-31 23:59", 900, is_income=True),
        make_txn(2, "04-01", 300, is_income=True),
        make_txn(3, "02-01", -180, source_type="dd"),
        make_txn(4, "02-01", -60, risk_flag="gambling"),
        make_txn(5, "02-01", -999, risk_flag="synthetic_loop"),
        make_txn(6, "02-01", 70, risk_flag="fraud_like"),
        make_txn(7, "06-30", -1, currency="EUR", risk_flag="bounced_dd"),
        make_txn(8, "07-01", -1, user_id="u2", risk_flag="overdraft_fee"),
    ]
    expected = [("u1", 100, 30, 10, 60, 0.25, 70, 1), ("u2", 0, 0, 0, 0, None, 0, 0)]
    assert run("affordability_report", ledger=ledger) == expected


def test_duplicates_require_same_day_and_exact_description(run):
    rows = [
        ("01-01", ""),
        ("01-01 23:59", ""),
        ("01-02", ""),
        ("01-02", "a"),
        ("01-02", "a"),
        ("01-02", "A"),
    ]
    ledger = [
        make_txn_with_description(9 - n, timestamp, 1, text)
        for n, (timestamp, text) in enumerate([*rows, *[("01-02", None)] * 2])
    ]
    assert run("same_day_duplicates", ledger=ledger) == [
        ("u1", date(2025, 1, 1), 1, "", 2, 8, False),
        ("u1", date(2025, 1, 2), 1, "a", 2, 5, True),
    ]


def test_tuition_week_spans_year_boundary(run):
    timestamps_by_id = {
        1: "01-05 23:59",
        3: "2024-12-30",
        2: "2024-12-30",
        4: "01-06",
        5: None,
    }
    ledger = [
        make_txn(n, timestamp, 1, source_type="tuition")
        for n, timestamp in timestamps_by_id.items()
    ]
    week_start = date(2024, 12, 30)
    assert run(
        "tuition_cap", ledger=[*ledger, make_txn(6, "01-01", 0, source_type="tuition")]
    ) == [
        (1, "u1", week_start, 3, True),
        (2, "u1", week_start, 1, False),
        (3, "u1", week_start, 2, False),
        (4, "u1", date(2025, 1, 6), 1, False),
    ]


def test_most_frequent_merchant_code_breaks_ties_by_lowest_code(run):
    merchant_codes = [
        ("Tea", "5814"),
        ("Tea", "5411"),
        ("Tea", None),
        ("tea", "9999"),
        (None, "1"),
    ]
    ledger = [
        make_txn(n, None, -1, merchant_name=name, mcc=code)
        for n, (name, code) in enumerate(merchant_codes)
    ]
    assert run("merchant_code_conflicts", ledger=ledger) == [
        (0, "Tea", "5814", "5411", 0.5)
    ]


def test_spending_habits_are_compared_with_latest_persona(run):
    category_lists = [["fuel"], [" GROCERIES", "Travel", None]]
    personas = [
        persona(n, expense_behavior={"spend_categories": categories})
        for n, categories in enumerate(category_lists)
    ]
    ledger = [
        make_txn_with_description(1, None, -3, "CORNER SHOP"),
        make_txn_with_description(2, None, -1, "ZIPRIDE"),
        make_txn_with_description(3, None, -1, "EE", user_id="u2"),
    ]
    assert run("spending_habit_check", ledger=ledger, personas=personas) == [
        ("u1", "(unknown)", False, 1, 0.25),
        ("u1", "groceries", True, 3, 0.75),
        ("u1", "travel", True, 0, 0),
    ]


def test_declared_and_observed_payment_frequencies_are_both_listed(run):
    personas = [persona(1, income_streams={"payment_frequency": "Every other week"})]
    ledger = [
        make_txn_with_description(day, f"01-{day}", 9, "FPS ZIPRIDE", is_income=True)
        for day in (10, 17, 24)
    ]
    actual = run("payment_frequency_check", ledger=ledger, personas=personas)
    assert actual == [("u1", "fortnightly", True, 0), ("u1", "weekly", False, 1)]


def test_frequent_payer_threshold_is_half_a_percent(run):
    descriptions = (
        ["SALARY ALDER"] * 992 + ["DDBIRCH"] * 5 + ["CEDAR"] * 3 + ["WAGES"] * 50
    )
    actual = run(
        "approx_frequent_payers",
        ledger=[
            make_txn_with_description(n, None, 1, text)
            for n, text in enumerate(descriptions)
        ],
    )
    assert actual == [("ALDER", 992, 1_000), ("BIRCH", 5, 1_000)]


def test_peer_income_tolerates_25_percent_variation(run):
    base_payments = [("01-01", 100), ("03-01", 100), ("03-31", 25), ("06-01", 110)]
    payments = [("ALDER", *payment) for payment in base_payments] + [
        ("BIRCH", *payment) for payment in [*base_payments, ("03-02", 0.01)]
    ]
    ledger = [
        make_txn_with_description(n, day, amount, name, source_type="p2p")
        for n, (name, day, amount) in enumerate(payments)
    ]
    ledger[0]["risk_flag"] = "odd"
    assert run("disguised_peer_income", ledger=ledger) == [
        ("u1", "ALDER", 3, 4, 335, 1)
    ]


def test_fees_without_prior_overdraft_are_reported(run, either_route):
    fee_fields = {"risk_flag": "overdraft_fee"}
    ledger = [
        make_txn(1, "01-01", -20),
        make_txn(2, "01-02", 10),
        make_txn(3, "01-03", -4, **fee_fields),
        make_txn(4, "01-03", -7, **fee_fields),
        make_txn(5, "01-04", 100),
        make_txn(6, "01-05", -1, **fee_fields),
        make_txn(7, "01-01", -5, user_id="new", **fee_fields),
        make_txn(8, "01-01", -5, user_id="owing", **fee_fields),
        make_txn(9, None, -500),
    ]
    opening_balances = [
        {"user_id": "u1", "balance": to_money(20)},
        {"user_id": "owing", "balance": to_money(-0.01)},
    ]
    assert run(
        "unbacked_overdraft_fees", ledger=ledger, opening_balances=opening_balances
    ) == [
        (3, "u1", at("01-03"), -4, 10, 0),
        (4, "u1", at("01-03"), -7, 6, 0),
        (7, "new", at("01-01"), -5, 0, 0),
    ]


def test_payments_over_overdraft_limit_fail_and_fees_follow_triggering_payment(
    spark, run, output, either_route
):
    ledger = [
        make_txn(1, "01-01", -100),
        make_txn(2, "01-02", -10),
        make_txn(3, "01-02", -475),
        make_txn_with_description(4, "01-03", -0.01, "POS TEA"),
        make_txn_with_description(5, "01-04", -1, "DD EE", source_type="dd"),
        make_txn(6, "01-05", 5),
        make_txn(7, "01-06", -30, risk_flag="overdraft_fee"),
        make_txn(8, None, -30, risk_flag="overdraft_fee"),
    ]
    opening_balances = [{"user_id": "u1", "balance": to_money(100)}]
    assert run(
        "settle_payments",
        output.folder,
        ledger=ledger,
        opening_balances=opening_balances,
    ) == [
        (1, "u1", "booked", None, 0),
        (2, "u1", "booked", "overdraft_fee", -25),
        (3, "u1", "booked", None, -500),
        (4, "u1", "declined", None, -500),
        (5, "u1", "returned", "bounced_dd", -515),
        (6, "u1", "booked", None, -510),
    ]
    settled_rows = stored(
        spark,
        output.table("ledger"),
        "timestamp",
        "txn_id",
        "amount",
        "description_raw",
    )
    assert len({row[1] for row in settled_rows} - {7}) == 9
    assert [row[2:] for row in settled_rows] == [
        *[
            (-30, None),
            (-100, None),
            (-10, None),
            (-475, None),
            (-15, "OVERDRAFT FEE REF:2"),
        ],
        *[
            (0, "DECLINED POS TEA"),
            (0, "UNPAID DD EE"),
            (-15, "RETURNED DD FEE REF:5"),
            (5, None),
        ],
    ]


def test_repair_normalizes_labels_and_is_idempotent(spark, run, output, either_route):
    raw_labels = {
        "source_type": " POS",
        "risk_flag": "Unexplained_Inflow",
        "is_income": True,
    }
    ledger = [
        make_txn(
            1, "01-01", -5, currency=" £", transaction_type="CREDIT", **raw_labels
        ),
        make_txn(
            2, "01-01", -5, currency="gbp", transaction_type="DEBIT", is_income=False
        ),
        make_txn(3, None, 0, currency="JPY"),
        make_txn(4, "01-01", 0, source_type="wages"),
        make_txn(5, "01-01", 5, currency=None, transaction_type="CREDIT"),
    ]
    repaired_row = (1, "DEBIT", "GBP", "pos", "unexplained inflow", False)
    assert run("repair_ledger", output.folder, ledger=ledger) == [
        (*repaired_row, 5, "kept"),
        (2, "DEBIT", "GBP", None, None, False, 1, "repeat"),
        (3, None, None, None, None, None, 1, "bad_timestamp"),
        (4, None, "GBP", None, None, None, 1, "bad_amount"),
        (5, "CREDIT", None, None, None, None, 0, "bad_currency"),
    ]
    assert stored(spark, output.table("quarantined_rows"), "currency") == [
        (None,),
        ("GBP",),
        ("JPY",),
        ("gbp",),
    ]
    assert {("changed", "currency", 3), ("outcome", "repeat", 1)} < set(
        stored(spark, output.report("repairs"))
    )
    repaired_ledger = collect_dicts(
        VersionedTable(spark, output.table("ledger")).read()
    )
    assert run("repair_ledger", ledger=repaired_ledger) == [(*repaired_row, 0, "kept")]


def test_complete_objects_are_recovered_from_malformed_replies(spark, run, output):
    contents = [
        'See [1]: {"rows": [ {"amount": "1.005", "a": 1, "a": 2}, 7,\n{"description_raw": "]"},]} [{"later": 1}]',
        '```json\n[{"amount": 2}, {"amount": NaN}, {"amount": 3}',
        "[None, {'description_raw': \"it's\\xa0\", 'amount': -4.5, 'is_income': True}]",
        '[{"amount": 5',
        '[{"amount": 6}]',
    ]
    ledger_replies = [
        reply(n, content, user_id="u1") for n, content in enumerate(contents)
    ] * 2
    persona_reply = reply(
        9, '[{"full_name": "Ada"}, {"full_name": 7} {"x": 1}]', batch_start=4, batch_n=1
    )
    assert run(
        "salvage_replies",
        output.folder,
        ledger_replies=ledger_replies,
        persona_replies=[persona_reply],
    ) == [
        ("personas", 9, 0, 1, "Ada", None, None),
        ("personas", 9, 1, 1, None, None, None),
        ("transactions", 0, 0, 2, None, None, to_money(1.01)),
        ("transactions", 0, 2, 1, None, "]", None),
        ("transactions", 1, 0, 1, None, None, 2),
        ("transactions", 2, 1, 3, None, "it's\xa0", -4.5),
    ]
    assert stored(spark, output.table("salvaged_personas"), "user_id") == [
        (None,),
        ("user_00004",),
    ]
    unfinished_flags = stored(
        spark, output.table("salvaged_transactions"), "reply_id", "unfinished"
    )
    assert unfinished_flags == [(0, False), (0, False), (1, True), (2, False)]
    assert stored(spark, output.report("unsalvaged_replies")) == [
        ("transactions", 3, "bad_json")
    ]


def test_declared_obligations_and_stress_signals_are_checked_against_ledger(run):
    expense_behavior = {
        "regular_obligations": ["HOMELY LETS flat", "gym fee", None],
        "financial_stress_signals": ["Borrows cash", ""],
    }
    ledger = [
        make_txn_with_description(n, f"0{n}-01", -1, "DD RENTWELL") for n in (1, 2, 3)
    ]
    ledger += [
        make_txn_with_description(n + 3, f"0{n}-01", -1, "POS COIN BARN")
        for n in (1, 2, 3)
    ]
    ledger += [
        make_txn_with_description(7, "01-01", -1, "DD EE"),
        make_txn(8, None, 5, source_type="p2p"),
        make_txn(9, "01-01", 0, user_id="u2"),
    ]
    personas = [
        persona(1, expense_behavior=expense_behavior),
        persona(2, "u3", expense_behavior=expense_behavior),
    ]
    assert run("declared_obligation_check", ledger=ledger, personas=personas) == [
        ("u1", "obligation", "phone", True, 1, False),
        ("u1", "obligation", "rent", True, 3, True),
        ("u1", "stress", "(other)", True, None, None),
        ("u1", "stress", "borrowing", True, 0, False),
        ("u1", "stress", "cash", True, 0, False),
        ("u1", "stress", "crypto", False, 3, True),
    ]


def test_distribution_distances_between_two_ledgers(run, either_route):
    model_ledger = [
        make_txn(n, f"01-0{day} 10:00", -n, source_type="pos")
        for n, day in enumerate([1, 2, 4], 1)
    ]
    seeded_ledger = [
        make_txn(n, f"01-0{day} 10:00", -n, source_type="pos")
        for n, day in ((2, 1), (4, 3))
    ]
    actual = run(
        "compare_ledger_distributions",
        ledger=[*model_ledger, make_txn(9, None, 7)],
        seeded_ledger=seeded_ledger,
    )
    expected = [
        ("(all)", 4, 2, 0.25, 0.5, 1 / 3, 0.0, 0.5),
        ("(none)", 1, 0, 0.25, None, None, None, None),
        ("pos", 3, 2, 0.25, 0.5, 1 / 3, 0.0, 0.5),
    ]
    assert_same_rows(actual, expected)
    assert run("compare_ledger_distributions") == [("(all)", 0, 0, *[None] * 5)]
