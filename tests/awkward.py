"""Small edge-case tables sampled from very few values, so that ties, duplicates, nulls and boundary cases are common.

All names, chat messages, model replies and malformed files here are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from ledgerloom.schemas import (
    PERSONA_FIELDS,
    RISK_FLAGS,
    SOURCE_TYPES,
    TRANSACTION_FIELDS,
)
from tests.support import at, to_money

USER_IDS = [f"user_{number:05d}" for number in range(24)]
SIMILAR_PEER_NAMES = [
    "HALLORAN",
    "HALLORAM",
    "HALLORANS",
    "HALORAN",
    "HALLORANTRADING",
    "XALLORAM",
    "HALLO",
    "OKONKWO",
    "OKONKW",
]
CHAINED_PEER_NAMES = [f"LINK{letter * 4}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXY"]
DESCRIPTIONS = [
    "POS CORNERSHOP 12LDS",
    "POSCORNER SHOP99",
    "pos corner-shopper",
    "DD EE LTD REF:77",
    "DDLEEDS FEE",
    "SO RENTWELL REF/A1",
    "BACS BRAMBLE PAYROLL WK7",
    "BACS QUAYSIDE SALARY REF9X WK123",
    "FPS CREDIT ZIPRIDE WAGES",
    "REFUND CORNERSHOP",
    "ATM CASH DEP",
    "ATM WDL",
    "CHQ DEP 4",
    "RETURNED DD",
    "UNPAID ITEM",
    "OVERDRAFT FEE",
    "POS LUCKYDIP",
    "REF:1POS TEA",
    "WK5DD WATER",
    ' "quoted", and\r\nbroken\\ ',
    "Café № 9 \N{SLIGHTLY SMILING FACE}",
    "",
    " ",
    None,
    "x" * 900 + " ZIP RIDE",
]
AMOUNTS = [
    0,
    0.01,
    0.02,
    25,
    50,
    95,
    100,
    100,
    105,
    105.01,
    94.99,
    300,
    999.99,
    1000,
    1050,
    2000,
]
START_TIMES = [
    "2024-12-30",
    "01-01",
    "02-02 23:30",
    "03-30",
    "04-06",
    "05-11",
    "06-28",
    "06-30 23:59:59.999999",
]
MINUTE_OFFSETS = [
    0,
    0,
    1,
    30,
    31,
    60,
    24 * 60,
    48 * 60,
    48 * 60 + 1,
    120 * 60,
    7 * 24 * 60,
    720 * 60,
]
FREQUENCIES = ["every week", "every other week, and once a month", "who knows"]
FILE_SUFFIXES = [".csv"] * 8 + [".CSV", ".csv.bak"]


def generate_edge_case_tables(seed):
    """Return a mapping from table name to generated rows."""
    draw = random.Random(seed)
    return {
        "ledger": _make_ledger(draw),
        "personas": [
            _make_persona(draw)
            | {
                "persona_no": number,
                "user_id": draw.choice([*USER_IDS[:20], "user_77777"]),
            }
            for number in range(45)
        ],
        "opening_balances": [
            {"user_id": user_id, "balance": to_money(draw.choice([None, 0, -50, 500]))}
            for user_id in [*USER_IDS[:18], "nobody"]
        ],
        "counterparties": _make_counterparties(),
        "model_prices": [
            {"model": "gpt-4", "usd_per_1k": to_money(0.03)},
            {"model": "small", "usd_per_1k": to_money(0.01)},
        ],
        "run_settings": [_make_run_settings(draw, number) for number in range(60)],
        "model_requests": [_make_request(draw, number) for number in range(150)],
        "persona_replies": _make_replies(
            draw,
            _make_raw_persona,
            lambda: {
                "batch_start": draw.randrange(0, 45, 3),
                "batch_n": draw.choice([0, 2, 3, 5]),
            },
        ),
        "ledger_replies": _make_replies(
            draw,
            _make_raw_transaction,
            lambda: {"user_id": draw.choice([*USER_IDS, "user_77777"])},
        ),
        "ledger_files": [
            {
                "file_name": f"file {number}{draw.choice(FILE_SUFFIXES)}",
                **_file(draw, TRANSACTION_FIELDS, _make_raw_transaction),
            }
            for number in range(60)
        ],
        "persona_files": [
            {
                "file_path": f"run_{number}/personas.csv",
                **_file(draw, PERSONA_FIELDS, _make_raw_persona),
            }
            for number in range(40)
        ],
        "seeded_ledger": _make_ledger(random.Random(seed + 1))[:300],
    }


def _maybe_null(draw, value, null_probability=0.12):
    return None if draw.random() < null_probability else value


def _make_ledger(draw):
    rows = []
    for _ in range(2600):
        user_index = 0 if draw.random() < 0.35 else draw.randrange(len(USER_IDS))
        sources = [*SOURCE_TYPES[:-1], "p2p", "p2p", "p2p", "pos", "pos", "POS", None]
        source = draw.choice(
            [*sources, "fraud_like" if user_index in (2, 9) else "p2p"]
        )
        peer = (
            draw.choice(SIMILAR_PEER_NAMES)
            if user_index < 2
            else CHAINED_PEER_NAMES[user_index + draw.randrange(2)]
        )
        is_peer = source in ("p2p", "fraud_like") and user_index not in (16, 17)
        booked_at = at(draw.choice(START_TIMES)) + timedelta(
            minutes=draw.choice(MINUTE_OFFSETS)
        )
        row = {
            "user_id": USER_IDS[user_index],
            "timestamp": _maybe_null(draw, booked_at, 1 if user_index == 23 else 0.04),
            "amount": _maybe_null(
                draw, to_money(draw.choice(AMOUNTS) * draw.choice([1, -1]) + 0), 0.04
            ),
            "transaction_type": draw.choice(["CREDIT", "DEBIT", "", None]),
            "currency": draw.choice(["GBP"] * 12 + ["EUR", "gbp", None]),
            "description_raw": (
                f"FPS TO {peer}"
                if is_peer
                else "TFR" if source == "p2p" else draw.choice(DESCRIPTIONS)
            ),
            "merchant_name": draw.choice(
                ["Corner Shop", "Corner Shop", "corner shop", "42", "", None]
            ),
            "mcc": draw.choice(["5411", "5812", None]),
            "is_income": draw.choice([True, True, False, None]),
            "risk_flag": draw.choice([*RISK_FLAGS, "Gambling", *[None] * 8]),
            "source_type": source,
            "received_at": booked_at + timedelta(days=draw.choice([0, 4, 10])),
        }
        rows += [row] * draw.choice([1] * 9 + [3])
    txn_ids = draw.sample(range(-100, 10_000), len(rows))
    return [row | {"txn_id": txn_id} for row, txn_id in zip(rows, txn_ids, strict=True)]


def _make_counterparties():
    entries = [
        ("CORNERSHOP", "Corner Shop", "pos", " Groceries", "5411", 20),
        ("CORNERSHOP", "Corner Shop Twin", "pos", "twin", "5412", 20),
        ("CORNERSHOPPER", "Corner Shopper", "pos", "clothing", None, 30),
        ("HOPPER", "Hopper", "dd", None, None, 25),
        ("EE", "Double E", "dd", "phone", None, 10),
        ("RENTWELL", "Rentwell", "dd", "rent", None, 10),
        ("ZIPRIDE", "Zipride", "platform", "gig work", None, 10),
        ("BRAMBLE", "Bramble Temps", "agency", "employment", None, 10),
        ("LUCKYDIP", "Lucky Dip", "pos", "gambling", "7995", 10),
        ("LUCKY", "Lucky Café", "pos", "takeaway", "5814", 40),
        ("TEA", "Tea", "pos", "takeaway", "5814", 5),
    ]
    columns = ("alias", "name", "source_type", "category", "mcc", "priority")
    return [
        dict(zip(columns, entry, strict=True), alias_id=alias_id)
        for alias_id, entry in enumerate(entries)
    ]


def _make_persona(draw):
    def sample_strings(*options):
        return _maybe_null(
            draw,
            [_maybe_null(draw, draw.choice(options)) for _ in range(draw.randrange(4))],
        )

    def make_income_event():
        event_date = at(draw.choice(START_TIMES)).date() + timedelta(
            days=draw.randrange(-4, 5)
        )
        amount = to_money(draw.choice(AMOUNTS))
        payment_type = draw.choice(["BACS", "FPS", "fps"])
        fields = {
            "date": event_date,
            "amount": amount,
            "type": payment_type,
            "source": "Zipride",
        }
        return _maybe_null(
            draw,
            {name: _maybe_null(draw, value, 0.05) for name, value in fields.items()},
        )

    income_streams = {
        "formal_sources": sample_strings("Bramble Temps", " zipride", "123", ""),
        "informal_sources": sample_strings(
            "Home lessons", "Cash takings", "Bramble Temps"
        ),
        "government_support": sample_strings("Hardship Fund"),
        "employers_last_6_months": sample_strings(
            "1st Quayside (Hull)", "Quayside", "Ee"
        ),
        "payment_frequency": _maybe_null(draw, draw.choice(FREQUENCIES)),
        "average_monthly_income_in_gbp": _maybe_null(
            draw, to_money(draw.choice([0, 900, 2500, 6000, 6000.01]))
        ),
        "monthly_income_variance_in_percent": _maybe_null(draw, 20.5),
        "monthly_income_standard_deviation_in_gbp": _maybe_null(
            draw, to_money(draw.choice([0, 60, 350, 1000, 9000]))
        ),
        "income_events_last_6_months": _maybe_null(
            draw, [make_income_event() for _ in range(draw.randrange(5))]
        ),
    }
    expense_behavior = {
        "spend_categories": sample_strings("groceries", " PHONE ", "", "travel"),
        "regular_obligations": sample_strings("rent bill"),
        "financial_stress_signals": sample_strings("overdraft"),
    }
    fields = {
        "full_name": draw.choice(["Zoë O'Neil", " ZOË O'NEIL", ""]),
        "age": draw.choice([24, 25, 55]),
        "gender": "Female",
        "location": draw.choice(["Hull", "hull ", ""]),
        "ethnicity": "Not stated",
        "occupations": sample_strings("Tutor", "tutor ", "", "Odd\xa0Jobs"),
        "persona_summary": 'Says "{months} {persona}",\nthen \\ stops.',
        "income_streams": income_streams,
        "expense_behavior": expense_behavior,
        "notable_events": sample_strings("Moved"),
        "income_estimation_challenges": sample_strings("None, True or null"),
    }
    return {name: _maybe_null(draw, value) for name, value in fields.items()}


def _make_run_settings(draw, run_id):
    return {
        "run_id": run_id,
        "num_users": draw.choice([None, -1, 0, 1, 10, 25, 25, 2500]),
        "months": draw.choice([None, 0, 6, 6, 6, 24]),
        "batch_size": draw.choice([None, -2, 0, 1, 3, 10, 10, 50]),
        "model": draw.choice([None, "gpt-4", "GPT-4", "small"]),
        "max_tokens": draw.choice([None, None, 0, 1000]),
    }


def _make_request(draw, request_id):
    message = {"role": "user", "content": "héllo"}
    empty_message = {"role": "user", "content": ""}
    return {
        "request_id": request_id,
        "stage": "personas",
        "messages": draw.choice(
            [
                None,
                [],
                [None],
                [message],
                [message],
                [message],
                [message, empty_message],
                [empty_message, message],
            ]
        ),
        "model": draw.choice([None, "small", "small"]),
        "temperature": draw.choice([None, None, 0.0]),
        "requested_at": at("07-23 11:00") + timedelta(minutes=30 * draw.randrange(8)),
    }


def _make_raw_transaction(draw):
    options = {
        "timestamp": [
            "2025-03-30T00:30:00+01:00",
            "2025-01-31T23:59:59.5Z",
            "2025-02-30T10:00:00Z",
            "2025-01-05T10:00:00",
            "2025-01-05T10:00Z",
            7,
        ],
        "amount": [
            12,
            -3.5,
            2.675,
            -0.005,
            1e-7,
            "4.50",
            "-8",
            "£4.50",
            "1,200.00",
            "1e3",
            True,
            None,
        ],
        "transaction_type": ["CREDIT", "DEBIT", "debit"],
        "currency": ["GBP", "GBP", "GBP", "EUR", 826],
        "description_raw": [*DESCRIPTIONS[-6:], 5, ["POS"]],
        "description_cleaned": ["Tea"],
        "merchant_name": ["Corner Shop", "", None],
        "mcc": ["5411", 5411, 54.11],
        "is_income": [True, False, "true", 1],
        "risk_flag": [None, "gambling", "refund", False],
        "source_type": ["pos", "p2p", "POS"],
        "user_id": ["someone_else", "user_00001"],
        "Amount": [1],
    }
    return {
        key: draw.choice(values)
        for key, values in options.items()
        if draw.random() > 0.1
    }


def _make_raw_persona(draw):
    persona_json = json.dumps(
        _make_persona(draw),
        default=lambda value: str(value) if isinstance(value, date) else float(value),
    )
    persona = json.loads(persona_json)
    persona |= {
        "age": draw.choice([41, "41", 41.0, -3, "forty", None]),
        "user_id": "given",
        "Location": "York",
    }
    for key in (
        "average_monthly_income_in_gbp",
        "average_monthly_income_gbp",
        "monthly_income_variance_pct",
    ):
        if persona["income_streams"] and draw.random() < 0.6:
            persona["income_streams"][key] = draw.choice(
                [3000, "3000.00", 3100.125, "about £3k", None, True]
            )
    return persona


def _make_replies(draw, make_record, make_key_fields):
    content_templates = [
        "{}",
        "{}",
        "{}",
        "```json\n{}\n```",
        "\xa0```\n{}`````\n",
        "```JSON\n{}\n```",
        "Here:\n{}",
        "{}\nDone",
        "{},",
        "{}]",
        '{{"rows": {}}}',
        "[{}",
        " ",
        "null",
        "[1,]",
        "[NaN]",
        "['a']",
    ]
    rows = []
    for reply_id in range(110):
        invalid_items = [None, 0, "{}", [], {}]
        items = [
            make_record(draw) if draw.random() < 0.8 else draw.choice(invalid_items)
            for _ in range(draw.randrange(7))
        ]
        items_json = json.dumps(items, ensure_ascii=draw.random() < 0.5)
        row = {
            "reply_id": reply_id,
            "request_id": draw.randrange(170),
            "completed_at": at("07-23 11:00")
            + timedelta(minutes=30 * draw.randrange(6)),
            "content": _maybe_null(
                draw,
                draw.choice(content_templates + content_templates[:5] * 2).format(
                    items_json
                ),
                0.05,
            ),
            "error": _maybe_null(draw, "timed out", 0.9),
            "prompt_tokens": _maybe_null(draw, 10),
            "completion_tokens": _maybe_null(draw, draw.randrange(900)),
        }
        rows += [row | make_key_fields()] * draw.choice([1, 1, 1, 2])
    draw.shuffle(rows)
    return rows


def _file(draw, fields, make_record):
    header = draw.sample([*fields, "user_id"], len(fields) + draw.choice([0, 1, 1]))
    header += draw.choice([[], ["user_id"], ["extra"]])
    buffer = io.StringIO()
    line_terminator = draw.choice(["\n", "\r\n"])
    quoting = draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(header)
    for _ in range(draw.randrange(6)):
        record, serialise = make_record(draw), draw.choice(
            [repr, json.dumps, lambda value: repr(value)[:-1]]
        )
        cells = [
            serialise(value) if isinstance(value, list | dict) else value
            for value in map(record.get, header)
        ]
        writer.writerows(
            draw.choice(
                [[cells]] * 20 + [[cells[:4]], [[], cells], [[], cells], [[*cells, ""]]]
            )
        )
    content = buffer.getvalue()
    variants = [
        content,
        content,
        content,
        content.rstrip("\r\n"),
        "\N{BYTE ORDER MARK}" + content,
        "\r\n\n" + content,
    ]
    return {
        "modified_at": at("2020-01-01"),
        "content": draw.choice(variants * 2 + [content + '1,"cut, off', "", "\n"]),
    }
