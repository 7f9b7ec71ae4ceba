"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import bisect
from collections import defaultdict

from ledgerloom.operators.audits import descriptor_variety
from ledgerloom.operators.profiles import QUANTILES
from ledgerloom.plans import quality
from ledgerloom.sources.tables import Tables
from tests.support import read_table, collect_dicts, collect_tuples


def test_approx_merchant_reach_is_within_five_percent(spark, tables_dir):
    groups = defaultdict(list)
    for row in read_table(tables_dir, "ledger"):
        if row["merchant_name"] is not None and row["timestamp"]:
            for period in (f"{row['timestamp']:%Y-%m}", "all"):
                groups[row["merchant_name"], period].append(row)
    estimates = collect_dicts(quality.approx_merchant_reach(spark, tables_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["merchant_name"], estimate["period"]]
        assert estimate["txns"] == len(rows)
        for metric, column in (("users", "user_id"), ("spellings", "description_raw")):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate[metric] - exact_count) <= 0.05 * exact_count


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tables_dir):
    groups = defaultdict(list)
    for row in read_table(tables_dir, "ledger"):
        if row["currency"] == "GBP" and row["amount"]:
            source_type = "(none)" if row["source_type"] is None else row["source_type"]
            groups[source_type, "in" if row["amount"] > 0 else "out"].append(
                abs(row["amount"])
            )
    estimates = collect_dicts(quality.approx_amount_quantiles(spark, tables_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        amounts = sorted(groups[estimate["source_type"], estimate["direction"]])
        assert (estimate["txns"], estimate["largest"]) == (len(amounts), amounts[-1])
        for name, quantile in QUANTILES.items():
            assert estimate[name] in amounts
            assert bisect.bisect_right(amounts, estimate[name]) >= (
                quantile - 0.005
            ) * len(amounts)
            assert bisect.bisect_left(amounts, estimate[name]) <= (
                quantile + 0.005
            ) * len(amounts)


def test_approx_descriptor_variety_is_within_three_standard_errors(spark, tables_dir):
    inputs = [
        Tables(spark, tables_dir).read(name) for name in ("ledger", "counterparties")
    ]
    columns = ("user_id", "counterparty", "txns", "spellings", "patterns")
    exact_rows, approx_rows = (
        collect_tuples(descriptor_variety(*inputs, approximate=flag), *columns)
        for flag in (False, True)
    )
    for exact_row, approx_row in zip(exact_rows, approx_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(approx - exact) <= max(2, 0.15 * exact)
            for approx, exact in zip(approx_row[3:], exact_row[3:], strict=True)
        )
