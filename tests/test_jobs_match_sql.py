"""Parity tests between each job and its reference SQL query, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.plans import sql
from tests.support import LOW_LIMITS_CONF, assert_matches_sql

JOBS_WITH_SQL = sorted(jobs().keys() & sql.names())

# These jobs have a separate code path for oversized groups. The `split` case forces it on the edge-case tables.
JOBS_WITH_SPLITTING = (
    "build_personas",
    "compare_ledger_distributions",
    "export_statements",
    "export_user_ledgers",
    "flag_risks",
    "income_sources",
    "income_spikes",
    "inflow_followups",
    "match_refunds",
    "merchant_code_conflicts",
    "non_employer_salaries",
    "overdraft_breaches",
    "payer_spelling_clusters",
    "peer_risk_distance",
    "repair_ledger",
    "repeated_personas",
    "replace_user_ledgers",
    "resume_ledger_build",
    "reuse_cached_replies",
    "round_trips",
    "stream_rapid_outflow_alerts",
    "suspicious_payer_rings",
    "trace_suspicious_funds",
    "tuition_cap",
    "unbacked_overdraft_fees",
    "validate_personas",
    "verify_employers",
)
CASES = [(name, case) for case in ("sample", "awkward") for name in JOBS_WITH_SQL] + [
    (name, "split") for name in JOBS_WITH_SPLITTING
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle on tables this small."""
    low_limits_session = spark.newSession()
    for key, value in LOW_LIMITS_CONF.items():
        low_limits_session.conf.set(key, value)

    def compare(name, case):
        input_dir = str(data_dir / "sf0.01") if case == "sample" else awkward_dir
        assert_matches_sql(
            jobs()[name](low_limits_session if case == "split" else spark, input_dir),
            name,
            input_dir,
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["case"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_query_has_a_job():
    assert {name for name in sql.names() if not name.startswith("_")} <= jobs().keys()


@pytest.mark.parametrize(("name", "case"), CASES)
def test_job_matches_reference_sql(comparisons, name, case):
    comparisons[name, case].result()
