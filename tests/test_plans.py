"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.generation.ledgers import generate_ledgers
from ledgerloom.operators import replies, reply_audits
from ledgerloom.operators.audits import descriptor_variety
from ledgerloom.operators.counterparties import fill_merchants
from ledgerloom.operators.descriptions import split_descriptions
from ledgerloom.session import materialize, new_scratch_path
from ledgerloom.sources.tables import Tables
from ledgerloom.stages.dataset import describe_dataset

REPORT_JOBS = [
    "affordability_report",
    "approx_frequent_payers",
    "calibrate_amounts",
    "classify_sources",
    "descriptor_variety",
    "estimate_run_costs",
    "expense_profile",
    "income_alignment",
    "income_silences",
    "income_spikes",
    "inflow_followups",
    "ledger_rule_scorecard",
    "match_refunds",
    "model_usage_report",
    "overdraft_breaches",
    "overdraft_spells",
    "persona_diversity",
    "reconcile_declared_events",
    "reuse_cached_replies",
    "round_trips",
    "scenario_coverage",
    "spending_habit_check",
    "trace_suspicious_funds",
    "verify_employers",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_use_only_equi_joins_and_no_python_udfs(tables, plan_of, name):
    plan = plan_of(jobs()[name](tables.spark, tables.folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(tables, plan_of):
    plan = plan_of(jobs()["tuition_cap"](tables.spark, tables.folder), "formatted")
    assert "EqualTo(source_type,tuition)" in plan and "description_raw" not in plan


def test_persona_scan_prunes_unused_nested_fields(tables, plan_of):
    plan = plan_of(jobs()["income_alignment"](tables.spark, tables.folder), "formatted")
    assert (
        "average_monthly_income_in_gbp" in plan
        and "income_events_last_6_months" not in plan
    )


def test_description_parsing_and_merchant_lookup_do_not_shuffle(tables, plan_of):
    enriched_df = fill_merchants(
        split_descriptions(tables.read("ledger")), tables.read("counterparties")
    )
    assert "partitioning" not in plan_of(enriched_df)


def test_descriptor_variety_shuffles_and_sorts_unskewed_accounts_once(tables, plan_of):
    plan = plan_of(
        descriptor_variety(tables.read("ledger"), tables.read("counterparties"))
    )
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1


def test_descriptor_variety_evaluates_merchant_regex_once(tables, plan_of):
    inputs = tables.read("ledger"), tables.read("counterparties")
    baseline_regex_count = plan_of(fill_merchants(*inputs)).count("regexp_extract_all")
    assert (
        plan_of(descriptor_variety(*inputs)).count("regexp_extract_all")
        == baseline_regex_count
        > 0
    )


def test_replies_are_parsed_once_and_partially_deduplicated_before_shuffle(
    tables, plan_of
):
    latest_df = replies.get_latest_usable_replies(
        replies.classify_replies(tables.read("ledger_replies")), "user_id"
    )
    plan = plan_of(replies.parse_transactions(latest_df))
    assert plan.count("parseJson") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_field_coverage_scans_and_parses_replies_once(tables, plan_of):
    classified_df = replies.classify_replies(tables.read("ledger_replies")).selectExpr(
        "*", "'transactions' AS stage"
    )
    plan = plan_of(
        reply_audits.compute_field_coverage(
            reply_audits.extract_object_fields(classified_df)
        )
    )
    assert plan.count("FileScan") == plan.count("parseJson") == 1


def test_describe_dataset_does_not_split_records_in_filters(spark, output, plan_of):
    plan = plan_of(describe_dataset(spark, output))
    assert "split(_record" in plan and not re.search(r"Filter .*split\(_record", plan)


def test_generated_rows_are_not_shuffled(tables, plan_of):
    plan = plan_of(
        generate_ledgers(tables.read("personas"), tables.read("counterparties"), seed=1)
    )
    assert plan.index("Generate posexplode") < plan.index("Exchange")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "trial").inputFiles()
    )


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "trial")
