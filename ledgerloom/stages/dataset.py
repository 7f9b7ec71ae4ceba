"""End-to-end pipeline: generate personas, then ledgers, then statements."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.errors import BudgetExceededError
from ledgerloom.functions import terms
from ledgerloom.functions.columns import union_by_name
from ledgerloom.functions.money import total
from ledgerloom.operators.costs import estimate_costs
from ledgerloom.schemas import STAGES
from ledgerloom.session import materialize, scratch_scope
from ledgerloom.sources.csv_reader import read_folder
from ledgerloom.sources.versioned import save
from ledgerloom.stages import personas as persona_stage
from ledgerloom.stages import statements
from ledgerloom.stages.ledgers import build_ledgers, publish
from ledgerloom.stages.models import Model, settings_to_dataframe
from ledgerloom.stages.output import OutputLayout
from ledgerloom.stages.settings import RunSettings

log = logging.getLogger(__name__)

RUN_STAGES = (*STAGES, "statements")


def build_dataset(
    settings: RunSettings,
    model: Model,
    prices: DataFrame,
    output: OutputLayout,
    stage: str = "all",
) -> None:
    """Run a single stage, or all stages in order.

    Stages exchange data only through the files in `output`, so they can run separately. Rerunning a stage
    overwrites the same files.
    """
    settings.validate()
    if stage not in ("all", *RUN_STAGES):
        raise ValueError(
            f"Unknown stage {stage!r}; expected all or one of {', '.join(RUN_STAGES)}."
        )
    spark = prices.sparkSession

    with scratch_scope(spark):
        if stage in ("all", "personas"):
            _check_stage_budget(settings, prices, "personas", output)
            valid_personas = persona_stage.extract_valid_personas(
                model.persona_replies(spark, settings), output
            )
            persona_stage.write_personas(
                persona_stage.deduplicate_personas(valid_personas), output
            )
        if stage in ("all", "transactions"):
            personas = materialize(
                persona_stage.read_personas(spark, output), "personas"
            )
            _check_stage_budget(settings, prices, "transactions", output)
            ledger_replies = model.ledger_replies(
                personas, settings, partial(publish, output=output)
            )
            build_ledgers(personas, ledger_replies, output, direct=True)
        if stage in ("all", "statements"):
            statements.extract_statements(
                read_folder(spark, output.ledgers), output, direct=True
            )
            statements.write_account_holders(
                materialize(
                    persona_stage.read_account_holders(spark, output), "holders"
                ),
                output,
            )


def describe_dataset(spark: SparkSession, output: OutputLayout) -> DataFrame:
    """Summarize a written dataset per persona: ledger and statement row counts, and net amount in GBP."""
    ledger_stats = (
        statements.read_statements(spark, output.ledgers)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("ledger_rows"),
            total("amount", terms.is_home_currency()).alias("net_amount"),
        )
    )
    statement_stats = (
        statements.read_statements(spark, output.statements)
        .groupBy("user_id")
        .agg(F.count("*").alias("statement_rows"))
    )
    # Avoid a join: Spark would push its null check on the key down to the records and re-parse each several times.
    has_user_id = F.col("user_id").isNotNull()
    user_window = Window.partitionBy("user_id")
    metric_cols = ("ledger_rows", "statement_rows", "net_amount")
    return (
        union_by_name(
            [
                persona_stage.read_account_holders(spark, output),
                ledger_stats,
                statement_stats,
            ]
        )
        .withColumns(
            {
                name: F.max(F.when(has_user_id, F.col(name))).over(user_window)
                for name in metric_cols
            }
        )
        .filter(F.col("persona_no").isNotNull())
        .select(
            "user_id",
            "full_name",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_cols),
        )
    )


def _check_stage_budget(
    settings: RunSettings, prices: DataFrame, stage: str, output: OutputLayout
) -> None:
    """Report the stage's estimated cost. If a budget is set, raise when the cost is unknown or exceeds it."""
    estimates = estimate_costs(
        settings_to_dataframe(prices.sparkSession, settings), prices, [stage]
    )
    estimate = estimates.first()
    cost_text = (
        "no listed price" if estimate.cost_usd is None else f"${estimate.cost_usd:,.2f}"
    )
    summary = f"{stage}: about {estimate.tokens} tokens in {estimate.actual_calls} calls to {estimate.model}, {cost_text}"
    log.info(summary)
    budget = settings.max_stage_usd
    if budget is not None and (estimate.cost_usd is None or estimate.cost_usd > budget):
        raise BudgetExceededError(f"{summary}; the budget is ${budget:,.2f}")
    save(estimates, output.report(f"cost_of_{stage}"))
