"""Estimated and actual costs of model calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import typed_literal, integer_divide
from ledgerloom.functions.dates import to_utc_date
from ledgerloom.operators.replies import is_usable
from ledgerloom.schemas import STAGES

# Defaults used in estimates when a run does not specify these settings.
DEFAULT_MODEL = "gpt-4"
DEFAULT_MAX_TOKENS = 4096

# USD per 1,000 output tokens, used when a run does not provide a price table.
LIST_PRICES = {"gpt-4": 0.03, "gpt-4o": 0.01, "gpt-3.5-turbo": 0.0015, "gpt-5": 0.01}


def create_list_prices_df(spark: SparkSession) -> DataFrame:
    """Return `LIST_PRICES` as a DataFrame with the `model_prices` table schema."""
    return spark.tvf.explode(
        typed_literal(LIST_PRICES, "map<string, decimal(10,6)>")
    ).toDF("model", "usd_per_1k")


def estimate_costs(
    runs: DataFrame, prices: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Estimate tokens, USD cost and call count per run and stage.

    `tokens` is a budget that assumes one maximum-length reply per persona batch, and one per user and month of
    transactions. `actual_calls` is the number of requests the stage sends. The cost is null for a model without a
    price, and all estimates are null for a run with a non-positive size parameter.
    """
    if unknown := [stage for stage in stages if stage not in STAGES]:
        raise ValueError(
            f"Unknown stage {unknown[0]!r}; expected one of {', '.join(STAGES)}."
        )

    num_users = F.col("num_users").cast("bigint")
    months = F.col("months")
    batch_size = F.col("batch_size")
    tokens_per_call = F.coalesce("max_tokens", F.lit(DEFAULT_MAX_TOKENS))
    is_valid = (
        (num_users > 0) & (months > 0) & (batch_size > 0) & (tokens_per_call > 0)
    ).eqNullSafe(True)
    tokens_by_stage = {
        "personas": F.floor(num_users / batch_size * tokens_per_call),
        "transactions": F.try_multiply(
            F.try_multiply(num_users, months), tokens_per_call
        ),
    }
    calls_by_stage = {
        "personas": integer_divide(num_users - 1, batch_size) + 1,
        "transactions": num_users,
    }
    stage_estimates = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.when(is_valid, tokens_by_stage[stage]).alias("tokens"),
            F.when(is_valid, calls_by_stage[stage]).alias("actual_calls"),
        )
        for stage in stages
    )
    return (
        runs.withColumns(
            {"model": F.coalesce("model", F.lit(DEFAULT_MODEL)), "valid": is_valid}
        )
        .select("run_id", "model", "valid", F.inline(F.array(*stage_estimates)))
        .join(prices, "model", "left")
        .select(
            "run_id",
            "stage",
            "model",
            "valid",
            "tokens",
            _token_cost_usd("tokens").alias("cost_usd"),
            "actual_calls",
        )
    )


def aggregate_daily_usage(
    triaged_replies: DataFrame, requests: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate calls, tokens and cost by day, stage and model, including the cost of unusable replies."""

    def sum_tokens(token_count: Column) -> Column:
        return F.coalesce(F.sum(token_count), F.lit(0))

    calls = triaged_replies.select(
        "stage",
        "reply_id",
        "request_id",
        to_utc_date("completed_at").alias("day"),
        (~is_usable()).alias("wasted"),
        "prompt_tokens",
        "completion_tokens",
    ).distinct()
    return (
        calls.join(requests.select("request_id", "model"), "request_id", "left")
        .groupBy("day", "stage", F.coalesce("model", F.lit("(unknown)")).alias("model"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if("wasted").alias("unusable"),
            sum_tokens(F.col("prompt_tokens")).alias("prompt_tokens"),
            sum_tokens(F.col("completion_tokens")).alias("completion_tokens"),
            sum_tokens(F.when(F.col("wasted"), F.col("completion_tokens"))).alias(
                "wasted_tokens"
            ),
        )
        .join(prices, "model", "left")
        .select(
            *(
                "day",
                "stage",
                "model",
                "calls",
                "unusable",
                "prompt_tokens",
                "completion_tokens",
            ),
            _token_cost_usd("completion_tokens").alias("cost_usd"),
            _token_cost_usd("wasted_tokens").alias("wasted_usd"),
        )
    )


def _token_cost_usd(tokens_col: str) -> Column:
    return F.col(tokens_col) / 1000 * F.col("usd_per_1k").cast("double")
