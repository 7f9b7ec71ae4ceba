"""Jobs for building LLM requests, estimating their cost, sending them and validating the replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period
from ledgerloom.functions.variants import get_typed_field, strip_code_fences
from ledgerloom.operators import audits, costs, replies, reply_audits, requests
from ledgerloom.operators.completion import (
    MAX_IN_FLIGHT,
    ChatClient,
    OfflineHashClient,
    ModelSettings,
)
from ledgerloom.operators.salvage import recover_malformed_replies
from ledgerloom.schemas import MONEY_TYPE, STAGES
from ledgerloom.session import cached, materialize
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import VersionedTable, report, save
from ledgerloom.stages import models
from ledgerloom.stages.output import OutputLayout
from ledgerloom.stages.settings import (
    BRIEF_LEDGER_PROMPT,
    BRIEF_PERSONA_PROMPT,
    RETRY_PROMPT,
)


def estimate_run_costs(
    spark: SparkSession, tables_dir: str, stage: str | None = None
) -> DataFrame:
    """Estimate tokens, cost in USD and call count for every planned run, for one `stage` or both.

    Model calls drive the cost of generating a dataset, so approve this estimate before starting a run.
    """
    tables = Tables(spark, tables_dir)
    return costs.estimate_costs(
        tables.read("run_settings"),
        tables.read("model_prices"),
        [stage] if stage else STAGES,
    )


def plan_persona_requests(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    template: str = BRIEF_PERSONA_PROMPT,
) -> DataFrame:
    """Build one chat request per persona batch of every run, and report runs with invalid settings.

    Personas are batched because a reply can hold only a limited number. `template` may use `{n}` and `{batch}`.
    """
    runs = Tables(spark, tables_dir).read("run_settings")
    report(
        requests.rejected_runs(runs),
        OutputLayout.at(spark, out_dir).report("rejected_runs"),
        "run settings are invalid",
    )
    requests_df = requests.build_persona_requests(
        requests.plan_persona_batches(runs), template
    )
    return _select_with_prompt(
        requests_df, "run_id", "batch_id", "batch_start", "batch_n"
    )


def render_ledger_requests(
    spark: SparkSession,
    tables_dir: str,
    template: str = BRIEF_LEDGER_PROMPT,
    months: int = 6,
) -> DataFrame:
    """Build one chat request per persona to generate their transactions.

    The prompt includes the full profile so that the ledger can match it. `template` may use `{months}` and `{persona}`.
    """
    requests_df = requests.build_ledger_requests(
        Tables(spark, tables_dir).read("personas"), template, months
    )
    return _select_with_prompt(requests_df, "persona_no", "user_id")


def plan_regeneration_requests(
    spark: SparkSession,
    tables_dir: str,
    template: str = RETRY_PROMPT,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Build a retry request, listing the problems found, for each persona whose ledger is missing or violates a rule.

    Apply the replies with `replace_user_ledgers` to repair a dataset while paying to regenerate only the failed ledgers.
    """
    tables = Tables(spark, tables_dir)
    personas = tables.read("personas")
    failed_personas = audits.find_personas_to_regenerate(
        audits.build_rule_scorecard(tables.read("ledger"), personas, period), personas
    )
    with_problem_text = failed_personas.withColumn(
        "problems", F.array_join("problems", ", ")
    )
    requests_df = requests.build_ledger_requests(
        with_problem_text, template, period.months, problems=F.col("problems")
    )
    return _select_with_prompt(requests_df, "user_id", "problems")


def reuse_cached_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match requests to cached replies from the last hour and identify those that still need a model call.

    A cache hit requires identical messages and model settings.
    """
    tables = Tables(spark, tables_dir)
    stored_replies = replies.union_stage_replies(
        tables.read("persona_replies"), tables.read("ledger_replies")
    )
    return requests.match_cached_replies(tables.read("model_requests"), stored_replies)


def complete_requests(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    client_factory: Callable[[], ChatClient] = OfflineHashClient,
    max_in_flight: int = MAX_IN_FLIGHT,
    max_unsaved: int = models.MAX_UNSAVED_REPLIES,
) -> DataFrame:
    """Send every request through a chat client (offline by default) and persist the replies and errors.

    Replies are written in batches of `max_unsaved`, so an interrupted run repeats at most that many calls. The result
    is read back from storage, so running an action on it never triggers another call.
    """
    replies_table = VersionedTable(
        spark, OutputLayout.at(spark, out_dir).table("replies")
    )
    pending = Tables(spark, tables_dir).read("model_requests")
    completed = models.complete_requests(
        pending,
        client_factory,
        replies_table,
        ModelSettings(),
        max_in_flight,
        max_unsaved,
    )
    content = F.when(
        F.col("error").isNull(), strip_code_fences(F.col("content"))
    ).alias("content")
    return completed.select(
        "request_id", "model", "temperature", "max_tokens", content, "error"
    )


def triage_replies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify replies as usable or by failure type, and write them without code fences, partitioned by status.

    The breakdown of failures indicates whether to retry, raise the token limit or change the prompt.
    """
    classified = _classify_distinct_replies(Tables(spark, tables_dir)).select(
        "stage",
        "reply_id",
        "status",
        F.length("text").alias("cleaned_length"),
        F.array_size("elements").alias("elements"),
        replies.object_count().alias("objects"),
        "text",
    )
    return save(
        classified, OutputLayout.at(spark, out_dir).table("triaged_replies"), "status"
    ).drop("text")


def salvage_replies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover complete personas and transactions from malformed replies, write them and return one row per object.

    Replies that are truncated, wrapped or surrounded by prose are still billed, and most of their content is usually valid.
    """
    tables = Tables(spark, tables_dir)
    output = OutputLayout.at(spark, out_dir)
    persona_replies, ledger_replies = (
        materialize(
            recover_malformed_replies(tables.spread(table_name)).withColumn(
                "stage", F.lit(stage)
            ),
            "salvaged",
        )
        for stage, table_name in zip(
            STAGES, ("persona_replies", "ledger_replies"), strict=True
        )
    )
    save(
        replies.parse_personas(persona_replies, "unfinished", beyond_batch=True),
        output.table("salvaged_personas"),
    )
    save(
        replies.parse_transactions(ledger_replies, "reply_id", "unfinished"),
        output.table("salvaged_transactions"),
    )
    all_replies = union_by_name([persona_replies, ledger_replies])
    unrecoverable = all_replies.filter(replies.object_count() == 0).select(
        "stage", "reply_id", "status"
    )
    report(unrecoverable, output.report("unsalvaged_replies"), "replies gave nothing")

    item = F.col("item")
    return replies.explode_objects(all_replies, "stage", "reply_id").select(
        *("stage", "reply_id", "position"),
        F.size(item.cast("map<string, variant>")).alias("fields"),
        *(
            get_typed_field(item, name, "string").alias(name)
            for name in ("full_name", "description_raw")
        ),
        get_typed_field(item, "amount", MONEY_TYPE).alias("amount"),
    )


def normalize_persona_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the three income statistics of every returned persona, accepting canonical keys or their short aliases.

    The canonical key takes precedence; `conflict` marks personas that have both with different values.
    """
    classified = replies.classify_replies(
        Tables(spark, tables_dir).spread("persona_replies")
    )
    return reply_audits.extract_income_statistics(classified).distinct()


def union_reply_fields(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all returned objects using the union of their keys, and return the coverage of each key.

    This reveals schema drift that a fixed schema would hide: keys that the model dropped, renamed or added.
    """
    with cached(
        reply_audits.extract_object_fields(
            _classify_distinct_replies(Tables(spark, tables_dir))
        )
    ) as objects:
        coverage = materialize(reply_audits.compute_field_coverage(objects), "coverage")
        save(
            reply_audits.fill_missing_fields(objects, coverage),
            OutputLayout.at(spark, out_dir).table("united_objects"),
        )
    return coverage


def validate_reply_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every field-level rule violation in the transactions that the model returned.

    Validation runs on the raw JSON because invalid and missing values both become null after casting.
    """
    classified = replies.classify_replies(
        Tables(spark, tables_dir).spread("ledger_replies")
    )
    return reply_audits.find_transaction_violations(classified).distinct()


def user_id_gaps_and_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find user IDs left unassigned or assigned twice by failed, undersized or oversized persona batches.

    A gap is a persona that was requested but never returned; a collision would make two personas share a ledger.
    """
    return reply_audits.find_id_gaps_and_collisions(
        replies.classify_replies(Tables(spark, tables_dir).spread("persona_replies"))
    )


def model_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate calls, tokens, cost and waste by day, stage and model.

    Compare these actuals with `estimate_run_costs`. Waste is the amount spent on unusable replies.
    """
    tables = Tables(spark, tables_dir)
    stored_replies = replies.union_stage_replies(
        tables.spread("persona_replies"), tables.spread("ledger_replies")
    )
    return costs.aggregate_daily_usage(
        replies.classify_replies(stored_replies),
        tables.read("model_requests"),
        tables.read("model_prices"),
    )


def _read_deduplicated_replies(tables: Tables, table_name: str) -> DataFrame:
    return tables.spread(table_name).dropDuplicates(["reply_id"])


def _classify_distinct_replies(tables: Tables) -> DataFrame:
    all_replies = replies.union_stage_replies(
        _read_deduplicated_replies(tables, "persona_replies"),
        _read_deduplicated_replies(tables, "ledger_replies"),
    )
    return replies.classify_replies(all_replies)


def _select_with_prompt(requests_df: DataFrame, *columns: str) -> DataFrame:
    message = F.get("messages", 0)
    return requests_df.select(
        *columns, message["role"].alias("role"), message["content"].alias("prompt")
    )
