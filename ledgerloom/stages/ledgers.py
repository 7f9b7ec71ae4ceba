"""Transaction stage: generate ledgers, resume interrupted runs and upsert regenerated ledgers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.errors import MissingInputError
from ledgerloom.functions.columns import first_matching_label, union_by_name
from ledgerloom.operators import replies
from ledgerloom.operators.completion import MAX_IN_FLIGHT, ChatClient, ModelSettings
from ledgerloom.operators.ids import assign_unique_ids
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import cached, materialize, scratch_scope
from ledgerloom.skew import skew_safe_join
from ledgerloom.sources.csv_blocks import list_files
from ledgerloom.sources.csv_writer import write_csv_files
from ledgerloom.sources.ledger_csv import LEDGER_COLUMNS, user_file_name
from ledgerloom.sources.versioned import VersionedTable, report
from ledgerloom.stages.models import MAX_UNSAVED_REPLIES, call_model_in_batches
from ledgerloom.stages.output import OutputLayout


def build_ledgers(
    personas: DataFrame,
    ledger_replies: DataFrame,
    output: OutputLayout,
    *,
    direct: bool = False,
) -> DataFrame:
    """Write each persona's ledger file from their latest usable reply and return the typed transactions.

    Users without a usable reply get no file, and unusable replies are reported. Set `direct` when only the files
    are needed: the transactions are not materialized, so evaluating the result re-parses the replies.
    """
    if personas.isEmpty():
        raise MissingInputError(
            "No personas: the table has no rows. Run the persona stage first."
        )
    with cached(_classify_replies(ledger_replies)) as classified:
        report(
            replies.get_failed_replies(classified, "user_id"),
            output.report("failed_replies"),
            "unusable ledger replies",
        )
        latest_replies = replies.get_latest_usable_replies(classified, "user_id").join(
            _distinct_user_ids(personas), "user_id"
        )
        return _write_ledger_files(latest_replies, output, direct=direct)


def publish(ledger_replies: DataFrame, output: OutputLayout) -> None:
    """Write a ledger file for each usable reply. Requires at most one reply per user."""
    with scratch_scope(ledger_replies.sparkSession):
        _write_ledger_files(
            _classify_replies(ledger_replies).filter(replies.is_usable()), output
        )


def request_ledgers(
    requests: DataFrame,
    make_client: Callable[[], ChatClient],
    output: OutputLayout,
    max_attempts: int = 3,
    max_unsaved: int = MAX_UNSAVED_REPLIES,
    max_in_flight: int = MAX_IN_FLIGHT,
) -> DataFrame:
    """Request each user's ledger, publish replies as they arrive, and return every user's stored outcome.

    `requests` has one row per user with `request_id`, `user_id` and `messages`. Failed calls are retried, up to
    `max_attempts` attempts in total. Users with a stored outcome are skipped, so rerunning after an interruption
    repeats the calls for at most `max_unsaved` users. Users left without a ledger are reported.
    """
    outcome_table = VersionedTable(
        requests.sparkSession, output.table("ledger_outcomes")
    )
    pending = ModelSettings().fill(
        requests.join(outcome_table.read(), "user_id", "left_anti")
        if outcome_table.exists()
        else requests
    )
    if outcome_table.exists():
        # The previous run may have stopped after storing a batch but before writing its files.
        publish(outcome_table.latest(), output)
    call_model_in_batches(
        pending,
        make_client,
        outcome_table,
        max_in_flight,
        max_unsaved,
        max_attempts,
        partial(publish, output=output),
    )

    outcomes = replies.classify_replies(outcome_table.read()).select(
        *requests.drop("messages").columns,
        "attempts",
        F.when(F.col("error").isNull(), F.col("reply_id")).alias("reply_id"),
        "status",
        "error",
        F.coalesce(replies.object_count(), F.lit(0))
        .cast("bigint")
        .alias("ledger_rows"),
    )
    outcomes = materialize(outcomes, "outcomes")
    report(
        outcomes.filter(~replies.is_usable()),
        output.report("failed_users"),
        "users got no ledger",
    )
    return outcomes


def resume_ledgers(
    personas: DataFrame,
    reply_table: VersionedTable,
    fetch_replies: Callable[[DataFrame], DataFrame],
    output: OutputLayout,
) -> DataFrame:
    """Resume an interrupted transaction stage and return each user's outcome.

    Users with a usable reply in `reply_table` are marked `kept`. The remaining personas are passed to
    `fetch_replies`, whose replies are stored before parsing. Those users are marked `recovered`, `failed` or, if
    they have no reply at all, `pending`. A `kept` user's file is written only if it is missing.
    """
    stored_replies = reply_table.read()
    stored_summary = materialize(
        _summarize_user_replies(stored_replies, F.max, "stored"), "progress"
    )
    unfinished = personas.join(
        stored_summary.filter(F.col("stored_choice").isNotNull()),
        "user_id",
        "left_anti",
    )
    new_replies = reply_table.append(
        fetch_replies(unfinished)
        .select(stored_replies.columns)
        .join(stored_replies, "reply_id", "left_anti")
    )

    state_conditions = {
        "kept": F.col("stored_choice").isNotNull(),
        "recovered": F.col("new_choice").isNotNull(),
        "failed": F.coalesce("stored_calls", "new_calls").isNotNull(),
    }
    selected_reply = F.coalesce("stored_choice", "new_choice")
    outcomes = materialize(
        _distinct_user_ids(personas)
        .join(stored_summary, "user_id", "left")
        .join(_summarize_user_replies(new_replies, F.min, "new"), "user_id", "left")
        .select(
            "user_id",
            first_matching_label(state_conditions, default="pending").alias("state"),
            selected_reply["reply_id"].alias("reply_id"),
            F.coalesce(selected_reply["objects"], F.lit(0))
            .cast("bigint")
            .alias("ledger_rows"),
            F.coalesce("new_calls", F.lit(0)).alias("new_calls"),
        ),
        "outcome",
    )
    existing_files = list_files(personas.sparkSession, output.ledgers).select(
        "file_name", F.lit("kept").alias("state")
    )
    users_to_write = outcomes.withColumn("file_name", user_file_name()).join(
        existing_files, existing_files.columns, "left_anti"
    )
    replies_to_write = (
        reply_table.read()
        .join(users_to_write, "reply_id", "left_semi")
        .dropDuplicates(["reply_id"])
    )
    _write_ledger_files(_classify_replies(replies_to_write), output)
    return outcomes


def upsert_ledgers(table: VersionedTable, ledger_replies: DataFrame) -> DataFrame:
    """Upsert each user's latest usable reply into the ledger table and return the upserted rows.

    A reply replaces all of the user's rows unless it contains no transactions. New IDs depend only on the
    replies and the retained rows, so the upsert is idempotent.
    """
    latest_replies = replies.get_latest_usable_replies(
        replies.classify_replies(ledger_replies).drop("text"), "user_id"
    )
    transactions = materialize(
        replies.parse_transactions(latest_replies, "completed_at"), "transactions"
    )
    retained_rows = skew_safe_join(
        table.current("user_id"),
        _distinct_user_ids(transactions),
        "user_id",
        how="left_anti",
    )
    new_rows = assign_unique_ids(
        transactions, ("user_id", "position"), taken=retained_rows
    )
    return table.append(
        new_rows.withColumnRenamed("completed_at", "received_at").select(
            *TABLE_SCHEMAS["ledger"]
        )
    )


def _summarize_user_replies(
    reply_log: DataFrame, agg_func: Callable[[Column], Column], prefix: str
) -> DataFrame:
    """Count each user's distinct replies and select one usable reply by completion time using `agg_func`."""
    usable_reply = F.when(
        replies.is_usable(),
        F.struct("completed_at", "reply_id", replies.object_count().alias("objects")),
    )
    return (
        replies.classify_replies(reply_log)
        .groupBy("user_id")
        .agg(
            F.count_distinct("reply_id").alias(f"{prefix}_calls"),
            agg_func(usable_reply).alias(f"{prefix}_choice"),
        )
    )


def _distinct_user_ids(df: DataFrame) -> DataFrame:
    return df.select("user_id").distinct()


def _classify_replies(ledger_replies: DataFrame) -> DataFrame:
    """Classify replies and add an `objects` count, so empty replies can be found without shuffling transactions."""
    return (
        replies.classify_replies(ledger_replies)
        .drop("text")
        .withColumn("objects", replies.object_count())
    )


def _write_ledger_files(
    selected_replies: DataFrame, output: OutputLayout, *, direct: bool = False
) -> DataFrame:
    """Write each user's ledger file from their single classified reply and return the transactions.

    A reply with no transactions produces a header-only file, which overwrites any stale ledger.
    """
    empty_ledger_users = selected_replies.filter(F.col("objects") == 0).select(
        "user_id"
    )
    is_header_only = F.col("position").isNull()
    rows = union_by_name(
        [replies.parse_transactions(selected_replies), empty_ledger_users]
    )
    if not direct:
        rows = materialize(rows, "transactions")
    layouts = {output.ledgers: LEDGER_COLUMNS}
    write_csv_files(
        rows,
        user_file_name(),
        ["position"],
        layouts,
        header_only=is_header_only,
        arranged=direct,
    )
    return rows.filter(~is_header_only)
