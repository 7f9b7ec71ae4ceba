"""Reply sources: a live model called through a client, or a log of previously recorded replies."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import RunAbortedError
from ledgerloom.functions.columns import integer_divide
from ledgerloom.operators import replies, requests
from ledgerloom.operators.completion import (
    MAX_IN_FLIGHT,
    ChatClient,
    ModelSettings,
    call_model,
    build_reply_schema,
)
from ledgerloom.session import materialize, text_task_count
from ledgerloom.skew import SkewAwareGroups, add_global_row_number
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.stages.settings import RunSettings

# Maximum number of requests whose replies have been billed but not yet stored.
MAX_UNSAVED_REPLIES = 200

# Each Spark job processes whole batches up to this many requests, which limits the small files in its journal.
_REQUESTS_PER_JOB = 100_000

BatchCallback = Callable[[DataFrame], None]


def call_model_in_batches(
    pending: DataFrame,
    make_client: Callable[[], ChatClient],
    reply_table: VersionedTable,
    max_in_flight: int = MAX_IN_FLIGHT,
    max_unsaved: int = MAX_UNSAVED_REPLIES,
    max_attempts: int = 1,
    on_wave: BatchCallback | None = None,
) -> None:
    """Send requests in ID order in batches of `max_unsaved`, passing each batch's stored replies to `on_wave`.

    Any interruption, including a crash, loses at most `max_unsaved` replies. Without an `on_wave` callback,
    multiple batches share one Spark job, whose tasks write replies to a journal incrementally.
    """
    if max_unsaved < 1:
        raise ValueError("max_unsaved must be at least 1.")
    numbered = add_global_row_number(
        pending, ["request_id"], "_turn", text_task_count(pending)
    )
    requests_per_job = max_unsaved * (
        1 if on_wave else max(_REQUESTS_PER_JOB // max_unsaved, 1)
    )
    scheduled = numbered.select(
        *pending.columns,
        "_turn",
        integer_divide(F.col("_turn") - 1, requests_per_job).alias("_job"),
    )
    scheduled = materialize(scheduled, "waves", "_job")
    first_version = reply_table.next_number()
    # Always write at least one batch to a new table, even an empty one, so that the table is readable.
    for job_index in range(
        max(math.ceil(scheduled.count() / requests_per_job), first_version == 0)
    ):
        job_requests = scheduled.filter(F.col("_job") == job_index).drop("_job")
        if requests_per_job == max_unsaved:
            stored_replies = reply_table.append_batch(
                call_model(job_requests, make_client, max_in_flight, max_attempts),
                first_version + job_index,
            )
            if on_wave:
                on_wave(stored_replies)
            continue
        with reply_table.journal(
            first_version + job_index, build_reply_schema(job_requests)
        ) as journal:
            reply_table.append_batch(
                call_model(
                    job_requests,
                    make_client,
                    max_in_flight,
                    max_attempts,
                    journal,
                    max_unsaved,
                ),
                first_version + job_index,
            )
            abort_info = journal.stopped()
        if abort_info:
            raise RunAbortedError(abort_info["reason"])


def complete_requests(
    pending: DataFrame,
    make_client: Callable[[], ChatClient],
    reply_table: VersionedTable,
    defaults: ModelSettings = ModelSettings(),
    max_in_flight: int = MAX_IN_FLIGHT,
    max_unsaved: int = MAX_UNSAVED_REPLIES,
) -> DataFrame:
    """Send the requests, store the replies in `reply_table`, and return the latest stored reply per request.

    Evaluating the result triggers no model calls, and a rerun sends only requests without a successful reply.
    Calls have at-least-once semantics: they are repeated if a task or batch is lost before it commits.
    """
    pending = defaults.fill(pending)
    if reply_table.exists():
        pending = pending.join(
            reply_table.read().filter(F.col("error").isNull()),
            "request_id",
            "left_anti",
        )
    call_model_in_batches(pending, make_client, reply_table, max_in_flight, max_unsaved)
    return reply_table.current("request_id")


def settings_to_dataframe(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Convert the settings to a single-row DataFrame with the `run_settings` schema."""
    size_cols = {
        name: F.lit(getattr(settings, name))
        for name in ("num_users", "months", "batch_size")
    }
    return settings.model.fill(
        spark.range(1, numPartitions=1).toDF("run_id").withColumns(size_cols)
    )


class Model(Protocol):
    """Provides persona and ledger replies that match the schemas of the corresponding reply tables."""

    def persona_replies(
        self, spark: SparkSession, settings: RunSettings
    ) -> DataFrame: ...

    def ledger_replies(
        self, personas: DataFrame, settings: RunSettings, on_wave: BatchCallback
    ) -> DataFrame: ...


@dataclass(frozen=True)
class RecordedModel:
    """Replays every attempt in a reply log."""

    persona_log: DataFrame
    ledger_log: DataFrame

    def persona_replies(self, spark: SparkSession, settings: RunSettings) -> DataFrame:
        return self.persona_log

    def ledger_replies(
        self, personas: DataFrame, settings: RunSettings, on_wave: BatchCallback
    ) -> DataFrame:
        return self.ledger_log


@dataclass(frozen=True)
class LiveModel:
    """Calls a client until each request has a usable reply, up to `attempts` times per request in each run.

    Each batch of replies is stored under `folder` before parsing. Requests that already have a usable stored reply,
    from this run or an earlier one, are not resent.
    """

    make_client: Callable[[], ChatClient]
    folder: str
    max_in_flight: int = MAX_IN_FLIGHT
    attempts: int = 3
    max_unsaved: int = MAX_UNSAVED_REPLIES

    def persona_replies(self, spark: SparkSession, settings: RunSettings) -> DataFrame:
        batches = requests.plan_persona_batches(settings_to_dataframe(spark, settings))
        requests_df = requests.build_persona_requests(batches, settings.persona_prompt)
        return self._ask(
            requests_df, ["batch_start", "batch_n"], settings, "persona_replies"
        )

    def ledger_replies(
        self, personas: DataFrame, settings: RunSettings, on_wave: BatchCallback
    ) -> DataFrame:
        requests_df = requests.build_ledger_requests(
            personas, settings.ledger_prompt, settings.months
        )
        return self._ask(requests_df, ["user_id"], settings, "ledger_replies", on_wave)

    def _ask(
        self,
        requests_df: DataFrame,
        key_cols: list[str],
        settings: RunSettings,
        table_name: str,
        on_wave: BatchCallback | None = None,
    ) -> DataFrame:
        reply_table = VersionedTable(
            requests_df.sparkSession, f"{self.folder}/{table_name}"
        )
        with_settings = settings.model.fill(requests_df.select(*key_cols, "messages"))
        keyed_requests = with_settings.withColumn(
            "request_id", F.xxhash64(requests.request_fingerprint())
        )
        join_keys = [*key_cols, "request_id"]
        for _ in range(self.attempts):
            pending = keyed_requests
            if reply_table.exists():
                pending = keyed_requests.join(
                    replies.classify_replies(reply_table.read()).filter(
                        replies.is_usable()
                    ),
                    join_keys,
                    "left_anti",
                )
                if pending.isEmpty():
                    break
            call_model_in_batches(
                pending,
                self.make_client,
                reply_table,
                self.max_in_flight,
                self.max_unsaved,
                on_wave=on_wave,
            )
        return reply_table.read().join(keyed_requests, join_keys, "left_semi")


def replay_until_usable(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return each given user's logged replies up to and including the first usable one, or all if none is usable."""
    attempts = replies.classify_replies(log).select(
        "user_id",
        "reply_id",
        replies.completion_order().alias("turn"),
        replies.is_usable().alias("usable"),
    )
    replayed_attempts = (
        SkewAwareGroups.of(attempts, "user_id")
        .attach(users.select("user_id").distinct(), "left_semi")
        .overall(last_turn=F.min(F.when(F.col("usable"), F.col("turn"))))
        .rows.filter(
            F.col("last_turn").isNull() | (F.col("turn") <= F.col("last_turn"))
        )
    )
    return log.join(replayed_attempts, "reply_id", "left_semi").dropDuplicates(
        ["reply_id"]
    )
