"""Streaming jobs that consume model replies as they complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions import terms
from ledgerloom.functions.money import total
from ledgerloom.operators import replies
from ledgerloom.schemas import TRANSACTION_FIELDS
from ledgerloom.session import materialize, scratch_scope, text_task_count
from ledgerloom.stages.output import OutputLayout
from ledgerloom.streaming.job import StreamingJob


class LedgerUpserter(StreamingJob):
    """Upsert each user's ledger from their latest usable reply, and quarantine unusable replies.

    Each micro-batch appends the transactions of its latest usable reply per user, then a record identifying that reply.
    The latest record is resolved at read time (merge-on-read), so a micro-batch never reads the table and an older
    reply that arrives late cannot replace a newer one.
    """

    name = "latest_ledgers"

    def __init__(self, spark: SparkSession, output: OutputLayout) -> None:
        super().__init__(spark, output)
        key_schema = {"user_id": "string", "batch_id": "bigint"}
        self.rows = self.table(
            "reply_transactions", key_schema | {"position": "int"} | TRANSACTION_FIELDS
        )
        self.accepted = self.table(
            "accepted_replies",
            key_schema | {"completed_at": "timestamp", "reply_id": "bigint"},
        )
        quarantine_schema = {
            "user_id": "string",
            "reply_id": "bigint",
            "status": "string",
            "error": "string",
            "text": "string",
        }
        self.rejected = self.table("quarantined_replies", quarantine_schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return replies.classify_replies(stream_df).writeStream.foreachBatch(self._store)

    def transactions(self) -> DataFrame:
        """Return the transactions in each user's current ledger."""
        return (
            self.rows.read()
            .join(self._latest(), ["user_id", "batch_id"], "left_semi")
            .drop("batch_id")
        )

    def quarantine(self) -> DataFrame:
        return self.rejected.current("reply_id")

    def result(self) -> DataFrame:
        """Return each user's current reply with its transaction count and net amount in GBP."""
        totals_df = (
            self.rows.read()
            .groupBy("user_id", "batch_id")
            .agg(
                F.count("*").alias("ledger_rows"),
                total("amount", terms.is_home_currency()).alias("net_amount"),
            )
        )
        metric_columns = (
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("ledger_rows", "net_amount")
        )
        return (
            self._latest()
            .join(totals_df, ["user_id", "batch_id"], "left")
            .select("user_id", "reply_id", *metric_columns)
        )

    def _latest(self) -> DataFrame:
        latest = F.max(F.struct("completed_at", "reply_id", "batch_id")).alias("latest")
        return (
            self.accepted.read()
            .groupBy("user_id")
            .agg(latest)
            .select("user_id", "latest.*")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Parse each reply once, then select the latest by key to avoid sorting or caching the parsed payloads.
        derived_columns = {
            "text": F.when(~replies.is_usable(), F.col("text")),
            "_row": F.monotonically_increasing_id(),
        }
        with scratch_scope(batch_df.sparkSession):
            parsed_df = materialize(batch_df.withColumns(derived_columns), "replies")
            unusable_df = parsed_df.filter(~replies.is_usable()).select(
                "user_id", "reply_id", "status", "error", "text"
            )
            self.rejected.append_batch(
                unusable_df.dropDuplicates(["reply_id"]), batch_id
            )
            parsed_df = parsed_df.filter(replies.is_usable()).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            latest_df = replies.get_latest_usable_replies(
                parsed_df.drop("elements"), "user_id"
            )
            repartitioned_df = parsed_df.repartition(text_task_count(parsed_df), "_row")
            latest_parsed_df = repartitioned_df.join(
                latest_df.select("_row").hint("shuffle_hash"), "_row", "left_semi"
            )
            self.rows.append_batch(
                replies.parse_transactions(latest_parsed_df, "batch_id"), batch_id
            )
            self.accepted.append_batch(
                latest_df.select("user_id", "batch_id", "completed_at", "reply_id"),
                batch_id,
            )


class CallHealthMonitor(StreamingJob):
    """Track failures and token usage per stage over a sliding window. Input comes from `replies.union_stage_replies`."""

    name = "call_health"
    columns = {
        "stage": "string",
        "window_start": "timestamp",
        "replies": "bigint",
        "call_errors": "bigint",
        "unusable": "bigint",
        "completion_tokens": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: OutputLayout,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(spark, output)
        self.length, self.slide = length, slide
        self.windows = self.table(self.name, self.columns)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            replies.classify_replies(stream_df)
            .select("stage", "reply_id", "completed_at", "status", "completion_tokens")
            .dropDuplicates(["stage", "reply_id"])
            .withColumn(
                "window_start",
                F.window("completed_at", self.length, self.slide)["start"],
            )
            .groupBy("stage", "window_start")
            .agg(
                F.count("*").alias("replies"),
                F.count_if(F.col("status") == "call_error").alias("call_errors"),
                F.count_if(~replies.is_usable()).alias("unusable"),
                F.coalesce(F.sum("completion_tokens"), F.lit(0)).alias(
                    "completion_tokens"
                ),
            )
            .writeStream.outputMode("update")
            .foreachBatch(self.windows.append_batch)
        )

    def result(self) -> DataFrame:
        return self.windows.current("stage", "window_start")
