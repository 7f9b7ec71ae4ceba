"""Streaming jobs that consume ledger transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions import terms
from ledgerloom.functions.dates import timestamp_from_date, utc_week_start
from ledgerloom.functions.money import total
from ledgerloom.operators.flows import is_rapid_outflow_input, find_rapid_outflows
from ledgerloom.schemas import (
    MONEY_TYPE,
    TABLE_SCHEMAS,
    MONEY_TOTAL_TYPE,
    to_schema_ddl,
)
from ledgerloom.session import cached, materialize, scratch_scope
from ledgerloom.skew import skew_safe_join
from ledgerloom.sources.locations import exists
from ledgerloom.stages.output import OutputLayout
from ledgerloom.streaming.combine import deduplicate_within_partitions
from ledgerloom.streaming.job import StreamingJob

BOOKING_KEY_COLUMNS = ("user_id", "timestamp", "amount", "currency", "description_raw")


class BookingDeduplicator(StreamingJob):
    """Deduplicate bookings, however late the duplicates arrive. Rows missing a timestamp or amount are quarantined."""

    name = "bookings"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_complete = terms.has_timestamp() & F.col("amount").isNotNull()
        # Keep a fixed-size hash in state instead of the raw text. Incomplete rows add txn_id to the key so all are kept.
        dedup_key = F.struct(
            *(
                F.unix_micros(name).alias(name) if name == "timestamp" else name
                for name in BOOKING_KEY_COLUMNS
            ),
            F.when(~is_complete, F.col("txn_id")).alias("txn_id"),
        )
        return (
            deduplicate_within_partitions(
                stream_df.withColumn(
                    "digest", F.unhex(F.sha2(F.to_json(dedup_key), 256))
                ),
                "digest",
            )
            .dropDuplicates(["digest"])
            .drop("digest")
            .withColumn(
                "outcome", F.when(is_complete, "booked").otherwise("quarantined")
            )
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self.output.table(self.name))
        )

    def result(self) -> DataFrame:
        return self._with_outcome("booked")

    def quarantine(self) -> DataFrame:
        return self._with_outcome("quarantined")

    def _with_outcome(self, outcome: str) -> DataFrame:
        reader = self.spark.read.schema(
            to_schema_ddl(TABLE_SCHEMAS["ledger"] | {"outcome": "string"})
        )
        return (
            reader.parquet(self.output.table(self.name))
            .filter(F.col("outcome") == outcome)
            .drop("outcome")
        )


class WeeklyCashflow(StreamingJob):
    """Aggregate inflows and outflows per user and week.

    Rows received `late_after_days` or more after the week start are counted in `late_txns` but excluded from the totals.
    """

    name = "weekly_cashflow"
    columns = {
        "user_id": "string",
        "week_start": "date",
        "txns": "bigint",
        "money_in": MONEY_TOTAL_TYPE,
        "money_out": MONEY_TOTAL_TYPE,
        "late_txns": "bigint",
    }

    def __init__(
        self, spark: SparkSession, output: OutputLayout, late_after_days: int = 10
    ) -> None:
        super().__init__(spark, output)
        self.late_after_days = late_after_days
        self.weeks = self.table(self.name, self.columns)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_late = F.col("received_at") >= timestamp_from_date(
            F.date_add("week_start", self.late_after_days)
        )
        return (
            stream_df.filter(terms.affects_balance())
            .withColumn("week_start", utc_week_start())
            .groupBy("user_id", "week_start")
            .agg(
                F.count_if(~is_late).alias("txns"),
                total("amount", ~is_late & terms.is_credit()).alias("money_in"),
                total(terms.size(), ~is_late & terms.is_debit()).alias("money_out"),
                F.count_if(is_late).alias("late_txns"),
            )
            .writeStream.outputMode("update")
            .foreachBatch(self.weeks.append_batch)
        )

    def result(self) -> DataFrame:
        return self.weeks.current("user_id", "week_start")


class RapidOutflowAlerts(StreamingJob):
    """Raise one alert per suspicious credit when half of its amount leaves the account within `max_hours`.

    Alerts depend on individual debits, and an account may have too many to hold in per-key state, so they are stored in
    a time-partitioned table instead. Each micro-batch re-evaluates only the credits that its rows can affect, and lists
    and reads only the surrounding partitions. Late debits can raise an alert or move it earlier, but never retract it.
    """

    name = "rapid_outflow_alerts"
    columns = {
        "txn_id": "bigint",
        "user_id": "string",
        "amount": MONEY_TYPE,
        "alert_at": "timestamp",
        "outflow": MONEY_TOTAL_TYPE,
    }
    _SPANS_PER_PARTITION = 6
    _MOVEMENT = (
        "txn_id",
        "user_id",
        "timestamp",
        "amount",
        "currency",
        "source_type",
        "risk_flag",
    )

    def __init__(
        self, spark: SparkSession, output: OutputLayout, max_hours: int = 120
    ) -> None:
        super().__init__(spark, output)
        self.max_hours = max_hours
        movement_schema = {
            name: TABLE_SCHEMAS["ledger"][name] for name in self._MOVEMENT
        }
        self._movements = output.table("movements")
        self._schema = to_schema_ddl(movement_schema | {"span": "bigint"})
        self.alerts = self.table(self.name, self.columns)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        time_bucket = F.floor(F.unix_seconds("timestamp") / (self.max_hours * 3_600))
        movements_df = stream_df.filter(is_rapid_outflow_input()).select(
            *self._MOVEMENT, time_bucket.alias("span")
        )
        return movements_df.withColumn("era", self._era()).writeStream.foreachBatch(
            self._examine
        )

    def result(self) -> DataFrame:
        return self.alerts.current("txn_id")

    def _era(self) -> Column:
        return F.floor(F.col("span") / self._SPANS_PER_PARTITION)

    def _examine(self, batch_df: DataFrame, batch_id: int) -> None:
        # A row affects credits in its own time bucket (`span`) and the previous one. Evaluating those credits also
        # requires the debits in the next bucket.
        affected_buckets_df = (
            batch_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
            .groupBy("user_id", (F.col("span") + F.col("step")).alias("span"))
            .agg((F.min("step") < 1).alias("with_credits"))
        )
        with scratch_scope(self.spark), cached(batch_df), cached(affected_buckets_df):
            batch_df.hint("rebalance", "era").write.partitionBy("era").parquet(
                self._movements, mode="append"
            )
            partition_paths = (
                f"{self._movements}/era={era}"
                for era in affected_buckets_df.agg(F.collect_set(self._era())).first()[
                    0
                ]
            )
            stored_df = self.spark.read.schema(self._schema).parquet(
                *(path for path in partition_paths if exists(self.spark, path))
            )
            candidates_df = skew_safe_join(
                stored_df, affected_buckets_df, "user_id", "span", how="inner"
            )
            # Deduplicate, because a replayed micro-batch appends its rows again.
            relevant_df = candidates_df.filter(
                terms.is_debit() | F.col("with_credits")
            ).distinct()
            self.alerts.append_batch(
                find_rapid_outflows(materialize(relevant_df, "nearby"), self.max_hours),
                batch_id,
            )
