"""Stateful streaming jobs that keep a compact history per account.

The state is an integer matrix with at most one row per day or half hour, so its size is bounded by the time range
rather than by transaction volume. A micro-batch updates only the accounts that appear in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.functions import terms
from ledgerloom.functions.dates import MICROS_PER_SECOND, to_utc_date
from ledgerloom.functions.money import from_pence, to_pence
from ledgerloom.schemas import MONEY_TOTAL_TYPE
from ledgerloom.stages.output import OutputLayout
from ledgerloom.streaming.combine import aggregate_within_partitions
from ledgerloom.streaming.job import StreamingJob

_DAILY_STATE_COLUMNS = ("day", "last_micros", "txns", "pence")
_ACCOUNT_SUMMARY_COLUMNS = (
    "txns",
    "pence",
    "last_micros",
    "lowest_pence",
    "lowest_day",
)
_RUN_STATE_COLUMNS = ("first_micros", "last_micros", "txns", "pence", "gambling_txns")

# Limit memory use: a Python worker buffers two pandas DataFrames per account until it has a full Arrow batch to send.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


class AccountBalances(StreamingJob):
    """Track each account's balance and lowest end-of-day balance. Late rows count towards their booking date."""

    name = "account_balances"
    settings = _SMALL_ARROW_BATCH_CONF
    columns = {
        "user_id": "string",
        "txns": "bigint",
        "balance": MONEY_TOTAL_TYPE,
        "last_booked_at": "timestamp",
        "lowest_close": MONEY_TOTAL_TYPE,
        "lowest_day": "date",
    }

    def __init__(
        self, spark: SparkSession, output: OutputLayout, opening_balances_df: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.opening = opening_balances_df
        self.accounts = self.table(self.name, self.columns)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        txns_df = stream_df.where(terms.affects_balance()).select(
            "user_id",
            F.unix_date(to_utc_date()).cast("bigint").alias("day"),
            F.unix_micros("timestamp").alias("last_micros"),
            F.lit(1).cast("bigint").alias("txns"),
            to_pence("amount").alias("pence"),
        )
        daily_df = aggregate_within_partitions(
            txns_df,
            ["user_id", "day"],
            {"last_micros": "max", "txns": "sum", "pence": "sum"},
        )
        updates_df = _update_account_state(
            daily_df,
            _DAILY_STATE_COLUMNS,
            _merge_daily_totals,
            _ACCOUNT_SUMMARY_COLUMNS,
            _summarise_account,
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return self.accounts.current("user_id")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        opening_balance = F.coalesce("balance", F.lit(0))
        accounts_df = updates_df.join(self.opening, "user_id", "left").select(
            "user_id",
            "txns",
            (opening_balance + from_pence("pence", MONEY_TOTAL_TYPE))
            .cast(MONEY_TOTAL_TYPE)
            .alias("balance"),
            F.timestamp_micros("last_micros").alias("last_booked_at"),
            (opening_balance + from_pence("lowest_pence", MONEY_TOTAL_TYPE))
            .cast(MONEY_TOTAL_TYPE)
            .alias("lowest_close"),
            F.date_from_unix_date("lowest_day").alias("lowest_day"),
        )
        self.accounts.append_batch(accounts_df, batch_id)


class SpendingBursts(StreamingJob):
    """Detect runs of at least `min_txns` card or cash payments, each at most `gap_minutes` after the previous one."""

    name = "spending_bursts"
    settings = _SMALL_ARROW_BATCH_CONF
    columns = {
        "user_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "txns": "bigint",
        "spent": MONEY_TOTAL_TYPE,
        "gambling_txns": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: OutputLayout,
        gap_minutes: int = 30,
        min_txns: int = 3,
    ) -> None:
        super().__init__(spark, output)
        self.gap = gap_minutes * 60 * MICROS_PER_SECOND
        self.min_txns = min_txns
        self.bursts = self.table(self.name, self.columns)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        micros = F.unix_micros("timestamp")
        payments_df = stream_df.where(
            terms.affects_balance() & terms.is_debit() & terms.has_source("pos", "atm")
        ).select(
            "user_id",
            (micros - F.pmod(micros, self.gap)).alias("slot"),
            micros.alias("first_micros"),
            micros.alias("last_micros"),
            F.lit(1).cast("bigint").alias("txns"),
            to_pence(terms.size()).alias("pence"),
            terms.has_flag("gambling").cast("bigint").alias("gambling_txns"),
        )
        # Each time slot is one gap long, so its rows always belong to the same run and can be pre-aggregated.
        slots_df = aggregate_within_partitions(
            payments_df,
            ["user_id", "slot"],
            dict(zip(_RUN_STATE_COLUMNS, ("min", "max", "sum", "sum", "sum"))),
        )
        merge_state = partial(_merge_runs, self.gap)
        get_updates = partial(_get_burst_updates, self.min_txns)
        updates_df = _update_account_state(
            slots_df, _RUN_STATE_COLUMNS, merge_state, _RUN_STATE_COLUMNS, get_updates
        ).select(
            "user_id",
            F.timestamp_micros("first_micros").alias("started_at"),
            F.timestamp_micros("last_micros").alias("ended_at"),
            "txns",
            from_pence("pence", MONEY_TOTAL_TYPE).alias("spent"),
            "gambling_txns",
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(
            self.bursts.append_batch
        )

    def result(self) -> DataFrame:
        return self.bursts.current("user_id", "started_at").where(F.col("txns") > 0)


def _update_account_state(
    df: DataFrame,
    state_columns: tuple[str, ...],
    merge_state: Callable[[np.ndarray], np.ndarray],
    output_columns: tuple[str, ...],
    get_updates: Callable[[np.ndarray, np.ndarray], list[tuple]],
) -> DataFrame:
    """Merge each account's new rows into its state and emit the rows returned by `get_updates(before, after)`."""

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = np.frombuffer(
            state.get[0] if state.exists else b"", "<i8"
        ).reshape(-1, len(state_columns))
        for pdf in pdfs:
            after = merge_state(
                np.vstack(
                    [
                        after,
                        np.column_stack(
                            [pdf[column].to_numpy() for column in state_columns]
                        ),
                    ]
                )
            )
        state.update((after.astype("<i8").tobytes(),))
        if updates := get_updates(before, after):
            yield pd.DataFrame(
                [(*key, *row) for row in updates], columns=["user_id", *output_columns]
            )

    output_schema = ", ".join(
        ["user_id string", *(f"{column} bigint" for column in output_columns)]
    )
    by_account = df.select("user_id", *state_columns).groupBy("user_id")
    return by_account.applyInPandasWithState(
        update_state,
        output_schema,
        "history binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _aggregate_sorted_groups(
    rows: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Aggregate each group of sorted rows: first value of column 0, maximum of column 1, and sums of the rest."""
    start_indices = np.flatnonzero(np.concatenate([[True], is_group_start]))
    maxima = np.maximum.reduceat(rows[:, 1], start_indices)
    sums = np.add.reduceat(rows[:, 2:], start_indices)
    return np.column_stack([rows[start_indices, 0], maxima, sums])


def _merge_daily_totals(days: np.ndarray) -> np.ndarray:
    days = days[np.argsort(days[:, 0])]
    return _aggregate_sorted_groups(days, np.diff(days[:, 0]) > 0)


def _summarise_account(_: np.ndarray, days: np.ndarray) -> list[tuple]:
    day, last_micros, txns, pence = days.T
    closing_pence = pence.cumsum()
    return [
        (
            txns.sum(),
            closing_pence[-1],
            last_micros[-1],
            closing_pence.min(),
            day[closing_pence.argmin()],
        )
    ]


def _merge_runs(gap: int, runs: np.ndarray) -> np.ndarray:
    runs = runs[np.argsort(runs[:, 0])]
    return _aggregate_sorted_groups(
        runs, runs[1:, 0] - np.maximum.accumulate(runs[:-1, 1]) > gap
    )


def _get_burst_updates(
    min_txns: int, before: np.ndarray, after: np.ndarray
) -> list[tuple]:
    """Return new and updated bursts, plus a zero-count tombstone for each burst merged into an earlier one."""
    old_bursts, new_bursts = (
        {run[0]: run for run in map(tuple, runs[runs[:, 2] >= min_txns].tolist())}
        for runs in (before, after)
    )
    upserts = [run for start, run in new_bursts.items() if old_bursts.get(start) != run]
    return upserts + [
        (start, start, 0, 0, 0) for start in old_bursts.keys() - new_bursts.keys()
    ]
