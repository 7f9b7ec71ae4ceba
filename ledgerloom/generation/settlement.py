"""Settle transactions against an overdraft limit, rejecting payments and charging the resulting fees.

A payment's outcome depends on all earlier payments, so each account is replayed in order. Skewed accounts are split
into blocks. Only their packed amounts go through a single task, which computes each block's starting balance;
sorting the rows and replaying the blocks is distributed across all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import literal_map, union_by_name, integer_divide
from ledgerloom.functions.money import from_pence, to_pence
from ledgerloom.generation.injections import extend
from ledgerloom.operators.ids import assign_unique_ids
from ledgerloom.schemas import MONEY_TOTAL_TYPE
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups, max_group_rows

_FEE_DESCRIPTIONS = {
    "bounced_dd": "RETURNED DD FEE REF:",
    "overdraft_fee": "OVERDRAFT FEE REF:",
}
_REPLAY_SCHEMA = "txn_id bigint, user_id string, outcome string, fee_flag string, balance decimal(28,0)"


@dataclass(frozen=True)
class OverdraftPolicy:
    """The overdraft limit and the fees for a returned direct debit and for becoming overdrawn."""

    limit: Decimal = Decimal(500)
    returned_fee: Decimal = Decimal(15)
    overdraft_fee: Decimal = Decimal(15)

    @property
    def fees(self) -> dict[str, int]:
        """Fee amounts in pence, keyed by risk flag."""
        return {
            "bounced_dd": round(self.returned_fee * 100),
            "overdraft_fee": round(self.overdraft_fee * 100),
        }


def settle_transactions(
    ledger: DataFrame,
    opening_balances: DataFrame,
    tariff: OverdraftPolicy = OverdraftPolicy(),
) -> DataFrame:
    """Return each replayed transaction's `outcome`, the `fee_flag` of any fee incurred, and the `balance` after both."""
    # Encode each payment as one integer: the amount in pence, shifted left, with a direct debit flag in the lowest bit.
    encoded_payment = to_pence("amount") * 2 + terms.has_source("dd").eqNullSafe(
        True
    ).cast("int")
    payments = ledger.filter(_should_replay()).select(
        "user_id", *terms.TRANSACTION_SORT_KEYS, encoded_payment.alias("payment")
    )
    start_balances = opening_balances.select(
        "user_id", (F.col("balance") * 100).cast("decimal(28,0)").alias("start")
    )
    accounts = SkewAwareGroups.of(payments, "user_id")

    def replay_blocks(blocks: DataFrame) -> DataFrame:
        ordered = blocks.sortWithinPartitions(
            "user_id", "block", *terms.TRANSACTION_SORT_KEYS
        ).drop("timestamp")
        return ordered.mapInArrow(partial(_replay_transactions, tariff), _REPLAY_SCHEMA)

    unskewed = accounts.light.repartition("user_id").join(
        start_balances, "user_id", "left"
    )
    results = [replay_blocks(unskewed.withColumn("block", F.lit(0)))]
    if accounts.heavy is not None:
        numbered = accounts.numbered(terms.TRANSACTION_SORT_KEYS, "turn").heavy
        blocks = numbered.withColumn(
            "block", integer_divide(F.col("turn"), max_group_rows(payments))
        )
        payment_array = F.sort_array(F.collect_list(F.struct("turn", "payment")))[
            "payment"
        ].alias("payments")
        packed_blocks = (
            blocks.groupBy("user_id", "block")
            .agg(payment_array)
            .repartition("user_id")
            .join(start_balances, "user_id", "left")
        )
        block_balances = packed_blocks.sortWithinPartitions(
            "user_id", "block"
        ).mapInArrow(
            partial(_compute_block_start_balances, tariff),
            "user_id string, block bigint, start decimal(28,0)",
        )
        join_keys = ["user_id", "block"]
        results.append(
            replay_blocks(
                blocks.join(
                    materialize(block_balances, "balances"), join_keys
                ).repartition(*join_keys)
            )
        )
    return union_by_name(results).withColumn(
        "balance", (F.col("balance") * F.expr("0.01")).cast(MONEY_TOTAL_TYPE)
    )


def apply_settlement(
    ledger: DataFrame, outcomes: DataFrame, tariff: OverdraftPolicy = OverdraftPolicy()
) -> DataFrame:
    """Apply the results of `settle_transactions` to the ledger, adding an `outcome` column.

    Failed payments are kept with a zero amount and the original in `attempted_amount`. Existing fees are replaced by
    new ones, each one microsecond after its `cause_txn_id`. Rows that do not affect the balance pass through unchanged.
    """
    is_failed = F.col("outcome") != "booked"
    failure_description = F.concat_ws(
        " ",
        F.when(F.col("outcome") == "returned", "UNPAID").otherwise("DECLINED"),
        "description_raw",
    )
    column_updates = {
        "attempted_amount": F.when(is_failed, F.col("amount")),
        "amount": F.when(is_failed, 0).otherwise(F.col("amount")),
        "description_raw": F.when(is_failed, failure_description).otherwise(
            F.col("description_raw")
        ),
    }
    # Most payments are booked without a fee. As long as the rest are few, joining them avoids shuffling the ledger.
    failed_or_charged = materialize(
        outcomes.filter(is_failed | F.isnotnull("fee_flag")).drop("balance"),
        "notable-outcomes",
    )
    payments = (
        ledger.filter(_should_replay())
        .join(failed_or_charged.select("txn_id", "outcome"), "txn_id", "left")
        .withColumn("outcome", F.coalesce("outcome", F.lit("booked")))
        .withColumns(column_updates)
    )

    charged = failed_or_charged.filter(F.col("fee_flag").isNotNull()).join(
        ledger.select("txn_id", "timestamp"), "txn_id"
    )
    fees = charged.select(
        "user_id",
        F.col("txn_id").alias("cause_txn_id"),
        F.timestamp_micros(F.unix_micros("timestamp") + 1).alias("timestamp"),
        from_pence(-literal_map(tariff.fees)[F.col("fee_flag")]).alias("amount"),
        F.lit(terms.HOME_CURRENCY).alias("currency"),
        F.concat(
            literal_map(_FEE_DESCRIPTIONS)[F.col("fee_flag")],
            F.col("txn_id").cast("string"),
        ).alias("description_raw"),
        F.col("fee_flag").alias("risk_flag"),
        F.lit("dd").alias("source_type"),
        F.lit(False).alias("is_income"),
        F.lit("booked").alias("outcome"),
    )
    settled = union_by_name(
        [payments, ledger.filter(~terms.affects_balance().eqNullSafe(True))]
    )
    settled = settled.withColumn("cause_txn_id", F.lit(None).cast("bigint"))
    return extend(settled, assign_unique_ids(fees, ["cause_txn_id"], taken=ledger))


def _should_replay() -> Column:
    return terms.affects_balance() & ~terms.has_flag(*terms.DISTRESS_FLAGS)


class _AccountState:
    """Tracks an account's running balance in pence under an overdraft policy."""

    def __init__(self, tariff: OverdraftPolicy, start: Decimal | None) -> None:
        self.balance = int(start or 0)
        self._floor = -round(tariff.limit * 100)
        self._fees = tariff.fees

    def pay(self, encoded_payment: int) -> tuple[str, str | None]:
        """Attempt one payment and return its outcome and the flag of any fee incurred."""
        pence, is_direct_debit = divmod(encoded_payment, 2)
        new_balance = self.balance + pence
        if pence < 0 and new_balance < self._floor:
            outcome, fee_flag = (
                ("returned", "bounced_dd") if is_direct_debit else ("declined", None)
            )
        else:
            outcome = "booked"
            fee_flag = "overdraft_fee" if new_balance < 0 <= self.balance else None
            self.balance = new_balance
        self.balance -= self._fees.get(fee_flag, 0)
        return outcome, fee_flag

    def pay_all(
        self, payments: np.ndarray
    ) -> tuple[Sequence[str], Sequence[str | None], Sequence[int]]:
        """Attempt payments in order and return their outcomes, fee flags and running balances."""
        balances = list(
            itertools.accumulate((payments >> 1).tolist(), initial=self.balance)
        )
        if min(balances) < 0:
            return tuple(
                zip(
                    *(
                        (*self.pay(payment), self.balance)
                        for payment in payments.tolist()
                    ),
                    strict=True,
                )
            )
        # Fast path: no payment fails or incurs a fee if the balance never goes negative.
        self.balance = balances[-1]
        return ["booked"] * len(payments), [None] * len(payments), balances[1:]


def _replay_transactions(
    tariff: OverdraftPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key = account = None
    for batch in batches:
        key_columns, start_balances, payments = (
            (batch["user_id"], batch["block"]),
            batch["start"],
            batch["payment"].to_numpy(),
        )
        boundaries = {0}.union(
            *(pc.run_end_encode(key).run_ends.to_pylist() for key in key_columns)
        )
        outcomes, fee_flags, balances = results = [], [], []
        for begin, end in itertools.pairwise(sorted(boundaries)):
            if (
                block_key := [key[begin].as_py() for key in key_columns]
            ) != current_key:
                current_key = block_key
                account = _AccountState(tariff, start_balances[begin].as_py())
            for column, values in zip(
                results, account.pay_all(payments[begin:end]), strict=True
            ):
                column.extend(values)
        result_arrays = (
            pa.array(outcomes, pa.string()),
            pa.array(fee_flags, pa.string()),
            _to_decimal_array(balances),
        )
        column_names = ["txn_id", "user_id", "outcome", "fee_flag", "balance"]
        yield pa.record_batch(
            [batch["txn_id"], batch["user_id"], *result_arrays], column_names
        )


def _to_decimal_array(pence: Sequence[int]) -> pa.Array:
    """Convert to an Arrow decimal array via int64, which is much faster, falling back to direct conversion on overflow."""
    try:
        return pa.array(pence, pa.int64()).cast(pa.decimal128(28))
    except OverflowError:
        return pa.array(pence, pa.decimal128(28))


def _compute_block_start_balances(
    tariff: OverdraftPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_user_id = account = None
    for batch in batches:
        start_balances = []
        for row_index, user_id in enumerate(batch["user_id"].to_pylist()):
            if user_id != current_user_id:
                current_user_id = user_id
                account = _AccountState(tariff, batch["start"][row_index].as_py())
            start_balances.append(account.balance)
            for payment in batch["payments"][row_index].values.to_numpy().tolist():
                account.pay(payment)
        yield batch.select(["user_id", "block"]).append_column(
            "start", pa.array(start_balances, pa.decimal128(28))
        )
