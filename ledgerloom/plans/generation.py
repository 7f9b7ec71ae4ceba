"""Jobs that generate synthetic data without a model. Output is deterministic for a given seed on any cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period
from ledgerloom.generation import (
    injections,
    ledgers,
    noise,
    personas,
    settlement,
    variety,
)
from ledgerloom.generation.calibration import calibrate
from ledgerloom.generation.dataset import align_personas_with_ledger, generate_accounts
from ledgerloom.operators.ids import assign_unique_ids
from ledgerloom.operators.spending import compute_spend_ratio
from ledgerloom.session import materialize, scratch_scope
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import save
from ledgerloom.stages.output import OutputLayout
from ledgerloom.stages.personas import write_personas
from ledgerloom.stages.statements import export_ledger, write_account_holders

DEFAULT_SEED = 42


def generate_personas(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate and save the personas for each planned run.

    Personas cover eight income archetypes and three edge cases, and are unique by name, age and town within a run.
    """
    generated = personas.generate_personas(
        Tables(spark, tables_dir).read("run_settings"), seed
    )
    return save(generated, OutputLayout.at(spark, out_dir).table("personas")).select(
        *(
            "run_id",
            "user_id",
            "full_name",
            "age",
            "location",
            "archetype",
            "edge_case",
        ),
        F.col("income_streams.average_monthly_income_in_gbp").alias("average_income"),
        F.col("income_streams.monthly_income_variance_in_percent").alias(
            "variance_percent"
        ),
        F.col("income_streams.monthly_income_standard_deviation_in_gbp").alias(
            "deviation"
        ),
    )


def generate_ledgers(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Generate and save baseline income, bill and spending transactions for each stored persona.

    Income follows the persona's declared sources and frequency. Merchants and billers come from `counterparties`.
    """
    tables = Tables(spark, tables_dir)
    generated = ledgers.generate_ledgers(
        tables.read("personas"), tables.read("counterparties"), seed, period
    )
    return save(generated, OutputLayout.at(spark, out_dir).table("ledger")).select(
        "user_id",
        "seq",
        "timestamp",
        "amount",
        "transaction_type",
        "currency",
        "source_type",
        "party",
    )


def inject_events(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject refunds, fees, gambling and suspicious credits, save the ledger and return the injected rows.

    Each scenario is applied to each user with 20% probability, so even rare cases occur often enough for testing.
    """
    ledger = Tables(spark, tables_dir).read("ledger")
    injected_rows = _write_injected_ledger(
        ledger,
        injections.generate_event_rows(ledger, seed),
        ("user_id", "scenario"),
        out_dir,
    )
    return injected_rows.select(
        "user_id",
        "scenario",
        "timestamp",
        "amount",
        "description_raw",
        "source_type",
        "risk_flag",
    )


def inject_followups(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject outflows after each suspicious credit, save the ledger and return the injected rows.

    Detection rules depend on the subsequent outflows, so a credit alone is not a realistic test case.
    """
    ledger = Tables(spark, tables_dir).read("ledger")
    injected_rows = _write_injected_ledger(
        ledger,
        injections.generate_followup_rows(ledger, seed),
        ("credit_txn_id", "seq"),
        out_dir,
    )
    inherited_columns = ("user_id", "currency", "risk_flag")
    return injected_rows.select(
        "credit_txn_id", "seq", *inherited_columns, "timestamp", "amount", "source_type"
    )


def inject_loops(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject a round-trip transfer into 25% of accounts, save the ledger and return the injected rows.

    The injected rows are the ground truth for a detector such as `round_trips`.
    """
    ledger = Tables(spark, tables_dir).read("ledger")
    injected_rows = _write_injected_ledger(
        ledger, injections.generate_loop_rows(ledger, seed), ("user_id", "leg"), out_dir
    )
    return injected_rows.select(
        "user_id",
        "leg",
        "timestamp",
        "amount",
        "currency",
        "source_type",
        "risk_flag",
        "is_income",
    )


def inject_big_purchases(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Inject one to three large card purchases per user with spending, save the ledger and return the injected rows.

    A user's purchases all fall in one month, creating a spending spike like that of a holiday or a new laptop.
    """
    tables = Tables(spark, tables_dir)
    purchases = variety.generate_big_purchase_rows(
        tables.read("ledger"), tables.read("counterparties"), seed, period
    )
    injected_rows = _write_injected_ledger(
        tables.read("ledger"), purchases, ("user_id", "seq"), out_dir
    )
    return injected_rows.select(
        "user_id",
        "seq",
        "spending_before",
        "timestamp",
        "amount",
        "merchant_name",
        "mcc",
    )


def vary_payer_aliases(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rewrite income descriptions using each payer's aliases, save the ledger and return the new descriptions.

    Real feeds use several names for one payer, and agencies add the branch's town, so matchers must handle both.
    """
    tables = Tables(spark, tables_dir)
    output = OutputLayout.at(spark, out_dir)
    descriptions = variety.alias_texts(
        tables.read("ledger"),
        tables.read("counterparties"),
        tables.read("personas"),
        seed,
    )
    descriptions = save(descriptions, output.table("alias_texts"))
    save(
        variety.apply_alias_descriptions(tables.read("ledger"), descriptions),
        output.table("ledger"),
    )
    return descriptions


def plant_off_seasons(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    period: Period = DEFAULT_PERIOD,
    seasonal_users: DataFrame | None = None,
) -> DataFrame:
    """Add a seasonal income gap for some users, save the ledger and return each payment's old and new timestamp.

    Payments are rescheduled rather than dropped, so totals are unchanged but a short lookback window is misleading.
    """
    ledger = Tables(spark, tables_dir).read("ledger")
    with_off_seasons = variety.add_off_seasons(ledger, seed, period, seasonal_users)
    rescheduled_ledger = with_off_seasons.withColumn(
        "timestamp", F.col("new_timestamp")
    ).select(ledger.columns)
    save(rescheduled_ledger, OutputLayout.at(spark, out_dir).table("ledger"))
    time_columns = (
        F.col("timestamp").alias("old_timestamp"),
        "new_timestamp",
        "off_start",
        "off_end",
    )
    return with_off_seasons.filter(terms.is_income(period)).select(
        "txn_id", "user_id", "amount", *time_columns
    )


def settle_payments(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    policy: settlement.OverdraftPolicy = settlement.OverdraftPolicy(),
) -> DataFrame:
    """Replay each account against an overdraft limit, save the settled ledger and return each payment's outcome.

    Payments fail when funds are insufficient, and each bank fee follows the payment that triggered it.
    """
    tables = Tables(spark, tables_dir)
    output = OutputLayout.at(spark, out_dir)
    ledger = tables.read("ledger")
    outcomes = save(
        settlement.settle_transactions(ledger, tables.read("opening_balances"), policy),
        output.table("outcomes"),
    )
    save(settlement.apply_settlement(ledger, outcomes, policy), output.table("ledger"))
    return outcomes


def calibrate_amounts(
    spark: SparkSession,
    tables_dir: str,
    seed: int = DEFAULT_SEED,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Rescale each ledger's amounts to match its persona's target income, volatility and spending.

    Generators reproduce patterns more reliably than totals, so totals are corrected in post-processing.
    """
    tables = Tables(spark, tables_dir)
    calibrated = calibrate(tables.read("ledger"), tables.read("personas"), seed, period)
    return calibrated.select(
        "txn_id", "user_id", F.col("amount").alias("old_amount"), "new_amount"
    )


def noisy_descriptions(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate noisy descriptions from merchant names by randomly truncating, adding codes, reordering or concatenating.

    Each row includes the clean name and the applied noise types, so the result can be used as a parser test set.
    """
    merchant_txns = (
        Tables(spark, tables_dir)
        .read("ledger")
        .filter(F.col("merchant_name").isNotNull())
    )
    noisy_txns = noise.add_noise(merchant_txns, seed).filter(F.col("name").isNotNull())
    return noisy_txns.select(
        "txn_id", "name", *noise.NOISE_PROBABILITIES, "description"
    )


def generate_dataset(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    period: Period = DEFAULT_PERIOD,
    num_users: int | None = None,
) -> DataFrame:
    """Generate and write a full dataset and return a per-user summary. `num_users` defaults to the input user count.

    In addition to the CSV files, this writes tables to `<out_dir>/tables` that the ledger and persona jobs can run on.
    """
    tables = Tables(spark, tables_dir)
    output = OutputLayout.at(spark, out_dir)
    if num_users is None:
        num_users = tables.read("personas").select("user_id").distinct().count()
    run_settings = (
        spark.range(1, numPartitions=1)
        .toDF("run_id")
        .withColumn("num_users", F.lit(num_users))
    )
    counterparties = tables.read("counterparties")
    with scratch_scope(spark):
        draft_personas = materialize(
            personas.generate_personas(run_settings, seed, period, counterparties).drop(
                "run_id"
            ),
            "personas",
        )
        settled_ledger, opening_balances = generate_accounts(
            draft_personas, counterparties, seed, period
        )
        ledger = save(settled_ledger, output.table("ledger"))
        aligned_personas = save(
            align_personas_with_ledger(draft_personas, ledger, seed),
            output.table("personas"),
        )
        save(opening_balances, output.table("opening_balances"))
    save(counterparties, output.table("counterparties"))
    write_personas(aligned_personas, output, ["persona_no"])
    write_account_holders(aligned_personas, output)
    export_ledger(ledger, output)

    txn_counts = ledger.groupBy("user_id").agg(
        F.count("*").alias("txns"), F.count("risk_flag").alias("flagged_txns")
    )
    declared_income = F.col("income_streams.average_monthly_income_in_gbp").alias(
        "declared_monthly_income"
    )
    return (
        aligned_personas.select(
            "user_id", "full_name", "archetype", "edge_case", declared_income
        )
        .join(txn_counts, "user_id")
        .join(compute_spend_ratio(ledger, period), "user_id")
    )


def _write_injected_ledger(
    ledger: DataFrame,
    new_rows: DataFrame,
    key_columns: tuple[str, ...],
    out_dir: str | None,
) -> DataFrame:
    """Assign IDs to the new rows, save them as ground truth along with the extended ledger, and return them."""
    output = OutputLayout.at(ledger.sparkSession, out_dir)
    injected_rows = save(
        assign_unique_ids(new_rows, key_columns, taken=ledger),
        output.table("added_rows"),
    )
    save(injections.extend(ledger, injected_rows), output.table("ledger"))
    return injected_rows
