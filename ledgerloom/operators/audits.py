"""Data quality checks that validate generated ledgers against the generation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import all_matching_labels, compute_once
from ledgerloom.functions.dates import (
    DEFAULT_PERIOD,
    Period,
    to_utc_date,
    utc_week_start,
)
from ledgerloom.functions.money import total
from ledgerloom.operators.counterparties import match_counterparties
from ledgerloom.operators.flows import FOLLOWUP_COUNT_RANGE, followup_window
from ledgerloom.operators.personas import get_latest_personas, get_declared_income
from ledgerloom.operators.reconcile import is_within_tolerance
from ledgerloom.operators.spending import classify_spending
from ledgerloom.schemas import (
    CURRENCIES,
    PERSONA_FIELDS,
    RISK_FLAGS,
    SOURCE_TYPES,
    TRANSACTION_TYPES,
)
from ledgerloom.session import task_count
from ledgerloom.skew import SkewAwareGroups, skew_safe_join

# Expected number of transactions per ledger, and maximum number of tuition payments per week.
TRANSACTION_COUNT_RANGE = (60, 150)
TUITION_PER_WEEK = 2

NONE, OTHER, EVERY = "(none)", "(other)", "(all)"


def volume_check(
    ledger: DataFrame, count_range: tuple[int, int] = TRANSACTION_COUNT_RANGE
) -> DataFrame:
    """Check each user's transaction count against `count_range`, and report their active days and busiest day."""
    daily_counts = ledger.groupBy("user_id", to_utc_date().alias("day")).agg(
        F.count("*").alias("rows")
    )
    busiest_day = F.min(
        F.when(F.col("day").isNotNull(), F.struct(-F.col("rows"), "day", "rows"))
    )
    return daily_counts.groupBy("user_id").agg(
        F.sum("rows").alias("txns"),
        F.sum("rows").between(*count_range).alias("in_band"),
        F.count("day").alias("active_days"),
        busiest_day["day"].alias("busiest_day"),
        F.coalesce(busiest_day["rows"], F.lit(0)).alias("busiest_day_txns"),
    )


def same_day_duplicates(ledger: DataFrame) -> DataFrame:
    """Return one row per group of duplicate transactions with the same user, day, amount and raw description."""
    return (
        ledger.filter(
            terms.has_timestamp()
            & F.col("amount").isNotNull()
            & F.col("description_raw").isNotNull()
        )
        .groupBy("user_id", to_utc_date().alias("day"), "amount", "description_raw")
        .agg(
            F.count("*").alias("copies"),
            F.min("txn_id").alias("first_txn_id"),
            (F.min("timestamp") == F.max("timestamp")).alias("same_instant"),
        )
        .filter(F.col("copies") > 1)
    )


def tuition_cap(ledger: DataFrame, max_per_week: int = TUITION_PER_WEEK) -> DataFrame:
    """Rank tuition payments within each user and week, and flag those that exceed the weekly cap."""
    payments = ledger.filter(_is_tuition()).select(
        "txn_id", "user_id", "timestamp", utc_week_start().alias("week_start")
    )
    ranked = (
        SkewAwareGroups.of(payments, "user_id", "week_start")
        .numbered(terms.TRANSACTION_SORT_KEYS, "week_rank")
        .rows
    )
    return ranked.drop("timestamp").withColumn(
        "over_cap", F.col("week_rank") > max_per_week
    )


def bucket_unknown_values(col_name: str, known_values: tuple[str, ...]) -> Column:
    """Map nulls in the column to `NONE` and values outside `known_values` to `OTHER`."""
    value = F.col(col_name)
    return (
        F.when(value.isNull(), NONE)
        .when(value.isin(*known_values), value)
        .otherwise(OTHER)
        .alias(col_name)
    )


def scenario_coverage(ledger: DataFrame) -> DataFrame:
    """Count transactions and users by source type and risk flag, with subtotals and zero-filled missing combinations."""
    dimensions = {"source_type": SOURCE_TYPES, "risk_flag": RISK_FLAGS}
    bucketed_cols = (
        bucket_unknown_values(name, values) for name, values in dimensions.items()
    )
    observed = (
        ledger.groupBy("user_id", *bucketed_cols)
        .agg(F.count("*").alias("txns"))
        .cube(*dimensions)
        .agg(F.sum("txns").alias("txns"), F.count_distinct("user_id").alias("users"))
        .fillna(EVERY, list(dimensions))
    )
    grid = ledger.sparkSession.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit([*values, NONE, OTHER, EVERY])))
    return (
        grid.drop("id")
        .join(observed, list(dimensions), "left")
        .fillna(0, ["txns", "users"])
    )


def descriptor_variety(
    ledger: DataFrame,
    counterparties: DataFrame,
    min_rows: int = 3,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Count distinct descriptions per user and counterparty. Those that differ only in digits count as one pattern.

    With `approximate`, distinct counts use HyperLogLog sketches (about 5% error) and descriptions are not shuffled.
    """
    # Compute `party` once; otherwise the filter on it would re-evaluate the alias matching.
    matched = compute_once(
        match_counterparties(ledger, counterparties), party=F.col("party")
    )
    descriptions = matched.filter(F.col("party").isNotNull()).select(
        "user_id", F.col("party.name").alias("counterparty"), "description_raw"
    )
    pattern = F.regexp_replace("description_raw", "[0-9]+", "")
    if approximate:
        counts = descriptions.groupBy("user_id", "counterparty").agg(
            F.count("*").alias("txns"),
            F.approx_count_distinct("description_raw").alias("spellings"),
            F.approx_count_distinct(pattern).alias("patterns"),
        )
    elif (user_groups := SkewAwareGroups.of(ledger, "user_id")).heavy is None:
        counts = _count_text_variants_by_window(
            descriptions, pattern, user_groups.light_tasks
        )
    else:
        unskewed_counts = _count_text_variants_by_window(
            descriptions.filter(~user_groups.is_hot), pattern, user_groups.light_tasks
        )
        counts = unskewed_counts.unionByName(
            _count_text_variants_skewed(
                descriptions.filter(user_groups.is_hot), pattern
            )
        )
    return counts.withColumn(
        "too_uniform", (F.col("txns") >= min_rows) & (F.col("patterns") == 1)
    )


def _count_text_variants_by_window(
    descriptions: DataFrame, pattern: Column, min_partitions: int
) -> DataFrame:
    """Compute exact counts in one shuffle by taking the ranks of the last row per user and counterparty."""
    group_window = Window.partitionBy("user_id", "counterparty")
    text_window = group_window.orderBy("pattern", "description_raw")
    ranks = {
        "txns": F.row_number().over(text_window),
        "spellings": F.dense_rank().over(text_window),
        "patterns": F.dense_rank().over(group_window.orderBy("pattern")),
    }
    return (
        descriptions.repartition(
            max(min_partitions, task_count(descriptions.sparkSession)),
            "user_id",
            "counterparty",
        )
        .withColumn("pattern", pattern)
        .withColumns(
            ranks | {"is_last": F.lead("description_raw").over(text_window).isNull()}
        )
        .filter("is_last")
        .select(
            "user_id", "counterparty", *(F.col(name).cast("bigint") for name in ranks)
        )
    )


def _count_text_variants_skewed(descriptions: DataFrame, pattern: Column) -> DataFrame:
    """Compute exact counts for skewed users. This takes three shuffles, but no task processes an entire group."""
    return (
        descriptions.groupBy("user_id", "counterparty", "description_raw")
        .agg(F.count("*").alias("txns"))
        .groupBy("user_id", "counterparty")
        .agg(
            F.sum("txns").alias("txns"),
            F.count("*").alias("spellings"),
            F.count_distinct(pattern).alias("patterns"),
        )
    )


def merchant_code_conflicts(ledger: DataFrame) -> DataFrame:
    """Return transactions whose merchant category code (MCC) differs from the merchant's most frequent one."""
    merchant_txns = ledger.filter(
        F.col("merchant_name").isNotNull() & F.col("mcc").isNotNull()
    )
    most_frequent_mcc = (
        merchant_txns.groupBy("merchant_name", "mcc")
        .agg(F.count("*").alias("rows"))
        .groupBy("merchant_name")
        .agg(
            F.min(F.struct(-F.col("rows"), "mcc"))["mcc"].alias("usual_mcc"),
            (F.max("rows") / F.sum("rows")).alias("usual_share"),
        )
        .filter(F.col("usual_share") < 1)
    )
    return (
        skew_safe_join(merchant_txns, most_frequent_mcc, "merchant_name", how="inner")
        .filter(F.col("mcc") != F.col("usual_mcc"))
        .select("txn_id", "merchant_name", "mcc", "usual_mcc", "usual_share")
    )


def find_ledger_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per stored transaction and field validation rule that it violates."""

    def is_null_or_not_in(col_name: str, allowed: tuple[str, ...]) -> Column:
        return F.col(col_name).isNull() | ~F.col(col_name).isin(*allowed)

    def is_null_or_empty(col_name: str) -> Column:
        return F.col(col_name).isNull() | (F.col(col_name) == "")

    opposite_type = F.when(terms.is_debit(), "CREDIT").when(terms.is_credit(), "DEBIT")
    violations = all_matching_labels(
        {
            "timestamp": ~terms.has_timestamp(),
            "amount": F.col("amount").isNull(),
            "transaction_type": is_null_or_not_in(
                "transaction_type", TRANSACTION_TYPES
            ),
            "sign": F.col("transaction_type") == opposite_type,
            "currency": is_null_or_not_in("currency", CURRENCIES),
            "description_raw": is_null_or_empty("description_raw"),
            "is_income": F.col("is_income").isNull(),
            "risk_flag": ~F.col("risk_flag").isin(*RISK_FLAGS),
            "source_type": is_null_or_not_in("source_type", SOURCE_TYPES),
            "merchant_name": terms.has_source("pos")
            & is_null_or_empty("merchant_name"),
        }
    )
    return ledger.select("txn_id", F.explode(violations).alias("rule"), "user_id")


def build_rule_scorecard(
    ledger: DataFrame, personas: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return a pass/fail flag for each of the seven generation rules per user, plus the number of failed rules.

    All rules except the duplicate check are evaluated from a single aggregation by user and day.
    """
    is_missing_merchant = terms.has_source("pos") & (
        F.col("merchant_name").isNull() | F.col("mcc").isNull()
    )
    week_window = (
        Window.partitionBy("user_id").orderBy(F.trunc("day", "week")).rangeBetween(0, 0)
    )
    user_totals = (
        ledger.groupBy("user_id", to_utc_date().alias("day"))
        .agg(
            F.count("*").alias("rows"),
            total("amount", terms.is_income(period)).alias("income"),
            total(terms.size(), terms.is_spending(period)).alias("spending"),
            F.count_if(_is_tuition()).alias("lessons"),
            F.count_if(terms.is_suspicious_credit()).alias("suspicious"),
            F.count_if(terms.is_cash_out()).alias("cash_outs"),
            F.count_if(is_missing_merchant).alias("nameless"),
        )
        .withColumn(
            "followed",
            F.sum("cash_outs")
            .over(followup_window())
            .between(*FOLLOWUP_COUNT_RANGE)
            .eqNullSafe(True),
        )
        .withColumn("lessons", F.sum("lessons").over(week_window))
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("rows"),
            total("income").alias("income"),
            total("spending").alias("spending"),
            F.max("lessons").alias("lessons"),
            F.bool_and(F.col("followed") | (F.col("suspicious") == 0)).alias(
                "followed"
            ),
            F.sum("nameless").alias("nameless"),
        )
    )
    duplicate_counts = (
        same_day_duplicates(ledger)
        .groupBy("user_id")
        .agg(F.count("*").alias("repeats"))
    )
    checks = {
        "volume_ok": F.col("rows").between(*TRANSACTION_COUNT_RANGE),
        "duplicates_ok": F.col("repeats").isNull(),
        "tuition_ok": F.col("lessons") <= TUITION_PER_WEEK,
        "income_ok": is_within_tolerance(
            F.col("income"), F.col("declared_average") * period.months
        ).eqNullSafe(True),
        "spending_ok": classify_spending(F.col("income"), F.col("spending"))
        == "within",
        "followups_ok": F.col("followed"),
        "merchants_ok": F.col("nameless") == 0,
    }
    return (
        user_totals.join(duplicate_counts, "user_id", "left")
        .join(get_declared_income(personas), "user_id", "left")
        .select("user_id", *(passed.alias(name) for name, passed in checks.items()))
        .withColumn("failed_rules", sum((~F.col(name)).cast("int") for name in checks))
    )


def find_personas_to_regenerate(scorecard: DataFrame, personas: DataFrame) -> DataFrame:
    """Return the latest persona for each user whose ledger is missing or fails a rule, with a list of `problems`."""
    check_cols = [name for name in scorecard.columns if name.endswith("_ok")]
    failure_conditions = {name.removesuffix("_ok"): ~F.col(name) for name in check_cols}
    problems = all_matching_labels(
        {"no_ledger": F.col("failed_rules").isNull(), **failure_conditions}
    )
    return (
        get_latest_personas(personas, *PERSONA_FIELDS)
        .join(scorecard, "user_id", "left")
        .filter(~F.col("failed_rules").eqNullSafe(0))
        .select("user_id", *PERSONA_FIELDS, problems.alias("problems"))
    )


def _is_tuition() -> Column:
    return terms.has_source("tuition") & terms.is_credit() & terms.has_timestamp()
