"""Compare the obligations and financial stress signals that personas declare with those in their ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import all_matching_labels, typed_literal
from ledgerloom.functions.dates import utc_month_start
from ledgerloom.operators.counterparties import match_counterparties
from ledgerloom.operators.personas import get_latest_personas
from ledgerloom.session import materialize
from ledgerloom.skew import skew_safe_join

# Keywords that identify each financial stress signal in persona text.
STRESS_KEYWORDS = {
    "overdraft": ("overdraft", "below zero"),
    "missed_payments": ("returned", "bounced", "misses"),
    "borrowing": ("borrow", "p2p"),
    "cash": ("cash",),
    "crypto": ("crypto",),
}
MIN_OBLIGATION_MONTHS = 3
UNLISTED_ITEM = "(other)"

_PERSONA_FIELD_BY_KIND = {
    "obligation": "regular_obligations",
    "stress": "financial_stress_signals",
}

# Length of the keyword prefix used as the equi-join key between entries and the keywords they may contain.
_PREFIX_LENGTH = 3


def check_obligations(
    ledger: DataFrame, personas: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Return `declared` and `observed` flags and the number of `months` with evidence per user, `kind` and `item`."""
    bill_categories = (
        counterparties.filter(terms.has_source("dd") & F.col("category").isNotNull())
        .select("category")
        .distinct()
    )
    keywords = _build_keyword_lookup(counterparties.join(bill_categories, "category"))
    join_keys = ["user_id", "kind", "item"]
    common_users = (
        ledger.select("user_id").distinct().join(personas, "user_id", "left_semi")
    )

    months = F.when(F.col("item") != UNLISTED_ITEM, F.coalesce("months", F.lit(0)))
    is_observed = months >= F.when(
        F.col("kind") == "obligation", MIN_OBLIGATION_MONTHS
    ).otherwise(1)
    return (
        _extract_declared_items(personas, keywords)
        .join(
            _find_observed_items(ledger, counterparties, bill_categories),
            join_keys,
            "full",
        )
        .join(common_users, "user_id", "left_semi")
        .select(
            *join_keys,
            F.isnotnull("declared").alias("declared"),
            months.alias("months"),
            is_observed.alias("observed"),
        )
        .filter("declared OR observed")
    )


def _build_keyword_lookup(billers: DataFrame) -> DataFrame:
    obligations = billers.select(
        F.lit("obligation"), "category", F.array("category", "name")
    )
    stress_keywords = F.explode(
        typed_literal(STRESS_KEYWORDS, "map<string, array<string>>")
    )
    stress_signals = billers.sparkSession.range(1, numPartitions=1).select(
        F.lit("stress"), stress_keywords
    )
    keywords = (
        obligations.union(stress_signals)
        .toDF("kind", "item", "keyword")
        .withColumn("keyword", F.explode("keyword"))
    )
    return keywords.withColumn("keyword", F.lower("keyword")).distinct()


def _extract_declared_items(personas: DataFrame, keywords: DataFrame) -> DataFrame:
    array_cols = (
        F.col(f"expense_behavior.{field}").alias(kind)
        for kind, field in _PERSONA_FIELD_BY_KIND.items()
    )
    unpivoted = get_latest_personas(personas, *array_cols).unpivot(
        "user_id", list(_PERSONA_FIELD_BY_KIND), "kind", "entry"
    )
    entries = unpivoted.withColumn(
        "entry", F.explode(F.array_compact("entry"))
    ).withColumn("entry", F.lower("entry"))
    entries = materialize(entries, "entries")

    def extract_ngrams_at(start: Column) -> Column:
        return F.array(
            *(
                F.substring("entry", start, length)
                for length in range(_PREFIX_LENGTH + 1)
            )
        )

    ngrams = F.array_distinct(
        F.flatten(
            F.transform(F.sequence(F.lit(1), F.length("entry") + 1), extract_ngrams_at)
        )
    )
    items_by_entry = (
        entries.select("kind", "entry")
        .distinct()
        .withColumn("head", F.explode(ngrams))
        .join(
            keywords.withColumn("head", F.substring("keyword", 1, _PREFIX_LENGTH)),
            ["kind", "head"],
        )
        .filter(F.col("entry").contains(F.col("keyword")))
        .groupBy("kind", "entry")
        .agg(F.collect_set("item").alias("items"))
    )
    item = F.explode(F.coalesce("items", F.lit([UNLISTED_ITEM]))).alias("item")
    matched = skew_safe_join(entries, items_by_entry, "kind", "entry")
    return matched.select(
        "user_id", "kind", item, F.lit(True).alias("declared")
    ).distinct()


def _find_observed_items(
    ledger: DataFrame, counterparties: DataFrame, bill_categories: DataFrame
) -> DataFrame:
    stress_rules = {
        "overdraft": terms.has_flag("overdraft_fee"),
        "missed_payments": terms.has_flag("bounced_dd"),
        "borrowing": terms.is_credit() & terms.has_source("p2p"),
        "cash": terms.has_source("cash_deposit"),
        "crypto": F.col("party.category") == "crypto",
    }
    debit_categories = F.array_compact(
        F.array(F.when(terms.is_debit(), F.col("party.category")))
    )
    items_by_kind = F.explode(
        F.create_map(
            F.lit("obligation"),
            debit_categories,
            F.lit("stress"),
            all_matching_labels(stress_rules),
        )
    )
    return (
        match_counterparties(ledger.filter(terms.has_timestamp()), counterparties)
        .select(
            "user_id",
            utc_month_start().alias("month"),
            items_by_kind.alias("kind", "item"),
        )
        .withColumn("item", F.explode("item"))
        .groupBy("user_id", "kind", "item")
        .agg(F.count_distinct("month").cast("int").alias("months"))
        .join(bill_categories, F.col("item") == F.col("category"), "left")
        .filter("kind = 'stress' OR category IS NOT NULL")
        .drop("category")
    )
