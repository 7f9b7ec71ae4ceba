"""Expand each persona into about a dozen payment series: income per source, bills, card spending and cash withdrawals.

A series has a `source_type`, a `party`, a `cadence`, a number of `payments` and a budget `weight`. `turns` is the
number of payment slots its cadence has in the period; its payments fill consecutive slots.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import (
    compute_once,
    first_matching_label,
    literal_map,
    integer_divide,
)
from ledgerloom.functions.dates import Period
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.generation.vocabulary import BILL_WEIGHTS, SHOPPING_WEIGHTS
from ledgerloom.operators.audits import TRANSACTION_COUNT_RANGE
from ledgerloom.operators.personas import (
    INCOME_RANGE,
    normalize_text,
    get_latest_personas,
    parse_declared_cadences,
)
from ledgerloom.session import task_count
from ledgerloom.skew import SkewAwareGroups

# Rows per six months. Leaves headroom below the transaction count limit for injected edge cases.
BASELINE_ROW_RANGE = (60, 110)

# Minimum number of bills and shops per persona. Personas that declare more get more.
BILLS, SHOPS = 3, 7
_MIN_VISITS = 2
_CASH_WEIGHT = 6.0
_WILDCARD_CATEGORY = "*"


def build_payment_series(
    personas: DataFrame,
    counterparties: DataFrame,
    seed: int,
    period: Period,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the series for each user's latest persona, with `average` monthly income, partitioned by `persona_no`."""
    declared_income = F.col("income_streams.average_monthly_income_in_gbp")
    profiles = get_latest_personas(
        personas,
        "persona_no",
        *keep,
        F.when(declared_income > 0, declared_income)
        .otherwise(sum(INCOME_RANGE) / 2)
        .cast("double")
        .alias("average"),
        _build_income_series(period).alias("income"),
        _match_categories("expense_behavior.regular_obligations", BILL_WEIGHTS).alias(
            "obligations"
        ),
        _match_categories("expense_behavior.spend_categories", SHOPPING_WEIGHTS).alias(
            "habits"
        ),
    )
    persona_cols = ("user_id", "persona_no", *keep, "average")
    all_series = F.concat("income", "bills", _build_spending_series(seed))
    series = (
        profiles.repartition(task_count(personas.sparkSession), "persona_no")
        .withColumns(
            {
                "bills": _build_bill_series(period),
                "shops": F.greatest(F.size("habits"), F.lit(SHOPS)),
            }
        )
        .transform(_cap_income_payments, seed, period)
        .withColumn("visits", _compute_visit_count(seed, period))
        .select(*persona_cols, F.posexplode(all_series).alias("series_no", "series"))
        .select(*persona_cols, "series_no", "series.*")
    )
    return _assign_merchants(
        _resolve_source_types(series, counterparties), counterparties, seed
    )


def _build_series_struct(
    source_type: Column | str,
    cadence: Column | str,
    num_payments: Column | int,
    weight: Column | float,
    party: Column | None = None,
    category: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(source_type).alias("source_type"),
        F.lit(cadence).alias("cadence"),
        F.lit(num_payments).cast("int").alias("payments"),
        F.lit(num_payments).cast("int").alias("turns"),
        F.lit(weight).cast("double").alias("weight"),
        F.lit(party).cast("string").alias("party"),
        F.lit(category).cast("string").alias("category"),
    )


def _match_categories(col_name: str, categories: Mapping[str, float]) -> Column:
    """Extract the distinct known categories mentioned in an array column of free text."""
    matches = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", col_name)), F.lit("|".join(categories)), 0
    )
    return F.array_distinct(matches)


def _build_income_series(period: Period) -> Column:
    """Build one series per income source, assigning the cadences in `payment_frequency` round-robin."""
    cadences = parse_declared_cadences()
    payment_counts = {
        "weekly": period.days // 7,
        "fortnightly": period.days // 14,
        "monthly": period.months,
        "irregular": period.days // 20,
    }

    def parse_sources(
        field: str, patterns: Mapping[str, str], default_type: str
    ) -> Column:
        def classify_source(name: Column) -> Column:
            source_type = first_matching_label(
                {
                    label: F.lower(name).rlike(pattern)
                    for label, pattern in patterns.items()
                },
                default_type,
            )
            return F.struct(name.alias("party"), source_type.alias("kind"))

        names = F.array_distinct(
            F.array_compact(F.coalesce(f"income_streams.{field}", F.array()))
        )
        return F.transform(names, classify_source)

    def build_series(source: Column, index: Column) -> Column:
        declared_cadence = F.coalesce(
            F.get(cadences, F.try_mod(index, F.size(cadences))), F.lit("irregular")
        )
        is_benefit = source["kind"] == "govt"
        cadence = F.when(is_benefit, "monthly").otherwise(declared_cadence)
        weight = F.when(is_benefit, 0.2).otherwise(1 / (index + 1))
        return _build_series_struct(
            source["kind"],
            cadence,
            literal_map(payment_counts)[cadence],
            weight,
            party=source["party"],
        )

    sources = F.concat(
        parse_sources(
            "formal_sources", {"agency": "staffing|recruit|temps|agency"}, "platform"
        ),
        parse_sources(
            "informal_sources",
            {"tuition": "lesson|tuition|tutor", "cash_deposit": "cash"},
            "cheque",
        ),
        parse_sources("government_support", {"govt": ""}, "govt"),
    )
    fallback_sources = F.array(
        F.struct(F.lit("Unknown").alias("party"), F.lit("cash_deposit").alias("kind"))
    )
    return F.transform(
        F.when(F.size(sources) > 0, sources).otherwise(fallback_sources), build_series
    )


def _cap_income_payments(profiles: DataFrame, seed: int, period: Period) -> DataFrame:
    """Shorten income series that would exceed the ledger's row limit, keeping at least one payment per source.

    Sources are dropped, at random, only when a persona has more of them than available rows (about 100). To limit
    the number of lessons per week, all tutoring sources but the first become cash deposits.
    """
    reserved_rows = F.size("bills") * period.months + _MIN_VISITS * (F.col("shops") + 1)
    profiles = compute_once(
        profiles,
        room=F.greatest(
            max(TRANSACTION_COUNT_RANGE) * period.months // 6 - reserved_rows, F.lit(1)
        ),
        wanted=F.aggregate("income.payments", F.lit(0), lambda acc, x: acc + x),
        first_tutor=F.array_position("income.source_type", "tuition") - 1,
    )
    available_rows = F.col("room")
    requested_rows = F.col("wanted")
    num_sources = F.size("income")

    def cap_series(series: Column, index: Column) -> Column:
        weighted_surplus = F.greatest(available_rows - num_sources, F.lit(0)) * (
            series["payments"] - 1
        )
        num_payments = F.least(
            series["payments"],
            1
            + integer_divide(
                weighted_surplus, F.greatest(requested_rows - num_sources, F.lit(1))
            ),
        )
        is_extra_tuition = (series["source_type"] == "tuition") & (
            index > F.col("first_tutor")
        )
        source_type = F.when(is_extra_tuition, "cash_deposit").otherwise(
            series["source_type"]
        )
        return series.withField("payments", num_payments.cast("int")).withField(
            "source_type", source_type
        )

    start_index = SeededRandom(seed, "user_id").below("first source", num_sources)
    capped_income = F.filter(
        F.transform("income", cap_series),
        lambda _, i: F.pmod(i - start_index, num_sources) < available_rows,
    )
    return profiles.withColumn("income", capped_income)


def _build_bill_series(period: Period) -> Column:
    """Build monthly direct debits for all declared obligations, padded to `BILLS` with the most common others."""
    num_bills = F.greatest(F.size("obligations"), F.lit(BILLS))
    categories = F.slice(
        F.array_union("obligations", F.lit(list(BILL_WEIGHTS))), 1, num_bills
    )
    weights = literal_map(BILL_WEIGHTS)
    return F.transform(
        categories,
        lambda category: _build_series_struct(
            "dd", "monthly", period.months, weights[category], category=category
        ),
    )


def _compute_visit_count(seed: int, period: Period) -> Column:
    """Return the number of card and ATM transactions needed to reach the ledger's sampled target row count."""
    target_rows = SeededRandom(seed, "user_id").integer(
        "rows", *(bound * period.months // 6 for bound in BASELINE_ROW_RANGE)
    )
    fixed_rows = F.aggregate(
        "income.payments", F.size("bills") * period.months, lambda acc, x: acc + x
    )
    return F.greatest(target_rows - fixed_rows, _MIN_VISITS * (F.col("shops") + 1))


def _build_spending_series(seed: int) -> Column:
    """Build one series per shop (declared categories first) and one ATM series, splitting the visits evenly."""
    num_shops = F.col("shops")

    def allocate_visits(index: Column | int) -> Column:
        return integer_divide(F.col("visits") + num_shops - index, num_shops + 1)

    def choose_category(index: Column) -> Column:
        return F.coalesce(
            F.get("habits", index),
            SeededRandom(seed, "user_id", index).choice("shop", list(SHOPPING_WEIGHTS)),
        )

    def build_shop_series(category: Column, index: Column) -> Column:
        return _build_series_struct(
            "pos",
            "irregular",
            allocate_visits(index),
            literal_map(SHOPPING_WEIGHTS)[category],
            category=category,
        )

    shop_series = F.transform(
        F.transform(F.sequence(F.lit(0), num_shops - 1), choose_category),
        build_shop_series,
    )
    return F.concat(
        shop_series,
        F.array(
            _build_series_struct(
                "atm", "irregular", allocate_visits(num_shops), _CASH_WEIGHT
            )
        ),
    )


def _resolve_source_types(series: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Override the platform or agency type inferred from a source's name with the directory's type, if listed."""
    is_formal = terms.has_source("platform", "agency")
    directory_by_name = counterparties.filter(is_formal).groupBy(
        normalize_text("name").alias("listed_name")
    )
    return (
        series.withColumn("listed_name", F.when(is_formal, normalize_text("party")))
        .join(
            directory_by_name.agg(F.min("source_type").alias("listed_type")),
            "listed_name",
            "left",
        )
        .withColumn("source_type", F.coalesce("listed_type", "source_type"))
    )


def _assign_merchants(
    series: DataFrame, counterparties: DataFrame, seed: int
) -> DataFrame:
    """Assign each bill and shop series a random merchant in its category, or in any category if none matches."""
    merchants = (
        counterparties.filter(terms.has_source("pos", "dd"))
        .groupBy("source_type", "name")
        .agg(
            F.min(normalize_text("category")).alias("category"),
            F.min("mcc").alias("mcc"),
        )
        .withColumn(
            "category",
            F.explode(
                F.array_distinct(
                    F.array_compact(F.array("category", F.lit(_WILDCARD_CATEGORY)))
                )
            ),
        )
    )
    group_keys = ["source_type", "category"]
    group_counts = merchants.groupBy(*group_keys).agg(F.count("*").alias("choices"))
    counts_by_type = dict(
        group_counts.filter(F.col("category") == _WILDCARD_CATEGORY)
        .select("source_type", "choices")
        .collect()
    )
    if len(counts_by_type) < 2:
        raise ValueError(
            "The counterparty directory must list at least one 'pos' and one 'dd' business."
        )

    numbered_merchants = (
        SkewAwareGroups.of(merchants, *group_keys).numbered(["name"], "choice").rows
    )
    num_candidates = F.coalesce(
        "choices", F.try_element_at(literal_map(counts_by_type), "source_type")
    )
    join_key_cols = {
        "category": F.when(F.col("choices").isNotNull(), F.col("category")).otherwise(
            _WILDCARD_CATEGORY
        ),
        "choice": SeededRandom(seed, "user_id", "series_no").below(
            "business", num_candidates
        )
        + 1,
    }
    return (
        series.join(group_counts, group_keys, "left")
        .withColumns(join_key_cols)
        .join(numbered_merchants, [*group_keys, "choice"], "left")
        .withColumn("party", F.coalesce("party", "name"))
    )
