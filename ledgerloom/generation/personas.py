"""Generate unique, varied personas."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import typed_literal, literal_map, integer_divide
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.functions.terms import STRESS_FLAGS
from ledgerloom.generation import vocabulary as words
from ledgerloom.operators.personas import INCOME_RANGE
from ledgerloom.operators.replies import format_user_id
from ledgerloom.schemas import MONEY_TYPE, PERSONA_FIELDS, STRING_ARRAY_TYPE
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups, replicate_rows

EDGE_CASE_PROBABILITY = 0.15
NUM_SAMPLE_EVENTS = 3

_PAYERS_PER_TYPE = max(
    max(archetype.platforms, archetype.agencies) for archetype in words.ARCHETYPES
)

_ARCHETYPE_SCHEMA = """array<struct<
    name: string, occupations: array<string>, platforms: int, agencies: int, informal_sources: array<string>,
    benefit_chance: double, payment_frequency: string, variance: array<double>, challenge: string>>"""


def generate_personas(
    runs: DataFrame,
    seed: int,
    period: Period = DEFAULT_PERIOD,
    counterparties: DataFrame | None = None,
) -> DataFrame:
    """Generate `num_users` personas per `run_id`, with the `personas` table schema plus `archetype` and `edge_case`.

    A persona depends only on the seed, the run and its number, so a larger run extends a smaller one. Payers are
    sampled from all of `counterparties`, if given, so that the labelling rules can recognise generated income.
    """
    rng = SeededRandom(seed, "run_id", "persona_no")
    personas = _add_unique_identity(
        replicate_rows(
            runs.select("run_id", "num_users"), F.col("num_users"), "persona_no"
        ),
        seed,
    )
    derived_cols = {
        "persona_summary": _build_summary(),
        "income_streams": _build_income_streams(rng, period),
        "expense_behavior": _build_expense_behavior(rng),
        "notable_events": F.array(rng.choice("event", words.LIFE_EVENTS)),
        "ethnicity": rng.choice("ethnicity", words.ETHNICITIES),
    }
    return _add_income_profile(
        _add_candidate_payers(personas, rng, counterparties), rng
    ).select(
        "run_id",
        "persona_no",
        format_user_id(F.col("persona_no")).alias("user_id"),
        *(derived_cols.get(name, F.col(name)).alias(name) for name in PERSONA_FIELDS),
        F.col("kind.name").alias("archetype"),
        "edge_case",
    )


def _add_candidate_payers(
    personas: DataFrame, rng: SeededRandom, counterparties: DataFrame | None
) -> DataFrame:
    """Add an array of candidate payers per source type: consecutive directory entries, or built-in defaults."""
    payer_counts = {}
    if counterparties is not None:
        names = (
            counterparties.filter(F.col("source_type").isin(*words.PAYERS))
            .select("source_type", "name")
            .distinct()
        )
        numbered_payers = materialize(
            SkewAwareGroups.of(names, "source_type").numbered(["name"], "place").rows,
            "payers",
        )
        payer_counts = dict(numbered_payers.groupBy("source_type").count().collect())
    for source_type, defaults in words.PAYERS.items():
        personas = personas.withColumn(
            source_type,
            rng.sample(
                source_type,
                defaults,
                0 if source_type in payer_counts else _PAYERS_PER_TYPE,
            ),
        )
        for offset in range(min(_PAYERS_PER_TYPE, payer_counts.get(source_type, 0))):
            position = (
                rng.below(source_type, payer_counts[source_type]) + offset
            ) % payer_counts[source_type] + 1
            payers = numbered_payers.filter(F.col("source_type") == source_type).select(
                "place", "name"
            )
            joined = personas.withColumn("place", position).join(payers, "place")
            personas = joined.withColumn(
                source_type, F.array_append(source_type, F.col("name"))
            ).drop("place", "name")
    return personas


def _add_income_profile(personas: DataFrame, rng: SeededRandom) -> DataFrame:
    """Add a random archetype (`kind`) and the associated occupations, payers and income."""
    archetypes = typed_literal(
        [asdict(archetype) for archetype in words.ARCHETYPES], _ARCHETYPE_SCHEMA
    )
    min_income, max_income = INCOME_RANGE
    base_cols = {
        "kind": F.get(archetypes, rng.below("archetype", len(words.ARCHETYPES))),
        "edge_case": F.when(
            rng.chance("edge", EDGE_CASE_PROBABILITY),
            rng.choice("which", list(words.EDGE_CASES)),
        ),
        "average": (
            rng.integer("average", min_income // 10, max_income // 10) * 10
        ).cast(MONEY_TYPE),
    }
    archetype = F.col("kind")
    edge_case_text = F.try_element_at(literal_map(words.EDGE_CASES), "edge_case")
    derived_cols = {
        "variance": rng.uniform(
            "variance", archetype["variance"][0], archetype["variance"][1]
        ).cast("decimal(4,1)"),
        "occupations": rng.sample(
            "occupations", archetype["occupations"], rng.integer("jobs", 1, 2)
        ),
        "employers": F.concat(
            F.slice("platform", 1, archetype["platforms"]),
            F.slice("agency", 1, archetype["agencies"]),
        ),
        "side_work": rng.sample("side work", archetype["informal_sources"], 1),
        "benefits": F.slice(
            "govt", 1, rng.chance("claims", archetype["benefit_chance"]).cast("int")
        ),
        "income_estimation_challenges": F.array_compact(
            F.array(archetype["challenge"], edge_case_text)
        ),
    }
    return personas.withColumns(base_cols).withColumns(derived_cols)


def _build_summary() -> Column:
    return F.format_string(
        "%s, %s, lives in %s and works as %s. Income of about £%s a month comes from %s. Pay: %s. %s.",
        "full_name",
        "age",
        "location",
        F.lower(F.array_join("occupations", " and ")),
        F.col("average").cast("int"),
        F.concat_ws(", ", "employers", "side_work", "benefits"),
        "kind.payment_frequency",
        F.array_join("income_estimation_challenges", ". "),
    )


def _build_income_streams(rng: SeededRandom, period: Period) -> Column:
    average = F.col("average")
    variance = F.col("variance")
    return F.struct(
        F.col("employers").alias("formal_sources"),
        F.col("side_work").alias("informal_sources"),
        F.col("benefits").alias("government_support"),
        F.col("employers").alias("employers_last_6_months"),
        F.col("kind.payment_frequency").alias("payment_frequency"),
        average.alias("average_monthly_income_in_gbp"),
        variance.cast("double").alias("monthly_income_variance_in_percent"),
        (average * variance / 100)
        .cast(MONEY_TYPE)
        .alias("monthly_income_standard_deviation_in_gbp"),
        _build_sample_events(rng, period).alias("income_events_last_6_months"),
    )


def _build_expense_behavior(rng: SeededRandom) -> Column:
    return F.struct(
        rng.sample(
            "habits", list(words.SHOPPING_WEIGHTS), rng.integer("tastes", 2, 5)
        ).alias("spend_categories"),
        rng.sample("bills", list(words.BILL_WEIGHTS), 3).alias("regular_obligations"),
        rng.sample("stress", STRESS_FLAGS, rng.below("strain", 3)).alias(
            "financial_stress_signals"
        ),
    )


def _add_unique_identity(personas: DataFrame, seed: int) -> DataFrame:
    """Add a `full_name`, `age` and `location` combination that is unique within the run, without comparing rows.

    `persona_no` is encoded as a mixed-radix number with one digit per attribute. Each digit in turn is shifted by a
    hash of the others, which is invertible, so distinct numbers never collide. Once all combinations are exhausted,
    middle initials encode the number of wraparounds.
    """
    attributes = {
        "given": words.GIVEN_NAMES,
        "family": words.SURNAMES,
        "town": words.LOCATIONS,
        "years": words.AGES,
    }
    radices = [len(options) for options in attributes.values()]
    quotients = (
        integer_divide(F.col("persona_no"), math.prod(radices[:i]))
        for i in range(len(radices) + 1)
    )
    digits = dict(zip((*attributes, "cycle"), quotients, strict=True))
    personas = personas.withColumns(digits).withColumns(
        {name: F.col(name) % len(attributes[name]) for name in attributes}
    )
    for name, options in attributes.items():
        shift = SeededRandom(
            seed, "run_id", *(other for other in digits if other != name)
        ).below(name, len(options))
        personas = personas.withColumn(
            name, ((F.col(name) + shift) % len(options)).cast("int")
        )

    initials = F.translate(
        F.conv(F.col("cycle").cast("string"), 10, 26), "0123456789", "QRSTUVWXYZ"
    )
    given_name, surname, town = (
        F.get(typed_literal(attributes[name], STRING_ARRAY_TYPE), name)
        for name in ("given", "family", "town")
    )
    return personas.withColumns(
        {
            "full_name": F.concat_ws(
                " ", given_name, F.when(F.col("cycle") > 0, initials), surname
            ),
            "gender": F.when(F.col("given") % 2 == 0, "Female").otherwise("Male"),
            "location": town,
            "age": F.col("years") + words.AGES.start,
        }
    )


def _build_sample_events(rng: SeededRandom, period: Period) -> Column:
    """Build sample payments from the persona's main income source, one per equal interval of the period."""
    source = F.get(F.concat("employers", "side_work"), 0)
    method = (
        F.when(F.size("employers") > 0, "BACS")
        .when(source.startswith("Cash"), "CASH")
        .otherwise("FPS")
    )
    interval_days = period.days // NUM_SAMPLE_EVENTS
    events = (
        F.struct(
            F.date_add(
                F.lit(period.first_day),
                rng.below(f"day {i}", interval_days) + i * interval_days,
            ).alias("date"),
            (F.col("average") * rng.uniform(f"size {i}", 0.1, 0.4))
            .cast(MONEY_TYPE)
            .alias("amount"),
            method.alias("type"),
            source.alias("source"),
        )
        for i in range(NUM_SAMPLE_EVENTS)
    )
    return F.array(*events)
