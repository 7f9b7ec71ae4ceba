"""Read and audit stored personas."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    all_matching_labels,
    first_matching_label,
    null_if_empty,
)
from ledgerloom.schemas import (
    EXPENSE_BEHAVIOR_FIELDS,
    INCOME_EVENT_FIELDS,
    INCOME_EVENT_TYPES,
    INCOME_STREAMS_FIELDS,
    PERSONA_FIELDS,
)
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups

# Monthly income range, in GBP, of the data set's target population.
INCOME_RANGE = (2500, 6000)

# Regex for each cadence in persona text. The first match at a position wins, so "every other week" is not weekly.
CADENCE_PATTERNS = {
    "fortnightly": "fortnight|bi-?weekly|(?:other|two|2) weeks?",
    "weekly": "week",
    "monthly": "month",
    "irregular": "irregular|as work comes|ad hoc|occasional",
}

UNKNOWN = "(unknown)"
_INCOME_EVENTS_FIELD = "income_streams.income_events_last_6_months"


def get_latest_personas(personas: DataFrame, *fields: Column | str) -> DataFrame:
    """Return the given fields for each `user_id`, deduplicated by keeping the highest `persona_no`."""
    latest = personas.groupBy("user_id").agg(
        F.max_by(F.struct(*fields), "persona_no").alias("persona")
    )
    return latest.select("user_id", "persona.*")


def get_declared_income(personas: DataFrame) -> DataFrame:
    """Return each user's `declared_average`, `declared_variance_percent` and `declared_deviation` of monthly income."""
    return get_latest_personas(
        personas,
        F.col("income_streams.average_monthly_income_in_gbp").alias("declared_average"),
        F.col("income_streams.monthly_income_variance_in_percent").alias(
            "declared_variance_percent"
        ),
        F.col("income_streams.monthly_income_standard_deviation_in_gbp").alias(
            "declared_deviation"
        ),
    )


def employer_words(personas: DataFrame) -> DataFrame:
    """Return each user's `employer_words`: the first word of every employer or formal income source.

    The first word is used because bank feed descriptions preserve it.
    """
    source_arrays = (
        F.coalesce(f"income_streams.{name}", F.array())
        for name in ("employers_last_6_months", "formal_sources")
    )
    first_words = F.transform(
        F.concat(*source_arrays),
        lambda entry: F.regexp_extract(F.upper(entry), "[A-Z]+", 0),
    )
    return get_latest_personas(
        personas,
        F.array_distinct(F.filter(first_words, lambda w: w != "")).alias(
            "employer_words"
        ),
    )


def parse_declared_cadences() -> Column:
    """Parse the cadences from a persona's free-text payment frequency, in order of appearance."""

    def classify_cadence(phrase: Column) -> Column:
        return first_matching_label(
            {name: phrase.rlike(pattern) for name, pattern in CADENCE_PATTERNS.items()}
        )

    combined_pattern = F.lit("|".join(CADENCE_PATTERNS.values()))
    return F.transform(
        F.regexp_extract_all(
            F.lower("income_streams.payment_frequency"), combined_pattern, 0
        ),
        classify_cadence,
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.trim(F.lower(text))


def find_persona_violations(
    personas: DataFrame, income_band: tuple[int, int] = INCOME_RANGE
) -> DataFrame:
    """Return one row per persona and violated validation rule."""
    rules = {f"missing:{name}": F.col(name).isNull() for name in PERSONA_FIELDS}
    for parent, fields in (
        ("income_streams", INCOME_STREAMS_FIELDS),
        ("expense_behavior", EXPENSE_BEHAVIOR_FIELDS),
    ):
        rules |= {
            f"missing:{name}": F.col(parent).isNotNull() & F.col(parent)[name].isNull()
            for name in fields
        }
    rules |= {
        "income_band": ~F.col("income_streams.average_monthly_income_in_gbp").between(
            *income_band
        ),
        "event_incomplete": F.exists(
            _INCOME_EVENTS_FIELD,
            lambda event: reduce(
                operator.or_, (event[name].isNull() for name in INCOME_EVENT_FIELDS)
            ),
        ),
        "event_type": F.exists(
            _INCOME_EVENTS_FIELD, lambda event: ~event["type"].isin(*INCOME_EVENT_TYPES)
        ),
    }
    validated = personas.select(
        "persona_no", "user_id", all_matching_labels(rules).alias("broken")
    )
    with_id_counts = (
        SkewAwareGroups.of(validated, "user_id").overall(holders=F.count("*")).rows
    )
    violations = F.concat(
        "broken", all_matching_labels({"repeated_user_id": F.col("holders") > 1})
    )
    return with_id_counts.select(
        "persona_no", F.explode(violations).alias("rule"), "user_id"
    )


def find_duplicate_profiles(personas: DataFrame) -> DataFrame:
    """Return every persona with a duplicated profile, along with the first persona that has that profile."""
    identifiable = personas.filter(
        F.col("full_name").isNotNull() | F.col("persona_summary").isNotNull()
    )
    profile_hashes = materialize(
        identifiable.select("persona_no", "user_id", _profile_hash().alias("profile")),
        "profiles",
    )
    return (
        SkewAwareGroups.of(profile_hashes, "profile")
        .overall(first=F.min(F.struct("persona_no", "user_id")), copies=F.count("*"))
        .rows.filter(F.col("copies") > 1)
        .select(
            "persona_no",
            "user_id",
            F.col("first.persona_no").alias("first_persona_no"),
            F.col("first.user_id").alias("first_user_id"),
            "copies",
        )
    )


def compute_profile_diversity(personas: DataFrame) -> DataFrame:
    """Count personas and distinct profiles, overall and by age band, location and occupation."""

    def normalize_or_unknown(text: Column | str) -> Column:
        return F.coalesce(null_if_empty(normalize_text(text)), F.lit(UNKNOWN))

    age = F.col("age")
    age_bands = {
        "under 25": age < 25,
        "25-34": age < 35,
        "35-44": age < 45,
        "45-54": age < 55,
        "55+": age >= 55,
    }
    occupations = F.when(
        F.array_size("occupations") > 0,
        F.array_distinct(F.transform("occupations", normalize_or_unknown)),
    )
    dimensions = {
        "all": F.lit(["all"]),
        "age_band": F.array(first_matching_label(age_bands, default=UNKNOWN)),
        "location": F.array(normalize_or_unknown("location")),
        "occupation": occupations.otherwise(F.lit([UNKNOWN])),
    }
    values_by_dimension = F.map_from_arrays(
        F.lit(list(dimensions)), F.array(*dimensions.values())
    )
    return (
        personas.withColumn("profile", _profile_hash())
        .select("profile", F.explode(values_by_dimension).alias("dimension", "values"))
        .select("profile", "dimension", F.explode("values").alias("value"))
        .groupBy("dimension", "value")
        .agg(
            F.count("*").alias("personas"),
            F.count_distinct("profile").alias("profiles"),
        )
        .withColumn("share", F.col("personas") / personas.select(F.count("*")).scalar())
    )


def explode_declared_events(personas: DataFrame) -> DataFrame:
    """Return one row per sample income event declared by a persona."""
    events = personas.select(
        "persona_no",
        "user_id",
        F.posexplode(_INCOME_EVENTS_FIELD).alias("position", "event"),
    )
    return events.filter(F.col("event").isNotNull()).select(
        "persona_no",
        "position",
        "user_id",
        F.col("event.date").alias("event_date"),
        "event.amount",
        F.col("event.type").alias("event_type"),
        "event.source",
    )


def _profile_hash() -> Column:
    """Hash the name, age, location and summary, so that long summaries are never shuffled."""
    text_cols = (
        normalize_text(name).alias(name)
        for name in ("full_name", "location", "persona_summary")
    )
    return F.sha2(F.to_json(F.struct("age", *text_cols)), 256)
