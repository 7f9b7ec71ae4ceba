"""Data quality checks for the personas table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import personas
from ledgerloom.sources.tables import Tables


def validate_personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find missing fields, invalid income events, out-of-range incomes and duplicate IDs.

    Each ledger is generated from its persona, so errors here propagate to every transaction.
    """
    return personas.find_persona_violations(Tables(spark, tables_dir).read("personas"))


def repeated_personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate profiles, which indicate that identical batch prompts were served from a cache.

    Profiles are compared on name, age, location and summary, ignoring case and leading or trailing spaces.
    """
    return personas.find_duplicate_profiles(Tables(spark, tables_dir).read("personas"))


def persona_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count personas and distinct profiles overall and by age band, location and occupation.

    A homogeneous dataset tests a lender's rules on only one type of customer.
    """
    return personas.compute_profile_diversity(
        Tables(spark, tables_dir).read("personas")
    )


def declared_income_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per income event declared by a persona.

    The events are a sample rather than a full history, so they do not reconcile with the declared average income.
    """
    return personas.explode_declared_events(Tables(spark, tables_dir).read("personas"))
